"""SimHash near-duplicates: fingerprints of word shingles, compared exactly.

Texts whose fingerprints differ in few bits are linked. Fingerprints are compared tile by
tile with exclusive-or and bit counts in numpy; pairs of tiles whose population counts lie
further apart than the radius hold no link and are skipped. To find out which fingerprints
can meet at all, the 64 bits are cut into one part more than bits may differ: two linked
fingerprints agree in one of the parts, so they are compared where that part is equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.components import connected
from tillwatch.llm.rows import id_and_text, parts, type_of, written

SEED = 42
#: Fingerprints of one task's group, and rows of a tile inside it.
GROUP = 4096
TILE = 512


def fingerprint(text: str, shingle: int) -> int:
    """The 64 bits that are set in over half the XXH64 hashes of the text's word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Repeated shingles
    count each time. Fewer words than a shingle has are hashed as they are; no word gives 0.
    """
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - shingle + 1)
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), (ends[-n:] - 1).tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, n, 4096):
        counts += np.unpackbits(hashes[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``simhash`` (long) and ``text_hash`` of every whole text, beside the id; no shuffle."""
    texts = id_and_text(docs, id_col, text_col).select("id", "text", F.xxhash64("text").alias("text_hash"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            found = np.array([fingerprint(text, shingle) for text in part.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(found.view(np.int64))], ["id", "text_hash", "simhash"])

    return texts.mapInArrow(run, f"id {type_of(texts, 'id')}, text_hash long, simhash long").withColumnRenamed("id", id_col)


def linked(prints: np.ndarray, side: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the place of the first one in its component within this group.

    ``prints`` are in order of their population counts. If there are two sides, only pairs across
    them are compared.
    """
    n = len(prints)
    pop = np.bitwise_count(prints).astype(np.int64)
    label = np.arange(n)
    tiles = range(0, n, TILE)
    crossed = bool((side != side[0]).any())
    while True:
        before = label.copy()
        for i in tiles:
            a = slice(i, min(i + TILE, n))
            for j in range(i, n, TILE):
                b = slice(j, min(j + TILE, n))
                if pop[b][0] - pop[a][-1] > radius:
                    break
                near = np.bitwise_count(prints[a, None] ^ prints[None, b]) <= radius
                if crossed:
                    near &= side[a, None] != side[None, b]
                if near.any():
                    label[a] = np.minimum(label[a], np.where(near, label[None, b], n).min(1))
                    label[b] = np.minimum(label[b], np.where(near, label[a, None], n).min(0))
        label = label[label]
        if (label == before).all():
            return label


def links(prints: DataFrame, radius: int, group: int = GROUP) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` holds distinct values in ``simhash``. A group of fingerprints with an equal part is
    dealt into slices of about ``group`` fingerprints, and each pair of slices is a group of its
    own, so no task gets more than two slices. A group of m linked fingerprints gives m - 1 links.
    """
    n_parts = radius + 1
    width = -(-64 // n_parts)
    mask = F.lit((1 << width) - 1)
    keyed = prints.select("simhash", F.explode(F.array(*(F.struct(F.lit(i).alias("part"), F.shiftrightunsigned("simhash", i * width).bitwiseAND(mask).alias("bits")) for i in range(n_parts)))).alias("k")).select("simhash", "k.*")
    sizes = keyed.groupBy("part", "bits").agg(F.ceil(F.count("*") / group).cast("int").alias("slices")).where("slices > 1")
    dealt = (
        keyed.join(sizes, ["part", "bits"], "left")
        .withColumn("slices", F.coalesce("slices", F.lit(1)))
        .withColumn("slice", F.pmod(F.xxhash64("simhash"), F.col("slices")).cast("int"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select(F.xxhash64("part", "bits", F.least("slice", "partner"), F.greatest("slice", "partner")).alias("cell"), "slice", "simhash")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compare(cells: np.ndarray, slices: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            order = np.lexsort((np.bitwise_count(prints), cells))
            cells, slices, prints = cells[order], slices[order], prints[order]
            cuts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1], [True]]))
            first = np.concatenate([np.arange(0), *(a + linked(prints[a:b], slices[a:b], radius) for a, b in zip(cuts, cuts[1:]) if b - a > 1)]).astype(np.int64)
            own = np.concatenate([np.arange(0), *(np.arange(a, b) for a, b in zip(cuts, cuts[1:]) if b - a > 1)]).astype(np.int64)
            found = first != own
            return pa.RecordBatch.from_arrays([pa.array(prints[first[found]].view(np.int64)), pa.array(prints[own[found]].view(np.int64))], ["a", "b"])

        rest = [np.zeros(0, t) for t in (np.int64, np.int32, np.uint64)]
        for batch in batches:
            got = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            rest = [np.concatenate([r, g.view(r.dtype)]) for r, g in zip(rest, got)]
            end = np.searchsorted(rest[0], rest[0][-1]) if len(rest[0]) else 0  # the last cell may go on in the next batch
            if end:
                yield compare(*(r[:end] for r in rest))
                rest = [r[end:] for r in rest]
        if len(rest[0]):
            yield compare(*rest)

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def components(docs: DataFrame, shingle: int, radius: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Every row's fingerprint, and for each distinct one its smallest id (``least``) and ``component``."""
    found = written(fingerprints(docs, shingle, id_col, text_col))
    distinct = written(found.groupBy("simhash").agg(F.min(id_col).alias("least")))
    member = connected(links(distinct.select("simhash"), radius))
    return found, distinct.join(member.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn("component", F.coalesce("component", "simhash"))


def near_duplicates(docs: DataFrame, shingle: int, radius: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``text_hash``, ``simhash``, ``component`` and ``component_id``.

    Documents are linked if their fingerprints differ in ``radius`` bits or fewer; all texts
    without words are linked with each other. ``component`` is the smallest fingerprint that links
    lead to and ``component_id`` the smallest id, itself included; null ids don't count for it.
    Equal fingerprints are compared once, however many rows have them.
    """
    found, named = components(docs, shingle, radius, id_col, text_col)
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return found.join(named.drop("least").join(names, "component"), "simhash").select(id_col, "text_hash", "simhash", "component", "component_id")


def one_of_each(docs: DataFrame, shingle: int, radius: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each component the row of smallest id stays, whole.

    Rows without an id go before others, and of rows that agree in id and text one stays. Columns
    of any name come through as they are.
    """
    row = lambda id_col, text_hash: F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), text_hash.alias("text_hash"))
    found, named = components(docs, shingle, radius, id_col, text_col)
    first = found.groupBy("simhash").agg(F.min(row(id_col, F.col("text_hash"))).alias("row"))
    kept = first.join(named, "simhash").groupBy("component").agg(F.min("row").alias("row")).select("row")
    marked = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"), row(id_col, F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))).alias("row"))
    return marked.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
