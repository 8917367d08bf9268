"""Long passages that occur more than once in a corpus, found to the byte.

A suffix array of the whole corpus would fit no machine, and only few suffixes matter.
Every window of the least length holds an anchor: the piece of text whose hash is lowest
in it. Equal windows have equal anchors, so a suffix array is built for the surroundings
of each anchor by itself, and only where they differ. In it, equal windows lie next to
each other and get the same label; the lowest place of a label is the first occurrence.
Longest earlier matches aren't computed, as only windows of one length are asked for.

Surroundings that are equal as a whole are counted, not compared. So are single windows
where more surroundings share an anchor than one task should hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.rows import id_and_text, parts, type_of, written

#: Surroundings of one anchor that a task compares; of more, their windows are counted by Spark.
GROUP = 20_000

_FACTOR = 0x9E3779B97F4A7C15
_TABLE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's factor and of its inverse, modulo 2^64; kept for the longest text so far."""
    if len(_POWERS[0]) < n:
        for k, factor in enumerate((_FACTOR, pow(_FACTOR, -1, 2**64))):
            steps = np.full(2 * n, factor, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Hashes:
    """Hashes of any piece of a text in constant time, from sums over its prefixes."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_TABLE[data] * up[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def sliding(extreme: np.ufunc, x: np.ndarray, width: int, fill: int) -> np.ndarray:
    """The minimum or maximum of each ``width`` neighbours, from running ones in blocks."""
    padded = np.full(-(-len(x) // width) * width, fill, np.uint64)
    padded[: len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead, back = extreme.accumulate(blocks, axis=1).ravel(), extreme.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return extreme(back[: len(x) - width + 1], ahead[width - 1 : len(x)])


def anchors(hashes: Hashes, n: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where anchors start in a text of n bytes, and their hashes. An anchor is half as long as a window."""
    size, places = least // 2, least - least // 2 + 1
    at = np.arange(n - size + 1)
    value = hashes.of(at, at + size)
    lowest = sliding(np.minimum, value, places, 2**64 - 1)
    edge = np.zeros(places - 1, np.uint64)
    chosen = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, lowest, edge]), places, 0) == value)
    return chosen, value[chosen]


def anchor_rows(texts: DataFrame, least: int) -> DataFrame:
    """Anchors: text_hash, id, anchor, around (a hash of the surroundings), first, last, n.

    Where a text repeats a short piece, the same surroundings follow each other closely; such a run
    is one row from its first to its last place.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, 64):
            rows, found = [], [[np.zeros(0, t)] for t in (np.uint64, np.uint64, np.int32, np.int32, np.int32)]
            for row, text in enumerate(part.column(2).to_pylist()):
                data = np.frombuffer(text.encode(), np.uint8)
                if len(data) < least:
                    continue
                hashes = Hashes(data)
                at, anchor = anchors(hashes, len(data), least)
                start, end = np.maximum(at - (least - least // 2), 0), np.minimum(at + least, len(data))
                around = hashes.of(start, end) + mixed((at - start).astype(np.uint64))
                new = np.flatnonzero(np.concatenate([[True], (around[1:] != around[:-1]) | (anchor[1:] != anchor[:-1]) | (np.diff(at) > least // 2)]))
                last = np.append(new[1:], len(at)) - 1
                for column, values in zip(found, (anchor[new], around[new], at[new].astype(np.int32), at[last].astype(np.int32), (last - new + 1).astype(np.int32))):
                    column.append(values)
                rows += [row] * len(new)
            columns = [np.concatenate(c) for c in found]
            take = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0).take(take), part.column(1).take(take), *(pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns)],
                                             ["id", "text_hash", "anchor", "around", "first", "last", "n"])

    return texts.mapInArrow(run, f"id {type_of(texts, 'id')}, text_hash long, anchor long, around long, first int, last int, n int")


def classes(strings: np.ndarray, lengths: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of the rows within their group, and how many characters each shares with the row before (-1: another group)."""
    order = np.lexsort((lengths, *(strings[:, i : i + 8].copy().view(">u8").ravel() for i in range(strings.shape[1] - 8, -1, -8)), group))
    rows, size = strings[order], np.minimum(lengths[order][1:], lengths[order][:-1])
    differs = rows[1:] != rows[:-1]
    shared = np.where(differs.any(1), differs.argmax(1), strings.shape[1])
    return order, np.concatenate([[-1], np.where(group[order][1:] == group[order][:-1], np.minimum(shared, size), -1)])


def repeated_windows(group: np.ndarray, rank: np.ndarray, before: list[bytes], after: list[bytes], least: int, later_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the smallest and largest number of bytes before the anchor with which a window begins that another row of its group has too.

    ``before`` is the text before the anchor in reverse, ``after`` what follows it. The two suffix
    orders of these give, for any place of the window, which rows agree in both of its parts. With
    ``later_only``, the row of lowest rank among equals doesn't count. Rows without any get (1, 0).
    """
    reach, n = least - least // 2, len(group)
    width = -(-reach // 8) * 8
    sides = []
    for strings in (before, after):
        lengths = np.array([len(s) for s in strings])
        matrix = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), np.uint8).reshape(n, width)
        sides.append((lengths, *classes(matrix, lengths, group)))
    low, high = np.ones(n, np.int64), np.zeros(n, np.int64)
    for back in range(reach + 1):
        code = np.zeros(n, np.int64)
        for (lengths, order, shared), need in zip(sides, (back, reach - back)):
            label = np.empty(n, np.int64)
            label[order] = np.cumsum(shared < need)
            code = code * (n + 1) + label
        rows = np.flatnonzero((sides[0][0] >= back) & (sides[1][0] >= reach - back))
        rows = rows[np.lexsort((rank[rows], code[rows]))]
        as_previous = code[rows][1:] == code[rows][:-1]
        again = np.concatenate([[False], as_previous])[: len(rows)]
        if not later_only:
            again |= np.concatenate([as_previous, [False]])[: len(rows)]
        hit = rows[again]
        low[hit] = np.where(high[hit] < low[hit], back, low[hit])
        high[hit] = back
    return low, high


def repeated_spans(docs: DataFrame, least: int = 400, keep_first: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes to remove: ``text_hash`` and ``spans``, an array of start and end in the text's UTF-8 bytes.

    A byte is covered if it lies in a passage of ``least`` bytes that also starts anywhere else, in
    the same text or another. With ``keep_first``, only later occurrences are covered, in order of
    the documents' ids, then of places. Texts are known by a 64-bit hash, so that copies are
    handled once; texts without anything to remove have no row. Spans may overlap. ``first_id`` is
    set where the spans hold for the document of that id only, as the others are its later copies
    and go as a whole; rows that repeat an id and its text count as one document for that.
    """
    reach, half = least - least // 2, least // 2
    texts = id_and_text(docs, id_col, text_col).select("id", F.xxhash64("text").alias("text_hash"), "text")
    found = written(anchor_rows(texts, least))
    # Most anchors occur once; what follows reads the others only.
    again = found.groupBy("anchor").agg(F.sum("n").alias("n_anchor")).where("n_anchor > 1").select("anchor")
    found = written(found.join(again, "anchor", "left_semi").groupBy("around", "anchor", "text_hash", "first", "last").agg(F.sum("n").alias("n"), F.min("id").alias("id")))
    place = F.struct("id", "text_hash", "first")
    surroundings = found.groupBy("anchor", "around").agg(F.sum("n").alias("n"), F.min(place).alias("place"))
    kinds = surroundings.groupBy("anchor").agg(F.count("*").alias("kinds"))
    counted = written(surroundings.join(kinds, "anchor"))

    whole = found.join(counted.where("n > 1").select("anchor", "around", "place"), ["anchor", "around"])
    if keep_first:
        # The first occurrence stays; of a run, what follows its first place goes.
        own = F.col("place") == place
        whole = whole.where(~own | (F.col("first") < F.col("last"))).withColumn("first", F.when(own, F.col("first") + reach + 1).otherwise(F.col("first")))
    covered = whole.select("text_hash", F.greatest(F.col("first") - reach, F.lit(0)).alias("start"), (F.col("last") + least).alias("end"))

    differing = counted.where("kinds > 1").select("anchor", "around", "kinds", F.col("place.id").alias("id"), F.col("place.text_hash").alias("text_hash"), F.col("place.first").alias("first"))
    wanted = differing.groupBy("text_hash", F.col("id").alias("of")).agg(F.collect_list(F.struct("anchor", "around", "kinds", "first")).alias("at"))
    pieces = texts.join(wanted, "text_hash").where(F.col("id").eqNullSafe(F.col("of"))).select("id", "text_hash", F.encode("text", "UTF-8").alias("text"), F.explode("at").alias("a"))
    cut = written(pieces.select(
        "a.anchor", "a.around", "a.kinds", "id", "text_hash", "a.first",
        F.expr(f"substring(text, greatest(a.first - {reach}, 0) + 1, least(a.first, {reach}))").alias("before"),
        F.expr(f"substring(text, a.first + {half} + 1, {reach})").alias("after"),
        F.when(F.col("a.kinds") > GROUP, F.expr(f"substring(text, a.first + 1, {half})")).alias("middle")))
    order = ["id", "text_hash", "first"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(table: pa.Table) -> pa.RecordBatch:
            # A row that repeats an id and its text gives the same surroundings again.
            table = table.take(pa.array(np.sort(np.unique(table["around"].to_numpy(), return_index=True)[1])))
            group = table["anchor"].to_numpy()
            rank = np.empty(len(group), np.int64)
            rank[table.select(order).add_column(0, "row", pa.array(np.arange(len(group)))).sort_by([(c, "ascending") for c in order])["row"].to_numpy()] = np.arange(len(group))
            low, high = repeated_windows(group, rank, [b[::-1] for b in table["before"].to_pylist()], table["after"].to_pylist(), least, keep_first)
            hit, first = np.flatnonzero(low <= high), table["first"].to_numpy()
            return pa.RecordBatch.from_arrays([table["text_hash"].combine_chunks().take(pa.array(hit)), pa.array((first[hit] - high[hit]).astype(np.int32)),
                                               pa.array((first[hit] - low[hit] + least).astype(np.int32))], ["text_hash", "start", "end"])

        rest = None
        for batch in batches:
            rest = pa.concat_tables([*([rest] if rest else []), pa.Table.from_batches([batch])])
            anchor = rest["anchor"].to_numpy()
            end = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0  # the last anchor may go on in the next batch
            if end:
                yield result(rest.slice(0, end))
                rest = rest.slice(end)
        if rest and len(rest):
            yield result(rest)

    compared = cut.where(F.col("kinds") <= GROUP).drop("middle", "kinds").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "text_hash long, start int, end int")

    windows = (
        cut.where(F.col("kinds") > GROUP)
        .select("id", "text_hash", "first", F.length("before").alias("back"), F.concat("before", "middle", "after").alias("text"))
        .withColumn("skip", F.explode(F.expr(f"case when length(text) >= {least} then sequence(0, length(text) - {least}) else array() end")))
        .select("id", "text_hash", (F.col("first") - F.col("back") + F.col("skip")).alias("start"), F.expr(f"md5(substring(text, skip + 1, {least}))").alias("window"))
        .distinct()
    )
    seen = windows.groupBy("window").agg(F.count("*").alias("n"), F.min(F.struct("id", "text_hash", "start")).alias("place")).where("n > 1")
    many = windows.join(seen, "window")
    if keep_first:
        many = many.where(F.struct("id", "text_hash", "start") != F.col("place"))
    many = many.groupBy("text_hash", "start").agg(F.lit(1)).select("text_hash", "start", (F.col("start") + least).alias("end"))
    spans = covered.union(compared).union(many).groupBy("text_hash").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    if not keep_first:
        return spans.withColumn("first_id", F.lit(None).cast(texts.schema["id"].dataType))
    copied = texts.where(F.octet_length("text") >= least).groupBy("text_hash").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    return spans.join(copied.drop("last_id"), "text_hash", "full")


def cut_out(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``kept`` (binary, the bytes outside the spans), ``n_removed`` and ``n_spans`` (runs of removed bytes).

    Bytes, as a span may begin or end within a character.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    whole, size = F.coalesce(F.col("id") != F.col("first_id"), F.lit(False)), F.octet_length("text")
    joined = texts.join(spans, "text_hash", "left").select(
        "id", "text", F.when(whole, F.array(F.lit(0))).otherwise(F.col("spans.start")).alias("starts"), F.when(whole, F.array(size)).otherwise(F.col("spans.end")).alias("ends"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            kept, removed, runs = [], [], []
            for text, starts, ends in zip(*(part.column(i).to_pylist() for i in (1, 2, 3))):
                data, pieces, at, n = text.encode(), [], 0, 0
                for start, end in sorted(zip(starts or (), ends or ())):
                    if start > at or not n:
                        pieces.append(data[at:start])
                        n += 1
                    at = max(at, end)
                pieces.append(data[at:])
                kept.append(b"".join(pieces))
                removed.append(len(data) - len(kept[-1]))
                runs.append(n)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], ["id", "kept", "n_removed", "n_spans"])

    return joined.mapInArrow(run, f"id {type_of(texts, 'id')}, kept binary, n_removed long, n_spans long").withColumnRenamed("id", id_col)
