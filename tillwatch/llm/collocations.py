"""Phrases whose words belong together, counted over a corpus that repeats itself.

The text is parsed into chunks that its own content delimits: wherever a hash of the next
few words has a certain value, a chunk starts, and the one before ends with those words.
Repeated passages thus give the same chunks wherever they stand. The distinct chunks form a
dictionary with the number of times that each occurs, and phrases are counted in it only,
with these numbers as weights. A phrase belongs to the chunk in which it starts; as chunks
overlap by as many words as a phrase can reach over the border, each is counted once.

Most phrases are rare. So hashes are counted first, phrases of one word before longer ones: a
phrase can only be frequent if both phrases that are one word shorter are. The phrases
themselves are then counted for the hashes that occur often enough.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillwatch.llm.repeats import Hashes
from tillwatch.llm.rows import parts, written

#: What ends a piece of text, over which no phrase reaches.
BREAKS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + BREAKS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(BREAKS))
#: One in so many words starts a chunk.
CHUNK = 64
#: Bytes of chunks that are counted at a time, before Spark adds up.
BLOCK = 8 << 20
#: Bits that tell which phrases may be frequent, as 64-bit words. Two phrases can share a bit, which costs time only.
FILTER_WORDS = 1 << 20
UNKNOWN = "und"


def plain(text: str) -> bytes:
    """A text in lower case, with one space between words and one line end between pieces."""
    pieces = (b" ".join(piece.split(b" ")) if b"  " not in piece else b" ".join(filter(None, piece.split(b" "))) for piece in text.encode().translate(PLAIN).split(b"\n"))
    return b"\n".join(filter(None, (piece.strip(b" ") for piece in pieces)))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a plain text start and end."""
    ends = np.append(np.flatnonzero((data == 32) | (data == 10)), len(data))
    return np.concatenate([[0], ends[:-1] + 1]), ends


def chunks(text: bytes, overlap: int, every: int) -> Iterator[tuple[bytes, int]]:
    """The chunks of a plain text, and how many words of each are its own: all but those that the next one starts with."""
    if not text:
        return
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_bounds(data)
    n = len(starts)
    seen = Hashes(data).of(starts[: max(0, n - overlap + 1)], ends[overlap - 1 :])
    cuts = np.flatnonzero(seen % np.uint64(every) == 0)
    cuts = [0, *cuts[cuts > 0].tolist(), n]
    for first, following in zip(cuts, cuts[1:]):
        yield text[starts[first] : ends[min(following + overlap, n) - 1]], following - first


def dictionary(docs: DataFrame, longest: int, chunk: int, text_col: str, lang_col: str) -> DataFrame:
    """Distinct chunks of each language: lang, chunk, own (words), times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            found = [(row, *found) for row, text in enumerate(part.column(1).to_pylist()) for found in chunks(plain(text), longest - 1, chunk)]
            rows, texts, own = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows, pa.int64())), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(own, pa.int32())], ["lang", "chunk", "own"])

    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "lang string, chunk string, own int").groupBy("lang", "chunk", "own").agg(F.count("*").alias("times"))


class Block:
    """Some chunks (text, own words, times) of one language, to count phrases in."""

    def __init__(self, lang: str, rows: list[tuple[str, int, int]]):
        texts = [chunk.encode() for chunk, _, _ in rows]
        self.text = b"\n".join(texts)
        data = np.frombuffer(self.text, np.uint8)
        self.starts, self.ends = word_bounds(data)
        self.hashes, self.salt = Hashes(data), np.uint64(zlib.crc32(lang.encode()) << 17)
        lengths, own, times = (np.fromiter(column, np.int64, len(rows)) for column in (map(len, texts), *list(zip(*rows))[1:]))
        first = np.searchsorted(self.starts, np.cumsum(lengths + 1) - lengths - 1)
        words = np.diff(np.append(first, len(self.starts)))
        #: How often a phrase that starts with each word counts: not at all if it is the next chunk's.
        self.times = np.repeat(times, words) * (np.arange(len(self.starts)) - np.repeat(first, words) < np.repeat(own, words))
        self.piece = np.concatenate([[0], np.cumsum(data[self.starts[1:] - 1] == 10)])

    def hash(self, at: np.ndarray, size: int) -> np.ndarray:
        return self.hashes.of(self.starts[at], self.ends[at + size - 1]) + self.salt

    def phrases(self, size: int, known: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct phrases of ``size`` words that may be frequent: where one of each starts, their hashes and counts."""
        n = len(self.starts) - size + 1
        at = np.flatnonzero((self.piece[:n] == self.piece[size - 1 :]) & (self.times[:n] > 0)) if n > 0 else np.zeros(0, np.int64)
        for part, skip in ((size, 0),) if size in known else ((size - 1, 0), (size - 1, 1)):
            if part in known:
                place = (self.hash(at + skip, part) % np.uint64(64 * FILTER_WORDS)).astype(np.int64)
                at = at[(known[part][place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1)).astype(bool)]
        value = self.hash(at, size)
        order = np.argsort(value)
        at, value = at[order], value[order]
        new = np.flatnonzero(np.append(True, value[1:] != value[:-1])[: len(value)])
        return at[new], value[new], np.add.reduceat(self.times[at], new) if len(new) else np.zeros(0, np.int64)

    def read(self, at: np.ndarray, size: int) -> list[bytes]:
        return [self.text[a:b] for a, b in zip(self.starts[at].tolist(), self.ends[at + size - 1].tolist())]


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Block]]:
    """The chunks of a task by language, some megabytes at a time."""
    waiting: dict[str, list] = {}
    held = 0
    for batch in batches:
        for lang, *row in zip(*(column.to_pylist() for column in batch.columns)):
            waiting.setdefault(lang, []).append(row)
            held += len(row[0])
            if held >= BLOCK:
                yield from ((lang, Block(lang, rows)) for lang, rows in waiting.items())
                waiting, held = {}, 0
    yield from ((lang, Block(lang, rows)) for lang, rows in waiting.items())


def maybe_frequent(entries: DataFrame, size: int, least: int, known: Broadcast) -> np.ndarray:
    """A bit for the hash of each phrase of ``size`` words that occurs ``least`` times.

    Only hashes and counts are shuffled. Spark combines the bits, so the driver gets a table of fixed size at most.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in blocks(batches):
            _, hashes, n = block.phrases(size, known.value)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["hash", "n"])

    often = entries.mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    word = F.shiftright(F.col("hash").bitwiseAND(F.lit(64 * FILTER_WORDS - 1)), 6).alias("word")
    bits = often.groupBy(word).agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toArrow()
    found = np.zeros(FILTER_WORDS, np.uint64)
    found[bits["word"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return found


def frequent_phrases(entries: DataFrame, longest: int, least: int) -> DataFrame:
    """lang, phrase, size and f of all phrases up to ``longest`` words that occur ``least`` times."""
    context = entries.sparkSession.sparkContext
    entries = entries.select("lang", "chunk", "own", "times")
    known: dict[int, np.ndarray] = {}
    for size in range(1, longest):
        known = known | {size: maybe_frequent(entries, size, least, context.broadcast(known))}
    shared = context.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in blocks(batches):
            for size in range(1, longest + 1):
                at, _, n = block.phrases(size, shared.value)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(block.read(at, size), pa.binary()).cast(pa.string()), pa.array([size] * len(n), pa.int32()), pa.array(n)],
                                                 ["lang", "phrase", "size", "n"])

    found = entries.mapInArrow(run, "lang string, phrase string, size int, n long")
    return written(found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("f")).where(F.col("f") >= least))


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, most: int = 2000, share: int = 100, chunk: int = CHUNK, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The phrases of each language whose words attract each other most: lang, rank, phrase, a, l, r, n, score.

    A phrase has two to ``longest`` words within a piece of text and occurs ``a`` times, ``least`` or
    more. Cut in two, its parts occur ``l`` and ``r`` times, and its score is 1000 a n / (l r), rounded
    down, at the cut where that is least (the first of these); ``n`` counts all words of the language. A phrase is left
    out if a longer one around it occurs at least ``share`` percent as often. The ``most`` best by
    score, then count, then in the order of their bytes, are ranked. A null text is empty, a null
    language ``und``. ``chunk`` is how many words a chunk has on average; it doesn't change the result.
    """
    entries = written(dictionary(docs, longest, chunk, text_col, lang_col))
    totals = entries.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    found = frequent_phrases(entries, longest, least)
    part = lambda name, count: found.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    words = lambda phrase, n: F.expr(f"substring_index({phrase}, ' ', {n})")

    candidates = found.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"))
    cuts = (
        candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
        .withColumn("left", words("phrase", "k")).withColumn("right", words("phrase", "k - size"))
        .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
        .withColumn("score", F.expr("1000 * cast(a as decimal(18, 0)) * cast(n as decimal(16, 0)) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"))
    )
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = candidates.where("size > 2").select("lang", F.explode(F.array(words("phrase", "size - 1"), words("phrase", "1 - size"))).alias("phrase"), "a")
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
