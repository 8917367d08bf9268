"""Benchmark passages in training documents, found through spaced seeds.

A seed reads some words of a short window and ignores the others, so that a passage is
still found where words have been replaced. Seeds of the documents are joined with those
of the benchmark. Around each hit the passage is then laid over the document and their
equal words are counted, in every stretch of the passage, so that an excerpt is found too.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The words of a window that each seed reads. With one word in five replaced, at regular
#: distances or not, one of them still hits nearly every passage.
SEEDS = ((0, 1, 2, 3, 5), (0, 1, 3, 4, 6), (0, 2, 3, 5, 7))
#: Scripts that put no space between words; each of their characters counts as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
#: Texts without any such character needn't be searched for these scripts.
FIRST_UNSPACED = r"[\u0E00-\x{3FFFF}]"
#: The first test of a document's seed: a table of so many words of 64 bits, whatever the benchmark's size.
FILTER_WORDS = 1 << 16
#: How far a passage may be shifted by words that were put in or left out.
SHIFT = 8
#: Neighbouring words of an item that are judged together. Longer excerpts count, however long the item is.
STRETCH = 13


def words(text: str) -> Column:
    """Runs of letters and digits in lower case, as 64-bit hashes."""
    lower = F.lower(F.coalesce(F.col(text), F.lit("")))
    spaced = F.when(lower.rlike(FIRST_UNSPACED), F.regexp_replace(lower, f"([{UNSPACED}])", " $1 ")).otherwise(lower)
    found = F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")
    return F.transform(found, lambda word: F.xxhash64(word))


def seeds(masks: Sequence[tuple[int, ...]], words_col: str = "words", at: str = "at") -> list[Column]:
    """The hash of each mask's words from a position on, or null where its window reaches over the end."""
    read = lambda mask: F.xxhash64(F.lit(str(mask)), *(F.get(words_col, F.col(at) + k) for k in mask))
    return [F.when(F.col(at) + mask[-1] < F.size(words_col), read(mask)) for mask in masks]


def overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
             item_text: str = "text", least: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item or an excerpt: their id, ``text_hash``, ``item_id`` and ``share``.

    A document holds an excerpt where ``least`` of 13 neighbouring words of the item, or of all
    words of a shorter one, stand in it in their places, where up to eight words may have been put
    in or left out. ``share`` is the part of all the item's words that do. There is a row for
    each document row and item, so copies of a document are all reported. Items too short for a
    seed (under six words) are found where all their words follow each other. Documents are
    compared as they are, in whole; a null text and an item without words hold nothing.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).alias("item_id"), words(item_text).alias("item")).distinct()
    # Short items are read whole; documents are searched only for the lengths that there are.
    lengths = items.where(F.size("item").between(1, min(seed[-1] for seed in SEEDS))).select(F.size("item")).distinct().collect()
    short = [tuple(range(n)) for n, in sorted(lengths)]
    masks = [*SEEDS, *short]
    own = [*seeds(SEEDS, "item"), *(F.when(F.size("item") == len(mask), gram) for mask, gram in zip(short, seeds(short, "item")))]
    grams = (
        items.select("item_id", "item", F.posexplode("item").alias("at", "word"))
        .select("item_id", "at", F.explode(F.array(*own)).alias("gram")).where("gram is not null")
    )
    word, bit = (lambda gram: F.shiftrightunsigned(gram, 48).cast("int")), (lambda gram: F.shiftrightunsigned(gram, 42).bitwiseAND(F.lit(63)).cast("int"))
    bits = grams.groupBy(word(F.col("gram")).alias("id")).agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(gram, 42) & 63 as int))")).alias("bits"))
    known = (
        spark.range(FILTER_WORDS).join(bits, "id", "left")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))), lambda x: x["bits"]))
    ).scalar()

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"), words(text_col).alias("words"))
    at_words = texts.select("text_hash", "words", F.posexplode("words").alias("at", "word")).select("text_hash", "at", *(s.alias(f"gram{i}") for i, s in enumerate(seeds(masks))))
    possible = lambda gram: F.coalesce(F.getbit(F.get(known, word(gram)), bit(gram)) == 1, F.lit(False))
    names = [F.col(f"gram{i}") for i in range(len(masks))]
    hits = (
        at_words.where(reduce(lambda a, b: a | b, map(possible, names)))
        .select("text_hash", "at", F.explode(F.array(*names)).alias("gram"))
        .join(grams.withColumnRenamed("at", "item_at"), "gram")
        .select("text_hash", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
        .groupBy("text_hash", "item_id").agg(F.collect_set("shift").alias("shifts"))
    )
    laid = texts.join(hits, "text_hash").join(items, "item_id")
    near = F.transform("shifts", lambda shift: F.filter("shifts", lambda other: F.abs(other - shift) <= SHIFT))
    equal = F.transform(near, lambda shifts: F.transform(
        "item", lambda word, i: F.coalesce(F.exists(shifts, lambda shift: F.get("words", shift + i) == word), F.lit(False))))
    size = F.size("item")
    share = lambda flags, of: F.size(F.filter(flags, lambda x: x)) / of
    stretches = F.sequence(F.lit(1), F.greatest(size - STRETCH, F.lit(0)) + 1)
    excerpt = lambda flags: F.exists(stretches, lambda i: share(F.slice(flags, i, F.lit(STRETCH)), F.least(size, F.lit(STRETCH))) >= least)
    best = F.array_max(F.transform(equal, lambda flags: F.struct(((share(flags, size) >= least) | excerpt(flags)).alias("held"), share(flags, size).alias("share"))))
    return laid.select(F.col("id").alias(id_col), "text_hash", "item_id", best.alias("best")).where("best.held").select(id_col, "text_hash", "item_id", "best.share")
