"""Spelling variants: words one letter apart, each with the common form that it stands for.

Two words that differ by one inserted, deleted or replaced letter have nearly the same
letters. Seen as a set of letters with their numbers, a replacement changes at most two
entries and an insertion one. So the alphabet is cut into parts, and a word is known by
the letters it has in all parts but two (or one): whatever the change was, at least one
choice of parts is untouched by it, and there the two words agree. A change also leaves
one half of the word as it is, which joins the key. Words that meet are then compared.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.rows import written

#: A run of letters, the accented ones of Latin-1 among them.
RUN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = UPPER + LOWER + "".join(map(chr, range(0xC0, 0x100)))


def word_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows once for each run of letters in their text, with the run in ``word``; A-Z become lower case.

    A null text has none. Other columns stay, but for the text.
    """
    others = [F.col(f"`{name}`") for name in docs.columns if name not in (text_col, "word")]
    runs = docs.select(*others, F.explode(F.regexp_extract_all(text_col, F.lit(RUN), F.lit(0))).alias("word"))
    ascii_only = F.octet_length("word") == F.length("word")
    return runs.withColumn("word", F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER)))


def signatures(letters: Column, length: Column, word: str, parts: int, changed: int) -> Column:
    """Keys of a word whose shorter partner has ``length`` letters; words within ``changed`` entries share one.

    ``letters`` are the word's own in order. Each key leaves out the letters of ``changed`` parts of
    the alphabet and holds the first or the last half of the word.
    """
    half = F.floor(length / 2).cast("int")
    halves = F.substring(word, F.lit(1), half), F.substring(word, half - length, length)
    keys = []
    for left_out in combinations(range(parts), changed):
        rest = F.translate(letters, "".join(x for x in LETTERS if ord(x) % parts in left_out), "")
        keys += [F.xxhash64(F.lit(repr((left_out, i))), length, rest, part) for i, part in enumerate(halves)]
    return F.array(*keys)


def near_words(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Pairs ``a``, ``b`` of distinct words that differ by exactly one letter, each pair in both orders.

    Words that share a key are compared inside the join, which gives only the pairs that are near.
    """
    known = words.select(F.col(word_col).alias("w")).withColumn("letters", F.array_join(F.array_sort(F.split("w", "")), "")).withColumn("size", F.length("w"))
    keyed = lambda length, parts, changed, name: known.select(F.explode(signatures(F.col("letters"), length, "w", parts, changed)).alias("key"), F.col("w").alias(name))
    apart = F.levenshtein("a", "b", 1) == 1
    replaced = keyed(F.col("size"), 4, 2, "a").join(keyed(F.col("size"), 4, 2, "b"), "key").where((F.col("a") < F.col("b")) & (F.length("a") == F.length("b")) & apart)
    longer = keyed(F.col("size"), 3, 1, "a").join(keyed(F.col("size") - 1, 3, 1, "b"), "key").where((F.length("a") < F.length("b")) & apart)
    pairs = replaced.select("a", "b").union(longer.select("a", "b")).distinct()
    return pairs.union(pairs.select("b", "a"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain that leads from a word to its form, the form's form and so on.

    ``forms`` holds ``word`` and ``form`` without nulls or circles. Chains halve in each round.
    """
    at = written(forms.select("word", F.col("form").alias("root")))
    while True:
        on = at.select(F.col("word").alias("root"), F.col("root").alias("further"))
        after = written(at.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if after.where("moved").isEmpty():
            return after.drop("moved")
        at = after.drop("moved")


def spelling_variants(occurrences: DataFrame, word_col: str = "word", least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Every word of enough letters and occurrences: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``occurrences`` has a row for each time that a word occurs; null words don't count. A word's
    ``form`` is the commonest of the words one letter apart (of equals the first in code-point
    order), if it occurs at least ``times`` as often; else it is null. ``root`` is where forms of
    forms lead, the word itself if it has none. ``n_near`` counts the words one letter apart.
    """
    counts = written(
        occurrences.select(F.col(word_col).alias("word")).where(F.length("word") >= least_length)
        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    near = near_words(counts).join(counts.select(F.col("word").alias("b"), "n"), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "b")).alias("best"))
    found = written(
        counts.join(best, "word", "left").withColumn("form_n", F.when(-F.col("best.less") >= times * F.col("n"), -F.col("best.less")))
        .select("word", F.when(F.col("form_n").isNotNull(), F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
    return found.join(roots(found.where("form is not null")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
