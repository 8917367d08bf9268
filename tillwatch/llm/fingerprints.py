"""Document fingerprints that can be added and subtracted.

Every paragraph is hashed into a wide vector, and a document's fingerprint is the sum of
its paragraphs' vectors, each entry modulo a power of two. The order of paragraphs makes
no difference, and a paragraph can be put in or taken out of a fingerprint without
reading the document again. Entries of the first kind tell documents apart; those of the
second kind count hash bits of the paragraphs' clauses, so that fingerprints of similar
documents are alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 32-bit sums of paragraph hashes; different paragraphs give the same eight by chance once in 2^256.
EXACT = 8
#: Sums of two counters each, of 30 bits. A bit between them is free, so that none runs into the next.
COUNTERS = 30
_ONES = 1 | 1 << 31
_KEEP = _ONES * (2**30 - 1)
_LOW32 = 2**32 - 1
_BOUNDS = [_LOW32] * EXACT + [_KEEP] * COUNTERS + [2**62 - 1]


def fingerprints(docs: DataFrame, id_cols: list[str], text_col: str = "text") -> DataFrame:
    """``fingerprint`` of every document, beside the columns that name it.

    It is an array of longs: the exact sums, the counters, and how many clauses there are. Rows that
    agree in ``id_cols`` are one document: their paragraphs count together. A null text is one empty
    paragraph. Sums are combined before the shuffle, however many paragraphs a document has.
    """
    paragraphs = docs.select(*id_cols, F.explode(F.split(F.coalesce(text_col, F.lit("")), "\n")).alias("_paragraph"))
    clauses = paragraphs.select(*id_cols, "_paragraph", F.posexplode(F.split("_paragraph", r"[^\p{L}\p{N}\s]+\s*")).alias("_at", "_clause"))
    # A paragraph's own hashes count at its first clause.
    hashes = [F.when(F.col("_at") == 0, F.xxhash64(F.lit(i), "_paragraph")).otherwise(0).alias(f"_h{i}") for i in range(EXACT // 2)]
    rows = clauses.select(*id_cols, *hashes, F.when(F.col("_clause") != "", F.xxhash64("_clause")).alias("_c"))
    exact = [F.sum(F.shiftrightunsigned(f"_h{i // 2}", 32 * (i % 2)).bitwiseAND(F.lit(_LOW32))) for i in range(EXACT)]
    counters = [F.coalesce(F.sum(F.shiftrightunsigned("_c", i).bitwiseAND(F.lit(_ONES))), F.lit(0)) for i in range(COUNTERS)]
    sums = [total.bitwiseAND(F.lit(bound)) for total, bound in zip([*exact, *counters, F.count("_c")], _BOUNDS)]
    return rows.groupBy(*id_cols).agg(F.array(*sums).alias("fingerprint"))


def combined(one: Column, other: Column) -> Column:
    """The fingerprint of two documents' paragraphs together."""
    return F.array(*((F.get(one, F.lit(i)) + F.get(other, F.lit(i))).bitwiseAND(F.lit(bound)) for i, bound in enumerate(_BOUNDS)))


def without(one: Column, other: Column) -> Column:
    """The fingerprint of what is left of a document when the paragraphs of ``other`` are taken out."""
    borrowed = [2**32] * EXACT + [_ONES << 30] * COUNTERS + [0]
    return F.array(*((F.get(one, F.lit(i)) + F.lit(b) - F.get(other, F.lit(i))).bitwiseAND(F.lit(bound)) for i, (b, bound) in enumerate(zip(borrowed, _BOUNDS))))


def printed(fingerprint: Column) -> Column:
    """A fingerprint as lower-case hex digits, 16 for each entry."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(one: Column, other: Column) -> Column:
    """How much two fingerprints have in common, from 0 to 1: the cosine of their counters, 0 at least.

    It estimates the share of common clauses; that of equal fingerprints is 1.
    """
    def counts(fingerprint: Column) -> Column:
        counter = lambda place: F.transform(F.slice(fingerprint, EXACT + 1, COUNTERS), lambda x: 2.0 * F.shiftright(x, place).bitwiseAND(F.lit(2**30 - 1)) - F.get(fingerprint, F.lit(EXACT + COUNTERS)))
        return F.concat(counter(0), counter(31))

    def product(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    a, b = counts(one), counts(other)
    cosine = product(a, b) / F.greatest(F.sqrt(product(a, a) * product(b, b)), F.lit(1e-9))
    return F.when(one == other, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))
