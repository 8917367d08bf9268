"""Data-quality checks over the source, staging and mart tables.

A check returns its failing rows (or failing values) and passes when it returns
none. The suite runner fuses every test of one table into as few passes as
possible: all not-null and accepted-values tests of a table share one
aggregate, and each unique test is one grouped count with map-side combining.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted values of the coded source columns.
ACCEPTED_VALUES: dict[str, tuple[str, ...]] = {
    "category": ("dairy", "yogurt", "drinking_yogurt", "juice", "condensed_milk"),
    "region": ("HN", "HCM", "DN", "CT", "HP", "BD"),
    "store_type": ("supermarket", "convenience", "wet_market", "mini_mart"),
}


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per repeated non-null value, with its row count."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """One row per distinct non-null value outside ``values`` (exact match), with its count."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def check_expression(df: DataFrame, cond: Column) -> DataFrame:
    """Rows where ``cond`` is false; a null outcome passes."""
    return df.where(~F.coalesce(cond, F.lit(True)))


def find_unexpected_values(raw: DataFrame, accepted: Mapping[str, Sequence[str]] = ACCEPTED_VALUES) -> DataFrame:
    """All accepted-values failures of several columns in one scan and one grouped count."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                               (~F.col(c).isin(list(v))).alias("bad")) for c, v in accepted.items()])
    return (
        raw.select(F.inline(pairs))
        .where(F.col("value").isNotNull() & F.col("bad"))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def find_duplicate_ids(raw: DataFrame, key: str = "transaction_id", ignore: Sequence[str] = ("insert_time",)) -> DataFrame:
    """Ids held by several rows, and whether those rows conflict beyond ``ignore``.

    Only ids are shuffled to find the repeated ones, and then the rows of these are
    compared: they agree exactly when the smallest and the largest struct of their other
    columns are equal (struct ordering treats two nulls as equal), so no row set is ever
    collected per id.
    """
    others = [c for c in raw.columns if c != key and c not in ignore]
    payload = F.struct(*[F.col(c) for c in others])
    known = raw.where(F.col(key).isNotNull())
    repeated = known.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
    return (
        known.join(repeated, key)
        .groupBy(key, "row_count")
        .agg(F.min(payload).alias("_lo"), F.max(payload).alias("_hi"))
        .select(key, "row_count", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"))
    )


POSITIVE_CHECKS: tuple[tuple[str, str, str], ...] = (
    ("quantity_positive", "quantity", "> 0"),
    ("unit_price_positive", "unit_price", "> 0"),
    ("total_amount_positive", "total_amount", "> 0"),
    ("total_amount_non_negative", "total_amount", ">= 0"),
)


def check_positive_measures(raw: DataFrame) -> DataFrame:
    """Rows breaking a positivity check; ``failed`` names the checks in declared order."""
    failed = F.array_compact(F.array(*[
        F.when(~F.coalesce(F.expr(f"`{col}` {op}"), F.lit(True)), F.lit(name)) for name, col, op in POSITIVE_CHECKS
    ]))
    return (
        raw.select("transaction_id", "quantity", "unit_price", "total_amount", failed.alias("failed"))
        .where(F.size("failed") > 0)
    )


def _id_in_range(col: Column, prefix: str, digits: int, low: int, high: int) -> Column:
    num = F.regexp_extract(col, rf"^{prefix}([0-9]{{{digits}}})\z", 1)
    return col.rlike(rf"^{prefix}[0-9]{{{digits}}}\z") & num.try_cast("int").between(low, high)


# Rules the source documents but does not test, as (name, predicate over raw rows).
def documented_rules() -> list[tuple[str, Column]]:
    q, p, a = F.col("quantity"), F.col("unit_price"), F.col("total_amount")
    return [
        ("amount_matches", a == q.cast(T.DecimalType(15, 0)) * p),
        ("quantity_range", q.between(1, 5)),
        ("pos_id_range", _id_in_range(F.col("pos_id"), "POS_", 4, 1, 1000)),
        ("product_id_range", _id_in_range(F.col("product_id"), "SKU_", 3, 1, 12)),
    ]


def check_documented_rules(raw: DataFrame) -> DataFrame:
    """One row per documented rule with its failure count, from one fused aggregate."""
    rules = documented_rules()
    counts = raw.agg(*[F.count_if(~F.coalesce(pred, F.lit(True))).alias(name) for name, pred in rules])
    stacked = counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).cast("long").alias("failures")) for name, _ in rules
    ])))
    return stacked.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


@dataclass(frozen=True)
class ColumnTest:
    """One declared column test."""

    layer: str
    model: str
    column: str
    kind: str  # not_null | unique | accepted_values
    values: tuple[str, ...] = field(default=())


def tests_from_docs(rows: Iterable) -> list[ColumnTest]:
    """Expand declared-doc rows (model, layer, column_name, tests, accepted_values) into tests."""
    out = []
    for r in rows:
        for kind in r["tests"] or []:
            values = tuple(r["accepted_values"] or ()) if kind == "accepted_values" else ()
            out.append(ColumnTest(r["layer"], r["model"], r["column_name"], kind, values))
    return out


def run_tests(df: DataFrame, tests: Sequence[ColumnTest]) -> DataFrame:
    """Failure counts of several tests on one table, as (layer, model, column_name, test, failures).

    Not-null and accepted-values tests run in one aggregate; each unique test is a
    grouped count of repeated values.
    """
    pieces: list[DataFrame] = []
    fused = [t for t in tests if t.kind in ("not_null", "accepted_values")]
    if fused:
        aggs = []
        for i, t in enumerate(fused):
            c = F.col(t.column)
            if t.kind == "not_null":
                aggs.append(F.count_if(c.isNull()).alias(f"_t{i}"))
            else:
                aggs.append(F.count_distinct(F.when(c.isNotNull() & ~c.isin(list(t.values)), c)).alias(f"_t{i}"))
        row = df.agg(*aggs)
        pieces.append(row.select(F.inline(F.array(*[
            F.struct(F.lit(t.layer).alias("layer"), F.lit(t.model).alias("model"), F.lit(t.column).alias("column_name"),
                     F.lit(t.kind).alias("test"), F.col(f"_t{i}").cast("long").alias("failures"))
            for i, t in enumerate(fused)
        ]))))
    for t in tests:
        if t.kind == "unique":
            n = check_unique(df, t.column).agg(F.count(F.lit(1)).alias("failures"))
            pieces.append(n.select(F.lit(t.layer).alias("layer"), F.lit(t.model).alias("model"),
                                   F.lit(t.column).alias("column_name"), F.lit(t.kind).alias("test"),
                                   F.col("failures").cast("long")))
        elif t.kind not in ("not_null", "accepted_values"):
            raise ValueError(f"unknown test kind {t.kind!r}")
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
