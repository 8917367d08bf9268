"""Loading till rows into the source table: typing text batches, constraints, repairs.

Parquet tables have no ``CHECK``, key or ``NOT NULL`` enforcement, so these
operators do that work as DataFrame passes that run before (or instead of) an
append.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwatch.sources.schemas import POS_COLUMNS

DEFAULT_LOAD_TIME = dt.datetime(2026, 12, 1, 7, 0, 0, tzinfo=dt.timezone.utc)

# Character limits of the source table's text columns.
LENGTH_LIMITS: dict[str, int] = {
    "transaction_id": 36,
    "pos_id": 10,
    "product_id": 10,
    "product_name": 100,
    "category": 30,
    "region": 5,
    "store_type": 20,
}

CHECKED_POSITIVE = ("quantity", "unit_price", "total_amount")

_WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0+)?\z"
_MONEY_NUMBER = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"
_ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _trimmed(col: str) -> Column:
    t = F.regexp_replace(F.col(col), r"(?U)^\s+|\s+\z", "")
    return F.when(t == "", F.lit(None)).otherwise(t)


def _to_quantity(text: Column) -> Column:
    whole = F.regexp_replace(text, r"\.0+$", "")
    return F.when(text.rlike(_WHOLE_NUMBER), whole.try_cast(T.ShortType()))


def _to_money(text: Column) -> Column:
    return F.when(text.rlike(_MONEY_NUMBER), text.try_cast(T.DecimalType(15, 2)))


def _to_instant(text: Column) -> Column:
    with_seconds = F.regexp_replace(text, "(T[0-9]{2}:[0-9]{2})([Z+-])", "$1:00$2")
    return F.when(text.rlike(_ISO_INSTANT), with_seconds.try_cast(T.TimestampType()))


def conform_arrivals(batch: DataFrame, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Type an all-text landing batch to the source contract and list fields that do not convert.

    Numbers are trimmed; empty means null; only plain decimals convert (quantity
    when whole and within smallint, money with at most 2 decimals and 13 integer
    digits); timestamps only as ISO 8601 instants with ``Z`` or an offset.
    """
    q, p, a, ts = _trimmed("quantity"), _trimmed("unit_price"), _trimmed("total_amount"), F.col("timestamp")
    parsed = {
        "quantity": (q, _to_quantity(q)),
        "unit_price": (p, _to_money(p)),
        "total_amount": (a, _to_money(a)),
        "timestamp": (ts, _to_instant(ts)),
    }
    errors = F.array_compact(F.array(*[
        F.when(text.isNotNull() & value.isNull(), F.lit(name)) for name, (text, value) in parsed.items()
    ]))
    return batch.select(
        "arrival_seq",
        "transaction_id", "pos_id", "product_id", "product_name", "category",
        parsed["quantity"][1].alias("quantity"),
        parsed["unit_price"][1].alias("unit_price"),
        parsed["total_amount"][1].alias("total_amount"),
        "region", "store_type",
        parsed["timestamp"][1].alias("timestamp"),
        F.lit(load_time).cast(T.TimestampType()).alias("insert_time"),
        errors.alias("conform_errors"),
    )


def backfill_total_amount(raw: DataFrame) -> DataFrame:
    """Where total_amount is 0, set it to quantity × unit_price; everything else unchanged."""
    product = (F.col("quantity").cast(T.DecimalType(5, 0)) * F.col("unit_price")).cast(T.DecimalType(15, 2))
    fixed = F.when(F.col("total_amount") == 0, product).otherwise(F.col("total_amount"))
    return raw.select(*[fixed.alias(c) if c == "total_amount" else F.col(c) for c in POS_COLUMNS])


def constraint_reasons(df: DataFrame, dup_flag: Column) -> Column:
    """Sorted array of violated constraints for one row (empty when the row is clean)."""
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in POS_COLUMNS if c != "insert_time"]
    reasons.append(F.when(dup_flag, F.lit("duplicate_key")))
    reasons += [F.when(F.char_length(F.col(c)) > n, F.lit(f"too_long:{c}")) for c, n in LENGTH_LIMITS.items()]
    reasons += [F.when(F.col(c) <= 0, F.lit(f"check:{c}")) for c in CHECKED_POSITIVE]
    return F.array_sort(F.array_compact(F.array(*reasons)))


def tag_constraint_violations(raw: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Every input row with its sorted ``reasons``.

    Repeated keys are found with a map-side-combined count per key and joined
    back; rows with a null key skip the join (they cannot repeat), so a null key
    never becomes one hot join partition.
    """
    repeated = (
        raw.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        .where("_n > 1").select(key, F.lit(True).alias("_dup"))
    )
    keyed = raw.where(F.col(key).isNotNull()).join(repeated, key, "left")
    nulls = raw.where(F.col(key).isNull()).withColumn("_dup", F.lit(False))
    both = keyed.select(*raw.columns, "_dup").unionByName(nulls.select(*raw.columns, "_dup"))
    return both.withColumn("reasons", constraint_reasons(both, F.coalesce(F.col("_dup"), F.lit(False)))).drop("_dup")


def enforce_constraints(raw: DataFrame) -> DataFrame:
    """Violating rows only: transaction_id, pos_id, insert_time and their reasons."""
    tagged = tag_constraint_violations(raw)
    return tagged.where(F.size("reasons") > 0).select("transaction_id", "pos_id", "insert_time", "reasons")
