"""Evaluation ticks and trailing-range aggregation on an epoch-aligned grid.

A trailing count at tick t covers (t − range, t]. Instead of copying every row
into each tick it reaches, rows are first counted per step bucket
(bucket b holds (b − step, b], the first tick at or after the row), with
map-side combining; each bucket row is then copied to the range/step ticks it
reaches. The copy therefore grows with (keys × buckets), not with the rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

US = 1_000_000


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def to_micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(round(t.timestamp() * US))


def ceil_to_step(us: Column, step_us: int) -> Column:
    """First multiple of ``step_us`` at or after ``us`` (epoch-aligned, integer arithmetic)."""
    return F.floor((us + F.lit(step_us - 1)) / F.lit(step_us)).cast("long") * F.lit(step_us)


def trailing_counts(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    range_s: int,
    step_s: int,
    start: dt.datetime,
    end: dt.datetime,
    count_name: str = "line_count",
) -> DataFrame:
    """Rows per key and tick t (every ``step_s``, epoch-aligned, start..end inclusive) in (t − range, t].

    Empty ranges give no row. ``range_s`` must be a multiple of ``step_s``. Times are compared as
    timestamps, which Parquet scans can skip by; of rows stored by ``day``, only the days that the
    ticks reach are read.
    """
    if range_s % step_s:
        raise ValueError("range must be a multiple of the step")
    step_us, range_us = step_s * US, range_s * US
    lo, hi = to_micros(start), to_micros(end)
    n_ticks = range_s // step_s
    us = micros(F.col(ts))
    after, until = from_micros(F.lit(lo - range_us)), from_micros(F.lit(hi))
    kept = df.where((F.col(ts) > after) & (F.col(ts) <= until))
    if "day" in df.columns:
        kept = kept.where(F.col("day").between(F.to_date(after), F.to_date(until)))
    buckets = kept.groupBy(*keys, ceil_to_step(us, step_us).alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    spread = buckets.select(*keys, "_n", F.explode(F.sequence(F.col("_b"), F.col("_b") + F.lit((n_ticks - 1) * step_us),
                                                              F.lit(step_us))).alias("_t"))
    spread = spread.where((F.col("_t") >= F.lit(lo)) & (F.col("_t") <= F.lit(hi)))
    return spread.groupBy(*keys, "_t").agg(F.sum("_n").cast("long").alias(count_name)).select(
        *keys, from_micros(F.col("_t")).alias("tick"), count_name
    )
