"""Ordered running state per key, split so one hot key never becomes one task.

Each row either adds its value to the running state or sets the state to its
value (a StatsD counter only adds; a gauge adds signed values and sets
unsigned ones). Rows are cut into (key, chunk) groups, chunk being a coarse
ordering bucket such as a minute of event time:

1. inside each (key, chunk) a running window gives the local state;
2. each chunk is summarised as one (has_set, end_value) row;
3. a running window over the (small) chunk table per key gives the state
   entering each chunk;
4. the entering state is joined back and combined with the local state.

Only step 1 moves the rows; the chunk table grows with keys × chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_state(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    value: str,
    is_set: Column | None = None,
    out: str = "state",
) -> DataFrame:
    """Add column ``out``: the state after each row, per ``keys`` in ``order``; starts from 0."""
    keys = list(keys)
    rows = df.withColumn("_chunk", chunk).withColumn(
        "_set", F.coalesce(is_set, F.lit(False)) if is_set is not None else F.lit(False)
    )
    ordered = [F.col(c) for c in order]
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(*ordered).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_seg", F.sum(F.col("_set").cast("int")).over(in_chunk))
    in_seg = Window.partitionBy(*keys, "_chunk", "_seg").orderBy(*ordered).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_local", F.sum(F.col(value)).over(in_seg))
    chunks = rows.groupBy(*keys, "_chunk").agg(
        F.max(F.col("_set").cast("int")).alias("_has_set"),
        F.max_by(F.col("_local"), F.struct(*ordered)).alias("_end_local"),
    )
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, 0)
    chunks = chunks.withColumn("_seg2", F.sum("_has_set").over(by_chunk))
    in_seg2 = Window.partitionBy(*keys, "_seg2").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, 0)
    chunks = chunks.withColumn("_end_state", F.sum("_end_local").over(in_seg2))
    chunks = chunks.withColumn(
        "_enter", F.coalesce(F.lag("_end_state").over(Window.partitionBy(*keys).orderBy("_chunk")), F.lit(0.0))
    ).select(*keys, "_chunk", "_enter")
    joined = rows.join(chunks, [*keys, "_chunk"], "inner")
    state = F.when(F.col("_seg") > 0, F.col("_local")).otherwise(F.col("_enter") + F.col("_local"))
    return joined.withColumn(out, state).drop("_chunk", "_set", "_seg", "_local", "_enter")


def compose_states(df: DataFrame, keys: Sequence[str], order: Sequence[str], has_set: str, value: str, out: str) -> DataFrame:
    """State after each row of an already-compact (has_set, value) sequence per key.

    For sequences whose length per key is bounded (one row per scrape or tick).
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    seg = df.withColumn("_seg", F.sum(F.col(has_set).cast("int")).over(w))
    w2 = Window.partitionBy(*keys, "_seg").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return seg.withColumn(out, F.sum(F.col(value)).over(w2)).drop("_seg")


def greatest_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column, value: str, out: str) -> DataFrame:
    """Add column ``out``: the greatest ``value`` of the rows before each row, per ``keys`` in ``order``.

    Null where there is none. ``chunk`` has to rise with ``order``; a task holds one chunk of one key.
    """
    keys = list(keys)
    rows = df.withColumn("_chunk", chunk)
    here = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy(*keys, "_chunk").agg(F.max(value).alias("_top")).select(*keys, "_chunk", F.max("_top").over(earlier).alias("_enter"))
    rows = rows.withColumn("_local", F.max(value).over(here)).join(chunks, [*keys, "_chunk"])
    return rows.withColumn(out, F.greatest("_local", "_enter")).drop("_chunk", "_local", "_enter")
