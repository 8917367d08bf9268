"""Service levels of scheduled runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.ticks import US, micros

FAILED_STATES = ("failed", "upstream_failed")


def missed_spells(misses: DataFrame) -> DataFrame:
    """Missed days of each DAG, and the most that follow one another."""
    dag = ["deployment", "dag_id"]
    # Days that follow one another give the same date once their number in order is taken away.
    spell = F.date_sub("run_date", F.row_number().over(Window.partitionBy(*dag).orderBy("run_date")))
    return misses.select(*dag, spell.alias("spell")).groupBy(*dag, "spell").agg(F.count(F.lit(1)).alias("days")).groupBy(*dag).agg(
        F.sum("days").alias("missed_days"), F.max("days").alias("longest_miss_days"))


def slo_report(runs: DataFrame, misses: DataFrame, first: dt.date, last: dt.date, slow_s: int = 300) -> DataFrame:
    """Outcomes and durations of each DAG's runs of the days from ``first`` to ``last``, and its missed deadlines.

    ``runs`` holds each run once; DAGs without a run in these days have a row too.
    """
    dag = ["deployment", "dag_id"]
    inside = F.coalesce(F.to_date("logical_date").between(F.lit(first), F.lit(last)), F.lit(False))
    success = inside & (F.col("state") == "success")
    lasted = F.when(success, micros(F.col("finished_at")) - micros(F.col("started_at")))
    found = runs.groupBy(*dag).agg(
        F.count_if(inside).alias("runs"), F.count_if(success).alias("successful_runs"), F.count_if(inside & F.col("state").isin(*FAILED_STATES)).alias("failed_runs"),
        (F.avg(lasted) / float(US)).alias("mean_duration_seconds"), F.count_if(lasted > slow_s * US).alias("slow_runs"))
    return found.join(missed_spells(misses), dag, "left").fillna(0, ["missed_days", "longest_miss_days"])
