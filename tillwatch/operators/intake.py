"""What became of the metric lines that each exporter received, and what tasks they tell of."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.scan import greatest_before
from tillwatch.functions.ticks import US, micros
from tillwatch.operators import statsd

#: Lines in receive order that one task looks at together.
CHUNK_LINES = 1_000_000
ALLOWED_DELAY_S = 300
SLOW_RUN_S = 300


def line_counts(parsed: DataFrame) -> DataFrame:
    """Lines of each exporter, with those that are malformed and those that no mapping rule takes."""
    unmapped = ~F.col("malformed") & ~statsd.is_mapped(F.col("name"))
    return parsed.groupBy("exporter").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("malformed")).alias("malformed_lines"), F.count_if(unmapped).alias("unmapped_lines"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Lines of each exporter that it had received before with the same time and text."""
    return lines.groupBy("exporter", "ts", "line").agg((F.count(F.lit(1)) - 1).alias("again")).groupBy("exporter").agg(F.sum("again").alias("repeated_lines"))


def delays(lines: DataFrame, allowed_s: int = ALLOWED_DELAY_S, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """How far lines of each exporter lag behind the newest time that it had received before them."""
    timed = lines.select("exporter", "seq", micros(F.col("ts")).alias("us"))
    timed = greatest_before(timed, ["exporter"], ["seq"], F.floor(F.col("seq") / chunk_lines), "us", "newest")
    delay = F.greatest(F.coalesce(F.col("newest") - F.col("us"), F.lit(0)), F.lit(0))
    return timed.select("exporter", delay.alias("delay")).groupBy("exporter").agg(
        F.count_if(F.col("delay") > 0).alias("late_lines"), F.count_if(F.col("delay") > allowed_s * US).alias("too_late_lines"),
        (F.max("delay") / float(US)).alias("max_delay_seconds"))


def audit(lines: DataFrame) -> DataFrame:
    """One row for each exporter: malformed, unmapped, repeated and late lines."""
    counts = line_counts(statsd.parse_lines(lines))
    return counts.join(repeated_lines(lines), "exporter").join(delays(lines), "exporter")


def task_health(mapped: DataFrame) -> DataFrame:
    """Each task's share of its DAG's time and its failure rate, by exporter.

    Lines are summed by task before anything moves; shares are then taken over these sums.
    """
    metric, kind = F.col("metric"), F.col("metric_type")
    run = (metric == "airflow_dagrun_duration_success") & (kind == "ms")
    task = (metric == "airflow_task_duration") & (kind == "ms")
    finish = (metric == "airflow_ti_finish") & (kind == "c")
    seconds, weight = F.col("value") / 1000.0 / F.col("sample_rate"), 1.0 / F.col("sample_rate")
    finishes = F.col("value") / F.col("sample_rate")
    total = lambda which, what: F.coalesce(F.sum(F.when(which, what)), F.lit(0.0))
    sums = mapped.where(run | task | finish).groupBy("exporter", F.col("labels")["dag_id"].alias("dag_id"), F.col("labels")["task_id"].alias("task_id")).agg(
        F.sum(F.when(run, seconds)).alias("run_seconds"), F.sum(F.when(run, weight)).alias("runs"), total(task, seconds).alias("task_seconds"),
        total(finish, finishes).alias("finished"), total(finish & (F.col("labels")["state"] == "failed"), finishes).alias("failed"))
    dag = Window.partitionBy("exporter", "dag_id")
    sums = sums.withColumn("mean_run_seconds", F.sum("run_seconds").over(dag) / F.sum("runs").over(dag)).withColumn("dag_seconds", F.sum("task_seconds").over(dag))
    percent = lambda part, whole: F.when(F.col(whole) != 0, F.col(part) * 100 / F.col(whole))
    return sums.where("task_id is not null").select(
        "exporter", "dag_id", "task_id", "mean_run_seconds", F.coalesce(F.col("mean_run_seconds") > SLOW_RUN_S, F.lit(False)).alias("slow"), "task_seconds",
        percent("task_seconds", "dag_seconds").alias("share_pct"), "finished", "failed", percent("failed", "finished").alias("failure_pct"))
