"""Metric jobs: StatsD parsing and mapping, series state, scrape samples and range queries.

Range queries default to the rule group's settings: 30 s evaluation ticks over
2026-11-30 06:00–18:00 UTC, a 5-minute lookback, and 5- or 15-minute ranges.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators import intake
from tillwatch.operators import samples as S
from tillwatch.operators import statsd
from tillwatch.session import shared_dir, work_dir
from tillwatch.sources.tables import read_table

UTC = dt.timezone.utc
EVAL_START = dt.datetime(2026, 11, 30, 6, 0, tzinfo=UTC)
EVAL_END = dt.datetime(2026, 11, 30, 18, 0, tzinfo=UTC)
EVAL_STEP_S = 30
LOOKBACK_S = 300
RETENTION_NOW = dt.datetime(2026, 12, 15, 12, 0, tzinfo=UTC)
RETENTION_KEEP = dt.timedelta(days=15)

SAMPLE_COLUMNS = ["metric", "labels", "ts", "value"]


def parsed(spark: SparkSession, root: str) -> DataFrame:
    return statsd.parse_lines(read_table(spark, root, "statsd_lines"))


def mapped(spark: SparkSession, root: str) -> DataFrame:
    return statsd.map_metrics(parsed(spark, root))


def count_lines(spark: SparkSession, root: str, location: str | None) -> None:
    """Write each exporter's number of malformed and unmapped lines to ``line_counts`` under ``location``."""
    intake.line_counts(parsed(spark, root)).write.mode("overwrite").parquet(f"{location or work_dir(spark, 'metrics')}/line_counts")


def parse_statsd_lines(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Every line with its fields, malformed ones marked and, by exporter, counted."""
    count_lines(spark, root, location)
    return parsed(spark, root)


def map_statsd_metrics(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Well-formed lines under their mapped names; those that no rule takes are counted by exporter."""
    count_lines(spark, root, location)
    return mapped(spark, root).drop("signed")


def exporter_intake_audit(spark: SparkSession, root: str) -> DataFrame:
    """Malformed, unmapped, repeated and late lines of each exporter."""
    return intake.audit(read_table(spark, root, "statsd_lines"))


def task_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Which tasks make a DAG slow or fail."""
    return intake.task_health(mapped(spark, root))


def counter_series(spark: SparkSession, root: str) -> DataFrame:
    return statsd.counter_series(mapped(spark, root))


def gauge_series(spark: SparkSession, root: str) -> DataFrame:
    return statsd.gauge_series(mapped(spark, root))


def histogram_series(spark: SparkSession, root: str) -> DataFrame:
    return statsd.histogram_series(mapped(spark, root))


def target_up(spark: SparkSession, root: str) -> DataFrame:
    return S.target_up(read_table(spark, root, "scrapes"))


def grid_and_changes(spark: SparkSession, root: str, only_metrics: Sequence[str] | None = None, with_gauges: bool = True):
    """Numbered successful scrapes and the sparse series changes (optionally for some metrics only)."""
    shared_dir(spark)
    grid = S.scrape_grid(S.successful_scrapes(read_table(spark, root, "scrapes"))).checkpoint(eager=True)
    # A line can be a dozen events, so lines find their scrapes before they are expanded.
    lines = S.assign_next_scrape(statsd.map_metrics(parsed(spark, root), statsd.rules_for(only_metrics)), grid)
    return grid, S.series_changes(statsd.metric_events(lines, only_metrics, carried=("scrape_ts", "k", "chunk")), with_gauges)


def samples(spark: SparkSession, root: str, only_metrics: Sequence[str] | None = None, since: dt.datetime | None = None) -> DataFrame:
    """Labelled samples at every successful exporter scrape, or at those from ``since`` on (internal columns included)."""
    grid, changes = grid_and_changes(spark, root, only_metrics)
    return S.dense_samples(changes, grid, since)


def new_sample_store(spark: SparkSession, location: str | None) -> str:
    """The name for a table of samples, in a new database that keeps its files under ``location``."""
    name = f"metrics_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location or work_dir(spark, 'metrics')}/{name}'")
    return f"{name}.samples"


def metrics_from_statsd(spark: SparkSession, root: str) -> DataFrame:
    """The samples of every scrape. ``keep_samples`` stores them."""
    return samples(spark, root).select(*SAMPLE_COLUMNS)


def keep_samples(spark: SparkSession, root: str, table: str | None = None, location: str | None = None, now: dt.datetime = EVAL_END) -> DataFrame:
    """Store the samples of every scrape by day, remove what is too old at ``now``, and return the rest.

    Samples are appended to ``table``, or to a new one. Lines that gave none are counted.
    """
    count_lines(spark, root, location)
    table = table or new_sample_store(spark, location)
    store_samples(metrics_from_statsd(spark, root), table)
    apply_retention(spark, table, now)
    return spark.table(table).select(*SAMPLE_COLUMNS)


def latest_samples(spark: SparkSession, root: str, only_metrics: Sequence[str] | None = None) -> DataFrame:
    grid, changes = grid_and_changes(spark, root, only_metrics)
    return S.latest_at_ticks(changes, grid, LOOKBACK_S, EVAL_STEP_S, EVAL_START, EVAL_END)


def latest_sample_at_ticks(spark: SparkSession, root: str) -> DataFrame:
    return latest_samples(spark, root).select("metric", "labels", "tick", "value")


def increases(spark: SparkSession, root: str, range_s: int, only_metrics: Sequence[str] | None = None) -> DataFrame:
    grid, changes = grid_and_changes(spark, root, only_metrics, with_gauges=False)
    return S.counter_increase(changes, grid, range_s, EVAL_STEP_S, EVAL_START, EVAL_END)


def rates(spark: SparkSession, root: str, range_s: int, only_metrics: Sequence[str] | None = None) -> DataFrame:
    grid, changes = grid_and_changes(spark, root, only_metrics, with_gauges=False)
    return S.counter_rate(changes, grid, range_s, EVAL_STEP_S, EVAL_START, EVAL_END)


def counter_increase(spark: SparkSession, root: str) -> DataFrame:
    return increases(spark, root, 300).select("metric", "labels", "tick", "increase")


def counter_rate(spark: SparkSession, root: str) -> DataFrame:
    return rates(spark, root, 900).select("metric", "labels", "tick", "rate")


def store_samples(samples: DataFrame, table: str) -> None:
    """Append samples to the metric store table, partitioned by UTC day of ts.

    Spark manages the table's files, so that dropping a day deletes them.
    """
    spark = samples.sparkSession
    out = samples.select(*SAMPLE_COLUMNS).withColumn("day", F.to_date("ts"))
    if spark.catalog.tableExists(table):
        out.write.mode("append").insertInto(table)
    else:
        out.write.partitionBy("day").format("parquet").saveAsTable(table)


def apply_retention(spark: SparkSession, table: str, now: dt.datetime = RETENTION_NOW,
                    keep: dt.timedelta = RETENTION_KEEP) -> None:
    """Drop day partitions wholly before the cutoff and rewrite the cutoff day without expired rows.

    The partition list is table metadata (one entry per day); the cutoff day is
    checkpointed before it is overwritten so the rewrite never reads the files
    it replaces.
    """
    cutoff = now - keep
    cut_day = cutoff.date()
    days = [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    for d in days:
        if dt.date.fromisoformat(d) < cut_day:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (day = DATE '{d}')")
    if cut_day.isoformat() in days:
        keep_rows = spark.table(table).where((F.col("day") == F.lit(cut_day)) & (F.col("ts") >= F.lit(cutoff)))
        keep_rows = keep_rows.checkpoint(eager=True)
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        if keep_rows.isEmpty():
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (day = DATE '{cut_day.isoformat()}')")
        else:
            keep_rows.select(*SAMPLE_COLUMNS, "day").write.mode("overwrite").insertInto(table)


def expire_old_samples(spark: SparkSession, root: str) -> DataFrame:
    """The samples that retention leaves; ``apply_retention`` deletes the others from a stored table."""
    return samples(spark, root, since=RETENTION_NOW - RETENTION_KEEP).select(*SAMPLE_COLUMNS)
