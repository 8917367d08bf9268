"""Log jobs: the collector and the dashboard panels over a folder of landed tables.

Panel parameters default to the dashboard's: 5-minute rates at 60 s ticks,
1-hour counts at 5-minute ticks, over 2026-11-30 06:00–18:00 UTC, and a
1,000-line limit for line panels. With ``store``, the folder that
``store_container_logs`` writes, they read the stored lines of the days they
show; without it they collect the lines from the raw rows first.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators import log_store
from tillwatch.operators import logs as L
from tillwatch.session import work_dir
from tillwatch.sources.sinks import write_by_day, write_counts, written_without
from tillwatch.sources.tables import read_table

UTC = dt.timezone.utc
WINDOW_START = dt.datetime(2026, 11, 30, 6, 0, tzinfo=UTC)
WINDOW_END = dt.datetime(2026, 11, 30, 18, 0, tzinfo=UTC)
LAST_HOUR_START = dt.datetime(2026, 11, 30, 17, 0, tzinfo=UTC)


def collected(spark: SparkSession, root: str) -> DataFrame:
    return L.collect_lines(read_table(spark, root, "raw_logs"))


def ingest_container_logs(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Collect the landed lines, store those that survive the debug and age drops, and return them.

    Under ``location``, ``lines`` holds them by day and ``drops`` the number of dropped lines by reason.
    """
    place = location or work_dir(spark, "logs")
    write_counts(spark, store_container_logs(read_table(spark, root, "raw_logs"), f"{place}/lines"), f"{place}/drops")
    return spark.read.parquet(f"{place}/lines").select(*L.STORED_COLUMNS)


def panel_lines(spark: SparkSession, root: str, store: str | None) -> DataFrame:
    return spark.read.parquet(store) if store else L.kept_lines(collected(spark, root))


def store_container_logs(raw: DataFrame, path: str) -> dict[str, int]:
    """Write kept lines to ``path`` partitioned by UTC day; return drop counts by reason.

    The counts are observed on the same pass that writes the lines.
    """
    obs = Observation("log_drops")
    lines = L.collect_lines(raw)
    lines = lines.observe(
        obs,
        F.count_if(F.col("drop_reason") == L.DROP_REASON_DEBUG).alias(L.DROP_REASON_DEBUG),
        F.count_if(F.col("drop_reason") == L.DROP_REASON_OLD).alias(L.DROP_REASON_OLD),
    )
    write_by_day(L.kept_lines(lines), path, "ts")
    return {k: int(v) for k, v in obs.get.items()}


def relabel_containers(spark: SparkSession, root: str) -> DataFrame:
    return L.relabel(read_table(spark, root, "raw_logs"))


def parse_docker_json(spark: SparkSession, root: str) -> DataFrame:
    return L.parse_docker_json(read_table(spark, root, "raw_logs"))


def detect_log_level(spark: SparkSession, root: str) -> DataFrame:
    return L.detect_level(L.parse_docker_json(read_table(spark, root, "raw_logs")))


def drop_debug_logs(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Levels of the lines that aren't debug lines, written with the number of those dropped."""
    return written_without(detect_log_level(spark, root), L.DROP_REASON_DEBUG, L.is_debug(F.col("level")), location or work_dir(spark, "levels"))


def reject_old_logs(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Times of the lines that weren't too old when they arrived, written with the number of those rejected."""
    raw = read_table(spark, root, "raw_logs")
    env = L.with_envelope(raw, ["seq"])
    ts = L.docker_json_columns(F.col("_env"), F.col("raw"), F.col("arrived_at"))["ts"]
    times = env.select("seq", ts.alias("ts"), "arrived_at")
    return written_without(times, L.DROP_REASON_OLD, L.is_stale(F.col("ts"), F.col("arrived_at")), location or work_dir(spark, "times"))


def select_logs(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return L.select_logs(panel_lines(spark, root, store), equals={"project": "project-a"}, matches={"service": "kafka.*"},
                         start=LAST_HOUR_START, end=WINDOW_END).select(*L.STORED_COLUMNS)


def log_count_over_time(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return L.count_over_time(panel_lines(spark, root, store), ["container"], 300, 60, WINDOW_START, WINDOW_END)


def log_rate(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return L.log_rate(panel_lines(spark, root, store), ["container"], 300, 60, WINDOW_START, WINDOW_END)


def log_volume_by_project(spark: SparkSession, root: str, store: str | None = None, start: dt.datetime = WINDOW_START) -> DataFrame:
    logs = panel_lines(spark, root, store).where(F.col("project").isNotNull())
    return L.log_rate(logs, ["project"], 300, 60, start, WINDOW_END)


def error_rate_by_service(spark: SparkSession, root: str, store: str | None = None, start: dt.datetime = WINDOW_START) -> DataFrame:
    logs = panel_lines(spark, root, store).where(F.col("level") == "ERROR")
    return L.log_rate(logs, ["service"], 300, 60, start, WINDOW_END, name="errors_per_second")


def error_stream(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return L.error_stream(panel_lines(spark, root, store), LAST_HOUR_START, WINDOW_END)


def container_tail(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return L.container_tail(panel_lines(spark, root, store), LAST_HOUR_START, WINDOW_END)


def level_distribution(spark: SparkSession, root: str, store: str | None = None, start: dt.datetime = WINDOW_START) -> DataFrame:
    logs = panel_lines(spark, root, store).where(F.col("project").isNotNull())
    return L.count_over_time(logs, ["level"], 3600, 300, start, WINDOW_END)


def top_containers(spark: SparkSession, root: str, store: str | None = None, start: dt.datetime = WINDOW_START) -> DataFrame:
    logs = panel_lines(spark, root, store).where(F.col("project").isNotNull())
    return L.top_containers(logs, 3600, 300, start, WINDOW_END)


def log_label_values(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return L.label_values(panel_lines(spark, root, store), ["project-a"])


def log_dashboard(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """All nine panels of the log dashboard for the last hour, as points and lines in one table.

    Collects the landed rows, stores them by day in the new folder ``store`` and answers every panel from
    there. Charts give ``series``, ``ts`` (the tick) and ``value``; line panels ``series``, ``ts``, ``seq`` and ``text``.
    """
    store = store or work_dir(spark, "logs")
    store_container_logs(read_table(spark, root, "raw_logs"), store)

    def chart(panel: int, points: DataFrame, series: str, value: str) -> DataFrame:
        return points.select(F.lit(panel).alias("panel"), F.col(series).alias("series"), F.col("tick").alias("ts"), F.lit(None).cast("long").alias("seq"),
                             F.col(value).cast("double").alias("value"), F.lit(None).cast("string").alias("text"))

    def lines(panel: Column, rows: DataFrame, series: Column, text: str) -> DataFrame:
        return rows.select(panel.cast("int").alias("panel"), series.cast("string").alias("series"), "ts", "seq", F.lit(None).cast("double").alias("value"), F.col(text).alias("text"))

    tail = F.array_position(F.array(*map(F.lit, L.TAILED_CONTAINERS)), F.col("container")) + 3
    panels = [
        chart(1, log_volume_by_project(spark, root, store, LAST_HOUR_START), "project", "lines_per_second"),
        chart(2, error_rate_by_service(spark, root, store, LAST_HOUR_START), "service", "errors_per_second"),
        lines(F.lit(3), error_stream(spark, root, store), F.lit(None), "text"),
        lines(tail, container_tail(spark, root, store), F.col("container"), "line"),
        chart(8, level_distribution(spark, root, store, LAST_HOUR_START), "level", "line_count"),
        chart(9, top_containers(spark, root, store, LAST_HOUR_START), "container", "line_count"),
    ]
    return reduce(DataFrame.unionByName, panels)


def error_signatures(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Faults that recur in the logs, apart from the numbers and ids in their lines."""
    return L.error_signatures(panel_lines(spark, root, store))


def compact_stored_logs(spark: SparkSession, root: str, table: str = "container_logs", location: str | None = None) -> DataFrame:
    """Store the landed lines by day in a new table, tidy it, and return its lines.

    Each line is left once, however often it was read, and each day in files of a good size.
    """
    location = location or work_dir(spark, "container-logs")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    log_store.store_lines(read_table(spark, root, "raw_logs"), table, location)
    log_store.compact(spark, table, location)
    return spark.table(table).select(*L.STORED_COLUMNS)
