"""Continuous log collection and live log rates.

Collector: a stateless stream from the landed log files (explicit schema)
through the same row-local collector as the batch job into a day-partitioned
Parquet sink. The file sink and the checkpoint give exactly-once output across
restarts. A second stream counts the dropped lines by reason.

Rates: every micro-batch counts its lines per (container, 60 s bucket) and
writes these counts under its batch id, so a repeated batch replaces its own
rows. The count of a bucket is the sum over all batches. Nothing waits for or
forgets event time, so a line counts however late it comes, and one dated far
ahead makes no other line late. Each batch also publishes the top 10 containers
for the ticks it touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.ticks import US, ceil_to_step, from_micros, micros, to_micros
from tillwatch.operators import logs as L
from tillwatch.sources.schemas import RAW_LOGS

STORED_SCHEMA = "seq bigint, ts timestamp, container string, project string, service string, " \
                "compose_project string, compose_service string, stream string, level string, line string, day date"
BUCKET_S = 60
RANGES_S = (300, 3600)
#: Landed files that a micro-batch of the collector takes at most. Each is a task or more, so with few of them most cores would idle.
FILES_AT_ONCE = 1000


def collector_stream(spark: SparkSession, landing: str, max_files: int = FILES_AT_ONCE) -> DataFrame:
    raw = spark.readStream.schema(RAW_LOGS).option("maxFilesPerTrigger", max_files).parquet(landing)
    return L.kept_lines(L.collect_lines(raw)).withColumn("day", F.to_date("ts"))


def start_collector(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                    available_now: bool = True, interval: str = "1 second") -> StreamingQuery:
    """Run the collector from ``landing`` into ``sink`` (partitioned by UTC day of ts)."""
    writer = (collector_stream(spark, landing).writeStream.format("parquet").partitionBy("day")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def write_batch(rows: DataFrame, batch_id: int, path: str, *by: str) -> None:
    """Write a micro-batch's rows under its id; a repeated batch replaces its own rows."""
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*by, "batch_id").parquet(path))


def start_drop_counts(spark: SparkSession, landing: str, counts: str, checkpoint: str, available_now: bool = True,
                      interval: str = "1 minute") -> StreamingQuery:
    """Count the lines that the collector drops from ``landing``, by reason, into ``counts``.

    Counts are kept for each batch, so they outlive a restart; ``dropped_by_reason`` adds them up.
    """
    raw = spark.readStream.schema(RAW_LOGS).parquet(landing)
    writer = raw.writeStream.foreachBatch(lambda batch, i: write_batch(L.drop_counts(L.collect_lines(batch)), i, counts))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def dropped_by_reason(spark: SparkSession, counts: str) -> DataFrame:
    stored = spark.read.schema("drop_reason string, dropped long, batch_id long").parquet(counts)
    return stored.groupBy("drop_reason").agg(F.sum("dropped").alias("dropped"))


def bucket_counts(lines: DataFrame) -> DataFrame:
    """Lines per container and bucket; a bucket ends at ``bucket_us`` and includes that instant."""
    bucket = ceil_to_step(micros(F.col("ts")), BUCKET_S * US)
    return lines.groupBy("container", bucket.alias("bucket_us")).agg(F.count(F.lit(1)).alias("line_count"))


def _expand(buckets: DataFrame, range_s: int, step_s: int) -> DataFrame:
    n = range_s // BUCKET_S
    return buckets.select("container", "line_count", F.explode(
        F.sequence(F.col("bucket_us"), F.col("bucket_us") + F.lit((n - 1) * BUCKET_S * US), F.lit(BUCKET_S * US))
    ).alias("_t")).where((F.col("_t") % F.lit(step_s * US)) == 0)


def current_buckets(updates: DataFrame) -> DataFrame:
    return updates.groupBy("container", "bucket_us").agg(F.sum("line_count").alias("line_count"))


def rates_from_buckets(buckets: DataFrame, start: dt.datetime, end: dt.datetime, step_s: int = 60) -> DataFrame:
    lo, hi = to_micros(start), to_micros(end)
    parts = []
    for r in RANGES_S:
        e = _expand(buckets, r, step_s).where((F.col("_t") >= lo) & (F.col("_t") <= hi))
        parts.append(e.groupBy("container", "_t").agg(F.sum("line_count").cast("long").alias("line_count"))
                     .select(F.lit(r).alias("range_seconds"), "container", from_micros(F.col("_t")).alias("tick"),
                             "line_count"))
    return parts[0].unionByName(parts[1])


def start_rates(spark: SparkSession, stored: str, updates_path: str, top_path: str, checkpoint: str,
                start: dt.datetime, end: dt.datetime, available_now: bool = True) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        b = bucket_counts(batch).persist()
        try:
            _publish(b, batch_id)
        finally:
            b.unpersist()

    def _publish(b: DataFrame, batch_id: int) -> None:
        day = lambda us: F.to_date(from_micros(us))
        write_batch(b.withColumn("day", day(F.col("bucket_us"))), batch_id, updates_path, "day")
        span = b.agg(F.min("bucket_us").alias("lo"), F.max("bucket_us").alias("hi")).first()
        if span["lo"] is None:
            return
        # Only buckets that reach a touched tick are read back.
        hour_us = 3600 * US
        lo, hi = F.lit(span["lo"] - hour_us), F.lit(span["hi"] + hour_us)
        nearby = b.sparkSession.read.parquet(updates_path).where(
            F.col("day").between(day(lo), day(hi)) & (F.col("bucket_us") > lo) & (F.col("bucket_us") <= hi))
        hour = rates_from_buckets(current_buckets(nearby), start, end).where(F.col("range_seconds") == 3600)
        ticks = b.select(F.explode(F.sequence(F.col("bucket_us"), F.col("bucket_us") + F.lit(hour_us - BUCKET_S * US),
                                              F.lit(BUCKET_S * US))).alias("_t")).distinct() \
            .select(from_micros(F.col("_t")).alias("tick"))
        w = Window.partitionBy("tick").orderBy(F.col("line_count").desc(), F.col("container").asc())
        top = hour.join(ticks, "tick").withColumn("rank", F.row_number().over(w)).where("rank <= 10")
        write_batch(top, batch_id, top_path)

    lines = spark.readStream.schema(STORED_SCHEMA).parquet(stored)
    writer = lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
