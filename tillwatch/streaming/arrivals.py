"""Continuous append of landing till rows to the source table.

Each micro-batch is conformed, its failures are quarantined under the batch id, and the rows
whose ids are new are appended. An index of the table's ids tells which are, so the table itself
is not read. It is read only where a batch was interrupted after it had begun to append: what it
did append is then left out. So every row arrives once, however often the stream is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators import source_load
from tillwatch.plans.source_load import first_of_each_id
from tillwatch.session import shared_dir
from tillwatch.sources.key_index import open_index
from tillwatch.sources.schemas import POS_ARRIVALS, POS_COLUMNS, POS_TRANSACTIONS
from tillwatch.streaming.steps import Steps, stored


def load_batch(steps: Steps, batch: DataFrame, target: str, quarantine: str) -> None:
    """Append the new ids of one batch to ``target``; ``steps`` keeps the index and how far a batch has come."""
    spark = steps.spark
    load_time = spark.range(1).select(F.current_timestamp().alias("t")).first()["t"]
    conformed = source_load.conform_arrivals(batch, load_time).checkpoint(eager=True)
    (conformed.where(F.size("conform_errors") > 0).withColumn("batch_id", F.lit(steps.step)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine))

    key = F.col("transaction_id").alias("key")
    table = spark.read.schema(POS_TRANSACTIONS).parquet(target)
    index = open_index(spark, f"{steps.path}/ids", table.select(key))
    rows = first_of_each_id(conformed).checkpoint(eager=True)
    known = index.known(rows.select(key), before=steps.step)
    fresh = rows.join(known.withColumnRenamed("key", "transaction_id"), "transaction_id", "left_anti").select(*POS_COLUMNS).checkpoint(eager=True)
    missing = fresh
    if not stored(spark, f"{steps.path}/begun", "step long").where(F.col("step") == steps.step).isEmpty():
        missing = fresh.join(table.select("transaction_id"), "transaction_id", "left_anti").select(*POS_COLUMNS).checkpoint(eager=True)
    steps.put("begun", spark.range(1))
    missing.write.mode("append").parquet(target)
    index.add(fresh.select(key), steps.step)


def start_arrivals(spark: SparkSession, landing: str, target: str, quarantine: str, checkpoint: str,
                   max_files: int = 1, available_now: bool = True) -> StreamingQuery:
    """Stream landing files (arrival order = file order) into the source table at ``target``.

    The index of its ids is kept under ``checkpoint``. Rows that others append to the table while
    the stream exists are not in it; start with a new checkpoint after that.
    """
    shared_dir(spark)
    stream = spark.readStream.schema(POS_ARRIVALS).option("maxFilesPerTrigger", max_files).parquet(landing)
    writer = stream.writeStream.foreachBatch(lambda batch, step: load_batch(Steps(batch.sparkSession, f"{checkpoint}/loads", step), batch, target, quarantine))
    writer = writer.option("checkpointLocation", f"{checkpoint}/progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
