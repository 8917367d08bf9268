"""A table of collected log lines, stored by day, and its upkeep.

The collector reads some lines twice, and each of its runs adds small files. ``compact`` mends both.
Beside the columns of a collected line, the table holds ``line_id``, which copies of a line share.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.logs import collect_lines, kept_lines


def store_lines(raw: DataFrame, table: str, location: str) -> None:
    """Collect landed log rows and append the kept lines to ``table``; the first run makes it under ``location``."""
    line_id = F.sha2(F.concat(F.sha2("container_id", 256), F.col("raw")), 256)
    rows = kept_lines(collect_lines(raw.withColumn("line_id", line_id), carry=["line_id"]), carry=["line_id"])
    rows = rows.withColumn("day", F.to_date("ts"))
    if raw.sparkSession.catalog.tableExists(table):
        rows.write.insertInto(table)
    else:
        rows.write.partitionBy("day").format("parquet").option("path", f"{location}/lines").saveAsTable(table)


def first_reads(lines: DataFrame) -> DataFrame:
    """Of lines that were read more than once, only the row with the lowest ``seq``; all other lines.

    Only ids move to find repeated lines. These are few, so that joining them seldom moves the lines.
    """
    repeated = lines.groupBy("line_id").agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("reads")).where("reads > 1")
    kept = lines.join(repeated.drop("reads"), "line_id", "left").where("first_seq is null or seq = first_seq")
    return kept.select(*lines.columns)


def compact(spark: SparkSession, table: str, location: str) -> None:
    """Replace each stored day by its lines without copies, in files of a good size, under ``location``.

    All days are written to a new folder first; then one day after the other is pointed at it. Which row
    of a repeated line stays doesn't depend on the day, so a job that stops in between loses none,
    and the next run goes on from there. The old files stay until you clear them. Nothing may be
    appended to the table while this runs.
    """
    days = [row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    if not days:
        return
    build = f"{location}/build-{uuid.uuid4().hex[:12]}"
    first_reads(spark.table(table)).hint("rebalance", "day").write.partitionBy("day").parquet(build)
    left = {str(row[0]) for row in spark.read.parquet(build).select("day").distinct().collect()}
    for day in days:
        place = f"PARTITION (day = DATE '{day}')"
        if day in left:
            spark.sql(f"ALTER TABLE {table} {place} SET LOCATION '{build}/day={day}'")
        else:  # it held only copies of lines of other days
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {place}")
    spark.catalog.refreshTable(table)
