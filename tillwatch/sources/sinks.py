"""Writers: views, fully rebuilt tables, day-partitioned stores, idempotent appends."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwatch.session import work_dir

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a (lazy) view; readers recompute it, so filters still push down."""
    df.createOrReplaceTempView(_check_name(name))
    return df.sparkSession.table(name)


def materialize_table(df: DataFrame, name: str, location: str, comment: str | None = None) -> DataFrame:
    """Rebuild a table in full under ``location`` and register it under ``name`` with a comment.

    Each build goes to a folder of its own, and the name is only then pointed at it, in one step
    unless the columns changed. A build that fails leaves the previous table as it was; earlier
    builds stay until someone clears them.
    """
    spark = df.sparkSession
    build = f"{location}/build-{uuid.uuid4().hex[:12]}"
    df.write.parquet(build)
    if (spark.catalog.tableExists(_check_name(name)) and spark.catalog.getTable(name).tableType == "EXTERNAL" and spark.table(name).dtypes == df.dtypes):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{build}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=build, source="parquet", schema=df.schema)
    if comment is not None:
        spark.sql(f"COMMENT ON TABLE {name} IS '{comment.replace(chr(39), chr(39) * 2)}'")
    return spark.table(name)


def table_comment(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_check_name(name)}").where("col_name = 'Comment'").collect()
    return rows[0]["data_type"] if rows else None


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows from a table of their own in the shared folder, where no lost executor takes them away."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_counts(spark: SparkSession, counts: Mapping[str, int], path: str) -> None:
    """Put down how many rows a job dropped or found bad, by reason."""
    spark.createDataFrame([(reason, int(n)) for reason, n in counts.items()], "reason string, rows long").coalesce(1).write.mode("append").parquet(path)


def written_without(df: DataFrame, reason: str, dropped: Column, path: str) -> DataFrame:
    """The rows that aren't ``dropped``, from a new table in ``path``; ``counts`` beside it says how many were.

    Rows are counted as they are written, so they are worked out once.
    """
    seen = Observation()
    df.observe(seen, F.count_if(dropped).alias(reason)).where(~F.coalesce(dropped, F.lit(False))).write.parquet(f"{path}/rows")
    write_counts(df.sparkSession, {reason: seen.get.get(reason) or 0}, f"{path}/counts")
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/rows")


def write_by_day(df: DataFrame, path: str, ts: str = "ts", mode: str = "append") -> None:
    """Store rows partitioned by the UTC day of ``ts`` (one folder per day, pruned on read)."""
    (df.withColumn("day", F.to_date(F.col(ts)))
       .write.mode(mode).partitionBy("day").parquet(path))


def append_missing(rows: DataFrame, path: str) -> int:
    """Append the rows that the table at ``path`` doesn't hold yet; returns their number.

    Equal rows are told apart by how often they occur, so a job that is run again appends none.
    """
    try:
        rows = rows.exceptAll(rows.sparkSession.read.schema(rows.schema).parquet(path))
    except AnalysisException:  # the first run makes the table
        pass
    fresh = rows.checkpoint(eager=True)
    fresh.write.mode("append").parquet(path)
    return fresh.count()


def append_new(target: DataFrame, batch: DataFrame, key: str, order_by: str) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is absent from ``target``, first by ``order_by`` per key.

    The target's keys are semi-joined against the batch's keys (the batch side is
    small and adaptive execution broadcasts it when its measured size allows),
    then the batch is anti-joined with that small match set; the target is never
    shuffled whole. Within the batch the lowest ``order_by`` per key wins, taken by
    a map-side-combined ``min`` over a struct.
    """
    batch = batch.where(F.col(key).isNotNull())
    cols = [c for c in batch.columns if c not in (key, order_by)]
    first = (
        batch.groupBy(key)
        .agg(F.min(F.struct(F.col(order_by), *[F.col(c) for c in cols])).alias("_first"))
        .select(key, F.col(f"_first.{order_by}").alias(order_by), *[F.col(f"_first.{c}").alias(c) for c in cols])
    )
    present = target.select(key).join(first.select(key), key, "left_semi").distinct()
    return first.join(present, key, "left_anti")
