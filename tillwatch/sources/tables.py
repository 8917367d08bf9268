"""Resolve a logical table name to its Parquet location and scan it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import use_utc
from tillwatch.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with the table's declared schema.

    The session is pinned to UTC first, since every derived date, hour and day
    partition is defined in UTC.
    """
    use_utc(spark)
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(root, name))
