"""Column profiles: nulls, blanks, distinct values, extremes and the commonest value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(value: Column, kind: T.DataType) -> Column:
    """A value as the catalog prints it: times in UTC with microseconds, all else as Spark casts it."""
    return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS") if isinstance(kind, T.TimestampType) else value.cast("string")


def profile_column(df: DataFrame, name: str) -> DataFrame:
    """The profile of one column, from the number of rows that hold each of its values."""
    kind = df.schema[name].dataType
    v, n = F.col("v"), F.col("n")
    counts = df.groupBy(F.col(name).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    rows = lambda which: F.coalesce(F.sum(F.when(which, n)), F.lit(0)).cast("long")
    blank = rows(v.rlike(r"^\p{IsWhite_Space}*\z")) if isinstance(kind, T.StringType) else F.lit(None).cast("long")
    # The least of these is the value with most rows and, of several such, the least one.
    top = F.min(F.when(v.isNotNull(), F.struct((-n).alias("less"), v.alias("v"))))
    found = counts.agg(rows(F.lit(True)).alias("row_count"), rows(v.isNull()).alias("null_count"), blank.alias("blank_count"),
                       F.count(v).alias("distinct_count"), F.min(v).alias("least"), F.max(v).alias("greatest"), top.alias("top"))
    return found.select(
        F.lit(name).alias("column_name"), "row_count", "null_count", "blank_count", "distinct_count", as_text(F.col("least"), kind).alias("min_value"),
        as_text(F.col("greatest"), kind).alias("max_value"), as_text(F.col("top.v"), kind).alias("top_value"), F.coalesce(-F.col("top.less"), F.lit(0)).cast("long").alias("top_count"))


def profile_columns(df: DataFrame) -> DataFrame:
    """One row for each column. Each column is scanned by itself, so the table is read once in all."""
    return reduce(DataFrame.unionByName, (profile_column(df, name) for name in df.columns))
