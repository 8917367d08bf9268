"""Seed tables: headed CSV files loaded with a declared schema.

CSV has no list type, so list columns travel as their items joined by ``|``;
an empty field is an empty list for list columns that are never null, and a
null list otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LIST_SEPARATOR = "|"


def text_schema(schema: T.StructType) -> T.StructType:
    """The CSV-side schema: list columns as text, everything else as declared."""
    return T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.ArrayType) else f.dataType, True)
        for f in schema.fields
    ])


def load_seed(spark: SparkSession, path: str, schema: T.StructType, empty_lists: Sequence[str] = ()) -> DataFrame:
    """Read a headed UTF-8 CSV seed with ``schema``; list columns are split on ``|``.

    Columns named in ``empty_lists`` read an empty field as an empty list, the
    others as null.
    """
    raw = (spark.read.option("header", True).option("encoding", "UTF-8").option("multiLine", True)
           .option("escape", '"').schema(text_schema(schema)).csv(path))
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            items = F.split(F.col(f.name), "\\" + LIST_SEPARATOR, -1)
            empty = F.array().cast(f.dataType) if f.name in empty_lists else F.lit(None).cast(f.dataType)
            cols.append(F.when(F.col(f.name).isNull() | (F.col(f.name) == ""), empty).otherwise(items).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return raw.select(*cols)
