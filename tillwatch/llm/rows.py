"""Helpers that the text operators share: input columns, Arrow batches, samples, written tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.session import work_dir

#: Rows that a Python worker turns into objects at a time.
ROWS_AT_ONCE = 256


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns that an operator reads, as ``id`` and ``text``; null texts are empty."""
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def parts(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that a worker holds few texts as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def bounded_sample(rows: DataFrame, by: str, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows for each value of ``by``, or all where there are fewer.

    A row is in the sample by the hash of its id, so any run takes the same ones. ``by``
    must have few values, such as labels or languages.
    """
    counts = rows.groupBy(by).agg(F.count("*").alias("n_of_value"))
    share = F.lit(2.0**20) * most / F.col("n_of_value")
    return rows.join(F.broadcast(counts), by).where(F.pmod(F.xxhash64(id_col), F.lit(2**20)) < share).drop("n_of_value")


def written(df: DataFrame) -> DataFrame:
    """The rows from a table written to the shared folder, where a lost executor takes nothing away.

    The table is read again whenever the result is, so it has to stay as long as that.
    """
    path = work_dir(df.sparkSession, "rows")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
