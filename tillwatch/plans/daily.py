"""The daily run: load what has landed, repair and test the source, then rebuild both marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators import source_load
from tillwatch.plans.quality import declared_tests, publish
from tillwatch.plans.source_load import new_rows, typed_arrivals
from tillwatch.session import work_dir
from tillwatch.sources.schemas import POS_COLUMNS
from tillwatch.sources.sinks import materialize_table
from tillwatch.sources.tables import read_table


class StagingFailed(Exception):
    """Raised when staged rows break a declared test; the marts are then left as they were."""


def one_row_per_id(rows: DataFrame) -> DataFrame:
    """Of rows that share a transaction id the one loaded first; rows without an id go.

    Rows loaded at the same time are told apart by their other columns in table order, nulls first.
    """
    others = ["insert_time", *(c for c in POS_COLUMNS if c not in ("transaction_id", "insert_time"))]
    first = rows.where("transaction_id is not null").groupBy("transaction_id").agg(F.min(F.struct(*others)).alias("first"))
    return first.select("transaction_id", "first.*").select(*POS_COLUMNS)


def loaded_source(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The source table after a typed landing batch: new ids appended, amounts of 0 repaired, one row for each id.

    With a batch that has been loaded before, the table stays as it is.
    """
    rows = current.select(*POS_COLUMNS).unionByName(new_rows(current, batch))
    return one_row_per_id(source_load.backfill_total_amount(rows))


def daily_load_to_marts(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Run the day's load and return the regional mart that it publishes.

    Writes the tables ``pos_source``, ``mart_sales_by_region`` and ``mart_product_performance`` under
    ``location``. The marts are written only if the staged rows pass their tests, and are tested in turn.
    """
    location = location or work_dir(spark, "daily")
    source = loaded_source(read_table(spark, root, "pos_transactions"), typed_arrivals(spark, root))
    source = materialize_table(source, "pos_source", f"{location}/pos_source", "Till sales after the last load, one row for each transaction id.")
    verdict = publish(source, declared_tests(spark, root), location)
    if verdict[0][1] != "pass":
        raise StagingFailed(f"{verdict[0][2]} tests of the staged rows fail")
    return spark.table("mart_sales_by_region")
