"""Retail jobs over a folder of landed tables: staging, marts and their smoke checks.

Each job takes ``(spark, root)`` where ``root`` holds ``pos_transactions.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import profile, retail, revenue
from tillwatch.session import work_dir
from tillwatch.sources.sinks import materialize_table, materialize_view
from tillwatch.sources.tables import read_table

REGION_MART_COMMENT = "Daily sales by date, region, product category and store type, with tier mix and ratios."
PRODUCT_MART_COMMENT = "Daily product performance: volume, revenue, mean price, reach, category rank and share of day."


def staged(spark: SparkSession, root: str) -> DataFrame:
    return retail.stage_transactions(read_table(spark, root, "pos_transactions"))


def stage_pos_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Staging view ``stg_pos_transactions`` over the source table."""
    return materialize_view(staged(spark, root), "stg_pos_transactions")


def build_region_mart(stg: DataFrame, location: str) -> DataFrame:
    return materialize_table(retail.sales_by_region(stg), "mart_sales_by_region", f"{location}/mart_sales_by_region", REGION_MART_COMMENT)


def build_product_mart(stg: DataFrame, location: str) -> DataFrame:
    return materialize_table(
        retail.product_performance(stg), "mart_product_performance", f"{location}/mart_product_performance", PRODUCT_MART_COMMENT)


def sales_by_region_mart(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Rebuild table ``mart_sales_by_region`` in full; returns its rows."""
    return build_region_mart(staged(spark, root), location or work_dir(spark, "marts"))


def product_performance_mart(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Rebuild table ``mart_product_performance`` in full; returns its rows."""
    return build_product_mart(staged(spark, root), location or work_dir(spark, "marts"))


def reconcile_mart_totals(spark: SparkSession, root: str) -> DataFrame:
    stg = staged(spark, root)
    return retail.reconcile_mart_totals(stg, retail.sales_by_region(stg), retail.product_performance(stg))


def approx_product_reach(spark: SparkSession, root: str) -> DataFrame:
    return retail.approx_product_reach(staged(spark, root))


def source_row_count(spark: SparkSession, root: str) -> DataFrame:
    return retail.source_row_count(read_table(spark, root, "pos_transactions"))


def region_revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    return retail.region_revenue(read_table(spark, root, "pos_transactions"))


def sales_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How late rows changed the revenue published for each sales day."""
    return revenue.restatements(read_table(spark, root, "pos_transactions"))


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Why each region's weekly revenue changed: units, prices, or products that came and went."""
    return revenue.change_drivers(staged(spark, root))


def profile_source_columns(spark: SparkSession, root: str) -> DataFrame:
    """A profile of every column of the source table, for the catalog."""
    return profile.profile_columns(read_table(spark, root, "pos_transactions"))
