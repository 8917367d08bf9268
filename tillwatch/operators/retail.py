"""Staging and daily marts of till sales.

The staging step is one narrow projection and filter, so Catalyst fuses it into
the Parquet scan (filters pushed down, unused columns pruned) and into the
partial aggregation of whichever mart reads it. Marts aggregate on their full
grain with map-side combining; the product mart's two windows run on the
already-aggregated (small) result and share one shuffle on the date.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwatch.functions.exact import exact_ratio

# Region codes of the source system and their display names.
REGION_NAMES: dict[str, str] = {
    "HN": "Hà Nội",
    "HCM": "TP. Hồ Chí Minh",
    "DN": "Đà Nẵng",
    "CT": "Cần Thơ",
    "HP": "Hải Phòng",
    "BD": "Bình Dương",
}

# Value tiers by total_amount, inclusive lower bounds, highest first.
TIER_BOUNDS: tuple[tuple[str, int], ...] = (("high_value", 500_000), ("medium_value", 100_000))
TIER_DEFAULT = "low_value"

STAGING_COLUMNS = [
    "transaction_id",
    "pos_id",
    "product_id",
    "product_name",
    "product_category",
    "quantity",
    "unit_price",
    "total_amount",
    "region",
    "region_name",
    "store_type",
    "transaction_at",
    "transaction_date",
    "transaction_hour",
    "day_of_week",
    "transaction_tier",
]


def filter_valid(df: DataFrame) -> DataFrame:
    """Rows with a non-null id and positive amount and quantity; nulls in a measure drop the row."""
    return df.where(
        F.col("transaction_id").isNotNull() & (F.col("total_amount") > 0) & (F.col("quantity") > 0)
    )


def map_codes(col: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Exact, case-sensitive code lookup; unknown codes and null give ``default``."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(lookup, col), F.lit(default))


def classify_tier(amount: Column, bounds: Sequence[tuple[str, int]] = TIER_BOUNDS, default: str = TIER_DEFAULT) -> Column:
    expr = None
    for name, bound in bounds:
        cond = amount >= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default))


def stage_transactions(raw: DataFrame) -> DataFrame:
    """The staging model: filter, rename, region name, UTC time parts and tier.

    Expects a UTC session time zone (the readers pin it).
    """
    ts = F.col("timestamp")
    return filter_valid(raw).select(
        "transaction_id",
        "pos_id",
        "product_id",
        "product_name",
        F.col("category").alias("product_category"),
        "quantity",
        "unit_price",
        "total_amount",
        "region",
        map_codes(F.col("region"), REGION_NAMES, "Unknown").alias("region_name"),
        "store_type",
        ts.alias("transaction_at"),
        F.to_date(ts).alias("transaction_date"),
        F.hour(ts).alias("transaction_hour"),
        (F.dayofweek(ts) - 1).alias("day_of_week"),
        classify_tier(F.col("total_amount")).alias("transaction_tier"),
    )


REGION_KEYS = ["transaction_date", "region", "region_name", "product_category", "store_type"]


def sales_by_region(stg: DataFrame) -> DataFrame:
    """Regional mart: one row per date, region, region name, category and store type."""
    tier = F.col("transaction_tier")
    daily = stg.groupBy(*REGION_KEYS).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(F.col("quantity").cast("long")).alias("total_units_sold"),
        F.sum("total_amount").alias("total_revenue"),
        F.count("total_amount").alias("_amount_n"),
        F.min("total_amount").alias("min_transaction_value"),
        F.max("total_amount").alias("max_transaction_value"),
        F.count_if(tier == "high_value").alias("high_value_transactions"),
        F.count_if(tier == "medium_value").alias("medium_value_transactions"),
        F.count_if(tier == "low_value").alias("low_value_transactions"),
    )
    return daily.select(
        *REGION_KEYS,
        "total_transactions",
        F.coalesce(F.col("total_units_sold"), F.lit(0)).cast("long").alias("total_units_sold"),
        F.col("total_revenue").cast(T.DecimalType(25, 2)).alias("total_revenue"),
        exact_ratio(F.col("total_revenue"), F.col("_amount_n"), 6).cast(T.DecimalType(19, 6)).alias("avg_transaction_value"),
        "min_transaction_value",
        "max_transaction_value",
        "high_value_transactions",
        "medium_value_transactions",
        "low_value_transactions",
        exact_ratio(F.col("high_value_transactions") * 100, F.col("total_transactions"), 2, 0).alias("high_value_pct"),
        exact_ratio(F.col("total_revenue"), F.col("total_units_sold"), 2).alias("revenue_per_unit"),
    )


PRODUCT_KEYS = ["transaction_date", "product_id", "product_name", "product_category"]


def product_performance(stg: DataFrame) -> DataFrame:
    """Product mart: volume, revenue, mean price, reach, rank in category, share of the day.

    Reach uses one exact distinct count (terminals, a large domain) and set sizes for
    the two small domains (regions, store types), so Spark plans a single-distinct
    aggregate instead of expanding every row three times.
    """
    agg = stg.groupBy(*PRODUCT_KEYS).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(F.col("quantity").cast("long")).alias("total_units_sold"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("unit_price").alias("_price_sum"),
        F.count("unit_price").alias("_price_n"),
        F.size(F.collect_set("region")).cast("long").alias("regions_sold_in"),
        F.size(F.collect_set("store_type")).cast("long").alias("store_types_sold_in"),
        F.count_distinct("pos_id").alias("unique_pos_terminals"),
    )
    by_day = Window.partitionBy("transaction_date")
    by_cat = Window.partitionBy("transaction_date", "product_category").orderBy(
        F.col("total_revenue").desc(), F.col("product_id").asc(), F.col("product_name").asc()
    )
    with_day = agg.withColumn("_day_revenue", F.sum("total_revenue").over(by_day))
    return with_day.select(
        *PRODUCT_KEYS,
        "total_transactions",
        F.coalesce(F.col("total_units_sold"), F.lit(0)).cast("long").alias("total_units_sold"),
        F.col("total_revenue").cast(T.DecimalType(25, 2)).alias("total_revenue"),
        exact_ratio(F.col("_price_sum"), F.col("_price_n"), 6).cast(T.DecimalType(19, 6)).alias("avg_unit_price"),
        "regions_sold_in",
        "store_types_sold_in",
        "unique_pos_terminals",
        F.row_number().over(by_cat).alias("category_revenue_rank"),
        exact_ratio(F.col("total_revenue") * 100, F.col("_day_revenue"), 2).alias("daily_revenue_share_pct"),
    )


def approx_product_reach(stg: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimates of distinct terminals, regions and store types per day and product.

    Each group keeps a fixed-size sketch that merges map-side, so the cost does not
    grow with the number of distinct values; ``rsd`` sets the sketch size.
    """
    return stg.groupBy("transaction_date", "product_id").agg(
        F.approx_count_distinct("pos_id", rsd).alias("terminals"),
        F.approx_count_distinct("region", rsd).alias("regions"),
        F.approx_count_distinct("store_type", rsd).alias("store_types"),
    )


def reconcile_mart_totals(stg: DataFrame, region_mart: DataFrame, product_mart: DataFrame) -> DataFrame:
    """Per date: staged rows and revenue against both marts' totals.

    The three per-date summaries are stacked and folded by one grouped aggregate
    (null date is a group of its own), instead of joining on a nullable key.
    """
    dec = T.DecimalType(25, 2)
    none_l, none_d = F.lit(None).cast("long"), F.lit(None).cast(dec)
    staged = stg.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("staged_rows"), F.sum("total_amount").cast(dec).alias("staged_revenue")
    )
    staged = staged.select("transaction_date", "staged_rows", "staged_revenue",
                           none_l.alias("region_mart_rows"), none_d.alias("region_mart_revenue"),
                           none_d.alias("product_mart_revenue"))
    region = region_mart.groupBy("transaction_date").agg(
        F.sum("total_transactions").alias("region_mart_rows"),
        F.sum("total_revenue").cast(dec).alias("region_mart_revenue"),
    ).select("transaction_date", none_l.alias("staged_rows"), none_d.alias("staged_revenue"),
             "region_mart_rows", "region_mart_revenue", none_d.alias("product_mart_revenue"))
    product = product_mart.groupBy("transaction_date").agg(
        F.sum("total_revenue").cast(dec).alias("product_mart_revenue")
    ).select("transaction_date", none_l.alias("staged_rows"), none_d.alias("staged_revenue"),
             none_l.alias("region_mart_rows"), none_d.alias("region_mart_revenue"), "product_mart_revenue")
    stacked = staged.unionByName(region).unionByName(product)
    out = stacked.groupBy("transaction_date").agg(
        F.coalesce(F.sum("staged_rows"), F.lit(0)).cast("long").alias("staged_rows"),
        F.sum("staged_revenue").cast(dec).alias("staged_revenue"),
        F.coalesce(F.sum("region_mart_rows"), F.lit(0)).cast("long").alias("region_mart_rows"),
        F.sum("region_mart_revenue").cast(dec).alias("region_mart_revenue"),
        F.sum("product_mart_revenue").cast(dec).alias("product_mart_revenue"),
    )
    balanced = (
        F.col("staged_revenue").eqNullSafe(F.col("region_mart_revenue"))
        & F.col("staged_revenue").eqNullSafe(F.col("product_mart_revenue"))
        & (F.col("region_mart_rows") == F.col("staged_rows"))
    )
    return out.withColumn("balanced", F.coalesce(balanced, F.lit(False)))


def source_row_count(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).alias("row_count"))


def region_revenue(raw: DataFrame) -> DataFrame:
    """Rows and revenue per raw region code on unfiltered rows, highest revenue first."""
    return (
        raw.groupBy("region")
        .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("total_amount").cast(T.DecimalType(25, 2)).alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("region").asc_nulls_last())
    )
