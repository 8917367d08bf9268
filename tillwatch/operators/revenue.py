"""How published revenue changed: by late rows, and from week to week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwatch.functions.exact import exact_ratio
from tillwatch.operators.retail import filter_valid

MONEY = T.DecimalType(25, 2)
#: Hour (UTC) at which the marts are built every day.
BUILD_HOUR = 6


def restatements(source: DataFrame, build_hour: int = BUILD_HOUR) -> DataFrame:
    """For each sales day, the builds that found new rows of it, with what they added.

    A build holds the rows loaded before it starts. A day is first published on the day after.
    Only daily totals are ordered, one row for each build that changed a day.
    """
    hour = F.make_dt_interval(hours=F.lit(build_hour))
    day_after = lambda moment: F.date_add(moment, 1).cast("timestamp") + hour
    sold = F.to_date("timestamp")
    rows = filter_valid(source).where(sold.isNotNull() & F.col("insert_time").isNotNull()).select(
        sold.alias("transaction_date"), "total_amount", F.greatest(day_after(F.to_date(F.col("insert_time") - hour)), day_after(sold)).alias("build_at"))
    builds = rows.groupBy("transaction_date", "build_at").agg(F.count(F.lit(1)).alias("added_rows"), F.sum("total_amount").cast(MONEY).alias("added_revenue"))
    so_far = Window.partitionBy("transaction_date").orderBy("build_at").rowsBetween(Window.unboundedPreceding, 0)
    return builds.withColumn("published_revenue", F.sum("added_revenue").over(so_far).cast(MONEY))


def change_drivers(stg: DataFrame) -> DataFrame:
    """Each region's weekly revenue beside the week before, split into volume, price and range.

    The volume part of a product is its change in units at the earlier mean price, the price part is
    the rest of its change, and range is what came and went. Weeks start on Monday. After one
    grouping by region, product and week, all further work is on these totals.
    """
    week = F.trunc("transaction_date", "week")
    weekly = stg.where("transaction_date is not null").groupBy("region", "product_id", week.alias("week")).agg(
        F.sum(F.col("quantity").cast("long")).alias("units"), F.sum("total_amount").cast(MONEY).alias("revenue"))
    # Each total counts for its own week and, as the earlier one, for the week after.
    no_units, no_revenue = F.lit(None).cast("long"), F.lit(None).cast(MONEY)
    seen = F.array(
        F.struct(F.col("week").alias("week_start"), F.col("units").alias("u1"), F.col("revenue").alias("r1"), no_units.alias("u0"), no_revenue.alias("r0")),
        F.struct(F.date_add("week", 7).alias("week_start"), no_units.alias("u1"), no_revenue.alias("r1"), F.col("units").alias("u0"), F.col("revenue").alias("r0")))
    products = weekly.select("region", "product_id", F.inline(seen)).groupBy("region", "product_id", "week_start").agg(
        *(F.max(c).alias(c) for c in ("u1", "r1", "u0", "r0")))
    products = products.withColumn("volume", exact_ratio((F.col("u1") - F.col("u0")) * F.col("r0"), F.col("u0"), 2).cast(MONEY))
    came_or_went = F.when(F.col("r0").isNull(), F.col("r1")).when(F.col("r1").isNull(), -F.col("r0"))
    total = lambda part: F.coalesce(F.sum(part), F.lit(0)).cast(MONEY)
    regions = products.groupBy("region", "week_start").agg(
        F.sum("r1").cast(MONEY).alias("revenue"), F.sum("r0").cast(MONEY).alias("previous_revenue"), total(F.col("volume")).alias("volume_effect"),
        total(F.col("r1") - F.col("r0") - F.col("volume")).alias("price_effect"), total(came_or_went).alias("range_effect"))
    return regions.where("revenue is not null and previous_revenue is not null")
