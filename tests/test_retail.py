"""Staging, marts and source checks against independent DuckDB statements and hand cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillwatch.functions.exact import exact_ratio
from tillwatch.operators import retail
from tillwatch.plans import alerts, catalog, logs, metrics, quality, source_load, retail as retail_jobs
from tillwatch.plans.reference_sql import STATEMENTS, statement
from tillwatch.sources.schemas import POS_TRANSACTIONS

from duck_compare import assert_same_rows, duck

CHECKED = [
    ("stage_pos_transactions", retail_jobs.stage_pos_transactions),
    ("sales_by_region_mart", retail_jobs.sales_by_region_mart),
    ("product_performance_mart", retail_jobs.product_performance_mart),
    ("source_row_count", retail_jobs.source_row_count),
    ("region_revenue_summary", retail_jobs.region_revenue_summary),
    ("reconcile_mart_totals", retail_jobs.reconcile_mart_totals),
    ("find_duplicate_ids", quality.find_duplicate_ids),
    ("find_unexpected_values", quality.find_unexpected_values),
    ("check_positive_measures", quality.check_positive_measures),
    ("check_documented_rules", quality.check_documented_rules),
    ("backfill_total_amount", source_load.backfill_total_amount),
    ("target_up", metrics.target_up),
    ("daily_deadline_misses", alerts.daily_deadline_misses),
    ("harvest_catalog", catalog.harvest_catalog),
    ("catalog_changes", catalog.catalog_changes),
    ("relabel_containers", logs.relabel_containers),
    ("lineage_edges", catalog.lineage_edges),
    ("enforce_source_constraints", source_load.enforce_source_constraints),
    ("heartbeat_gaps", alerts.heartbeat_gaps),
]


@pytest.mark.parametrize("name,job", CHECKED, ids=[c[0] for c in CHECKED])
def test_matches_reference_sql(spark, sf001, name, job):
    assert_same_rows(job(spark, sf001), duck(sf001), statement(STATEMENTS[name]))


@pytest.mark.parametrize("name,job", CHECKED, ids=[c[0] for c in CHECKED])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, job):
    assert_same_rows(job(spark, odd), duck(odd), statement(STATEMENTS[name]))


def _pos(spark, rows):
    return spark.createDataFrame(rows, POS_TRANSACTIONS)


def _row(tid="t1", qty=1, price="1000.00", amount="1000.00", region="HN", ts=None, product="SKU_001", name="A",
         category="dairy", store="supermarket", pos="POS_0001"):
    ts = ts or dt.datetime(2024, 1, 7, 23, 59, 59, tzinfo=dt.timezone.utc)
    return (tid, pos, product, name, category, qty, None if price is None else Decimal(price),
            None if amount is None else Decimal(amount), region, store, ts, ts)


def test_staging_edges(spark):
    rows = [
        _row("keep", amount="99999.99", region="XX"),
        _row(None),
        _row("zero", amount="0.00"),
        _row("nullq", qty=None),
        _row("m1", amount="100000.00", region="hn"),
        _row("m2", amount="499999.99", region=None),
        _row("h", amount="500000.00", region="HCM"),
    ]
    out = {r["transaction_id"]: r for r in retail.stage_transactions(_pos(spark, rows)).collect()}
    assert set(out) == {"keep", "m1", "m2", "h"}
    assert out["keep"]["transaction_tier"] == "low_value"
    assert out["m1"]["transaction_tier"] == "medium_value" and out["m2"]["transaction_tier"] == "medium_value"
    assert out["h"]["transaction_tier"] == "high_value"
    assert [out[k]["region_name"] for k in ("keep", "m1", "m2", "h")] == ["Unknown", "Unknown", "Unknown",
                                                                           "TP. Hồ Chí Minh"]
    assert out["keep"]["transaction_hour"] == 23 and out["keep"]["day_of_week"] == 0


def test_exact_ratios(spark):
    df = spark.createDataFrame([(Decimal("1234499999999.00"), Decimal("10000000000000.00"), 1, 32)],
                               "n decimal(25,2), d decimal(25,2), hi long, total long")
    r = df.select(exact_ratio(F.col("n") * 100, F.col("d"), 2).alias("share"),
                  exact_ratio(F.col("hi") * 100, F.col("total"), 2, 0).alias("pct")).first()
    assert r["share"] == Decimal("12.34")
    assert r["pct"] == Decimal("3.13")


def test_mean_price_is_unweighted_and_rank_ties(spark):
    rows = [
        _row("a", qty=1, price="10000.00", amount="10000.00", product="SKU_002"),
        _row("b", qty=5, price="20000.00", amount="100000.00", product="SKU_002"),
        _row("c", qty=1, price="110000.00", amount="110000.00", product="SKU_001"),
    ]
    out = {r["product_id"]: r for r in retail.product_performance(retail.stage_transactions(_pos(spark, rows))).collect()}
    assert out["SKU_002"]["avg_unit_price"] == Decimal("15000.000000")
    assert out["SKU_001"]["category_revenue_rank"] == 1 and out["SKU_002"]["category_revenue_rank"] == 2


def test_tiers_add_up_and_revenue_reconciles(spark, sf001):
    mart = retail_jobs.sales_by_region_mart(spark, sf001)
    bad = mart.where("high_value_transactions + medium_value_transactions + low_value_transactions != total_transactions")
    assert bad.count() == 0
    assert retail_jobs.reconcile_mart_totals(spark, sf001).where("not balanced").count() == 0


def test_approx_reach_within_error(spark, sf001):
    stg = retail_jobs.staged(spark, sf001)
    exact = stg.groupBy("transaction_date", "product_id").agg(F.count_distinct("pos_id").alias("x"))
    est = retail_jobs.approx_product_reach(spark, sf001)
    joined = est.join(exact, ["transaction_date", "product_id"]).where("abs(terminals - x) > 0.1 * x + 1")
    assert joined.count() == 0
