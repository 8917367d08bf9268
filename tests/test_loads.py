"""Load-path laws: conforming text batches, idempotent appends, the data gate, repairs, retention."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from tillwatch.operators import source_load
from tillwatch.plans import daily, metrics, quality, source_load as load_jobs
from tillwatch.sources.schemas import POS_ARRIVALS, POS_TRANSACTIONS
from tillwatch.sources.tables import read_table

UTC = dt.timezone.utc


def _scratch(spark, name):
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), f"{name}-{uuid.uuid4().hex[:8]}")


def test_conform_edge_cases(spark):
    # Made-up landing rows for the test.
    base = ["t", "POS_0001", "SKU_001", "A", "dairy"]
    rows = [
        (1, dt.datetime(2026, 12, 1, tzinfo=UTC), *base, " 3", "125000.00", "375000", "HN", "supermarket",
         "2026-11-30T17:00:00+07:00"),
        (2, dt.datetime(2026, 12, 1, tzinfo=UTC), *base, "3.0", "125,000", None, "HN", "supermarket",
         "2026-11-30T10:00:00.5Z"),
        (3, dt.datetime(2026, 12, 1, tzinfo=UTC), *base, "ba", "1.005", "", "HN", "supermarket", "30/11/2026 10:00"),
        (4, dt.datetime(2026, 12, 1, tzinfo=UTC), *base, "3.5", "99999999999999", "0.00", "HN", "supermarket", ""),
    ]
    out = {r["arrival_seq"]: r for r in source_load.conform_arrivals(spark.createDataFrame(rows, POS_ARRIVALS)).collect()}
    assert out[1]["quantity"] == 3 and out[1]["unit_price"] == Decimal("125000.00") and out[1]["conform_errors"] == []
    assert out[1]["timestamp"].replace(tzinfo=None) == dt.datetime(2026, 11, 30, 10, 0)
    assert out[2]["quantity"] == 3 and out[2]["conform_errors"] == ["unit_price"] and out[2]["total_amount"] is None
    assert out[3]["conform_errors"] == ["quantity", "unit_price", "timestamp"] and out[3]["total_amount"] is None
    assert out[4]["conform_errors"] == ["quantity", "unit_price", "timestamp"]
    assert out[4]["total_amount"] == Decimal("0.00")


def test_white_space_and_times_without_seconds_convert(spark):
    # Made-up landing rows for the test.
    rows = [(i, dt.datetime(2026, 12, 1, tzinfo=UTC), "t", "POS_0001", "SKU_001", "A", "dairy", quantity, "5\n", "\u00a05.00", "HN", "kiosk", time)
            for i, (quantity, time) in enumerate([("\t3", "2026-11-30T10:00Z"), ("3\r\n", "2026-11-30T10:00:00Z\n"), (" \t ", "2026-11-30T17:00+07:00")])]
    out = source_load.conform_arrivals(spark.createDataFrame(rows, POS_ARRIVALS)).orderBy("arrival_seq").collect()
    assert [r["quantity"] for r in out] == [3, 3, None] and {r["unit_price"] for r in out} == {Decimal(5)} == {r["total_amount"] for r in out}
    assert [r["conform_errors"] for r in out] == [[], ["timestamp"], []]
    assert {r["timestamp"].replace(tzinfo=None) for r in out if r["timestamp"]} == {dt.datetime(2026, 11, 30, 10)}


def test_daily_load_keeps_the_first_row_of_each_id(spark, sf0001):
    # Made-up sales for the test.
    at = lambda day: dt.datetime(2026, 11, day, tzinfo=UTC)
    sale = lambda key, amount, loaded, quantity=2, store="kiosk": (key, "POS_0001", "SKU_001", "A", "dairy", quantity, Decimal(5), amount, "HN", store, at(1), loaded)
    rows = [sale("a", Decimal(10), at(3)), sale("a", Decimal(11), at(2)), sale("b", Decimal(0), at(2)), sale(None, Decimal(1), at(2)), sale("c", Decimal(4), at(2), store="x"),
            sale("c", Decimal(4), at(2), store=None), sale("d", Decimal(0), at(2), quantity=None), sale("d", Decimal(9), at(3))]
    current = spark.createDataFrame(rows, POS_TRANSACTIONS)
    batch = source_load.conform_arrivals(read_table(spark, sf0001, "pos_arrivals"))
    first = daily.loaded_source(current, batch).checkpoint()
    own = {r["transaction_id"]: (r["total_amount"], r["store_type"]) for r in first.where("length(transaction_id) = 1").collect()}
    assert own == {"a": (11, "kiosk"), "b": (10, "kiosk"), "c": (4, None), "d": (None, "kiosk")}
    assert first.count() > 4
    again = daily.loaded_source(first, batch)
    assert again.exceptAll(first).count() == 0 == first.exceptAll(again).count()


def test_daily_load_publishes_tested_marts(spark, sf0001):
    mart = daily.daily_load_to_marts(spark, sf0001)
    source = spark.table("pos_source")
    assert source.count() == source.select("transaction_id").distinct().count()
    staged = spark.table("stg_pos_transactions")
    assert mart.agg(F.sum("total_transactions")).first()[0] == staged.count() > 0
    assert spark.table("mart_product_performance").agg(F.sum("total_revenue")).first()[0] == mart.agg(F.sum("total_revenue")).first()[0]


def test_ingest_twice_appends_nothing_the_second_time(spark, sf0001):
    target = _scratch(spark, "pos")
    read_table(spark, sf0001, "pos_transactions").write.parquet(target)
    arrivals = os.path.join(sf0001, "pos_arrivals.parquet")
    first = load_jobs.append_arrivals(spark, target, arrivals, _scratch(spark, "quarantine"))
    second = load_jobs.append_arrivals(spark, target, arrivals, _scratch(spark, "quarantine"))
    assert first > 0 and second == 0
    ids = spark.read.schema(POS_TRANSACTIONS).parquet(target).where(F.col("insert_time") == F.lit(
        source_load.DEFAULT_LOAD_TIME)).groupBy("transaction_id").count()
    assert ids.where("count > 1").count() == 0


def test_failed_gate_writes_no_mart_and_clean_input_passes(spark, sf0001):
    location = _scratch(spark, "marts")
    verdict = quality.gated_publish(spark, sf0001, location)
    assert verdict[0][1] == "fail" and verdict[1] == ("mart", "skipped", None)
    assert not os.path.exists(os.path.join(location, "mart_sales_by_region"))
    clean_root = _scratch(spark, "clean")
    raw = read_table(spark, sf0001, "pos_transactions")
    raw.where(F.col("transaction_id").isNotNull()).dropDuplicates(["transaction_id"]).write.parquet(
        os.path.join(clean_root, "pos_transactions.parquet"))
    read_table(spark, sf0001, "column_docs").write.parquet(os.path.join(clean_root, "column_docs.parquet"))
    verdict = quality.gated_publish(spark, clean_root, location)
    assert verdict[0] == ("staging", "pass", 0)
    assert spark.table("mart_sales_by_region").count() > 0


def test_backfill_twice_equals_once(spark, sf0001):
    raw = read_table(spark, sf0001, "pos_transactions")
    once = source_load.backfill_total_amount(raw)
    twice = source_load.backfill_total_amount(once)
    assert once.exceptAll(twice).count() == 0 and once.count() == raw.count()
    assert once.where("total_amount = 0 and quantity * unit_price != 0").count() == 0


def test_retention_drops_old_days_and_trims_cutoff_day(spark):
    rows = [("m", {"job": "j"}, dt.datetime(2026, 11, d, h, tzinfo=UTC), 1.0) for d in (28, 29, 30) for h in (6, 18)]
    df = spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")
    table = f"samples_{uuid.uuid4().hex[:8]}"
    metrics.store_samples(df, table)
    now = dt.datetime(2026, 12, 15, 12, 0, tzinfo=UTC)
    metrics.apply_retention(spark, table, now)
    left = sorted(r["ts"].replace(tzinfo=None) for r in spark.table(table).collect())
    assert left == [dt.datetime(2026, 11, 30, 18)]
    metrics.apply_retention(spark, table, now)
    assert spark.table(table).count() == 1
