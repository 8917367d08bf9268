"""Column tests and load constraints on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillwatch.operators import quality, source_load
from tillwatch.operators.quality import ColumnTest
from tillwatch.sources.schemas import POS_TRANSACTIONS


def test_unique_counts_repeated_values_once_and_ignores_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "v string")
    assert [tuple(r) for r in quality.check_unique(df, "v").collect()] == [("a", 3)]


def test_accepted_values_counts_distinct_outsiders_and_passes_nulls(spark):
    df = spark.createDataFrame([("XX",), ("XX",), (None,), ("HN",)], "v string")
    assert [tuple(r) for r in quality.check_accepted_values(df, "v", ["HN"]).collect()] == [("XX", 2)]
    tests = [ColumnTest("source", "t", "v", "accepted_values", ("HN",)), ColumnTest("source", "t", "v", "not_null"),
             ColumnTest("source", "t", "v", "unique")]
    got = {r["test"]: r["failures"] for r in quality.run_tests(df, tests).collect()}
    assert got == {"accepted_values": 1, "not_null": 1, "unique": 1}


def test_constraint_reasons(spark):
    ts = dt.datetime(2026, 11, 30, tzinfo=dt.timezone.utc)
    # Made-up source rows for the test.
    rows = [
        ("dup", "POS_0001", "SKU_001", "A", "dairy", 1, Decimal("1.00"), Decimal("1.00"), "HN", "mini_mart", ts, ts),
        ("dup", "POS_0001", "SKU_001", "A", "dairy", 1, Decimal("1.00"), Decimal("1.00"), "HN", "mini_mart", ts, ts),
        (None, "POS_00001_X", "SKU_001", "A", "dairy", 0, Decimal("1.00"), None, "HANOI1", None, ts, None),
        ("ok", "POS_0002", "SKU_002", "B", "juice", 2, Decimal("5.00"), Decimal("10.00"), "HCM", "supermarket", ts, ts),
    ]
    out = source_load.enforce_constraints(spark.createDataFrame(rows, POS_TRANSACTIONS)).collect()
    reasons = sorted(tuple(r["reasons"]) for r in out)
    assert reasons == [
        ("check:quantity", "null:store_type", "null:total_amount", "null:transaction_id", "too_long:pos_id",
         "too_long:region"),
        ("duplicate_key",),
        ("duplicate_key",),
    ]


def test_an_id_with_a_line_end_breaks_its_rule(spark):
    ts = dt.datetime(2026, 11, 30, tzinfo=dt.timezone.utc)
    # Made-up source rows for the test.
    rows = [("x", pos, product, "A", "dairy", 1, Decimal(1), Decimal(1), "HN", "kiosk", ts, ts) for pos, product in
            [("POS_0001", "SKU_012"), ("POS_0001\n", "SKU_012\n"), ("POS_1001", "SKU_000"), (" POS_0001", None)]]
    found = {r["rule"]: r["failures"] for r in quality.check_documented_rules(spark.createDataFrame(rows, POS_TRANSACTIONS)).collect()}
    assert found["pos_id_range"] == 3 and found["product_id_range"] == 2
