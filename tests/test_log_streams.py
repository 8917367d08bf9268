"""Log streams that stop, go on with new files, and meet lines dated far ahead."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tillwatch.operators import logs as L
from tillwatch.sources.schemas import RAW_LOGS
from tillwatch.streaming import logs as streams

NOON = dt.datetime(2026, 11, 30, 12, 0, tzinfo=dt.timezone.utc)


@pytest.fixture
def land(spark, tmp_path):
    """Land one file of made-up log lines, given as (text, minutes after noon)."""
    def add(first_seq: int, lines: list[tuple[str, int]]) -> None:
        when = lambda minutes: (NOON + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows = [(first_seq + i, "c", "/fmcg-kafka", None, None, "h", NOON, json.dumps({"log": text, "stream": "stdout", "time": when(m)})) for i, (text, m) in enumerate(lines)]
        spark.createDataFrame(rows, RAW_LOGS).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))

    return add


def test_counts_outlive_restarts_and_late_lines_still_count(spark, land, tmp_path):
    place = lambda name: str(tmp_path / name)
    a_week = 7 * 24 * 60
    batches = [[("DEBUG x", 0), ("INFO two days ahead", 2880), ("INFO now", 0)], [("INFO old", 1 - a_week), ("INFO now too", 0), ("DEBUG y", 0), ("INFO too old", -1 - a_week)]]
    for i, lines in enumerate(batches):
        land(10 * i, lines)
        streams.start_collector(spark, place("landing"), place("lines"), place("lines-at")).awaitTermination()
        streams.start_drop_counts(spark, place("landing"), place("drops"), place("drops-at")).awaitTermination()
        streams.start_rates(spark, place("lines"), place("buckets"), place("top"), place("rates-at"), NOON, NOON).awaitTermination()
    assert sorted(r["seq"] for r in spark.read.parquet(place("lines")).collect()) == [1, 2, 10, 11]
    assert {r["drop_reason"]: r["dropped"] for r in streams.dropped_by_reason(spark, place("drops")).collect()} == {L.DROP_REASON_DEBUG: 2, L.DROP_REASON_OLD: 1}
    buckets = streams.current_buckets(spark.read.parquet(place("buckets")))
    assert sorted(r["line_count"] for r in buckets.collect()) == [1, 1, 2]
    rates = streams.rates_from_buckets(buckets, NOON, NOON).collect()
    assert {(r["range_seconds"], r["line_count"]) for r in rates} == {(300, 2), (3600, 2)}


def test_files_that_have_landed_are_collected_together(spark, land, tmp_path):
    for seq in range(3):
        land(seq, [("INFO now", 0)])
    query = streams.start_collector(spark, str(tmp_path / "landing"), str(tmp_path / "lines"), str(tmp_path / "lines-at"))
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [3]
