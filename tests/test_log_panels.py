"""Log panels over lines stored by day, with counts worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from tillwatch.plans import logs as jobs
from tillwatch.sources.schemas import RAW_LOGS

ARRIVED = dt.datetime(2026, 11, 30, 12, 0, tzinfo=dt.timezone.utc)

# Log lines made up for the test: container, text and time. The last one lies a day ahead.
LINES = [
    ("/fmcg-kafka", "ERROR one", "2026-11-30T17:00:00Z"), ("/fmcg-kafka", "Error two", "2026-11-30T17:30:00Z"),
    ("/fmcg-kafka-connect", "INFO three", "2026-11-30T18:00:00Z"), ("/gov-mysql", "plain", "2026-11-30T17:30:30Z"),
    ("/fmcg-kafka", "INFO late", "2026-11-30T18:00:01Z"), ("x-fmcg-trino", "ERROR no project", "2026-11-30T17:30:00Z"),
    ("/gov-mysql", "FATAL ahead", "2026-12-01T20:00:00Z"),
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("logs") / "lines")
    rows = [(i, "c", name, None, None, "h", ARRIVED, json.dumps({"log": text, "stream": "stdout", "time": when})) for i, (name, text, when) in enumerate(LINES)]
    assert jobs.store_container_logs(spark.createDataFrame(rows, RAW_LOGS), folder) == {"debug_log_filtered": 0, "too_old": 0}
    return folder


def rows_of(df, *names: str) -> set[tuple]:
    if "tick" in df.columns:
        df = df.withColumn("tick", F.date_format("tick", "HH:mm"))
    return {tuple(r[n] for n in names) for r in df.collect()}


def test_selected_lines_lie_in_the_range_and_match_whole_labels(spark, store):
    assert rows_of(jobs.select_logs(spark, "", store), "seq") == {(1,), (2,)}


def test_errors_are_counted_by_service_and_exact_level(spark, store):
    want = {("kafka", f"17:{m:02}", 1 / 300) for m in range(5)} | {(None, f"17:{m:02}", 1 / 300) for m in range(30, 35)}
    assert rows_of(jobs.error_rate_by_service(spark, "", store), "service", "tick", "errors_per_second") == want


def test_levels_are_counted_over_an_hour(spark, store):
    hour = lambda level, first, last: {(level, f"{m // 60}:{m % 60:02}", 1) for m in range(first, last + 1, 5)}
    want = hour("ERROR", 17 * 60, 17 * 60 + 55) | hour("Error", 17 * 60 + 30, 18 * 60) | hour("INFO", 18 * 60, 18 * 60) | hour(None, 17 * 60 + 35, 18 * 60)
    assert rows_of(jobs.level_distribution(spark, "", store), "level", "tick", "line_count") == want


def test_containers_are_ranked_by_lines_and_then_by_name(spark, store):
    found = rows_of(jobs.top_containers(spark, "", store), "tick", "rank", "container", "line_count")
    assert {r[1:] for r in found if r[0] == "17:35"} == {(1, "fmcg-kafka", 2), (2, "gov-mysql", 1)}
    assert {r[1:] for r in found if r[0] == "18:00"} == {(1, "fmcg-kafka", 1), (2, "fmcg-kafka-connect", 1), (3, "gov-mysql", 1)}


def test_label_values_take_services_of_the_chosen_project(spark, store):
    assert rows_of(jobs.log_label_values(spark, "", store), "label", "value") == {
        ("project", "project-a"), ("project", "project-b"), ("service", "kafka"), ("service", "kafka-connect"),
        ("level", "ERROR"), ("level", "Error"), ("level", "INFO"), ("level", "FATAL")}


def test_severe_lines_come_newest_first(spark, store):
    assert [r["text"] for r in jobs.error_stream(spark, "", store).collect()] == ["[x-fmcg-trino] ERROR no project"]


@pytest.mark.parametrize("panel", [jobs.level_distribution, jobs.log_rate, jobs.select_logs, jobs.container_tail])
def test_panels_read_only_the_days_they_show(spark, store, panel, capsys):
    panel(spark, "", store).explain("formatted")
    assert re.search(r"PartitionFilters: \[[^\]]*day", capsys.readouterr().out)
