"""Table writes survive failures and reruns; malformed JSON and short alerts follow their rules."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tillwatch.functions.strict_json import string_members
from tillwatch.operators import alerts, lineage
from tillwatch.plans.source_load import load_with_constraints
from tillwatch.session import work_dir
from tillwatch.sources.sinks import materialize_table, table_comment
from tillwatch.sources.tables import read_table


def test_a_failed_rebuild_leaves_the_old_table(spark):
    name, place = f"mart_{uuid.uuid4().hex[:8]}", work_dir(spark, "mart")
    materialize_table(spark.range(3).toDF("a"), name, place, "the first's build")
    with pytest.raises(Exception):
        materialize_table(spark.range(3).select(F.raise_error(F.lit("stop")).cast("long").alias("a")), name, place)
    assert spark.table(name).count() == 3 and table_comment(spark, name) == "the first's build"
    assert materialize_table(spark.range(5).toDF("b"), name, place).columns == ["b"]


def test_loading_twice_adds_nothing(spark, sf0001):
    rows = read_table(spark, sf0001, "pos_transactions")
    target, quarantine = work_dir(spark, "target"), work_dir(spark, "quarantine")
    load_with_constraints(rows, target, quarantine)
    n = spark.read.parquet(target).count()
    load_with_constraints(rows, target, quarantine)
    assert n == spark.read.parquet(target).count() > 0


def test_only_string_members_of_one_object_count(spark):
    texts = ['{"log":"a","x":{"y":"b"}}', '{"log":5}', '{"log":"a"} more', '{"log":"a"},{"log":"b"}', "{'log':'a'}", '["log"]', '{"log":"a', "", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r[0] for r in frame.orderBy("i").select(string_members(F.col("t"), {"log": "log", "y": "x.y"})).collect()]
    assert tuple(found[0]) == ("a", "b") and found[1]["log"] is None and found[5]["log"] is None
    assert [found[i] for i in (2, 3, 4, 6, 8)] == [None] * 5


def test_lineage_follows_long_chains(spark):
    edges = spark.createDataFrame([("n", f"t{i}", "n", f"t{i + 1}") for i in range(12)], "src_namespace string, src_name string, dst_namespace string, dst_name string")
    found = lineage.closure(edges)
    assert found.count() == 12 * 13 // 2 and found.agg(F.max("depth")).first()[0] == 12


def test_nobody_hears_of_an_alert_that_ended_within_the_wait(spark):
    at = lambda minute, second=0: dt.datetime(2026, 11, 30, 12, minute, second, tzinfo=dt.timezone.utc)
    # Alerts made up for the test: a warning of 30 s, and one of 20 minutes under another name.
    rows = [("Short", "warning", at(0), at(0, 30)), ("Long", "warning", at(0), at(20))]
    episodes = spark.createDataFrame(rows, "alertname string, severity string, firing_at timestamp, resolved_at timestamp")
    sent = alerts.notification_schedule(episodes, at(59)).orderBy("sent_at").collect()
    assert {r["alertname"] for r in sent} == {"Long"}
    assert [(r["reason"], r["firing_count"]) for r in sent] == [("first", 1), ("resolved", 0)]
