"""Log collector and panel edge cases on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tillwatch.operators import logs as L
from tillwatch.plans import logs as jobs
from tillwatch.sources.schemas import RAW_LOGS

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 11, 30, 12, 0, tzinfo=UTC)


def _raw(spark, rows):
    # Made-up container log rows for the test.
    out = []
    for i, (name, line, when) in enumerate(rows):
        raw = line if when is None else json.dumps({"log": line + "\n", "stream": "stdout",
                                                    "time": when.strftime("%Y-%m-%dT%H:%M:%S.%f") + "123Z"})
        out.append((i, "c" * 64, name, "fmcg", None, "docker-00000", T0, raw))
    return spark.createDataFrame(out, RAW_LOGS)


def test_relabel_and_filter(spark):
    df = _raw(spark, [("/fmcg-kafka-connect", "x", T0), ("/fmcg-kafka-ui", "x", T0), ("/other-app", "x", T0),
                      ("/gov-airflow-scheduler", "x", T0)])
    out = {r["seq"]: r for r in L.relabel(df).collect()}
    assert set(out) == {0, 1, 3}
    assert (out[0]["container"], out[0]["project"], out[0]["service"]) == ("fmcg-kafka-connect", "project-a",
                                                                         "kafka-connect")
    assert out[1]["service"] == "kafka-ui"
    assert (out[3]["project"], out[3]["service"]) == ("project-b", "airflow-scheduler")


def test_level_detection_examples(spark):
    lines = ["WARNING a", "debug b", "INFO 0 errors", "no_errors INFO", "plain", "<Information> x"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(L.level_of(F.col("line"))).collect()]
    assert got == ["WARN", "debug", "INFO", "error", None, "Info"]


def test_docker_json_unwrap_and_truncated(spark):
    when = dt.datetime(2026, 11, 30, 11, 59, 59, 123456, tzinfo=UTC)
    df = _raw(spark, [("/fmcg-kafka", "tab\there Hà Nội", when), ("/fmcg-kafka", '{"log":"cut', None)])
    out = {r["seq"]: r for r in L.parse_docker_json(df).collect()}
    assert out[0]["parsed"] and out[0]["line"] == "tab\there Hà Nội" and out[0]["stream"] == "stdout"
    assert out[0]["ts"] == when.replace(tzinfo=None) or out[0]["ts"].replace(tzinfo=None) == when.replace(tzinfo=None)
    assert not out[1]["parsed"] and out[1]["line"] == '{"log":"cut' and out[1]["stream"] is None


def test_debug_drop_is_case_sensitive_and_old_lines_rejected(spark):
    old = T0 - dt.timedelta(hours=169)
    edge = T0 - dt.timedelta(hours=168)
    df = _raw(spark, [("/fmcg-kafka", "DEBUG x", T0), ("/fmcg-kafka", "debug x", T0), ("/fmcg-kafka", "none", T0),
                      ("/fmcg-kafka", "INFO old", old), ("/fmcg-kafka", "INFO edge", edge)])
    collected = L.collect_lines(df)
    kept = sorted(r["seq"] for r in L.kept_lines(collected).collect())
    assert kept == [1, 2, 4]
    drops = {r["drop_reason"]: r["dropped"] for r in L.drop_counts(collected).collect()}
    assert drops == {L.DROP_REASON_DEBUG: 1, L.DROP_REASON_OLD: 1}


def test_trailing_count_edges(spark):
    t = dt.datetime(2026, 11, 30, 12, 5, tzinfo=UTC)
    rows = [(1, t - dt.timedelta(minutes=5), "a"), (2, t, "a")]
    df = spark.createDataFrame(rows, "seq long, ts timestamp, container string")
    out = {r["tick"].replace(tzinfo=None): r["line_count"] for r in
           L.count_over_time(df, ["container"], 300, 60, t - dt.timedelta(minutes=5), t).collect()}
    assert out[t.replace(tzinfo=None)] == 1
    assert out[(t - dt.timedelta(minutes=5)).replace(tzinfo=None)] == 1


def test_count_over_time_matches_brute_force(spark, sf001):
    logs = jobs.ingest_container_logs(spark, sf001).select("container", "ts").collect()
    got = {(r["container"], r["tick"]): r["line_count"] for r in jobs.log_count_over_time(spark, sf001).collect()}
    start, end = jobs.WINDOW_START.replace(tzinfo=None), jobs.WINDOW_END.replace(tzinfo=None)
    want: dict = {}
    for r in logs:
        ts = r["ts"]
        tick = ts.replace(second=0, microsecond=0)
        if tick < ts:
            tick += dt.timedelta(minutes=1)
        for k in range(5):
            t = tick + dt.timedelta(minutes=k)
            if start <= t <= end:
                want[(r["container"], t)] = want.get((r["container"], t), 0) + 1
    assert got == want


def test_container_tail_and_error_stream_limits(spark, sf001):
    tail = jobs.container_tail(spark, sf001)
    assert tail.groupBy("container").agg(F.max("position").alias("m")).where("m > 1000").count() == 0
    assert jobs.error_stream(spark, sf001).count() <= 1000
