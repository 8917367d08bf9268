"""The log dashboard, recurring faults, and upkeep of stored lines."""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections import Counter

from pyspark.sql import functions as F

from tillwatch.operators import log_store
from tillwatch.operators import logs as L
from tillwatch.plans import logs as jobs
from tillwatch.session import work_dir
from tillwatch.sources.schemas import RAW_LOGS
from tillwatch.sources.tables import read_table

UTC = dt.timezone.utc


def test_each_panel_equals_its_own_query(spark, sf001):
    found = Counter(tuple(r) for r in jobs.log_dashboard(spark, sf001).collect())
    hour = F.col("tick") >= F.lit(jobs.LAST_HOUR_START)
    want = Counter()
    for panel, job, series, value in ((1, jobs.log_volume_by_project, "project", "lines_per_second"), (2, jobs.error_rate_by_service, "service", "errors_per_second"),
                                      (8, jobs.level_distribution, "level", "line_count"), (9, jobs.top_containers, "container", "line_count")):
        want.update((panel, r[series], r["tick"], None, float(r[value]), None) for r in job(spark, sf001).where(hour).collect())
    want.update((3, None, r["ts"], r["seq"], None, r["text"]) for r in jobs.error_stream(spark, sf001).collect())
    want.update((4 + L.TAILED_CONTAINERS.index(r["container"]), r["container"], r["ts"], r["seq"], None, r["line"]) for r in jobs.container_tail(spark, sf001).collect())
    assert found == want and {k[0] for k in found} == set(range(1, 10))


def test_signatures_hide_words_with_digits_only(spark, sf001):
    lines = jobs.ingest_container_logs(spark, sf001)
    odd_line = lines.limit(1).withColumns({"level": F.lit("wArN"), "line": F.lit("retry 3 of job af25-x9 at 10:02 é7 " + "x" * 50_000)})
    lines = lines.unionByName(odd_line)
    want = {}
    for r in lines.collect():
        if (r["level"] or "").upper() in L.SEVERE_LEVELS:
            text = re.sub("[A-Za-z0-9]+", lambda m: "#" if re.search("[0-9]", m[0]) else m[0], r["line"])
            want.setdefault(text, []).append((r["ts"], r["container"]))
    found = {r["signature"]: tuple(r)[1:] for r in L.error_signatures(lines).collect()}
    assert found == {k: (len(v), sorted({c for _, c in v}), min(v)[0], max(v)[0]) for k, v in want.items()}
    assert "retry # of job #-# at #:# é# " + "x" * 50_000 in found


def test_compaction_leaves_each_line_once_in_few_files(spark, sf001):
    name, place = f"lines_{uuid.uuid4().hex[:8]}", work_dir(spark, "lines")
    raw = read_table(spark, sf001, "raw_logs")
    for part in (2, 0, 1):  # the order in which lines arrive doesn't matter
        log_store.store_lines(raw.where(F.col("seq") % 3 == part).repartition(4), name, place)
    # Made up for the test: lines that aren't JSON get the time they were read, so their copies lie on different days.
    cut = lambda seq, container, day: (seq, container, "/gov-mysql", None, None, "h", dt.datetime(2026, 12, day, tzinfo=UTC), '{"log": "cut')
    log_store.store_lines(spark.createDataFrame([cut(-1, "c", 3), cut(-2, "c", 2), cut(-3, "d", 2), cut(-2 + 10**9, "c", 4)], RAW_LOGS), name, place)
    before = {r["seq"]: r for r in spark.table(name).collect()}
    kept = {r["seq"]: (r["container_id"], r["raw"]) for r in raw.collect() if r["seq"] in before}
    first = {}
    for seq in sorted(kept):
        first.setdefault(kept[seq], seq)
    want = {seq: before[seq] for seq in [*first.values(), -2, -3]}
    for _ in range(2):
        log_store.compact(spark, name, place)
        assert {r["seq"]: r for r in spark.table(name).collect()} == want and spark.table(name).count() == len(want) < len(before)
        files = spark.table(name).select("day", F.input_file_name().alias("file")).distinct().groupBy("day").count()
        assert files.where("count > 1").isEmpty()
    assert {r["seq"] for r in jobs.compact_stored_logs(spark, sf001).collect()} == set(first.values())


def test_compaction_of_an_empty_table(spark):
    name, place = f"lines_{uuid.uuid4().hex[:8]}", work_dir(spark, "lines")
    log_store.store_lines(spark.createDataFrame([], RAW_LOGS), name, place)
    log_store.compact(spark, name, place)
    assert spark.table(name).isEmpty()
