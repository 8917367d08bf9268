"""What jobs leave behind besides the rows they return, and that a second run adds nothing to it."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tillwatch.operators import logs as L
from tillwatch.plans import catalog, logs, metrics, source_load
from tillwatch.session import work_dir
from tillwatch.sources.sinks import materialize_table
from tillwatch.sources.tables import read_table


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_arrivals_that_do_not_convert_are_quarantined_once(spark, sf0001):
    place = work_dir(spark, "steps")
    for _ in range(2):
        typed = source_load.conform_pos_arrivals(spark, sf0001, location=place)
        assert same(spark.read.parquet(f"{place}/quarantine"), typed.where("size(conform_errors) > 0"))


def test_a_batch_is_appended_once(spark, sf0001):
    place = work_dir(spark, "steps")
    first = source_load.ingest_pos_arrivals(spark, sf0001, location=place)
    assert first.count() > 0 == source_load.ingest_pos_arrivals(spark, sf0001, location=place).count()
    assert same(spark.read.parquet(f"{place}/pos_transactions"), first)


def test_clean_and_violating_rows_are_kept_apart(spark, odd):
    place, source = work_dir(spark, "steps"), read_table(spark, odd, "pos_transactions")
    for _ in range(2):
        bad = source_load.enforce_source_constraints(spark, odd, place)
        assert bad.count() + spark.read.parquet(f"{place}/pos_transactions").count() == source.count()
    with pytest.raises(source_load.ConstraintViolation):
        source_load.enforce_source_constraints(spark, odd, strict=True)


def test_dropped_lines_are_counted(spark, sf001):
    place = work_dir(spark, "steps")
    counts = lambda folder: {r["reason"]: r["rows"] for r in spark.read.parquet(f"{place}/{folder}").collect()}
    total = read_table(spark, sf001, "raw_logs").count()
    kept = logs.drop_debug_logs(spark, sf001, f"{place}/debug")
    assert kept.where("level = 'DEBUG'").isEmpty() and counts("debug/counts") == {L.DROP_REASON_DEBUG: total - kept.count()} and kept.count() < total
    fresh = logs.reject_old_logs(spark, sf001, f"{place}/old")
    assert counts("old/counts") == {L.DROP_REASON_OLD: total - fresh.count()} and 0 < fresh.count() < total
    lines = logs.ingest_container_logs(spark, sf001, f"{place}/all")
    assert lines.count() + sum(counts("all/drops").values()) == L.relabel(read_table(spark, sf001, "raw_logs")).count()
    assert same(lines, logs.panel_lines(spark, sf001, None))


def test_bad_lines_and_events_are_counted(spark, sf001):
    place = work_dir(spark, "steps")
    lines = metrics.parse_statsd_lines(spark, sf001, place)
    counted = spark.read.parquet(f"{place}/line_counts").agg(F.sum("lines"), F.sum("malformed_lines"), F.sum("unmapped_lines")).first()
    assert tuple(counted)[:2] == (lines.count(), lines.where("malformed").count())
    assert metrics.map_statsd_metrics(spark, sf001, place).count() == counted[0] - counted[1] - counted[2]
    catalog.lineage_edges(spark, sf001, f"{place}/events")
    events = catalog.parsed_events(spark, sf001)
    assert spark.read.parquet(f"{place}/events/counts").first()["rows"] == events.where("not valid").count() > 0


def test_expired_samples_are_deleted(spark, sf0001, tmp_path):
    every = metrics.metrics_from_statsd(spark, sf0001)
    left = metrics.keep_samples(spark, sf0001, location=str(tmp_path), now=metrics.RETENTION_NOW)
    cutoff = metrics.RETENTION_NOW - metrics.RETENTION_KEEP
    flat = lambda df: df.withColumn("labels", F.array_sort(F.map_entries("labels")))
    assert same(flat(left), flat(every.where(F.col("ts") >= F.lit(cutoff)))) and 0 < left.count() < every.count()
    stored = [str(p) for p in tmp_path.glob("metrics_*/samples/day=*/*.parquet")]
    assert spark.read.parquet(*stored).count() == left.count()
    gone = metrics.keep_samples(spark, sf0001, location=str(tmp_path / "later"), now=metrics.RETENTION_NOW + dt.timedelta(days=3))
    assert gone.isEmpty() and not list((tmp_path / "later").glob("metrics_*/samples/day=*/*.parquet"))


def test_a_table_is_there_throughout_a_rebuild(spark):
    name, place = f"built_{uuid.uuid4().hex[:8]}", work_dir(spark, "built")
    first = materialize_table(spark.range(3), name, place)
    second = materialize_table(spark.range(5), name, place)
    assert (first.count(), second.count(), spark.table(name).count()) == (3, 5, 5)
    other = materialize_table(spark.range(2).withColumn("text", F.lit("x")), name, place, "it's new")
    assert other.columns == ["id", "text"] and spark.table(name).count() == 2
