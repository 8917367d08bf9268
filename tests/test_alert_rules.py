"""The metric and alert jobs over half an hour of one exporter, with values worked out by hand.

The exporter is scraped every minute from 06:00 to 06:30; the scrapes of 06:20 to 06:22 fail.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillwatch.plans import alerts, metrics
from tillwatch.sources.schemas import STATSD_LINES

START = dt.datetime(2026, 11, 30, 6, 0, tzinfo=dt.timezone.utc)

# Lines made up for the test, with the second after 06:00 at which they arrive.
LINES = [
    (10, "airflow.ti.successes:1|c"), (10, "airflow.ti.failures:1|c"),
    (310, "airflow.ti.successes:3|c"), (310, "airflow.ti.failures:1|c"),
    (30, "airflow.dagrun.duration.failed.d1:1000|ms"), (330, "airflow.dagrun.duration.failed.d1:1000|ms"),
    (630, "airflow.dagrun.duration.success.d1:400000|ms"), (750, "airflow.dagrun.duration.success.d1:100000|ms"),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    at = lambda seconds: START + dt.timedelta(seconds=seconds)
    folder = str(tmp_path_factory.mktemp("metrics"))
    spark.createDataFrame([(i, "e1", at(s), line) for i, (s, line) in enumerate(LINES)], STATSD_LINES).write.parquet(f"{folder}/statsd_lines.parquet")
    scrapes = [("airflow-statsd", "e1", at(60 * m), m not in (20, 21, 22)) for m in range(31)]
    spark.createDataFrame(scrapes, "job string, instance string, ts timestamp, ok boolean").write.parquet(f"{folder}/scrapes.parquet")
    return folder


def by_tick(df, value: str) -> dict[str, float]:
    rows = df.select(F.date_format("tick", "HH:mm:ss").alias("at"), value).collect()
    found = {r["at"]: r[value] for r in rows}
    assert len(found) == len(rows)
    return found


def ticks(first: str, last: str) -> list[str]:
    """Every half minute from ``first`` to ``last``, both as mm:ss after 06:00."""
    a, b = (60 * int(t[:2]) + int(t[3:]) for t in (first, last))
    return [f"06:{s // 60:02}:{s % 60:02}" for s in range(a, b + 1, 30)]


def test_failed_runs_breach_while_their_rise_is_in_range(spark, root):
    # On the minute the samples span the whole range; in between, four of its five minutes.
    assert by_tick(alerts.alert_dag_failed(spark, root), "value") == pytest.approx(
        {t: 1.0 if t.endswith("00") else 1.25 for t in ticks("06:00", "10:00")})


def test_slow_runs_breach_until_the_mean_falls(spark, root):
    assert by_tick(alerts.alert_slo_violated(spark, root), "value") == {t: 400.0 for t in ticks("11:00", "12:30")}


def test_failed_scrapes_breach(spark, root):
    assert by_tick(alerts.alert_exporter_down(spark, root), "value") == {t: 0.0 for t in ticks("20:00", "22:30")}


def test_failure_rate_compares_what_was_added(spark, root):
    assert by_tick(alerts.alert_task_failure_rate(spark, root), "value") == pytest.approx({t: 0.25 for t in ticks("06:00", "20:00")})


def test_latest_samples_and_rates(spark, root):
    own = F.col("metric") == "airflow_ti_successes"
    latest = metrics.latest_sample_at_ticks(spark, root).where(own)
    assert by_tick(latest, "value") == {t: 1.0 for t in ticks("01:00", "05:30")} | {t: 4.0 for t in ticks("06:00", "34:30")}
    assert latest.first()["labels"] == {"job": "airflow-statsd", "instance": "e1"}
    assert by_tick(metrics.counter_rate(spark, root).where(own), "rate")["06:16:00"] == pytest.approx(3 / 900)


def test_episodes_wait_for_their_hold(spark, root):
    time = lambda name: F.date_format(name, "mm:ss").alias(name)
    found = alerts.alert_episodes(spark, root).select("alertname", "dag_id", time("pending_at"), time("firing_at"), time("resolved_at")).collect()
    assert sorted(map(tuple, found)) == [
        ("AirflowDagFailed", "d1", "06:00", "06:00", "10:30"), ("AirflowSchedulerDown", None, "20:00", "22:00", "23:00"),
        ("HighDagTaskFailureRate", None, "06:00", "11:00", "20:30"), ("PipelineSLOViolated", "d1", "11:00", "12:00", "13:00")]
