"""StatsD parsing, mapping, series state and range functions."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from tillwatch.functions.ticks import US
from tillwatch.operators import samples as S
from tillwatch.operators import statsd
from tillwatch.plans import metrics as jobs
from tillwatch.sources.schemas import STATSD_LINES

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 11, 30, 6, 0, tzinfo=UTC)


def _lines(spark, lines, exporter="e1"):
    # Made-up StatsD lines for the test.
    rows = [(i, exporter, T0 + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, STATSD_LINES)


def test_parse_well_formed_and_malformed(spark):
    lines = ["airflow.ti.successes:1|c", "airflow.x:+3|g", "airflow.y:2.5e1|ms|@0.5", "", "a:b|c", "a:1|x",
             "a:1|c|@2", "a b:1|c", "a:" + "9" * 600 + "|g", "a:1|C"]
    out = statsd.parse_lines(_lines(spark, lines)).orderBy("seq").collect()
    assert [r["malformed"] for r in out] == [False, False, False] + [True] * 7
    assert out[1]["signed"] and out[1]["value"] == 3.0
    assert out[2]["value"] == 25.0 and out[2]["sample_rate"] == 0.5 and out[2]["metric_type"] == "ms"


def test_mapping_rules(spark):
    lines = ["airflow.dagrun.duration.success.d1:1|ms", "airflow.dagrun.duration.success.a.b:1|ms",
             "airflow.ti.finish.d.t.success:1|c", "airflow.pool.open_slots.default_pool:3|g",
             "airflow.scheduler.orphaned_tasks.adopted:1|c", "airflow.unknown:1|c"]
    out = {r["seq"]: r for r in statsd.map_metrics(statsd.parse_lines(_lines(spark, lines))).collect()}
    assert set(out) == {0, 2, 3, 4}
    assert out[0]["metric"] == "airflow_dagrun_duration_success" and out[0]["labels"] == {"dag_id": "d1"}
    assert out[2]["labels"] == {"dag_id": "d", "task_id": "t", "state": "success"}
    assert out[3]["metric"] == "airflow_pool_open_slots" and out[3]["labels"] == {"pool": "default_pool"}
    assert out[4]["metric"] == "airflow_scheduler_orphaned_tasks_adopted" and out[4]["labels"] == {}


def test_gauge_deltas_and_sets(spark):
    lines = ["airflow.executor.open_slots:10|g", "airflow.executor.open_slots:+3|g",
             "airflow.executor.open_slots:-5|g", "airflow.executor.open_slots:7|g"]
    mapped = statsd.map_metrics(statsd.parse_lines(_lines(spark, lines)))
    got = [r["value"] for r in statsd.gauge_series(mapped).orderBy("seq").collect()]
    assert got == [10.0, 13.0, 8.0, 7.0]


def test_counter_running_total_with_sample_rate_across_chunks(spark):
    lines = ["airflow.ti.successes:1|c|@0.5"] * 200
    mapped = statsd.map_metrics(statsd.parse_lines(_lines(spark, lines)))
    got = [r["value"] for r in statsd.counter_series(mapped).orderBy("seq").collect()]
    assert got == [2.0 * (i + 1) for i in range(200)]


def test_histogram_buckets(spark):
    lines = ["airflow.dagrun.duration.success.d:30000|ms", "airflow.dagrun.duration.success.d:5000|ms"]
    mapped = statsd.map_metrics(statsd.parse_lines(_lines(spark, lines)))
    rows = statsd.histogram_series(mapped).collect()
    buckets = {r["labels"]["le"]: r["value"] for r in rows if r["metric"].endswith("_bucket")}
    assert buckets["10"] == 1.0 and buckets["30"] == 2.0 and buckets["+Inf"] == 2.0
    total = [r["value"] for r in rows if r["metric"].endswith("_sum")][0]
    assert total == 35.0


def _grid_and_changes(spark, values, times_s):
    grid = spark.createDataFrame(
        [("e1", T0 + dt.timedelta(seconds=t), k + 1) for k, t in enumerate(times_s)], "exporter string, scrape_ts timestamp, k int")
    rows, prev, cd = [], None, 0.0
    for k, (v, t) in enumerate(zip(values, times_s)):
        if prev is not None and v < prev:
            cd += prev
        rows.append(("e1", "m", "[]", {}, "counter", k + 1, T0 + dt.timedelta(seconds=t), float(v), cd, 1))
        prev = v
    changes = spark.createDataFrame(rows, "exporter string, metric string, labels_key string, labels map<string,string>, "
                                          "kind string, k int, scrape_ts timestamp, state double, cd double, first_k int")
    return grid, changes


def test_increase_example_with_reset(spark):
    grid, changes = _grid_and_changes(spark, [5, 8, 2, 4], [0, 100, 200, 300])
    tick = T0 + dt.timedelta(seconds=300)
    out = S.counter_increase(changes, grid, 300, 300, tick, tick).collect()
    assert len(out) == 1 and abs(out[0]["increase"] - 7.0) < 1e-9


def test_increase_needs_two_samples(spark):
    grid, changes = _grid_and_changes(spark, [5], [0])
    tick = T0 + dt.timedelta(seconds=300)
    assert S.counter_increase(changes, grid, 300, 300, tick, tick).count() == 0


def _dense_increase(pdf: pd.DataFrame, t_us: int, r_us: int):
    s = pdf[(pdf.us >= t_us - r_us) & (pdf.us <= t_us)].sort_values("us")
    if len(s) < 2:
        return None
    v = s.value.tolist()
    raw = v[-1] - v[0] + sum(a for a, b in zip(v, v[1:]) if b < a)
    span = (s.us.iloc[-1] - s.us.iloc[0]) / US
    mean = span / (len(s) - 1)
    sg, eg = (s.us.iloc[0] - (t_us - r_us)) / US, (t_us - s.us.iloc[-1]) / US
    if raw > 0 and v[0] >= 0:
        sg = min(sg, span * v[0] / raw)
    sg = mean / 2 if sg >= 1.1 * mean else sg
    eg = mean / 2 if eg >= 1.1 * mean else eg
    return raw * (span + sg + eg) / span


def test_sparse_increase_matches_dense_samples(spark, sf0001):
    metric = "airflow_ti_successes"
    dense = jobs.samples(spark, sf0001, [metric]).where(F.col("metric") == metric)
    pdf = dense.select("exporter", F.unix_micros("ts").alias("us"), "value").toPandas()
    got = {(r["labels"]["instance"], int(r["tick"].replace(tzinfo=UTC).timestamp() * US)): r["increase"]
           for r in jobs.increases(spark, sf0001, 300, [metric]).collect()}
    checked = 0
    for (exp, t_us), inc in got.items():
        want = _dense_increase(pdf[pdf.exporter == exp], t_us, 300 * US)
        assert want is not None and abs(want - inc) < 1e-6 * max(1.0, abs(want))
        checked += 1
    assert checked > 0


def test_few_metrics_need_few_rules(spark):
    some = ["airflow_ti_failures", "airflow_dagrun_duration_failed_count"]
    rules = statsd.rules_for(some)
    assert len(rules) < len(statsd.MAPPINGS) and statsd.rules_for(None) == statsd.MAPPINGS
    parsed = statsd.parse_lines(_lines(spark, ["airflow.ti.failures:1|c", "airflow.dagrun.duration.failed.etl:5|ms", "airflow.dag.ti.failures.duration:1|ms", "airflow.pool.open_slots.a:1|g"]))
    read = lambda mapped: sorted((r["metric"], r["labels_key"], r["inc"]) for r in statsd.metric_events(mapped, some).collect())
    assert read(statsd.map_metrics(parsed, rules)) == read(statsd.map_metrics(parsed)) and len(read(statsd.map_metrics(parsed, rules))) == 2


def test_lines_find_their_scrapes_across_gaps(spark):
    at = lambda s: T0 + dt.timedelta(seconds=s)
    scrapes = spark.createDataFrame([("e1", at(s)) for s in (5000, 5010, 20000)] + [("e2", at(0))], "exporter string, scrape_ts timestamp")
    events = spark.createDataFrame([("e1", at(s)) for s in (0, 5000, 5001, 5011, 19999, 20001)] + [("e3", at(0))], "exporter string, ts timestamp")
    found = S.assign_next_scrape(events, S.scrape_grid(scrapes)).orderBy("ts").collect()
    assert [r["k"] for r in found] == [1, 1, 2, 3, 3]


def _above_last_shuffle(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[: plan.index("Exchange")]


def test_latest_samples_are_repeated_after_the_last_shuffle(spark, sf0001):
    last = _above_last_shuffle(jobs.latest_sample_at_ticks(spark, sf0001))
    assert "Generate inline" in last and "Window" not in last


def test_increases_are_repeated_after_the_last_shuffle(spark, sf0001):
    last = _above_last_shuffle(jobs.counter_increase(spark, sf0001))
    assert "Generate inline" in last and "Window" not in last


def test_rates_are_repeated_after_the_last_shuffle(spark, sf0001):
    last = _above_last_shuffle(jobs.counter_rate(spark, sf0001))
    assert "Generate inline" in last and "Window" not in last


def test_kept_samples_are_repeated_after_the_last_shuffle(spark, sf0001):
    last = _above_last_shuffle(jobs.expire_old_samples(spark, sf0001))
    assert "Generate inline" in last and "Window" not in last


def test_samples_are_repeated_after_the_last_shuffle(spark, sf0001):
    last = _above_last_shuffle(jobs.metrics_from_statsd(spark, sf0001))
    assert "Generate inline" in last and "Window" not in last


def _moves_by_series(spark, job, root):
    """How often rows are shuffled by the series they belong to, where scrapes are too many to be broadcast."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    return sum("Exchange hashpartitioning" in line and "labels_key" in line for line in plan.splitlines())


def test_increases_move_events_to_their_series_once(spark, sf0001):
    assert _moves_by_series(spark, jobs.counter_increase, sf0001) == 1


def test_rates_move_events_to_their_series_once(spark, sf0001):
    assert _moves_by_series(spark, jobs.counter_rate, sf0001) == 1


def test_kept_samples_move_events_to_their_series_once(spark, sf0001):
    assert _moves_by_series(spark, jobs.expire_old_samples, sf0001) == 1


def test_samples_move_events_to_their_series_once(spark, sf0001):
    assert _moves_by_series(spark, jobs.metrics_from_statsd, sf0001) == 1


def test_ticks_know_the_scrapes_of_their_range(spark):
    grid = spark.createDataFrame([("e1", T0 + dt.timedelta(seconds=s), k) for k, s in enumerate((30, 60, 200), 1)], "exporter string, scrape_ts timestamp, k int")
    ticks = lambda closed: [(r["pos"], r["k_lo"], r["k_hi"]) for r in S.exporter_ticks(grid, 60, T0, T0 + dt.timedelta(seconds=300), 60, closed).orderBy("pos").collect()]
    assert ticks(True) == [(0, 1, None), (1, 1, 2), (2, 2, 2), (3, 3, 2), (4, 3, 3), (5, None, 3)]
    assert ticks(False) == [(0, 1, None), (1, 1, 2), (2, 3, 2), (3, 3, 2), (4, 3, 3), (5, None, 3)]


def test_a_scrape_reads_events_of_several_chunks(spark):
    at = lambda s: T0 + dt.timedelta(seconds=s)
    grid = S.scrape_grid(spark.createDataFrame([("e1", at(s)) for s in (10, 1000, 1010)], "exporter string, scrape_ts timestamp"))
    lines = [(1, 5, "airflow.ti.successes:1|c"), (2, 20, "airflow.ti.successes:2|c"), (3, 900, "airflow.ti.successes:4|c"), (4, 20, "airflow.pool.open_slots.a:7|g"), (5, 900, "airflow.pool.open_slots.a:-2|g"),
             (6, 1005, "airflow.pool.open_slots.a:3|g")]
    parsed = statsd.parse_lines(spark.createDataFrame([(n, "e1", at(s), line) for n, s, line in lines], "seq long, exporter string, ts timestamp, line string"))
    events = statsd.metric_events(S.assign_next_scrape(statsd.map_metrics(parsed), grid), carried=("scrape_ts", "k", "chunk"))
    found = {(r["metric"], r["k"]): r["state"] for r in S.series_changes(events).collect()}
    assert found == {("airflow_ti_successes", 1): 1.0, ("airflow_ti_successes", 2): 7.0, ("airflow_pool_open_slots", 2): 5.0, ("airflow_pool_open_slots", 3): 3.0}


def test_samples_are_made_by_many_tasks_however_few_the_changes(spark, sf0001):
    assert jobs.metrics_from_statsd(spark, sf0001).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
