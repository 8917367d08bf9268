"""Reports on sales, runs, exporters, the catalog and incidents, compared with plain restatements."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from duck_compare import assert_same_rows, duck
from tillwatch.functions.scan import greatest_before
from tillwatch.operators import catalog as C
from tillwatch.operators import data_age, evidence, intake, lineage, statsd
from tillwatch.operators.profile import profile_columns
from tillwatch.plans import alerts, metrics, retail
from tillwatch.plans.reference_sql import reference_sql
from tillwatch.sources.schemas import RUN_EVENTS, STATSD_LINES
from tillwatch.sources.tables import read_table

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 11, 30, 6, 0, tzinfo=UTC)


def after(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job", [retail.sales_restatements, retail.revenue_change_drivers, alerts.run_slo_report])
def test_reports_equal_their_sql(spark, request, job, folder):
    root = request.getfixturevalue(folder)
    found = job(spark, root)
    assert not found.isEmpty()
    assert_same_rows(found, duck(root), reference_sql()[job.__name__])


def test_effects_add_up(spark, odd):
    rows = retail.revenue_change_drivers(spark, odd)
    assert rows.where("revenue - previous_revenue != volume_effect + price_effect + range_effect").isEmpty()


def test_profiles_equal_counts_by_hand(spark, odd):
    source = read_table(spark, odd, "pos_transactions").withColumn("insert_time", F.lit(None).cast("timestamp"))
    source = source.unionByName(source.limit(1).withColumn("region", F.lit("  ")))
    rows = source.collect()
    found = {r["column_name"]: r for r in profile_columns(source).collect()}
    assert list(found) == source.columns
    for name, got in found.items():
        values = [r[name] for r in rows]
        counts = Counter(v for v in values if v is not None)
        text = lambda v: v.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(v, dt.datetime) else str(v)
        top = min(counts, key=lambda v: (-counts[v], v), default=None)
        want = [None if v is None else text(v) for v in (min(counts, default=None), max(counts, default=None), top)]
        blank = sum(isinstance(v, str) and not v.strip() for v in values) if dict(source.dtypes)[name] == "string" else None
        assert list(got)[1:] == [len(values), values.count(None), blank, len(counts), *want, counts[top] if counts else 0], name


def test_intake_equals_a_walk_over_the_lines(spark, sf0001):
    lines = read_table(spark, sf0001, "statsd_lines")
    newest, seen, want = {}, set(), defaultdict(lambda: [0, 0, 0, 0, 0.0])
    for r in lines.orderBy("seq").collect():
        delay = max((newest.get(r["exporter"], r["ts"]) - r["ts"]).total_seconds(), 0)
        key, counts = (r["exporter"], r["ts"], r["line"]), want[r["exporter"]]
        for i, x in enumerate((1, key in seen, delay > 0, delay > 60)):
            counts[i] += x
        counts[4] = max(counts[4], delay)
        seen.add(key)
        newest[r["exporter"]] = max(newest.get(r["exporter"], r["ts"]), r["ts"])
    late = {r["exporter"]: list(r)[1:] for r in intake.delays(lines, allowed_s=60, chunk_lines=50).collect()}
    again = {r[0]: r[1] for r in intake.repeated_lines(lines).collect()}
    assert {e: [again[e], *late[e]] for e in late} == {e: c[1:] for e, c in want.items()}
    mapped = {r[0]: r[1] for r in metrics.map_statsd_metrics(spark, sf0001).groupBy("exporter").count().collect()}
    audit = {r["exporter"]: r for r in metrics.exporter_intake_audit(spark, sf0001).collect()}
    assert {e: r["lines"] - r["malformed_lines"] - r["unmapped_lines"] for e, r in audit.items()} == mapped
    assert {e: r["lines"] for e, r in audit.items()} == {e: c[0] for e, c in want.items()}


def test_greatest_before_crosses_chunks_and_keys(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), i, rng.choice([None, rng.randrange(100)])) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, i long, v int")
    found = {r["i"]: r["top"] for r in greatest_before(df, ["k"], ["i"], F.floor(F.col("i") / 7), "v", "top").collect()}
    assert found == {i: max((w for l, j, w in rows if l == k and j < i and w is not None), default=None) for k, i, _ in rows}


def test_task_shares_and_failures(spark):
    # Metric lines made up for the test.
    texts = ["airflow.dagrun.duration.success.d:400000|ms", "airflow.dagrun.duration.success.d:100000|ms|@0.5", "airflow.dag.d.a.duration:3000|ms",
             "airflow.dag.d.b.duration:1000|ms", "airflow.ti.finish.d.a.success:3|c", "airflow.ti.finish.d.a.failed:1|c|@0.5", "airflow.ti.finish.d.c.Failed:0|c",
             "airflow.ti.start.d.x:1|c", "airflow.ti.finish.e.a.failed:1|c", "airflow.dagrun.duration.success.e:300001|ms"]
    lines = spark.createDataFrame([(i, "x", T0, text) for i, text in enumerate(texts)], STATSD_LINES)
    found = {tuple(r)[1:3]: tuple(r)[3:] for r in intake.task_health(statsd.map_metrics(statsd.parse_lines(lines))).collect()}
    assert found == {
        ("d", "a"): (200.0, False, 3.0, 75.0, 5.0, 2.0, 40.0), ("d", "b"): (200.0, False, 1.0, 25.0, 0.0, 0.0, None),
        ("d", "c"): (200.0, False, 0.0, 0.0, 0.0, 0.0, None), ("e", "a"): (300.001, True, 0.0, None, 1.0, 1.0, 100.0)}


def test_tables_are_tied_to_their_datasets_only(spark):
    ns = "postgres://pg-1.lake.test:5432"
    edges = spark.createDataFrame(
        [("kafka://bus", "topic", ns, "db.s.raw"), (ns, "db.s.raw", ns, "db.s.mart"), (ns, "db.s.mart", ns, "db.s.raw"), (ns, "db.s.mart", "s3://x", "out"),
         ("postgres://pg-2.lake.test:5432", "db.s.mart", ns, "db.s.other")], "src_namespace string, src_name string, dst_namespace string, dst_name string")
    paths = lineage.closure(edges)
    column = lambda table, name, text, declared, tests: ("pg-1", "db", "s", table, name, text, declared, tests)
    documented = spark.createDataFrame([column("raw", "a", "  ", None, []), column("raw", "b", None, "known", ["unique"]), column("mart", "a", "x", None, None), column("lone", "a", None, None, None)],
                                       "service string, database_name string, schema_name string, table_name string, column_name string, description string, declared_description string, declared_tests array<string>")
    assert {tuple(r)[3:] for r in C.coverage(documented, paths).collect()} == {("raw", 2, 1, 1, 2, 2), ("mart", 1, 1, 0, 2, 2), ("lone", 1, 0, 0, 0, 0)}
    change = lambda table, name, kind, old, new: ("pg-1", "db", "s", table, name, kind, old, new)
    diff = spark.createDataFrame([change("raw", "a", "removed", "int", None), change("raw", "b", "changed", "int", "text"), change("raw", "c", "changed", "int", "int"), change("raw", "d", "added", None, "int"),
                                  change("lone", "a", "removed", "int", None)],
                                 "service string, database_name string, schema_name string, table_name string, column_name string, change string, old_data_type string, new_data_type string")
    found = {(r["column_name"], r["affected_name"], r["depth"]) for r in C.change_impact(diff, paths).collect()}
    assert found == {(c, *to) for c in "ab" for to in (("db.s.mart", 1), ("out", 2))}


def test_evidence_equals_a_comparison_of_all_lines(spark):
    # Alerts and log lines made up for the test.
    rng = random.Random(8)
    lines = [(f"docker-{rng.choice('12')}", evidence.SCHEDULER if rng.random() < 0.9 else "gov-mysql", i, after(rng.randrange(0, 43200, 30)), rng.choice(["INFO", "Error", "WARN", None]), f"line {i}") for i in range(1500)]
    episodes = [("Slow", f"statsd-exporter-{rng.choice('123')}:9102", rng.choice(["d", None]), after(s), None if i % 9 == 0 else after(s + i), after(s + rng.choice([30, 300, 9000])) if i % 5 else None)
                for i, s in enumerate(range(0, 42000, 1050))]
    end = after(43200)
    found = evidence.around_alerts(spark.createDataFrame(episodes, "alertname string, instance string, dag_id string, pending_at timestamp, firing_at timestamp, resolved_at timestamp"),
                                   spark.createDataFrame(lines, "host string, container string, seq long, ts timestamp, level string, line string"), end)
    naive = lambda t: t and t.replace(tzinfo=None)
    want = set()
    for name, instance, dag, pending, firing, resolved in episodes:
        if firing is None:
            continue
        own = [x for x in lines if x[0] == "docker-" + instance[16:-5] and x[1] == evidence.SCHEDULER and pending - evidence.BEFORE <= x[3] < (resolved or end)]
        problems = sorted((x[3], x[2], x[5]) for x in own if x[4] in ("Error", "WARN"))
        first = problems[0] if problems else (None, None, None)
        want.add((name, instance, dag, naive(firing), len(own), len(problems), naive(first[0]), *first[1:]))
    as_utc = found.withColumns({c: F.date_format(c, "yyyy-MM-dd HH:mm:ss") for c in ("firing_at", "first_problem_at")})
    assert {tuple(r) for r in as_utc.collect()} == {tuple(str(v) if isinstance(v, dt.datetime) else v for v in row) for row in want}


def test_data_age_equals_a_walk_back_through_the_runs(spark):
    # Run events made up for the test: start and end times collide now and then, and some runs fail.
    rng = random.Random(4)
    runs = {}
    for i in range(60):
        start = rng.randrange(0, 600, 5)
        runs[f"r{i:02}"] = (start, start + rng.randrange(0, 40, 5), rng.sample("abcdefg", rng.randrange(3)), rng.sample("bcdefg", rng.randrange(1, 3)), rng.random() < 0.85)
    event = lambda run, kind, at, **sets: json.dumps({"eventType": kind, "eventTime": after(at).isoformat(), "run": {"runId": run}, "job": {"namespace": "n", "name": "j"},
                                                      **{k: [{"namespace": "n", "name": x} for x in v] for k, v in sets.items()}})
    payloads = ["{", event("zoneless", "COMPLETE", 1, outputs=["z"]).replace("+00:00", "")]
    for run, (start, end, ins, outs, done) in runs.items():
        payloads += [event(run, "START", start, inputs=ins), event(run, "COMPLETE" if done else "FAIL", end, outputs=outs), event(run, "START", start, inputs=ins)]
    events = spark.createDataFrame([(i, T0, p) for i, p in enumerate(payloads)], RUN_EVENTS)
    done = {run: r for run, r in runs.items() if r[4]}

    def version(name, before):
        made = [(r[1], run) for run, r in done.items() if name in r[3] and r[1] < before]
        return max(made, default=(None, None))

    def oldest(run):
        start, _, ins, _, _ = done[run]
        return min((start if (v := version(x, start)[1]) is None else oldest(v) for x in ins), default=start)

    want = {name: (v[0], oldest(v[1])) for name in "bcdefg" if (v := version(name, 10**6))[1]}
    found = {r["name"]: r for r in data_age.dataset_age(lineage.parse_events(events)).withColumn("at", F.unix_seconds("written_at") - int(T0.timestamp())).collect()}
    assert {name: (r["at"], r["at"] - r["age_seconds"]) for name, r in found.items()} == want
