"""Alert episodes, grouping, silences, inhibition and the notification schedule on made-up alerts."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tillwatch.operators import alerts as A
from tillwatch.operators import notices
from tillwatch.plans import alerts as jobs

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 11, 30, 6, 0, tzinfo=UTC)
END = dt.datetime(2026, 11, 30, 18, 0, tzinfo=UTC)


def _naive(t):
    return None if t is None else t.replace(tzinfo=None)


def _breach(spark, rows):
    # Made-up rule breaches for the test.
    return spark.createDataFrame(
        [(name, inst, dag, T0 + dt.timedelta(seconds=s), 1.0) for name, inst, dag, s in rows],
        "alertname string, instance string, dag_id string, tick timestamp, value double")


def test_hold_fires_and_resolves(spark):
    b = _breach(spark, [("PipelineSLOViolated", "i1", "d", s) for s in (0, 30, 60)])
    ep = A.episodes(b, A.rules_table(spark), 30, END).collect()[0]
    assert _naive(ep["pending_at"]) == _naive(T0)
    assert _naive(ep["firing_at"]) == _naive(T0 + dt.timedelta(seconds=60))
    assert _naive(ep["resolved_at"]) == _naive(T0 + dt.timedelta(seconds=90))


def test_run_reaching_end_stays_open_and_short_run_never_fires(spark):
    end_run = [("AirflowSchedulerDown", "i1", None, (END - T0).seconds - 30 * k) for k in range(6)]
    short = [("AirflowSchedulerDown", "i2", None, 0), ("AirflowSchedulerDown", "i2", None, 30)]
    eps = {r["instance"]: r for r in A.episodes(_breach(spark, end_run + short), A.rules_table(spark), 30, END).collect()}
    assert eps["i1"]["resolved_at"] is None and eps["i1"]["firing_at"] is not None
    assert eps["i2"]["firing_at"] is None


def _episodes(spark, rows):
    # Made-up fired episodes: (alertname, severity, instance, firing_s, resolved_s or None).
    data = [(n, sev, "data-engineering", "p", inst, None, T0 + dt.timedelta(seconds=f), T0 + dt.timedelta(seconds=f),
             None if r is None else T0 + dt.timedelta(seconds=r), 1.0, "s", "d", None, None)
            for n, sev, inst, f, r in rows]
    return spark.createDataFrame(data, "alertname string, severity string, team string, project string, "
                                       "instance string, dag_id string, pending_at timestamp, firing_at timestamp, "
                                       "resolved_at timestamp, value double, summary string, description string, "
                                       "runbook string, dashboard string")


def test_schedule_first_send_after_wait_then_repeat(spark):
    eps = _episodes(spark, [("X", "critical", "i1", 0, 7200)])
    sends = A.notification_schedule(eps, END).orderBy("sent_at").collect()
    times = [(_naive(r["sent_at"]) - _naive(T0)).total_seconds() for r in sends]
    assert times[:2] == [10.0, 3610.0]
    assert sends[-1]["reason"] == "resolved"


def test_group_common_labels(spark):
    eps = _episodes(spark, [("X", "critical", "i1", 0, None), ("X", "critical", "i2", 0, None)])
    g = A.group_alerts(eps, T0 + dt.timedelta(seconds=60)).collect()[0]
    assert g["firing_count"] == 2 and "instance" not in g["common_labels"]
    assert g["common_labels"]["alertname"] == "X" and g["common_labels"]["severity"] == "critical"


def test_inhibition_overlap(spark):
    eps = _episodes(spark, [("X", "critical", "i1", 0, 100), ("X", "critical", "i2", 50, 150),
                            ("X", "warning", "i3", 20, 200)])
    w = A.inhibit_alerts(eps, END).collect()[0]
    assert w["muted_seconds"] == 130.0 and not w["inhibited"]


def test_silence_matching(spark):
    eps = _episodes(spark, [("X", "critical", "i1", 100, None), ("X", "critical", "i2", 100, None)])
    sil = spark.createDataFrame([
        ("s1", {"instance": "i1"}, T0, T0 + dt.timedelta(hours=1)),
        ("s2", {"alertname": "X", "severity": "critical"}, T0, T0 + dt.timedelta(hours=1)),
        ("s3", {}, T0, T0 + dt.timedelta(hours=1)),
        ("s4", {"instance": "i2"}, T0 + dt.timedelta(hours=1), T0),
    ], "silence_id string, matchers map<string,string>, starts_at timestamp, ends_at timestamp")
    out = {r["instance"]: r["silence_ids"] for r in A.apply_silences(eps, sil, "airflow-statsd").collect()}
    assert out == {"i1": ["s1", "s2"], "i2": ["s2"]}


def test_routes_follow_the_severity(spark):
    eps = _episodes(spark, [("X", "critical", "i1", 0, 60), ("Y", "warning", "i2", 0, None), ("Z", "info", "i3", 0, None)])
    assert {r["alertname"]: tuple(r)[4:] for r in A.route_alerts(eps).collect()} == {
        "X": ("slack-critical", 10, 300, 3600), "Y": ("slack-alerts", 60, 300, 14400), "Z": ("slack-alerts", 30, 300, 14400)}


def test_open_alerts_expire_after_the_timeout(spark):
    eps = _episodes(spark, [("X", "critical", "i1", 0, 60), ("Y", "warning", "i2", 0, None)])
    found = {r["alertname"]: _naive(r["resolved_notice_at"]) for r in A.resolve_alerts(eps, END).collect()}
    assert found == {"X": _naive(T0 + dt.timedelta(seconds=60)), "Y": _naive(END + dt.timedelta(minutes=5))}


def test_messages_list_firing_and_resolved_alerts(spark):
    eps = _episodes(spark, [("X", "critical", "i1", 0, 100), ("X", "critical", "i2", 50, None),
                            ("Y", "warning", "i3", 0, 100), ("Z", "warning", "i4", 300, None)])
    instants = eps.select("alertname", "severity").distinct().withColumn("at", F.lit(T0 + dt.timedelta(seconds=200)))
    found = {r["alertname"]: r for r in A.render_at(eps, instants).collect()}
    assert {n: (r["receiver"], r["status"], r["title"], r["color"]) for n, r in found.items()} == {
        "X": ("slack-critical", "firing", "[FIRING:1] X", "danger"), "Y": ("slack-alerts", "resolved", "[RESOLVED] Y", "good")}
    ended, firing = found["X"]["text"].split("\n\n")
    assert "i1" in ended and "To: 2026-11-30 06:01:40 UTC" in ended
    assert "i2" in firing and "From: 2026-11-30 06:00:50 UTC" in firing and "To:" not in firing
    assert len(found["X"]["actions"]) == 2


def test_messages_leave_out_long_resolved_alerts_before_anything_is_sorted(spark):
    at = lambda s: T0 + dt.timedelta(seconds=s)
    eps = _episodes(spark, [("X", "critical", "old", 0, 100), ("X", "critical", "ended", 0, 700), ("X", "critical", "open", 50, None), ("Y", "warning", "old", 0, 100)])
    instants = spark.createDataFrame([(n, s, at(900), at(600)) for n, s in (("X", "critical"), ("Y", "warning"))], "alertname string, severity string, at timestamp, since timestamp")
    messages = A.render_at(eps, instants)
    assert [(r["title"], r["text"].count("From: "), "old" in r["text"]) for r in messages.collect()] == [("[FIRING:1] X", 2, False)]
    assert "Window" not in messages._jdf.queryExecution().optimizedPlan().toString()


def test_outbox_takes_each_message_once_and_none_for_muted_or_short_alerts(spark, tmp_path):
    eps = _episodes(spark, [("X", "critical", "i1", 0, 7200), ("Short", "warning", "i2", 0, 30), ("Y", "warning", "i3", 0, None),
                            ("Muted", "critical", "i4", 0, 3600)])
    silences = spark.createDataFrame([("s1", {"instance": "i4"}, T0, T0 + dt.timedelta(hours=1))],
                                     "silence_id string, matchers map<string,string>, starts_at timestamp, ends_at timestamp")
    for _ in range(2):
        jobs.write_outbox(jobs.outbox_messages(eps, silences, END), str(tmp_path / "outbox"))
    found = spark.read.parquet(str(tmp_path / "outbox")).collect()
    assert {r["title"].split()[-1] for r in found} == {"X", "Y"} and len({r["id"] for r in found}) == len(found)
    assert all((r["reason"] == "resolved") == (r["status"] == "resolved") for r in found)


def test_inhibition_of_many_alerts(spark):
    rng = random.Random(2)
    rows = [(rng.choice("XY"), rng.choice(["critical", "warning"]), f"i{i}", (f := 30 * rng.randrange(900)), rng.choice([None, f, f + 30 * rng.randrange(300)])) for i in range(60)]
    span = lambda f, r: set(range(f, (END - T0).seconds if r is None else r, 30))
    want = {}
    for name, severity, instance, f, r in rows:
        if severity == "warning":
            own = span(f, r)
            muted = own & set().union(*(span(*c[3:]) for c in rows if c[0] == name and c[1] == "critical"))
            want[instance] = (30.0 * len(muted), bool(own) and muted == own)
    assert {r["instance"]: (r["muted_seconds"], r["inhibited"]) for r in A.inhibit_alerts(_episodes(spark, rows), END).collect()} == want


def notices_by_walking(alerts, wait, interval):
    """Send times of one group's alerts (start, end), by going from check to check."""
    sent, left = {}, sorted(alerts)
    while left:
        check = left[0][0] + wait
        while any(f <= check < e for f, e in alerts):
            for a in alerts:
                if a[0] <= check < a[1] and a not in sent:
                    sent[a] = [check, None]
            check += interval
            for a in sent:
                if sent[a][1] is None and a[1] <= check:
                    sent[a][1] = check
        left = [a for a in left if a[0] > check]
    return sent


def test_notices_of_many_alerts(spark):
    rng = random.Random(5)
    rows = [("E", "critical", "a", 0, 60), ("E", "critical", "b", 20, 400)]
    for name, severity in (("X", "critical"), ("Y", "warning")):
        times = {(f := 10 * rng.randrange(4200), f + rng.choice([10, 30, 60, 200, 900])) for _ in range(60)}
        rows += [(name, severity, f"{name}{i}", f, e) for i, (f, e) in enumerate(sorted(times))]
    want = {}
    for name, wait in (("E", 10), ("X", 10), ("Y", 60)):
        own = {r[2]: r[3:] for r in rows if r[0] == name}
        sent = notices_by_walking(list(own.values()), wait, 300)
        want |= {instance: tuple(sent.get(span, (None, None))) for instance, span in own.items()}
    assert want["a"] == (10, 310) and want["b"] == (310, 610)
    found = notices.notice_times(_episodes(spark, rows), END).collect()
    since = lambda t: None if t is None else (_naive(t) - _naive(T0)).total_seconds()
    assert {r["instance"]: (since(r["firing_sent_at"]), since(r["resolved_sent_at"])) for r in found} == want
    assert {r["delay_seconds"] for r in found if r["instance"] == "b"} == {290.0}


def test_a_group_goes_on_from_its_stored_state():
    stretches = [(0, 60), (200, 320), (311, 330), (700, 710), (2000, 2100)]
    whole = list(notices.openings(stretches, 10, 300))
    opened = whole[1][1]
    assert whole == [*notices.openings(stretches[:2], 10, 300), *notices.openings(stretches[2:], 10, 300, (opened, 320))]
