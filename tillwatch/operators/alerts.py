"""Alert rules, episodes, routing, grouping, inhibition, silences and messages.

Breaches are rows (alertname, instance, dag_id, tick, value) on the 30 s
evaluation grid. Episodes are runs of consecutive breached ticks per alert
identity (gaps and islands: tick index minus row number is constant within a
run). Everything after that works on episodes, whose count grows with alert
identities × time, not with metric volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwatch.functions.scan import running_state
from tillwatch.functions.ticks import US, from_micros, micros, to_micros


@dataclass(frozen=True)
class AlertRule:
    name: str
    severity: str
    hold_s: int
    summary: str
    description: str
    dashboard: str | None = None
    runbook: str | None = None


# The four rules: name, severity and hold, and what their alerts say by default. Callers pass
# rules of their own to ``rules_table`` for other texts, or to name runbooks and dashboards.
RULES: tuple[AlertRule, ...] = (
    AlertRule("AirflowDagFailed", "critical", 0, "Failed runs of a DAG",
              "The count of failed runs grew by {value} within five minutes."),
    AlertRule("PipelineSLOViolated", "warning", 60, "Slow runs of a DAG",
              "Its successful runs last {value} s on average, where 300 s are allowed."),
    AlertRule("AirflowSchedulerDown", "critical", 120, "No metrics from an exporter",
              "Every scrape since then has failed, so nothing is known about its scheduler."),
    AlertRule("HighDagTaskFailureRate", "warning", 300, "Many failed tasks",
              "Of the tasks that ended within 15 minutes, {value} % failed, where 20 % are allowed."),
)

TEAM = "data-engineering"
DEFAULT_PROJECT = "retail-observability"
# Rules whose value is a 0–1 ratio but is printed as a percentage.
PERCENT_RULES = ("HighDagTaskFailureRate",)


@dataclass(frozen=True)
class Route:
    receiver: str
    group_wait_s: int
    group_interval_s: int
    repeat_interval_s: int
    severity: str | None = None  # None: the default route


# Routes in match order; the last one is the default.
ROUTES: tuple[Route, ...] = (
    Route("slack-critical", 10, 300, 3600, "critical"),
    Route("slack-alerts", 60, 300, 14400, "warning"),
    Route("slack-alerts", 30, 300, 14400, None),
)

CHANNEL = "#data-platform-alerts"

# The link buttons of a message (text, address), unless the caller names others.
LINKS: tuple[tuple[str, str], ...] = (("Runs", "https://runs.example.org"), ("Metrics", "https://metrics.example.org"))

BREACH_COLUMNS = ["alertname", "instance", "dag_id", "tick", "value"]
EPISODE_KEY = ["alertname", "instance", "dag_id"]
LABELS = ("alertname", "severity", "team", "project", "instance", "dag_id")


def rules_table(spark, project: str = DEFAULT_PROJECT, rules: Sequence[AlertRule] = RULES) -> DataFrame:
    rows = [(r.name, r.severity, r.hold_s, TEAM, project, r.summary, r.description, r.runbook, r.dashboard)
            for r in rules]
    schema = ("alertname string, severity string, hold_s int, team string, project string, summary string, "
              "description string, runbook string, dashboard string")
    return spark.createDataFrame(rows, schema)


def breaches(df: DataFrame, alertname: str, cond: Column, value: Column, dag_id: Column | None = None) -> DataFrame:
    return df.where(cond).select(
        F.lit(alertname).alias("alertname"), F.col("labels")["instance"].alias("instance"),
        (dag_id if dag_id is not None else F.lit(None).cast("string")).alias("dag_id"), "tick",
        value.cast("double").alias("value"))


def not_nan(c: Column) -> Column:
    return ~F.isnan(c)


def matched_pairs(a: DataFrame, b: DataFrame, a_name: str, b_name: str) -> DataFrame:
    """Join two instant vectors on all labels (the metric name ignored) and tick."""
    key = F.to_json(F.array_sort(F.map_entries(F.col("labels"))))
    left = a.select(key.alias("_k"), "labels", "tick", F.col("value").alias(a_name))
    right = b.select(key.alias("_k"), "tick", F.col("value").alias(b_name))
    return left.join(right, ["_k", "tick"])


def breach_runs(breach: DataFrame, step_s: int) -> DataFrame:
    """Runs of neighbouring breached ticks of an alert: its key, ``first`` and ``last`` (ticks since 1970), ``value`` at the last."""
    b = breach.withColumn("_i", F.floor(micros(F.col("tick")) / F.lit(step_s * US)).cast("long"))
    w = Window.partitionBy(*EPISODE_KEY).orderBy("_i")
    b = b.withColumn("_run", F.col("_i") - F.row_number().over(w))
    return b.groupBy(*EPISODE_KEY, "_run").agg(
        F.min("_i").alias("first"), F.max("_i").alias("last"), F.max_by("value", "_i").alias("value")).drop("_run")


def episodes_of(runs: DataFrame, rules: DataFrame, step_s: int, end: dt.datetime) -> DataFrame:
    """Each run as an episode with its timings, labels and texts.

    firing_at = pending_at + hold when that tick is still in the run; resolved_at
    is the first tick after the run, null when the run reaches ``end``.
    """
    step_us = step_s * US
    runs = runs.join(F.broadcast(rules), "alertname")
    fires = F.col("first") + F.ceil(F.col("hold_s") / F.lit(step_s)).cast("long")
    return runs.select(
        "alertname", "severity", "team", "project", "instance", "dag_id",
        from_micros(F.col("first") * step_us).alias("pending_at"),
        F.when(fires <= F.col("last"), from_micros(fires * step_us)).alias("firing_at"),
        F.when(F.col("last") < F.lit(to_micros(end) // step_us), from_micros((F.col("last") + 1) * step_us)).alias("resolved_at"),
        "value", "summary", "description", "runbook", "dashboard",
    )


def episodes(breach: DataFrame, rules: DataFrame, step_s: int, end: dt.datetime) -> DataFrame:
    """Runs of consecutive breached ticks per (alertname, instance, dag_id) with their timings."""
    return episodes_of(breach_runs(breach, step_s), rules, step_s, end)


def route_columns(severity: Column, routes: Sequence[Route] = ROUTES) -> dict[str, Column]:
    """First matching route's receiver and timers (the last route is the default)."""
    out: dict[str, Column] = {}
    for field in ("receiver", "group_wait_s", "group_interval_s", "repeat_interval_s"):
        expr = None
        default = None
        for r in routes:
            v = F.lit(getattr(r, field))
            if r.severity is None:
                default = v
                continue
            cond = severity == F.lit(r.severity)
            expr = F.when(cond, v) if expr is None else expr.when(cond, v)
        out[field] = expr.otherwise(default) if expr is not None else default
    return out


def route_alerts(eps: DataFrame) -> DataFrame:
    fired = eps.where(F.col("firing_at").isNotNull())
    cols = route_columns(F.col("severity"))
    return fired.select("alertname", "instance", "dag_id", "firing_at",
                        *[c.cast("int").alias(n) if n != "receiver" else c.alias(n) for n, c in cols.items()])


def firing_at_instant(eps: DataFrame, at: Column) -> Column:
    return (F.col("firing_at") <= at) & (F.col("resolved_at").isNull() | (F.col("resolved_at") > at))


def group_alerts(eps: DataFrame, at: dt.datetime, by: Sequence[str] = ("alertname", "severity")) -> DataFrame:
    """Firing episodes at ``at`` grouped by ``by``: member count and labels shared by all members."""
    firing = eps.where(F.col("firing_at").isNotNull() & firing_at_instant(eps, F.lit(at)))
    aggs = [F.count(F.lit(1)).alias("firing_count")]
    for lab in LABELS:
        shared = (F.count(lab) == F.count(F.lit(1))) & (F.min(lab) == F.max(lab))
        aggs.append(F.when(shared, F.min(lab)).alias(f"_l_{lab}"))
    g = firing.groupBy(*by).agg(*aggs)
    common = F.map_filter(F.create_map(*[x for lab in LABELS for x in (F.lit(lab), F.col(f"_l_{lab}"))]),
                          lambda k, v: v.isNotNull())
    return g.select(*by, "firing_count", common.alias("common_labels"))


def firing_end(end: dt.datetime) -> Column:
    return F.coalesce(F.col("resolved_at"), F.lit(end))


def inhibit_alerts(eps: DataFrame, end: dt.datetime) -> DataFrame:
    """Seconds of each warning episode's firing span covered by a firing critical episode of the same name.

    Only the distinct times at which something starts or ends are put in order, an hour at a
    time: a running sum tells how many critical episodes fire after each, another how long any
    has fired before it. Each warning looks both of its ends up by equality.
    """
    fired = eps.where(F.col("firing_at").isNotNull()).withColumn("_from", micros(F.col("firing_at"))).withColumn("_to", micros(firing_end(end)))
    hour = 3600 * US
    at = lambda time, change: F.struct(time.alias("t"), F.lit(change).alias("change"))
    critical = F.col("severity") == "critical"
    ends = F.when(critical, F.array(at(F.col("_from"), 1), at(F.col("_to"), -1))).when(F.col("severity") == "warning", F.array(at(F.col("_from"), 0), at(F.col("_to"), 0)))
    points = fired.select("alertname", F.inline(ends))
    hours = points.groupBy("alertname").agg(F.min("t").alias("lo"), F.max("t").alias("hi")).select(
        "alertname", F.explode(F.expr(f"sequence(lo - lo % {hour}, hi, {hour}L)")).alias("t"), F.lit(0).alias("change"))
    points = points.unionByName(hours).groupBy("alertname", "t").agg(F.sum("change").alias("change"))
    chunk = F.floor(F.col("t") / hour).cast("long")
    points = running_state(points, ["alertname"], ["t"], chunk, "change", out="firing").withColumn("hour", chunk)
    following = F.coalesce(F.lead("t").over(Window.partitionBy("alertname", "hour").orderBy("t")), (F.col("hour") + 1) * hour)
    points = points.withColumn("covered", F.when(F.col("firing") > 0, following - F.col("t")).otherwise(0))
    before = running_state(points, ["alertname"], ["t"], chunk, "covered", out="until").select("alertname", "t", (F.col("until") - F.col("covered")).alias("before"))
    look_up = lambda name: before.select("alertname", F.col("t").alias(name), F.col("before").alias(f"{name}_covered"))
    warnings = fired.where(F.col("severity") == "warning").join(look_up("_from"), ["alertname", "_from"]).join(look_up("_to"), ["alertname", "_to"])
    muted, span = (F.col("_to_covered") - F.col("_from_covered")) / F.lit(float(US)), (F.col("_to") - F.col("_from")) / F.lit(float(US))
    return warnings.select("alertname", "instance", "dag_id", "firing_at", muted.alias("muted_seconds"), ((muted >= span) & (span > 0)).alias("inhibited"))


def resolve_alerts(eps: DataFrame, end: dt.datetime, timeout: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    fired = eps.where(F.col("firing_at").isNotNull())
    return fired.select("alertname", "instance", "dag_id", "firing_at",
                        F.coalesce(F.col("resolved_at"), F.lit(end + timeout)).alias("resolved_notice_at"))


def alert_labels(eps: DataFrame, job: str) -> Column:
    base = F.create_map(F.lit("alertname"), F.col("alertname"), F.lit("severity"), F.col("severity"),
                        F.lit("team"), F.col("team"), F.lit("project"), F.col("project"),
                        F.lit("job"), F.lit(job), F.lit("instance"), F.col("instance"))
    return F.when(F.col("dag_id").isNotNull(), F.map_concat(base, F.create_map(F.lit("dag_id"), F.col("dag_id")))) \
        .otherwise(base)


#: Labels with few values, each on many alerts.
SHARED_LABELS = ("alertname", "job", "project", "severity", "team")


def apply_silences(eps: DataFrame, silences: DataFrame, job: str) -> DataFrame:
    """Fired episodes with the ids of active silences whose equality matchers all hold.

    A silence is joined to alerts by one of its matchers, if possible one on a label that few
    alerts share; its other matchers are then compared for these alerts only. It is active if
    firing_at lies in [starts_at, ends_at).
    """
    fired = eps.where(F.col("firing_at").isNotNull()).select(*EPISODE_KEY, "firing_at", "severity", "team", "project")
    alerts = fired.select(*EPISODE_KEY, "firing_at", alert_labels(fired, job).alias("labels")).select("*", F.explode("labels").alias("key", "value"))
    rarest = F.array_min(F.transform(F.map_entries("matchers"), lambda m: F.struct(
        m["key"].isin(*SHARED_LABELS).alias("shared"), m["key"].alias("key"), m["value"].alias("value"))))
    sil = silences.where((F.size("matchers") > 0) & (F.col("starts_at") <= F.col("ends_at"))).select(
        "silence_id", "starts_at", "ends_at", "matchers", rarest.alias("m")).select("*", "m.key", "m.value").drop("m")
    matched = alerts.join(sil, ["key", "value"]).where(
        (F.col("starts_at") <= F.col("firing_at")) & (F.col("firing_at") < F.col("ends_at"))
        & F.forall(F.map_entries("matchers"), lambda m: F.col("labels")[m["key"]] == m["value"]))
    ids = matched.groupBy(*EPISODE_KEY, "firing_at").agg(F.sort_array(F.collect_set("silence_id")).alias("silence_ids"))
    out = fired.alias("a").join(ids.alias("b"), [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in EPISODE_KEY]
                                + [F.col("a.firing_at") == F.col("b.firing_at")], "left")
    silence_ids = F.coalesce(F.col("b.silence_ids"), F.array().cast("array<string>"))
    return out.select(*[F.col(f"a.{c}").alias(c) for c in EPISODE_KEY], F.col("a.firing_at").alias("firing_at"),
                      (F.size(silence_ids) > 0).alias("silenced"), silence_ids.alias("silence_ids"))


def _fmt_time(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss 'UTC'")


def _value_text(alertname: Column, value: Column) -> Column:
    shown = F.when(alertname.isin(*PERCENT_RULES), value * 100).otherwise(value)
    return F.format_string("%.1f", shown)


def alert_block(resolved: Column) -> Column:
    """One alert's lines in a message; those that it has no value for are left out."""
    about = F.concat_ws(", ", "severity", "project", "instance", "dag_id")
    named = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    return F.concat_ws(
        "\n",
        F.concat(F.col("summary"), F.lit(" ("), about, F.lit(")")),
        F.replace(F.col("description"), F.lit("{value}"), _value_text(F.col("alertname"), F.col("value"))),
        named("What to do", F.col("runbook")),
        named("See", F.col("dashboard")),
        named("From", _fmt_time(F.col("firing_at"))),
        F.when(resolved, named("To", _fmt_time(F.col("resolved_at")))),
    )


def render_at(eps: DataFrame, instants: DataFrame, group_by: Sequence[str] = ("alertname", "severity"),
              links: Sequence[tuple[str, str]] = LINKS) -> DataFrame:
    """Messages for groups at given instants (``instants``: group keys + ``at``).

    A group is firing when a member fires at ``at``, resolved when it has fired
    members, none firing, and one resolved by ``at``. The text lists all members
    that have fired, in start order; where ``instants`` has ``since``, only those that
    still fire or were resolved after it.
    """
    gb = list(group_by)
    fired = eps.where(F.col("firing_at").isNotNull())
    m = fired.join(instants, gb).where(F.col("firing_at") <= F.col("at"))
    is_firing = F.col("resolved_at").isNull() | (F.col("resolved_at") > F.col("at"))
    m = m.withColumn("_firing", is_firing)
    if "since" in instants.columns:
        m = m.where(F.col("_firing") | (F.col("resolved_at") > F.col("since")))
    m = m.withColumn("_block", alert_block(~F.col("_firing")))
    msgs = m.groupBy(*gb, "at").agg(
        F.count_if("_firing").alias("_n"),
        F.sort_array(F.collect_list(F.struct("firing_at", "instance", "dag_id", "_block"))).alias("_blocks"))
    status = F.when(F.col("_n") > 0, F.lit("firing")).otherwise(F.lit("resolved"))
    route = route_columns(F.col("severity"))
    receiver = route["receiver"]
    title = F.when(F.col("_n") > 0, F.format_string("[FIRING:%d] %s", F.col("_n"), F.col("alertname"))) \
        .otherwise(F.concat(F.lit("[RESOLVED] "), F.col("alertname")))
    color = (F.when(receiver == "slack-critical", F.lit("danger"))
             .when((F.col("_n") > 0) & (F.col("severity") == "critical"), F.lit("danger"))
             .when(F.col("_n") > 0, F.lit("warning")).otherwise(F.lit("good")))
    text = F.array_join(F.transform(F.col("_blocks"), lambda b: b["_block"]), "\n\n")
    buttons = F.array(*[F.struct(F.lit(t).alias("text"), F.lit(u).alias("url")) for t, u in links])
    return msgs.select(*gb, "at", receiver.alias("receiver"), status.alias("status"), title.alias("title"),
                       color.alias("color"), text.alias("text"), buttons.alias("actions"))


SCHEDULE_SCHEMA = T.StructType([
    T.StructField("alertname", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("receiver", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("firing_count", T.LongType()),
    T.StructField("resolved_count", T.LongType()),
])


def _schedule_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Send times of one alert group from its compact change points (sorted by time).

    The group appears with its first alert and flushes after the group wait,
    then every group interval; a flush sends when alerts started or resolved
    since the last send, or when alerts are firing and the repeat interval has
    passed. A group whose alerts are all resolved and notified disappears.
    """
    pdf = pdf.sort_values("t")
    times, starts, ends = pdf["t"].tolist(), pdf["starts"].tolist(), pdf["ends"].tolist()
    first = pdf.iloc[0]
    wait, interval, repeat = (int(first["group_wait_s"]) * US, int(first["group_interval_s"]) * US,
                              int(first["repeat_interval_s"]) * US)
    out = []
    active = 0
    resolved_since = 0
    changed = False
    exists = False
    next_flush = None
    last_sent = None
    i, n = 0, len(times)
    horizon = times[-1] + wait + repeat + interval if n else 0
    while True:
        next_event = times[i] if i < n else None
        if next_event is None and (not exists or next_flush > horizon):
            break
        if exists and (next_event is None or next_flush < next_event):
            f = next_flush
            reason = None
            if changed:
                if last_sent is None:  # nobody was told of alerts that ended within the wait
                    reason = "first" if active else None
                else:
                    reason = "changed" if active else "resolved"
            elif active > 0 and last_sent is not None and f - last_sent >= repeat:
                reason = "repeat"
            if reason:
                out.append((f, reason, active, resolved_since))
                last_sent, changed, resolved_since = f, False, 0
            if active == 0:
                exists, last_sent, changed, resolved_since = False, None, False, 0
            else:
                next_flush = f + interval
            continue
        if next_event is None:
            break
        active += int(starts[i]) - int(ends[i])
        resolved_since += int(ends[i])
        changed = True
        if not exists and int(starts[i]) > 0:
            exists, next_flush, last_sent = True, times[i] + wait, None
        i += 1
    text = lambda value: pd.Series([value] * len(out), dtype=object)
    return pd.DataFrame({
        "alertname": text(first["alertname"]), "severity": text(first["severity"]), "receiver": text(first["receiver"]),
        "sent_at": pd.to_datetime([o[0] for o in out], unit="us", utc=True),
        "reason": pd.Series([o[1] for o in out], dtype=object), "firing_count": pd.Series([o[2] for o in out], dtype="int64"),
        "resolved_count": pd.Series([o[3] for o in out], dtype="int64"),
    }, columns=[f.name for f in SCHEDULE_SCHEMA.fields])


def notification_schedule(eps: DataFrame, end: dt.datetime, timeout: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """When each (alertname, severity) group's messages go out.

    Spark first folds the group's episodes into change points (alerts starting
    and resolving per instant, bounded by the evaluation grid); only that compact
    sequence reaches the per-group function, which walks the timers in order.
    """
    fired = eps.where(F.col("firing_at").isNotNull())
    stop = F.coalesce(F.col("resolved_at"), F.lit(end + timeout))
    pts = fired.select("alertname", "severity", micros(F.col("firing_at")).alias("t"), F.lit(1).alias("s"),
                       F.lit(0).alias("e")).unionByName(
        fired.select("alertname", "severity", micros(stop).alias("t"), F.lit(0).alias("s"), F.lit(1).alias("e")))
    compact = pts.groupBy("alertname", "severity", "t").agg(F.sum("s").cast("long").alias("starts"),
                                                            F.sum("e").cast("long").alias("ends"))
    route = route_columns(F.col("severity"))
    compact = compact.select("*", *[c.alias(n) for n, c in route.items()])
    return compact.groupBy("alertname", "severity").applyInPandas(_schedule_group, SCHEDULE_SCHEMA)
