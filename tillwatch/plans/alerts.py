"""Alert jobs: the four rules, episodes, routing, grouping and messages over landed tables.

Each rule reads only the metric series it needs (the filter is applied to the
mapped events, before any series state is built).
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.ticks import US, from_micros, micros, to_micros
from tillwatch.operators import alerts as A
from tillwatch.operators import evidence
from tillwatch.operators import logs as L
from tillwatch.operators import notices
from tillwatch.operators import runs as R
from tillwatch.operators import samples as S
from tillwatch.operators import statsd
from tillwatch.plans import metrics as M
from tillwatch.session import shared_dir
from tillwatch.sources.tables import read_table

AT = dt.datetime(2026, 11, 30, 12, 0, tzinfo=dt.timezone.utc)
DAYS = (dt.date(2026, 11, 1), dt.date(2026, 11, 30))
DEADLINE_HOUR = 6
HEARTBEAT_MAX_GAP_S = 90
SLO_SECONDS = 300.0
FAILURE_RATIO = 0.2


RULE_METRICS = ("airflow_dagrun_duration_failed_count", "airflow_dagrun_duration_success_sum",
                "airflow_dagrun_duration_success_count", "airflow_ti_failures", "airflow_ti_successes")


def rule_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Scrape grid and sparse series changes of the metrics the rules read, checkpointed once.

    Both tables are small (exporters × scrapes, and one row per series per
    scrape with events); checkpointing them cuts the long metric lineage that
    every rule would otherwise re-plan and re-run.
    """
    shared_dir(spark)
    grid, changes = M.grid_and_changes(spark, root, RULE_METRICS)
    return grid.checkpoint(eager=True), changes.checkpoint(eager=True)


def _inputs(spark, root, inputs):
    return inputs if inputs is not None else rule_inputs(spark, root)


def dag_failed_breaches(grid: DataFrame, changes: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    ch = changes.where(F.col("metric") == "airflow_dagrun_duration_failed_count")
    inc = S.counter_increase(ch, grid, 300, M.EVAL_STEP_S, start, end)
    return A.breaches(inc, "AirflowDagFailed", (F.col("increase") > 0) & A.not_nan(F.col("increase")),
                      F.col("increase"), F.col("labels")["dag_id"])


def slo_breaches(grid: DataFrame, changes: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    ch = changes.where(F.col("metric").isin("airflow_dagrun_duration_success_sum", "airflow_dagrun_duration_success_count"))
    v = S.latest_at_ticks(ch, grid, M.LOOKBACK_S, M.EVAL_STEP_S, start, end)
    pairs = A.matched_pairs(v.where(F.col("metric") == "airflow_dagrun_duration_success_sum"),
                            v.where(F.col("metric") == "airflow_dagrun_duration_success_count"), "s", "c")
    mean = F.when(F.col("c") != 0, F.col("s") / F.col("c")).when(F.col("s") > 0, F.lit(float("inf"))) \
        .when(F.col("s") < 0, F.lit(float("-inf")))
    return A.breaches(pairs, "PipelineSLOViolated", F.coalesce(mean > SLO_SECONDS, F.lit(False)), mean,
                      F.col("labels")["dag_id"])


def failure_rate_breaches(grid: DataFrame, changes: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    ch = changes.where(F.col("metric").isin("airflow_ti_failures", "airflow_ti_successes"))
    r = S.counter_rate(ch, grid, 900, M.EVAL_STEP_S, start, end)
    pairs = A.matched_pairs(r.where(F.col("metric") == "airflow_ti_failures").withColumnRenamed("rate", "value"),
                            r.where(F.col("metric") == "airflow_ti_successes").withColumnRenamed("rate", "value"),
                            "f", "s")
    total = F.col("f") + F.col("s")
    ratio = F.when(total != 0, F.col("f") / total)
    cond = F.coalesce((ratio > FAILURE_RATIO) & A.not_nan(ratio), F.lit(False))
    return A.breaches(pairs, "HighDagTaskFailureRate", cond, ratio).drop("dag_id")


def up_at_ticks(up: DataFrame, start: dt.datetime, end: dt.datetime, job: str = S.STATSD_JOB) -> DataFrame:
    """Per instance and tick: ``up`` of its latest scrape within the lookback; no row when none."""
    up = up.where(F.col("job") == job)
    step_us, back_us = M.EVAL_STEP_S * US, M.LOOKBACK_S * US
    lo, hi = to_micros(start), to_micros(end)
    inst = up.select("instance").distinct()
    ticks = inst.select("instance", F.explode(F.sequence(F.lit(lo), F.lit(hi), F.lit(step_us))).alias("_us"))
    rows = up.select("instance", micros(F.col("ts")).alias("_us"), F.lit(0).alias("_o"),
                     F.struct(micros(F.col("ts")).alias("us"), F.col("up").alias("up")).alias("_p")).unionByName(
        ticks.select("instance", "_us", F.lit(1).alias("_o"), F.lit(None).cast("struct<us:bigint,up:int>").alias("_p")))
    w = Window.partitionBy("instance").orderBy("_us", "_o").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_last", F.last("_p", ignorenulls=True).over(w))
    sel = rows.where((F.col("_o") == 1) & F.col("_last").isNotNull() & (F.col("_last.us") > F.col("_us") - F.lit(back_us)))
    return sel.select(F.lit(job).alias("job"), "instance", from_micros(F.col("_us")).alias("tick"),
                      F.col("_last.up").alias("up"))


def exporter_down_breaches(up: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    v = up_at_ticks(up, start, end)
    return v.where(F.col("up") == 0).select(F.lit("AirflowSchedulerDown").alias("alertname"), "instance", "tick",
                                             F.lit(0.0).alias("value"))


def rule_breaches(grid: DataFrame, changes: DataFrame, up: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Breaches of all four rules at the ticks in [start, end], as (alertname, instance, dag_id, tick, value)."""
    cols = A.BREACH_COLUMNS
    no_dag = F.lit(None).cast("string")
    return (dag_failed_breaches(grid, changes, start, end).select(*cols)
            .unionByName(slo_breaches(grid, changes, start, end).select(*cols))
            .unionByName(exporter_down_breaches(up, start, end).withColumn("dag_id", no_dag).select(*cols))
            .unionByName(failure_rate_breaches(grid, changes, start, end).withColumn("dag_id", no_dag).select(*cols)))


def alert_dag_failed(spark: SparkSession, root: str, inputs=None) -> DataFrame:
    grid, changes = _inputs(spark, root, inputs)
    return dag_failed_breaches(grid, changes, M.EVAL_START, M.EVAL_END)


def alert_slo_violated(spark: SparkSession, root: str, inputs=None) -> DataFrame:
    grid, changes = _inputs(spark, root, inputs)
    return slo_breaches(grid, changes, M.EVAL_START, M.EVAL_END)


def alert_exporter_down(spark: SparkSession, root: str) -> DataFrame:
    return exporter_down_breaches(S.target_up(read_table(spark, root, "scrapes")), M.EVAL_START, M.EVAL_END)


def alert_task_failure_rate(spark: SparkSession, root: str, inputs=None) -> DataFrame:
    grid, changes = _inputs(spark, root, inputs)
    return failure_rate_breaches(grid, changes, M.EVAL_START, M.EVAL_END)


def all_breaches(spark: SparkSession, root: str) -> DataFrame:
    grid, changes = rule_inputs(spark, root)
    return rule_breaches(grid, changes, S.target_up(read_table(spark, root, "scrapes")), M.EVAL_START, M.EVAL_END)


def annotated_episodes(spark: SparkSession, root: str, project: str = A.DEFAULT_PROJECT) -> DataFrame:
    """Episodes with severity, fixed labels, the rules' annotations and the last breach value.

    Checkpointed: every downstream job (routing, grouping, silences, messages)
    reads the same small table.
    """
    eps = A.episodes(all_breaches(spark, root), A.rules_table(spark, project), M.EVAL_STEP_S, M.EVAL_END)
    return eps.checkpoint(eager=True)


EPISODE_COLUMNS = ["alertname", "severity", "team", "project", "instance", "dag_id", "pending_at", "firing_at",
                   "resolved_at"]


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    return annotated_episodes(spark, root).select(*EPISODE_COLUMNS)


def route_alerts(spark: SparkSession, root: str) -> DataFrame:
    return A.route_alerts(annotated_episodes(spark, root))


def group_alerts(spark: SparkSession, root: str) -> DataFrame:
    return A.group_alerts(annotated_episodes(spark, root), AT)


def inhibit_alerts(spark: SparkSession, root: str) -> DataFrame:
    return A.inhibit_alerts(annotated_episodes(spark, root), M.EVAL_END)


def resolve_alerts(spark: SparkSession, root: str) -> DataFrame:
    return A.resolve_alerts(annotated_episodes(spark, root), M.EVAL_END)


def apply_silences(spark: SparkSession, root: str) -> DataFrame:
    return A.apply_silences(annotated_episodes(spark, root), read_table(spark, root, "silences"), S.STATSD_JOB)


def render_notifications(spark: SparkSession, root: str) -> DataFrame:
    eps = annotated_episodes(spark, root)
    instants = eps.select("alertname", "severity").distinct().withColumn("at", F.lit(AT))
    return A.render_at(eps, instants).select("alertname", "severity", "receiver", "status", "title", "color", "text")


def notification_schedule(spark: SparkSession, root: str) -> DataFrame:
    return A.notification_schedule(annotated_episodes(spark, root), M.EVAL_END)


def alert_notice_times(spark: SparkSession, root: str) -> DataFrame:
    """When messages first tell that each alert fires and that it is over."""
    return notices.notice_times(annotated_episodes(spark, root), M.EVAL_END)


def outbox_messages(eps: DataFrame, silences: DataFrame, end: dt.datetime = M.EVAL_END) -> DataFrame:
    """Messages for every scheduled send, rendered at the send time.

    Alerts that a silence or an inhibition mutes for their whole firing span are
    left out. The id is a hash of group, send time and receiver, so re-delivery
    is idempotent.
    """
    silenced = A.apply_silences(eps, silences, S.STATSD_JOB).where("silenced")
    inhibited = A.inhibit_alerts(eps, end).where("inhibited")
    muted = silenced.select(*A.EPISODE_KEY, "firing_at").unionByName(inhibited.select(*A.EPISODE_KEY, "firing_at"))
    m = muted.distinct().alias("m")
    cond = [F.col(f"e.{c}").eqNullSafe(F.col(f"m.{c}")) for c in A.EPISODE_KEY + ["firing_at"]]
    live = eps.alias("e").join(m, cond, "left_anti")
    # Alerts that are no longer updated end for the schedule and the messages alike.
    live = live.withColumn("resolved_at", F.coalesce("resolved_at", F.lit(end + dt.timedelta(minutes=5))))
    sends = A.notification_schedule(live, end)
    before = F.lag("sent_at").over(Window.partitionBy("alertname", "severity").orderBy("sent_at"))
    instants = sends.select("alertname", "severity", F.col("sent_at").alias("at"), "reason", F.when(F.col("reason") != "first", before).alias("since"))
    msgs = A.render_at(live, instants.drop("reason"))
    out = msgs.join(instants.drop("since"), ["alertname", "severity", "at"])
    notif_id = F.sha2(F.concat_ws("|", "alertname", "severity", F.col("at").cast("string"), "receiver"), 256)
    return out.select(notif_id.alias("id"), F.col("at").alias("sent_at"), "receiver", F.lit(A.CHANNEL).alias("channel"),
                      "status", "title", "text", "color", "actions", "reason")


def metrics_to_outbox(spark: SparkSession, root: str) -> DataFrame:
    """The alert path end to end: episodes → routes, silences, inhibition → sends → rendered messages."""
    return outbox_messages(annotated_episodes(spark, root), read_table(spark, root, "silences"))


def write_outbox(messages: DataFrame, path: str) -> None:
    """Append messages to the outbox table, skipping ids it already holds."""
    spark = messages.sparkSession
    try:
        existing = spark.read.parquet(path).select("id")
        fresh = messages.join(existing, "id", "left_anti")
    except AnalysisException:  # the outbox does not exist yet
        fresh = messages
    fresh.checkpoint(eager=True).write.mode("append").parquet(path)


def heartbeat_gaps(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "statsd_lines")
    beats = statsd.map_metrics(statsd.parse_lines(lines)).where(F.col("metric") == "airflow_scheduler_heartbeat")
    lo, hi = M.EVAL_START, M.EVAL_END
    beats = beats.where((F.col("ts") >= F.lit(lo)) & (F.col("ts") <= F.lit(hi))).select("exporter", "ts").distinct()
    exporters = lines.select("exporter").distinct()
    edges = exporters.select("exporter", F.lit(lo).alias("ts")).unionByName(exporters.select("exporter", F.lit(hi).alias("ts")))
    pts = beats.unionByName(edges).distinct()
    w = Window.partitionBy("exporter").orderBy("ts")
    pts = pts.withColumn("gap_end", F.lead("ts").over(w))
    gap = (micros(F.col("gap_end")) - micros(F.col("ts"))) / F.lit(float(US))
    return pts.where(F.col("gap_end").isNotNull() & (gap > HEARTBEAT_MAX_GAP_S)).select(
        "exporter", F.col("ts").alias("gap_start"), "gap_end", gap.alias("gap_seconds"))


def daily_deadline_misses(spark: SparkSession, root: str) -> DataFrame:
    runs = read_table(spark, root, "dag_runs").dropDuplicates(["run_pk"])
    first, last = DAYS
    pairs = runs.select("deployment", "dag_id").distinct()
    grid = pairs.select("deployment", "dag_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("run_date"))
    day = F.to_date(F.col("logical_date"))
    deadline = F.date_add(day, 1).cast("timestamp") + F.expr(f"INTERVAL {DEADLINE_HOUR} HOURS")
    ok = runs.where(F.col("state") == "success").groupBy("deployment", "dag_id", day.alias("run_date")).agg(
        F.min("finished_at").alias("first_success_at"),
        F.count_if(F.col("finished_at").isNotNull() & (F.col("finished_at") < deadline)).alias("_met"))
    out = grid.join(ok, ["deployment", "dag_id", "run_date"], "left")
    return out.where(F.coalesce(F.col("_met"), F.lit(0)) == 0).select("deployment", "dag_id", "run_date",
                                                                      "first_success_at")


def run_slo_report(spark: SparkSession, root: str) -> DataFrame:
    """The month's outcomes, durations and missed deadlines of each deployment's DAGs."""
    runs = read_table(spark, root, "dag_runs").dropDuplicates(["run_pk"])
    return R.slo_report(runs, daily_deadline_misses(spark, root), *DAYS, slow_s=int(SLO_SECONDS))


def incident_log_evidence(spark: SparkSession, root: str) -> DataFrame:
    """What the scheduler on the same machine logged around each fired alert."""
    lines = L.kept_lines(L.collect_lines(read_table(spark, root, "raw_logs"), carry=["host"]), carry=["host"])
    return evidence.around_alerts(annotated_episodes(spark, root), lines, M.EVAL_END)
