"""StatsD lines → mapped metric events → counter, gauge and histogram series.

Parsing and mapping are row-local regular expressions. Series state needs an
order per series; it is computed with the chunked scan in
``tillwatch.functions.scan`` so that an unlabelled, very busy counter is
spread over many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwatch.functions.fence import computed_once
from tillwatch.functions.scan import running_state
from tillwatch.functions.ticks import US, micros

_NUM = r"[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
LINE_PATTERN = r"^([^:|@\s\p{Z}]+):([+-]?" + _NUM + r")\|(c|g|ms)(?:\|@(" + _NUM + r"))?\z"
_SEP = "\u0001"

PREFIX = "airflow."
OUT_PREFIX = "airflow_"


@dataclass(frozen=True)
class Mapping:
    """One exporter mapping rule: a dotted glob (``*`` = one non-empty, dot-free segment)."""

    glob: str
    name: str
    labels: tuple[str, ...] = ()


# The exporter's mapping rules, in match order (first match wins); inputs and
# outputs carry the "airflow." and "airflow_" prefixes.
MAPPINGS: tuple[Mapping, ...] = (
    Mapping("airflow.dagrun.duration.success.*", "airflow_dagrun_duration_success", ("dag_id",)),
    Mapping("airflow.dagrun.duration.failed.*", "airflow_dagrun_duration_failed", ("dag_id",)),
    Mapping("airflow.dagrun.schedule_delay.*", "airflow_dagrun_schedule_delay", ("dag_id",)),
    Mapping("airflow.dag.*.*.duration", "airflow_task_duration", ("dag_id", "task_id")),
    Mapping("airflow.ti.successes", "airflow_ti_successes"),
    Mapping("airflow.ti.failures", "airflow_ti_failures"),
    Mapping("airflow.ti.start.*.*", "airflow_ti_start", ("dag_id", "task_id")),
    Mapping("airflow.ti.finish.*.*.*", "airflow_ti_finish", ("dag_id", "task_id", "state")),
    Mapping("airflow.scheduler_heartbeat", "airflow_scheduler_heartbeat"),
    Mapping("airflow.scheduler.scheduler_loop_duration", "airflow_scheduler_loop_duration"),
    Mapping("airflow.scheduler.orphaned_tasks.cleared", "airflow_scheduler_orphaned_tasks_cleared"),
    Mapping("airflow.scheduler.orphaned_tasks.adopted", "airflow_scheduler_orphaned_tasks_adopted"),
    Mapping("airflow.dag_processing.total_parse_time", "airflow_dag_processing_total_parse_time"),
    Mapping("airflow.dag_processing.import_errors", "airflow_dag_processing_import_errors"),
    Mapping("airflow.pool.open_slots.*", "airflow_pool_open_slots", ("pool",)),
    Mapping("airflow.pool.queued_slots.*", "airflow_pool_queued_slots", ("pool",)),
    Mapping("airflow.pool.running_slots.*", "airflow_pool_running_slots", ("pool",)),
    Mapping("airflow.executor.open_slots", "airflow_executor_open_slots"),
    Mapping("airflow.executor.queued_tasks", "airflow_executor_queued_tasks"),
    Mapping("airflow.executor.running_tasks", "airflow_executor_running_tasks"),
)

# Histogram bucket bounds in seconds, written as the "le" label shows them.
HISTOGRAM_BOUNDS: dict[str, tuple[str, ...]] = {
    "airflow_dagrun_duration_success": ("10", "30", "60", "120", "300", "600", "1800", "3600"),
    "airflow_dagrun_duration_failed": ("10", "30", "60", "120", "300", "600", "1800", "3600"),
    "airflow_dagrun_schedule_delay": ("1", "5", "10", "30", "60", "120", "300"),
    "airflow_task_duration": ("5", "10", "30", "60", "120", "300", "600"),
    "airflow_scheduler_loop_duration": ("0.1", "0.5", "1", "2", "5", "10"),
}

SERIES_KEYS = ["exporter", "metric", "labels_key"]
# Running series state is computed per (series, 10 s chunk) and stitched with a prefix over chunks.
CHUNK_SECONDS = 10


def _groups(text: Column, pattern: str, n_groups: int) -> Column:
    """All capture groups of one whole-string match as an array (one regex pass); null when no match."""
    replacement = _SEP.join(f"${i}" for i in range(1, n_groups + 1))
    return F.when(text.rlike(pattern), F.split(F.regexp_replace(text, pattern, replacement), _SEP, -1))


def parse_columns(groups: Column) -> dict[str, Column]:
    """Fields from the capture groups of a line: name, value, type, optional rate."""
    name, value_text = F.element_at(groups, 1), F.element_at(groups, 2)
    mtype, rate_text = F.element_at(groups, 3), F.element_at(groups, 4)
    value = value_text.try_cast(T.DoubleType())
    rate = F.when(rate_text == "", F.lit(1.0)).otherwise(rate_text.try_cast(T.DoubleType()))
    ok = groups.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))) & (rate > 0) & (rate <= 1)
    ok = F.coalesce(ok, F.lit(False))
    return {
        "name": F.when(ok, name),
        "value": F.when(ok, value),
        "metric_type": F.when(ok, mtype),
        "sample_rate": F.when(ok, rate),
        "signed": F.when(ok, value_text.startswith("+") | value_text.startswith("-")),
        "malformed": ~ok,
    }


def parse_lines(lines: DataFrame) -> DataFrame:
    """One row per line with name, value, type and rate, or ``malformed``.

    The capture groups are computed once per line (fenced), then the fields are
    derived from them by a plain projection.
    """
    split = computed_once(lines, ["seq", "exporter", "ts"], {"_g": _groups(F.col("line"), LINE_PATTERN, 4)})
    cols = parse_columns(F.col("_g"))
    return split.select("seq", "exporter", "ts", *[c.alias(n) for n, c in cols.items()])


def _empty_labels() -> Column:
    return F.create_map().cast(T.MapType(T.StringType(), T.StringType()))


@dataclass(frozen=True)
class CompiledRules:
    """All rules as one alternation: the first alternative that matches wins."""

    pattern: str
    n_groups: int
    outer: tuple[int, ...]
    stars: tuple[tuple[int, ...], ...]


def compile_rules(rules: Sequence[Mapping] = MAPPINGS) -> CompiledRules:
    alts, outer, stars, g = [], [], [], 0
    for r in rules:
        g += 1
        outer.append(g)
        mine = []
        parts = []
        for p in r.glob.split("."):
            if p == "*":
                g += 1
                mine.append(g)
                parts.append(r"([^.]+)")
            else:
                parts.append(re.escape(p))
        stars.append(tuple(mine))
        alts.append("(" + r"\.".join(parts) + ")")
    return CompiledRules("^(?:" + "|".join(alts) + r")\z", g, tuple(outer), tuple(stars))


def map_metrics(parsed: DataFrame, rules: Sequence[Mapping] = MAPPINGS) -> DataFrame:
    """Well-formed lines renamed by the mapping rules; unmapped names are dropped.

    All rules run as one anchored alternation (leftmost alternative wins, as in
    first-match-wins); the matching rule's index selects the output name and
    which capture groups become labels.
    """
    compiled = compile_rules(rules)
    names = F.array(*[F.lit(r.name) for r in rules])
    label_names = F.array(*[F.array(*[F.lit(x) for x in r.labels]).cast("array<string>") for r in rules])
    positions = F.array(*[F.array(*[F.lit(i) for i in st]).cast("array<int>") for st in compiled.stars])
    groups = _groups(F.col("name"), compiled.pattern, compiled.n_groups)
    step = computed_once(parsed.where(~F.col("malformed")), parsed.columns, {"_groups": groups}).withColumn(
        "_rule", F.when(F.col("_groups").isNotNull(), F.array_position(
            F.array(*[F.element_at(F.col("_groups"), i) != F.lit("") for i in compiled.outer]), True).cast("int")))
    step = step.where(F.col("_rule").isNotNull() & (F.col("_rule") > 0))
    labels = F.map_from_arrays(
        F.element_at(label_names, F.col("_rule")),
        F.transform(F.element_at(positions, F.col("_rule")), lambda p: F.element_at(F.col("_groups"), p)),
    )
    return step.select(
        "seq", "exporter", "ts", F.element_at(names, F.col("_rule")).alias("metric"), labels.alias("labels"),
        "value", "metric_type", "sample_rate", "signed",
    )


def base_metrics(only_metrics: Sequence[str]) -> set[str]:
    """The names that lines are mapped to for some metrics, which may be parts of a histogram."""
    suffixes = ("_bucket", "_sum", "_count")
    return set(only_metrics) | {m[: -len(x)] for m in only_metrics for x in suffixes if m.endswith(x)}


def rules_for(only_metrics: Sequence[str] | None, rules: Sequence[Mapping] = MAPPINGS) -> Sequence[Mapping]:
    """The rules up to the last one that gives any of the metrics: later ones take no line from these."""
    if only_metrics is None:
        return rules
    bases = base_metrics(only_metrics)
    return rules[:max((i for i, rule in enumerate(rules, 1) if rule.name in bases), default=1)]


def is_mapped(name: Column, rules: Sequence[Mapping] = MAPPINGS) -> Column:
    return F.coalesce(name.rlike(compile_rules(rules).pattern), F.lit(False))


def labels_key(labels: Column) -> Column:
    """Canonical text of a label set (sorted entries), usable as a grouping key."""
    return F.to_json(F.array_sort(F.map_entries(labels)))


def labels_of(key: Column) -> Column:
    """The label set that a canonical text was made from."""
    return F.map_from_entries(F.from_json(key, "array<struct<key:string,value:string>>"))


def with_series_key(df: DataFrame) -> DataFrame:
    return df.withColumn("labels_key", labels_key(F.col("labels")))


def _chunk(ts: str = "ts", seconds: int = CHUNK_SECONDS) -> Column:
    return F.floor(micros(F.col(ts)) / F.lit(seconds * US)).cast("long")


def counter_series(mapped: DataFrame) -> DataFrame:
    """Running total of value / sample_rate per (exporter, metric, labels), by ts then seq."""
    c = with_series_key(mapped.where(F.col("metric_type") == "c")).withColumn(
        "_inc", F.col("value") / F.col("sample_rate"))
    out = running_state(c, SERIES_KEYS, ["ts", "seq"], _chunk(), "_inc", out="total")
    return out.select("seq", "exporter", "metric", "labels", "ts", F.col("total").alias("value"))


def gauge_series(mapped: DataFrame) -> DataFrame:
    """Gauge after each line: unsigned values set it, signed values add to it (from 0)."""
    g = with_series_key(mapped.where(F.col("metric_type") == "g"))
    out = running_state(g, SERIES_KEYS, ["ts", "seq"], _chunk(), "value", is_set=~F.col("signed"), out="level")
    return out.select("seq", "exporter", "metric", "labels", "ts", F.col("level").alias("value"))


def histogram_bounds_map() -> Column:
    """metric → array of (le text, bound seconds) including +Inf."""
    entries = []
    for metric, bounds in HISTOGRAM_BOUNDS.items():
        arr = F.array(*[F.struct(F.lit(b).alias("le"), F.lit(float(b)).alias("bound")) for b in bounds],
                      F.struct(F.lit("+Inf").alias("le"), F.lit(float("inf")).alias("bound")))
        entries += [F.lit(metric), arr]
    return F.create_map(*entries)


def timer_lines(mapped: DataFrame) -> DataFrame:
    return mapped.where((F.col("metric_type") == "ms") & F.col("metric").isin(list(HISTOGRAM_BOUNDS)))


def histogram_increments(mapped: DataFrame) -> DataFrame:
    """Each timer line as increments of its derived series (_bucket per le, _sum, _count)."""
    t = timer_lines(mapped).withColumn("_sec", F.col("value") / F.lit(1000.0)).withColumn(
        "_w", F.lit(1.0) / F.col("sample_rate"))
    bounds = F.element_at(histogram_bounds_map(), F.col("metric"))
    derived = F.concat(
        F.transform(bounds, lambda b: F.struct(
            F.concat(F.col("metric"), F.lit("_bucket")).alias("metric"),
            F.map_concat(F.col("labels"), F.create_map(F.lit("le"), b["le"])).alias("labels"),
            F.when(F.col("_sec") <= b["bound"], F.col("_w")).otherwise(F.lit(0.0)).alias("inc"),
        )),
        F.array(
            F.struct(F.concat(F.col("metric"), F.lit("_sum")).alias("metric"), F.col("labels").alias("labels"),
                     (F.col("_sec") * F.col("_w")).alias("inc")),
            F.struct(F.concat(F.col("metric"), F.lit("_count")).alias("metric"), F.col("labels").alias("labels"),
                     F.col("_w").alias("inc")),
        ),
    )
    return t.select("seq", "exporter", "ts", F.inline(derived))


def histogram_series(mapped: DataFrame) -> DataFrame:
    """Whole-input totals per derived histogram series; one grouped, map-side-combined sum."""
    inc = with_series_key(histogram_increments(mapped))
    return inc.groupBy("exporter", "metric", "labels_key").agg(
        F.first("labels").alias("labels"), F.sum("inc").alias("value")
    ).select("exporter", "metric", "labels", "value")


def metric_events(mapped: DataFrame, only_metrics: Sequence[str] | None = None, carried: Sequence[str] = ()) -> DataFrame:
    """All state-changing events: (exporter, metric, labels, labels_key, ts, seq, inc, is_set, kind) and the ``carried`` columns.

    kind is ``counter`` (counters and histogram parts) or ``gauge``. Each mapped
    line becomes an array of events (one for a counter or gauge, one per
    histogram series for a timer, none otherwise) and a single ``inline`` emits
    them, so the lines are parsed and mapped once. With ``only_metrics`` the
    lines are narrowed to the needed base metrics before timers are expanded.
    """
    if only_metrics is not None:
        mapped = mapped.where(F.col("metric").isin(sorted(base_metrics(only_metrics))))
    mtype = F.col("metric_type")
    sec = F.col("value") / F.lit(1000.0)
    w = F.lit(1.0) / F.col("sample_rate")

    def ev(metric: Column, labels: Column, inc: Column, is_set: Column) -> Column:
        return F.struct(metric.alias("metric"), labels.alias("labels"), inc.cast("double").alias("inc"), is_set.alias("is_set"))

    bounds = F.element_at(histogram_bounds_map(), F.col("metric"))
    timer = F.concat(
        F.transform(bounds, lambda b: ev(F.concat(F.col("metric"), F.lit("_bucket")),
                                         F.map_concat(F.col("labels"), F.create_map(F.lit("le"), b["le"])),
                                         F.when(sec <= b["bound"], w).otherwise(F.lit(0.0)), F.lit(False))),
        F.array(ev(F.concat(F.col("metric"), F.lit("_sum")), F.col("labels"), sec * w, F.lit(False)),
                ev(F.concat(F.col("metric"), F.lit("_count")), F.col("labels"), w, F.lit(False))),
    )
    per_line = (
        F.when(mtype == "c", F.array(ev(F.col("metric"), F.col("labels"), F.col("value") / F.col("sample_rate"),
                                        F.lit(False))))
        .when(mtype == "g", F.array(ev(F.col("metric"), F.col("labels"), F.col("value"), ~F.col("signed"))))
        .when((mtype == "ms") & F.col("metric").isin(list(HISTOGRAM_BOUNDS)), timer)
    )
    # The kind is that of the line, so lines of one kind can be picked before they are expanded.
    kind = F.when(mtype == "g", F.lit("gauge")).otherwise(F.lit("counter"))
    events = mapped.select("seq", "exporter", "ts", *carried, kind.alias("kind"), F.inline(per_line))
    if only_metrics is not None:
        events = events.where(F.col("metric").isin(list(only_metrics)))
    return with_series_key(events)
