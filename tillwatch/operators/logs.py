"""Container log collection and the log dashboard panels.

Collection (filter containers, relabel, unwrap Docker JSON, detect the level,
drop debug and stale lines) is one narrow, row-local stage, so it fuses into
the scan and ends in a day-partitioned write. Panels read the stored lines with
a pruned scan plus one aggregate or one top-N.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwatch.functions.fence import computed_once
from tillwatch.functions.strict_json import string_members
from tillwatch.functions.ticks import trailing_counts

# Container names the collector keeps (unanchored, case-sensitive substring match).
COLLECTED_CONTAINERS: tuple[str, ...] = (
    "fmcg-clickhouse", "fmcg-kafka", "fmcg-postgres", "fmcg-trino", "fmcg-grafana", "fmcg-prometheus",
    "fmcg-kafka-connect", "fmcg-zookeeper", "gov-openmetadata-server", "gov-ingestion", "gov-airflow-webserver",
    "gov-airflow-scheduler", "gov-mysql", "gov-elasticsearch", "gov-prometheus", "gov-alertmanager", "gov-loki",
)

# Name prefixes and the project label they map to.
PROJECT_PREFIXES: tuple[tuple[str, str], ...] = (("/fmcg-", "project-a"), ("/gov-", "project-b"))

# Level words, in the order the collector's alternation tries them at each position.
LEVEL_WORDS: tuple[str, ...] = ("ERROR", "WARN", "WARNING", "INFO", "DEBUG", "FATAL", "CRITICAL")
LEVEL_PATTERN = "(?i)(" + "|".join(LEVEL_WORDS) + ")"

# Levels the error stream panel shows.
SEVERE_LEVELS: tuple[str, ...] = ("ERROR", "WARN", "WARNING", "CRITICAL", "FATAL")

# Containers with their own tail panel.
TAILED_CONTAINERS: tuple[str, ...] = ("fmcg-clickhouse", "fmcg-kafka", "gov-airflow-scheduler", "gov-openmetadata-server")

MAX_AGE = dt.timedelta(hours=168)
DROP_REASON_DEBUG = "debug_log_filtered"
DROP_REASON_OLD = "too_old"

STORED_COLUMNS = ["seq", "ts", "container", "project", "service", "compose_project", "compose_service",
                  "stream", "level", "line"]

_RFC3339 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})$"


def kept_container(name: Column, names: Sequence[str] = COLLECTED_CONTAINERS) -> Column:
    cond = None
    for n in names:
        c = name.contains(n)
        cond = c if cond is None else (cond | c)
    return cond


def relabel_columns(name: Column) -> dict[str, Column]:
    """container, project and service labels derived from a container name."""
    project = None
    service = None
    for prefix, label in PROJECT_PREFIXES:
        starts = name.startswith(prefix)
        rest = F.substr(name, F.lit(len(prefix) + 1))
        project = F.when(starts, F.lit(label)) if project is None else project.when(starts, F.lit(label))
        service = F.when(starts, rest) if service is None else service.when(starts, rest)
    return {
        "container": F.regexp_replace(name, "^/", ""),
        "project": project,
        "service": service,
    }


def relabel(raw: DataFrame) -> DataFrame:
    """Keep collected containers and add container, project and service labels."""
    labels = relabel_columns(F.col("container_name"))
    return raw.where(kept_container(F.col("container_name"))).select(
        "seq", *[c.alias(n) for n, c in labels.items()], "compose_project", "compose_service"
    )


def envelope(raw: Column) -> Column:
    """The Docker JSON envelope as a struct of strings (null when the text is not one JSON value)."""
    return string_members(raw, {name: name for name in ("log", "stream", "time")})


def docker_json_columns(env: Column, raw: Column, arrived_at: Column) -> dict[str, Column]:
    """line, stream, ts and parsed from a parsed envelope; unparsable lines keep the raw text."""
    ok_time = env["time"].rlike(_RFC3339)
    parsed_ts = F.when(ok_time, F.regexp_replace(env["time"], "[Tt ]", "T").try_cast(T.TimestampType()))
    parsed = env.isNotNull() & env["log"].isNotNull() & env["stream"].isNotNull() & parsed_ts.isNotNull()
    log = env["log"]
    line = F.when(log.endswith("\n"), log.substr(F.lit(1), F.char_length(log) - 1)).otherwise(log)
    return {
        "line": F.when(parsed, line).otherwise(raw),
        "stream": F.when(parsed, env["stream"]),
        "ts": F.when(parsed, parsed_ts).otherwise(arrived_at),
        "parsed": F.coalesce(parsed, F.lit(False)),
    }


def with_envelope(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus raw, arrived_at and the parsed envelope ``_env``, parsed once per row."""
    return computed_once(df, [*keep, "raw", "arrived_at"], {"_env": envelope(F.col("raw"))})


def parse_docker_json(raw: DataFrame) -> DataFrame:
    env = with_envelope(raw, ["seq"])
    cols = docker_json_columns(F.col("_env"), F.col("raw"), F.col("arrived_at"))
    return env.select("seq", *[c.alias(n) for n, c in cols.items()])


def level_of(line: Column) -> Column:
    """Leftmost level word, case-insensitive, kept in the line's own case; null when none."""
    return F.nullif(F.regexp_extract(line, LEVEL_PATTERN, 1), F.lit(""))


def detect_level(parsed: DataFrame) -> DataFrame:
    return parsed.select("seq", level_of(F.col("line")).alias("level"))


def is_debug(level: Column) -> Column:
    return F.coalesce(level == F.lit("DEBUG"), F.lit(False))


def is_stale(ts: Column, arrived_at: Column, max_age: dt.timedelta = MAX_AGE) -> Column:
    limit = arrived_at - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(max_age.total_seconds()))
    return F.coalesce(ts < limit, F.lit(False))


def collect_lines(raw: DataFrame, max_age: dt.timedelta = MAX_AGE, carry: Sequence[str] = ()) -> DataFrame:
    """The collector over raw log rows: every kept, labelled line with a drop reason (or null).

    One row-local projection; callers filter on ``drop_reason`` and count it. Columns of ``raw``
    named in ``carry`` come along.
    """
    labels = relabel_columns(F.col("container_name"))
    kept = raw.where(kept_container(F.col("container_name"))).select(
        "seq", "arrived_at", "raw", *[c.alias(n) for n, c in labels.items()], "compose_project", "compose_service", *carry)
    keep = ["seq", *labels, "compose_project", "compose_service", *carry]
    env = with_envelope(kept, keep)
    unwrapped = docker_json_columns(F.col("_env"), F.col("raw"), F.col("arrived_at"))
    del unwrapped["parsed"]
    stage = computed_once(env, [*keep, "arrived_at"], unwrapped)
    stage = stage.withColumn("level", level_of(F.col("line")))
    reason = (F.when(is_debug(F.col("level")), F.lit(DROP_REASON_DEBUG))
              .when(is_stale(F.col("ts"), F.col("arrived_at"), max_age), F.lit(DROP_REASON_OLD)))
    return stage.withColumn("drop_reason", reason)


def kept_lines(collected: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    return collected.where(F.col("drop_reason").isNull()).select(*STORED_COLUMNS, *carry)


def is_severe(level: Column) -> Column:
    """Whether a line's level is warning or worse, in any case."""
    return F.coalesce(F.upper(level).isin(list(SEVERE_LEVELS)), F.lit(False))


def drop_counts(collected: DataFrame) -> DataFrame:
    return collected.where(F.col("drop_reason").isNotNull()).groupBy("drop_reason").agg(
        F.count(F.lit(1)).alias("dropped"))


def _label(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(""))


def select_logs(
    logs: DataFrame,
    equals: Mapping[str, str] | None = None,
    matches: Mapping[str, str] | None = None,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Lines whose labels match (``=`` exact, ``=~`` whole-value regex; missing label reads as '')
    with start < ts ≤ end. A ``day`` column, when present, is pruned to the range too."""
    cond = F.lit(True)
    for k, v in (equals or {}).items():
        cond = cond & (_label(k) == F.lit(v))
    for k, v in (matches or {}).items():
        cond = cond & _label(k).rlike(f"^(?:{v})$")
    if start is not None:
        cond = cond & (F.col("ts") > F.lit(start))
        if "day" in logs.columns:
            cond = cond & (F.col("day") >= F.lit(start.date()))
    if end is not None:
        cond = cond & (F.col("ts") <= F.lit(end))
        if "day" in logs.columns:
            cond = cond & (F.col("day") <= F.lit(end.date()))
    return logs.where(cond)


def count_over_time(logs: DataFrame, by: Sequence[str], range_s: int, step_s: int,
                    start: dt.datetime, end: dt.datetime) -> DataFrame:
    return trailing_counts(logs, by, "ts", range_s, step_s, start, end)


def log_rate(logs: DataFrame, by: Sequence[str], range_s: int, step_s: int,
             start: dt.datetime, end: dt.datetime, name: str = "lines_per_second") -> DataFrame:
    counts = count_over_time(logs, by, range_s, step_s, start, end)
    return counts.select(*by, "tick", (F.col("line_count") / F.lit(float(range_s))).alias(name))


def error_stream(logs: DataFrame, start: dt.datetime, end: dt.datetime, limit: int = 1000) -> DataFrame:
    """Newest warning-or-worse lines as ``[container] line``; a top-N, not a sort of everything."""
    sel = select_logs(logs, start=start, end=end).where(F.col("level").isin(list(SEVERE_LEVELS)))
    return (
        sel.select("ts", "seq", F.concat(F.lit("["), F.col("container"), F.lit("] "), F.col("line")).alias("text"))
        .orderBy(F.col("ts").desc(), F.col("seq").desc())
        .limit(limit)
    )


def container_tail(logs: DataFrame, start: dt.datetime, end: dt.datetime,
                   containers: Sequence[str] = TAILED_CONTAINERS, limit: int = 1000) -> DataFrame:
    """Newest ``limit`` lines of each container, numbered from 1.

    A row-number filter over a per-container window; Spark plans a group limit
    below the shuffle, so each task forwards at most ``limit`` rows per container.
    """
    sel = select_logs(logs, start=start, end=end).where(F.col("container").isin(list(containers)))
    w = Window.partitionBy("container").orderBy(F.col("ts").desc(), F.col("seq").desc())
    return (
        sel.select("container", "ts", "seq", "line", F.row_number().over(w).alias("position"))
        .where(F.col("position") <= limit)
        .select("container", "position", "ts", "seq", "line")
    )


def top_containers(logs: DataFrame, range_s: int, step_s: int, start: dt.datetime, end: dt.datetime,
                   k: int = 10) -> DataFrame:
    counts = count_over_time(logs, ["container"], range_s, step_s, start, end)
    w = Window.partitionBy("tick").orderBy(F.col("line_count").desc(), F.col("container").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("tick", "rank", "container", "line_count")
    )


def error_signatures(logs: DataFrame) -> DataFrame:
    """Warning-or-worse lines grouped by their text with every word that holds a digit replaced by ``#``.

    Signatures are counted where the lines are read, so a fault that fills the logs is one row for each task.
    """
    # Each letter is looked at once, however long a word without digits is.
    signature = F.regexp_replace("line", "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+", "#")
    return logs.where(is_severe(F.col("level"))).groupBy(signature.alias("signature")).agg(
        F.count(F.lit(1)).alias("line_count"), F.array_sort(F.collect_set("container")).alias("containers"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))


def label_values(logs: DataFrame, projects: Sequence[str]) -> DataFrame:
    """Distinct projects, levels, and services of the chosen projects, in one scan."""
    pairs = F.array(
        F.struct(F.lit("project").alias("label"), F.col("project").alias("value")),
        F.struct(F.lit("level").alias("label"), F.col("level").alias("value")),
        F.struct(F.lit("service").alias("label"),
                 F.when(F.col("project").isin(list(projects)), F.col("service")).alias("value")),
    )
    return logs.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()
