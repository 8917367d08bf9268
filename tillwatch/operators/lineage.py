"""Lineage from run events: dataset edges, transitive closure, impact of failed runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwatch.functions.fence import computed_once
from tillwatch.functions.strict_json import string_members
from tillwatch.sources.sinks import written

_DATASET = T.StructType([T.StructField("namespace", T.StringType()), T.StructField("name", T.StringType())])
EVENT_SCHEMA = T.StructType([
    T.StructField("eventType", T.StringType()),
    T.StructField("eventTime", T.StringType()),
    T.StructField("run", T.StructType([T.StructField("runId", T.StringType())])),
    T.StructField("job", _DATASET),
    T.StructField("inputs", T.ArrayType(_DATASET)),
    T.StructField("outputs", T.ArrayType(_DATASET)),
])
FAILED_TYPES = ("FAIL", "ABORT")
_ZONED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)\z"
STRING_MEMBERS = {"event_type": "eventType", "event_time": "eventTime", "run_id": "run.runId", "job_namespace": "job.namespace", "job_name": "job.name"}


def parse_events(events: DataFrame) -> DataFrame:
    """Run events as columns, with ``valid`` false for payloads missing a required member.

    ``zoned`` tells whether the event's time is a full date-time with a zone.
    """
    events = computed_once(events, ["event_seq"], {"e": F.from_json(F.col("payload"), EVENT_SCHEMA), "s": string_members(F.col("payload"), STRING_MEMBERS)})
    e, s = F.col("e"), F.col("s")
    ts = s["event_time"].try_cast(T.TimestampType())
    valid = reduce(lambda a, b: a & b, (s[name].isNotNull() for name in STRING_MEMBERS), ts.isNotNull())
    return events.select(
        "event_seq",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        s["event_type"].alias("event_type"), ts.alias("event_time"), F.coalesce(s["event_time"].rlike(_ZONED), F.lit(False)).alias("zoned"), s["run_id"].alias("run_id"),
        s["job_namespace"].alias("job_namespace"), s["job_name"].alias("job_name"),
        F.coalesce(e["inputs"], F.array().cast(T.ArrayType(_DATASET))).alias("inputs"),
        F.coalesce(e["outputs"], F.array().cast(T.ArrayType(_DATASET))).alias("outputs"),
    )


def _run_datasets(valid: DataFrame, side: str) -> DataFrame:
    return valid.select("job_namespace", "job_name", "run_id", F.explode(side).alias("_d")).select(
        "job_namespace", "job_name", "run_id", F.col("_d.namespace").alias("namespace"),
        F.col("_d.name").alias("name")).where(F.col("namespace").isNotNull() & F.col("name").isNotNull()).distinct()


def edges(parsed: DataFrame) -> DataFrame:
    """Input → output edges of each job's latest completed run (latest eventTime, then runId)."""
    valid = parsed.where("valid")
    job = ["job_namespace", "job_name"]
    chosen = valid.where(F.col("event_type") == "COMPLETE").groupBy(*job).agg(
        F.max(F.struct("event_time", "run_id")).alias("_c")).select(*job, F.col("_c.run_id").alias("run_id"))
    ins = _run_datasets(valid, "inputs").join(chosen, [*job, "run_id"], "left_semi")
    outs = _run_datasets(valid, "outputs").join(chosen, [*job, "run_id"], "left_semi")
    pairs = ins.alias("i").join(outs.alias("o"), [*job, "run_id"])
    return pairs.select(
        F.col("i.namespace").alias("src_namespace"), F.col("i.name").alias("src_name"),
        F.col("o.namespace").alias("dst_namespace"), F.col("o.name").alias("dst_name"), *job).distinct()


def closure(edge_df: DataFrame, direction: str = "downstream") -> DataFrame:
    """Every dataset reachable in one or more steps, with the fewest steps; finite on cycles.

    Paths are joined with paths, so each round doubles the distance that is known and the rounds
    grow with the logarithm of the longest one. After a round that knows all pairs up to distance
    d, those at exactly d are extended by every known path. The loop stops when there are none.
    """
    if direction not in ("downstream", "upstream"):
        raise ValueError("direction must be downstream or upstream")
    near, far = ("src", "dst") if direction == "downstream" else ("dst", "src")
    key = ["namespace", "name", "related_namespace", "related_name"]
    found = edge_df.select(
        F.col(f"{near}_namespace").alias("namespace"), F.col(f"{near}_name").alias("name"), F.col(f"{far}_namespace").alias("related_namespace"),
        F.col(f"{far}_name").alias("related_name"), F.lit(1).alias("depth")).distinct()
    found = written(found, "paths")
    reach = 1
    while not (edge := found.where(F.col("depth") == reach)).isEmpty():
        on = found.select(F.col("namespace").alias("related_namespace"), F.col("name").alias("related_name"), F.col("related_namespace").alias("to_namespace"),
                          F.col("related_name").alias("to_name"), (F.col("depth") + reach).alias("to_depth"))
        further = edge.drop("depth").join(on, ["related_namespace", "related_name"]).groupBy(
            "namespace", "name", F.col("to_namespace").alias("related_namespace"), F.col("to_name").alias("related_name")).agg(F.min("to_depth").alias("depth"))
        found = written(found.unionByName(further.join(found.select(*key), key, "left_anti")), "paths")
        reach *= 2
    return found


def failed_runs(parsed: DataFrame) -> DataFrame:
    """Runs whose latest event (FAIL/ABORT win ties) is FAIL or ABORT, with their outputs."""
    valid = parsed.where("valid")
    is_fail = F.col("event_type").isin(*FAILED_TYPES)
    last = valid.groupBy("run_id").agg(F.max(F.struct("event_time", is_fail.alias("_f"), "event_type",
                                                      "job_namespace", "job_name")).alias("_l"))
    failed = last.where(F.col("_l._f")).select("run_id", F.col("_l.job_namespace").alias("job_namespace"),
                                                F.col("_l.job_name").alias("job_name"),
                                                F.col("_l.event_time").alias("failed_at"))
    outs = valid.select("run_id", F.explode("outputs").alias("_d")).select(
        "run_id", F.col("_d.namespace").alias("namespace"), F.col("_d.name").alias("name")).distinct()
    return failed.join(outs, "run_id")


def impact(failed: DataFrame, closure_df: DataFrame) -> DataFrame:
    """Each failed run's outputs (depth 0) and everything downstream of them, at the least depth."""
    direct = failed.select("run_id", "job_namespace", "job_name", "failed_at", "namespace", "name",
                           F.lit(0).alias("depth"))
    down = failed.join(closure_df, ["namespace", "name"]).select(
        "run_id", "job_namespace", "job_name", "failed_at", F.col("related_namespace").alias("namespace"),
        F.col("related_name").alias("name"), "depth")
    both = direct.unionByName(down)
    return both.groupBy("run_id", "namespace", "name").agg(
        F.first("job_namespace").alias("job_namespace"), F.first("job_name").alias("job_name"),
        F.first("failed_at").alias("failed_at"), F.min("depth").cast("int").alias("depth")).select(
        "run_id", "job_namespace", "job_name", "failed_at", "namespace", "name", "depth")
