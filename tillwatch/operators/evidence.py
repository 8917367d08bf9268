"""Log lines around fired alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.ticks import US, micros, to_micros
from tillwatch.operators.logs import is_severe

SCHEDULER = "gov-airflow-scheduler"
BEFORE = dt.timedelta(minutes=15)
#: Lines are also summed by slots of this length, so that long alerts take sums and not lines.
SLOT_S = 300
_KEY = ["alertname", "instance", "dag_id", "firing_at"]


def around_alerts(episodes: DataFrame, lines: DataFrame, end: dt.datetime, container: str = SCHEDULER, before: dt.timedelta = BEFORE) -> DataFrame:
    """Lines and problems that ``container`` logged from ``before`` each fired alert's breach to its end.

    Exporter ``statsd-exporter-N:…`` runs on host ``docker-N``. Open alerts last until ``end``. An alert takes
    the sums of the slots that it covers whole, and single lines only from the slots at its two ends.
    """
    slot = SLOT_S * US
    problem = F.when(is_severe(F.col("level")), F.struct("ts", "seq", "line"))
    lines = lines.where(F.col("container") == container).select("host", micros(F.col("ts")).alias("us"), problem.alias("problem"))
    lines = lines.withColumn("slot", F.floor(F.col("us") / slot))
    slots = lines.groupBy("host", "slot").agg(F.count(F.lit(1)).alias("lines"), F.count("problem").alias("problems"), F.min("problem").alias("first"))

    host = F.regexp_replace("instance", r"^statsd-exporter-(.*):[0-9]+\z", "docker-$1")
    fired = episodes.where("firing_at is not null").select(
        *_KEY, host.alias("host"), (micros(F.col("pending_at")) - to_micros(dt.datetime(1970, 1, 1) + before)).alias("from_us"),
        F.coalesce(micros(F.col("resolved_at")), F.lit(to_micros(end))).alias("to_us"))
    reach = F.sequence(F.floor(F.col("from_us") / slot), F.floor((F.col("to_us") - 1) / slot))
    spans = fired.where("from_us < to_us").withColumn("slot", F.explode(reach))
    whole = (F.col("slot") * slot >= F.col("from_us")) & ((F.col("slot") + 1) * slot <= F.col("to_us"))
    from_slots = spans.where(whole).join(slots, ["host", "slot"]).select(*_KEY, "lines", "problems", "first")
    from_lines = spans.where(~whole).join(lines, ["host", "slot"]).where("us >= from_us and us < to_us").select(
        *_KEY, F.lit(1).alias("lines"), F.when(F.col("problem").isNotNull(), 1).otherwise(0).alias("problems"), F.col("problem").alias("first"))
    without = fired.select(*_KEY, F.lit(0).alias("lines"), F.lit(0).alias("problems"), F.lit(None).alias("first"))
    return from_slots.unionByName(from_lines).unionByName(without).groupBy(*_KEY).agg(
        F.sum("lines").alias("line_count"), F.sum("problems").alias("problem_count"), F.min("first").alias("first")).select(
        *_KEY, "line_count", "problem_count", F.col("first.ts").alias("first_problem_at"), F.col("first.seq").alias("first_problem_seq"), F.col("first.line").alias("first_problem"))
