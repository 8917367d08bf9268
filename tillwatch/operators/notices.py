"""When messages first tell of each alert, by arithmetic on the timers of its group.

Alerts of one name and severity share a group. It opens with an alert, is checked after the
group's wait and then at a fixed interval, and closes at the first check that finds nothing
firing. So what matters are the stretches of time in which anything fires. They are found by
running sums over the distinct times at which alerts start or end, an hour at a time, and only
they are walked in order, to see which of them continue an open group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.scan import running_state
from tillwatch.functions.ticks import US, from_micros, micros
from tillwatch.operators.alerts import resolve_alerts, route_columns

GROUP = ["alertname", "severity"]


def first_check(opened, wait, interval, at):
    """The first check at or after ``at`` of a group opened at ``opened``, all in microseconds; for numbers."""
    return opened + wait + max(0, -(-(at - opened - wait) // interval)) * interval


def openings(stretches: Iterable[tuple[int, int]], wait: int, interval: int, group: tuple[int, int] | None = None) -> Iterator[tuple[int, int]]:
    """For each stretch (start, end) in order, its start and when the group that it belongs to was opened.

    ``group`` is where an earlier call left off: when the group was opened, and the end of its last stretch.
    """
    for start, end in stretches:
        opened = start if group is None or first_check(group[0], wait, interval, group[1]) < start else group[0]
        group = opened, end
        yield start, opened


def check_after(at: Column) -> Column:
    """``first_check`` for columns."""
    wait, interval = F.col("group_wait_s") * F.lit(US), F.col("group_interval_s") * F.lit(US)
    late = F.greatest(at - F.col("opened") - wait, F.lit(0))
    return F.col("opened") + wait + F.floor((late + interval - 1) / interval).cast("long") * interval


def notice_times(eps: DataFrame, end: dt.datetime) -> DataFrame:
    """Per fired alert: ``firing_sent_at``, ``resolved_sent_at`` and ``delay_seconds``, the wait for the first of these.

    An alert that no check finds firing is never told of: its times are null.
    """
    timers = route_columns(F.col("severity"))
    ended = resolve_alerts(eps, end).withColumnRenamed("resolved_notice_at", "ended_at")
    severities = eps.select("alertname", "severity").distinct()
    alerts = ended.join(severities, "alertname").withColumn("from", micros(F.col("firing_at"))).withColumn("to", micros(F.col("ended_at"))).select(
        "*", *(timers[name].cast("long").alias(name) for name in ("group_wait_s", "group_interval_s")))

    hour = F.floor(F.col("t") / (3600 * US)).cast("long")
    at = lambda time, change: F.struct(F.col(time).alias("t"), F.lit(change).alias("change"))
    points = alerts.where("from < to").select(*GROUP, "group_wait_s", "group_interval_s", F.inline(F.array(at("from", 1), at("to", -1))))
    points = points.groupBy(*GROUP, "group_wait_s", "group_interval_s", "t").agg(F.sum("change").alias("change"))
    points = running_state(points, GROUP, ["t"], hour, "change", out="firing").checkpoint(eager=True)
    edges = points.where((F.col("firing") == 0) | (F.col("firing") == F.col("change")))

    def walk(edges: pd.DataFrame) -> pd.DataFrame:
        edges = edges.sort_values("t")
        times = edges["t"].tolist()
        found = list(openings(zip(times[::2], times[1::2]), int(edges["group_wait_s"].iloc[0]) * US, int(edges["group_interval_s"].iloc[0]) * US))
        return pd.DataFrame({"alertname": edges["alertname"].iloc[0], "severity": edges["severity"].iloc[0], "t": [t for t, _ in found], "opened": [o for _, o in found]})

    opened = edges.groupBy(*GROUP).applyInPandas(walk, "alertname string, severity string, t long, opened long")
    # Every alert starts at one of the points; the group that was open there is that of the last stretch.
    known = points.select(*GROUP, "t").join(opened, [*GROUP, "t"], "left").withColumn("set", F.col("opened").isNotNull()).withColumn("opened", F.coalesce("opened", F.lit(0)))
    known = running_state(known, GROUP, ["t"], hour, "opened", is_set=F.col("set"), out="group_opened")
    found = alerts.join(known.select(*GROUP, F.col("t").alias("from"), F.col("group_opened").cast("long").alias("opened")), [*GROUP, "from"], "left")
    told = F.when(check_after(F.col("from")) < F.col("to"), check_after(F.col("from")))
    return found.select("alertname", "instance", "dag_id", "firing_at", from_micros(told).alias("firing_sent_at"),
                        from_micros(F.when(told.isNotNull(), check_after(F.col("to")))).alias("resolved_sent_at"), ((told - F.col("from")) / F.lit(float(US))).alias("delay_seconds"))
