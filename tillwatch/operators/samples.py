"""Scrape samples and range functions over them.

Samples: each successful scrape of an exporter reads the state of every series
that exporter has seen so far. Events are assigned to the first scrape at or
after them (an as-of lookup per exporter and time chunk), summarised per
(series, scrape), and composed to the state after each change.

Samples and range functions (latest sample, increase, rate) have a row for every
series and scrape or tick, far more than there are changes. So only changes are
shuffled and ordered: each is given the stretch of scrapes or ticks that it
holds for, and repeated over it last of all. Two moves are enough for them: to the
task of their series, where they are ordered, and to that of their exporter's
scrapes or ticks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.scan import compose_states
from tillwatch.functions.ticks import US, from_micros, micros, to_micros
from tillwatch.operators.statsd import labels_of

STATSD_JOB = "airflow-statsd"
# Events and scrapes are matched inside (exporter, 5 min) chunks, so even an exporter that
# sends a large share of all lines is spread over many tasks.
AS_OF_CHUNK_SECONDS = 300
# Scrapes or ticks of an exporter that are kept in one row.
BLOCK = 256


def successful_scrapes(scrapes: DataFrame, job: str = STATSD_JOB) -> DataFrame:
    """Distinct (instance, ts) with at least one ok row for ``job``."""
    return scrapes.where((F.col("job") == job) & F.col("ok")).select(
        F.col("instance").alias("exporter"), F.col("ts").alias("scrape_ts")).repartition("exporter").distinct()


def target_up(scrapes: DataFrame) -> DataFrame:
    """1 or 0 per distinct (job, instance, ts); disagreeing copies give 0."""
    return scrapes.groupBy("job", "instance", "ts").agg(F.min(F.col("ok").cast("int")).alias("up"))


def _with_neighbours(grid: DataFrame) -> DataFrame:
    """Scrapes with the times of the one before and the one after, in microseconds: exporter, k, _us, _before, _after."""
    in_order = Window.partitionBy("exporter").orderBy("k")
    return grid.select("exporter", "k", micros(F.col("scrape_ts")).alias("_us")).select(
        "*", F.lag("_us").over(in_order).alias("_before"), F.lead("_us").over(in_order).alias("_after"))


def assign_next_scrape(events: DataFrame, grid: DataFrame, chunk_seconds: int = AS_OF_CHUNK_SECONDS) -> DataFrame:
    """Add ``scrape_ts`` and ``k``: the first successful scrape of the event's exporter with ts ≥ the event's ts.

    ``chunk`` is the time chunk, which rises with ts. All events of an exporter and chunk are in one task.

    Every (exporter, time chunk) has a list of the scrapes that may be the next one for an
    event in it: its own, and the first of a later chunk. Events look theirs up there, so they
    are moved once at most. Events after the last scrape get no scrape and are dropped.
    """
    chunk = lambda us: F.floor(us / F.lit(chunk_seconds * US)).cast("long")
    sc = _with_neighbours(grid)
    reached = F.sequence(chunk(F.coalesce(F.col("_before") + 1, F.col("_us"))), chunk(F.col("_us")))
    lists = sc.select("exporter", F.explode(reached).alias("_c"), F.struct("_us", "k").alias("_s")) \
        .groupBy("exporter", "_c").agg(F.collect_list("_s").alias("_scrapes"))
    # One row per exporter. What comes before its first scrape is looked up where that one is.
    first = F.broadcast(grid.groupBy("exporter").agg(F.min(micros(F.col("scrape_ts"))).alias("_first")))
    at = micros(F.col("ts"))
    found = events.join(first, "exporter").withColumn("_c", chunk(F.greatest(at, F.col("_first")))).join(lists, ["exporter", "_c"])
    found = found.withColumn("_next", F.array_min(F.filter("_scrapes", lambda s: s["_us"] >= at))).where(F.col("_next").isNotNull())
    return found.select(*events.columns, from_micros(F.col("_next._us")).alias("scrape_ts"), F.col("_next.k").alias("k"), F.col("_c").alias("chunk"))


def scrape_grid(scrapes: DataFrame) -> DataFrame:
    """Successful scrapes numbered per exporter: (exporter, scrape_ts, k), k from 1.

    One row per scrape: its size grows with exporters × time, not with lines.
    """
    return scrapes.withColumn("k", F.row_number().over(Window.partitionBy("exporter").orderBy("scrape_ts")))


SERIES = ["exporter", "metric", "labels_key"]


def series_changes(events: DataFrame, with_gauges: bool = True) -> DataFrame:
    """Series state after every scrape that finds it changed (sparse), from events with their scrapes.

    Output: exporter, metric, labels_key, labels, kind, k, scrape_ts, state,
    cd (running sum of drops, the value before each decrease), first_k.
    Growth needs no gauges, whose events are then left out.
    """
    keys = SERIES
    # Events are summed up where they have found their scrapes, by chunk, and only then moved to their series.
    read = [*keys, "chunk", "k"]
    at = F.any_value("scrape_ts").alias("scrape_ts")
    adds = events.where(F.col("kind") == "counter").groupBy(*read).agg(at, F.sum("inc").alias("val")).select(
        *read, "scrape_ts", "val", F.lit(False).alias("has_set"), F.lit("counter").alias("kind"))
    g = events.where(F.col("kind") == "gauge")
    order = F.struct("ts", "seq")
    g = g.withColumn("_last_set", F.max(F.when(F.col("is_set"), order)).over(Window.partitionBy(*read)))
    after_set = (F.col("_last_set").isNull() | (order > F.col("_last_set"))) & ~F.col("is_set")
    gauges = g.groupBy(*read).agg(
        at, F.max(F.col("is_set")).alias("has_set"),
        F.sum(F.when(F.col("is_set") & (order == F.col("_last_set")), F.col("inc"))
              .when(after_set, F.col("inc")).otherwise(F.lit(0.0))).alias("val")).withColumn("kind", F.lit("gauge"))
    in_order = ["k", "chunk"]
    state = compose_states(adds.unionByName(gauges) if with_gauges else adds, keys, in_order, "has_set", "val", "state")
    by_k = Window.partitionBy(*keys).orderBy(*in_order)
    # A scrape may read the events of several chunks; the state after the last of them is what it finds.
    state = state.withColumn("_next_k", F.lead("k").over(by_k)).where(F.col("_next_k").isNull() | (F.col("_next_k") != F.col("k")))
    state = state.withColumn("_prev", F.lag("state").over(by_k))
    state = state.withColumn("_drop", F.when(F.col("state") < F.col("_prev"), F.col("_prev")).otherwise(F.lit(0.0)))
    state = state.withColumn("cd", F.sum("_drop").over(by_k.rowsBetween(Window.unboundedPreceding, 0)))
    state = state.withColumn("first_k", F.min("k").over(Window.partitionBy(*keys)))
    state = state.where(F.col("_prev").isNull() | (F.col("state") != F.col("_prev")))
    return state.select(*keys, labels_of(F.col("labels_key")).alias("labels"), "kind", "k", "scrape_ts", "state", "cd", "first_k")


def spread(states: DataFrame, cells: DataFrame, job: str) -> DataFrame:
    """Every state with each cell (scrape or tick) of its exporter from position ``lo`` to ``hi``, and the labels that the store keeps.

    ``cells`` has ``exporter``, ``pos`` without gaps, and what to add. States are matched with
    whole blocks of cells and only then repeated, so the repeated rows, which can be thousands
    for each state, are neither shuffled nor sorted. The stretches of a series must not overlap;
    those in one block, ``BLOCK`` at most, are shuffled as one row that names the series once.
    """
    block = lambda pos: F.floor(F.col(pos) / F.lit(BLOCK)).cast("int")
    fields = [c for c in cells.columns if c not in ("exporter", "pos")]
    blocks = cells.groupBy("exporter", block("pos").alias("_block")).agg(F.sort_array(F.collect_list(F.struct("pos", *fields))).alias("_cells"))
    rows = states.where(F.col("lo") <= F.col("hi")).withColumn("_block", F.explode(F.sequence(block("lo"), block("hi"))))
    # The few rows before the join become many, so their number of tasks is set and not fitted to their size.
    n_tasks = int(states.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = rows.groupBy(*SERIES, "_block").agg(F.collect_list(F.struct(*[c for c in states.columns if c not in SERIES])).alias("_states"))
    rows = packed.repartition(n_tasks, "exporter", "_block").select(*SERIES, "_block", F.inline("_states")).join(blocks, ["exporter", "_block"])
    offset = F.col("_cells")[0]["pos"]
    skipped = F.greatest(F.col("lo") - offset, F.lit(0))
    reached = F.slice("_cells", skipped + 1, F.greatest(F.col("hi") - offset + 1 - skipped, F.lit(0)))
    target = F.create_map(F.lit("job"), F.lit(job), F.lit("instance"), F.col("exporter"))
    kept = [c for c in states.columns if c not in ("lo", "hi")]
    return rows.select(*kept, F.map_concat(labels_of(F.col("labels_key")), target).alias("labels"), reached.alias("_cells")).select(*kept, "labels", F.inline("_cells"))


def dense_samples(changes: DataFrame, grid: DataFrame, since: dt.datetime | None = None, job: str = STATSD_JOB) -> DataFrame:
    """Every series' state at every scrape of its exporter from its first change on, or only from ``since`` on."""
    scrapes = grid if since is None else grid.where(F.col("scrape_ts") >= F.lit(since))
    ends = F.broadcast(scrapes.groupBy("exporter").agg(F.min("k").alias("_first"), F.max("k").alias("_last")))  # one row per exporter
    following = F.lead("k").over(Window.partitionBy(*SERIES).orderBy("k"))
    states = changes.select(*SERIES, F.col("state").alias("value"), "k", following.alias("_following")).join(ends, "exporter")
    states = states.select(*SERIES, "value", F.greatest("k", "_first").alias("lo"), F.coalesce(F.col("_following") - 1, F.col("_last")).alias("hi"))
    return spread(states, scrapes.select("exporter", F.col("k").alias("pos"), F.col("scrape_ts").alias("ts")), job).drop("pos")


def exporter_ticks(grid: DataFrame, step_s: int, start: dt.datetime, end: dt.datetime, back_s: int,
                   closed_start: bool) -> DataFrame:
    """Per exporter and tick t: the last scrape ≤ t (k_hi) and the first scrape inside the range (k_lo).

    The range is [t − back, t] when ``closed_start`` else (t − back, t]. A small
    table (exporters × ticks): each scrape is the last one for the ticks up to the
    next scrape, and the first one for those whose range starts after the scrape
    before. ``pos`` counts the ticks from 0. The range has samples where k_lo ≤ k_hi.
    """
    n = _n_ticks(start, end, step_s)
    tick = lambda us: _first_tick(us, start, step_s)
    leaves = lambda us: tick(us + F.lit(back_s * US + int(closed_start)))  # the first tick whose range starts after the scrape
    scrape, none = F.struct(F.col("k"), F.col("_us").alias("us")), F.lit(None).cast("struct<k:int,us:bigint>")
    stretch = lambda lo, hi, last, first: F.struct(lo.alias("lo"), F.least(hi, F.lit(n)).alias("end"), last.alias("last"), first.alias("first"))
    as_last = stretch(tick(F.col("_us")), F.when(F.col("_after").isNull(), F.lit(n)).otherwise(tick(F.col("_after"))), scrape, none)
    as_first = stretch(F.when(F.col("_before").isNull(), F.lit(0)).otherwise(leaves(F.col("_before"))), leaves(F.col("_us")), none, scrape)
    ticks = _with_neighbours(grid).select("exporter", F.inline(F.array(as_last, as_first))).where(F.col("lo") < F.col("end"))
    ticks = ticks.select("exporter", F.explode(F.sequence(F.col("lo"), F.col("end") - 1)).alias("pos"), "last", "first")
    ticks = ticks.groupBy("exporter", "pos").agg(*[F.max(f"{of}.{x}").alias(f"{x}_{name}") for of, name in (("last", "hi"), ("first", "lo")) for x in ("k", "us")])
    return ticks.withColumn("_t", F.lit(to_micros(start)) + F.col("pos").cast("long") * F.lit(step_s * US))


def _first_tick(us: Column, start: dt.datetime, step_s: int) -> Column:
    """The position of the first tick at or after a time; 0 before the start."""
    return F.greatest(F.ceil((us - F.lit(to_micros(start))) / F.lit(step_s * US)), F.lit(0)).cast("int")


def _n_ticks(start: dt.datetime, end: dt.datetime, step_s: int) -> int:
    return (to_micros(end) - to_micros(start)) // (step_s * US) + 1


def latest_at_ticks(changes: DataFrame, grid: DataFrame, lookback_s: int, step_s: int,
                    start: dt.datetime, end: dt.datetime, job: str = STATSD_JOB) -> DataFrame:
    """Per series and tick t: the latest sample with t − lookback < ts ≤ t; no row if none.

    Samples sit at every scrape from a series' first change on, so the latest
    sample is the exporter's last scrape in the range, provided the series exists
    by then; its value is that of the last change, which holds until the next one.
    """
    ticks = exporter_ticks(grid, step_s, start, end, lookback_s, closed_start=False)
    n = _n_ticks(start, end, step_s)
    states = changes.select(*SERIES, "k", F.col("state").alias("value"), _first_tick(micros(F.col("scrape_ts")), start, step_s).alias("lo")).where(F.col("lo") < n)
    following = F.lead("lo").over(Window.partitionBy(*SERIES).orderBy("k"))
    states = states.withColumn("hi", F.coalesce(following, F.lit(n)) - 1).drop("k")
    found = spread(states, ticks, job).where(F.col("k_lo") <= F.col("k_hi"))
    return found.select("exporter", "metric", "labels", from_micros(F.col("_t")).alias("tick"), "value")


def counter_increase(changes: DataFrame, grid: DataFrame, range_s: int, step_s: int,
                     start: dt.datetime, end: dt.datetime, job: str = STATSD_JOB) -> DataFrame:
    """Reset-corrected, edge-extrapolated growth over [t − range, t] per counter series and tick.

    The samples in a range are the exporter's scrapes between k_lo and k_hi
    (from the series' first scrape on). As t moves on, a change first becomes the
    last one in the range and later the last one at or before its start. Between
    two such moves all ticks see the same changes, so only the moves are put in
    order. The extrapolation then follows the range edges.
    """
    ticks = exporter_ticks(grid, step_s, start, end, range_s, closed_start=True)
    n_ticks = _n_ticks(start, end, step_s)
    r_us = F.lit(range_s * US)
    by_k = Window.partitionBy(*SERIES).orderBy("k")
    own = F.struct(F.col("k"), micros(F.col("scrape_ts")).alias("us"), F.col("state"), F.col("cd"))
    ch = changes.where(F.col("kind") == "counter").select(*SERIES, "k", (F.col("k") == F.col("first_k")).alias("_is_first"), own.alias("_own"))
    ch = ch.withColumn("_following", F.lead("_own").over(by_k))
    none = F.lit(None).cast(ch.schema["_own"].dataType)
    # Of the range's start: the last change at or before it, and the one after that.
    edge = lambda at, following: F.struct(at.alias("at"), following.alias("following"))
    move = lambda us, last, first: F.struct(_first_tick(us, start, step_s).alias("lo"), us.alias("_at"), last.alias("e"), first.alias("s"))
    us = F.col("_own.us")
    enters = move(us, F.col("_own"), F.when(F.col("_is_first"), edge(none, F.col("_own"))))
    leaves = move(us + r_us, none, edge(F.col("_own"), F.col("_following")))
    moves = ch.select(*SERIES, F.inline(F.array(enters, leaves))).where(F.col("lo") < n_ticks)
    in_order = Window.partitionBy(*SERIES).orderBy("lo", "_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    states = moves.select(*SERIES, "lo", (F.coalesce(F.lead("lo").over(in_order), F.lit(n_ticks)) - 1).alias("hi"),
                          F.last("e", ignorenulls=True).over(so_far).alias("e"), F.last("s", ignorenulls=True).over(so_far).alias("s"))
    # Only what the growth is worked out from is moved on.
    starts_inside = F.col("s.at").isNull()
    states = states.select(
        *SERIES, "lo", "hi", F.col("e.state").alias("e_state"), F.col("e.cd").alias("e_cd"), F.col("s.at.state").alias("at_state"), F.col("s.at.cd").alias("at_cd"),
        F.col("s.following.k").alias("next_k"), F.when(starts_inside, F.col("s.following.us")).alias("next_us"),
        F.col("s.following.state").alias("next_state"), F.col("s.following.cd").alias("next_cd"))
    cells = spread(states, ticks, job).where(F.col("k_lo") <= F.col("k_hi"))

    starts_inside = F.col("at_state").isNull()
    k_b = F.when(starts_inside, F.col("next_k")).otherwise(F.col("k_lo"))
    us_b = F.when(starts_inside, F.col("next_us")).otherwise(F.col("us_lo"))
    b = lambda x: F.when(starts_inside | (F.col("next_k") == F.col("k_lo")), F.col(f"next_{x}")).otherwise(F.col(f"at_{x}")).alias(f"b_{x}")
    full = cells.select("exporter", "metric", "labels", "_t", "us_hi", us_b.alias("us_b"), (F.col("k_hi") - k_b + 1).cast("double").alias("n"),
                        "e_state", "e_cd", b("state"), b("cd")).where(F.col("n") >= 2)
    t, n = F.col("_t"), F.col("n")
    raw = F.col("e_state") - F.col("b_state") + (F.col("e_cd") - F.col("b_cd"))
    span_s = (F.col("us_hi") - F.col("us_b")) / F.lit(float(US))
    mean = span_s / (n - 1)
    start_gap = (F.col("us_b") - (t - r_us)) / F.lit(float(US))
    end_gap = (t - F.col("us_hi")) / F.lit(float(US))
    zero_gap = span_s * F.col("b_state") / F.when(raw > 0, raw)
    start_gap = F.when((raw > 0) & (F.col("b_state") >= 0), F.least(start_gap, zero_gap)).otherwise(start_gap)
    start_gap = F.when(start_gap >= mean * 1.1, mean / 2).otherwise(start_gap)
    end_gap = F.when(end_gap >= mean * 1.1, mean / 2).otherwise(end_gap)
    increase = F.when(span_s > 0, raw * (span_s + start_gap + end_gap) / F.when(span_s > 0, span_s))
    return full.select("exporter", "metric", "labels", from_micros(t).alias("tick"), increase.alias("increase"))


def counter_rate(changes: DataFrame, grid: DataFrame, range_s: int, step_s: int,
                 start: dt.datetime, end: dt.datetime, job: str = STATSD_JOB) -> DataFrame:
    inc = counter_increase(changes, grid, range_s, step_s, start, end, job)
    return inc.select("exporter", "metric", "labels", "tick", (F.col("increase") / F.lit(float(range_s))).alias("rate"))
