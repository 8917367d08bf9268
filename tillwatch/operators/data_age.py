"""How old the data in each dataset is, traced back through the runs that built it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.scan import greatest_before
from tillwatch.functions.ticks import US, micros
from tillwatch.sources.sinks import written

_DATASET = ["namespace", "name"]


def completed_runs(events: DataFrame) -> DataFrame:
    """Runs with a COMPLETE event: their first event's time and their last COMPLETE one's."""
    ended = F.max(F.when(F.col("event_type") == "COMPLETE", F.col("event_time")))
    return events.groupBy("run_id").agg(F.min("event_time").alias("started"), ended.alias("ended")).where("ended is not null")


def run_datasets(events: DataFrame, runs: DataFrame, side: str) -> DataFrame:
    """Datasets on any event of the runs, each once for a run, beside the run's times."""
    listed = events.select("run_id", F.inline(side)).where("namespace is not null and name is not null").distinct()
    return listed.join(runs, "run_id")


def read_versions(reads: DataFrame, versions: DataFrame) -> DataFrame:
    """For each dataset that a run read, the run that had written it last before (``source``), or null.

    Versions and reads are put in order by time, within one day of a dataset at a time.
    """
    made = F.struct(F.col("ended").alias("ended"), F.col("run_id").alias("run_id"))
    # At equal times reads come first: they don't see a version that ends as they start.
    points = versions.select(*_DATASET, "run_id", F.col("ended").alias("at"), F.lit(1).alias("kind"), made.alias("version")).unionByName(
        reads.select(*_DATASET, "run_id", F.col("started").alias("at"), F.lit(0).alias("kind"), F.lit(None).cast("struct<ended:timestamp,run_id:string>").alias("version")))
    found = greatest_before(points, _DATASET, ["at", "kind"], F.to_date("at"), "version", "last")
    return found.where("kind = 0").select("run_id", F.col("last.run_id").alias("source"))


def oldest_data(runs: DataFrame, sources: DataFrame) -> DataFrame:
    """For each run the least start of all runs behind it that read something without a version, or nothing.

    Each round joins runs with those twice as far back, so rounds grow with the logarithm of the longest chain.
    """
    own = sources.groupBy("run_id").agg(F.bool_or(F.col("source").isNull()).alias("unknown"))
    oldest = runs.join(own, "run_id", "left").select("run_id", F.when(F.coalesce("unknown", F.lit(True)), F.col("started")).alias("data_as_of"))
    oldest = written(oldest, "data-age")
    back = written(sources.where("source is not null").distinct(), "run-sources")
    while not back.isEmpty():
        behind = back.join(oldest.withColumnRenamed("run_id", "source"), "source").select("run_id", "data_as_of")
        further = back.join(back.select(F.col("run_id").alias("source"), F.col("source").alias("far")), "source").select("run_id", F.col("far").alias("source"))
        oldest = written(oldest.unionByName(behind).groupBy("run_id").agg(F.min("data_as_of").alias("data_as_of")), "data-age")
        back = written(further.distinct(), "run-sources")
    return oldest


def dataset_age(parsed: DataFrame) -> DataFrame:
    """When each dataset was last written, and the time of the oldest data in that version.

    A run reads the version of each input that was complete before it started. Failed runs make no
    version, so what is built after them shows the age of the older data.
    """
    events = written(parsed.where("valid and zoned").select("run_id", "event_type", "event_time", "inputs", "outputs"), "run-events")
    runs = completed_runs(events)
    versions = run_datasets(events, runs, "outputs")
    oldest = oldest_data(runs, read_versions(run_datasets(events, runs, "inputs"), versions))
    latest = versions.groupBy(*_DATASET).agg(F.max(F.struct("ended", "run_id")).alias("last"))
    latest = latest.select(*_DATASET, F.col("last.ended").alias("written_at"), F.col("last.run_id").alias("run_id"))
    return latest.join(oldest, "run_id").select(
        *_DATASET, "written_at", "data_as_of", ((micros(F.col("written_at")) - micros(F.col("data_as_of"))) / float(US)).alias("age_seconds"))
