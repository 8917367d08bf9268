"""Catalog and lineage jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators import catalog as C
from tillwatch.operators import data_age
from tillwatch.operators import lineage as G
from tillwatch.session import shared_dir, work_dir
from tillwatch.sources.sinks import append_missing, materialize_table, written_without
from tillwatch.sources.tables import read_table

SEARCH_QUERY = "doanh thu region"
SEARCH_K = 20
CATALOG_COMMENT = "Columns of every service's latest scan, with declared docs and what changed since the scan before."


def harvest_catalog(spark: SparkSession, root: str) -> DataFrame:
    return C.harvest(read_table(spark, root, "catalog_scans"))


def document_catalog(spark: SparkSession, root: str) -> DataFrame:
    return C.document(harvest_catalog(spark, root), read_table(spark, root, "column_docs"))


def catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    return C.changes(read_table(spark, root, "catalog_scans"))


def refresh_catalog(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Replace table ``column_catalog`` by the current columns; returns its rows.

    Changes since the scan before are appended to the log in ``changes`` under ``location``, with
    the id of the scan that found them. Running the job again for the same scan logs nothing new.
    """
    place = location or work_dir(spark, "catalog")
    newest = C.ranked_scans(read_table(spark, root, "catalog_scans")).where("scan_rank = 1").select("service", "scan_id")
    diff = catalog_changes(spark, root).join(newest, "service").checkpoint(eager=True)
    append_missing(diff, f"{place}/changes")
    current = C.refreshed(document_catalog(spark, root), diff)
    return materialize_table(current, "column_catalog", f"{place}/columns", CATALOG_COMMENT)


def search_catalog(spark: SparkSession, root: str) -> DataFrame:
    return C.search(document_catalog(spark, root), SEARCH_QUERY, SEARCH_K)


def parsed_events(spark: SparkSession, root: str) -> DataFrame:
    return G.parse_events(read_table(spark, root, "run_events"))


def lineage_edges(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Dataset edges of each job's latest completed run.

    Well-formed events are written once under ``location``, with the number of malformed ones beside them.
    """
    return G.edges(written_without(parsed_events(spark, root), "malformed", ~F.col("valid"), location or work_dir(spark, "events")))


def lineage_closure(spark: SparkSession, root: str, direction: str = "downstream") -> DataFrame:
    shared_dir(spark)
    return G.closure(lineage_edges(spark, root), direction)


def failed_run_impact(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    parsed = parsed_events(spark, root)
    return G.impact(G.failed_runs(parsed), G.closure(G.edges(parsed)))


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How well each catalogued table is described, tested and tied into lineage."""
    return C.coverage(document_catalog(spark, root), lineage_closure(spark, root))


def schema_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """What may break downstream of columns that the newest scan found removed or retyped."""
    return C.change_impact(catalog_changes(spark, root), lineage_closure(spark, root))


def dataset_data_age(spark: SparkSession, root: str) -> DataFrame:
    """How old the oldest data is that went into the latest version of each dataset."""
    shared_dir(spark)
    return data_age.dataset_age(parsed_events(spark, root))
