"""Catalog jobs over scheduled column scans: harvest, document, diff, search.

Scans are one row per column per scan. The set of scans (service × scan) is
small, so the latest and previous scan of each service are picked on that
table and joined back; column rows are never sorted per service.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CATALOG_COLUMNS = ["service", "database_name", "schema_name", "table_name", "table_type", "column_name", "ordinal",
                   "data_type", "description", "fk_ref"]
COLUMN_KEY = ["database_name", "schema_name", "table_name", "column_name"]
# Schema that holds each documented model in the warehouse's PostgreSQL services.
MODEL_SCHEMAS: dict[str, str] = {
    "pos_transactions": "public",
    "stg_pos_transactions": "analytics",
    "mart_sales_by_region": "analytics",
    "mart_product_performance": "analytics",
}
DOCUMENTED_SERVICE_PREFIX = "pg-"
WORD_SPLIT = r"[^\p{L}\p{N}]+"


def ranked_scans(scans: DataFrame) -> DataFrame:
    """Each service's scans, newest first (scanned_at, then scan_id): (service, scan_id, scan_rank)."""
    distinct = scans.select("service", "scan_id", "scanned_at").distinct()
    w = Window.partitionBy("service").orderBy(F.col("scanned_at").desc(), F.col("scan_id").desc())
    return distinct.withColumn("scan_rank", F.row_number().over(w)).select("service", "scan_id", "scan_rank")


def harvest(scans: DataFrame) -> DataFrame:
    """All rows of every service's latest scan."""
    latest = ranked_scans(scans).where("scan_rank = 1").select("service", "scan_id")
    return scans.join(latest, ["service", "scan_id"]).select(*CATALOG_COLUMNS, "scanned_at")


def document(catalog: DataFrame, docs: DataFrame) -> DataFrame:
    """Catalog rows with the declared description and tests of the matching model column."""
    schema_of = F.create_map(*[x for kv in MODEL_SCHEMAS.items() for x in map(F.lit, kv)])
    d = docs.select(F.col("model").alias("_model"), F.col("column_name").alias("_col"),
                    F.col("description").alias("declared_description"), F.col("tests").alias("declared_tests"),
                    F.element_at(schema_of, F.col("model")).alias("_schema"))
    cond = ((F.col("table_name") == F.col("_model")) & (F.col("column_name") == F.col("_col"))
            & F.col("service").startswith(DOCUMENTED_SERVICE_PREFIX) & (F.col("schema_name") == F.col("_schema")))
    return catalog.join(d, cond, "left").select(*CATALOG_COLUMNS, "declared_description", "declared_tests")


def changes(scans: DataFrame) -> DataFrame:
    """Columns added, removed or changed between each service's two newest scans."""
    ranked = ranked_scans(scans).where("scan_rank <= 2")
    rows = scans.join(ranked, ["service", "scan_id"])
    new = rows.where("scan_rank = 1").select("service", *COLUMN_KEY, F.col("data_type").alias("new_data_type"),
                                             F.col("ordinal").alias("new_ordinal"),
                                             F.col("description").alias("new_description"))
    old = rows.where("scan_rank = 2").select("service", *COLUMN_KEY, F.col("data_type").alias("old_data_type"),
                                             F.col("ordinal").alias("old_ordinal"),
                                             F.col("description").alias("old_description"))
    two = ranked.where("scan_rank = 2").select("service").distinct()
    new = new.join(two, "service", "left_semi")
    both = old.join(new, ["service", *COLUMN_KEY], "full_outer")
    old_present, new_present = F.col("old_data_type").isNotNull(), F.col("new_data_type").isNotNull()
    differs = (~F.col("old_data_type").eqNullSafe(F.col("new_data_type"))
               | ~F.col("old_ordinal").eqNullSafe(F.col("new_ordinal"))
               | ~F.col("old_description").eqNullSafe(F.col("new_description")))
    change = (F.when(~old_present, F.lit("added")).when(~new_present, F.lit("removed"))
              .when(differs, F.lit("changed")))
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "service", *COLUMN_KEY, "change", "old_data_type", "new_data_type", "old_ordinal", "new_ordinal",
        "old_description", "new_description")


def _dataset_table(side: str) -> Column:
    """The catalogued table that a lineage dataset is: its service and dotted name.

    The service is what stands between ``://`` and the next dot of the dataset's namespace.
    """
    namespace, host = F.col(f"{side}namespace"), r"://([^.]*)\."
    return F.struct(F.when(namespace.rlike(host), F.regexp_extract(namespace, host, 1)).alias("service"), F.col(f"{side}name").alias("name"))


def table_id() -> Column:
    """A catalog row's table, named as ``_dataset_table`` names it."""
    return F.struct(F.col("service").alias("service"), F.concat_ws(".", "database_name", "schema_name", "table_name").alias("name"))


def table_links(closure: DataFrame) -> DataFrame:
    """Pairs of dataset and dataset downstream of it, with the table of each; a table's link to itself is left out."""
    pairs = closure.withColumn("source_table", _dataset_table("")).withColumn("target_table", _dataset_table("related_"))
    return pairs.where("source_table.service is null or source_table != target_table")


def coverage(documented: DataFrame, closure: DataFrame) -> DataFrame:
    """Described and tested columns of each catalogued table, and how many datasets lineage ties it to."""
    table = ["service", "database_name", "schema_name", "table_name"]
    text = lambda c: F.coalesce(F.col(c).rlike(r"[^\p{IsWhite_Space}]"), F.lit(False))
    columns = documented.groupBy(*table, "column_name").agg(
        F.bool_or(text("description") | text("declared_description")).alias("described"),
        F.bool_or(F.coalesce(F.size("declared_tests") > 0, F.lit(False))).alias("tested"))
    tables = columns.groupBy(*table).agg(F.count(F.lit(1)).alias("column_count"), F.count_if("described").alias("described_columns"),
                                         F.count_if("tested").alias("tested_columns")).withColumn("id", table_id())
    links = table_links(closure)
    down = links.groupBy(F.col("source_table").alias("id")).agg(F.count_distinct("related_namespace", "related_name").alias("downstream_datasets"))
    up = links.groupBy(F.col("target_table").alias("id")).agg(F.count_distinct("namespace", "name").alias("upstream_datasets"))
    counts = ["upstream_datasets", "downstream_datasets"]
    return tables.join(up, "id", "left").join(down, "id", "left").fillna(0, counts).select(
        *table, "column_count", "described_columns", "tested_columns", *counts)


def change_impact(diff: DataFrame, closure: DataFrame) -> DataFrame:
    """Datasets downstream of each column that was removed or got another type, with the fewest steps to them."""
    breaking = diff.where("change = 'removed' or (change = 'changed' and old_data_type != new_data_type)")
    breaking = breaking.select("service", *COLUMN_KEY, "change", "old_data_type", "new_data_type", table_id().alias("id"))
    affected = table_links(closure).groupBy(
        F.col("source_table").alias("id"), F.col("related_namespace").alias("affected_namespace"), F.col("related_name").alias("affected_name")).agg(
        F.min("depth").cast("int").alias("depth"))
    return breaking.join(affected, "id").select(
        "service", *COLUMN_KEY, "affected_namespace", "affected_name", "change", "old_data_type", "new_data_type", "depth")


def refreshed(documented: DataFrame, diff: DataFrame) -> DataFrame:
    """The current catalog with its change mark (added or changed), else null."""
    marks = diff.where(F.col("change").isin("added", "changed")).select("service", *COLUMN_KEY, "change")
    return documented.join(marks, ["service", *COLUMN_KEY], "left").select(
        *CATALOG_COLUMNS, "declared_description", "declared_tests", "change")


def _words(c: Column) -> Column:
    return F.coalesce(F.split(F.lower(c), WORD_SPLIT), F.array().cast("array<string>"))


def search(catalog: DataFrame, query: str, k: int = 20,
           fields: Sequence[str] = ("column_name", "table_name", "description", "declared_description")) -> DataFrame:
    """Rows matching most distinct query terms; a top-k, ranked 1..k."""
    terms = F.array_distinct(F.filter(F.split(F.lower(F.lit(query)), WORD_SPLIT), lambda x: x != ""))
    words = F.array_distinct(F.filter(F.concat(*[_words(F.col(f)) for f in fields]), lambda x: x != ""))
    scored = catalog.withColumn("matched", F.size(F.array_intersect(words, terms)).cast("int")).where("matched >= 1")
    order = [F.col("matched").desc(), F.col("service").asc(), F.col("schema_name").asc(), F.col("table_name").asc(),
             F.col("column_name").asc(), F.col("database_name").asc()]
    top = scored.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "service", "schema_name", "table_name", "column_name", "matched")
