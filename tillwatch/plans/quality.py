"""Quality jobs: declared column tests, documented rules, and the gated daily run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwatch.operators import quality, retail
from tillwatch.operators.quality import ColumnTest
from tillwatch.session import work_dir
from tillwatch.sources.sinks import materialize_view
from tillwatch.sources.tables import read_table
from tillwatch.plans.retail import build_product_mart, build_region_mart

LAYERS = ("source", "staging", "mart")


def declared_tests(spark: SparkSession, root: str, layer: str = "all") -> list[ColumnTest]:
    """The declared tests, read from the column docs table (a small, fixed spec)."""
    docs = read_table(spark, root, "column_docs")
    if layer != "all":
        if layer not in LAYERS:
            raise ValueError(f"layer must be all or one of {LAYERS}")
        docs = docs.where(F.col("layer") == layer)
    rows = docs.where(F.size("tests") > 0).select("model", "layer", "column_name", "tests", "accepted_values") \
        .orderBy("doc_id").collect()
    return quality.tests_from_docs(rows)


def _models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    raw = read_table(spark, root, "pos_transactions")
    stg = retail.stage_transactions(raw)
    return {
        "pos_transactions": raw,
        "stg_pos_transactions": stg,
        "mart_sales_by_region": retail.sales_by_region(stg),
        "mart_product_performance": retail.product_performance(stg),
    }


def _suite(models: dict[str, DataFrame], tests: list[ColumnTest]) -> DataFrame:
    parts = []
    for model, df in models.items():
        mine = [t for t in tests if t.model == model]
        if mine:
            parts.append(quality.run_tests(df, mine))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_quality_suite(spark: SparkSession, root: str, layer: str = "all") -> DataFrame:
    """One result row per declared test of the chosen layer(s); marts are built regardless."""
    return _suite(_models(spark, root), declared_tests(spark, root, layer))


def find_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.find_duplicate_ids(read_table(spark, root, "pos_transactions"))


def find_unexpected_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.find_unexpected_values(read_table(spark, root, "pos_transactions"))


def check_positive_measures(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_positive_measures(read_table(spark, root, "pos_transactions"))


def check_documented_rules(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_documented_rules(read_table(spark, root, "pos_transactions"))


GATE_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("failed_tests", T.LongType()),
])


def publish(raw: DataFrame, tests: list[ColumnTest], mart_location: str) -> list[tuple[str, str, int | None]]:
    """Stage, test staging, and only on a pass rebuild and test both marts.

    Returns (layer, status, failed_tests) per layer. The verdict of each layer is
    a handful of counters brought to the driver; when staging fails, nothing is
    written, so existing mart tables stay as they were. A retry simply calls this
    again, which starts from staging.
    """
    stg = materialize_view(retail.stage_transactions(raw), "stg_pos_transactions")
    stg_tests = [t for t in tests if t.layer == "staging"]
    stg_failed = quality.run_tests(stg, stg_tests).where("status = 'fail'").count()
    if stg_failed:
        return [("staging", "fail", stg_failed), ("mart", "skipped", None)]
    marts = {
        "mart_sales_by_region": build_region_mart(stg, mart_location),
        "mart_product_performance": build_product_mart(stg, mart_location),
    }
    mart_tests = [t for t in tests if t.layer == "mart"]
    mart_failed = _suite(marts, mart_tests).where("status = 'fail'").count()
    return [("staging", "pass", 0), ("mart", "pass" if mart_failed == 0 else "fail", mart_failed)]


def gated_publish(spark: SparkSession, root: str, mart_location: str) -> list[tuple[str, str, int | None]]:
    """``publish`` for the landed source table."""
    return publish(read_table(spark, root, "pos_transactions"), declared_tests(spark, root), mart_location)


def gated_daily_transformation(spark: SparkSession, root: str) -> DataFrame:
    verdict = gated_publish(spark, root, work_dir(spark, "gated-marts"))
    return spark.createDataFrame(verdict, GATE_SCHEMA)
