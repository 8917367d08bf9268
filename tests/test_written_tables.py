"""Jobs that write tables leave the whole result there, and running them again changes nothing."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from tillwatch.operators import alerts, catalog as C, lineage
from tillwatch.plans import catalog, quality, retail, source_load
from tillwatch.session import work_dir
from tillwatch.sources.schemas import COLUMN_DOCS, POS_TRANSACTIONS
from tillwatch.sources.seed import load_seed
from tillwatch.sources.sinks import append_missing, materialize_table, table_comment
from tillwatch.sources.tables import read_table


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 11, 30, hour, minute, tzinfo=dt.timezone.utc)


def test_marts_are_written_with_their_comments(spark, sf0001):
    for name, job, comment in (("mart_sales_by_region", retail.sales_by_region_mart, retail.REGION_MART_COMMENT),
                               ("mart_product_performance", retail.product_performance_mart, retail.PRODUCT_MART_COMMENT)):
        returned = job(spark, sf0001)
        assert job(spark, sf0001).exceptAll(returned).isEmpty()
        assert spark.table(name).count() == returned.count() > 0 and table_comment(spark, name) == comment


def test_a_scan_is_logged_once(spark, sf0001):
    place = work_dir(spark, "catalog")
    n = catalog.catalog_changes(spark, sf0001).count()
    for _ in range(2):
        current = catalog.refresh_catalog(spark, sf0001, place)
        assert current.count() == catalog.document_catalog(spark, sf0001).count() == spark.table("column_catalog").count()
        assert spark.read.parquet(f"{place}/changes").count() == n > 0


def test_equal_rows_are_appended_as_often_as_they_occur(spark):
    path = work_dir(spark, "rows")
    rows = lambda *values: spark.createDataFrame([(v, [str(v)]) for v in values], "a int, reasons array<string>")
    assert [append_missing(rows(*v), path) for v in ((1, 1), (1, 1), (1, 1, 1, None), (1, None))] == [2, 0, 2, 0]


def test_amounts_are_repaired_in_the_table(spark):
    name, place = f"sales_{uuid.uuid4().hex[:8]}", work_dir(spark, "sales")
    sale = lambda key, quantity, total: (key, "POS_0001", "SKU_001", "A", "dairy", quantity, Decimal(7000), total, "HN", "kiosk", at(6), at(7))
    materialize_table(spark.createDataFrame([sale("a", 2, Decimal(0)), sale("b", None, Decimal(0)), sale("c", 2, None), sale("d", 2, Decimal(5))], POS_TRANSACTIONS), name, place, "sales")
    for _ in range(2):
        source_load.rewrite_backfilled(spark, name, place)
        assert {r[0]: r[1] for r in spark.table(name).select("transaction_id", "total_amount").collect()} == {"a": 14000, "b": None, "c": None, "d": 5}
    assert table_comment(spark, name) == "sales"


def test_a_silence_needs_all_its_matchers(spark):
    # Alerts and silences made up for the test.
    episodes = spark.createDataFrame(
        [("Failed", "x:1", "d", at(8), "critical"), ("Failed", "x:2", None, at(8), "critical"), ("Slow", "x:1", "d", None, "warning")],
        "alertname string, instance string, dag_id string, firing_at timestamp, severity string",
    ).withColumns({"team": F.lit("t"), "project": F.lit("p"), "pending_at": F.lit(at(7)), "started_at": F.lit(at(7)), "active_at": F.lit(at(7))})
    silence = lambda name, start, end, **matchers: (name, matchers, start, end)
    silences = spark.createDataFrame([
        silence("all", at(8), at(9), severity="critical", job="j"), silence("all", at(8), at(9), severity="critical", job="j"),
        silence("one", at(7), at(9), instance="x:1", dag_id="d", alertname="Failed"), silence("dag", at(7), at(9), dag_id="d", severity="warning"),
        silence("ended", at(7), at(8), severity="critical"), silence("other", at(7), at(9), instance="x:1", zone="z"), silence("none", at(7), at(9)),
    ], "silence_id string, matchers map<string,string>, starts_at timestamp, ends_at timestamp")
    found = {r["instance"]: (r["silenced"], r["silence_ids"]) for r in alerts.apply_silences(episodes, silences, "j").collect()}
    assert found == {"x:1": (True, ["all", "one"]), "x:2": (True, ["all"])}


def test_failed_runs_reach_what_depends_on_their_outputs(spark):
    edges = spark.createDataFrame([("n", "a", "n", "b"), ("n", "b", "n", "c"), ("n", "a", "n", "c"), ("n", "x", "n", "a")],
                                  "src_namespace string, src_name string, dst_namespace string, dst_name string")
    failed = spark.createDataFrame([("run", "n", "job", at(6), "n", "a")], "run_id string, job_namespace string, job_name string, failed_at timestamp, namespace string, name string")
    assert {r["name"]: r["depth"] for r in lineage.impact(failed, lineage.closure(edges)).collect()} == {"a": 0, "b": 1, "c": 1}


def test_docs_go_to_their_own_column_only(spark, sf0001):
    documented = catalog.document_catalog(spark, sf0001)
    docs = {(r["model"], r["column_name"]): r["description"] for r in read_table(spark, sf0001, "column_docs").collect()}
    rows = documented.where("declared_description is not null").collect()
    assert rows and all(docs[r["table_name"], r["column_name"]] == r["declared_description"] and r["service"].startswith(C.DOCUMENTED_SERVICE_PREFIX) for r in rows)


def test_every_declared_test_is_run(spark, sf0001):
    found = {(r["model"], r["column_name"], r["test"]): (r["failures"], r["status"]) for r in quality.run_quality_suite(spark, sf0001).collect()}
    assert len(found) == 22
    nulls = read_table(spark, sf0001, "pos_transactions").where("transaction_id is null").count()
    assert nulls > 0 and found["pos_transactions", "transaction_id", "not_null"] == (nulls, "fail")


def test_seed_lists_and_quotes(spark):
    path = work_dir(spark, "seed")
    lines = ["doc_id,model,layer,column_name,description,tests,accepted_values", '1,m,mart,c,"a ""b"", c",not_null|unique,', "2,m,mart,d,,,x|y"]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(path)
    found = [r.asDict() for r in load_seed(spark, path, COLUMN_DOCS, empty_lists=("tests",)).orderBy("doc_id").collect()]
    assert found[0]["description"] == 'a "b", c' and found[0]["tests"] == ["not_null", "unique"] and found[0]["accepted_values"] is None
    assert found[1]["tests"] == [] and found[1]["accepted_values"] == ["x", "y"]
