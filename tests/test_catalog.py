"""Catalog diff and search, lineage closure on diamonds and cycles."""

from __future__ import annotations

import random

from tillwatch.operators import catalog as C
from tillwatch.operators import lineage as G
from tillwatch.plans import catalog as jobs


def _edges(spark, pairs):
    return spark.createDataFrame([("ns", a, "ns", b, "j", "job") for a, b in pairs],
                                 "src_namespace string, src_name string, dst_namespace string, dst_name string, "
                                 "job_namespace string, job_name string")


def _closure(spark, pairs, direction="downstream"):
    return {(r["name"], r["related_name"]): r["depth"] for r in G.closure(_edges(spark, pairs), direction).collect()}


def test_cycle_terminates(spark):
    assert _closure(spark, [("a", "b"), ("b", "a")]) == {("a", "b"): 1, ("a", "a"): 2, ("b", "a"): 1, ("b", "b"): 2}


def test_diamond_shortest_depth_and_upstream(spark):
    pairs = [("raw", "stg"), ("stg", "m1"), ("stg", "m2"), ("m1", "r"), ("m2", "r"), ("raw", "r")]
    down = _closure(spark, pairs)
    assert down[("raw", "r")] == 1 and down[("raw", "m1")] == 2 and down[("stg", "r")] == 2
    up = _closure(spark, pairs, "upstream")
    assert up[("r", "raw")] == 1 and up[("m1", "raw")] == 2


def test_closure_of_a_long_chain_and_a_random_graph(spark):
    chain = [(f"n{i}", f"n{i + 1}") for i in range(150)]
    assert _closure(spark, chain) == {(f"n{i}", f"n{j}"): j - i for i in range(151) for j in range(i + 1, 151)}
    rng = random.Random(3)
    edges = {(f"n{rng.randrange(25)}", f"n{rng.randrange(25)}") for _ in range(35)}
    want = {}
    for start in {a for a, _ in edges}:
        reached, depth = {start}, 0
        seen: set[str] = set()
        while reached:
            depth += 1
            reached = {b for a, b in edges if a in reached} - seen
            seen |= reached
            want |= {(start, b): depth for b in reached}
    assert _closure(spark, edges) == want


def test_search_terms_are_case_insensitive_and_accent_sensitive(spark):
    rows = [("pg-1", "db", "s", "t", "BASE TABLE", "doanh_thu", 1, "int", "Doanh thu theo vùng", None, None, None),
            ("pg-1", "db", "s", "t", "BASE TABLE", "thú", 2, "int", None, None, None, None)]
    cat = spark.createDataFrame(rows, "service string, database_name string, schema_name string, table_name string, "
                                      "table_type string, column_name string, ordinal int, data_type string, "
                                      "description string, fk_ref string, declared_description string, "
                                      "declared_tests array<string>")
    out = C.search(cat, "DOANH Thu region", 20).collect()
    assert [(r["column_name"], r["matched"]) for r in out] == [("doanh_thu", 2)]


def test_changes_have_no_rows_for_single_scan_services(spark, sf001):
    diff = jobs.catalog_changes(spark, sf001)
    assert diff.where("change not in ('added', 'removed', 'changed')").count() == 0
    current = jobs.refresh_catalog(spark, sf001)
    assert current.where("change = 'removed'").count() == 0
