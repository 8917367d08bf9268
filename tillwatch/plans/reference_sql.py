"""Independent DuckDB statements that state what some jobs return.

Each statement reads the landed tables registered as views under their own
names and is kept as a ``.sql`` file in ``sql/`` beside the jobs. They serve as
cross-checks of the Spark jobs on small inputs.
"""

from __future__ import annotations

from importlib import resources

# Job name -> statement file in ``sql/``.
STATEMENTS: dict[str, str] = {
    "stage_pos_transactions": "staged_transactions.sql",
    "sales_by_region_mart": "daily_sales_by_region.sql",
    "product_performance_mart": "daily_product_performance.sql",
    "source_row_count": "loaded_row_count.sql",
    "region_revenue_summary": "revenue_per_raw_region.sql",
    "find_duplicate_ids": "repeated_transaction_ids.sql",
    "find_unexpected_values": "unexpected_coded_values.sql",
    "check_positive_measures": "non_positive_measures.sql",
    "check_documented_rules": "documented_rule_failures.sql",
    "reconcile_mart_totals": "daily_mart_reconciliation.sql",
    "target_up": "scrape_target_health.sql",
    "daily_deadline_misses": "missed_daily_deadlines.sql",
    "harvest_catalog": "latest_catalog_scan.sql",
    "catalog_changes": "catalog_scan_diff.sql",
    "relabel_containers": "collected_container_labels.sql",
    "backfill_total_amount": "repaired_amounts.sql",
    "lineage_edges": "latest_completed_run_edges.sql",
    "enforce_source_constraints": "source_constraint_violations.sql",
    "heartbeat_gaps": "heartbeat_silences.sql",
    "sales_restatements": "sales_day_restatements.sql",
    "revenue_change_drivers": "weekly_revenue_changes.sql",
    "run_slo_report": "monthly_run_service_levels.sql",
}


def statement(file_name: str) -> str:
    return resources.files("tillwatch.plans").joinpath("sql", file_name).read_text(encoding="utf-8")


def reference_sql() -> dict[str, str]:
    return {name: statement(f) for name, f in STATEMENTS.items()}
