"""Declared schemas of the landed tables.

Reading with a declared schema (never inference) keeps types stable across
files and lets Parquet prune columns; a file with a wrong type fails the scan
instead of silently changing a mart's types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.BooleanType()
MONEY = T.DecimalType(15, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Source table of till sales, in the column order of its table definition.
POS_TRANSACTIONS = _struct(
    ("transaction_id", S),
    ("pos_id", S),
    ("product_id", S),
    ("product_name", S),
    ("category", S),
    ("quantity", T.ShortType()),
    ("unit_price", MONEY),
    ("total_amount", MONEY),
    ("region", S),
    ("store_type", S),
    ("timestamp", TS),
    ("insert_time", TS),
)

POS_COLUMNS = [f.name for f in POS_TRANSACTIONS.fields]

# Landing batch: business columns as text, plus arrival order and landing time.
POS_ARRIVALS = _struct(
    ("arrival_seq", L),
    ("landed_at", TS),
    ("transaction_id", S),
    ("pos_id", S),
    ("product_id", S),
    ("product_name", S),
    ("category", S),
    ("quantity", S),
    ("unit_price", S),
    ("total_amount", S),
    ("region", S),
    ("store_type", S),
    ("timestamp", S),
)

STATSD_LINES = _struct(("seq", L), ("exporter", S), ("ts", TS), ("line", S))

SCRAPES = _struct(("job", S), ("instance", S), ("ts", TS), ("ok", B))

RAW_LOGS = _struct(
    ("seq", L),
    ("container_id", S),
    ("container_name", S),
    ("compose_project", S),
    ("compose_service", S),
    ("host", S),
    ("arrived_at", TS),
    ("raw", S),
)

RUN_EVENTS = _struct(("event_seq", L), ("received_at", TS), ("payload", S))

CATALOG_SCANS = _struct(
    ("scan_id", L),
    ("scanned_at", TS),
    ("service", S),
    ("database_name", S),
    ("schema_name", S),
    ("table_name", S),
    ("table_type", S),
    ("column_name", S),
    ("ordinal", I),
    ("data_type", S),
    ("description", S),
    ("fk_ref", S),
)

COLUMN_DOCS = _struct(
    ("doc_id", L),
    ("model", S),
    ("layer", S),
    ("column_name", S),
    ("description", S),
    ("tests", T.ArrayType(S)),
    ("accepted_values", T.ArrayType(S)),
)

DAG_RUNS = _struct(
    ("run_pk", L),
    ("deployment", S),
    ("dag_id", S),
    ("run_id", S),
    ("run_type", S),
    ("state", S),
    ("logical_date", TS),
    ("started_at", TS),
    ("finished_at", TS),
)

SILENCES = _struct(
    ("silence_id", S),
    ("created_by", S),
    ("comment", S),
    ("matchers", T.MapType(S, S)),
    ("starts_at", TS),
    ("ends_at", TS),
    ("created_at", TS),
)

TABLES: dict[str, T.StructType] = {
    "pos_transactions": POS_TRANSACTIONS,
    "pos_arrivals": POS_ARRIVALS,
    "statsd_lines": STATSD_LINES,
    "scrapes": SCRAPES,
    "raw_logs": RAW_LOGS,
    "run_events": RUN_EVENTS,
    "catalog_scans": CATALOG_SCANS,
    "column_docs": COLUMN_DOCS,
    "dag_runs": DAG_RUNS,
    "silences": SILENCES,
}
