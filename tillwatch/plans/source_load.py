"""Source-table load jobs: conform a landing batch, append new ids, repair, enforce constraints."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tillwatch.operators import source_load
from tillwatch.operators.source_load import DEFAULT_LOAD_TIME
from tillwatch.session import work_dir
from tillwatch.sources.schemas import POS_ARRIVALS, POS_COLUMNS, POS_TRANSACTIONS
from tillwatch.sources.sinks import append_missing, append_new, materialize_table, table_comment
from tillwatch.sources.tables import read_table


QUARANTINED = T.StructType([*POS_TRANSACTIONS.fields, T.StructField("reasons", T.ArrayType(T.StringType()))])


class ConstraintViolation(Exception):
    """Raised by a strict load when any row breaks a source-table constraint."""


def conform_pos_arrivals(spark: SparkSession, root: str, load_time: dt.datetime = DEFAULT_LOAD_TIME, location: str | None = None) -> DataFrame:
    """The typed landing batch. Rows with a field that doesn't convert are also put into ``quarantine`` under ``location``."""
    typed = typed_arrivals(spark, root, load_time)
    append_missing(typed.where(F.size("conform_errors") > 0), f"{location or work_dir(spark, 'arrivals')}/quarantine")
    return typed


def typed_arrivals(spark: SparkSession, root: str, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    return source_load.conform_arrivals(read_table(spark, root, "pos_arrivals"), load_time)


def first_of_each_id(conformed: DataFrame) -> DataFrame:
    """Of the clean rows of a typed batch, the first to arrive for each id."""
    clean = conformed.where((F.size("conform_errors") == 0) & F.col("transaction_id").isNotNull())
    first = clean.groupBy("transaction_id").agg(F.min(F.struct("arrival_seq", *(c for c in POS_COLUMNS if c != "transaction_id"))).alias("first"))
    return first.select("transaction_id", "first.*")


def new_rows(target: DataFrame, conformed: DataFrame) -> DataFrame:
    """Conformed batch rows to append: clean, keyed, absent from ``target``, first per id."""
    clean = conformed.where(F.size("conform_errors") == 0).drop("conform_errors")
    return append_new(target, clean, "transaction_id", "arrival_seq").select(*POS_COLUMNS)


def ingest_pos_arrivals(spark: SparkSession, root: str, load_time: dt.datetime = DEFAULT_LOAD_TIME, location: str | None = None) -> DataFrame:
    """Append the landing batch to the source table and return the rows that this added.

    The landed table stays as it is: later rows of the source table lie in ``pos_transactions``
    under ``location``. With the same batch and location, a second run adds nothing.
    """
    later = f"{location or work_dir(spark, 'source')}/pos_transactions"
    target = read_table(spark, root, "pos_transactions").select("transaction_id")
    try:
        target = target.unionByName(spark.read.schema(POS_TRANSACTIONS).parquet(later).select("transaction_id"))
    except AnalysisException:  # nothing has been appended yet
        pass
    fresh = new_rows(target, typed_arrivals(spark, root, load_time)).checkpoint(eager=True)
    fresh.write.mode("append").parquet(later)
    return fresh


def append_arrivals(spark: SparkSession, target_path: str, arrivals_path: str, quarantine_path: str,
                    load_time: dt.datetime = DEFAULT_LOAD_TIME) -> int:
    """Append one landing batch to the source table at ``target_path``; returns rows appended.

    The batch is read with the all-text schema; rows that fail to convert go to
    the quarantine table. A re-run with the same batch appends nothing, because
    every id it would add is then present in the target.
    """
    target = spark.read.schema(POS_TRANSACTIONS).parquet(target_path)
    conformed = source_load.conform_arrivals(spark.read.schema(POS_ARRIVALS).parquet(arrivals_path), load_time)
    append_missing(conformed.where(F.size("conform_errors") > 0), quarantine_path)
    fresh = new_rows(target, conformed).checkpoint(eager=True)
    fresh.write.mode("append").parquet(target_path)
    return fresh.count()


def backfill_total_amount(spark: SparkSession, root: str, table: str = "repaired_pos_transactions", location: str | None = None) -> DataFrame:
    """Write the source table with repaired amounts and point ``table`` at it; returns its rows."""
    fixed = source_load.backfill_total_amount(read_table(spark, root, "pos_transactions"))
    return materialize_table(fixed, table, location or work_dir(spark, "source"), "Till sales with missing amounts worked out.")


def rewrite_backfilled(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Replace the source table named ``table`` by one with repaired amounts, under ``location``.

    The name moves to the new files once they are complete, so a failure leaves the old table.
    """
    fixed = source_load.backfill_total_amount(spark.table(table))
    return materialize_table(fixed, table, location, table_comment(spark, table))


def enforce_source_constraints(spark: SparkSession, root: str, location: str | None = None, strict: bool = False) -> DataFrame:
    """Load the landed rows under the source table's constraints; returns the violating rows with their reasons.

    Clean rows go to ``pos_transactions`` under ``location`` and the others to ``quarantine``. With
    ``strict``, one violating row is enough to fail the load before it writes anything.
    """
    place = location or work_dir(spark, "constrained")
    load_with_constraints(read_table(spark, root, "pos_transactions"), f"{place}/pos_transactions", f"{place}/quarantine", strict)
    return spark.read.schema(QUARANTINED).parquet(f"{place}/quarantine").select("transaction_id", "pos_id", "insert_time", "reasons")


def load_with_constraints(raw: DataFrame, target_path: str, quarantine_path: str, strict: bool = False) -> int:
    """Load rows into the source table, quarantining violators with their reasons.

    With ``strict`` the load fails before writing anything when a row violates;
    otherwise clean rows are appended and violating rows go to quarantine. Rows whose
    id the target already holds are left out, so a load that is run again adds none, and
    quarantines none twice.
    Returns the number of violating rows.
    """
    tagged = source_load.tag_constraint_violations(raw).checkpoint(eager=True)
    bad = tagged.where(F.size("reasons") > 0)
    n_bad = bad.count()
    if strict and n_bad:
        raise ConstraintViolation(f"{n_bad} rows break source constraints")
    append_missing(bad, quarantine_path)
    clean = tagged.where(F.size("reasons") == 0).select(*POS_COLUMNS)
    try:
        known = raw.sparkSession.read.schema(POS_TRANSACTIONS).parquet(target_path).select("transaction_id")
    except AnalysisException:  # the first load makes the table
        known = clean.select("transaction_id").limit(0)
    clean.join(known, "transaction_id", "left_anti").select(*POS_COLUMNS).checkpoint(eager=True).write.mode("append").parquet(target_path)
    return n_bad
