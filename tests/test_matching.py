"""The matcher: DuckDB statement of the rules, a hand-built scenario and invariants."""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from reconkit.plans import reconciliation
from reconkit.sources.tables import load_tables
from tests import scenario
from tests.oracle import assert_same


@contextmanager
def shuffle_partitions(spark, n):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_matches_duckdb_small(spark, small_dir):
    assert_same(reconciliation.reconcile_transactions(spark, small_dir), small_dir,
                reconciliation.RECONCILE_TRANSACTIONS_SQL)


def test_matches_duckdb_odd(spark, odd_dir):
    assert_same(reconciliation.reconcile_transactions(spark, odd_dir), odd_dir,
                reconciliation.RECONCILE_TRANSACTIONS_SQL)


# For each pass, how a booking and a statement line of one large group differ.
LARGE_GROUPS = {
    "MATCHED": {},
    "AMOUNT_MISMATCH": {"amount": "cast(7 as decimal(18,2))"},
    "DATE_MISMATCH": {"value_date": "date'2025-01-11'"},
    "CURRENCY_MISMATCH": {"currency_code": "'EUR'"},
    "REFERENCE_MISMATCH": {"matching_reference": "'TXN-2025-000000002'"},
}


def test_snapshot_keeps_results_without_a_run(spark, small_dir, tmp_path):
    t = load_tables(spark, small_dir)
    out = str(tmp_path / "results")
    first = reconciliation.reconcile_tables(spark, t, out)
    run = first.agg(F.max("reconciliation_run_id")).first()[0]
    failed = t.reconciliation_runs.withColumn(
        "run_status", F.when(F.col("reconciliation_run_id") == run, "FAILED").otherwise(F.col("run_status")))
    rows = reconciliation.reconcile_tables(spark, t.replace(reconciliation_runs=failed), out)
    snapshot = spark.read.parquet(out + "/results")
    assert snapshot.count() == rows.count()
    assert snapshot.where(F.col("reconciliation_run_id").isNull()).count() > 0
    assert snapshot.where(F.col("reconciliation_run_id") == run).count() == 0
