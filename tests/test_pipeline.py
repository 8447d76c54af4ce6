"""Load-and-validate, the validation suite and the nightly cycle."""

from __future__ import annotations

from pyspark.sql import functions as F

from reconkit.plans import pipeline
from reconkit.session import job_output_dir
from tests.oracle import assert_same


def test_validation_suite_small(spark, small_dir):
    n = assert_same(pipeline.run_validation_suite(spark, small_dir), small_dir, pipeline.RUN_VALIDATION_SUITE_SQL)
    assert n == 28


def test_validation_history_appends(spark, small_dir):
    pipeline.run_validation_suite(spark, small_dir)
    pipeline.run_validation_suite(spark, small_dir)
    hist = spark.read.parquet(job_output_dir(spark, "run_validation_suite", small_dir) + "/validation_history")
    assert hist.select("suite_run").distinct().count() >= 2


def test_load_and_validate_odd(spark, odd_dir):
    out = pipeline.load_and_validate_tables(spark, odd_dir)
    assert_same(out, odd_dir, pipeline.LOAD_AND_VALIDATE_TABLES_SQL)
    rows = {r.table_name: r for r in out.collect()}
    assert all(r.loaded_rows + r.rejected_rows == r.distinct_rows for r in rows.values())
    assert rows["external_transactions"].distinct_rows < rows["external_transactions"].raw_rows


def test_load_is_repeatable(spark, small_dir):
    first = sorted(map(tuple, pipeline.load_and_validate_tables(spark, small_dir).collect()))
    second = sorted(map(tuple, pipeline.load_and_validate_tables(spark, small_dir).collect()))
    assert first == second
    folder = job_output_dir(spark, "load_and_validate_tables", small_dir)
    quarantine = spark.read.parquet(folder + "/quarantine")
    assert quarantine.where(F.col("rule").isNull()).count() == 0
