"""Physical-plan properties: no Python UDFs, no cartesian or nested-loop joins, and the matcher's shuffles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reconkit.operators import constraints
from reconkit.plans import analytics, dashboard, extracts, pipeline, reporting, validation
from reconkit.plans.common import DEFAULT_AS_OF
from reconkit.session import materialised
from reconkit.sources.tables import load_tables
from reconkit.streaming import matching as stream_matching
from reconkit.streaming import statements

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    reporting.reconciliation_detail, reporting.open_break_worklist, reporting.monthly_summary,
    reporting.exception_summary, validation.integrity_checks, validation.result_checks,
    validation.operational_controls, validation.duplicate_external_groups, dashboard.kpi_summary,
    analytics.net_flow_difference_by_account_day, analytics.late_statement_lines,
    analytics.unreconciled_transactions,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not [op for op in FORBIDDEN if op in plan]


def test_reports_prune_columns(spark, small_dir):
    plan = _plan(reporting.monthly_summary(spark, small_dir))
    assert "internal_transactions" not in plan and "external_transactions" not in plan


def test_runs_are_joined_with_distinct_run_ids(spark, small_dir):
    assert "Aggregate" in _plan(analytics.runs_without_results(spark, small_dir))


def test_ledger_candidates_are_found_without_broadcasts(spark, small_dir):
    t = load_tables(spark, small_dir)
    assert "Broadcast" not in _plan(stream_matching.ledger_candidates(t.internal_transactions, t.external_transactions))


def test_loading_shuffles_only_keys_of_sound_rows(spark, small_dir, tmp_path):
    t = load_tables(spark, small_dir)
    none = spark.createDataFrame([], "table_name string, rule string, row_key string")
    sound, others, _ = pipeline.split_valid(t.internal_transactions, "internal_transactions", none, str(tmp_path))
    assert "hashpartitioning" not in _plan(sound)
    assert sound.count() == t.internal_transactions.count() and others.count() == 0


def test_extracts_share_one_join_with_the_transactions(spark, small_dir, tmp_path):
    t = load_tables(spark, small_dir)
    rows = materialised(extracts.extract_rows(t, DEFAULT_AS_OF), str(tmp_path))
    for df, _ in extracts.extract_frames(t, DEFAULT_AS_OF, rows).values():
        assert "transactions.parquet" not in _plan(df)


def test_extracts_read_only_the_columns_they_need_of_statement_lines(spark, small_dir):
    plan = _plan(extracts.extract_rows(load_tables(spark, small_dir), DEFAULT_AS_OF))
    assert "matching_reference" in plan
    assert not [c for c in ("counterparty", "statement_source", "value_date", "booking_date") if c in plan]


def test_rules_are_named_for_bad_lines_only(spark, small_dir):
    t = load_tables(spark, small_dir)
    # Made-up faults for the test: a direction that doesn't exist and a missing amount.
    lines = t.external_transactions.limit(3).withColumn("_n", F.monotonically_increasing_id()).withColumns({
        "direction": F.when(F.col("_n") == 1, "UP").otherwise(F.col("direction")),
        "amount": F.when(F.col("_n") != 2, F.col("amount"))})
    checked = statements.check_lines(lines, t.accounts, t.currencies)
    assert [tuple(r) for r in checked.orderBy("_n").select("is_bad", "failed_rules").collect()] == [
        (False, []), (True, ["direction"]), (True, ["amount"])]
    # Naming rules takes a lambda, which good lines needn't go through.
    assert "lambda" in _plan(checked.where("is_bad")) and "lambda" not in _plan(checked.where("not is_bad").drop("failed_rules"))
    assert _plan(constraints.table_violations(t, "funds")).index("Generate") < _plan(constraints.table_violations(t, "funds")).index("Filter")
