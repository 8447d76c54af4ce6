"""Dashboard, analytic and coverage jobs against DuckDB."""

from __future__ import annotations

import pytest

from reconkit.plans import analytics, dashboard
from tests.oracle import assert_same

CASES = [
    ("kpi_summary", dashboard.kpi_summary, dashboard.KPI_SUMMARY_SQL, False),
    ("facet_values", dashboard.facet_values, dashboard.FACET_VALUES_SQL, False),
    ("facet_filter_defaults", dashboard.facet_filter_defaults, dashboard.FACET_FILTER_DEFAULTS_SQL, False),
    ("open_breaks_by_type", dashboard.open_breaks_by_type, dashboard.OPEN_BREAKS_BY_TYPE_SQL, True),
    ("aged_by_bucket", dashboard.aged_by_bucket, dashboard.AGED_BY_BUCKET_SQL, True),
    ("result_mix_by_month", dashboard.result_mix_by_month, dashboard.RESULT_MIX_BY_MONTH_SQL, True),
    ("fund_accuracy_summary", analytics.fund_accuracy_summary, analytics.FUND_ACCURACY_SUMMARY_SQL, False),
    ("statement_source_accuracy", analytics.statement_source_accuracy, analytics.STATEMENT_SOURCE_ACCURACY_SQL, False),
    ("account_break_exposure", analytics.account_break_exposure, analytics.ACCOUNT_BREAK_EXPOSURE_SQL, False),
    ("open_break_backlog_by_month", analytics.open_break_backlog_by_month, analytics.OPEN_BREAK_BACKLOG_BY_MONTH_SQL, False),
    ("break_resolution_times", analytics.break_resolution_times, analytics.BREAK_RESOLUTION_TIMES_SQL, False),
    ("adjustment_activity_by_analyst", analytics.adjustment_activity_by_analyst, analytics.ADJUSTMENT_ACTIVITY_BY_ANALYST_SQL, False),
    ("unsupported_currency_rows", analytics.unsupported_currency_rows, analytics.UNSUPPORTED_CURRENCY_ROWS_SQL, False),
    ("top_unmatched_counterparties", analytics.top_unmatched_counterparties, analytics.TOP_UNMATCHED_COUNTERPARTIES_SQL, True),
    ("reference_status_mix", analytics.reference_status_mix, analytics.REFERENCE_STATUS_MIX_SQL, False),
    ("net_flow_difference_by_account_day", analytics.net_flow_difference_by_account_day, analytics.NET_FLOW_DIFFERENCE_BY_ACCOUNT_DAY_SQL, False),
    ("normalize_references", analytics.normalize_references, analytics.NORMALIZE_REFERENCES_SQL, False),
    ("unreconciled_transactions", analytics.unreconciled_transactions, analytics.UNRECONCILED_TRANSACTIONS_SQL, False),
    ("multi_result_transactions", analytics.multi_result_transactions, analytics.MULTI_RESULT_TRANSACTIONS_SQL, False),
    ("late_statement_lines", analytics.late_statement_lines, analytics.LATE_STATEMENT_LINES_SQL, False),
    ("runs_without_results", analytics.runs_without_results, analytics.RUNS_WITHOUT_RESULTS_SQL, False),
    ("statement_source_timeliness", analytics.statement_source_timeliness,
     analytics.STATEMENT_SOURCE_TIMELINESS_SQL, False),
    ("break_age_by_fund", analytics.break_age_by_fund, analytics.BREAK_AGE_BY_FUND_SQL, False),
    ("matched_value_by_currency", analytics.matched_value_by_currency,
     analytics.MATCHED_VALUE_BY_CURRENCY_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_small(spark, small_dir, name, job, sql, ordered):
    assert_same(job(spark, small_dir), small_dir, sql, ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_odd(spark, odd_dir, name, job, sql, ordered):
    assert_same(job(spark, odd_dir), odd_dir, sql, ordered)
