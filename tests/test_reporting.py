"""Reporting views and worklists against independent DuckDB statements."""

from __future__ import annotations

import pytest

from reconkit.plans import reporting
from tests.oracle import assert_same

CASES = [
    ("reconciliation_detail", reporting.reconciliation_detail, reporting.RECONCILIATION_DETAIL_QUERY_SQL, False),
    ("full_detail", reporting.full_detail, reporting.FULL_DETAIL_SQL, True),
    ("open_breaks", reporting.open_breaks, reporting.OPEN_BREAKS_SQL, False),
    ("aged_exceptions", reporting.aged_exceptions, reporting.AGED_EXCEPTIONS_SQL, False),
    ("monthly_summary", reporting.monthly_summary, reporting.MONTHLY_SUMMARY_SQL, True),
    ("exception_summary", reporting.exception_summary, reporting.EXCEPTION_SUMMARY_SQL, False),
    ("reconciliation_accuracy", reporting.reconciliation_accuracy, reporting.RECONCILIATION_ACCURACY_SQL, False),
    ("matched_transactions", reporting.matched_transactions, reporting.MATCHED_TRANSACTIONS_SQL, True),
    ("amount_mismatches", reporting.amount_mismatches, reporting.AMOUNT_MISMATCHES_SQL, True),
    ("date_mismatches", reporting.date_mismatches, reporting.DATE_MISMATCHES_SQL, True),
    ("currency_mismatches", reporting.currency_mismatches, reporting.CURRENCY_MISMATCHES_SQL, True),
    ("reference_mismatches", reporting.reference_mismatches, reporting.REFERENCE_MISMATCHES_SQL, True),
    ("open_break_worklist", reporting.open_break_worklist, reporting.OPEN_BREAK_WORKLIST_SQL, True),
    ("prioritized_open_breaks", reporting.prioritized_open_breaks, reporting.PRIORITIZED_OPEN_BREAKS_SQL, True),
    ("aged_exception_list", reporting.aged_exception_list, reporting.AGED_EXCEPTION_LIST_SQL, True),
    ("aged_by_severity", reporting.aged_by_severity, reporting.AGED_BY_SEVERITY_SQL, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_small(spark, small_dir, name, job, sql, ordered):
    assert assert_same(job(spark, small_dir), small_dir, sql, ordered) > 0


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_odd(spark, odd_dir, name, job, sql, ordered):
    assert_same(job(spark, odd_dir), odd_dir, sql, ordered)
