"""Validation suites, drill-downs, duplicate groups and constraint rules against DuckDB."""

from __future__ import annotations

import pytest

from reconkit.plans import quality, validation
from tests.oracle import assert_same

CASES = [
    ("integrity_checks", validation.integrity_checks, validation.INTEGRITY_CHECKS_SQL, True),
    ("result_checks", validation.result_checks, validation.RESULT_CHECKS_SQL, True),
    ("operational_controls", validation.operational_controls, validation.OPERATIONAL_CONTROLS_SQL, True),
    ("duplicate_internal_groups", validation.duplicate_internal_groups, validation.DUPLICATE_INTERNAL_GROUPS_SQL, False),
    ("duplicate_external_groups", validation.duplicate_external_groups, validation.DUPLICATE_EXTERNAL_GROUPS_SQL, False),
    ("blank_internal_references", validation.blank_internal_references, validation.BLANK_INTERNAL_REFERENCES_SQL, False),
    ("blank_external_references", validation.blank_external_references, validation.BLANK_EXTERNAL_REFERENCES_SQL, False),
    ("fund_account_mismatches", validation.fund_account_mismatches, validation.FUND_ACCOUNT_MISMATCHES_SQL, True),
    ("incorrect_amount_differences", validation.incorrect_amount_differences, validation.INCORRECT_AMOUNT_DIFFERENCES_SQL, True),
    ("incorrect_date_differences", validation.incorrect_date_differences, validation.INCORRECT_DATE_DIFFERENCES_SQL, True),
    ("null_violations", quality.null_violations, quality.NULL_VIOLATIONS_SQL, False),
    ("key_violations", quality.key_violations, quality.KEY_VIOLATIONS_SQL, False),
    ("foreign_key_violations", quality.foreign_key_violations, quality.FOREIGN_KEY_VIOLATIONS_SQL, False),
    ("domain_violations", quality.domain_violations, quality.DOMAIN_VIOLATIONS_SQL, False),
    ("range_violations", quality.range_violations, quality.RANGE_VIOLATIONS_SQL, False),
    ("row_rule_violations", quality.row_rule_violations, quality.ROW_RULE_VIOLATIONS_SQL, False),
    ("type_violations", quality.type_violations, quality.TYPE_VIOLATIONS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_small(spark, small_dir, name, job, sql, ordered):
    assert_same(job(spark, small_dir), small_dir, sql, ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_odd(spark, odd_dir, name, job, sql, ordered):
    assert_same(job(spark, odd_dir), odd_dir, sql, ordered)


def test_duplicate_groups_sorted_by_size(spark, small_dir):
    rows = validation.duplicate_internal_groups(spark, small_dir).collect()
    sizes = [r.duplicate_count for r in rows]
    assert sizes == sorted(sizes, reverse=True)
