"""Constraint rules on hand-made rows whose violations are written out here, not derived from the schema's constants."""

from __future__ import annotations

from decimal import Decimal

import pytest

from reconkit.operators import constraints
from reconkit.sources.schemas import TABLE_NAMES
from reconkit.sources.tables import Tables
from tests.test_breaks_and_accounts import day, rows_of

GOOD = {
    "currencies": {"currency_code": "USD", "decimal_places": 6},
    "funds": {"fund_id": 1, "fund_code": "F", "base_currency": "USD"},
    "accounts": {"account_id": 1, "fund_id": 1, "account_number": "A", "account_type": "PSP", "currency_code": "USD"},
    "internal_transactions": {
        "internal_transaction_id": 1, "fund_id": 1, "account_id": 1, "currency_code": "USD", "direction": "IN", "transaction_type": "FX",
        "transaction_status": "BOOKED", "amount": Decimal("0.00"), "transaction_reference": "é" * 100},
    "external_transactions": {
        "external_transaction_id": 1, "account_id": 1, "currency_code": "USD", "direction": "OUT", "transaction_type": "FEE",
        "statement_source": "Transfer Agent", "amount": Decimal("1.00"), "counterparty": "c" * 255},
    "reconciliation_runs": {"reconciliation_run_id": 1, "run_status": "REVIEWED", "period_start_date": day("2025-01-31"), "period_end_date": day("2025-01-31")},
    "exception_types": {"exception_type_id": 1, "exception_code": "MATCHED", "exception_priority": "Low"},
    "reconciliation_results": {
        "reconciliation_result_id": 1, "reconciliation_run_id": 1, "internal_transaction_id": 1, "exception_type_id": 1, "match_status": "DUPLICATE",
        "break_status": "CLOSED_AS_VALID", "break_open_date": day("2025-01-01"), "break_resolved_date": day("2025-01-01")},
    "manual_adjustments": {"manual_adjustment_id": 1, "reconciliation_result_id": 1, "adjustment_type": "OTHER", "adjustment_amount": Decimal("0.00")},
}
KEYS = {name: next(iter(row)) for name, row in GOOD.items()}


def world(spark, *bad):
    """One good row a table, and for each ``(table, changes)`` that row again, changed and with an id of its own from 2 on."""
    rows = {name: [row] for name, row in GOOD.items()}
    for table, changes in bad:
        rows[table].append(GOOD[table] | ({} if table == "currencies" else {KEYS[table]: len(rows[table]) + 1}) | changes)
    return Tables(spark, "unused", overrides={name: rows_of(spark, name, *rows[name]) for name in TABLE_NAMES})


BROKEN = {
    constraints.domain_violations: [
        ("accounts", "account_type", "cash"), ("internal_transactions", "direction", "in"), ("internal_transactions", "transaction_type", "TRANSFER"),
        ("internal_transactions", "transaction_status", "POSTED"), ("external_transactions", "direction", ""), ("external_transactions", "transaction_type", "fee"),
        ("external_transactions", "statement_source", "BANK"), ("reconciliation_runs", "run_status", "DONE"), ("exception_types", "exception_priority", "HIGH"),
        ("reconciliation_results", "match_status", "OPEN"), ("reconciliation_results", "break_status", "CLOSED"), ("manual_adjustments", "adjustment_type", "FIX")],
    constraints.range_violations: [
        ("internal_transactions", "amount", Decimal("-0.01")), ("external_transactions", "amount", Decimal("-1.00")),
        ("manual_adjustments", "adjustment_amount", Decimal("-0.01"))],
    constraints.type_violations: [
        ("funds", "fund_code", "f" * 51), ("accounts", "account_number", "a" * 101), ("internal_transactions", "transaction_reference", "é" * 101),
        ("internal_transactions", "matching_reference", "m" * 101), ("external_transactions", "external_reference", "e" * 101),
        ("external_transactions", "counterparty", "c" * 256), ("external_transactions", "direction", "d" * 11)],
    constraints.foreign_key_violations: [
        ("funds", "base_currency", "EUR"), ("accounts", "fund_id", 9), ("accounts", "currency_code", "EUR"), ("internal_transactions", "fund_id", 9),
        ("internal_transactions", "account_id", 9), ("internal_transactions", "currency_code", "EUR"), ("external_transactions", "account_id", 9),
        ("external_transactions", "currency_code", "EUR"), ("reconciliation_results", "reconciliation_run_id", 9),
        ("reconciliation_results", "internal_transaction_id", 9), ("reconciliation_results", "external_transaction_id", 9),
        ("reconciliation_results", "exception_type_id", 9), ("manual_adjustments", "reconciliation_result_id", 9)],
}


@pytest.mark.parametrize("rule", BROKEN, ids=lambda rule: rule.__name__)
def test_each_rule_finds_its_row_only(spark, rule):
    seen, expected = dict.fromkeys(TABLE_NAMES, 1), set()
    for table, column, _ in BROKEN[rule]:
        seen[table] += 1
        expected.add((table, column, str(seen[table])))
    t = world(spark, *[(table, {column: value}) for table, column, value in BROKEN[rule]])
    assert set(map(tuple, rule(t).collect())) == expected


def test_decimal_places_and_row_rules(spark):
    t = world(
        spark, ("currencies", {"currency_code": "AAA", "decimal_places": 7}), ("currencies", {"currency_code": "BBB", "decimal_places": -1}),
        ("reconciliation_runs", {"period_end_date": day("2025-01-30")}), ("reconciliation_results", {"internal_transaction_id": None}),
        ("reconciliation_results", {"break_resolved_date": day("2024-12-31")}), ("reconciliation_results", {"break_open_date": None}))
    assert set(map(tuple, constraints.range_violations(t).collect())) == {("currencies", "decimal_places", c) for c in ("AAA", "BBB")}
    assert set(map(tuple, constraints.row_rule_violations(t).collect())) == {
        ("reconciliation_runs", "period_start_after_end", "2"), ("reconciliation_results", "result_without_side", "2"),
        ("reconciliation_results", "resolved_before_open", "3")}


def test_keys_and_nulls(spark):
    t = world(spark, ("funds", {}), ("accounts", {"account_number": "B"}), ("accounts", {"account_id": 1}), ("exception_types", {"exception_code": None}),
              ("exception_types", {"exception_code": None}))
    assert set(map(tuple, constraints.key_violations(t).collect())) == {
        ("funds", "fund_code", "F", 2), ("accounts", "account_id", "1", 2), ("accounts", "fund_id,account_number", "1|A", 2)}
    nulls = {(r.table_name, r.rule) for r in constraints.null_violations(t).where("row_key > '1'").collect()}
    assert ("exception_types", "exception_code") in nulls and ("exception_types", "exception_description") not in nulls
