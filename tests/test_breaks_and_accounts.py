"""Account controls and break histories: hand-made rows with known results, then DuckDB over the small tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from reconkit.operators import accounts, breaks
from reconkit.plans import accounts as account_jobs
from reconkit.plans import breaks as break_jobs
from reconkit.sources.schemas import LOOKUP_SCHEMAS, SCHEMAS
from reconkit.sources.tables import Tables
from tests.oracle import assert_same

CASES = [
    (account_jobs.misposted_statement_lines, account_jobs.MISPOSTED_STATEMENT_LINES_SQL),
    (account_jobs.account_balance_proof, account_jobs.ACCOUNT_BALANCE_PROOF_SQL),
    (break_jobs.business_day_aging, break_jobs.BUSINESS_DAY_AGING_SQL),
    (break_jobs.fund_exposure_by_month_end, break_jobs.FUND_EXPOSURE_BY_MONTH_END_SQL),
    (break_jobs.break_audit_trail, break_jobs.BREAK_AUDIT_TRAIL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_small(spark, small_dir, odd_dir, job, sql):
    assert assert_same(job(spark, small_dir), small_dir, sql) > 0
    assert_same(job(spark, odd_dir), odd_dir, sql)


def rows_of(spark, table, *rows):
    """Made-up rows with the named columns; all others are null."""
    schema = (SCHEMAS | LOOKUP_SCHEMAS)[table]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def day(text):
    return dt.date.fromisoformat(text)


def booking(i, account, amount="10.00", ref="TXN-2025-1", date="2025-01-05", direction="IN"):
    return {"internal_transaction_id": i, "account_id": account, "transaction_reference": ref, "transaction_type": "FEE", "direction": direction,
            "currency_code": "USD", "amount": Decimal(amount), "settlement_date": day(date)}


def line(i, account, amount="10.00", ref="bank TXN-2025-1 x", date="2025-01-05", direction="IN", loaded=1):
    return {"external_transaction_id": i, "account_id": account, "external_reference": ref, "transaction_type": "FEE", "direction": direction,
            "currency_code": "USD", "amount": Decimal(amount), "value_date": day(date), "created_at": dt.datetime(2025, 1, loaded)}


def test_misposted_lines(spark):
    internal = rows_of(spark, "internal_transactions", booking(1, 1), booking(2, 1), booking(3, 2, ref="TXN-2025-2"), booking(4, 3, ref="TXN-2025-2"),
                       booking(5, 4, ref="TXN-2025-3"), booking(6, 5, ref="TXN-2025-3"))
    external = rows_of(spark, "external_transactions",
                       line(10, 9), line(11, 1), line(12, 9, ref="TXN-2025-2"), line(13, 5, ref="TXN-2025-3"), line(14, 9, amount="10.01"),
                       line(15, 9, amount="11.00"), line(15, 9, loaded=2), line(16, 9, date="2025-01-06"))
    found = {r.external_transaction_id: (r.statement_account_id, r.booked_account_id, r.booked_account_count)
             for r in accounts.misposted_statement_lines(internal, external).collect()}
    assert found == {10: (9, 1, 1), 12: (9, None, 2), 15: (9, 1, 1)}


def test_balance_proof(spark):
    types = rows_of(spark, "exception_types", {"exception_type_id": 1, "exception_code": "MATCHED"}, {"exception_type_id": 2, "exception_code": "AMOUNT_MISMATCH"})
    results = rows_of(spark, "reconciliation_results",
                      {"internal_transaction_id": 1, "external_transaction_id": 10, "exception_type_id": 1},
                      {"internal_transaction_id": 2, "external_transaction_id": 11, "exception_type_id": 2},
                      {"internal_transaction_id": 2, "exception_type_id": 2}, {"internal_transaction_id": 3, "exception_type_id": 99})
    t = Tables(spark, "unused", overrides={
        "exception_types": types, "reconciliation_results": results,
        "internal_transactions": rows_of(spark, "internal_transactions", booking(1, 1), booking(2, 1, "5.00", direction="OUT"),
                                         booking(3, 1, "7.00", date="2025-03-01"), booking(4, 1, direction="in")),
        "external_transactions": rows_of(spark, "external_transactions", line(10, 1), line(11, 1, "4.00", direction="OUT", date="2025-02-28"))})
    found = {str(r.month): [float(x) for x in tuple(r)[3:]] for r in accounts.account_balance_proof(t).collect()}
    # ledger, statement, difference, explained, unexplained
    assert found == {"2025-01-01": [5, 10, -5, -5, 0], "2025-02-01": [5, 6, -1, -1, 0], "2025-03-01": [12, 6, 6, -1, 7]}


def test_business_days_equal_a_count_day_by_day(spark):
    closed, days = {day("2025-01-01"), day("2025-01-07")}, [day("2024-12-30") + dt.timedelta(n) for n in range(20)]
    calendar = [(d, d.weekday() < 5 and d not in closed) for d in days if d != day("2025-01-03")]
    table = rows_of(spark, "business_calendar", *[{"currency_code": "USD", "calendar_date": d, "is_business_day": b} for d, b in [*calendar, calendar[4]]])
    opened = [None, day("2024-01-01"), *days, day("2025-02-01")]
    open_breaks = spark.createDataFrame([(i, c, d) for i, d in enumerate(opened) for c in ("USD", "XXX")], "id long, c string, d date").selectExpr(
        "id AS reconciliation_result_id", "'A' AS exception_code", "'High' AS exception_priority", "c AS internal_currency",
        "'EUR' AS external_currency", "d AS break_open_date", "0 AS days_open")
    as_of = day("2025-01-13")
    for r in breaks.business_day_aging(open_breaks, table, as_of).collect():
        d = r.break_open_date
        expected = None if r.currency == "XXX" or d is None else sum(b and d < x <= as_of for x, b in calendar)
        assert (r.business_days_open, r.aged) == (expected, bool(expected and expected > 5)), r


def test_exposure(spark):
    rates = rows_of(spark, "fx_rates", *[
        {"fx_rate_id": i, "currency_code": c, "rate_date": day(d), "usd_per_unit": r and Decimal(r)} for i, (c, d, r) in enumerate([
            ("USD", "2022-12-01", "1"), ("EUR", "2023-01-10", "2"), ("EUR", "2023-01-10", "4"), ("EUR", "2023-02-20", None), ("EUR", "2023-03-31", "5")])])
    funds = rows_of(spark, "funds", {"fund_id": 1, "base_currency": "EUR"})
    detail = spark.createDataFrame([
        (1, "OPEN", day("2022-05-01"), day("2023-03-31"), 1, None, "USD", None, 100.0, None),
        (1, "RESOLVED", day("2023-02-28"), None, 1, 2, "EUR", "USD", 10.0, 20.0),
        (1, "OPEN", day("2023-03-01"), None, None, 2, None, "GBP", None, 5.0),
        (1, "NOT_APPLICABLE", day("2023-01-01"), None, 1, None, "USD", None, 1.0, None),
        (None, "OPEN", day("2023-01-01"), None, 1, None, "USD", None, 1.0, None)],
        "fund_id long, break_status string, break_open_date date, break_resolved_date date, internal_transaction_id long, external_transaction_id long,"
        "internal_currency string, external_currency string, internal_amount double, external_amount double")
    found = breaks.fund_exposure_by_month_end(detail, funds, rates, day("2023-01-01"), day("2023-03-01")).collect()
    assert {str(r.month_end): (r.open_break_count, r.unvalued_count, r.exposure) for r in found} == {
        "2023-01-31": (1, 0, 25.0), "2023-02-28": (2, 0, 25.0 + 5.0), "2023-03-31": (2, 1, 6.0)}


def test_audit_trail(spark):
    adjusted = lambda i, result, date: {"manual_adjustment_id": i, "reconciliation_result_id": result, "adjustment_date": date and day(date),
                                        "adjustment_type": "OTHER", "adjusted_by": "ana", "adjustment_reason": " r "}
    t = Tables(spark, "unused", overrides={
        "exception_types": rows_of(spark, "exception_types", {"exception_type_id": 1, "exception_code": "DATE_MISMATCH"}),
        "reconciliation_results": rows_of(
            spark, "reconciliation_results",
            {"reconciliation_result_id": 1, "exception_type_id": 1, "break_status": "RESOLVED", "break_open_date": day("2025-01-05"),
             "break_resolved_date": day("2025-01-03")},
            {"reconciliation_result_id": 2, "exception_type_id": 7, "break_status": "OPEN"},
            {"reconciliation_result_id": 3, "exception_type_id": 1, "break_status": "NOT_APPLICABLE"}),
        "manual_adjustments": rows_of(spark, "manual_adjustments", adjusted(9, 1, "2025-01-05"), adjusted(8, 1, "2025-01-05"), adjusted(7, 1, None),
                                      adjusted(6, 3, "2025-01-01"), adjusted(5, 44, "2025-01-01"))})
    found = sorted(map(tuple, breaks.break_audit_trail(t).drop("reason").collect()))
    assert found == [
        (1, 1, "CLOSED", day("2025-01-03"), "RESOLVED", None, None), (1, 2, "OPENED", day("2025-01-05"), "DATE_MISMATCH", None, 2),
        (1, 3, "ADJUSTED", day("2025-01-05"), "OTHER", "ana", 0), (1, 4, "ADJUSTED", day("2025-01-05"), "OTHER", "ana", 0),
        (1, 5, "ADJUSTED", None, "OTHER", "ana", None), (2, 1, "OPENED", None, None, None, None)]
