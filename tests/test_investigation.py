"""Cases, precedents, drafts, formats and corrections: hand-made rows with known results, then DuckDB over the small tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reconkit.operators import corrections, investigation
from reconkit.operators.batches import load_batches
from reconkit.plans import investigation as jobs
from reconkit.session import job_output_dir
from reconkit.sources.tables import Tables, load_tables
from tests.oracle import assert_same
from tests.test_breaks_and_accounts import booking, day, line, rows_of

CASES = [
    (jobs.profile_reference_formats, jobs.PROFILE_REFERENCE_FORMATS_SQL),
    (jobs.explain_amount_mismatches, jobs.EXPLAIN_AMOUNT_MISMATCHES_SQL),
    (jobs.group_breaks_into_cases, jobs.GROUP_BREAKS_INTO_CASES_SQL),
    (jobs.draft_missing_bookings, jobs.DRAFT_MISSING_BOOKINGS_SQL),
    (jobs.apply_statement_corrections, jobs.APPLY_STATEMENT_CORRECTIONS_SQL),
]
CODES = ["MATCHED", "UNMATCHED_INTERNAL", "UNMATCHED_EXTERNAL", "AMOUNT_MISMATCH", "DATE_MISMATCH"]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_small(spark, small_dir, odd_dir, job, sql):
    assert assert_same(job(spark, small_dir), small_dir, sql) > 0
    assert_same(job(spark, odd_dir), odd_dir, sql)


def result(i, code, status, booked=None, listed=None, **more):
    return {"reconciliation_result_id": i, "reconciliation_run_id": 1, "exception_type_id": CODES.index(code) + 1, "break_status": status,
            "internal_transaction_id": booked, "external_transaction_id": listed, **more}


def tables(spark, **rows):
    """Made-up tables; those not named are empty."""
    types = [{"exception_type_id": i, "exception_code": c} for i, c in enumerate(CODES, 1)]
    runs = [{"reconciliation_run_id": 1, "run_date": day("2025-02-03")}]
    names = ["reconciliation_results", "internal_transactions", "external_transactions", "manual_adjustments", "accounts", "funds", "currencies"]
    given = dict.fromkeys(names, []) | {"exception_types": types, "reconciliation_runs": runs} | rows
    return Tables(spark, "unused", overrides={name: rows_of(spark, name, *values) for name, values in given.items()})


def test_cases_follow_links_through_closed_ids_and_references(spark):
    t = tables(
        spark,
        internal_transactions=[booking(1, 1, ref="TXN-2025-1"), booking(2, 2, ref="TXN-2025-2"), booking(3, 3, ref="\t"), booking(4, 3, ref="\t")],
        external_transactions=[line(10, 9, ref="x TXN-2025-1"), line(11, 9, ref="TXN-2025-2"), line(11, 9, ref="TXN-2025-1", loaded=2)],
        reconciliation_results=[
            result(5, "UNMATCHED_INTERNAL", "OPEN", 1), result(6, "UNMATCHED_EXTERNAL", "ESCALATED", None, 10),
            result(7, "AMOUNT_MISMATCH", "OPEN", 2, 11), result(8, "UNMATCHED_INTERNAL", "OPEN", 2), result(9, "UNMATCHED_INTERNAL", "OPEN", 3),
            result(12, "UNMATCHED_INTERNAL", "OPEN", 4), result(13, "MATCHED", "NOT_APPLICABLE", 4, 10), result(14, "UNMATCHED_INTERNAL", "OPEN", 99),
            result(15, "UNMATCHED_INTERNAL", "OPEN", 99)])
    found = investigation.group_breaks_into_cases(t.reconciliation_results, t.internal_transactions, t.external_transactions).collect()
    assert sorted(map(tuple, found)) == [(5, 5, 4), (6, 5, 4), (7, 5, 4), (8, 5, 4), (9, 9, 1), (12, 12, 1), (14, 14, 2), (15, 14, 2)]


def test_a_long_chain_is_one_case(spark):
    ids = range(1, 201)
    t = tables(spark, reconciliation_results=[result(1000 - i, "AMOUNT_MISMATCH", "OPEN", i // 2, 500 + (i + 1) // 2) for i in ids])
    found = investigation.group_breaks_into_cases(t.reconciliation_results, t.internal_transactions, t.external_transactions).collect()
    assert {tuple(r)[1:] for r in found} == {(800, 200)} and len(found) == 200


def test_precedents(spark):
    def bank(i, amount, source="Bank"):
        return line(i, 1, amount) | {"statement_source": source}

    t = tables(
        spark, internal_transactions=[booking(i, 1) for i in range(1, 7)],
        external_transactions=[bank(1, "9.00"), bank(2, "9.00"), bank(3, "9.00"), bank(4, "9.00", "PSP"), bank(5, "12.00"), bank(6, "9.00")],
        reconciliation_results=[
            result(1, "AMOUNT_MISMATCH", "OPEN", 1, 1), result(2, "AMOUNT_MISMATCH", "RESOLVED", 2, 2, break_resolved_date=day("2025-01-09")),
            result(3, "AMOUNT_MISMATCH", "CLOSED_AS_VALID", 3, 3), result(4, "AMOUNT_MISMATCH", "RESOLVED", 4, 4),
            result(5, "AMOUNT_MISMATCH", "ESCALATED", 5, 5), result(6, "DATE_MISMATCH", "RESOLVED", 6, 6)],
        manual_adjustments=[{"manual_adjustment_id": i, "reconciliation_result_id": 2, "adjustment_date": day(d), "adjustment_type": kind}
                            for i, d, kind in ((1, "2025-01-09", "WRITE_OFF"), (2, "2025-01-08", "OTHER"))])
    found = sorted(map(tuple, investigation.explain_amount_mismatches(t).collect()))
    assert found == [(1, Decimal("1.00"), 2, 2, "WRITE_OFF"), (5, Decimal("-2.00"), 0, None, None)]


def test_reference_formats(spark):
    lines = [line(i, 1, ref=ref) | {"statement_source": "Bank"} for i, ref in enumerate(["bk 12/TXN-2025-1 ", "BK 3/TXN-2024-77", "é9", "é10", " \t"])]
    t = tables(spark, internal_transactions=[booking(1, 1), booking(2, 1), booking(3, 1, ref="\t")], external_transactions=lines)
    found = investigation.profile_reference_formats(t.internal_transactions, t.external_transactions)
    assert {r.reference_format: (r.line_count, r.raw_count, r.booked_count, r.example_reference) for r in found.collect()} == {
        "BK #/TXN-#-#": (2, 0, 1, "BK 3/TXN-2024-77"), "é#": (2, 2, 0, "é10"), "\t": (1, 1, 0, " \t")}


def test_postable_drafts_load_and_others_name_their_rule(spark, small_dir, tmp_path):
    drafts = jobs.draft_missing_bookings(spark, small_dir)
    out = job_output_dir(spark, "draft_missing_bookings", small_dir)
    feed, rejected = spark.read.parquet(out + "/feed"), spark.read.parquet(out + "/rejected")
    loaded = load_batches(feed, "internal_transactions", ["account_id", "booking_date"], load_tables(spark, small_dir), str(tmp_path / "ledger"))
    assert loaded.where("not accepted").count() == 0
    assert (loaded.agg(F.sum("loaded_count")).first()[0] or 0) == drafts.where("postable").count() > 0
    assert rejected.where("failed_rule is null").count() == 0
    assert rejected.select("external_transaction_id").distinct().count() == drafts.where("not postable").count()


def test_drafts_leave_out_known_references_and_adjusted_breaks(spark):
    t = tables(
        spark, accounts=[{"account_id": 1, "fund_id": 7}], internal_transactions=[booking(1, 5, ref="TXN-2025-1"), booking(2, 5, ref="\t")],
        external_transactions=[line(10, 1), line(11, 1, ref="TXN-2025-2"), line(12, 1, ref="TXN-2025-3"), line(13, 2, ref="\t")],
        reconciliation_results=[result(i, "UNMATCHED_EXTERNAL", "OPEN", None, e) for i, e in enumerate([10, 11, 11, 12, 13], 1)],
        manual_adjustments=[{"manual_adjustment_id": 1, "reconciliation_result_id": 4}])
    found = investigation.draft_missing_bookings(t).collect()
    assert sorted((r.internal_transaction_id, r.fund_id, r.transaction_reference) for r in found) == [(11, 7, "TXN-2025-2"), (13, None, "\t")]


def test_corrections_reopen_and_resolve(spark):
    def versions(i, *amounts, **more):
        return [line(i, 1, amount) | {"created_at": dt.datetime(2025, month, 3, 12)} | (more if month > 2 else {})
                for month, amount in zip((1, 3, 4), amounts, strict=False)]

    t = tables(
        spark, internal_transactions=[booking(i, 1) for i in range(1, 7)],
        external_transactions=[*versions(1, "10.00", "9.00"), *versions(2, "9.00", "10.00"), *versions(3, "10.00", "10.00"),
                               *versions(4, "10.00", "9.00", "10.00"), *versions(5, "10.00", "10.00", account_id=2), *versions(6, "8.00", "9.00")],
        reconciliation_results=[
            result(1, "MATCHED", "NOT_APPLICABLE", 1, 1), result(2, "AMOUNT_MISMATCH", "OPEN", 2, 2, break_open_date=day("2025-02-03")),
            result(3, "MATCHED", "NOT_APPLICABLE", 3, 3), result(4, "MATCHED", "NOT_APPLICABLE", 4, 4),
            result(5, "MATCHED", "NOT_APPLICABLE", 5, 5), result(6, "AMOUNT_MISMATCH", "ESCALATED", 6, 6)])
    found = corrections.corrected_results(t)
    assert sorted((r.reconciliation_result_id, r.current_code, r.break_status, r.corrected_on) for r in found.collect()) == [
        (1, "AMOUNT_MISMATCH", "OPEN", day("2025-03-03")), (2, "MATCHED", "RESOLVED", day("2025-03-03")),
        (5, None, "OPEN", day("2025-03-03")), (6, "AMOUNT_MISMATCH", "ESCALATED", day("2025-03-03"))]
    after = corrections.revise_results(t.reconciliation_results, found, t.exception_types)
    assert after.columns == t.reconciliation_results.columns
    rows = {r.reconciliation_result_id: (CODES[r.exception_type_id - 1], r.break_status, r.external_transaction_id, r.amount_difference,
                                         r.break_open_date, r.break_resolved_date) for r in after.collect()}
    fixed = day("2025-03-03")
    assert rows == {
        1: ("AMOUNT_MISMATCH", "OPEN", 1, Decimal("1.00"), fixed, None), 2: ("AMOUNT_MISMATCH", "RESOLVED", 2, None, day("2025-02-03"), fixed),
        3: ("MATCHED", "NOT_APPLICABLE", 3, None, None, None), 4: ("MATCHED", "NOT_APPLICABLE", 4, None, None, None),
        5: ("UNMATCHED_INTERNAL", "OPEN", None, None, fixed, None), 6: ("AMOUNT_MISMATCH", "ESCALATED", 6, None, None, None)}
