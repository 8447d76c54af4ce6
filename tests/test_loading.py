"""Loading bookings in whole batches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from reconkit.operators.batches import load_batches
from reconkit.plans import loading
from reconkit.session import checkpoint_dir, unique_suffix
from reconkit.sources.loads import append_load, committed_folders, read_loads
from reconkit.sources.schemas import SCHEMAS
from reconkit.sources.tables import Tables
from tests.oracle import assert_same

BOOKINGS = "internal_transactions"
KEYS = ["account_id", "booking_date"]


def booking(account=1, day=1, **changed) -> dict:
    """A made-up booking without faults, but for what is ``changed``."""
    date = dt.date(2025, 3, day)
    return {"fund_id": 7, "account_id": account, "transaction_reference": "TXN-2025-1", "matching_reference": "TXN-2025-1",
            "transaction_type": "FEE", "direction": "IN", "currency_code": "USD", "amount": Decimal("5.00"), "trade_date": None,
            "settlement_date": date, "booking_date": date, "transaction_status": "BOOKED"} | changed


@pytest.fixture(scope="module")
def parents(spark):
    frame = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    return Tables(spark, "unused", overrides={
        "currencies": frame("currencies", [("USD", "Dollar", 2, True)]),
        "funds": frame("funds", [(7, "F7", "Fund", "USD", True, None)]),
        "accounts": frame("accounts", [(i, 7, f"A{i}", "Account", "CASH", "USD", True) for i in (1, 2)]),
        BOOKINGS: frame(BOOKINGS, []),
    })


def feed(spark, rows):
    names = [f.name for f in SCHEMAS[BOOKINGS] if f.name in booking()]
    schema = SCHEMAS[BOOKINGS].__class__([SCHEMAS[BOOKINGS][n] for n in names])
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)


def test_one_bad_booking_rejects_its_batch(spark, parents):
    out = f"{checkpoint_dir(spark)}/loading-{unique_suffix()}"
    faults = {"amount": Decimal("-1.00"), "direction": "in", "currency_code": "XXX", "fund_id": 8, "matching_reference": None,
              "transaction_reference": "x" * 101, "transaction_status": "Booked", "transaction_type": None}
    rows = [booking(day=1), booking(day=1), booking(2, 1, amount=Decimal("0.00")), booking(account=None), booking(account=9)]
    rows += [r for day, (column, value) in enumerate(faults.items(), 2) for r in (booking(day=day), booking(day=day, **{column: value}))]
    rows += [booking(day=20, amount=None, direction=None)]
    found = {(r.account_id, r.booking_date and r.booking_date.day): tuple(r)[2:] for r in
             load_batches(feed(spark, rows), BOOKINGS, KEYS, parents, out).collect()}
    expected = {(1, 1): (2, 0, True, 2), (2, 1): (1, 0, True, 1), (None, 1): (1, 1, False, 0), (9, 1): (1, 1, False, 0), (1, 20): (1, 1, False, 0)}
    assert found == expected | {(1, day): (2, 1, False, 0) for day in range(2, 2 + len(faults))}

    ledger = read_loads(spark, f"{out}/{BOOKINGS}", SCHEMAS[BOOKINGS]).collect()
    assert sorted((r.account_id, r.booking_date.day, r.source_system) for r in ledger) == [(1, 1, "LEDGER"), (1, 1, "LEDGER"), (2, 1, "LEDGER")]
    assert all(r.created_at for r in ledger) and len({r.internal_transaction_id for r in ledger}) == 3

    folder, = committed_folders(spark, f"{out}/rejected")
    rules = sorted((r.account_id or 0, r.booking_date.day, r.failed_rule) for r in spark.read.parquet(folder).collect())
    assert rules == sorted([
        (0, 1, "null:account_id"), (9, 1, "foreign_key:account_id"), (1, 2, "range:amount"), (1, 3, "domain:direction"),
        (1, 4, "foreign_key:currency_code"), (1, 5, "foreign_key:fund_id"), (1, 6, "null:matching_reference"),
        (1, 7, "length:transaction_reference"), (1, 8, "domain:transaction_status"), (1, 9, "null:transaction_type"),
        (1, 20, "null:amount"), (1, 20, "null:direction")])


def test_stopped_and_repeated_loads(spark, parents):
    out = f"{checkpoint_dir(spark)}/loading-{unique_suffix()}"
    rows, ledger = [booking(day=d) for d in (1, 1, 2)], f"{out}/{BOOKINGS}"
    # What an attempt leaves that stops before it is complete: files without the marker.
    part = apply_partial(spark, ledger, "a")
    assert part.count() == 1 and read_loads(spark, ledger, SCHEMAS[BOOKINGS]).count() == 0
    for load, total in (("a", 3), ("a", 3), ("b", 6)):
        report = load_batches(feed(spark, rows), BOOKINGS, KEYS, parents, out, load)
        assert sorted(r.loaded_count for r in report.collect()) == [1, 2]
        ids = [r.internal_transaction_id for r in read_loads(spark, ledger, SCHEMAS[BOOKINGS]).collect()]
        assert len(ids) == len(set(ids)) == total
    with pytest.raises(ValueError):
        append_load(report, ledger, "../a")


def apply_partial(spark, ledger: str, load: str):
    folder = f"{ledger}/load={load}/attempt=stopped"
    (spark.createDataFrame([], SCHEMAS[BOOKINGS]).unionByName(spark.range(1).selectExpr("id AS internal_transaction_id"), allowMissingColumns=True)
     .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder))
    return spark.read.parquet(folder)


def test_booking_batches(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert assert_same(loading.load_booking_batches(spark, folder), folder, loading.LOAD_BOOKING_BATCHES_SQL) > 0
