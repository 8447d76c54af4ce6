"""Jobs that load feeds into the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconkit.operators.batches import load_batches
from reconkit.session import job_output_dir
from reconkit.sources.tables import load_tables


def load_booking_batches(spark: SparkSession, data_dir: str, load_id: str | None = None) -> DataFrame:
    """Append new bookings to the ledger, each account's day whole or not at all.

    The feed is the table of bookings without what the ledger itself fills in:
    id, source system and load time.
    """
    t = load_tables(spark, data_dir)
    feed = t.internal_transactions.drop("internal_transaction_id", "source_system", "created_at")
    found = load_batches(feed, "internal_transactions", ["account_id", "booking_date"], t,
                         job_output_dir(spark, "load_booking_batches", data_dir), load_id)
    return found.select("account_id", "booking_date", F.col("row_count").alias("booking_count"),
                        F.col("bad_row_count").alias("bad_booking_count"), "accepted", "loaded_count")


LOAD_BOOKING_BATCHES_SQL = """
WITH judged AS (
    SELECT account_id, booking_date, coalesce(
        fund_id IN (SELECT fund_id FROM funds)
        AND account_id IN (SELECT account_id FROM accounts)
        AND currency_code IN (SELECT currency_code FROM currencies)
        AND direction IN ('IN', 'OUT')
        AND transaction_type IN ('SUBSCRIPTION', 'REDEMPTION', 'CASH_TRANSFER', 'FEE', 'INTEREST', 'DIVIDEND',
                                 'CORPORATE_ACTION', 'FX', 'ADJUSTMENT')
        AND transaction_status IN ('BOOKED', 'PENDING', 'CANCELLED', 'ADJUSTED')
        AND amount >= 0 AND length(transaction_reference) <= 100 AND length(matching_reference) <= 100
        AND settlement_date IS NOT NULL AND booking_date IS NOT NULL, false) AS good
    FROM internal_transactions)
SELECT account_id, booking_date, count(*) AS booking_count, count(*) FILTER (WHERE NOT good) AS bad_booking_count,
       bool_and(good) AS accepted, CASE WHEN bool_and(good) THEN count(*) ELSE 0 END AS loaded_count
FROM judged GROUP BY 1, 2"""
