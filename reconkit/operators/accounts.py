"""Account-level controls: lines on the wrong account, and the proof of balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reconkit.functions.columns import month_start, normalized_reference, signed_amount
from reconkit.sources.tables import Tables, latest_statement_lines

_DEC28 = "decimal(28,2)"
_AGREEING = ["normalized_reference", "transaction_type", "direction", "currency_code", "amount", "date"]


def misposted_statement_lines(internal: DataFrame, external: DataFrame) -> DataFrame:
    """Statement lines whose transaction the ledger holds, but only on other accounts.

    Bookings are first reduced to one row for each transaction, with the number
    of accounts it is booked on, so a line meets one row however many bookings
    agree with it. Lines that the ledger has on their own account are then taken
    out.
    """
    booked = internal.select(
        normalized_reference("matching_reference", "transaction_reference").alias("normalized_reference"), "transaction_type",
        "direction", "currency_code", "amount", F.col("settlement_date").alias("date"), F.col("account_id").alias("booked_account_id"),
    ).dropna(subset=_AGREEING).distinct()
    lines = latest_statement_lines(external, "matching_reference", "transaction_type", "direction", "currency_code", "value_date",
                                   "account_id").select(
        "external_transaction_id", F.col("account_id").alias("statement_account_id"),
        normalized_reference("matching_reference", "external_reference").alias("normalized_reference"), "transaction_type",
        "direction", "currency_code", "amount", F.col("value_date").alias("date"))
    accounts = booked.groupBy(*_AGREEING).agg(F.count("booked_account_id").alias("booked_account_count"),
                                              F.min("booked_account_id").alias("booked_account_id"))
    own = booked.withColumnRenamed("booked_account_id", "statement_account_id")
    return (
        lines.join(accounts, _AGREEING)
        .join(own, [*_AGREEING, "statement_account_id"], "left_anti")
        .select("external_transaction_id", "statement_account_id",
                F.when(F.col("booked_account_count") == 1, F.col("booked_account_id")).alias("booked_account_id"),
                "booked_account_count", "currency_code", "amount", F.col("date").alias("value_date"))
    )


def account_balance_proof(t: Tables) -> DataFrame:
    """Each account's ledger and statement balance at every month's end, and how much of their gap exceptions explain.

    Transactions are summed for each account, currency and month before any
    balance is carried forward, so even the largest account brings one row a
    month to the running sums.
    """
    known = t.exception_types.where(F.col("exception_code") != "MATCHED").select("exception_type_id").distinct()
    exceptions = t.reconciliation_results.join(known, "exception_type_id", "left_semi")

    def side(rows: DataFrame, key: str, date: str, sign: int) -> DataFrame:
        named = exceptions.select(F.col(key).alias("_named")).where(F.col("_named").isNotNull()).distinct()
        counted = rows.select(key, "account_id", "currency_code", month_start(date).alias("month"), signed_amount().alias("signed")).where(
            F.col("signed").isNotNull() & F.col("month").isNotNull())
        balance = F.col("signed") if sign > 0 else F.lit(0).cast("decimal(18,2)")
        statement = F.lit(0).cast("decimal(18,2)") if sign > 0 else F.col("signed")
        explained = F.when(F.col("_named").isNotNull(), F.col("signed") * sign).otherwise(0).cast("decimal(18,2)")
        return counted.join(named, counted[key] == named["_named"], "left").select(
            "account_id", "currency_code", "month", balance.alias("ledger"), statement.alias("statement"), explained.alias("explained"))

    lines = latest_statement_lines(t.external_transactions, "account_id", "currency_code", "direction", "value_date")
    both = side(t.internal_transactions, "internal_transaction_id", "settlement_date", 1).unionByName(
        side(lines, "external_transaction_id", "value_date", -1))
    monthly = both.groupBy("account_id", "currency_code", "month").agg(*[F.sum(c).cast(_DEC28).alias(c) for c in ("ledger", "statement", "explained")])
    so_far = Window.partitionBy("account_id", "currency_code").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = monthly.select("account_id", "currency_code", "month", *[F.sum(c).over(so_far).cast(_DEC28).alias(c) for c in ("ledger", "statement", "explained")])
    difference = F.col("ledger") - F.col("statement")
    return running.select(
        "account_id", "currency_code", "month", F.col("ledger").alias("ledger_balance"), F.col("statement").alias("statement_balance"),
        difference.cast(_DEC28).alias("difference"), F.col("explained").alias("explained_difference"),
        (difference - F.col("explained")).cast(_DEC28).alias("unexplained_difference"))
