"""The reconciliation detail: one enriched row per stored result.

Every report reads this view. Two forms are offered:

* :func:`reconciliation_detail` joins all seven tables (44 columns).
* :func:`result_outline` joins only results, runs and exception types. Left
  joins to the transaction, account and fund tables never add or remove a row
  (each lookup is on a unique key), so the counts of the summary reports come
  from this narrow form and skip three fact-sized joins that Catalyst cannot
  prune by itself.

Join strategy: runs and exception types are tiny dimensions; accounts and funds
grow with the business. No join is hinted: Spark broadcasts a side only when
the scan's size statistics (or, with AQE, the materialised shuffle) fall under
``spark.sql.autoBroadcastJoinThreshold``, which is the size check. The two
transaction lookups are shuffle joins on the transaction ids; statement lines
are first narrowed to the ids the results name (a semi-join AQE can
broadcast when that set is small) and reduced to one version per id by a
window, which leaves them hash-partitioned on the id for the lookup join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconkit.functions.columns import days_open, names_row, reference_status
from reconkit.sources.tables import Tables, latest_statement_lines

DETAIL_COLUMNS = [
    "reconciliation_result_id", "reconciliation_run_id", "run_date", "period_start_date",
    "period_end_date", "run_status", "exception_code", "exception_name", "exception_priority",
    "match_status", "break_status", "break_open_date", "break_resolved_date", "days_open",
    "fund_id", "fund_code", "fund_name", "account_id", "account_number", "account_name",
    "account_type", "internal_transaction_id", "external_transaction_id", "internal_reference",
    "external_reference", "internal_matching_reference", "external_matching_reference",
    "reference_status", "internal_transaction_type", "external_transaction_type",
    "internal_direction", "external_direction", "internal_currency", "external_currency",
    "internal_amount", "external_amount", "internal_trade_date", "internal_settlement_date",
    "internal_booking_date", "external_value_date", "external_booking_date",
    "amount_difference", "date_difference_days", "notes",
]

_RESULT_COLUMNS = [
    "reconciliation_result_id", "reconciliation_run_id", "internal_transaction_id",
    "external_transaction_id", "exception_type_id", "match_status", "break_status",
    "break_open_date", "break_resolved_date", "amount_difference", "date_difference_days", "notes",
]


def result_outline(t: Tables, as_of: str | dt.date | None = None) -> DataFrame:
    """Results inner-joined to their run and exception type (no transaction sides).

    Has every detail column that does not come from a transaction, account or
    fund: ids, run, period, statuses, code, name, priority, dates, differences,
    notes, and ``days_open`` when ``as_of`` is given.
    """
    runs = t.reconciliation_runs.select(
        "reconciliation_run_id", "run_date", "period_start_date", "period_end_date", "run_status"
    )
    types = t.exception_types.select(
        "exception_type_id", "exception_code", "exception_name", "exception_priority"
    )
    out = (
        t.reconciliation_results.select(*_RESULT_COLUMNS)
        .join(runs, "reconciliation_run_id", "inner")
        .join(types, "exception_type_id", "inner")
    )
    if as_of is not None:
        out = out.withColumn("days_open", days_open("break_open_date", as_of))
    return out


# Columns of the detail that come from a statement line, by their name there.
_LINE_COLUMNS = {
    "account_id": "_e_account",
    "external_reference": "external_reference",
    "matching_reference": "external_matching_reference",
    "transaction_type": "external_transaction_type",
    "direction": "external_direction",
    "currency_code": "external_currency",
    "amount": "external_amount",
    "value_date": "external_value_date",
    "booking_date": "external_booking_date",
}


def enrich_outline(outline: DataFrame, t: Tables, as_of: str | dt.date, columns: Iterable[str] | None = None) -> DataFrame:
    """Add both transaction sides, the account, the fund and the derived columns.

    With ``columns``, statement lines are shuffled with only what these need
    (:func:`latest_statement_lines`), and their other columns are left out.
    """
    line_columns = _LINE_COLUMNS if columns is None else {
        c: name for c, name in _LINE_COLUMNS.items()
        if c in ("account_id", "external_reference", "matching_reference") or name in columns}
    internal = t.internal_transactions.select(
        F.col("internal_transaction_id").alias("_i_id"),
        F.col("account_id").alias("_i_account"),
        F.col("transaction_reference").alias("internal_reference"),
        F.col("matching_reference").alias("internal_matching_reference"),
        F.col("transaction_type").alias("internal_transaction_type"),
        F.col("direction").alias("internal_direction"),
        F.col("currency_code").alias("internal_currency"),
        F.col("amount").alias("internal_amount"),
        F.col("trade_date").alias("internal_trade_date"),
        F.col("settlement_date").alias("internal_settlement_date"),
        F.col("booking_date").alias("internal_booking_date"),
    )
    # Only the lines these results name need a version choice. The semi-join
    # and the version window both key on the line id, so they share one
    # shuffle; when the id set is small AQE broadcasts it and unneeded lines
    # are dropped before any shuffle.
    wanted = outline.select(F.col("external_transaction_id").alias("_wanted_e")).where(
        F.col("_wanted_e").isNotNull())
    named = t.external_transactions.join(
        wanted, t.external_transactions["external_transaction_id"] == wanted["_wanted_e"], "left_semi")
    external = latest_statement_lines(named, *([] if columns is None else line_columns)).select(
        F.col("external_transaction_id").alias("_e_id"), *[F.col(c).alias(name) for c, name in line_columns.items()])
    accounts = t.accounts.select(
        F.col("account_id").alias("_a_id"),
        F.col("fund_id").alias("_a_fund"),
        "account_number", "account_name", "account_type",
    )
    funds = t.funds.select(F.col("fund_id").alias("_f_id"), "fund_code", "fund_name")

    df = outline.withColumnsRenamed(
        {"internal_transaction_id": "_r_i_id", "external_transaction_id": "_r_e_id"}
    )
    df = (
        df.join(internal, names_row("_r_i_id", "reconciliation_result_id", "_i_id"), "left")
        .join(external, names_row("_r_e_id", "reconciliation_result_id", "_e_id"), "left")
        .withColumn("_acct_key", F.coalesce("_i_account", "_e_account"))
    )
    df = (
        df.join(accounts, df["_acct_key"] == accounts["_a_id"], "left")
        .join(funds, F.col("_a_fund") == funds["_f_id"], "left")
    )
    if "days_open" not in df.columns:
        df = df.withColumn("days_open", days_open("break_open_date", as_of))
    return (
        df.withColumn("internal_transaction_id", F.col("_i_id"))
        .withColumn("external_transaction_id", F.col("_e_id"))
        .withColumn("account_id", F.col("_a_id"))
        .withColumn("fund_id", F.col("_f_id"))
        .withColumn("reference_status", reference_status())
    )


def reconciliation_detail(t: Tables, as_of: str | dt.date) -> DataFrame:
    """One row per stored result with run, type, both sides, account, fund, age and reference status.

    Results whose run or exception type is unknown are dropped; an unknown
    transaction, account or fund gives NULLs for its columns.
    """
    return enrich_outline(result_outline(t, as_of), t, as_of).select(*DETAIL_COLUMNS)
