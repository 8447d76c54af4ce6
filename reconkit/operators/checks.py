"""Validation suites: integrity checks, result-consistency checks and operational controls.

Each suite returns one row per check, zeros included. Instead of one scan per
check (a UNION of filtered counts), each input is scanned once and all of its
checks are counted by one aggregate of ``count_if`` columns, then unpivoted.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconkit.functions.columns import (
    DEFAULT_AGING_THRESHOLD_DAYS,
    MISMATCH_CODES,
    REQUIRED_MATCH_STATUS,
    is_blank,
    is_closed,
    is_open,
    names_row,
    reference_status,
)
from reconkit.operators.duplicates import (
    EXTERNAL_DUPLICATE_KEY,
    INTERNAL_DUPLICATE_KEY,
    duplicate_group_count,
)
from reconkit.sources.tables import Tables, latest_statement_lines


def _long_form(wide: DataFrame, name_col: str, value_col: str) -> DataFrame:
    """Turn a one-row frame of counts into (name, count) rows."""
    return wide.unpivot([], wide.columns, name_col, value_col)


def _unsupported(df: DataFrame, currency_col: str, currencies: DataFrame) -> DataFrame:
    unsupported = currencies.where(~F.col("is_supported")).select(
        F.col("currency_code").alias("_unsupported_code")
    ).distinct()
    return df.join(unsupported, df[currency_col] == unsupported["_unsupported_code"], "left")


def integrity_checks(t: Tables) -> DataFrame:
    """Nine master-data and transaction checks; every input row counts, repeats too."""
    cur = t.currencies
    internal = _unsupported(t.internal_transactions, "currency_code", cur)
    accounts = t.accounts.select(F.col("account_id").alias("_acc_id"), F.col("fund_id").alias("_acc_fund"))
    internal = internal.join(accounts, internal["account_id"] == accounts["_acc_id"], "left")
    i_counts = internal.agg(
        F.count_if(is_blank("matching_reference")).alias("blank_internal_matching_reference"),
        F.count_if(F.col("_unsupported_code").isNotNull()).alias("unsupported_internal_transaction_currency"),
        F.count_if(F.col("fund_id") != F.col("_acc_fund")).alias("internal_transaction_account_fund_mismatch"),
    )
    external = _unsupported(t.external_transactions, "currency_code", cur)
    e_counts = external.agg(
        F.count_if(is_blank("matching_reference")).alias("blank_external_matching_reference"),
        F.count_if(F.col("_unsupported_code").isNotNull()).alias("unsupported_external_transaction_currency"),
    )
    f_counts = _unsupported(t.funds, "base_currency", cur).agg(
        F.count_if(F.col("_unsupported_code").isNotNull()).alias("unsupported_fund_base_currency")
    )
    a_counts = _unsupported(t.accounts, "currency_code", cur).agg(
        F.count_if(F.col("_unsupported_code").isNotNull()).alias("unsupported_account_currency")
    )
    r_counts = t.reconciliation_runs.agg(
        F.count_if(F.col("period_start_date") > F.col("period_end_date")).alias("invalid_reconciliation_run_period")
    )
    m_counts = t.manual_adjustments.agg(
        F.count_if(is_blank("adjustment_reason")).alias("manual_adjustment_without_reason")
    )
    parts = [_long_form(p, "validation_check", "issue_count")
             for p in (i_counts, e_counts, f_counts, a_counts, r_counts, m_counts)]
    return reduce(DataFrame.unionByName, parts).orderBy("validation_check")


def _result_sides(t: Tables) -> DataFrame:
    """Stored results with their exception code, run flag and both sides' fields."""
    types = t.exception_types.select("exception_type_id", "exception_code")
    runs = t.reconciliation_runs.select(
        F.col("reconciliation_run_id").alias("_run_id")
    )
    internal = t.internal_transactions.select(
        F.col("internal_transaction_id").alias("_i_id"),
        F.col("amount").alias("_i_amount"),
        F.col("settlement_date").alias("_i_date"),
        F.col("transaction_reference").alias("_i_ref"),
        F.col("matching_reference").alias("_i_match"),
    )
    external = latest_statement_lines(t.external_transactions, "value_date", "matching_reference").select(
        F.col("external_transaction_id").alias("_e_id"),
        F.col("amount").alias("_e_amount"),
        F.col("value_date").alias("_e_date"),
        F.col("external_reference").alias("_e_ref"),
        F.col("matching_reference").alias("_e_match"),
    )
    r = t.reconciliation_results
    return (
        r.join(types, "exception_type_id", "left")
        .join(runs, r["reconciliation_run_id"] == runs["_run_id"], "left")
        .join(internal, names_row("internal_transaction_id", "reconciliation_result_id", "_i_id"), "left")
        .join(external, names_row("external_transaction_id", "reconciliation_result_id", "_e_id"), "left")
    )


def _required_status(code: F.Column) -> F.Column:
    expr = None
    for c, status in REQUIRED_MATCH_STATUS.items():
        expr = F.when(code == c, status) if expr is None else expr.when(code == c, status)
    return expr


def result_check_flags(sides: DataFrame) -> dict[str, F.Column]:
    """The 13 result rules as boolean columns over :func:`_result_sides` rows."""
    code, ms = F.col("exception_code"), F.col("match_status")
    matched = ms == "MATCHED"
    both = F.col("_i_id").isNotNull() & F.col("_e_id").isNotNull()
    stored_amt, stored_days = F.col("amount_difference"), F.col("date_difference_days")
    ref_status = reference_status("_i_id", "_e_id", "_i_ref", "_e_ref", "_i_match", "_e_match")
    return {
        "open_or_escalated_break_missing_open_date": is_open() & F.col("break_open_date").isNull(),
        "resolved_or_closed_break_missing_resolved_date": is_closed() & F.col("break_resolved_date").isNull(),
        "resolved_date_before_open_date": F.col("break_resolved_date") < F.col("break_open_date"),
        "not_applicable_break_not_matched": (F.col("break_status") == "NOT_APPLICABLE") & (ms != "MATCHED"),
        "matched_result_with_break_dates": matched & (
            F.col("break_open_date").isNotNull() | F.col("break_resolved_date").isNotNull()),
        "matched_result_missing_transaction_side": matched & (
            F.col("internal_transaction_id").isNull() | F.col("external_transaction_id").isNull()),
        "matched_result_has_nonzero_amount_difference": matched & (
            F.coalesce(stored_amt, F.lit(0).cast("decimal(18,2)")) != 0),
        "matched_result_has_nonzero_date_difference": matched & (F.coalesce(stored_days, F.lit(0)) != 0),
        "mismatch_result_missing_transaction_side": code.isin(*MISMATCH_CODES) & (
            F.col("internal_transaction_id").isNull() | F.col("external_transaction_id").isNull()),
        "exception_code_match_status_inconsistency": ms != _required_status(code),
        "amount_mismatch_difference_incorrect": (code == "AMOUNT_MISMATCH") & both & (
            stored_amt.isNull() | (F.abs(stored_amt) != F.abs(F.col("_i_amount") - F.col("_e_amount")))),
        "date_mismatch_difference_incorrect": (code == "DATE_MISMATCH") & both & (
            stored_days.isNull() | (stored_days != F.abs(F.datediff("_i_date", "_e_date")))),
        "reference_mismatch_status_incorrect": (code == "REFERENCE_MISMATCH")
        & F.col("_run_id").isNotNull() & (ref_status != "REFERENCE_MISMATCH"),
    }


def result_checks(t: Tables) -> DataFrame:
    """Thirteen checks of stored results against the result rules, zeros included."""
    flags = result_check_flags(_result_sides(t))
    wide = _result_sides(t).agg(*[F.count_if(c).alias(n) for n, c in flags.items()])
    return _long_form(wide, "validation_check", "issue_count").orderBy("validation_check")


def operational_controls(t: Tables, as_of: str | dt.date,
                         threshold: int = DEFAULT_AGING_THRESHOLD_DAYS) -> DataFrame:
    """The six control counts; the first four from the narrow result outline."""
    from reconkit.operators.detail import result_outline

    outline = result_outline(t, as_of)
    open_ = is_open()
    counts = outline.agg(
        F.count_if(open_).alias("open_or_escalated_breaks"),
        F.count_if(open_ & (F.col("days_open") > threshold)).alias("aged_exceptions"),
        F.count_if(open_ & (F.col("exception_priority") == "High")).alias("high_priority_open_or_escalated_breaks"),
        F.count_if(F.col("exception_code") == "REFERENCE_MISMATCH").alias("reference_mismatches"),
    )
    internal_groups = duplicate_group_count(t.internal_transactions, INTERNAL_DUPLICATE_KEY).select(
        F.col("n").alias("internal_duplicate_groups"))
    external_groups = duplicate_group_count(
        latest_statement_lines(t.external_transactions, *EXTERNAL_DUPLICATE_KEY), EXTERNAL_DUPLICATE_KEY
    ).select(F.col("n").alias("external_duplicate_groups"))
    parts = [_long_form(p, "control_check", "result_count") for p in (counts, internal_groups, external_groups)]
    return reduce(DataFrame.unionByName, parts).orderBy("control_check")


# Drill-downs -------------------------------------------------------------------


def blank_internal_references(internal: DataFrame) -> DataFrame:
    return (
        internal.where(is_blank("matching_reference"))
        .select("internal_transaction_id", "transaction_reference", "matching_reference")
        .orderBy("internal_transaction_id")
    )


def blank_external_references(external: DataFrame) -> DataFrame:
    """Every blank statement row, repeats included."""
    return (
        external.where(is_blank("matching_reference"))
        .select("external_transaction_id", "external_reference", "matching_reference")
        .orderBy("external_transaction_id")
    )


def fund_account_mismatches(t: Tables) -> DataFrame:
    accounts = t.accounts.select(F.col("account_id").alias("_acc_id"), F.col("fund_id").alias("account_fund_id"))
    i = t.internal_transactions
    return (
        i.join(accounts, i["account_id"] == accounts["_acc_id"], "inner")
        .where(i["fund_id"] != F.col("account_fund_id"))
        .select(
            "internal_transaction_id",
            F.col("fund_id").alias("transaction_fund_id"),
            "account_fund_id",
            "account_id",
            "transaction_reference",
        )
        .orderBy("internal_transaction_id")
    )


def _coded_pairs(t: Tables, code: str) -> DataFrame:
    types = t.exception_types.where(F.col("exception_code") == code).select("exception_type_id")
    internal = t.internal_transactions.select(
        F.col("internal_transaction_id").alias("_i_id"),
        F.col("amount").alias("internal_amount"), F.col("settlement_date"),
    )
    external = latest_statement_lines(t.external_transactions, "value_date").select(
        F.col("external_transaction_id").alias("_e_id"),
        F.col("amount").alias("external_amount"), F.col("value_date"),
    )
    r = t.reconciliation_results.join(types, "exception_type_id", "left_semi")
    return (
        r.join(internal, r["internal_transaction_id"] == internal["_i_id"], "inner")
        .join(external, r["external_transaction_id"] == external["_e_id"], "inner")
    )


def incorrect_amount_differences(t: Tables) -> DataFrame:
    calc = F.abs(F.col("internal_amount") - F.col("external_amount")).cast("decimal(18,2)")
    stored = F.col("amount_difference")
    return (
        _coded_pairs(t, "AMOUNT_MISMATCH")
        .where(stored.isNull() | (F.abs(stored) != calc))
        .select(
            "reconciliation_result_id", "internal_transaction_id", "external_transaction_id",
            "internal_amount", "external_amount",
            stored.alias("stored_amount_difference"), calc.alias("calculated_amount_difference"),
        )
        .orderBy("reconciliation_result_id")
    )


def incorrect_date_differences(t: Tables) -> DataFrame:
    calc = F.abs(F.datediff("settlement_date", "value_date"))
    stored = F.col("date_difference_days")
    return (
        _coded_pairs(t, "DATE_MISMATCH")
        .where(stored.isNull() | (stored != calc))
        .select(
            "reconciliation_result_id", "internal_transaction_id", "external_transaction_id",
            "settlement_date", "value_date",
            stored.alias("stored_date_difference_days"), calc.alias("calculated_date_difference_days"),
        )
        .orderBy("reconciliation_result_id")
    )

