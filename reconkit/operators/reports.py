"""Reporting views and analyst worklists over the reconciliation detail.

Filters are applied to the narrow result outline before the transaction sides
are joined on, so only the rows a report needs pay for the fact-sized joins.
Global sorts (worklists) are range-partitioned by Spark; no operator collects.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconkit.functions.columns import (
    DEFAULT_AGING_THRESHOLD_DAYS,
    aging_bucket,
    exact_average_2dp,
    is_closed,
    is_open,
    month_start,
    percent_2dp,
    priority_rank,
)
from reconkit.operators.detail import DETAIL_COLUMNS, enrich_outline, result_outline
from reconkit.sources.tables import Tables

OPEN_BREAK_COLUMNS = [
    "reconciliation_result_id", "run_date", "period_start_date", "period_end_date",
    "exception_code", "exception_name", "exception_priority", "match_status", "break_status",
    "break_open_date", "days_open", "fund_code", "fund_name", "account_number", "account_name",
    "internal_transaction_id", "external_transaction_id", "internal_reference",
    "external_reference", "internal_matching_reference", "external_matching_reference",
    "reference_status", "internal_transaction_type", "external_transaction_type",
    "internal_direction", "external_direction", "internal_currency", "external_currency",
    "internal_amount", "external_amount", "amount_difference", "date_difference_days", "notes",
]

AGED_COLUMNS = [
    "reconciliation_result_id", "run_date", "exception_code", "exception_name",
    "exception_priority", "match_status", "break_status", "break_open_date", "days_open",
    "fund_code", "account_number", "internal_reference", "external_reference",
    "internal_matching_reference", "external_matching_reference", "reference_status",
    "internal_currency", "external_currency", "internal_amount", "external_amount", "notes",
    "aging_threshold_days", "days_over_aging_threshold", "aging_bucket",
]

_ID = "reconciliation_result_id"


def detail_where(t: Tables, as_of: str | dt.date, predicate, columns: Iterable[str] | None = None) -> DataFrame:
    """Detail rows meeting ``predicate`` (over outline columns), filtered before enrichment; only ``columns`` when given."""
    rows = enrich_outline(result_outline(t, as_of).where(predicate), t, as_of, columns)
    return rows if columns is None else rows.select(*columns)


def open_breaks(t: Tables, as_of: str | dt.date) -> DataFrame:
    """Open or escalated breaks of any exception code."""
    return detail_where(t, as_of, is_open()).select(*OPEN_BREAK_COLUMNS)


def with_aging(df: DataFrame, threshold: int = DEFAULT_AGING_THRESHOLD_DAYS) -> DataFrame:
    return df.withColumns(
        {
            "aging_threshold_days": F.lit(threshold).cast("int"),
            "days_over_aging_threshold": (F.col("days_open") - F.lit(threshold)).cast("int"),
            "aging_bucket": aging_bucket("days_open"),
        }
    )


def aged_exceptions(t: Tables, as_of: str | dt.date,
                    threshold: int = DEFAULT_AGING_THRESHOLD_DAYS) -> DataFrame:
    """Open breaks older than the aging threshold, with the excess days and a bucket."""
    df = detail_where(t, as_of, is_open() & (F.col("days_open") > threshold))
    return with_aging(df, threshold).select(*AGED_COLUMNS)


def _status_counts(df: DataFrame, key_cols: list) -> DataFrame:
    return df.groupBy(*key_cols).agg(
        F.count(F.lit(1)).alias("total_results"),
        F.count_if(F.col("match_status") == "MATCHED").alias("matched_count"),
        F.count_if(F.col("match_status") == "UNMATCHED").alias("unmatched_count"),
        F.count_if(F.col("match_status") == "MISMATCH").alias("mismatch_count"),
        F.count_if(F.col("match_status") == "DUPLICATE").alias("duplicate_count"),
        F.count_if(is_open()).alias("open_break_count"),
        F.count_if(is_closed()).alias("closed_break_count"),
    )


def monthly_summary(outline: DataFrame) -> DataFrame:
    """Counts and accuracy per month of the run's period end (two runs in a month add up)."""
    out = _status_counts(outline, [month_start("period_end_date").alias("reconciliation_month")])
    return out.withColumn(
        "reconciliation_accuracy_pct", percent_2dp("matched_count", "total_results")
    )


def exception_summary(outline: DataFrame) -> DataFrame:
    """Per exception type other than MATCHED: counts, average stored difference, open-date range."""
    return (
        outline.where(~F.col("exception_code").eqNullSafe("MATCHED"))
        .groupBy("exception_code", "exception_name", "exception_priority")
        .agg(
            F.count(F.lit(1)).alias("exception_count"),
            F.count_if(is_open()).alias("open_count"),
            F.count_if(is_closed()).alias("closed_count"),
            F.sum("amount_difference").alias("_sum_diff"),
            F.count("amount_difference").alias("_n_diff"),
            F.min("break_open_date").alias("earliest_break_open_date"),
            F.max("break_open_date").alias("latest_break_open_date"),
        )
        .withColumn("average_amount_difference", exact_average_2dp("_sum_diff", "_n_diff"))
        .select(
            "exception_code", "exception_name", "exception_priority", "exception_count",
            "open_count", "closed_count", "average_amount_difference",
            "earliest_break_open_date", "latest_break_open_date",
        )
    )


def reconciliation_accuracy(outline: DataFrame) -> DataFrame:
    """Per run with results: counts, accuracy, unresolved and closed breaks."""
    return (
        outline.groupBy(
            "reconciliation_run_id", "run_date", "period_start_date", "period_end_date", "run_status"
        )
        .agg(
            F.count(F.lit(1)).alias("total_results"),
            F.count_if(F.col("match_status") == "MATCHED").alias("matched_count"),
            F.count_if(F.col("match_status") != "MATCHED").alias("exception_count"),
            F.count_if(is_open()).alias("unresolved_break_count"),
            F.count_if(is_closed()).alias("resolved_or_closed_break_count"),
        )
        .withColumn("reconciliation_accuracy_pct", percent_2dp("matched_count", "total_results"))
        .select(
            "reconciliation_run_id", "run_date", "period_start_date", "period_end_date",
            "run_status", "total_results", "matched_count", "exception_count",
            "reconciliation_accuracy_pct", "unresolved_break_count",
            "resolved_or_closed_break_count",
        )
    )


# Analyst queries ---------------------------------------------------------------


def full_detail(detail: DataFrame) -> DataFrame:
    return detail.select(*DETAIL_COLUMNS).orderBy(_ID)


def _by_code(t: Tables, as_of, code: str, columns: list[str]) -> DataFrame:
    return detail_where(t, as_of, F.col("exception_code") == code).select(*columns).orderBy(_ID)


def matched_transactions(t: Tables, as_of) -> DataFrame:
    return _by_code(t, as_of, "MATCHED", [
        _ID, "run_date", "fund_code", "account_number", "internal_reference",
        "external_reference", "reference_status", "internal_matching_reference",
        "external_matching_reference", "internal_amount", "external_amount",
        "internal_currency", "external_currency",
    ])


def amount_mismatches(t: Tables, as_of) -> DataFrame:
    return _by_code(t, as_of, "AMOUNT_MISMATCH", [
        _ID, "run_date", "fund_code", "account_number", "internal_reference",
        "external_reference", "reference_status", "internal_amount", "external_amount",
        "amount_difference", "break_status", "notes",
    ])


def date_mismatches(t: Tables, as_of) -> DataFrame:
    return _by_code(t, as_of, "DATE_MISMATCH", [
        _ID, "run_date", "fund_code", "account_number", "internal_reference",
        "external_reference", "reference_status", "internal_settlement_date",
        "external_value_date", "date_difference_days", "break_status", "notes",
    ])


def currency_mismatches(t: Tables, as_of) -> DataFrame:
    return _by_code(t, as_of, "CURRENCY_MISMATCH", [
        _ID, "run_date", "fund_code", "account_number", "internal_reference",
        "external_reference", "reference_status", "internal_currency", "external_currency",
        "internal_amount", "external_amount", "break_status", "notes",
    ])


def reference_mismatches(t: Tables, as_of) -> DataFrame:
    return _by_code(t, as_of, "REFERENCE_MISMATCH", [
        _ID, "run_date", "fund_code", "account_number", "internal_reference",
        "external_reference", "reference_status", "internal_matching_reference",
        "external_matching_reference", "internal_amount", "external_amount",
        "internal_currency", "external_currency", "break_status", "notes",
    ])


WORKLIST_COLUMNS = [
    _ID, "run_date", "exception_code", "exception_priority", "break_status", "days_open",
    "fund_code", "account_number", "internal_reference", "external_reference",
    "reference_status", "internal_amount", "external_amount", "notes",
]


def open_break_worklist(open_rows: DataFrame, with_run_date: bool = True) -> DataFrame:
    """Open breaks by priority rank, then age (unknown age first), then id."""
    cols = [c for c in WORKLIST_COLUMNS if with_run_date or c != "run_date"]
    return open_rows.orderBy(
        priority_rank("exception_priority"), F.col("days_open").desc_nulls_first(), _ID
    ).select(*cols)


AGED_LIST_COLUMNS = [
    _ID, "run_date", "exception_code", "exception_priority", "break_status", "break_open_date",
    "days_open", "aging_threshold_days", "days_over_aging_threshold", "aging_bucket",
    "fund_code", "account_number", "internal_reference", "external_reference",
    "reference_status", "notes",
]


def aged_exception_list(aged_rows: DataFrame) -> DataFrame:
    return aged_rows.orderBy(F.col("days_open").desc_nulls_first(), _ID).select(*AGED_LIST_COLUMNS)


def aged_by_severity(aged_rows: DataFrame) -> DataFrame:
    cols = [c for c in AGED_LIST_COLUMNS if c != "run_date"]
    return aged_rows.orderBy(
        F.col("days_over_aging_threshold").desc_nulls_first(), _ID
    ).select(*cols)


def monthly_summary_report(outline: DataFrame) -> DataFrame:
    return monthly_summary(outline).orderBy("reconciliation_month")


def exception_summary_report(outline: DataFrame) -> DataFrame:
    return exception_summary(outline).orderBy(
        priority_rank("exception_priority"), F.col("exception_count").desc(), "exception_code"
    )


def accuracy_by_run(outline: DataFrame) -> DataFrame:
    return reconciliation_accuracy(outline).orderBy("run_date", "reconciliation_run_id")

