"""Monitoring jobs built on approximate statistics; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconkit.functions.columns import is_open, month_start
from reconkit.operators import sketches
from reconkit.operators.reports import detail_where
from reconkit.plans.common import DEFAULT_AS_OF
from reconkit.plans.dashboard import open_and_aged_outline
from reconkit.sources.tables import load_tables

# Accounts holding at least this share of open breaks are reported as heavy hitters.
HEAVY_HITTER_SHARE = 0.015


def approx_days_open_quantiles(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Median and 90th-percentile age of open breaks per priority."""
    open_rows, _ = open_and_aged_outline(load_tables(spark, data_dir), as_of)
    out = sketches.grouped_quantiles(
        open_rows, "exception_priority", F.col("days_open"),
        {"median_days_open": 0.5, "p90_days_open": 0.9}, "break_count",
    )
    return out.select("exception_priority", "break_count",
                      F.col("median_days_open").cast("int"), F.col("p90_days_open").cast("int"))


def approx_amount_difference_quantiles(spark: SparkSession, data_dir: str,
                                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Median and 95th-percentile absolute amount mismatch per ledger currency."""
    rows = detail_where(load_tables(spark, data_dir), as_of,
                        (F.col("exception_code") == "AMOUNT_MISMATCH") & F.col("amount_difference").isNotNull())
    out = sketches.grouped_quantiles(
        rows, "internal_currency", F.abs("amount_difference"),
        {"p50_abs_difference": 0.5, "p95_abs_difference": 0.95}, "mismatch_count",
    )
    return out.select("internal_currency", "mismatch_count",
                      F.col("p50_abs_difference").cast("decimal(18,2)"),
                      F.col("p95_abs_difference").cast("decimal(18,2)"))


def approx_distinct_references_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw references per statement source and value month, estimated."""
    lines = load_tables(spark, data_dir).external_transactions
    return sketches.distinct_by_group(
        lines, [F.col("statement_source"), month_start("value_date").alias("value_month")],
        "external_reference", "line_count", "approx_distinct_references",
    )


def approx_top_break_accounts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Accounts carrying an outsized share of open breaks."""
    rows = detail_where(load_tables(spark, data_dir), as_of, is_open()).select("account_id")
    return sketches.heavy_hitters(rows, "account_id", HEAVY_HITTER_SHARE)
