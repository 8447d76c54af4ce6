"""Dashboard jobs over the published views: headline counts, facets and chart series.

The dashboard needs only outline columns (codes, priorities, statuses, ages),
so these jobs skip the transaction-side joins entirely.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconkit.functions.columns import DEFAULT_AGING_THRESHOLD_DAYS, is_open
from reconkit.operators import dashboard, reports
from reconkit.operators.detail import result_outline
from reconkit.plans.common import DEFAULT_AS_OF
from reconkit.sources.tables import Tables, load_tables


def open_and_aged_outline(t: Tables, as_of: str | dt.date,
                          threshold: int = DEFAULT_AGING_THRESHOLD_DAYS) -> tuple[DataFrame, DataFrame]:
    outline = result_outline(t, as_of)
    open_rows = outline.where(is_open())
    aged_rows = reports.with_aging(open_rows.where(F.col("days_open") > threshold), threshold)
    return open_rows, aged_rows


def kpi_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, data_dir)
    open_rows, aged_rows = open_and_aged_outline(t, as_of)
    matched = result_outline(t).where(F.col("exception_code") == "MATCHED")
    return dashboard.kpi_summary(open_rows, aged_rows, matched)


def facet_values(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    open_rows, aged_rows = open_and_aged_outline(load_tables(spark, data_dir), as_of)
    return dashboard.facet_values({
        "open_breaks": (open_rows, dashboard.OPEN_FACETS),
        "aged_exceptions": (aged_rows, dashboard.AGED_FACETS),
    })


def facet_filter_defaults(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    open_rows, aged_rows = open_and_aged_outline(load_tables(spark, data_dir), as_of)
    return dashboard.facet_filter_defaults(open_rows, aged_rows)


def open_breaks_by_type(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    rows = facet_filter_defaults(spark, data_dir, as_of).where(F.col("source") == "open_breaks")
    return dashboard.open_breaks_by_type(rows)


def aged_by_bucket(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    rows = facet_filter_defaults(spark, data_dir, as_of).where(F.col("source") == "aged_exceptions")
    return dashboard.aged_by_bucket(rows)


def result_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.result_mix_by_month(reports.monthly_summary(result_outline(load_tables(spark, data_dir))))


_OUTLINE_SQL = """
outline AS (
    SELECT r.*, et.exception_code, et.exception_priority,
           CAST(DATE '2026-01-10' - r.break_open_date AS INTEGER) AS days_open
    FROM reconciliation_results r
    JOIN reconciliation_runs ru ON ru.reconciliation_run_id = r.reconciliation_run_id
    JOIN exception_types et ON et.exception_type_id = r.exception_type_id
),
open_rows AS (SELECT * FROM outline WHERE break_status IN ('OPEN', 'ESCALATED')),
aged_rows AS (
    SELECT *, CASE WHEN days_open BETWEEN 6 AND 10 THEN 'AGED_6_TO_10_DAYS'
                   WHEN days_open BETWEEN 11 AND 30 THEN 'AGED_11_TO_30_DAYS'
                   WHEN days_open BETWEEN 31 AND 90 THEN 'AGED_31_TO_90_DAYS'
                   WHEN days_open > 90 THEN 'AGED_OVER_90_DAYS' ELSE 'NOT_AGED' END AS aging_bucket
    FROM open_rows WHERE days_open > 5)"""


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


KPI_SUMMARY_SQL = "WITH " + _OUTLINE_SQL + f"""
SELECT (SELECT count(*) FROM open_rows) AS open_breaks,
       (SELECT count(*) FROM aged_rows) AS aged_exceptions,
       (SELECT count(*) FROM open_rows
        WHERE {_strip("replace(upper(exception_priority), '_', ' ')")}
              IN ('HIGH', 'CRITICAL', 'URGENT', 'P1', 'HIGH PRIORITY')) AS high_priority_open,
       (SELECT count(*) FROM open_rows WHERE {_strip('upper(exception_code)')} = 'REFERENCE_MISMATCH')
           AS open_reference_mismatches,
       (SELECT count(*) FROM outline WHERE exception_code = 'MATCHED') AS matched_transactions"""

FACET_VALUES_SQL = "WITH " + _OUTLINE_SQL + ",\nf AS (" + "\nUNION ALL\n".join(
    f"SELECT '{src}' AS source, '{facet}' AS facet, {_strip(facet)} AS value FROM {rows}"
    for src, rows, facets in (("open_breaks", "open_rows", dashboard.OPEN_FACETS),
                              ("aged_exceptions", "aged_rows", dashboard.AGED_FACETS))
    for facet in facets
) + ")\nSELECT DISTINCT source, facet, value FROM f WHERE value IS NOT NULL AND value <> ''"

_FILTERED_SQL = "WITH " + _OUTLINE_SQL + f""",
filtered AS (
    SELECT 'open_breaks' AS source, reconciliation_result_id,
           {_strip('exception_code')} AS exception_code, {_strip('exception_priority')} AS exception_priority,
           {_strip('break_status')} AS break_status, CAST(NULL AS VARCHAR) AS aging_bucket
    FROM open_rows
    WHERE coalesce({_strip('exception_code')}, '') <> '' AND coalesce({_strip('exception_priority')}, '') <> ''
      AND coalesce({_strip('break_status')}, '') <> ''
    UNION ALL
    SELECT 'aged_exceptions', reconciliation_result_id,
           {_strip('exception_code')}, {_strip('exception_priority')}, {_strip('break_status')},
           {_strip('aging_bucket')}
    FROM aged_rows
    WHERE coalesce({_strip('aging_bucket')}, '') <> '' AND coalesce({_strip('exception_priority')}, '') <> ''
)"""

FACET_FILTER_DEFAULTS_SQL = _FILTERED_SQL + "\nSELECT * FROM filtered"

OPEN_BREAKS_BY_TYPE_SQL = _FILTERED_SQL + """
SELECT coalesce(exception_code, 'UNKNOWN') AS exception_code, count(*) AS break_count
FROM filtered WHERE source = 'open_breaks' GROUP BY 1 ORDER BY 2 DESC, 1"""

AGED_BY_BUCKET_SQL = _FILTERED_SQL + """
SELECT coalesce(aging_bucket, 'UNKNOWN') AS aging_bucket, count(*) AS exception_count
FROM filtered WHERE source = 'aged_exceptions' GROUP BY 1 ORDER BY 2 DESC, 1"""

RESULT_MIX_BY_MONTH_SQL = """
SELECT strftime(date_trunc('month', ru.period_end_date), '%Y-%m') AS month,
       count(*) FILTER (WHERE r.match_status = 'MATCHED') AS matched,
       count(*) FILTER (WHERE r.match_status = 'UNMATCHED') AS unmatched,
       count(*) FILTER (WHERE r.match_status = 'MISMATCH') AS mismatch,
       count(*) FILTER (WHERE r.match_status = 'DUPLICATE') AS duplicate
FROM reconciliation_results r
JOIN reconciliation_runs ru ON ru.reconciliation_run_id = r.reconciliation_run_id
JOIN exception_types et ON et.exception_type_id = r.exception_type_id
GROUP BY 1 ORDER BY 1"""
