"""Reporting jobs: the detail view, the summary views and the analyst worklists.

Each job takes ``(spark, data_dir)`` and returns a DataFrame over the tables in
``data_dir``. The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reconkit.operators import reports
from reconkit.operators.detail import reconciliation_detail as _detail
from reconkit.operators.detail import result_outline
from reconkit.plans.common import DEFAULT_AS_OF, RECONCILIATION_DETAIL_SQL, percent_sql
from reconkit.sources.tables import load_tables


def reconciliation_detail(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                          view_name: str | None = "vw_reconciliation_detail") -> DataFrame:
    """One enriched row per stored result; also published as a temporary view for ad hoc SQL."""
    df = _detail(load_tables(spark, data_dir), as_of)
    if view_name:
        df.createOrReplaceTempView(view_name)
    return df


RECONCILIATION_DETAIL_QUERY_SQL = "WITH " + RECONCILIATION_DETAIL_SQL + "\nSELECT * FROM detail"


def full_detail(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every stored result with all its details, in order of result id, for review line by line."""
    return reports.full_detail(_detail(load_tables(spark, data_dir), as_of))


FULL_DETAIL_SQL = RECONCILIATION_DETAIL_QUERY_SQL + " ORDER BY reconciliation_result_id"


def open_breaks(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.open_breaks(load_tables(spark, data_dir), as_of)


OPEN_BREAKS_SQL = "WITH " + RECONCILIATION_DETAIL_SQL + """
SELECT """ + ", ".join(reports.OPEN_BREAK_COLUMNS) + """
FROM detail WHERE break_status IN ('OPEN', 'ESCALATED')"""


def aged_exceptions(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.aged_exceptions(load_tables(spark, data_dir), as_of)


AGED_SELECT_SQL = """
    reconciliation_result_id, run_date, exception_code, exception_name, exception_priority,
    match_status, break_status, break_open_date, days_open, fund_code, account_number,
    internal_reference, external_reference, internal_matching_reference,
    external_matching_reference, reference_status, internal_currency, external_currency,
    internal_amount, external_amount, notes,
    5 AS aging_threshold_days,
    days_open - 5 AS days_over_aging_threshold,
    CASE WHEN days_open BETWEEN 6 AND 10 THEN 'AGED_6_TO_10_DAYS'
         WHEN days_open BETWEEN 11 AND 30 THEN 'AGED_11_TO_30_DAYS'
         WHEN days_open BETWEEN 31 AND 90 THEN 'AGED_31_TO_90_DAYS'
         WHEN days_open > 90 THEN 'AGED_OVER_90_DAYS'
         ELSE 'NOT_AGED' END AS aging_bucket"""

AGED_EXCEPTIONS_SQL = ("WITH " + RECONCILIATION_DETAIL_SQL + "\nSELECT " + AGED_SELECT_SQL +
                       "\nFROM detail WHERE break_status IN ('OPEN', 'ESCALATED') AND days_open > 5")


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_summary_report(result_outline(load_tables(spark, data_dir)))


MONTHLY_SUMMARY_SQL = """
SELECT date_trunc('month', ru.period_end_date)::DATE AS reconciliation_month,
       count(*) AS total_results,
       count(*) FILTER (WHERE r.match_status = 'MATCHED') AS matched_count,
       count(*) FILTER (WHERE r.match_status = 'UNMATCHED') AS unmatched_count,
       count(*) FILTER (WHERE r.match_status = 'MISMATCH') AS mismatch_count,
       count(*) FILTER (WHERE r.match_status = 'DUPLICATE') AS duplicate_count,
       count(*) FILTER (WHERE r.break_status IN ('OPEN', 'ESCALATED')) AS open_break_count,
       count(*) FILTER (WHERE r.break_status IN ('RESOLVED', 'CLOSED_AS_TIMING', 'CLOSED_AS_VALID'))
           AS closed_break_count,
       """ + percent_sql("count(*) FILTER (WHERE r.match_status = 'MATCHED')", "count(*)") + """
           AS reconciliation_accuracy_pct
FROM reconciliation_results r
JOIN reconciliation_runs ru ON ru.reconciliation_run_id = r.reconciliation_run_id
JOIN exception_types et ON et.exception_type_id = r.exception_type_id
GROUP BY 1 ORDER BY 1"""


def exception_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.exception_summary_report(result_outline(load_tables(spark, data_dir)))


EXCEPTION_SUMMARY_SQL = """
WITH g AS (
    SELECT et.exception_code, et.exception_name, et.exception_priority,
           count(*) AS exception_count,
           count(*) FILTER (WHERE r.break_status IN ('OPEN', 'ESCALATED')) AS open_count,
           count(*) FILTER (WHERE r.break_status IN ('RESOLVED', 'CLOSED_AS_TIMING', 'CLOSED_AS_VALID'))
               AS closed_count,
           CAST(sum(r.amount_difference) * 100 AS HUGEINT) AS s, count(r.amount_difference) AS n,
           min(r.break_open_date) AS earliest_break_open_date,
           max(r.break_open_date) AS latest_break_open_date
    FROM reconciliation_results r
    JOIN reconciliation_runs ru ON ru.reconciliation_run_id = r.reconciliation_run_id
    JOIN exception_types et ON et.exception_type_id = r.exception_type_id
    WHERE et.exception_code <> 'MATCHED'
    GROUP BY 1, 2, 3
)
SELECT exception_code, exception_name, exception_priority, exception_count, open_count,
       closed_count,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(20,0)) / 100
                                 AS DECIMAL(18,2)) END AS average_amount_difference,
       earliest_break_open_date, latest_break_open_date
FROM g"""


def reconciliation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.accuracy_by_run(result_outline(load_tables(spark, data_dir)))


RECONCILIATION_ACCURACY_SQL = """
SELECT r.reconciliation_run_id, ru.run_date, ru.period_start_date, ru.period_end_date, ru.run_status,
       count(*) AS total_results,
       count(*) FILTER (WHERE r.match_status = 'MATCHED') AS matched_count,
       count(*) FILTER (WHERE r.match_status <> 'MATCHED') AS exception_count,
       """ + percent_sql("count(*) FILTER (WHERE r.match_status = 'MATCHED')", "count(*)") + """
           AS reconciliation_accuracy_pct,
       count(*) FILTER (WHERE r.break_status IN ('OPEN', 'ESCALATED')) AS unresolved_break_count,
       count(*) FILTER (WHERE r.break_status IN ('RESOLVED', 'CLOSED_AS_TIMING', 'CLOSED_AS_VALID'))
           AS resolved_or_closed_break_count
FROM reconciliation_results r
JOIN reconciliation_runs ru ON ru.reconciliation_run_id = r.reconciliation_run_id
JOIN exception_types et ON et.exception_type_id = r.exception_type_id
GROUP BY 1, 2, 3, 4, 5"""


def matched_transactions(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.matched_transactions(load_tables(spark, data_dir), as_of)


MATCHED_TRANSACTIONS_SQL = "WITH " + RECONCILIATION_DETAIL_SQL + """
SELECT reconciliation_result_id, run_date, fund_code, account_number, internal_reference,
       external_reference, reference_status, internal_matching_reference,
       external_matching_reference, internal_amount, external_amount, internal_currency,
       external_currency
FROM detail WHERE exception_code = 'MATCHED' ORDER BY reconciliation_result_id"""


def amount_mismatches(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.amount_mismatches(load_tables(spark, data_dir), as_of)


AMOUNT_MISMATCHES_SQL = "WITH " + RECONCILIATION_DETAIL_SQL + """
SELECT reconciliation_result_id, run_date, fund_code, account_number, internal_reference,
       external_reference, reference_status, internal_amount, external_amount,
       amount_difference, break_status, notes
FROM detail WHERE exception_code = 'AMOUNT_MISMATCH' ORDER BY reconciliation_result_id"""


def date_mismatches(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.date_mismatches(load_tables(spark, data_dir), as_of)


DATE_MISMATCHES_SQL = "WITH " + RECONCILIATION_DETAIL_SQL + """
SELECT reconciliation_result_id, run_date, fund_code, account_number, internal_reference,
       external_reference, reference_status, internal_settlement_date, external_value_date,
       date_difference_days, break_status, notes
FROM detail WHERE exception_code = 'DATE_MISMATCH' ORDER BY reconciliation_result_id"""


def currency_mismatches(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.currency_mismatches(load_tables(spark, data_dir), as_of)


CURRENCY_MISMATCHES_SQL = "WITH " + RECONCILIATION_DETAIL_SQL + """
SELECT reconciliation_result_id, run_date, fund_code, account_number, internal_reference,
       external_reference, reference_status, internal_currency, external_currency,
       internal_amount, external_amount, break_status, notes
FROM detail WHERE exception_code = 'CURRENCY_MISMATCH' ORDER BY reconciliation_result_id"""


def reference_mismatches(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.reference_mismatches(load_tables(spark, data_dir), as_of)


REFERENCE_MISMATCHES_SQL = "WITH " + RECONCILIATION_DETAIL_SQL + """
SELECT reconciliation_result_id, run_date, fund_code, account_number, internal_reference,
       external_reference, reference_status, internal_matching_reference,
       external_matching_reference, internal_amount, external_amount, internal_currency,
       external_currency, break_status, notes
FROM detail WHERE exception_code = 'REFERENCE_MISMATCH' ORDER BY reconciliation_result_id"""


def open_break_worklist(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.open_break_worklist(reports.open_breaks(load_tables(spark, data_dir), as_of))


def prioritized_open_breaks(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.open_break_worklist(
        reports.open_breaks(load_tables(spark, data_dir), as_of), with_run_date=False
    )


_PRIORITY_RANK_SQL = ("CASE exception_priority WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 "
                      "WHEN 'Low' THEN 3 ELSE 4 END")

OPEN_BREAK_WORKLIST_SQL = "WITH " + RECONCILIATION_DETAIL_SQL + """
SELECT reconciliation_result_id, run_date, exception_code, exception_priority, break_status,
       days_open, fund_code, account_number, internal_reference, external_reference,
       reference_status, internal_amount, external_amount, notes
FROM detail WHERE break_status IN ('OPEN', 'ESCALATED')
ORDER BY """ + _PRIORITY_RANK_SQL + """, days_open DESC NULLS FIRST, reconciliation_result_id"""

PRIORITIZED_OPEN_BREAKS_SQL = "WITH " + RECONCILIATION_DETAIL_SQL + """
SELECT reconciliation_result_id, exception_code, exception_priority, break_status,
       days_open, fund_code, account_number, internal_reference, external_reference,
       reference_status, internal_amount, external_amount, notes
FROM detail WHERE break_status IN ('OPEN', 'ESCALATED')
ORDER BY """ + _PRIORITY_RANK_SQL + """, days_open DESC NULLS FIRST, reconciliation_result_id"""


def aged_exception_list(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.aged_exception_list(reports.aged_exceptions(load_tables(spark, data_dir), as_of))


def aged_by_severity(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.aged_by_severity(reports.aged_exceptions(load_tables(spark, data_dir), as_of))


AGED_EXCEPTION_LIST_SQL = "WITH " + RECONCILIATION_DETAIL_SQL + """, aged AS (
    SELECT """ + AGED_SELECT_SQL + """
    FROM detail WHERE break_status IN ('OPEN', 'ESCALATED') AND days_open > 5)
SELECT reconciliation_result_id, run_date, exception_code, exception_priority, break_status,
       break_open_date, days_open, aging_threshold_days, days_over_aging_threshold, aging_bucket,
       fund_code, account_number, internal_reference, external_reference, reference_status, notes
FROM aged ORDER BY days_open DESC, reconciliation_result_id"""

AGED_BY_SEVERITY_SQL = "WITH " + RECONCILIATION_DETAIL_SQL + """, aged AS (
    SELECT """ + AGED_SELECT_SQL + """
    FROM detail WHERE break_status IN ('OPEN', 'ESCALATED') AND days_open > 5)
SELECT reconciliation_result_id, exception_code, exception_priority, break_status,
       break_open_date, days_open, aging_threshold_days, days_over_aging_threshold, aging_bucket,
       fund_code, account_number, internal_reference, external_reference, reference_status, notes
FROM aged ORDER BY days_over_aging_threshold DESC, reconciliation_result_id"""
