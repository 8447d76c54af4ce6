"""Analytic and coverage jobs; each takes ``(spark, data_dir)``.

The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reconkit.functions.columns import is_open
from reconkit.operators import analytics
from reconkit.operators.detail import reconciliation_detail, result_outline
from reconkit.plans.common import (
    DEFAULT_AS_OF,
    LATEST_STATEMENT_LINES_SQL,
    RECONCILIATION_DETAIL_SQL,
    percent_sql,
)
from reconkit.operators.reports import detail_where
from reconkit.sources.tables import load_tables


def fund_accuracy_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return analytics.fund_accuracy_summary(reconciliation_detail(load_tables(spark, data_dir), as_of))


FUND_ACCURACY_SUMMARY_SQL = "WITH " + RECONCILIATION_DETAIL_SQL + """
SELECT fund_code, date_trunc('month', period_end_date)::DATE AS reconciliation_month,
       count(*) AS total_results,
       count(*) FILTER (WHERE match_status = 'MATCHED') AS matched_count,
       count(*) FILTER (WHERE break_status IN ('OPEN', 'ESCALATED')) AS open_break_count,
       """ + percent_sql("count(*) FILTER (WHERE match_status = 'MATCHED')", "count(*)") + """
           AS reconciliation_accuracy_pct
FROM detail GROUP BY 1, 2"""


def statement_source_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return analytics.statement_source_accuracy(result_outline(t), t.external_transactions)


STATEMENT_SOURCE_ACCURACY_SQL = "WITH " + LATEST_STATEMENT_LINES_SQL + """
SELECT e.statement_source, date_trunc('month', ru.period_end_date)::DATE AS reconciliation_month,
       count(*) AS total_results,
       count(*) FILTER (WHERE r.match_status = 'MATCHED') AS matched_count,
       count(*) - count(*) FILTER (WHERE r.match_status = 'MATCHED') AS exception_count,
       """ + percent_sql("count(*) FILTER (WHERE r.match_status = 'MATCHED')", "count(*)") + """
           AS reconciliation_accuracy_pct
FROM reconciliation_results r
JOIN reconciliation_runs ru ON ru.reconciliation_run_id = r.reconciliation_run_id
JOIN exception_types et ON et.exception_type_id = r.exception_type_id
JOIN latest_lines e ON e.external_transaction_id = r.external_transaction_id
GROUP BY 1, 2"""


def account_break_exposure(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return analytics.account_break_exposure(detail_where(load_tables(spark, data_dir), as_of, is_open()))


ACCOUNT_BREAK_EXPOSURE_SQL = "WITH " + RECONCILIATION_DETAIL_SQL + """
SELECT account_id, coalesce(internal_currency, external_currency) AS currency,
       count(*) AS open_break_count, min(break_open_date) AS oldest_break_open_date,
       CAST(coalesce(sum(abs(amount_difference)), 0) AS DECIMAL(28,2)) AS total_abs_amount_difference,
       CAST(coalesce(sum(CASE WHEN reference_status = 'INTERNAL_ONLY' THEN internal_amount
                              WHEN reference_status = 'EXTERNAL_ONLY' THEN external_amount END), 0)
            AS DECIMAL(28,2)) AS one_sided_amount
FROM detail WHERE break_status IN ('OPEN', 'ESCALATED') GROUP BY 1, 2"""

BACKLOG_FIRST_MONTH = dt.date(2023, 1, 1)
BACKLOG_LAST_MONTH = dt.date(2025, 12, 1)


def open_break_backlog_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.open_break_backlog(
        load_tables(spark, data_dir).reconciliation_results, BACKLOG_FIRST_MONTH, BACKLOG_LAST_MONTH
    )


OPEN_BREAK_BACKLOG_BY_MONTH_SQL = """
WITH m AS (
    SELECT last_day(d::DATE) AS month_end
    FROM generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) g(d)
)
SELECT m.month_end,
       count(r.reconciliation_result_id) AS open_break_count,
       count(r.reconciliation_result_id) FILTER (WHERE m.month_end - r.break_open_date > 5) AS aged_break_count
FROM m LEFT JOIN reconciliation_results r
  ON r.break_status <> 'NOT_APPLICABLE' AND r.break_open_date <= m.month_end
 AND (r.break_resolved_date IS NULL OR r.break_resolved_date > m.month_end)
GROUP BY 1 ORDER BY 1"""


def break_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return analytics.break_resolution_times(t.reconciliation_results, t.exception_types)


BREAK_RESOLUTION_TIMES_SQL = """
SELECT et.exception_code, count(*) AS closed_count,
       avg(r.break_resolved_date - r.break_open_date)::DOUBLE AS average_days_to_resolve,
       CAST(max(r.break_resolved_date - r.break_open_date) AS INTEGER) AS max_days_to_resolve,
       count(*) FILTER (WHERE r.break_resolved_date - r.break_open_date <= 5) AS closed_within_5_days
FROM reconciliation_results r JOIN exception_types et ON et.exception_type_id = r.exception_type_id
WHERE r.break_status IN ('RESOLVED', 'CLOSED_AS_TIMING', 'CLOSED_AS_VALID')
  AND r.break_open_date IS NOT NULL AND r.break_resolved_date IS NOT NULL
  AND r.break_resolved_date >= r.break_open_date
GROUP BY 1"""


def adjustment_activity_by_analyst(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.adjustment_activity_by_analyst(load_tables(spark, data_dir).manual_adjustments)


ADJUSTMENT_ACTIVITY_BY_ANALYST_SQL = """
SELECT adjusted_by, adjustment_type, count(*) AS adjustment_count,
       count(DISTINCT reconciliation_result_id) AS results_touched,
       CAST(sum(adjustment_amount) AS DECIMAL(28,2)) AS total_adjustment_amount,
       min(adjustment_date) AS first_adjustment_date, max(adjustment_date) AS last_adjustment_date
FROM manual_adjustments GROUP BY 1, 2"""


def unsupported_currency_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.unsupported_currency_rows(load_tables(spark, data_dir))


UNSUPPORTED_CURRENCY_ROWS_SQL = """
WITH u AS (SELECT currency_code FROM currencies WHERE NOT is_supported)
SELECT DISTINCT 'funds' AS table_name, CAST(fund_id AS VARCHAR) AS row_key, base_currency AS currency_code
FROM funds WHERE base_currency IN (SELECT currency_code FROM u)
UNION SELECT DISTINCT 'accounts', CAST(account_id AS VARCHAR), currency_code
FROM accounts WHERE currency_code IN (SELECT currency_code FROM u)
UNION SELECT DISTINCT 'internal_transactions', CAST(internal_transaction_id AS VARCHAR), currency_code
FROM internal_transactions WHERE currency_code IN (SELECT currency_code FROM u)
UNION SELECT DISTINCT 'external_transactions', CAST(external_transaction_id AS VARCHAR), currency_code
FROM external_transactions WHERE currency_code IN (SELECT currency_code FROM u)"""


def top_unmatched_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_unmatched_counterparties(load_tables(spark, data_dir))


TOP_UNMATCHED_COUNTERPARTIES_SQL = "WITH " + LATEST_STATEMENT_LINES_SQL + """,
c AS (
    SELECT regexp_replace(e.counterparty, '^\\s+|\\s+$', '', 'g') AS counterparty, e.amount
    FROM reconciliation_results r
    JOIN exception_types et ON et.exception_type_id = r.exception_type_id
    JOIN latest_lines e ON e.external_transaction_id = r.external_transaction_id
    WHERE et.exception_code = 'UNMATCHED_EXTERNAL' AND r.break_status IN ('OPEN', 'ESCALATED')
), g AS (
    SELECT counterparty, count(*) AS break_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
    FROM c WHERE counterparty IS NOT NULL AND counterparty <> '' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY break_count DESC, counterparty) AS INTEGER) AS rank_no,
       counterparty, break_count, total_amount
FROM g ORDER BY rank_no LIMIT 20"""


def reference_status_mix(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return analytics.reference_status_mix(reconciliation_detail(load_tables(spark, data_dir), as_of))


REFERENCE_STATUS_MIX_SQL = "WITH " + RECONCILIATION_DETAIL_SQL + """
SELECT exception_code, reference_status, count(*) AS result_count,
       count(*) FILTER (WHERE break_status IN ('OPEN', 'ESCALATED')) AS open_count
FROM detail GROUP BY 1, 2"""


def net_flow_difference_by_account_day(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return analytics.net_flow_difference_by_account_day(t.internal_transactions, t.external_transactions)


NET_FLOW_DIFFERENCE_BY_ACCOUNT_DAY_SQL = "WITH " + LATEST_STATEMENT_LINES_SQL + """,
i AS (SELECT account_id, currency_code, settlement_date AS flow_date,
             CAST(sum(CASE WHEN direction = 'IN' THEN amount WHEN direction = 'OUT' THEN -amount END)
                  AS DECIMAL(28,2)) AS net
      FROM internal_transactions
      WHERE direction IN ('IN', 'OUT') AND amount IS NOT NULL GROUP BY 1, 2, 3),
e AS (SELECT account_id, currency_code, value_date AS flow_date,
             CAST(sum(CASE WHEN direction = 'IN' THEN amount WHEN direction = 'OUT' THEN -amount END)
                  AS DECIMAL(28,2)) AS net
      FROM latest_lines
      WHERE direction IN ('IN', 'OUT') AND amount IS NOT NULL GROUP BY 1, 2, 3)
SELECT coalesce(i.account_id, e.account_id) AS account_id,
       coalesce(i.currency_code, e.currency_code) AS currency_code,
       coalesce(i.flow_date, e.flow_date) AS flow_date,
       coalesce(i.net, 0)::DECIMAL(28,2) AS internal_net, coalesce(e.net, 0)::DECIMAL(28,2) AS external_net,
       (coalesce(i.net, 0) - coalesce(e.net, 0))::DECIMAL(28,2) AS difference
FROM i FULL OUTER JOIN e
  ON i.account_id IS NOT DISTINCT FROM e.account_id AND i.currency_code IS NOT DISTINCT FROM e.currency_code
 AND i.flow_date IS NOT DISTINCT FROM e.flow_date
WHERE coalesce(i.net, 0) <> coalesce(e.net, 0)"""


def normalize_references(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return analytics.normalize_references(t.internal_transactions, t.external_transactions)


_NORMALIZED_SQL = """
    coalesce(nullif(trim(matching_reference, ' '), ''),
             nullif(regexp_extract({raw}, 'TXN-[0-9]{{4}}-[0-9]+', 0), ''),
             upper(trim({raw}, ' '))) AS normalized_reference,
    CASE WHEN nullif(trim(matching_reference, ' '), '') IS NOT NULL THEN 'SUPPLIED'
         WHEN nullif(regexp_extract({raw}, 'TXN-[0-9]{{4}}-[0-9]+', 0), '') IS NOT NULL THEN 'PATTERN'
         ELSE 'RAW' END AS reference_source"""

NORMALIZE_REFERENCES_SQL = "WITH " + LATEST_STATEMENT_LINES_SQL + """
SELECT 'INTERNAL' AS side, internal_transaction_id AS transaction_id,
       transaction_reference AS raw_reference, matching_reference AS supplied_reference,""" + \
    _NORMALIZED_SQL.format(raw="transaction_reference") + """
FROM internal_transactions
UNION ALL
SELECT 'EXTERNAL', external_transaction_id, external_reference, matching_reference,""" + \
    _NORMALIZED_SQL.format(raw="external_reference") + """
FROM latest_lines"""


def unreconciled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return analytics.unreconciled_transactions(
        t.internal_transactions, t.external_transactions, t.reconciliation_results
    )


UNRECONCILED_TRANSACTIONS_SQL = "WITH " + LATEST_STATEMENT_LINES_SQL + """
SELECT 'INTERNAL' AS side, internal_transaction_id AS transaction_id, account_id, currency_code, amount,
       settlement_date AS transaction_date, date_trunc('month', settlement_date)::DATE AS transaction_month
FROM internal_transactions i
WHERE NOT EXISTS (SELECT 1 FROM reconciliation_results r WHERE r.internal_transaction_id = i.internal_transaction_id)
UNION ALL
SELECT 'EXTERNAL', external_transaction_id, account_id, currency_code, amount, value_date,
       date_trunc('month', value_date)::DATE
FROM latest_lines e
WHERE NOT EXISTS (SELECT 1 FROM reconciliation_results r WHERE r.external_transaction_id = e.external_transaction_id)"""


def multi_result_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.multi_result_transactions(load_tables(spark, data_dir).reconciliation_results)


MULTI_RESULT_TRANSACTIONS_SQL = """
WITH s AS (
    SELECT 'INTERNAL' AS side, internal_transaction_id AS transaction_id, reconciliation_result_id
    FROM reconciliation_results WHERE internal_transaction_id IS NOT NULL
    UNION ALL
    SELECT 'EXTERNAL', external_transaction_id, reconciliation_result_id
    FROM reconciliation_results WHERE external_transaction_id IS NOT NULL
)
SELECT side, transaction_id, count(*) AS result_count,
       string_agg(CAST(reconciliation_result_id AS VARCHAR), ', ' ORDER BY reconciliation_result_id) AS result_ids
FROM s GROUP BY 1, 2 HAVING count(*) > 1"""


def late_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return analytics.late_statement_lines(t.external_transactions, t.reconciliation_runs)


LATE_STATEMENT_LINES_SQL = "WITH " + LATEST_STATEMENT_LINES_SQL + """,
cand AS (
    SELECT e.external_transaction_id, e.account_id, e.value_date, e.created_at, ru.reconciliation_run_id,
           ru.run_date,
           row_number() OVER (PARTITION BY e.external_transaction_id ORDER BY ru.reconciliation_run_id DESC) AS rn
    FROM latest_lines e JOIN reconciliation_runs ru
      ON e.value_date BETWEEN ru.period_start_date AND ru.period_end_date AND ru.run_status <> 'FAILED'
)
SELECT external_transaction_id, account_id, value_date, reconciliation_run_id, run_date,
       CAST(created_at AS DATE) AS loaded_date,
       CAST(CAST(created_at AS DATE) - run_date AS INTEGER) AS days_late
FROM cand WHERE rn = 1 AND CAST(created_at AS DATE) > run_date"""


def runs_without_results(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return analytics.runs_without_results(t.reconciliation_runs, t.reconciliation_results)


RUNS_WITHOUT_RESULTS_SQL = """
SELECT reconciliation_run_id, run_date, period_start_date, period_end_date, run_status
FROM reconciliation_runs ru
WHERE NOT EXISTS (SELECT 1 FROM reconciliation_results r WHERE r.reconciliation_run_id = ru.reconciliation_run_id)"""


def statement_source_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how late each statement source delivers lines after their run, per month."""
    t = load_tables(spark, data_dir)
    return analytics.statement_source_timeliness(t.external_transactions, t.reconciliation_runs)


STATEMENT_SOURCE_TIMELINESS_SQL = "WITH " + LATEST_STATEMENT_LINES_SQL + """,
cand AS (
    SELECT e.external_transaction_id, ru.run_date,
           row_number() OVER (PARTITION BY e.external_transaction_id ORDER BY ru.reconciliation_run_id DESC) AS rn
    FROM latest_lines e JOIN reconciliation_runs ru
      ON e.value_date BETWEEN ru.period_start_date AND ru.period_end_date AND ru.run_status <> 'FAILED'
),
l AS (
    SELECT e.statement_source, date_trunc('month', e.value_date)::DATE AS value_month, c.run_date,
           CAST(CAST(e.created_at AS DATE) - c.run_date AS INTEGER) AS days_late
    FROM latest_lines e LEFT JOIN cand c ON c.external_transaction_id = e.external_transaction_id AND c.rn = 1
)
SELECT statement_source, value_month, count(*) AS line_count,
       count(run_date) AS lines_with_run,
       count(*) FILTER (WHERE run_date IS NOT NULL AND days_late > 0) AS late_count,
       avg(days_late) FILTER (WHERE run_date IS NOT NULL AND days_late > 0)::DOUBLE AS average_days_late,
       max(days_late) FILTER (WHERE run_date IS NOT NULL AND days_late > 0) AS max_days_late,
       CASE WHEN count(run_date) > 0 THEN """ + percent_sql(
    "count(*) FILTER (WHERE run_date IS NOT NULL AND days_late > 0)", "count(run_date)") + """ END AS late_share_pct
FROM l GROUP BY 1, 2"""


def break_age_by_fund(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open-break age per fund and priority, to compare service levels across funds."""
    return analytics.break_age_by_fund(detail_where(load_tables(spark, data_dir), as_of, is_open()))


BREAK_AGE_BY_FUND_SQL = "WITH " + RECONCILIATION_DETAIL_SQL + """
SELECT fund_code, exception_priority, count(*) AS open_break_count,
       avg(days_open)::DOUBLE AS average_days_open, max(days_open) AS max_days_open,
       count(*) FILTER (WHERE days_open > 5) AS aged_count
FROM detail WHERE break_status IN ('OPEN', 'ESCALATED') GROUP BY 1, 2"""


def matched_value_by_currency(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Matched, unmatched and other exception value per currency and month, without conversion."""
    return analytics.matched_value_by_currency(reconciliation_detail(load_tables(spark, data_dir), as_of))


MATCHED_VALUE_BY_CURRENCY_SQL = "WITH " + RECONCILIATION_DETAIL_SQL + """
SELECT coalesce(internal_currency, external_currency) AS currency,
       date_trunc('month', period_end_date)::DATE AS reconciliation_month,
       count(*) FILTER (WHERE match_status = 'MATCHED') AS matched_count,
       CAST(coalesce(sum(coalesce(internal_amount, external_amount)) FILTER (WHERE match_status = 'MATCHED'), 0)
            AS DECIMAL(28,2)) AS matched_value,
       count(*) FILTER (WHERE match_status = 'UNMATCHED') AS unmatched_count,
       CAST(coalesce(sum(coalesce(internal_amount, external_amount)) FILTER (WHERE match_status = 'UNMATCHED'), 0)
            AS DECIMAL(28,2)) AS unmatched_value,
       count(*) FILTER (WHERE match_status IS NULL OR match_status NOT IN ('MATCHED', 'UNMATCHED')) AS exception_count,
       CAST(coalesce(sum(coalesce(internal_amount, external_amount))
                FILTER (WHERE match_status IS NULL OR match_status NOT IN ('MATCHED', 'UNMATCHED')), 0)
            AS DECIMAL(28,2)) AS exception_value
FROM detail GROUP BY 1, 2"""
