"""Jobs on the value, age and history of breaks. The ``*_SQL`` constants state the same results in DuckDB SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reconkit.functions.columns import is_open
from reconkit.operators import breaks
from reconkit.operators.detail import reconciliation_detail
from reconkit.operators.reports import detail_where
from reconkit.plans.common import DEFAULT_AS_OF, RECONCILIATION_DETAIL_SQL
from reconkit.sources.tables import load_lookup, load_tables

FIRST_MONTH, LAST_MONTH = dt.date(2023, 1, 1), dt.date(2025, 12, 1)


def business_day_aging(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open breaks aged in business days, so that weekends and holidays don't make them overdue."""
    rows = detail_where(load_tables(spark, data_dir), as_of, is_open())
    return breaks.business_day_aging(rows, load_lookup(spark, data_dir, "business_calendar"), as_of)


BUSINESS_DAY_AGING_SQL = "WITH " + RECONCILIATION_DETAIL_SQL + """,
b AS (SELECT *, coalesce(internal_currency, external_currency) AS currency,
             break_open_date IS NOT NULL AND coalesce(internal_currency, external_currency) IN (SELECT currency_code FROM business_calendar) AS known
      FROM detail WHERE break_status IN ('OPEN', 'ESCALATED')),
aged AS (
    SELECT b.reconciliation_result_id, b.exception_code, b.exception_priority, b.currency, b.break_open_date, b.days_open,
           CASE WHEN bool_or(b.known) THEN count(DISTINCT c.calendar_date)::INTEGER END AS business_days_open
    FROM b LEFT JOIN business_calendar c ON c.currency_code = b.currency AND c.is_business_day
        AND c.calendar_date > b.break_open_date AND c.calendar_date <= DATE '2026-01-10'
    GROUP BY ALL)
SELECT *, coalesce(business_days_open > 5, false) AS aged FROM aged"""


def fund_exposure_by_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open breaks of every fund at each month end, valued in its base currency."""
    t = load_tables(spark, data_dir)
    return breaks.fund_exposure_by_month_end(reconciliation_detail(t, DEFAULT_AS_OF), t.funds, load_lookup(spark, data_dir, "fx_rates"),
                                             FIRST_MONTH, LAST_MONTH)


def _rate_sql(currency: str) -> str:
    return f"""(SELECT r.usd_per_unit::DOUBLE FROM fx_rates r WHERE r.currency_code = {currency} AND r.usd_per_unit > 0
                  AND r.rate_date <= m.month_end ORDER BY r.rate_date DESC, r.fx_rate_id DESC LIMIT 1)"""


FUND_EXPOSURE_BY_MONTH_END_SQL = "WITH " + RECONCILIATION_DETAIL_SQL + f""",
months AS (SELECT last_day(d::DATE) AS month_end FROM generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) s(d)),
rates AS (SELECT m.month_end, c.currency_code, {_rate_sql("c.currency_code")} AS rate
          FROM months m, (SELECT DISTINCT currency_code FROM fx_rates) c),
b AS (
    SELECT d.fund_id, m.month_end, f.base_currency,
           CASE WHEN d.internal_transaction_id IS NULL THEN 0 ELSE d.internal_amount::DOUBLE * i.rate / base.rate END AS internal_value,
           CASE WHEN d.external_transaction_id IS NULL THEN 0 ELSE d.external_amount::DOUBLE * e.rate / base.rate END AS external_value
    FROM detail d JOIN months m ON d.break_open_date <= m.month_end AND (d.break_resolved_date IS NULL OR d.break_resolved_date > m.month_end)
    JOIN funds f ON f.fund_id = d.fund_id
    LEFT JOIN rates i ON i.month_end = m.month_end AND i.currency_code = d.internal_currency
    LEFT JOIN rates e ON e.month_end = m.month_end AND e.currency_code = d.external_currency
    LEFT JOIN rates base ON base.month_end = m.month_end AND base.currency_code = f.base_currency
    WHERE d.break_status <> 'NOT_APPLICABLE')
SELECT fund_id, month_end, base_currency, count(*) AS open_break_count,
       count(*) FILTER (WHERE internal_value IS NULL OR external_value IS NULL) AS unvalued_count,
       coalesce(sum(abs(internal_value - external_value)), 0) AS exposure
FROM b GROUP BY 1, 2, 3"""


def break_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of every break, event by event, for auditors."""
    return breaks.break_audit_trail(load_tables(spark, data_dir))


BREAK_AUDIT_TRAIL_SQL = """
WITH breaks AS (SELECT * FROM reconciliation_results WHERE break_status <> 'NOT_APPLICABLE'),
events AS (
    SELECT reconciliation_result_id, 'OPENED' AS event_type, break_open_date AS event_date, exception_code AS detail, NULL AS actor,
           NULL AS reason, 1 AS place, NULL AS adjustment
    FROM breaks LEFT JOIN exception_types USING (exception_type_id)
    UNION ALL
    SELECT reconciliation_result_id, 'ADJUSTED', adjustment_date, adjustment_type, adjusted_by, adjustment_reason, 2, manual_adjustment_id
    FROM manual_adjustments WHERE reconciliation_result_id IN (SELECT reconciliation_result_id FROM breaks)
    UNION ALL
    SELECT reconciliation_result_id, 'CLOSED', break_resolved_date, break_status, NULL, NULL, 3, NULL
    FROM breaks WHERE break_status IN ('RESOLVED', 'CLOSED_AS_TIMING', 'CLOSED_AS_VALID'))
SELECT reconciliation_result_id, row_number() OVER w::INTEGER AS event_number, event_type, event_date, detail, actor, reason,
       (event_date - lag(event_date) OVER w)::INTEGER AS days_since_previous
FROM events WINDOW w AS (PARTITION BY reconciliation_result_id ORDER BY event_date ASC NULLS LAST, place, adjustment)"""
