"""Shared pieces of the end-to-end jobs: default parameters and reusable SQL fragments.

The SQL fragments are DuckDB statements that state, independently of the
Spark code, what a query returns; the test-suite runs them over the same
Parquet tables and compares results.
"""

from __future__ import annotations

# Reporting date of the published reports and checks.
DEFAULT_AS_OF = "2026-01-10"

# The governing version of each statement line: latest load, then greatest amount,
# then greatest raw reference.
LATEST_STATEMENT_LINES_SQL = """
latest_lines AS (
    SELECT * FROM external_transactions
    QUALIFY row_number() OVER (
        PARTITION BY external_transaction_id
        ORDER BY created_at DESC, amount DESC, external_reference DESC, matching_reference DESC,
                 statement_reference DESC, transaction_type DESC, direction DESC,
                 currency_code DESC, value_date DESC, booking_date DESC, counterparty DESC,
                 statement_source DESC, account_id DESC) = 1
)"""

# The reconciliation detail at the default reporting date.
RECONCILIATION_DETAIL_SQL = LATEST_STATEMENT_LINES_SQL + """,
detail AS (
    SELECT
        r.reconciliation_result_id, r.reconciliation_run_id, ru.run_date,
        ru.period_start_date, ru.period_end_date, ru.run_status,
        et.exception_code, et.exception_name, et.exception_priority,
        r.match_status, r.break_status, r.break_open_date, r.break_resolved_date,
        CAST(DATE '2026-01-10' - r.break_open_date AS INTEGER) AS days_open,
        f.fund_id, f.fund_code, f.fund_name,
        a.account_id, a.account_number, a.account_name, a.account_type,
        i.internal_transaction_id, e.external_transaction_id,
        i.transaction_reference AS internal_reference,
        e.external_reference AS external_reference,
        i.matching_reference AS internal_matching_reference,
        e.matching_reference AS external_matching_reference,
        CASE
            WHEN i.internal_transaction_id IS NOT NULL AND e.external_transaction_id IS NULL THEN 'INTERNAL_ONLY'
            WHEN e.external_transaction_id IS NOT NULL AND i.internal_transaction_id IS NULL THEN 'EXTERNAL_ONLY'
            WHEN i.transaction_reference = e.external_reference THEN 'EXACT_REFERENCE_MATCH'
            WHEN i.matching_reference = e.matching_reference THEN 'NORMALIZED_REFERENCE_MATCH'
            WHEN i.matching_reference IS NOT NULL AND e.matching_reference IS NOT NULL
                 AND i.matching_reference <> e.matching_reference THEN 'REFERENCE_MISMATCH'
            ELSE 'UNKNOWN'
        END AS reference_status,
        i.transaction_type AS internal_transaction_type,
        e.transaction_type AS external_transaction_type,
        i.direction AS internal_direction, e.direction AS external_direction,
        i.currency_code AS internal_currency, e.currency_code AS external_currency,
        i.amount AS internal_amount, e.amount AS external_amount,
        i.trade_date AS internal_trade_date, i.settlement_date AS internal_settlement_date,
        i.booking_date AS internal_booking_date, e.value_date AS external_value_date,
        e.booking_date AS external_booking_date,
        r.amount_difference, r.date_difference_days, r.notes
    FROM reconciliation_results r
    JOIN reconciliation_runs ru ON ru.reconciliation_run_id = r.reconciliation_run_id
    JOIN exception_types et ON et.exception_type_id = r.exception_type_id
    LEFT JOIN internal_transactions i ON i.internal_transaction_id = r.internal_transaction_id
    LEFT JOIN latest_lines e ON e.external_transaction_id = r.external_transaction_id
    LEFT JOIN accounts a ON a.account_id = COALESCE(i.account_id, e.account_id)
    LEFT JOIN funds f ON f.fund_id = a.fund_id
)"""

# Exact half-up percentage of two counts as decimal(5,2), in integer arithmetic.
def percent_sql(part: str, total: str) -> str:
    return (f"CAST(CAST((20000 * ({part}) + ({total})) // (2 * ({total})) AS DECIMAL(20,0)) / 100 "
            f"AS DECIMAL(5,2))")
