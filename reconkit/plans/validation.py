"""Validation jobs: the three check suites, their drill-downs and duplicate groups.

Each job takes ``(spark, data_dir)``; the ``*_SQL`` constants state the same
results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reconkit.operators import checks, duplicates
from reconkit.plans.common import DEFAULT_AS_OF, LATEST_STATEMENT_LINES_SQL
from reconkit.sources.tables import load_tables


def integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.integrity_checks(load_tables(spark, data_dir))


def _blank_sql(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, ' ') = '')"


def _unsupported_sql(table: str, col: str) -> str:
    return (f"(SELECT count(*) FROM {table} x JOIN currencies c ON c.currency_code = x.{col} "
            f"WHERE NOT c.is_supported)")


INTEGRITY_CHECKS_SQL = f"""
SELECT * FROM (
  SELECT 'blank_internal_matching_reference' AS validation_check,
         (SELECT count(*) FROM internal_transactions WHERE {_blank_sql('matching_reference')}) AS issue_count
  UNION ALL SELECT 'blank_external_matching_reference',
         (SELECT count(*) FROM external_transactions WHERE {_blank_sql('matching_reference')})
  UNION ALL SELECT 'unsupported_fund_base_currency', {_unsupported_sql('funds', 'base_currency')}
  UNION ALL SELECT 'unsupported_account_currency', {_unsupported_sql('accounts', 'currency_code')}
  UNION ALL SELECT 'unsupported_internal_transaction_currency',
         {_unsupported_sql('internal_transactions', 'currency_code')}
  UNION ALL SELECT 'unsupported_external_transaction_currency',
         {_unsupported_sql('external_transactions', 'currency_code')}
  UNION ALL SELECT 'internal_transaction_account_fund_mismatch',
         (SELECT count(*) FROM internal_transactions i JOIN accounts a ON a.account_id = i.account_id
          WHERE i.fund_id <> a.fund_id)
  UNION ALL SELECT 'invalid_reconciliation_run_period',
         (SELECT count(*) FROM reconciliation_runs WHERE period_start_date > period_end_date)
  UNION ALL SELECT 'manual_adjustment_without_reason',
         (SELECT count(*) FROM manual_adjustments WHERE {_blank_sql('adjustment_reason')})
) ORDER BY validation_check"""


def result_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.result_checks(load_tables(spark, data_dir))


RESULT_CHECKS_SQL = "WITH " + LATEST_STATEMENT_LINES_SQL + """,
s AS (
    SELECT r.*, et.exception_code, ru.reconciliation_run_id AS run_found,
           i.internal_transaction_id AS i_id, i.amount AS i_amount, i.settlement_date AS i_date,
           i.transaction_reference AS i_ref, i.matching_reference AS i_match,
           e.external_transaction_id AS e_id, e.amount AS e_amount, e.value_date AS e_date,
           e.external_reference AS e_ref, e.matching_reference AS e_match
    FROM reconciliation_results r
    LEFT JOIN exception_types et ON et.exception_type_id = r.exception_type_id
    LEFT JOIN reconciliation_runs ru ON ru.reconciliation_run_id = r.reconciliation_run_id
    LEFT JOIN internal_transactions i ON i.internal_transaction_id = r.internal_transaction_id
    LEFT JOIN latest_lines e ON e.external_transaction_id = r.external_transaction_id
),
c AS (
    SELECT
      count(*) FILTER (WHERE break_status IN ('OPEN','ESCALATED') AND break_open_date IS NULL)
        AS open_or_escalated_break_missing_open_date,
      count(*) FILTER (WHERE break_status IN ('RESOLVED','CLOSED_AS_TIMING','CLOSED_AS_VALID')
                       AND break_resolved_date IS NULL) AS resolved_or_closed_break_missing_resolved_date,
      count(*) FILTER (WHERE break_resolved_date < break_open_date) AS resolved_date_before_open_date,
      count(*) FILTER (WHERE break_status = 'NOT_APPLICABLE' AND match_status <> 'MATCHED')
        AS not_applicable_break_not_matched,
      count(*) FILTER (WHERE match_status = 'MATCHED'
                       AND (break_open_date IS NOT NULL OR break_resolved_date IS NOT NULL))
        AS matched_result_with_break_dates,
      count(*) FILTER (WHERE match_status = 'MATCHED'
                       AND (internal_transaction_id IS NULL OR external_transaction_id IS NULL))
        AS matched_result_missing_transaction_side,
      count(*) FILTER (WHERE match_status = 'MATCHED' AND coalesce(amount_difference, 0) <> 0)
        AS matched_result_has_nonzero_amount_difference,
      count(*) FILTER (WHERE match_status = 'MATCHED' AND coalesce(date_difference_days, 0) <> 0)
        AS matched_result_has_nonzero_date_difference,
      count(*) FILTER (WHERE exception_code IN ('AMOUNT_MISMATCH','DATE_MISMATCH','CURRENCY_MISMATCH',
                                                'REFERENCE_MISMATCH')
                       AND (internal_transaction_id IS NULL OR external_transaction_id IS NULL))
        AS mismatch_result_missing_transaction_side,
      count(*) FILTER (WHERE
          (exception_code = 'MATCHED' AND match_status <> 'MATCHED')
       OR (exception_code IN ('UNMATCHED_INTERNAL','UNMATCHED_EXTERNAL','AGED_OPEN_BREAK')
           AND match_status <> 'UNMATCHED')
       OR (exception_code IN ('AMOUNT_MISMATCH','DATE_MISMATCH','CURRENCY_MISMATCH','REFERENCE_MISMATCH')
           AND match_status <> 'MISMATCH')
       OR (exception_code IN ('DUPLICATE_INTERNAL','DUPLICATE_EXTERNAL') AND match_status <> 'DUPLICATE'))
        AS exception_code_match_status_inconsistency,
      count(*) FILTER (WHERE exception_code = 'AMOUNT_MISMATCH' AND i_id IS NOT NULL AND e_id IS NOT NULL
                       AND (amount_difference IS NULL OR abs(amount_difference) <> abs(i_amount - e_amount)))
        AS amount_mismatch_difference_incorrect,
      count(*) FILTER (WHERE exception_code = 'DATE_MISMATCH' AND i_id IS NOT NULL AND e_id IS NOT NULL
                       AND (date_difference_days IS NULL OR date_difference_days <> abs(i_date - e_date)))
        AS date_mismatch_difference_incorrect,
      count(*) FILTER (WHERE exception_code = 'REFERENCE_MISMATCH' AND run_found IS NOT NULL AND
          CASE
            WHEN i_id IS NOT NULL AND e_id IS NULL THEN 'INTERNAL_ONLY'
            WHEN e_id IS NOT NULL AND i_id IS NULL THEN 'EXTERNAL_ONLY'
            WHEN i_ref = e_ref THEN 'EXACT_REFERENCE_MATCH'
            WHEN i_match = e_match THEN 'NORMALIZED_REFERENCE_MATCH'
            WHEN i_match IS NOT NULL AND e_match IS NOT NULL AND i_match <> e_match THEN 'REFERENCE_MISMATCH'
            ELSE 'UNKNOWN' END <> 'REFERENCE_MISMATCH') AS reference_mismatch_status_incorrect
    FROM s
)
SELECT validation_check, issue_count FROM c
UNPIVOT (issue_count FOR validation_check IN (COLUMNS(*)))
ORDER BY validation_check"""


def operational_controls(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return checks.operational_controls(load_tables(spark, data_dir), as_of)


OPERATIONAL_CONTROLS_SQL = "WITH " + LATEST_STATEMENT_LINES_SQL + """,
o AS (
    SELECT r.break_status, et.exception_code, et.exception_priority,
           DATE '2026-01-10' - r.break_open_date AS days_open
    FROM reconciliation_results r
    JOIN reconciliation_runs ru ON ru.reconciliation_run_id = r.reconciliation_run_id
    JOIN exception_types et ON et.exception_type_id = r.exception_type_id
),
ig AS (SELECT 1 FROM internal_transactions
       GROUP BY fund_id, account_id, transaction_reference, matching_reference, transaction_type,
                direction, currency_code, amount, settlement_date HAVING count(*) > 1),
eg AS (SELECT 1 FROM latest_lines
       GROUP BY account_id, external_reference, matching_reference, statement_reference,
                transaction_type, direction, currency_code, amount, value_date HAVING count(*) > 1)
SELECT * FROM (
  SELECT 'open_or_escalated_breaks' AS control_check,
         (SELECT count(*) FROM o WHERE break_status IN ('OPEN','ESCALATED')) AS result_count
  UNION ALL SELECT 'aged_exceptions',
         (SELECT count(*) FROM o WHERE break_status IN ('OPEN','ESCALATED') AND days_open > 5)
  UNION ALL SELECT 'high_priority_open_or_escalated_breaks',
         (SELECT count(*) FROM o WHERE break_status IN ('OPEN','ESCALATED') AND exception_priority = 'High')
  UNION ALL SELECT 'reference_mismatches',
         (SELECT count(*) FROM o WHERE exception_code = 'REFERENCE_MISMATCH')
  UNION ALL SELECT 'internal_duplicate_groups', (SELECT count(*) FROM ig)
  UNION ALL SELECT 'external_duplicate_groups', (SELECT count(*) FROM eg)
) ORDER BY control_check"""


def duplicate_internal_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.duplicate_internal_groups(load_tables(spark, data_dir).internal_transactions)


DUPLICATE_INTERNAL_GROUPS_SQL = """
SELECT fund_id, account_id, transaction_reference, matching_reference, transaction_type, direction,
       currency_code, amount, settlement_date, count(*) AS duplicate_count,
       string_agg(CAST(internal_transaction_id AS VARCHAR), ', ' ORDER BY internal_transaction_id)
           AS internal_transaction_ids
FROM internal_transactions
GROUP BY fund_id, account_id, transaction_reference, matching_reference, transaction_type, direction,
         currency_code, amount, settlement_date
HAVING count(*) > 1"""


def duplicate_external_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.duplicate_external_groups(load_tables(spark, data_dir).external_transactions)


DUPLICATE_EXTERNAL_GROUPS_SQL = "WITH " + LATEST_STATEMENT_LINES_SQL + """
SELECT account_id, external_reference, matching_reference, statement_reference, transaction_type,
       direction, currency_code, amount, value_date, count(*) AS duplicate_count,
       string_agg(CAST(external_transaction_id AS VARCHAR), ', ' ORDER BY external_transaction_id)
           AS external_transaction_ids
FROM latest_lines
GROUP BY account_id, external_reference, matching_reference, statement_reference, transaction_type,
         direction, currency_code, amount, value_date
HAVING count(*) > 1"""


def blank_internal_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.blank_internal_references(load_tables(spark, data_dir).internal_transactions)


BLANK_INTERNAL_REFERENCES_SQL = f"""
SELECT internal_transaction_id, transaction_reference, matching_reference
FROM internal_transactions WHERE {_blank_sql('matching_reference')}
ORDER BY internal_transaction_id"""


def blank_external_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.blank_external_references(load_tables(spark, data_dir).external_transactions)


BLANK_EXTERNAL_REFERENCES_SQL = f"""
SELECT external_transaction_id, external_reference, matching_reference
FROM external_transactions WHERE {_blank_sql('matching_reference')}
ORDER BY external_transaction_id"""


def fund_account_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.fund_account_mismatches(load_tables(spark, data_dir))


FUND_ACCOUNT_MISMATCHES_SQL = """
SELECT i.internal_transaction_id, i.fund_id AS transaction_fund_id, a.fund_id AS account_fund_id,
       i.account_id, i.transaction_reference
FROM internal_transactions i JOIN accounts a ON a.account_id = i.account_id
WHERE i.fund_id <> a.fund_id ORDER BY i.internal_transaction_id"""


def incorrect_amount_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.incorrect_amount_differences(load_tables(spark, data_dir))


INCORRECT_AMOUNT_DIFFERENCES_SQL = "WITH " + LATEST_STATEMENT_LINES_SQL + """
SELECT r.reconciliation_result_id, r.internal_transaction_id, r.external_transaction_id,
       i.amount AS internal_amount, e.amount AS external_amount,
       r.amount_difference AS stored_amount_difference,
       CAST(abs(i.amount - e.amount) AS DECIMAL(18,2)) AS calculated_amount_difference
FROM reconciliation_results r
JOIN exception_types et ON et.exception_type_id = r.exception_type_id
JOIN internal_transactions i ON i.internal_transaction_id = r.internal_transaction_id
JOIN latest_lines e ON e.external_transaction_id = r.external_transaction_id
WHERE et.exception_code = 'AMOUNT_MISMATCH'
  AND (r.amount_difference IS NULL OR abs(r.amount_difference) <> abs(i.amount - e.amount))
ORDER BY r.reconciliation_result_id"""


def incorrect_date_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.incorrect_date_differences(load_tables(spark, data_dir))


INCORRECT_DATE_DIFFERENCES_SQL = "WITH " + LATEST_STATEMENT_LINES_SQL + """
SELECT r.reconciliation_result_id, r.internal_transaction_id, r.external_transaction_id,
       i.settlement_date, e.value_date,
       r.date_difference_days AS stored_date_difference_days,
       CAST(abs(i.settlement_date - e.value_date) AS INTEGER) AS calculated_date_difference_days
FROM reconciliation_results r
JOIN exception_types et ON et.exception_type_id = r.exception_type_id
JOIN internal_transactions i ON i.internal_transaction_id = r.internal_transaction_id
JOIN latest_lines e ON e.external_transaction_id = r.external_transaction_id
WHERE et.exception_code = 'DATE_MISMATCH'
  AND (r.date_difference_days IS NULL OR r.date_difference_days <> abs(i.settlement_date - e.value_date))
ORDER BY r.reconciliation_result_id"""
