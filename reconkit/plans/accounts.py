"""Account controls; each job takes ``(spark, data_dir)``. The ``*_SQL`` constants state the same results in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reconkit.functions.columns import LEDGER_REFERENCE_PATTERN
from reconkit.operators import accounts
from reconkit.plans.common import LATEST_STATEMENT_LINES_SQL
from reconkit.sources.tables import load_tables


def misposted_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement lines posted to another account than the one the ledger booked them on."""
    t = load_tables(spark, data_dir)
    return accounts.misposted_statement_lines(t.internal_transactions, t.external_transactions)


def _reference_sql(raw: str) -> str:
    return (f"coalesce(nullif(trim(matching_reference, ' '), ''), nullif(regexp_extract({raw}, '{LEDGER_REFERENCE_PATTERN}'), ''), "
            f"upper(trim({raw}, ' ')))")


MISPOSTED_STATEMENT_LINES_SQL = "WITH " + LATEST_STATEMENT_LINES_SQL + f""",
l AS (SELECT *, {_reference_sql("external_reference")} AS ref FROM latest_lines),
b AS (SELECT *, {_reference_sql("transaction_reference")} AS ref FROM internal_transactions)
SELECT l.external_transaction_id, l.account_id AS statement_account_id,
       CASE WHEN count(DISTINCT b.account_id) = 1 THEN min(b.account_id) END AS booked_account_id,
       count(DISTINCT b.account_id) AS booked_account_count, l.currency_code, l.amount, l.value_date
FROM l JOIN b ON b.ref = l.ref AND b.transaction_type = l.transaction_type AND b.direction = l.direction
    AND b.currency_code = l.currency_code AND b.amount = l.amount AND b.settlement_date = l.value_date
GROUP BY ALL HAVING NOT bool_or(b.account_id = l.account_id)"""


def account_balance_proof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger against statement balance of each account and month, with the part that exceptions explain."""
    return accounts.account_balance_proof(load_tables(spark, data_dir))


ACCOUNT_BALANCE_PROOF_SQL = "WITH " + LATEST_STATEMENT_LINES_SQL + """,
named AS (SELECT r.* FROM reconciliation_results r JOIN exception_types et USING (exception_type_id)
          WHERE et.exception_code <> 'MATCHED'),
rows AS (
    SELECT account_id, currency_code, settlement_date AS day, CASE direction WHEN 'IN' THEN amount WHEN 'OUT' THEN -amount END AS ledger,
           0 AS statement, internal_transaction_id IN (SELECT internal_transaction_id FROM named WHERE internal_transaction_id IS NOT NULL) AS exception
    FROM internal_transactions WHERE direction IN ('IN', 'OUT') AND amount IS NOT NULL
    UNION ALL
    SELECT account_id, currency_code, value_date, 0, CASE direction WHEN 'IN' THEN amount WHEN 'OUT' THEN -amount END,
           external_transaction_id IN (SELECT external_transaction_id FROM named WHERE external_transaction_id IS NOT NULL)
    FROM latest_lines WHERE direction IN ('IN', 'OUT') AND amount IS NOT NULL),
months AS (SELECT DISTINCT account_id, currency_code, date_trunc('month', day)::DATE AS month FROM rows WHERE day IS NOT NULL)
SELECT m.account_id, m.currency_code, m.month,
       sum(ledger)::DECIMAL(28,2) AS ledger_balance, sum(statement)::DECIMAL(28,2) AS statement_balance,
       sum(ledger - statement)::DECIMAL(28,2) AS difference,
       coalesce(sum(ledger - statement) FILTER (WHERE exception), 0)::DECIMAL(28,2) AS explained_difference,
       coalesce(sum(ledger - statement) FILTER (WHERE NOT exception), 0)::DECIMAL(28,2) AS unexplained_difference
FROM months m JOIN rows r ON r.account_id = m.account_id AND r.currency_code = m.currency_code
    AND r.day < m.month + INTERVAL 1 MONTH
GROUP BY 1, 2, 3"""
