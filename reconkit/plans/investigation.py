"""Jobs that help analysts clear breaks; each takes ``(spark, data_dir)``.

The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconkit.functions.columns import LEDGER_REFERENCE_PATTERN
from reconkit.operators import corrections, investigation
from reconkit.operators.batches import with_failed_rules
from reconkit.plans.common import LATEST_STATEMENT_LINES_SQL
from reconkit.session import job_output_dir
from reconkit.sources.schemas import SCHEMAS
from reconkit.sources.tables import load_tables
from reconkit.sources.writers import apply_defaults, write_table


def _reference_sql(raw: str) -> str:
    return (f"coalesce(nullif(trim(matching_reference, ' '), ''), nullif(regexp_extract({raw}, '{LEDGER_REFERENCE_PATTERN}'), ''), "
            f"upper(trim({raw}, ' ')))")


# Both sides with their normalized reference, and as ``link`` where that isn't just white space.
_REFERENCES_SQL = LATEST_STATEMENT_LINES_SQL + f""",
lines AS (SELECT *, {_reference_sql("external_reference")} AS ref, CASE WHEN regexp_matches(ref, '\\S') THEN ref END AS link FROM latest_lines),
bookings AS (SELECT *, {_reference_sql("transaction_reference")} AS ref, CASE WHEN regexp_matches(ref, '\\S') THEN ref END AS link
             FROM internal_transactions)"""


def profile_reference_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference formats of each provider, to spot those that normalization can't handle."""
    t = load_tables(spark, data_dir)
    return investigation.profile_reference_formats(t.internal_transactions, t.external_transactions)


PROFILE_REFERENCE_FORMATS_SQL = "WITH " + _REFERENCES_SQL + """
SELECT statement_source,
       regexp_replace(translate(trim(external_reference, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                      '[0-9]+', '#', 'g') AS reference_format,
       count(*) AS line_count,
       count(*) FILTER (WHERE coalesce(trim(matching_reference, ' '), '') = ''
                        AND NOT coalesce(regexp_matches(external_reference, 'TXN-[0-9]{4}-[0-9]+'), false)) AS raw_count,
       count(*) FILTER (WHERE link IN (SELECT link FROM bookings WHERE link IS NOT NULL)) AS booked_count,
       min(value_date) AS first_value_date, max(value_date) AS last_value_date, min(external_reference) AS example_reference
FROM lines GROUP BY 1, 2"""


def explain_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precedents for each open amount mismatch, so that recurring fees are settled alike."""
    return investigation.explain_amount_mismatches(load_tables(spark, data_dir))


EXPLAIN_AMOUNT_MISMATCHES_SQL = "WITH " + LATEST_STATEMENT_LINES_SQL + """,
m AS (SELECT r.*, (i.amount - e.amount)::DECIMAL(18,2) AS deduction, e.statement_source AS s, e.currency_code AS c, e.direction AS d
      FROM reconciliation_results r JOIN exception_types et USING (exception_type_id)
      JOIN internal_transactions i USING (internal_transaction_id) JOIN latest_lines e USING (external_transaction_id)
      WHERE et.exception_code = 'AMOUNT_MISMATCH' AND i.amount - e.amount IS NOT NULL),
pairs AS (SELECT o.reconciliation_result_id, o.deduction, p.reconciliation_result_id AS precedent,
                 count(p.reconciliation_result_id) OVER (PARTITION BY o.reconciliation_result_id) AS n,
                 row_number() OVER (PARTITION BY o.reconciliation_result_id
                                    ORDER BY p.break_resolved_date DESC NULLS LAST, p.reconciliation_result_id DESC) AS k
          FROM m o LEFT JOIN m p ON p.break_status IN ('RESOLVED', 'CLOSED_AS_TIMING', 'CLOSED_AS_VALID')
              AND p.deduction = o.deduction AND p.s = o.s AND p.c = o.c AND p.d = o.d
          WHERE o.break_status IN ('OPEN', 'ESCALATED'))
SELECT reconciliation_result_id, deduction, n AS precedent_count, precedent AS latest_precedent_id,
       (SELECT arg_max(adjustment_type, (adjustment_date, manual_adjustment_id)) FROM manual_adjustments a
        WHERE a.reconciliation_result_id = precedent) AS precedent_adjustment_type
FROM pairs WHERE k = 1"""


def group_breaks_into_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open breaks grouped into cases that concern the same transactions."""
    t = load_tables(spark, data_dir)
    return investigation.group_breaks_into_cases(t.reconciliation_results, t.internal_transactions, t.external_transactions)


GROUP_BREAKS_INTO_CASES_SQL = "WITH RECURSIVE " + _REFERENCES_SQL + """,
b AS (SELECT reconciliation_result_id AS id, internal_transaction_id AS i, external_transaction_id AS e
      FROM reconciliation_results WHERE break_status IN ('OPEN', 'ESCALATED')),
shared AS (
    SELECT id, 'i' || i AS k FROM b WHERE i IS NOT NULL UNION SELECT id, 'e' || e FROM b WHERE e IS NOT NULL
    UNION SELECT id, 'r' || link FROM b JOIN bookings ON internal_transaction_id = i WHERE link IS NOT NULL
    UNION SELECT id, 'r' || link FROM b JOIN lines ON external_transaction_id = e WHERE link IS NOT NULL),
near AS (SELECT DISTINCT x.id AS a, y.id AS b FROM shared x JOIN shared y USING (k)),
reach AS (SELECT id AS a, id AS b FROM b UNION SELECT reach.a, near.b FROM reach JOIN near ON near.a = reach.b),
cases AS (SELECT a AS reconciliation_result_id, min(b) AS case_id FROM reach GROUP BY 1)
SELECT reconciliation_result_id, case_id, count(*) OVER (PARTITION BY case_id) AS case_break_count FROM cases"""


def draft_missing_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drafts of the bookings that open statement-only breaks lack, and whether each can be posted.

    Under the output folder lie ``feed``, the postable drafts as a feed that
    ``load_batches`` takes, and ``rejected``, every other draft once for each rule
    that it breaks.
    """
    t = load_tables(spark, data_dir)
    out = job_output_dir(spark, "draft_missing_bookings", data_dir)
    drafts = apply_defaults(investigation.draft_missing_bookings(t), "internal_transactions")
    write_table(with_failed_rules(drafts, "internal_transactions", t), out + "/drafts")
    judged = spark.read.parquet(out + "/drafts")
    good = F.size("failed_rules") == 0
    feed = [c for c in SCHEMAS["internal_transactions"].fieldNames() if c not in ("internal_transaction_id", "source_system", "created_at")]
    named = judged.withColumnRenamed("internal_transaction_id", "external_transaction_id")
    write_table(judged.where(good).select(*feed), out + "/feed")
    write_table(named.where(~good).select("external_transaction_id", *feed, F.explode("failed_rules").alias("failed_rule")), out + "/rejected")
    return named.select(
        "external_transaction_id", "fund_id", "account_id", "transaction_reference", "matching_reference", "transaction_type", "direction",
        "currency_code", "amount", "settlement_date", "booking_date", "transaction_status", good.alias("postable"))


DRAFT_MISSING_BOOKINGS_SQL = "WITH " + _REFERENCES_SQL + """,
waiting AS (SELECT DISTINCT external_transaction_id FROM reconciliation_results r JOIN exception_types et USING (exception_type_id)
            WHERE et.exception_code IN ('UNMATCHED_EXTERNAL', 'AGED_OPEN_BREAK') AND break_status IN ('OPEN', 'ESCALATED')
              AND internal_transaction_id IS NULL
              AND reconciliation_result_id NOT IN (SELECT reconciliation_result_id FROM manual_adjustments))
SELECT external_transaction_id, a.fund_id, l.account_id, ref AS transaction_reference, ref AS matching_reference, transaction_type, direction,
       l.currency_code, amount, value_date AS settlement_date, booking_date, 'PENDING' AS transaction_status,
       coalesce(a.fund_id IN (SELECT fund_id FROM funds) AND l.currency_code IN (SELECT currency_code FROM currencies)
                AND direction IN ('IN', 'OUT')
                AND transaction_type IN ('SUBSCRIPTION', 'REDEMPTION', 'CASH_TRANSFER', 'FEE', 'INTEREST', 'DIVIDEND',
                                         'CORPORATE_ACTION', 'FX', 'ADJUSTMENT')
                AND amount >= 0 AND length(ref) <= 100 AND value_date IS NOT NULL AND booking_date IS NOT NULL, false) AS postable
FROM lines l JOIN waiting USING (external_transaction_id) LEFT JOIN accounts a ON a.account_id = l.account_id
WHERE coalesce(link NOT IN (SELECT link FROM bookings WHERE link IS NOT NULL), true)"""


def apply_statement_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-check stored pairs whose statement line was corrected after their run.

    Writes ``results``, a new snapshot in which matches that no longer hold are
    open again and breaks that the correction settles are resolved.
    """
    t = load_tables(spark, data_dir)
    out = job_output_dir(spark, "apply_statement_corrections", data_dir)
    write_table(corrections.corrected_results(t), out + "/corrections")
    found = spark.read.parquet(out + "/corrections")
    write_table(corrections.revise_results(t.reconciliation_results, found, t.exception_types), out + "/results")
    return found.drop("amount_difference", "date_difference_days")


_CORRECTED_FIELDS = ("account_id", "ref", "transaction_type", "direction", "currency_code", "amount", "value_date")

APPLY_STATEMENT_CORRECTIONS_SQL = f"""
WITH v AS (SELECT *, {_reference_sql("external_reference")} AS ref FROM external_transactions),
b AS (SELECT *, {_reference_sql("transaction_reference")} AS ref FROM internal_transactions),
r AS (SELECT reconciliation_result_id AS id, internal_transaction_id, external_transaction_id, exception_code, break_status, run_date
      FROM reconciliation_results JOIN exception_types USING (exception_type_id) JOIN reconciliation_runs USING (reconciliation_run_id)
      WHERE exception_code = 'MATCHED' OR exception_code LIKE '%\\_MISMATCH' ESCAPE '\\'),
ranked AS (
    SELECT r.id, r.run_date, v.*, row_number() OVER (PARTITION BY r.id ORDER BY created_at DESC, amount DESC, external_reference DESC,
                                                     matching_reference DESC) AS k,
           row_number() OVER (PARTITION BY r.id, created_at::DATE <= run_date
                              ORDER BY created_at DESC, amount DESC, external_reference DESC, matching_reference DESC) AS s
    FROM r JOIN v USING (external_transaction_id)),
now AS (SELECT * FROM ranked WHERE k = 1),
seen AS (SELECT * FROM ranked WHERE s = 1 AND created_at::DATE <= run_date),
judged AS (
    SELECT r.*, seen.amount AS seen_amount, now.amount AS current_amount, now.created_at::DATE AS corrected_on,
           CASE WHEN b.account_id = now.account_id AND b.ref = now.ref AND b.transaction_type = now.transaction_type AND b.direction = now.direction
                     AND b.currency_code = now.currency_code THEN
                CASE WHEN b.amount = now.amount AND b.settlement_date = now.value_date THEN 'MATCHED'
                     WHEN b.amount <> now.amount THEN 'AMOUNT_MISMATCH' WHEN b.amount = now.amount THEN 'DATE_MISMATCH' END
                WHEN b.account_id = now.account_id AND b.ref = now.ref AND b.currency_code <> now.currency_code THEN 'CURRENCY_MISMATCH'
                WHEN b.account_id = now.account_id AND b.amount = now.amount AND b.currency_code = now.currency_code
                     AND b.transaction_type = now.transaction_type AND b.settlement_date = now.value_date AND b.ref <> now.ref THEN 'REFERENCE_MISMATCH'
           END AS current_code
    FROM r JOIN b USING (internal_transaction_id) JOIN now ON now.id = r.id JOIN seen ON seen.id = r.id
    WHERE {" OR ".join(f"seen.{c} IS DISTINCT FROM now.{c}" for c in _CORRECTED_FIELDS)})
SELECT id AS reconciliation_result_id, external_transaction_id, exception_code, current_code,
       CASE WHEN exception_code = 'MATCHED' AND current_code IS DISTINCT FROM 'MATCHED' THEN 'OPEN'
            WHEN break_status IN ('OPEN', 'ESCALATED') AND current_code = 'MATCHED' THEN 'RESOLVED' ELSE break_status END AS break_status,
       seen_amount, current_amount, corrected_on
FROM judged"""
