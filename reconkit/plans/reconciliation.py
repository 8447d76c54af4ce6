"""The reconciliation job: match, classify and write one result per pair or leftover.

``reconcile_transactions`` runs the matcher of ``reconkit.operators.matching``
over all bookings and statement lines, writes the results as a new snapshot
partitioned by run (replacing the one before as a whole), and returns the
result rows. ``RECONCILE_TRANSACTIONS_SQL`` states the same rules in DuckDB SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconkit.operators.matching import PASSES, RESULT_COLUMNS, reconcile
from reconkit.plans.common import LATEST_STATEMENT_LINES_SQL
from reconkit.session import checkpoint_dir, job_output_dir, remove_own_folder, unique_suffix
from reconkit.sources.tables import Tables, load_tables
from reconkit.sources.writers import assign_ids, max_id, write_table

RESULT_TABLE_COLUMNS = [
    "reconciliation_result_id", "reconciliation_run_id", "internal_transaction_id",
    "external_transaction_id", "exception_type_id", "match_status", "break_status",
    "break_open_date", "break_resolved_date", "amount_difference", "date_difference_days",
    "notes", "created_at",
]


def stage_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for intermediate tables of one run of ``job`` in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/reconkit-stages/{job}-{unique_suffix()}"


def results_snapshot(results: DataFrame, t: Tables, created_at: dt.datetime, first_id: int) -> DataFrame:
    """Result rows in the layout of the results table, with new ids from ``first_id``."""
    types = t.exception_types.select("exception_type_id", F.col("exception_code").alias("_code"))
    rows = results.join(types, results["exception_code"] == types["_code"], "left")
    rows = assign_ids(rows, "reconciliation_result_id", first_id)
    return rows.select(
        "reconciliation_result_id", "reconciliation_run_id", "internal_transaction_id",
        "external_transaction_id", "exception_type_id", "match_status", "break_status",
        "break_open_date", F.lit(None).cast("date").alias("break_resolved_date"),
        "amount_difference", "date_difference_days", F.lit(None).cast("string").alias("notes"),
        F.lit(created_at).cast("timestamp_ntz").alias("created_at"),
    )


def reconcile_tables(spark: SparkSession, t: Tables, out_dir: str) -> DataFrame:
    """Match, write the result rows and the results snapshot under ``out_dir``, return the rows.

    ``out_dir/result_rows`` holds the result rows; ``out_dir/results`` is the
    results table, partitioned by run. Results that no run covers lie in the
    partition without a run. Every run is matched anew, so a rerun replaces the
    whole table and leaves nothing of a run that has failed since.
    """
    stages = stage_folder(spark, "reconcile")
    try:
        results = reconcile(t.internal_transactions, t.external_transactions, t.reconciliation_runs,
                            stage_dir=stages)
        rows_path = f"{out_dir}/result_rows"
        write_table(results, rows_path)
        results = spark.read.parquet(rows_path)
        snapshot_path = f"{out_dir}/results"
        first_id = 1 + max(
            max_id(spark, [snapshot_path], "reconciliation_result_id"),
            int(t.reconciliation_results.agg(F.max("reconciliation_result_id")).first()[0] or 0),
        )
        snapshot = results_snapshot(results, t, dt.datetime.now().replace(microsecond=0), first_id)
        write_table(snapshot, snapshot_path, partition_by=["reconciliation_run_id"])
    finally:
        remove_own_folder(spark, stages)
    return spark.read.parquet(rows_path).select(*RESULT_COLUMNS)


def reconcile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every booking against every statement line and write the results snapshot."""
    return reconcile_tables(spark, load_tables(spark, data_dir),
                            job_output_dir(spark, "reconcile_transactions", data_dir))


def _ref_sql(supplied: str, raw: str) -> str:
    return (f"coalesce(nullif(trim({supplied}, ' '), ''), "
            f"nullif(regexp_extract({raw}, 'TXN-[0-9]{{4}}-[0-9]+', 0), ''), upper(trim({raw}, ' ')))")


def _not_null_sql(cols) -> str:
    return "(" + " AND ".join(f"{c} IS NOT NULL" for c in cols) + ")"


_CONDITION_SQL = {None: "TRUE", "amount": "i_amount <> e_amount", "currency": "i_currency <> e_currency",
                  "ref": "i_ref <> e_ref"}
_BASE = "side, id, account_id, ref, ttype, direction, currency, amount, tdate"


def _pass_sql(n: int, prev: str, code: str, key: tuple[str, ...], condition: str | None) -> str:
    k = ", ".join(key)
    elig = f"(code IS NULL AND {_not_null_sql(key)})"
    fields = "".join(
        f", max(CASE WHEN side = 'I' THEN {c} END) OVER w AS i_{c}, "
        f"max(CASE WHEN side = 'E' THEN {c} END) OVER w AS e_{c}"
        for c in ("id", "amount", "tdate", "currency", "ref")
    )
    return f""",
p{n}_r AS (
    SELECT *, {elig} AS elig,
           row_number() OVER (PARTITION BY {k}, {elig}, side
                              ORDER BY tdate ASC NULLS LAST, amount ASC NULLS LAST, id) AS rn
    FROM {prev}
),
p{n}_w AS (SELECT *{fields} FROM p{n}_r WINDOW w AS (PARTITION BY {k}, elig, rn)),
p{n}_f AS (
    SELECT *, coalesce(elig AND i_id IS NOT NULL AND e_id IS NOT NULL AND {_CONDITION_SQL[condition]}, FALSE)
              AS paired FROM p{n}_w
),
p{n} AS (
    SELECT {_BASE},
           CASE WHEN paired THEN '{code}' ELSE code END AS code,
           CASE WHEN paired THEN (CASE WHEN side = 'I' THEN e_id ELSE i_id END) ELSE partner_id END AS partner_id,
           CASE WHEN paired THEN (CASE WHEN side = 'I' THEN e_amount ELSE i_amount END)
                ELSE partner_amount END AS partner_amount,
           CASE WHEN paired THEN (CASE WHEN side = 'I' THEN e_tdate ELSE i_tdate END)
                ELSE partner_date END AS partner_date
    FROM p{n}_f
)"""


_K7 = ("account_id", "ref", "ttype", "direction", "currency", "amount", "tdate")

RECONCILE_TRANSACTIONS_SQL = "WITH " + LATEST_STATEMENT_LINES_SQL + f""",
sides AS (
    SELECT 'I' AS side, internal_transaction_id AS id, account_id,
           {_ref_sql('matching_reference', 'transaction_reference')} AS ref,
           transaction_type AS ttype, direction, currency_code AS currency, amount, settlement_date AS tdate,
           fund_id AS g_fund, transaction_reference AS g_raw, matching_reference AS g_match,
           CAST(NULL AS VARCHAR) AS g_stmt
    FROM internal_transactions
    UNION ALL
    SELECT 'E', external_transaction_id, account_id,
           {_ref_sql('matching_reference', 'external_reference')},
           transaction_type, direction, currency_code, amount, value_date,
           CAST(NULL AS BIGINT), external_reference, matching_reference, statement_reference
    FROM latest_lines
),
m AS (
    SELECT *, count(*) OVER (PARTITION BY side, g_fund, account_id, g_raw, g_match, g_stmt, ttype,
                                          direction, currency, amount, tdate) > 1 AS member,
           {_not_null_sql(_K7)} AS k7_ok
    FROM sides
),
k AS (
    SELECT *,
           sum(CASE WHEN side = 'I' AND NOT member THEN 1 ELSE 0 END) OVER w7 AS n_i_non,
           sum(CASE WHEN side = 'E' AND NOT member THEN 1 ELSE 0 END) OVER w7 AS n_e_non,
           sum(CASE WHEN side = 'I' AND member THEN 1 ELSE 0 END) OVER w7 AS n_i_mem,
           sum(CASE WHEN side = 'E' AND member THEN 1 ELSE 0 END) OVER w7 AS n_e_mem,
           max(CASE WHEN side = 'I' AND NOT member THEN id END) OVER w7 AS i_non_id,
           max(CASE WHEN side = 'E' AND NOT member THEN id END) OVER w7 AS e_non_id
    FROM m WINDOW w7 AS (PARTITION BY {", ".join(_K7)}, k7_ok)
),
l AS (
    SELECT *, CASE WHEN k7_ok AND side = 'I' AND member AND n_e_non = 1 THEN e_non_id
                   WHEN k7_ok AND side = 'E' AND member AND n_i_non = 1 THEN i_non_id END AS link
    FROM k
),
p0 AS (
    SELECT {_BASE},
           CASE WHEN member AND side = 'I' THEN 'DUPLICATE_INTERNAL'
                WHEN member THEN 'DUPLICATE_EXTERNAL'
                WHEN k7_ok AND ((side = 'E' AND n_i_mem > 0 AND n_e_non = 1)
                             OR (side = 'I' AND n_e_mem > 0 AND n_i_non = 1)) THEN 'CONSUMED' END AS code,
           link AS partner_id,
           CASE WHEN link IS NOT NULL THEN amount END AS partner_amount,
           CASE WHEN link IS NOT NULL THEN tdate END AS partner_date
    FROM l
)""" + "".join(
    _pass_sql(n + 1, f"p{n}", p.code, p.key, p.condition) for n, p in enumerate(PASSES)
) + f""",
rows AS (
    SELECT CASE WHEN side = 'I' THEN id ELSE partner_id END AS internal_transaction_id,
           CASE WHEN side = 'I' THEN partner_id ELSE id END AS external_transaction_id,
           coalesce(code, CASE WHEN side = 'I' THEN 'UNMATCHED_INTERNAL' ELSE 'UNMATCHED_EXTERNAL' END)
               AS exception_code,
           CASE WHEN side = 'I' THEN amount ELSE partner_amount END AS i_amount,
           CASE WHEN side = 'I' THEN partner_amount ELSE amount END AS e_amount,
           CASE WHEN side = 'I' THEN tdate ELSE partner_date END AS i_date,
           CASE WHEN side = 'I' THEN partner_date ELSE tdate END AS e_date
    FROM p{len(PASSES)}
    WHERE coalesce(code, '') <> 'CONSUMED'
      AND (side = 'I' OR coalesce(code, 'UNMATCHED_EXTERNAL') IN ('DUPLICATE_EXTERNAL', 'UNMATCHED_EXTERNAL'))
),
cal AS (
    SELECT run_day, max(reconciliation_run_id) AS run_id FROM (
        SELECT CAST(unnest(generate_series(period_start_date, period_end_date, INTERVAL 1 DAY)) AS DATE) AS run_day,
               reconciliation_run_id
        FROM reconciliation_runs
        WHERE run_status IS DISTINCT FROM 'FAILED' AND period_start_date <= period_end_date)
    GROUP BY run_day
),
resolved AS (
    SELECT r.*, coalesce(ci.run_id, ce.run_id) AS run_id FROM rows r
    LEFT JOIN cal ci ON ci.run_day = r.i_date
    LEFT JOIN cal ce ON ce.run_day = r.e_date
)
SELECT x.run_id AS reconciliation_run_id, x.internal_transaction_id, x.external_transaction_id,
       x.exception_code,
       CASE WHEN x.exception_code = 'MATCHED' THEN 'MATCHED'
            WHEN x.exception_code IN ('UNMATCHED_INTERNAL', 'UNMATCHED_EXTERNAL', 'AGED_OPEN_BREAK') THEN 'UNMATCHED'
            WHEN x.exception_code IN ('DUPLICATE_INTERNAL', 'DUPLICATE_EXTERNAL') THEN 'DUPLICATE'
            ELSE 'MISMATCH' END AS match_status,
       CASE WHEN x.exception_code = 'MATCHED' THEN 'NOT_APPLICABLE' ELSE 'OPEN' END AS break_status,
       CASE WHEN x.exception_code = 'MATCHED' THEN NULL ELSE ru.run_date END AS break_open_date,
       CASE WHEN x.internal_transaction_id IS NOT NULL AND x.external_transaction_id IS NOT NULL
            THEN CAST(abs(x.i_amount - x.e_amount) AS DECIMAL(18,2)) END AS amount_difference,
       CASE WHEN x.internal_transaction_id IS NOT NULL AND x.external_transaction_id IS NOT NULL
            THEN CAST(abs(x.i_date - x.e_date) AS INTEGER) END AS date_difference_days
FROM resolved x LEFT JOIN reconciliation_runs ru ON ru.reconciliation_run_id = x.run_id"""
