"""Publishing jobs: reporting views for ad hoc SQL, CSV extracts and the dashboard refresh.

Each export job writes one headed CSV extract under its output folder,
replacing the previous one, and returns the rows it wrote, read back from
the file with the extract's declared schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reconkit.functions.columns import DEFAULT_AGING_THRESHOLD_DAYS, is_open
from reconkit.operators import dashboard, reports
from reconkit.operators.detail import DETAIL_COLUMNS, reconciliation_detail, result_outline
from reconkit.plans.common import DEFAULT_AS_OF, RECONCILIATION_DETAIL_SQL
from reconkit.plans.reconciliation import stage_folder
from reconkit.plans.reporting import (
    AGED_EXCEPTIONS_SQL,
    AGED_SELECT_SQL,
    EXCEPTION_SUMMARY_SQL,
    MONTHLY_SUMMARY_SQL,
    OPEN_BREAKS_SQL,
    RECONCILIATION_ACCURACY_SQL,
    RECONCILIATION_DETAIL_QUERY_SQL,
)
from reconkit.session import job_output_dir, materialised, remove_own_folder
from reconkit.sources.extracts import dataset_inventory, export_report, merge_report_csv, read_extract, read_report_csv
from reconkit.sources.schemas import SCHEMAS, TABLE_NAMES
from reconkit.sources.tables import Tables, load_tables
from reconkit.sources.writers import write_table

_ID = "reconciliation_result_id"

MATCHED_EXTRACT_COLUMNS = [
    _ID, "run_date", "fund_code", "account_number", "internal_reference", "external_reference",
    "internal_matching_reference", "external_matching_reference", "reference_status", "internal_amount",
    "external_amount", "internal_currency", "external_currency", "match_status", "break_status",
]
OPEN_EXTRACT_COLUMNS = [
    _ID, "run_date", "exception_code", "exception_name", "exception_priority", "match_status", "break_status",
    "break_open_date", "days_open", "fund_code", "account_number", "internal_reference", "external_reference",
    "reference_status", "internal_amount", "external_amount", "notes",
]
AGED_EXTRACT_COLUMNS = [
    _ID, "run_date", "exception_code", "exception_name", "exception_priority", "break_status",
    "break_open_date", "days_open", "aging_threshold_days", "days_over_aging_threshold", "aging_bucket",
    "fund_code", "account_number", "internal_reference", "external_reference", "reference_status",
    "internal_amount", "external_amount", "notes",
]
MONTHLY_EXTRACT_COLUMNS = [
    "reconciliation_month", "total_results", "matched_count", "unmatched_count", "mismatch_count",
    "duplicate_count", "open_break_count", "closed_break_count", "reconciliation_accuracy_pct",
]

EXTRACT_NAMES = ("matched_transactions", "open_breaks", "aged_exceptions", "monthly_summary")


def _schema_of(df: DataFrame, columns: list[str]) -> T.StructType:
    fields = {f.name: f for f in df.schema.fields}
    return T.StructType([T.StructField(c, fields[c].dataType, True) for c in columns])


def extract_rows(t: Tables, as_of: str | dt.date) -> DataFrame:
    """Matched and open results with every column that an extract takes from the detail."""
    wanted = dict.fromkeys([*MATCHED_EXTRACT_COLUMNS, *OPEN_EXTRACT_COLUMNS, *AGED_EXTRACT_COLUMNS])
    return reports.detail_where(t, as_of, (F.col("exception_code") == "MATCHED") | is_open(),
                                [c for c in wanted if c in DETAIL_COLUMNS])


def extract_frames(t: Tables, as_of: str | dt.date, rows: DataFrame | None = None) -> dict[str, tuple[DataFrame, list]]:
    """The four extracts as (rows, sort order), from ``rows`` when :func:`extract_rows` are at hand."""
    rows = extract_rows(t, as_of) if rows is None else rows
    matched = rows.where(F.col("exception_code") == "MATCHED").select(*MATCHED_EXTRACT_COLUMNS)
    open_rows = rows.where(is_open()).select(*OPEN_EXTRACT_COLUMNS)
    aged = reports.with_aging(rows.where(is_open() & (F.col("days_open") > DEFAULT_AGING_THRESHOLD_DAYS))).select(*AGED_EXTRACT_COLUMNS)
    monthly = reports.monthly_summary(result_outline(t)).select(*MONTHLY_EXTRACT_COLUMNS)
    return {
        "matched_transactions": (matched, [_ID]),
        "open_breaks": (open_rows, [F.col("days_open").desc_nulls_first(), _ID]),
        "aged_exceptions": (aged, [F.col("days_open").desc_nulls_first(), _ID]),
        "monthly_summary": (monthly, ["reconciliation_month"]),
    }


def write_extract(spark: SparkSession, df: DataFrame, order: list, path: str) -> DataFrame:
    export_report(df, path, order)
    return read_extract(spark, path, _schema_of(df, df.columns)).orderBy(*order)


def _export(spark: SparkSession, data_dir: str, name: str, job: str, as_of: str) -> DataFrame:
    df, order = extract_frames(load_tables(spark, data_dir), as_of)[name]
    return write_extract(spark, df, order, job_output_dir(spark, job, data_dir) + f"/{name}")


def export_matched_extract(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _export(spark, data_dir, "matched_transactions", "export_matched_extract", as_of)


def export_open_breaks_extract(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _export(spark, data_dir, "open_breaks", "export_open_breaks_extract", as_of)


def export_aged_extract(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _export(spark, data_dir, "aged_exceptions", "export_aged_extract", as_of)


def export_monthly_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export(spark, data_dir, "monthly_summary", "export_monthly_extract", DEFAULT_AS_OF)


EXPORT_MATCHED_EXTRACT_SQL = "WITH " + RECONCILIATION_DETAIL_SQL + "\nSELECT " + ", ".join(
    MATCHED_EXTRACT_COLUMNS) + "\nFROM detail WHERE exception_code = 'MATCHED' ORDER BY reconciliation_result_id"

EXPORT_OPEN_BREAKS_EXTRACT_SQL = "WITH " + RECONCILIATION_DETAIL_SQL + "\nSELECT " + ", ".join(
    OPEN_EXTRACT_COLUMNS) + """
FROM detail WHERE break_status IN ('OPEN', 'ESCALATED')
ORDER BY days_open DESC NULLS FIRST, reconciliation_result_id"""

EXPORT_AGED_EXTRACT_SQL = "WITH " + RECONCILIATION_DETAIL_SQL + """, aged AS (
    SELECT """ + AGED_SELECT_SQL + """
    FROM detail WHERE break_status IN ('OPEN', 'ESCALATED') AND days_open > 5)
SELECT """ + ", ".join(AGED_EXTRACT_COLUMNS) + """
FROM aged ORDER BY days_open DESC, reconciliation_result_id"""

EXPORT_MONTHLY_EXTRACT_SQL = MONTHLY_SUMMARY_SQL


def publish_views(spark: SparkSession, t: Tables, as_of: str | dt.date) -> list[str]:
    """Publish the detail and five summary views as temporary views, replacing older ones."""
    detail = reconciliation_detail(t, as_of)
    outline = result_outline(t, as_of)
    views = {
        "vw_reconciliation_detail": detail,
        "vw_open_breaks": reports.open_breaks(t, as_of),
        "vw_aged_exceptions": reports.aged_exceptions(t, as_of),
        "vw_monthly_reconciliation_summary": reports.monthly_summary(outline),
        "vw_exception_summary": reports.exception_summary(outline),
        "vw_reconciliation_accuracy": reports.reconciliation_accuracy(outline),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def publish_sql_tables(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Publish the nine tables and six views under their own names for SQL; one row for each name with its size.

    Older definitions of these names in the session are replaced.
    """
    t = load_tables(spark, data_dir)
    for name in TABLE_NAMES:
        t[name].createOrReplaceTempView(name)
    kinds = dict.fromkeys(TABLE_NAMES, "TABLE") | dict.fromkeys(publish_views(spark, t, as_of), "VIEW")
    return spark.sql("\nUNION ALL\n".join(
        f"SELECT '{name}' AS object_name, '{kind}' AS kind, count(*) AS row_count, {len(spark.table(name).columns)} AS column_count FROM {name}"
        for name, kind in kinds.items()))


PUBLISH_SQL_TABLES_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{name}' AS object_name, 'TABLE' AS kind, (SELECT count(*) FROM {name}) AS row_count, {len(SCHEMAS[name])} AS column_count"
     for name in TABLE_NAMES]
    + [f"SELECT '{name}', 'VIEW', (SELECT count(*) FROM ({sql})), {columns}" for name, sql, columns in (
        ("vw_reconciliation_detail", RECONCILIATION_DETAIL_QUERY_SQL, 44), ("vw_open_breaks", OPEN_BREAKS_SQL, 33),
        ("vw_aged_exceptions", AGED_EXCEPTIONS_SQL, 24), ("vw_monthly_reconciliation_summary", MONTHLY_SUMMARY_SQL, 9),
        ("vw_exception_summary", EXCEPTION_SUMMARY_SQL, 9), ("vw_reconciliation_accuracy", RECONCILIATION_ACCURACY_SQL, 11))])


def publish_tables(spark: SparkSession, t: Tables, out_dir: str, as_of: str | dt.date) -> DataFrame:
    """Publish the views and write the extracts; results are joined with their transactions once for all extracts."""
    publish_views(spark, t, as_of)
    stages = stage_folder(spark, "extracts")
    try:
        rows = materialised(extract_rows(t, as_of), stages)
        written = {}
        for name, (df, order) in extract_frames(t, as_of, rows).items():
            written[name] = write_extract(spark, df, order, f"{out_dir}/{name}")
    finally:
        remove_own_folder(spark, stages)
    return dataset_inventory(spark, written)


def publish_report_extracts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Publish the views and write the four extracts; one inventory row per extract."""
    return publish_tables(spark, load_tables(spark, data_dir),
                          job_output_dir(spark, "publish_report_extracts", data_dir), as_of)


PUBLISH_REPORT_EXTRACTS_SQL = "WITH " + RECONCILIATION_DETAIL_SQL + """
SELECT 'matched_transactions' AS file_name, count(*) AS row_count, count(*) = 0 AS is_empty
FROM detail WHERE exception_code = 'MATCHED'
UNION ALL SELECT 'open_breaks', count(*), count(*) = 0 FROM detail WHERE break_status IN ('OPEN', 'ESCALATED')
UNION ALL SELECT 'aged_exceptions', count(*), count(*) = 0 FROM detail
    WHERE break_status IN ('OPEN', 'ESCALATED') AND days_open > 5
UNION ALL SELECT 'monthly_summary', count(*), count(*) = 0 FROM (""" + MONTHLY_SUMMARY_SQL + ")"


# Dashboard refresh ----------------------------------------------------------------

# Accepted header spellings of the dashboard's extracts, the preferred one first.
EXTRACT_ALIASES = {
    "exception_code": ["exception_type_code", "exception_type", "break_type", "code"],
    "exception_priority": ["priority", "priority_level", "exception_priority"],
    "break_status": ["status", "reconciliation_status", "result_status"],
    "aging_bucket": ["age_bucket", "bucket"],
    "reconciliation_month": ["reporting_month", "month", "run_month", "period_month"],
}


def refresh_from_extracts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the four extracts in ``folder`` back as text; return (headline counts, inventory)."""
    frames = {
        "matched_transactions": read_report_csv(spark, f"{folder}/matched_transactions", MATCHED_EXTRACT_COLUMNS,
                                                EXTRACT_ALIASES),
        "open_breaks": read_report_csv(spark, f"{folder}/open_breaks", OPEN_EXTRACT_COLUMNS, EXTRACT_ALIASES),
        "aged_exceptions": read_report_csv(spark, f"{folder}/aged_exceptions", AGED_EXTRACT_COLUMNS,
                                           EXTRACT_ALIASES),
        "monthly_summary": read_report_csv(spark, f"{folder}/monthly_summary", MONTHLY_EXTRACT_COLUMNS,
                                           EXTRACT_ALIASES),
    }
    kpis = dashboard.kpi_summary(frames["open_breaks"], frames["aged_exceptions"], frames["matched_transactions"])
    return kpis, dataset_inventory(spark, frames)


def dashboard_refresh(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Publish the extracts, read them back as the dashboard does and compute the headline counts.

    The table ``inventory`` beside the extracts tells how many rows each of them has.
    """
    folder = job_output_dir(spark, "dashboard_refresh", data_dir)
    publish_tables(spark, load_tables(spark, data_dir), folder, as_of)
    kpis, inventory = refresh_from_extracts(spark, folder)
    write_table(inventory, f"{folder}/inventory")
    return kpis


def read_report_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Read an open-breaks extract back into canonical text columns (any header case, padded cells)."""
    return read_report_csv(spark, path, OPEN_EXTRACT_COLUMNS, EXTRACT_ALIASES)


TEAM_EXTRACT_SCHEMA = {
    _ID: "bigint", "team": "int", "exception_code": "string", "exception_priority": "string", "break_status": "string",
    "break_open_date": "date", "days_open": "int", "fund_code": "string", "account_number": "string", "notes": "string",
}


def merge_team_extracts(spark: SparkSession, paths: dict[int, str], inventory_path: str) -> DataFrame:
    """Open-break extracts of several teams, whatever their headers, as one list with typed canonical columns.

    ``paths`` gives each team's extract. File name, row count and emptiness of
    each are written to ``inventory_path``.
    """
    columns = [c for c in TEAM_EXTRACT_SCHEMA if c != "team"]
    merged, inventory = merge_report_csv(spark, {str(team): path for team, path in paths.items()}, columns, EXTRACT_ALIASES, "team")
    write_table(inventory, inventory_path)
    return merged.select(*[F.col(c).cast(kind).alias(c) for c, kind in TEAM_EXTRACT_SCHEMA.items()])
