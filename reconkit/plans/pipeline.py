"""Operational jobs: load-and-validate, the validation suite and the nightly cycle."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconkit.operators import checks, constraints
from reconkit.plans import quality, validation
from reconkit.plans.common import DEFAULT_AS_OF
from reconkit.session import job_output_dir, materialised, remove_own_folder, unique_suffix
from reconkit.sources.schemas import LOAD_ORDER, primary_key
from reconkit.sources.tables import Tables, load_tables
from reconkit.sources.writers import write_table

LOAD_SUMMARY_SCHEMA = "table_name string, raw_rows bigint, distinct_rows bigint, rejected_rows bigint, loaded_rows bigint"


def validation_suite(t: Tables, as_of: str | dt.date) -> DataFrame:
    """All 28 checks of the three suites as (suite, check_name, issue_count)."""
    def label(df: DataFrame, suite: str, name_col: str, count_col: str) -> DataFrame:
        return df.select(F.lit(suite).alias("suite"), F.col(name_col).alias("check_name"),
                         F.col(count_col).alias("issue_count"))

    return reduce(DataFrame.unionByName, [
        label(checks.integrity_checks(t), "integrity", "validation_check", "issue_count"),
        label(checks.result_checks(t), "result", "validation_check", "issue_count"),
        label(checks.operational_controls(t, as_of), "control", "control_check", "result_count"),
    ])


def run_validation_suite(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the three suites, append the counts to the history table and return them."""
    return record_validation_suite(spark, load_tables(spark, data_dir),
                                   job_output_dir(spark, "run_validation_suite", data_dir), as_of)


def record_validation_suite(spark: SparkSession, t: Tables, out_dir: str, as_of: str | dt.date) -> DataFrame:
    checked_at = dt.datetime.now().replace(microsecond=0)
    run_tag = f"{checked_at:%Y%m%dT%H%M%S}-{unique_suffix()}"
    rows = validation_suite(t, as_of).withColumns({
        "checked_at": F.lit(checked_at).cast("timestamp_ntz"),
        "as_of": F.lit(dt.date.fromisoformat(str(as_of))),
        "suite_run": F.lit(run_tag),
    })
    rows.write.mode("append").partitionBy("suite_run").parquet(f"{out_dir}/validation_history")
    history = spark.read.parquet(f"{out_dir}/validation_history")
    return history.where(F.col("suite_run") == run_tag).select("suite", "check_name", "issue_count")


def _labelled(sql: str, suite: str, name_col: str, count_col: str) -> str:
    return f"SELECT '{suite}' AS suite, {name_col} AS check_name, {count_col} AS issue_count FROM ({sql})"


RUN_VALIDATION_SUITE_SQL = "\nUNION ALL\n".join([
    _labelled(validation.INTEGRITY_CHECKS_SQL, "integrity", "validation_check", "issue_count"),
    _labelled(validation.RESULT_CHECKS_SQL, "result", "validation_check", "issue_count"),
    _labelled(validation.OPERATIONAL_CONTROLS_SQL, "control", "control_check", "result_count"),
])


# Load and validate ------------------------------------------------------------------


def suspect_keys(df: DataFrame, name: str, violations: DataFrame) -> DataFrame:
    """``_suspect``: the keys, as text, that several rows of a table hold or that its violations name."""
    key = F.col(primary_key(name))
    held = df.where(key.isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    named = violations.where(F.col("row_key").isNotNull()).select(F.col("row_key").alias("_suspect"))
    return held.select(key.cast("string").alias("_suspect")).unionByName(named).distinct()


def split_valid(df: DataFrame, name: str, violations: DataFrame, stage_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(sound rows, distinct other rows flagged ``_rejected``, duplicate-key quarantine rows) of one table.

    A row that holds its key alone and breaks no rule is sound as it stands.
    Only the others are compared with each other, column by column.
    """
    pk, key = primary_key(name), constraints.row_key(name)
    suspects = materialised(suspect_keys(df, name, violations), stage_dir)
    sound = df.where(F.col(pk).isNotNull()).join(suspects, key == suspects["_suspect"], "left_anti")
    others = df.join(suspects, key == suspects["_suspect"], "left_semi").unionByName(df.where(F.col(pk).isNull()))
    # Distinct rows with how many raw copies each had: one aggregation gives both counts.
    distinct = materialised(others.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")), stage_dir)
    bad = violations.select(F.col("row_key").alias("_bad_key")).distinct()
    dup = (
        distinct.where(F.col(pk).isNotNull()).groupBy(pk).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1).select(F.col(pk).alias("_dup_key"))
    )
    flagged = (
        distinct.join(bad.withColumn("_bad", F.lit(True)), key.eqNullSafe(bad["_bad_key"]), "left")
        .join(dup, F.col(pk) == dup["_dup_key"], "left")
        .withColumn("_rejected", F.col("_bad").isNotNull() | F.col("_dup_key").isNotNull())
        .drop("_bad", "_bad_key", "_dup_key")
    )
    dup_rows = dup.select(
        F.lit(name).alias("table_name"), F.lit("duplicate_primary_key").alias("rule"),
        F.col("_dup_key").cast("string").alias("row_key"),
    )
    return sound, materialised(flagged, stage_dir), dup_rows


def _load_one(spark: SparkSession, t: Tables, name: str, violations: DataFrame, out_dir: str) -> tuple:
    bad_rows = violations.where(F.col("table_name") == name)
    sound, others, dup_rows = split_valid(t[name], name, bad_rows, f"{out_dir}/_stage")
    counts = others.agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_rejected")).alias("rejected_rows"),
    ).first()
    kept = others.where(~F.col("_rejected")).drop("_rejected", "_copies")
    write_table(sound.unionByName(kept), f"{out_dir}/tables/{name}.parquet")
    write_table(others.where("_rejected").drop("_rejected", "_copies").withColumn("row_key", constraints.row_key(name)),
                f"{out_dir}/rejected/{name}.parquet")
    loaded = spark.read.parquet(f"{out_dir}/tables/{name}.parquet").count()
    distinct_rows = loaded + counts.rejected_rows
    raw_rows = distinct_rows - counts.distinct_rows + (counts.copies or 0)
    return (name, raw_rows, distinct_rows, counts.rejected_rows, loaded), bad_rows.unionByName(dup_rows)


def load_and_validate(spark: SparkSession, t: Tables, out_dir: str, parallelism: int = 4) -> DataFrame:
    """Validate all nine tables, quarantine offending rows, write valid rows; one count row per table.

    All rules are evaluated on the raw input before anything is written, so
    foreign keys are judged against the raw parent tables. Only rows that share
    their key or break a rule are shuffled and staged; all others go from the
    input to the valid rows. ``quarantine`` lists table, rule and key of each
    violation; ``rejected/<table>.parquet`` holds the rejected rows themselves,
    with that key as ``row_key``. The nine tables are independent jobs and are
    submitted concurrently. Tables are written with overwrite, so a restart
    after a stop rewrites the same tables.
    """
    violations = constraints.all_violations(t)
    write_table(violations, f"{out_dir}/_violations")
    violations = spark.read.parquet(f"{out_dir}/_violations")
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        done = list(pool.map(lambda name: _load_one(spark, t, name, violations, out_dir), LOAD_ORDER))
    write_table(reduce(DataFrame.unionByName, [q for _, q in done]), f"{out_dir}/quarantine")
    remove_own_folder(spark, f"{out_dir}/_stage")
    remove_own_folder(spark, f"{out_dir}/_violations")
    return spark.createDataFrame([s for s, _ in done], LOAD_SUMMARY_SCHEMA)


def load_and_validate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nine raw tables with declared schemas, validate, quarantine and write the valid rows."""
    return load_and_validate(spark, load_tables(spark, data_dir),
                             job_output_dir(spark, "load_and_validate_tables", data_dir))


def _load_summary_sql() -> str:
    viol = "\nUNION\n".join([
        quality.NULL_VIOLATIONS_SQL, quality.FOREIGN_KEY_VIOLATIONS_SQL, quality.DOMAIN_VIOLATIONS_SQL,
        quality.RANGE_VIOLATIONS_SQL, quality.ROW_RULE_VIOLATIONS_SQL, quality.TYPE_VIOLATIONS_SQL,
    ])
    parts = []
    for name in LOAD_ORDER:
        pk = primary_key(name)
        parts.append(f"""
SELECT '{name}' AS table_name,
       (SELECT count(*) FROM {name}) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}) d
        WHERE EXISTS (SELECT 1 FROM viol v WHERE v.table_name = '{name}'
                      AND v.row_key IS NOT DISTINCT FROM CAST(d.{pk} AS VARCHAR))
           OR d.{pk} IN (SELECT {pk} FROM (SELECT DISTINCT * FROM {name}) WHERE {pk} IS NOT NULL
                         GROUP BY {pk} HAVING count(*) > 1)) AS rejected_rows""")
    body = "\nUNION ALL\n".join(parts)
    return f"""WITH viol AS ({viol}),
s AS ({body})
SELECT table_name, raw_rows, distinct_rows, rejected_rows, distinct_rows - rejected_rows AS loaded_rows FROM s"""


LOAD_AND_VALIDATE_TABLES_SQL = _load_summary_sql()


# Nightly cycle ------------------------------------------------------------------------


def nightly_reconciliation_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cycle from raw tables, one output row per step.

    1. load and validate the nine raw tables (valid rows written, the rest quarantined);
    2. carry the last run's open breaks into the next run, reconcile the newly
       arrived transactions, apply adjustments and age breaks (new results snapshot);
    3. publish the views and the four CSV extracts from the new snapshot;
    4. run the validation suite on the new snapshot and append it to the history.
    """
    from reconkit.plans import extracts, lifecycle

    out_dir = job_output_dir(spark, "nightly_reconciliation_cycle", data_dir)
    steps = []
    loaded = load_and_validate(spark, load_tables(spark, data_dir), f"{out_dir}/load")
    steps.append(("load_and_validate_tables", "tables", loaded.agg(F.sum("loaded_rows")).first()[0]))
    clean_dir = f"{out_dir}/load/tables"
    snapshot = lifecycle.update_break_lifecycle(spark, clean_dir)
    snapshot_path = f"{out_dir}/results/reconciliation_results.parquet"
    write_table(snapshot, snapshot_path)
    steps.append(("update_break_lifecycle", "reconciliation_results", spark.read.parquet(snapshot_path).count()))
    current = load_tables(spark, clean_dir).replace(reconciliation_results=spark.read.parquet(snapshot_path))
    as_of = DEFAULT_AS_OF
    inventory = extracts.publish_tables(spark, current, f"{out_dir}/extracts", as_of)
    for r in inventory.collect():
        steps.append(("publish_report_extracts", r.file_name, r.row_count))
    suite = record_validation_suite(spark, current, f"{out_dir}/validation", as_of)
    steps.append(("run_validation_suite", "checks_with_issues", suite.where(F.col("issue_count") > 0).count()))
    return spark.createDataFrame(steps, "step string, output string, row_count bigint")
