"""Constraint-violation jobs over the nine tables.

The ``*_SQL`` constants state each rule family in DuckDB SQL, written out from
the same declared constraints the Spark operators use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reconkit.operators import constraints
from reconkit.sources.schemas import (
    DOMAINS,
    FOREIGN_KEYS,
    LENGTHS,
    RANGES,
    TABLE_NAMES,
    UNIQUE_KEYS,
    primary_key,
    required_columns,
)
from reconkit.sources.tables import load_tables


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.null_violations(load_tables(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.key_violations(load_tables(spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.foreign_key_violations(load_tables(spark, data_dir))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.domain_violations(load_tables(spark, data_dir))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.range_violations(load_tables(spark, data_dir))


def row_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.row_rule_violations(load_tables(spark, data_dir))


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.type_violations(load_tables(spark, data_dir))


def _key_sql(table: str) -> str:
    return f"CAST({primary_key(table)} AS VARCHAR)"


def _select(table: str, rule: str, predicate: str) -> str:
    return (f"SELECT DISTINCT '{table}' AS table_name, '{rule}' AS rule, {_key_sql(table)} AS row_key "
            f"FROM {table} WHERE {predicate}")


def _union_sql(selects: list[str]) -> str:
    return "\nUNION\n".join(selects)


def _quote(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


NULL_VIOLATIONS_SQL = _union_sql(
    [_select(t, c, f"{c} IS NULL") for t in TABLE_NAMES for c in required_columns(t)]
)

DOMAIN_VIOLATIONS_SQL = _union_sql(
    [_select(t, c, f"{c} NOT IN ({', '.join(_quote(v) for v in values)})") for t, c, values in DOMAINS]
)

RANGE_VIOLATIONS_SQL = _union_sql(
    [_select(t, c, f"({c} < {lo}" + (f" OR {c} > {hi})" if hi is not None else ")"))
     for t, c, lo, hi in RANGES]
)

TYPE_VIOLATIONS_SQL = _union_sql(
    [_select(t, c, f"length({c}) > {limit}") for t, c, limit in LENGTHS]
)

ROW_RULE_VIOLATIONS_SQL = _union_sql([
    _select("reconciliation_runs", "period_start_after_end", "period_start_date > period_end_date"),
    _select("reconciliation_results", "result_without_side",
            "internal_transaction_id IS NULL AND external_transaction_id IS NULL"),
    _select("reconciliation_results", "resolved_before_open", "break_resolved_date < break_open_date"),
])

FOREIGN_KEY_VIOLATIONS_SQL = _union_sql([
    _select(child, col, f"{col} IS NOT NULL AND {col} NOT IN "
                        f"(SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)")
    for child, col, parent, pcol in FOREIGN_KEYS
])


def _key_group_sql(table: str, cols: tuple[str, ...]) -> str:
    value = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS key_name, {value} AS key_value, "
            f"count(*) AS row_count FROM {table} WHERE {not_null} GROUP BY {', '.join(cols)} "
            f"HAVING count(*) > 1")


KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [_key_group_sql(t, (primary_key(t),)) for t in TABLE_NAMES] + [_key_group_sql(t, c) for t, c in UNIQUE_KEYS]
)
