"""Schema constraints as data-quality operators.

Parquet tables enforce no NOT NULL, key, foreign-key, CHECK or length rule, so
each rule family is an operator returning the offending rows as
``(table_name, rule, row_key)``. Every rule becomes an element of an array of
failed rule names, which is exploded (only offending rows produce output) and
de-duplicated, so a table is scanned once per family, and once in all for
:func:`all_violations`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconkit.functions.columns import any_rule_fails, failed_rules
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
from reconkit.sources.tables import Tables

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]


def row_key(table: str) -> Column:
    """The row's first column as text (ids as plain decimals)."""
    return F.col(primary_key(table)).cast("string")


def _flagged(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """Rows failing any of ``rules`` (name, violation predicate), one row per failure."""
    if not rules:
        return df.sparkSession.createDataFrame([], "table_name string, rule string, row_key string")
    return df.where(any_rule_fails(rules)).select(
        F.lit(table).alias("table_name"), F.explode(failed_rules(rules)).alias("rule"), row_key(table).alias("row_key"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).distinct()


def null_rules(table: str) -> list[tuple[str, Column]]:
    return [(c, F.col(c).isNull()) for c in required_columns(table)]


def domain_rules(table: str) -> list[tuple[str, Column]]:
    return [(c, ~F.col(c).isin(*values)) for tn, c, values in DOMAINS if tn == table]


def range_rules(table: str) -> list[tuple[str, Column]]:
    rules = []
    for tn, c, low, high in RANGES:
        if tn != table:
            continue
        pred = F.col(c) < low
        if high is not None:
            pred = pred | (F.col(c) > high)
        rules.append((c, pred))
    return rules


def length_rules(table: str) -> list[tuple[str, Column]]:
    return [(c, F.length(c) > limit) for tn, c, limit in LENGTHS if tn == table]


def row_rules(table: str) -> list[tuple[str, Column]]:
    if table == "reconciliation_runs":
        return [("period_start_after_end", F.col("period_start_date") > F.col("period_end_date"))]
    if table == "reconciliation_results":
        return [
            ("result_without_side",
             F.col("internal_transaction_id").isNull() & F.col("external_transaction_id").isNull()),
            ("resolved_before_open", F.col("break_resolved_date") < F.col("break_open_date")),
        ]
    return []


def _family(t: Tables, rules_of, tables=TABLE_NAMES) -> DataFrame:
    parts = [_flagged(t[name], name, rules_of(name)) for name in tables if rules_of(name)]
    return _union(parts)


def null_violations(t: Tables) -> DataFrame:
    """NULLs in required columns (an empty string is not NULL)."""
    return _family(t, null_rules)


def domain_violations(t: Tables) -> DataFrame:
    """Values outside the enumerated vocabularies, case-sensitive; NULL passes."""
    return _family(t, domain_rules)


def range_violations(t: Tables) -> DataFrame:
    """Decimal places outside 0..6 and negative amounts; NULL passes."""
    return _family(t, range_rules)


def row_rule_violations(t: Tables) -> DataFrame:
    """Inverted run periods, results with neither side, breaks resolved before opening."""
    return _family(t, row_rules)


def type_violations(t: Tables) -> DataFrame:
    """Text longer than its declared length, counted in characters."""
    return _family(t, length_rules)


def key_violations(t: Tables) -> DataFrame:
    """Primary and unique key values held by two or more rows."""
    parts = []
    keys = [(name, (primary_key(name),)) for name in TABLE_NAMES] + list(UNIQUE_KEYS)
    for table, cols in keys:
        df = t[table]
        not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        value = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
        parts.append(
            df.where(not_null)
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(cols)).alias("key_name"),
                value.alias("key_value"),
                "row_count",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def foreign_key_violations(t: Tables) -> DataFrame:
    """Rows whose non-NULL reference names no parent row (13 relationships)."""
    parts = []
    for child, col, parent, parent_col in FOREIGN_KEYS:
        c = t[child]
        p = t[parent].select(F.col(parent_col).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
        parts.append(
            c.where(F.col(col).isNotNull())
            .join(p, c[col] == p["_parent_key"], "left_anti")
            .select(F.lit(child).alias("table_name"), F.lit(col).alias("rule"), row_key(child).alias("row_key"))
        )
    return _union(parts)


ROW_LEVEL_FAMILIES = (
    ("null", null_rules),
    ("domain", domain_rules),
    ("range", range_rules),
    ("row", row_rules),
    ("length", length_rules),
)


def table_violations(t: Tables, name: str) -> DataFrame:
    """Every row-level violation of one table from a single scan; rules named ``family:column``."""
    rules = [(f"{family}:{rule}", pred) for family, rules_of in ROW_LEVEL_FAMILIES for rule, pred in rules_of(name)]
    return _flagged(t[name], name, rules)


def all_violations(t: Tables) -> DataFrame:
    """Every (table, rule, key) violation: one scan per table for the row-level
    families plus one anti-join per foreign key."""
    row_level = [table_violations(t, name) for name in TABLE_NAMES]
    fk = foreign_key_violations(t).withColumn("rule", F.concat(F.lit("foreign_key:"), F.col("rule")))
    return _union(row_level + [fk])

