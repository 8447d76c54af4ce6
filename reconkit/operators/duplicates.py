"""Duplicate bookings and duplicate statement lines.

A duplicate group is two or more rows whose key fields are identical (NULLs
group together). Counting groups (for the control figures) is a partial
(map-side) aggregate; member id lists are built only for rows of groups that
survive the ``count > 1`` filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconkit.functions.columns import id_list
from reconkit.sources.tables import latest_statement_lines

INTERNAL_DUPLICATE_KEY = (
    "fund_id", "account_id", "transaction_reference", "matching_reference", "transaction_type",
    "direction", "currency_code", "amount", "settlement_date",
)

EXTERNAL_DUPLICATE_KEY = (
    "account_id", "external_reference", "matching_reference", "statement_reference",
    "transaction_type", "direction", "currency_code", "amount", "value_date",
)


def _groups(df: DataFrame, key: tuple[str, ...], id_col: str, ids_name: str, sort_col: str) -> DataFrame:
    """Groups of two or more rows with their size and sorted member ids.

    Sizes are partial aggregates. Only members of groups that repeat reach
    ``collect_list``, so single rows are never gathered.
    """
    repeated = (
        df.groupBy(*[F.col(c).alias(f"_k_{c}") for c in key]).agg(F.count(F.lit(1)).alias("_size"))
        .where(F.col("_size") > 1).drop("_size")
    )
    members = df.select(*key, id_col).join(
        repeated, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in key], "left_semi")
    return (
        members.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("duplicate_count"), F.collect_list(id_col).alias("_ids"))
        .withColumn(ids_name, id_list(F.col("_ids")))
        .drop("_ids")
        .orderBy(F.col("duplicate_count").desc(), F.col(sort_col).asc_nulls_first(), ids_name)
    )


def duplicate_internal_groups(internal: DataFrame, key: tuple[str, ...] = INTERNAL_DUPLICATE_KEY) -> DataFrame:
    """Ledger bookings recorded more than once, with group size and member ids."""
    return _groups(internal, key, "internal_transaction_id", "internal_transaction_ids",
                   "transaction_reference")


def duplicate_external_groups(external: DataFrame, key: tuple[str, ...] = EXTERNAL_DUPLICATE_KEY,
                              deduplicate_versions: bool = True) -> DataFrame:
    """Statement lines listed more than once under different ids.

    Re-deliveries of one line (same id) are first reduced to one version, so
    they never form a group.
    """
    lines = latest_statement_lines(external, *key) if deduplicate_versions else external
    return _groups(lines, key, "external_transaction_id", "external_transaction_ids",
                   "external_reference")


def duplicate_group_count(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Number of duplicate groups (not members), as one row with ``n``."""
    return (
        df.groupBy(*key).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("n"))
    )
