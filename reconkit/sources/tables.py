"""Typed scans of the reconciliation tables and the statement-line version rule."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reconkit.sources.schemas import LOOKUP_SCHEMAS, SCHEMAS, TABLE_NAMES


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def load_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table with its declared schema (no inference, pushdown-friendly)."""
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(path)


def load_lookup(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan the business calendar or the FX rates."""
    return spark.read.schema(LOOKUP_SCHEMAS[name]).format(fmt).load(table_path(data_dir, name, fmt))


class Tables:
    """Lazily loaded bundle of the nine tables found in one folder.

    Each table is scanned on first use with its declared schema; nothing is
    read or cached eagerly, so unused tables cost nothing.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet",
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = load_table(self.spark, name, table_path(self.data_dir, name, self.fmt), self.fmt)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A bundle with some tables swapped for other DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.data_dir, self.fmt, merged)

    def names(self) -> Iterable[str]:
        return TABLE_NAMES


def load_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Tables:
    return Tables(spark, data_dir, fmt)


# Columns ranking versions of one statement line, most significant first.
STATEMENT_VERSION_COLUMNS = (
    "created_at", "amount", "external_reference", "matching_reference", "statement_reference",
    "transaction_type", "direction", "currency_code", "value_date", "booking_date",
    "counterparty", "statement_source", "account_id",
)


def statement_version_order(columns: Iterable[str] = STATEMENT_VERSION_COLUMNS) -> list[Column]:
    """Order that puts the governing version of a statement line first, by those of ``columns`` that rank versions.

    A provider may re-send a line under the same id; the latest load wins, then
    the greatest amount, then the greatest raw reference. The remaining columns
    only break full ties, so the choice never depends on partitioning.
    """
    return [F.col(c).desc_nulls_last() for c in STATEMENT_VERSION_COLUMNS if c in columns]


def latest_statement_lines(external: DataFrame, *columns: str) -> DataFrame:
    """One row per ``external_transaction_id``: its governing version.

    With ``columns``, only these and the ones that decide between versions are
    read; without, all are.

    Expressed as ``row_number() ... = 1`` so Spark plans a window group limit:
    each map task keeps only its best version per id before the shuffle, and
    the output stays hash-partitioned by id for the joins that follow.
    """
    if columns:
        needed = dict.fromkeys(["external_transaction_id", *STATEMENT_VERSION_COLUMNS[:3], *columns])
        external = external.select(*needed)
    w = Window.partitionBy("external_transaction_id").orderBy(*statement_version_order(external.columns))
    return (
        external.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )
