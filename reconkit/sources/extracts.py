"""CSV report extracts: writing them, reading them back and conforming their columns.

Extracts are written the Spark way: one folder per extract, one headed part
file per partition, rows globally sorted (part files in key order). No extract
is funnelled through a single task or the driver.

CSV conventions: header line, NULL as an empty field, an empty string as ``""``,
ISO dates, decimals as stored (two places), fields with commas, quotes or line
breaks quoted with doubled quotes, and no white space trimmed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from reconkit.functions.columns import strip_ws

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
}

# A control character that never appears in data, so that on reading an empty
# field is NULL while a quoted empty string stays an empty string.
_NULL_SENTINEL = "\u0001"

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
    "mode": "PERMISSIVE",
}


def export_report(df: DataFrame, path: str, order: list[Column | str]) -> None:
    """Write ``df`` as a headed CSV extract at ``path``, sorted by ``order``, replacing any earlier one."""
    df.orderBy(*order).write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an extract written by :func:`export_report` back with its declared schema, exactly."""
    try:
        return (
            spark.read.schema(schema).options(**_READ_OPTIONS).option("nullValue", _NULL_SENTINEL).csv(path)
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _header(spark: SparkSession, path: str) -> list[str] | None:
    """Column names of an extract's header line; None when the extract is missing or empty."""
    try:
        head = (
            spark.read.options(**_READ_OPTIONS).option("header", "false")
            .option("ignoreLeadingWhiteSpace", "true").option("ignoreTrailingWhiteSpace", "true")
            .csv(path).limit(1).collect()
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    if not head:
        return None
    return [c if c is not None else "" for c in head[0]]


def conform_columns(names: list[str], aliases: dict[str, list[str]]) -> dict[int, str]:
    """Map header positions to canonical names, ignoring case and surrounding white space.

    ``aliases`` lists, per canonical name, the accepted header spellings in
    preference order. The canonical name is accepted too: where it is listed, or
    first if it isn't. The first of them that is present wins; a canonical name
    with no header is simply absent.
    """
    normalized = [n.strip().lower() for n in names]
    mapping: dict[int, str] = {}
    for canonical, alts in aliases.items():
        for alt in alts if canonical in alts else [canonical, *alts]:
            key = alt.strip().lower()
            if key in normalized:
                pos = normalized.index(key)
                if pos not in mapping:
                    mapping[pos] = canonical
                    break
    return mapping


def read_report_csv(spark: SparkSession, path: str, columns: list[str],
                    aliases: dict[str, list[str]] | None = None) -> DataFrame:
    """Read a report extract as text into canonical columns.

    Headers match canonical names ignoring case and surrounding white space;
    every cell is stripped of surrounding white space and an empty cell is
    NULL. A missing or empty extract gives no rows and no error. Canonical
    columns without a header come out as NULL.
    """
    aliases = {c: (aliases or {}).get(c, []) for c in columns}
    out_schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    names = _header(spark, path)
    if names is None:
        return spark.createDataFrame([], out_schema)
    raw_schema = T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(len(names))])
    raw = (
        spark.read.schema(raw_schema).options(**_READ_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "true").option("ignoreTrailingWhiteSpace", "true")
        .csv(path)
    )
    mapping = {canonical: f"_c{pos}" for pos, canonical in conform_columns(names, aliases).items()}
    cells = []
    for c in columns:
        if c in mapping:
            v = strip_ws(F.col(mapping[c]))
            cells.append(F.when(v == "", F.lit(None)).otherwise(v).alias(c))
        else:
            cells.append(F.lit(None).cast("string").alias(c))
    return raw.select(*cells)


def merge_report_csv(spark: SparkSession, paths: dict[str, str], columns: list[str], aliases: dict[str, list[str]],
                     source: str) -> tuple[DataFrame, DataFrame]:
    """Extracts that may head their columns differently as one table, and an inventory of them.

    ``paths`` names each extract; that name is the column ``source``. Each is
    conformed by its own header. Missing and empty extracts add no rows.
    """
    frames = {name: read_report_csv(spark, path, columns, aliases) for name, path in paths.items()}
    merged = reduce(DataFrame.unionByName, [df.withColumn(source, F.lit(name)) for name, df in frames.items()])
    return merged, dataset_inventory(spark, frames)


def dataset_inventory(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """``file_name``, ``row_count`` and ``is_empty`` for each named dataset (one count per dataset)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("file_name"), "row_count")
        for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("is_empty", F.col("row_count") == 0)
