"""Intermediate tables in the session's shared folder, and a bounded key filter.

A staged table cuts lineage and survives the loss of an executor, because it
lies in the folder that ``spark.checkpoint.dir`` names. A returned DataFrame may
still read staged tables, so they stay until ``release_staged`` is called.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reconkit.session import checkpoint_dir, remove_own_folder, unique_suffix

_staged: list[str] = []

BATCH_BYTES = 4 << 20
"""Bytes of an Arrow batch; a longer text is a batch of its own."""

FILTER_BITS_LOG2 = 23
"""Size of a key filter: 2**23 bits, as 131,072 words of 64 bits."""


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it read back."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{unique_suffix()}"
    _staged.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Have the session send rows to Python in batches of about ``BATCH_BYTES``.

    By number of rows alone, a batch of long texts takes many times that in the
    executor and again in its Python worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def release_staged(spark: SparkSession) -> None:
    """Remove every staged table this process made; call it once results are written."""
    while _staged:
        remove_own_folder(spark, _staged.pop())


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(1 << FILTER_BITS_LOG2))


def _bit(slot: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(slot, F.lit(64)).cast("int"))


def key_filter(keys: DataFrame, key: str) -> DataFrame:
    """A bit map of the hashed keys: at most 131,072 rows ``(__word, __bits)``, whatever the input.

    It may let other keys through but never drops one, so whoever uses it still
    compares the keys. The size bound is what makes it safe to broadcast.
    """
    slot = _slot(F.col(key))
    return keys.groupBy(F.shiftright(slot, 6).alias("__word")).agg(F.bit_or(_bit(slot)).alias("__bits"))


def may_contain(df: DataFrame, bits: DataFrame, key: Column, flag: str) -> DataFrame:
    """Add ``flag``: false only where ``key`` is certainly not among the filter's keys."""
    slot = _slot(key)
    return (df.withColumn("__word", F.shiftright(slot, 6))
            .join(F.broadcast(bits), "__word", "left")
            .withColumn(flag, F.coalesce(F.col("__bits").bitwiseAND(_bit(slot)) != 0, F.lit(False)))
            .drop("__word", "__bits"))


def without_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` isn't in ``keys``; only rows that the filter can't clear are shuffled."""
    marked = may_contain(df, key_filter(keys, key), F.col(key), "__suspect")
    clear = marked.where(~F.col("__suspect"))
    return clear.unionByName(marked.where("__suspect").join(keys.select(key), key, "left_anti")).select(df.columns)
