"""Sharding: contiguous runs of text groups, cut so that the largest shard is as small as possible.

Documents with equal texts belong to one group and stay together. Groups are
ordered by a hash of their text; a block of neighbouring groups is the atom
that is never cut. There are at most ``BLOCKS`` atoms however large the corpus
is, so their sizes fit on the driver, where a binary search finds the smallest
capacity that lets a greedy pass fill the wanted number of shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reconkit.llm.staging import staged

BLOCKS = 1 << 16
ROW_BYTES = 16
"""Bytes counted for a document besides its text."""
SLOT_BLOCKS = 1024


def _reach(ends: np.ndarray, start: int, capacity: int) -> int:
    """How many atoms fit before a cut if a shard begins after the first ``start``."""
    used = ends[start - 1] if start else 0
    return int(np.searchsorted(ends, used + capacity, "right"))


def _fits(ends: np.ndarray, capacity: int, shards: int) -> bool:
    at = 0
    for _ in range(shards):
        at = _reach(ends, at, capacity)
        if at == len(ends):
            return True
    return False


def minimax_cuts(sizes: np.ndarray, shards: int) -> tuple[int, np.ndarray]:
    """The smallest feasible capacity, and the number of atoms before each inner cut.

    Within that capacity each cut aims at an equal share of what is left for the
    shards that are left. Atoms larger than such a share fill a shard alone and
    don't count for the others. No shard is empty if there are enough atoms.
    """
    if not len(sizes):
        return 0, np.zeros(shards - 1, int)
    ends = np.cumsum(sizes.astype(np.int64))
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _fits(ends, middle, shards) else (middle + 1, high)
    total, starts = int(ends[-1]), np.concatenate([[0], ends])
    earliest, after = [], total
    for _ in range(shards - 1):
        at = int(np.searchsorted(starts, after - low, "left"))
        earliest.append(at)
        after = int(starts[at])
    large, share = np.zeros(len(sizes), bool), total / shards
    while (sizes > share).sum() > large.sum():
        large = sizes > share
        share = sizes[~large].sum() / (shards - large.sum())
    cuts, at = [], 0
    for shards_left, least in zip(range(shards, 1, -1), reversed(earliest), strict=True):
        alone = large[at:]
        aim = starts[at] + sizes[at:][~alone].sum() / max(1, shards_left - alone.sum())
        ideal = int(np.abs(starts - aim).argmin())
        most = max(len(sizes) - shards_left + 1, least, at)
        at = min(max(ideal, least, at + 1), most, _reach(ends, at, low))
        cuts.append(at)
    return low, np.array(cuts)


def _block(text: Column) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(BLOCKS)).cast("int")


def _size(text: Column) -> Column:
    return (F.octet_length(F.coalesce(text, F.lit(""))) + ROW_BYTES).cast("long")


def _with_shard(df: DataFrame, sizes: DataFrame, shards: int, block: Column) -> DataFrame:
    """``df`` with the ``shard`` of each row's ``block``; ``sizes`` has ``__block`` and ``__size`` of all rows."""
    atoms = sizes.groupBy("__block").agg(F.sum("__size").alias("size")).toPandas().sort_values("__block")
    _, cuts = minimax_cuts(atoms["size"].to_numpy(), shards)
    atoms["__shard"] = np.searchsorted(cuts, np.arange(len(atoms)), "right").astype("int32")
    where = df.sparkSession.createDataFrame(pa.table({
        "__block": pa.array(atoms["__block"], pa.int32()), "__shard": pa.array(atoms["__shard"], pa.int32())}))
    placed = df.withColumn("__block", block).join(F.broadcast(where), "__block").drop("__block")
    return placed.drop("shard").withColumnRenamed("__shard", "shard")


def assign_shards(docs: DataFrame, shards: int, text: str = "text") -> DataFrame:
    """``docs`` with one more column, ``shard`` (replaced if there is one); null texts count as empty."""
    sizes = docs.select(_block(F.col(text)).alias("__block"), _size(F.col(text)).alias("__size"))
    return _with_shard(docs, sizes, shards, _block(F.col(text)))


def shard_documents(docs: DataFrame, shards: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` as its key, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Null texts count as empty. Repeated rows and null keys have a slot each;
    slots run from 0 without gaps in each shard. An empty table gives no rows.
    One group larger than an equal share fills a shard alone.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    slim = staged(docs.select(
        F.col(key).alias("_key"), _size(F.col(text)).alias("__size"), F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        _block(F.col(text)).alias("_of"), F.pmod(F.xxhash64(F.col(key)), F.lit(SLOT_BLOCKS)).cast("int").alias("_slots")), "shard-sizes")
    placed = _with_shard(slim, slim.withColumnRenamed("_of", "__block"), shards, F.col("_of"))
    counts = placed.groupBy("shard", "_slots").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_slots").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_slots", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    order = Window.partitionBy("shard", "_slots").orderBy("_key", "text_crc32", "__size")
    return (placed.withColumn("_row", F.row_number().over(order))
            .join(starts, ["shard", "_slots"])
            .select(F.col("_key").alias(key), F.col("__size").alias("size"), "text_crc32", "shard",
                    (F.col("_start") + F.col("_row") - 1).alias("slot")))
