"""Quality selection by importance resampling over hashed n-grams.

Two generative models share one set of hash buckets: the target model counts
the n-grams of texts labelled as good, the raw model those of all texts. A
document's weight is the likelihood ratio of the two. Adding Gumbel noise and
keeping the largest sums draws documents without replacement by weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconkit.llm import textkit
from reconkit.llm.ordering import take_in_order

BUCKETS_LOG2 = 16
MAX_TARGET = 20_000
"""Labelled texts that the target model is fitted on at most, chosen by a hash of their key."""
EVIDENCE = 50.0
"""A document counts as this many n-grams, so that long texts don't win or lose by length alone."""
SMOOTHING = 1.0

_CLASSES = np.full(256, 3, np.uint8)
_CLASSES[textkit.ALPHANUMERIC] = 1
_CLASSES[~textkit.NOT_SPACE] = 0


def ngrams(block: textkit.Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's unigrams and bigrams, and each one's text number.

    Tokens are runs of letters and digits, upper case told from lower, and runs
    of punctuation.
    """
    kinds = _CLASSES[block.data]
    change = np.ones(len(kinds) + 1, bool)
    change[1:-1] = kinds[1:] != kinds[:-1]
    change[block.offsets] = True
    cuts = np.flatnonzero(change)
    inside = kinds[cuts[:-1]] > 0 if len(kinds) else np.zeros(0, bool)
    starts, ends = cuts[:-1][inside], cuts[1:][inside]
    hashes = textkit.SpanHasher(block.data)(starts, ends)
    text = np.searchsorted(block.offsets, starts, "right") - 1
    pairs = text[1:] == text[:-1]
    double = textkit.mix(hashes[:-1] * np.uint64(3) + hashes[1:])[pairs]
    return np.concatenate([hashes, double]), np.concatenate([text, text[1:][pairs]])


def _count(log2: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << log2), np.int64)
        for batch in batches:
            good = batch.column(1).to_numpy(zero_copy_only=False)
            for block in textkit.blocks(batch.column(0)):
                hashes, text = ngrams(block)
                bucket = (hashes >> np.uint64(64 - log2)).astype(np.int64)
                counts[1] += np.bincount(bucket, minlength=1 << log2)
                counts[0] += np.bincount(bucket[good[block.first + text]], minlength=1 << log2)
        used = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])],
                                         ["bucket", "target", "raw"])
    return run


def _weigh(ratios: np.ndarray, log2: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = [np.zeros(0)]
            for block in textkit.blocks(batch.column(1)):
                hashes, text = ngrams(block)
                size = len(block.offsets) - 1
                total = np.bincount(text, ratios[(hashes >> np.uint64(64 - log2)).astype(np.int64)], size)
                means.append(total / np.maximum(np.bincount(text, minlength=size), 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(means) * EVIDENCE)], ["_key", "weight"])
    return run


def resample(docs: DataFrame, good: DataFrame, share: float, seed: int = 11, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Draw ``share`` of the rows of ``docs`` towards the texts whose keys are in ``good``.

    Columns: the key, ``weight`` (log importance), ``draw`` (weight plus Gumbel
    noise from the key and ``seed``, so reruns agree) and ``kept``. ``good`` is a
    set of labelled keys. Null and empty texts have weight 0. Repeated rows are
    drawn alike and each counts. An empty table gives no rows.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.count()
    log2 = BUCKETS_LOG2
    keys = (good.select(F.col(key).alias("_good")).where(F.col("_good").isNotNull()).distinct()
            .orderBy(F.xxhash64("_good"), "_good").limit(MAX_TARGET))
    marked = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(
        F.broadcast(keys), F.col("_key") == F.col("_good"), "left").select("_text", F.col("_good").isNotNull().alias("_in"))
    counted = (marked.mapInArrow(_count(log2), "bucket long, target long, raw long")
               .groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).toPandas())
    counts = np.full((2, 1 << log2), SMOOTHING)
    counts[:, counted["bucket"].to_numpy(np.int64)] += counted[["target", "raw"]].to_numpy(float).T
    likely = np.log(counts / counts.sum(axis=1, keepdims=True))
    ratios = spark.sparkContext.broadcast(likely[0] - likely[1])
    weighed = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(
        lambda batches: _weigh(ratios.value, log2)(batches), f"_key {kind}, weight double")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_key"), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    drawn = weighed.withColumn("draw", F.col("weight") - F.log(-F.log(uniform))).withColumns(
        {"_down": -F.col("draw"), "_one": F.lit(1).cast("long")})
    taken = take_in_order(drawn, ["_down", "_key"], "_one", round(share * rows))
    return taken.select(F.col("_key").alias(key), "weight", "draw", (F.col("_one") > 0).alias("kept"))
