"""Mixing sources to target weights by weighted fair queueing.

Each source offers its documents in a shuffled order, again and again up to
``MAX_PASSES`` times. An offer's virtual finish time is the number of words its
source has given by then, divided by the source's target. Sorted by that time
over all sources, the offers are taken until the total budget is used up, so
every source advances at the speed of its weight.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reconkit.llm.ordering import take_in_order
from reconkit.llm.staging import staged

MAX_PASSES = 3
SHUFFLE_BLOCKS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def share_targets(totals: list[int], weights: list[float], budget: float, most: float = MAX_PASSES) -> list[float]:
    """Split ``budget`` by weight; no target exceeds ``most`` times its source, the rest goes to the others."""
    targets, open_, left = [0.0] * len(totals), [i for i, n in enumerate(totals) if n > 0], float(budget)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * totals[i]]
        if not full:
            for i in open_:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = float(most * totals[i])
            left -= targets[i]
        open_ = [i for i in open_ if i not in full]
    return targets


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), share: float = 1.0,
                seed: int = 17, text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """How many words the mix takes of each document: one row per row of ``docs``.

    Sources weigh ``weights`` in turn, in code point order with the null source
    last, and share ``share`` of all words. Columns: the key, ``source``,
    ``size`` (words; null texts have none), ``source_size``, ``target`` and
    ``taken``. Documents are taken whole, but for the one on which the budget
    ends, so a source gives its target to within a document or so.
    Repeated rows count on their own; texts without words are never taken.
    Sources are few (names of corpora): their totals are handled on the driver.
    """
    spark = docs.sparkSession
    shuffled = F.xxhash64(F.lit(seed), F.col(key))
    slim = staged(docs.select(
        F.col(key).alias("_key"), F.col(source).alias("_source"),
        F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        shuffled.alias("_order"), F.pmod(F.shiftright(shuffled, 40), F.lit(SHUFFLE_BLOCKS)).alias("_block")), "mix-sizes")

    totals = sorted(((r["_source"], r["n"]) for r in slim.groupBy("_source").agg(F.sum("size").alias("n")).collect()),
                    key=lambda r: (r[0] is None, r[0] or ""))
    budget = int(share * sum(n for _, n in totals))
    targets = share_targets([n for _, n in totals], [weights[i % len(weights)] for i in range(len(totals))], budget)
    plan = spark.createDataFrame(pa.table({
        "_name": pa.array([name for name, _ in totals], pa.string()), "source_size": pa.array([n for _, n in totals], pa.int64()),
        "target": pa.array(targets, pa.float64())}))

    sums = slim.groupBy("_source", "_block").agg(F.sum("size").alias("_n"))
    before = Window.partitionBy("_source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("_source").alias("_s"), F.col("_block").alias("_b"),
                         F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    order = Window.partitionBy("_source", "_block").orderBy("_order", "_key", "size")
    queued = (slim.withColumn("_row", F.row_number().over(order))
              .withColumn("_sum", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .join(starts, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_block") == F.col("_b")))
              .withColumn("_end", F.col("_start") + F.col("_sum"))
              .join(F.broadcast(plan), F.col("_source").eqNullSafe(F.col("_name")))
              .select("_key", "_source", "size", "source_size", "target", "_block", "_row", "_end"))

    # The queue alone decides: a source without a target has no words to offer.
    offers = (queued.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1))))
              .withColumn("_finish", F.coalesce((F.col("_end") + F.col("_pass") * F.col("source_size")) / F.nullif("target", F.lit(0.0)), F.lit(0.0)))
              .withColumn("_words", F.col("size")))
    by_time = ["_finish", "_source", "_pass", "_block", "_row"]
    line = take_in_order(offers, by_time, "_words", budget)
    return (line.groupBy("_source", "_block", "_row", "_key", "size", "source_size", "target")
            .agg(F.sum("_words").alias("taken"))
            .select(F.col("_key").alias(key), F.col("_source").alias(source), "size", "source_size", "target", "taken"))


def repeat_documents(docs: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mixed corpus: whole rows of ``docs``, each as often as ``mix`` takes its words, to the nearest whole number."""
    times = mix.where("2 * taken >= size and taken > 0").select(
        F.col(key).alias("__key"), F.round(F.col("taken") / F.col("size")).cast("int").alias("__times"))
    return (docs.join(times, F.col(key) == F.col("__key")).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__times"))))
            .select(docs.columns))
