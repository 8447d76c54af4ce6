"""MinHash near-dedup: banded signatures, exact verification, connected components.

Documents with the same shingle set form one node. Each band of a node's
signature puts it in a bucket; members of a bucket are compared with the
bucket's smallest node first. Where that leaves a bucket in several components,
they are compared with its most typical node. What is still apart then is joined
on the rarest shingles of each set, of which similar sets share one, so no link is
missed that the bands can see and no bucket is expanded into all its pairs.
Signatures drop hopeless pairs and full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconkit.llm import textkit
from reconkit.llm.components import connected_components
from reconkit.llm.staging import bound_batches, key_filter, may_contain, staged

BANDS, ROWS = 24, 4
"""At a similarity of 0.8, all 24 bands of 4 minima differ for about 3 pairs in a million."""
HASHES = BANDS * ROWS

_rng = np.random.default_rng(7)
_SLOPES = _rng.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def _sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block: its first row, all texts' sorted distinct shingles, and where each text's begin."""
    for block in textkit.blocks(column):
        hashes, at = textkit.shingles(*textkit.word_hashes(block, textkit.NOT_SPACE), words)
        sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
        yield block.first, np.concatenate([*sets, np.zeros(0, np.uint64)]), np.cumsum([0, *map(len, sets)])


def _set_id(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One 64-bit number per set, the same whatever the order."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(textkit.mix(shingles ^ np.uint64(0x5BF0)))])
    return textkit.mix(sums[at[1:]] - sums[at[:-1]] + np.diff(at).astype(np.uint64)).view(np.int64)


def minhash(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Minima of the universal hashes ``slope * x + shift`` for each set, a row per set; empty sets give zeros."""
    full = np.flatnonzero(np.diff(at))
    out = np.zeros((len(at) - 1, HASHES), np.uint32)
    if len(full):
        x = (shingles >> np.uint64(32)).astype(np.uint32)
        for i in range(HASHES):
            out[full, i] = np.minimum.reduceat(x * _SLOPES[i] + _SHIFTS[i], at[:-1][full])
    return out


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, at in _sets(batch.column(1), words):
                signature = minhash(shingles, at)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(at) - 1), pa.array(np.diff(at)), pa.array(_set_id(shingles, at)),
                    pa.array([row.tobytes() for row in signature], pa.binary())], ["_key", "n", "node", "signature"])
    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, shingles, at in _sets(batch.column(0), words):
                yield pa.RecordBatch.from_arrays([
                    pa.array(_set_id(shingles, at)),
                    pa.array([shingles[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())],
                    ["node", "shingles"])
    return run


def _similar_signatures(least: float):
    """Keep pairs whose signatures agree in at least ``least`` of the minima."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (textkit.text_buffers(batch.column(i))[0].view(np.uint32).reshape(-1, HASHES) for i in (2, 3))
            yield batch.select(["a", "b"]).filter(pa.array((left == right).mean(axis=1) >= least))
    return run


def _similar_sets(percent: int):
    """Keep pairs with ``100 * intersection >= percent * union`` over their full sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


SLOTS_LOG2 = 24
"""Slots in which shingles are counted, up to 255 each: 16 MB in pieces of 64 KB."""
_PIECE = 1 << 16


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOTS_LOG2)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each slot is used, for used slots only."""
    for batch in batches:
        slots, times = np.unique(_slots(textkit.text_buffers(batch.column(0))[0].view(np.uint64)), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(times)], ["slot", "n"])


def _pack(table: pa.Table) -> pa.Table:
    """The slots of a piece, ``_PIECE`` at most, as one row of bytes."""
    slots, counts = table["slot"].to_numpy(), np.zeros(_PIECE, np.uint8)
    counts[slots % _PIECE] = np.minimum(table["n"].to_numpy(), 255)
    return pa.table({"piece": pa.array(slots[:1] // _PIECE), "counts": pa.array([counts.tobytes()], pa.binary())})


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """Uses of each slot over all ``sets``, added up by Spark before they are packed."""
    used = sets.select("shingles").mapInArrow(_count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    counts = np.zeros(1 << SLOTS_LOG2, np.uint8)
    for r in used.groupBy(F.shiftright("slot", 16)).applyInArrow(_pack, "piece long, counts binary").collect():
        counts[r["piece"] * _PIECE:][:_PIECE] = np.frombuffer(r["counts"], np.uint8)
    return counts


def _rarest(counts: np.ndarray, percent: int):
    """The shingles that a set must share one of with any similar set, rarest first, with their places from 1 on.

    ``own`` is the number of the set's shingles that no other set has.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[] for _ in range(5)]
            for node, shingles in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                shingles = np.frombuffer(shingles.as_buffer(), np.uint64)
                times = counts[_slots(shingles)]
                size = len(shingles)
                first = np.lexsort((shingles, times))[:size - -(-percent * size // 100) + 1]
                own = int((times == 1).sum())
                for column, values in zip(columns, (np.full(len(first), node), np.full(len(first), size), np.full(len(first), own),
                                                    np.arange(1, len(first) + 1), shingles[first].view(np.int64)), strict=True):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*c, np.zeros(0, np.int64)])) for c in columns],
                                             ["b", "size", "own", "at", "shingle"])
    return run


def _attach(pairs: DataFrame, nodes: DataFrame, value: str) -> DataFrame:
    """Pairs ``(a, b)`` with the nodes' ``value`` as ``x`` and ``y``."""
    side = lambda node, name: nodes.select(F.col("node").alias(node), F.col(value).alias(name))
    return pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").select("a", "b", "x", "y")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row of ``docs``: ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Two
    texts are linked if their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` in 100 or more; ``component_id`` is the smallest
    key that links reach. A text of fewer words has one shingle over them all;
    null and empty texts have none and stay alone. Repeated rows share a
    component. An empty table gives no rows.
    """
    bound_batches(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    rows = staged(texts.mapInArrow(_signatures(words), f"_key {kind}, n long, node long, signature binary"), "signatures")
    nodes = staged(rows.where("n > 0").groupBy("node", "n", "signature").agg(F.min("_key").alias("_least")), "shingle-sets")
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    members = nodes.select("node", "signature", band.alias("_band")).select(
        "node", F.xxhash64("_band", F.expr(f"substring(signature, _band * {4 * ROWS} + 1, {4 * ROWS})")).alias("bucket"))
    buckets = staged(members.groupBy("bucket").agg(F.min("node").alias("a"), F.count(F.lit(1)).alias("n"))
                     .where("n > 1"), "buckets")
    filled = staged(members.join(buckets, "bucket").select("bucket", "a", "n", F.col("node").alias("b")), "bucket-members")

    def sets_of(wanted: DataFrame) -> DataFrame:
        """Full shingle sets of at least the nodes in ``wanted``."""
        keys = may_contain(nodes, key_filter(wanted, "node"), F.col("node"), "_in").where("_in").select("_least")
        chosen = may_contain(texts, key_filter(keys, "_least"), F.col("_key"), "_in").where("_in")
        return chosen.select("_text").mapInArrow(_full_sets(words), "node long, shingles binary").dropDuplicates(["node"])

    def linked(pairs: DataFrame) -> DataFrame:
        least = percent / 100 - 5 * (percent / 100 * (1 - percent / 100) / HASHES) ** 0.5
        likely = staged(_attach(pairs, nodes, "signature").mapInArrow(_similar_signatures(least), "a long, b long"), "likely-pairs")
        sets = staged(sets_of(likely.select(F.explode(F.array("a", "b")).alias("node"))), "full-sets")
        return staged(_attach(likely, sets, "shingles").mapInArrow(_similar_sets(percent), "a long, b long"), "links")

    def divided(found: DataFrame) -> DataFrame:
        """Members ``b`` of buckets that lie in several components ``c``."""
        members = filled.where("n > 2").join(found.withColumnRenamed("node", "b"), "b", "left").select(
            "bucket", "b", F.coalesce("component", "b").alias("c"))
        split = members.groupBy("bucket").agg(F.min("c").alias("least"), F.max("c").alias("most")).where("least <> most")
        return staged(members.join(split.select("bucket"), "bucket"), "divided-buckets")

    tried = staged(filled.where("a <> b").select("a", "b").distinct(), "tried-pairs")
    links = linked(tried)
    found = connected_components(links)
    open_ = divided(found)
    if not open_.isEmpty():
        sets = staged(sets_of(open_.select(F.col("b").alias("node"))), "open-sets")
        common = docs.sparkSession.sparkContext.broadcast(shingle_counts(sets))
        rarest = staged(sets.mapInArrow(lambda batches: _rarest(common.value, percent)(batches),
                                        "b long, size long, own long, at long, shingle long"), "rarest-shingles")
        common.destroy()

        sized = open_.join(rarest.where("at = 1").select("b", "own"), "b")
        typical = staged(sized.groupBy("bucket").agg(F.min(F.struct("own", "b", "c")).alias("t")), "typical-nodes")
        central = staged(sized.join(typical, "bucket").where("c <> t.c")
                         .select(F.least("b", "t.b").alias("a"), F.greatest("b", "t.b").alias("b")).distinct()
                         .join(tried, ["a", "b"], "left_anti"), "central-pairs")
        links = links.unionByName(linked(central))
        found = connected_components(links)

        placed = staged(rarest.join(found.withColumnRenamed("node", "b"), "b", "left").select(
            "b", F.coalesce("component", "b").alias("c"), "size", "at", "shingle"), "placed-shingles")
        # Sets whose first common shingle is here share at most what follows it in either.
        possible = f"{100 + percent} * (1 + least(size - at, _size - _at)) >= {percent} * (size + _size)"
        rest = staged(placed.join(placed.withColumnsRenamed({"b": "_b", "c": "_c", "size": "_size", "at": "_at"}), "shingle")
                      .where(f"c <> _c and b < _b and {possible}").select(F.col("b").alias("a"), F.col("_b").alias("b")).distinct()
                      .join(tried.unionByName(central), ["a", "b"], "left_anti"), "remaining-pairs")
        found = connected_components(links.unionByName(linked(rest)))

    labels = nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "_least")
    least = labels.groupBy("component").agg(F.min("_least").alias("component_id"))
    named = staged(labels.join(least, "component").select("node", "component_id"), "component-names")
    component = F.when(F.col("n") > 0, F.coalesce("component_id", "_key")).otherwise(F.col("_key"))
    return (rows.select("_key", "n", "node").join(named, "node", "left")
            .select(F.col("_key").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(component == F.col("_key"), F.lit(True)).alias("kept")))
