"""Removing every passage that occurs elsewhere, by sorting suffixes.

Of each passage-long window of a text, the 50-byte string with the smallest
hash is an anchor. Equal windows have the same anchor at the same place, so only
anchors that occur repeatedly can lie in repeated passages. Anchors whose whole
surroundings are equal are settled by that. All others are sorted by the text
that follows and by the reversed text before them; neighbours in these two
orders tell which windows around an anchor occur around another one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconkit.llm import textkit
from reconkit.llm.exact_dedup import FINGERPRINT_BITS, repeated_fingerprints
from reconkit.llm.staging import key_filter, may_contain, staged
from reconkit.llm.suffix_sort import deep_shallow_order, neighbour_prefixes

PASSAGE = 200
GRAM = 50
BEFORE = PASSAGE - GRAM
"""Bytes before an anchor that a passage holding it can reach."""
SORTED_TOGETHER = 20_000
"""Surroundings of one anchor string that a task sorts; more are compared window by window across tasks."""
MAX_FILTER_BITS_LOG2 = 28
"""An anchor filter takes 32 MB at most; beyond that it lets more anchors through, but drops none."""

_SLICE = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)


class Anchors(NamedTuple):
    text: np.ndarray
    """Text number in the block."""
    at: np.ndarray
    """Place in the block's bytes."""
    gram: np.ndarray
    before: np.ndarray
    """Bytes of surroundings before the anchor, and from it on."""
    after: np.ndarray
    around: np.ndarray
    """Hash of the surroundings and of how the anchor lies in them."""


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest hash in each run of ``width``, the first of equal ones."""
    best = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach * 2 <= width:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    if reach < width:
        best = np.minimum(best[:reach - width], best[width - reach:])
    return (best & _PLACE).astype(np.int64)


def find_anchors(block: textkit.Block) -> Anchors:
    hasher = textkit.SpanHasher(block.data)
    places = np.arange(max(0, len(block.data) - GRAM + 1))
    grams = hasher(places, places + GRAM)
    ends = np.repeat(block.offsets[1:], np.diff(block.offsets))
    found = []
    for base in range(0, len(block.data) - PASSAGE + 1, _SLICE):
        best = _smallest(grams[base:base + _SLICE + BEFORE], BEFORE + 1) + base
        starts = np.arange(base, base + len(best))
        best = best[starts + PASSAGE <= ends[starts]]
        found.append(best[np.diff(best, prepend=-1) > 0])
    at = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]))
    text = np.searchsorted(block.offsets, at, "right") - 1
    before = np.minimum(at - block.offsets[text], BEFORE)
    after = np.minimum(block.offsets[text + 1] - at, PASSAGE)
    around = textkit.mix(hasher(at - before, at + after) + (before * (PASSAGE + 1) + after).astype(np.uint64))
    return Anchors(text, at, grams[at], before, after, around)


def _prints(batch: pa.RecordBatch) -> np.ndarray:
    grams = [find_anchors(block).gram for block in textkit.blocks(batch.column(0))]
    return (np.concatenate([*grams, np.zeros(0, np.uint64)]) >> np.uint64(64 - FINGERPRINT_BITS)).astype(np.int64)


def _bit_map(prints: DataFrame, log2: int) -> np.ndarray:
    """Bits of the prints' leading ``log2`` bits, from pieces of 4 KB that Spark's bitmap functions build."""
    slot = F.shiftright("print", FINGERPRINT_BITS - log2) + 1  # the bitmap functions count from 1
    pieces = prints.groupBy(F.bitmap_bucket_number(slot).alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    out = np.zeros((1 << log2) // 8, np.uint8)
    for r in pieces:
        out[(r["piece"] - 1) * 4096:][:4096] |= np.frombuffer(r["bits"], np.uint8)[:len(out)]
    return out


def _among(bits: np.ndarray, log2: int, grams: np.ndarray) -> np.ndarray:
    slot = (grams >> np.uint64(64 - log2)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0


def _candidates(bits: np.ndarray, log2: int):
    """Anchors of repeated strings: where they are, and hashes of the string and its surroundings.

    In periodic text the same surroundings come again and again; such a run is
    one row from its first place (``at``) to its last (``until``).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in textkit.blocks(batch.column(2)):
                a = find_anchors(block)
                keep = np.flatnonzero(_among(bits, log2, a.gram))
                again = (np.diff(a.text[keep]) == 0) & (np.diff(a.around[keep]) == 0) & (np.diff(a.at[keep]) <= PASSAGE)
                first = np.flatnonzero(np.append(True, ~again)[:len(keep)])
                times = np.diff(np.append(first, len(keep)))
                last, keep = keep[first + times - 1], keep[first]
                text = a.text[keep]
                rows = pa.array(block.first + text)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(rows), batch.column(1).take(rows), pa.array(a.at[keep] - block.offsets[text]),
                    pa.array(a.at[last] - block.offsets[text]), pa.array(times), pa.array(a.gram[keep].view(np.int64)), pa.array(a.around[keep].view(np.int64)),
                    pa.array(a.before[keep]), pa.array(a.after[keep])],
                    ["_key", "_same", "at", "until", "times", "gram", "around", "before", "after"])
    return run


def _surroundings(bits: np.ndarray, log2: int):
    """The bytes around the anchors that the filter lets through, once per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in textkit.blocks(batch.column(0)):
                a = find_anchors(block)
                keep = np.flatnonzero(_among(bits, log2, a.gram))
                keep = keep[np.unique(a.around[keep], return_index=True)[1]]
                body = block.data.tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(a.gram[keep].view(np.int64)), pa.array(a.around[keep].view(np.int64)), pa.array(a.before[keep]),
                    pa.array([body[p - b:p + c] for p, b, c in zip(a.at[keep], a.before[keep], a.after[keep], strict=True)],
                             pa.binary())], ["gram", "around", "before", "body"])
    return run


def repeated_windows(before: list[bytes], after: list[bytes]) -> np.ndarray:
    """Which windows around each anchor occur around another: a row per anchor, a column per byte count before it.

    ``before`` holds the reversed bytes before each anchor, ``after`` those from it on.
    """
    ranks = []
    for texts in (before, after):
        order = deep_shallow_order(texts)
        ranks.append((order, neighbour_prefixes(texts, order)))
    sizes = np.array([[len(b), len(a)] for b, a in zip(before, after, strict=True)])
    out = np.zeros((len(before), BEFORE + 1), bool)
    classes = np.zeros((2, len(before)), np.int64)
    for x in range(BEFORE + 1):
        for side, depth in enumerate((x, PASSAGE - x)):
            order, shared = ranks[side]
            classes[side, order] = np.cumsum(shared < depth)
        rows = np.flatnonzero((sizes[:, 0] >= x) & (sizes[:, 1] >= PASSAGE - x))
        _, which, times = np.unique(classes[0, rows] * (len(before) + 1) + classes[1, rows], return_inverse=True, return_counts=True)
        out[rows, x] = times[which] > 1
    return out


def _runs(windows: np.ndarray) -> list[dict[str, int]]:
    """Repeated spans around an anchor, relative to it."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], windows.view(np.int8), [0]])))
    return [{"start": -int(b - 1), "stop": PASSAGE - int(a)} for a, b in zip(edges[::2], edges[1::2], strict=True)]


_SPANS = "array<struct<start:int,stop:int>>"
_SPANS_ARROW = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def _sort_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans for surroundings that come ordered by anchor string; whole groups are sorted together."""
    def solve(rows: pa.Table) -> pa.RecordBatch:
        bodies, cut = rows["body"].to_pylist(), rows["before"].to_pylist()
        found = repeated_windows([b[:n][::-1] for b, n in zip(bodies, cut, strict=True)],
                                 [b[n:] for b, n in zip(bodies, cut, strict=True)])
        return pa.RecordBatch.from_arrays([rows["gram"].combine_chunks(), rows["around"].combine_chunks(),
                                           pa.array([_runs(x) for x in found], _SPANS_ARROW)], ["gram", "around", "spans"])

    held: pa.Table | None = None
    for batch in batches:
        if not len(batch):
            continue
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        grams = held["gram"].to_numpy()
        last = int(np.searchsorted(grams, grams[-1]))
        if last:
            yield solve(held.slice(0, last))
            held = held.slice(last)
    if held is not None:
        yield solve(held)


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window around an anchor as two hashes."""
    for batch in batches:
        for gram, around, before, body in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            data = np.frombuffer(body, np.uint8)
            starts = np.arange(max(0, min(before, len(data) - PASSAGE) + 1))
            one, two = (textkit.SpanHasher(d)(starts, starts + PASSAGE).view(np.int64) for d in (data, data ^ np.uint8(0x5A)))
            n = len(starts)
            yield pa.RecordBatch.from_arrays([pa.array([gram] * n, pa.int64()), pa.array([around] * n, pa.int64()),
                                              pa.array(starts - before), pa.array(one), pa.array(two)],
                                             ["gram", "around", "start", "one", "two"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed, runs = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
            body, at, kept, n = (text.as_py() or "").encode(), 0, [], 0
            end = -1
            for span in sorted(spans, key=lambda s: s["start"]):
                n += span["start"] > end
                if span["start"] > at:
                    kept.append(body[at:span["start"]])
                at = end = max(at, span["stop"])
            kept = b"".join([*kept, body[at:]])
            texts.append(kept)
            removed.append(len(body) - len(kept))
            runs.append(n)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary()), pa.array(removed, pa.int64()),
                                          pa.array(runs, pa.int64())], ["_key", "kept", "n_removed", "n_spans"])


def remove_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id",
                             sorted_together: int = SORTED_TOGETHER) -> DataFrame:
    """Every row of ``docs`` as its key, ``kept`` (bytes), ``n_removed`` (bytes) and ``n_spans``.

    A byte goes if any 200-byte string over it also starts anywhere else in the
    corpus, in the same text too; all are judged on the input. What is left of a
    text may cut a character in two, hence bytes. Null texts are empty; rows that
    repeat a text of 200 bytes lose it in every copy. An empty table gives no rows.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("_key"), F.xxhash64(F.col(text)).alias("_same"), F.col(text).alias("_text"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length(F.col(text))), F.lit(0))).first()[0]
    anchors = 1 + 2 * size // BEFORE
    log2 = min(MAX_FILTER_BITS_LOG2, max(18, (4 * anchors).bit_length()))
    context = docs.sparkSession.sparkContext

    repeated = repeated_fingerprints(texts.select("_text"), anchors, _prints)
    bits = context.broadcast(_bit_map(repeated, log2))
    places = staged(texts.mapInArrow(lambda b: _candidates(bits.value, log2)(b),
                                     f"_key {kind}, _same long, at long, until long, times long, gram long, around long, before long, after long"), "anchors")
    kinds = staged(places.groupBy("gram", "around", "before", "after").agg(F.sum("times").alias("n")), "surroundings")
    whole = kinds.where(f"n > 1 and before + after >= {PASSAGE}").select(
        "gram", "around", F.array(F.struct((-F.col("before")).cast("int").alias("start"), F.col("after").cast("int").alias("stop")))
        .alias("spans"))

    groups = staged(kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), "varied-anchors")
    varied = context.broadcast(_bit_map(groups.select(
        F.shiftrightunsigned("gram", 64 - FINGERPRINT_BITS).alias("print")), log2))
    around = staged(texts.select("_text").mapInArrow(lambda b: _surroundings(varied.value, log2)(b),
                                                     "gram long, around long, before long, body binary")
                    .dropDuplicates(["gram", "around"]).join(groups, "gram"), "surrounding-bytes")
    fields = ["gram", "around", "before", "body"]
    small = (around.where(F.col("kinds") <= sorted_together).select(fields).repartition("gram").sortWithinPartitions("gram")
             .mapInArrow(_sort_groups, f"gram long, around long, spans {_SPANS}"))
    windows = around.where(F.col("kinds") > sorted_together).select(fields).mapInArrow(
        _single_windows, "gram long, around long, start long, one long, two long")
    again = windows.groupBy("gram", "start", "one", "two").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    large = windows.join(again, ["gram", "start", "one", "two"]).groupBy("gram", "around").agg(F.collect_list(F.struct(
        F.col("start").cast("int").alias("start"), (F.col("start") + PASSAGE).cast("int").alias("stop"))).alias("spans"))
    spans = staged(whole.unionByName(small.where("size(spans) > 0")).unionByName(large), "repeated-spans")
    removed = staged(places.join(spans, ["gram", "around"]).select(
        "_key", "_same", F.explode(F.transform("spans", lambda s: F.struct(
            (F.col("at") + s["start"]).alias("start"), (F.col("until") + s["stop"]).alias("stop")))).alias("span"))
        .groupBy("_key", "_same").agg(F.collect_list("span").alias("spans")), "removed-spans")

    marked = may_contain(texts, key_filter(removed, "_same"), F.col("_same"), "_in")
    cut = (marked.where("_in").drop("_in")
           .join(removed.withColumnsRenamed({"_key": "_k", "_same": "_s"}),
                 F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_same") == F.col("_s")), "left")
           .select("_key", "_text", F.coalesce("spans", F.array().cast(removed.schema["spans"].dataType)).alias("spans"))
           .mapInArrow(_remove, f"_key {kind}, kept binary, n_removed long, n_spans long"))
    zero = F.lit(0).cast("long")
    rest = marked.where("not _in").select("_key", F.encode(F.coalesce("_text", F.lit("")), "UTF-8").alias("kept"),
                                          zero.alias("n_removed"), zero.alias("n_spans"))
    return cut.unionByName(rest).withColumnRenamed("_key", key)
