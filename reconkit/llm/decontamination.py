"""Benchmark decontamination: a prefix-filtered join of item windows with document words.

A document contains a window only if it contains all the window's words, so its
rarest word is a necessary prefix. Windows are indexed by that word; each of its
occurrences in a document fixes where the window would have to lie, and the
words there are compared.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconkit.llm import textkit
from reconkit.llm.staging import bound_batches, staged

WINDOW = 13
PIECE_WORDS = 1_000
"""Windows that start in one piece of an item; a longer item is indexed in several pieces."""
PART_BYTES = 4 << 20
"""About how many bytes of the benchmark are searched for in one scan; a larger one takes several."""

_SPLIT = bytes(int(textkit.LOWER[b]) if textkit.ALPHANUMERIC[b] else 32 for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words: ASCII letters and digits, and all other characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_SPLIT).split()


def _pieces(size: int):
    """Items as pieces of lower-cased words that overlap by a window less a word, so every window is in one piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, pieces = [], []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = split_words(text)
                for at in range(0, max(1, len(words) - size + 1) if words else 0, PIECE_WORDS):
                    names.append(name)
                    pieces.append(b" ".join(words[at:at + PIECE_WORDS + size - 1]))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(pieces, pa.binary())], ["item", "words"])
    return run


def _count(vocabulary: frozenset[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(w for w in split_words(text.as_py()) if w in vocabulary)
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                         ["word", "n"])
    return run


def window_index(items: list[tuple[str, list[bytes]]], counts: dict[bytes, int], size: int) -> dict:
    """Rarest word of each window -> (its place in the window, the window's words, the items that hold it)."""
    holders: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for name, words in items:
        for i in range(max(1, len(words) - size + 1) if words else 0):
            holders[tuple(words[i:i + size])].add(name)
    index = defaultdict(list)
    for window, names in holders.items():
        place = min(range(len(window)), key=lambda i: (counts.get(window[i], 0), window[i], i))
        index[window[place]].append((place, list(window), names))
    return dict(index)


def find_windows(words: list[bytes], index: dict) -> tuple[np.ndarray, set[str]]:
    """Which of the words lie inside an indexed window, and the items such windows come from."""
    hit, found = np.zeros(len(words), bool), set()
    for at, word in enumerate(words):
        for place, window, names in index.get(word, ()):
            start = at - place
            if start >= 0 and words[start:start + len(window)] == window:
                hit[start:start + len(window)] = True
                found |= names
    return hit, found


def _search(index: dict):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hits, items = [], [], []
            for text in batch.column(1):
                words = split_words(text.as_py())
                hit, found = find_windows(words, index)
                sizes.append(len(words))
                hits.append([np.packbits(hit).tobytes()] if found else [])
                items.append(sorted(found))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(hits, pa.list_(pa.binary())),
                pa.array(items, pa.list_(pa.string()))], ["_key", "_same", "n_words", "hits", "items"])
    return run


def _hit_count(maps: list[bytes]) -> int:
    """Words that are hit in any of a text's bit maps."""
    return int(np.unpackbits(np.bitwise_or.reduce([np.frombuffer(x, np.uint8) for x in maps])).sum()) if maps else 0


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hits = [_hit_count(x) for x in batch.column(2).to_pylist()]
        names = [sorted(set(x)) for x in batch.column(3).to_pylist()]
        digest = [hashlib.sha256(",".join(x).encode()).hexdigest() for x in names]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(1), pa.array(hits, pa.int64()), pa.array([len(x) for x in names], pa.int64()),
            pa.array(digest, pa.string())], ["_key", "n_words", "n_hit", "n_items", "items_sha256"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text",
                   key: str = "doc_id", item_key: str = "item_id", item_text: str = "text",
                   part_bytes: int = PART_BYTES) -> DataFrame:
    """How much of every row of ``docs`` occurs in ``benchmark``.

    A window is ``window`` consecutive words of an item; an item of fewer words,
    but not none, is one window. Columns: the key, ``n_words``, ``n_hit`` (words
    inside any occurrence of a window), ``n_items``, ``items_sha256`` (of the
    sorted, comma-joined item ids) and ``contaminated``: at least one word in
    twenty is hit. Null texts have no words; null items ids are named "null".
    About ``part_bytes`` of the benchmark are searched for at a time, each time in
    all documents, so neither the driver nor a task ever holds more of it.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.xxhash64(F.col(text)).alias("_same"))
    items = benchmark.select(F.coalesce(F.col(item_key).cast("string"), F.lit("null")), F.col(item_text))
    pieces = staged(items.mapInArrow(_pieces(window), "item string, words binary").distinct(), "benchmark-pieces")
    size = pieces.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    found = None
    for part in range(parts):
        own = [(r["item"], bytes(r["words"]).split()) for r in
               pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part).collect()]
        vocabulary = frozenset(w for _, words in own for w in words)
        counts = {bytes(r["word"]): r["n"] for r in
                  texts.select("_text").mapInArrow(_count(vocabulary), "word binary, n long")
                  .groupBy("word").agg(F.sum("n").alias("n")).collect()}
        shared = spark.sparkContext.broadcast(window_index(own, counts, window))
        hits = texts.mapInArrow(lambda batches, shared=shared: _search(shared.value)(batches),
                                f"_key {kind}, _same long, n_words long, hits array<binary>, items array<string>")
        # Written even for a single part: else each task would need a second Python worker for the totals.
        hits = staged(hits, "benchmark-hits")
        shared.unpersist()
        if found is None:
            found = hits
        else:
            more = hits.where("size(items) > 0").dropDuplicates(["_key", "_same"]).select(
                F.col("_key").alias("_k"), F.col("_same").alias("_s"), F.col("hits").alias("_hits"), F.col("items").alias("_items"))
            found = (found.join(more, F.col("_key").eqNullSafe(F.col("_k")) & F.col("_same").eqNullSafe(F.col("_s")), "left")
                     .select("_key", "_same", "n_words", *[F.when(F.col(f"_{c}").isNull(), F.col(c)).otherwise(F.concat(c, f"_{c}")).alias(c)
                                                           for c in ("hits", "items")]))
    totals = found.select("_key", "n_words", "hits", "items").mapInArrow(
        _totals, f"_key {kind}, n_words long, n_hit long, n_items long, items_sha256 string")
    return totals.withColumnRenamed("_key", key).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
