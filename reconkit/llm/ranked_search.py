"""Ranked lexical search by a dual-tree walk over items and documents.

Items and documents each form a hierarchy whose nodes hold, per term, the
largest value below them: an item node the terms' weights, a document node the
terms' saturated counts. The product of two nodes bounds every score between
their items and documents. Where it is below the weakest k-th score of the
node's items, the whole batch of pairs is skipped; all others are scored in
exact whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reconkit.llm import textkit
from reconkit.llm.decontamination import split_words
from reconkit.llm.staging import bound_batches, staged

VOCABULARY_BYTES = 8 << 20
"""Bytes of item texts searched for in one scan of the documents, and held by each task; more items take several."""
TREE_TERMS = 20_000
"""Terms of the items of one tree; an item with more is a tree of its own."""
LEAF_ITEMS, LEAF_DOCS, FANOUT = 8, 64, 8
_LAST_KEY = np.iinfo(np.int64).max
"""Stands for a null key."""


class Vocabulary(NamedTuple):
    hashes: np.ndarray
    """Ascending hashes of the words."""
    marks: np.ndarray
    """For each word: length, first and last eight bytes."""


def _marks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Length, first and last eight bytes of words: with the hash, enough to tell words apart."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))
    sizes = ends - starts
    short = np.uint64(64) - np.minimum(sizes, 8).astype(np.uint64) * np.uint64(8)
    return np.stack([sizes.astype(np.uint64), eight[starts] << short, eight[np.maximum(starts, ends - 8)] << short], axis=1)


def _words(block: textkit.Block) -> tuple[np.ndarray, np.ndarray, textkit.Words, np.ndarray]:
    words, folded = textkit.find_words(block, textkit.ALPHANUMERIC), textkit.LOWER[block.data]
    return textkit.SpanHasher(folded)(words.starts, words.ends), folded, words, words.offsets


def vocabulary(words: list[bytes]) -> tuple[Vocabulary, list[bytes]]:
    """The distinct ``words`` in a searchable order, and that order."""
    joined = pa.array([b" ".join(words)], pa.binary())
    data, offsets = textkit.text_buffers(joined)
    hashes, folded, found, _ = _words(textkit.Block(0, data, offsets))
    order = np.argsort(hashes, kind="stable")
    return Vocabulary(hashes[order], _marks(folded, found.starts[order], found.ends[order])), [words[i] for i in order]


def pieces(column: pa.Array, limit: int = 4 * textkit.BLOCK_BYTES) -> Iterator[tuple[np.ndarray, textkit.Block]]:
    """Blocks of texts with their row numbers; a text above ``limit`` bytes comes in slices cut between words."""
    for block in textkit.blocks(column):
        size = len(block.data)
        if size <= limit or len(block.offsets) > 2:
            yield block.first + np.arange(len(block.offsets) - 1), block
            continue
        start = 0
        while start < size:
            end = min(start + limit, size)
            while end < size and textkit.ALPHANUMERIC[block.data[end - 1]]:
                gap = np.flatnonzero(~textkit.ALPHANUMERIC[block.data[end:end + limit]])
                end = end + int(gap[0]) + 1 if len(gap) else min(end + limit, size)
            yield np.array([block.first]), textkit.Block(block.first, block.data[start:end], np.array([0, end - start]))
            start = end


def _term_counts(words: Vocabulary):
    """For every text: its number of words, and how often it holds each word of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(words.hashes) + 1
        for batch in batches:
            sizes, cells, times = np.zeros(len(batch), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for rows, block in pieces(batch.column(1)):
                hashes, folded, found, offsets = _words(block)
                np.add.at(sizes, rows, np.diff(offsets))
                at = np.minimum(np.searchsorted(words.hashes, hashes), width - 2)
                hit = np.flatnonzero(words.hashes[at] == hashes) if width > 1 else np.zeros(0, np.int64)
                hit = hit[(_marks(folded, found.starts[hit], found.ends[hit]) == words.marks[at[hit]]).all(axis=1)]
                row = rows[np.searchsorted(offsets, hit, "right") - 1]
                cell, n = np.unique(row * width + at[hit], return_counts=True)
                cells.append(cell)
                times.append(n)
            cell, place = np.unique(np.concatenate(cells), return_inverse=True)
            n = np.bincount(place, np.concatenate(times), len(cell)).astype(np.int64)
            ends = pa.array(np.searchsorted(cell, np.arange(len(batch) + 1) * width).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.ListArray.from_arrays(ends, pa.array((cell % width).astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(n))], ["_key", "n", "terms", "times"])
    return run


def _texts_with_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, int] = {}
    for batch in batches:
        for term, n in zip(*np.unique(batch.column(0).flatten().to_numpy(), return_counts=True), strict=True):
            total[term] = total.get(term, 0) + int(n)
    yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array(total.values(), pa.int64())], ["term", "n"])


class ItemNode(NamedTuple):
    items: np.ndarray
    """Numbers of the items below."""
    terms: np.ndarray
    """Their terms, as columns of the tree."""
    weights: np.ndarray
    """Largest weight of each term below; in a leaf, a row of weights for each item."""
    children: list


class ItemTree(NamedTuple):
    columns: np.ndarray
    """Numbers of the tree's terms in the vocabulary."""
    weights: np.ndarray
    root: ItemNode


def _leaf(items: list[tuple[int, np.ndarray]], weights: np.ndarray) -> ItemNode:
    terms = np.unique(np.concatenate([t for _, t in items]))
    rows = np.stack([np.where(np.isin(terms, t), weights[terms], 0) for _, t in items])
    return ItemNode(np.array([i for i, _ in items]), terms, rows, [])


def item_trees(items: list[tuple[int, np.ndarray]], weights: np.ndarray, spread: np.ndarray) -> list[ItemTree]:
    """Trees over items (number, terms); items that share rare terms, by their ``spread``, lie close to each other."""
    ordered = sorted(((i, t[np.lexsort((t, spread[t]))]) for i, t in items if len(t)), key=lambda x: (spread[x[1][:4]].tolist(), x[1][:4].tolist(), x[0]))
    groups: list[list] = []
    held = 0
    for item in ordered:
        if not groups or held + len(item[1]) > TREE_TERMS:
            groups.append([])
            held = 0
        groups[-1].append(item)
        held += len(item[1])
    trees = []
    for group in groups:
        columns = np.unique(np.concatenate([t for _, t in group]))
        local = [(i, np.searchsorted(columns, t)) for i, t in group]
        nodes = [_leaf(local[at:at + LEAF_ITEMS], weights[columns]) for at in range(0, len(local), LEAF_ITEMS)]
        while len(nodes) > 1:
            parents = []
            for at in range(0, len(nodes), FANOUT):
                below = nodes[at:at + FANOUT]
                terms = np.unique(np.concatenate([n.terms for n in below]))
                parents.append(ItemNode(np.concatenate([n.items for n in below]), terms, weights[columns][terms], below))
            nodes = parents
        trees.append(ItemTree(columns, weights[columns], nodes[0]))
    return trees


class Best:
    """The ``k`` highest scores of each item so far; of equal scores, those of the smallest keys."""

    def __init__(self, items: int, k: int) -> None:
        self.k = k
        self.scores = [np.zeros(0, np.int64)] * items
        self.keys = [np.zeros(0, np.int64)] * items
        self.least = np.ones(items, np.int64)
        """Scores that a document needs to enter."""

    def add(self, item: int, scores: np.ndarray, keys: np.ndarray) -> None:
        enter = scores >= self.least[item]
        if enter.any():
            scores, keys = np.append(self.scores[item], scores[enter]), np.append(self.keys[item], keys[enter])
            first = np.lexsort((keys, -scores))[:self.k]
            self.scores[item], self.keys[item] = scores[first], keys[first]
            if len(first) == self.k:
                self.least[item] = self.scores[item][-1]


class Documents:
    """A tree over a batch of documents; each level holds the largest count value per term of its nodes."""

    def __init__(self, keys: np.ndarray, owner: np.ndarray, columns: np.ndarray, values: np.ndarray, weights: np.ndarray) -> None:
        """``values`` of documents ``owner`` (ascending, every one present) in ``columns``; those of one rarest term lie together."""
        rarest = columns[np.lexsort((-weights[columns], owner))[np.searchsorted(owner, np.arange(len(keys)))]]
        order = np.argsort(rarest, kind="stable")
        place = np.argsort(order)[owner]
        by_place = np.argsort(place, kind="stable")
        self.keys, self.width = keys[order], len(weights)
        self.place, self.columns, self.values = place[by_place], columns[by_place], values[by_place]
        leaves = np.zeros((-(-len(keys) // LEAF_DOCS), self.width), np.int64)
        np.maximum.at(leaves, (place // LEAF_DOCS, columns), values)
        self.levels = [leaves]
        while len(self.levels[-1]) > 1:
            self.levels.append(np.maximum.reduceat(self.levels[-1], np.arange(0, len(self.levels[-1]), FANOUT)))

    def leaf(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and the full matrix of values of a leaf's documents."""
        first, end = np.searchsorted(self.place, (number * LEAF_DOCS, (number + 1) * LEAF_DOCS))
        keys = self.keys[number * LEAF_DOCS:(number + 1) * LEAF_DOCS]
        matrix = np.zeros((len(keys), self.width), np.int64)
        matrix[self.place[first:end] - number * LEAF_DOCS, self.columns[first:end]] = self.values[first:end]
        return keys, matrix


def search(root: ItemNode, docs: Documents, best: Best) -> int:
    """Add the batch's documents to ``best``; returns how many pairs of leaves were scored."""
    scored = 0

    def visit(level: int, number: int, items: list[ItemNode]) -> None:
        nonlocal scored
        most, alive = docs.levels[level][number], []
        while items:
            node = items.pop()
            peaks = node.weights if node.children else node.weights.max(axis=0)
            if int(peaks @ most[node.terms]) < best.least[node.items].min():
                continue
            if level == 0 and node.children:
                items.extend(node.children)
            else:
                alive.append(node)
        if not alive:
            return
        if level:
            below = [n for node in alive for n in node.children or [node]]
            for child in range(number * FANOUT, min((number + 1) * FANOUT, len(docs.levels[level - 1]))):
                visit(level - 1, child, list(below))
            return
        keys, matrix = docs.leaf(number)
        for node in alive:
            scored += 1
            for item, scores in zip(node.items, node.weights @ matrix[:, node.terms].T, strict=True):
                best.add(item, scores, keys)

    visit(len(docs.levels) - 1, 0, [root])
    return scored


def _ranked(trees: list[ItemTree], items: int, k: int, texts: int, words: int, terms: int):
    """Each task's best documents of every item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(items, k)
        for batch in batches:
            keys = batch.column("_key").cast(pa.int64()).fill_null(_LAST_KEY).to_numpy()
            times, term = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("times", "terms"))
            owner = np.repeat(np.arange(len(batch)), np.diff(batch.column("terms").offsets.to_numpy()))
            # Whole numbers of any size: the product can exceed 64 bits in a very large corpus.
            length = np.array([50 + 50 * n * texts // words for n in batch.column("n").to_pylist()], np.int64)
            values = 1_000_000_000 * times // (1000 * times + 20 * length[owner])
            for tree in trees:
                column = np.full(terms, -1)
                column[tree.columns] = np.arange(len(tree.columns))
                own = column[term] >= 0
                if own.any():
                    present, numbered = np.unique(owner[own], return_inverse=True)
                    search(tree.root, Documents(keys[present], numbered, column[term[own]], values[own], tree.weights), best)
        found = [(np.full(len(s), i), s, d) for i, (s, d) in enumerate(zip(best.scores, best.keys, strict=True)) if len(s)]
        if found:
            item, score, key = map(np.concatenate, zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(score), pa.array(key, mask=key == _LAST_KEY)],
                                             ["_item", "score", "_key"])
    return run


def _parts(items: DataFrame) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Items with their distinct words, in parts of about ``VOCABULARY_BYTES``; rows of one item stay together."""
    part: list[tuple[object, set[bytes]]] = []
    size = 0
    for row in items.orderBy("_item").toLocalIterator():
        words = set(split_words(row["_text"]))
        if part and part[-1][0] == row["_item"]:
            part[-1][1].update(words)
        else:
            if size > VOCABULARY_BYTES:
                yield [(i, sorted(w)) for i, w in part]
                part, size = [], 0
            part.append((row["_item"], words))
        size += sum(map(len, words))
    yield [(i, sorted(w)) for i, w in part]


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50, text: str = "text", key: str = "doc_id", item_key: str = "item_id",
                   item_text: str = "text") -> DataFrame:
    """The ``k`` rows of ``docs`` that score highest for each item: item key, ``rank`` (from 1), key and ``score``.

    Terms are runs of ASCII letters, digits and all other characters beyond
    ASCII, with A-Z lower-cased. Rare terms weigh more, and a term's count in a
    document saturates, later in long documents. Equal scores rank by key,
    which is a whole number; null keys come last. Documents that share no term
    with an item aren't listed for it, so null and empty texts never are. Items
    without terms give no rows; rows that share an item key are one item with
    the terms of all. Repeated documents are each ranked.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    kind, item_kind = docs.schema[key].dataType.simpleString(), items.schema[item_key].dataType
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    found = None
    for part in _parts(items.select(F.col(item_key).alias("_item"), F.col(item_text).alias("_text"))):
        words, order = vocabulary(sorted({w for _, own in part for w in own}))
        numbers = {w: i for i, w in enumerate(order)}
        counted = staged(texts.mapInArrow(_term_counts(words), f"_key {kind}, n long, terms array<int>, times array<long>"), "term-counts")
        size = counted.agg(F.count_if(F.col("n") > 0).alias("texts"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
        spread = np.zeros(len(order), np.int64)
        for r in counted.select("terms").mapInArrow(_texts_with_term, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
            spread[r["term"]] = r["n"]
        weights = np.array([math.floor(1000 * math.log((2 * size["texts"] + 2) / (2 * n + 1))) for n in spread.tolist()], np.int64)
        trees = item_trees([(i, np.array([numbers[w] for w in own], np.int64)) for i, (_, own) in enumerate(part)], weights, spread)
        shared = spark.sparkContext.broadcast((trees, len(part), k, size["texts"], size["words"], len(order)))
        ranked = counted.where("size(terms) > 0").mapInArrow(lambda batches, shared=shared: _ranked(*shared.value)(batches),
                                                             "_item int, score long, _key long")
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(part)],
                                      f"_item int, _name {item_kind.simpleString()}")
        first = Window.partitionBy("_item").orderBy(F.col("score").desc(), F.col("_key").asc_nulls_last())
        top = staged(ranked.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k), "ranked-documents")
        shared.destroy()
        # No more names than the part has items.
        own = top.join(F.broadcast(names), "_item").select(
            F.col("_name").alias(item_key), "rank", F.col("_key").cast(docs.schema[key].dataType).alias(key), "score")
        found = own if found is None else found.unionByName(own)
    return found
