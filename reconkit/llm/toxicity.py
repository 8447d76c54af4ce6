"""Toxicity by nearest labelled examples under exact TF-IDF cosine.

Every word of the labelled examples is a term. Its weight is its TF-IDF, with
document frequencies from the whole corpus, times a factor that is larger for
words which toxic examples use more often than clean ones. Examples lie in an
inverted index whose postings are cut into blocks with the largest weight of
each. A query first adds up the words that can add most for each posting; the
blocks' largest weights bound what its other words can add, and only examples that can still be
among the nearest are completed. The nearest vote by distance, and isotonic
regression on the examples turns votes into probabilities.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconkit.llm.decontamination import split_words
from reconkit.llm.staging import bound_batches, staged

MAX_EXAMPLES = 2_500
"""Labelled rows that the index holds at most, chosen by a hash of their key."""
CHANCE_ASSOCIATION = 10.0
"""Log-likelihood ratio that a word may reach by chance; only what exceeds it raises the word's weight."""
LEAST_FACTOR = 0.1
"""Factor of words without association, where the most associated word has 1 more."""
NEIGHBOURS = 15
BLOCK = 64
FIRST_SHARE = 0.3
"""Share of a query's postings that is read first: words that can add much and are rare."""
_TIE = 1e-12
"""Cosines that differ by less are equal."""
REMEMBERED = 10_000
"""Scores that a worker keeps for copies of a text."""


class Index(NamedTuple):
    """Postings are ordered by term and example; a cell holds those of one term in one block of examples."""

    terms: dict[bytes, int]
    factors: np.ndarray
    """What a term's frequency in a text is multiplied by."""
    starts: np.ndarray
    """Number of each term's first cell; the next term's ends them."""
    blocks: np.ndarray
    """Block of each cell."""
    peaks: np.ndarray
    """Largest weight in each cell."""
    tops: np.ndarray
    """Largest weight of each term."""
    firsts: np.ndarray
    """Number of each cell's first posting; the next cell's ends them."""
    places: np.ndarray
    """Example of each posting."""
    weights: np.ndarray
    """Weight of each posting."""
    begins: np.ndarray
    """Where each example's vector begins in ``held`` and ``own``; the next one's begin ends it."""
    held: np.ndarray
    """Terms of the examples, one example after the other."""
    own: np.ndarray
    """Their weights."""
    keys: list
    """Key of each example."""
    toxic: np.ndarray
    """1 for toxic examples, else 0."""
    query: np.ndarray
    """A zero for each term; holds the weights of a query while it runs."""


def vector(terms: np.ndarray, counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Weights of a text's terms, scaled to length 1."""
    weights = (1 + np.log(counts)) * factors[terms]
    return weights / (np.linalg.norm(weights) or 1.0)


def build_index(terms: dict[bytes, int], factors: np.ndarray, examples: list[tuple[object, bool, np.ndarray, np.ndarray]]) -> Index:
    """An index of ``examples``: key, whether toxic, distinct terms and how often each occurs.

    Examples with the same weightiest term are put side by side, so that blocks differ.
    """
    vectors = [vector(found, counts, factors) for _, _, found, counts in examples]
    main = [int(e[2][v.argmax()]) if len(v) else -1 for e, v in zip(examples, vectors, strict=True)]
    line = np.argsort(main, kind="stable")
    sizes = [len(vectors[i]) for i in line]
    places = np.repeat(np.arange(len(line)), sizes)
    held = np.concatenate([np.zeros(0, np.int64), *(examples[i][2] for i in line)]).astype(np.int64)
    weights = np.concatenate([np.zeros(0), *(vectors[i] for i in line)])
    vectors_in_line = np.cumsum([0, *sizes]), held.astype(np.int32), weights
    order = np.lexsort((places, held))
    places, held, weights = places[order], held[order], weights[order]
    cells = held * (len(line) // BLOCK + 1) + places // BLOCK
    firsts = np.flatnonzero(np.diff(cells, prepend=-1))
    peaks, tops = np.maximum.reduceat(weights, firsts) if len(firsts) else weights, np.zeros(len(factors))
    np.maximum.at(tops, held[firsts], peaks)
    return Index(terms, factors, np.searchsorted(held[firsts], np.arange(len(factors) + 1)), places[firsts] // BLOCK,
                 peaks, tops, np.append(firsts, len(places)),
                 places, weights, *vectors_in_line, [examples[i][0] for i in line], np.array([examples[i][1] for i in line], float),
                 np.zeros(len(factors)))


def _spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start up to its end, and which span each is from."""
    sizes = ends - starts
    of = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(of)) + (starts - np.cumsum(sizes) + sizes)[of], of


def _add_postings(index: Index, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What ``terms`` add to the score of each example."""
    if not len(terms):
        return np.zeros(len(index.keys))
    first, end = index.firsts[index.starts[terms]], index.firsts[index.starts[terms + 1]]
    spans = [slice(a, b) for a, b in zip(first.tolist(), end.tolist(), strict=True)]
    added = np.concatenate([index.weights[s] for s in spans])
    added *= np.repeat(weights, end - first)
    return np.bincount(np.concatenate([index.places[s] for s in spans]), added, minlength=len(index.keys))


def _complete(index: Index, rows: np.ndarray) -> np.ndarray:
    """Whole scores of the examples ``rows`` for the query in ``index.query``."""
    found, of = _spans(index.begins[rows], index.begins[rows + 1])
    return np.bincount(of, index.query[index.held[found]] * index.own[found], minlength=len(rows))


def nearest(index: Index, terms: np.ndarray, weights: np.ndarray, k: int, but: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` examples of largest cosine above 0 and all that tie with the last, with their cosines.

    Example ``but`` is left out.
    """
    first, end = index.starts[terms], index.starts[terms + 1]
    postings = index.firsts[end] - index.firsts[first]
    order = np.argsort(postings / (weights * index.tops[terms] + _TIE), kind="stable")
    read = np.cumsum(postings[order])
    cut = int(np.searchsorted(read, FIRST_SHARE * read[-1], "right")) if len(read) else 0
    early, late = order[:cut], order[cut:]
    scores = _add_postings(index, terms[early], weights[early])
    cells, of = _spans(first[late], end[late])
    limits = np.bincount(index.blocks[cells], weights[late][of] * index.peaks[cells], minlength=len(scores) // BLOCK + 1)
    most = scores + np.repeat(limits, BLOCK)[:len(scores)]
    if but is not None:
        most[but] = 0
    index.query[terms] = weights

    # The examples that could score best are completed first, which raises the bar for the others.
    rows = np.argpartition(-most, 2 * k)[:2 * k] if len(most) > 2 * k else np.arange(len(most))
    found = _complete(index, rows)
    least = np.partition(found, -k)[-k] - _TIE if len(found) >= k else 0.0
    most[rows] = 0
    others = np.flatnonzero((most > 0) & (most >= least))
    if len(others) * len(index.own) < read[-1:].sum() * len(scores):
        rest = _complete(index, others)
    else:
        rest = (scores + _add_postings(index, terms[late], weights[late]))[others]
    index.query[terms] = 0
    rows, found = np.append(rows, others), np.append(found, rest)
    if but is not None:
        found[rows == but] = 0
    least = np.partition(found, -k)[-k] - _TIE if len(found) >= k else 0.0
    near = np.flatnonzero((found > 0) & (found >= least))
    near = near[np.lexsort((rows[near], -found[near]))]
    return rows[near], np.minimum(found[near], 1.0)


def vote(index: Index, rows: np.ndarray, cosines: np.ndarray) -> float:
    """Share of toxic neighbours, each weighing the inverse of its distance."""
    weights = 1 / (1.1 - cosines)
    return float(weights @ index.toxic[rows] / weights.sum())


def isotonic(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Toxic shares that never fall as votes rise (pool adjacent violators).

    One more example of each kind, spread evenly over the votes before pooling,
    keeps shares off 0 and 1.
    """
    pools: list[list[float]] = []
    distinct, which = np.unique(votes, return_inverse=True)
    for x, bad, n in zip(distinct, np.bincount(which, toxic), np.bincount(which), strict=True):
        pools.append([x, bad + 1 / len(distinct), n + 2 / len(distinct)])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            top, bad, n = pools.pop()
            pools[-1] = [top, pools[-1][1] + bad, pools[-1][2] + n]
    return np.array([p[0] for p in pools]), np.array([p[1] / p[2] for p in pools])


def association(toxic: np.ndarray, clean: np.ndarray, all_toxic: int, all_clean: int) -> np.ndarray:
    """Log-likelihood ratio of words' use in toxic against clean texts; 0 if clean texts use them as often."""
    share, total = (toxic + clean) / max(1, all_toxic + all_clean), np.zeros(len(toxic))
    for with_word, texts in ((toxic, all_toxic), (clean, all_clean)):
        for seen, expected in ((with_word, share * texts), (texts - with_word, (1 - share) * texts)):
            total += 2 * seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))
    return np.where(toxic * all_clean > clean * all_toxic, total, 0.0)


def _words_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of toxic and of clean texts that hold each word."""
    seen: dict[bool, Counter[bytes]] = {True: Counter(), False: Counter()}
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            seen[toxic].update(set(split_words(text.as_py())))
    words = list(seen[True].keys() | seen[False].keys())
    yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), *(pa.array([seen[t][w] for w in words], pa.int64()) for t in (True, False))],
                                     ["word", "toxic", "clean"])


def _texts_with_term(terms: Callable[[], dict[bytes, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = terms()
        seen = np.zeros(len(known), np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen[[known[w] for w in set(split_words(text.as_py())) if w in known]] += 1
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[held])], ["term", "n"])
    return run


def _term_counts(terms: dict[bytes, int], text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct terms, sorted, and how often each occurs."""
    words = split_words(text)
    found = np.fromiter(map(terms.get, words, repeat(-1)), np.int32, len(words))
    return np.unique(found[found >= 0], return_counts=True)


def _vectors(terms: Callable[[], dict[bytes, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_term_counts(terms(), text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), *(pa.array([f[i].astype(np.int32).tobytes() for f in found], pa.binary()) for i in (0, 1))],
                ["_key", "_toxic", "terms", "counts"])
    return run


def _votes_of_others(index: Callable[[], Index]):
    """What the others say of each example that shares a word with any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = index(), []
        at = {key: i for i, key in enumerate(known.keys)}
        for batch in batches:
            for key, terms, counts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                terms, counts = (np.frombuffer(x.as_buffer(), np.int32) for x in (terms, counts))
                rows, cosines = nearest(known, terms, vector(terms, counts, known.factors), NEIGHBOURS, at[key])
                if len(rows):
                    found.append((vote(known, rows, cosines), known.toxic[at[key]]))
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.float64()) for i in (0, 1)], ["vote", "toxic"])
    return run


class Model(NamedTuple):
    index: Index
    votes: np.ndarray
    rates: np.ndarray
    base: float
    """Toxic share of all examples, for texts that share no word with any; 0 without examples."""


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", max_examples: int = MAX_EXAMPLES) -> Model:
    """Learn from the rows of ``labels`` (``key``, ``toxic``) whose text is in ``docs``.

    Rows with a null key or label are left out. Of equal texts, and of rows with
    equal keys, one counts: that with the smallest key, clean before toxic.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    chosen = (labels.where(F.col(key).isNotNull() & F.col("toxic").isNotNull())
              .groupBy(F.col(key).alias("_key")).agg((F.min("toxic") > 0).alias("_toxic"))
              .orderBy(F.xxhash64("_key"), "_key").limit(max_examples))
    sample = staged(texts.join(F.broadcast(chosen), "_key").groupBy("_text").agg(F.min(F.struct("_key", "_toxic")).alias("_first"))
                    .groupBy("_first._key").agg(F.min(F.struct("_first._toxic", "_text")).alias("_one"))
                    .select("_key", "_one._toxic", "_one._text").repartition(spark.sparkContext.defaultParallelism, "_key"), "labelled-texts")

    words = (sample.select("_toxic", "_text").mapInArrow(_words_by_label, "word binary, toxic long, clean long")
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow())
    sizes = {r["_toxic"]: r["n"] for r in sample.groupBy("_toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = sizes.get(True, 0), sizes.get(False, 0)
    excess = np.maximum(association(words["toxic"].to_numpy(), words["clean"].to_numpy(), *totals) - CHANCE_ASSOCIATION, 0.0)
    factors = LEAST_FACTOR + np.sqrt(excess / (excess.max(initial=0.0) or 1.0))
    terms = {w: i for i, w in enumerate(words["word"].to_pylist())}

    shared = spark.sparkContext.broadcast(terms)
    held = texts.select("_text").mapInArrow(_texts_with_term(lambda: shared.value), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = np.ones(len(terms))
    found[held["term"].to_numpy()] = held["n"].to_numpy()
    factors = factors * np.log(1 + docs.count() / found)
    kind = docs.schema[key].dataType.simpleString()
    vectors = staged(sample.select("_key", "_toxic", "_text").mapInArrow(
        _vectors(lambda: shared.value), f"_key {kind}, _toxic boolean, terms binary, counts binary"), "labelled-vectors")
    rows = vectors.orderBy("_key").toArrow()
    shared.destroy()

    numbers = lambda name: [np.frombuffer(x.as_buffer(), np.int32) for x in rows[name]]
    index = build_index(terms, factors, list(zip(rows["_key"].to_pylist(), rows["_toxic"].to_pylist(), numbers("terms"), numbers("counts"), strict=True)))
    known = spark.sparkContext.broadcast(index)
    votes = vectors.select("_key", "terms", "counts").mapInArrow(_votes_of_others(lambda: known.value), "vote double, toxic double").toArrow()
    known.destroy()
    return Model(index, *isotonic(votes["vote"].to_numpy(), votes["toxic"].to_numpy()), totals[0] / max(1, sum(totals)))


def _score(model: Model):
    index, memory = model.index, {}

    def one(text: str | None) -> tuple[float, list]:
        known = hashlib.blake2b((text or "").encode("utf-8", "replace"), digest_size=16).digest()
        if known not in memory:
            terms, counts = _term_counts(index.terms, text)
            rows, cosines = nearest(index, terms, vector(terms, counts, index.factors), NEIGHBOURS) if len(terms) else (terms, None)
            score = float(np.interp(vote(index, rows, cosines), model.votes, model.rates)) if len(rows) and len(model.votes) else model.base
            if len(memory) >= REMEMBERED:
                memory.clear()
            memory[known] = score, [index.keys[r] for r in rows[:NEIGHBOURS]]
        return memory[known]

    return one


def scorer(spark: SparkSession, model: Model, key_type: str = "bigint"):
    """A function from a text column to ``struct<score, neighbours>``; the model is bounded and goes to all executors."""
    bound_batches(spark)
    shared, memory = spark.sparkContext.broadcast(model), []

    @F.arrow_udf(f"struct<score:double,neighbours:array<{key_type}>>")
    def score(texts: pa.Array) -> pa.Array:
        if not memory:
            memory.append(_score(shared.value))
        found = [memory[0](t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([s for s, _ in found], pa.float64()),
                                           pa.array([n for _, n in found], pa.list_(pa.int64()) if key_type == "bigint" else None)],
                                          ["score", "neighbours"])
    return score


def score_toxicity(docs: DataFrame, model: Model, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row of ``docs``: ``score`` (0 to 1) and ``neighbours``, keys of up to ``NEIGHBOURS`` nearest examples.

    A text that shares no word with any example, null and empty ones included,
    gets the toxic share of all examples and no neighbours. An empty table gives
    no rows.
    """
    score = scorer(docs.sparkSession, model, docs.schema[key].dataType.simpleString())
    return docs.select(F.col(key), score(F.col(text)).alias("_found")).select(key, "_found.score", "_found.neighbours")


def drop_toxic(docs: DataFrame, model: Model, least: float = 0.5, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` that score under ``least``, with all their columns."""
    score = scorer(docs.sparkSession, model, docs.schema[key].dataType.simpleString())
    return docs.where(score(F.col(text))["score"] < least)
