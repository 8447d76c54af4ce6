"""Embedding and search operators against brute force, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from reconkit.llm import embedding_dedup, ranked_search
from reconkit.llm.centroids import cluster_vectors
from reconkit.llm.decontamination import split_words
from reconkit.llm.embedding_dedup import linked_rows, near_duplicate_vectors
from reconkit.llm.ranked_search import best_documents

VECTORS = "vec_id long, embedding array<float>, label int, component_id string, cluster string"
SIZE = 8


def _vectors() -> list[tuple]:
    """Made-up vectors in tight and loose groups, with copies, odd lengths, nulls and non-finite components."""
    rng = np.random.default_rng(11)
    rows = []
    for centre in rng.normal(size=(6, SIZE)):
        for spread in (0.03, 0.12, 0.5):
            rows += [(centre + rng.normal(size=SIZE) * spread).astype(np.float32).tolist() for _ in range(12)]
    rows += [rows[0]] * 5 + [[2 * x for x in rows[0]], [0.0] * SIZE, None, [], [1.0], [1.0, 2.0], [1.0, 2.0]]
    rows += [[float("nan")] * SIZE, [None, *rows[0][1:]], [float("inf"), *rows[0][1:]], [1e30] * SIZE]
    labels = [i % 3 if i % 17 else None for i in range(len(rows))]
    ids = rng.permutation(len(rows)).tolist()
    return [(i, v, label, "x", "y") for i, v, label in zip(ids, rows, labels, strict=True)]


def _finite(vector: list | None) -> bool:
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)


@pytest.fixture(scope="module")
def embeddings(spark):
    return spark.createDataFrame(_vectors(), VECTORS)


@pytest.mark.parametrize("block", [2048, 5])
def test_near_duplicate_vectors(monkeypatch, spark, embeddings, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rows = [r for r in _vectors() if r[2] is not None and _finite(r[1]) and any(r[1])]
    unit = {r[0]: np.array(r[1], float) / np.linalg.norm(np.array(r[1], float)) for r in rows}
    links = {(a[0], b[0]) for a in rows for b in rows if a[0] != b[0] and a[2] == b[2] and len(a[1]) == len(b[1])
             and unit[a[0]] @ unit[b[0]] >= 0.98}
    least = {r[0]: r[0] for r in _vectors()}
    while (lower := {a: min([least[a], *(least[y] for x, y in links if x == a)]) for a in least}) != least:
        least = lower
    count = Counter(a for a, _ in links)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(embeddings).collect()}
    assert found == {i: (count[i], c, i == c) for i, c in least.items()}
    assert sum(count.values()) > 200


def test_tiles_find_every_link():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 24))
    x, y = (embedding_dedup.unit_vectors(centres[rng.integers(0, 5, n)] + rng.normal(size=(n, 24)) * 0.15) for n in (90, 70))
    axes = np.linalg.eigh(x.T @ x)[1][:, ::-1]
    for threshold in (0.5, 0.95, 0.98, 0.9999):
        assert (linked_rows(x, y, axes, threshold) == (x @ y.T >= threshold)).all()


def test_clusters(embeddings):
    rows = [(r[0], [math.floor(256 * x) for x in r[1]]) for r in _vectors() if _finite(r[1]) and len(r[1]) == SIZE and abs(r[1][0]) < 1e9]
    digest = lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest()
    centres = [v for _, v in sorted(rows, key=digest)[:9]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centres))
    for _ in range(4):
        members: dict[int, list] = {}
        for _, v in rows:
            members.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(x) // len(x) for x in zip(*members[i], strict=True)] if i in members else c for i, c in enumerate(centres)]
    expected = {i: nearest(v) for i, v in rows}
    own = Counter()
    for distance, c in expected.values():
        own[c] += distance
    found = cluster_vectors(embeddings, 9, 4, SIZE).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in found} == expected
    for r in found:
        assert (r.cluster_inertia, r.inertia) == (own[r.cluster], sum(own.values()))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_empty_tables(spark, embeddings):
    assert near_duplicate_vectors(embeddings.limit(0)).count() == cluster_vectors(embeddings.limit(0), 3, 2).count() == 0
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a"), ("y", None)], "item_id string, text string")
    assert best_documents(docs.limit(0), items).count() == best_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in best_documents(docs, items).collect()] == [("x", 1, 1)]


def _texts() -> list[str | None]:
    """Made-up prose with repeated texts, nulls, blanks and one long text."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeéß1", k=rng.randint(1, 12))) for _ in range(300)]
    prose = lambda n: " ".join(w.upper() if rng.random() < 0.1 else w for w in rng.choices(words, [1 / (i + 1) for i in range(300)], k=n))
    texts = [prose(rng.randint(1, 60)) for _ in range(400)]
    return [*texts, *texts[:9], None, "", " .. ", prose(30_000)]


@pytest.mark.parametrize("small", [False, True])
def test_best_documents(monkeypatch, spark, small):
    if small:  # many trees, several scans, and texts cut into slices
        monkeypatch.setattr(ranked_search, "TREE_TERMS", 30)
        monkeypatch.setattr(ranked_search, "VOCABULARY_BYTES", 600)
        whole = ranked_search.pieces
        monkeypatch.setattr(ranked_search, "pieces", lambda column: whole(column, 100))
    texts = _texts()
    items = [(f"i{n}", texts[n] + " unseen" if n % 5 == 0 else " ".join(texts[n].split()[:3])) for n in range(30)]
    items += [("none", None), (None, "a b"), ("i5", "b c")]
    counts = [Counter(split_words(t)) for t in texts]
    sizes = [sum(c.values()) for c in counts]
    n_docs, n_words = sum(s > 0 for s in sizes), sum(sizes)
    terms: dict = {}
    for name, text in items:
        terms.setdefault(name, set()).update(split_words(text))
    expected = {}
    for name, own in terms.items():
        scores = []
        for doc, count in enumerate(counts):
            m = 50 + 50 * sizes[doc] * n_docs // n_words
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for c in counts) + 1)))
            score = sum(weight(t) * (10**9 * count[t] // (1000 * count[t] + 20 * m)) for t in own if count[t])
            if score:
                scores.append((-score, doc))
        expected |= {(name, rank): (doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:20], 1)}
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, rank int")
    found = best_documents(docs, spark.createDataFrame(items, "item_id string, text string"), k=20).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found} == expected


def test_slices_hold_whole_words():
    import pyarrow as pa

    texts = ["aa bb " * 90_000, "x", None, "w" * 700_000 + " end", "é." * 300_000]
    found = [b""] * len(texts)
    for rows, block in ranked_search.pieces(pa.array(texts), 1000):
        for row, start, end in zip(rows, block.offsets, block.offsets[1:], strict=False):
            found[row] += bytes(block.data[start:end])
            assert len(rows) == 1 or len(rows) == len(block.offsets) - 1
    assert found == [(t or "").encode() for t in texts]
    total = Counter()
    for _, block in ranked_search.pieces(pa.array(texts), 1000):
        total.update(bytes(block.data).split())
    assert total[b"aa"] == total[b"bb"] == 90_000 and total[b"w" * 700_000] == 1


def test_search_skips_batches():
    """Items that share no rare term with most documents are scored against few of them."""
    rng = np.random.default_rng(3)
    weights, spread = np.array([9000] * 200 + [5] * 5), np.array([3] * 200 + [900] * 5)
    items = [(i, np.array([i * 2, i * 2 + 1, 200])) for i in range(64)]
    tree, = ranked_search.item_trees(items, weights, spread)
    topic = rng.integers(0, 100, 4000)
    owner, term = np.repeat(np.arange(4000), 3), np.stack([topic * 2, topic * 2 + 1, np.full(4000, 200)], axis=1).ravel()
    best = ranked_search.Best(64, 5)
    docs = ranked_search.Documents(np.arange(4000), owner, np.searchsorted(tree.columns, np.minimum(term, 127)), np.full(12000, 100), tree.weights)
    assert ranked_search.search(tree.root, docs, best) < 8 * 63 / 2
    assert all(len(s) == 5 for s in best.scores)
