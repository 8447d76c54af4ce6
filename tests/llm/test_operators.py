"""Text operators against brute force, on small rows made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from reconkit.llm import toxicity
from reconkit.llm.components import connected_components
from reconkit.llm.decontamination import benchmark_hits, split_words
from reconkit.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode
from reconkit.llm.line_dedup import drop_repeated_chunks
from reconkit.llm.mixing import mix_sources, share_targets
from reconkit.llm.near_dedup import near_duplicates
from reconkit.llm.passage_dedup import remove_repeated_passages
from reconkit.llm.quality import resample
from reconkit.llm.sharding import assign_shards, minimax_cuts, shard_documents
from reconkit.llm.suffix_sort import deep_shallow_order
from reconkit.llm.warc import read_archives, write_archives
from reconkit.session import checkpoint_dir, unique_suffix

SCHEMA = "doc_id long, text string, source string, size int, node string"


def _texts() -> list[str | None]:
    """Made-up prose with nulls, blanks, exact and near copies, a shared passage and periodic text."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = prose(120), prose(70)
    near = [" ".join(w if i != cut else "Edited" for i, w in enumerate(base.split())) for cut in (5, 60, 119)]
    shared = [f"{prose(20)} {passage} {prose(15)}" for _ in range(6)]
    return [None, "", " \n ", "one", "one two three", base, base, base.replace(" ", "\t\n"), *near, *shared, "na " * 300,
            *(prose(n) for n in (4, 5, 40, 300)), prose(9000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "b", "a"][i % 3], 1, "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_operators_accept_an_empty_table(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    model = toxicity.fit(empty, labels)
    for found in (exact_duplicates(empty), near_duplicates(empty), remove_repeated_passages(empty), drop_repeated_chunks(empty),
                  mix_sources(empty), shard_documents(empty, 3), benchmark_hits(empty, items), resample(empty, empty, 0.5),
                  toxicity.score_toxicity(empty, model)):
        assert found.count() == 0


def test_exact_duplicates(docs):
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(_texts()):
        groups.setdefault(" ".join(f"|{text or ''}|".split()), []).append(i)
    expected = {i: (min(g), len(g)) for g in groups.values() for i in g}
    found = exact_duplicates(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == expected
    normal = [re.sub(r"[ \t-\r]+", " ", text or "") for text in _texts()]
    assert all(r.text_sha256 == hashlib.sha256(normal[r.doc_id].encode()).hexdigest() for r in found)


def test_golomb_round_trip():
    for values in ([0], [5, 6, 7, 10**6], sorted(random.Random(1).sample(range(1 << 40), 5000))):
        assert golomb_decode(golomb_encode(np.array(values, np.int64))).tolist() == values


@pytest.mark.parametrize("n", [3, 5])
def test_near_duplicates(docs, n):
    sets = []
    for text in _texts():
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, n).collect()}
    assert found == {i: (len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, component, strict=True))}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 140)}


def test_deep_shallow_order():
    rng = random.Random(5)
    stems = [bytes(rng.choices(b"ab\0", k=90)) for _ in range(4)]
    texts = [rng.choice(stems)[:rng.randint(0, 90)] + bytes(rng.choices(b"ab", k=rng.randint(0, 60))) for _ in range(500)]
    padded = lambda t: (t[:64].ljust(64, b"\0"), t)
    assert [padded(texts[i]) for i in deep_shallow_order(texts)] == sorted(map(padded, texts))


@pytest.mark.parametrize("sorted_together", [20_000, 1])
def test_repeated_passages(docs, sorted_together):
    bodies = [(t or "").encode() for t in _texts()]
    seen: dict[bytes, int] = {}
    for body in bodies:
        for i in range(len(body) - 199):
            seen[body[i:i + 200]] = seen.get(body[i:i + 200], 0) + 1
    found = {r.doc_id: r for r in remove_repeated_passages(docs, sorted_together=sorted_together).collect()}
    for i, body in enumerate(bodies):
        gone = np.zeros(len(body) + 1, int)
        for at in range(len(body) - 199):
            if seen[body[at:at + 200]] > 1:
                gone[at] += 1
                gone[at + 200] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        assert bytes(found[i].kept) == bytes(np.frombuffer(body, np.uint8)[~gone])
        assert (found[i].n_removed, found[i].n_spans) == (gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum())


def test_repeated_chunks_stay_once(spark):
    # Made-up lines: a notice of many lines in three documents.
    notice = "\n".join(f"notice line {i}" for i in range(60))
    rows = [(1, f"first\n{notice}\nend"), (2, f"second\nmore\n{notice}\nother end"), (3, notice), (4, None), (5, "alone")]
    found = {r.doc_id: r for r in drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].text for i in (1, 4, 5)] == [rows[0][1], None, "alone"]
    assert found[2].n_removed_lines > 30 and found[3].n_removed_lines > 30
    assert found[2].text.startswith("second") and found[2].text.endswith("end")


def test_short_shared_passages_stay_once(spark):
    # Made-up lines: passages of two to six lines, each in three otherwise different texts, and runs of equal lines.
    rng = random.Random(8)
    passages = [[f"passage {p} line {i}" for i in range(2 + p % 5)] for p in range(60)]
    texts = []
    for turn in range(3):
        for p in rng.sample(range(60), 60):
            own = [f"own {turn} {p} {i}" for i in range(rng.randint(0, 4))]
            at = rng.randint(0, len(own))
            texts.append([*own[:at], *passages[p], *own[at:]])
    texts += [["same"] * 5, ["x", "same", "same", "y"], ["x"], ["y", "x"]]
    seen, expected = {}, {}
    for d, lines in enumerate(texts):
        gone = set()
        for i, pair in enumerate(zip(lines, lines[1:], strict=False)):
            first = seen.setdefault(pair, (d, i))
            gone |= {j for j in (i, i + 1) if first != (d, i) and (first[0] != d or j > first[1] + 1)}
        expected[d] = ([line for j, line in enumerate(lines) if j not in gone], len(gone), len([j for j in gone if j - 1 not in gone]))
    assert sum(n for _, n, _ in expected.values()) >= 2 * sum(map(len, passages))
    rows = [(d, "\n".join(lines)) for d, lines in enumerate(texts)]
    found = drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text.splitlines(), r.n_removed_lines, r.n_removed) for r in found} == expected


@pytest.mark.parametrize("part_bytes", [1 << 20, 5_000])
def test_benchmark_hits(spark, docs, part_bytes):
    """Also with an item of several pieces, and a benchmark that takes several scans."""
    texts = _texts()
    words = texts[-1].lower().split()
    items = [("x", " ".join(words[50:70])), ("y", "one two"), ("z", None), ("w", texts[11]), ("long", " ".join(words[3000:5500]))]
    windows = [(name, w[i:i + 13]) for name, t in items if (w := split_words(t)) for i in range(max(1, len(w) - 12))]
    found = {r.doc_id: r for r in benchmark_hits(
        docs, spark.createDataFrame(items, "item_id string, text string"), part_bytes=part_bytes).collect()}
    for i, text in enumerate(texts):
        own, hit, names = split_words(text), set(), set()
        for name, window in windows:
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    names.add(name)
        assert (found[i].n_words, found[i].n_hit, found[i].n_items) == (len(own), len(hit), len(names))
        assert found[i].contaminated == (len(hit) > 0 and len(hit) / len(own) >= 0.05)
        assert found[i].items_sha256 == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()


def test_tasks_use_one_python_worker_at_most(spark, docs):
    """A second one in the same task stays with the executor and takes its memory from later jobs."""
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert plan(benchmark_hits(docs, spark.createDataFrame([("x", "one two")], "item_id string, text string"))).count("MapInArrow") == 1
    placed = plan(assign_shards(spark.range(9).selectExpr("id", "string(id) text"), 3))
    assert "ExistingRDD" not in placed


def test_mix_equals_a_queue(spark):
    assert share_targets([10, 100, 0], [1, 1, 1], 110) == [30.0, 80.0, 0.0]
    rng = random.Random(9)
    texts = [" ".join(["w"] * rng.choice([0, 1, 5, 30, 200])) for _ in range(300)]
    rows = [(i, t, rng.choice(["a", "a", "a", "b", None]), 1) for i, t in enumerate([*texts, None, *texts[:5]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = {r.doc_id: r for r in mix_sources(docs).collect()}
    order = {r.doc_id: (r.block, r.order) for r in docs.selectExpr(
        "doc_id", "xxhash64(17, doc_id) AS order", "pmod(shiftright(xxhash64(17, doc_id), 40), 4096L) AS block").collect()}
    offers = []
    for source in ("a", "b", None):
        own = sorted((r for r in found.values() if r.source == source), key=lambda r: order[r.doc_id])
        given = 0
        for turn in range(3):
            for place, r in enumerate(own):
                given += r["size"]
                offers.append((given / r.target, source is not None, source or "", turn, place, r))
    left, taken = sum(r["size"] for r in found.values()), dict.fromkeys(found, 0)
    for *_, r in sorted(offers, key=lambda o: o[:5]):
        taken[r.doc_id] += min(r["size"], left)
        left -= min(r["size"], left)
    assert {i: r.taken for i, r in found.items()} == taken and len(found) == len(rows)
    for source in ("a", "b", None):
        own = [r for r in found.values() if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 400
        assert all(0 <= r.taken <= 3 * r["size"] for r in own)


def test_shards(docs):
    sizes = np.array([5, 1, 1, 9, 2, 2, 4])
    best = min(max(map(sum, np.split(sizes, [a, b]))) for a in range(8) for b in range(a, 8))
    capacity, cuts = minimax_cuts(sizes, 3)
    assert capacity == best == max(map(sum, np.split(sizes, cuts)))
    rows = shard_documents(docs, 4).collect()
    for shard in {r.shard for r in rows}:
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    assert len({r.shard for r in rows if r.doc_id in (5, 6)}) == 1
    bodies = [(text or "").encode() for text in _texts()]
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(b) + 16, zlib.crc32(b)) for i, b in enumerate(bodies)}


def test_one_large_group_leaves_no_shard_empty():
    for at in (0, 300, 777, 1000):
        sizes = np.insert(np.ones(1000, int), at, 500)
        capacity, cuts = minimax_cuts(sizes, 40)
        filled = sorted(map(sum, np.split(sizes, cuts)))
        assert capacity == filled[-1] == 500
        # The other shards would have 25.6 each if the large group lay between two of them.
        assert filled[0] > 0 and filled[-2] < 30
    rng = np.random.default_rng(4)
    for _ in range(300):
        sizes, shards = rng.integers(1, 50, rng.integers(1, 30)) ** rng.integers(1, 3), int(rng.integers(1, 12))
        capacity, cuts = minimax_cuts(sizes, shards)
        filled = [int(s.sum()) for s in np.split(sizes, cuts)]
        assert len(filled) == shards and max(filled) == capacity and sum(n > 0 for n in filled) == min(shards, len(sizes))


def test_archives_round_trip(spark):
    # Made-up pages; 1, 3 and 9 share a payload.
    pages = [(1, "http://a/", "<p>é</p>"), (3, None, "<p>é</p>"), (9, "http://b/", "<p>é</p>"), (4, "http://c/", None), (5, "u", "x\r\n\r\ny")]
    folder = f"{checkpoint_dir(spark)}/archive-test-{unique_suffix()}"
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, roll_bytes=1)
    rows = read_archives(spark, folder).collect()
    digests = {i: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode() for i, _, html in pages}
    assert {r.page_id: r.payload_digest for r in rows} == digests
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in rows}
    assert found == {1: (9, "revisit", 9), 3: (9, "revisit", 9), 9: (9, "response", None), 4: (0, "response", None), 5: (6, "response", None)}


def test_neighbours_equal_brute_force():
    rng = np.random.default_rng(2)
    factors = rng.uniform(0.1, 5, 40)
    examples = []
    for i in range(600):
        found = np.unique(rng.integers(0, 40, rng.integers(1, 9)))
        examples.append((i, i % 3 == 0, found, rng.integers(1, 4, len(found))))
    index = toxicity.build_index({str(i).encode(): i for i in range(40)}, factors, examples)
    dense = np.zeros((600, 40))
    for i, (_, _, found, counts) in enumerate(examples):
        dense[i, found] = toxicity.vector(found, counts, factors)
    for i in range(0, 600, 7):
        for but in (None, index.keys.index(i)):
            cosines = dense @ dense[i]
            if but is not None:
                cosines[i] = 0
            near = np.flatnonzero(cosines >= max(np.sort(cosines)[-toxicity.NEIGHBOURS] - 1e-12, 1e-9))  # all that tie with the last one
            rows, found = toxicity.nearest(index, examples[i][2], dense[i, examples[i][2]], toxicity.NEIGHBOURS, but)
            assert sorted(index.keys[r] for r in rows) == near.tolist()
            assert np.allclose(found, [cosines[index.keys[r]] for r in rows])
            weights = 1 / (1.1 - cosines[near])
            assert np.isclose(toxicity.vote(index, rows, found), weights[near % 3 == 0].sum() / weights.sum())


def test_scores_never_fall_as_votes_rise():
    rng = np.random.default_rng(3)
    votes = rng.integers(0, 20, 500) / 20
    known, rates = toxicity.isotonic(votes, (rng.random(500) < votes).astype(float))
    assert (np.diff(known) > 0).all() and (np.diff(rates) > 0).all() and 0 < rates[0] and rates[-1] < 1


def test_every_text_that_shares_a_word_has_neighbours(spark):
    # Made-up texts; "bad" marks the toxic ones.
    texts = [(i, f"{'bad' if i % 4 == 0 else 'good'} day number{i}") for i in range(80)]
    odd = [(100, None), (101, ""), (102, "unseen"), (103, "number7"), (104, "bad " * 5000), (104, "good")]
    docs = spark.createDataFrame(texts + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).collect()
    found = {(r.doc_id, bool(r.neighbours)): r.score for r in rows}
    assert len(rows) == 86 and {k for k, some in found if not some} == {100, 101, 102}
    assert all(found[i, True] >= 0.5 if i % 4 == 0 else found[i, True] < 0.5 for i in range(80))
    assert found[100, False] == found[102, False] == 0.25
    assert next(r.neighbours[0] for r in rows if r.doc_id == 103) == 7


def test_toxicity_and_quality_on_held_out_rows(spark, medium_dir):
    from reconkit.llm.queries import quality_sample, toxicity_scores

    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scored = toxicity_scores(spark, medium_dir).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in scored) / len(scored) > 0.9
    assert 2 * sum(r.predicted for r in scored if r.toxic) > sum(r.toxic for r in scored)
    kept = quality_sample(spark, medium_dir).join(labels, "doc_id").collect()
    share = lambda q: sum(r.kept for r in kept if r.quality == q) / sum(r.quality == q for r in kept)
    assert share(1) > 0.9 > 0.2 > share(0)
