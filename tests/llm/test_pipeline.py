"""Made-up documents followed through all stages of the corpus pipeline."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_rows_through_all_stages(spark, tmp_path):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = prose(30), prose(80)
    texts = {i: prose(60) for i in range(200)} | {i: f"{prose(30)} vile scum filth {prose(20)}" for i in range(200, 260)}
    texts |= {300: base, 301: base, 302: base + " end", 310: f"{prose(20)} {passage} {prose(20)}", 320: None, 321: ""}
    rows = [(i, t, "en", "ab"[i % 2], 1) for i, t in texts.items()]
    rows += [(None, prose(50), "en", "a", 1), (None, prose(50), "en", None, 1), (7, prose(50), "en", "b", 1)]  # null and repeated ids
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(200 <= i < 260), 1) for i in range(260)], "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = Counter(r.text for r in docs.collect())
        assert docs.columns[:5] == [f.split()[0] for f in SCHEMA.split(", ")]
    everything = Counter(t for _, t, *_ in rows)
    toxic = Counter(texts[i] for i in range(200, 260))
    assert kept["toxicity"] == everything - toxic
    assert kept["near_duplicates"] == kept["toxicity"] - Counter([base, base + " end"])
    assert kept["decontamination"] == kept["near_duplicates"] - Counter([texts[310]])
    assert set(kept["mixing"]) <= set(kept["decontamination"]) and max(kept["mixing"].values()) <= 3
    assert kept["sharding"] == kept["mixing"] and "shard" in docs.columns
