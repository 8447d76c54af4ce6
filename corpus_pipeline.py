"""From raw documents to a sharded training corpus, stage by stage.

Every stage takes what the one before kept. ``run`` writes each result as
Parquet to the session's shared folder and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconkit.llm.decontamination import benchmark_hits
from reconkit.llm.mixing import mix_sources, repeat_documents
from reconkit.llm.near_dedup import near_duplicates
from reconkit.llm.queries import SHARDS, held_out
from reconkit.llm.sharding import assign_shards
from reconkit.llm.staging import staged, without_keys
from reconkit.llm.toxicity import drop_toxic, fit


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, judged by the nearest labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return drop_toxic(docs, fit(docs, labels))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    found = near_duplicates(docs)
    return without_keys(docs, staged(found.where("not kept").select("doc_id"), "near-copies"), "doc_id")


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth are passages of the benchmark."""
    found = benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without_keys(docs, staged(found.where("contaminated").select("doc_id"), "contaminated"), "doc_id")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; documents of heavy sources repeat, some of light ones go.

    Rows are told apart by a number of their own, so null and repeated ids do no harm.
    """
    numbered = staged(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    return repeat_documents(numbered, mix_sources(numbered, key="__row"), key="__row").drop("__row")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard that each document is to be written to."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
