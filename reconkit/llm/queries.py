"""Jobs over the text tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reconkit.llm.centroids import cluster_vectors
from reconkit.llm.decontamination import benchmark_hits
from reconkit.llm.embedding_dedup import near_duplicate_vectors
from reconkit.llm.exact_dedup import exact_duplicates
from reconkit.llm.line_dedup import drop_repeated_chunks
from reconkit.llm.mixing import mix_sources
from reconkit.llm.near_dedup import near_duplicates
from reconkit.llm.passage_dedup import remove_repeated_passages
from reconkit.llm.quality import resample
from reconkit.llm.ranked_search import best_documents
from reconkit.llm.sharding import shard_documents
from reconkit.llm.toxicity import fit, score_toxicity
from reconkit.llm.warc import read_archives, write_archives
from reconkit.session import job_output_dir, unique_suffix

SHARDS = 40
KEPT_SHARE = 0.85
"""Share of the documents that the quality sample keeps."""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of each document when sources weigh 1, 2, 3 in turn and share as many words as there are."""
    return mix_sources(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def exact_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts and the document of it that stays."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 40 shards of near equal bytes, equal texts together."""
    return shard_documents(_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's component of near copies, by sets of four-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), words=4, percent=80)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and whether that contaminates it."""
    return benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def held_out(key: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of their id, whose labels no model sees."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from the labels that aren't held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scored = score_toxicity(docs, fit(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "neighbours")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's importance for text like that labelled good, and whether the sample keeps it."""
    labels = _table(spark, data_dir, "labels")
    return resample(_table(spark, data_dir, "documents"), labels.where("quality = 1"), KEPT_SHARE)


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the chunks of lines that an earlier one has already."""
    return drop_repeated_chunks(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    folder = f"{job_output_dir(spark, 'archives', data_dir)}/{unique_suffix()}"
    write_archives(_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur elsewhere."""
    cut = remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's cluster after five rounds over 40 centroids, with distances and the centroid's digest."""
    return cluster_vectors(_table(spark, data_dir, "embeddings"), clusters=40, rounds=5)


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match the words of each benchmark item best."""
    return best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=50)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's links to others of its label with a cosine of 0.98 or more, and the group these lead to."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"), threshold=0.98)
