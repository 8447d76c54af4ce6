"""Line dedup by overlapping chunks of two lines.

Every two neighbouring lines of a text are a chunk, so a passage of two or more
lines that texts share is made up of shared chunks, whatever stands around it.
Chunks that occur again anywhere in the corpus are removed, but for their first
occurrence, after their bytes have been compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconkit.llm import textkit
from reconkit.llm.staging import key_filter, may_contain, staged

_NOT_NEWLINE = np.ones(256, dtype=bool)
_NOT_NEWLINE[10] = False


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk's bytes, and where in its text its two lines start and the line after them.

    Empty lines belong to the line before them; those that begin a text, to its first line.
    """
    for batch in batches:
        for block in textkit.blocks(batch.column(1)):
            lines = textkit.find_words(block, _NOT_NEWLINE)
            text = np.repeat(np.arange(len(block.offsets) - 1), np.diff(lines.offsets))
            begins = np.where(text != np.append(-1, text[:-1])[:len(text)], block.offsets[text], lines.starts)
            first = np.flatnonzero(text[1:] == text[:-1])
            owner, after = text[first], first + 2
            last = after == lines.offsets[owner + 1]
            stop = np.where(last, block.offsets[owner + 1], np.append(begins, 0)[after])
            bodies = [block.data[a:b].tobytes() for a, b in zip(lines.starts[first], lines.ends[first + 1], strict=True)]
            rows, base = pa.array(block.first + owner), block.offsets[owner]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(rows), batch.column(2).take(rows), pa.array(begins[first] - base, pa.int64()),
                pa.array(begins[first + 1] - base, pa.int64()), pa.array(stop - base, pa.int64()), pa.array(bodies, pa.binary())],
                ["_key", "_same", "start", "middle", "stop", "body"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the lines of their spans, and how many passages and lines that removes."""
    for batch in batches:
        texts, passages, removed = [], [], []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            lines = sorted({line for s in spans for line in ((s["start"], s["middle"]), (s["middle"], s["stop"])) if line[0] < line[1]})
            body, at, kept, runs = text.encode(), 0, [], 0
            for start, stop in lines:
                runs += start > at or not at
                kept.append(body[at:start])
                at = stop
            texts.append(b"".join([*kept, body[at:]]).decode())
            passages.append(runs)
            removed.append(len(lines))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(passages, pa.int64()),
                                          pa.array(removed, pa.int64())], ["_key", "_text", "n_removed", "n_removed_lines"])


def drop_repeated_chunks(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` as its key, ``text`` without repeated chunks, ``n_removed`` passages and lines.

    Two neighbouring non-empty lines stay only where they occur first, by key and
    then by place; chunks removed side by side are one passage. Each removed line
    still stands at an earlier place. Lines that recur only singly, null and empty
    texts are left alone. Rows with equal key and text are cut alike: if one of
    them is the first occurrence, all keep it. An empty table gives no rows.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.xxhash64(F.col(text)).alias("_same"))
    chunks = texts.mapInArrow(_chunks, f"_key {kind}, _same long, start long, middle long, stop long, body binary")
    slim = staged(chunks.select("_key", "_same", "start", "middle", "stop", F.md5("body").alias("print")), "line-chunks")
    repeated = key_filter(slim.groupBy("print").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "print")
    place = F.struct("_key", "_same", "start")
    groups = staged(may_contain(chunks.withColumn("print", F.md5("body")), repeated, F.col("print"), "_in").where("_in")
                    .groupBy("body").agg(F.min(F.struct("_key", "_same", "start", "middle")).alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select(F.md5("body").alias("print"), "first"), "repeated-chunks")
    # In a run of equal lines the second chunk overlaps the first, which stays whole.
    overlaps = F.struct("_key", "_same", "start").eqNullSafe(F.struct("first._key", "first._same", F.col("first.middle").alias("start")))
    spans = staged(slim.join(groups, "print")
                   .where(~place.eqNullSafe(F.struct("first._key", "first._same", "first.start")))
                   .withColumn("start", F.when(overlaps, F.col("middle")).otherwise(F.col("start")))
                   .groupBy("_key", "_same").agg(F.collect_set(F.struct("start", "middle", "stop")).alias("spans")), "removed-chunks")
    marked = may_contain(texts, key_filter(spans, "_same"), F.col("_same"), "_in")
    cut = (marked.where("_in").drop("_in")
           .join(spans.withColumnsRenamed({"_key": "_k", "_same": "_s"}),
                 F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_same") == F.col("_s")), "left")
           .select("_key", "_text", "spans"))
    changed = cut.where("spans is not null").mapInArrow(_cut, f"_key {kind}, _text string, n_removed long, n_removed_lines long")
    same = cut.where("spans is null").drop("spans").unionByName(marked.where("not _in").select("_key", "_text"))
    none = F.lit(0).cast("long")
    return changed.unionByName(same.select("_key", "_text", none.alias("n_removed"), none.alias("n_removed_lines"))).select(
        F.col("_key").alias(key), F.col("_text").alias(text), "n_removed", "n_removed_lines")
