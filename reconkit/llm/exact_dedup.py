"""Exact dedup by exchanging Golomb-coded fingerprints.

Every reading task sorts its documents' fingerprints and sends them, delta and
Golomb coded, to the owners of their hash ranges. An owner answers each message
with a bit map of the fingerprints that someone else sent too. Only documents
with such a fingerprint are then grouped by their full texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconkit.llm.staging import key_filter, may_contain, staged

FINGERPRINT_BITS = 48
OWNED = 1_000_000
"""An owner's hash range holds about this many fingerprints."""
SPACES = r"[\x20\x09-\x0D]+"


def golomb_encode(values: np.ndarray) -> bytes:
    """Code ascending distinct integers: a header, unary quotients, then fixed-width remainders of the gaps."""
    gaps = np.diff(values, prepend=np.int64(-1)) - 1
    width = max(0, int(np.log2(gaps.mean() + 1))) if len(gaps) else 0
    unary = np.zeros(int((gaps >> width).sum()) + len(gaps), bool)
    unary[np.cumsum((gaps >> width) + 1) - 1] = True
    rest = (gaps[:, None] >> np.arange(width)) & 1
    return (np.array([len(gaps), width, len(unary)], np.int64).tobytes()
            + np.packbits(unary).tobytes() + np.packbits(rest.astype(bool).ravel()).tobytes())


def golomb_decode(code: bytes) -> np.ndarray:
    """The integers that ``golomb_encode`` was given."""
    n, width, ones = np.frombuffer(code, np.int64, 3)
    raw = np.frombuffer(code, np.uint8, offset=24)
    cut = -(-int(ones) // 8)
    quotients = np.diff(np.flatnonzero(np.unpackbits(raw[:cut], count=int(ones))), prepend=-1) - 1
    rest = np.unpackbits(raw[cut:], count=int(n * width)).reshape(int(n), int(width)).astype(np.int64)
    return np.cumsum((quotients << int(width)) + rest @ (np.int64(1) << np.arange(int(width))) + 1) - 1


def _first_column(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).to_numpy()


def _messages(owners: int, prints_of: Callable[[pa.RecordBatch], np.ndarray]):
    span = -(-(1 << FINGERPRINT_BITS) // owners)

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        held, size = [], 0
        for batch in batches:
            held.append(prints_of(batch))
            size += len(held[-1])
            if size >= OWNED:
                yield np.concatenate(held)
                held, size = [], 0
        if size:
            yield np.concatenate(held)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, own in enumerate(gathered(batches)):
            prints, times = np.unique(own, return_counts=True)
            owner = prints // span
            cuts = np.flatnonzero(np.diff(owner, prepend=-1))
            groups = list(zip(cuts, [*cuts[1:], len(prints)], strict=True))
            sender = (TaskContext.get().partitionId() << 32) + number
            yield pa.RecordBatch.from_arrays([
                pa.array([sender] * len(groups), pa.int64()),
                pa.array([int(owner[a]) for a, _ in groups], pa.int64()),
                pa.array([golomb_encode(prints[a:b] - owner[a] * span) for a, b in groups], pa.binary()),
                pa.array([np.packbits(times[a:b] > 1).tobytes() for a, b in groups], pa.binary()),
            ], ["sender", "owner", "prints", "twice"])

    return span, send


def _answer(table: pa.Table) -> pa.Table:
    """An owner's bit maps: which fingerprints of each message came more than once in all."""
    sent = [golomb_decode(x) for x in table["prints"].to_pylist()]
    twice = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(s)) for x, s in
             zip(table["twice"].to_pylist(), sent, strict=True)]
    values, at = np.unique(np.concatenate(sent), return_inverse=True)
    repeated = np.bincount(at, 1 + np.concatenate(twice), len(values)) > 1
    marks = np.split(repeated[at], np.cumsum([len(s) for s in sent])[:-1])
    return pa.table({"sender": table["sender"], "owner": table["owner"],
                     "bits": pa.array([np.packbits(m).tobytes() for m in marks], pa.binary())})


def repeated_fingerprints(rows: DataFrame, about: int,
                          prints_of: Callable[[pa.RecordBatch], np.ndarray] = _first_column) -> DataFrame:
    """Fingerprints (0 to 2**48 - 1) that occur more than once, as column ``print``.

    ``prints_of`` takes them from a batch of ``rows``, by default from a long
    column. ``about`` is their expected number and sets how many owners there are.
    """
    owners = max(-(-about // OWNED), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    span, send = _messages(owners, prints_of)
    sent = staged(rows.mapInArrow(send, "sender long, owner long, prints binary, twice binary"), "fingerprints")
    answers = sent.groupBy("owner").applyInArrow(_answer, "sender long, owner long, bits binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for owner, code, bits in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                values = golomb_decode(code)
                found.append(values[np.unpackbits(np.frombuffer(bits, np.uint8), count=len(values)) > 0] + owner * span)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], ["print"])

    return sent.join(answers, ["sender", "owner"]).select("owner", "prints", "bits").mapInArrow(read, "print long")


def exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row of ``docs``: which row of its group of equal texts stays.

    Texts are equal if they are identical once each run of ASCII white space is
    one space; null counts as empty. Columns: the key, ``keep_id`` (the smallest
    key of the group), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text. Rows that repeat a key are counted each, and all rows with
    the smallest key are kept. An empty table gives no rows.
    """
    normal = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACES, " ")
    mark = F.shiftrightunsigned(F.xxhash64("_text"), 64 - FINGERPRINT_BITS)
    texts = docs.select(F.col(key).alias("_key"), normal.alias("_text")).withColumn("_print", mark)
    slim = staged(texts.select("_key", "_print", F.sha2(F.col("_text"), 256).alias("text_sha256")), "text-digests")
    suspects = key_filter(repeated_fingerprints(slim.select("_print"), slim.count()), "print")
    groups = (may_contain(texts, suspects, F.col("_print"), "_suspect").where("_suspect")
              .groupBy("_text").agg(F.min("_key").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2(F.col("_text"), 256).alias("text_sha256"), "keep_id", "group_size"))
    return (slim.join(staged(groups, "equal-texts"), "text_sha256", "left")
            .select(F.col("_key").alias(key), F.coalesce("keep_id", "_key").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("keep_id") == F.col("_key"), F.lit(True)).alias("kept"), "text_sha256"))
