"""WARC archives of web pages: a deterministic sharded writer and its reader.

Pages are cut into key ranges by quantiles of a hash-chosen key sample, so the
same table always gives the same files. A task writes its range in key order,
rolling to a new file once the compressed size is reached, under temporary
names. The manifest of all successful tasks is written next; only files that it
names are moved to their final names, so a lost or repeated task leaves no
trace in the archive.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconkit.llm.staging import staged

SHARD_BYTES = 64 << 20
"""Payload bytes in a key range, about."""
ROLL_BYTES = 64 << 20
"""Compressed size at which a file is closed."""
SAMPLE_KEYS = 20_000
CAPTURED = "1970-01-01T00:00:00Z"
_RECORD = "urn:x-page:"
_MANIFEST = "temporary string, file string, records long, bytes long, sha1 string"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    system, inner = fs.FileSystem.from_uri(path)
    return system, inner.rstrip("/")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str = CAPTURED) -> bytes:
    """One WARC record; a revisit (``refers_to`` is set) leaves out the payload but keeps its digest and length."""
    kind = "response" if refers_to is None else "revisit"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        block += payload
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": f"<{_RECORD}{'' if page_id is None else page_id}>", "WARC-Date": captured,
        "WARC-Target-URI": "".join((url or "").splitlines()), "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{_RECORD}{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def read_records(data: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record, from chunks of a file of gzip members."""
    member, out = zlib.decompressobj(31), bytearray()
    for chunk in data:
        while chunk:
            out += member.decompress(chunk)
            chunk = member.unused_data
            if member.eof:
                head, _, rest = bytes(out).partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                block = rest[:int(fields["Content-Length"])]
                if f"sha1:{digest(block)}" != fields["WARC-Block-Digest"]:
                    raise ValueError(f"record {fields['WARC-Record-ID']} doesn't match its digest")
                yield fields, block
                member, out = zlib.decompressobj(31), bytearray()


def _write(folder: str, roll_bytes: int, level: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = _folder(folder)
        done, shard, part, sink, meta = [], None, 0, None, (None, None)

        def close() -> None:
            nonlocal sink
            if sink is not None:
                sink.close()
                done[-1][4] = sha1.hexdigest()
                sink = None

        for batch in batches:
            for own, page, same, url, payload, refers in zip(*(batch.column(i) for i in range(6)), strict=True):
                own, page, same = own.as_py(), page.as_py(), same.as_py()
                if payload.as_py() is None:  # the row that says what the next page's record is
                    meta = (page, same), refers.as_py()
                    continue
                if own != shard or done[-1][3] >= roll_bytes:
                    part = part + 1 if own == shard else 0
                    close()
                    shard, name = own, f"pages-{own:05d}-{part:04d}.warc.gz"
                    done.append([f"_temporary/{uuid.uuid4().hex}-{name}", name, 0, 0, ""])
                    system.create_dir(f"{inner}/_temporary")
                    sink, sha1 = system.open_output_stream(f"{inner}/{done[-1][0]}", compression=None), hashlib.sha1()
                packer = zlib.compressobj(level, zlib.DEFLATED, 31)
                data = packer.compress(record(page, url.as_py(), payload.as_py(), meta[1] if meta[0] == (page, same) else None))
                data += packer.flush()
                sink.write(data)
                sha1.update(data)
                done[-1][2] += 1
                done[-1][3] += len(data)
        close()
        yield pa.RecordBatch.from_pandas(pd.DataFrame(done, columns=["temporary", "file", "records", "bytes", "sha1"]),
                                         pa.schema([("temporary", pa.string()), ("file", pa.string()), ("records", pa.int64()),
                                                    ("bytes", pa.int64()), ("sha1", pa.string())]), preserve_index=False)
    return run


def _commit(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = _folder(folder)
        for batch in batches:
            for temporary, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if system.get_file_info(f"{inner}/{temporary}").type != fs.FileType.NotFound:
                    system.move(f"{inner}/{temporary}", f"{inner}/{name}")
            yield batch
    return run


def write_archives(pages: DataFrame, folder: str, roll_bytes: int = ROLL_BYTES, level: int = 4) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``folder``; returns the manifest.

    Of pages with equal payloads, the one with the largest id is a response and
    the others revisit it. Null html is an empty payload, a null url an empty
    one; a page with a null id is a response of its own. Rows that repeat an id
    and its payload are all written. An empty table gives an empty manifest.
    ``folder`` must be new, on a file system that all executors reach.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    slim = staged(pages.select("page_id", F.sha1(payload).alias("same"), F.octet_length(payload).alias("n")), "page-digests")
    originals = slim.groupBy("same").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    revisits = (slim.join(staged(originals, "repeated-pages"), "same").where("page_id <> first")
                .select("page_id", "same", F.lit(None).cast("string").alias("url"),
                        F.lit(None).cast("binary").alias("payload"), F.col("first").alias("refers_to")).distinct())

    rows, total = slim.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    every = max(1, rows // SAMPLE_KEYS)
    sample = slim.where((F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0) & F.col("page_id").isNotNull())
    keys = np.sort(np.array([r[0] for r in sample.select("page_id").collect()], np.int64))
    shards = max(12, -(-total // SHARD_BYTES))
    bounds = np.unique(keys[np.arange(1, shards) * len(keys) // shards]) if len(keys) else keys

    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.fillna(-(1 << 63)).astype("int64"), "right").astype("int32"))

    records = revisits.unionByName(pages.select("page_id", F.sha1(payload).alias("same"), "url", payload.alias("payload"),
                                                F.lit(None).cast("long").alias("refers_to")))
    placed = (records.withColumn("shard", shard(F.col("page_id").cast("long")))
              .select("shard", "page_id", "same", "url", "payload", "refers_to"))
    manifest = staged(placed.repartitionById(len(bounds) + 1, F.col("shard"))
                      .sortWithinPartitions("shard", "page_id", "same", F.col("payload").isNotNull(), "url")
                      .mapInArrow(_write(folder, roll_bytes, level), _MANIFEST), "archive-parts")
    final = manifest.mapInArrow(_commit(folder), _MANIFEST).drop("temporary")
    final.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = _folder(folder)
        number = lambda urn: int(urn[len(_RECORD) + 1:-1]) if urn and len(urn) > len(_RECORD) + 2 else None
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with system.open_input_stream(f"{inner}/{name}", compression=None) as source:
                    for fields, block in read_records(iter(lambda: source.read(1 << 20), b"")):
                        head, _, _ = block.partition(b"\r\n\r\n")
                        rows.append((number(fields["WARC-Record-ID"]), int(head.rpartition(b": ")[2]),
                                     fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"],
                                     number(fields.get("WARC-Refers-To"))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.string(),
                                                                 pa.int64()), strict=True)],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
    return run


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives that the manifest under ``folder`` names, their digests checked."""
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(
        _read(folder), "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
