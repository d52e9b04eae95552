"""Write pages as WARC archives in deterministic shards, and read archives back.

Pages are range-sorted by id into shards of about equal size. A shard's task writes one gzip member per record and
begins a new file when the compressed size reaches a limit. Each file is written under a temporary name and renamed when
it is whole; the manifest, written last, names the files that count. A task that runs twice writes the same bytes under
the same names, and files outside the manifest are never read.

A payload that an earlier page already has is written as a revisit record that refers to that page's record.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from prepframe.session import materialize, new_run_dir

SHARD_BYTES = 32_000_000
FILE_BYTES = 16_000_000
LEAST_SHARED_BYTES = 100
BOUND_SAMPLE = 10_000
DATE = "2024-01-01T00:00:00Z"
_ID_SPACE = 0x70616765_7265_4001 << 64
_NO_ID_SPACE = 0x70616765_6e6f_4001 << 64
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int | None, digest: str) -> str:
    """A record's name; its last 64 bits are the page's id, or part of the digest for a page without id."""
    low = int(digest[:16], 16) if page_id is None else page_id & (1 << 64) - 1
    return f"<urn:uuid:{uuid.UUID(int=(_NO_ID_SPACE if page_id is None else _ID_SPACE) | low)}>"


def page_of(record: str | None) -> int | None:
    """The page id in a record's name."""
    if not record:
        return None
    value = uuid.UUID(record[10:-1]).int
    low = value & (1 << 64) - 1
    return None if value >> 64 << 64 != _ID_SPACE else low - (1 << 64) * (low >> 63)


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record, compressed."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id(page_id, digest)), ("WARC-Date", DATE)]
    if url is not None:
        fields.append(("WARC-Target-URI", "".join(f"%{ord(c):02X}" if c <= " " else c for c in url)))
    if refers_to is not None:
        fields += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", record_id(refers_to, digest))]
    fields += [("WARC-Payload-Digest", f"sha256:{digest}"), ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
               ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


class _ShardWriter:
    """Files of one shard: records go to a temporary file that gets its name when it is full."""

    def __init__(self, folder: str, file_bytes: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.file_bytes, self.shard, self.out = file_bytes, None, None

    def add(self, shard: int, record: bytes) -> Iterator[dict]:
        if self.out and (shard != self.shard or self.size + len(record) > self.file_bytes):
            yield self.close()
        if shard != self.shard:
            self.shard, self.number = shard, 0
        if not self.out:
            self.name = f"pages-{shard:06d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.out, self.size, self.records, self.digest = self.store.open_output_stream(self.temporary, compression=None), 0, 0, hashlib.sha256()
            self.number += 1
        self.out.write(record)
        self.digest.update(record)
        self.size += len(record)
        self.records += 1

    def close(self) -> dict:
        self.out.close()
        self.out = None
        self.store.move(self.temporary, f"{self.folder}/{self.name}")
        return {"file": self.name, "records": self.records, "bytes": self.size, "sha256": self.digest.hexdigest()}


def _write(batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int) -> Iterator[pa.RecordBatch]:
    """Write sorted rows. A row without a page tells that a page's payload is a copy of another page's."""
    writer, done, copies, page = _ShardWriter(folder, file_bytes), [], {}, None
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            for row in batch.slice(start, 500).to_pylist():
                if row["page_id"] != page:
                    page, copies = row["page_id"], {}
                if not row["is_page"]:
                    copies[row["digest"]] = row["refers_to"]
                    continue
                payload = (row["html"] or "").encode()
                digest = hashlib.sha256(payload).hexdigest()
                done += writer.add(row["shard"], _record(page, row["url"], payload, digest, copies.get(digest)))
    if writer.out:
        done.append(writer.close())
    if done:
        yield pa.RecordBatch.from_pylist(done)


def write_warc(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> str:
    """Write one record per page to a new ``folder`` and return it; by default one under the shared output folder.

    The payload is the HTML in UTF-8, null as empty. Among pages with equal payloads of at least ``LEAST_SHARED_BYTES`` that
    with the smallest id holds it and the others revisit it. A page without an id can revisit, but is never referred to.
    Bounds of shards are read off ``BOUND_SAMPLE`` ids at most, picked by a hash, so reruns write the same files.
    """
    spark = pages.sparkSession
    folder = folder or new_run_dir(spark, "warc")
    raw = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    digests = materialize(pages.select(F.col(id_col).alias("page_id"), F.sha2(raw, 256).alias("digest"), F.octet_length(raw).alias("size")), "digests")
    first = (digests.filter(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1 and refers_to is not null").drop("n"))
    copies = digests.join(first, "digest").filter("page_id is null or page_id != refers_to").distinct()
    total = digests.agg(F.sum("size")).first()[0] or 0
    shards = max(1, ceil(total / shard_bytes))
    sample = np.sort([r[0] for r in digests.filter("page_id is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(BOUND_SAMPLE).collect()])
    bounds = np.unique(sample[[len(sample) * i // shards for i in range(1, shards)]]).tolist() if len(sample) else []
    shard = F.lit(0)
    if bounds:
        shard = F.coalesce(F.size(F.filter(F.lit(bounds), lambda b: b <= F.col("page_id"))), F.lit(0))
    rows = (pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                         F.lit(None).cast("string").alias("digest"), F.lit(None).cast("long").alias("refers_to"), F.lit(True).alias("is_page"))
            .union(copies.select("page_id", F.lit(None), F.lit(None), "digest", "refers_to", F.lit(False)))
            .withColumn("shard", shard))
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    (rows.repartition(max(1, len(bounds) + 1), "shard").sortWithinPartitions("shard", "page_id", "is_page", "url", "html")
     .mapInArrow(lambda b: _write(b, folder, file_bytes), "file string, records long, bytes long, sha256 string")
     .write.parquet(f"{folder}/manifest"))
    return folder


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive."""
    with gzip.GzipFile(fileobj=stream) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {line[:40]!r}")
            fields = {}
            while (line := file.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            block = file.read(int(fields["Content-Length"]))
            if file.read(4) != b"\r\n\r\n":
                raise ValueError("a record is cut off")
            yield fields, block


def read_warc(spark, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives that the manifest of ``folder`` names.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` (SHA-256) and
    ``payload`` (null for revisits, or always if not asked for). Digests are checked; a mismatch is an error.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for fields, block in _records(stream):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        whole = fields["WARC-Type"] == "response"
                        if hashlib.sha256(block).hexdigest() != fields["WARC-Block-Digest"].removeprefix("sha256:") or whole and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {name}")
                        size = int(head.rpartition(b"Content-Length: ")[2])
                        rows.append((page_of(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], page_of(fields.get("WARC-Refers-To")),
                                     size, digest, payload if whole and with_payload else None))
                        held += len(payload) if with_payload else 100
                        if held > 4_000_000:
                            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema)
                            rows, held = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count())).mapInArrow(
        work, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
