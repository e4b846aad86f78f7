"""Web archives (WARC) written in sorted shards, and read back.

Equal long payloads are stored once. The other pages that had them become revisit
records that refer to the stored one. Every file is a series of gzip members, one per
record, so a reader can start at any of them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.storage import NewFile, open_file, range_shards

FILES = "shard int, file int, name string, n_records long, n_bytes long, crc32 long"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload binary")
MANIFEST = pa.schema([("shard", pa.int32()), ("file", pa.int32()), ("name", pa.string()), ("n_records", pa.int64()),
                      ("n_bytes", pa.int64()), ("crc32", pa.int64())])
CONTENT = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload", pa.binary())])
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"


def one_line(value: str | None) -> str:
    """A header value without line breaks, as percent codes."""
    return (value or "").replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def archive_record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member: the archive headers, the HTTP headers, and the payload unless it is a revisit."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http + html if refers_to is None else http
    headers = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {DATE}",
               f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
               "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        headers.append(f"WARC-Target-URI: {one_line(url)}")
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {PROFILE}"]
    data = "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return gzip.compress(data, compresslevel=5, mtime=0)


def write_archives(pages: DataFrame, folder: str, *, least_bytes: int = 1000, shard_bytes: int = 64_000_000,
                   file_bytes: int = 32_000_000) -> DataFrame:
    """Write one record per row of `pages` (page_id, url, html) into `folder`.

    Rows are cut into ranges of page_id that depend on the rows alone, and sorted. A file is
    closed once it has `file_bytes` compressed bytes. So the same pages always give the same
    files. Of equal payloads of at least `least_bytes`, the page with the largest id keeps the
    payload. A null html is empty. Rows without a page_id are written first, never as
    revisits. Repeated rows are all written. Returns the table of files, which is also kept
    beside them as the manifest; files that it doesn't name are left from stopped tasks.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"))
    payloads = rows.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("size")).where(
        F.col("page_id").isNotNull() & (F.col("size") >= least_bytes)).select("page_id", "digest")
    # Only ids and digests are joined. The payloads themselves move once, to their shard.
    kept = payloads.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.min("page_id").alias("least")).where(
        F.col("least") < F.col("keeper"))
    revisits = payloads.join(kept, "digest").where(F.col("page_id") < F.col("keeper")).select(
        "page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("html"), "digest",
        F.col("keeper").alias("refers_to")).distinct()
    records = rows.select("page_id", "url", "html", F.sha1("html").alias("digest"),
                          F.lit(None).cast("long").alias("refers_to"))
    shards, shard_of = range_shards(rows, "page_id", F.octet_length("html") + 500, shard_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, shard, number, count, check = None, None, 0, 0, 0
        marked = (None, None, None)

        def close() -> pa.RecordBatch:
            out.commit()
            row = {"shard": shard, "file": number, "name": name, "n_records": count, "n_bytes": out.size,
                   "crc32": check}
            return pa.RecordBatch.from_pylist([row], MANIFEST)

        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, payload, digest, refers_to, to = (c[row].as_py() for c in batch.columns)
                if refers_to is not None:
                    # Stands right before the rows of the page that it marks as a revisit.
                    marked = (page_id, digest, refers_to)
                    continue
                if out and (to != shard or out.size >= file_bytes):
                    yield close()
                    number = number + 1 if to == shard else 0
                    out = None
                if out is None:
                    shard, count, check = to, 0, 0
                    name = f"pages-{shard:06d}-{number:05d}.warc.gz"
                    out = NewFile(folder, name)
                data = archive_record(page_id, url, payload, digest,
                                      marked[2] if marked[:2] == (page_id, digest) else None)
                out.write(data)
                check = zlib.crc32(data, check)
                count += 1
        if out:
            yield close()

    manifest = f"{folder}/_files"
    (records.unionByName(revisits).withColumn("shard", shard_of(F.col("page_id")))
     .repartitionById(shards, F.col("shard"))
     .sortWithinPartitions("shard", "page_id", "digest", F.col("refers_to").desc_nulls_last(), "url")
     .mapInArrow(write, FILES).write.parquet(manifest))
    return pages.sparkSession.read.parquet(manifest)


def members(stream, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The content of each gzip member of `stream`, holding one member at a time."""
    data = b""
    while data := data or stream.read(chunk):
        inflate, parts = zlib.decompressobj(wbits=31), []
        while data:
            parts.append(inflate.decompress(data))
            data = inflate.unused_data if inflate.eof else stream.read(chunk)
            if inflate.eof:
                break
        if not inflate.eof:
            raise ValueError("an archive ends within a record")
        yield b"".join(parts)


def parse_record(data: bytes) -> dict:
    """One record as a row of `read_archives`; a stored payload must have the digest it claims."""
    head, _, block = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.decode().rpartition("Content-Length: ")[2])
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind = headers["WARC-Type"]
    if kind == "response" and (hashlib.sha1(payload).hexdigest() != digest or len(payload) != size):
        raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
    page, target = (headers.get(key, "").removeprefix("<urn:page:").rstrip(">")
                    for key in ("WARC-Record-ID", "WARC-Refers-To"))
    url = headers.get("WARC-Target-URI")
    return {"page_id": int(page) if page else None,
            "url": url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
            "payload_bytes": size, "payload_digest": digest, "record_type": kind,
            "refers_to": int(target) if target else None, "payload": payload if kind == "response" else None}


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """The records of the archives in `folder` that the table `files` names, one row each.

    `payload_bytes` and `payload_digest` (hexadecimal SHA-1) describe the full payload of
    revisits too, whose `payload` is null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with open_file(folder, name) as stream:
                    for data in members(stream):
                        rows.append(parse_record(data))
                        size += len(data)
                        if size > 8_000_000:
                            yield pa.RecordBatch.from_pylist(rows, CONTENT)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, CONTENT)

    tasks = max(1, min(10_000, files.count()))
    return files.select("name").repartition(tasks).mapInArrow(read, RECORDS)
