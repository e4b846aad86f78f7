"""Token ids of a corpus in compact binary files, for training jobs to read in parallel.

A file holds the ids of whole documents in ascending document order:

    8 bytes   TOKENS01
    8 bytes   length of the header, little-endian
    header    JSON: the size of the frequency table and one checkpoint per block
    table     ids, then their shares, each as 32-bit numbers, deflated
    blocks    per block: document ids and lengths (64-bit, deflated), then coded ids

A checkpoint gives a block's place, sizes, first token and CRC-32. With the shared table
it is all a reader needs to decode that block alone.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.llm.chunk_table import encode_texts
from termweave.llm.storage import NewFile, open_file, range_shards
from termweave.llm.token_coding import Coder, FrequencyTable

MAGIC = b"TOKENS01"
FILES = "shard int, file int, name string, n_docs long, n_tokens long, n_bytes long"


def write_file(folder: str, name: str, doc_ids: list[int], tokens: list[bytes],
               block_tokens: int) -> int:
    """Write one file and return its size in bytes."""
    ids = np.frombuffer(b"".join(tokens), "<u4")
    lengths = np.array([len(t) // 4 for t in tokens], "<i8")
    table = FrequencyTable.of(ids)
    coder = Coder(table)
    packed_table = zlib.compress(table.ids.tobytes() + table.shares.tobytes())
    ends = np.cumsum(lengths)
    checkpoints, blocks, offset, doc, first = [], [], 0, 0, 0
    while doc < len(doc_ids):
        # Whole documents until the block is full; a longer one has a block of its own.
        stop = max(doc + 1, int(np.searchsorted(ends, first + block_tokens, side="right")))
        last = int(ends[stop - 1])
        docs = zlib.compress(np.array(doc_ids[doc:stop], "<i8").tobytes() + lengths[doc:stop].tobytes())
        block = docs + coder.encode(ids[first:last])
        checkpoints.append({"offset": offset, "bytes": len(block), "doc_bytes": len(docs), "docs": stop - doc,
                            "first": first, "tokens": last - first, "crc32": zlib.crc32(block)})
        blocks.append(block)
        offset, doc, first = offset + len(block), stop, last
    header = json.dumps({"table_bytes": len(packed_table), "bits": table.bits, "blocks": checkpoints}).encode()
    out = NewFile(folder, name)
    for part in (MAGIC, len(header).to_bytes(8, "little"), header, packed_table, *blocks):
        out.write(part)
    out.commit()
    return out.size


def read_blocks(folder: str, name: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Document ids, their lengths, all their tokens, and the place of the first token, by block."""
    with open_file(folder, name) as stream:
        if stream.read(8) != MAGIC:
            raise ValueError(f"{folder}/{name} is not a token file")
        header = json.loads(stream.read(int.from_bytes(stream.read(8), "little")))
        table = np.frombuffer(zlib.decompress(stream.read(header["table_bytes"])), "<u4")
        half = len(table) // 2
        coder = Coder(FrequencyTable(table[:half], table[half:], header["bits"]))
        begin = stream.tell()
        for at in header["blocks"]:
            stream.seek(begin + at["offset"])
            block = stream.read(at["bytes"])
            if zlib.crc32(block) != at["crc32"]:
                raise ValueError(f"{folder}/{name}: the block at token {at['first']} is damaged")
            docs = np.frombuffer(zlib.decompress(block[:at["doc_bytes"]]), "<i8")
            tokens = coder.decode(block[at["doc_bytes"]:], at["tokens"])
            yield docs[:at["docs"]], docs[at["docs"]:], tokens, at["first"]


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, *,
                 shard_bytes: int = 16_000_000, file_tokens: int = 4_000_000,
                 block_tokens: int = 1_048_576) -> DataFrame:
    """Encode every text of `docs` (doc_id, text) and write token files into `folder`.

    A null text is empty and has only the end id. Rows without a doc_id are left out, since
    they have no place in the order. Repeated rows are written as often as they stand there.
    Other columns are ignored. A table without rows makes no file. Returns the table of
    files, which is also kept beside them as the manifest.
    """
    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    shards, shard_of = range_shards(rows, "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)) + 1, shard_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        tokens: list[bytes] = []
        size, shard, number = 0, None, 0

        def close() -> pa.RecordBatch:
            name = f"tokens-{shard:06d}-{number:05d}.bin"
            written = write_file(folder, name, ids, tokens, block_tokens)
            row = (shard, number, name, len(ids), size, written)
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.int32(), pa.string(), pa.int64(),
                                                        pa.int64(), pa.int64()), strict=True)],
                ["shard", "file", "name", "n_docs", "n_tokens", "n_bytes"])

        for batch in batches:
            texts = batch.column("text").to_pylist()
            for to, doc_id, encoded in zip(batch.column("shard").to_pylist(), batch.column("doc_id").to_pylist(),
                                           encode_texts(texts, tokenizer_path, end_id, False), strict=True):
                if ids and (to != shard or size >= file_tokens):
                    yield close()
                    number = number + 1 if to == shard else 0
                    ids, tokens, size = [], [], 0
                shard = to
                ids.append(doc_id)
                tokens.append(encoded)
                size += len(encoded) // 4
        if ids:
            yield close()

    manifest = f"{folder}/_files"
    (rows.withColumn("shard", shard_of(F.col("doc_id"))).repartitionById(shards, F.col("shard"))
     .sortWithinPartitions("shard", "doc_id").mapInArrow(write, FILES).write.parquet(manifest))
    return docs.sparkSession.read.parquet(manifest)


def read_tokens(files: DataFrame, folder: str) -> DataFrame:
    """Documents of the token files in `folder`: doc_id, start, n_tokens, ids.

    `start` counts the ids of all documents before this one, over all files. `ids` are
    little-endian unsigned 32-bit numbers.
    """
    # Offsets of the shards first, then of the files in a shard: few rows meet in one task.
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("file")) - F.col("n_tokens")
    placed = files.withColumn("within", within).join(shards, "shard").select(
        "name", (F.col("within") + F.col("before")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for doc_ids, lengths, tokens, first in read_blocks(folder, name):
                    ends = np.cumsum(lengths)
                    offsets = np.concatenate([[0], ends * 4]).astype("<i4")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids), pa.array(ends - lengths + (start + first)), pa.array(lengths),
                         pa.Array.from_buffers(pa.binary(), len(doc_ids),
                                               [None, pa.py_buffer(offsets), pa.py_buffer(tokens)])],
                        ["doc_id", "start", "n_tokens", "ids"])

    tasks = max(1, min(10_000, files.count()))
    return placed.repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
