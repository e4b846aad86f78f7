"""Packing documents into training sequences of a fixed length, best fit first."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.chunk_table import encode_texts
from termweave.session import scratch_path

PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
PLACED = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class OpenSequences:
    """A bounded number of unfinished sequences, found by their free space.

    Bit s of `spaces` is set while some open sequence has s free places, so the tightest
    fit for a piece is the lowest set bit at or above its length. When too many are open,
    the fullest one closes. `closed` lists the sequences that take no more pieces.
    """

    def __init__(self, length: int, most_open: int, first_id: int):
        self.length = length
        self.most_open = most_open
        self.next_id = first_id
        self.by_space: dict[int, list[int]] = {}
        self.spaces = 0
        self.count = 0
        self.closed: list[int] = []

    def _take(self, space: int) -> int:
        found = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.count -= 1
        return found

    def place(self, size: int) -> tuple[int, int]:
        """The sequence for a piece of `size` tokens, and the piece's offset there."""
        fitting = self.spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.length, self.next_id
            self.next_id += 1
        left = space - size
        if left:
            self.by_space.setdefault(left, []).append(sequence)
            self.spaces |= 1 << left
            self.count += 1
            if self.count > self.most_open:
                self.closed.append(self._take((self.spaces & -self.spaces).bit_length() - 1))
        else:
            self.closed.append(sequence)
        return sequence, self.length - space


def place_pieces(batches: Iterator[list[tuple]], sequences: OpenSequences, spare: int) -> Iterator[pa.RecordBatch]:
    """Pieces (doc_id, piece, start, length, ids) with their places, as their sequences close.

    The pieces of one batch are placed longest first. Sequences that end with more than `spare`
    free places are dissolved: their pieces come last, without a sequence.
    """
    held: dict[int, list[tuple]] = {}

    def rows(found: list[tuple]) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(found), 4096):
            columns = zip(*found[start:start + 4096], strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(columns, PLACED, strict=True)], schema=PLACED)

    for pieces in batches:
        for piece in sorted(pieces, key=lambda p: -p[3]):
            sequence, offset = sequences.place(piece[3])
            held.setdefault(sequence, []).append((*piece, sequence, offset))
        yield from rows([row for sequence in sequences.closed for row in held.pop(sequence)])
        sequences.closed.clear()
    for space in sorted(sequences.by_space):
        left = [row for sequence in sequences.by_space[space] for row in held[sequence]]
        yield from rows(left if space <= spare else [(*row[:5], None, None) for row in left])


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, *, length: int = 2048,
                   most_open: int = 4096, task_tokens: int = 32_000_000) -> DataFrame:
    """Encode every text of `docs` (doc_id, text) and place it in sequences of `length` tokens.

    Each task packs the documents it reads, with at most `most_open` sequences open, so memory
    is bounded. Sequences that a task leaves more than 1% empty are packed again together with
    those of other tasks, about `task_tokens` in each new task; only these pieces are shuffled.
    So the number of sequences hardly depends on how the rows are dealt out. Only documents
    longer than a sequence are cut, into full pieces and a rest. Returns one row per piece with
    its `ids` (little-endian unsigned 32-bit numbers).

    A null text is empty and has only the end id. A null doc_id stays null. Repeated rows
    are packed as often as they stand there. Other columns are ignored. A table without rows
    gives none.
    """
    spark = docs.sparkSession

    def first_id(again: int) -> int:
        # A repeated task gets the same partition number, and so the same sequence ids.
        return (2 * TaskContext.get().partitionId() + again) << 39

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def cut(batch: pa.RecordBatch) -> list[tuple]:
            encoded = encode_texts(batch.column(1).to_pylist(), tokenizer_path, end_id, True)
            return [(doc_id, k, start // 4, len(part) // 4, part)
                    for doc_id, ids in zip(batch.column(0).to_pylist(), encoded, strict=True)
                    for k, start in enumerate(range(0, len(ids), 4 * length))
                    for part in (ids[start:start + 4 * length],)]

        yield from place_pieces(map(cut, batches), OpenSequences(length, most_open, first_id(0)), length // 100)

    def pack_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (list(zip(*(column.to_pylist() for column in batch.columns[:5]), strict=True)) for batch in batches)
        yield from place_pieces(pieces, OpenSequences(length, most_open, first_id(1)), length)

    path = scratch_path(spark, "pieces")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES).write.parquet(path)
    packed = spark.read.parquet(path)
    loose = packed.where(F.col("sequence_id").isNull())
    tasks = 1 + (loose.agg(F.sum("length")).first()[0] or 0) // task_tokens
    again = loose.repartition(tasks, "doc_id", "piece").sortWithinPartitions(F.desc("length"), "doc_id", "piece")
    return packed.where(F.col("sequence_id").isNotNull()).union(again.mapInArrow(pack_again, PIECES))
