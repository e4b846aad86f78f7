"""Near copies among vectors, found through a pivot-permutation index.

A vector is described by which reference vectors (pivots) are nearest to it, in order.
Vectors that point the same way have nearly the same list. For every label and pivot there
is an inverted list of the vectors near that pivot. Two vectors of one list that share
enough pivots are candidates, and their exact cosine decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.components import link_blocks, with_groups
from termweave.session import scratch_path


def unit_rows(vectors: list[bytes]) -> np.ndarray:
    """Vectors of one length, given as bytes of doubles, scaled to length 1."""
    rows = np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)
    # Scaled first by the largest component, so that squares neither overflow nor vanish.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, label, `size` and `vector` (bytes of doubles) of rows that can link at all."""
    values = F.col("embedding").cast("array<double>")
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.array(v, "<f8") for v in batch.column(2).to_pylist()]
            good = np.array([bool(np.isfinite(v).all() and v.any()) for v in found], bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(good)), batch.column(1).filter(pa.array(good)),
                 pa.array([len(v) for v, ok in zip(found, good, strict=True) if ok], pa.int32()),
                 pa.array([(v + 0.0).tobytes() for v, ok in zip(found, good, strict=True) if ok], pa.binary())],
                ["vec_id", "label", "size", "vector"])

    return rows.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), values).mapInArrow(
        pack, "vec_id long, label string, size int, vector binary")


def apart(vectors: np.ndarray, most: float) -> np.ndarray:
    """The rows whose cosine with every row kept before them is at most `most`.

    A large group of near copies would otherwise give many pivots that lie close together,
    and chance would decide which of them are nearest.
    """
    kept = np.zeros(vectors.shape)
    count = 0
    for row in vectors:
        if not count or (kept[:count] @ row).max() <= most:
            kept[count] = row
            count += 1
    return kept[:count]


def link_vectors(embeddings: DataFrame, *, threshold: float = 0.93, nearest: int = 8, shared: int = 2,
                 block_rows: int = 1000) -> DataFrame:
    """Link vectors of the same label whose cosine is at least `threshold`.

    `embeddings` has vec_id, embedding (an array of numbers) and label. Returns vec_id,
    n_links, component_id (the smallest vec_id that links lead to) and kept (whether that is
    the vector itself). Vectors that are null, empty, all zero, or hold a null or a number
    that isn't finite link with nothing, as do rows without a label. Vectors of different
    lengths never link. Equal rows are copies and link with each other. A row without a
    vec_id keeps its nulls and stays. Other columns are ignored.

    The pivots are a sample of the vectors, four times the square root of their number but
    at most 8192, without those close to another one. Every vector is indexed. Candidates share at least `shared` of their
    `nearest` pivots; a few links below that overlap may be missed, none is invented.
    """
    spark = embeddings.sparkSession
    path = scratch_path(spark, "vectors")
    # Copies of a vector are one item from here on.
    vectors = usable_vectors(embeddings)
    vectors.groupBy("label", "size", "vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")).write.parquet(path)
    items = spark.read.parquet(path)
    pivots = {}
    for size, rows in items.groupBy("size").count().collect():
        wanted = min(8192, max(64, 4 * isqrt(rows)))
        sample = items.where(F.col("size") == size).orderBy(F.xxhash64("vector"), "vector").limit(wanted)
        pivots[size] = apart(unit_rows(sorted({row[0] for row in sample.select("vector").collect()})), 0.8)
    index = spark.sparkContext.broadcast(pivots)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near: list = [None] * batch.num_rows
            sizes, vectors_ = batch.column(1).to_numpy(), batch.column(2).to_pylist()
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                for part in np.array_split(at, len(at) // 2000 + 1):
                    close = unit_rows([vectors_[i] for i in part]) @ index.value[size].T
                    for i, order in zip(part, np.argsort(-close, axis=1, kind="stable")[:, :nearest], strict=True):
                        near[i] = order
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.list_(pa.int32()))],
                                             [*batch.schema.names, "near"])

    described = items.select("label", "size", "vector", "node", "copies").mapInArrow(
        describe, "label string, size int, vector binary, node long, copies long, near array<int>")
    lists = described.withColumn("pivot", F.explode("near"))

    def compare(group: tuple, table: pa.Table) -> np.ndarray:
        near = np.array(table["near"].to_pylist())
        known, place = np.unique(near, return_inverse=True)
        has = np.zeros((len(near), len(known)), np.float32)
        np.put_along_axis(has, place.reshape(near.shape), 1, axis=1)
        before = has[:, known < group[2]]
        # Of all the lists that hold both, the one of the first pivot decides about a pair.
        candidates = (has @ has.T >= min(shared, near.shape[1])) & (before @ before.T == 0)
        unit = unit_rows(table["vector"].to_pylist())
        return candidates & (unit @ unit.T >= threshold)

    links = link_blocks(lists, ["label", "size", "pivot"], block_rows, compare)
    members = vectors.join(items.select("label", "size", "vector", "node", "copies"), ["label", "size", "vector"])
    linked = with_groups(members, links, "vec_id", "component_id")
    others = embeddings.select(F.col("vec_id").cast("long")).join(linked.select("vec_id"), "vec_id", "left_anti")
    return linked.union(others.select("vec_id", F.lit(0).cast("long"), "vec_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
