"""Near copies of documents: a Jaccard join on word n-grams with Bayesian pruning.

Each text is a set of shingles, runs of five words. Bands of MinHash values bring texts
together that may be similar. Their MinHash values are then compared a few at a time.
After each step, the matches so far give the posterior probability that the similarity
reaches the threshold, and pairs for which it has become negligible are dropped. What is
left is verified on the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.components import connected, link_blocks, with_groups
from termweave.session import scratch_path

VALUES = 128
BAND = 5
STEP = 32
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: list[str | None], words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the distinct shingles of all texts, and how many each text has.

    Words are runs without ASCII white space. A text of fewer words is one shingle; one
    without a word has none.
    """
    import pandas as pd

    split = [(text or "").encode().split() for text in texts]
    lengths = np.array([len(s) for s in split], "i8")
    if not lengths.sum():
        return np.zeros(0, "u8"), np.zeros(len(texts), "i8")
    flat = np.empty(int(lengths.sum()) + words, object)
    flat[:-words] = [word for s in split for word in s]
    flat[-words:] = b""
    hashed = pd.util.hash_array(flat, categorize=False)
    owner = np.repeat(np.arange(len(texts)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(owner))  # words from here to the text's end
    out = np.zeros(len(owner), "u8")
    for k in range(words):
        out = (out ^ np.where(left > k, hashed[k:k + len(owner)], np.uint64(0))) * MIX
        out ^= out >> np.uint64(29)
    starts = (left >= words) | (left == lengths[owner])
    out, owner = out[starts], owner[starts]
    order = np.lexsort((out, owner))
    out, owner = out[order], owner[order]
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
    return out[new], np.bincount(owner[new], minlength=len(texts))


@lru_cache(maxsize=1)
def hash_functions() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(20)
    return (random.integers(0, 2**31, VALUES, "u4") * np.uint32(2) + np.uint32(1),
            random.integers(0, 2**32, VALUES, "u4", endpoint=False))


def minhash(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The MinHash values, one row per text; every text must have a shingle."""
    low = (hashes >> np.uint64(32)).astype("u4")
    begins = np.concatenate([[0], np.cumsum(counts)[:-1]])
    out = np.empty((VALUES, len(counts)), "u4")
    for k, (times, plus) in enumerate(zip(*hash_functions(), strict=True)):
        np.minimum.reduceat(low * times + plus, begins, out=out[k])
    return np.ascontiguousarray(out.T)


@lru_cache(maxsize=8)
def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """For each number of compared values, the matches that keep a pair in.

    With every similarity equally likely beforehand, m matches among n values leave a
    similarity of at least t with the probability of at most m successes in n + 1 tries at t.
    """
    out = {}
    for n in range(STEP, VALUES + 1, STEP):
        reach, m = 0.0, -1
        while reach < tolerance:
            m += 1
            reach += comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
        out[n] = m
    return out


def likely_pairs(values: np.ndarray, threshold: float, tolerance: float) -> np.ndarray:
    """A symmetric matrix of the pairs that the comparison of MinHash values leaves in."""
    n, least = len(values), least_matches(threshold, tolerance)
    out = np.zeros((n, n), bool)
    for i in range(n - 1):
        rest, matches = np.arange(i + 1, n), 0
        for done, needed in least.items():
            part = slice(done - STEP, done)
            matches = matches + (values[rest, part] == values[i, part]).sum(axis=1)
            stay = matches >= needed
            rest, matches = rest[stay], matches[stay]
            if not len(rest):
                break
        out[i, rest] = True
    return out | out.T


def similar_pairs(texts: list[str], likely: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the likely pairs really have a Jaccard similarity of `threshold` or more."""
    at = np.flatnonzero(likely.any(axis=1))
    out = np.zeros(likely.shape, bool)
    if not len(at):
        return out
    hashes, counts = shingles([texts[i] for i in at])
    owner = np.repeat(np.arange(len(at)), counts)
    _, column, uses = np.unique(hashes, return_inverse=True, return_counts=True)
    # Shingles of one text only add nothing to any intersection.
    used = uses[column] > 1
    owner, column = owner[used], (np.cumsum(uses > 1) - 1)[column[used]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(at), len(at)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((len(at), 4096), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        common += has @ has.T
    union = counts[:, None] + counts[None, :] - common
    out[np.ix_(at, at)] = common >= threshold * union - 1e-6
    return out & likely


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, `same` (equal for texts with the same words), `bands` and MinHash `values`; texts with a word only."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        for batch in batches:
            texts = batch.column(1).to_pylist()
            start, size = 0, 0
            for stop, text in enumerate(texts, 1):
                size += len(text or "")
                if size < 1_000_000 and stop < len(texts):
                    continue
                part = texts[start:stop]
                hashes, counts = shingles(part)
                full = np.flatnonzero(counts)
                if len(full):
                    values = minhash(hashes, counts[full])
                    same = [hashlib.blake2b(b" ".join(part[i].encode().split()), digest_size=16).digest() for i in full]
                    bands = np.zeros((len(full), VALUES // BAND), "u8")
                    for k in range(BAND):
                        bands = (bands ^ values[:, k:VALUES // BAND * BAND:BAND]) * MIX
                        bands ^= bands >> np.uint64(31)
                    bands = bands * np.uint64(2) + np.uint64(1)
                    bands ^= np.arange(bands.shape[1], dtype="u8") * MIX
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, stop - start).take(pa.array(full)), pa.array(same, pa.binary()),
                         pa.array(list(bands.view("i8")), pa.list_(pa.int64())),
                         pa.array([row.tobytes() for row in values], pa.binary())],
                        ["doc_id", "same", "bands", "values"])
                start, size = stop, 0

    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, same binary, bands array<long>, values binary")


def link_documents(docs: DataFrame, *, threshold: float = 0.8, tolerance: float = 1e-4,
                   block_rows: int = 1000) -> DataFrame:
    """Link documents whose sets of five-word shingles have a Jaccard similarity of at least `threshold`.

    `docs` has doc_id and text. Returns doc_id, n_links (other documents linked directly) and
    class_id (the smallest doc_id that links lead to). Texts with the same words are copies
    and stand for one item, whose links count for each. Texts that are null or have no word
    link with nothing. Rows without a doc_id keep their nulls. Rows that share a doc_id are in
    one class. Other columns are ignored.

    A pair at exactly 0.8 is missed with a probability of about 1 in 20,000 by the bands, and
    of about `tolerance` by pruning; more similar ones far more seldom.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "signatures")
    signatures(docs).write.parquet(path)
    signed = spark.read.parquet(path)
    copies = signed.groupBy("same").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    members = signed.select("doc_id", "same").join(copies, "same").drop("same")

    # Each band's texts are tied to the smallest one; groups of ties are what is compared.
    items = signed.join(copies, ["same"]).where(F.col("doc_id") == F.col("node")).select("node", F.explode("bands").alias("band"))
    hubs = items.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("far")).where("hub < far")
    groups = connected(items.join(hubs, "band").where("node > hub").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    compared = groups.join(signed.select(F.col("doc_id").alias("node"), "same", "values"), "node").join(
        copies.select("same", "copies"), "same").join(texts, "node").select("node", "root", "copies", "values", "text")

    def compare(group: tuple, table: pa.Table) -> np.ndarray:
        values = np.frombuffer(b"".join(table["values"].to_pylist()), "u4").reshape(-1, VALUES)
        return similar_pairs(table["text"].to_pylist(), likely_pairs(values, threshold, tolerance), threshold)

    linked = with_groups(members, link_blocks(compared, ["root"], block_rows, compare), "doc_id", "class_id")
    others = docs.select(F.col("doc_id").cast("long")).join(linked.select("doc_id"), "doc_id", "left_anti")
    return linked.union(others.select("doc_id", F.lit(0).cast("long"), "doc_id"))
