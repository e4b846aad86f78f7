"""Text quality by how much better good text's dictionary compresses it than bad text's.

Two zstandard dictionaries are made, one of text labelled good and one of text labelled
bad. Every text is compressed with both. The normalised difference of the two sizes, and
the size itself, become a probability by logistic regression on labelled texts that neither
dictionary has seen.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.samples import labelled_sample

# Dictionaries help most at the start of a frame, so whole texts are compressed in short blocks.
BLOCK = 512


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionaries for bad and good text, and the weights that turn sizes into a probability."""

    bad: bytes
    good: bytes
    weights: tuple[float, ...]
    share_good: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability of each text being good; for an empty one, the share of good text."""
        if not self.weights:
            return np.full(len(texts), self.share_good)
        features = compressed_sizes(texts, self.bad, self.good)
        scores = 1 / (1 + np.exp(-np.clip(features @ np.array(self.weights), -30, 30)))
        return np.where([bool(text) for text in texts], scores, self.share_good)


@lru_cache(maxsize=4)
def compressor(dictionary: bytes):
    import zstandard

    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


def compressed_sizes(texts: list[str | None], bad: bytes, good: bytes) -> np.ndarray:
    """Per text: 1, the normalised size difference, and how far repetition shrinks it."""
    by_bad, by_good = compressor(bad).compress, compressor(good).compress
    rows = []
    for text in texts:
        data = (text or "").encode()
        blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)] or [b""]
        a, b = sum(len(by_bad(x)) for x in blocks), sum(len(by_good(x)) for x in blocks)
        rows.append((1.0, 10 * (a - b) / max(a, b), min(0.0, float(np.log(max(a, b) / max(1, len(data)) / 0.4)))))
    return np.array(rows).reshape(-1, 3)


def logistic_weights(features: np.ndarray, good: np.ndarray, ridge: float = 0.1) -> tuple[float, ...]:
    """Logistic regression by Newton's method, with a small penalty that keeps it finite."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (good - p) - ridge * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(w) for w in weights)


def dictionary_of(texts: list[str], size: int) -> bytes:
    """A dictionary of what `texts` have in common, of up to `size` bytes.

    zstandard can't train on a handful of blocks; these are then the dictionary themselves.
    """
    import zstandard

    blocks = [data[i:i + BLOCK] for text in texts for data in (text.encode(),) for i in range(0, len(data), BLOCK)]
    try:
        return zstandard.train_dictionary(min(size, max(1024, sum(map(len, blocks)) // 8)), blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:size]


def fit_quality(docs: DataFrame, labels: DataFrame | None = None, *, per_label: int = 1000, chars: int = 8_000_000,
                dictionary_bytes: int = 112_640) -> CompressionClassifier:
    """Learn from `docs` (doc_id, text, quality), where quality is 1 for good and 0 for bad text.

    The quality may also come from a table `labels` (doc_id, quality); then only the sampled texts are moved.

    The sample is bounded by `per_label`, the most texts of either kind, and by about `chars`
    characters of each kind. Texts are used whole. Two thirds of them make the dictionaries, and
    the rest, which they don't know, the probability; a single text does both. Probabilities are
    for text with the labels' own share of good text.
    Without labels of one kind there is nothing to compare, and every score is that share, or 0.5
    without any label.
    """
    known = F.col("quality").isin(0, 1)
    if labels is None:
        docs = marked = docs.where(known)
    else:
        labels = labels.where(known)
        marked = docs.select("doc_id").join(labels, "doc_id")
    texts: dict[int, list[str]] = {0: [], 1: []}
    for label, text in labelled_sample(docs, "quality", per_label, chars, labels):
        if text:
            texts[int(label)].append(text)
    counts = {row[0]: row[1] for row in marked.groupBy("quality").count().collect()}
    share = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
    if not texts[0] or not texts[1]:
        return CompressionClassifier(b"", b"", (), share)
    bad, good = (dictionary_of([t for k, t in enumerate(texts[label]) if k % 3] or texts[label], dictionary_bytes)
                 for label in (0, 1))
    held = [(text, label) for label in (0, 1) for text in texts[label][::3]]
    known = np.array([float(label) for _, label in held])
    first, *others = logistic_weights(compressed_sizes([text for text, _ in held], bad, good), known)
    # The sample has as many bad texts as good ones, or nearly so; the corpus need not.
    odds = lambda part: np.log(part / (1 - part))
    return CompressionClassifier(bad, good, (float(first + odds(share) - odds(known.mean())), *others), share)


def quality_score(text: Column, classifier: CompressionClassifier, spark) -> Column:
    """The probability, 0 to 1, that the whole of `text` is good."""
    shared = spark.sparkContext.broadcast(classifier)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series(shared.value.score(texts.where(texts.notna(), None).tolist()))

    return score(text)
