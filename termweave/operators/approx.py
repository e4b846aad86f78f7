"""Approximate statistics with bounded memory, for corpora too large to count exactly.

* Document frequency per term: a HyperLogLog sketch of document names per
  term (`hll_sketch_agg`), built straight from the tokens without the exact
  `(term, doc)` shuffle. Small sets stay in the sketch's exact list mode, so
  rare terms are counted exactly; large ones carry about 1.6% relative error.
* Vocabulary size: one large HyperLogLog sketch over all tokens.
* Heaviest terms: a mergeable Misra-Gries summary per task (at most
  `counters` terms each), merged by summing; estimates undercount by at
  most `total tokens / (counters + 1)`.
* Quantiles of the average frequency: Spark's `percentile_approx`.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators.ranking import top_rows

# HyperLogLog sketch size (log2 of the number of buckets) for per-term
# document frequencies: relative standard error about 1.04 / sqrt(2**12).
DF_SKETCH_LG_K = 12

# Sketch size for the vocabulary: relative standard error about 0.4%.
VOCABULARY_SKETCH_LG_K = 16


def approx_document_frequency(tokens: DataFrame, lg_k: int = DF_SKETCH_LG_K) -> DataFrame:
    """`term, df_est`: estimated distinct documents per term."""
    return tokens.groupBy("term").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("doc", lg_k)).cast("double").alias("df_est"))


def approx_vocabulary_size(tokens: DataFrame, lg_k: int = VOCABULARY_SKETCH_LG_K) -> DataFrame:
    """One row `terms_est`: the estimated number of distinct terms."""
    return tokens.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("term", lg_k)).cast("double").alias("terms_est"))


def _misra_gries(counters: int):
    """A per-partition Misra-Gries summary over batches of terms.

    Each Arrow batch is counted exactly (vectorized), added to the running
    counters, and whenever more than `counters` terms are held, the largest
    stay and every count is lowered by the (counters + 1)-th largest, to
    zero at least. Terms at zero stay held, so that a flat vocabulary still
    gives terms. Memory stays within `counters` terms plus one batch.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["term"].value_counts()
            held = held.add(counts, fill_value=0).astype("int64")
            if len(held) > counters:
                largest = held.nlargest(counters + 1)
                held = (largest.iloc[:-1] - largest.iloc[-1]).clip(lower=0)
        yield pd.DataFrame({"term": held.index.astype(object), "count": held.values.astype("int64")})
    return summarize


def approx_top_terms(tokens: DataFrame, k: int = 100, counters: int = 2000) -> DataFrame:
    """The about `k` most frequent terms: `position, term, cf_est`.

    The summed per-task summaries undercount every term by at most
    `total tokens / (counters + 1)`, so any term whose true count clears
    the k-th largest by twice that bound is returned.
    """
    summaries = tokens.select("term").mapInPandas(_misra_gries(counters), "term string, count long")
    merged = summaries.groupBy("term").agg(F.sum("count").cast("double").alias("cf_est"))
    return top_rows(merged, [F.col("cf_est").desc(), F.col("term").asc()], k).select(
        "position", "term", "cf_est")


# The quantiles reported for the average frequency.
AVG_FREQ_QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_avg_freq_quantiles(averages: DataFrame, probabilities: list[float] | None = None,
                              accuracy: int = 10000) -> DataFrame:
    """One row per probability `p`: `value`, an average frequency at about that rank."""
    ps = list(probabilities or AVG_FREQ_QUANTILES)
    values = averages.agg(F.percentile_approx("avg_freq", ps, accuracy).alias("_values"))
    return values.select(
        F.posexplode("_values").alias("_i", "value")
    ).select(F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("_i") + 1).alias("p"), "value")
