"""The inverted index: per term, its rounded average and sorted posting list.

A posting list is one row per term whose size grows with the term's
document frequency. It is built only where the result is that list; every
other job (ranking, TF-IDF, search) works from the flat `(term, doc, n)`
counts instead, which stay splittable however common a term is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.numbers import rounded_average


def _sorted_postings() -> Column:
    # Structs compare field by field, so this orders by doc (unique within a
    # term) in binary string order: '10' before '2', 'Notes' before 'notes'.
    return F.array_sort(F.collect_list(F.struct(F.col("doc"), F.col("n"))))


def postings_text(postings: Column) -> Column:
    """A posting list as text: `doc:n;` for each entry, ending with `;`."""
    return F.array_join(
        F.transform(postings, lambda p: F.concat(p["doc"], F.lit(":"), p["n"].cast("string"), F.lit(";"))),
        "",
    )


def posting_lists(counts: DataFrame) -> DataFrame:
    """Per term: `postings` sorted by doc, and the same list as `postings_text`."""
    return (
        counts.groupBy("term").agg(_sorted_postings().alias("postings"))
        .withColumn("postings_text", postings_text(F.col("postings")))
    )


def inverted_index(counts: DataFrame, keys: tuple[str, ...] = ("term",)) -> DataFrame:
    """Per term (or other `keys`): `avg_freq`, `postings` and `postings_text`, in one aggregation.

    The total and the document count come from the same grouping that
    collects the postings, so the counts are shuffled once.
    """
    return (
        counts.groupBy(*keys).agg(
            F.sum("n").alias("_cf"),
            F.count(F.lit(1)).alias("_df"),
            _sorted_postings().alias("postings"),
        )
        .select(
            *keys,
            rounded_average(F.col("_cf"), F.col("_df")).alias("avg_freq"),
            "postings",
            postings_text(F.col("postings")).alias("postings_text"),
        )
    )
