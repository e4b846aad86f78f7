"""TF-IDF scoring: term frequency times inverse document frequency.

The per-document length and the per-term IDF are aggregates of the flat
counts joined back to them: adaptive execution broadcasts a side only when
its measured size is under the broadcast threshold and otherwise splits
skewed partitions of the sort-merge join.

Text folders are written in order, so their rows are dealt by ranges of
terms or documents anyway. `weights_in_ranges` and `scores_in_ranges` take
the totals there with a window, which moves nothing more. A term has one row
per document and a document one per term, so neither outgrows a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from termweave.operators.terms import document_length, idf, idf_value, term_stats


def term_weights(counts: DataFrame, idfs: DataFrame) -> DataFrame:
    """Counts with their term's IDF attached: `doc, term, n, idf`."""
    return counts.join(idfs.select("term", "idf"), "term").select("doc", "term", "n", "idf")


def _group_in_order(key: str, then: str) -> WindowSpec:
    # Ordered as the rows are written, so that they are sorted once.
    return Window.partitionBy(key).orderBy(then).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def weights_in_ranges(counts: DataFrame, n_docs: Column, in_ranges: bool = False) -> DataFrame:
    """`term_weights` of all counts, dealt by ranges of terms: `doc, term, n, idf`.

    Counts that are already dealt so (`in_ranges`) stay where they are.
    """
    df = F.count(F.lit(1)).over(_group_in_order("term", "doc"))
    dealt = counts if in_ranges else counts.repartitionByRange("term")
    return dealt.withColumn("df", df).select(
        "doc", "term", "n", idf_value(F.col("df"), n_docs).alias("idf"))


def scores_in_ranges(weights: DataFrame) -> DataFrame:
    """`tfidf_from_weights` of one folder's weights, dealt by ranges of documents: `doc, term, tfidf`."""
    lengths = F.sum("n").over(_group_in_order("doc", "term"))
    return weights.select("doc", "term", "n", "idf").repartitionByRange("doc").withColumn("doc_len", lengths).select(
        "doc", "term", ((F.col("n").cast("double") / F.col("doc_len").cast("double")) * F.col("idf")).alias("tfidf"))


def term_frequency(counts: DataFrame, lengths: DataFrame | None = None) -> DataFrame:
    """Share of its document's tokens that each term takes: `doc, term, tf`."""
    lengths = document_length(counts) if lengths is None else lengths
    return counts.join(lengths, "doc").select(
        "doc", "term", (F.col("n").cast("double") / F.col("doc_len").cast("double")).alias("tf"))


def tfidf_from_weights(weights: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Scores `(n / doc_len) * idf` from term weights, using the stored IDF as it is.

    `group` names extra key columns (such as a stored run) within which
    documents and their lengths are separate.
    """
    keys = list(group or [])
    lengths = weights.groupBy(*keys, "doc").agg(F.sum("n").alias("doc_len"))
    return weights.join(lengths, [*keys, "doc"]).select(
        *keys, "doc", "term",
        ((F.col("n").cast("double") / F.col("doc_len").cast("double")) * F.col("idf")).alias("tfidf"),
    )


def tfidf(counts: DataFrame, n_docs: Column, only_terms: DataFrame | None = None) -> DataFrame:
    """Scores of every (doc, term): `doc, term, tfidf`, unrounded.

    `n_docs` is the corpus size (a scalar subquery over the listing, or a
    literal to score a slice against a larger collection). With
    `only_terms` (a `term` column), only those terms are scored: the IDF
    table is cut to them first with an inner join, which the optimizer
    keeps above the counting step (a semi join would be pushed below it and
    fork the shared tokenizing shuffle), and the counts then meet that
    small table before the document lengths.
    """
    lengths = document_length(counts)
    idfs = idf(term_stats(counts), n_docs).select("term", "idf")
    if only_terms is None:
        scored = counts.join(lengths, "doc").join(idfs, "term")
    else:
        idfs = idfs.join(only_terms.select("term").distinct(), "term")
        scored = counts.join(idfs, "term").join(lengths, "doc")
    return scored.select(
        "doc", "term",
        ((F.col("n").cast("double") / F.col("doc_len").cast("double")) * F.col("idf")).alias("tfidf"),
    )


def zero_or_negative_idf_terms(stats: DataFrame, n_docs: Column) -> DataFrame:
    """Terms in all documents or all but one: `term, df, idf` with idf <= 0."""
    return idf(stats.filter(F.col("df") >= n_docs - 1), n_docs)


def document_keywords(scores: DataFrame, k: int = 10) -> DataFrame:
    """Each document's `k` highest-scored terms: `doc, position, term, tfidf`.

    A row-number filter on a window lets Spark keep only the top `k` rows per
    document in each task before the shuffle, so a very long document sends
    at most `k` rows per task.
    """
    order = Window.partitionBy("doc").orderBy(F.col("tfidf").desc(), F.col("term").asc())
    return (
        scores.withColumn("position", F.row_number().over(order))
        .filter(F.col("position") <= k)
        .select("doc", "position", "term", "tfidf")
    )
