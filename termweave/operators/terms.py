"""Token, count and per-term statistics operators.

Every statistic derives from the `(term, doc, n)` table of `term_counts`,
which is built with a hash aggregate that combines map-side, so a frequent
term or a huge document is pre-counted inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.numbers import rounded_average
from termweave.functions.text import token_array


def tokenize(doc_lines: DataFrame) -> DataFrame:
    """One row per token occurrence: `doc, file_id, line_no, pos, term`.

    `pos` is the 1-based place of the token in its line. Case and
    punctuation are kept; blank and empty lines give no rows.
    """
    return doc_lines.select(
        "doc", "file_id", "line_no",
        F.posexplode(token_array(F.col("text"))).alias("pos", "term"),
    ).withColumn("pos", (F.col("pos") + 1).cast("bigint"))


def term_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences `n` of every term in every document: `term, doc, n`.

    The not-null conditions hold anyway (tokens are never null, and neither
    are document names); stating them here gives every later join the same
    inferred constraints, so all branches of a plan share one counting
    shuffle.
    """
    return (
        tokens.filter(F.col("term").isNotNull() & F.col("doc").isNotNull())
        .groupBy("term", "doc").agg(F.count(F.lit(1)).alias("n"))
    )


def term_counts_in_ranges(pieces: DataFrame) -> DataFrame:
    """`term_counts` of `lines_in_pieces`, dealt by ranges of terms: `term, doc, n`.

    Each piece of a file is counted where its lines are, and these counts are shuffled once,
    straight to the range of terms in which they are added up and written.
    """
    counted = (
        pieces.select("file_id", "piece", "doc", F.explode(token_array(F.col("text"))).alias("term"))
        .filter(F.col("term").isNotNull() & F.col("doc").isNotNull())
        .groupBy("file_id", "piece", "term", "doc").agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.select("term", "doc", "n").repartitionByRange("term").groupBy("term", "doc").agg(F.sum("n").alias("n"))


def term_stats(counts: DataFrame) -> DataFrame:
    """Per term: total occurrences `cf` and document frequency `df`.

    `df` counts the documents where the term occurs (`n >= 1`, which is every
    row) rather than rows, so a plan that needs only `df` still reads the
    same counting step as the other branches, and Spark reuses its shuffle
    instead of tokenizing the corpus again.
    """
    return counts.groupBy("term").agg(
        F.sum("n").cast("bigint").alias("cf"),
        F.count_if(F.col("n") >= 1).cast("bigint").alias("df"),
    )


def average_frequency(stats: DataFrame) -> DataFrame:
    """Per term: the single-precision mean `cf / df`, rounded half up to 2 decimals."""
    return stats.select("term", rounded_average(F.col("cf"), F.col("df")).alias("avg_freq"))


def document_length(counts: DataFrame) -> DataFrame:
    """Tokens per document, repeats included: `doc, doc_len`."""
    return counts.groupBy("doc").agg(F.sum("n").cast("bigint").alias("doc_len"))


def corpus_size(entries: DataFrame) -> DataFrame:
    """The number of documents `n_docs`, empty ones included, as one row.

    It is taken from the listing, never from tokens: a zero-byte file or a
    file of blank lines is still a document.
    """
    return entries.agg(F.count_distinct("doc").cast("bigint").alias("n_docs"))


def corpus_size_value(entries: DataFrame) -> Column:
    """`corpus_size` as a scalar subquery, for use inside other expressions."""
    return corpus_size(entries).scalar()


def idf_value(df: Column, n_docs: Column) -> Column:
    """`log10(N / (df + 1))`."""
    return F.log10(n_docs.cast("double") / (df + 1).cast("double"))


def idf(stats: DataFrame, n_docs: Column) -> DataFrame:
    """Inverse document frequency `log10(N / (df + 1))` per term: `term, df, idf`.

    Only the denominator gets the `+ 1`, so the value is 0 at `df = N - 1`
    and negative at `df = N`; those rows are kept.
    """
    return stats.select("term", "df", idf_value(F.col("df"), n_docs).alias("idf"))
