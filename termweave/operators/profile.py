"""Corpus profiles and health checks.

Each report is a handful of aggregates over the listing, the distinct lines
or the flat counts; one-row reports combine their aggregates as scalar
subqueries rather than cross joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import BYTE_ORDER_MARK, REPLACEMENT_CHARACTER
from termweave.operators.scoring import term_frequency
from termweave.operators.terms import average_frequency, document_length, term_stats


def empty_documents(entries: DataFrame, doc_lines: DataFrame, counts: DataFrame) -> DataFrame:
    """Documents with no token in any entry: `doc, files, lines`.

    `files` counts the document's entries, `lines` its distinct lines
    (blank ones included, 0 when it has none).
    """
    files = entries.groupBy("doc").agg(F.count(F.lit(1)).alias("files"))
    lines = doc_lines.groupBy("doc").agg(F.count(F.lit(1)).alias("lines"))
    with_tokens = counts.select("doc").distinct()
    return (
        files.join(with_tokens, "doc", "left_anti")
        .join(lines, "doc", "left")
        .select("doc", "files", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
    )


def shared_document_names(entries: DataFrame) -> DataFrame:
    """Names held by two or more document entries: `doc, files, paths` (sorted)."""
    return (
        entries.groupBy("doc").agg(
            F.count(F.lit(1)).alias("files"),
            F.array_sort(F.collect_set("path")).alias("paths"),
        )
        .filter(F.col("files") >= 2)
    )


def corpus_statistics(entries: DataFrame, counts: DataFrame) -> DataFrame:
    """One row: `n_docs, tokens, distinct_terms, pairs, longest_posting, longest_doc`."""
    stats = term_stats(counts)
    longest_doc = document_length(counts).agg(F.max("doc_len")).scalar()
    n_docs = entries.agg(F.count_distinct("doc")).scalar()
    return stats.agg(
        F.coalesce(F.sum("cf"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_terms"),
        F.coalesce(F.sum("df"), F.lit(0)).cast("bigint").alias("pairs"),
        F.coalesce(F.max("df"), F.lit(0)).cast("bigint").alias("longest_posting"),
    ).select(
        n_docs.cast("bigint").alias("n_docs"),
        "tokens", "distinct_terms", "pairs", "longest_posting",
        F.coalesce(longest_doc, F.lit(0)).cast("bigint").alias("longest_doc"),
    )


def document_frequency_histogram(stats: DataFrame) -> DataFrame:
    """How many terms have each document frequency: `df, terms`."""
    return stats.groupBy("df").agg(F.count(F.lit(1)).alias("terms"))


def index_invariants(entries: DataFrame, tokens: DataFrame, counts: DataFrame) -> DataFrame:
    """One row of booleans, each true when its law holds over the whole corpus."""
    stats = term_stats(counts)
    lengths = document_length(counts)
    n_docs = entries.agg(F.count_distinct("doc")).scalar()
    token_total = tokens.agg(F.count(F.lit(1))).scalar()
    length_total = lengths.agg(F.coalesce(F.sum("doc_len"), F.lit(0))).scalar()
    # A posting is a distinct document of a term; counting them needs no posting list.
    postings = counts.groupBy("term").agg(F.count_distinct(F.when(F.col("n") >= 1, F.col("doc"))).alias("_postings"))
    postings_ok = (
        postings.join(stats, "term", "full")
        .agg(F.bool_and(F.coalesce(F.col("_postings") == F.col("df"), F.lit(False)))).scalar()
    )
    avg_ok = average_frequency(stats).agg(F.bool_and(F.col("avg_freq") >= 1)).scalar()
    tf_ok = (
        term_frequency(counts, lengths).groupBy("doc").agg(F.sum("tf").alias("total"))
        .agg(F.bool_and(F.abs(F.col("total") - 1) <= 1e-9)).scalar()
    )
    return stats.agg(
        F.coalesce(F.sum("cf"), F.lit(0)).alias("_cf"),
        F.coalesce(F.max("df"), F.lit(0)).alias("_max_df"),
    ).select(
        ((F.col("_cf") == length_total) & (F.col("_cf") == token_total)).alias("cf_equals_lengths"),
        (F.col("_max_df") <= n_docs).alias("df_within_n"),
        F.coalesce(postings_ok, F.lit(True)).alias("postings_equal_df"),
        F.coalesce(avg_ok, F.lit(True)).alias("avg_at_least_one"),
        F.coalesce(tf_ok, F.lit(True)).alias("tf_sums_to_one"),
    )


def decoding_issues(raw_doc_lines: DataFrame) -> DataFrame:
    """Per document with damaged lines: `doc, replacement_lines, bom_lines, lines`.

    Takes document lines before the byte-order mark is removed.
    """
    text = F.col("text")
    return (
        raw_doc_lines.groupBy("doc").agg(
            F.count_if(text.contains(REPLACEMENT_CHARACTER)).alias("replacement_lines"),
            F.count_if(text.startswith(BYTE_ORDER_MARK)).alias("bom_lines"),
            F.count(F.lit(1)).alias("lines"),
        )
        .filter((F.col("replacement_lines") > 0) | (F.col("bom_lines") > 0))
    )


def corpus_snapshot(entries: DataFrame) -> DataFrame:
    """The current version of every path: `path, file_id, name, modified_at, ingested_at, versions`.

    The latest `modified_at` wins, ties by later `ingested_at`, then larger
    `file_id`.
    """
    latest = F.max(F.struct("modified_at", "ingested_at", "file_id", "name"))
    return (
        entries.groupBy("path").agg(latest.alias("_v"), F.count(F.lit(1)).alias("versions"))
        .select("path", "_v.file_id", "_v.name", "_v.modified_at", "_v.ingested_at", "versions")
    )
