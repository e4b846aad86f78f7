"""Corpus profile, health and approximate-statistics queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweave.operators import approx, phrases, profile, terms
from termweave.plans.tables import Corpus
from termweave.sources.corpus import read_corpus


def empty_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that count in N but hold no token."""
    corpus = Corpus(spark, folder)
    return profile.empty_documents(corpus.entries, corpus.doc_lines, corpus.counts)


def shared_document_names(spark: SparkSession, folder: str) -> DataFrame:
    """Base names held by several listing entries, merged into one document."""
    return profile.shared_document_names(Corpus(spark, folder).entries)


def corpus_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile: documents, tokens, vocabulary, pairs, largest list and document."""
    corpus = Corpus(spark, folder)
    return profile.corpus_statistics(corpus.entries, corpus.counts)


def document_frequency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of terms per document frequency."""
    return profile.document_frequency_histogram(Corpus(spark, folder).stats)


def index_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """One-row report of the laws tying counts, lengths and N together."""
    corpus = Corpus(spark, folder)
    return profile.index_invariants(corpus.entries, corpus.tokens, corpus.counts)


def decoding_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, lines with replacement characters or byte-order marks."""
    corpus = Corpus(spark, folder)
    return profile.decoding_issues(read_corpus(corpus.files, corpus.lines, keep_bom=True))


def corpus_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every file path."""
    return profile.corpus_snapshot(Corpus(spark, folder).entries)


def approx_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated document frequency of every term, from per-term sketches."""
    return approx.approx_document_frequency(Corpus(spark, folder).tokens)


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct terms."""
    return approx.approx_vocabulary_size(Corpus(spark, folder).tokens)


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """About the 100 most frequent terms, from bounded per-task summaries."""
    return approx.approx_top_terms(Corpus(spark, folder).tokens)


def approx_avg_freq_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of the terms' average frequency."""
    return approx.approx_avg_freq_quantiles(terms.average_frequency(Corpus(spark, folder).stats))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of words that stand next to each other more often than chance explains."""
    return phrases.collocations(Corpus(spark, folder).doc_lines)
