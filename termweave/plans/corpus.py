"""Corpus queries: each takes a session and a folder of input tables.

These are the engine's statistics over a listed corpus, from its lines and
tokens up to the inverted index, the word-sort ranking and TF-IDF scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators import index, ranking, scoring, terms, topics
from termweave.plans.tables import Corpus


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Document lines of the corpus, named by base name."""
    return Corpus(spark, folder).doc_lines


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """The number of documents, empty ones included."""
    return terms.corpus_size(Corpus(spark, folder).entries)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Every token occurrence with its document, line and place in the line."""
    return Corpus(spark, folder).tokens


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every term in every document."""
    return Corpus(spark, folder).counts.select("term", "doc", "n")


def term_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Total occurrences and document frequency of every term."""
    return Corpus(spark, folder).stats


def average_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per term, the float mean count per containing document, two decimals."""
    return terms.average_frequency(Corpus(spark, folder).stats)


def idf(spark: SparkSession, folder: str) -> DataFrame:
    """Per term, `log10(N / (df + 1))`."""
    corpus = Corpus(spark, folder)
    return terms.idf(corpus.stats, corpus.n_docs)


def document_length(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per document."""
    return terms.document_length(Corpus(spark, folder).counts)


def posting_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per term, its documents and counts in document-name order."""
    return index.posting_lists(Corpus(spark, folder).counts)


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per term, the rounded average frequency and the sorted posting list."""
    return index.inverted_index(Corpus(spark, folder).counts)


def inverted_index_by_path(spark: SparkSession, folder: str) -> DataFrame:
    """The inverted index with documents keyed by full path."""
    return index.inverted_index(Corpus(spark, folder, doc_key="path").counts)


def word_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Every term ranked by its rounded average, highest first."""
    return ranking.word_sort(terms.average_frequency(Corpus(spark, folder).stats))


def top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 terms with the highest rounded average frequency."""
    return ranking.top_terms(terms.average_frequency(Corpus(spark, folder).stats))


def term_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Per (doc, term): its count and the term's IDF."""
    corpus = Corpus(spark, folder)
    return scoring.term_weights(corpus.counts, terms.idf(corpus.stats, corpus.n_docs))


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per (doc, term): the term's share of the document's tokens."""
    return scoring.term_frequency(Corpus(spark, folder).counts)


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF score of every term in every document."""
    corpus = Corpus(spark, folder)
    return scoring.tfidf(corpus.counts, corpus.n_docs)


def tfidf_by_path(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF scores with documents keyed by full path."""
    corpus = Corpus(spark, folder, doc_key="path")
    return scoring.tfidf(corpus.counts, corpus.n_docs)


# The collection size that `tfidf_with_corpus_size` scores against.
LARGER_COLLECTION_SIZE = 1_000_000


def tfidf_with_corpus_size(spark: SparkSession, folder: str,
                           n_docs: int = LARGER_COLLECTION_SIZE) -> DataFrame:
    """TF-IDF with the corpus size given instead of counted."""
    return scoring.tfidf(Corpus(spark, folder).counts, F.lit(n_docs).cast("bigint"))


def zero_or_negative_idf_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Terms in every document or all but one."""
    corpus = Corpus(spark, folder)
    return scoring.zero_or_negative_idf_terms(corpus.stats, corpus.n_docs)


def document_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-scored terms of every document."""
    corpus = Corpus(spark, folder)
    return scoring.document_keywords(scoring.tfidf(corpus.counts, corpus.n_docs))


def document_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in 20 topics, each named by its five heaviest terms."""
    corpus = Corpus(spark, folder)
    return topics.document_topics(scoring.tfidf(corpus.counts, corpus.n_docs))
