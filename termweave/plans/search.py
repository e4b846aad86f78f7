"""Lookup-log queries: splitting lookups and answering them from the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweave.operators import passages, phrases, scoring, search, spelling
from termweave.plans.tables import Corpus, lookups


def lookup_log_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct terms of every lookup."""
    return search.lookup_log_terms(lookups(spark, folder))


def term_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency and total occurrences of every lookup term."""
    corpus = Corpus(spark, folder)
    return search.term_lookup(search.lookup_log_terms(lookups(spark, folder)), corpus.stats)


def boolean_and_search(spark: SparkSession, folder: str) -> DataFrame:
    """Documents containing all terms of each lookup."""
    corpus = Corpus(spark, folder)
    return search.boolean_and_search(lookups(spark, folder), corpus.counts, corpus.n_docs)


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents of each lookup by summed TF-IDF."""
    corpus = Corpus(spark, folder)
    asked = lookups(spark, folder)
    scores = scoring.tfidf(corpus.counts, corpus.n_docs, only_terms=search.lookup_log_terms(asked))
    return search.ranked_search(asked, scores, n_docs=corpus.n_docs)


def unmatched_lookup_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Looked-up terms the corpus never contains."""
    corpus = Corpus(spark, folder)
    return search.unmatched_lookup_terms(search.lookup_terms_with_time(lookups(spark, folder)), corpus.stats)


def lookup_term_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Lookups per day and term, beside the term's document frequency."""
    corpus = Corpus(spark, folder)
    return search.lookup_term_demand(search.lookup_terms_with_time(lookups(spark, folder)), corpus.stats)


def phrase_search(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold each lookup's words in a row, with the number of places."""
    corpus = Corpus(spark, folder)
    return phrases.phrase_search(lookups(spark, folder), corpus.doc_lines, corpus.counts)


def search_result_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passage of every document that ranked search returns which holds the most of the lookup's terms."""
    return passages.search_result_passages(
        ranked_search(spark, folder), lookups(spark, folder), Corpus(spark, folder).doc_lines)


def spelling_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three corpus terms that are likely meant by each looked-up term that the corpus lacks."""
    stats = Corpus(spark, folder).stats
    asked = search.lookup_log_terms(lookups(spark, folder)).select("term").distinct()
    return spelling.spelling_suggestions(asked.join(stats, "term", "left_anti"), stats)
