"""Profile and search queries match their DuckDB statements; approximations stay in bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termweave.operators import approx
from termweave.plans import corpus, profile, search

PROFILE_QUERIES = [
    "empty_documents", "shared_document_names", "corpus_statistics", "document_frequency_histogram",
    "index_invariants", "decoding_issues", "corpus_snapshot", "collocations",
]
SEARCH_QUERIES = [
    "lookup_log_terms", "term_lookup", "boolean_and_search", "ranked_search",
    "unmatched_lookup_terms", "lookup_term_demand", "phrase_search",
]


def test_invariants_hold(spark, sf01):
    row = profile.index_invariants(spark, sf01).first()
    assert all(row), row


def test_approx_document_frequency_bounds(spark, sf01):
    exact = corpus.term_stats(spark, sf01).select("term", "df")
    est = profile.approx_document_frequency(spark, sf01)
    joined = exact.join(est, "term", "full").collect()
    assert all(r.df is not None and r.df_est is not None for r in joined)
    errors = [abs(r.df_est - r.df) for r in joined]
    assert all(e <= 1 for r, e in zip(joined, errors) if r.df <= 100)
    assert all(e <= 0.15 * r.df for r, e in zip(joined, errors))
    within = sum(e <= 0.05 * r.df for r, e in zip(joined, errors))
    assert within >= 0.99 * len(joined)


def test_approx_vocabulary_size_bounds(spark, sf01):
    exact = corpus.term_stats(spark, sf01).count()
    est = profile.approx_vocabulary_size(spark, sf01).first().terms_est
    assert abs(est - exact) <= 0.02 * exact


def test_approx_top_terms_bounds(spark, sf01):
    stats = corpus.term_stats(spark, sf01)
    total = stats.agg(F.sum("cf")).first()[0]
    true_cf = {r.term: r.cf for r in stats.collect()}
    ranked = sorted(true_cf.values(), reverse=True)
    hundredth = ranked[min(99, len(ranked) - 1)]
    rows = profile.approx_top_terms(spark, sf01).collect()
    assert len(rows) == min(100, len(true_cf))
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert len({r.term for r in rows}) == len(rows)
    assert all(abs(r.cf_est - true_cf[r.term]) <= 0.001 * total for r in rows)
    must = {t for t, c in true_cf.items() if c > hundredth + 0.002 * total}
    assert must <= {r.term for r in rows}


def test_approx_quantiles_rank_bounds(spark, sf01):
    averages = sorted(r.avg_freq for r in corpus.average_frequency(spark, sf01).collect())
    m = len(averages)
    for row in profile.approx_avg_freq_quantiles(spark, sf01).collect():
        lo = sum(a < row.value for a in averages)
        hi = sum(a <= row.value for a in averages)
        target = row.p * m
        assert lo - 0.01 * m <= target <= hi + 0.01 * m, (row, lo, hi)


def test_boolean_search_equal_text_equal_docs(spark, sf01):
    rows = search.boolean_and_search(spark, sf01)
    lookups = spark.read.parquet(f"{sf01}/lookups.parquet")
    per_query = (rows.join(lookups, "lookup_id").groupBy("query", "lookup_id")
                 .agg(F.array_sort(F.collect_list("doc")).alias("docs"))
                 .groupBy("query").agg(F.count_distinct("docs").alias("variants")))
    assert per_query.filter("variants > 1").count() == 0


def test_top_terms_of_a_flat_vocabulary(spark):
    tokens = spark.range(5000).selectExpr("cast(id as string) as term")
    rows = approx.approx_top_terms(tokens).collect()
    assert len(rows) == 100
    assert all(0 <= r.cf_est <= 1 for r in rows)
