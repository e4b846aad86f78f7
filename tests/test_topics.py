"""Topics of made-up documents whose subjects are known."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from termweave.operators import scoring
from termweave.operators.topics import document_topics


def _scores(spark):
    # Four subjects with 40 words each, between many words that all documents share.
    rng = random.Random(11)
    rows = []
    for i in range(160):
        words = Counter(f"common{rng.randrange(50)}" for _ in range(60))
        words += Counter(f"s{i % 4}-{rng.randrange(40)}" for _ in range(12))
        rows += [(f"d{i}", word, n) for word, n in words.items()]
    counts = spark.createDataFrame([*rows, ("dull", "everywhere", 1), *((f"d{i}", "everywhere", 1) for i in range(160))],
                                   "doc string, term string, n long")
    return scoring.tfidf(counts, F.lit(161))


def test_planted_subjects_are_found_whatever_the_order(spark):
    scores = _scores(spark)
    found = {row.doc: row for row in document_topics(scores, k=4).collect()}
    assert len(found) == 161 and found["dull"].topic is None
    subjects = defaultdict(set)
    for i in range(160):
        subjects[found[f"d{i}"].topic].add(i % 4)
        assert all(term.startswith(f"s{i % 4}-") for term in found[f"d{i}"].terms)
    assert sorted(subjects.values(), key=min) == [{0}, {1}, {2}, {3}]
    again = document_topics(scores.repartition(7, "term").orderBy(F.desc("term")), k=4).collect()
    assert {row.doc: row for row in again} == found


def test_documents_without_telling_terms_have_no_topic(spark):
    scores = _scores(spark)
    assert document_topics(scores.limit(0)).isEmpty()
    rows = document_topics(scores.filter("doc = 'dull'")).collect()
    assert [tuple(row) for row in rows] == [("dull", None, None, None)]
    one = document_topics(scores.filter("doc = 'd0'"), k=4).collect()
    assert [(row.doc, row.topic, row.similarity) for row in one] == [("d0", 0, 1.0)]
