"""Stored-folder queries match their DuckDB statements, and reject what they must."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termweave.plans import stored as stored_plans
from termweave.sources import stored

STORED_QUERIES = [
    "read_index", "quarantine_index_lines", "read_term_weights", "quarantine_weight_lines",
    "parse_postings", "check_postings", "stored_average_mismatch", "index_run_summary",
    "tfidf_from_weights", "index_run_failures", "weight_run_failures",
]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "run string, part string, line_no bigint, line string")


def test_check_postings_example(spark):
    lines = _lines(spark, [
        ("r", "p", 1, "x\t1.00\ta:1;a:1;"),
        ("r", "p", 2, "y\t0.00\ta:0;"),
        ("r", "p", 3, "z\t1.00\ta:;"),
        ("r", "p", 4, "w\t2.00\ta:2;"),
    ])
    got = {tuple(r) for r in stored.check_postings(lines).collect()}
    assert got == {("r", "x", "a", "duplicate"), ("r", "y", "a", "non_positive"), ("r", "z", "a", "malformed")}


def test_duplicate_across_lines_of_a_term(spark):
    lines = _lines(spark, [("r", "p", 1, "x\t1.00\ta:1;"), ("r", "q", 7, "x\t1.00\tb:1;a:1;")])
    got = {tuple(r) for r in stored.check_postings(lines).collect()}
    assert got == {("r", "x", "a", "duplicate")}


def test_index_run_with_bad_line_gives_no_rows(spark):
    lines = _lines(spark, [
        ("good", "part-r-00000", 1, "a\t1.50\tx:1;y:2;\t"),
        ("good", "part-r-00001", 1, "b\t 2.00 \tx:2;"),
        ("bad", "part-r-00000", 1, "a\t1.00\tx:1;"),
        ("bad", "part-r-00000", 2, "lonely"),
        ("bad", "part-r-00001", 1, "c\tn/a\tx:1;"),
    ])
    rows = stored.read_index(lines).select("run", "term", "avg_freq").collect()
    assert sorted(tuple(r) for r in rows) == [("good", "a", 1.5), ("good", "b", 2.0)]
    failures = stored.failed_runs(stored.validate_index_lines(lines)).collect()
    assert [(r.run, r.line, r.reason) for r in failures] == [("bad", "lonely", "fields")]


def test_weight_validation_reasons(spark):
    lines = _lines(spark, [
        ("r", "p", 1, "d\tt\t3\t-9.4E-4\t"),
        ("r", "p", 2, "d\tt\t3"),
        ("r", "p", 3, "d\tt\tx3\t0.1"),
        ("r", "p", 4, "d\tt\t3\tNaN?"),
        ("r", "p", 5, "d\tt\t3\t0.1\t0.2"),
        ("s", "p", 1, "d\tu\t2\tInfinity"),
    ])
    reasons = {r.line_no: (r.fields, r.reason) for r in stored.quarantine_weight_lines(lines).collect()}
    assert reasons == {2: (3, "fields"), 3: (4, "count"), 4: (4, "idf"), 5: (5, "fields")}
    rows = stored.read_term_weights(lines).collect()
    assert [(r.run, r.n, r.idf) for r in rows] == [("s", 2, float("inf"))]


def test_weights_read_from_every_part(spark):
    lines = _lines(spark, [
        ("r", "part-r-00000", 1, "a\tt\t1\t0.5"),
        ("r", "part-r-00001", 1, "a\tu\t3\t0.25"),
    ])
    scores = {(r.doc, r.term): r.tfidf for r in
              stored_plans.scoring.tfidf_from_weights(stored.read_term_weights(lines), ["run"]).collect()}
    assert scores == {("a", "t"): 0.125, ("a", "u"): 0.1875}


def test_stored_average_mismatch_recomputes_in_float(spark):
    lines = _lines(spark, [
        ("r", "p", 1, "t\t1.03\t" + "".join(f"d{i}:1;" for i in range(39)) + "d39:2;"),
        ("r", "p", 2, "u\t1.02\t" + "".join(f"d{i}:1;" for i in range(39)) + "d39:2;"),
    ])
    rows = stored.stored_average_mismatch(lines).select("term", "stored", "recomputed").collect()
    assert [tuple(r) for r in rows] == [("t", 1.03, 1.02)]
    assert stored.stored_average_mismatch(lines).filter(F.col("term") == "u").count() == 0


def test_fields_end_where_the_line_ends(spark):
    # Made-up lines whose last characters other software takes for line ends.
    lines = spark.createDataFrame(
        [("r1", "p", 1, "a\t1.5\u0085\tx:1;"), ("r2", "p", 1, "a\t1.50\tx\u0085y:1;x\u2028y:2;")],
        "run string, part string, line_no long, line string")
    assert [r.run for r in stored.read_index(lines).collect()] == ["r2"]
    postings = {(r.doc, r.n) for r in stored.parse_postings(lines).filter("run = 'r2'").collect()}
    assert postings == {("x\u0085y", 1), ("x\u2028y", 2)}
    assert stored.check_postings(lines.filter("run = 'r2'")).count() == 0
    weights = spark.createDataFrame([("w", "p", 1, "d\tt\t1\t0.5\r")],
                                    "run string, part string, line_no long, line string")
    assert stored.read_term_weights(weights).count() == 0
