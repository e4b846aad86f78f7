"""Run comparison against a brute-force comparison done in plain Python."""

from __future__ import annotations

from termweave.plans import corpus, jobs
from termweave.plans.tables import stored_lines
from termweave.sources import stored


def test_run_comparison_matches_brute_force(spark, sf01):
    validated = stored.validate_index_lines(stored_lines(spark, sf01, "index_lines"))
    readable = {r.run for r in stored.run_validity(validated).filter("readable").collect()}
    latest = max(readable)
    first_lines = {}
    for r in sorted(stored.readable_lines(validated).filter(f"run = '{latest}'").collect(),
                    key=lambda r: (r.part, r.line_no)):
        first_lines.setdefault(r.fields[0], r.fields)
    fresh = {r.term: (r.avg_freq, r.postings_text) for r in
             corpus.inverted_index(spark, sf01).select("term", "avg_freq", "postings_text").collect()}
    expected = {}
    for term in set(first_lines) | set(fresh):
        if term not in first_lines:
            expected[term] = "added"
        elif term not in fresh:
            expected[term] = "removed"
        else:
            fields = first_lines[term]
            stored_avg = float(fields[1].strip())
            stored_postings = fields[2] if len(fields) > 2 else ""
            same = stored_avg == fresh[term][0] and stored_postings == fresh[term][1]
            expected[term] = "same" if same else "changed"
    got = {r.term: r.status for r in jobs.run_comparison(spark, sf01).collect()}
    assert got == expected
    rows = jobs.run_comparison(spark, sf01).select("run").distinct().collect()
    assert [r.run for r in rows] == [latest]
