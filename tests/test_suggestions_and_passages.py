"""Spelling suggestions and passages against plain searches through everything."""

from __future__ import annotations

import random

import pytest

from termweave.operators.passages import search_result_passages
from termweave.operators.spelling import spelling_suggestions


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _plain(term: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in term)


def test_suggestions_are_the_nearest_terms(spark):
    # Made-up terms, many of them short, with capitals, accents and signs beyond 16 bits.
    rng = random.Random(7)
    made = sorted({"".join(rng.choice("abcdABéÉ😀") for _ in range(rng.choice([1, 2, 2, 3, 4, 5, 7, 9, 14])))
                   for _ in range(1200)})
    rng.shuffle(made)
    missing, known = made[:250], [(term, rng.randrange(1, 9)) for term in made[250:]]
    want = set()
    for term in missing:
        near = sorted((d, -df, other.encode(), other) for other, df in known
                      for d in (_distance(_plain(term), _plain(other)),) if d <= 2)
        want |= {(term, i, other, d, -df) for i, (d, df, _, other) in enumerate(near[:3], 1)}
    found = spelling_suggestions(spark.createDataFrame([(t,) for t in missing + missing[:9]], "term string"),
                                 spark.createDataFrame(known, "term string, df long")).collect()
    assert len(found) == len(want)
    assert {tuple(row) for row in found} == want


def test_no_terms_no_suggestions(spark):
    terms = spark.createDataFrame([("a", 1)], "term string, df long")
    assert spelling_suggestions(terms.select("term").limit(0), terms).isEmpty()
    assert spelling_suggestions(terms.select("term"), terms.limit(0)).isEmpty()


@pytest.mark.parametrize("places_per_block", [7, 10_000])
def test_passages_hold_the_most_terms(spark, places_per_block):
    # Made-up files: equal names, blank lines, and passages that run on over line ends.
    rng = random.Random(5)
    files = {i: [" ".join(rng.choice("aabbccdefghijklmnop") for _ in range(rng.choice([0, 1, 3, 30])))
                 for _ in range(rng.randrange(1, 25))] for i in range(12)}
    lines = spark.createDataFrame([(f"d{i % 9}", i, k, text) for i, texts in files.items()
                                   for k, text in enumerate(texts, 1)],
                                  "doc string, file_id long, line_no long, text string")
    queries = ["a b", "b a a", "d e f g", "p", "zz", None, "a zz o"]
    results, want = [], set()
    for lookup_id, query in enumerate(queries):
        terms = set((query or "").split())
        for position, doc in enumerate(sorted({f"d{i % 9}" for i in files}), 1):
            options = []
            for file_id in (i for i in files if f"d{i % 9}" == doc):
                words = [(word, k) for k, text in enumerate(files[file_id], 1) for word in text.split()]
                for at, (word, line_no) in enumerate(words):
                    if word in terms:
                        passage = [w for w, _ in words[at:at + 6]]
                        options.append((-len(terms & set(passage)), file_id, at, line_no, " ".join(passage)))
            if options:
                matched, file_id, _, line_no, passage = min(options)
                results.append((lookup_id, position, doc))
                want.add((lookup_id, position, doc, -matched, file_id, line_no, passage))
    found = search_result_passages(
        spark.createDataFrame(results, "lookup_id long, position int, doc string"),
        spark.createDataFrame(list(enumerate(queries)), "lookup_id long, query string"), lines,
        width=6, places_per_block=places_per_block).collect()
    assert len(found) == len(want)
    assert {tuple(row) for row in found} == want


def test_single_tokens_are_not_moved_to_find_passages(spark):
    lines = spark.createDataFrame([("d", 1, 1, "a b c")], "doc string, file_id long, line_no long, text string")
    found = search_result_passages(
        spark.createDataFrame([(1, 1, "d")], "lookup_id long, position int, doc string"),
        spark.createDataFrame([(1, "b")], "lookup_id long, query string"), lines)
    assert [tuple(row) for row in found.collect()] == [(1, 1, "d", 1, 1, 1, "b c")]
    assert "posexplode" not in found._jdf.queryExecution().optimizedPlan().toString()
