"""Phrases and neighbouring words against a plain search through whole files."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from termweave.operators import phrases, terms


def _corpus(spark):
    # Made-up files: equal names, blank lines, and words that run on over line ends.
    rng = random.Random(4)
    files = {i: [" ".join(rng.choice("aaabbc") for _ in range(rng.randrange(5))) for _ in range(rng.randrange(1, 40))]
             for i in range(12)}
    rows = [(f"d{i % 9}", i, k, text) for i, lines in files.items() for k, text in enumerate(lines, 1)]
    tokens = {i: " ".join(lines).split() for i, lines in files.items()}
    return spark.createDataFrame(rows, "doc string, file_id long, line_no long, text string"), tokens


def test_phrases_are_found_across_lines_but_not_across_files(spark):
    doc_lines, tokens = _corpus(spark)
    queries = ["a a", "a b a", " b\t\tc ", "a", "a a a a", "a x", None, " ", "b a c b", "a a"]
    lookups = spark.createDataFrame(list(enumerate(queries)), "lookup_id long, query string")
    want = Counter()
    for lookup_id, query in enumerate(queries):
        phrase = (query or "").split()
        for file_id, words in tokens.items():
            want[lookup_id, f"d{file_id % 9}"] += sum(
                words[i:i + len(phrase)] == phrase for i in range(len(words) - len(phrase) + 1) if phrase)
    counts = terms.term_counts(terms.tokenize(doc_lines))
    found = phrases.phrase_search(lookups, doc_lines, counts).collect()
    assert {(r.lookup_id, r.doc): r.hits for r in found} == {key: n for key, n in want.items() if n}


def test_places_run_on_over_blocks_of_lines(spark):
    doc_lines, tokens = _corpus(spark)
    found = defaultdict(dict)
    for row in phrases.placed_lines(doc_lines, lines_per_block=3).collect():
        found[row.file_id] |= {row["first"] + i: token for i, token in enumerate(row.tokens)}
    assert {i: [places[k] for k in range(len(places))] for i, places in found.items()} == {
        i: words for i, words in tokens.items() if words}


def test_neighbours_are_counted_once(spark):
    doc_lines, tokens = _corpus(spark)
    want = Counter(pair for words in tokens.values() for pair in zip(words, words[1:]))
    assert {(r["first"], r.second): r.n for r in phrases.neighbour_counts(doc_lines).collect()} == want


def test_runs_of_tokens_go_over_lines_and_blocks(spark):
    doc_lines, tokens = _corpus(spark)
    want = sorted((i, k, " ".join(words[k:k + n])) for i, words in tokens.items() for n in (2, 3)
                  for k in range(len(words) - n + 1))
    for size in (3, 10_000):
        runs = phrases.token_runs(doc_lines, places_per_block=size)
        assert sorted(map(tuple, runs.select("file_id", "place", "run").collect())) == want
