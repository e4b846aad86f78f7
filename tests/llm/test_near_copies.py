"""Links between near copies of documents and vectors against comparing every pair, and web archives."""

import hashlib
import random

import numpy as np
import pytest

from termweave.llm.components import connected
from termweave.llm.jaccard_join import link_documents
from termweave.llm.vector_dedup import link_vectors
from termweave.llm.warc import read_archives, write_archives


def groups(ids, pairs):
    """The smallest id that pairs lead to, for every id."""
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def test_connected_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(30)] + [(50, 60), (70, 60), (80, 80), (None, 3)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(pairs, "a long, b long")).collect()}
    ends = {i for a, b in pairs[:-2] for i in (a, b)}
    assert found == groups(ends, pairs[:-2])
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block_rows", [1000, 7])
def test_document_links_match_all_pairs(spark, block_rows):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    base = [[word() for _ in range(120)] for _ in range(3)]
    texts = [None, "", "  ", "one two", "one two", "one  two\n", "one two three", *[" ".join(b) for b in base] * 2]
    for _ in range(40):
        changed = list(rng.choice(base))
        for _ in range(rng.randrange(5)):
            changed[rng.randrange(len(changed))] = word()
        texts.append(" ".join(changed))
    rows = [(i * 7 % 101, text, 0) for i, text in enumerate(texts)]
    sets = {i: shingle_set(text) for i, text, _ in rows}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([*rows, (None, "one two", 0)], "doc_id long, text string, n_links int")
    found = link_documents(docs, block_rows=block_rows).collect()
    assert len(found) == len(rows) + 1
    found = {r.doc_id: r for r in found if r.doc_id is not None}
    assert {i: r.class_id for i, r in found.items()} == groups(sets, pairs)
    assert {i: r.n_links for i, r in found.items()} == {i: sum(i in p for p in pairs) for i in sets}
    assert link_documents(docs.limit(0)).count() == 0


def test_vector_links_match_all_pairs(spark):
    random_ = np.random.default_rng(2)
    centres = random_.normal(size=(12, 16))
    vectors = [centres[i % 12] + random_.normal(size=16) * 0.12 for i in range(240)]
    vectors += [vectors[0], vectors[0] * 3, np.zeros(16), np.full(16, np.nan), np.full(16, 1e200)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(900, None, 0), (901, [], 0), (902, [1.0, None], 0), (903, rows[0][1], None), (904, [1.0, 2.0], 0)]
    usable = {i: (np.array(v) / np.abs(v).max(), label) for i, v, label in rows[:242] + rows[244:245]}
    cosine = lambda a, b: a @ b / np.sqrt((a @ a) * (b @ b))
    pairs = [(a, b) for a, (v, x) in usable.items() for b, (w, y) in usable.items()
             if a < b and x == y and cosine(v, w) >= 0.93]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"), block_rows=50).collect()}
    assert set(found) == {row[0] for row in rows}
    links = sum(r.n_links for r in found.values())
    assert 0.9 * 2 * len(pairs) <= links <= 2 * len(pairs)
    assert all(found[i].n_links == 0 and found[i].kept for i in (242, 243, 900, 901, 902, 903, 904))
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_archives_round_trip(spark, scratch):
    # Made-up pages: equal long ones, equal short ones, nulls and line breaks in an address.
    long = "<p>é</p>" * 200
    pages = [(1, "http://a/1", long), (2, "http://a/2\nx%", long), (3, None, "short"), (4, "http://a/4", "short"),
             (5, "http://a/5", None), (6, "http://a/6", long), (7, "u", "\r\n\r\n" * 400), (None, "http://a/n", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    results = []
    for k, parts in enumerate((1, 4)):
        folder = f"{scratch}/w{k}"
        files = write_archives(table.repartition(parts), folder, shard_bytes=3000, file_bytes=500)
        results.append(sorted(tuple(r) for r in files.collect()))
        rows = {r.page_id: r for r in read_archives(files, folder).collect()}
        for page_id, url, html in pages:
            r, payload = rows[page_id], (html or "").encode()
            assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payload), hashlib.sha1(payload).hexdigest())
            revisit = page_id in (1, 2)
            assert (r.record_type, r.refers_to) == (("revisit", 6) if revisit else ("response", None))
            assert r.payload == (None if revisit else payload)
    assert results[0] == results[1]  # the files don't depend on how the rows were dealt out
    assert write_archives(table.limit(0), scratch + "/none").count() == 0
