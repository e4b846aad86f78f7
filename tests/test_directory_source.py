"""Reading a real directory of text files as a corpus."""

from __future__ import annotations

import gzip
import os

from termweave.operators import index, scoring, terms
from termweave.sources.corpus import read_corpus_dir


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(data)


def test_directory_corpus(spark, scratch):
    root = os.path.join(scratch, "corpus")
    # A made-up directory tree with awkward names and encodings.
    _write(f"{root}/a.txt", b"apple banana apple\ncherry apple\n")
    _write(f"{root}/sub/b.txt", b"banana cherry\tbanana\n")
    _write(f"{root}/c.txt.gz", gzip.compress(b"cherry Date date,\n"))
    _write(f"{root}/d.txt", b"")
    _write(f"{root}/a b.txt", b"\xef\xbb\xbfspace\n")
    _write(f"{root}/c+d%.txt", b"a\xffb\n")
    _write(f"{root}/书.txt", b"ideograph\n")
    _write(f"{root}/_SUCCESS", b"")
    _write(f"{root}/.hidden", b"secret words\n")
    entries, lines = read_corpus_dir(spark, root)
    docs = sorted(r.doc for r in entries.collect())
    assert docs == sorted(["a.txt", "b.txt", "c.txt.gz", "d.txt", "a b.txt", "c+d%.txt", "书.txt"])
    assert terms.corpus_size(entries).first().n_docs == 7
    texts = {r.doc: r.text for r in lines.collect() if r.doc in ("a b.txt", "c+d%.txt", "c.txt.gz")}
    assert texts == {"a b.txt": "space", "c+d%.txt": "a\ufffdb", "c.txt.gz": "cherry Date date,"}
    counts = terms.term_counts(terms.tokenize(lines))
    postings = {r.term: r.postings_text for r in index.inverted_index(counts).collect()}
    assert postings["cherry"] == "a.txt:1;b.txt:1;c.txt.gz:1;"
    assert "secret" not in postings
    scores = {(r.doc, r.term): r.tfidf for r in scoring.tfidf(counts, terms.corpus_size_value(entries)).collect()}
    assert scores[("a.txt", "cherry")] < 0.2
