"""Incremental maintenance: stream restarts, upsert replays and version replacement."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from termweave.operators import index, terms
from termweave.sources.corpus import document_entries, read_corpus
from termweave.streaming.arrivals import ARRIVAL_SCHEMA, ArrivalIndexer
from termweave.streaming.upsert import IndexStore, landing_batches

T0 = dt.datetime(2026, 1, 1)


def _arrival(file_id, path, line_no, text, hours):
    name = path.rsplit("/", 1)[-1]
    at = T0 + dt.timedelta(hours=hours)
    return (file_id, path, name, False, None, at, at, None, line_no, text)


def _write(spark, rows, path):
    spark.createDataFrame(rows, ARRIVAL_SCHEMA).coalesce(1).write.parquet(path)


def test_stream_counts_survive_a_restart(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    # Made-up arrivals: a copy of a line re-delivered in a later file, an empty file and a hidden one.
    _write(spark, [_arrival(1, "/a/x.txt", 1, "b a b", 0), _arrival(2, "/a/empty.txt", None, None, 0),
                   _arrival(3, "/a/.hidden", 1, "zzz", 0)], f"{landing}/f1")
    ArrivalIndexer(spark, root, ("counts", "index", "scores", "top")).run(f"{landing}/*")
    _write(spark, [_arrival(1, "/a/x.txt", 1, "b a b", 0), _arrival(4, "/b/x.txt", 1, "a c", 5)], f"{landing}/f2")
    indexer = ArrivalIndexer(spark, root, ("counts", "index", "scores", "top"))
    indexer.run(f"{landing}/*")
    counts = {(r.term, r.doc): r.n for r in indexer.current_counts().collect()}
    assert counts == {("a", "x.txt"): 2, ("b", "x.txt"): 2, ("c", "x.txt"): 1}
    postings = {r.term: r.postings_text for r in indexer.current_index().collect()}
    assert postings == {"a": "x.txt:2;", "b": "x.txt:2;", "c": "x.txt:1;"}
    # Two documents (x.txt and empty.txt), so every idf is log10(2 / 2) = 0.
    assert {r.tfidf for r in indexer.current_scores().collect()} == {0.0}
    assert [r.term for r in indexer.current_top().orderBy("position").collect()] == ["a", "b", "c"]


def _listing(spark, rows):
    return spark.createDataFrame(rows, "file_id bigint, path string, name string, is_dir boolean, "
                                       "modified_at timestamp, ingested_at timestamp")


def test_upsert_replaces_versions_and_replays_cleanly(spark, scratch):
    files = _listing(spark, [
        (1, "/a/n.txt", "n.txt", False, T0, T0),
        (2, "/b/n.txt", "n.txt", False, T0, T0),
        (3, "/a/n.txt", "n.txt", False, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=100)),
        (4, "/c/o.txt", "o.txt", False, T0 - dt.timedelta(days=9), T0 + dt.timedelta(days=200)),
        (5, "/c/o.txt", "o.txt", False, T0 - dt.timedelta(days=20), T0 + dt.timedelta(days=300)),
    ])
    lines = spark.createDataFrame(
        [(1, 1, "old words"), (2, 1, "words"), (3, 1, "new words"), (4, 1, "kept"), (5, 1, "stale")],
        "file_id bigint, line_no bigint, text string")
    entries = landing_batches(document_entries(files), "quarter")
    store = IndexStore(spark, os.path.join(scratch, "store"))
    starts = sorted({r.batch_start for r in entries.select("batch_start").collect()})
    for batch_id, start in enumerate(starts):
        batch = entries.filter(F.col("batch_start") == F.lit(start)).drop("batch_start")
        store.apply(batch, lines, batch_id)
        store.apply(batch, lines, batch_id)
    got = {r.term: (r.avg_freq, r.postings_text) for r in store.current_index().collect()}
    current = files.filter(F.col("file_id").isin(2, 3, 4))
    want_counts = terms.term_counts(terms.tokenize(read_corpus(current, lines)))
    want = {r.term: (r.avg_freq, r.postings_text) for r in index.inverted_index(want_counts).collect()}
    assert got == want
    assert "old" not in got and "stale" not in got
