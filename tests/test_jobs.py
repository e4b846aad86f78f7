"""End-to-end jobs and text sinks: results, written folders, order and round trips."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from termweave.operators import index, scoring, terms
from termweave.plans import corpus, jobs
from termweave.plans.tables import Corpus
from termweave.sources import folders, sinks, stored

JOB_QUERIES = [
    "write_index", "index_preview", "inverted_index_job", "tfidf_preview", "tfidf_job",
    "index_and_rank_job", "word_sort_job", "tfidf_scores_job",
]


def java_number(value: float, single: bool = False) -> str:
    """How the JVM prints a float or double (shortest round-trip digits)."""
    import decimal
    import struct
    if math.isnan(value):
        return "NaN"
    if math.isinf(value):
        return "Infinity" if value > 0 else "-Infinity"
    if value == 0:
        return "-0.0" if math.copysign(1, value) < 0 else "0.0"
    if single:
        target = struct.unpack("f", struct.pack("f", value))[0]
        for digits in range(1, 10):
            text = f"{target:.{digits}g}"
            if struct.unpack("f", struct.pack("f", float(text)))[0] == target:
                break
    else:
        text = repr(value)
    d = decimal.Decimal(text)
    sign, ds, exp = d.as_tuple()
    digits = "".join(map(str, ds)).rstrip("0") or "0"
    point = len(ds) + exp
    magnitude = abs(float(text))
    prefix = "-" if sign else ""
    if 1e-3 <= magnitude < 1e7:
        if point <= 0:
            return prefix + "0." + "0" * (-point) + digits
        whole = digits[:point].ljust(point, "0")
        frac = digits[point:] or "0"
        return prefix + whole + "." + frac
    return prefix + digits[0] + "." + (digits[1:] or "0") + "E" + str(point - 1)


def test_java_number_helper():
    assert java_number(1.5, single=True) == "1.5"
    assert java_number(3.0, single=True) == "3.0"
    assert java_number(16777216.0, single=True) == "1.6777216E7"
    assert java_number(1e-4) == "1.0E-4"
    assert java_number(-0.12493873660829992) == "-0.12493873660829992"


def _read_back(spark, path):
    # Lines of a written folder in part-file name order.
    rows = stored.read_text_folders(spark, [path]).orderBy("part", "line_no").collect()
    return [r.line for r in rows]


def test_index_folder_follows_term_order(spark, sf01, scratch):
    path = os.path.join(scratch, "index")
    # Keep every range partition as its own part file, to check the order across files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        written = jobs.write_index(spark, sf01, path)
        lines = [r.line for r in written.orderBy("position").collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert _read_back(spark, path) == lines
    assert len(folders.part_files(spark, path)) > 1
    terms_in_file = [line.split("\t", 1)[0] for line in lines]
    assert terms_in_file == sorted(terms_in_file, key=lambda t: t.encode("utf-8"))
    assert folders.is_complete(spark, path)
    with pytest.raises(Exception):
        jobs.write_index(spark, sf01, path)


def test_ranking_lines_print_java_floats(spark, sf01, scratch):
    path = os.path.join(scratch, "ranking")
    written = jobs.write_ranking(spark, sf01, path)
    ranked = {r.term: (r.position, r.avg_freq) for r in corpus.word_sort(spark, sf01).collect()}
    rows = written.collect()
    assert len(rows) == len(ranked)
    for row in rows:
        position, avg = ranked[row.term]
        assert row.position == position
        assert row.line == f"{row.term}\t{java_number(avg, single=True)}"
    assert _read_back(spark, path) == [r.line for r in sorted(rows, key=lambda r: r.position)]


def test_weights_round_trip(spark, sf01, scratch):
    path = os.path.join(scratch, "weights")
    written = jobs.write_term_weights(spark, sf01, path)
    lines = [r.line for r in written.orderBy("position").collect()]
    assert _read_back(spark, path) == lines
    back = stored.read_term_weights(stored.read_text_folders(spark, [path]))
    original = corpus.term_weights(spark, sf01)
    assert back.select("doc", "term", "n", "idf").exceptAll(original).count() == 0
    assert original.exceptAll(back.select("doc", "term", "n", "idf")).count() == 0
    keys = [(line.split("\t")[1].encode(), line.split("\t")[0].encode()) for line in lines]
    assert keys == sorted(keys)
    sample = written.orderBy("position").limit(500).collect()
    weights = {(r.doc, r.term): r for r in original.collect()}
    for row in sample:
        w = weights[(row.doc, row.term)]
        assert row.line == f"{w.doc}\t{w.term}\t{w.n}\t{java_number(w.idf)}"


def test_scores_round_trip_at_full_precision(spark, sf01, scratch):
    path = os.path.join(scratch, "scores")
    written = jobs.write_tfidf(spark, sf01, path)
    scores = {(r.doc, r.term): r.tfidf for r in corpus.tfidf(spark, sf01).collect()}
    rows = written.orderBy("position").collect()
    assert len(rows) == len(scores)
    for row in rows:
        doc, term, text = row.line.split("\t")
        assert (doc, term) == (row.doc, row.term)
        assert float(text) == scores[(doc, term)]
        assert text == java_number(scores[(doc, term)])
    keys = [(r.doc.encode(), r.term.encode()) for r in rows]
    assert keys == sorted(keys)


def test_text_is_not_quoted(spark, scratch):
    # Made-up corpus counts holding quotes and backslashes.
    counts = spark.createDataFrame([('"hi', "a", 1), ('there"', "a", 2), ("a\\b", "b", 1)],
                                   "term string, doc string, n bigint")
    path = os.path.join(scratch, "quoted")
    sinks.write_index(index.inverted_index(counts), path)
    assert _read_back(spark, path) == ['"hi\t1.00\ta:1;', "a\\b\t1.00\tb:1;", 'there"\t2.00\ta:2;']


def test_tfidf_job_writes_both_folders(spark, sf01, scratch):
    weights, scores = os.path.join(scratch, "w"), os.path.join(scratch, "s")
    result = jobs.tfidf_job(spark, sf01, weights, scores)
    assert folders.is_complete(spark, weights) and folders.is_complete(spark, scores)
    assert result.count() == corpus.tfidf(spark, sf01).count()


def test_resume_reuses_only_complete_weights(spark, sf01, scratch):
    weights, scores = os.path.join(scratch, "w"), os.path.join(scratch, "s")
    first = jobs.resume_tfidf_job(spark, sf01, weights, scores)
    assert not first.reused_weights
    again = jobs.resume_tfidf_job(spark, sf01, weights, scores)
    assert again.reused_weights
    expected = corpus.tfidf(spark, sf01)
    assert again.scores.exceptAll(expected).count() == 0
    assert expected.exceptAll(again.scores).count() == 0
    recursive = spark.read.option("recursiveFileLookup", "true").text(scores)
    assert recursive.count() == spark.read.text(scores).count() == expected.count()


def test_resume_leaves_other_data_alone(spark, sf01, scratch):
    taken = os.path.join(scratch, "w")
    spark.range(3).selectExpr("cast(id as string)").coalesce(1).write.text(taken)
    os.remove(os.path.join(taken, "_SUCCESS"))
    with pytest.raises(FileExistsError):
        jobs.resume_tfidf_job(spark, sf01, taken, os.path.join(scratch, "s"))
    assert spark.read.text(taken).count() == 3


def test_programs_over_a_directory(spark, scratch):
    # A made-up corpus of four files, one of them empty.
    os.makedirs(f"{scratch}/in")
    for name, text in {"a.txt": "apple banana apple\ncherry apple\n", "b.txt": "banana cherry\tbanana\n",
                       "c.txt": "cherry Date date,\n", "d.txt": ""}.items():
        with open(f"{scratch}/in/{name}", "w") as file:
            file.write(text)
    jobs.index_directory(spark, f"{scratch}/in", f"{scratch}/index")
    assert _read_back(spark, f"{scratch}/index") == [
        "Date\t1.00\tc.txt:1;", "apple\t3.00\ta.txt:3;", "banana\t1.50\ta.txt:1;b.txt:2;",
        "cherry\t1.00\ta.txt:1;b.txt:1;c.txt:1;", "date,\t1.00\tc.txt:1;"]
    for _ in range(2):
        jobs.rank_index_folder(spark, f"{scratch}/index", f"{scratch}/ranking", overwrite=True)
    assert _read_back(spark, f"{scratch}/ranking") == ["apple\t3.0", "banana\t1.5", "Date\t1.0", "cherry\t1.0", "date,\t1.0"]
    scores = jobs.score_directory(spark, f"{scratch}/in", f"{scratch}/weights", f"{scratch}/scores")
    found = {(r.doc, r.term): r.tfidf for r in scores.collect()}
    assert len(found) == 8
    assert found["a.txt", "apple"] == pytest.approx(0.1806179973983887, abs=1e-15)
    assert found["b.txt", "cherry"] == 0.0


def test_preview_reads_only_leading_files(spark, sf01, scratch):
    path = os.path.join(scratch, "index")
    jobs.write_index(spark, sf01, path)
    preview = folders.head_lines(spark, path, 7).collect()
    assert [r.position for r in preview] == list(range(1, 8))
    assert [r.line for r in preview] == _read_back(spark, path)[:7]


@pytest.mark.parametrize("name", ["write_index", "write_ranking", "write_term_weights", "write_tfidf"])
def test_outputs_are_replaced_only_on_request(spark, odd, scratch, name):
    path = os.path.join(scratch, name)
    write = getattr(jobs, name)
    count = write(spark, odd, path).count()
    with pytest.raises(Exception, match="(?i)exists"):
        write(spark, odd, path)
    assert write(spark, odd, path, overwrite=True).count() == count > 0


def test_word_sort_job_writes_one_folder_per_readable_run(spark, sf01, scratch):
    root = os.path.join(scratch, "rankings")
    result = jobs.word_sort_job(spark, sf01, root)
    runs = {r.run for r in result.select("run").distinct().collect()}
    readable = {r.run for r in stored.run_validity(stored.validate_index_lines(
        spark.read.parquet(f"{sf01}/index_lines.parquet"))).filter("readable").collect()}
    assert runs == readable
    for run in runs:
        lines = _read_back(spark, os.path.join(root, f"run={run}"))
        expected = result.filter(F.col("run") == run).orderBy("position").collect()
        assert lines == [f"{r.term}\t{java_number(r.avg_freq, single=True)}" for r in expected]


def test_tokens_follow_the_five_separators(spark):
    df = spark.createDataFrame(
        [(" a\tb\fc\r\nd ",), ("a\x0bb c\xa0d e　f",), ("",), (None,), ("12:30 x;y",)], "text string")
    from termweave.functions.text import token_array
    got = [r.t for r in df.select(token_array(F.col("text")).alias("t")).collect()]
    assert got == [["a", "b", "c", "d"], ["a\x0bb", "c\xa0d", "e　f"], [], None, ["12:30", "x;y"]]


def test_postings_sort_in_binary_order(spark):
    counts = spark.createDataFrame([("t", "1", 1), ("t", "2", 1), ("t", "10", 1), ("t", "Notes", 1), ("t", "notes", 2)],
                                   "term string, doc string, n bigint")
    row = index.posting_lists(counts).first()
    assert row.postings_text == "1:1;10:1;2:1;Notes:1;notes:2;"
    assert [p.doc for p in row.postings] == ["1", "10", "2", "Notes", "notes"]


def test_results_do_not_depend_on_partitioning(spark, sf01):
    base = {tuple(r) for r in corpus.inverted_index(spark, sf01).select("term", "avg_freq", "postings_text").collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = {tuple(r) for r in corpus.inverted_index(spark, sf01).select("term", "avg_freq", "postings_text").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_no_python_udf_in_core_plans(spark, sf01):
    for df in (corpus.tfidf(spark, sf01), corpus.inverted_index(spark, sf01)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_corpus_reuses_one_tokenizing_shuffle(spark, sf01):
    df = Corpus(spark, sf01)
    scores = scoring.tfidf(df.counts, df.n_docs)
    scores.collect()
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReusedExchange") >= 2
