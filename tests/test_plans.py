"""Plan properties: pruned scans, pushed filters and top-k limits inside tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from termweave.operators import index, scoring, terms
from termweave.plans import corpus, jobs, profile, search
from termweave.plans.tables import Corpus
from termweave.sources import folders, sinks
from termweave.sources.corpus import lines_in_pieces, named_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_listing_scan_reads_few_columns_and_pushes_filters(spark, sf01):
    plan = _plan(corpus.term_counts(spark, sf01))
    listing = [line for line in plan.splitlines() if "corpus_files.parquet" in line]
    assert listing, plan
    for line in listing:
        assert "ReadSchema: struct<file_id:bigint,name:string,is_dir:boolean>" in line
        assert "Not(EqualTo(is_dir,true))" in line
        assert "Not(StringStartsWith(name,.))" in line


def test_corpus_size_reads_only_the_listing_columns_it_needs(spark, sf01):
    plan = _plan(corpus.corpus_size(spark, sf01))
    assert "corpus_lines" not in plan
    assert "ReadSchema: struct<name:string,is_dir:boolean>" in plan


def test_per_group_top_k_is_limited_before_the_shuffle(spark, sf01):
    for df in (corpus.document_keywords(spark, sf01), search.ranked_search(spark, sf01)):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert "WindowGroupLimit" in plan, plan


def test_top_terms_keeps_k_rows_per_task(spark, sf01):
    plan = _plan(corpus.top_terms(spark, sf01))
    assert "TakeOrderedAndProject" in plan or "limit=100" in plan.replace(" ", ""), plan


def test_finished_posting_lists_are_not_moved(spark, sf01):
    counts = Corpus(spark, sf01).counts.repartitionByRange("term")
    plan = _plan(sinks.index_text(index.inverted_index(counts)).orderBy("term"))
    assert plan.count("rangepartitioning(") == 1, plan
    above = plan[:plan.index("rangepartitioning(")]
    assert "collect_list" in above and "hashpartitioning(" not in above, plan


def test_invariants_build_no_posting_lists(spark, sf01):
    assert "collect_list" not in _plan(profile.index_invariants(spark, sf01))


def test_score_preview_keeps_its_rows_per_task(spark, sf01):
    assert "TakeOrderedAndProject" in _plan(jobs.tfidf_preview(spark, sf01))


def test_lines_are_rendered_after_the_sort_and_numbered_where_they_are_read(spark, tmp_path, monkeypatch):
    scores = spark.createDataFrame([("b", "y", 0.5), ("a", "x", 1.0), ("a", "w", 2.0)], "doc string, term string, tfidf double")
    sorted_columns, order_by = [], type(scores).orderBy
    monkeypatch.setattr(type(scores), "orderBy", lambda df, *order: sorted_columns.append(df.columns) or order_by(df, *order))
    sinks.write_tfidf(scores, str(tmp_path / "scores"))
    assert sorted_columns == [["doc", "term", "tfidf"]]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        written = sinks.written_scores(spark, str(tmp_path / "scores"))
        assert "SortMergeJoin" not in _plan(written)
        assert [row.line for row in written.orderBy("position").collect()] == ["a\tw\t2.0", "a\tx\t1.0", "b\ty\t0.5"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lines_of_a_document_are_counted_in_one_task(spark):
    lines = spark.createDataFrame([(f, i, "same words") for f in range(3) for i in range(1, 90)] + [(0, None, "no place")],
                                  "file_id bigint, line_no bigint, text string").repartition(6)
    entries = spark.createDataFrame([(f, f"d{f}") for f in range(3)], "file_id bigint, doc string")
    found = named_lines(entries, lines.union(lines))
    assert found.count() == 3 * 89 + 1
    assert found.select("doc", F.spark_partition_id()).distinct().count() == 3


def test_rows_written_in_order_are_moved_once(spark):
    counts = spark.createDataFrame([("x", "a", 1), ("y", "a", 3), ("x", "b", 1)], "term string, doc string, n bigint")
    weights = scoring.weights_in_ranges(counts, F.lit(30))
    assert {(r.doc, r.term, r.n, r.idf) for r in weights.collect()} == {("a", "x", 1, 1.0), ("b", "x", 1, 1.0), (
        "a", "y", 3, counts.select(F.log10(F.lit(15.0))).first()[0])}
    scores = scoring.scores_in_ranges(counts.withColumn("idf", F.lit(2.0)))
    assert {tuple(r) for r in scores.collect()} == {("a", "x", 0.5), ("a", "y", 1.5), ("b", "x", 2.0)}
    for rows, order in ((weights, ("term", "doc")), (scores, ("doc", "term"))):
        plan = rows.sortWithinPartitions(*order)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1, plan


def test_counts_for_ordered_folders_are_shuffled_once(spark):
    lines = spark.createDataFrame([(1, 1, "b a b"), (1, 1, "b a b"), (1, 2500, "a"), (2, 1, "b"), (3, 1, " ")],
                                  "file_id bigint, line_no bigint, text string")
    entries = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y")], "file_id bigint, doc string")
    counts = terms.term_counts_in_ranges(lines_in_pieces(entries, lines))
    assert {tuple(row) for row in counts.collect()} == {("a", "x", 2), ("b", "x", 3)}
    plan = _plan(scoring.weights_in_ranges(counts, F.lit(3), in_ranges=True))
    assert plan.count("Exchange rangepartitioning(term") == 1
    assert "Exchange hashpartitioning(term" not in plan, plan


def test_weights_between_two_jobs_are_compressed(spark, sf001, scratch):
    jobs.tfidf_job(spark, sf001, f"{scratch}/weights", f"{scratch}/scores")
    assert all(path.endswith(".txt.gz") for path in folders.part_files(spark, f"{scratch}/weights"))
    assert all(path.endswith(".txt") for path in folders.part_files(spark, f"{scratch}/scores"))
