"""Repairing and merging stored index runs."""

from __future__ import annotations

import os

import pytest

from termweave.plans import jobs
from termweave.sources import stored


def _tables(spark, folder, rows):
    spark.createDataFrame(rows, "run string, part string, line_no long, line string").write.parquet(
        f"{folder}/index_lines.parquet")
    return folder


def test_repaired_runs_are_readable_and_stay_as_they_are(spark, scratch):
    # Made-up runs; the second one is corrupt in several ways.
    lines = ["a\t1,50\tx:1;y:2;", "a\t\ty:3;x:0;z:;", "lost", "b\tn/a\t:4;", "", "c\t2.00\tw:9:2;\t\t"]
    source = _tables(spark, os.path.join(scratch, "stored"),
                     [("good", "p", 1, "a\t1.00\tx:1;")] + [("bad", "p", i, line) for i, line in enumerate(lines, 1)] * 2)
    output = os.path.join(scratch, "repaired")
    found = jobs.repair_index_runs(spark, source, output)
    want = {("bad", "a", 2.0, "x:1;y:3;"), ("bad", "c", 2.0, "w:9:2;")}
    assert {tuple(r) for r in found.collect()} == want
    lost = spark.read.parquet(f"{output}/lost").collect()
    assert sorted((r.run, r.part, r.line_no, r.line) for r in lost) == [
        ("bad", "p", 3, "lost"), ("bad", "p", 4, "b\tn/a\t:4;"), ("bad", "p", 5, "")]
    clean = stored.read_text_folders(spark, [f"{output}/index/run=bad"])
    assert {(r.term, r.avg_freq) for r in stored.read_index(clean).collect()} == {("a", 2.0), ("c", 2.0)}
    # A bad line added to the clean run has it repaired again, to the same lines.
    again = [tuple(r) for r in clean.collect()] + [("run=bad", "q", 1, "")]
    repaired = jobs.repair_index_runs(spark, _tables(spark, os.path.join(scratch, "again"), again))
    assert {tuple(r)[1:] for r in repaired.collect()} == {row[1:] for row in want}
    with pytest.raises(FileExistsError):
        jobs.repair_index_runs(spark, source, output)


def test_merging_takes_every_document_from_its_newest_run(spark, scratch):
    rows = [("r1", "p", 1, "a\t9\tx:5;y:1;"), ("r1", "p", 2, "b\t9\tx:2;"), ("r2", "p", 1, "a\tbroken\tx:3;x:4;"),
            ("r0", "p", 1, "a\t1\tx:3;x:4;")]
    merged = jobs.merge_index_runs(spark, _tables(spark, os.path.join(scratch, "stored"), rows))
    assert [tuple(r) for r in merged.collect()] == [("a", 2.5, "x:4;y:1;")]
