"""Making new indexes out of the posting lists of stored index runs.

Both operators trust only the postings. The averages of stored lines are computed anew, and
postings without a term, a document or a positive count are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators.index import inverted_index
from termweave.sources.stored import KEY, distinct_stored_lines, parse_postings, run_validity, validate_index_lines


def usable_postings(lines: DataFrame) -> DataFrame:
    """The postings of stored index lines that name a term, a document and a positive count."""
    return parse_postings(lines).filter((F.col("term") != "") & (F.col("doc") != "") & (F.col("n") >= 1))


def unreadable_runs(lines: DataFrame) -> DataFrame:
    """The stored lines of the runs that hold an invalid line."""
    bad = run_validity(validate_index_lines(lines)).filter(~F.col("readable")).select("run")
    return lines.join(bad, "run", "left_semi")


def repaired_runs(lines: DataFrame) -> DataFrame:
    """`run, term, avg_freq, postings, postings_text` of every unreadable run, from its own postings.

    Lines of one term are joined. A document listed twice for a term counts once, with its largest count.
    """
    counts = usable_postings(unreadable_runs(lines)).groupBy("run", "term", "doc").agg(F.max("n").alias("n"))
    return inverted_index(counts, ("run", "term"))


def lost_lines(lines: DataFrame) -> DataFrame:
    """`run, part, line_no, line`: lines of unreadable runs from which nothing can be saved."""
    unreadable = unreadable_runs(lines)
    saved = usable_postings(unreadable).select(*KEY).distinct()
    return distinct_stored_lines(unreadable).select(*KEY, "line").join(saved, KEY, "left_anti")


def merged_runs(lines: DataFrame) -> DataFrame:
    """`term, doc, n` over all runs, every document as the newest run that has it knows it.

    Runs are in the order of their names. Older postings of a document go, also for terms that
    it no longer has.
    """
    counts = usable_postings(lines).groupBy("run", "term", "doc").agg(F.max("n").alias("n"))
    newest = counts.groupBy("doc").agg(F.max("run").alias("run"))
    return counts.join(newest, ["doc", "run"]).select("term", "doc", "n")
