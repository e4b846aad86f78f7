"""End-to-end jobs: index, rank and score a corpus, writing and reading text folders.

Each job takes its input folder and output paths. Outputs are written with
Spark's commit protocol, so a folder is only complete once it holds the
`_SUCCESS` marker. An existing output is an error unless `overwrite` is
asked for. Every job prints the first lines of what it wrote, as a user
checks a run, and returns its result rows parsed back from the written
folder, so the result is what was written.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.functions.ranking import with_global_position
from termweave.functions.text import tab_fields
from termweave.operators import index, index_runs, scoring, terms
from termweave.plans.tables import Corpus, DirectoryCorpus, stored_lines
from termweave.session import scratch_path
from termweave.sources import folders, sinks, stored

PREVIEW_LINES = 100

# Weights that only the next job reads: lines of a term repeat it and its IDF, so they shrink to a fraction.
BETWEEN_JOBS = "gzip"


class MalformedIndex(ValueError):
    """A stored index folder holds a line that can't be read."""


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def _field(i: int) -> Column:
    return F.element_at(tab_fields(F.col("line")), i)


def show_preview(spark: SparkSession, path: str, k: int = PREVIEW_LINES) -> DataFrame:
    """Print and return the first `k` lines of a written folder."""
    preview = head_lines(spark, path, k)
    for row in preview.collect():
        print(row.line)
    return preview


def head_lines(spark: SparkSession, path: str, k: int = PREVIEW_LINES) -> DataFrame:
    return folders.head_lines(spark, path, k)


def report_failures(failures: DataFrame, kind: str) -> list[tuple]:
    """Print one offending line per failed run and return them (runs are few)."""
    found = [tuple(r) for r in failures.collect()]
    for run, part, line_no, line, reason in found:
        print(f"{kind} run {run} failed: {part} line {line_no} ({reason}): {line!r}")
    return found


# ------------------------------------------------------------- program 1

def index_job(corpus: Corpus, output: str, overwrite: bool = False) -> None:
    """Build the inverted index of `corpus` and write it in term order to `output`.

    The flat counts are dealt out by term ranges, so posting lists are built where
    they are written and never move.
    """
    sinks.write_index(index.inverted_index(corpus.counts_in_ranges), output, _mode(overwrite))


def _written_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def index_line_fields() -> list[Column]:
    return [_field(1).alias("term"), _field(2).cast("double").alias("avg_freq"), _field(3).alias("postings_text")]


def parse_index_lines(lines: DataFrame) -> DataFrame:
    """`term, avg_freq, postings_text` of written index lines."""
    return lines.select(*index_line_fields())


def inverted_index_job(spark: SparkSession, folder: str, output: str | None = None,
                       overwrite: bool = False) -> DataFrame:
    """Program 1: index the corpus of `folder`, write it to `output`, show its first lines."""
    output = output or scratch_path(spark, "index")
    index_job(Corpus(spark, folder), output, overwrite)
    show_preview(spark, output)
    return parse_index_lines(_written_lines(spark, output))


def index_directory(spark: SparkSession, directory: str, output: str, overwrite: bool = False) -> DataFrame:
    """Program 1 over a real directory of text files."""
    index_job(DirectoryCorpus(spark, directory), output, overwrite)
    return parse_index_lines(_written_lines(spark, output))


# ------------------------------------------------------------- program 2

def rank_runs(rows: DataFrame) -> DataFrame:
    """Rank the rows of every stored index run: `run, position, term, avg_freq, part, line_no`.

    Positions restart at 1 in each run: avg_freq descending, ties by term,
    then by line place (a term may sit on two lines). One global sort does
    all runs; per-run offsets come from a small aggregate.
    """
    order = [F.col("run").asc(), F.col("avg_freq").desc(), F.col("term").asc(),
             F.col("part").asc(), F.col("line_no").asc()]
    ranked = with_global_position(rows, order, "_global")
    starts = ranked.groupBy("run").agg(F.min("_global").alias("_start"))
    return ranked.join(F.broadcast(starts), "run").select(
        "run", (F.col("_global") - F.col("_start") + 1).alias("position"),
        "term", "avg_freq", "part", "line_no")


def write_rankings(ranked: DataFrame, output_root: str, overwrite: bool = False) -> None:
    """One ranking folder `run=<run>` per run under `output_root`, lines in rank order."""
    lines = ranked.select("run", "position", sinks.ranking_line(F.col("term"), F.col("avg_freq")).alias("line"))
    (lines.sortWithinPartitions("run", "position").select("run", "line")
     .write.mode(_mode(overwrite)).partitionBy("run").text(output_root))


def word_sort_job(spark: SparkSession, folder: str, output_root: str | None = None,
                  overwrite: bool = False) -> DataFrame:
    """Program 2: validate every stored index run, rank the readable ones, write one folder each."""
    output_root = output_root or scratch_path(spark, "rankings")
    lines = stored_lines(spark, folder, "index_lines")
    report_failures(stored.failed_runs(stored.validate_index_lines(lines)), "index")
    ranked = rank_runs(stored.read_index(lines))
    write_rankings(ranked, output_root, overwrite)
    return ranked.select("run", "position", "term", "avg_freq")


def index_and_rank_job(spark: SparkSession, folder: str, index_output: str | None = None,
                       ranking_output: str | None = None, overwrite: bool = False) -> DataFrame:
    """Programs 1 and 2 chained: write the index, read it back, rank it and write the ranking."""
    index_output = index_output or scratch_path(spark, "index")
    ranking_output = ranking_output or scratch_path(spark, "ranking")
    index_job(Corpus(spark, folder), index_output, overwrite)
    ranking = rank_index_folder(spark, index_output, ranking_output, overwrite)
    show_preview(spark, ranking_output)
    return ranking


def rank_index_folder(spark: SparkSession, index_folder: str, output: str, overwrite: bool = False) -> DataFrame:
    """Program 2 over one stored index folder: rank its terms and write the ranking.

    A malformed line fails the job before anything is written.
    """
    lines = stored.validate_index_lines(
        stored.read_text_folders(spark, [index_folder], number_lines=False), copies=False)
    for row in stored.run_report(lines).collect():
        if row.bad_lines:
            raise MalformedIndex(f"index folder {index_folder} has malformed lines: {row.first_bad}")
    sinks.write_ranking(stored.index_rows(lines).select("term", "avg_freq"), output, _mode(overwrite))
    return sinks.written_ranking(spark, output).select(
        "position", "term", _field(2).cast("float").alias("avg_freq"))


def rank_index_folders(spark: SparkSession, root: str, output_root: str, overwrite: bool = False) -> DataFrame:
    """Program 2 over every index folder directly under `root`: `run, position, term, avg_freq`.

    Each ranking is written to a folder of the same name under `output_root`. A folder with a
    malformed line is reported, and gives no ranking and no rows.
    """
    ranked = []
    for run in folders.subfolders(spark, root):
        try:
            rows = rank_index_folder(spark, f"{root}/{run}", f"{output_root}/{run}", overwrite)
        except MalformedIndex as problem:
            print(problem)
        else:
            ranked.append(rows.select(F.lit(run).alias("run"), *rows.columns))
    return reduce(DataFrame.unionByName, ranked, spark.createDataFrame(
        [], "run string, position bigint, term string, avg_freq float"))


# ------------------------------------------------------------- program 3

def parse_score_lines(lines: DataFrame) -> DataFrame:
    """`doc, term, tfidf` of written score lines."""
    return lines.select(_field(1).alias("doc"), _field(2).alias("term"), _field(3).cast("double").alias("tfidf"))


def weights_job(corpus: Corpus, output: str, overwrite: bool = False, compression: str = "none") -> None:
    """TF-IDF job 1: write `doc, term, n, idf` lines (by term, then doc) to `output`."""
    weights = scoring.weights_in_ranges(corpus.counts_in_ranges, corpus.n_docs, in_ranges=True)
    sinks.write_term_weights(weights, output, _mode(overwrite), in_ranges=True, compression=compression)


def scores_job(spark: SparkSession, weights_folder: str, output: str, overwrite: bool = False) -> None:
    """TF-IDF job 2: read every part of a weights folder, score it, write the scores by doc then term."""
    lines = stored.validate_weight_lines(
        stored.read_text_folders(spark, [weights_folder], number_lines=False), copies=False)
    report = stored.run_report(lines).collect()
    bad = [r for r in report if r.bad_lines]
    if bad:
        raise ValueError(f"weights folder {weights_folder} has malformed lines: {bad[0].first_bad}")
    scores = scoring.scores_in_ranges(stored.weight_rows(lines))
    sinks.write_tfidf(scores, output, _mode(overwrite), in_ranges=True)


def tfidf_job(spark: SparkSession, folder: str, weights_output: str | None = None,
              scores_output: str | None = None, overwrite: bool = False) -> DataFrame:
    """Program 3: count documents, write the weights, then score them and write the scores."""
    weights_output = weights_output or scratch_path(spark, "weights")
    scores_output = scores_output or scratch_path(spark, "scores")
    weights_job(Corpus(spark, folder), weights_output, overwrite, BETWEEN_JOBS)
    scores_job(spark, weights_output, scores_output, overwrite)
    show_preview(spark, scores_output)
    return parse_score_lines(_written_lines(spark, scores_output))


def score_directory(spark: SparkSession, directory: str, weights_output: str, scores_output: str,
                    overwrite: bool = False) -> DataFrame:
    """Program 3 over a real directory of text files."""
    weights_job(DirectoryCorpus(spark, directory), weights_output, overwrite, BETWEEN_JOBS)
    scores_job(spark, weights_output, scores_output, overwrite)
    return parse_score_lines(_written_lines(spark, scores_output))


@dataclass
class ResumeOutcome:
    """What a resumed TF-IDF run found and did."""

    reused_weights: bool
    weights: str
    scores: DataFrame


def resume_tfidf_job(spark: SparkSession, folder: str, weights_output: str,
                     scores_output: str) -> ResumeOutcome:
    """Run program 3 so that it can be stopped and started again with the same paths.

    Each output is written to a hidden folder beside its path and renamed when it
    is complete, so whatever stands under the given path is whole. Complete
    outputs of an earlier start are used as they are. What a stopped start left
    behind is never read, and nothing is deleted. A path that holds other data
    fails the job.
    """
    reused = folders.is_complete(spark, weights_output)
    if not reused:
        unfinished = folders.unfinished_path(weights_output)
        weights_job(Corpus(spark, folder), unfinished, compression=BETWEEN_JOBS)
        folders.publish(spark, unfinished, weights_output)
    if not folders.is_complete(spark, scores_output):
        unfinished = folders.unfinished_path(scores_output)
        scores_job(spark, weights_output, unfinished)
        folders.publish(spark, unfinished, scores_output)
    return ResumeOutcome(reused, weights_output, parse_score_lines(_written_lines(spark, scores_output)))


def tfidf_scores_job(spark: SparkSession, folder: str, output_root: str | None = None,
                     overwrite: bool = False) -> DataFrame:
    """TF-IDF job 2 over every stored intermediate run: corrupt runs are reported and skipped."""
    output_root = output_root or scratch_path(spark, "run-scores")
    lines = stored_lines(spark, folder, "weight_lines")
    report_failures(stored.failed_runs(stored.validate_weight_lines(lines)), "weights")
    scores = scoring.tfidf_from_weights(stored.read_term_weights(lines), ["run"])
    (scores.orderBy("run", "doc", "term")
     .select("run", sinks.score_line(F.col("doc"), F.col("term"), F.col("tfidf")).alias("line"))
     .write.mode(_mode(overwrite)).partitionBy("run").text(output_root))
    # A declared schema keeps run names such as `001` as they are.
    written = spark.read.schema("value string, run string").text(output_root).select(
        "run", F.col("value").alias("line"))
    return written.select("run", _field(1).alias("doc"), _field(2).alias("term"),
                          _field(3).cast("double").alias("tfidf"))


# ------------------------------------------------------------- sinks as queries

def write_index(spark: SparkSession, folder: str, output: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write the corpus index as text; returns the written `position, term, line`."""
    output = output or scratch_path(spark, "index")
    index_job(Corpus(spark, folder), output, overwrite)
    return sinks.written_index(spark, output)


def write_ranking(spark: SparkSession, folder: str, output: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write the word-sort ranking as text; returns the written `position, term, line`."""
    output = output or scratch_path(spark, "ranking")
    sinks.write_ranking(terms.average_frequency(Corpus(spark, folder).stats), output, _mode(overwrite))
    return sinks.written_ranking(spark, output)


def write_term_weights(spark: SparkSession, folder: str, output: str | None = None,
                       overwrite: bool = False) -> DataFrame:
    """Write the TF-IDF intermediate as text; returns the written `position, doc, term, line`."""
    output = output or scratch_path(spark, "weights")
    weights_job(Corpus(spark, folder), output, overwrite)
    return sinks.written_weights(spark, output)


def write_tfidf(spark: SparkSession, folder: str, output: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write the TF-IDF scores as text; returns the written `position, doc, term, line`."""
    output = output or scratch_path(spark, "scores")
    corpus = Corpus(spark, folder)
    weights = scoring.term_weights(corpus.counts, terms.idf(corpus.stats, corpus.n_docs))
    sinks.write_tfidf(scoring.scores_in_ranges(weights), output, _mode(overwrite), in_ranges=True)
    return sinks.written_scores(spark, output)


def _positioned(rows: DataFrame, *order: str) -> DataFrame:
    # Only for the few rows of a preview, which one task can number.
    return rows.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def index_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 lines that the written index has: `position, line`.

    The first terms are found before any posting list is built.
    """
    corpus = Corpus(spark, folder)
    first = corpus.stats.select("term").orderBy("term").limit(PREVIEW_LINES)
    rows = sinks.index_text(index.inverted_index(corpus.counts.join(first, "term", "left_semi")))
    return _positioned(rows, "term").select("position", "line")


def tfidf_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 lines that the written scores have, in fields: `position, doc, term, tfidf`."""
    corpus = Corpus(spark, folder)
    rows = scoring.tfidf(corpus.counts, corpus.n_docs).orderBy("doc", "term").limit(PREVIEW_LINES)
    return _positioned(rows, "doc", "term").select("position", "doc", "term", "tfidf")


# ------------------------------------------------------------- comparison

def run_comparison(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Compare the fresh corpus index with one stored index run, term by term.

    The stored run is `run`, or the latest readable one by name. Rows
    `run, term, status, stored_avg, fresh_avg, stored_docs, fresh_docs`,
    with status `added` (only in the fresh index), `removed` (only in the
    stored run), `changed` (average or posting list differs) or `same`.
    A term stored on several lines is compared by its first line.
    """
    lines = stored_lines(spark, folder, "index_lines")
    validated = stored.validate_index_lines(lines)
    readable = stored.readable_lines(validated)
    chosen = F.lit(run) if run else readable.agg(F.max("run")).scalar()
    first_lines = (
        readable.filter(F.col("run") == chosen)
        .groupBy(F.element_at("fields", 1).alias("term"))
        .agg(F.min(F.struct("part", "line_no", "fields")).alias("_first"))
        .select(
            "term",
            F.regexp_replace(F.element_at("_first.fields", 2), r"^\s+|\s+$", "").try_cast("double").alias("stored_avg"),
            F.coalesce(F.element_at("_first.fields", 3), F.lit("")).alias("stored_postings"),
        )
    )
    fresh = index.inverted_index(Corpus(spark, folder).counts).select(
        "term", F.col("avg_freq").alias("fresh_avg"), F.col("postings_text").alias("fresh_postings"),
        F.size("postings").cast("bigint").alias("fresh_docs"))
    stored_docs = F.size(F.filter(F.split("stored_postings", ";"), lambda e: e != F.lit(""))).cast("bigint")
    status = (F.when(F.col("stored_avg").isNull() & F.col("stored_postings").isNull(), F.lit("added"))
              .when(F.col("fresh_avg").isNull(), F.lit("removed"))
              .when((F.col("stored_avg") == F.col("fresh_avg"))
                    & (F.col("stored_postings") == F.col("fresh_postings")), F.lit("same"))
              .otherwise(F.lit("changed")))
    return first_lines.join(fresh, "term", "full").select(
        chosen.alias("run"), "term", status.alias("status"), "stored_avg", "fresh_avg",
        F.when(F.col("stored_postings").isNotNull(), stored_docs).alias("stored_docs"), "fresh_docs")


# ------------------------------------------------------------- stored runs

def repair_index_runs(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Save what can be saved of every unreadable stored index run; the stored lines stay as they are.

    `output` gets a folder `index/run=<run>` of clean index lines in term order for each run, and the
    folder `lost` with the lines that hold nothing usable (run, part, line_no, line). Both appear
    together, when everything is written. Returns `run, term, avg_freq, postings_text` as written.
    """
    output = output or scratch_path(spark, "repaired")
    lines = stored_lines(spark, folder, "index_lines")
    unfinished = folders.unfinished_path(output)
    repaired = index_runs.repaired_runs(lines)
    (repaired.orderBy("run", "term")
     .select("run", sinks.index_line(F.col("term"), F.col("avg_freq"), F.col("postings_text")).alias("line"))
     .write.partitionBy("run").text(f"{unfinished}/index"))
    index_runs.lost_lines(lines).write.parquet(f"{unfinished}/lost")
    folders.publish(spark, unfinished, output)
    written = spark.read.schema("line string, run string").text(f"{output}/index")
    return written.select("run", *index_line_fields())


def merge_index_runs(spark: SparkSession, folder: str, output: str | None = None,
                     overwrite: bool = False) -> DataFrame:
    """Merge all stored index runs into one index, each document as its newest run knows it."""
    output = output or scratch_path(spark, "merged-index")
    counts = index_runs.merged_runs(stored_lines(spark, folder, "index_lines"))
    sinks.write_index(index.inverted_index(counts.repartitionByRange("term")), output, _mode(overwrite))
    return parse_index_lines(_written_lines(spark, output))


# ------------------------------------------------------------- incremental index

def index_upsert(spark: SparkSession, folder: str, root: str | None = None,
                 period: str = "quarter") -> DataFrame:
    """Apply the listing's entries in landing order to a stored index; return the final index."""
    from termweave.streaming.upsert import upsert_all

    corpus = Corpus(spark, folder)
    store = upsert_all(spark, corpus.entries, corpus.lines, root or scratch_path(spark, "upsert"), period)
    return store.current_index()
