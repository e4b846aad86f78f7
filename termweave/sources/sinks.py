"""Text sinks: tab-separated lines written in a global order.

Each writer sorts the rows, renders each to a line with column expressions
and writes the sorted partitions as part files, so reading the part files
in name order gives the lines in order. `lines_in_order` reads a folder
back with every line's 1-based position. Nothing is quoted or escaped: the text source and
sink are used, not CSV. An existing folder is an error unless
`mode="overwrite"`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.functions.numbers import java_number_text, two_decimals
from termweave.operators.ranking import rank_order, ranking_input

WRITE_MODES = ("errorifexists", "overwrite")


def index_line(term: Column, avg_freq: Column, postings_text: Column) -> Column:
    """`term TAB 1.50 TAB doc:n;doc:n;`"""
    return F.concat(term, F.lit("\t"), two_decimals(avg_freq), F.lit("\t"), postings_text)


def ranking_line(term: Column, avg_freq: Column) -> Column:
    """`term TAB 1.5`: the float average as the JVM prints a float."""
    return F.concat(term, F.lit("\t"), java_number_text(avg_freq.cast("float")))


def weight_line(doc: Column, term: Column, n: Column, idf: Column) -> Column:
    """`doc TAB term TAB n TAB idf`, idf as the JVM prints a double."""
    return F.concat_ws("\t", doc, term, n.cast("string"), java_number_text(idf.cast("double")))


def score_line(doc: Column, term: Column, score: Column) -> Column:
    """`doc TAB term TAB score`, at full precision."""
    return F.concat_ws("\t", doc, term, java_number_text(score.cast("double")))


def write_sorted(rows: DataFrame, order: list[Column], line: Column, path: str, mode: str = "errorifexists",
                 in_ranges: bool = False, compression: str = "none") -> None:
    """Sort `rows` by `order` and write the text `line` of each as a text folder.

    The sort range-partitions the rows, and each sorted partition becomes
    one part file named by its partition number, so part-file name order is
    the sort order. One pass: no positions are computed on the way. Lines are
    rendered after the sort, since they repeat the columns that are sorted. Rows
    that are already dealt by ranges of the first column (`in_ranges`) are only sorted within them.
    Spark reads folders with any `compression` (such as `gzip`) like plain ones.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    ordered = rows.sortWithinPartitions(*order) if in_ranges else rows.orderBy(*order)
    ordered.select(line.alias("line")).write.mode(mode).text(path, compression=compression)


def lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text folder with their 1-based `position`: `position, line`.

    Positions follow part files in name order, then file order. Each file
    split is read in order within one task, so a line's place is its
    split's offset (from a small per-split count) plus its rank
    inside the split; no task holds more than one split of lines at a time.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first"))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first",
                            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    # There are few splits, so the lines stay where they are read.
    return raw.join(F.broadcast(offsets), ["_file", "_block"]).select(
        (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("bigint").alias("position"), "line")


def _field(line: Column, i: int) -> Column:
    return F.element_at(F.split(line, "\t", -1), i)


def index_text(index: DataFrame) -> DataFrame:
    """`term, line` of an inverted index."""
    return index.select("term", index_line(F.col("term"), F.col("avg_freq"), F.col("postings_text")).alias("line"))


def write_index(index: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write an inverted index as text lines in term order."""
    line = index_line(F.col("term"), F.col("avg_freq"), F.col("postings_text"))
    write_sorted(index, [F.col("term").asc()], line, path, mode)


def write_ranking(averages: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the ranking of `term, avg_freq` as text lines in rank order."""
    write_sorted(ranking_input(averages), rank_order(), ranking_line(F.col("term"), F.col("avg_freq")), path, mode)


def write_term_weights(weights: DataFrame, path: str, mode: str = "errorifexists", in_ranges: bool = False,
                       compression: str = "none") -> None:
    """Write term weights as text lines ordered by term, then doc."""
    line = weight_line(F.col("doc"), F.col("term"), F.col("n"), F.col("idf"))
    write_sorted(weights, [F.col("term").asc(), F.col("doc").asc()], line, path, mode, in_ranges, compression)


def write_tfidf(scores: DataFrame, path: str, mode: str = "errorifexists", in_ranges: bool = False) -> None:
    """Write TF-IDF scores as text lines ordered by doc, then term."""
    line = score_line(F.col("doc"), F.col("term"), F.col("tfidf"))
    write_sorted(scores, [F.col("doc").asc(), F.col("term").asc()], line, path, mode, in_ranges)


def written_index(spark: SparkSession, path: str) -> DataFrame:
    """`position, term, line` of a written index folder."""
    return lines_in_order(spark, path).select("position", _field(F.col("line"), 1).alias("term"), "line")


def written_ranking(spark: SparkSession, path: str) -> DataFrame:
    """`position, term, line` of a written ranking folder."""
    return written_index(spark, path)


def written_weights(spark: SparkSession, path: str) -> DataFrame:
    """`position, doc, term, line` of a written weights folder."""
    line = F.col("line")
    return lines_in_order(spark, path).select("position", _field(line, 1).alias("doc"),
                                              _field(line, 2).alias("term"), "line")


def written_scores(spark: SparkSession, path: str) -> DataFrame:
    """`position, doc, term, line` of a written scores folder."""
    return written_weights(spark, path)
