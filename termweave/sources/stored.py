"""Stored text output of earlier runs: inverted-index folders and TF-IDF intermediates.

Both arrive as rows `run, part, line_no, line`: one row per text line of a
part file of a run's output folder (see `read_text_folders` for real
folders). A row repeated with the same `(run, part, line_no)` is a copy.
Lines are split on tab after dropping trailing tabs. A run holding any
invalid line is not readable: it gives no rows, and `failed_runs` names one
offending line per such run, so corrupt folders can be repaired.

Validity is decided per line with column expressions, then per run with a
small aggregate joined back; no run is ever gathered into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.functions.numbers import (
    DECIMAL_NUMBER,
    INTEGER_NUMBER,
    JAVA_DOUBLE,
    matches_fully,
    rounded_average,
)
from termweave.functions.text import tab_fields

KEY = ["run", "part", "line_no"]


def distinct_stored_lines(lines: DataFrame, copies: bool = True) -> DataFrame:
    """One row per (run, part, line_no), with `fields` split from the line.

    `copies=False` skips the dedup shuffle for lines that cannot repeat,
    such as a folder just read with `read_text_folders`.
    """
    picked = lines.select("run", "part", "line_no", "line")
    return (picked.distinct() if copies else picked).withColumn("fields", tab_fields(F.col("line")))


def _field(i: int) -> Column:
    # 1-based field, null when the line has fewer fields.
    return F.try_element_at(F.col("fields"), F.lit(i))


def _strip_spaces(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


# Casts of validated fields use try_cast: the optimizer may evaluate a
# projection or filter before the join that drops invalid runs, and a plain
# cast would then fail on a malformed line of a run that is not returned.


# ---------------------------------------------------------------- index lines

def validate_index_lines(lines: DataFrame, copies: bool = True) -> DataFrame:
    """Stored index lines with `fields`, `valid` and `reason` (null when valid).

    Valid: at least 2 fields, and field 2 (surrounding white space ignored)
    a decimal number. Reason `fields` for fewer than 2 fields, else `average`.
    """
    checked = distinct_stored_lines(lines, copies)
    average_ok = matches_fully(_strip_spaces(_field(2)), DECIMAL_NUMBER)
    reason = (F.when(F.size("fields") < 2, F.lit("fields"))
              .when(~average_ok, F.lit("average")))
    return checked.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def run_validity(validated: DataFrame) -> DataFrame:
    """Per run: `run, readable` (true when the run has no invalid line)."""
    return validated.groupBy("run").agg(F.bool_and("valid").alias("readable"))


def readable_lines(validated: DataFrame) -> DataFrame:
    """The lines of runs that have no invalid line."""
    good = run_validity(validated).filter("readable").select("run")
    return validated.join(good, "run", "left_semi")


def run_report(validated: DataFrame) -> DataFrame:
    """Per run: `run, bad_lines` and `first_bad` (the first offending line, or null).

    One small aggregate, for jobs that decide which runs to read.
    """
    first = F.min(F.when(~F.col("valid"), F.struct("part", "line_no", "line", "reason")))
    return validated.groupBy("run").agg(
        F.count_if(~F.col("valid")).alias("bad_lines"), first.alias("first_bad"))


def failed_runs(validated: DataFrame) -> DataFrame:
    """One row per unreadable run, naming its first offending line and the reason."""
    first = F.min(F.struct("part", "line_no", "line", "reason"))
    return (
        validated.filter(~F.col("valid")).groupBy("run").agg(first.alias("_bad"))
        .select("run", "_bad.part", "_bad.line_no", "_bad.line", "_bad.reason")
    )


def index_rows(validated: DataFrame) -> DataFrame:
    """`run, part, line_no, term, avg_freq` of validated index lines."""
    return validated.select(
        *KEY,
        _field(1).alias("term"),
        _strip_spaces(_field(2)).try_cast("float").alias("avg_freq"),
    )


def read_index(lines: DataFrame) -> DataFrame:
    """Rows `run, part, line_no, term, avg_freq` of readable index runs.

    `term` is field 1 unchanged and `avg_freq` field 2 as a 32-bit float;
    further fields are ignored. A term on two lines gives two rows.
    """
    return index_rows(readable_lines(validate_index_lines(lines)))


def quarantine_index_lines(lines: DataFrame) -> DataFrame:
    """Invalid index lines: `run, part, line_no, line, reason`."""
    return validate_index_lines(lines).filter(~F.col("valid")).select(*KEY, "line", "reason")


def _entries(postings_field: Column) -> Column:
    return F.filter(F.split(postings_field, ";", -1), lambda e: e != F.lit(""))


def _entry_doc(entry: Column) -> Column:
    return F.when(entry.contains(":"), F.regexp_extract(entry, r"(?s)\A(.*):[^:]*\z", 1)).otherwise(entry)


def _entry_count(entry: Column) -> Column:
    after = F.when(entry.contains(":"), F.regexp_extract(entry, r":([^:]*)\z", 1))
    return F.when(matches_fully(after, INTEGER_NUMBER), after.try_cast("bigint"))


def parse_postings(lines: DataFrame) -> DataFrame:
    """Posting entries of every stored index line with a third field, in any run.

    Rows `run, part, line_no, term, doc, n`: doc is the entry's text before
    its last `:`, n the integer after it (null when empty or not an integer).
    Repeated entries give repeated rows.
    """
    checked = distinct_stored_lines(lines).filter(F.size("fields") >= 3)
    return (
        checked.select(*KEY, _field(1).alias("term"), F.explode(_entries(_field(3))).alias("entry"))
        .select(*KEY, "term", _entry_doc(F.col("entry")).alias("doc"),
                _entry_count(F.col("entry")).alias("n"))
    )


def check_postings(lines: DataFrame) -> DataFrame:
    """Problems of stored postings: `run, term, doc, problem`.

    `duplicate` when a run lists a (term, doc) pair in more than one entry,
    `malformed` when an entry's count is missing or not an integer,
    `non_positive` when it is zero or negative.
    """
    per_pair = parse_postings(lines).groupBy("run", "term", "doc").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("n").isNull()).alias("nulls"),
        F.count_if(F.col("n") <= 0).alias("non_positive"),
    )
    problems = F.filter(
        F.array(
            F.when(F.col("entries") > 1, F.lit("duplicate")),
            F.when(F.col("nulls") > 0, F.lit("malformed")),
            F.when(F.col("non_positive") > 0, F.lit("non_positive")),
        ),
        lambda p: p.isNotNull(),
    )
    return per_pair.select("run", "term", "doc", F.explode(problems).alias("problem"))


def stored_average_mismatch(lines: DataFrame) -> DataFrame:
    """Readable index lines whose printed average disagrees with their own postings.

    The recomputed value is the float quotient (sum of n) / (entries), half
    up to two decimals; a line is reported when it differs from field 2 by
    more than 0.005. Lines with any entry lacking an integer count, or with
    no entries, cannot be recomputed and are skipped. Works on each line's
    posting array in place, with no shuffle.
    """
    readable = readable_lines(validate_index_lines(lines)).filter(F.size("fields") >= 3)
    counts = F.transform(_entries(_field(3)), _entry_count)
    with_counts = readable.select(
        *KEY, _field(1).alias("term"),
        _strip_spaces(_field(2)).try_cast("double").alias("stored"),
        counts.alias("_n"),
    ).filter((F.size("_n") > 0) & F.forall("_n", lambda n: n.isNotNull()))
    total = F.aggregate("_n", F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    recomputed = rounded_average(total, F.size("_n"))
    return (
        with_counts.withColumn("recomputed", recomputed)
        .filter(F.abs(F.col("stored") - F.col("recomputed")) > 0.005)
        .select(*KEY, "term", "stored", "recomputed")
    )


# --------------------------------------------------------------- weight lines

def validate_weight_lines(lines: DataFrame, copies: bool = True) -> DataFrame:
    """Stored TF-IDF intermediate lines with `n_fields`, `valid` and `reason`.

    Valid: exactly 4 fields, field 3 an integer, field 4 a number as the JVM
    prints doubles (NaN and Infinity included). Reasons, in that order of
    checking: `fields`, `count`, `idf`.
    """
    checked = distinct_stored_lines(lines, copies).withColumn("n_fields", F.size("fields"))
    count_ok = matches_fully(_field(3), INTEGER_NUMBER) & _field(3).try_cast("bigint").isNotNull()
    idf_ok = matches_fully(_field(4), JAVA_DOUBLE)
    reason = (F.when(F.col("n_fields") != 4, F.lit("fields"))
              .when(~count_ok, F.lit("count"))
              .when(~idf_ok, F.lit("idf")))
    return checked.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def weight_rows(validated: DataFrame) -> DataFrame:
    """`run, doc, term, n, idf` of validated intermediate lines."""
    return validated.select(
        "run",
        _field(1).alias("doc"),
        _field(2).alias("term"),
        _field(3).try_cast("bigint").alias("n"),
        _field(4).try_cast("double").alias("idf"),
    )


def read_term_weights(lines: DataFrame) -> DataFrame:
    """Rows `run, doc, term, n, idf` of readable intermediate runs, from all their parts."""
    return weight_rows(readable_lines(validate_weight_lines(lines)))


def quarantine_weight_lines(lines: DataFrame) -> DataFrame:
    """Invalid intermediate lines: `run, part, line_no, line, fields, reason`."""
    return (
        validate_weight_lines(lines).filter(~F.col("valid"))
        .select(*KEY, "line", F.col("n_fields").cast("int").alias("fields"), "reason")
    )


def run_summary(validated: DataFrame, kind: str) -> DataFrame:
    """Per run: `kind, run, parts, lines, bad_lines, readable`."""
    return validated.groupBy("run").agg(
        F.count_distinct("part").alias("parts"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("valid")).alias("bad_lines"),
    ).select(
        F.lit(kind).alias("kind"), "run", "parts", "lines", "bad_lines",
        (F.col("bad_lines") == 0).alias("readable"),
    )


# ---------------------------------------------------------------- real folders

def read_text_folders(spark: SparkSession, paths: list[str], number_lines: bool = True) -> DataFrame:
    """Text lines of output folders as `run, part, line_no, line`.

    Each path is one run's folder, and `run` is its last path component;
    `part` is the part file's name. Hidden files such as `_SUCCESS` are
    skipped by Spark's listing. With `number_lines`, lines are numbered 1..
    within their part file in file order (a part file is one task's output,
    so numbering it in one task is bounded by that task). Without it,
    `line_no` is only a unique, order-preserving id, which is all validation
    and reading need. Names are taken per folder and decoded only when they
    hold escapes, so nothing per row parses paths.
    """
    frames = []
    for path in paths:
        run = path.rstrip("/").rsplit("/", 1)[-1]
        name = F.col("_metadata.file_name")
        frames.append(spark.read.text(path).select(
            F.lit(run).alias("run"),
            F.when(name.contains("%"), F.url_decode(name)).otherwise(name).alias("part"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_seq"),
            F.col("value").alias("line"),
        ))
    tagged = reduce(DataFrame.unionByName, frames)
    if number_lines:
        line_no = F.row_number().over(Window.partitionBy("run", "part").orderBy("_block", "_seq"))
    else:
        line_no = F.col("_seq")
    return tagged.select("run", "part", line_no.cast("bigint").alias("line_no"), "line")
