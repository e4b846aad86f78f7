"""Queries over stored index folders and TF-IDF intermediates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweave.operators import scoring
from termweave.plans.tables import stored_lines
from termweave.sources import stored


def _index_lines(spark: SparkSession, folder: str) -> DataFrame:
    return stored_lines(spark, folder, "index_lines")


def _weight_lines(spark: SparkSession, folder: str) -> DataFrame:
    return stored_lines(spark, folder, "weight_lines")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """(term, average) rows of every readable stored index run."""
    return stored.read_index(_index_lines(spark, folder))


def quarantine_index_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed stored index lines with the reason."""
    return stored.quarantine_index_lines(_index_lines(spark, folder))


def read_term_weights(spark: SparkSession, folder: str) -> DataFrame:
    """(doc, term, n, idf) rows of every readable stored intermediate run."""
    return stored.read_term_weights(_weight_lines(spark, folder))


def quarantine_weight_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed stored intermediate lines with the field count and reason."""
    return stored.quarantine_weight_lines(_weight_lines(spark, folder))


def parse_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Posting entries of the stored index lines as (run, term, doc, n) rows."""
    return stored.parse_postings(_index_lines(spark, folder))


def check_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate, malformed and non-positive stored postings."""
    return stored.check_postings(_index_lines(spark, folder))


def stored_average_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Readable stored index lines whose average disagrees with their postings."""
    return stored.stored_average_mismatch(_index_lines(spark, folder))


def index_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored index or intermediate run: parts, lines, bad lines, readable."""
    index_runs = stored.run_summary(stored.validate_index_lines(_index_lines(spark, folder)), "index")
    weight_runs = stored.run_summary(stored.validate_weight_lines(_weight_lines(spark, folder)), "weights")
    return index_runs.unionByName(weight_runs)


def tfidf_from_weights(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF scores of every readable stored intermediate run."""
    weights = stored.read_term_weights(_weight_lines(spark, folder))
    return scoring.tfidf_from_weights(weights, group=["run"])


def index_run_failures(spark: SparkSession, folder: str) -> DataFrame:
    """One offending line per unreadable stored index run, with the reason."""
    return stored.failed_runs(stored.validate_index_lines(_index_lines(spark, folder)))


def weight_run_failures(spark: SparkSession, folder: str) -> DataFrame:
    """One offending line per unreadable stored intermediate run, with the reason."""
    return stored.failed_runs(stored.validate_weight_lines(_weight_lines(spark, folder)))
