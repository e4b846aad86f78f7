"""Loading the engine's input tables from a folder of Parquet files.

A folder holds `corpus_files`, `corpus_lines`, `index_lines`, `weight_lines`
and `lookups`, each as `<name>.parquet`. Every table is read with a declared
schema, so a changed file fails loudly instead of being re-inferred.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from termweave.operators import terms
from termweave.sources.corpus import (
    CORPUS_FILES_SCHEMA,
    CORPUS_LINES_SCHEMA,
    document_entries,
    lines_in_pieces,
    read_corpus,
    read_corpus_dir,
)

STORED_LINES_SCHEMA = T.StructType([
    T.StructField("run", T.StringType(), False),
    T.StructField("part", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

LOOKUPS_SCHEMA = T.StructType([
    T.StructField("lookup_id", T.LongType(), False),
    T.StructField("submitted_at", T.TimestampType(), False),
    T.StructField("query", T.StringType(), True),
])

SCHEMAS = {
    "corpus_files": CORPUS_FILES_SCHEMA,
    "corpus_lines": CORPUS_LINES_SCHEMA,
    "index_lines": STORED_LINES_SCHEMA,
    "weight_lines": STORED_LINES_SCHEMA,
    "lookups": LOOKUPS_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `folder` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Corpus:
    """The corpus of one folder and the shared steps derived from it, built lazily.

    `doc_key` is `name` (documents are base names) or `path`.
    """

    spark: SparkSession
    folder: str
    doc_key: str = "name"

    @cached_property
    def files(self) -> DataFrame:
        return read_table(self.spark, self.folder, "corpus_files")

    @cached_property
    def lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, "corpus_lines")

    @cached_property
    def entries(self) -> DataFrame:
        return document_entries(self.files, self.doc_key)

    @cached_property
    def doc_lines(self) -> DataFrame:
        return read_corpus(self.files, self.lines, self.doc_key)

    @cached_property
    def tokens(self) -> DataFrame:
        return terms.tokenize(self.doc_lines)

    @cached_property
    def counts(self) -> DataFrame:
        return terms.term_counts(self.tokens)

    @cached_property
    def counts_in_ranges(self) -> DataFrame:
        """`counts`, dealt by ranges of terms, for folders that are written in term order."""
        return terms.term_counts_in_ranges(lines_in_pieces(self.entries, self.lines))

    @cached_property
    def stats(self) -> DataFrame:
        return terms.term_stats(self.counts)

    @property
    def n_docs(self) -> Column:
        return terms.corpus_size_value(self.entries)


@dataclass
class DirectoryCorpus(Corpus):
    """The corpus of a real directory of text files, where documents are base names."""

    @cached_property
    def _read(self) -> tuple[DataFrame, DataFrame]:
        return read_corpus_dir(self.spark, self.folder)

    @cached_property
    def entries(self) -> DataFrame:
        return self._read[0]

    @cached_property
    def doc_lines(self) -> DataFrame:
        return self._read[1]

    @cached_property
    def counts_in_ranges(self) -> DataFrame:
        return self.counts.repartitionByRange("term")


def stored_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """`index_lines` or `weight_lines` of a folder."""
    return read_table(spark, folder, name)


def lookups(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lookups")
