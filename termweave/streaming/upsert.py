"""Keeping a stored inverted index current as listing entries arrive.

Entries are applied in landing order, one batch at a time. A path written
again replaces its earlier version: that version's counts are subtracted
and the new one's added, so the index always equals the batch index over
the current version of every path (documents are still base names, so
different paths with one name merge). A late-arriving *older* version of a
path changes nothing.

State, under one root, as batch logs (see `BatchLog`):

* `versions`: the entries that became current, per batch;
* `file_counts`: per current entry, its `(doc, term, n)`;
* `deltas`: per batch, the changes of `n` for each `(term, doc)`, one per file, summed when read;
* `index`: per batch, the new index row of every term it touched
  (a null row when the term lost its last posting).

Each batch reads the state of the batches before it, so re-applying a
batch rewrites the same rows and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termweave.operators import index, terms
from termweave.sources.corpus import named_lines
from termweave.streaming.deltas import BatchLog, version_key

VERSION_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("file_id", T.LongType()),
    T.StructField("modified_at", T.TimestampType()), T.StructField("ingested_at", T.TimestampType()),
])
FILE_COUNTS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("doc", T.StringType()),
    T.StructField("term", T.StringType()), T.StructField("n", T.LongType()),
])
DELTA_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("doc", T.StringType()), T.StructField("n", T.LongType()),
])
INDEX_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("avg_freq", T.DoubleType()),
    T.StructField("postings_text", T.StringType()),
])


class IndexStore:
    """The stored index and the state needed to update it, under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.versions = BatchLog(spark, f"{root}/versions", VERSION_SCHEMA)
        self.file_counts = BatchLog(spark, f"{root}/file_counts", FILE_COUNTS_SCHEMA)
        self.deltas = BatchLog(spark, f"{root}/deltas", DELTA_SCHEMA)
        self.index_log = BatchLog(spark, f"{root}/index", INDEX_SCHEMA)

    def apply(self, batch_entries: DataFrame, lines: DataFrame, batch_id: int) -> None:
        """Merge one batch of document entries (`file_id, doc, path, modified_at, ingested_at`)."""
        before = batch_id - 1
        current = self.versions.read(before).groupBy("path").agg(F.max(version_key()).alias("_cur"))
        newest = batch_entries.groupBy("path").agg(F.max(version_key()).alias("_new"))
        winners = (
            newest.join(current, "path", "left")
            .filter(F.col("_cur").isNull() | (F.col("_new") > F.col("_cur")))
            .select("path", F.col("_new.file_id").alias("file_id"),
                    F.col("_new.modified_at").alias("modified_at"),
                    F.col("_new.ingested_at").alias("ingested_at"),
                    F.col("_cur.file_id").alias("replaced_id"))
        )
        self.versions.write(winners, batch_id)

        won = winners.select("file_id").join(batch_entries.select("file_id", "doc"), "file_id")
        self.file_counts.write(terms.tokenize(named_lines(won, lines)).groupBy("file_id", "doc", "term")
                               .agg(F.count(F.lit(1)).alias("n")), batch_id)
        # Read back, so that the lines are not counted again.
        new_counts = self.file_counts.read(batch_id).filter(F.col("batch_id") == batch_id)

        replaced = winners.select(F.col("replaced_id").alias("file_id")).filter(F.col("file_id").isNotNull())
        old_counts = self.file_counts.read(before).join(replaced, "file_id", "left_semi")
        deltas = (
            new_counts.select("term", "doc", "n")
            .unionByName(old_counts.select("term", "doc", (-F.col("n")).alias("n")))
        )
        self.deltas.write(deltas, batch_id)

        touched = self.deltas.read().filter(F.col("batch_id") == batch_id).select("term").distinct()
        counts = self.deltas.summed(["term", "doc"], "n", batch_id).join(touched, "term", "left_semi")
        rows = index.inverted_index(counts).select("term", "avg_freq", "postings_text")
        self.index_log.write(touched.join(rows, "term", "left"), batch_id)

    def current_index(self) -> DataFrame:
        """`term, avg_freq, postings_text` of every term with postings."""
        return self.index_log.latest(["term"]).filter(F.col("postings_text").isNotNull())


def landing_batches(entries: DataFrame, period: str = "quarter") -> DataFrame:
    """Entries tagged with `batch_start`, the start of their landing period."""
    return entries.withColumn("batch_start", F.date_trunc(period, "ingested_at"))


def upsert_all(spark: SparkSession, entries: DataFrame, lines: DataFrame, root: str,
               period: str = "quarter") -> IndexStore:
    """Apply every landing period of `entries` in order to the store at `root`.

    The periods are few (they follow the time span), so their start times
    are collected to drive one batch job per period.
    """
    store = IndexStore(spark, root)
    tagged = landing_batches(entries, period)
    starts = [r.batch_start for r in tagged.select("batch_start").distinct().orderBy("batch_start").collect()]
    for batch_id, start in enumerate(starts):
        store.apply(tagged.filter(F.col("batch_start") == F.lit(start)).drop("batch_start"), lines, batch_id)
    return store
