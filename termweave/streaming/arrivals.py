"""Structured Streaming over files arriving in a landing area.

The landing area receives Parquet files of *arrival records*: one row per
line of a landed file, carrying the file's listing fields, plus one row
with null `line_no` and `text` for a file without lines (so that empty
files still count as documents). Files are picked up in arrival order.

`ArrivalIndexer` reads them as a stream with a declared schema, drops
repeated line rows with Spark's streaming deduplication state (a copy is
dropped even when it arrives in a later batch), and in `foreachBatch`
appends the batch's changes to batch logs (see `BatchLog`): the count
deltas per `(term, doc)` and the documents seen. From those it keeps any
of these current:

* `index`: the index rows of every term the batch touched;
* `scores`: TF-IDF over everything seen so far (a new document changes N
  and so every IDF, so all scores are recomputed);
* `top`: the top terms by average frequency.

Progress is kept in the stream's checkpoint, and every sink write replaces
its batch's folder, so a restart re-runs an unfinished batch without loss
or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from termweave.functions.text import strip_leading_bom
from termweave.operators import index, ranking, scoring, terms
from termweave.sources.corpus import CORPUS_FILES_SCHEMA
from termweave.streaming.deltas import BatchLog

ARRIVAL_SCHEMA = T.StructType([
    *CORPUS_FILES_SCHEMA.fields,
    T.StructField("line_no", T.LongType(), True),
    T.StructField("text", T.StringType(), True),
])

COUNT_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("doc", T.StringType()), T.StructField("n", T.LongType()),
])
DOC_SCHEMA = T.StructType([T.StructField("doc", T.StringType())])
INDEX_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("avg_freq", T.DoubleType()),
    T.StructField("postings_text", T.StringType()),
])
SCORE_SCHEMA = T.StructType([
    T.StructField("doc", T.StringType()), T.StructField("term", T.StringType()), T.StructField("tfidf", T.DoubleType()),
])
TOP_SCHEMA = T.StructType([
    T.StructField("position", T.LongType()), T.StructField("term", T.StringType()),
    T.StructField("avg_freq", T.FloatType()),
])

OUTPUTS = ("counts", "index", "scores", "top")


def read_arrivals(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The landing area as a stream of arrival records, `files_per_batch` files per micro-batch."""
    return (spark.readStream.schema(ARRIVAL_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def document_arrivals(arrivals: DataFrame) -> DataFrame:
    """Arrival records of documents (no directories or hidden entries), repeated lines once."""
    name = F.col("name")
    documents = arrivals.filter(~F.col("is_dir") & ~name.startswith(".") & ~name.startswith("_"))
    return documents.dropDuplicates(["file_id", "line_no"])


class ArrivalIndexer:
    """Incremental term counts, index, scores and top terms over a landing area."""

    def __init__(self, spark: SparkSession, root: str, outputs: tuple[str, ...] = ("counts",),
                 top_k: int = 100):
        unknown = set(outputs) - set(OUTPUTS)
        if unknown:
            raise ValueError(f"unknown outputs {sorted(unknown)}; choose from {OUTPUTS}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.outputs = outputs
        self.top_k = top_k
        self.counts = BatchLog(spark, f"{self.root}/counts", COUNT_SCHEMA)
        self.docs = BatchLog(spark, f"{self.root}/docs", DOC_SCHEMA)
        self.index = BatchLog(spark, f"{self.root}/index", INDEX_SCHEMA)
        self.scores = BatchLog(spark, f"{self.root}/scores", SCORE_SCHEMA)
        self.top = BatchLog(spark, f"{self.root}/top", TOP_SCHEMA)

    # -- one micro-batch

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of deduplicated document arrival records."""
        rows = batch.select(F.col("name").alias("doc"), "file_id", "line_no", "text")
        self.docs.write(rows.select("doc").distinct(), batch_id)
        lines = rows.filter(F.col("line_no").isNotNull()).select(
            "doc", "file_id", "line_no", strip_leading_bom(F.col("text"), F.col("line_no")).alias("text"))
        self.counts.write(terms.term_counts(terms.tokenize(lines)), batch_id)

        if "index" in self.outputs:
            touched = self.counts.read().filter(F.col("batch_id") == batch_id).select("term").distinct()
            current = self.counts.summed(["term", "doc"], "n", batch_id).join(touched, "term", "left_semi")
            rows_ = index.inverted_index(current).select("term", "avg_freq", "postings_text")
            self.index.write(rows_, batch_id)
        if "scores" in self.outputs or "top" in self.outputs:
            current = self.counts.summed(["term", "doc"], "n", batch_id)
            if "scores" in self.outputs:
                n_docs = self.docs.read(batch_id).agg(F.count_distinct("doc")).scalar()
                # The sums are dealt by term, so they meet their IDF first, where they are.
                weights = scoring.term_weights(current, terms.idf(terms.term_stats(current), n_docs))
                self.scores.write(scoring.tfidf_from_weights(weights), batch_id)
            if "top" in self.outputs:
                averages = terms.average_frequency(terms.term_stats(current))
                self.top.write(ranking.top_terms(averages, self.top_k), batch_id)

    def _process_once(self, batch: DataFrame, batch_id: int) -> None:
        # Several logs are written from the batch; without this, each would drop repeated lines anew.
        batch.persist()
        try:
            self.process(batch, batch_id)
        finally:
            batch.unpersist()

    # -- the stream

    def start(self, arrivals: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start the stream over `arrivals`; with `available_now`, stop when all landed files are done."""
        # The other fields of the listing would travel with every line.
        needed = arrivals.select("name", "is_dir", "file_id", "line_no", "text")
        writer = (document_arrivals(needed).writeStream
                  .foreachBatch(self._process_once)
                  .option("checkpointLocation", f"{self.root}/checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run(self, landing: str, files_per_batch: int = 1) -> None:
        """Process every file now in the landing area, then return."""
        self.run_over(read_arrivals(self.spark, landing, files_per_batch))

    def run_over(self, arrivals: DataFrame) -> None:
        """Process all that the stream `arrivals` has now, then return."""
        query = self.start(arrivals)
        query.awaitTermination()
        if query.exception():
            raise RuntimeError(str(query.exception()))

    # -- current results

    def current_counts(self) -> DataFrame:
        return self.counts.summed(["term", "doc"], "n").select("term", "doc", "n")

    def current_index(self) -> DataFrame:
        return self.index.latest(["term"])

    def current_scores(self) -> DataFrame:
        return self.scores.last_batch()

    def current_top(self) -> DataFrame:
        return self.top.last_batch()
