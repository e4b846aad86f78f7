"""Arrival-time statistics: when vocabulary appears and how much text lands per hour.

The listing's `ingested_at` is when an entry landed; `modified_at` is when
its file was written. These reports follow files in landing order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.functions.text import token_array
from termweave.functions.times import utc_date, utc_hour
from termweave.operators.terms import tokenize


def first_seen_terms(entries: DataFrame, doc_lines: DataFrame) -> DataFrame:
    """Per term: `first_seen` (earliest landing of an entry containing it) and that entry's doc.

    Ties at the same landing time go to the smaller `file_id`. Terms are
    first reduced to distinct (term, file_id) pairs with a map-side partial
    aggregate, so a frequent term sends one row per file, not per token.
    """
    pairs = tokenize(doc_lines).select("term", "file_id").distinct()
    landed = pairs.join(entries.select("file_id", "doc", "ingested_at"), "file_id")
    first = F.min(F.struct("ingested_at", "file_id", "doc"))
    return landed.groupBy("term").agg(first.alias("_f")).select(
        "term", F.col("_f.ingested_at").alias("first_seen"), F.col("_f.doc").alias("first_doc"))


def daily_new_terms(entries: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Per UTC landing day with a document: `day, new_terms, documents`."""
    arrivals = entries.groupBy(utc_date(F.col("ingested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("documents"))
    new = first_seen.groupBy(utc_date(F.col("first_seen")).alias("day")).agg(
        F.count(F.lit(1)).alias("new_terms"))
    return arrivals.join(new, "day", "left").select(
        "day", F.coalesce("new_terms", F.lit(0)).cast("bigint").alias("new_terms"), "documents")


# How far behind the latest written file a file may be and still be counted.
LATE_DELAY = "24 hours"


def landing_watermarks(entries: DataFrame, delay: str = LATE_DELAY, latest: dt.datetime | None = None) -> DataFrame:
    """Per landing hour: `batch_hour, watermark`.

    Entries land in batches of one clock hour of `ingested_at`. Before a
    batch, the watermark is the latest `modified_at` of all earlier batches
    minus `delay` (null before the first batch). `latest` is the latest
    `modified_at` of entries that landed before all of these. The table has one row per
    landing hour, so its size follows the time span, not the data; the
    running maximum over it is a small single-partition window.
    """
    hours = entries.groupBy(utc_hour(F.col("ingested_at")).alias("batch_hour")).agg(
        F.max("modified_at").alias("_latest"))
    earlier = Window.orderBy("batch_hour").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("_latest").over(earlier), F.lit(latest).cast("timestamp"))
    return hours.select(
        "batch_hour", (seen - F.expr(f"INTERVAL {delay}")).alias("watermark"))


def classify_arrivals(entries: DataFrame, delay: str = LATE_DELAY, latest: dt.datetime | None = None) -> DataFrame:
    """Entries with `batch_hour`, `watermark` and `late` (written before the watermark)."""
    marks = landing_watermarks(entries, delay, latest)
    return (
        entries.withColumn("batch_hour", utc_hour(F.col("ingested_at")))
        .join(marks, "batch_hour")
        .withColumn("late", F.coalesce(F.col("modified_at") < F.col("watermark"), F.lit(False)))
    )


def late_files(entries: DataFrame, delay: str = LATE_DELAY) -> DataFrame:
    """The side output: entries dropped as late, each once."""
    return classify_arrivals(entries, delay).filter("late").select(
        "file_id", "path", "doc", "modified_at", "ingested_at", "watermark")


def hourly_token_volume(entries: DataFrame, doc_lines: DataFrame, delay: str = LATE_DELAY) -> DataFrame:
    """Per hour of writing time: `window_start, files, tokens, lines` of the entries kept.

    Every window holding a kept entry is emitted (the end of the input
    closes all windows).
    """
    kept = classify_arrivals(entries, delay).filter(~F.col("late")).select("file_id", "modified_at")
    per_file = doc_lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.size(token_array(F.col("text")))).alias("tokens"),
    )
    return (
        kept.join(per_file, "file_id", "left")
        .groupBy(utc_hour(F.col("modified_at")).alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum("tokens"), F.lit(0)).cast("bigint").alias("tokens"),
            F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        )
    )
