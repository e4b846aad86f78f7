"""Bounded samples of labelled text for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_lengths(docs: DataFrame, label: str, labels: DataFrame | None = None) -> DataFrame:
    """`doc_id, _chars` and the label of every labelled text: lengths are taken first, so no text is moved."""
    lengths = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).withColumn("_chars", F.length("text"))
    return _with_label(lengths.drop("text"), labels).where(F.col(label).isNotNull()).select("doc_id", label, "_chars")


def _with_label(docs: DataFrame, labels: DataFrame | None) -> DataFrame:
    return docs if labels is None else docs.join(labels, "doc_id")


def labelled_sample(docs: DataFrame, label: str, per_label: int, chars: int,
                    labels: DataFrame | None = None) -> list[tuple]:
    """Up to `per_label` whole texts for every value of `label`, of about `chars` characters together.

    `docs` has doc_id, text and the label, which may also come from a table `labels` by doc_id.
    Rows with a null in one of them are passed over.
    Rows are taken by the hash of their doc_id, but texts of more than twice the length that
    `chars` leaves for each come after all others. The last text taken may exceed `chars`,
    and none is cut. The sample depends only on the rows. It is found from the ids first, so
    texts outside it are never moved. Returns (label, text) pairs in a fixed order.
    """
    rows = labelled_lengths(docs, label, labels)
    order = F.xxhash64("doc_id")
    # Of frequent labels, only rows with a small hash are ranked, so no task ranks a whole label.
    counts = rows.groupBy(label).count().collect()
    share = F.coalesce(*[F.when(F.col(label) == value, F.lit(min(1.0, (2 * per_label + 50) / n)))
                         for value, n in counts], F.lit(0.0))
    few = rows.where(F.pmod(order, F.lit(1 << 30)) < share * (1 << 30))
    first = Window.partitionBy(label).orderBy(
        F.greatest("_chars", F.lit(2 * chars // per_label)), F.pmod(order, F.lit(1 << 30)), "doc_id")
    before = F.sum("_chars").over(first.rowsBetween(Window.unboundedPreceding, -1))
    picked = few.select(
        "doc_id", F.row_number().over(first).alias("_rank"), F.coalesce(before, F.lit(0)).alias("_before"))
    ids = [row[0] for row in picked.where((F.col("_rank") <= per_label) & (F.col("_before") < chars)).collect()]
    taken = _with_label(docs.where(F.col("doc_id").isin(ids) & F.col("text").isNotNull()), labels).where(
        F.col(label).isNotNull()).select(F.col(label), "text", order.alias("_order"), "doc_id")
    return [(row[0], row[1]) for row in sorted(taken.collect(), key=lambda r: (str(r[0]), r[2], r[3], r[1]))]
