"""Grouping documents into topics by the words that tell them apart."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.session import scratch_path

DIGITS = 9  # sums are rounded, so that their order has no effect


def _largest_terms(weights: DataFrame, most: int) -> DataFrame:
    """`topic, term, weight` with the `most` largest weights of every topic, scaled to length 1."""
    order = Window.partitionBy("topic").orderBy(F.desc("weight"), "term")
    kept = weights.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= most)
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("topic")))
    return kept.select("topic", "term", F.round(F.col("weight") / length, DIGITS + 3).alias("weight"))


def _first_documents(vectors: DataFrame, k: int, sample: int) -> list[str]:
    """Up to `k` documents to which the other documents of a sample are as similar as possible."""
    drawn = vectors.select("doc").distinct().orderBy(F.xxhash64("doc"), "doc").limit(sample)
    some = vectors.join(F.broadcast(drawn), "doc")
    names = [row[0] for row in drawn.collect()]
    place = {name: i for i, name in enumerate(names)}
    near = np.eye(len(names))
    # At most sample x sample rows, however large the corpus is.
    alike = some.join(some.select("term", F.col("doc").alias("other"), F.col("weight").alias("times")), "term")
    for doc, other, cosine in alike.groupBy("doc", "other").agg(
            F.round(F.sum(F.col("weight") * F.col("times")), DIGITS)).collect():
        near[place[doc], place[other]] = cosine
    reached, chosen = np.zeros(len(names)), []
    for _ in range(min(k, len(names))):
        gain = np.maximum(near, reached).sum(axis=1).round(DIGITS - 3)
        gain[chosen] = -1
        chosen.append(int(gain.argmax()))
        reached = np.maximum(reached, near[chosen[-1]])
    return [names[i] for i in chosen]


def document_topics(scores: DataFrame, *, k: int = 20, sample: int = 300, topic_terms: int = 500,
                    rounds: int = 10, named: int = 5) -> DataFrame:
    """`doc, topic, similarity, terms`: the topic of every document in `scores` (term, doc, tfidf).

    A topic is the mean direction of its documents, kept to its `topic_terms` heaviest terms.
    Documents move to the topic with the highest cosine until the topics stay as they are, or for
    `rounds` rounds. The first topics are single documents, chosen from a sample of `sample`; all
    documents take part in every round. `terms` are the topic's `named` heaviest terms.

    Only terms with a positive score count. Documents without one, or without a term of any
    topic, have nulls. The result depends on the rows alone, not on their order or partitions.
    """
    spark = scores.sparkSession

    def stored(df: DataFrame, label: str) -> DataFrame:
        path = scratch_path(spark, label)
        df.write.parquet(path)
        return spark.read.parquet(path)

    scores = stored(scores.select("doc", "term", "tfidf"), "scores")
    telling = scores.filter(F.col("tfidf") > 0)
    # Lengths are joined, not windowed: one document may hold a large share of all rows.
    lengths = telling.groupBy("doc").agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("length"))
    vectors = stored(telling.join(lengths, "doc").select(
        "doc", "term", (F.col("tfidf") / F.col("length")).alias("weight")), "vectors")
    first = _first_documents(vectors, k, sample)
    if not first:
        return scores.select("doc").distinct().select(
            "doc", F.lit(None).cast("int").alias("topic"), F.lit(None).cast("double").alias("similarity"),
            F.lit(None).cast("array<string>").alias("terms"))
    seeds = spark.createDataFrame([(doc, i) for i, doc in enumerate(first)], "doc string, topic int")
    topics = stored(_largest_terms(vectors.join(F.broadcast(seeds), "doc"), topic_terms), "topics")

    def nearest(topics: DataFrame) -> DataFrame:
        # One row per term with its weight in every topic: k x topic_terms rows at most.
        by_term = topics.groupBy("term").agg(*[
            F.sum(F.when(F.col("topic") == i, F.col("weight")).otherwise(0.0)).alias(f"t{i}") for i in range(len(first))])
        cosines = vectors.join(F.broadcast(by_term), "term").groupBy("doc").agg(*[
            F.round(F.sum(F.col("weight") * F.col(f"t{i}")), DIGITS).alias(f"t{i}") for i in range(len(first))])
        best = F.greatest(*[F.struct(F.col(f"t{i}").alias("similarity"), F.lit(-i).alias("before"))
                            for i in range(len(first))]) if len(first) > 1 else F.struct(
            F.col("t0").alias("similarity"), F.lit(0).alias("before"))
        return cosines.select("doc", best.alias("best")).select(
            "doc", (-F.col("best.before")).alias("topic"), "best.similarity")

    for _ in range(rounds):
        found = stored(nearest(topics), "nearest")
        means = vectors.join(found.select("doc", "topic"), "doc").groupBy("topic", "term").agg(
            F.round(F.sum("weight"), DIGITS).alias("weight"))
        before, topics = topics, stored(_largest_terms(means, topic_terms), "topics")
        if topics.exceptAll(before).isEmpty():
            break
    order = Window.partitionBy("topic").orderBy(F.desc("weight"), "term")
    names = topics.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= named).groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct("_rank", "term"))).alias("_terms")).select(
        "topic", F.col("_terms.term").alias("terms"))
    return scores.select("doc").distinct().join(nearest(topics), "doc", "left").join(
        F.broadcast(names), "topic", "left").select("doc", "topic", "similarity", "terms")
