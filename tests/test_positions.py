"""Gapless global positions across many partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from termweave.functions.ranking import with_global_position


def test_positions_follow_the_order_across_partitions(spark):
    # Keep every range partition separate, so the per-partition offsets matter.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(0, 5000, numPartitions=7).select(
            (F.col("id") % 97).alias("score"), F.col("id").cast("string").alias("key"))
        ranked = with_global_position(rows, [F.col("score").desc(), F.col("key").asc()]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = sorted(((r.score, r.key) for r in ranked), key=lambda t: (-t[0], t[1]))
    by_position = sorted(ranked, key=lambda r: r.position)
    assert [r.position for r in by_position] == list(range(1, 5001))
    assert [(r.score, r.key) for r in by_position] == expected
