"""Gapless 1-based positions over a global order, without a single-partition window.

`row_number()` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by the order (the same plan
as `orderBy`), each row is tagged with its partition and its place in the
partition, and that tagged table is checkpointed so that the tags can no
longer change if a task is re-run. A table of one row per partition then
gives each partition its starting offset; it is broadcast, and its size is
bounded by the number of shuffle partitions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweave.session import checkpoint_dir


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add column `name`: the 1-based place of each row in `order`.

    The order must be total (ties broken down to a unique key) for the
    positions to be reproducible. The result keeps the sorted partitioning,
    so writing it produces part files whose name order is the row order.
    """
    checkpoint_dir(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # Persisting first lets the checkpoint write the rows computed once,
    # instead of sorting them again for the checkpoint's own pass.
    tagged = sorted_rows.checkpoint(eager=True)
    sorted_rows.unpersist()
    starts = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_part", "_first", "_offset")
    )
    position = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint")
    return (
        tagged.join(F.broadcast(starts), "_part")
        .withColumn(name, position)
        .drop("_part", "_row", "_first", "_offset")
    )


def with_group_position(df: DataFrame, keys: list[str], order: list[Column],
                        name: str = "position", limit: int | None = None) -> DataFrame:
    """Add the 1-based place of each row within its group; keep places <= `limit`."""
    ranked = df.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    if limit is not None:
        ranked = ranked.filter(F.col(name) <= limit)
    return ranked
