"""Linking items in blocks of bounded size, and joining links into groups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.session import scratch_path

LINKS = "node long, n_links long, root long"


def roots_of(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that its links lead to."""
    root = np.arange(len(linked))
    reach = linked | np.eye(len(linked), dtype=bool)
    while True:
        nearer = np.where(reach, root, len(linked)).min(axis=1, initial=len(linked))
        nearer = np.minimum(nearer, root[nearer])
        if (nearer == root).all():
            return root
        root = nearer


def link_blocks(items: DataFrame, groups: list[str], block_rows: int,
                compare: Callable[[tuple, pa.Table], np.ndarray]) -> DataFrame:
    """Compare the items of each group with each other, and return their links without any pairs.

    `items` has node, copies and the columns in `groups`. A group larger than `block_rows` is
    dealt into blocks, and each two blocks meet in a task of their own, so no task ever
    holds more than two. `compare` gets the group and its items sorted by node, and returns a
    symmetric matrix of who is linked. Returned are per item and task the number of linked
    items (each counted `copies` times), and the smallest node of those its links lead to.
    """
    sizes = items.groupBy(*groups).agg(F.count("*").alias("_rows")).where(F.col("_rows") > 1)
    blocks = F.ceil(F.col("_rows") / block_rows).cast("int")
    dealt = items.join(sizes, groups).withColumn("_own", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    paired = dealt.withColumn("_low", F.least("_own", "_other")).withColumn(
        "_high", F.greatest("_own", "_other")).drop("_rows", "_other")

    def link(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        linked = compare(tuple(part.as_py() for part in key[:len(groups)]), table)
        np.fill_diagonal(linked, False)
        if key[-2].as_py() != key[-1].as_py():
            # Pairs within one block are counted where that block stands alone.
            own = table["_own"].to_numpy()
            linked &= own[:, None] != own[None, :]
        node = table["node"].to_numpy()
        count = linked @ table["copies"].to_numpy()
        found = count > 0
        return pa.table({"node": node[found], "n_links": count[found].astype("i8"),
                         "root": node[roots_of(linked)][found]})

    return paired.groupBy(*groups, "_low", "_high").applyInArrow(link, LINKS)


def connected(edges: DataFrame) -> DataFrame:
    """Groups of nodes that the rows of `edges` (a, b) connect, as (node, root).

    `root` is the smallest node of the group. Every node of an edge between two different
    nodes is in the result; null nodes are not. Each round ties all neighbours of a node to
    the smallest one, first the larger ones and then the smaller ones, until only stars are
    left, which takes about as many rounds as the longest chain has digits in base two.
    Every round is written to the shared checkpoint folder, so a lost executor costs one round.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = scratch_path(spark, "edges")
        df.distinct().write.parquet(path)
        return spark.read.parquet(path)

    def only_stars(pairs: DataFrame) -> bool:
        """Whether every `a` has one `b`, which is no `a` itself."""
        ends = pairs.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            pairs.select("b", F.lit(0), F.lit(1)))
        used = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        return used.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()

    def smallest(directed: DataFrame) -> DataFrame:
        return directed.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))

    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"),
                         (F.col("a") != F.col("b")).alias("two")).where("two").select("a", "b")
    pairs = stored(pairs)
    while not only_stars(pairs):
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.union(smallest(both).where("least < a").select("a", F.col("least").alias("b")))
        least = smallest(larger)
        smaller = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = stored(smaller.union(least.select("a", F.col("least").alias("b"))))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def with_groups(members: DataFrame, links: DataFrame, ident: str, group: str, keep: Column | None = None) -> DataFrame:
    """One row per member: its id, n_links, and the smallest id of its group.

    `members` has the id, the `node` that stands for it, and `copies`, how many members that
    node stands for. `links` comes from `link_blocks`.
    """
    links_path = scratch_path(members.sparkSession, "links")
    links.write.parquet(links_path)
    links = members.sparkSession.read.parquet(links_path)
    counts = links.groupBy("node").agg(F.sum("n_links").alias("_links"))
    roots = connected(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = counts.join(roots, "node")
    return members.join(nodes, "node", "left").select(
        F.col(ident), (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "node").alias(group))
