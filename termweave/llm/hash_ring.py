"""Dealing documents out to shards by a consistent-hash ring with bounded loads.

Every shard has many points on a ring, and every document one, by the hash of its id. A document
belongs to the next point clockwise. A shard takes documents up to its capacity, and those that
find it full go on clockwise to the next shard with room. So no shard holds more than its share, and
another number of shards moves few documents.

Documents are sorted along the ring and counted between its points. The overflow is worked out
from these counts, of which there are as many as points, and never from single documents.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.ranking import with_global_position

PIECES = "arc int, first long, end long, shard int, slot_of_first long"


def ring_points(shards: int, points_per_shard: int) -> tuple[np.ndarray, np.ndarray]:
    """The points of all shards in ring order, and the shard of each."""
    place = lambda shard, k: int.from_bytes(
        hashlib.blake2b(f"{shard}:{k}".encode(), digest_size=8).digest(), "big", signed=True)
    points = sorted((place(shard, k), shard) for shard in range(shards) for k in range(points_per_shard))
    return np.array([p for p, _ in points], "i8"), np.array([s for _, s in points], "i4")


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """The most rows for each shard: its equal share and `slack` times as much on top."""
    return [rows // shards + (shard < rows % shards) + int(slack * rows / shards) for shard in range(shards)]


@dataclass
class Ring:
    """Shards that fill up: the room left in each, and a way past the points of full ones."""

    owners: np.ndarray
    room: list[int]

    def __post_init__(self) -> None:
        self.taken = [0] * len(self.room)
        self.next = list(range(len(self.owners)))

    def open_point(self, point: int) -> int:
        """The first point from `point` on, clockwise, whose shard has room."""
        passed = []
        while True:
            if self.next[point] != point:
                passed.append(point)
                point = self.next[point]
            elif self.room[self.owners[point]] == 0:
                passed.append(point)
                self.next[point] = (point + 1) % len(self.owners)
                point = self.next[point]
            else:
                break
        for old in passed:
            self.next[old] = point
        return point

    def take(self, point: int, rows: int) -> tuple[int, int, int]:
        """Give up to `rows` rows to the shard of `point`: the shard, its first slot for them, how many it took."""
        shard = int(self.owners[point])
        took, slot = min(rows, self.room[shard]), self.taken[shard]
        self.room[shard] -= took
        self.taken[shard] += took
        return shard, slot, took


def settle(counts: list[int], owners: np.ndarray, room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Which rows of every arc go to which shard: (arc, first row, end, shard, slot of the first).

    `counts` has the rows before each point, in ring order, and at last those after the last point,
    which belong to the first one. First every shard takes what is its own, as far as it has room.
    The rest then goes on clockwise.
    """
    ring, pieces, rest, start = Ring(owners, list(room)), [], [], 0
    for arc, rows in enumerate(counts):
        shard, slot, took = ring.take(arc % len(owners), rows)
        if took:
            pieces.append((arc, start, start + took, shard, slot))
        if took < rows:
            rest.append((arc, start + took, start + rows))
        start += rows
    for arc, first, end in rest:
        while first < end:
            shard, slot, took = ring.take(ring.open_point(arc % len(owners)), end - first)
            pieces.append((arc, first, first + took, shard, slot))
            first += took
    return pieces


def deal_out(docs: DataFrame, shards: int, *, points_per_shard: int = 256, slack: float = 0.0) -> DataFrame:
    """Put every row of `docs` (doc_id, text) into one of `shards` shards.

    Returns doc_id, size (bytes of the text in UTF-8), text_crc32, shard (from 0) and slot, the
    row's place in its shard, from 0 without gaps. Without `slack`, the shards' numbers of rows are
    at most one apart. With 0.1, a shard may hold a tenth more than the mean, and fewer rows move
    when the number of shards changes.

    The result depends only on the rows. A null text is empty. Null and repeated doc_ids share a
    place on the ring and overflow like all others, so a frequent one is spread over shards. An
    empty table gives an empty one. Other columns are ignored.
    """
    points, owners = ring_points(shards, points_per_shard)

    @F.pandas_udf("int")
    def arc_of(places):
        import pandas as pd

        return pd.Series(np.searchsorted(points, places.to_numpy("i8"), side="left").astype("i4"))

    text = F.coalesce("text", F.lit(""))
    # The last column tells equal rows apart, so that many of them can be sorted by several tasks.
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.xxhash64("doc_id").alias("_place"), F.monotonically_increasing_id().alias("_copy"))
    placed = with_global_position(
        rows, [F.col(c) for c in ("_place", "doc_id", "size", "text_crc32", "_copy")], "_position").withColumn(
        "arc", arc_of("_place"))
    found = {row[0]: row[1] for row in placed.groupBy("arc").count().collect()}
    counts = [found.get(arc, 0) for arc in range(len(points) + 1)]
    pieces = settle(counts, owners, capacities(sum(counts), shards, slack))
    # One row for each point, and one for each shard that filled up on the way.
    table = docs.sparkSession.createDataFrame(pieces, PIECES)
    at = F.col("_position") - 1
    return placed.join(F.broadcast(table), "arc").where((at >= F.col("first")) & (at < F.col("end"))).select(
        "doc_id", "size", "text_crc32", "shard", (at - F.col("first") + F.col("slot_of_first")).alias("slot"))
