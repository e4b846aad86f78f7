"""Files of the library's own formats, written and read by tasks on shared storage.

Paths may be plain or carry a scheme that pyarrow knows (file, hdfs, s3, gs). A file is
written under a temporary name of its own and gets its final name when it is complete,
so a lost or repeated task leaves no half-written file under a final name.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable
from typing import Any

from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of `path` and the path inside it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


class NewFile:
    """A file that appears under its final name only once it is closed without an error."""

    def __init__(self, folder: str, name: str):
        self.store, inside = open_store(folder)
        self.store.create_dir(inside, recursive=True)
        self.final = posixpath.join(inside, name)
        self.temporary = posixpath.join(inside, f"_{name}.{uuid.uuid4().hex}.tmp")
        self.stream = self.store.open_output_stream(self.temporary, compression=None)
        self.size = 0

    def write(self, data: bytes) -> None:
        self.stream.write(data)
        self.size += len(data)

    def commit(self) -> None:
        self.stream.close()
        self.store.move(self.temporary, self.final)


def open_file(folder: str, name: str) -> Any:
    """A seekable stream over the file `name` of `folder`."""
    store, inside = open_store(folder)
    return store.open_input_file(posixpath.join(inside, name))


def range_shards(df: DataFrame, key: str, size: Column, shard_size: int,
                 per_shard: int = 100, most_shards: int = 8000) -> tuple[int, Callable[[Column], Column]]:
    """Cut the order of the whole-number `key` into ranges of about `shard_size` each.

    There are `most_shards` at most, so that the bounds stay small; ranges of a very large
    table are larger instead, and their writers begin new files within them.

    Returns the number of ranges and a function from a key to its range. The bounds come
    from the keys with the smallest hashes, about `per_shard` for each range. They depend
    on the rows alone, not on how Spark has dealt them out, so a repeated job cuts at the
    same places. Keys that are null fall into the first range.
    """
    total, rows = df.agg(F.coalesce(F.sum(size), F.lit(0)), F.count("*")).first()
    shards = min(most_shards, max(1, -(-int(total) // shard_size)))
    if shards == 1:
        return 1, lambda column: F.lit(0)
    one_in = max(1, rows // (shards * per_shard))
    sample = [row[0] for row in df.where(F.col(key).isNotNull()).select(key).where(
        F.pmod(F.xxhash64(key), F.lit(one_in)) == 0).orderBy(key).collect()]
    bounds = sorted({sample[len(sample) * i // shards] for i in range(1, shards)} if sample else set())

    @F.pandas_udf("int")
    def shard(keys):
        import numpy as np
        import pandas as pd

        found = np.searchsorted(np.array(bounds, "i8"), keys.fillna(-2**63).astype("i8"), side="right")
        return pd.Series(found.astype("i4"))

    return len(bounds) + 1, shard
