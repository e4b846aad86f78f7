"""Output folders: completeness markers and reading the first lines back.

Spark's file commit protocol writes a folder's files under a temporary
location and marks the folder complete with a `_SUCCESS` file when the job
commits. A folder without the marker is a partial result of a stopped job
and must not be used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified_path(spark: SparkSession, path: str) -> str:
    """`path` with its scheme, as Spark names the files that it reads."""
    hadoop_path, fs = _hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on its file system."""
    hadoop_path, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hadoop_path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when `path` holds a committed output folder."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def part_files(spark: SparkSession, path: str) -> list[str]:
    """The folder's data files in name order (hidden and marker files skipped)."""
    hadoop_path, fs = _hadoop_path(spark, path)
    names = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith((".", "_")):
            names.append(status.getPath().toString())
    return sorted(names, key=lambda p: p.rsplit("/", 1)[-1])


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under `path` (none when it does not exist)."""
    if not exists(spark, path):
        return []
    hadoop_path, fs = _hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory())


ATTEMPT_PREFIX = "attempt-"


def new_attempt(spark: SparkSession, root: str) -> str:
    """A fresh attempt folder under `root`, numbered after every existing one.

    Outputs that may be retried are written as attempts and never replaced:
    a stopped attempt stays as it was (without its marker) and is ignored.
    """
    numbers = [int(n[len(ATTEMPT_PREFIX):]) for n in subfolders(spark, root)
               if n.startswith(ATTEMPT_PREFIX) and n[len(ATTEMPT_PREFIX):].isdigit()]
    return f"{root.rstrip('/')}/{ATTEMPT_PREFIX}{max(numbers, default=0) + 1:05d}"


def unfinished_path(path: str) -> str:
    """A new hidden folder beside `path`, to write an output in before it gets that name."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_{name}.{uuid.uuid4().hex}"


def publish(spark: SparkSession, written: str, path: str) -> None:
    """Give the complete folder `written` the name `path`, which must be free."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists and is no complete output")
    source, fs = _hadoop_path(spark, written)
    target, _ = _hadoop_path(spark, path)
    if not fs.rename(source, target):
        raise OSError(f"{written} could not be renamed to {path}")


def head_lines(spark: SparkSession, path: str, k: int = 100) -> DataFrame:
    """The first `k` lines of a text folder, part files read in name order: `position, line`.

    Only as many part files are read as the first `k` lines need.
    """
    chosen, seen = [], 0
    for file in part_files(spark, path):
        chosen.append(file)
        seen += spark.read.text(file).limit(k - seen).count()
        if seen >= k:
            break
    if not chosen:
        return spark.createDataFrame([], "position bigint, line string")
    order = {f.rsplit("/", 1)[-1]: i for i, f in enumerate(chosen)}
    rank = F.element_at(F.create_map(*[x for f, i in order.items() for x in (F.lit(f), F.lit(i))]),
                        F.url_decode(F.col("_metadata.file_name")))
    lines = spark.read.text(chosen).select(
        rank.alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"), F.col("value").alias("line"))
    first = lines.orderBy("_file", "_block", "_seq").limit(k)
    return first.select(
        F.row_number().over(Window.orderBy("_file", "_block", "_seq")).cast("bigint").alias("position"),
        "line")
