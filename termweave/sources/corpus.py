"""Reading a corpus: a directory listing plus the lines of its files.

A corpus arrives either as two tables, the listing (`corpus_files`: one row
per directory entry) and the lines read from the files (`corpus_lines`), or
as a real directory of text files. Both give the same shapes:

* document entries: `file_id, doc, path, name, modified_at, ingested_at`
* document lines:   `doc, file_id, line_no, text`

A document is named by its file's base name, so entries with equal names (in
other folders, or a path written again) form one document. Hidden entries
(names starting with `.` or `_`) and directories are not documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termweave.functions.text import strip_leading_bom
from termweave.sources.files import list_files
from termweave.sources.folders import qualified_path

CORPUS_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("is_dir", T.BooleanType(), False),
    T.StructField("size_bytes", T.LongType(), True),
    T.StructField("modified_at", T.TimestampType(), False),
    T.StructField("ingested_at", T.TimestampType(), False),
    T.StructField("compression", T.StringType(), True),
])

CORPUS_LINES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("text", T.StringType(), False),
])

# Local files are usually read along with their checksums, which fails for names such as `12:30.txt`.
ANY_LOCAL_NAME = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# So many consecutive lines of a file are kept in one task.
LINES_TOGETHER = 1000

# What keys a document: its base name (the default), or its full path.
DOC_KEYS = ("name", "path")


def is_document(files: DataFrame) -> F.Column:
    """Listing rows that are documents: files whose name is not hidden."""
    name = F.col("name")
    return (~F.col("is_dir")) & ~name.startswith(".") & ~name.startswith("_")


def document_entries(files: DataFrame, doc_key: str = "name") -> DataFrame:
    """The listing's document entries, with `doc` taken from `doc_key`."""
    if doc_key not in DOC_KEYS:
        raise ValueError(f"doc_key must be one of {DOC_KEYS}, not {doc_key!r}")
    return files.filter(is_document(files)).select(
        "file_id", F.col(doc_key).alias("doc"), "path", "name",
        "modified_at", "ingested_at")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no): a re-read line counts once.

    Copies carry the same text, so whole rows are compared. Copies met by one task are
    dropped before the shuffle, which also deals the lines of a large file over many tasks.
    """
    return lines.select("file_id", "line_no", "text").distinct()


def named_lines(entries: DataFrame, lines: DataFrame, keep_bom: bool = False) -> DataFrame:
    """Lines of the files in `entries` (`file_id, doc`), each once: `doc, file_id, line_no, text`."""
    return lines_in_pieces(entries, lines, keep_bom).drop("piece")


def lines_in_pieces(entries: DataFrame, lines: DataFrame, keep_bom: bool = False) -> DataFrame:
    """`named_lines` with the `piece` of its file that holds each line; they are dealt by file and piece.

    `LINES_TOGETHER` consecutive lines stay in one task. Repeated terms of a document are then
    counted before the counts are shuffled, however many tasks there are, and a large file is
    still dealt over many of them. Names are joined to these pieces of files, so that the lines
    themselves are shuffled once.

    Counting takes many times the memory of the lines, so they are dealt over all shuffle
    partitions: by a given number, which adaptive execution doesn't merge into large ones.
    """
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    piece = F.coalesce(F.floor(F.col("line_no") / LINES_TOGETHER), F.lit(0))
    placed = lines.select("file_id", piece.alias("piece"), "line_no", "text")
    docs = placed.select("file_id", "piece").distinct().join(entries.select("file_id", "doc"), "file_id")
    text = F.col("text") if keep_bom else strip_leading_bom(F.col("text"), F.col("line_no"))
    return placed.repartition(partitions, "file_id", "piece").distinct().join(docs, ["file_id", "piece"]).select(
        "doc", "file_id", "piece", "line_no", text.alias("text"))


def read_corpus(files: DataFrame, lines: DataFrame, doc_key: str = "name",
                keep_bom: bool = False) -> DataFrame:
    """Document lines `doc, file_id, line_no, text` of the listed corpus.

    Lines of hidden entries and directories are left out; a byte-order mark
    at the start of a file is removed unless `keep_bom`.
    """
    return named_lines(document_entries(files, doc_key), lines, keep_bom)


def read_corpus_dir(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a real directory tree of text files as (entries, lines).

    The entries come from `list_files`, so zero-byte files count as documents although they have no
    lines. Spark's text reader skips hidden entries (`.`, `_`) too, decompresses `.gz` files and
    decodes UTF-8 in line mode, which also removes a leading byte-order mark and splits large
    files across tasks. Names in `_metadata.file_path` are URL-encoded, so they are decoded back.
    Line numbers are not kept (`line_no` is null): numbering the lines of one file would need
    the whole file in one task, and no count depends on them.
    """
    entries = list_files(spark, path).select(
        F.xxhash64("path").alias("file_id"), "path", F.col("name").alias("doc"), "name")
    root = qualified_path(spark, path).rstrip("/")
    below_root = F.substring(_decoded_path("_metadata.file_path"), len(root) + 2, 1 << 30)
    lines = spark.read.options(recursiveFileLookup="true", **ANY_LOCAL_NAME).text(path).select(
        below_root.alias("path"), F.col("value").alias("text")).select(
        F.regexp_extract("path", "([^/]*)$", 1).alias("doc"), F.xxhash64("path").alias("file_id"),
        F.lit(None).cast("bigint").alias("line_no"), "text")
    # The text reader takes hidden names that hold an equals sign.
    return entries, lines.filter(~F.col("doc").startswith("_") & ~F.col("doc").startswith("."))


def _decoded_path(url: str) -> F.Column:
    # File URLs arrive URL-encoded and as `file:/x` or `file:///x`; a literal
    # `+` must survive decoding.
    decoded = F.url_decode(F.regexp_replace(F.col(url), "[+]", "%2B"))
    return F.regexp_replace(decoded, "^([A-Za-z][A-Za-z0-9+.-]*):///", "$1:/")
