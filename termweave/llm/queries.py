"""The operators over the tables `documents`, `pages`, `embeddings` and `labels` of a folder.

Each function takes (spark, folder) and applies one operator to a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm import (
    compression_classifier,
    filter_audit,
    hash_ring,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    piece_encoding,
    quality_rules,
    token_files,
    vector_dedup,
    warc,
    word_runs,
)
from termweave.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in `folder`, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> F.Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    docs = _table(spark, folder, "documents")
    automata = language_id.fit_languages(docs.where(_fold(4) != 2))
    found = language_id.language_of(F.col("text"), automata, spark)
    return docs.select("doc_id", (_fold(4) == 2).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as a record of web archives, written and read back."""
    target = scratch_path(spark, "archives")
    files = warc.write_archives(_table(spark, folder, "pages"), target)
    return warc.read_archives(files, target).drop("payload", "url")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of every document, written as compact binary files and read back."""
    target = scratch_path(spark, "tokens")
    files = token_files.write_tokens(_table(spark, folder, "documents"), target,
                                     tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_tokens(files, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the passages cut out that stand earlier in the corpus."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in every document, and whether it passes them."""
    entries = quality_rules.ledger(_table(spark, folder, "documents"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base", F.col("failed_rules"))).alias("base_failed"),
        quality_rules.passes("strict", F.col("failed_rules")).alias("kept"), "failed_rules")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document and the text that they decode to, as digests."""
    pieces = piece_encoding.encode_pieces(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return pieces.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its links to near copies of the same label, and whether it stays."""
    return vector_dedup.link_vectors(_table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=0)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def quality_classifier(spark: SparkSession, folder: str) -> compression_classifier.CompressionClassifier:
    """The quality classifier learned from two thirds of the labels; the others can test it."""
    labels = _table(spark, folder, "labels").where(_fold(3) != 1).select("doc_id", "quality")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return compression_classifier.fit_quality(docs, labels)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is good text."""
    score = compression_classifier.quality_score(F.col("text"), quality_classifier(spark, folder), spark)
    return _table(spark, folder, "documents").select(
        "doc_id", (_fold(3) == 1).alias("held_out"), score.alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near copies and the number of its links."""
    return jaccard_join.link_documents(_table(spark, folder, "documents"))


def documents_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 40 shards, whose numbers of documents are at most one apart."""
    dealt = hash_ring.deal_out(_table(spark, folder, "documents"), 40)
    # The size of a stored row is that of its text and 16 bytes for its other fields.
    return dealt.select("doc_id", (F.col("size") + 16).alias("size"), "text_crc32", F.lit("rows").alias("law"), "shard",
                        "slot", F.lit(None).cast("int").alias("grown_shard"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What each text filter removes in every language, for all orders of the filters."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def repeated_word_runs(docs: DataFrame) -> DataFrame:
    """The longest run of repeated words of every document, with digests of all runs and of the collapsed text."""
    found = word_runs.collapse_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.before")).alias("start"),
        F.col("_longest.length").alias("length"), (-F.col("_longest.shorter")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
