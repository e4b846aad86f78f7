"""From raw documents to packed training sequences.

Documents that fail the quality rules go, then those that the quality classifier rejects.
Passages that stand earlier in the corpus are cut out, and one document of each group of
near copies stays. What is left is packed into sequences of 2048 tokens.

Every stage takes (spark, docs, folder), where `docs` are the documents that the stage
before it kept and `folder` holds the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm import compression_classifier, jaccard_join, line_dedup, packing, quality_rules, queries
from termweave.session import scratch_path


def pass_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule fails."""
    return quality_rules.keep_passing(docs, "strict")


def pass_quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier good than bad text, as learned from the labelled documents."""
    score = compression_classifier.quality_score(F.col("text"), queries.quality_classifier(spark, folder), spark)
    return docs.where(score >= 0.5)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that stand earlier; those of which nothing is left go."""
    cut = line_dedup.drop_repeated_lines(docs).where((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near copies, and all others."""
    copies = jaccard_join.link_documents(docs).where(F.col("doc_id") != F.col("class_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of every document with their token ids and places in the sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"), end_id=0)


STAGES = [
    ("quality rules", pass_quality_rules),
    ("quality classifier", pass_quality_classifier),
    ("line dedup", cut_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the table `documents` of `folder`, storing what each one returns."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, stage.__name__)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
