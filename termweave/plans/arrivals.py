"""Arrival-time queries over a folder of tables: new vocabulary and hourly volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweave.operators import arrivals
from termweave.plans.tables import Corpus


def first_seen_terms(spark: SparkSession, folder: str) -> DataFrame:
    """When and in which document each term first landed."""
    corpus = Corpus(spark, folder)
    return arrivals.first_seen_terms(corpus.entries, corpus.doc_lines)


def daily_new_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day: terms new to the corpus and documents that arrived."""
    corpus = Corpus(spark, folder)
    return arrivals.daily_new_terms(corpus.entries, arrivals.first_seen_terms(corpus.entries, corpus.doc_lines))


def hourly_token_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Files, tokens and lines per hour of writing time, late files dropped."""
    corpus = Corpus(spark, folder)
    return arrivals.hourly_token_volume(corpus.entries, corpus.doc_lines)


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files dropped as late by the hourly volume report."""
    return arrivals.late_files(Corpus(spark, folder).entries)
