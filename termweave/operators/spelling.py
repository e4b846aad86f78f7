"""Corpus terms that were most likely meant by terms which the corpus lacks."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EDITS = 2
PARTS = EDITS + 1


def _part_start(length: Column, part: Column) -> Column:
    return F.floor(part * length / PARTS).cast("int")


def spelling_suggestions(missing: DataFrame, stats: DataFrame, k: int = 3) -> DataFrame:
    """The `k` nearest corpus terms within two edits of every term of `missing`.

    An edit inserts, deletes or replaces one character; the letters A-Z equal a-z. Rows `term,
    position, suggestion, distance, df` are ranked by distance, then by falling `df`, then by name.

    Corpus terms are cut into three parts. Two edits leave one of them whole and move it by two
    characters at most, so terms are compared only where they share a part at nearly the same place.
    Parts of terms with one or two characters can be empty and would match anything. There, the `k`
    most frequent terms of each length stand for all that have nothing in common with the missing term.
    """
    plain = F.translate("term", ascii_uppercase, ascii_lowercase)
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    start = _part_start(F.col("length"), F.col("part"))
    size = _part_start(F.col("length"), F.col("part") + 1) - start

    known = stats.select(F.col("term").alias("suggestion"), "df", plain.alias("near")).withColumn(
        "length", F.length("near"))
    keyed = known.select("*", parts).withColumn("shared", F.col("near").substr(start + 1, size))
    frequent = Window.partitionBy("length").orderBy(F.desc("df"), "suggestion")
    short = known.filter(F.col("length") < PARTS).withColumn("_rank", F.row_number().over(frequent)).filter(
        F.col("_rank") <= k).drop("_rank").select("*", F.lit(0).alias("part"), F.lit("").alias("shared"))
    keyed = keyed.filter(F.col("shared") != "").unionByName(short)

    asked = missing.select("term", plain.alias("plain")).distinct()
    own = F.length("plain")
    lengths = F.explode(F.sequence(F.greatest(own - EDITS, F.lit(1)), own + EDITS)).alias("length")
    moved = F.explode(F.sequence(F.lit(-EDITS), F.lit(EDITS))).alias("moved")
    places = asked.select("*", lengths).select("*", parts).select("*", moved).withColumn("at", start + F.col("moved"))
    wanted = places.filter((F.col("at") >= 0) & (F.col("at") + size <= own)).select(
        "term", "plain", "length", "part", F.col("plain").substr(F.col("at") + 1, size).alias("shared")).distinct()

    order = Window.partitionBy("term").orderBy("distance", F.desc("df"), "suggestion")
    return (
        wanted.join(keyed, ["length", "part", "shared"])
        .withColumn("distance", F.levenshtein("plain", "near", EDITS)).filter(F.col("distance") >= 0)
        .select("term", "suggestion", "distance", "df").distinct()
        .withColumn("position", F.row_number().over(order)).filter(F.col("position") <= k)
        .select("term", "position", "suggestion", "distance", "df")
    )
