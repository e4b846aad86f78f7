"""Removing passages that stand earlier in the corpus, wherever in a line they begin or end.

Every stretch of `least_words` words is a window, and a window that stands earlier goes.
Overlapping windows join into one passage, however long it is.

A text that equals an earlier one needs no look at its words: all of its windows stand earlier, and
no window stands first in it. So only the first document of every text is compared with others.

Most of its windows need no comparison either. About one in ten short word sequences is sampled, by the hash
of its first word, and a window around a sequence that the corpus has once can't be repeated.
The others, also those without a sampled sequence, are compared in full.

Of equal windows only the first place is sent back to its document, which cuts its other
windows. So a passage in a million documents never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE = r"[\x20\x09-\x0D]"
SAMPLED = 10


def words_of(text: Column) -> Column:
    """The words of `text`; one empty word if there are none."""
    return F.split(F.trim(text, F.lit(SPACES)), SPACE + "+")


def sequence_length(least_words: int) -> int:
    """Words in a sampled sequence."""
    return max(1, least_words // 6)


def with_new_texts(docs: DataFrame) -> DataFrame:
    """`docs` with _new, whether no document with a smaller doc_id has the same text.

    Of rows with the same doc_id, all are new if one is.
    """
    firsts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).groupBy(
        F.xxhash64("text").alias("content")).agg(F.min("doc_id").alias("_new_id")).select("_new_id").distinct()
    return docs.join(firsts, docs["doc_id"] == firsts["_new_id"], "left").withColumn(
        "_new", F.col("_new_id").isNotNull()).drop("_new_id")


def single_places(docs: DataFrame, least_words: int) -> DataFrame:
    """_doc_id and _single, the places (words from 0) of sampled sequences that the new texts have once."""
    length = sequence_length(least_words)
    words = docs.select("doc_id", F.when(F.col("_new"), words_of(F.col("text"))).alias("words"))
    # An outer explode keeps the join below as it is, so that its shuffles are used again.
    sampled = words.select("doc_id", "words", F.posexplode_outer("words").alias("at", "word")).where(
        (F.xxhash64("word") % SAMPLED == 0) & (F.col("at") <= F.size("words") - length))
    single = sampled.groupBy(F.xxhash64(F.slice("words", F.col("at") + 1, length)).alias("sequence")).agg(
        F.count("*").alias("n"), F.min("doc_id").alias("_doc_id"), F.min("at").alias("at")).where("n = 1")
    return single.groupBy("_doc_id").agg(F.sort_array(F.collect_list("at")).alias("_single"))


def open_windows(docs: DataFrame, least_words: int) -> DataFrame:
    """`docs` with _new and _open, the first words of all windows without a sequence of `single_places`."""
    length = sequence_length(least_words)
    inside = least_words - length
    docs = with_new_texts(docs)
    single = single_places(docs, least_words)
    joined = docs.join(single, docs["doc_id"] == single["_doc_id"], "left").drop("_doc_id")
    usable = F.col("doc_id").isNotNull() & F.col("text").isNotNull()
    bounds = F.concat(F.array(F.lit(-1)), F.coalesce("_single", F.array().cast("array<int>")),
                      F.array(F.size(words_of(F.col("text"))) - length + 1))
    gaps = joined.withColumn("_bounds", F.when(usable, bounds)).withColumn("_gaps", F.filter(
        F.arrays_zip(F.col("_bounds").alias("after"), F.slice("_bounds", 2, F.size("_bounds")).alias("before")),
        lambda gap: gap["before"] - gap["after"] > inside + 1))
    return gaps.withColumn("_open", F.flatten(F.transform(
        "_gaps", lambda gap: F.sequence(gap["after"] + 1, gap["before"] - inside - 1)))).drop(
        "_single", "_bounds", "_gaps")


def first_places(opened: DataFrame, least_words: int) -> DataFrame:
    """_doc_id and _first, the first words of the open windows that stand nowhere earlier."""
    compared = opened.select("doc_id", "text", F.when(F.col("_new"), F.col("_open")).alias("_open"))
    words = compared.select("doc_id", "_open", F.when(F.size("_open") > 0, words_of(F.col("text"))).alias("words"))
    # The outer explode is for the shuffles' sake here too.
    windows = words.select("doc_id", "words", F.explode_outer("_open").alias("at")).where(F.col("at").isNotNull())
    firsts = windows.groupBy(F.xxhash64(F.slice("words", F.col("at") + 1, least_words)).alias("content")).agg(
        F.min(F.struct("doc_id", "at")).alias("place"))
    return firsts.groupBy(F.col("place.doc_id").alias("_doc_id")).agg(F.collect_list("place.at").alias("_first"))


def without_runs(text: Column, runs: Column) -> Column:
    """`text` without `runs` (array of first, end: words from 0), which are in order and don't touch.

    The rest of a line stays on a line of its own.
    """
    # Every piece is a word with the space before it. Space at the end is a piece too.
    pieces = F.split(text, f"(?<=[^\\x20\\x09-\\x0D])(?={SPACE})")

    def after(pieces: Column, i: Column) -> Column:
        run = F.get(runs, i)
        end = F.coalesce(F.get(runs, i + 1)["first"], F.size(pieces))
        kept = F.array_join(F.slice(pieces, run["end"] + 1, end - run["end"]), "")
        space = lambda part: F.regexp_extract(part, f"^{SPACE}*", 0)
        before = space(F.get(pieces, run["first"]))
        moved = (run["first"] == 0) | (before.contains("\n") & ~space(kept).contains("\n"))
        return F.when(moved & (kept != ""), F.concat(before, F.regexp_replace(kept, f"^{SPACE}+", ""))).otherwise(kept)

    join = lambda pieces: F.concat(
        F.array_join(F.slice(pieces, 1, F.get(runs, F.lit(0))["first"]), ""),
        F.array_join(F.transform(F.sequence(F.lit(0), F.size(runs) - 1), lambda i: after(pieces, i)), ""))
    # The array of one element binds the pieces, so that the text is split once.
    return F.get(F.transform(F.array(pieces), join), F.lit(0))


def drop_repeated_lines(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """`docs` without the passages of at least `least_words` words that stand earlier.

    Earlier means in a document with a smaller doc_id, or above in the same one. Passages are
    equal when their words are, whatever space is between them. They may begin and end inside a
    line. The first place of every passage stays.

    All rows and columns stay, and an empty table stays empty. `removed_lines` is added and counts the lines that are gone; a line
    that lost only some words is still there. Texts that are null or empty, and rows without a
    doc_id, stay as they are. Rows with the same doc_id count as one document, so the same
    passages go from each. A column of the name `removed_lines` is replaced.
    """
    opened = open_windows(docs.drop("removed_lines"), least_words)
    firsts = first_places(opened, least_words)
    found = opened.join(firsts, opened["doc_id"] == firsts["_doc_id"], "left").withColumn(
        "_again", F.array_except("_open", F.coalesce("_first", F.array().cast("array<int>"))))
    far = lambda a, b: F.coalesce(b - a > least_words, F.lit(True))
    before = lambda i: F.when(i > 0, F.get("_again", i - 1))
    runs = F.arrays_zip(
        F.filter("_again", lambda at, i: far(before(i), at)).alias("first"),
        F.transform(F.filter("_again", lambda at, i: far(at, F.get("_again", i + 1))),
                    lambda at: at + least_words).alias("end"))
    cut = found.withColumn("_runs", F.when(F.size("_again") > 0, runs)).withColumn(
        "_text", F.when(F.col("_runs").isNotNull(), without_runs(F.col("text"), F.col("_runs"))))
    lines = lambda text: F.when(text == "", 0).otherwise(F.size(F.split(text, "\n")))
    # The optimizer would move a later filter on the new text below its computation, and repeat that
    # computation. It leaves a filter on generated rows where it is.
    columns = [c for c in docs.columns if c != "removed_lines"]
    generated = cut.withColumn("_cut", F.array(F.struct(
        F.coalesce("_text", "text").alias("text"),
        F.coalesce(lines(F.col("text")) - lines(F.col("_text")), F.lit(0)).alias("removed_lines"))))
    return generated.select(*[c for c in columns if c != "text"], F.inline_outer("_cut")).select(*columns, "removed_lines")
