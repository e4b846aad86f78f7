"""What text filters remove together: every order in which they could run, from one pass.

Each document gets a mask of the filters that it fails, and documents are counted by part of the
corpus and mask. What any set of filters leaves follows from these few cells. A Gray code walks
through all sets so that each step turns one filter on or off. Every cell counts the active filters
that it fails, and enters or leaves the survivors when that count starts or stops being zero.
The effect of a filter after any others is then a difference of two sets.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# A document fails a filter when its condition holds. `repeated` is whether an earlier document
# has the same text.
FILTERS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct_words < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "n_symbols > 0",
    "E": "repeated",
}

MEASURES = ("n", "good", "toxic")
STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def failed_filters(docs: DataFrame, part: str) -> DataFrame:
    """doc_id, part and mask of every row of `docs` (doc_id, text and the column `part`).

    Bit k of the mask is the k-th filter. Null texts are empty, and a null part is an empty string.
    Rows with an equal text and doc_id aren't copies of each other. A row without a doc_id is a
    copy when any row with one has its text.
    """
    text = F.coalesce("text", F.lit(""))
    measured = docs.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.md5(text).alias("_text"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"), F.length(text).alias("n_chars"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("n_capitals"), F.regexp_count(text, F.lit("[#$%&*|]")).alias("n_symbols"),
    ).select("doc_id", "part", "_text", F.size("_words").alias("n_words"), F.size(F.array_distinct("_words")).alias(
        "n_distinct_words"), "n_chars", "n_capitals", "n_symbols")
    # Texts that stand once need no look at other rows.
    firsts = measured.groupBy("_text").agg(F.min("doc_id").alias("_first"), F.count("*").alias("_rows")).where(
        F.col("_rows") > 1).drop("_rows")
    known = measured.join(firsts, "_text", "left").withColumn("repeated", F.col("_first").isNotNull() & (
        F.col("doc_id").isNull() | (F.col("doc_id") > F.col("_first"))))
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, fails in enumerate(FILTERS.values())]
    return known.select("doc_id", "part", sum(bits, F.lit(0)).alias("mask"))


def survivors(cells: dict[int, tuple[int, ...]], filters: int) -> list[tuple[int, ...]]:
    """What every set of active filters leaves: sums over the cells (mask: counts) that fail none of it."""
    left = [sum(counts) for counts in zip(*cells.values(), strict=True)]
    states = [tuple(left)] * (1 << filters)
    failures = dict.fromkeys(cells, 0)
    active = 0
    for step in range(1, 1 << filters):
        bit = step & -step
        active ^= bit
        change = 1 if active & bit else -1
        for mask, counts in cells.items():
            if mask & bit:
                before, failures[mask] = failures[mask], failures[mask] + change
                if not before or not failures[mask]:
                    left = [total - change * count for total, count in zip(left, counts, strict=True)]
        states[active] = tuple(left)
    return states


def steps_of_orders(part: str, cells: dict[int, tuple[int, ...]], names: str) -> list[tuple]:
    """One row for every order of the filters `names` and step in it, as in STEPS."""
    states = survivors(cells, len(names))
    orders = ["".join(order) for order in permutations(names)]
    effects, shapley = {}, dict.fromkeys(names, 0)
    for active in range(1 << len(names)):
        for k, name in enumerate(names):
            if not active >> k & 1:
                effects[active, name] = [a - b for a, b in zip(states[active], states[active | 1 << k], strict=True)]
                # So many orders run just these filters before this one.
                before = active.bit_count()
                shapley[name] += effects[active, name][0] * factorial(before) * factorial(len(names) - 1 - before)
    rows = []
    for order in orders:
        active = 0
        for step, name in enumerate(order, 1):
            removed, good, toxic = effects[active, name]
            bit = 1 << names.index(name)
            active |= bit
            rows.append((part, order, step, states[active][0], removed, effects[0, name][0] - removed,
                         cells.get(bit, (0,))[0], good, toxic, shapley[name]))
    return rows


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """The effect of every filter at every place in every order, for each value of the column `part`.

    `docs` has doc_id, text and `part`; `labels` has doc_id, quality and toxic. A document is good
    or toxic if any of its labels says so. Returns one row per part, order and step: rows kept
    after the step and removed by it; redundant, which fail its filter but had gone before;
    unique_fails, which fail no other filter; good and toxic rows among the removed ones; and
    shapley, what the filter removes in all orders together. Empty tables give an empty one.
    """
    names = "".join(FILTERS)
    known = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = failed_filters(docs, part).join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))

    def walk(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        by_mask = {int(row.mask): tuple(int(getattr(row, m)) for m in MEASURES) for row in cells.itertuples()}
        return pd.DataFrame(steps_of_orders(key[0], by_mask, names), columns=[c.split()[0] for c in STEPS.split(", ")])

    # A group has at most one row for each mask.
    return counts.groupBy("part").applyInPandas(walk, STEPS)
