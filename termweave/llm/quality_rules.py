"""Text quality rules as a ledger: every rule once per document, policies afterwards.

`measure` adds what the rules look at. `ledger` turns the measurements into one number per
document whose bits are the failed rules. A policy is a set of bits. Changing a policy,
comparing versions, or asking what a rule alone removes reads the ledger and never the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Each rule fails a document when its condition holds. The order gives the bits, so new
# rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 2 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "long_words": "word_chars > 12 * n_words",
    "short_words": "10 * word_chars < 22 * n_words",
    "capitals": "100 * n_capitals > 40 * word_chars",
}

# Policies by version: the names of the rules that a kept document must pass.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "strict": tuple(RULES),
}


def bits(*rules: str) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def measure(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The measurements of `docs` (key, text), all long. A null text has nothing of anything.

    `n_repeat_words` counts the words in windows of three words that stand twice or more in
    the text. A window is known by a 64-bit hash. Sorting brings equal ones together, so
    long texts cost little more than their length, and texts without a repeat skip the sort.
    Arrays that a later step looks into by position are columns of their own, so that they
    are computed once per document.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    word = lambda at: F.get("_words", at)
    starts = F.when(F.size("_words") >= 3, F.sequence(F.lit(0), F.size("_words") - 3)).otherwise(
        F.array().cast("array<int>"))
    equal = lambda window, at: window["hash"].eqNullSafe(F.get("_sorted", at)["hash"])
    # A window adds the words that the one before it doesn't cover.
    covered = F.aggregate("_repeats", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda done, at: F.struct(
        (done["n"] + F.least(at - done["last"], F.lit(3))).alias("n"), at.alias("last")), lambda done: done["n"])
    return docs.select(
        key, F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("_lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
    ).withColumn("_windows", F.transform(starts, lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2)))
    ).withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
        F.transform("_windows", lambda hash_, at: F.struct(hash_.alias("hash"), at.alias("at")))))
    ).withColumn("_repeats", F.sort_array(F.transform(
        F.filter("_sorted", lambda w, i: equal(w, i - 1) | equal(w, i + 1)), lambda w: w["at"]))
    ).select(key, *[count.cast("long").alias(name) for name, count in {
        "n_words": F.size("_words"), "word_chars": F.length(F.array_join("_words", "")), "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)), "n_lines": F.size("_lines"),
        "n_capitals": F.col("n_capitals")}.items()])


def ledger(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per row of `docs` (key, text): its measurements and `failed_rules`, the bits it fails.

    Null and empty texts fail `few_words` alone. Null and repeated keys are kept as they are.
    Other columns are ignored.
    """
    failed = sum((F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in
                  enumerate(RULES.values())), F.lit(0))
    return measure(docs, key).withColumn("failed_rules", failed.cast("long"))


def passes(policy: str, failed: Column) -> Column:
    """Whether the bits in `failed` leave a document in under the policy of that version."""
    return failed.bitwiseAND(F.lit(bits(*POLICIES[policy]))) == 0


def keep_passing(docs: DataFrame, policy: str) -> DataFrame:
    """The rows of `docs` that pass a policy, with all their columns."""
    rows = ledger(docs.select(F.struct("*").alias("row"), "text"), "row")
    # The optimizer would move a filter on plain columns below their computation, and repeat that
    # computation for every word. It leaves a filter on generated rows where it is.
    entries = rows.select("row", F.explode(F.array("failed_rules")).alias("failed"))
    return entries.where(passes(policy, F.col("failed"))).select("row.*")


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of `policy` removes, and what would come back without it.

    `entries` is a ledger. Documents are first counted by their bits, of which there are few
    values, and everything else is read from those counts. Returns rule, n_failed and
    n_only (documents that fail this rule and no other of the policy).
    """
    counts = entries.groupBy("failed_rules").agg(F.count("*").alias("n"))
    mask = bits(*POLICIES[policy])
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(bits(rule)).alias("bit")) for rule in POLICIES[policy]])
    failed = F.col("failed_rules").bitwiseAND(F.lit(mask))
    hit = failed.bitwiseAND(F.col("r.bit")) != 0
    return counts.select("failed_rules", "n", F.explode(rules).alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(failed == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only"))
