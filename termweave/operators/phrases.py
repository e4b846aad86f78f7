"""Words that stand next to each other: exact phrases and set phrases of the corpus.

The tokens of a file run on from line to line. Each line gets the place of its first token in the
file, so neighbours are found by joins on places, also across line ends. Places come from sums
over blocks of lines, and then inside each block, so no task holds a whole large file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.functions.text import token_array

LINES_PER_BLOCK = 10_000
PLACES_PER_BLOCK = 10_000


def placed_lines(doc_lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """`doc, file_id, line_no, first, tokens` of every line with tokens.

    `first` is the place of the line's first token in its file, from 0.
    """
    # Tokens hold no spaces. Joined by spaces they take half the room of an array in a shuffle.
    lines = doc_lines.select(
        "doc", "file_id", "line_no", F.floor(F.col("line_no") / lines_per_block).alias("block"),
        token_array(F.col("text")).alias("tokens")).filter(F.size("tokens") > 0).select(
        "doc", "file_id", "line_no", "block", F.size("tokens").alias("n"), F.array_join("tokens", " ").alias("words"))
    earlier = lambda window: F.coalesce(
        F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = lines.groupBy("file_id", "block").agg(F.sum("n").alias("n")).select(
        "file_id", "block", earlier(Window.partitionBy("file_id").orderBy("block")).alias("before"))
    inside = lines.withColumn(
        "inside", earlier(Window.partitionBy("file_id", "block").orderBy("line_no")))
    return inside.join(blocks, ["file_id", "block"]).select(
        "doc", "file_id", "line_no", (F.col("before") + F.col("inside")).cast("bigint").alias("first"),
        F.split("words", " ", -1).alias("tokens"))


def token_runs(doc_lines: DataFrame, places_per_block: int = PLACES_PER_BLOCK) -> DataFrame:
    """`doc, file_id, place, run`: two and three tokens in a row from every place, joined by a space, also over line ends."""
    lines = placed_lines(doc_lines)
    first, block = F.col("first"), lambda place: F.floor(place / places_per_block)
    home = block(first + F.size("tokens") - 1)
    # A line's last tokens need the two after them, so it also goes to the blocks of the two places before it.
    shared = lines.select("*", home.alias("home"), F.explode(F.array_distinct(F.array(
        home, *(block(F.greatest(first - back, F.lit(0))) for back in (1, 2))))).alias("block"))
    head = F.slice("tokens", 1, 2)
    later = Window.partitionBy("file_id", "block").orderBy("first")
    none = F.array().cast("array<string>")
    words = shared.select("*", F.concat("tokens", *(
        F.coalesce(F.lead(head, ahead).over(later), none) for ahead in (1, 2))).alias("words")).filter(
        F.col("block") == F.col("home"))
    two = F.concat_ws(" ", "term", F.get("words", F.col("i") + 1))
    return words.select("doc", "file_id", "first", "words", F.posexplode("tokens").alias("i", "term")).select(
        "doc", "file_id", (first + F.col("i")).alias("place"), F.explode(F.array(
            F.when(F.get("words", F.col("i") + 1).isNotNull(), two),
            F.concat(two, F.lit(" "), F.get("words", F.col("i") + 2)))).alias("run")).filter(F.col("run").isNotNull())


def phrase_search(lookups: DataFrame, doc_lines: DataFrame, counts: DataFrame) -> DataFrame:
    """`lookup_id, doc, hits`: how often a document has a lookup's words in a row and in order.

    Overlapping places all count. Equal phrases are searched once. The search starts from the places where
    a phrase's first words (up to three) stand in a row, and looks for the others after them. Single common
    words have too many places to start from. `counts` are the corpus's term counts.
    """
    asked = lookups.select("lookup_id", token_array(F.col("query")).alias("phrase")).filter(F.size("phrase") > 0)
    # The join that finds a single word's documents also returns them: a common word has too many to move again.
    single = asked.filter(F.size("phrase") == 1).select("lookup_id", F.get("phrase", F.lit(0)).alias("term")).join(
        counts, "term").select("lookup_id", "doc", F.col("n").alias("hits"))

    phrases = asked.select("phrase").distinct().filter(F.size("phrase") > 1)
    starts = phrases.select("phrase", F.array_join(F.slice("phrase", 1, 3), " ").alias("run")).join(
        token_runs(doc_lines), "run").select("phrase", "doc", "file_id", F.col("place").alias("start"))
    places = placed_lines(doc_lines).select("file_id", "first", F.posexplode("tokens").alias("i", "term")).select(
        "term", "file_id", (F.col("first") + F.col("i")).alias("place"))
    rest = starts.filter(F.size("phrase") > 3).select("*", F.posexplode("phrase").alias("offset", "term")).filter(
        F.col("offset") >= 3).withColumn("place", F.col("start") + F.col("offset"))
    longer = rest.join(places, ["term", "file_id", "place"]).groupBy("phrase", "doc", "file_id", "start").agg(
        F.count(F.lit(1)).alias("found")).filter(F.col("found") == F.size("phrase") - 3)
    hits = starts.filter(F.size("phrase") <= 3).unionByName(longer.drop("found")).groupBy("phrase", "doc").agg(
        F.count(F.lit(1)).alias("hits"))
    return asked.join(hits, "phrase").select("lookup_id", "doc", "hits").unionByName(single)


def neighbour_counts(doc_lines: DataFrame) -> DataFrame:
    """`first, second, n`: how often two tokens stand next to each other in a file, in that order."""
    tokens = token_array(F.col("text"))
    within = doc_lines.select(tokens.alias("tokens")).select("tokens", F.posexplode("tokens").alias("i", "first")).select(
        "first", F.get("tokens", F.col("i") + 1).alias("second")).filter(F.col("second").isNotNull())
    placed = placed_lines(doc_lines)
    ends = placed.select("file_id", (F.col("first") + F.size("tokens")).alias("place"),
                         F.element_at("tokens", -1).alias("first"))
    heads = placed.select("file_id", F.col("first").alias("place"), F.get("tokens", F.lit(0)).alias("second"))
    across = ends.join(heads, ["file_id", "place"]).select("first", "second")
    return within.unionByName(across).groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))


def collocations(doc_lines: DataFrame, least: int = 5, least_g2: float = 3.84) -> DataFrame:
    """Pairs of neighbouring tokens that are more frequent than chance explains.

    Rows `first, second, n, expected, g2` with at least `least` places, more than expected, and a
    log-likelihood ratio g2 of at least `least_g2` (3.84 is the 5% level).
    """
    pairs = neighbour_counts(doc_lines)
    total = pairs.agg(F.sum("n")).scalar().cast("double")
    firsts = pairs.groupBy("first").agg(F.sum("n").cast("double").alias("a"))
    seconds = pairs.groupBy("second").agg(F.sum("n").cast("double").alias("b"))
    frequent = pairs.filter(F.col("n") >= least).join(firsts, "first").join(seconds, "second").withColumn("t", total)
    n, a, b, t = (F.col(c) for c in ("n", "a", "b", "t"))
    cell = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(F.lit(0.0))
    g2 = 2 * (cell(n, a * b / t) + cell(a - n, a * (t - b) / t) + cell(b - n, (t - a) * b / t)
              + cell(t - a - b + n, (t - a) * (t - b) / t))
    return frequent.select("first", "second", "n", (a * b / t).alias("expected"), g2.alias("g2")).filter(
        (F.col("n") > F.col("expected")) & (F.col("g2") >= least_g2))
