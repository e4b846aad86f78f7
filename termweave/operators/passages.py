"""The passage of a found document that shows best why a search returned it."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.operators.phrases import placed_lines
from termweave.operators.search import query_sets

PLACES_PER_BLOCK = 2_000
ASKS_PER_ROW = 1_000

FOUND = "ask string, doc string, matched int, file_id long, place long, line_no long, passage string"


def search_result_passages(results: DataFrame, lookups: DataFrame, doc_lines: DataFrame, *, width: int = 20,
                           places_per_block: int = PLACES_PER_BLOCK) -> DataFrame:
    """The best passage of `width` tokens for every row of `results` (lookup_id, position, doc).

    A passage starts at one of the lookup's terms and may run over line ends, but not into another
    file. The one with the most different terms wins, then the one in the file with the smaller
    file_id, then the earlier one. Rows `lookup_id, position, doc, matched, file_id, line_no, passage`.

    Lookups with the same terms share their passages. Files are cut into blocks of places, and each
    block meets all term sets that found its document. So no task holds a large file, and
    neither single tokens nor pairs of a term set and a token are shuffled.
    """
    # Terms hold no spaces, so joined terms name a set.
    sets = query_sets(lookups).select("lookup_id", F.array_join("terms", " ").alias("ask"))
    answers = results.select("lookup_id", "position", "doc").join(sets, "lookup_id")
    number = F.row_number().over(Window.partitionBy("doc").orderBy("ask"))
    asked = answers.select("doc", "ask").distinct().select(
        "doc", "ask", F.floor(number / ASKS_PER_ROW).alias("_part")).groupBy("doc", "_part").agg(
        F.collect_list("ask").alias("asks")).drop("_part")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(ask, row["doc"], matched, row["file_id"], *passage) for row in _rows(batch)
                     for ask, matched, *passage in _best_passages(row, width, places_per_block)]
            columns = zip(*found, strict=True) if found else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    names = [field.split()[0] for field in FOUND.split(", ")]
    types = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    passages = _blocks(placed_lines(doc_lines), width, places_per_block).join(asked, "doc").mapInArrow(best, FOUND)
    first = passages.groupBy("ask", "doc").agg(F.min(F.struct(
        (-F.col("matched")).alias("fewer"), "file_id", "place", "line_no", "passage")).alias("best"))
    return answers.join(first, ["ask", "doc"]).select(
        "lookup_id", "position", "doc", (-F.col("best.fewer")).alias("matched"),
        "best.file_id", "best.line_no", "best.passage")


def _blocks(lines: DataFrame, width: int, places_per_block: int) -> DataFrame:
    """`doc, file_id, block, parts`: the text of each block of places and of the `width - 1` places after it."""
    first, end = F.col("first"), F.col("first") + F.size("tokens")
    block = lambda place: F.floor(place / places_per_block)
    begins = F.greatest(first, F.col("block") * places_per_block)
    ends = F.least(end, (F.col("block") + 1) * places_per_block + width - 1)
    text = F.array_join(F.slice("tokens", (begins - first + 1).cast("int"), (ends - begins).cast("int")), " ")
    return lines.select("*", F.explode(F.sequence(
        block(F.greatest(first - width + 1, F.lit(0))), block(end - 1))).alias("block")).select(
        "doc", "file_id", "block", F.struct(begins.alias("first"), "line_no", text.alias("text")).alias("part")).groupBy(
        "doc", "file_id", "block").agg(F.array_sort(F.collect_list("part")).alias("parts"))


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for i in range(batch.num_rows):
        yield from batch.slice(i, 1).to_pylist()


def _best_passages(row: dict, width: int, places_per_block: int) -> Iterator[tuple]:
    """`ask, matched, place, line_no, passage` of each of the row's term sets with a term in its block."""
    parts = [(part["line_no"], part["text"].split(" ")) for part in row["parts"]]
    words = [word for _, of_line in parts for word in of_line]
    ends = np.cumsum([len(of_line) for _, of_line in parts])
    start = row["parts"][0]["first"]
    inside = (row["block"] + 1) * places_per_block - start
    asks = [(ask, ask.split(" ")) for ask in row["asks"]]
    wanted, places = {term for _, terms in asks for term in terms}, defaultdict(list)
    for i, word in enumerate(words):
        if word in wanted:
            places[word].append(i)
    at = {word: np.array(found) for word, found in places.items()}
    for ask, terms in asks:
        known = [at[term] for term in terms if term in at]
        begins = np.sort(np.concatenate(known)) if known else np.empty(0, int)
        begins = begins[begins < inside]
        if not len(begins):
            continue
        matched = np.zeros(len(begins), int)
        for found in known:
            following = np.searchsorted(found, begins)
            matched += np.append(found, len(words) + width)[following] < begins + width
        most = int(matched.argmax())
        i = int(begins[most])
        yield (ask, int(matched[most]), start + i, parts[int(np.searchsorted(ends, i, "right"))][0],
               " ".join(words[i:i + width]))
