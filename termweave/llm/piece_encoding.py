"""SentencePiece ids of whole texts through a table of distinct marked words.

SentencePiece replaces every space by a marker and puts one before the text. When no
piece of the model has a marker after another character, no merge crosses from one
marked word into the next. Each distinct marked word is then segmented once per task
process, and the ids of a text are those of its words in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.chunk_table import ChunkTable

MARKER = "▁"
MARKED_WORDS = re.compile(f"{MARKER}+[^{MARKER}]*")


@lru_cache(maxsize=2)
def piece_table(path: str):
    """The model at `path` and its table of marked words."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if any(MARKER in model.id_to_piece(i).lstrip(MARKER) for i in range(model.get_piece_size())):
        raise ValueError(f"{path} has pieces that cross a word marker")
    marker = model.piece_to_id(MARKER)

    def encode(words: list[str]) -> Iterator[tuple[str, bytes]]:
        # The library gives an empty text no marker, but here it stands for one.
        for word, ids in zip(words, model.encode(words, num_threads=1), strict=True):
            yield word, np.array(ids if word else [marker], "<u4").tobytes()

    table = ChunkTable(encode)
    probe = "  a b   c \n d "
    if table.join(marked_words([probe]))[0] != np.array(model.encode(probe), "<u4").tobytes():
        raise ValueError(f"{path} rewrites white space, so its words can't be encoded one by one")
    return model, table


def marked_words(texts: list[str]) -> pa.ListArray:
    """The marked words of each text without their first markers, which encoding puts back."""

    def words(text: str) -> list[str]:
        if MARKER in text or "  " in text or text[:1] == " " or text[-1:] == " ":
            return [word[1:] for word in MARKED_WORDS.findall(MARKER + text.replace(" ", MARKER))]
        return text.split(" ") if text else []

    return pa.array(map(words, texts), pa.list_(pa.string()))


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every text of `docs` (doc_id, text) and decode the ids again.

    Returns doc_id, `ids` (array of int, ending with the model's end id) and `decoded`, the
    text that the ids stand for. A null text is empty and has only the end id. Null and
    repeated doc_ids are kept as they are. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, table = piece_table(model_path)
        end = np.array([model.eos_id()], "<u4").tobytes()
        for batch in batches:
            start, size = 0, 0
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for stop, text in enumerate(texts, 1):
                size += len(text)
                if size < 2_000_000 and stop < len(texts):
                    continue
                found = [np.frombuffer(ids + end, "<i4")
                         for ids in table.join(marked_words(texts[start:stop]))]
                decoded = [model.decode(ids.tolist()) for ids in found]
                offsets = np.concatenate([[0], np.cumsum([len(ids) for ids in found])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found))),
                     pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])
                start, size = stop, 0

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, decoded string")
