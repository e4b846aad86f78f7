"""Tokenizing each distinct chunk of text once per task process.

Subword tokenizers split a text at fixed places before they look up anything, so
the ids of a text are the ids of its chunks in order. Natural text repeats few
distinct chunks many times. Each task process therefore keeps a table from chunk to
ids, encodes only chunks that the table lacks, and joins the ids back by position.
The table has a size limit and starts afresh when it is full, so memory does not
grow with the data.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from string import punctuation
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACED_CHUNKS = re.compile(r"\s*\S+|\s+")
# What a text has none of if its words stand one space or line break apart.
UNUSUAL = ["  ", " \n", "\n ", "\n\n", "\0",
           *(mark for mark in map(chr, range(0x3001)) if mark.isspace() and mark not in " \n")]


Encode = Callable[[list[str]], Iterable[tuple[str, bytes]]]


class ChunkTable:
    """Ids of chunks as little-endian unsigned 32-bit bytes, encoded on first use.

    `encode` gets distinct chunks and returns each with its ids, in any order.
    """

    def __init__(self, encode: Encode, limit: int = 800_000):
        self.encode = encode
        self.limit = limit
        self.ids: dict[str, bytes] = {}

    def join(self, texts: pa.ListArray) -> list[bytes]:
        """The ids of each text, given as its chunks."""
        chunks = texts.flatten().dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        missing = [chunk for chunk in distinct if chunk not in self.ids]
        if len(self.ids) + len(missing) > self.limit:
            self.ids, missing = {}, distinct
        self.ids.update(self.encode(missing))
        found = [self.ids[chunk] for chunk in distinct]
        # Every chunk's ids are copied from where they stand among those of the distinct chunks.
        sizes = np.fromiter(map(len, found), "i8", len(found)) // 4
        used = chunks.indices.to_numpy()
        counts = sizes[used]
        ends = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat((np.cumsum(sizes) - sizes)[used] - ends[:-1], counts) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(found), "<u4")[places].tobytes()
        return [ids[start:stop] for start, stop in pairwise((4 * ends[texts.offsets.to_numpy()]).tolist())]


def split_texts(texts: list[str], spaced: Callable[[str], str], chunks: Callable[[str], list[str]]) -> pa.ListArray:
    """The chunks of each text.

    Texts whose words stand one space or line break apart are rewritten by `spaced` and cut at
    their spaces, which is fast. Others are cut by `chunks`.
    """
    usual = np.array([bool(t) and t.strip() == t and not any(mark in t for mark in UNUSUAL) for t in texts], bool)
    fast = pc.split_pattern(pa.array([spaced(t) for t, ok in zip(texts, usual, strict=True) if ok], pa.string()), " ")
    if usual.all():
        return fast
    slow = pa.array([chunks(t) for t, ok in zip(texts, usual, strict=True) if not ok], pa.list_(pa.string()))
    order = np.argsort(np.concatenate([np.flatnonzero(usual), np.flatnonzero(~usual)]))
    return pa.concat_arrays([fast, slow]).take(pa.array(order))


def byte_level_chunks(texts: list[str]) -> pa.ListArray:
    """Keys of the pieces of each text that a byte-level tokenizer never merges across.

    Its split pattern always starts a new token where white space follows other characters,
    and keeps one space, but not a line break, with the word after it. So a key is a word that
    has a space before it, or a line break and the word after it. Each text is taken to begin
    with a line break, which `encode_texts` removes again. Texts with other white space have
    keys of a zero character and the piece as it is.
    """
    return split_texts(texts, lambda text: "\n" + text.replace("\n", " \n"),
                       lambda text: ["\n", *["\0" + chunk for chunk in SPACED_CHUNKS.findall(text)]])


def word_chunks(texts: list[str]) -> pa.ListArray:
    """The words of each text, for tokenizers that drop white space."""

    def words(text: str) -> list[str]:
        # Python also splits at these separators, which are no white space in Unicode.
        if any(mark in text for mark in "\x1c\x1d\x1e\x1f"):
            return [word for word in text.replace("\n", " ").split(" ") if word]
        return text.split()

    return split_texts(texts, lambda text: text.replace("\n", " "), words)


class JoinedEncoder:
    """Encodes many chunks as one text, cut again at the separator's own id.

    One call for many chunks saves most of the library's cost per call.
    """

    def __init__(self, path: str, separator: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.path = path
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.separator = separator
        self.mark = self.alone([separator])[0]

    def alone(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def joined(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of texts that neither hold a separator nor merge with one."""
        for start in range(0, len(texts), 50_000):
            part = texts[start:start + 50_000]
            raw = self.alone([self.separator.join(part)])[0]
            marks = np.flatnonzero(np.frombuffer(raw, "<u4") == int.from_bytes(self.mark, "little")) * 4
            if len(marks) != len(part) - 1:
                raise ValueError(f"{self.path}: the separator {self.separator!r} does not stand alone")
            begin = 0
            for stop in [*marks.tolist(), len(raw)]:
                yield raw[begin:stop]
                begin = stop + 4


class WordEncoder(JoinedEncoder):
    """Encodes words, most of them through the tokenizer's model alone.

    A tokenizer keeps a word of letters whole and makes one piece of the signs after it. So such
    words need no search for pieces, which takes half of the library's time.
    """

    def __init__(self, path: str, separator: str, probe: list[str]):
        super().__init__(path, separator)
        from tokenizers.pre_tokenizers import ByteLevel

        self.normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        # The model knows each byte as a character. In UTF-8, 128 to 191 are the second bytes of these.
        characters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.space = characters(" ")[0][0]
        seconds = characters("".join(map(chr, range(128, 192))))[0][0][1::2]
        self.names = {ord(" "): self.space, **dict(zip(range(128, 192), seconds, strict=True))}
        if [*self.letters([self.normalize(word) for word in probe])] != self.alone(probe):
            raise ValueError(f"{path} is no byte-level tokenizer that keeps a word of letters whole")

    def letters(self, words: Iterable[str]) -> Iterator[bytes]:
        """Ids of normalized words of letters alone, each with or without a space before it."""
        tokenize = self.tokenizer.model.tokenize
        for word in words:
            piece = word.replace(" ", self.space) if word.isascii() else word.encode().decode(
                "latin-1").translate(self.names)
            yield np.array([token.id for token in tokenize(piece)], "<u4").tobytes()

    def words(self, texts: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each of the distinct `texts`, which are single words without the separator, with its ids."""
        signed, others = [], []
        for text in texts:
            bare = text.rstrip(punctuation)
            word = self.normalize(bare)
            if settled_letters(word.removeprefix(" ")):
                signed.append((text, word, text[len(bare):]))
            else:
                others.append(text)
        words = list({word for _, word, _ in signed})
        signs = list({sign for _, _, sign in signed})
        ids = dict(zip(words, self.letters(words), strict=True))
        sign_ids = dict(zip(signs, self.alone(signs), strict=True))
        yield from ((text, ids[word] + sign_ids[sign]) for text, word, sign in signed)
        yield from zip(others, self.joined(others), strict=True)


def settled_letters(word: str) -> bool:
    """Whether `word` has only Latin, Greek or Cyrillic letters, which all versions of Unicode agree on."""
    return word.isalpha() and (word.isascii() or max(word) < "\u0500")


def byte_level_encoder(path: str) -> Encode:
    """Ids of the keys that `byte_level_chunks` makes."""
    encoder = WordEncoder(path, "\n", [" word", "word", " größer", "Àà"])

    def encode(keys: list[str]) -> Iterator[tuple[str, bytes]]:
        spaced = [" " + key for key in keys if key[0] not in "\0\n"]
        openings = [key[1:] for key in keys if key[0] == "\n" and key != "\n"]
        others = [key for key in keys if key[0] == "\0" or key == "\n"]
        yield from ((text[1:], ids) for text, ids in encoder.words(spaced))
        yield from (("\n" + text, encoder.mark + ids) for text, ids in encoder.words(openings))
        yield from zip(others, encoder.alone([key.removeprefix("\0") for key in others]), strict=True)

    return encode


def word_encoder(path: str) -> Encode:
    """Ids of words, for tokenizers that drop white space."""
    encoder = WordEncoder(path, " \0 ", ["word", "größer", "Àà"])

    def encode(words: list[str]) -> Iterator[tuple[str, bytes]]:
        others = [word for word in words if "\0" in word]
        yield from encoder.words([word for word in words if "\0" not in word])
        yield from zip(others, encoder.alone(others), strict=True)

    return encode


@lru_cache(maxsize=4)
def tokenizer_table(path: str, drops_space: bool) -> ChunkTable:
    """One table per task process for the tokenizer file at `path`."""
    return ChunkTable(word_encoder(path) if drops_space else byte_level_encoder(path))


@lru_cache(maxsize=4)
def plain_tokenizer(path: str) -> tuple[Any, list[str]]:
    """The tokenizer at `path` as it is, and its special tokens."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return tokenizer, [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def encode_texts(texts: list[str | None], path: str, end_id: int, drops_space: bool) -> Iterator[bytes]:
    """Ids of each text with `end_id` appended, as little-endian 32-bit bytes; null is empty.

    `drops_space` says that the tokenizer ignores white space (it marks word ends),
    else it is a byte-level one that keeps it. Texts are handled some megabytes at a
    time, so that their chunks never all stand in memory at once. A text that holds one of the
    tokenizer's special tokens gets that token's id there, and is encoded as a whole.
    """
    table = tokenizer_table(path, drops_space)
    split = word_chunks if drops_space else byte_level_chunks
    end = end_id.to_bytes(4, "little")
    skip = 0 if drops_space else 4  # the id of the line break before a byte-level text
    tokenizer, special = plain_tokenizer(path)

    def encode(part: list[str]) -> Iterator[bytes]:
        marked = [any(token in text for token in special) for text in part]
        chunked = table.join(split(["" if whole else text for text, whole in zip(part, marked, strict=True)]))
        for text, whole, ids in zip(part, marked, chunked, strict=True):
            if whole:
                yield np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() + end
            else:
                yield ids[skip:] + end

    part: list[str] = []
    size = 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size > 4_000_000:
            yield from encode(part)
            part, size = [], 0
    yield from encode(part)
