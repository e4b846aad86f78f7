"""Language identification by cross-parsing against suffix automata.

For each language, a suffix automaton holds every substring of a sample of its text.
Reading another text greedily into the longest phrases that the automaton knows takes
few phrases in the right language and many in another. The language that needs the
fewest, relative to what new text of that language needs, wins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.samples import labelled_sample

NOT_LETTERS = re.compile(r"[\W\d_]+")
SEGMENT = 1024


def letters(text: str | None) -> bytes:
    """Lower-case words of `text`, with one space between and around them; empty if it has no letter."""
    words = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    # Signs such as ½ and Ⅷ are left in words, but don't make a text one.
    return f" {words} ".encode() if any(map(str.isalpha, words)) else b""


@dataclass
class SuffixAutomaton:
    """Transitions over the bytes that occur in the sample; state 0 is the root and never a target."""

    codes: np.ndarray  # byte -> column; bytes that the sample lacks share an empty column
    targets: np.ndarray  # states x columns
    usual: float = 1.0  # phrases per byte of new text in the same language

    @classmethod
    def of(cls, sample: bytes) -> SuffixAutomaton:
        moves: list[dict[int, int]] = [{}]
        link, length = [-1], [0]
        last = 0
        for byte in sample:
            new = len(moves)
            moves.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at != -1 and byte not in moves[at]:
                moves[at][byte] = new
                at = link[at]
            if at != -1:
                after = moves[at][byte]
                if length[at] + 1 == length[after]:
                    link[new] = after
                else:
                    # A state reached by suffixes of different sets of places is split in two.
                    split = len(moves)
                    moves.append(dict(moves[after]))
                    length.append(length[at] + 1)
                    link.append(link[after])
                    while at != -1 and moves[at].get(byte) == after:
                        moves[at][byte] = split
                        at = link[at]
                    link[after] = link[new] = split
            last = new
        used = sorted(set(sample))
        codes = np.full(256, len(used), np.int32)
        codes[used] = np.arange(len(used))
        targets = np.zeros((len(moves), len(used) + 1), np.int32)
        for state, out in enumerate(moves):
            for byte, target in out.items():
                targets[state, codes[byte]] = target
        return cls(codes, targets)

    def phrases(self, segments: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How many longest-match phrases each row of bytes is read into.

        Rows stand in order of falling length, so the rows still being read come first.
        """
        columns = self.codes[segments]
        width = self.targets.shape[1]
        flat = self.targets.ravel()
        count = np.ones(len(segments), np.int64)
        state = np.zeros(len(segments), np.int32)
        for at in range(int(lengths.max(initial=0))):
            reading = int(np.searchsorted(-lengths, -at, side="left"))
            column = columns[:reading, at]
            after = flat[state[:reading] * width + column]
            stuck = after == 0
            count[:reading] += stuck
            state[:reading] = np.where(stuck, self.targets[0][column], after)
        return count


def phrase_rates(texts: list[bytes], automata: list[SuffixAutomaton]) -> np.ndarray:
    """Phrases per byte, relative to the usual rate, for every text and automaton.

    Long texts are read in segments side by side, and the phrases of all segments count.
    """
    pieces = [(i, text[start:start + SEGMENT]) for i, text in enumerate(texts)
              for start in range(0, len(text), SEGMENT)]
    pieces.sort(key=lambda piece: -len(piece[1]))
    owner = np.array([i for i, _ in pieces], "i8")
    lengths = np.array([len(part) for _, part in pieces], "i8")
    padded = np.frombuffer(b"".join(part.ljust(SEGMENT, b"\0") for _, part in pieces), np.uint8)
    segments = padded.reshape(-1, SEGMENT)
    size = np.maximum(1, np.bincount(owner, lengths, len(texts)))
    return np.stack([np.bincount(owner, a.phrases(segments, lengths), len(texts)) / size / a.usual
                     for a in automata], axis=1)


def fit_languages(docs: DataFrame, *, per_language: int = 300, chars: int = 100_000,
                  all_chars: int = 1_000_000) -> dict[str, SuffixAutomaton]:
    """One automaton for every language of `docs` (doc_id, text, lang).

    Each is built from a bounded sample of whole texts: up to `per_language` of them, with about
    `chars` characters together, or fewer when many languages share `all_chars`. A third of the
    texts stays out of the automaton and gives the usual phrase rate.
    """
    languages = docs.agg(F.count_distinct("lang")).first()[0]
    found: dict[str, list[bytes]] = {}
    for lang, text in labelled_sample(docs, "lang", per_language, min(chars, all_chars // max(1, languages))):
        if clean := letters(text):
            found.setdefault(str(lang), []).append(clean)
    automata = {}
    for lang, texts in sorted(found.items()):
        held = texts[::3] if len(texts) >= 3 else texts
        kept = [t for i, t in enumerate(texts) if i % 3] if len(texts) >= 3 else texts
        automaton = SuffixAutomaton.of(b"".join(kept))
        automaton.usual = max(1e-3, float(phrase_rates([b"".join(held)], [automaton])[0, 0]))
        automata[lang] = automaton
    return automata


def language_of(text: Column, automata: dict[str, SuffixAutomaton], spark) -> Column:
    """A struct (lang, score) for the whole of `text`.

    The score is 0.5 when two languages fit equally well and nears 1 as the second fits
    worse; equal languages are taken in order of their names. Null texts and texts without
    a letter are `und` with score 0, as is everything if no language was learned.
    """
    names = list(automata)
    shared = spark.sparkContext.broadcast(list(automata.values()))

    @F.pandas_udf("lang string, score double")
    def identify(texts):
        import pandas as pd

        langs, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
        start, size, part = 0, 0, []
        for stop, text in enumerate(texts, 1):
            part.append(letters(text))
            size += len(part[-1])
            if size < 4_000_000 and stop < len(texts):
                continue
            if names:
                rates = phrase_rates(part, shared.value)
                known = np.array([bool(p) for p in part])
                best = rates.argmin(axis=1)
                two = np.sort(rates, axis=1)[:, :2]
                certain = two[:, 1] / two.sum(axis=1).clip(1e-9) if len(names) > 1 else np.ones(len(part))
                langs[start:stop] = np.where(known, np.array(names, object)[best], "und")
                scores[start:stop] = np.where(known, certain, 0.0)
            start, size, part = stop, 0, []
        return pd.DataFrame({"lang": langs, "score": scores})

    return identify(text)
