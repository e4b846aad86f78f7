"""Finding and collapsing stretches of words that repeat the same few words over and over.

A run is a stretch of consecutive words with a smallest period q (words q apart are identical)
that no neighbouring word extends. It counts when it has at least `least_length` words and
`least_repeats` periods.

The words of a text are fed to a suffix automaton, whose suffix links form a tree. The words up to
each place are one node of it, and the node's path to the root has all their endings. Every node
on the path remembers where its ending stood last. A link-cut tree keeps paths with the same
last place together, so a step visits each of them once, and then gives the whole path the new
place. An ending of m words that stood d words before repeats a stretch of m + d words with
period d, and the longest such stretches are the runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
FOUND = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of `words`: every state's link and longest length, and the state of every prefix."""
    follow: list[dict[int, int]] = [{}]
    links, longest, prefixes = [-1], [0], []
    last = 0
    for word in words:
        state = len(longest)
        longest.append(longest[last] + 1)
        follow.append({})
        links.append(0)
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = state
            at = links[at]
        if at >= 0:
            known = follow[at][word]
            if longest[known] == longest[at] + 1:
                links[state] = known
            else:
                copy = len(longest)
                longest.append(longest[at] + 1)
                follow.append(dict(follow[known]))
                links.append(links[known])
                links[known] = links[state] = copy
                while at >= 0 and follow[at].get(word) == known:
                    follow[at][word] = copy
                    at = links[at]
        last = state
        prefixes.append(state)
    return links, longest, prefixes


class LastPlaces:
    """Where the endings on a path to the root stood last, as a link-cut tree over suffix links.

    Nodes with the same last place form one path, kept as a splay tree ordered by depth. `up` is
    the parent in the splay tree or, for its root, the node above the whole path. `place` is valid
    at the root of each splay tree.
    """

    def __init__(self, links: list[int], longest: list[int]):
        # Node 0 stands for none, so every state moves up by one.
        n = len(links) + 1
        self.up = [0, *(link + 1 for link in links)]
        self.shallow, self.deep, self.place = [0] * n, [0] * n, [-1] * n
        self.longest = [0, *longest]

    def splay(self, node: int) -> None:
        """Make `node` the root of its splay tree."""
        up, shallow, deep = self.up, self.shallow, self.deep
        root = node
        while True:
            parent = up[node]
            if not parent or (shallow[parent] != node and deep[parent] != node):
                break
            above = up[parent]
            inner = above and (shallow[above] == parent or deep[above] == parent)
            root = above if inner else parent
            # A step of two levels turns the parent first when both lean to the same side.
            if inner and (shallow[above] == parent) == (shallow[parent] == node):
                self.turn(parent)
            elif inner:
                self.turn(node)
            self.turn(node)
        if root != node:
            self.place[node] = self.place[root]

    def turn(self, node: int) -> None:
        """Move `node` above its parent in the splay tree."""
        up, shallow, deep = self.up, self.shallow, self.deep
        parent = up[node]
        above = up[parent]
        if shallow[above] == parent:
            shallow[above] = node
        elif deep[above] == parent:
            deep[above] = node
        if shallow[parent] == node:
            child = deep[node]
            shallow[parent], deep[node] = child, parent
        else:
            child = shallow[node]
            deep[parent], shallow[node] = child, parent
        if child:
            up[child] = parent
        up[parent], up[node] = node, above
        shallow[0] = deep[0] = 0

    def visit(self, state: int, now: int) -> list[tuple[int, int]]:
        """The last places on the path of `state`, each with its longest ending; all become `now`."""
        found = []
        node, below = state + 1, 0
        while node:
            self.splay(node)
            if self.place[node] >= 0:
                found.append((self.place[node], self.longest[node]))
            # Deeper nodes of this path aren't endings of the words so far and keep their place.
            rest = self.deep[node]
            if rest:
                self.place[rest] = self.place[node]
            self.deep[node] = below
            below, node = node, self.up[node]
        self.splay(state + 1)
        self.place[state + 1] = now
        return found


def runs_within(words: list[int], least_length: int, least_repeats: int) -> dict[tuple[int, int], int]:
    """The end of every run of `words` by its (start, period)."""
    links, longest, prefixes = suffix_links(words)
    places = LastPlaces(links, longest)
    found: dict[tuple[int, int], int] = {}
    for now, state in enumerate(prefixes):
        for place, same in places.visit(state, now):
            period = now - place
            if same >= (least_repeats - 1) * period and same + period >= least_length:
                found[now + 1 - same - period, period] = now + 1
    return found


def find_runs(words: list[str], least_length: int = 6, least_repeats: int = 4) -> list[tuple[int, int, int]]:
    """The (start, length, period) of every run, in order.

    Every three words in a row of a run come back in it, nearly as often as its period. Only
    stretches in which all such triples do that are looked into, each by an automaton of its own.
    """
    if len(words) < least_length:
        return []
    table: dict[str, int] = {}
    ids = [table.setdefault(word, len(table)) for word in words]
    if len(table) == len(words):
        return []
    stretches = [(0, len(words))]
    if least_length >= 6 and least_repeats >= 3:
        times_in_run = min(least_repeats - 1, max(least_length, least_repeats) - 2)
        numbers = np.array(ids, "u8")
        pairs = np.unique(numbers[:-1] * len(table) + numbers[1:], return_inverse=True)[1].astype("u8")
        _, which, times = np.unique(pairs[:-1] * len(table) + numbers[2:], return_inverse=True, return_counts=True)
        often = np.concatenate([[False], times[which] >= times_in_run, [False]])
        edges = np.flatnonzero(often[1:] != often[:-1]).reshape(-1, 2)
        stretches = [(int(a), int(b) + 2) for a, b in edges if b + 2 - a >= least_length]
    return sorted((a + start, end - start, period) for a, b in stretches
                  for (start, period), end in runs_within(ids[a:b], least_length, least_repeats).items())


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """`words` without those that any of `runs` holds after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, "i8")
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def collapse_runs(docs: DataFrame, least_length: int = 6, least_repeats: int = 4) -> DataFrame:
    """The runs in every text of `docs` (doc_id, text), and the text with one period left of each.

    `runs` are in order of their start, then period. `collapsed` has the words that stay, joined by
    single spaces.

    A null or empty text has no words and no runs. Null and repeated doc_ids are kept, one row for
    each row of `docs`. An empty table gives an empty one. Other columns are ignored. Every task
    holds one batch of rows at a time, and nothing is shuffled.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                words = WORD.findall(text or "")
                runs = find_runs(words, least_length, least_repeats)
                rows.append((len(words), [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs],
                             " ".join(without_repeats(words, runs))))
            if rows:
                columns = zip(zip(*rows, strict=True), (pa.int64(), FOUND, pa.string()), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(c, t) for c, t in columns)],
                    ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapse, RUNS)
