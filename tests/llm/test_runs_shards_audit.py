"""Repeated words, sharding and the filter audit against plain computations on small made-up rows."""

import random
import re
import zlib
from collections import Counter
from itertools import permutations

from termweave.llm import filter_audit, hash_ring, word_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_by_hand(words, least_length=6, least_repeats=4):
    """Compare the words with themselves at every distance."""
    found = []
    for period in range(1, len(words) // least_repeats + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                part = words[start:i + period]
                smaller = any(all(a == b for a, b in zip(part, part[p:])) for p in range(1, period))
                if i > start and len(part) >= max(least_length, least_repeats * period) and not smaller:
                    found.append((start, len(part), period))
                start = i + 1
    return sorted(found)


def test_runs_match_comparing_by_hand(spark):
    rng = random.Random(7)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "x " + "a b " * 2000 + "y", "a b c d " * 4 + "a b"]
    for _ in range(500):
        words = [rng.choice("abcd"[:rng.randrange(1, 5)]) for _ in range(rng.randrange(50))]
        texts.append("\n".join(words[:5] + words[5:12] * rng.randrange(7) + words[12:]))
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "b b b b b b b", 1), (3, "a", 1), (3, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = word_runs.collapse_runs(docs.repartition(4)).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    for row in found:
        if row.doc_id is not None:
            words = WORD.findall(texts[row.doc_id] or "")
            runs = runs_by_hand(words)
            gone = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
            assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    for bounds in ((2, 2), (3, 3), (8, 9)):
        words = WORD.findall(texts[40])
        assert word_runs.find_runs(words, *bounds) == runs_by_hand(words, *bounds)
    assert word_runs.collapse_runs(docs.limit(0)).count() == 0


def shards_of(rows):
    return {r.doc_id: r.shard for r in rows}


def test_shards_are_even_and_keep_most_rows_when_one_is_added(spark):
    rows = [(i, "é" * (i % 7) if i % 5 else None, 3) for i in range(6007)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    found = hash_ring.deal_out(docs, 12).collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == 6007 and set(sizes) == set(range(12)) and max(sizes.values()) - min(sizes.values()) == 1
    assert {(r.shard, r.slot) for r in found} == {(s, k) for s, n in sizes.items() for k in range(n)}
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]), zlib.crc32(texts[r.doc_id])) for r in found)
    assert {tuple(r) for r in hash_ring.deal_out(docs.repartition(5), 12).collect()} == {tuple(r) for r in found}
    before = shards_of(found)
    moved = sum(before[i] != s for i, s in shards_of(hash_ring.deal_out(docs, 13).collect()).items())
    assert moved < 0.25 * len(rows)
    loose, more = (shards_of(hash_ring.deal_out(docs, n, slack=0.2).collect()) for n in (12, 13))
    assert max(Counter(loose.values()).values()) <= 1.2 * 6007 / 12 + 1
    assert sum(loose[i] != more[i] for i in loose) < 0.12 * len(rows)


def test_odd_rows_are_dealt_out_too(spark):
    docs = spark.createDataFrame([(7, "x")] * 500 + [(None, None)] * 40 + [(1, "w " * 100_000)], "doc_id long, text string")
    found = hash_ring.deal_out(docs, 8).collect()
    assert len(found) == 541 and set(Counter(r.shard for r in found).values()) == {67, 68}
    assert hash_ring.deal_out(docs.limit(3), 8).count() == 3
    assert hash_ring.deal_out(docs.limit(0), 8).count() == 0


def audit_by_hand(rows, labels):
    """Run the filters in every order over every document."""
    fails = {}
    for i, (doc_id, text, _) in enumerate(rows):
        words = WORD.findall(text or "")
        fails[i] = {name for name, failed in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text or "")) > 10 * len(text or ""), "D": bool(re.search(r"[#$%&*|]", text or "")),
            "E": any(other[0] < doc_id and (other[1] or "") == (text or "") for other in rows)}.items() if failed}
    out = {}
    for part in {lang or "" for _, _, lang in rows}:
        own = [i for i, row in enumerate(rows) if (row[2] or "") == part]
        total = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                total[name] += len(gone)
                marked = [labels.get(rows[i][0], (0, 0)) for i in gone]
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in fails[i] for i in own) - len(gone),
                    sum(fails[i] == {name} for i in own), sum(q == 1 for q, _ in marked), sum(t == 1 for _, t in marked)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {key: tuple(row) for key, row in out.items()}


def test_audit_matches_running_every_order(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)] + ["É1", "😀"]
    texts = [None, "", "A#"] + [rng.choice(["", "ABCDEFGH " * 20, "| "]) + " ".join(
        rng.choice(words[:rng.choice([50, 402])]) for _ in range(rng.choice([60, 130]))) for _ in range(25)]
    rows = [(i, rng.choice(texts), rng.choice(["aa", "bb", "", None])) for i in range(90)]
    rows += [rows[5], rows[5], (200, "w " * 50_000, "cc")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 90, 2)}
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, lang string, mask int")
    marks = spark.createDataFrame([(i, *pair) for i, pair in labels.items()] + [(None, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(docs, marks).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == audit_by_hand(rows, labels) and len(found) == 4 * 600
    assert filter_audit.audit_filters(docs.limit(0), marks.limit(0)).count() == 0
