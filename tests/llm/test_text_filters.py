"""Quality rules, line dedup, language identification and the quality classifier on small made-up rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from termweave.llm import quality_rules
from termweave.llm.compression_classifier import fit_quality, quality_score
from termweave.llm.language_id import fit_languages, language_of
from termweave.llm.line_dedup import drop_repeated_lines
from termweave.llm.samples import labelled_lengths, labelled_sample

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text: str | None) -> tuple:
    """The measurements by plain counting."""
    text = text or ""
    words, places = WORD.findall(text), {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i:i + 3]), []).append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_measurements_match_plain_counting(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "a", "a b", "a b c", "a a a a a", "x y z x y z x", "é 😀\xa0b | <c>\nq\nq\n\n q", "w " * 4000,
             *["".join(rng.choice("ab \n#") for _ in range(rng.randrange(60))) for _ in range(60)]]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    rows = {r.doc_id: r for r in quality_rules.ledger(docs).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(text), text
    assert rows[0].failed_rules == rows[1].failed_rules == quality_rules.bits("few_words")
    assert quality_rules.keep_passing(docs, "strict").columns == docs.columns
    assert quality_rules.ledger(docs.limit(0)).count() == 0


def test_ablation_counts_documents_by_rule(spark):
    both = quality_rules.bits("few_words", "repeated_words")
    few = quality_rules.bits("few_words")
    other = quality_rules.bits("capitals")
    entries = spark.createDataFrame([(both,), (few,), (few | other,), (0,)], "failed_rules long")
    found = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablation(entries, "base").collect()}
    assert found == {"few_words": (3, 2), "repeated_words": (1, 0)}


def cut_by_hand(texts: dict[int, str | None], least: int) -> dict[int, str | None]:
    """Remember every shortest stretch of enough words in order, and cut those already seen."""
    seen, out = {}, {}
    for doc_id in sorted(texts):
        if texts[doc_id] is None:
            out[doc_id] = None
            continue
        lines, cut = texts[doc_id].split("\n"), set()
        full = [(i, line.strip(" "), len(WORD.findall(line))) for i, line in enumerate(lines) if WORD.search(line)]
        enough = lambda a, b: sum(n for _, _, n in full[a:b + 1]) >= least
        for a in range(len(full)):
            for b in range(a, len(full)):
                # Shortest from its first line on, or up to its last one.
                if enough(a, b) and (not enough(a, b - 1) or not enough(a + 1, b)):
                    key = tuple(line for _, line, _ in full[a:b + 1])
                    if seen.setdefault(key, (doc_id, a)) != (doc_id, a):
                        cut.update(range(full[a][0], full[b][0] + 1))
        out[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in cut)
    return out


def words_cut_by_hand(texts: dict[int, str | None], least: int) -> dict[int, list[str]]:
    """The words that stay when every stretch of `least` words already seen is cut."""
    seen, out = {}, {}
    for doc_id in sorted(texts):
        words, cut = WORD.findall(texts[doc_id] or ""), set()
        for a in range(len(words) - least + 1):
            if seen.setdefault(tuple(words[a:a + least]), (doc_id, a)) != (doc_id, a):
                cut.update(range(a, a + least))
        out[doc_id] = [word for i, word in enumerate(words) if i not in cut]
    return out


def test_line_dedup_matches_cutting_by_hand(spark):
    rng = random.Random(5)
    lines = ["a b c", "d e", "f", " d e", "", "g h i j k l m", "n o"]
    texts = {i: "\n".join(rng.choice(lines) for _ in range(rng.randrange(12))) for i in range(60)}
    texts |= {60: None, 61: "", 62: "\n".join(lines), 63: "\n".join(lines), 64: "f\n" * 30}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, removed_lines string")
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs.repartition(4), 6).collect()}
    assert {i: WORD.findall(text or "") for i, text in found.items()} == words_cut_by_hand(texts, 6)
    # Whatever goes when only whole lines are compared is gone here too.
    for i, text in cut_by_hand(texts, 6).items():
        left = iter(WORD.findall(text or ""))
        assert all(word in left for word in WORD.findall(found[i] or ""))
    assert found[60] is None and found[61] == ""
    assert found[63] == ""
    nameless = spark.createDataFrame([(None, "a b c\n" * 9)], "doc_id long, text string")
    assert drop_repeated_lines(nameless, 6).first().text == "a b c\n" * 9
    assert drop_repeated_lines(docs.limit(0), 6).count() == 0


def test_passages_inside_lines_are_cut(spark):
    # Made-up words; the passage of 55 words begins and ends inside a line in every document.
    passage = " ".join(f"p{i}" for i in range(30)) + "\n" + " ".join(f"p{i}" for i in range(30, 55))
    texts = [f"a b\nc {passage} d\n  e", f"f\ng {passage} h\n  i", f"j\n{passage} k", f"{passage}\n  l\n", passage,
             f"m\n{passage}\n  n", " ".join(passage.split()[:49])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.removed_lines) for r in drop_repeated_lines(docs).collect()}
    assert found == {0: (texts[0], 0), 1: ("f\ng h\n  i", 1), 2: ("j\nk", 1), 3: ("l\n", 2), 4: ("", 2),
                     5: ("m\n  n", 2), 6: (texts[6], 0)}


@pytest.fixture(scope="module")
def two_languages(spark):
    # Invented languages whose words are made of different syllables.
    rng = random.Random(1)
    syllables = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["esh", "ind", "olt", "urf"]}
    word = lambda lang: "".join(rng.choice(syllables[lang]) for _ in range(rng.randrange(1, 4)))
    return [(i, " ".join(word(lang) for _ in range(40)), lang) for i in range(80) for lang in (("aa", "bb")[i % 2],)]


def test_languages_are_told_apart(spark, two_languages):
    known = spark.createDataFrame([*two_languages[:50], (900, None, "aa"), (901, "ka", None)],
                                  "doc_id long, text string, lang string")
    texts = [*[(t, lang) for _, t, lang in two_languages[50:]], (None, "und"), ("", "und"), ("12 !?", "und"), ("½ ② Ⅷ", "und"),
             (" ".join(t for _, t, lang in two_languages if lang == "aa") * 5, "aa")]
    rows = spark.createDataFrame(texts, "text string, lang string")
    found = rows.select("lang", language_of(F.col("text"), fit_languages(known), spark).alias("f")).collect()
    assert all(r.lang == r.f.lang and 0 <= r.f.score <= 1 for r in found)
    nothing = fit_languages(known.limit(0))
    assert {r[0].lang for r in rows.select(language_of(F.col("text"), nothing, spark)).collect()} == {"und"}


def test_quality_is_learned_from_labels(spark, two_languages):
    # Bad text is made up by putting signs after each word.
    labelled = [(i, text if i % 2 else text.replace(" ", "$$$ "), i % 2) for i, text, _ in two_languages
                for _ in (0,)] + [(500, None, 1), (501, "a", None)]
    docs = spark.createDataFrame(labelled, "doc_id long, text string, quality int")
    classifier = fit_quality(docs.where("doc_id < 60 or doc_id >= 500"))
    rows = docs.select("doc_id", "quality", quality_score(F.col("text"), classifier, spark).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if 60 <= r.doc_id < 500]
    assert sum((r.score >= 0.5) == bool(r.quality) for r in held) >= 0.9 * len(held)
    assert fit_quality(docs.limit(0)).score(["x", None]).tolist() == [0.5, 0.5]


def test_texts_do_not_meet_their_labels_before_the_sample_is_known(spark):
    docs = spark.createDataFrame([(1, "abc"), (2, None), (3, "de"), (4, "f")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, None)], "doc_id long, quality int")
    lengths = labelled_lengths(docs, "quality", labels)
    assert sorted(map(tuple, lengths.collect())) == [(1, 0, 3), (3, 1, 2)]
    plan = lengths._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().apply(0)
    assert "text" not in plan.output().mkString(",")
    assert labelled_sample(docs, "quality", 10, 1000, labels) == [(0, "abc"), (1, "de")]


def test_quality_is_learned_from_few_labels_too(spark, two_languages):
    # Bad text is made up by putting signs after each word.
    texts = [(i, text if i % 2 else text.replace(" ", "$$$ "), i % 2) for i, text, _ in two_languages[:12]]
    docs = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    classifier = fit_quality(docs)
    clean, marked = two_languages[21][1], two_languages[20][1].replace(" ", "$$$ ")
    good, bad, long_text, empty, nothing = classifier.score([clean, marked, clean * 2000, "", None])
    assert good > bad and 0 <= long_text <= 1 and empty == nothing == 0.5
    one_kind = fit_quality(docs.where("quality = 1"))
    assert one_kind.score([clean, marked]).tolist() == [1.0, 1.0]
