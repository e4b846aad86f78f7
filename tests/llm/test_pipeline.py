"""The pipeline from documents to packed sequences, stage by stage on small made-up documents."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Invented words. Bad text is made up by putting signs after most words.
    rng = random.Random(11)
    words = ["".join(rng.choice(["ka", "ro", "mi", "tu", "lo"]) for _ in range(rng.randrange(2, 5))) for _ in range(900)]
    prose = lambda n: "\n".join(" ".join(rng.choice(words) for _ in range(12)) for _ in range(n))
    texts = {i: prose(12) for i in range(60)} | {i: prose(12).replace(" ", "; ") for i in range(60, 120)}
    passage = prose(6)
    texts |= {200: None, 201: "", 202: "too short", 203: prose(12) + "\n" + passage, 204: passage + "\n" + prose(12),
              205: texts[3], 206: "a " * 400}
    near = texts[4].split()
    near[5] = "changed"
    texts[207] = " ".join(near[::-1]) + "\n" + prose(5)
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, t, None, "x", len(t or "")) for i, t in texts.items()], COLUMNS).write.parquet(
        f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    return root, texts


def test_stages_keep_what_they_should(spark, folder, monkeypatch):
    root, texts = folder
    kept, stages = {}, []
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        def noted(spark, docs, tables, name=name, stage=stage):
            kept[name] = {r.doc_id: r.text for r in docs.collect()}
            return stage(spark, docs, tables)
        noted.__name__ = f"stage_{k}"
        stages.append((name, noted))
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed = corpus_pipeline.run(spark, root).collect()
    good = {*range(60), 203, 204, 205, 207}
    assert kept["quality rules"].keys() == texts.keys()
    assert kept["quality classifier"].keys() == good | set(range(60, 120))
    assert kept["line dedup"].keys() == good
    # The whole copy goes with its passages, and the shared passage stays in its first place only.
    assert kept["near copies"].keys() == good - {205}
    assert kept["near copies"][203] == texts[203]
    assert kept["near copies"][204].split() == texts[204].split()[72:]
    assert {r.doc_id for r in packed} == good - {205}
    sizes = {}
    for row in packed:
        sizes[row.sequence_id] = sizes.get(row.sequence_id, 0) + row.length
    assert max(sizes.values()) <= 2048


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        docs_after = stage(spark, docs, folder[0])
        assert docs_after.count() == 0
