"""Token files, packing and SentencePiece encoding against the tokenizer libraries themselves."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termweave.llm.chunk_table import encode_texts
from termweave.llm.packing import OpenSequences, pack_documents
from termweave.llm.piece_encoding import encode_pieces
from termweave.llm.queries import tokenizer_file
from termweave.llm.token_coding import Coder, FrequencyTable
from termweave.llm.token_files import read_tokens, write_tokens

# Made-up texts with uneven spaces, control characters, marks and repeats.
TEXTS = [None, "", " ", "  a  b   c ", "x\n\n  y\n", "word word\nWord", "I'm 'll 's", "éé é́ ó", "<|endoftext|> </s>", "a <|endoftext|>b\n<|endoftext|>", "x [UNK]y</w> <unk>",
         "a\x1cb \x1c c\x0b\0d", "\0a \0b", "a\xa0b　c", "▁x ▁ y", "😀 1 23", "long " * 3000, "b" * 5000]
SCHEMA = "doc_id long, text string, ids string, start string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, text, "extra", None) for i, text in enumerate(TEXTS)], SCHEMA)


def expected(name: str, end: int) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [tokenizer.encode(text or "", add_special_tokens=False).ids + [end] for text in TEXTS]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("abİßЖա* .'s\n\t\0é1　\x1c<"), max_size=30), max_size=4))
def test_chunks_give_the_ids_of_the_whole_text(texts):
    from tokenizers import Tokenizer

    for name, drops_space in (("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)):
        tokenizer = Tokenizer.from_file(tokenizer_file(name))
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encode_texts(texts, tokenizer_file(name), 7, drops_space)]
        assert found == [tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts]


@pytest.mark.parametrize("count", [0, 1, 4095, 4096, 4097, 50_000])
def test_coder_round_trip(count):
    random = np.random.default_rng(count)
    for tokens in (random.integers(0, 50_000, count), np.full(count, 9), np.minimum(random.zipf(1.3, count), 40_000)):
        coder = Coder(FrequencyTable.of(tokens.astype("u4")))
        assert (coder.decode(coder.encode(tokens.astype("u4")), count) == tokens).all()


def test_token_files_round_trip(spark, docs, scratch):
    nameless = spark.createDataFrame([(None, "left out", None, None)], SCHEMA)
    files = write_tokens(docs.union(nameless).repartition(5), scratch + "/t", tokenizer_file("byte_bpe_50k.json"), 2,
                         shard_bytes=4000, file_tokens=500, block_tokens=100)
    assert files.count() > 3
    rows = sorted(read_tokens(files, scratch + "/t").collect())
    ids = expected("byte_bpe_50k.json", 2)
    assert [r.doc_id for r in rows] == [i * 3 for i in range(len(TEXTS))]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == ids
    assert [r.start for r in rows] == np.cumsum([0, *map(len, ids[:-1])]).tolist()


def test_damaged_token_file_is_noticed(spark, docs, scratch):
    folder = scratch + "/t"
    files = write_tokens(docs, folder, tokenizer_file("byte_bpe_50k.json"), 2)
    path = os.path.join(folder, files.first().name)
    with open(path, "r+b") as file:
        file.seek(-3, os.SEEK_END)
        last = file.read(1)
        file.seek(-3, os.SEEK_END)
        file.write(bytes([last[0] ^ 1]))
    with pytest.raises(Exception, match="damaged"):
        read_tokens(files, folder).collect()


def test_packing_places_every_token_once(docs):
    rows = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 0, length=64).collect()
    ids = expected("word_bpe_49k.json", 0)
    by_doc, by_sequence = {}, {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(by_doc.setdefault(row.doc_id, [])) == 64 * row.piece
        by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert [by_doc[i * 3] for i in range(len(TEXTS))] == ids
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


@pytest.mark.parametrize("partitions", [1, 50])
def test_packing_wastes_little_however_rows_are_dealt(spark, partitions):
    # Made-up documents of very different lengths.
    sizes = np.random.default_rng(3).lognormal(3, 1, 3000).astype(int)
    texts = spark.createDataFrame([(i, "word " * int(n)) for i, n in enumerate(sizes)], "doc_id long, text string")
    rows = pack_documents(texts.repartition(partitions), tokenizer_file("word_bpe_49k.json"), 0, length=256).collect()
    assert len({(row.doc_id, row.piece) for row in rows}) == len(rows)
    least = -(-sum(row.length for row in rows) // 256)
    assert len({row.sequence_id for row in rows}) <= 1.01 * least + 1


def test_best_fit_closes_the_fullest():
    open_ = OpenSequences(10, 2, 0)
    assert [open_.place(n) for n in (4, 7, 3)] == [(0, 0), (1, 0), (1, 7)]
    assert [open_.place(n) for n in (9, 8)] == [(2, 0), (3, 0)]  # with three open, sequence 2 closes
    assert open_.place(1) == (3, 8)
    assert open_.place(6) == (0, 4)


def test_pieces_match_the_library(docs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    for row in encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).collect():
        ids = [*model.encode(TEXTS[row.doc_id // 3] or ""), model.eos_id()]
        assert (row.ids, row.decoded) == (ids, model.decode(ids))


def test_empty_table(spark, docs, scratch):
    none = docs.limit(0)
    assert write_tokens(none, scratch + "/t", tokenizer_file("byte_bpe_50k.json"), 2).count() == 0
    assert pack_documents(none, tokenizer_file("word_bpe_49k.json"), 0).count() == 0
    assert encode_pieces(none, tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_crc_of_ids_is_that_of_the_bytes(spark):
    from pyspark.sql import functions as F

    raw = np.array([1, 70_000], "<u4").tobytes()
    assert spark.createDataFrame([(bytearray(raw),)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(raw)
