"""Packing against the tokenizer itself, on texts made up for the test."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from mixcast.llm import packing
from mixcast.llm.packing import pack_documents, padded_sequences

ODD = [None, "", "   ", "one\n\ntwo\tthree", "it's  é ΣΑΣ x\x1c!\x85y", "don 't", "́ a", "mañana 123 中文字", "x" * 300]


@pytest.mark.parametrize("file,apart", [("word_bpe_49k.json", True), ("word_bpe_49k.json", False), ("byte_bpe_50k.json", False)])
def test_every_token_lies_in_one_piece(spark, file, apart):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    rng = random.Random(4)
    texts = ODD + [" ".join(rng.choices(["alpha", "Beta,", "gamma's", "\n", "", "d1"], k=rng.randint(0, 90))) for _ in range(150)]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(3, "again", 7), (None, "no id", 7)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(5), path, length=64, words_apart=apart)
    got = pieces.collect()
    encode = Tokenizer.from_file(path).encode
    expected = sorted([*encode(t or "", add_special_tokens=False).ids, 2] for _, t, _ in rows)
    at, line, documents = 0, [], []
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.sequence_id, r.offset, r.length) == (at // 64, at % 64, len(ids)) and r.offset + r.length <= 64
        at += r.length
        line += ids
        documents = documents + [ids] if r.start == 0 else [*documents[:-1], documents[-1] + ids]
        assert r.start + r.length == len(documents[-1]) <= r.doc_tokens
    assert sorted(documents) == expected
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in padded_sequences(pieces, 64, pad=9).collect()}
    rest = at % 64
    filled = 0 if rest & (rest - 1) == 0 else 64 - rest
    assert [x for i in sorted(whole) for x in whole[i]] == line + [9] * filled


def test_words_apart_give_the_same_tokens(monkeypatch):
    monkeypatch.setattr(packing, "PART", 40)
    monkeypatch.setattr(packing, "REMEMBERED", 5)
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).to_str()
    text = " ".join(x or "" for x in ODD * 3)
    by_word = packing.word_encoder(model, "H")
    assert by_word(text) == by_word(text) == packing.text_encoder(model, "H")(text)


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
