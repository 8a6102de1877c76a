"""Piece ids and decoded texts equal those of the sentencepiece library."""

from __future__ import annotations

import random

import pytest
import sentencepiece
from conftest import data_dir

from surveylens.llm.word_pieces import ROWS_AT_ONCE, decode_texts, encode_texts, read_model


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=read_model())


def compare(spark, library, texts: list[str | None]) -> None:
    model = read_model()
    table = spark.createDataFrame(list(enumerate(texts)), "k INT, text STRING").coalesce(1)
    for r in decode_texts(encode_texts(table, model), model).collect():
        ids = library.encode(r.text or "", add_eos=True)
        assert r.piece_ids == ids, repr((r.text or "")[:200])
        assert r.decoded_text == library.decode(ids), repr((r.text or "")[:200])


def test_odd_texts(spark, library):
    rng = random.Random(2)
    texts = [None, "", " ", "   a  b ", "\n\t\r\n", "▁▁ a▁b", "</s><s><unk><0x41>", "a" * 5000, " " * 3000]
    texts += ["naïve Äpfel é", "日本語の文", "😀👩‍👩‍👧 x​y", " x﻿", "x\x00y", "1234567,89.00%", "ǅ ß ſ"]
    alphabet = ["a", "b", "the", "ing", " ", "  ", "\n", "1", ".", "é", "中", "😀", "Z", "'", "▁", "́"]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(1, 60))) for _ in range(400)]
    texts += ["".join(rng.choices("abcdefghilmnorstu", k=rng.randrange(1, 40))) for _ in range(400)]
    compare(spark, library, texts)


def test_whole_documents(spark, library):
    documents = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    compare(spark, library, [r.text for r in documents.select("text").collect()])


def test_more_rows_than_a_worker_holds_at_once(spark, library):
    compare(spark, library, [None if k % 5 == 0 else f"row {k} " * (k % 3) for k in range(2 * ROWS_AT_ONCE + 7)])
    compare(spark, library, [])
