"""Encoding by chunks against the library on whole texts."""

from __future__ import annotations

import hashlib

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorflow.llm import pieces


@pytest.fixture(scope="module")
def model() -> bytes:
    return pieces.read_model(pieces.tokenizer_folder())


TEXTS = [None, "", " ", "  ", "a", " a", "a  ", "▁", "▁a ▁▁ b", "tab\tand\nlines\r\n  indented\n", "x" * 5000,
         "İ é é ​ \U0001f600 \x00 ﻿ 　", "<s> </s> <unk> <0x41>", "word " * 3000, "a▁"]


def test_ids_and_text_equal_the_librarys(spark, model):
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "b", None), (1, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sorted(pieces.digests(pieces.encode_texts(frame, model, decode=True)).collect(), key=str)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = [(k, len(ids := whole.encode(t or "")), sha(",".join(map(str, ids))), sha(whole.decode(ids) if ids else ""))
                for k, t, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert pieces.encode_texts(frame.limit(0), model).count() == 0


def test_any_text(model):
    whole, table = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.ChunkTable(model)
    assert table.separable

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.one_of(st.sampled_from(" ▁ab\n"), st.characters(codec="utf-8"))))
    def same(text):
        assert table.encode(text) == whole.encode(text)

    same()


def test_a_full_table_starts_anew(model, monkeypatch):
    monkeypatch.setattr(pieces, "TABLE_SIZE", 3)
    table = pieces.ChunkTable(model)
    text = "some words and some other words"
    assert [table.encode(text) for _ in range(3)] == [table.processor.encode(text)] * 3
