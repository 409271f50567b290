"""Formatted conversations read back, and the limits of their windows."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

from hypothesis import given
from hypothesis import strategies as st

from sensorflow.llm import chat
from sensorflow.llm.pieces import read_model, tokenizer_folder

COLUMNS = "conv_id long, turn long, role string, text string, learn string"
PARTS = ["\\", "#", "###", "### a: ", "</turn>", "<", " </turn>\n", ":", ": ", " ", "é\n", "x"]


@given(st.lists(st.tuples(st.lists(st.sampled_from(PARTS)), st.lists(st.sampled_from(PARTS)))))
def test_turns_can_be_read_back(turns):
    turns = [("".join(r), "".join(t)) for r, t in turns]
    text = "".join(f"### {chat.escape(r)}: {chat.escape(t)} </turn>\n" for r, t in turns)
    assert list(chat.turns_of(text)) == turns


def made_up_turns() -> list:
    rng = random.Random(2)
    rows = [(None, 0, "user", "no conversation", None), (1, None, None, None, None), (1, 3, "assistant", None, None),
            (2, 0, "system", "only a system turn", None), (3, 0, "user", "same", None), (3, 0, "user", "same", None)]
    for conv in range(10, 40):
        for turn in range(rng.randint(1, 40)):
            role = "system" if turn == 0 and conv % 2 else ("user", "assistant")[turn % 2]
            rows.append((conv, turn, role, " ".join(rng.choices(["word", "### user: ", "</turn>", "é"], k=rng.randint(0, 60))), None))
    return rows


def test_each_turn_is_kept_once_and_windows_keep_to_the_budget(spark):
    rows, model = made_up_turns(), read_model(tokenizer_folder())
    windows = chat.format_conversations(spark.createDataFrame(rows, COLUMNS), model, budget=400, history=100)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = []
    low = lambda v: (v is not None, v or 0)
    for conv, turns in groupby(sorted(rows, key=lambda r: (low(r[0]), low(r[1]))), key=lambda r: r[0]):
        turns = [(r or "", t or "") for _, _, r, t, _ in turns]
        learned = "".join(t for r, t in turns if r == "assistant")
        expected.append((conv, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned)))
    assert sorted((tuple(r)[:5] for r in chat.summarize(windows).collect()), key=str) == sorted(expected, key=str)

    table, found = chat.ChunkTable(model), windows.collect()
    assert len(found) > 60
    for w in found:
        turns = list(chat.turns_of(w.text))
        if w.window and w.conv_id % 2:
            assert turns[0][0] == "system"
        assert sum(len(table.encode(t)) + chat.MARKS for _, t in turns) <= 400 or len(turns) <= 2
    assert any(w.fresh > 0 and len(list(chat.turns_of(w.text[:w.fresh]))) > 1 for w in found)
    assert chat.summarize(chat.format_conversations(spark.createDataFrame([], COLUMNS), model)).count() == 0
