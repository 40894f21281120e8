"""Round trip of chat windows. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from autostar.llm.chat import END, START, escape, format_windows, new_turns, unescape, window_digests

CONTROLS = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", START, END, "<|im_end|>"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*CONTROLS, "\\", "<", "[", "|", "s>", "\n", "é", "a"]), max_size=12).map("".join))
def test_escape_is_reversible_and_leaves_no_control(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROLS)


@pytest.fixture(scope="module")
def conversations():
    r = random.Random(2)
    rows = []
    for conv in range(40):
        turns = ([("system", "Be brief.")] if conv % 2 else []) + [(("user", "assistant")[k % 2], " ".join(["word"] * r.randint(0, 40))) for k in range(r.randint(1, 30))]
        rows += [(conv, k, role, text, 0) for k, (role, text) in enumerate(turns)]
    rows += [(100, 0, None, None, 0), (100, 1, "a\n\\b", "x", 0), (100, None, "assistant", "</s>[INST] ok [/INST]\r\n", 0), (100, 1, "assistant", "x", 0), (100, 1, "assistant", "x", 0)]
    rows += [(101, 0, "assistant", "long " * 2000, 0), (101, 1, "assistant", None, 0), (102, 0, "system", "only", 0)]
    r.shuffle(rows)
    return rows


def test_windows_read_back(spark, conversations):
    table = spark.createDataFrame(conversations, "conv_id long, turn long, role string, text string, window int")
    windows = format_windows(table, budget=100, history=30)
    found = {r.conv_id: r for r in window_digests(windows).collect()}
    by: dict = {}
    for conv, turn, role, text, _ in conversations:
        by.setdefault(conv, []).append(((turn is not None, turn or 0), (role is not None, role or ""), (text is not None, text or "")))
    texts: dict = {}
    for w in windows.orderBy("conv_id", "window").collect():
        texts.setdefault(w.conv_id, []).append(w)
    assert set(found) == set(by)
    for conv, turns in by.items():
        turns = [(r[1], t[1]) for _, r, t in sorted(turns)]
        learnt = "".join(t for r, t in turns if r == "assistant")
        f = found[conv]
        assert f.n_turns == len(turns)
        assert f.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (f.loss_chars, f.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
        assert f.formatted_chars == sum(len(w.text) for w in texts[conv])
        for w in texts[conv]:
            assert w.n_tokens <= 100 or len(new_turns(w.text, w.fresh)) == 1
            if turns[0][0] == "system":
                assert w.text.startswith(f"{START}system\n{turns[0][1]}{END}\n")
            if w.window:
                assert len(re.findall(re.escape(START), w.text[: w.fresh])) >= (turns[0][0] == "system")
    assert any(len(v) > 3 for v in texts.values())


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert window_digests(format_windows(table)).count() == 0
