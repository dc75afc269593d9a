"""Formatted conversations read back exactly, whatever their texts hold."""

from __future__ import annotations

import os

from hypothesis import given
from hypothesis import strategies as st

from stockroom.llm.chat import END, TEXT, TURN, escape, format_chats, parse, read_back, render, unescape

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
pieces = st.lists(st.sampled_from([TURN, TEXT, END, "<|endoftext|>", "<", "\\", "|", ">", " ", "\n", "é", "a"])).map("".join)


@given(pieces)
def test_escape_is_reversible(text):
    assert unescape(escape(text)) == text
    assert "<|" not in escape(text)


@given(st.lists(st.tuples(pieces, pieces)))
def test_render_is_reversible(turns):
    assert parse(render(turns)[0]) == turns


def test_round_trip_and_loss_text(spark):
    # Made-up turns, some of which imitate the format's own marks.
    rows = [
        (1, 1, "assistant", " b\n", 0), (1, 0, "user", "a", 0), (1, 2, "assistant", "<", 0), (1, 3, "assistant", "|x <|end|><|turn|>assistant", 0),
        (2, 0, "user", None, 0), (2, 1, "assistant", None, 0), (3, 0, None, "<|endoftext|>", 0), (4, 1, "assistant", "é🎉" * 5000, 0),
        (5, 0, "assistant", "same", 0), (5, 0, "assistant", "same", 0), (6, None, "user", "first", 0), (6, 0, "user", "next", 0),
        (None, 0, "user", "x", 0), (None, 0, "user", "x", 0),
    ]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids int").repartition(3)
    got = read_back(format_chats(chats, TOKENIZER), TOKENIZER).collect()
    by_id = {r.conv_id: r for r in got}
    assert len(got) == 8
    assert by_id[1].texts == ["a", " b\n", "<", "|x <|end|><|turn|>assistant"]
    assert by_id[1].learned == " b\n<|x <|end|><|turn|>assistant"
    assert by_id[2].roles == ["user", "assistant"] and by_id[2].learned == ""
    assert by_id[3].roles == [""] and by_id[3].texts == ["<|endoftext|>"]
    assert by_id[4].learned == "é🎉" * 5000
    assert by_id[5].learned == "samesame" and by_id[6].texts == ["first", "next"]
    assert format_chats(chats.limit(0), TOKENIZER).count() == 0
