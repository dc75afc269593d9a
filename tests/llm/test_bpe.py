"""Token ids and decoded texts equal those of the tokenizers library."""

from __future__ import annotations

import os
import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockroom.llm import bpe
from stockroom.llm.bpe import Encoder, Vocabulary, decode_ids, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
EXPECTED = Tokenizer.from_file(PATH)
ENCODER = Encoder(Vocabulary(open(PATH, encoding="utf-8").read()))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cn", "Cs"]), max_size=12) | st.sampled_from([
    "<|endoftext|>", "<|startoftext|>", "<|EndOfText|>", "don't", "I'LL", "ΑΣ ", "İ", "é", "ﬁ", "\x00", " ", "​", "½²", "漢字", "1234"]), max_size=8).map("".join))
def test_any_text(text):
    ids, _ = ENCODER.encode([text])
    assert ids.tolist() == EXPECTED.encode(text, add_special_tokens=False).ids


def test_documents(spark):
    r = random.Random(8)
    texts = [None, "", " ", "Hello, World's <|endoftext|> end", "a" * 3000, "é" * 700, " ".join("".join(r.choice("abcdefgé") for _ in range(9)) for _ in range(3000))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "x", 0)], "doc_id long, text string, ids int")
    for row in decode_ids(encode_texts(docs, PATH), PATH).collect():
        text = "x" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.ids == EXPECTED.encode(text, add_special_tokens=False).ids
        assert row.text == EXPECTED.decode(row.ids, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), PATH).count() == 0


def test_very_long_words():
    r = random.Random(1)
    for word in ("a" * 1_000_000, "".join(r.choice("abcdefghij") for _ in range(200_000)), "é" * 3001, "ab漢" * 5000, "aab" * 700 + "a"):
        ids, starts = ENCODER.encode(["so " + word, word])
        assert ids[starts[1] :].tolist() == EXPECTED.encode(word, add_special_tokens=False).ids
        assert ids[: starts[1]].tolist() == EXPECTED.encode("so " + word, add_special_tokens=False).ids


def test_texts_are_decoded_in_parts(spark, monkeypatch):
    monkeypatch.setattr(bpe, "map_stream", lambda df, work, schema: work)
    decode = decode_ids(spark.createDataFrame([], "doc_id long, ids array<int>"), PATH)
    batch = pa.RecordBatch.from_pydict({"doc_id": range(1200), "ids": [[i] for i in range(1200)]})
    assert [len(part["text"]) for part in decode([batch])] == [500, 500, 200]
