"""Rows without a match are told apart before a join, and their texts are not shuffled for it."""

from __future__ import annotations

import corpus_pipeline
from stockroom.llm import near_dedup, prefilter
from stockroom.llm.prefilter import split_by_match


def test_no_match_is_lost(spark, monkeypatch):
    rows = spark.range(-5000, 5000).selectExpr("nullif(id, 7) as k", "id as n")
    keys = spark.range(-9000, 9000, 30).selectExpr("nullif(id, 0) as k")
    wanted = {k for k in range(-9000, 9000, 30) if k and -5000 <= k < 5000}
    for bits in (prefilter.BITS, 1 << 16):
        monkeypatch.setattr(prefilter, "BITS", bits)
        may, others = ([r.n for r in part.collect()] for part in split_by_match(rows, "k", keys))
        assert sorted(may + others) == [*range(-5000, 5000)]
        assert wanted <= set(may) and len(may) < len(wanted) + 200
        assert 7 in others
    may, others = split_by_match(rows, "k", keys.limit(0))
    assert (may.count(), others.count()) == (0, 10_000)


def test_only_texts_with_near_copies_are_shuffled(spark, small_dir, monkeypatch):
    sent = []

    def split(rows, key, keys):
        parts = split_by_match(rows, key, keys)
        sent.append(parts[0].count())
        return parts

    monkeypatch.setattr(near_dedup, "split_by_match", split)
    monkeypatch.setattr(corpus_pipeline, "split_by_match", split)
    texts = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(300)]
    docs = spark.createDataFrame([*enumerate([*texts, texts[0] + " end", texts[1] + " end"])], "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, docs, small_dir)
    assert sorted(r.doc_id for r in left.collect()) == [*range(300)]
    # The four texts that are compared, then the two rows that go.
    assert sent == [4, 2]
