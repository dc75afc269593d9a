"""Phrases against a plain count of all word runs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from stockroom.llm.phrases import Text, build_trie, count_phrases, mine_phrases


def brute_force(rows: list[tuple], min_count: int, top: int) -> set[tuple]:
    counts: dict = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", piece)
            counts["und" if lang is None else lang].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        hidden = {p[i : i + m] for p, b in found.items() for m in range(2, len(p)) for i in range(len(p) - m + 1)
                  if 100 * b >= 80 * f[p[i : i + m]]}
        n, rows_ = sum(a for p, a in f.items() if len(p) == 1), []
        for p in found.keys() - hidden:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows_.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(rows_)[:top])}
    return out


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(8)
    words = ["The", "cat", "é", "sat", "on", "ONE", "mat", "x1", "a-b", "Über"]
    phrases = ["new york city", "as well as the", "to be", "cat sat"]
    return [
        (" ".join(rng.choice(phrases) if rng.random() < 0.2 else rng.choice(words) + rng.choice(("", "", "", ".", ",", "\t", "\n"))
                  for _ in range(rng.randrange(60))), rng.choice(("en", "de", None)))
        for _ in range(300)
    ] + [(None, "en"), ("", None), (" .,", "fr"), ("to be " * 3000, "long")]


@pytest.mark.parametrize(("top", "trie"), [(2000, 250_000), (15, 40)])
def test_equals_a_plain_count(spark, corpus, top, trie):
    docs = spark.createDataFrame(corpus, "text string, lang string").selectExpr("*", "1 as id", "'x' as phrase")
    found = sorted(map(tuple, mine_phrases(docs, min_count=12, top=top, trie=trie).collect()))
    assert found == sorted(brute_force(corpus, 12, top))
    assert len(found) > 30


def test_no_documents(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_trie_counts_only_its_phrases():
    rng = np.random.default_rng(2)
    words = rng.integers(1, 2**63, 3000, dtype=np.int64).astype(np.uint64)
    phrases = np.unique(np.where(np.arange(4) < rng.integers(1, 5, (20_000, 1)), words[rng.integers(0, 3000, (20_000, 4)) // rng.integers(1, 600, (20_000, 4))], 0), axis=0)
    text = words[rng.integers(0, 3000, 50_000) // rng.integers(1, 600, 50_000)]
    breaks = rng.random(50_000) < 0.1
    counts = np.zeros(len(phrases) + 1, np.int64)
    count_phrases(build_trie(phrases), Text(text, breaks, text, ()), counts)
    expected = Counter()
    for i in range(len(text)):
        for n in range(1, 5):
            if i + n > len(text) or breaks[i + 1 : i + n].any():
                break
            expected[tuple(text[i : i + n].tolist())] += 1
    assert counts[1:].tolist() == [expected[tuple(x for x in p if x)] for p in phrases.tolist()]
