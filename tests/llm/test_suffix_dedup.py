"""Repeated-string removal against a brute-force version on small texts."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest

from stockroom.llm.suffix_dedup import remove_repeats
from stockroom.llm.suffixes import sorted_suffixes

N = 400


def brute_force(texts: list[bytes]) -> list[list[bool]]:
    seen = Counter(t[i : i + N] for t in texts for i in range(len(t) - N + 1))
    out = []
    for t in texts:
        hit = [False] * len(t)
        for i in range(len(t) - N + 1):
            if seen[t[i : i + N]] > 1:
                hit[i : i + N] = [True] * N
        out.append(hit)
    return out


def words(r: random.Random, n: int) -> str:
    return " ".join("".join(r.choice("abcdeé") for _ in range(r.randint(2, 7))) for _ in range(n))


def corpus() -> list[str | None]:
    r = random.Random(3)
    shared = [words(r, n) for n in (70, 75, 80, 120, 300)]
    texts: list[str | None] = [None, "", "short", "x" * 399, "y" * 400, "z" * 401, "ab" * 600]
    for _ in range(60):
        s = r.choice(shared)
        a, b = sorted(r.randint(0, len(s)) for _ in range(2))
        texts.append(words(r, r.randint(0, 60)) + (s[a:b] if r.random() < 0.5 else s) + words(r, r.randint(0, 60)))
    texts += [texts[-1], texts[-2], texts[-3][:900], "é" * 300]
    return texts


@pytest.mark.parametrize("tile", [20_000, 7])
def test_equals_brute_force(spark, tile):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, first string")
    got = {r.doc_id: r for r in remove_repeats(docs.repartition(3), tile).collect()}
    data = [(t or "").encode() for t in texts]
    assert len(got) == len(texts)
    for i, hit in enumerate(brute_force(data)):
        kept = bytes(b for b, h in zip(data[i], hit, strict=True) if not h)
        runs = sum(h and not before for before, h in zip([False, *hit[:-1]], hit, strict=True)) if hit else 0
        row = got[i]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(hit), sum(hit), runs), i
        assert row.kept_sha256 == sha256(kept).hexdigest() and bytes(row.kept) == kept


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffixes_come_out_sorted():
    r = random.Random(1)
    base = "".join(r.choice("ab") for _ in range(3000)).encode()
    suffixes = sorted({base[i : i + 60] + b"\xff" for i in range(2900)} | {b"a" * 40 + bytes([97 + r.randint(0, 3)]) * r.randint(1, 9) + b"\xff" for _ in range(40)})
    r.shuffle(suffixes)
    found = [suffixes[i] for i in sorted_suffixes(suffixes)]
    assert found == sorted(found)
    heads = Counter(s[:16] for s in suffixes)
    assert len(found) == sum(n for n in heads.values() if n > 1)
