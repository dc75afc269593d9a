"""Source divergence against a plain count of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from stockroom.llm.source_divergence import source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def brute_force(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    docs = [(lang or "", source or "", [t.encode().lower().decode() for t in TERM.findall(text or "")]) for text, lang, source in rows]
    out = set()
    for lang in {d[0] for d in docs}:
        in_docs = Counter(t for x, _, terms in docs if x == lang for t in set(terms))
        kept = {t for t, n in in_docs.items() if n >= min_docs}
        counts: dict = defaultdict(Counter)
        for x, source, terms in docs:
            if x == lang:
                counts[source].update(t for t in terms if t in kept)
        whole = sum(counts.values(), Counter())

        def share(c, t, v=len(kept)):
            return 1 + 10**9 * (c[t] + 5) // (sum(c.values()) + 5 * v)

        for source, c in counts.items():
            pairs = [(sum(abs(share(c, t) - share(o, t)) for t in kept), other) for other, o in counts.items() if other != source]
            above = [(share(c, t) - share(whole, t), t) for t in kept if c[t] and share(c, t) > share(whole, t)]
            for part, found in (("pair", pairs), ("term", sorted(above, key=lambda x: (-x[0], x[1].encode()))[:top])):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(found)}
    return out


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("Term", "été", "x", "longer", "Straße") for b in "abcdefghijklmnop"]
    rows = [
        (" ".join(rng.choice(words[i % 5 :: 1 + i % 3]) + rng.choice(("", ",", "1", "_")) for _ in range(rng.randrange(40))),
         rng.choice(("en", "de", None, "")), rng.choice(("web", "books", "é", None, "news")))
        for i in range(400)
    ]
    return rows + [(None, "en", "silent"), ("one two three", "fr", "only"), ("12 34", "fr", "other")] + rows[:20]


# Digests of a few bits make many terms share one.
@pytest.mark.parametrize(("bits", "block"), [(64, 1000), (64, 7), (5, 1000)])
def test_equals_a_plain_count(spark, corpus, bits, block):
    docs = spark.createDataFrame(corpus, "text string, lang string, source string").selectExpr("*", "1 as n", "'x' as `group`")
    found = source_divergence(docs, min_docs=12, top=9, bits=bits, block=block)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(corpus, 12, 9))


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
