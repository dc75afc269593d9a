"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stockroom.llm import components as graph
from stockroom.llm.components import components
from stockroom.llm.near_dedup import distance, forest, miss_rate, near_duplicates, signature, signature_length

LOWER = {c: c + 32 for c in range(65, 91)}


def shingles(text: str | None) -> set:
    words = (text or "").translate(LOWER).replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts: dict[int, str | None], percent: int = 85) -> dict[int, int]:
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    for i in texts:
        for j in texts:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= percent * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def corpus() -> dict[int, str | None]:
    r = random.Random(5)
    def words(n):
        return ["".join(r.choice("aBcdé") for _ in range(4)) for _ in range(n)]
    texts: list[str | None] = [None, "", " \n", "one two", "One  two", "one two three"]
    for _ in range(12):
        base = words(r.randint(60, 300))
        for _ in range(r.randint(1, 12)):
            copy = list(base)
            for _ in range(r.randint(0, max(1, len(base) // 50))):
                copy[r.randrange(len(copy))] = "new" + str(r.random())
            texts.append(" ".join(copy))
    texts += texts[-5:]
    r.shuffle(texts)
    return dict(enumerate(texts, 10))


@pytest.mark.parametrize("tiles", [(4000, 2_000_000), (3, 4000)])
def test_equals_brute_force(spark, tiles):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, node int").repartition(3)
    rows = near_duplicates(docs, *tiles).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: r.component_id for r in rows} == brute_force(texts)
    assert all(r.n_shingles == len(shingles(texts[r.doc_id])) and r.kept == (r.doc_id == r.component_id) for r in rows)


def test_lower_similarity(spark):
    words = [f"w{i}" for i in range(104)]  # 100 runs of five words
    texts = {1: " ".join(words), 2: " ".join(words[:-18]), 3: " ".join(words[:-22])}  # 0.82 and 0.78 of the first
    texts |= {i + 10: t for i, t in corpus().items()}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs.filter("doc_id <> 3"), similarity=80).collect()}
    assert found == brute_force({i: t for i, t in texts.items() if i != 3}, 80) and found[2] == 1
    assert {r.component_id for r in near_duplicates(docs.filter("doc_id in (1, 3)"), similarity=80).collect()} == {1, 3}
    with pytest.raises(ValueError):
        near_duplicates(docs, similarity=20)


@pytest.mark.parametrize(("percent", "own"), [(85, 15), (80, 20)])
def test_pairs_just_similar_enough_are_found(percent, own):
    r = np.random.default_rng(1)
    values = signature_length(percent)
    apart = []
    for _ in range(8000):
        union = r.integers(0, 2**64, 100, np.uint64)
        apart.append((signature(union, values) != signature(union[own:], values)).sum())
    assert max(apart) <= distance(values) and miss_rate(values, percent) < 1e-6
    assert np.mean(apart) / values == pytest.approx(own / 100, rel=0.05)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "a b c"), (3, "x y z"), (5, "x y z")], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert rows == [(0, None, True), (0, None, True), (3, 3, True), (3, 3, True), (5, 3, False)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 90), (90, 95), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 61)} | {95: 90, 100: 90}


def test_stars_need_no_further_round(spark, monkeypatch):
    written, write = [], graph.checkpointed
    monkeypatch.setattr(graph, "checkpointed", lambda df: written.append(df) or write(df))
    edges = [(1, i) for i in range(2, 9)] + [(20, 30), (20, 25)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 9)} | {30: 20, 25: 20}
    assert len(written) == 2


def test_forest_links_all_to_the_first():
    chain = forest(5, lambda i, rest: abs(rest - i) == 1)
    assert sorted(chain) == [(0, 1), (0, 2), (0, 3), (0, 4)]
