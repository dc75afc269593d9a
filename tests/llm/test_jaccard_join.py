"""Exact Jaccard links against a comparison of every two documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from stockroom.llm.jaccard_join import jaccard_links, overlaps, set_sizes, sharing_sets, spanning_forest


def word_set(text: str | None) -> frozenset:
    words = [w.decode() for w in (text or "").encode().lower().split()]  # A-Z and ASCII white space only
    return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def brute_force(rows: list[tuple], percent: int = 85) -> dict:
    """The smallest id that links lead to, by comparing all pairs."""
    sets = [(i, word_set(t)) for i, t in rows if i is not None]
    low = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for i, x in sets:
            for j, y in sets:
                if low[j] < low[i] and x and 100 * len(x & y) >= percent * len(x | y):
                    low[i], changed = low[j], True
    return low


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(5)

    def prose(n: int) -> list[str]:
        return [f"w{int(rng.paretovariate(0.7)) % 3000}" for _ in range(n)]

    passage, rows = prose(60), []
    for size in (3, 4, 5, 12, 40, 150, 400):
        for _ in range(4):
            base = prose(size)
            rows.append(" ".join(base))
            for edits in (0, 1, 2, 4, 8):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
                rows.append(" ".join(copy))
    rows += [" ".join(prose(20) + passage + prose(rng.randrange(9))) for _ in range(30)]  # share most words, not enough
    rows += [None, "", " \t\n", "One two", "one\x0btwo", "ONE TWO three", "é É é É é"]
    rng.shuffle(rows)
    return list(enumerate(rows))


def result(df) -> dict:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


@pytest.mark.parametrize("sizes", [{}, {"fragment": 500, "tile": 9000}])
def test_links_equal_those_of_all_pairs(spark, corpus, sizes):
    found = result(jaccard_links(spark.createDataFrame(corpus, "doc_id long, text string"), **sizes))
    low = brute_force(corpus)
    assert found == {i: (len(word_set(t)), low[i]) for i, t in corpus}
    assert len(set(low.values())) < len(low) - 30


def test_ids_are_not_gathered_in_one_place(spark, monkeypatch):
    def refuse(_):
        raise AssertionError("a table that grows with the corpus is sent whole to every task")

    monkeypatch.setattr("pyspark.sql.functions.broadcast", refuse)
    rows = [(1, "a b c d e f"), (2, "a b c d  e f"), (3, "x")]
    assert result(jaccard_links(spark.createDataFrame(rows, "doc_id long, text string"))) == {1: (3, 1), 2: (3, 1), 3: (1, 3)}


def test_equal_sets_share_nothing_with_themselves(spark):
    # Copies in several partitions are one set, so no set here is like another.
    docs = spark.createDataFrame([(i, "a b c d e f") for i in range(40)] + [(40, "u v w x y z")], "doc_id long, text string").repartition(8)
    sized = set_sizes(docs)
    nodes = sized.groupBy("node").agg({"doc_id": "min", "n_shingles": "min"}).toDF("node", "doc_id", "n_shingles")
    assert sharing_sets(docs, sized, nodes, 85).count() == 0


def test_missing_and_repeated_ids_and_other_columns(spark):
    text = "a b c d e f g h"
    rows = [(5, text, 1), (5, "x y z", 2), (7, "x y z", 3), (9, text, 4), (None, text, 5), (11, None, 6)]
    found = jaccard_links(spark.createDataFrame(rows, "doc_id long, text string, node long"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(5, 5, 5), (5, 1, 5), (7, 1, 5), (9, 5, 5), (None, 5, None), (11, 0, 11)], key=str)


def test_no_documents(spark):
    assert jaccard_links(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_very_long_text(spark):
    words = [f"w{i % 50021}" for i in range(300_000)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:290_000])), (3, "w1 w2 w3 w4")]
    found = result(jaccard_links(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found == {1: (50021, 1), 2: (50021, 1), 3: (1, 3)}


def test_overlaps_and_forest():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 9000, rng.integers(0, 6000)).astype(np.uint64)) for _ in range(12)]
    assert overlaps(sets).tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    linked = np.zeros((5, 5), bool)
    for i, j in ((0, 3), (3, 4), (0, 4), (1, 2)):
        linked[i, j] = linked[j, i] = True
    assert sorted(spanning_forest(linked)) == [(0, 3), (0, 4), (1, 2)]
