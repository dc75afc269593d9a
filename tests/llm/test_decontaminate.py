"""Contaminated words and items against a search of every window."""

from __future__ import annotations

import random
import re
import tracemalloc
from hashlib import sha256

import numpy as np

from stockroom.llm.decontaminate import Suspect, find_contamination
from stockroom.llm.wordhash import ALPHANUMERIC, hash_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def expected(text: str | None, items: dict) -> tuple:
    doc, hit, found = words(text), set(), []
    for name, item in items.items():
        item = words(item)
        n = min(10, len(item))
        windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
        at = [i for i in range(len(doc) - n + 1) if tuple(doc[i : i + n]) in windows] if n else []
        if at:
            found.append(str(name))
            hit.update(j for i in at for j in range(i, i + n))
    return len(doc), len(hit), len(found), sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_equals_search_of_all_windows(spark):
    r = random.Random(9)
    def some(n):
        return [r.choice("ab cd ef gh é1".split()) if r.random() < 0.2 else "w" + str(r.randint(0, 400)) for _ in range(n)]
    items = {i: " ".join(some(r.choice([1, 3, 9, 10, 11, 40]))) for i in range(40)} | {90: None, 91: "", 92: "a a a a a a a a a a a a", 93: "b b"}
    texts = [None, "", "a " * 30, "A-a," * 12, "b B b"]
    for _ in range(80):
        item = words(items[r.randrange(40)])
        a, b = sorted(r.randint(0, len(item)) for _ in range(2))
        texts.append(", ".join(some(r.randint(0, 50)) + (item if r.random() < 0.5 else item[a:b]) + some(r.randint(0, 50))).upper())
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, items int").repartition(3)
    tests = spark.createDataFrame([*items.items()], "item_id long, text string")
    got = find_contamination(docs, tests).collect()
    assert len(got) == len(texts)
    for row in got:
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == expected(texts[row.doc_id], items), texts[row.doc_id]
    assert find_contamination(docs.limit(0), tests).count() == 0
    assert not any(r.contaminated for r in find_contamination(docs, tests.limit(0)).collect())


def test_memory_grows_with_the_lengths_not_their_product():
    document, item = (hash_words([b"again " * n], ALPHANUMERIC).hashes for n in (200_000, 2_000))
    tracemalloc.start()
    suspect = Suspect(document)
    assert suspect.extend(item) and suspect.hit.all()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    assert not Suspect(document).extend(np.arange(50, dtype=np.uint64))


def test_repeated_rows_missing_ids_and_a_very_long_text(spark):
    leak = " ".join(f"w{i}" for i in range(12))
    long = "x y z " * 300_000 + leak
    rows = [(1, leak), (1, leak), (None, "so " + leak), (None, None), (2, long)]
    found = find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([("q", leak)], "item_id string, text string"))
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r.n_items) for r in found.collect()) == [
        (0, 0, 0, 0), (0, 13, 12, 1), (1, 12, 12, 1), (1, 12, 12, 1), (2, 900_012, 12, 1)]
