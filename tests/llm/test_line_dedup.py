"""Line removal against a plain recount."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

from stockroom.llm.line_dedup import drop_common_lines, update_line_index

SPACE = " \t\n\r\x0b\x0c"
LOWER = {c: c + 32 for c in range(65, 91)}


def key(line: str) -> str:
    return line.strip(SPACE).translate(LOWER)


def corpus() -> list[str | None]:
    r = random.Random(6)
    lines = ["", " ", "Home", " home\t", "HOME", "É", "é", "a b", "rare", " ", "x" * 9000]
    return [None, "", "\n", *("\n".join(r.choice(lines) for _ in range(r.randint(1, 6))) for _ in range(60))]


def test_equals_recount(spark):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, line_key int").repartition(4)
    seen = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    for row in drop_common_lines(docs, min_docs=15).collect():
        lines = (texts[row.doc_id] or "").split("\n")
        kept = [x for x in lines if not key(x) or seen[key(x)] < 15]
        assert (row.n_lines, row.n_dropped, row.text) == (len(lines), len(lines) - len(kept), "\n".join(kept))
        assert row.kept_sha256 == sha256(row.text.encode()).hexdigest()
    assert drop_common_lines(docs.limit(0)).count() == 0


def test_deletion_restores_the_index(spark):
    texts = [(i, t) for i, t in enumerate(corpus())]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    first, later = docs.filter("doc_id < 30"), docs.filter("doc_id >= 30")
    before = update_line_index(None, first)
    after = update_line_index(update_line_index(before, later), removed=later)
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, before.collect()))
