"""Exact groups against a dictionary, and the deletable index against a recount."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter
from hashlib import sha256

from stockroom.llm.cuckoo import CuckooFilter
from stockroom.llm.exact_dedup import DigestShard, exact_groups, text_digests, update_index


def test_groups(spark):
    r = random.Random(4)
    texts = [None, "", " ", "\n\t", "a b", "a\n b", " a b", "a b", "x" * 50_000] + ["".join(r.choice("a b\n") for _ in range(4)) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, digest int").repartition(4)
    plain = [re.sub("[ \t-\r]+", " ", t or "") for t in texts]
    rows = exact_groups(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = plain[row.doc_id]
        assert (row.keep_id, row.group_size) == (plain.index(text), plain.count(text))
        assert row.kept == (row.doc_id == row.keep_id) and row.text_sha256 == sha256(text.encode()).hexdigest()
    assert exact_groups(docs.limit(0)).count() == 0


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (2, "a"), (2, "a"), (None, "b")], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_groups(docs).collect())
    assert rows == [(0, 0, 1, True), (0, 2, 3, False), (2, 2, 3, True), (2, 2, 3, True)]


def test_index_after_deletion(spark):
    docs = spark.createDataFrame([(i, f"t{i % 7}") for i in range(40)], "doc_id long, text string")
    gone = docs.filter("doc_id % 7 = 3 or doc_id < 5")
    index = update_index(update_index(None, text_digests(docs)), removed=text_digests(gone))
    left = Counter(f"t{i % 7}" for i in range(40) if i % 7 != 3 and i >= 5)
    assert {bytes(r.digest): r.refs for r in index.collect()} == {sha256(t.encode()).digest(): n for t, n in left.items()}


def test_shard_grows_and_shrinks():
    shard = DigestShard(capacity=4)
    digests = [sha256(str(i).encode()).digest() for i in range(5000)]
    for i, d in enumerate(digests):
        shard.insert(d, i)
    for d in digests[::2]:
        shard.delete(d)
    assert all(shard.find(d) is None for d in digests[::2]) and all(shard.find(d) for d in digests[1::2])


def test_shard_equals_a_dictionary_after_random_changes():
    r, shard, plain = random.Random(7), DigestShard(capacity=4), {}
    digests = [sha256(str(i).encode()).digest() for i in range(300)]
    for _ in range(20_000):
        d, n = r.choice(digests), r.randint(1, 3)
        if r.random() < 0.45:
            doc_id = r.choice([None, r.randrange(-50, 50)])
            old = plain.get(d, (None, 0))
            plain[d] = min((x for x in (old[0], doc_id) if x is not None), default=None), old[1] + n
            shard.insert(d, doc_id, n)
        else:
            shard.delete(d, n)
            if d in plain and plain[d][1] > n:
                plain[d] = plain[d][0], plain[d][1] - n
            else:
                plain.pop(d, None)
    assert {d: (i, n) for d, i, n in shard.entries()} == plain
    assert all(shard.find(d) == plain.get(d) for d in digests)


def test_a_digest_takes_under_100_bytes():
    tracemalloc.start()
    shard = DigestShard()
    for i in range(100_000):
        shard.insert(sha256(str(i).encode()).digest(), i)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 100 * 100_000


def test_filter_keeps_every_live_key():
    keys = [i * 0x9E3779B97F4A7C15 % 2**64 for i in range(3000)]
    table = CuckooFilter.holding(keys, 10)
    for key in keys[:1500]:
        table.remove(key)
    assert all(key in table for key in keys[1500:])
    assert sum(key in table for key in keys[:1500]) < 10
