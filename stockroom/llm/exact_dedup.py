"""Exact document deduplication over a sharded, deletable index of text digests.

Texts are equal when they are identical after each run of ASCII white space becomes
one space.  The index is a table of live digests ``(digest, keep_id, refs)``.  Changes
are combined per digest inside each input partition, so a text that a third of the
corpus shares reaches its shard as a handful of rows, and then dealt to shards by
digest.  A shard answers most look-ups from a cuckoo filter; filter hits are verified
against the stored digests, and a full filter is rebuilt larger from them.

Odd rows: null text is the empty text, and all empty texts are equal.  Rows without a
``doc_id`` count in their group and stay only where no row of the group has one.  Rows
repeating a ``doc_id`` with the same text are one document stored twice: all are marked
alike.  Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.arrow import map_batches, map_stream, utf8
from stockroom.llm.cuckoo import CuckooFilter, FilterFull
from stockroom.session import checkpointed

SPACE = b" \t\n\r\x0b\x0c"
INDEX_SCHEMA = "digest binary, keep_id long, refs long"
SIZE = 32  # bytes of a digest
COMBINED = 500_000  # digests that a task combines before it passes them on
RETURNED = 50_000  # rows that a shard hands over at a time


def squeeze(text: bytes) -> bytes:
    """Replace each run of ASCII white space by one space."""
    words = text.split()
    if not words:
        return b" " if text else b""
    lead = b" " if text[0] in SPACE else b""
    return lead + b" ".join(words) + (b" " if text[-1] in SPACE else b"")


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of each normalised text."""
    def work(batch):
        return {"doc_id": batch["doc_id"], "digest": [sha256(squeeze(t)).digest() for t in utf8(batch["text"])]}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, digest binary")


def smaller(a: int | None, b: int | None) -> int | None:
    """The smaller id; a missing one loses."""
    return b if a is None else a if b is None else min(a, b)


class DigestShard:
    """Live digests of one shard: a cuckoo filter in front of exact buckets.

    Digests, ids and counts lie in flat arrays, under 100 bytes for each digest.  A bucket is
    a chain of places in them; freed places are used again.
    """

    def __init__(self, capacity: int = 1024):
        self.filter = CuckooFilter(capacity)
        self.capacity = capacity
        self.digests = bytearray()
        self.ids, self.refs, self.after = array("q"), array("q"), array("q")
        self.named = bytearray()  # whether the digest has an id
        self.free = array("q")
        self.heads = array("q", [-1]) * capacity

    @staticmethod
    def key(digest: bytes) -> int:
        return int.from_bytes(digest[:8], "little")

    def digest(self, at: int) -> bytes:
        return bytes(self.digests[at * SIZE : at * SIZE + SIZE])

    def live(self) -> Iterator[int]:
        return (at for at, refs in enumerate(self.refs) if refs > 0)

    def _place(self, digest: bytes) -> int:
        """Where the digest lies, or -1; a filter hit is verified against the bucket."""
        key = self.key(digest)
        if key not in self.filter:
            return -1
        at = self.heads[key % self.capacity]
        while at >= 0 and self.digests[at * SIZE : at * SIZE + SIZE] != digest:
            at = self.after[at]
        return at

    def _entry(self, at: int) -> tuple[int | None, int]:
        return self.ids[at] if self.named[at] else None, self.refs[at]

    def find(self, digest: bytes) -> tuple[int | None, int] | None:
        """The ``keep_id`` and number of copies of a live digest."""
        at = self._place(digest)
        return self._entry(at) if at >= 0 else None

    def _set_id(self, at: int, doc_id: int | None) -> None:
        self.named[at], self.ids[at] = doc_id is not None, doc_id or 0

    def _link(self, at: int, key: int) -> None:
        bucket = key % self.capacity
        self.after[at], self.heads[bucket] = self.heads[bucket], at

    def _grow(self, key: int) -> None:
        """Rebuild filter and buckets larger from the stored digests; ``key`` is about to join them."""
        self.capacity *= 2
        self.filter = CuckooFilter.holding(chain((self.key(self.digest(at)) for at in self.live()), [key]), self.capacity)
        self.heads = array("q", [-1]) * self.capacity
        for at in self.live():
            self._link(at, self.key(self.digest(at)))

    def insert(self, digest: bytes, doc_id: int | None, refs: int = 1) -> None:
        at = self._place(digest)
        if at >= 0:
            self._set_id(at, smaller(self._entry(at)[0], doc_id))
            self.refs[at] += refs
            return
        key = self.key(digest)
        try:
            self.filter.add(key)
        except FilterFull:
            self._grow(key)
        if self.free:
            at = self.free.pop()
            self.digests[at * SIZE : at * SIZE + SIZE] = digest
        else:
            at = len(self.refs)
            self.digests += digest
            self.named.append(0)
            for column in (self.ids, self.refs, self.after):
                column.append(0)
        self._set_id(at, doc_id)
        self.refs[at] = refs
        self._link(at, key)

    def delete(self, digest: bytes, refs: int = 1) -> None:
        """Take away copies; with the last one the digest leaves filter and bucket.  Unknown digests are ignored."""
        at = self._place(digest)
        if at < 0:
            return
        self.refs[at] -= refs
        if self.refs[at] > 0:
            return
        key = self.key(digest)
        self.filter.remove(key)
        bucket = key % self.capacity
        if self.heads[bucket] == at:
            self.heads[bucket] = self.after[at]
        else:
            before = self.heads[bucket]
            while self.after[before] != at:
                before = self.after[before]
            self.after[before] = self.after[at]
        self.refs[at] = 0
        self.free.append(at)

    def entries(self) -> Iterator[tuple[bytes, int | None, int]]:
        return ((self.digest(at), *self._entry(at)) for at in self.live())


def _rows(entries) -> dict:
    entries = list(entries)
    return dict(zip(("digest", "keep_id", "refs"), zip(*entries, strict=True), strict=True)) if entries else {
        "digest": [], "keep_id": [], "refs": []}


def _combine(batches) -> Iterator[dict]:
    """One row per digest for every ``COMBINED`` digests of a partition."""
    held: dict[bytes, list] = {}
    for batch in batches:
        for doc_id, digest in zip(batch["doc_id"].to_pylist(), batch["digest"].to_pylist(), strict=True):
            entry = held.setdefault(digest, [None, 0])
            entry[0], entry[1] = smaller(entry[0], doc_id), entry[1] + 1
        if len(held) >= COMBINED:
            yield _rows((d, *e) for d, e in held.items())
            held = {}
    yield _rows((d, *e) for d, e in held.items())


def _index_shard(batches) -> Iterator[dict]:
    shard = DigestShard()
    for batch in batches:
        for digest, keep_id, refs in zip(*(batch[c].to_pylist() for c in ("digest", "keep_id", "refs")), strict=True):
            if refs > 0:
                shard.insert(digest, keep_id, refs)
            else:
                shard.delete(digest, -refs)
    entries = shard.entries()
    while rows := list(islice(entries, RETURNED)):
        yield _rows(rows)


def update_index(index: DataFrame | None, added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """The index after adding and then removing documents, given as ``text_digests`` frames.

    A group keeps its ``keep_id`` until its last copy is removed.
    """
    parts = [] if index is None else [index.select("digest", "keep_id", "refs", F.lit(0).alias("step"))]
    for step, (frame, sign) in enumerate(((added, 1), (removed, -1)), 1):
        if frame is not None:
            combined = map_stream(frame, _combine, INDEX_SCHEMA)
            parts.append(combined.select("digest", "keep_id", (F.col("refs") * sign).alias("refs"), F.lit(step).alias("step")))
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionByName(part)
    dealt = changes.repartition("digest")
    if len(parts) > 1:
        dealt = dealt.sortWithinPartitions("step")
    return map_stream(dealt.drop("step"), _index_shard, INDEX_SCHEMA)


def exact_groups(docs: DataFrame) -> DataFrame:
    """Every row with its group: the smallest ``doc_id`` of equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    digests = checkpointed(text_digests(docs))
    index = update_index(None, digests)
    return digests.join(index, "digest").select(
        "doc_id",
        "keep_id",
        F.col("refs").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
