"""Corpus-wide line deduplication that stays reversible.

A line's key is the line without ASCII white space at its ends and with A-Z lower-cased.
The line index holds, per key, the exact number of documents that contain it.  Keys are
dealt to shards by digest; each shard keeps exact reference counts and, in front of
them, a cuckoo filter of the keys in use, so documents can be added and deleted at any
time.  Lines whose key enough documents share are dropped everywhere.

Counts are combined inside each input partition before the shuffle, so a line found in
every document reaches its shard as one row per task.

Odd rows: a null or empty text is one empty line, which is never dropped.  Rows are
documents: a repeated ``doc_id`` counts again and is cleaned again.  Rows without a
``doc_id`` count as documents too.  Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.arrow import map_batches, map_stream, utf8
from stockroom.llm.cuckoo import CuckooFilter, FilterFull
from stockroom.session import checkpointed

SPACE = b" \t\n\r\x0b\x0c"
COMBINED = 500_000  # keys that a task combines before it passes them on
REFS_SCHEMA = "line_key binary, refs long"


def line_key(line: bytes) -> bytes:
    """A 16-byte digest of the line's key; empty for a blank line."""
    core = line.strip(SPACE).lower()
    return blake2b(core, digest_size=16).digest() if core else b""


def _refs(counts: dict[bytes, int]) -> dict:
    return {"line_key": list(counts), "refs": list(counts.values())}


def _count_keys(batches) -> Iterator[dict]:
    held: Counter[bytes] = Counter()
    for batch in batches:
        for text in utf8(batch["text"]):
            held.update({line_key(x) for x in text.split(b"\n")} - {b""})
            if len(held) >= COMBINED:
                yield _refs(held)
                held = Counter()
    yield _refs(held)


class LineShard:
    """Exact reference counts of one shard's keys behind a cuckoo filter."""

    def __init__(self, capacity: int = 4096):
        self.capacity = capacity
        self.filter = CuckooFilter(capacity)
        self.refs: dict[bytes, int] = {}

    @staticmethod
    def short(key: bytes) -> int:
        return int.from_bytes(key[:8], "little")

    def __contains__(self, key: bytes) -> bool:
        return self.short(key) in self.filter and key in self.refs

    def change(self, key: bytes, refs: int) -> None:
        """Add or take away references; a key without any leaves filter and table."""
        if key in self:
            self.refs[key] += refs
            if self.refs[key] <= 0:
                del self.refs[key]
                self.filter.remove(self.short(key))
        elif refs > 0:
            try:
                self.filter.add(self.short(key))
            except FilterFull:
                self.capacity *= 2
                self.filter = CuckooFilter.holding(map(self.short, [*self.refs, key]), self.capacity)
            self.refs[key] = refs


def _index_shard(batches) -> Iterator[dict]:
    shard = LineShard()
    for batch in batches:
        for key, refs in zip(batch["line_key"].to_pylist(), batch["refs"].to_pylist(), strict=True):
            shard.change(key, refs)
    yield _refs(shard.refs)


def update_line_index(index: DataFrame | None, added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Reference counts ``(line_key, refs)`` after adding and then deleting whole documents."""
    parts = [] if index is None else [index.select("line_key", "refs", F.lit(0).alias("step"))]
    for step, (docs, sign) in enumerate(((added, 1), (removed, -1)), 1):
        if docs is not None:
            counted = map_stream(docs.select("text"), _count_keys, REFS_SCHEMA)
            parts.append(counted.select("line_key", (F.col("refs") * sign).alias("refs"), F.lit(step).alias("step")))
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionByName(part)
    dealt = changes.repartition("line_key")
    if len(parts) > 1:
        dealt = dealt.sortWithinPartitions("step")
    return map_stream(dealt.drop("step"), _index_shard, REFS_SCHEMA)


def _row_keys(batch) -> dict:
    rows, keys = [], []
    for row, text in zip(batch["row_id"].to_pylist(), utf8(batch["text"]), strict=True):
        found = {line_key(x) for x in text.split(b"\n")} - {b""}
        rows += [row] * len(found)
        keys += found
    return {"row_id": rows, "line_key": keys}


def _drop(text: bytes, dropped: set[bytes]) -> tuple[bytes, int, int]:
    lines = text.split(b"\n")
    kept = [x for x in lines if line_key(x) not in dropped] if dropped else lines
    return b"\n".join(kept), len(lines), len(lines) - len(kept)


def drop_common_lines(docs: DataFrame, min_docs: int = 10, index: DataFrame | None = None) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped, kept_sha256`` without the lines that ``min_docs`` documents share.

    ``index`` is a line index of the corpus; without one it is built from ``docs``.
    """
    common = (index or update_line_index(None, docs)).filter(F.col("refs") >= min_docs).select("line_key")
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_id"))
    hits = map_batches(rows.select("row_id", "text"), _row_keys, "row_id long, line_key binary").join(checkpointed(common), "line_key")
    dropped = hits.groupBy("row_id").agg(F.collect_set("line_key").alias("dropped"))

    def work(batch):
        texts, n_lines, n_dropped = [], [], []
        for text, keys in zip(utf8(batch["text"]), batch["dropped"].to_pylist(), strict=True):
            kept, n, gone = _drop(text, set(keys or ()))
            texts.append(kept)
            n_lines.append(n)
            n_dropped.append(gone)
        return {"doc_id": batch["doc_id"], "text": [t.decode() for t in texts], "n_lines": n_lines, "n_dropped": n_dropped,
                "kept_sha256": [sha256(t).hexdigest() for t in texts]}

    return map_batches(
        rows.join(dropped, "row_id", "left").select("doc_id", "text", "dropped"),
        work,
        "doc_id long, text string, n_lines long, n_dropped long, kept_sha256 string",
    )
