"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document's set holds its distinct runs of five words.  Its signature is a row of 16-bit
MinHash values, cut into parts of ``PART``.  Two signatures that differ in fewer than two
values a part on average differ in at most one value of some part, by the pigeonhole
principle.  Every part is therefore indexed once for each value that may be wrong, left
out of the key, and all pairs within that distance meet under some key.

Thousands of near copies may share a key, so neither step writes out pairs.  Documents
with equal sets are represented by one.  Rows that share a key are reduced to a spanning
forest of the pairs within the distance.  The forests' components are then compared on
the full sets, again leaving a spanning forest, here of the confirmed links.  Large groups
are split into tiles (see ``groups``), so tasks stay bounded and no link is lost.

The signature is a sample of the set, so a similar pair may be further apart than the
distance.  The lower the similarity asked for, the more parts a signature has: as many as
keep that chance under ``MISSED`` for a pair exactly at it, and closer pairs are missed
ever more rarely.

Odd rows: texts without words have an empty set and are linked with nothing.  Rows with
the same ``doc_id`` are one document.  Rows without a ``doc_id`` are linked with nothing,
stay, and have no component.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.arrow import map_batches, map_stream, utf8
from stockroom.llm.components import components
from stockroom.llm.groups import by_tile, group_slices, tiled, whole_groups
from stockroom.llm.prefilter import split_by_match
from stockroom.llm.wordhash import NOT_SPACE, mix, ngram_hashes, word_blocks
from stockroom.session import checkpointed

SHINGLE = 5
PART = 4
MISSED = 1e-6  # chance that the signatures of a pair just similar enough are too far apart, at most
SIMILARITY = 85  # per cent
LEAST = 60  # per cent; signatures for less would be very long
KEY_TILE = 4000  # signatures under one key that are compared together
SET_TILE = 2_000_000  # shingles compared together; each document counts for DOCUMENT more
DOCUMENT = 1000


def distance(values: int) -> int:
    """How many of a signature's ``values`` may differ."""
    return 2 * (values // PART) - 1


def miss_rate(values: int, percent: int) -> float:
    """The chance that signatures of two sets of that similarity differ in more values than they may."""
    same = percent / 100
    return sum(comb(values, k) * (1 - same) ** k * same ** (values - k) for k in range(distance(values) + 1, values + 1))


def signature_length(percent: int) -> int:
    """The fewest values that find pairs of that similarity reliably."""
    if not LEAST <= percent <= 100:
        raise ValueError(f"the similarity is {percent} per cent; it must be from {LEAST} to 100")
    values = PART
    while miss_rate(values, percent) > MISSED:
        values += PART
    return values


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct word runs."""
    for words in word_blocks(texts, NOT_SPACE):
        grams = ngram_hashes(words.hashes, SHINGLE)
        for first, last in zip(words.first[:-1], words.first[1:], strict=True):
            n = last - first
            if n >= SHINGLE:
                yield np.unique(grams[first : last - SHINGLE + 1])
            else:
                yield ngram_hashes(words.hashes[first:last], n) if n else np.zeros(0, np.uint64)


def signature(shingles: np.ndarray, values: int) -> np.ndarray:
    """16 bits of each of ``values`` MinHash values."""
    factors = mix(np.arange(1, values + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)
    low = np.full(values, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        low = np.minimum(low, (shingles[start : start + 4096] * factors[:, None]).min(1))
    return (mix(low) >> np.uint64(48)).astype(np.uint16)


def signatures(docs: DataFrame, values: int) -> DataFrame:
    """``doc_id, n_shingles, digest, signature``: equal sets have equal digests."""
    def work(batch):
        sets = [*shingle_sets(utf8(batch["text"]))]
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(s) for s in sets],
            "digest": [blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
            "signature": [signature(s, values).tobytes() for s in sets],
        }

    return map_batches(docs.select("doc_id", "text"), work, "doc_id long, n_shingles long, digest binary, signature binary")


def part_keys(nodes: DataFrame) -> DataFrame:
    """``key, node``: each part of each signature, once for every value left out."""
    def work(batch):
        parts = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(batch.num_rows, -1, PART).astype(np.uint64)
        size = parts[0].size
        values = mix(parts + np.arange(1, size + 1, dtype=np.uint64).reshape(-1, PART) * np.uint64(1 << 16))
        keys = mix(values.sum(2, keepdims=True) - values + np.arange(PART, dtype=np.uint64))
        return {"key": keys.reshape(-1).view(np.int64), "node": np.repeat(batch["node"].to_numpy(), size)}

    return map_batches(nodes.select("node", "signature"), work, "key long, node long")


def forest(size: int, linked) -> Iterator[tuple[int, int]]:
    """Pairs of the first member of each component of ``size`` members with its others; ``linked(i, rest)`` marks which of ``rest`` are linked with i."""
    rest = np.arange(size)
    while len(rest) > 1:
        first, rest = int(rest[0]), rest[1:]
        queue = [first]
        while queue and len(rest):
            i = queue.pop()
            found = linked(i, rest)
            new = rest[found].tolist()
            yield from ((first, j) for j in new)
            queue += new
            rest = rest[~found]


def _near_signatures(batches) -> Iterator[dict]:
    for table in whole_groups(batches):
        nodes = table["node"].to_numpy()
        values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(len(nodes), -1)
        most = distance(values.shape[1])
        edges: set[tuple[int, int]] = set()
        for first, last in group_slices(table):
            # In order of the nodes, so that those that meet under many keys get the same edges.
            order = first + np.argsort(nodes[first:last])
            group = values[order]
            pairs = forest(last - first, lambda i, rest, g=group: (g[rest] != g[i]).sum(1) <= most)
            edges.update((int(nodes[order[i]]), int(nodes[order[j]])) for i, j in pairs)
        yield {"a": [a for a, _ in edges], "b": [b for _, b in edges]}


def near_signatures(nodes: DataFrame, tile: int = KEY_TILE) -> DataFrame:
    """Edges ``a, b`` that connect all nodes whose signatures are within the distance."""
    counts = part_keys(nodes).groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    members = part_keys(nodes).join(counts, "key").join(nodes.select("node", "signature"), "node")
    tiles = tiled(members, "key", "node", "n", tile).select("tile", "node", "signature")
    return map_stream(by_tile(tiles), _near_signatures, "a long, b long").distinct()


def similar_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the pairs whose sets are similar enough."""
    sizes = np.array([len(s) for s in sets])
    values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    marked = np.zeros(len(values), bool)

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        # Sets of too different a size need no look.
        small, large = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
        out = 100 * small >= percent * large
        near = rest[out]
        if len(near):
            own = numbers[starts[i] : starts[i + 1]]
            marked[own] = True
            ends = np.cumsum(sizes[near])
            at = np.arange(ends[-1]) + np.repeat(starts[near] - ends + sizes[near], sizes[near])
            common = np.add.reduceat(marked[numbers[at]].astype(np.int64), ends - sizes[near])
            marked[own] = False
            out[out] = 100 * common >= percent * (sizes[near] + sizes[i] - common)
        return out

    return forest(len(sets), linked)


def _similar_documents(batches, percent: int) -> Iterator[dict]:
    for table in whole_groups(batches, rows=256):
        nodes, texts = table["node"].to_numpy(), table["text"].to_pylist()
        sets = [*shingle_sets([t.encode() for t in texts])]
        edges = [(nodes[first + i], nodes[first + j]) for first, last in group_slices(table) for i, j in similar_sets(sets[first:last], percent)]
        yield {"a": [a for a, _ in edges], "b": [b for _, b in edges]}


def similar_documents(docs: DataFrame, nodes: DataFrame, groups: DataFrame, percent: int, tile: int = SET_TILE) -> DataFrame:
    """Edges ``a, b`` that connect all documents of a group (``node, component``) whose full sets are similar."""
    roots = groups.select(F.col("component").alias("node"), "component").distinct()
    members = groups.unionByName(roots).join(nodes.select("node", "n_shingles"), "node")
    weights = members.groupBy("component").agg(F.sum(F.col("n_shingles") + DOCUMENT).alias("weight"))
    # Most documents are in no group, and their texts stay where they are.
    grouped, _ = split_by_match(docs.filter("text is not null").select(F.col("doc_id").alias("node"), "text"), "node", groups.unionByName(roots))
    texts = grouped.join(members.join(weights, "component"), "node")
    tiles = tiled(texts, "component", "node", "weight", tile).select("tile", "node", "text")
    return map_stream(by_tile(tiles), lambda batches: _similar_documents(batches, percent), "a long, b long")


def near_duplicates(docs: DataFrame, key_tile: int = KEY_TILE, set_tile: int = SET_TILE, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: the smallest id of each group of linked documents stays.

    Documents are linked whose sets have ``similarity`` per cent of their union in common, or more.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = checkpointed(signatures(docs, signature_length(similarity)))
    # One document stands for all with the same set.
    sets = signed.filter("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    nodes = checkpointed(sets)
    groups = components(near_signatures(nodes, key_tile))
    # Rows that share an id, whatever their texts, are one document.
    same = signed.select("doc_id", "digest").join(nodes.select("digest", "node"), "digest").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    links = similar_documents(docs, nodes, groups, similarity, set_tile).unionByName(same.filter("a <> b"))
    linked = components(links)
    return (
        signed.select(F.col("doc_id").alias("node"), "n_shingles")
        .join(linked, "node", "left")
        .select(
            F.col("node").alias("doc_id"),
            "n_shingles",
            F.coalesce("component", "node").alias("component_id"),
            F.coalesce(F.coalesce("component", "node") == F.col("node"), F.lit(True)).alias("kept"),
        )
    )
