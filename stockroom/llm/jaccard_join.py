"""Link documents with similar word sequences by an exact Jaccard join on vertical partitions.

A document's set holds its distinct runs of four words, as hashes.  All hashes have one
global order, which is cut into fragments; each fragment of a set is counted apart from
the others, and the partial counts are summed.  That happens twice:

1. Per document: a fragment holds every set's hashes of its range, so it knows which of
   them occur in one set only.  A set that shares too few of its hashes with any other
   cannot be similar to one.  Most documents leave here.
2. Per pair: what is left is grouped by its rarest shared hashes.  Two similar sets have
   one in common among them, so they are in the same group.  Each fragment of a group
   counts the hashes that every two members have in common, as one matrix, and the sum of
   the matrices holds all overlaps of the group.

Documents with equal sets are represented by one.  Groups of any size are split into tiles
(see ``groups``), so tasks stay bounded, and of a tile's links a spanning forest is kept.
No step samples, so no link is missed, short of a collision of 64-bit hashes.

Odd rows: texts without words have an empty set and are linked with nothing.  Rows with
the same ``doc_id`` are one document.  Rows without a ``doc_id`` are linked with nothing
and have no component.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.arrow import map_batches, map_stream, utf8
from stockroom.llm.components import components
from stockroom.llm.groups import by_tile, group_slices, tiled, whole_groups
from stockroom.llm.wordhash import NOT_SPACE, mix, ngram_hashes, word_blocks
from stockroom.session import checkpointed

RUN = 4  # words
SIMILARITY = 85  # per cent
FRAGMENT = 4_000_000  # hashes that one task searches for those of a single set
CUTS = 4  # fragments of a group's sets
TILE = 2_000_000  # hashes of a group compared together; each document counts for DOCUMENT more
DOCUMENT = 8000
COLUMNS = 4096  # hashes per step of a matrix product


def word_runs(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct runs of four words; a shorter text is one run."""
    for words in word_blocks(texts, NOT_SPACE):
        runs = ngram_hashes(words.hashes, RUN)
        for first, last in zip(words.first[:-1], words.first[1:], strict=True):
            n = last - first
            if n >= RUN:
                yield np.unique(runs[first : last - RUN + 1])
            else:
                yield ngram_hashes(words.hashes[first:last], n) if n else np.zeros(0, np.uint64)


def fragment_of(hashes: np.ndarray, fragments: int) -> np.ndarray:
    """The fragment of the global order that each hash lies in."""
    return ((hashes >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)


def set_node(hashes: np.ndarray) -> int:
    """The number that stands for a set."""
    return int.from_bytes(blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


def set_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, node``: equal sets have the same node."""
    def work(batch):
        sets = [*word_runs(utf8(batch["text"]))]
        return {"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets], "node": [set_node(s) for s in sets]}

    return map_batches(docs.select("doc_id", "text"), work, "doc_id long, n_shingles long, node long")


def _cut(nodes: list[int], sets: list[np.ndarray], fragments: int) -> dict:
    """One row for each fragment: the nodes, how many hashes each has there, and the hashes.

    Within a fragment 32 bits are kept; a rare clash makes a hash look shared, which is safe.
    """
    hashes = np.concatenate(sets)
    part = fragment_of(hashes, fragments)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(fragments + 1))
    low = hashes.astype(np.uint32)[order]
    used, out = np.flatnonzero(edges[1:] > edges[:-1]), {"nodes": [], "counts": [], "hashes": []}
    for f in used.tolist():
        at = slice(edges[f], edges[f + 1])
        inside, counts = np.unique(owner[order[at]], return_counts=True)
        out["nodes"].append(np.array(nodes)[inside].tobytes())
        out["counts"].append(counts.astype(np.uint32).tobytes())
        out["hashes"].append(low[at].tobytes())
    return out | {"fragment": used}


def _cut_texts(batch, fragments: int) -> dict:
    """The distinct sets of a batch of texts, cut (see ``_cut``)."""
    sets = {set_node(s): s for s in word_runs(utf8(batch["text"])) if len(s)}
    return _cut([*sets], [*sets.values()], fragments) if sets else {"fragment": [], "nodes": [], "counts": [], "hashes": []}


def _one_each(rows: DataFrame, column: str, values: int) -> DataFrame:
    """A task for each value of ``column``, which counts from 0."""
    return rows.repartitionById(values, F.col(column).cast("int")).sortWithinPartitions(column)


def _joined(table, column: str, kind, rows: slice) -> np.ndarray:
    return np.frombuffer(b"".join(table[column][rows].to_pylist()), kind)


def _shared(batches, slices: int) -> Iterator[dict]:
    """How many hashes of each node's fragment other sets have too, in one row for each slice of the nodes."""
    for table in whole_groups(batches, "fragment", rows=1):
        for first, last in group_slices(table, "fragment"):
            rows = slice(first, last)
            nodes, counts = _joined(table, "nodes", np.int64, rows), _joined(table, "counts", np.uint32, rows)
            # Equal sets from several batches count once.
            once = np.zeros(len(nodes), bool)
            once[np.unique(nodes, return_index=True)[1]] = True
            hashes = _joined(table, "hashes", np.uint32, rows)[np.repeat(once, counts)]
            nodes, counts = nodes[once], counts[once]
            _, number, times = np.unique(hashes, return_inverse=True, return_counts=True)
            starts = np.concatenate(([0], np.cumsum(counts[:-1], dtype=np.int64)))
            shared = np.add.reduceat(times[number] > 1, starts, dtype=np.uint32)
            part = np.where(shared > 0, fragment_of(mix(nodes.view(np.uint64)), slices), slices)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(slices + 1))
            used = np.flatnonzero(edges[1:] > edges[:-1])
            pieces = [order[edges[k] : edges[k + 1]] for k in used]
            yield {"slice": used, "nodes": [nodes[at].tobytes() for at in pieces], "shared": [shared[at].tobytes() for at in pieces]}


def _summed(batches) -> Iterator[dict]:
    for table in whole_groups(batches, "slice", rows=1):
        for first, last in group_slices(table, "slice"):
            rows = slice(first, last)
            nodes, number = np.unique(_joined(table, "nodes", np.int64, rows), return_inverse=True)
            yield {"node": nodes, "shared": np.bincount(number, weights=_joined(table, "shared", np.uint32, rows)).astype(np.int64)}


def sharing_sets(docs: DataFrame, sized: DataFrame, nodes: DataFrame, percent: int, fragment: int = FRAGMENT) -> DataFrame:
    """``node, n_shingles, hashes`` of the sets that share enough hashes with others to be similar to one.

    ``sized`` has the set size of each document, ``nodes`` one document for each set.
    """
    docs = docs.filter("text is not null and doc_id is not null")
    total = sized.agg(F.sum("n_shingles")).first()[0] or 0
    fragments = total // fragment + 1
    cut = map_batches(docs.select("text"), lambda b: _cut_texts(b, fragments), "fragment long, nodes binary, counts binary, hashes binary")
    partial = map_stream(_one_each(cut, "fragment", fragments), lambda batches: _shared(batches, fragments),
                         "slice long, nodes binary, shared binary")
    shared = map_stream(_one_each(partial, "slice", fragments), _summed, "node long, shared long")
    sharing = checkpointed(nodes.join(shared, "node").filter(F.col("shared") * 100 >= F.col("n_shingles") * percent).select("node", "doc_id"))

    def work(batch):
        # Where an id has several texts, the others are left out.
        sets = zip(batch["node"].to_pylist(), word_runs(utf8(batch["text"])), strict=True)
        found = {n: s for n, s in sets if set_node(s) == n}
        return {"node": [*found], "n_shingles": [len(h) for h in found.values()], "hashes": [h.tobytes() for h in found.values()]}

    return map_batches(docs.join(sharing, "doc_id").select("node", "text"), work, "node long, n_shingles long, hashes binary")


def _hashes(batch) -> list[np.ndarray]:
    return [np.frombuffer(h, np.uint64) for h in batch["hashes"].to_pylist()]


def candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """``node, component``: similar sets are in one group.

    The order here is by frequency.  Sets that are similar enough have a hash in common
    among the first of each, those that either may lack and one more.
    """
    def work(batch):
        sizes = batch["n_shingles"].to_numpy()
        return {"node": np.repeat(batch["node"].to_numpy(), sizes), "n": np.repeat(sizes, sizes),
                "hash": np.concatenate(_hashes(batch)).view(np.int64)}

    hashes = map_batches(sets, work, "node long, n long, hash long")
    often = checkpointed(hashes.groupBy("hash").agg(F.count("*").alias("sets")).filter("sets > 1"))
    of_node = Window.partitionBy("node")
    ranked = hashes.join(often, "hash").withColumns({
        "single": F.col("n") - F.count("*").over(of_node),
        "rank": F.row_number().over(of_node.orderBy("sets", "hash")),
    })
    first = checkpointed(ranked.filter(F.col("single") + F.col("rank") <= F.floor(F.col("n") * (100 - percent) / 100) + 1).select("hash", "node"))
    # Written out before it is joined, so that Spark can split the join at a very common hash.
    lead = checkpointed(first.groupBy("hash").agg(F.min("node").alias("lead")))
    found = components(first.join(lead, "hash").filter("node <> lead").select(F.col("node").alias("a"), F.col("lead").alias("b")))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())


def _segments(batch) -> dict:
    """Each set once for every fragment, with its hashes there (none, perhaps)."""
    pieces = []
    for hashes in _hashes(batch):
        edges = np.searchsorted(fragment_of(hashes, CUTS), np.arange(CUTS + 1))
        pieces += [hashes[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
    repeated = {c: np.repeat(batch[c].to_numpy(), CUTS) for c in ("tile", "node", "n_shingles")}
    return repeated | {"fragment": np.tile(np.arange(CUTS), batch.num_rows), "hashes": pieces}


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes every two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A hash of one set counts for that set alone.
    single = times[number] == 1
    total = np.diag(np.bincount(owner[single], minlength=len(sets))).astype(np.uint32)
    owner, number = owner[~single], (np.cumsum(times > 1) - 1)[number[~single]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    for start in range(0, int((times > 1).sum()), COLUMNS):
        at = slice(*np.searchsorted(number, (start, start + COLUMNS)))
        marks = np.zeros((len(sets), COLUMNS), np.float32)
        marks[owner[at], number[at] - start] = 1
        total += (marks @ marks.T).astype(np.uint32)
    return total


def _partial_overlaps(batches) -> Iterator[dict]:
    for table in whole_groups(batches, "part", rows=1024):
        for first, last in group_slices(table, "part"):
            rows = table.slice(first, last - first).sort_by("node")
            common = overlaps(_hashes(rows))
            yield {"tile": rows["tile"][:1].to_pylist(), "nodes": [rows["node"].to_numpy().tobytes()],
                   "sizes": [rows["n_shingles"].to_numpy().tobytes()], "common": [common[np.triu_indices(len(common), 1)].tobytes()]}


def spanning_forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs that connect whatever the symmetric matrix connects: the first member of each component with the others."""
    rest = np.ones(len(linked), bool)
    for root in range(len(linked)):
        if not rest[root]:
            continue
        rest[root], queue = False, [root]
        while queue:
            i = queue.pop()
            new = np.flatnonzero(linked[i] & rest)
            rest[new] = False
            queue += new.tolist()
            yield from ((root, j) for j in new.tolist())


def _similar(batches, percent: int) -> Iterator[dict]:
    for table in whole_groups(batches, rows=1):
        for first, last in group_slices(table):
            nodes, sizes = (np.frombuffer(table[c][first].as_py(), np.int64) for c in ("nodes", "sizes"))
            common = sum(np.frombuffer(table["common"][k].as_py(), np.uint32).astype(np.int64) for k in range(first, last))
            a, b = np.triu_indices(len(nodes), 1)
            linked = np.zeros((len(nodes), len(nodes)), bool)
            linked[a, b] = 100 * common >= percent * (sizes[a] + sizes[b] - common)
            edges = [*spanning_forest(linked | linked.T)]
            yield {"a": nodes[[i for i, _ in edges]], "b": nodes[[j for _, j in edges]]}


def similar_pairs(sets: DataFrame, groups: DataFrame, percent: int, tile: int = TILE) -> DataFrame:
    """Edges ``a, b`` that connect all similar sets of each group (``node, component``)."""
    members = sets.join(groups, "node")
    weight = checkpointed(members.groupBy("component").agg(F.sum(F.col("n_shingles") + DOCUMENT).alias("weight")))
    tiles = tiled(members.join(weight, "component"), "component", "node", "weight", tile).select("tile", "node", "n_shingles", "hashes")
    cut = map_batches(tiles, _segments, "tile long, node long, n_shingles long, fragment long, hashes binary")
    parts = cut.withColumn("part", F.xxhash64("tile", "fragment"))
    partial = map_stream(parts.repartition("part").sortWithinPartitions("part"), _partial_overlaps,
                         "tile long, nodes binary, sizes binary, common binary")
    return map_stream(by_tile(partial), lambda batches: _similar(batches, percent), "a long, b long")


def jaccard_links(docs: DataFrame, similarity: int = SIMILARITY, fragment: int = FRAGMENT, tile: int = TILE) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id that links lead to from each document.

    Two documents are linked whose sets have ``similarity`` per cent of their union in common, or more.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sized = checkpointed(set_sizes(docs))
    # One document stands for all with the same set.
    nodes = checkpointed(sized.filter("n_shingles > 0 and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")))
    sets = checkpointed(sharing_sets(docs, sized, nodes, similarity, fragment))
    ids = nodes.select("node", "doc_id")
    links = similar_pairs(sets, candidate_groups(sets, similarity), similarity, tile)
    for end in ("a", "b"):
        links = links.join(ids.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("doc_id", end)
    same = sized.select(F.col("doc_id").alias("a"), "node").join(nodes.select("node", F.col("doc_id").alias("b")), "node").select("a", "b")
    linked = components(links.unionByName(same).filter("a <> b"))
    return (
        sized.select(F.col("doc_id").alias("node"), "n_shingles")
        .join(linked, "node", "left")
        .select(F.col("node").alias("doc_id"), "n_shingles", F.coalesce("component", "node").alias("component_id"))
    )
