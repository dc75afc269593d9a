"""Remove long byte strings that occur more than once in a corpus.

A byte is removed when it lies in any string of ``LENGTH`` bytes that also starts somewhere
else, in the same or another document.  Strings are judged on the texts as given.

The suffix array is sparse.  Of every ``LENGTH - GRAM + 1`` consecutive ``GRAM``-byte
strings, the one with the smallest hash is an anchor, so each string of ``LENGTH`` bytes
has an anchor that depends on nothing outside it, and equal strings have equal ones.
Anchors whose ``GRAM`` bytes occur once in the corpus are done.  Anchors with equal
surroundings are repeats as they stand, and one of them stands for all from then on.  The
suffixes at the remaining anchors are dealt by anchor and sorted (see ``suffixes``);
common prefixes, together with common bytes before the anchor, give the repeats.

Odd rows: null and empty texts are empty.  Repeated rows are copies of each other, so
texts of ``LENGTH`` bytes or more lose everything in both.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.arrow import map_batches, map_stream, utf8
from stockroom.llm.groups import by_tile, tiled, whole_groups
from stockroom.llm.suffixes import END, longest_repeats
from stockroom.llm.wordhash import CODES, mix, prefix_sums, window_minima
from stockroom.session import checkpointed

LENGTH = 400
GRAM = 96
BACK = LENGTH - GRAM  # a string of LENGTH bytes starts at most this far before its anchor
BLOCK = 1 << 18  # bytes hashed at once; one longer text makes a block of its own
TILE = 20_000  # suffixes of one anchor that are sorted together


def _blocks(texts: list[bytes]) -> Iterator[tuple[list[int], bytes]]:
    """Texts long enough to hold a repeat, some at a time: their numbers and bytes in a row."""
    chosen, size = [], 0
    for i, text in enumerate(texts):
        if len(text) >= LENGTH:
            chosen.append(i)
            size += len(text)
            if size >= BLOCK:
                yield chosen, b"".join(texts[j] for j in chosen)
                chosen, size = [], 0
    if chosen:
        yield chosen, b"".join(texts[j] for j in chosen)


def find_anchors(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of (text number, position, hash of the anchor, hash of its surroundings)."""
    for chosen, joined in _blocks(texts):
        data = np.frombuffer(joined, np.uint8)
        ends = np.cumsum([len(texts[i]) for i in chosen])
        sums, down = prefix_sums(CODES[data])
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1])
        at = np.flatnonzero(window_minima((grams >> np.uint64(32)).astype(np.uint32), BACK + 1))
        text = np.searchsorted(ends, at, "right")
        stop = ends[text]
        start = stop - np.array([len(texts[i]) for i in chosen])[text]
        first, last = np.maximum(start, at - BACK), np.minimum(stop, at + LENGTH)
        # Anchors that cross texts, or have no room around them for a whole string, are no use.
        ok = (at + GRAM <= stop) & (last - first >= LENGTH)
        at, text, start, first, last = (x[ok] for x in (at, text, start, first, last))
        around = mix((sums[last] - sums[first]) * down[first] + ((at - first) * 1024 + last - at).astype(np.uint64))
        yield np.array(chosen)[text], at - start, grams[at], around


def anchors(rows: DataFrame) -> DataFrame:
    """``row_id, at, mark, around`` for every anchor of every text."""
    def work(batch):
        ids = batch["row_id"].to_numpy()
        found = [*find_anchors(utf8(batch["text"]))] or [(np.zeros(0, np.int64),) * 4]
        text, at, mark, around = (np.concatenate(x) for x in zip(*found, strict=True))
        return {"row_id": ids[text], "at": at.astype(np.int32), "mark": mark.view(np.int64), "around": around.view(np.int64)}

    return map_batches(rows.select("row_id", "text"), work, "row_id long, at int, mark long, around long")


def repeated_anchors(found: DataFrame) -> DataFrame:
    """Anchors that occur more than once: ``row_id, at, mark, kinds, whole, sent``.

    ``kinds`` is the number of different surroundings of the anchor.  ``whole`` says that
    the surroundings occur elsewhere as a whole, ``sent`` that this anchor takes part in
    the sort, where one of each kind does.
    """
    # Aggregates are written before they are joined: only then can Spark split a join at a very common anchor.
    often = checkpointed(found.groupBy("mark").agg(F.count("*").alias("n")).filter("n > 1").select("mark"))
    repeated = checkpointed(found.join(often, "mark"))
    place = F.struct("row_id", "at")
    kinds = checkpointed(repeated.groupBy("mark", "around").agg(F.count("*").alias("n"), F.min(place).alias("first")))
    counts = checkpointed(kinds.groupBy("mark").agg(F.count("*").alias("kinds")))
    return repeated.join(kinds.join(counts, "mark"), ["mark", "around"]).select(
        "row_id", "at", "mark", "kinds",
        (F.col("n") > 1).alias("whole"),
        ((F.col("kinds") > 1) & (place == F.col("first"))).alias("sent"),
    ).filter("whole or sent")


def suffixes_at(rows: DataFrame, places: DataFrame) -> DataFrame:
    """The bytes around each place, ready to be sorted: ``before`` is read backwards."""
    def work(batch):
        out = {k: [] for k in ("row_id", "at", "mark", "kinds", "before", "after")}
        for row_id, text, wanted in zip(batch["row_id"].to_pylist(), utf8(batch["text"]), batch["places"].to_pylist(), strict=True):
            for place in wanted:
                at = place["at"]
                before, after = text[max(0, at - BACK) : at][::-1], text[at : at + LENGTH]
                out["before"].append(before if len(before) == BACK else before + END)
                out["after"].append(after if len(after) == LENGTH else after + END)
                out["row_id"].append(row_id)
                for k in ("at", "mark", "kinds"):
                    out[k].append(place[k])
        return out

    lists = places.groupBy("row_id").agg(F.collect_list(F.struct("at", "mark", "kinds")).alias("places"))
    # With ``doc_id`` these are the columns that the result is made from, so texts are shuffled once for both.
    return map_batches(rows.join(lists, "row_id").select("row_id", "doc_id", "text", "places"), work,
                       "row_id long, at int, mark long, kinds long, before binary, after binary")


def _sort_tiles(batches) -> Iterator[dict]:
    for table in whole_groups(batches):
        # Tiles are sorted together; a place that several of them hold counts once.
        table = table.take(np.unique(table["place"].to_numpy(), return_index=True)[1])
        reach = longest_repeats(table["before"].to_pylist(), table["after"].to_pylist(), LENGTH)
        places = np.fromiter(reach, np.int64, len(reach))
        sides = np.array([*reach.values()], np.int64).reshape(-1, 2)
        at = table["at"].to_numpy()[places]
        yield {"row_id": table["row_id"].to_numpy()[places], "first": (at - sides[:, 0]).astype(np.int32), "last": (at + sides[:, 1]).astype(np.int32)}


def repeated_spans(rows: DataFrame, tile: int = TILE) -> DataFrame:
    """``row_id, first, last`` of repeated strings; spans overlap, and ``last`` may lie past the end of the text."""
    places = checkpointed(repeated_anchors(checkpointed(anchors(rows))))
    whole = places.filter("whole").select(
        "row_id", F.greatest(F.lit(0), F.col("at") - BACK).alias("first"), (F.col("at") + LENGTH).alias("last"))
    ready = tiled(suffixes_at(rows, places.filter("sent")).withColumn("place", F.xxhash64("row_id", "at")), "mark", "place", "kinds", tile)
    sorted_ = map_stream(by_tile(ready.select("tile", "place", "row_id", "at", "before", "after")), _sort_tiles, "row_id long, first int, last int")
    return whole.unionByName(sorted_)


def merge_spans(spans: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """Spans joined where they touch, cut off at ``size``."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        last = min(last, size)
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], last)
        else:
            out.append((first, last))
    return out


def remove_repeats(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans, kept`` for every document.

    ``spans`` are the removed runs in bytes and ``kept`` the remaining bytes, which may cut
    a character in two.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_id"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = repeated_spans(rows, tile).groupBy("row_id").agg(F.collect_set(F.struct("first", "last")).alias("found"))

    def work(batch):
        out = {k: [] for k in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "spans", "kept")}
        for text, found in zip(utf8(batch["text"]), batch["found"].to_pylist(), strict=True):
            removed = merge_spans([(x["first"], x["last"]) for x in found or ()], len(text))
            edges = [0, *(x for span in removed for x in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            out["n_bytes"].append(len(text))
            out["n_removed"].append(len(text) - len(kept))
            out["n_spans"].append(len(removed))
            out["kept_sha256"].append(sha256(kept).hexdigest())
            out["spans"].append([{"first": a, "last": b} for a, b in removed])
            out["kept"].append(kept)
        return out | {"doc_id": batch["doc_id"]}

    return map_batches(
        rows.join(spans, "row_id", "left").select("doc_id", "text", "found"), work,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
        "spans array<struct<first: int, last: int>>, kept binary",
    )
