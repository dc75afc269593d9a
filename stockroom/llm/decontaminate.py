"""Benchmark decontamination by winnowing.

Each text is reduced to fingerprints: of every ``SPAN - GRAM + 1`` consecutive word
``GRAM``-grams, the one with the smallest hash.  Equal spans of ``SPAN`` words select
equal fingerprints, so every shared span leaves at least one match between a document
and a test item.  From the matching fingerprints the search extends in both directions, and
runs of ``SPAN`` or more equal words are hits.  Items of fewer words are matched whole, by the hash of
all their words.

Documents first pass their fingerprints through a bit table of the test items'
fingerprints.  Its size is fixed, however many items there are, so it can go to every
task; the few fingerprints that remain are joined exactly.

Odd rows: null or empty texts have no words and are never hit.  An item's rows are
searched one by one and reported under its ``item_id``; items without an id take part in hits but
cannot be named.  A document is a row; rows that repeat a ``doc_id`` are judged together,
on the union of their matches, each over its own words.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.arrow import map_batches, utf8
from stockroom.llm.wordhash import ALPHANUMERIC, Words, hash_words, ngram_hashes, window_minima, word_blocks
from stockroom.session import checkpointed

SPAN = 10
GRAM = 5
TABLE_BITS = 24


def inside_texts(words: Words, n: int) -> np.ndarray:
    """Mark the word n-grams of a block that do not cross from one text into the next."""
    ok = np.ones(max(0, len(words.hashes) - n + 1), bool)
    for back in range(1, n):
        cut = words.first[1:-1] - back
        ok[cut[(cut >= 0) & (cut < len(ok))]] = False
    return ok


def winnow(words: Words, span: int = SPAN, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Positions (first word) and hashes of the fingerprints of a block of texts.

    Windows that cross texts may add fingerprints, never lose one.
    """
    grams = ngram_hashes(words.hashes, gram)
    at = np.flatnonzero(window_minima(grams, span - gram + 1) & inside_texts(words, gram))
    return at, grams[at]


def whole_hash(hashes: np.ndarray) -> int:
    """The fingerprint of an item with fewer than ``SPAN`` words: all its words at once."""
    return int(ngram_hashes(hashes, len(hashes))[0])


def item_words(items: DataFrame) -> DataFrame:
    """``item_id, row_id, words`` (hashes) and ``marks`` (fingerprints) of every item that has words."""
    def work(batch):
        out = {"item_id": batch["item_id"], "row_id": batch["row_id"], "words": [], "marks": []}
        for text in utf8(batch["text"]):
            words = hash_words([text], ALPHANUMERIC)
            short = 0 < len(words.hashes) < SPAN
            marks = np.array([whole_hash(words.hashes)], np.uint64) if short else winnow(words)[1]
            out["words"].append(words.hashes.view(np.int64).tolist())
            out["marks"].append(np.unique(marks).view(np.int64).tolist())
        return out

    numbered = items.select(F.col("item_id").cast("string"), "text", F.xxhash64("item_id", "text").alias("row_id"))
    hashed = map_batches(numbered.dropDuplicates(["row_id"]), work, "item_id string, row_id long, words array<long>, marks array<long>")
    return hashed.filter(F.size("words") > 0)


def bit_table(marks: DataFrame) -> np.ndarray:
    """A fixed-size table with the low bits of every ``mark`` set; at most 2**18 words reach the caller."""
    slot = F.col("mark").bitwiseAND(F.lit((1 << TABLE_BITS) - 1))
    bit = F.expr(f"shiftleft(1L, cast((mark & {(1 << TABLE_BITS) - 1}) & 63 as int))")
    rows = marks.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint8)


def may_match(marks: np.ndarray, table: np.ndarray) -> np.ndarray:
    slot = marks & np.uint64((1 << TABLE_BITS) - 1)
    return (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def document_matches(docs: DataFrame, table: np.ndarray, short_lengths: list[int]) -> DataFrame:
    """``row_id, mark`` for the document fingerprints that the bit table lets through."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def work(batch):
        ids, rows, marks = batch["row_id"].to_numpy(), [], []
        for words in word_blocks(utf8(batch["text"]), ALPHANUMERIC):
            found = [winnow(words)]
            for n in short_lengths:
                grams = ngram_hashes(words.hashes, n)
                at = np.flatnonzero(inside_texts(words, n))
                found.append((at, grams[at]))
            for at, hashes in found:
                hit = may_match(hashes, shared.value)
                owner = np.searchsorted(words.first, at[hit], "right") - 1
                rows.append(ids[words.texts][owner])
                marks.append(hashes[hit].view(np.int64))
        pairs = np.unique(np.stack([np.concatenate(rows), np.concatenate(marks)]), axis=1)
        return {"row_id": pairs[0], "mark": pairs[1]}

    return map_batches(docs, work, "row_id long, mark long")


class Suspect:
    """The words of one document, and its fingerprints as starting points for matches."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.hit = np.zeros(len(words), bool)
        grams = ngram_hashes(words, GRAM)
        self.at = np.flatnonzero(window_minima(grams, SPAN - GRAM + 1))
        self.marks = grams[self.at]
        self.windows: dict[int, np.ndarray] = {}

    def hashes(self, span: int) -> np.ndarray:
        """A hash for each run of ``span`` words, computed once."""
        if span not in self.windows:
            self.windows[span] = ngram_hashes(self.words, span)
        return self.windows[span]

    def extend(self, item: np.ndarray) -> bool:
        """Mark the words inside windows of the item; tell whether any occurs.

        A window is ``SPAN`` consecutive item words, or a shorter item as a whole.  Every
        occurrence holds a fingerprint that the item shares, so the search starts from those
        and extends as far to both sides as a window reaches.  Room and time grow with the
        sum of both lengths, even where all words are equal.
        """
        span = min(SPAN, len(item))
        windows = self.hashes(span)
        if span == SPAN:
            grams = ngram_hashes(item, GRAM)
            seeds = self.at[np.isin(self.marks, grams[window_minima(grams, SPAN - GRAM + 1)])]
            near = np.zeros(len(windows) + SPAN, bool)
            for back in range(SPAN - GRAM + 1):
                near[seeds[seeds >= back] - back] = True
            starts = np.flatnonzero(near[: len(windows)])
        else:
            starts = np.arange(len(windows))
        starts = starts[np.isin(windows[starts], ngram_hashes(item, span))]
        for step in range(span):
            self.hit[starts + step] = True
        return bool(len(starts))


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, item_ids`` for every document."""
    tests = checkpointed(item_words(items))
    marks = tests.select("row_id", F.explode("marks").alias("mark"))
    lengths = tests.filter(F.size("words") < SPAN).select(F.size("words").alias("n")).distinct()
    short = sorted(r.n for r in lengths.collect())  # at most SPAN - 1 values
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_id"))
    pairs = (
        document_matches(rows.select("row_id", "text"), bit_table(marks), short)
        .join(marks.withColumnRenamed("row_id", "item_row"), "mark")
        .select("row_id", "item_row")
        .distinct()
    )
    matched = (
        pairs.join(tests.select(F.col("row_id").alias("item_row"), "item_id", "words"), "item_row")
        .groupBy("row_id")
        .agg(F.collect_list(F.struct("item_id", "words")).alias("items"))
    )

    def work(batch):
        out = {k: [] for k in ("n_words", "n_hit", "n_items", "items_sha256", "contaminated", "item_ids")}
        suspects = batch["items"].to_pylist()
        for words in word_blocks(utf8(batch["text"]), ALPHANUMERIC):
            for i, items in enumerate(suspects[words.texts]):
                size, hits, found = int(words.first[i + 1] - words.first[i]), 0, set()
                if items:
                    suspect = Suspect(words.hashes[words.first[i] : words.first[i + 1]])
                    for item in items:
                        if suspect.extend(np.array(item["words"], np.int64).view(np.uint64)):
                            found.add(item["item_id"])
                    hits = int(suspect.hit.sum())
                names = sorted(x for x in found if x is not None)
                out["n_words"].append(size)
                out["n_hit"].append(hits)
                out["n_items"].append(len(names))
                out["items_sha256"].append(sha256(",".join(names).encode()).hexdigest())
                out["contaminated"].append(hits > 0)
                out["item_ids"].append(names)
        return out | {"doc_id": batch["doc_id"]}

    return map_batches(
        rows.join(matched, "row_id", "left").select("doc_id", "text", "items"),
        work,
        "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, item_ids array<string>",
    )
