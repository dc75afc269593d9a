"""Byte-pair encoding and decoding of whole texts with segment trees.

A pre-token starts as a row of single-byte symbols.  A segment tree over the ranks of
its adjacent pairs has the leftmost lowest-rank pair at its root; merging that pair
changes three leaves and their paths to the root, and the word is done when no
mergeable pair is left.  All new words of a batch are merged together, one merge per
word and numpy step, and their tokens are remembered by the worker.  In a very long word, all
pairs of the lowest rank are merged in one step.

The vocabulary is a ``tokenizers`` JSON file with a BPE model.  It is read on the
driver and sent to the tasks; its size is that of the file, whatever the corpus.

Odd rows: null and empty texts have no tokens and decode to the empty text.  Rows are
encoded one by one, so repeated rows and missing ids need no care; columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.arrow import map_stream, map_texts

NONE = np.iinfo(np.int64).max
WHITE_SPACE = "\t\n\v\f\r \x85\xa0"  # among the first 256 characters
REMEMBERED = 300_000  # words whose tokens a worker keeps before it starts afresh
GROUP_CELLS = 1 << 16  # symbols merged together at once
LONG_WORD = 1 << 10  # bytes above which a word is merged on its own
DECODED = 500  # documents decoded together


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    names = {b: chr(b) for b in shown}
    hidden = (b for b in range(256) if b not in names)
    names |= {b: chr(256 + n) for n, b in enumerate(hidden)}
    return [names[b] for b in range(256)]


def latin_pattern(pattern: str) -> str:
    """The word pattern with its Unicode classes written out for the first 256 characters only.

    Python's own matcher is much faster on such short classes.
    """
    latin = [chr(c) for c in range(256)]
    classes = {r"\p{L}": str.isalpha, r"\p{N}": lambda c: unicodedata.category(c)[0] == "N", r"\s": lambda c: c in WHITE_SPACE}
    for name, inside in classes.items():
        pattern = pattern.replace(name, "".join(re.escape(c) for c in latin if inside(c)))
    return pattern


class Vocabulary:
    """Merge ranks, symbols and word pattern of a BPE tokenizer file."""

    def __init__(self, description: str):
        spec = json.loads(description)
        model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that depend on their surroundings are not supported")
        self.word_pattern = next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")
        self.tokens = [""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in (ids | self.special).items():
            self.tokens[i] = token
        names = byte_symbols()
        self.inner = np.array([ids[c] for c in names])
        self.final = np.array([ids[c + suffix] for c in names])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([ids[a] << 20 | ids[b] for a, b in pairs])
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        self.merged = np.array([ids[a + b] for a, b in pairs])
        # The first merge that uses each symbol.
        self.first_use = np.full(len(self.tokens), len(pairs))
        np.minimum.at(self.first_use, np.array([(ids[a], ids[b]) for a, b in pairs]), np.arange(len(pairs))[:, None])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols; ``NONE`` where they do not merge (or one is missing, -1)."""
        key = left << 20 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.by_key[at], NONE)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the words in a row, and how many each has; words are sorted by length."""
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        first = 0
        while first < len(words):
            if len(words[first]) > LONG_WORD:
                ids.append(self._merge_long(words[first]))
                counts.append(np.array([len(ids[-1])]))
                first += 1
                continue
            width = 2
            while width < len(words[first]):
                width *= 2
            stop = first + max(1, GROUP_CELLS // width)
            while len(words[min(stop, len(words)) - 1]) > width:
                stop = (first + min(stop, len(words))) // 2
            for out, part in zip((ids, counts), self._merge(words[first:stop], width), strict=True):
                out.append(part)
            first = min(stop, len(words))
        return np.concatenate(ids), np.concatenate(counts)

    def _merge(self, words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Words of 1 to ``width`` bytes; ``width`` is a power of two."""
        n = len(words)
        lengths = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        # Column ``width`` stands for both ends of the word.
        symbols = np.full((n, width + 1), -1, np.int64)
        symbols[:, :width] = np.where(np.arange(width) < lengths[:, None], self.inner[data], -1)
        row = np.arange(n)
        symbols[row, lengths - 1] = self.final[data[row, lengths - 1]]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        before[:, 0] = width
        after[row, lengths - 1] = width

        # A leaf holds rank * width + position, so the least one is the leftmost of the lowest rank.
        tree = np.full((n, 2 * width), NONE)
        tree[:, width:] = self._leaves(symbols[:, :-1], symbols[:, 1:], np.arange(width), width)
        for node in range(width - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

        row = row[tree[:, 1] != NONE]
        while len(row):
            best = tree[row, 1]
            at = best % width
            gone = after[row, at]
            following, previous = after[row, gone], before[row, at]
            symbols[row, at] = new = self.merged[best // width]
            symbols[row, gone] = -1
            after[row, at], before[row, following] = following, at
            tree[row, width + gone] = NONE
            tree[row, width + at] = self._leaves(new, symbols[row, following], at, width)
            # At the start of a word there is no pair before the merged one: update the merged leaf again.
            left = np.where(previous == width, at, previous)
            tree[row, width + left] = np.where(
                previous == width, tree[row, width + at], self._leaves(symbols[row, previous], new, left, width)
            )
            nodes = width + np.stack([gone, at, left])
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[row, nodes] = np.minimum(tree[row, 2 * nodes], tree[row, 2 * nodes + 1])
            row = row[tree[row, 1] != NONE]
        live = symbols[:, :width] >= 0
        return symbols[:, :width][live].astype(np.int32), live.sum(1)

    def _merge_long(self, word: bytes) -> np.ndarray:
        """The tokens of one very long word.

        All pairs of the rank at the root are merged in one step, from left to right.  That is
        the order of single merges wherever no earlier merge can use the new symbol; otherwise
        only the leftmost pair is merged.
        """
        n, width = len(word), 1 << (len(word) - 1).bit_length()
        data = np.frombuffer(word, np.uint8)
        # Place ``n`` stands for both ends of the word.
        symbols = np.append(self.inner[data], -1)
        symbols[n - 1] = self.final[data[-1]]
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        before[0] = n
        tree = np.full(2 * width, NONE)
        tree[width : width + n] = self.ranks(symbols[:-1], symbols[1:])
        size = width
        while size > 1:
            tree[size // 2 : size] = np.minimum(tree[size : 2 * size : 2], tree[size + 1 : 2 * size : 2])
            size //= 2
        while (rank := tree[1]) != NONE:
            nodes = np.ones(1, np.int64)
            while nodes[0] < width:
                nodes = (2 * nodes[:, None] + (0, 1)).ravel()
                nodes = nodes[tree[nodes] == rank]
            at = nodes - width
            if self.first_use[self.merged[rank]] < rank:
                at = at[:1]
            # In a row of equal symbols every second pair is used up by the one before it.
            nth = np.arange(len(at))
            begins = np.append(True, after[at[:-1]] != at[1:])
            at = at[(nth - np.maximum.accumulate(np.where(begins, nth, 0))) % 2 == 0]
            gone = after[at]
            following = after[gone]
            symbols[at], symbols[gone] = self.merged[rank], -1
            after[at], before[following] = following, at
            previous = before[at]
            changed = np.concatenate((at, previous[previous < n]))
            tree[width + gone] = NONE
            tree[width + changed] = self.ranks(symbols[changed], symbols[after[changed]])
            nodes = width + np.sort(np.concatenate((changed, gone)))
            while nodes[0] > 1:
                nodes = nodes >> 1
                nodes = nodes[np.append(True, nodes[1:] != nodes[:-1])]
                tree[nodes] = np.minimum(tree[2 * nodes], tree[2 * nodes + 1])
        return symbols[symbols >= 0].astype(np.int32)

    def _leaves(self, left, right, at, width: int) -> np.ndarray:
        ranks = self.ranks(left, right)
        return np.where(ranks == NONE, NONE, np.where(ranks == NONE, 0, ranks) * width + at)


class Encoder:
    """Encodes texts with one vocabulary, remembering the tokens of the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.find_words = regex.compile(vocabulary.word_pattern).findall
        self.find_latin = re.compile(latin_pattern(vocabulary.word_pattern)).findall
        self.special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.forget()

    def forget(self) -> None:
        """Start with the special tokens only."""
        self.number = {word: i for i, word in enumerate(self.vocabulary.special)}
        self.ids = np.array([*self.vocabulary.special.values()], np.int32)
        self.starts = np.arange(len(self.ids) + 1)

    def words(self, text: str) -> list[str]:
        """Pre-tokens of the normalised text; special tokens stand for themselves."""
        parts = self.special.split(text) if self.special and "<" in text else [text]
        out = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append(part)
            else:
                try:
                    part.encode("latin-1")
                    out += self.find_latin(part.lower())
                except UnicodeEncodeError:
                    # Lower-case character by character: a final sigma is an ordinary one.
                    out += self.find_words(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def learn(self, words: list[str]) -> None:
        new = sorted(((w.encode(), w) for w in set(words).difference(self.number)), key=lambda x: len(x[0]))
        if not new:
            return
        ids, counts = self.vocabulary.merge_words([x[0] for x in new])
        self.number.update(zip((x[1] for x in new), range(len(self.number), len(self.number) + len(new)), strict=True))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(counts)))
        self.ids = np.concatenate((self.ids, ids))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and where each text's ids start."""
        split = [self.words(t) for t in texts]
        flat = [w for words in split for w in words]
        if len(self.number) > REMEMBERED:
            self.forget()
        self.learn(flat)
        numbers = np.fromiter(map(self.number.__getitem__, flat), np.int64, len(flat))
        begins, sizes = self.starts[numbers], self.starts[numbers + 1] - self.starts[numbers]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], sizes)]
        return ids, ends[np.concatenate(([0], np.cumsum([len(w) for w in split], dtype=np.int64)))]


@lru_cache(maxsize=1)
def worker_encoder(description: str) -> Encoder:
    """The encoder that a worker process keeps between batches and tasks."""
    return Encoder(Vocabulary(description))


def encode_texts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of each whole text."""
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def work(batch):
        encoder = worker_encoder(shared.value)
        texts = [t or "" for t in batch["text"].to_pylist()]
        parts, starts, first, size, at = [], [np.zeros(1, np.int64)], 0, 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size > 1 << 20 or i == len(texts) - 1:
                ids, begins = encoder.encode(texts[first : i + 1])
                parts.append(ids)
                starts.append(begins[1:] + at)
                first, size, at = i + 1, 0, at + len(ids)
        ids = pa.ListArray.from_arrays(pa.array(np.concatenate(starts), pa.int32()), pa.array(np.concatenate(parts), pa.int32()))
        return {"doc_id": batch["doc_id"], "ids": ids}

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` they stand for: the tokens, separated by spaces.

    The tokenizer file names no decoder, so white space and case are not restored and
    word ends stay marked.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        tokens = encoded.sparkSession.sparkContext.broadcast(Vocabulary(file.read()).tokens)

    def work(batch):
        name = tokens.value.__getitem__
        # One document at a time: many ids take too much room as Python numbers.
        return {"doc_id": batch["doc_id"], "ids": batch["ids"],
                "text": [" ".join(map(name, ids.as_py() or ())) for ids in batch["ids"]]}

    def parts(batches):
        # The texts are several times as large as the ids, so a whole batch of them is not kept.
        return (work(b.slice(start, DECODED)) for b in batches for start in range(0, b.num_rows, DECODED))

    return map_stream(encoded.select("doc_id", "ids"), parts, "doc_id long, ids array<int>, text string")
