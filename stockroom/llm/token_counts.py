"""Count the tokens of every document without writing any.

A text is cut at white space into pre-tokens, each with a word mark in front.  A pre-token
is segmented into vocabulary pieces by a unigram model, the most probable way.  Pre-tokens
go into a trie.  Each trie node holds the best score of a segmentation of its prefix and
the number of pieces in it, computed once from the nodes above it, however many pre-tokens
share the prefix.  The count at a pre-token's last node is remembered, and a document's
count is the sum over its pre-tokens.

The vocabulary file ranks its pieces and has no probabilities, so a piece's probability
follows the Zipf-Mandelbrot law on its rank.  Characters without a piece count as their UTF-8 bytes,
which rank last.

Odd rows: null, empty and blank texts have no tokens.  Rows are counted one by one; columns
other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stockroom.llm.arrow import map_batches

MARK = "▁"
OFFSET = 100  # of the Zipf-Mandelbrot law; evens out the most frequent pieces
NODES = 1_000_000  # trie nodes and pre-token counts that a worker keeps before it starts afresh


def piece_scores(vocabulary_path: str) -> dict[str, float]:
    """The log-probability of each ordinary piece of a SentencePiece vocabulary, up to a constant."""
    model = SentencePieceProcessor(model_file=vocabulary_path)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    pieces = [i for i in range(model.get_piece_size()) if not any(test(i) for test in special)]
    ranked = sorted(pieces, key=lambda i: (-model.get_score(i), i))
    total = sum(1 / (rank + OFFSET) for rank in range(len(ranked)))
    return {model.id_to_piece(i): -log((rank + OFFSET) * total) for rank, i in enumerate(ranked)}


class PieceTrie:
    """Pre-tokens by prefix, with the best segmentation of every prefix."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.byte = min(scores.values(), default=0.0) - 1
        self.longest: dict[str, int] = {}  # by the last character
        for piece in scores:
            self.longest[piece[-1]] = max(len(piece), self.longest.get(piece[-1], 0))
        self.forget()

    def forget(self) -> None:
        self.children: dict[tuple[int, str], int] = {}
        self.best, self.pieces = [0.0], [0]
        self.counts: dict[str, int] = {}

    def insert(self, word: str) -> int:
        """The number of pieces in the word's best segmentation."""
        path = [0]
        for end, letter in enumerate(word, 1):
            node = self.children.get((path[-1], letter))
            if node is None:
                node = self.children[path[-1], letter] = self._grow(word, end, path)
            path.append(node)
        return self.pieces[path[-1]]

    def _grow(self, word: str, end: int, path: list[int]) -> int:
        """Add the node of ``word[:end]``; ``path`` has the nodes of the shorter prefixes."""
        size = len(word[end - 1].encode())
        best, pieces = self.best[path[-1]] + size * self.byte, self.pieces[path[-1]] + size
        for start in range(max(0, end - self.longest.get(word[end - 1], 0)), end):
            score = self.scores.get(word[start:end])
            if score is not None and self.best[path[start]] + score > best:
                best, pieces = self.best[path[start]] + score, self.pieces[path[start]] + 1
        self.best.append(best)
        self.pieces.append(pieces)
        return len(self.best) - 1

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        words = text.split()
        for word in set(words).difference(self.counts):
            self.counts[word] = self.insert(MARK + word)
        total = sum(map(self.counts.__getitem__, words))
        if len(self.best) + len(self.counts) > NODES:
            self.forget()
        return total


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, n_tokens`` for every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(piece_scores(vocabulary_path))
    trie: list[PieceTrie] = []

    def work(batch):
        if not trie:
            trie.append(PieceTrie(shared.value))
        return {"doc_id": batch["doc_id"], "n_tokens": [trie[0].count(text or "") for text in batch["text"].to_pylist()]}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, n_tokens long")
