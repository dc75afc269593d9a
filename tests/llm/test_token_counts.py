"""Token counts against a segmentation of every word on its own."""

from __future__ import annotations

import os
import random
from functools import cache

from stockroom.llm.token_counts import PieceTrie, count_tokens, piece_scores

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def best_split(word: str, scores: dict[str, float], byte: float) -> tuple[float, int]:
    """Score and number of pieces of the best segmentation, trying all of them."""
    @cache
    def best(end: int) -> tuple[float, int]:
        if not end:
            return 0.0, 0
        size = len(word[end - 1].encode())
        ways = [(best(end - 1)[0] + size * byte, best(end - 1)[1] + size)]
        ways += [(best(i)[0] + scores[word[i:end]], best(i)[1] + 1) for i in range(end) if word[i:end] in scores]
        return max(ways, key=lambda x: x[0])

    return best(len(word))


def test_trie_equals_separate_words():
    r = random.Random(2)
    scores = {"".join(r.choice("ab▁") for _ in range(r.randint(1, 4))): -r.random() * 9 for _ in range(40)}
    trie = PieceTrie(scores)
    for _ in range(300):
        word = "▁" + "".join(r.choice("abé") for _ in range(r.randint(0, 9)))
        assert trie.insert(word) == best_split(word, scores, trie.byte)[1]


def test_documents(spark):
    scores = piece_scores(VOCABULARY)
    texts = [None, "", " \n", "the cat", "the  cat\n the", "é" * 300, "漢字 🎉"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, VOCABULARY).collect()}
    byte = PieceTrie(scores).byte
    assert got == {i: sum(best_split("▁" + w, scores, byte)[1] for w in (t or "").split()) for i, t in enumerate(texts)}
    assert got[3] == 2
    assert count_tokens(docs.limit(0), VOCABULARY).count() == 0
