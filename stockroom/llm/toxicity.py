"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The model is fitted with FTRL-proximal: every coordinate has its own learning rate, and
an L1 penalty leaves most weights at exactly zero, so the few that remain are sent to
all tasks as one small table.  A document's features are the distinct words, word pairs
and pairs with one word between them of its whole text.

Odd rows: null and empty texts have no features and get the score of the bias alone.
Without labelled rows of both classes every score is the share of toxic labels (one half
without any).  Rows are scored one by one; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.arrow import map_batches, utf8
from stockroom.llm.labels import Examples
from stockroom.llm.wordhash import ALPHANUMERIC, mix, word_blocks

BITS = 20
EPOCHS = 6
RATE, SMOOTHING, L1, L2 = 0.1, 1.0, 4.0, 1.0


class Model(NamedTuple):
    bias: float
    slots: np.ndarray  # the features whose weight is not zero
    weights: np.ndarray


def features(texts: list[bytes]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Blocks of (texts, text of each feature, feature slot); repeated features are not yet removed."""
    for words in word_blocks(texts, ALPHANUMERIC):
        h = words.hashes
        owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        grams, owners = [h], [owner]
        for gap in (1, 2):
            same = owner[gap:] == owner[:-gap]
            grams.append(mix(h[:-gap] * np.uint64(2 * gap + 1) + (h[gap:] >> np.uint64(1)))[same])
            owners.append(owner[gap:][same])
        yield words.texts, np.concatenate(owners), (np.concatenate(grams) >> np.uint64(64 - BITS)).astype(np.int64)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_toxicity(examples: Examples, epochs: int = EPOCHS) -> Model:
    """Fit the weights to a bounded set of labelled texts; both classes weigh the same."""
    y = examples.labels
    share = min(max(y.mean(), 1e-3), 1 - 1e-3) if len(y) else 0.5
    bias = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return Model(bias, np.zeros(0, np.int64), np.zeros(0))
    rows: list[np.ndarray] = []
    for texts, owner, slot in features(examples.texts):
        pairs = np.unique(owner << BITS | slot)
        cuts = np.searchsorted(pairs, np.arange(1, texts.stop - texts.start) << BITS)
        rows += np.split(pairs & ((1 << BITS) - 1), cuts)
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias, bias_n = 0.0, 0.0
    weight = np.where(y == 1, 1 / (2 * share), 1 / (2 - 2 * share))
    random = np.random.default_rng(0)

    def weights(at):
        zi = z[at]
        shrunk = np.sign(zi) * np.maximum(np.abs(zi) - L1, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2)

    for _ in range(epochs):
        for i in random.permutation(len(y)):
            at = rows[i]
            w = weights(at)
            error = weight[i] * (sigmoid(bias + w.sum()) - y[i])
            square = error * error
            root = np.sqrt(n[at])
            z[at] += error - (np.sqrt(n[at] + square) - root) / RATE * w
            n[at] += square
            bias_n += square
            bias -= RATE * error / (SMOOTHING + bias_n**0.5)
    slots = np.flatnonzero(np.abs(z) > L1)
    return Model(float(bias), slots, weights(slots))


def predict(model: Model, texts: list[bytes]) -> np.ndarray:
    """The probability that each text is toxic."""
    dense = np.zeros(1 << BITS)
    dense[model.slots] = model.weights
    used = dense != 0
    out = np.full(len(texts), model.bias)
    for part, owner, slot in features(texts):
        hit = used[slot]
        pairs = np.unique(owner[hit] << BITS | slot[hit])
        out[part] += np.bincount(pairs >> BITS, dense[pairs & ((1 << BITS) - 1)], part.stop - part.start)
    return sigmoid(out)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and the toxicity ``score`` of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        lambda batch: {"doc_id": batch["doc_id"], "score": predict(shared.value, utf8(batch["text"]))},
        "doc_id long, score double",
    )
