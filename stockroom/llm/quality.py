"""Quality scores by a byte-level convolutional network, written in numpy.

Every byte has a small learned vector.  Filters of ``2 * STEP`` bytes slide over the
whole text by ``STEP`` bytes, so neighbouring positions overlap.  The text is covered by
chunks of ``CHUNK`` positions; each filter's largest response in a chunk is its
feature there, the features are averaged over the chunks, and a logistic layer turns
them into one probability.

Odd rows: null and empty texts are scored as one chunk of padding.  Without labelled rows of both
classes every score is the share of good labels (one half without any).  Rows are scored
one by one; other columns are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.arrow import map_batches, utf8
from stockroom.llm.labels import Examples

STEP = 4
CHUNK = 64  # positions pooled together
VECTOR, FILTERS = 6, 24
BLOCK = 1 << 20  # bytes scored at once; one longer text makes a block of its own
BATCH, STEPS, RATE = 48, 500, 0.01


class Model(NamedTuple):
    vectors: np.ndarray  # (256, VECTOR)
    filters: np.ndarray  # (2 * STEP * VECTOR, FILTERS)
    offsets: np.ndarray  # (FILTERS,)
    weights: np.ndarray  # (FILTERS,)
    bias: np.ndarray  # ()


def blocks_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts as rows of ``STEP`` bytes, each padded to at least two rows, and the rows of each."""
    rows = np.array([max(2, -(-len(t) // STEP)) for t in texts])
    data = b"".join(t.ljust(n * STEP, b"\0") for t, n in zip(texts, rows, strict=True))
    return np.frombuffer(data, np.uint8).reshape(-1, STEP), rows


def responses(model: Model, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Filter responses at every position but the last, and the embedded rows they come from."""
    embedded = model.vectors[data].reshape(len(data), STEP * VECTOR)
    half = STEP * VECTOR
    return (embedded @ model.filters[:half])[:-1] + (embedded @ model.filters[half:])[1:] + model.offsets, embedded


def chunk_starts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First position of every chunk, its length and its text.  A text of n rows has n - 1 positions."""
    chunks = -(-(rows - 1) // CHUNK)
    text = np.repeat(np.arange(len(rows)), chunks)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    begins = np.repeat(np.cumsum(rows) - rows, chunks) + nth * CHUNK
    return begins, np.minimum(CHUNK, np.repeat(rows - 1, chunks) - nth * CHUNK), text


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def predict(model: Model, texts: list[bytes]) -> np.ndarray:
    """The probability that each text is of good quality."""
    out = np.zeros(len(texts))
    start = 0
    while start < len(texts):
        stop, size = start + 1, len(texts[start])
        while stop < len(texts) and size + len(texts[stop]) < BLOCK:
            size += len(texts[stop])
            stop += 1
        data, rows = blocks_of(texts[start:stop])
        found, _ = responses(model, data)
        begins, lengths, text = chunk_starts(rows)
        # Between two texts lies one position that belongs to neither.
        edges = np.stack([begins, begins + lengths], 1).ravel()[:-1]
        peaks = np.maximum(np.maximum.reduceat(found, edges, 0)[::2], 0)
        pooled = np.add.reduceat(peaks, np.searchsorted(text, np.arange(len(rows))), 0) / np.bincount(text)[:, None]
        out[start:stop] = sigmoid(pooled @ model.weights + model.bias)
        start = stop
    return out


def fit_quality(examples: Examples, steps: int = STEPS, share: float | None = None) -> Model:
    """Fit the network to a bounded set of labelled texts with Adam; classes are drawn evenly.

    Each step looks at ``BATCH`` whole texts.

    ``share`` is that of good texts among all labelled ones.  A bounded sample can have
    another share, which is used only where none is given.
    """
    random = np.random.default_rng(0)
    y = examples.labels
    if share is None:
        share = y.mean() if len(y) else 0.5
    share = min(max(share, 1e-3), 1 - 1e-3)
    model = Model(
        random.normal(0, 0.5, (256, VECTOR)).astype(np.float32),
        random.normal(0, (2 * STEP * VECTOR) ** -0.5, (2 * STEP * VECTOR, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        np.zeros(FILTERS, np.float32),
        np.zeros((), np.float32),
    )
    if len(np.unique(y)) < 2:
        return model._replace(bias=np.float32(np.log(share / (1 - share))))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model]
    classes = [np.flatnonzero(y == c) for c in (0, 1)]
    for step in range(1, steps + 1):
        chosen = np.concatenate([random.choice(c, BATCH // 2) for c in classes])
        rate = RATE * min(1, 2 * (1 - step / (steps + 1)))
        for p, g, (mean, square) in zip(model, gradients(model, [examples.texts[i] for i in chosen], y[chosen]), moments, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    # Even classes taught the network even odds; add those of all labelled texts.
    return model._replace(bias=model.bias + np.float32(np.log(share / (1 - share))))


def gradients(model: Model, texts: list[bytes], y: np.ndarray) -> Model:
    """Gradients of the mean log loss, in the shape of the model."""
    data, rows = blocks_of(texts)
    found, embedded = responses(model, data)
    begins, lengths, text = chunk_starts(rows)
    inside = np.arange(CHUNK) < lengths[:, None]
    at = np.where(inside, begins[:, None] + np.arange(CHUNK), begins[:, None])
    peak = begins[:, None] + found[at].argmax(1)  # (chunks, FILTERS)
    column = np.arange(FILTERS)
    values = np.maximum(found[peak, column], 0)
    per_text = np.bincount(text).astype(np.float32)
    pooled = np.add.reduceat(values, np.searchsorted(text, np.arange(len(rows))), 0) / per_text[:, None]
    error = ((sigmoid(pooled @ model.weights + model.bias) - y) / len(y)).astype(np.float32)
    back = (error / per_text)[text][:, None] * model.weights * (values > 0)
    d_found = np.zeros_like(found)
    np.add.at(d_found, (peak, column), back)
    half = STEP * VECTOR
    d_filters = np.concatenate([embedded[:-1].T @ d_found, embedded[1:].T @ d_found])
    d_embedded = np.zeros_like(embedded)
    d_embedded[:-1] += d_found @ model.filters[:half].T
    d_embedded[1:] += d_found @ model.filters[half:].T
    flat, codes = d_embedded.reshape(-1, VECTOR), data.ravel()
    d_vectors = np.stack([np.bincount(codes, flat[:, k], 256) for k in range(VECTOR)], 1)
    return Model(d_vectors.astype(np.float32), d_filters, back.sum(0), pooled.T @ error, error.sum())


def good_documents(docs: DataFrame, model: Model, least: float) -> DataFrame:
    """The rows of ``docs`` whose whole text scores ``least`` or more, each judged by itself."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(text: pa.Array) -> pa.Array:
        return pa.array(predict(shared.value, utf8(text)), pa.float64())

    return docs.filter(F.arrow_udf(score, "double")("text") >= least)


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and the quality ``score`` of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        lambda batch: {"doc_id": batch["doc_id"], "score": predict(shared.value, utf8(batch["text"]))},
        "doc_id long, score double",
    )
