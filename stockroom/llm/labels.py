"""Labelled rows for fitting classifiers, and the fold held out from them."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 4000  # labelled documents of each class that a model is fitted to, at most
FOLDS, HELD_OUT = 4, 2


class Examples(NamedTuple):
    texts: list[bytes]
    labels: np.ndarray


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, label`` of all labelled documents outside the held-out fold."""
    return labels.select("doc_id", F.col(label).cast("int").alias("label")).filter(~held_out() & F.col("label").isin(0, 1))


def label_share(labels: DataFrame, label: str) -> float | None:
    """The share of 1 among all labels outside the held-out fold, however many there are; None without any."""
    return known_labels(labels, label).agg(F.avg("label")).first()[0]


def training_rows(docs: DataFrame, labels: DataFrame, label: str, sample: int = SAMPLE) -> Examples:
    """A bounded sample of labelled texts outside the held-out fold.

    At most ``sample`` documents of each class are taken, those with the smallest hash
    of the id, so the same tables give the same model.  Rows without a label are left out.
    """
    known = known_labels(labels, label)
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = known.filter("label = 0").orderBy(*order).limit(sample).unionByName(
        known.filter("label = 1").orderBy(*order).limit(sample))
    # The sample is bounded by 2 * ``sample`` ids, so it can go to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas()
    rows = rows.sort_values(["doc_id", "label"], kind="stable")
    return Examples([(t or "").encode() for t in rows["text"]], rows["label"].to_numpy(np.float64))


def with_fold(scores: DataFrame, threshold: float) -> DataFrame:
    """``doc_id, held_out, score, predicted`` from ``doc_id`` and ``score``."""
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
