"""Classifiers on documents that they have not learned from, and on odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from stockroom.llm import queries, toxicity
from stockroom.llm.labels import Examples, held_out, label_share, training_rows
from stockroom.llm.quality import Model, fit_quality, gradients, predict, score_quality
from stockroom.llm.toxicity import fit_toxicity, score_toxicity


def ranking(scores: np.ndarray, labels: np.ndarray) -> float:
    """The chance that a document labelled 1 scores above one labelled 0."""
    good, bad = scores[labels == 1], scores[labels == 0]
    return float((good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2)


@pytest.mark.parametrize(("job", "label", "least"), [(queries.quality, "quality", 0.9), (queries.toxicity, "toxic", 0.9)])
def test_held_out_documents(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.1")
    known = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    rows = job(spark, folder).filter("held_out").join(known, "doc_id").toPandas()
    assert ranking(rows["score"].to_numpy(), rows[label].to_numpy()) > least


@pytest.mark.parametrize(("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)])
def test_odd_rows(spark, fit, score):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (None, "a", 0), (4, "b c " * 20_000, 0), (4, "x", 0)], "doc_id long, text string, score int")
    none = Examples([], np.zeros(0))
    both = Examples([b"good words here", b"", b"bad"], np.array([1.0, 0.0, 0.0]))
    for examples in (none, both, Examples([b"a"], np.array([1.0]))):
        rows = score(docs, fit(examples)).collect()
        assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
        assert len({r.score for r in rows if r.doc_id in (1, 2)}) == 1
    assert score(docs.limit(0), fit(both)).count() == 0


def test_labels_outside_the_held_out_fold(spark):
    docs = spark.createDataFrame([(i, f"t{i}") for i in range(40)] + [(None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 if i % 5 else None) for i in range(60)], "doc_id long, good int")
    learned = {t.decode() for t in training_rows(docs, labels, "good").texts}
    allowed = {r.text for r in docs.filter(~held_out()).filter("doc_id % 5 <> 0").collect()}
    assert learned == allowed


def test_score_does_not_depend_on_the_sample_size(spark):
    docs = spark.createDataFrame([(i, "good words" if i % 5 else "b4d") for i in range(400)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 > 0) as good")
    share = label_share(labels, "good")
    assert share == labels.filter(~held_out()).selectExpr("avg(good)").first()[0] > 0.7
    few = training_rows(docs, labels, "good", sample=20)
    assert few.labels.mean() == 0.5
    even, model = fit_quality(few, 5), fit_quality(few, 5, share)
    odds = [p / (1 - p) for p in (predict(even, [b"some text"])[0], predict(model, [b"some text"])[0])]
    assert odds[1] / odds[0] == pytest.approx(share / (1 - share), rel=1e-3)
    assert label_share(labels.limit(0), "good") is None


def test_gradients_equal_finite_differences():
    random = np.random.default_rng(1)
    texts, y = [b"some words of a text " * 40, b"x", bytes(random.integers(0, 256, 700, dtype=np.uint8))], np.array([1.0, 0.0, 0.0])
    start = fit_quality(Examples(texts, y), steps=3)
    model = Model(*[np.array(p + random.normal(0, 0.1, p.shape)) for p in start])

    def loss(changed: Model) -> float:
        p = predict(changed, texts)
        return float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))

    for k, slope in enumerate(gradients(model, texts, y)):
        for at in {tuple(random.integers(0, s) for s in slope.shape) for _ in range(12)}:
            moved = []
            for step in (1e-6, -1e-6):
                values = model[k].copy()
                values[at] += step
                moved.append(loss(model._replace(**{Model._fields[k]: values})))
            assert slope[at] == pytest.approx((moved[0] - moved[1]) / 2e-6, rel=1e-3, abs=1e-6)


def test_weights_equal_those_of_a_plain_loop():
    """Follow-the-regularized-leader, one coordinate at a time, on features named by their slots."""
    random = np.random.default_rng(3)
    texts = [" ".join(random.choice(["bad", "word", "good", "fine", "text", "a"], random.integers(0, 9))).encode() for _ in range(150)]
    y = np.array([float(b"bad" in t) for t in texts])
    rows = [set() for _ in texts]
    for part, owner, slot in toxicity.features(texts):
        for o, s in zip(owner.tolist(), slot.tolist(), strict=True):
            rows[part.start + o].add(s)
    z, n, bias, bias_n, order = {}, {}, 0.0, 0.0, np.random.default_rng(0)

    def weight(s: int) -> float:
        if abs(z.get(s, 0)) <= toxicity.L1:
            return 0.0
        return -(z[s] - np.sign(z[s]) * toxicity.L1) / ((toxicity.SMOOTHING + n[s] ** 0.5) / toxicity.RATE + toxicity.L2)

    for _ in range(4):
        for i in order.permutation(len(y)):
            w = {s: weight(s) for s in rows[i]}
            share = y.mean() if y[i] else 1 - y.mean()
            slope = (1 / (1 + np.exp(-bias - sum(w.values()))) - y[i]) / (2 * share)
            for s in rows[i]:
                before = n.get(s, 0.0)
                n[s] = before + slope**2
                z[s] = z.get(s, 0.0) + slope - (n[s] ** 0.5 - before**0.5) / toxicity.RATE * w[s]
            bias_n += slope**2
            bias -= toxicity.RATE * slope / (toxicity.SMOOTHING + bias_n**0.5)
    model = fit_toxicity(Examples(texts, y), epochs=4)
    assert dict(zip(model.slots.tolist(), model.weights, strict=True)) == pytest.approx({s: w for s in z if (w := weight(s))})
    assert len(model.slots) and model.bias == pytest.approx(bias)
