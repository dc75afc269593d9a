"""The corpus pipeline keeps clean documents and takes out what each stage is for."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in left.select("doc_id").collect()}
    assert left.columns == ["doc_id", "ids"] and left.count() == len(ids)
    assert len(ids) > docs.count() / 2 and ids < {r.doc_id for r in docs.select("doc_id").collect()}


def test_missing_and_repeated_ids(spark, small_dir):
    words = [f"w{i}" for i in range(104)]
    text, near = " ".join(words), " ".join(words[:-18])
    leak = spark.read.parquet(f"{small_dir}/benchmark.parquet").orderBy("item_id").first().text

    def left(stage, *rows):
        docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string").repartition(3)
        out = stage(spark, docs, small_dir)
        assert out.columns == docs.columns
        return sorted(((r.doc_id or 0, r.text) for r in out.collect()))

    rows = (7, text), (7, text), (None, text), (3, text), (3, "a b"), (None, "c d"), (None, "c d")
    assert left(corpus_pipeline.drop_copies, *rows) == [(0, "c d"), (3, "a b"), (3, text)]
    rows = (7, text), (7, near), (None, near), (7, "a b"), (None, "c d"), (None, "c d")
    assert left(corpus_pipeline.drop_near_copies, *rows)[:2] == [(0, "c d"), (7, "a b")]
    assert len(left(corpus_pipeline.drop_near_copies, *rows)) == 3
    rows = (None, leak), (4, leak), (4, text), (None, text)
    assert left(corpus_pipeline.drop_contaminated, *rows) == [(0, text), (4, text)]


def test_rejected_rows_without_an_id(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, small_dir)
    nameless = corpus_pipeline.keep_good(spark, docs.selectExpr("cast(null as long) as doc_id", "text"), small_dir)
    assert nameless.count() == kept.count() < docs.count()


def test_no_documents_long_texts_and_clashing_columns(spark, small_dir):
    stages = [stage for _, stage in corpus_pipeline.STAGES[:-1]]
    schema = "doc_id long, text string, corpus_row string, document int, row_id int, digest int"
    empty = spark.createDataFrame([], schema)
    for stage in stages:
        out = stage(spark, empty, small_dir)
        assert out.columns == empty.columns and out.count() == 0
    long = " ".join(f"w{i}" for i in range(300_000))
    docs = spark.createDataFrame([(1, long, "mine", 5, 6, 7), (2, long, "gone", 5, 6, 7), (3, None, "none", 5, 6, 7)], schema)
    assert sorted(map(tuple, corpus_pipeline.drop_copies(spark, docs, small_dir).collect()))[0] == (1, long, "mine", 5, 6, 7)
    for stage in stages[1:]:
        docs = stage(spark, docs, small_dir)
    assert [(r.doc_id, r.corpus_row) for r in docs.orderBy("doc_id").collect()] == [(1, "mine"), (3, "none")]
