"""Prepare a training corpus: filter, deduplicate, decontaminate and encode its documents.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the one before it
kept, and returns the columns of ``docs``; the last one returns token ids.  ``run`` writes
every stage to the shared checkpoint folder and reads it again, so lost executors cost one
stage at most.

Null texts count as empty.  Empty texts are equal to each other, so exact deduplication keeps one
of those that the classifier lets through; they are near copies of nothing, hold no benchmark
passage, and have no tokens.  Without documents, every stage returns no rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.bpe import encode_texts
from stockroom.llm.decontaminate import find_contamination
from stockroom.llm.exact_dedup import exact_groups
from stockroom.llm.labels import label_share, training_rows
from stockroom.llm.near_dedup import near_duplicates
from stockroom.llm.prefilter import split_by_match
from stockroom.llm.quality import fit_quality, good_documents
from stockroom.llm.queries import table
from stockroom.session import checkpointed, shared_dir

ROW = "corpus_row"
QUALITY = 0.7  # documents that score less are rejected
SIMILARITY = 80  # per cent of word sequences that near-duplicates have in common, at least


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, ``ROW``, written out so that it never changes.

    Ids may be missing or repeated, so verdicts are tied to rows by this number.  The columns
    of the documents become fields of one, ``document``, so none can clash with the number.
    """
    path = shared_dir(docs.sparkSession, f"rows-{uuid.uuid4().hex}")
    docs.select(F.monotonically_increasing_id().alias(ROW), F.struct("*").alias("document")).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def texts(rows: DataFrame) -> DataFrame:
    """The texts under their row numbers, which take the place of ids."""
    return rows.select(F.col(ROW).alias("doc_id"), "document.text")


def without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents, less the rows whose numbers are in ``gone``.

    Only rows that may be among those are shuffled, not the texts of all that stay.
    """
    gone = checkpointed(gone.select(ROW))
    doubtful, stay = split_by_match(rows, ROW, gone)
    return stay.union(doubtful.join(gone, ROW, "left_anti")).select("document.*")


def one_of_each(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents, less all but one row of each group (``ROW, group``): the one with the smallest id, if any has one."""
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW)
    members = checkpointed(groups.join(rows.select(ROW, "document.doc_id"), ROW))
    # Written out before it is joined, so that Spark can split the join at a very large group.
    first = checkpointed(members.groupBy("group").agg(F.min(order)[ROW].alias("first"), F.count("*").alias("n")).filter("n > 1"))
    return without(rows, members.join(first, "group").filter(F.col(ROW) != F.col("first")))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    labels = table(spark, sf_dir, "labels")
    model = fit_quality(training_rows(table(spark, sf_dir, "documents"), labels, "quality"), share=label_share(labels, "quality"))
    return good_documents(docs, model, QUALITY)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    rows = numbered(docs)
    return one_of_each(rows, exact_groups(texts(rows)).select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    rows = numbered(docs)
    found = near_duplicates(texts(rows), similarity=SIMILARITY)
    return one_of_each(rows, found.select(F.col("doc_id").alias(ROW), F.col("component_id").alias("group")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat passages of benchmark items."""
    rows = numbered(docs)
    found = find_contamination(texts(rows), table(spark, sf_dir, "benchmark"))
    return without(rows, found.filter("contaminated").select(F.col("doc_id").alias(ROW)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, sf_dir, "documents")
    folder = shared_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
