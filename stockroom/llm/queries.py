"""Corpus jobs: each applies one operator to a whole table and returns one row per document or conversation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.bpe import decode_ids, encode_texts
from stockroom.llm.decontaminate import find_contamination
from stockroom.llm.exact_dedup import exact_groups
from stockroom.llm.jaccard_join import jaccard_links
from stockroom.llm.labels import label_share, training_rows, with_fold
from stockroom.llm.line_dedup import drop_common_lines
from stockroom.llm.near_dedup import near_duplicates
from stockroom.llm.phrases import mine_phrases
from stockroom.llm.quality import fit_quality, score_quality
from stockroom.llm.source_divergence import source_divergence
from stockroom.llm.suffix_dedup import remove_repeats
from stockroom.llm.token_counts import count_tokens
from stockroom.llm.toxicity import fit_toxicity, score_toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts each document belongs to, and whether it stays."""
    return exact_groups(table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that ten or more documents share."""
    return drop_common_lines(table(spark, folder, "documents"), min_docs=10).drop("text")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat ten-word passages of benchmark items, and which items."""
    return find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("item_ids")


def bpe_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its token ids and of what they decode to.

    ``vocabulary`` is a BPE tokenizer file; by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = decode_ids(encode_texts(table(spark, folder, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model fitted to the labelled documents outside the held-out fold."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity(training_rows(docs, table(spark, folder, "labels"), "toxic"))
    return with_fold(score_toxicity(docs, model), threshold=0.3)


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model fitted to the labelled documents outside the held-out fold."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = fit_quality(training_rows(docs, labels, "quality"), share=label_share(labels, "quality"))
    return with_fold(score_quality(docs, model), threshold=0.7)


def token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of each document under a unigram model.

    ``vocabulary`` is a SentencePiece model file; by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(table(spark, folder, "documents"), vocabulary)


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and whether it stays."""
    return near_duplicates(table(spark, folder, "documents"), similarity=85)


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the strings of 400 bytes that occur more than once."""
    return remove_repeats(table(spark, folder, "documents")).drop("spans", "kept")


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that links between similar word sets connect with each document, named by their smallest id."""
    return jaccard_links(table(spark, folder, "documents"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source are from those of the others, and the terms that it uses most above its language."""
    return source_divergence(table(spark, folder, "documents"))


def phrase_mining(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words keep company most."""
    return mine_phrases(table(spark, folder, "documents"))
