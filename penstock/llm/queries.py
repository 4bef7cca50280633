"""Predefined queries that take ``(spark, folder)`` and run an operator on a full table with production settings.

The folder contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels.parquet`` (``doc_id``,
``quality``) and ``embeddings.parquet`` (``vec_id``, ``embedding``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2, size

from penstock.llm.language_id import identify_languages, train_language_model
from penstock.llm.language_model import score_texts
from penstock.llm.mixing import MixRecipe, plan_mix, round_robin_weights
from penstock.llm.near_duplicates import cluster_near_duplicates
from penstock.llm.neighbours import find_nearest_neighbours
from penstock.llm.packing import pack_documents
from penstock.llm.quality_classifier import score_quality, train_quality_model
from penstock.llm.quality_rules import (
    REPEATED_PHRASES,
    TOO_SHORT,
    apply_cascade,
    plan_cascade,
)
from penstock.llm.repeats import find_repeats
from penstock.llm.tokens import Vocabulary, count_tokens

CONTEXT_TOKENS = 1024
END_ID = 0
QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_standard_vocabulary(tokenizer_folder: str | None = None) -> Vocabulary:
    """Load the 50,000-token byte-level BPE vocabulary. The folder defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        os.path.join(
            tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
        )
    )


def standard_recipe() -> MixRecipe:
    """Return the default mix: round-robin source weights 3, 1, 2, a budget of 1.5x the corpus, at most two epochs."""
    return MixRecipe(round_robin_weights(3, 1, 2), share=1.5, max_epochs=2)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold`` of ``n_folds``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text's likelihood under a trigram model trained on 90% of the documents."""
    return score_texts(read_table(spark, folder, "documents"), held_out=in_fold(0, 10))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each text's language with a neural network, holding 25% of the documents out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens in each text, and flag texts that exceed the context length."""
    counts_df = count_tokens(
        read_table(spark, folder, "documents"), load_standard_vocabulary()
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks_df = pack_documents(
        read_table(spark, folder, "documents"),
        load_standard_vocabulary(),
        CONTEXT_TOKENS,
        END_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of 100."""
    vectors_df = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        vectors_df.filter(col("vec_id") % 100 == 0), vectors_df, k=10
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each text duplicates 50 or more bytes of an earlier document, and hash the remainder."""
    repeats_df = find_repeats(read_table(spark, folder, "documents"), min_bytes=50)
    n_removed = col("n_bytes") - octet_length("kept")
    return repeats_df.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text's quality with a classifier, holding 25% of the labels out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    model = train_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_passages"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count, at Jaccard similarity >= 0.8 on word 5-grams."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's basic metrics, whether it fails on length or repetition, and whether it passes all rules."""
    docs = read_table(spark, folder, "documents")
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_df = apply_cascade(docs, plan_cascade(docs, report=report), report)
    metrics = {name: col(name) for name in report}
    base_failed = TOO_SHORT.rejects(metrics) | REPEATED_PHRASES.rejects(metrics)
    return evaluated_df.select(
        "doc_id", *report, base_failed.alias("base_failed"), "kept"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that the standard recipe samples from each document."""
    plan_df = plan_mix(read_table(spark, folder, "documents"), standard_recipe())
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
