"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. Results are checkpointed as Parquet in the shared scratch folder,
so losing an executor only recomputes part of one stage. Every stage handles nulls, duplicate rows, extra
columns and empty tables as documented by its operator; all but the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from penstock.llm.language_id import filter_by_language, train_language_model
from penstock.llm.mixing import mix_sources
from penstock.llm.near_duplicates import drop_near_duplicates
from penstock.llm.packing import pack_documents
from penstock.llm.queries import (
    CONTEXT_TOKENS,
    END_ID,
    read_table,
    standard_recipe,
    load_standard_vocabulary,
)
from penstock.llm.repeats import remove_repeats
from penstock.session import new_scratch_folder, temporary_scratch


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose detected language is one of the language labels in ``docs``.

    Individual documents may be unlabelled. Documents whose text is null or has no letters are dropped.
    """
    return filter_by_language(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including duplicate rows, keeping one row with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that also occur in a lower-id document, and drop documents left empty."""
    deduped = remove_repeats(docs, min_bytes=50)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size. Upsampled copies keep the original id."""
    return mix_sources(docs, standard_recipe())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack every row, returning its pieces with their token ids, checksum and sequence positions."""
    pieces = pack_documents(
        docs, load_standard_vocabulary(), CONTEXT_TOKENS, END_ID, scatter=True
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the stage outputs remain on disk."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_folder(spark, name).uri
        with temporary_scratch():
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
