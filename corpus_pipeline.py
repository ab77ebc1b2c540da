"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table
directory. All but the last return the ``documents`` schema. Edge cases are handled as described in
``modelyard.llm.documents``, extra columns are dropped, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from modelyard.llm import bpe, documents
from modelyard.llm.near_dedup import cluster_near_duplicates
from modelyard.llm.piece_cache import vocabulary_path
from modelyard.llm.queries import (
    RANK_FILE,
    score_quality_from_labels,
    build_standard_mixture,
)
from modelyard.llm.staging import stage_table, row_position
from modelyard.llm.substring_dedup import remove_repeated_passages
from modelyard.sources.tables import read_table

OUTPUT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out texts that are null, short, repetitive or dissimilar to the trusted documents."""
    return (
        score_quality_from_labels(spark, docs.select(*OUTPUT_COLUMNS), sf_dir)
        .filter("kept")
        .select(*OUTPUT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate cluster to a single row of its first document."""
    return (
        cluster_near_duplicates(docs.select(*OUTPUT_COLUMNS), once=True)
        .filter("kept")
        .select(*OUTPUT_COLUMNS)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop documents left with no words.

    Documents with no repeated passage, including null and empty ones, pass through unchanged.
    """
    has_removals = col("n_removed") > 0
    updated_columns = {
        "text": when(has_removals, col("kept")).otherwise(col("text")),
        "n_chars": when(has_removals, length("kept")).otherwise(col("n_chars")),
    }
    cleaned_df = remove_repeated_passages(docs.select(*OUTPUT_COLUMNS))
    remaining_df = cleaned_df.filter(~has_removals | col("kept").rlike(documents.WORD))
    return remaining_df.withColumns(updated_columns).select(*OUTPUT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times in shuffled order, dropping those with no words."""
    return build_standard_mixture(docs.select(*OUTPUT_COLUMNS)).whole_documents()


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids. A null text produces no tokens.

    Sorting by ``place`` restores the stored row order, which is the mixture order.
    """
    positioned_df = docs.select(*OUTPUT_COLUMNS, row_position(docs).alias("place"))
    encoded_df = bpe.encode(
        positioned_df, vocabulary_path(RANK_FILE), with_offsets=False
    )
    return encoded_df.select("doc_id", "lang", "source", "n_tokens", "ids", "place")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encode", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = stage_table(stage_fn(spark, docs, sf_dir), stage_name)
    return docs
