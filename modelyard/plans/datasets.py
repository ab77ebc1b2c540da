"""Dataset preparation jobs: loading, validation, splitting, shuffling and batching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators.datasets import (
    assign_batches,
    assign_batches_by_key,
    check_scores,
    collate,
    epoch_shuffle,
    to_examples,
    train_test_split,
)
from modelyard.operators.inference import tokenize
from modelyard.operators.ordering import with_row_index
from modelyard.operators.skew import repartition_small_scan
from modelyard.plans.inputs import (
    ESSAY_TOKENS,
    read_corpus_pairs,
    finite_vectors,
    filter_graded_essays,
)
from modelyard.sources.csv_files import read_scored_csv, write_scored_csv
from modelyard.sources.outputs import Outputs
from modelyard.sources.registry import load_text_encoder
from modelyard.sources.tables import MEASURES, SCHEMAS, Inputs, read_table


def read_essay_csv(
    spark: SparkSession,
    data: Inputs,
    *,
    split_bytes: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Write the essays to CSV files with headers and read them back.

    Quotes, line breaks and leading and trailing spaces are preserved, but empty strings are read
    back as null. Files larger than ``split_bytes`` (by default, the input size per core) are split
    across multiple tasks.
    """
    outputs = Outputs(spark, out, "read_essay_csv")
    write_scored_csv(read_table(spark, data, "essays"), outputs.folder("essays_csv"))
    csv_path = outputs.table("essays_csv").newest().path
    return read_scored_csv(spark, csv_path, SCHEMAS["essays"], split_bytes)


def read_intent_splits(
    spark: SparkSession,
    data: Inputs,
    *,
    json_files: str | None = None,
    split_bytes: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Flatten the JSON corpus into one table of texts and class labels with zero-based row ids.

    Rows are numbered by file id, then by position in the file. Malformed input is quarantined.
    The corpus is read from the ``intent_files`` table, or from the files under ``json_files``, in
    which case files larger than ``split_bytes`` are split across multiple tasks.
    """
    outputs = Outputs(spark, out, "read_intent_splits")
    pairs_df = read_corpus_pairs(outputs, data, json_files, split_bytes)
    indexed_df = with_row_index(pairs_df, ["file_id", "row_no"], name="row_id")
    return indexed_df.select(
        "row_id", "file_id", "split_name", "entry_no", "intent", "target"
    )


def check_essay_scores(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the essay scores that are missing, outside [1, 5] or not a multiple of 0.5."""
    return check_scores(read_table(spark, data, "essays"), ["essay_id"], MEASURES)


def tokenize_essay_examples(
    spark: SparkSession, data: Inputs, *, max_length: int = ESSAY_TOKENS
) -> DataFrame:
    """Build token ids, an attention mask and a label vector for each essay with non-null text."""
    essays_df = repartition_small_scan(
        read_table(spark, data, "essays").filter("full_text IS NOT NULL")
    )
    examples_df = to_examples(essays_df, "essay_id", "full_text", MEASURES)
    tokens_df = tokenize(
        examples_df, "text", load_text_encoder(spark, data).tokenizer, max_length
    )
    return tokens_df.selectExpr(
        "id AS essay_id", "n_pieces", "input_ids", "attention_mask", "labels"
    )


def split_train_validation(
    spark: SparkSession, data: Inputs, *, validation_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Assign each graded essay to the train or validation set used in training and evaluation."""
    essays_df = filter_graded_essays(read_table(spark, data, "essays"))
    split = train_test_split(essays_df, ["essay_id"], validation_size, seed)
    return split.rows.selectExpr(
        "essay_id", "IF(is_test, 'validation', 'train') AS side"
    )


def shuffle_and_batch_epochs(
    spark: SparkSession,
    data: Inputs,
    *,
    epochs: int = 3,
    batch_size: int = 8,
    accum_steps: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Shuffle the essays for each epoch and assign them to batches and optimizer steps."""
    essays_df = read_table(spark, data, "essays").select("essay_id")
    shuffled_df = epoch_shuffle(essays_df, ["essay_id"], range(epochs), seed)
    batched_df = assign_batches(shuffled_df, batch_size, accum_steps, by=["epoch"])
    return batched_df.select(
        "epoch", "essay_id", "position", "batch_no", "step_no", "batch_rows"
    )


def collate_embedding_batches(
    spark: SparkSession, data: Inputs, *, batch_size: int = 512
) -> DataFrame:
    """Collate the finite vectors into model input batches, ordered by id."""
    batched_df = assign_batches_by_key(
        finite_vectors(spark, data), "vec_id", batch_size
    )
    collated_df = collate(
        batched_df, ["batch_no"], "vec_id", ["vec_id", "target", "emb"]
    )
    return collated_df.selectExpr(
        "batch_no",
        "n_rows",
        "vec_id AS vec_ids",
        "target AS targets",
        "flatten(emb) AS stacked",
    )
