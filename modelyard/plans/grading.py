"""Batch inference jobs that grade essays with a previously trained and stored model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from modelyard.models.layers import Linear
from modelyard.operators.checkpoints import usable_checkpoints
from modelyard.operators.runs import epoch_losses, get_latest_values
from modelyard.operators.skew import repartition_small_scan
from modelyard.plans.inputs import ESSAY_TOKENS, HEAD_PARAMS
from modelyard.sources.csv_files import NUMBERS_CSV
from modelyard.sources.outputs import Outputs
from modelyard.sources.registry import (
    load_registered_model,
    load_text_encoder,
    load_tokenizer,
)
from modelyard.sources.stored import StoredTable
from modelyard.sources.tables import MEASURES, Inputs, read_table, create_small_df
from modelyard.training.graders import Grader


def _read_and_grade_essays(
    spark: SparkSession, data: Inputs, grader: Grader, with_ids: bool = False
) -> DataFrame:
    essays = repartition_small_scan(
        read_table(spark, data, "essays").select("essay_id", "full_text")
    )
    return grader.grade(essays, "full_text", data, with_ids).drop("full_text")


def _load_stored_grader(
    spark: SparkSession, model: str, tokenizer: str | None
) -> Grader:
    grader = Grader.load(StoredTable(spark, model))
    return replace(
        grader, tokenizer=load_tokenizer(spark, tokenizer) or grader.tokenizer
    )


def grade_with_stored_model(
    outputs: Outputs, data: Inputs, model: str, tokenizer: str | None = None
) -> DataFrame:
    """Grade every essay with a run's ``best_model`` or ``final_model`` and write a scores CSV."""
    grader = _load_stored_grader(outputs.spark, model, tokenizer)
    score_columns = (
        col("scores")[i].alias(label) for i, label in enumerate(grader.labels)
    )
    scores = _read_and_grade_essays(outputs.spark, data, grader).select(
        "essay_id", *score_columns
    )
    return outputs.table("submission", file_format=NUMBERS_CSV).replace(scores).read()


def grade_with_model_tokenizer(
    spark: SparkSession,
    data: Inputs,
    *,
    model: str | None = None,
    tokenizer: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Grade every essay with a saved model and its bundled tokenizer, and include the token IDs.

    If ``model`` is omitted, the registry's encoder and head are first saved as a single model,
    bundled with the ``tokenizer`` file. The default tokenizer uses the encoder's vocabulary and
    splits punctuation into separate tokens.
    """
    outputs = Outputs(spark, out, "grade_with_model_tokenizer")
    if model is None:
        encoder = load_text_encoder(spark, data)
        model = outputs.folder("model")
        layers = {
            **encoder.layers,
            **load_registered_model(spark, data, "essay_head").layers,
        }
        model_tokenizer = (
            load_tokenizer(spark, tokenizer) or encoder.tokenizer.with_punctuation()
        )
        Grader(layers, MEASURES, ESSAY_TOKENS, model_tokenizer).save(
            StoredTable(spark, model)
        )
    graded = _read_and_grade_essays(
        spark, data, _load_stored_grader(spark, model, tokenizer), with_ids=True
    )
    return outputs.table("predictions").replace(graded).read()


def grade_with_best_checkpoint(
    spark: SparkSession,
    data: Inputs,
    *,
    tokenizer: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Save the checkpoint with the lowest validation loss as a model and grade every essay with it.

    Ties are broken by lowest run ID, then lowest epoch. If no usable checkpoint has a logged loss,
    the result is empty.
    """
    outputs = Outputs(spark, out, "grade_with_best_checkpoint")
    losses = epoch_losses(
        get_latest_values(read_table(spark, data, "metric_logs"), "val_loss")
    )
    checkpoints = read_table(spark, data, "train_runs").selectExpr(
        "run_id", f"inline({usable_checkpoints('checkpoints', HEAD_PARAMS)})"
    )
    # Join on the checkpoint keys only, then fetch the weights for just the best checkpoint.
    candidates = losses.join(checkpoints, ["run_id", "epoch"], "left_semi")
    best = candidates.orderBy("val_loss", "run_id", "epoch").first()
    schema = "essay_id bigint, run_id bigint, epoch int, val_loss double, scores array<double>"
    predictions = create_small_df(spark, [], schema)
    if best is not None:
        params = (
            checkpoints.filter(f"run_id = {best.run_id} AND epoch = {best.epoch}")
            .first()
            .params
        )
        head = Linear.from_params(params, len(MEASURES))
        model_table = outputs.table("best_model")
        Grader(
            {"head": head}, MEASURES, ESSAY_TOKENS, load_tokenizer(spark, tokenizer)
        ).save(model_table)
        lineage_columns = {
            name: lit(best[name]) for name in ("run_id", "epoch", "val_loss")
        }
        graded = _read_and_grade_essays(
            spark, data, Grader.load(model_table)
        ).withColumns(lineage_columns)
        predictions = graded.to(predictions.schema)
    return outputs.table("predictions").replace(predictions).read()
