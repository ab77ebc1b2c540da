"""Training jobs for essay scorers and intent classifiers.

``tokenizer`` is the path to a tokenizer file, or a saved model with one. If set, it is used for
training and saved with the run's models. Rerunning a job with the same ``out`` resumes the run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, when

from modelyard.operators.datasets import Split, to_examples, train_test_split
from modelyard.operators.inference import add_encoder_states, tokenize
from modelyard.operators.metrics import accuracy
from modelyard.operators.skew import repartition_small_scan
from modelyard.plans.grading import grade_with_stored_model
from modelyard.plans.inputs import (
    VECTOR_COLUMN,
    VECTOR_KEY,
    VECTOR_WIDTH,
    filter_graded_essays,
    split_holdout,
    read_search_vectors,
)
from modelyard.sources.csv_files import read_scored_csv, write_scored_csv
from modelyard.sources.outputs import Outputs
from modelyard.sources.registry import load_text_encoder, load_tokenizer
from modelyard.sources.tables import (
    SCHEMAS,
    Inputs,
    read_table,
    create_small_df,
    table_path,
)
from modelyard.training.classifier import classify, fit_classifier
from modelyard.training.config import TrainConfig
from modelyard.training.full_batch import fit_full_batch
from modelyard.training.run_folder import RunFolder
from modelyard.training.schedule import Schedule
from modelyard.training.scorers import EncoderScorer, LinearScorer
from modelyard.training.trainer import TrainingHistory, fit
from modelyard.workspace import materialize

MIDDLE_SCORE = 3.0
COSINE_RUN = TrainConfig(epochs=4)
LINEAR_RUN = TrainConfig(lr_schedule="linear", clip_norm=None)
FULL_BATCH_RUN = TrainConfig(epochs=20, learning_rate=0.05, warmup_steps=2, dropout=0.0)
STEP_BUDGET_RUN = TrainConfig(
    max_steps=1100,
    accum_steps=4,
    sync_steps=50,
    warmup_steps=100,
    decay_steps=1000,
    validate_every=100,
    checkpoint_every=100,
)
AVERAGING_RUN = TrainConfig(
    epochs=10, accum_steps=2, average_weights=True, monitor="val_mcrmse"
)
GRADERS = {
    "default": COSINE_RUN,
    "short": replace(
        COSINE_RUN,
        labels=("grammar", "cohesion", "vocabulary"),
        validation_share=0.25,
        max_tokens=256,
        seed=7,
    ),
}


class _EssayTrainingContext:
    """Shared setup for essay training jobs: the encoder, training examples and run folders."""

    def __init__(
        self,
        outputs: Outputs,
        data: Inputs,
        config: TrainConfig,
        tokenizer: str | None,
        essays_csv: str | None = None,
    ):
        self.spark = outputs.spark
        self.outputs = outputs
        self.data = data
        self.config, self.essays_csv = config, essays_csv
        self.tokenizer = load_tokenizer(self.spark, tokenizer)
        registered_encoder = load_text_encoder(self.spark, data)
        self.encoder = registered_encoder.from_layers().with_tokenizer(self.tokenizer)
        self.head = LinearScorer(
            self.encoder.layers["mix"].n_out, len(config.labels), MIDDLE_SCORE
        )
        source_paths = {
            "essays": essays_csv or table_path(data, "essays"),
            "model": table_path(data, "model_registry"),
        }
        self.label = outputs.label(source_paths, *source_paths, settings=outputs.job)

    def from_table(self) -> DataFrame:
        return repartition_small_scan(read_table(self.spark, self.data, "essays"))

    def from_csv(self) -> DataFrame:
        """Read ``essays_csv`` if set; otherwise use a CSV export of the table, saved with the run."""
        if self.essays_csv:
            return repartition_small_scan(
                read_scored_csv(self.spark, self.essays_csv, SCHEMAS["essays"])
            )
        essays = read_table(self.spark, self.data, "essays")
        return write_scored_csv(essays, self.outputs.folder("essays_csv"))

    def frozen_examples(self, essays: DataFrame) -> Split:
        """Encode and split the essays. The encoder is frozen, so all epochs reuse the encodings."""
        encoded_df = add_encoder_states(
            self._examples(essays), "text", self.encoder, self.config.max_tokens
        )
        return self._split(encoded_df.drop("text"))

    def token_examples(self, essays: DataFrame) -> Split:
        examples = self._examples(essays)
        max_tokens = self.config.max_tokens
        tokenized_df = tokenize(examples, "text", self.encoder.tokenizer, max_tokens)
        n_tokens_expr = "size(array_remove(attention_mask, 0L))"
        unpadded_expr = (
            f"CAST(slice(input_ids, 1, {n_tokens_expr}) AS array<int>) AS tokens"
        )
        return self._split(tokenized_df.selectExpr("id", unpadded_expr, "labels"))

    def run(self, config: TrainConfig, parent_dir: str = "runs") -> RunFolder:
        folder = self.outputs.folder(parent_dir)
        return RunFolder(self.spark, folder, config, self.label, self.tokenizer)

    def train_head(self) -> TrainingHistory:
        """Train the head on ``essays_csv`` or the essays table.

        Returns an empty history if there are no training examples.
        """
        examples = self.frozen_examples(
            self.from_csv() if self.essays_csv else self.from_table()
        )
        if not examples.n_train:
            return TrainingHistory(self.config, [])
        return _fit_and_report(self.outputs, examples, self.head, self.run(self.config))

    def _examples(self, essays: DataFrame) -> DataFrame:
        graded_df = filter_graded_essays(essays, self.outputs, self.config.labels)
        return to_examples(graded_df, "essay_id", "full_text", self.config.labels)

    def _split(self, examples: DataFrame) -> Split:
        val_fraction = self.config.validation_share
        seed = self.config.seed
        return train_test_split(materialize(examples), ["id"], val_fraction, seed)


def _fit_and_report(
    outputs: Outputs, examples: Split, scorer: LinearScorer, run: RunFolder
) -> TrainingHistory:
    history = fit(examples, scorer, run)
    best = history.best
    outputs.report(
        run=run.path, best_epoch=best.epoch, best_step=best.step, val_loss=best.val_loss
    )
    return history


def _write_best_predictions(
    outputs: Outputs,
    examples: Split,
    scorer: LinearScorer,
    run: RunFolder,
    *columns: str,
) -> DataFrame:
    best = _fit_and_report(outputs, examples, scorer, run).best
    predictions = scorer.predict(examples.rows, best.params).selectExpr(
        "id AS essay_id", "is_test AS is_validation", *columns
    )
    return outputs.table("predictions").replace(predictions).read()


def train_essay_scorer(
    spark: SparkSession,
    data: Inputs,
    *,
    config: TrainConfig = COSINE_RUN,
    essays_csv: str | None = None,
    tokenizer: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Train a six-output scoring head on the frozen encoder and predict with the best checkpoint.

    The run logs every step and retains its three best checkpoints.
    """
    outputs = Outputs(spark, out, "train_essay_scorer")
    ctx = _EssayTrainingContext(outputs, data, config, tokenizer, essays_csv)
    examples = ctx.frozen_examples(ctx.from_csv())
    return _write_best_predictions(
        ctx.outputs, examples, ctx.head, ctx.run(config), "scores"
    )


def train_essay_scorer_keep_best(
    spark: SparkSession,
    data: Inputs,
    *,
    config: TrainConfig = LINEAR_RUN,
    essays_csv: str | None = None,
    tokenizer: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Train the head, saving it on each improvement, and return per-epoch weights and losses."""
    outputs = Outputs(spark, out, "train_essay_scorer_keep_best")
    ctx = _EssayTrainingContext(outputs, data, config, tokenizer, essays_csv)
    examples = ctx.frozen_examples(ctx.from_csv())
    history = _fit_and_report(outputs, examples, ctx.head, ctx.run(config))
    rows = [
        (c.epoch, c.params, c.train_loss, c.val_loss, saved)
        for c, saved in zip(history.checkpoints, history.improved(), strict=True)
    ]
    schema = "epoch int, params array<double>, train_loss double, val_loss double, saved boolean"
    return create_small_df(spark, rows, schema)


def train_by_step_budget(
    spark: SparkSession,
    data: Inputs,
    *,
    config: TrainConfig = STEP_BUDGET_RUN,
    essays_csv: str | None = None,
    tokenizer: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Train the head for a fixed number of steps, validating and checkpointing mid-epoch.

    An interruption loses only the steps since the last checkpoint. The ``kept`` column flags the
    best checkpoints.
    """
    outputs = Outputs(spark, out, "train_by_step_budget")
    history = _EssayTrainingContext(
        outputs, data, config, tokenizer, essays_csv
    ).train_head()
    rows = [
        (c.step, c.epoch, c.params, c.val_loss, c in history.kept)
        for c in history.checkpoints
    ]
    schema = "step int, epoch int, params array<double>, val_loss double, kept boolean"
    return create_small_df(spark, rows, schema)


def train_with_weight_averaging(
    spark: SparkSession,
    data: Inputs,
    *,
    config: TrainConfig = AVERAGING_RUN,
    essays_csv: str | None = None,
    tokenizer: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Train the head with weight averaging, retaining checkpoints by the monitored metric.

    The weights of the last epochs are averaged, saved as the run's ``final_model``, and returned
    in the row whose ``kind`` is ``averaged``.
    """
    outputs = Outputs(spark, out, "train_with_weight_averaging")
    history = _EssayTrainingContext(
        outputs, data, config, tokenizer, essays_csv
    ).train_head()
    models = [("checkpoint", checkpoint) for checkpoint in history.checkpoints]
    if history.final not in (None, *history.checkpoints):
        models.append(("averaged", history.final))
    rows = [
        (kind, c.epoch, c.params, c.val_loss, c.val_mcrmse, c in history.kept)
        for kind, c in models
    ]
    schema = """kind string, epoch int, params array<double>,
        val_loss double, val_mcrmse double, kept boolean"""
    return create_small_df(spark, rows, schema)


def train_and_grade_from_config(
    spark: SparkSession,
    data: Inputs,
    *,
    configs: Mapping[str, TrainConfig] = GRADERS,
    tokenizer: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Train a grader for each named configuration and grade all essays with its saved best model.

    The ``side`` column holds each essay's split: ``train``, ``validation`` or ``unused``.
    """
    outputs = Outputs(spark, out, "train_and_grade_from_config")

    def train_and_grade(config_name: str, config: TrainConfig) -> DataFrame:
        config_outputs = Outputs(spark, outputs.folder(config_name), outputs.job)
        ctx = _EssayTrainingContext(config_outputs, data, config, tokenizer)
        examples = ctx.frozen_examples(ctx.from_table())
        run = ctx.run(config)
        _fit_and_report(ctx.outputs, examples, ctx.head, run)
        graded_df = grade_with_stored_model(ctx.outputs, data, run.best_model.path)
        splits_df = examples.rows.selectExpr(
            "id essay_id", "IF(is_test, 'validation', 'train') side"
        )
        return graded_df.join(splits_df, "essay_id", "left").select(
            lit(config_name).alias("config_name"),
            "essay_id",
            coalesce("side", lit("unused")).alias("side"),
            when(col(config.labels[0]).isNotNull(), array(*config.labels)).alias(
                "scores"
            ),
        )

    return reduce(DataFrame.union, map(train_and_grade, configs, configs.values()))


def resume_essay_training(
    spark: SparkSession,
    data: Inputs,
    *,
    config: TrainConfig = LINEAR_RUN,
    stop_after: int = 0,
    tokenizer: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Simulate a restart and return the checkpoints of an uninterrupted run and a resumed run."""
    ctx = _EssayTrainingContext(
        Outputs(spark, out, "resume_essay_training"), data, config, tokenizer
    )
    examples = ctx.frozen_examples(ctx.from_table())
    steps_per_epoch = Schedule(config, max(examples.n_train, 1)).epoch_steps
    fit(
        examples,
        ctx.head,
        ctx.run(config, "resumed"),
        (stop_after + 1) * steps_per_epoch,
    )
    rows = [
        (mode, checkpoint.epoch, checkpoint.params, checkpoint.val_loss)
        for mode in ("straight", "resumed")
        for checkpoint in fit(examples, ctx.head, ctx.run(config, mode)).checkpoints
    ]
    return create_small_df(
        spark, rows, "mode string, epoch int, params array<double>, val_loss double"
    )


def finetune_essay_encoder(
    spark: SparkSession,
    data: Inputs,
    *,
    config: TrainConfig = COSINE_RUN,
    encoder_rate: float = 0.05,
    tokenizer: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Fine-tune the encoder and head jointly, and return each essay's encoder state and scores."""
    ctx = _EssayTrainingContext(
        Outputs(spark, out, "finetune_essay_encoder"), data, config, tokenizer
    )
    scorer = EncoderScorer(
        ctx.encoder.layers, len(config.labels), MIDDLE_SCORE, encoder_rate
    )
    run = ctx.run(config, f"runs/encoder_rate_{encoder_rate}")
    examples = ctx.token_examples(ctx.from_table())
    return _write_best_predictions(
        ctx.outputs, examples, scorer, run, "state", "scores"
    )


def fit_head_full_batch(
    spark: SparkSession,
    data: Inputs,
    *,
    config: TrainConfig = FULL_BATCH_RUN,
    tokenizer: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Fit the head with full-batch gradients, so the training log is the same on any cluster."""
    ctx = _EssayTrainingContext(
        Outputs(spark, out, "fit_head_full_batch"), data, config, tokenizer
    )
    examples = ctx.frozen_examples(ctx.from_table())
    (result,) = fit_full_batch(examples, ctx.head, [ctx.run(config)], config.epochs)
    ctx.outputs.report(run=result.run.path, val_loss=result.steps[-1].val_loss)
    rows = [
        (s.step, s.learning_rate, s.train_loss, s.grad_norm, s.val_loss)
        for s in result.steps
    ]
    schema = "step int, learning_rate double, train_loss double, grad_norm double, val_loss double"
    return create_small_df(spark, rows, schema)


def head_learning_rate_sweep(
    spark: SparkSession,
    data: Inputs,
    *,
    config: TrainConfig = FULL_BATCH_RUN,
    peak_rates: Sequence[float] = (0.00002, 0.0002, 0.002, 0.02, 0.2),
    schedules: Sequence[str] = ("cosine", "linear"),
    tokenizer: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Grid-search the head's learning rate and schedule, and save the best model.

    All runs share each pass over the data.
    """
    ctx = _EssayTrainingContext(
        Outputs(spark, out, "head_learning_rate_sweep"), data, config, tokenizer
    )
    param_grid = sorted(product(peak_rates, schedules))
    runs = [
        ctx.run(replace(config, learning_rate=lr, lr_schedule=schedule))
        for lr, schedule in param_grid
    ]
    results = fit_full_batch(
        ctx.frozen_examples(ctx.from_table()), ctx.head, runs, config.epochs
    )

    best = min(results, key=lambda result: result.steps[-1].val_loss)
    best.run.grader(ctx.head.layers(best.state.params)).save(
        ctx.outputs.table("best_model")
    )
    ctx.outputs.report(best_run=best.run.path, runs=[run.path for run in runs])
    rows = [
        (
            *hyperparams,
            result.steps[-1].val_loss,
            result.steps[-1].val_mcrmse,
            result is best,
        )
        for hyperparams, result in zip(param_grid, results, strict=True)
    ]
    schema = """peak_rate double, lr_schedule string,
        val_loss double, val_mcrmse double, is_best boolean"""
    return create_small_df(spark, rows, schema)


def fit_intent_head(
    spark: SparkSession,
    data: Inputs,
    *,
    column: str = VECTOR_COLUMN,
    width: int = VECTOR_WIDTH,
    key: Sequence[str] = VECTOR_KEY,
    out: str | None = None,
) -> DataFrame:
    """Fit a linear classifier on the base vectors as a cheap alternative to vector search."""
    outputs = Outputs(spark, out, "fit_intent_head")
    split = split_holdout(read_search_vectors(spark, data, column, width, key))
    head = fit_classifier(split.train.filter("target IS NOT NULL"), "target", width)
    head = outputs.table("head").replace(head).read()
    predictions = classify(split.test, head).selectExpr(
        "id AS vec_id", "target", "predicted"
    )
    predictions = outputs.table("predictions").replace(predictions).read()
    labelled_df = predictions.filter("target IS NOT NULL")
    outputs.report(**accuracy(labelled_df, "predicted", "target").first().asDict())
    return predictions
