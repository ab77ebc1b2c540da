"""Jobs that build embedding tables and analyze their vectors.

``tokenizer`` specifies the tokenizer for all texts: a tokenizer file or a stored model with one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from modelyard.functions.arrays import vector_validation_error
from modelyard.models.text import TextEncoder
from modelyard.operators.inference import embed_texts
from modelyard.operators.skew import (
    broadcast_if_small,
    deal_out,
    lookup,
    repartition_small_scan,
)
from modelyard.operators.tensors import half_precision_errors
from modelyard.operators.vectors import (
    PROJECTION_WIDTHS,
    average_vectors,
    l2_normalize,
    pairwise_distances,
    random_project,
)
from modelyard.plans.inputs import (
    UTTERANCE_TOKENS,
    VECTOR_WIDTH,
    read_selected_files,
    read_corpus_pairs,
    finite_vectors,
)
from modelyard.sources.corpus import synthetic_corpus, write_embeddings
from modelyard.sources.outputs import Outputs
from modelyard.sources.registry import load_text_encoder
from modelyard.sources.stored import GroupedTable
from modelyard.sources.tables import Inputs, compute_fingerprint, read_table, table_path
from modelyard.workspace import materialize


def _embed_utterances(utterances_df: DataFrame, encoder: TextEncoder) -> DataFrame:
    return embed_texts(
        utterances_df,
        "intent",
        encoder,
        UTTERANCE_TOKENS,
        "emb",
        normalize=True,
        widths=PROJECTION_WIDTHS,
    )


def embed_intent_corpus(
    spark: SparkSession,
    data: Inputs,
    *,
    json_files: str | None = None,
    tokenizer: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Embed the corpus and store each utterance with its unit vector and five projections.

    The corpus is read from the ``intent_files`` table, or from the files under ``json_files``. A
    rerun returns the stored table if the input is unchanged and overwrites it otherwise.
    """
    outputs = Outputs(spark, out, "embed_intent_corpus")
    sources = {
        "corpus": json_files or table_path(data, "intent_files"),
        "model": table_path(data, "model_registry"),
    }
    encoder = load_text_encoder(spark, data, tokenizer=tokenizer)
    fingerprint = outputs.label(sources, *sources, settings=encoder.tokenizer.label)
    embeddings_table = outputs.table("embeddings")
    if embeddings_table.holds(fingerprint):
        return embeddings_table.read()

    pairs_df = read_corpus_pairs(outputs, data, json_files).drop(
        "split_name", "entry_no"
    )
    # File sizes are skewed, so repartition the pairs evenly before the expensive embedding step.
    pairs_df = deal_out(pairs_df, "file_id", "row_no")
    embedded_df = _embed_utterances(pairs_df, encoder)
    return write_embeddings(embedded_df, outputs.folder("embeddings"), fingerprint)


def embed_synthetic_corpus(
    spark: SparkSession,
    data: Inputs,
    *,
    n_rows: int | None = None,
    tokenizer: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Embed synthetic numeric texts for load tests, in the same vector spaces as the real corpus.

    ``n_rows`` defaults to the row count of ``intent_vectors``.
    """
    if n_rows is None:
        n_rows = read_table(spark, data, "intent_vectors").count()
    encoder = load_text_encoder(spark, data, tokenizer=tokenizer)
    embedded_df = _embed_utterances(synthetic_corpus(spark, n_rows), encoder)
    outputs = Outputs(spark, out, "embed_synthetic_corpus")
    return write_embeddings(embedded_df, outputs.folder("embeddings"))


def embed_dataset_files(
    spark: SparkSession,
    data: Inputs,
    *,
    versions: Mapping[str, int] | None = None,
    steps_back: int = 0,
    model: str = "text_encoder",
    tokenizer: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Update the file embeddings at ``out`` to the given versions, encoding only new content.

    If ``versions`` is omitted, each dataset is read ``steps_back`` versions before its latest.
    Embeddings are cached by content hash and model, so moved, copied or restored files are marked
    ``reused``. Files that are not valid UTF-8 are marked ``rejected`` and quarantined. Stored rows
    of other datasets are left unchanged.
    """
    outputs = Outputs(spark, out, "embed_dataset_files")
    encoder = load_text_encoder(spark, data, model, tokenizer)
    settings = model + encoder.tokenizer.label
    model_version = compute_fingerprint(
        spark, data, "model_registry", settings=settings
    )
    schema = "object_hash string, embedding array<float>"
    cache_table = outputs.table(f"vectors/{model_version}", schema=schema)
    cached_df = broadcast_if_small(
        cache_table.read().selectExpr("object_hash", "true AS is_known")
    )
    status_expr = """CASE WHEN NOT is_valid_utf8(string(content)) THEN 'rejected'
        WHEN is_known THEN 'reused' ELSE 'computed' END AS status"""
    files_df = materialize(
        read_selected_files(spark, data, versions, -1 - steps_back)
        .selectExpr("dataset", "path", "md5(content) AS object_hash", "content")
        .join(cached_df, "object_hash", "left")
        .selectExpr("dataset", "path", "object_hash", status_expr, "content")
        .withColumn("content", expr("IF(status = 'computed', string(content), NULL)"))
    )
    uncached_df = files_df.filter("status = 'computed'").dropDuplicates(["object_hash"])
    uncached_df = deal_out(uncached_df, "object_hash")
    embedded_df = embed_texts(
        uncached_df, "content", encoder, UTTERANCE_TOKENS, normalize=True
    )
    cache_table.append(embedded_df.select("object_hash", "embedding"))

    manifest_df = files_df.drop("content")
    stored_df = (
        GroupedTable(spark, outputs.folder("files"), ["dataset"])
        .append(manifest_df)
        .read()
    )
    outputs.quarantine(stored_df.filter("status = 'rejected'").drop("status"), "files")
    return lookup(manifest_df, cache_table.read(), ["object_hash"], "left")


def reembed_changed_files(
    spark: SparkSession,
    data: Inputs,
    *,
    model: str = "text_encoder",
    tokenizer: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Embed each dataset's previous version, then incrementally update to the latest version."""
    path = Outputs(spark, out, "reembed_changed_files").path
    embed_dataset_files(
        spark, data, steps_back=1, model=model, tokenizer=tokenizer, out=path
    )
    return embed_dataset_files(spark, data, model=model, tokenizer=tokenizer, out=path)


def normalize_embeddings(spark: SparkSession, data: Inputs) -> DataFrame:
    """Add a validation status to every stored vector and L2-normalize the valid ones."""
    validated_df = read_table(spark, data, "intent_vectors").selectExpr(
        "vec_id",
        "emb",
        f"coalesce({vector_validation_error('emb', VECTOR_WIDTH)}, 'ok') AS status",
    )
    masked_df = validated_df.selectExpr(
        "vec_id", "status", "IF(status = 'ok', emb, NULL) AS emb"
    )
    return l2_normalize(
        repartition_small_scan(masked_df), "emb", "unit_emb", min_norm=1e-12
    ).drop("emb")


def random_project_embeddings(
    spark: SparkSession, data: Inputs, *, seed: int = 42
) -> DataFrame:
    """Randomly project the finite vectors to five widths, approximately preserving similarity."""
    vectors_df = repartition_small_scan(
        finite_vectors(spark, data).select("vec_id", "emb")
    )
    return random_project(vectors_df, "emb", seed=seed).drop("emb")


def half_precision_drift(spark: SparkSession, data: Inputs) -> DataFrame:
    """Measure the rounding error from storing each finite vector as 16-bit floats."""
    vectors_df = repartition_small_scan(
        finite_vectors(spark, data).select("vec_id", "emb")
    )
    return half_precision_errors(vectors_df, "emb", "half_emb").drop("emb")


def class_mean_distances(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute the pairwise Euclidean distances between class mean vectors."""
    labeled_df = finite_vectors(spark, data).filter("target IS NOT NULL")
    means_df = materialize(average_vectors(labeled_df, ["target"], "emb", VECTOR_WIDTH))
    pairs_df = pairwise_distances(
        means_df, "struct(target, n_rows)", "mean", str(means_df.count())
    )
    return pairs_df.selectExpr(
        "left.target AS left_target",
        "right.target AS right_target",
        "left.n_rows AS n_left",
        "right.n_rows AS n_right",
        "distance",
    )
