"""Input readers, row validation and holdout splits shared by the jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from modelyard.functions.arrays import is_finite_vector, vector_validation_error
from modelyard.operators.corpus import parse_splits
from modelyard.operators.datasets import Split, score_error_expr, train_test_split
from modelyard.operators.requests import decode_texts
from modelyard.operators.skew import (
    deduplicate_scan,
    is_scan_balanced,
    repartition_small_scan,
)
from modelyard.operators.versions import (
    file_manifest,
    filter_files_by_version,
    get_nth_versions,
)
from modelyard.sources.corpus import read_embeddings, read_split_json
from modelyard.sources.outputs import Outputs
from modelyard.sources.tables import (
    MEASURES,
    Inputs,
    read_parquet,
    read_table,
    create_small_df,
    table_path,
)
from modelyard.workspace import materialize

VECTOR_COLUMN = "emb"
VECTOR_WIDTH = 128
VECTOR_KEY = ("vec_id",)
STATE_WIDTH = 32
HEAD_PARAMS = len(MEASURES) * (STATE_WIDTH + 1)

# Maximum encoder sequence length, in tokens, for each kind of text.
ESSAY_TOKENS = 512
UTTERANCE_TOKENS = 77
REQUEST_TOKENS = 16


def finite_vectors(spark: SparkSession, data: Inputs) -> DataFrame:
    """Read the ``intent_vectors`` rows with a complete, finite ``emb``, including zero vectors."""
    return read_table(spark, data, "intent_vectors").filter(
        is_finite_vector("emb", VECTOR_WIDTH)
    )


def read_search_vectors(
    spark: SparkSession,
    data: Inputs,
    column: str = VECTOR_COLUMN,
    width: int = VECTOR_WIDTH,
    key: Sequence[str] = VECTOR_KEY,
    outputs: Outputs | None = None,
    *,
    keep: bool = True,
) -> DataFrame:
    """Read ``id, vector, target`` from ``intent_vectors`` where ``column`` is valid and non-zero.

    Invalid rows are quarantined if ``outputs`` is given. Raises ``ValueError`` if the table has
    only invalid rows. ``keep`` materializes the rows for multi-pass jobs; set it to false to skip
    materialization when the scan is already balanced.
    """
    scan = read_embeddings(spark, table_path(data, "intent_vectors"), column, key).drop(
        "intent"
    )
    error_expr = vector_validation_error("vector", width, allow_zero=False)
    validated = scan.selectExpr("*", f"{error_expr} AS problem")
    if not is_scan_balanced(scan):
        validated = repartition_small_scan(validated, keep=True)
    elif keep:
        validated = materialize(validated)
    if outputs is not None:
        outputs.quarantine(validated.filter("problem IS NOT NULL"), "vectors")
    valid_vectors = validated.filter("problem IS NULL").drop("problem")
    if valid_vectors.isEmpty() and (rejected := validated.select("problem").first()):
        raise ValueError(
            f"{column} holds no usable vector of width {width}: {rejected.problem}"
        )
    return valid_vectors


def split_holdout(vectors: DataFrame) -> Split:
    """Split the vectors into a query set (20%) and a base set (80%)."""
    return train_test_split(vectors, ["id"])


def filter_graded_essays(
    essays: DataFrame, outputs: Outputs | None = None, labels: Sequence[str] = MEASURES
) -> DataFrame:
    """Keep essays with text and valid ``labels``; quarantine the rest if ``outputs`` is given."""
    text_error = "IF(full_text != '', NULL, 'no_text')"
    score_errors = (
        f"concat('{measure}_', {score_error_expr(measure)})" for measure in labels
    )
    error_expr = f"coalesce({text_error}, {', '.join(score_errors)})"
    if outputs is not None:
        validated = essays.selectExpr("*", f"{error_expr} AS problem")
        outputs.quarantine(validated.filter("problem IS NOT NULL"), "essays")
    return essays.filter(f"{error_expr} IS NULL")


def read_corpus_pairs(
    outputs: Outputs,
    data: Inputs,
    json_files: str | None = None,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read the valid pairs from ``intent_files``, or from the files under ``json_files``.

    Invalid entries are quarantined. The input is parsed only once for both outputs.
    """
    if json_files:
        entries = materialize(read_split_json(outputs.spark, json_files, split_bytes))
    else:
        entries = materialize(
            parse_splits(
                repartition_small_scan(read_table(outputs.spark, data, "intent_files"))
            )
        )
    rejected = entries.filter("problem IS NOT NULL").drop("row_no", "intent", "target")
    outputs.quarantine(rejected, "corpus")
    return entries.filter("problem IS NULL").drop("path", "problem")


def read_selected_files(
    spark: SparkSession,
    data: Inputs,
    versions: Mapping[str, int] | None,
    default: int = -1,
    files: DataFrame | None = None,
) -> DataFrame:
    """Return the files of the given dataset ``versions``, or of every dataset's n-th version.

    ``default`` is that index: 0 is the first version and -1 the latest. Files are selected from
    ``files``, which defaults to ``dataset_files``. Raises ``LookupError`` for an unknown version.
    """
    if files is None:
        files = read_table(spark, data, "dataset_files").drop("modified_at")
    if versions is None:
        return filter_files_by_version(files, get_nth_versions(files, default))
    requested = create_small_df(
        spark, list(versions.items()), "dataset string, version_no int"
    )
    if unknown := requested.subtract(
        files.select(*requested.columns).distinct()
    ).first():
        raise LookupError(
            f"dataset {unknown.dataset!r} has no version {unknown.version_no}"
        )
    return filter_files_by_version(files, requested)


def read_selected_manifests(
    spark: SparkSession,
    data: Inputs,
    versions: Mapping[str, int] | None,
    manifests: str | None,
    default: int = -1,
) -> DataFrame:
    """Build manifests for ``read_selected_files``, or select them from a stored manifest table."""
    if manifests is None:
        return file_manifest(read_selected_files(spark, data, versions, default))
    return read_selected_files(
        spark, data, versions, default, read_parquet(spark, manifests)
    )


def read_videos(
    spark: SparkSession, data: Inputs, locations: str | None = None
) -> DataFrame:
    """Read ``path, content`` from ``videos``, or ``path, location`` from ``locations`` if given."""
    if locations is None:
        return read_table(spark, data, "videos")
    video_locations = read_parquet(spark, locations, "path string, location string")
    return video_locations.groupBy("path").agg(F.min("location").alias("location"))


def read_distinct_videos(
    spark: SparkSession, data: Inputs, locations: str | None = None
) -> DataFrame:
    """Return the result of ``read_videos``, deduplicated by path."""
    videos = read_videos(spark, data, locations)
    return videos if locations else deduplicate_scan(videos, "path")


def filter_requests_by_endpoint(
    requests: DataFrame, endpoint: str, payload_column: str
) -> DataFrame:
    """Select ``request_id`` and ``payload_column`` for one endpoint, keeping duplicates."""
    return requests.filter(col("endpoint") == endpoint).select(
        "request_id", payload_column
    )


def read_embed_request_texts(
    spark: SparkSession, data: Inputs, outputs: Outputs
) -> DataFrame:
    """Explode valid, distinct ``embed`` requests into ``request_id, n_texts, text_no, text``."""
    requests = filter_requests_by_endpoint(
        read_table(spark, data, "serving_requests"), "embed", "texts"
    )
    decoded = materialize(decode_texts(requests.distinct()))
    outputs.quarantine(
        decoded.filter("error IS NOT NULL").select("request_id", "error"), "requests"
    )
    return decoded.selectExpr(
        "request_id", "size(texts) AS n_texts", "posexplode(texts) AS (text_no, text)"
    )
