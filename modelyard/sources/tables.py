"""Schemas and batch and streaming readers for the input tables."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.sources.files import Files, escape_glob
from modelyard.sources.stored import open_table

Inputs = str | Mapping[str, str]
"""A folder containing ``<table>.parquet`` for each table, or a mapping from table name to path."""

MEASURES = ("cohesion", "syntax", "vocabulary", "phraseology", "grammar", "conventions")
"""The six essay scores, in the order used by every score vector."""

SCHEMAS = {
    "model_registry": """model_name string, vocab array<string>, exported binary,
        layers array<struct<layer: string, weight: array<array<float>>, bias: array<float>>>""",
    "essays": "essay_id bigint, full_text string, "
    + ", ".join(f"{m} double" for m in MEASURES),
    "intent_files": "file_id bigint, path string, body string",
    "intent_vectors": "vec_id bigint, emb array<float>, intent string, target string",
    "serving_requests": """request_id bigint, received_at timestamp_ntz, endpoint string,
        body string, texts array<binary>""",
    "tensor_dumps": """call_id bigint, backend string, tensor string, dtype string,
        shape array<int>, ints array<bigint>, floats array<float>""",
    "train_runs": """run_id bigint, experiment string, started_at timestamp_ntz,
        learning_rate double, dropout double, batch_size int, lr_schedule string,
        warmup_steps bigint, training_steps bigint,
        checkpoints array<struct<epoch: int, params: array<float>>>""",
    "metric_logs": """run_id bigint, metric string, epoch int, step bigint, value double,
        weight int, logged_at timestamp_ntz""",
    "essay_predictions": """run_id bigint, epoch int, essay_id bigint, view_no int,
        scores array<float>""",
    "dataset_files": """dataset string, version_no int, path string, content binary,
        modified_at timestamp_ntz""",
    "store_objects": """object_hash string, store_name string, content binary,
        stored_at timestamp_ntz""",
    "videos": "path string, content binary",
    "compressed_videos": "video_id bigint, path string, content binary",
}


def table_path(data: Inputs, name: str) -> str:
    return str(data[name]) if isinstance(data, Mapping) else f"{data}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read plain Parquet files, or the current snapshot of a ``StoredTable``."""
    table = open_table(spark, path, schema)
    return table.read() if table.exists() else spark.read.load(path, "parquet", schema)


def read_table(spark: SparkSession, data: Inputs, name: str) -> DataFrame:
    """Read an input table, inferring the schema from its files if none is declared."""
    return read_parquet(spark, table_path(data, name), SCHEMAS.get(name))


def stream_table(
    spark: SparkSession,
    data: Inputs,
    name: str,
    files_per_batch: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Stream a table's files as they arrive, at most ``files_per_batch`` per micro-batch."""
    path = table_path(data, name)
    if Files(spark).is_file(path):
        # The file source requires a folder or a glob, so express a single file as a glob.
        folder, sep, filename = escape_glob(path).rpartition("/")
        path = f"{folder}{sep}{{{filename}}}"
    # By default, Spark ignores new files with a timestamp over a week older than the latest file.
    reader = spark.readStream.schema(schema or SCHEMAS[name]).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def compute_fingerprint(
    spark: SparkSession, data: Inputs, *names: str, settings: object = ""
) -> str:
    """Hash the named tables' file metadata and ``settings`` to detect changes to either."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files_df = reader.load([table_path(data, name) for name in names])
    digest = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
    return hashlib.sha256(f"{digest}:{settings}".encode()).hexdigest()[:16]


def create_small_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from a few summary rows, such as one per setting or epoch."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(to_arrow_table(rows, struct_type), struct_type)


def to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
