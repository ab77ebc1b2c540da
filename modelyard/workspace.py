"""Shared cluster storage for checkpoints, intermediate results and the package archive.

Intermediate results are never stored on an executor's local disk, so losing an executor only
requires retrying the tasks that were running on it.
"""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from modelyard.sources.files import Files

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="modelyard-")
        )
    return context.getCheckpointDir()


def new_work_folder(spark: SparkSession, name: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per application."""
    context = spark.sparkContext
    with _ship_lock:
        # A package imported from an archive was already distributed through --py-files.
        if context not in _shipped_contexts and _PACKAGE_DIR.is_dir():
            path = f"{new_work_folder(spark, _PACKAGE_DIR.name)}.zip"
            Files(spark).create(path, _build_package_archive())
            context.addPyFile(path)
            _shipped_contexts.add(context)


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
