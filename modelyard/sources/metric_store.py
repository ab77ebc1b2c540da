"""Metric log storage: an upsert table for all experiments, plus CSV and Parquet exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators.runs import STEP_KEY, get_latest_values
from modelyard.sources.csv_files import NUMBERS_CSV
from modelyard.sources.stored import PARQUET, KeyedTable, StoredTable
from modelyard.workspace import materialize

_FORMATS = {"csv": NUMBERS_CSV, "parquet": PARQUET}
_SCHEMA = """run_id bigint, metric string, step bigint, experiment string, epoch int,
    value double, weight int, logged_at timestamp_ntz"""
_PARTITION_SCHEMA = "run_id bigint, experiment string"


class MetricStore:
    """Stores one row per run, metric and step, clustered by experiment.

    The row with the latest ``logged_at`` is kept, so batches can be late, duplicated or out of
    order. The cost of a load depends on the batch size, not the store size, unless a stored run has
    moved to another experiment, in which case the whole store is reclustered first.
    """

    def __init__(self, spark: SparkSession, path: str):
        table_options = {
            "schema": _SCHEMA,
            "cluster_by": "experiment",
            "keys_stay_in_cluster": True,
        }
        self.table = KeyedTable(spark, path, STEP_KEY, "logged_at", **table_options)
        self._filing = StoredTable(spark, f"{path}/_runs", schema=_PARTITION_SCHEMA)

    def load(self, batches: Mapping[str, DataFrame], runs: DataFrame) -> None:
        """Upsert log rows under their run's experiment, skipping batch labels already loaded."""
        runs = materialize(runs.select("run_id", "experiment"))
        if self.table.exists() and not self._moved_rows(runs).isEmpty():
            self.table.replace(
                self.read().drop("experiment").join(runs, "run_id", "left")
            )
        self._filing.replace(runs)
        for label, batch in batches.items():
            self.table.upsert(
                get_latest_values(batch).join(runs, "run_id", "left"), label
            )

    def _moved_rows(self, runs: DataFrame) -> DataFrame:
        previous_runs = self._filing.read().withColumnRenamed(
            "experiment", "filed_under"
        )
        moved_runs = runs.join(previous_runs, "run_id", "full").filter(
            "NOT experiment <=> filed_under"
        )
        return (
            moved_runs
            if moved_runs.isEmpty()
            else self.table.read_history().join(moved_runs, "run_id", "semi")
        )

    def compact(self) -> None:
        """Merge the loaded batches into one commit so that reads need no shuffle."""
        if len(self.table.live()) > 1:
            self.table.compact()

    def compact_when_doubled(self) -> None:
        """Compact once the number of commits has doubled, to limit write amplification."""
        if (live_commits := self.table.live()) and len(live_commits) > live_commits[
            0
        ].number:
            self.compact()

    def read(self) -> DataFrame:
        return self.table.read()

    def read_experiment(self, experiment: str | None) -> DataFrame:
        """Read one experiment's log without scanning others. None selects runs without one."""
        return self.table.read_cluster(experiment)


def write_metrics(log: DataFrame, path: str, file_format: str = "csv") -> None:
    """Export a long- or wide-format log at full precision as ``csv`` with header or ``parquet``."""
    StoredTable(log.sparkSession, path, file_format=_FORMATS[file_format]).replace(log)


def read_metrics(
    spark: SparkSession, path: str, schema: str, file_format: str = "csv"
) -> DataFrame:
    """Read the runs exported by ``write_metrics`` into a single DataFrame."""
    return StoredTable(
        spark, path, schema=schema, file_format=_FORMATS[file_format]
    ).read()
