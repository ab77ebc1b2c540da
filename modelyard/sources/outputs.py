"""Output locations for a job's tables, quarantined rows and report."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from modelyard.sources.stored import CommitFolder, KeyedTable, StoredTable
from modelyard.sources.tables import Inputs, compute_fingerprint
from modelyard.workspace import new_work_folder

log = logging.getLogger("modelyard")


class Outputs:
    """A job's output folder: ``path`` if given, otherwise a new folder in the shared workspace."""

    def __init__(self, spark: SparkSession, path: str | None, job: str = "job"):
        self.spark = spark
        self.job = job
        self.is_new = not path
        self.path = str(path) if path else new_work_folder(spark, job)

    def label(self, data: Inputs, *tables: str, settings: object = "") -> str:
        """Return a commit label that lets a restarted job skip work done on the same inputs."""
        return (
            ""
            if self.is_new
            else compute_fingerprint(self.spark, data, *tables, settings=settings)
        )

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def table(self, name: str, **table_options) -> StoredTable:
        return StoredTable(self.spark, self.folder(name), **table_options)

    def keyed_table(self, name: str, key: Sequence[str], **table_options) -> KeyedTable:
        return KeyedTable(self.spark, self.folder(name), key, **table_options)

    def quarantine(self, rejected_df: DataFrame, name: str) -> None:
        """Write rejected input rows to a quarantine table so the data owner can fix them."""
        self.table(f"quarantine/{name}").replace(rejected_df)

    def quarantined(self, name: str) -> DataFrame:
        return self.table(f"quarantine/{name}").read()

    def report(self, **metrics) -> None:
        """Log the job's summary metrics and save them as JSON."""
        report_json = json.dumps(metrics, indent=2)
        CommitFolder(self.spark, self.folder("report")).put(
            {"report.json": report_json.encode()}
        )
        level = logging.ERROR if metrics.get("verdict") == "fail" else logging.INFO
        log.log(level, "%s (%s): %s", self.job, self.path, report_json)

    def last_report(self) -> dict:
        """Return the latest report, or an empty dict if none has been written."""
        reports = CommitFolder(self.spark, self.folder("report"))
        return json.loads(reports.get("report.json")) if reports.exists() else {}

    def verdict(self, checks: DataFrame, pass_condition: str) -> DataFrame:
        """Save ``checks`` and report whether every row satisfies ``pass_condition``."""
        checks = self.table("checks").replace(checks).read()
        n_rows, n_passed = checks.selectExpr(
            "count(*)", f"count_if({pass_condition})"
        ).first()
        verdict = "pass" if n_passed == n_rows else "fail"
        self.report(verdict=verdict, n_rows=n_rows, n_failed=n_rows - n_passed)
        return checks
