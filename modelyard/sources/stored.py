"""Output tables with atomic commits that tolerate reruns, restarts and executor loss.

Every write goes to a new numbered subfolder, a *commit*, and becomes visible only once Spark has
written its ``_SUCCESS`` marker. A table consists of its latest full commit plus subsequent appends.
Readers therefore never see a partial write, and no job ever overwrites or deletes a path.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from modelyard.sources.files import Files

SUCCESS_MARKER = "_SUCCESS"
NUM_BUCKETS = 16
MAX_LISTED_CLUSTERS = 1024
SMALL_FILE = "part-0.parquet"
_LAYOUT_FILE = "layout.json"
_COMMIT_PATTERN = re.compile(r"/commit=(\d+)-(full|part)-(\w*)$")


@dataclass(frozen=True)
class Commit:
    number: int
    is_full: bool
    label: str
    path: str


@dataclass(frozen=True)
class FileFormat:
    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


def to_parquet_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink)
    return sink.getvalue().to_pybytes()


class CommitFolder:
    """A folder of numbered commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.files = Files(spark)

    def _listed(self, suffix: str) -> list[Commit]:
        paths = (
            p.removesuffix(suffix)
            for p in self.files.glob(self.path, f"commit=*{suffix}")
        )
        return [
            Commit(int(match[1]), match[2] == "full", match[3], path)
            for path in paths
            if (match := _COMMIT_PATTERN.search(path))
        ]

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        return self._listed(f"/{SUCCESS_MARKER}")

    def live(self) -> list[Commit]:
        """Return the latest full commit and all subsequent appends."""
        commits = self.commits()
        start = max(
            (i for i, commit in enumerate(commits) if commit.is_full), default=0
        )
        return commits[start:]

    def stale(self) -> list[str]:
        """Return paths of superseded and aborted commits, deletable once no reader uses them."""
        live_commits = self.live()
        latest_number = live_commits[-1].number if live_commits else 0
        return [
            c.path
            for c in self._listed("")
            if c not in live_commits and c.number < latest_number
        ]

    def exists(self) -> bool:
        return bool(self.commits())

    def commit(
        self, write: Callable[[str], None], *, is_full: bool, label: str = ""
    ) -> None:
        """Call ``write`` on the next commit folder. It must write the success marker last."""
        if not re.fullmatch(r"\w*", label):
            raise ValueError(
                f"a label holds only letters, digits and underscores: {label!r}"
            )
        number = max((commit.number for commit in self._listed("")), default=0) + 1
        write(
            f"{self.path}/commit={number:09d}-{'full' if is_full else 'part'}-{label}"
        )

    def put(
        self, contents: Mapping[str, bytes], *, is_full: bool = True, label: str = ""
    ) -> None:
        """Atomically commit a few small files, such as a model or a report."""

        def write(folder: str) -> None:
            for name, content in {**contents, SUCCESS_MARKER: b""}.items():
                self.files.create(f"{folder}/{name}", content)

        self.commit(write, is_full=is_full, label=label)

    def get(self, name: str) -> bytes:
        """Read a file from the latest commit."""
        return self.files.read(f"{self.newest().path}/{name}")

    def newest(self) -> Commit:
        return self._require_live()[-1]

    def holds(self, label: str) -> bool:
        """Return whether there is exactly one live commit and it has this label."""
        return bool(label) and [commit.label for commit in self.live()] == [label]

    def has_label(self, label: str) -> bool:
        """Return whether any commit, live or superseded, has this label."""
        return bool(label) and any(commit.label == label for commit in self.commits())

    def _require_live(self) -> list[Commit]:
        live_commits = self.live()
        if not live_commits:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return live_commits


class StoredTable(CommitFolder):
    """A table that supports atomic replace and append.

    With ``cluster_by``, rows are hash-partitioned on that column into a fixed number of buckets and
    sorted by it. A lookup of one value then scans one bucket, whatever the column's cardinality.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        schema: StructType | str | None = None,
        cluster_by: str | None = None,
        file_format: FileFormat = PARQUET,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.cluster_by = cluster_by
        self.file_format = file_format

    def declare(self, schema: StructType | str) -> None:
        """Set the schema if unset. A table with a schema reads as empty before its first commit."""
        self.schema = self.schema or schema

    def replace(self, df: DataFrame, label: str = "") -> StoredTable:
        """Replace the table's contents with ``df``, unless they already have this ``label``."""
        self.declare(df.schema)
        if self.cluster_by:
            # Rebalancing co-locates rows by value while splitting skewed values across tasks.
            df = df.hint("rebalance", self.cluster_by)
        if not self.holds(label):
            self.commit(
                lambda folder: self._write(df, folder), is_full=True, label=label
            )
        return self

    def append(self, df: DataFrame, label: str = "") -> StoredTable:
        """Append ``df`` without a shuffle, unless a commit with this ``label`` already exists."""
        self.declare(df.schema)
        if not self.has_label(label):
            self.commit(
                lambda folder: self._write(df, folder), is_full=False, label=label
            )
        return self

    def replace_small(self, table: pa.Table, label: str = "") -> StoredTable:
        """Replace the table's contents with a small in-memory Arrow table."""
        self.put({SMALL_FILE: to_parquet_bytes(table)}, label=label)
        return self

    def append_small(self, table: pa.Table, label: str = "") -> StoredTable:
        """Like ``append``, but for a small in-memory Arrow table."""
        if not self.has_label(label):
            self.put({SMALL_FILE: to_parquet_bytes(table)}, is_full=False, label=label)
        return self

    def read_small(self) -> pa.Table:
        """Read the Arrow table last written by ``replace_small``."""
        return pq.read_table(pa.BufferReader(self.get(SMALL_FILE)))

    def read(self) -> DataFrame:
        live_commits = self.live()
        return self._resolve(self._scan(live_commits), len(live_commits))

    def read_cluster(self, value: object) -> DataFrame:
        """Read the rows whose ``cluster_by`` column equals ``value``, scanning only its bucket."""
        return self.read_clusters([value])

    def read_clusters(self, values: Sequence[str | int | None]) -> DataFrame:
        """Like ``read_cluster``, but for several values. The filter is pushed down to the scan."""

        def filter_clusters(df: DataFrame) -> DataFrame:
            column = col(self.cluster_by)
            dtype = df.schema[self.cluster_by].dataType
            if all(isinstance(value, int) for value in values):
                df = df.filter(
                    f"{self.cluster_by} IN ({', '.join(map(str, values)) or 'NULL'})"
                )
            else:
                df = df.filter(
                    column.isin(list(values)) | (column.isNull() & (None in values))
                )
            if "bucket" not in df.columns or len(values) > 4 * NUM_BUCKETS:
                return df
            return df.filter(
                col("bucket").isin([_bucket(lit(v).cast(dtype)) for v in values])
            )

        return self._read_selected(filter_clusters)

    def read_matching(self, values_df: DataFrame) -> DataFrame:
        """Read the clusters for a DataFrame of distinct values, pruning the scan if it is small."""
        values = [
            value for (value,) in values_df.limit(MAX_LISTED_CLUSTERS + 1).collect()
        ]
        if len(values) <= MAX_LISTED_CLUSTERS:
            return self.read_clusters(values)
        keys_df = values_df.hint("rebalance")
        return self._read_selected(
            lambda df: df.join(keys_df, self.cluster_by, "left_semi")
        )

    def _read_selected(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        live_commits = self.live()
        return self._resolve(filter_fn(self._scan(live_commits)), len(live_commits))

    def compact(self) -> StoredTable:
        """Rewrite the live commits as a single commit to speed up later reads."""
        return self.replace(self.read())

    def _scan(self, live_commits: list[Commit]) -> DataFrame:
        if not live_commits and self.schema:
            return self.spark.createDataFrame([], self.schema).limit(0)
        live_commits = live_commits or self._require_live()
        reader = self.spark.read.format(self.file_format.name)
        reader = reader.options(basePath=self.path, **self.file_format.read_options)
        return reader.load([commit.path for commit in live_commits], schema=self.schema)

    def _resolve(self, df: DataFrame, n_commits: int) -> DataFrame:
        return df.drop("commit", "bucket")

    def _write(self, df: DataFrame, folder: str) -> None:
        if {"commit", "bucket"} & set(df.columns):
            raise ValueError(
                "the column names commit and bucket are taken by the table's folders"
            )
        partition_cols = []
        if self.cluster_by:
            partition_cols = ["bucket"]
            df = df.withColumn("bucket", _bucket(col(self.cluster_by)))
            df = df.sortWithinPartitions("bucket", self.cluster_by)
        writer = df.write.format(self.file_format.name).options(
            **self.file_format.write_options
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_cols).save(folder)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only the incoming rows, regardless of table size. Reads return the row with
    the highest ``version`` for each key, breaking ties by the latest commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        version: str = "commit",
        keys_stay_in_cluster: bool = False,
        **table_options,
    ):
        super().__init__(spark, path, **table_options)
        self.key = list(key)
        self.version = version
        self.keys_stay_in_cluster = keys_stay_in_cluster

    def upsert(self, df: DataFrame, label: str = "") -> KeyedTable:
        """Insert or update rows. Keys must be unique within ``df``."""
        self.append(df, label)
        return self

    def read_history(self) -> DataFrame:
        """Read all rows since the last compaction, including superseded ones, without a shuffle."""
        return self._resolve(self._scan(self.live()), n_commits=1)

    def _write(self, df: DataFrame, folder: str) -> None:
        _record_layout(self, key=self.key, version=self.version)
        super()._write(df, folder)

    def _read_selected(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        # An upsert may have moved a key to another cluster, which only a full scan can detect.
        if (
            self.cluster_by not in self.key
            and not self.keys_stay_in_cluster
            and self.live()[1:]
        ):
            return filter_fn(self.read())
        return super()._read_selected(filter_fn)

    def _resolve(self, df: DataFrame, n_commits: int) -> DataFrame:
        if n_commits > 1:
            # Keys are unique within a commit. A leading hash column makes the sort much faster.
            df = df.withColumn("_hash", xxhash64(*self.key)).repartition("_hash")
            newest_first = desc(self.version), desc("commit")
            window = Window.partitionBy("_hash", *self.key).orderBy(*newest_first)
            df = df.withColumn("_age", row_number().over(window)).filter("_age = 1")
        return df.drop("_hash", "_age", "commit", "bucket")


class GroupedTable(StoredTable):
    """A table where each append fully replaces the groups present in the incoming rows."""

    def __init__(
        self, spark: SparkSession, path: str, group: Sequence[str], **table_options
    ):
        super().__init__(spark, path, **table_options)
        self.group = list(group)

    def has_label(self, label: str) -> bool:
        """Check only the latest commit, since an older commit's groups may have been replaced."""
        return super().has_label(label) and self.newest().label == label

    def _write(self, df: DataFrame, folder: str) -> None:
        _record_layout(self, group=self.group)
        super()._write(df, folder)

    def _resolve(self, df: DataFrame, n_commits: int) -> DataFrame:
        current_df = df
        if n_commits > 1:
            latest_commits = df.groupBy(*self.group).agg(
                F.max("commit").alias("commit")
            )
            current_df = df.join(latest_commits, [*self.group, "commit"], "left_semi")
        return super()._resolve(current_df.select(*df.columns), n_commits)


def _record_layout(table: StoredTable, **layout) -> None:
    layout_folder = CommitFolder(table.spark, f"{table.path}/_layout")
    if not layout_folder.exists():
        layout_folder.put({_LAYOUT_FILE: json.dumps(layout).encode()})


def open_table(
    spark: SparkSession, path: str, schema: str | None = None
) -> StoredTable:
    """Open the table at ``path``, using its saved layout to filter out superseded rows on read."""
    layout_folder = CommitFolder(spark, f"{path}/_layout")
    layout = (
        json.loads(layout_folder.get(_LAYOUT_FILE)) if layout_folder.exists() else {}
    )
    table_cls = (
        KeyedTable
        if "key" in layout
        else GroupedTable if "group" in layout else StoredTable
    )
    return table_cls(spark, path, schema=schema, **layout)


def _bucket(column: Column) -> Column:
    return pmod(xxhash64(column), lit(NUM_BUCKETS)).cast("int")
