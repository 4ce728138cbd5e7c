"""Versioned Parquet tables with atomic, exactly-once writes."""

from __future__ import annotations

import copy
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection
from contextlib import suppress
from datetime import date
from functools import reduce
from heapq import nsmallest
from itertools import chain, pairwise
from pathlib import PurePosixPath

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tapehouse.errors import InvalidInput
from tapehouse.folders import Folder
from tapehouse.operators.joins import lookup_join
from tapehouse.schemas import (
    INTEGER,
    NUMBER,
    Partitioning,
    TableSpec,
    concat_schemas,
    empty_dataframe,
    null_columns,
    require_columns,
)
from tapehouse.session import default_setting, materialize
from tapehouse.sinks.commits import (
    NULL_PARTITION,
    WRITE_PREFIX,
    BatchId,
    Commit,
    Partition,
    hidden,
    is_own,
    find_latest_version,
    partition_of,
)

Partitions = Collection[Partition]

TARGET_FILE_BYTES = 128 * 2**20

LAYOUT_FOLDER = f"{WRITE_PREFIX}000000-layout"

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class Table:
    """A table snapshot, pinned to the version it was opened at and advanced by writes through this instance.

    A write fails if another job has committed in the meantime. An unpartitioned table has a single partition, None.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        on_commit: Callable[[Table], None] = lambda _: None,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, path)
        self._on_commit = on_commit
        self.head = self._commit_at(find_latest_version(self._folder))
        self._reveal()

    @property
    def exists(self) -> bool:
        return self.head.version > 0

    @property
    def is_blank(self) -> bool:
        """True if the table has no data folders. Does not trigger a Spark job."""
        return not self.head.folders

    # Partitions

    @property
    def partitioning(self) -> Partitioning | None:
        """The stored partitioning. The spec's partitioning takes effect when the table is overwritten."""
        return self.head.partitioning

    def partition_value(self) -> Column:
        return (
            self.partitioning.value() if self.partitioning else F.lit(None).cast("date")
        )

    def partitions(self) -> set[Partition]:
        return set(map(partition_of, self.head.folders))

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partition values of `df`. The result is bounded by the number of dates and buckets."""
        return {
            row[0] for row in df.select(self.partition_value()).distinct().collect()
        }

    def partitions_between(
        self, column: str, start: date, end: date = date.max
    ) -> set[Partition]:
        """Return the stored partitions that may contain rows with `column` between `start` and `end`, inclusive."""
        if self.partitioning is None or self.partitioning.inputs != {column}:
            return self.partitions()
        return {
            day
            for day in self.partitions()
            if day and self.partitioning.holding(start) <= day <= end
        }

    def rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` to colocate each table partition's rows in as few tasks as their size allows."""
        return (
            df.withColumn("_partition", self.partition_value())
            .hint("rebalance", "_partition")
            .drop("_partition")
        )

    # Reading

    def read(
        self, partitions: Partitions | None = None, *, lineage: bool = False
    ) -> DataFrame:
        """Read all or selected partitions, plus attached data that may overlap them. Pruned folders are not listed."""

        def should_read(name: str) -> bool:
            return (
                partitions is None
                or partition_of(name) in partitions
                or self.partitioning
                and not is_own(name)
            )

        return self._read(list(filter(should_read, self.head.folders)), lineage)

    def read_added(self, commit: Commit) -> DataFrame:
        """Read the rows written by `commit`."""
        return self._read(commit.added, lineage=False)

    def read_since(self, version: int, *, lineage: bool = False) -> DataFrame:
        """Read the rows appended after `version`, excluding rows that were only rewritten."""
        commits = map(self._commit_at, range(version, self.head.version + 1))
        appends = [
            new
            for old, new in pairwise(commits)
            if new.folders == old.folders + new.added
        ]
        return self._read(
            [name for commit in appends for name in commit.added], lineage
        )

    def only_appended_since(self, version: int) -> bool:
        """Return True if every commit after `version` was an append, so `read_since` covers all changes."""
        commits = map(self._commit_at, range(version, self.head.version + 1))
        return all(
            new.folders == old.folders + new.added for old, new in pairwise(commits)
        )

    def before(self, commit: Commit) -> Table:
        """Return a snapshot of this table as of the version preceding `commit`."""
        snapshot = copy.copy(self)
        snapshot.head = self._commit_at(commit.version - 1)
        return snapshot

    def locations(self) -> list[str]:
        """Return the paths whose Parquet files hold exactly an append-only table's rows, including future appends."""
        if not self.spec.append_only:
            raise InvalidInput(
                f"{self.spec.name} is rewritten in place, so its files cannot be followed"
            )
        require_columns(self.spec, self.head.columns)
        return [self._folder.path, *self.head.attached]

    # Writing

    def create(self) -> Commit:
        """Create an empty table if it does not already exist."""
        return self.head if self.exists else self._commit([], [])

    def attach(self, path: str) -> Commit:
        """Register external Parquet data as part of the table, without copying or ever modifying it."""
        if self.partitioning and not self.spec.append_only:
            raise InvalidInput(
                f"{self.spec.name} is partitioned; append the rows instead of attaching them"
            )
        location = Folder(self.spark, path).path
        require_columns(self.spec, self.spark.read.parquet(location).columns)
        return self._commit_of(BatchId(location)) or self._commit(
            self.head.folders, [location], BatchId(location)
        )

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> Commit:
        """Append `df`. If `batch_id` is already committed, skip the write and return the original commit."""
        return self.replace_partitions(df, (), batch_id)

    def replace(self, df: DataFrame) -> Commit:
        """Overwrite the table with `df`, using the spec's partitioning."""
        self._refuse_if_append_only()
        return self._commit([], self._write(df, self.spec.partitioning), fresh=True)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Partitions,
        batch_id: BatchId | None = None,
        *,
        rebalance: bool = True,
    ) -> Commit:
        """Atomically drop the given partitions and append `df`, leaving all other files untouched.

        `rebalance` can be disabled if `df` is already clustered by partition.
        """
        retained = self.head.folders
        if partitions:
            self._refuse_if_append_only()
            retained = [
                folder for folder in retained if partition_of(folder) not in partitions
            ]
        return self._commit_of(batch_id) or self._commit(
            retained, self._write(df, self.partitioning, rebalance), batch_id
        )

    # Maintenance

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> Commit:
        """Compact each partition's small files into files of about `target_bytes`, without changing any rows.

        Folders with a file of at least that size are skipped. Small attached files are copied, never modified.
        """
        if not (folder_sizes := self._scattered(target_bytes)):
            return self.head
        df = self._read(sorted(folder_sizes), lineage=True).withColumn(
            "_partition", self.partition_value()
        )
        row_counts = materialize(df.groupBy("_partition").count())
        row_fraction = F.col("count") / row_counts.select(F.sum("count")).scalar()
        file_counts = row_counts.select(
            "_partition",
            F.ceil(row_fraction * sum(folder_sizes.values()) / target_bytes).alias(
                "_files"
            ),
        )
        file_index = F.pmod(F.hash(*self.spec.columns), "_files")
        repartitioned_df = lookup_join(
            df, F.broadcast(file_counts), ["_partition"]
        ).repartition("_partition", file_index)
        compacted_folders = self._write(
            repartitioned_df, self.partitioning, rebalance=False
        )
        added = (
            list(map(hidden, compacted_folders))
            if self.spec.append_only
            else compacted_folders
        )
        return self._commit(
            [name for name in self.head.folders if name not in folder_sizes], added
        )

    def unused_folders(self) -> list[str]:
        """Return the paths that were replaced or never committed. They are safe to delete between jobs."""
        live_folders = set(self.head.folders)
        live_ancestors = {
            str(parent)
            for name in live_folders
            for parent in PurePosixPath(name).parents
        }

        def find_unused(name: str) -> list[str]:
            if name in live_ancestors:
                return [
                    path
                    for child in self._folder.names(name)
                    for path in find_unused(f"{name}/{child}")
                ]
            return [] if name in live_folders else [f"{self._folder.path}/{name}"]

        # Views and streams still read an append-only table's visible write folders after compaction.
        write_folders = filter(is_own, self._folder.names(hidden_too=True))
        return [
            path
            for name in write_folders
            if name == hidden(name) or not self.spec.append_only
            for path in find_unused(name)
        ]

    def _scattered(self, target_bytes: int) -> dict[str, int]:
        """Return the size in bytes of each small-file folder, for partitions where two files fit in `target_bytes`."""
        sizes_by_partition: dict[Partition, dict[str, list[int]]] = defaultdict(dict)
        attached_sizes = {}
        for name in self.head.folders:
            sizes = list(
                Folder(
                    self.spark, f"{self._folder.path}/{name}" if is_own(name) else name
                ).file_sizes()
            )
            if max(sizes, default=0) < target_bytes:
                (
                    sizes_by_partition[partition_of(name)]
                    if is_own(name)
                    else attached_sizes
                )[name] = sizes
        candidates = {}
        for managed_sizes in sizes_by_partition.values() or [{}]:
            smallest = nsmallest(
                2, chain(*managed_sizes.values(), *attached_sizes.values())
            )
            if len(smallest) == 2 and sum(smallest) <= target_bytes:
                candidates |= managed_sizes | attached_sizes
        return {name: sum(sizes) for name, sizes in candidates.items()}

    def _read(self, folders: list[str], lineage: bool) -> DataFrame:
        require_columns(self.spec, self.head.columns)
        lineage_fields = self.spec.lineage if lineage else []
        schema = concat_schemas(self.spec.schema, lineage_fields)
        reader = self.spark.read.schema(self.spec.schema)
        dfs = [
            reader.parquet(path).select("*", *null_columns(lineage_fields))
            for path in folders
            if not is_own(path)
        ]
        if managed_paths := [
            f"{self._folder.path}/{name}" for name in folders if is_own(name)
        ]:
            # By default, Spark launches one listing task per folder.
            with default_setting(
                self.spark,
                _LISTING_PARALLELISM_SETTING,
                self.spark.sparkContext.defaultParallelism,
            ):
                dfs.append(
                    self.spark.read.schema(schema)
                    .options(**self._discovery())
                    .parquet(*managed_paths)
                )
        if not dfs:
            return empty_dataframe(self.spark, schema)
        return reduce(
            DataFrame.unionByName, [df.select(*schema.fieldNames()) for df in dfs]
        )

    def _discovery(self) -> dict[str, str]:
        """Return partition discovery options. Only daily partitions need them, as the date is stored only in the path."""
        needs_discovery = (
            self.partitioning
            and self.partitioning.column
            and self.partitioning.granularity == "day"
        )
        return {"basePath": self._folder.path} if needs_discovery else {}

    def _write(
        self, df: DataFrame, partitioning: Partitioning | None, rebalance: bool = True
    ) -> list[str]:
        """Write `df` to a new, uncommitted folder and return the relative paths of its leaf folders.

        Rebalancing keeps the file count per partition low and splits skewed partitions across tasks. Writes to
        append-only tables skip that shuffle.
        """
        require_columns(self.spec, df.columns)
        lineage_fields = [
            column for column in self.spec.lineage if column.name in df.columns
        ]
        partition_columns = partitioning.folder_columns() if partitioning else {}
        df = df.to(concat_schemas(self.spec.schema, lineage_fields)).withColumns(
            partition_columns
        )
        if rebalance and partition_columns and not self.spec.append_only:
            df = df.hint("rebalance", *partition_columns)
        name = f"{WRITE_PREFIX}{self.head.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        target = hidden(name) if self.spec.append_only else name
        _create_writer(df).partitionBy(*partition_columns).parquet(
            f"{self._folder.path}/{target}"
        )
        leaf_paths = [""]
        for _ in partition_columns:
            leaf_paths = [
                f"{leaf}/{child}"
                for leaf in leaf_paths
                for child in self._folder.names(target + leaf)
            ]
        return [name + leaf for leaf in leaf_paths]

    def _write_layout(self) -> None:
        """Write an empty Parquet file so readers of the folder can infer the schema before any data arrives."""
        if self._folder.has(LAYOUT_FOLDER):
            return
        buffer = pa.BufferOutputStream()
        temp_folder = f"{hidden(LAYOUT_FOLDER)}-{uuid.uuid4().hex[:8]}"
        pq.write_table(
            to_arrow_schema(
                concat_schemas(self.spec.schema, self.spec.lineage)
            ).empty_table(),
            buffer,
        )
        partition_folders = [
            f"{name}={NULL_PARTITION}"
            for name in (self.partitioning or Partitioning()).folder_columns()
        ]
        self._folder.write_bytes(
            "/".join([temp_folder, *partition_folders, "columns.parquet"]),
            buffer.getvalue().to_pybytes(),
        )
        self._folder.reveal(temp_folder, LAYOUT_FOLDER)

    def _reveal(self) -> None:
        """Rename the latest write's hidden folder to publish it. If its job crashed first, the next job does so."""
        name = self.head.added[0].partition("/")[0] if self.head.added else ""
        if (
            self.spec.append_only
            and name.startswith(WRITE_PREFIX)
            and not self._folder.has(name)
        ):
            with suppress(FileExistsError):
                self._folder.reveal(hidden(name), name)

    def _refuse_if_append_only(self) -> None:
        if self.spec.append_only:
            raise InvalidInput(f"{self.spec.name} is append-only")

    def _commit(
        self,
        retained: list[str],
        added: list[str],
        batch_id: BatchId | None = None,
        fresh: bool = False,
    ) -> Commit:
        commit = Commit(
            version=self.head.version + 1,
            columns=self._commit_at(0).columns if fresh else self.head.columns,
            partitioning=self.spec.partitioning if fresh else self.partitioning,
            folders=retained + added,
            added=added,
            batches=self.head.batches
            | ({batch_id.writer: batch_id.number} if batch_id else {}),
            attached=self.head.attached + [name for name in added if not is_own(name)],
        )
        if self.spec.append_only and not self.exists:
            self._write_layout()
        commit.save(self._folder)
        self.head = commit
        self._reveal()
        self._on_commit(self)
        return commit

    def _commit_at(self, version: int) -> Commit:
        if version == 0:
            column_types = {
                column.name: column.dataType.simpleString()
                for column in self.spec.schema
            }
            return Commit(columns=column_types, partitioning=self.spec.partitioning)
        return Commit.load(self._folder, version)

    def _commit_of(self, batch_id: BatchId | None) -> Commit | None:
        """Return the commit that wrote `batch_id`, or None if the batch has not been committed."""
        found, commit = None, self.head
        while commit.includes(batch_id):
            found = commit
            commit = self._commit_at(commit.version - 1)
        return found


def _create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer with Parquet dictionary encoding disabled for high-cardinality prices, volumes and IDs."""
    high_cardinality_fields = [
        column
        for column in df.schema
        if column.dataType in (NUMBER, INTEGER) or column.name.endswith("_id")
    ]
    return df.write.options(
        **{
            f"parquet.enable.dictionary#{column.name}": "false"
            for column in high_cardinality_fields
        }
    )
