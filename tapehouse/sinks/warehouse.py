"""The warehouse root folder, which holds tables, streaming checkpoints and fitted models."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapehouse.errors import MissingInput
from tapehouse.folders import Folder
from tapehouse.schemas import TableSpec
from tapehouse.session import new_scratch_folder
from tapehouse.sinks.table import LAYOUT_FOLDER, Table

BUCKETS_SETTING = "spark.tapehouse.buckets"


class _View(NamedTuple):
    root: str
    source: TableSpec
    select_from: Callable[[str], str]
    locations: list[str]


# Temporary views are session-scoped, so track which warehouse backs each view per session.
_VIEWS: WeakKeyDictionary[SparkSession, dict[str, _View]] = WeakKeyDictionary()


class Warehouse:
    """Opens tables by logical name and exposes them to Spark SQL.

    Set `spark.tapehouse.buckets.<table>` to override a table's bucket count when it is next created or rebuilt.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._views = _VIEWS.setdefault(spark, {})

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch space."""
        return cls(spark, new_scratch_folder(spark))

    @classmethod
    def at_or_scratch(cls, spark: SparkSession, root: str | None) -> Warehouse:
        return cls(spark, root) if root else cls.scratch(spark)

    def table(self, spec: TableSpec) -> Table:
        """Open a table at its latest version. The table does not have to exist yet."""
        if spec.partitioning and (
            num_buckets := self.spark.conf.get(f"{BUCKETS_SETTING}.{spec.name}", None)
        ):
            spec = dataclasses.replace(
                spec,
                partitioning=dataclasses.replace(
                    spec.partitioning, buckets=int(num_buckets)
                ),
            )
        return Table(
            self.spark,
            f"{self.root}/{spec.name}",
            spec,
            on_commit=self._follow_attachments,
        )

    def existing(self, spec: TableSpec) -> Table:
        """Open a table, raising `MissingInput` if it does not exist."""
        table = self.table(spec)
        if not table.exists:
            raise MissingInput(f"There is no table {spec.name} in {self.root}")
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table, which must exist and have all of its declared columns."""
        return self.existing(spec).read()

    def publish_table(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back. Readers see the previous version until the write commits."""
        table = self.table(spec)
        table.replace(df)
        return table.read()

    def publish_view(
        self, name: str, source: TableSpec, build_query: Callable[[str], str]
    ) -> None:
        """Register a temporary view over an append-only table. `build_query` returns its SQL for a given relation.

        The view is stored as SQL text, so each query re-lists the table's files and sees appends from any process.
        """
        locations = self.existing(source).locations()
        projection = ", ".join(
            f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in source.schema
        )
        union_sql = " UNION ALL ".join(
            f"SELECT {projection} FROM parquet.`{path.replace('`', '``')}`"
            for path in locations
        )
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {build_query(f'({union_sql})')}"
        )
        self._views[name] = _View(self.root, source, build_query, locations)

    def register_tables(self) -> list[str]:
        """Register every stored table as a temporary view and return the view names.

        Views of append-only tables reflect later appends. Others are pinned to the current version until the next call.
        """
        root, names = Folder(self.spark, self.root), []
        for name in root.names():
            if not (
                column_types := self.table(TableSpec(name, StructType())).head.columns
            ):
                continue
            schema = StructType.fromDDL(
                ", ".join(
                    f"`{column}` {data_type}"
                    for column, data_type in column_types.items()
                )
            )
            spec = TableSpec(
                name, schema, append_only=root.has(f"{name}/{LAYOUT_FOLDER}")
            )
            if spec.append_only:
                self.publish_view(name, spec, "SELECT * FROM {}".format)
            else:
                self.read(spec).createOrReplaceTempView(name)
            names.append(name)
        return names

    def checkpoint_folder(self, job_name: str) -> str:
        return f"{self.root}/checkpoints/{job_name}"

    def model_folder(self, model_name: str) -> str:
        return f"{self.root}/fitted/{model_name}"

    def _follow_attachments(self, table: Table) -> None:
        """Refresh the session's views of `table` to include newly attached paths, which are outside its folder."""
        for name, view in list(self._views.items()):
            if (view.root, view.source) == (
                self.root,
                table.spec,
            ) and view.locations != table.locations():
                self.publish_view(name, view.source, view.select_from)
