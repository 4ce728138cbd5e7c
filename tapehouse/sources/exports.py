"""Read a folder of exported tables and run warehouse jobs against it without modifying it."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tapehouse.folders import Folder
from tapehouse.schemas import TableSpec, require_columns
from tapehouse.session import new_scratch_folder, run_concurrently
from tapehouse.sinks.warehouse import Warehouse
from tapehouse.sources.feeds import Feed
from tapehouse.sources.files import stream_parquet
from tapehouse.sources.landing import Landing


class Export:
    """A read-only folder with one Parquet file or folder per table, named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    def has(self, spec: TableSpec) -> bool:
        return Folder(self.spark, self.folder).has(f"{spec.name}.parquet")

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.schema).parquet(self._checked_path(spec))

    def stream(self, spec: TableSpec) -> DataFrame:
        return stream_parquet(self.spark, spec, self._checked_path(spec))

    def attach_to(self, warehouse: Warehouse, *specs: TableSpec) -> None:
        """Attach tables to a warehouse to make them writable. No data is copied, and appends never modify the export."""
        run_concurrently(
            self.spark,
            lambda spec: warehouse.table(spec).attach(self.path(spec)),
            specs,
        )

    def scratch_warehouse(self, *specs: TableSpec) -> Warehouse:
        """Create a warehouse in the shared scratch space with the given tables attached."""
        warehouse = Warehouse.scratch(self.spark)
        self.attach_to(warehouse, *specs)
        return warehouse

    def deliver_to(self, landing_zone: Landing, *feeds: Feed) -> None:
        """Restore archived payloads to a landing zone as JSON files ready for ingestion."""
        run_concurrently(
            self.spark,
            lambda feed: landing_zone.deliver(feed, self.read(feed.payloads)),
            feeds,
        )

    def scratch_landing(self, *feeds: Feed) -> Landing:
        """Create a landing zone in the shared scratch space, populated with the given feeds' archived payloads."""
        landing_zone = Landing(self.spark, new_scratch_folder(self.spark))
        self.deliver_to(landing_zone, *feeds)
        return landing_zone

    def _checked_path(self, spec: TableSpec) -> str:
        """Validate that a table has all required columns and return its path. An empty folder is accepted."""
        try:
            require_columns(spec, self.spark.read.parquet(self.path(spec)).columns)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        return self.path(spec)
