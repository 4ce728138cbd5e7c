"""Read a table by logical name from an export, a warehouse or a landing zone, detecting the folder type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapehouse.schemas import TableSpec
from tapehouse.sinks.warehouse import Warehouse
from tapehouse.sources.exports import Export
from tapehouse.sources.feeds import FEEDS
from tapehouse.sources.files import stream_parquet
from tapehouse.sources.landing import Landing

_FEED_BY_PAYLOAD_TABLE = {feed.payloads.name: feed for feed in FEEDS}


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read the table's current rows as a batch DataFrame."""
    export = Export(spark, folder)
    if export.has(spec):
        return export.read(spec)
    if spec.name in _FEED_BY_PAYLOAD_TABLE:
        return Landing(spark, folder).read(_FEED_BY_PAYLOAD_TABLE[spec.name])
    return Warehouse(spark, folder).read(spec)


def stream_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read the table as a streaming DataFrame.

    For a warehouse staging table, each committed row is emitted once. Data attached while the stream is running is
    picked up on the next restart.
    """
    export = Export(spark, folder)
    if export.has(spec):
        return export.stream(spec)
    if spec.name in _FEED_BY_PAYLOAD_TABLE:
        return Landing(spark, folder).stream(_FEED_BY_PAYLOAD_TABLE[spec.name])
    return stream_parquet(
        spark, spec, *Warehouse(spark, folder).existing(spec).locations()
    )
