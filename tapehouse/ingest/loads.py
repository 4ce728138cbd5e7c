"""The four feed loaders, which append landed payloads to the staging tables.

Each loader reads the landing zone as a file stream, so a run processes only new files. Every payload's status is
recorded in the feed's load log, which is also used to deduplicate payloads that land more than once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapehouse.ingest.verdicts import (
    REJECTED,
    validate_payloads,
    resolve_payload_statuses,
    without_copies,
)
from tapehouse.operators.dedupe import max_row_per_key
from tapehouse.operators.joins import union_all
from tapehouse.schemas import DATE, INTEGER, TEXT, TableSpec, columns
from tapehouse.session import cached, materialize, run_concurrently
from tapehouse.sinks.commits import BatchId
from tapehouse.sinks.streams import write_stream
from tapehouse.sinks.table import Table
from tapehouse.sinks.warehouse import Warehouse
from tapehouse.sources.exports import Export
from tapehouse.sources.feeds import HISTORY, NEWS, OVERVIEWS, QUOTES, Feed
from tapehouse.sources.landing import Landing


def load_log(feed: Feed) -> TableSpec:
    """Return the spec of a feed's load log, which records each payload's status and any failure reason."""
    return TableSpec(
        f"{feed.name}_load_log",
        columns(
            payload_id=INTEGER,
            load_id=INTEGER,
            fetch_date=DATE,
            status=TEXT,
            reason=TEXT,
            row_count=INTEGER,
        ),
    )


class ParsedBatch(NamedTuple):
    """A batch's parsed `records`, with validation results split into `new` payloads and `stale` duplicates."""

    records: DataFrame
    new: DataFrame
    stale: DataFrame
    recent_log: DataFrame | None


@contextmanager
def inspected(
    feed: Feed, payloads: DataFrame, log: Table, parse: Callable[[DataFrame], DataFrame]
) -> Iterator[ParsedBatch]:
    """Parse, validate and deduplicate a batch, reading it once and without shuffling its records.

    A payload copy is stale if its ID is already in the log or another copy in the batch supersedes it.
    A batch is a fixed list of files, so a retried task assigns the same copy IDs.
    """
    with cached(
        parse(payloads.withColumn("copy", F.monotonically_increasing_id())),
        at_once=False,
    ) as records:
        validated = materialize(validate_payloads(feed, records))
        payload_id_aggs = [
            F.count("*"),
            F.count_distinct(F.struct("payload_id")),
            F.min("payload_id"),
        ]
        copy_count, distinct_count, min_payload_id, min_load_id = validated.agg(
            *payload_id_aggs, F.min("load_id")
        ).first()
        new, recent_log = validated, None
        if distinct_count < copy_count:
            new = max_row_per_key(
                new, ["payload_id"], by=["fetch_date", "load_id", "body_hash"]
            )
        if not log.is_blank:
            # IDs tend to increase over time, so these lower bounds let the scan skip most of the log.
            recent_log = log.read().filter(
                (F.col("payload_id") >= min_payload_id)
                | (F.col("load_id") >= min_load_id)
            )
            new = materialize(new.join(recent_log, "payload_id", "left_anti"))
        stale = (
            validated.limit(0)
            if new is validated
            else validated.join(new, "copy", "left_anti")
        )
        yield ParsedBatch(records, new, stale, recent_log)


def load_batch(
    warehouse: Warehouse, feed: Feed, payloads: DataFrame, batch: BatchId
) -> None:
    """Validate new payloads, append the accepted ones and log every status. Idempotent, even after partial failure."""
    log = warehouse.table(load_log(feed))
    if log.head.includes(batch):
        return
    with inspected(feed, payloads, log, feed.records) as parsed:
        statuses = resolve_payload_statuses(feed, parsed.new, parsed.recent_log)
        if feed.loads_span_payloads:
            # Materialize so that the joins and the log scan are not recomputed for each use below.
            statuses = materialize(statuses)
        excluded = union_all(
            [parsed.stale, statuses.filter(F.col("status") == REJECTED)]
        )
        warehouse.table(feed.staging).append(
            without_copies(parsed.records.filter("is_entry"), excluded), batch
        )
        log.append(statuses, batch)


def start_load(
    landing: Landing, warehouse: Warehouse, feed: Feed, every: str | None = None
) -> StreamingQuery:
    """Start a streaming load of a feed's available files. With a trigger interval `every`, run until stopped."""
    payloads = landing.stream(feed)
    return write_stream(
        payloads,
        warehouse,
        f"load_{feed.name}",
        partial(load_batch, warehouse, feed),
        every,
    )


def load_feeds(landing: Landing, warehouse: Warehouse, *feeds: Feed) -> None:
    """Load all landed payloads for the given feeds concurrently, and ensure their staging tables exist."""

    def load_feed(feed: Feed) -> None:
        if landing.has(feed):
            start_load(landing, warehouse, feed).awaitTermination()
        warehouse.table(feed.staging).create()

    run_concurrently(warehouse.spark, load_feed, feeds)


def load_and_report(landing: Landing, warehouse: Warehouse, *feeds: Feed) -> DataFrame:
    """Load the feeds and return this run's payload and row counts by feed and status."""
    start_versions = {
        feed.name: warehouse.table(load_log(feed)).head.version for feed in feeds
    }
    load_feeds(landing, warehouse, *feeds)
    entries = union_all(
        warehouse.table(load_log(feed))
        .read_since(start_versions[feed.name])
        .withColumn("feed", F.lit(feed.name))
        for feed in feeds
    )
    counts = entries.groupBy("feed", "status").agg(
        F.count("*").alias("payloads"), F.sum("row_count").alias("rows")
    )
    return counts.orderBy("feed", "status")


def _load_export(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    load_feeds(Export(spark, folder).scratch_landing(feed), warehouse, feed)
    return warehouse.read(feed.staging)


def load_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archived history payloads and return the daily bars added to `historical_data`."""
    return _load_export(spark, folder, HISTORY)


def load_daily_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archived quote payloads and return the quotes added to `daily_quotes`, with UTC dates."""
    return _load_export(spark, folder, QUOTES)


def load_company_overviews(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archived overview runs and return the `company_info_data` snapshots. Failed requests are skipped."""
    return _load_export(spark, folder, OVERVIEWS)


def load_news_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archived news payloads and return the `news_data` rows: the first three articles per ticker feed."""
    return _load_export(spark, folder, NEWS)
