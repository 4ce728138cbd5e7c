"""Per-feed pipelines from the landing zone through staging to the target core table.

Each step tracks its own progress, so a rerun resumes where the pipeline stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.ingest.loads import load_feeds
from tapehouse.models.dimensions import rebuild_dim_company, rebuild_dim_news
from tapehouse.models.facts import refresh_fact, build_scratch_fact_warehouse
from tapehouse.models.staging import convert_quotes_to_bars
from tapehouse.schemas import (
    COMPANY_INFO_DATA,
    DAILY_DATA,
    DAILY_QUOTES,
    FACT_STOCKS,
    HISTORICAL_DATA,
    NEWS_DATA,
)
from tapehouse.sinks.commits import BatchId
from tapehouse.sinks.warehouse import Warehouse
from tapehouse.sources.exports import Export
from tapehouse.sources.feeds import HISTORY, NEWS, OVERVIEWS, QUOTES
from tapehouse.sources.landing import Landing


def forward_quotes(warehouse: Warehouse) -> None:
    """Append one bar to `daily_data` for each quote loaded since the last call. Attached quotes are skipped."""
    quotes_table = warehouse.table(DAILY_QUOTES)
    daily_table = warehouse.table(DAILY_DATA)
    forwarded_version = daily_table.head.batches.get(DAILY_QUOTES.name, 0)
    new_quotes = quotes_table.read_since(forwarded_version, lineage=True).filter(
        F.col("payload_id").isNotNull()
    )
    daily_table.append(
        convert_quotes_to_bars(new_quotes),
        BatchId(DAILY_QUOTES.name, quotes_table.head.version),
    )


def carry_history(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Load landed price history, refresh the fact table and return the added fact rows."""
    load_feeds(landing, warehouse, HISTORY)
    return _refresh_and_read_added(warehouse)


def carry_quotes(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Load landed quotes, convert them to bars, refresh the fact table and return the added fact rows."""
    load_feeds(landing, warehouse, QUOTES)
    forward_quotes(warehouse)
    return _refresh_and_read_added(warehouse)


def carry_overviews(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Load landed company overviews and return the rebuilt company dimension."""
    load_feeds(landing, warehouse, OVERVIEWS)
    return rebuild_dim_company(warehouse)


def carry_news(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Load landed news and return the rebuilt news dimension."""
    load_feeds(landing, warehouse, NEWS)
    return rebuild_dim_news(warehouse)


def _refresh_and_read_added(warehouse: Warehouse) -> DataFrame:
    # Ensure both source tables exist: in a new warehouse, the other bar feed may not have been loaded yet.
    for spec in (HISTORICAL_DATA, DAILY_DATA):
        warehouse.table(spec).create()
    commit = refresh_fact(warehouse)
    return warehouse.table(FACT_STOCKS).read_added(commit)


def history_feed_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archived history payloads and return the added fact rows. Refetched dates only reach staging."""
    export = Export(spark, folder)
    return carry_history(
        export.scratch_landing(HISTORY), build_scratch_fact_warehouse(export)
    )


def quote_feed_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archived quote payloads and return the added fact rows, one per quote."""
    export = Export(spark, folder)
    return carry_quotes(
        export.scratch_landing(QUOTES), build_scratch_fact_warehouse(export)
    )


def overview_feed_to_dim_company(spark: SparkSession, folder: str) -> DataFrame:
    """Build the company dimension from the existing snapshots and the archived overview payloads."""
    export = Export(spark, folder)
    return carry_overviews(
        export.scratch_landing(OVERVIEWS), export.scratch_warehouse(COMPANY_INFO_DATA)
    )


def news_feed_to_dim_news(spark: SparkSession, folder: str) -> DataFrame:
    """Build the news dimension from the existing articles and the archived news payloads."""
    export = Export(spark, folder)
    return carry_news(export.scratch_landing(NEWS), export.scratch_warehouse(NEWS_DATA))
