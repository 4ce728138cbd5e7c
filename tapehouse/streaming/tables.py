"""Streaming versions of the history load, the fact table and the news dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapehouse.functions.keys import stock_id
from tapehouse.ingest.loads import start_load
from tapehouse.models.repairs import BAR_KEY, DELIVERY_ORDER
from tapehouse.models.staging import news_rows
from tapehouse.operators.merge import merge_greatest
from tapehouse.schemas import (
    BY_DAY,
    DIM_NEWS,
    FACT_STOCKS,
    HISTORICAL_DATA,
    INCOMING_BARS,
    INTEGER,
    TIMESTAMP_NTZ,
    NEWS_DATA,
    TableSpec,
    columns,
    concat_schemas,
)
from tapehouse.sinks.commits import BatchId
from tapehouse.sinks.streams import write_stream
from tapehouse.sinks.warehouse import Warehouse
from tapehouse.sources.exports import Export
from tapehouse.sources.feeds import HISTORY

# Unlike `fact_stocks`, this table has one row per id and records each row's source delivery.
FACT_STOCKS_LIVE = TableSpec(
    "fact_stocks_live",
    concat_schemas(
        FACT_STOCKS.schema, columns(arrival_id=INTEGER, received_at=TIMESTAMP_NTZ)
    ),
    BY_DAY,
)


def start_fact_upsert(
    deliveries: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each bar's latest delivery. Out-of-order deliveries never overwrite newer ones."""

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        merge_greatest(
            warehouse.table(FACT_STOCKS_LIVE),
            batch_df,
            BAR_KEY,
            DELIVERY_ORDER,
            batch_id,
        )

    return write_stream(
        deliveries.select(stock_id(), "*"),
        warehouse,
        FACT_STOCKS_LIVE.name,
        upsert_batch,
        every,
    )


def start_dim_news(
    news: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts staged articles into `dim_news`, with the same result as a full rebuild."""
    key_columns = ["symbol", "url"]
    order_columns = [name for name in NEWS_DATA.columns if name not in key_columns]

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        merge_greatest(
            warehouse.table(DIM_NEWS), batch_df, key_columns, order_columns, batch_id
        )

    return write_stream(news_rows(news), warehouse, DIM_NEWS.name, upsert_batch, every)


def stream_history_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream history from the landing zone and return the ingested bars with their source `payload_id`."""
    landing = Export(spark, folder).scratch_landing(HISTORY)
    warehouse = Warehouse.scratch(spark)
    start_load(landing, warehouse, HISTORY).awaitTermination()
    return (
        warehouse.table(HISTORICAL_DATA)
        .read(lineage=True)
        .select("payload_id", *HISTORICAL_DATA.columns)
    )


def stream_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Run the incoming bars stream to completion and return the day-partitioned fact table."""
    warehouse = Warehouse.scratch(spark)
    start_fact_upsert(
        Export(spark, folder).stream(INCOMING_BARS), warehouse
    ).awaitTermination()
    return warehouse.table(FACT_STOCKS_LIVE).read().drop("received_at")


def stream_dim_news(spark: SparkSession, folder: str) -> DataFrame:
    """Run the staged articles stream to completion and return the news dimension."""
    warehouse = Warehouse.scratch(spark)
    start_dim_news(
        Export(spark, folder).stream(NEWS_DATA), warehouse
    ).awaitTermination()
    return warehouse.table(DIM_NEWS).read()
