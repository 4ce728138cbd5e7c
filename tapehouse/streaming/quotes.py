"""Streaming jobs that maintain half-hour OHLC bars and the latest quote per ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapehouse.functions.numbers import is_positive
from tapehouse.functions.parsing import (
    parse_epoch_seconds,
    parse_number,
    parse_text,
    parse_field,
    utc_date,
)
from tapehouse.models.series import filter_not_null
from tapehouse.operators.incremental import append_new_rows
from tapehouse.operators.joins import lookup_join
from tapehouse.operators.merge import merge_greatest, upsert
from tapehouse.schemas import (
    DAILY_QUOTES,
    DATE,
    TIMESTAMP,
    INTEGER,
    NUMBER,
    QUOTE_PAYLOADS,
    TEXT,
    Partitioning,
    TableSpec,
    columns,
)
from tapehouse.sinks.commits import BatchId
from tapehouse.sinks.streams import write_stream
from tapehouse.sinks.warehouse import Warehouse
from tapehouse.sources.exports import Export
from tapehouse.sources.feeds import QUOTES

BAR_SECONDS = 30 * 60

_BY_DAY_AND_TICKER = Partitioning("date", hashed=["symbol"], buckets=8)
_BAR_KEY = ["symbol", "window_start", "date"]

TICKS = TableSpec(
    "quote_ticks",
    columns(symbol=TEXT, second=INTEGER, price=NUMBER, date=DATE),
    _BY_DAY_AND_TICKER,
)
INTRADAY_BARS = TableSpec(
    "intraday_bars",
    columns(
        symbol=TEXT,
        window_start=TIMESTAMP,
        open=NUMBER,
        high=NUMBER,
        low=NUMBER,
        close=NUMBER,
        ticks=INTEGER,
        date=DATE,
    ),
    _BY_DAY_AND_TICKER,
)
QUOTE_BOARD = TableSpec(
    "quote_board",
    columns(
        symbol=TEXT,
        quote_date=DATE,
        price=NUMBER,
        changespercentage=NUMBER,
        volume=INTEGER,
    ),
    Partitioning(hashed=["symbol"], buckets=16),
)


def quote_ticks(payloads: DataFrame) -> DataFrame:
    """Extract a tick from each quote with a symbol, epoch timestamp and positive price. Other fields are not validated."""
    ticks = QUOTES.entries(
        payloads, QUOTES.entry_type("symbol", "timestamp", "price")
    ).select(
        parse_field(F.col("entry.symbol"), parse_text).alias("symbol"),
        parse_field(F.col("entry.timestamp"), parse_epoch_seconds).alias("second"),
        parse_field(F.col("entry.price"), parse_number).alias("price"),
    )
    return (
        filter_not_null(ticks, "symbol", "second")
        .filter(F.col("price") > 0)
        .withColumn("date", utc_date(F.col("second")))
    )


def build_half_hour_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate deduplicated ticks into half-hour OHLC bars per symbol. Timestamp ties are ordered by ascending price."""
    sort_key = F.struct("second", "price")
    return (
        _with_window_start(ticks)
        .groupBy(*_BAR_KEY)
        .agg(
            F.min(sort_key)["price"].alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max(sort_key)["price"].alias("close"),
            F.count("*").alias("ticks"),
        )
    )


def start_intraday_bars(
    payloads: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that stores deduplicated ticks and recomputes the bars affected by new ones."""

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        ticks = warehouse.table(TICKS)
        commit = append_new_rows(ticks, batch_df, batch_id)
        if commit.added:
            new_ticks = ticks.read_added(commit)
            existing_ticks = _with_window_start(
                ticks.before(commit).read(commit.added_partitions)
            )
            matching_ticks = lookup_join(
                existing_ticks,
                _with_window_start(new_ticks).select(*_BAR_KEY).distinct(),
                _BAR_KEY,
                "left_semi",
            )
            bars = build_half_hour_bars(
                matching_ticks.select(*TICKS.columns).union(new_ticks)
            )
            upsert(warehouse.table(INTRADAY_BARS), bars, _BAR_KEY, batch_id)

    return write_stream(
        quote_ticks(payloads), warehouse, INTRADAY_BARS.name, process_batch, every
    )


def start_quote_board(
    quotes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each ticker's latest quote.

    Quotes have no time of day, so among those with the same date, the highest volume is treated as the latest.
    """
    valid_quotes = filter_not_null(quotes, "symbol", "timestamp").filter(
        is_positive("price")
    )
    order_columns = ["quote_date", "volume", "price", "changespercentage"]

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        merge_greatest(
            warehouse.table(QUOTE_BOARD), batch_df, ["symbol"], order_columns, batch_id
        )

    board_updates = valid_quotes.withColumnRenamed("timestamp", "quote_date").select(
        *QUOTE_BOARD.columns
    )
    return write_stream(
        board_updates, warehouse, QUOTE_BOARD.name, process_batch, every
    )


def _with_window_start(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn(
        "window_start",
        F.timestamp_seconds(F.col("second") - F.pmod("second", F.lit(BAR_SECONDS))),
    )


def stream_intraday_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all exported quote payloads and return the resulting half-hour bars."""
    warehouse = Warehouse.scratch(spark)
    start_intraday_bars(
        Export(spark, folder).stream(QUOTE_PAYLOADS), warehouse
    ).awaitTermination()
    return warehouse.table(INTRADAY_BARS).read().drop("date")


def stream_latest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all exported daily quotes and return the latest quote for each ticker."""
    warehouse = Warehouse.scratch(spark)
    start_quote_board(
        Export(spark, folder).stream(DAILY_QUOTES), warehouse
    ).awaitTermination()
    return warehouse.table(QUOTE_BOARD).read()
