"""Technical indicators: moving-average crossovers, MACD and RSI."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.models.series import trailing_window, read_prices, symbol_window
from tapehouse.operators.trailing import sum_of_blocks
from tapehouse.schemas import NUMBER, columns, concat_schemas

# Relative tolerance for comparing averages, so floating-point noise on a flat price does not trigger a crossover.
CROSSOVER_TOLERANCE = 1e-9

INDICATORS = ("ema_12", "ema_26", "macd_signal", "rsi_14")


def detect_sma_crossovers(
    prices: DataFrame, short_days: int = 50, long_days: int = 200
) -> DataFrame:
    """Return the days on which the short SMA crosses above the long SMA ('up') or falls back to or below it ('down')."""
    block_size = math.gcd(short_days, long_days)
    sma_cols = {
        f"avg_{days}": sum_of_blocks("block_sum", block_size, days, symbol_window())
        / days
        for days in (short_days, long_days)
    }
    fast_sma, slow_sma = map(F.col, sma_cols)
    return (
        prices.withColumn("block_sum", F.sum("price").over(trailing_window(block_size)))
        .withColumns({**sma_cols, "days": F.row_number().over(symbol_window())})
        .where(F.col("days") >= long_days)
        .withColumn(
            "direction",
            F.when(
                fast_sma - slow_sma > slow_sma * CROSSOVER_TOLERANCE, "up"
            ).otherwise("down"),
        )
        .withColumn(
            "has_crossed",
            F.col("direction") != F.lag("direction").over(symbol_window()),
        )
        .where("has_crossed")
        .select("symbol", "date", "direction", "price", *sma_cols)
    )


def compute_macd_and_rsi(prices: DataFrame) -> DataFrame:
    """Compute the 12- and 26-day EMAs, the MACD signal line and the 14-day RSI for each daily price.

    EMAs are recursive and cannot be expressed as window functions. Each task instead streams its sorted partition
    through pandas, many tickers at a time, holding at most one Arrow batch and one ticker's history in memory.
    """

    def with_indicators(table: pa.Table) -> pa.Table:
        ticker_ids = (
            table["symbol"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        price = table["price"].to_pandas()

        def compute_ema(values: pd.Series, alpha: float) -> pd.Series:
            return (
                values.groupby(ticker_ids)
                .ewm(alpha=alpha, adjust=False)
                .mean()
                .reset_index(drop=True)
            )

        fast_ema = compute_ema(price, 2 / 13)
        slow_ema = compute_ema(price, 2 / 27)
        delta = price.groupby(ticker_ids).diff()
        avg_gain = compute_ema(delta.clip(lower=0), 1 / 14)
        avg_loss = compute_ema((-delta).clip(lower=0), 1 / 14)
        indicators = (
            fast_ema,
            slow_ema,
            compute_ema(fast_ema - slow_ema, 2 / 10),
            100 * avg_gain / (avg_gain + avg_loss),
        )
        return pa.table(
            [*table.columns, *map(pa.array, indicators)],
            [*table.column_names, *INDICATORS],
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            last_ticker_offset = table["symbol"].index(table["symbol"][-1]).as_py()
            pending_batches = table[last_ticker_offset:].to_batches()
            if last_ticker_offset:
                yield from with_indicators(table[:last_ticker_offset]).to_batches()
        if pending_batches:
            yield from with_indicators(
                pa.Table.from_batches(pending_batches)
            ).to_batches()

    sorted_prices = (
        prices.select("symbol", "date", "price")
        .repartition("symbol")
        .sortWithinPartitions("symbol", "date")
    )
    schema = concat_schemas(
        sorted_prices.schema, columns(**dict.fromkeys(INDICATORS, NUMBER))
    )
    return sorted_prices.mapInArrow(process_partition, schema)


def moving_average_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days on which a ticker's 50-day moving average crosses its 200-day moving average."""
    return detect_sma_crossovers(read_prices(spark, folder))


def exponential_price_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Return MACD and RSI over each ticker's full price history."""
    return compute_macd_and_rsi(read_prices(spark, folder))
