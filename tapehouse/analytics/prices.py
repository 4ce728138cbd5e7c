"""Per-ticker time series metrics: returns, ranges, drawdowns, splits, volume and monthly bars."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.functions.numbers import is_positive
from tapehouse.models.series import (
    TRADING_DAYS_PER_YEAR,
    deduplicate_bars,
    filter_not_null,
    trailing_window,
    preceding_window,
    read_bars,
    read_prices,
    symbol_window,
    with_returns,
)
from tapehouse.operators.trailing import with_trailing_extremes


def with_volatility(prices: DataFrame, days: int = 20) -> DataFrame:
    """Add the daily return and the annualised volatility of the last `days` returns (null until the window is full)."""
    annual_volatility = F.stddev_samp("daily_return").over(
        trailing_window(days)
    ) * math.sqrt(TRADING_DAYS_PER_YEAR)
    has_full_window = F.row_number().over(symbol_window()) > days
    return with_returns(prices).withColumn(
        f"volatility_{days}", F.when(has_full_window, annual_volatility)
    )


def compute_52_week_ranges(prices: DataFrame) -> DataFrame:
    """Compute the high and low over the 365 days ending on each date, and flag new highs and lows."""
    price = F.col("price")
    return with_trailing_extremes(prices, "symbol", "date", "price", days=364).select(
        *prices.columns,
        F.greatest(price, "earlier_high").alias("year_high"),
        F.least(price, "earlier_low").alias("year_low"),
        F.coalesce(price > F.col("earlier_high"), F.lit(False)).alias("new_high"),
        F.coalesce(price < F.col("earlier_low"), F.lit(False)).alias("new_low"),
    )


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates.

    Ties resolve to the earliest trough and the latest peak. The dates are null if the price never declined.
    """
    running_peak = F.max(F.struct("price", "date")).over(symbol_window())
    drawdown = F.struct(
        (F.col("price") / F.col("peak.price") - 1).alias("change"), "date", "peak"
    )
    has_recovered = (F.col("date") > F.col("worst.date")) & (
        F.col("price") >= F.col("worst.peak.price")
    )
    has_drawdown = F.col("worst.change") < 0
    return (
        prices.withColumn("peak", running_peak)
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy("symbol")))
        .groupBy("symbol")
        .agg(
            F.max(F.abs("worst.change")).alias("max_drawdown"),
            F.max(F.when(has_drawdown, F.col("worst.peak.date"))).alias("peak_date"),
            F.max(F.when(has_drawdown, F.col("worst.date"))).alias("trough_date"),
            F.min(F.when(has_drawdown & has_recovered, F.col("date"))).alias(
                "recovery_date"
            ),
        )
    )


def detect_splits(
    bars: DataFrame, upper_threshold: float = 1.2, lower_threshold: float = 0.8
) -> DataFrame:
    """Return the days on which close / adjclose changes by more than a dividend would explain.

    A 2-for-1 split has a `split_ratio` of about 2.
    """
    adjustment_factor = F.col("close") / F.col("adjclose")
    split_ratio = F.col("split_ratio")
    return (
        deduplicate_bars(bars, "close", "adjclose")
        .filter(is_positive("close", "adjclose"))
        .select(
            "symbol",
            "date",
            F.lag("date").over(symbol_window()).alias("previous_date"),
            F.try_divide(
                F.lag(adjustment_factor).over(symbol_window()), adjustment_factor
            ).alias("split_ratio"),
        )
        .withColumn(
            "kind",
            F.when(split_ratio > upper_threshold, "split").when(
                split_ratio < lower_threshold, "reverse_split"
            ),
        )
        .filter(F.col("kind").isNotNull())
    )


def get_daily_volumes(bars: DataFrame) -> DataFrame:
    """Return the maximum `volume` per ticker and date, ignoring negative values."""
    valid_bars = filter_not_null(bars, "symbol", "date").filter(F.col("volume") >= 0)
    return valid_bars.groupBy("symbol", "date").agg(F.max("volume").alias("volume"))


def detect_volume_spikes(
    bars: DataFrame, days: int = 20, multiplier: int = 3
) -> DataFrame:
    """Return the days on which volume exceeds `multiplier` times the ticker's mean over the previous `days` days."""
    lookback_window = preceding_window(days)
    total_volume = F.when(
        F.count("*").over(lookback_window) == days,
        F.sum(F.col("volume").cast("double")).over(lookback_window),
    )
    avg_volume = F.col("total") / days
    # Cross-multiply instead of dividing so the comparison stays exact for a volume right at the threshold.
    is_spike = F.col("volume").cast("double") * days > F.col("total") * multiplier
    return (
        get_daily_volumes(bars)
        .withColumn("total", total_volume)
        .filter((F.col("total") > 0) & is_spike)
        .withColumns(
            {"average_volume": avg_volume, "spike_ratio": F.col("volume") / avg_volume}
        )
        .drop("total")
    )


def aggregate_monthly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate daily bars with valid OHLC prices and volume into one bar per ticker and calendar month."""
    return (
        deduplicate_bars(bars, "open", "high", "low", "close", "volume")
        .filter(is_positive("open", "high", "low", "close") & (F.col("volume") >= 0))
        .groupBy("symbol", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "date").alias("close"),
            F.sum("volume").alias("volume"),
            F.try_divide(
                F.sum(F.col("close") * F.col("volume")), F.sum("volume")
            ).alias("average_price"),
            F.count("*").cast("int").alias("trading_days"),
        )
    )


def daily_returns_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's daily price, return and trailing 20-day annualised volatility."""
    return with_volatility(read_prices(spark, folder))


def yearly_price_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's rolling 52-week high and low, with flags for new highs and lows."""
    return compute_52_week_ranges(read_prices(spark, folder))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's maximum drawdown and its recovery date."""
    return compute_max_drawdowns(read_prices(spark, folder))


def price_adjustment_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return stock splits and reverse splits inferred from the unadjusted and adjusted closes."""
    return detect_splits(read_bars(spark, folder))


def volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days on which a ticker's volume exceeded three times its prior 20-day average."""
    return detect_volume_spikes(read_bars(spark, folder))


def monthly_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's monthly OHLCV bars and volume-weighted average close."""
    return aggregate_monthly_bars(read_bars(spark, folder))
