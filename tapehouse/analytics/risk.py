"""Per-ticker risk metrics: true range, overnight gaps, tail risk and risk-adjusted returns."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.functions.numbers import is_positive, has_multiple_values
from tapehouse.models.series import (
    TRADING_DAYS_PER_YEAR,
    compute_daily_returns,
    deduplicate_bars,
    trailing_window,
    read_bars,
    read_prices,
    symbol_window,
)

OHLC_COLUMNS = ("open", "high", "low", "close")


def adjust_bars(bars: DataFrame) -> DataFrame:
    """Return one valid bar per ticker and date, with OHLC prices scaled by the vendor's close adjustment factor."""
    is_valid = is_positive(*OHLC_COLUMNS, "adjclose") & (F.col("high") >= F.col("low"))
    valid_bars = deduplicate_bars(bars, *OHLC_COLUMNS, "adjclose").filter(is_valid)
    adjustment_factor = F.col("adjclose") / F.col("close")
    adjusted_cols = [
        (F.col(name) * adjustment_factor).alias(name)
        for name in ("open", "high", "low")
    ]
    return valid_bars.select(
        "symbol", "date", *adjusted_cols, F.col("adjclose").alias("close")
    )


def with_true_range(adjusted_bars: DataFrame, days: int = 14) -> DataFrame:
    """Add the overnight gap, the true range and the average true range (ATR) over the last `days` bars."""
    previous_close = F.lag("close").over(symbol_window())
    atr_window = trailing_window(days)
    daily_metrics = {
        "overnight_gap": F.col("open") / previous_close - 1,
        "true_range": F.greatest("high", previous_close)
        - F.least("low", previous_close),
    }
    atr = F.when(
        F.count("*").over(atr_window) == days, F.avg("true_range").over(atr_window)
    )
    return adjusted_bars.withColumns(daily_metrics).withColumn(
        "average_true_range", atr
    )


def compute_risk_metrics(
    prices: DataFrame, min_observations: int = 60, tail_percent: int = 5
) -> DataFrame:
    """Compute annualised return and volatility, Sharpe and Sortino ratios, and tail risk for each ticker.

    The ratios assume a zero risk-free rate. Over the worst `tail_percent` percent of days, `value_at_risk` is the
    minimum loss and `expected_shortfall` is the mean loss.
    """
    daily_return = F.col("daily_return")
    ticker_window = Window.partitionBy("symbol")
    return_rank = F.row_number().over(ticker_window.orderBy(daily_return)) - 1
    tail_loss = F.when(
        return_rank * 100 < F.count("*").over(ticker_window) * tail_percent,
        -daily_return,
    )
    annual_return = F.avg(daily_return) * TRADING_DAYS_PER_YEAR
    annual_volatility = F.stddev_samp(daily_return) * math.sqrt(TRADING_DAYS_PER_YEAR)
    annual_downside_deviation = F.sqrt(
        F.avg(F.least(daily_return, F.lit(0.0)) ** 2) * TRADING_DAYS_PER_YEAR
    )
    return (
        compute_daily_returns(prices)
        .withColumn("tail_loss", tail_loss)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("observations"),
            annual_return.alias("annual_return"),
            annual_volatility.alias("annual_volatility"),
            F.when(
                has_multiple_values("daily_return"),
                F.try_divide(annual_return, annual_volatility),
            ).alias("sharpe_ratio"),
            F.try_divide(annual_return, annual_downside_deviation).alias(
                "sortino_ratio"
            ),
            F.min("tail_loss").alias("value_at_risk"),
            F.avg("tail_loss").alias("expected_shortfall"),
        )
        .filter(F.col("observations") >= min_observations)
    )


def adjusted_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return split-adjusted daily bars with the overnight gap and the 14-day average true range."""
    return with_true_range(adjust_bars(read_bars(spark, folder)))


def ticker_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute return, volatility, Sharpe and Sortino ratios and tail risk per ticker with at least 60 daily returns."""
    return compute_risk_metrics(read_prices(spark, folder))
