"""Market-wide metrics: top movers, breadth, return distribution, beta and momentum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.functions.numbers import correlation, has_multiple_values
from tapehouse.models.series import (
    calendar_window,
    compute_daily_returns,
    filter_not_null,
    read_prices,
    symbol_window,
    with_market_return,
)
from tapehouse.operators.dedupe import top_n_per_key
from tapehouse.operators.ranking import with_row_number

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def get_top_movers(prices: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` gainers and top `count` losers per date, breaking ties by symbol."""
    daily_return = F.col("daily_return")
    side = F.when(daily_return > 0, "gainer").otherwise("loser")
    movers = (
        compute_daily_returns(prices).filter(daily_return != 0).withColumn("side", side)
    )
    top_movers = top_n_per_key(
        movers, ["date", "side"], [F.abs(daily_return).desc(), "symbol"], count
    )
    return top_movers.select("date", "side", "place", "symbol", "price", "daily_return")


def compute_market_breadth(prices: DataFrame) -> DataFrame:
    """Count advancing, declining and unchanged tickers per date, and compute the cumulative advance-decline line."""
    price_changes = filter_not_null(
        prices.withColumn(
            "move", F.col("price") - F.lag("price").over(symbol_window())
        ),
        "move",
    )
    return (
        price_changes.groupBy("date")
        .agg(
            F.count_if(F.col("move") > 0).alias("advancers"),
            F.count_if(F.col("move") < 0).alias("decliners"),
            F.count_if(F.col("move") == 0).alias("unchanged"),
        )
        .withColumn(
            "advance_decline_line",
            F.sum(F.col("advancers") - F.col("decliners")).over(calendar_window()),
        )
    )


def compute_return_quantiles(prices: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate daily return quantiles across tickers, using mergeable sketches with rank error 1 / `accuracy`."""
    quantiles = F.percentile_approx(
        "daily_return", list(RETURN_QUANTILES.values()), accuracy
    )
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(RETURN_QUANTILES)
    ]
    return (
        compute_daily_returns(prices)
        .groupBy("date")
        .agg(F.count("*").alias("symbols"), *quantile_cols)
    )


def compute_betas(prices: DataFrame, min_observations: int = 60) -> DataFrame:
    """Regress each ticker's returns on market returns (OLS). Coefficients are null if the market return is constant."""
    ticker_col = "daily_return"
    market_col = "market_return"
    beta = F.when(
        has_multiple_values(market_col),
        F.try_divide(F.covar_pop(ticker_col, market_col), F.var_pop(market_col)),
    )
    return (
        with_market_return(compute_daily_returns(prices))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("observations"),
            beta.alias("beta"),
            (F.avg(ticker_col) - beta * F.avg(market_col)).alias("alpha"),
            correlation(ticker_col, market_col).alias("correlation"),
        )
        .filter(F.col("observations") >= min_observations)
    )


def compute_momentum_signals(prices: DataFrame, months: int = 3) -> DataFrame:
    """Compute `momentum` (return over the prior `months`) and `outcome` (that month's return) per ticker and month."""
    month_ends = prices.groupBy(
        "symbol", F.trunc("date", "month").alias("month_start")
    ).agg(F.max_by("price", "date").alias("price"))
    month_window = Window.partitionBy("symbol").orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )

    def lag_price(lag_months: int) -> Column:
        return F.max("price").over(month_window.rangeBetween(-lag_months, -lag_months))

    signals = month_ends.select(
        "symbol",
        "month_start",
        (lag_price(1) / lag_price(1 + months) - 1).alias("momentum"),
        (F.col("price") / lag_price(1) - 1).alias("outcome"),
    )
    return filter_not_null(signals, "momentum")


def compute_quintile_returns(signals: DataFrame) -> DataFrame:
    """Compute mean momentum and return per month and momentum quintile. Quintile 1 has the lowest momentum."""
    quintile = (F.floor(5 * (F.col("place") - 1) / F.col("group_size")) + 1).cast("int")
    return (
        with_row_number(signals, ["month_start"], ["momentum", "symbol"])
        .groupBy("month_start", quintile.alias("quintile"))
        .agg(
            F.count("*").alias("symbols"),
            F.avg("momentum").alias("mean_momentum"),
            F.avg("outcome").alias("mean_return"),
        )
    )


def top_daily_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each trading day."""
    return get_top_movers(read_prices(spark, folder))


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of advancing and declining tickers, with the advance-decline line."""
    return compute_market_breadth(read_prices(spark, folder))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of returns across all tickers for each trading day."""
    return compute_return_quantiles(read_prices(spark, folder))


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Return beta, daily alpha and market correlation for each ticker with at least 60 daily returns."""
    return compute_betas(read_prices(spark, folder))


def momentum_quintile_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly returns by quintile of prior three-month return, to measure momentum persistence."""
    return compute_quintile_returns(
        compute_momentum_signals(read_prices(spark, folder))
    )
