"""Detection of price and volume anomalies that are not explained by the market or by news.

The baseline for each ticker and day is a rolling regression over prior days only: return on market return, and
volume on market volume. The residual variance of each regression determines how large a deviation is normal.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.functions.numbers import is_positive
from tapehouse.models.series import (
    get_active_market_days,
    filter_not_null,
    read_bars,
    symbol_window,
)
from tapehouse.schemas import NEWS_DATA
from tapehouse.sources.tables import read_table

BASELINE_DAYS = 60
MIN_BASELINE_DAYS = 30

# An article applies to its publication date and this many calendar days after it, so Friday's news covers Monday.
NEWS_EFFECT_DAYS = 3

# Lookback in calendar days for a ticker's baseline news volume. It is shorter for tickers with less news history.
NEWS_BASELINE_DAYS = 60
MIN_NEWS_BASELINE_DAYS = 14


class AnomalyMetric(NamedTuple):
    """A ticker column, the market column it is regressed on, and a floor on the residual standard deviation.

    Without the floor, any small move in a nearly flat ticker would be flagged as an anomaly.
    """

    own: str
    market: str
    min_scatter: float


ANOMALY_METRICS = {
    "return_score": AnomalyMetric("log_return", "market_log_return", 0.002),
    "volume_score": AnomalyMetric("log_volume", "market_log_volume", 0.1),
}


def trading_days(bars: DataFrame) -> DataFrame:
    """Compute log return and log volume per ticker and market day, with market medians. Returns over gaps are null."""
    days = (
        filter_not_null(bars, "symbol", "date")
        .filter(is_positive("adjclose"))
        .groupBy("symbol", "date")
        .agg(
            F.max("adjclose").alias("price"),
            F.max(F.when(F.col("volume") > 0, F.col("volume"))).alias("volume"),
        )
    )
    is_consecutive = F.lag("date").over(symbol_window()) == F.col("day_before")
    log_return = F.when(
        is_consecutive, F.log("price") - F.log(F.lag("price").over(symbol_window()))
    )
    with_calendar = days.join(F.broadcast(get_active_market_days(days)), "date")
    ticker_metrics = with_calendar.withColumns(
        {"log_return": log_return, "log_volume": F.log("volume")}
    )
    medians = [
        F.percentile_approx(metric.own, 0.5).alias(metric.market)
        for metric in ANOMALY_METRICS.values()
    ]
    return ticker_metrics.join(
        F.broadcast(ticker_metrics.groupBy("date").agg(*medians)), "date"
    )


def detect_news_spikes(news: DataFrame) -> DataFrame:
    """Return each `symbol` and `date` whose recent article count is over one Poisson standard deviation above normal."""
    articles = filter_not_null(news, "symbol", "time_published").groupBy(
        "symbol", "time_published"
    )
    effect_date = F.explode(
        F.sequence("time_published", F.date_add("time_published", NEWS_EFFECT_DAYS))
    )
    exploded = articles.agg(
        F.count_distinct(F.struct("url")).alias("articles")
    ).withColumn("date", effect_date)
    counts = exploded.groupBy("symbol", "date").agg(F.sum("articles").alias("articles"))

    epoch_day = F.unix_date("date")
    date_window = Window.partitionBy("symbol").orderBy(epoch_day)
    baseline_window = date_window.rangeBetween(
        -NEWS_EFFECT_DAYS - NEWS_BASELINE_DAYS, -NEWS_EFFECT_DAYS - 1
    )
    history_days = epoch_day - NEWS_EFFECT_DAYS - F.first(epoch_day).over(date_window)
    days = F.least(
        F.greatest(history_days, F.lit(MIN_NEWS_BASELINE_DAYS)),
        F.lit(NEWS_BASELINE_DAYS),
    )
    with_baseline = counts.withColumn(
        "usual", F.coalesce(F.sum("articles").over(baseline_window), F.lit(0)) / days
    )
    return with_baseline.filter(
        F.col("articles") > F.col("usual") + F.sqrt("usual")
    ).select("symbol", "date")


def with_anomaly_score(days: DataFrame, name: str, metric: AnomalyMetric) -> DataFrame:
    """Add column `name`: the metric's residual, in standard errors, from a rolling OLS fit on the ticker's prior days.

    Rolling sums are differences of cumulative sums, which is numerically safe here because log values stay small.
    """
    y = F.col(metric.own)
    x = F.when(F.col(metric.own).isNotNull(), F.col(metric.market))
    terms = {
        "n": y.isNotNull().cast("double"),
        "x": x,
        "y": y,
        "xx": x * x,
        "xy": x * y,
        "yy": y * y,
    }
    prior_window = symbol_window().rowsBetween(Window.unboundedPreceding, -1)
    cum_sums = {
        f"_{key}": F.coalesce(F.sum(term).over(prior_window), F.lit(0.0))
        for key, term in terms.items()
    }
    rolling_sums = {
        key: F.col(key) - F.lag(key, BASELINE_DAYS, 0.0).over(symbol_window())
        for key in cum_sums
    }
    n_obs = F.when(F.col("_n") >= MIN_BASELINE_DAYS, F.col("_n"))
    mean = {key: F.col(f"_{key}") / n_obs for key in terms}

    covariance = mean["xy"] - mean["x"] * mean["y"]
    market_variance = F.greatest(mean["xx"] - mean["x"] * mean["x"], F.lit(1e-8))
    slope = covariance / market_variance
    market_deviation = x - mean["x"]
    residual_var = F.greatest(
        mean["yy"] - mean["y"] * mean["y"] - slope * covariance,
        F.lit(metric.min_scatter**2),
    )
    # Prediction variance grows with the market's distance from its mean over the baseline window.
    variance_factor = (
        1 + (1 + market_deviation * market_deviation / market_variance) / n_obs
    )
    score = (y - mean["y"] - slope * market_deviation) / F.sqrt(
        residual_var * variance_factor
    )
    return (
        days.withColumns(cum_sums)
        .withColumns(rolling_sums)
        .select(*days.columns, score.alias(name))
    )


def detect_unexplained_anomalies(
    bars: DataFrame, news: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return ticker days with no news spike whose volume score or absolute return score exceeds `threshold`."""
    days = trading_days(bars)
    for name, metric in ANOMALY_METRICS.items():
        days = with_anomaly_score(days, name, metric)
    kinds = [
        F.when(F.abs("return_score") > threshold, "price"),
        F.when(F.col("volume_score") > threshold, "volume"),
    ]
    return (
        days.withColumn("kind", F.concat_ws("_and_", *kinds))
        .filter(F.col("kind") != "")
        .join(detect_news_spikes(news), ["symbol", "date"], "left_anti")
        .withColumns(
            {
                "daily_return": F.expm1("log_return"),
                "market_return": F.expm1("market_log_return"),
            }
        )
        .select(
            "symbol",
            "date",
            "kind",
            "daily_return",
            "market_return",
            "volume",
            *ANOMALY_METRICS,
        )
    )


def price_anomaly_detection(
    spark: SparkSession, folder: str, threshold: float = 4.0
) -> DataFrame:
    """Return ticker days with a price or volume anomaly that neither the market nor the news explains."""
    return detect_unexplained_anomalies(
        read_bars(spark, folder), read_table(spark, folder, NEWS_DATA), threshold
    )
