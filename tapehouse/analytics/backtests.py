"""Backtest of a monthly portfolio of tickers with bullish news, using point-in-time data to avoid look-ahead bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.functions.sentiment import sentiment_score
from tapehouse.models.series import (
    calendar_window,
    filter_not_null,
    read_prices,
    symbol_window,
)
from tapehouse.operators.dedupe import max_row_values_per_key
from tapehouse.schemas import NEWS_DATA
from tapehouse.session import materialize
from tapehouse.sources.tables import read_table

INITIAL_PORTFOLIO_VALUE = 100


def find_bullish_months(news: DataFrame, rebalances: DataFrame) -> DataFrame:
    """Return each `symbol` and `month` with more bullish than bearish articles just before its `rebalance_date`.

    Each article version is valid until its next load. Versions join only to their own publication month, which
    avoids a cross join with all months.
    """
    value_cols = ["time_published", "overall_sentiment_label"]
    versions = max_row_values_per_key(
        filter_not_null(news, "symbol", "url", "date"),
        ["symbol", "url", "date"],
        value_cols,
    )
    replaced_on = F.lead("date").over(
        Window.partitionBy("symbol", "url").orderBy("date")
    )
    rebalance_date = F.col("rebalance_date")
    return (
        versions.withColumns(
            {"replaced_on": replaced_on, "month": F.trunc("time_published", "month")}
        )
        .join(F.broadcast(rebalances), "month")
        .filter(
            (F.col("date") < rebalance_date)
            & (F.coalesce("replaced_on", rebalance_date) >= rebalance_date)
        )
        .groupBy("symbol", "month")
        .agg(F.sum(F.signum(sentiment_score())).alias("tone"))
        .filter(F.col("tone") > 0)
    )


def backtest_sentiment_strategy(prices: DataFrame, news: DataFrame) -> DataFrame:
    """Return trade counts and end-of-period portfolio and market values for each monthly rebalance.

    Rebalancing happens on the last trading day of every month except the final one. The portfolio and the market
    benchmark are equal-weighted. If a ticker has no price in the next period, its last price is carried forward.
    The rebalance table is broadcast because it has only one row per month.
    """
    by_month = prices.groupBy("symbol", F.trunc("date", "month").alias("month"))
    monthly_closes = materialize(
        by_month.agg(
            F.max("date").alias("date"), F.max_by("price", "date").alias("price")
        )
    )
    month_ends = monthly_closes.groupBy("month").agg(F.max("date").alias("date"))
    period_cols = {
        "number": F.row_number().over(calendar_window()),
        "is_final": F.lead("date").over(calendar_window()).isNull(),
    }
    rebalances = month_ends.withColumns(period_cols).withColumnRenamed(
        "date", "rebalance_date"
    )

    period, is_held = F.col("number"), F.col("held")
    has_rebalance_price = F.col("date") == F.col("rebalance_date")
    growth = F.when(
        F.lead(period).over(symbol_window()) == period + 1,
        F.lead("price").over(symbol_window()) / F.col("price"),
    )
    positions = (
        monthly_closes.join(F.broadcast(rebalances), "month")
        .join(find_bullish_months(news, rebalances), ["symbol", "month"], "left")
        .withColumns(
            {
                "held": has_rebalance_price & F.col("tone").isNotNull(),
                "growth": growth.otherwise(1.0),
            }
        )
        .withColumn(
            "was_held",
            F.lag(F.when(is_held, period)).over(symbol_window()).eqNullSafe(period - 1),
        )
        .filter(has_rebalance_price & ~F.col("is_final"))
    )
    period_stats = positions.groupBy("date").agg(
        F.count_if(is_held).alias("holdings"),
        F.count_if(is_held & F.col("was_held")).alias("stayed"),
        F.coalesce(F.avg(F.when(is_held, F.col("growth"))), F.lit(1.0)).alias(
            "portfolio_value"
        ),
        F.avg("growth").alias("market_value"),
    )
    value_cols = ("portfolio_value", "market_value")
    return period_stats.select(
        F.col("date").alias("rebalance_date"),
        "holdings",
        (F.col("holdings") - F.col("stayed")).alias("bought"),
        (F.lag("holdings", 1, 0).over(calendar_window()) - F.col("stayed")).alias(
            "sold"
        ),
        *[
            (INITIAL_PORTFOLIO_VALUE * F.product(name).over(calendar_window())).alias(
                name
            )
            for name in value_cols
        ],
    )


def backtest_sentiment_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a monthly rebalanced portfolio of tickers with bullish news against the market."""
    return backtest_sentiment_strategy(
        read_prices(spark, folder), read_table(spark, folder, NEWS_DATA)
    )
