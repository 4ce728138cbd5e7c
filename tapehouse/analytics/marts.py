"""Data marts that enrich daily bars with point-in-time company and news data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.models.series import (
    filter_not_null,
    read_bars,
    read_prices,
    score_articles,
    deduplicate_snapshots,
)
from tapehouse.operators.asof import asof_join, forward_fill
from tapehouse.operators.joins import union_all
from tapehouse.schemas import (
    COMPANY_INFO_DATA,
    DATE,
    INTEGER,
    NEWS_DATA,
    NUMBER,
    TEXT,
    TableSpec,
    columns,
)
from tapehouse.sinks.warehouse import Warehouse
from tapehouse.sources.tables import read_table

TICKER_DAILY_MART = TableSpec(
    "ticker_daily_mart",
    columns(
        symbol=TEXT,
        date=DATE,
        price=NUMBER,
        name=TEXT,
        sector=TEXT,
        marketcapitalization=INTEGER,
        articles_7d=INTEGER,
        bullish_7d=INTEGER,
        bearish_7d=INTEGER,
    ),
)


def join_company_as_of(bars: DataFrame, overviews: DataFrame) -> DataFrame:
    """As-of join each bar to the latest company snapshot on or before its date. No bars are dropped or duplicated."""
    company_cols = ["name", "sector", "industry", "marketcapitalization"]
    snapshots = deduplicate_snapshots(overviews, *company_cols).select(
        "symbol", "date", F.col("date").alias("snapshot_date"), *company_cols
    )
    return asof_join(bars, snapshots, "symbol", "date")


def build_daily_mart(
    prices: DataFrame, overviews: DataFrame, news: DataFrame
) -> DataFrame:
    """Enrich daily prices with point-in-time company attributes and 7-day article counts, current day included.

    Prices, daily article counts and snapshots are unioned into one time series per ticker, so combining them takes a
    single shuffle.
    """
    count_exprs = {
        "articles_7d": F.count("*"),
        "bullish_7d": F.count_if(F.col("score") > 0),
        "bearish_7d": F.count_if(F.col("score") < 0),
    }
    daily_counts = (
        score_articles(news)
        .groupBy("symbol", F.col("time_published").alias("date"))
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    snapshots = deduplicate_snapshots(
        overviews, "name", "sector", "marketcapitalization"
    )
    enriched = forward_fill(
        union_all([prices, daily_counts]), snapshots, "symbol", "date"
    )
    window_7d = (
        Window.partitionBy("symbol")
        .orderBy("day_number")
        .rangeBetween(-6, Window.currentRow)
    )
    with_rolling_counts = enriched.withColumn(
        "day_number", F.unix_date("date")
    ).withColumns(
        {
            name: F.coalesce(F.sum(name).over(window_7d), F.lit(0))
            for name in count_exprs
        }
    )
    return filter_not_null(with_rolling_counts, "price").select(
        *TICKER_DAILY_MART.columns
    )


def bars_with_company_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Return every bar from both feeds, joined to the company snapshot in effect on its date."""
    bars = read_bars(spark, folder).select("symbol", "date", "close", "volume")
    return join_company_as_of(bars, read_table(spark, folder, COMPANY_INFO_DATA))


def ticker_daily_mart(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Overwrite the dashboard table in the `target` warehouse with one wide row per ticker and price date."""
    overviews = read_table(spark, folder, COMPANY_INFO_DATA)
    news = read_table(spark, folder, NEWS_DATA)
    mart = build_daily_mart(read_prices(spark, folder), overviews, news)
    return Warehouse.at_or_scratch(spark, target).publish_table(TICKER_DAILY_MART, mart)
