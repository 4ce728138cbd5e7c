"""Cleaned time series from the staging tables: shared definitions of prices, returns, snapshots and articles.

Staging data can contain any number of duplicates and be heavily skewed by ticker. The functions here deduplicate it
to one row per key using map-side partial aggregation. Each ticker then has at most one row per calendar day, which
keeps downstream per-ticker windows bounded regardless of input size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tapehouse.functions.numbers import is_positive
from tapehouse.functions.sentiment import sentiment_score
from tapehouse.operators.dedupe import max_row_values_per_key
from tapehouse.operators.joins import union_all
from tapehouse.schemas import DAILY_DATA, HISTORICAL_DATA, TableSpec, get_date_column
from tapehouse.sources.tables import read_table

TRADING_DAYS_PER_YEAR = 252

# A date is an active market day if it has at least this share of the peak ticker count of its neighbouring dates.
MIN_ACTIVE_SHARE = 0.3
NEIGHBOUR_DATE_COUNT = 10


def symbol_window() -> WindowSpec:
    """Return a per-symbol window ordered by date. Use only on rows that are unique by symbol and date."""
    return Window.partitionBy("symbol").orderBy("date")


def trailing_window(size: int) -> WindowSpec:
    """Return a per-symbol window over the last `size` rows, including the current row."""
    return symbol_window().rowsBetween(1 - size, Window.currentRow)


def preceding_window(size: int) -> WindowSpec:
    """Return a per-symbol window over the `size` rows before the current row."""
    return symbol_window().rowsBetween(-size, -1)


def calendar_window() -> WindowSpec:
    """Return an unpartitioned window ordered by date.

    It runs in a single task, so use it only on rows that are unique by date (36,525 per century).
    """
    return Window.orderBy("date")


def filter_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with a null in any of `cols`. Unlike `dropna`, the filter is pushed down to the Parquet scan."""
    for name in cols:
        df = df.filter(F.col(name).isNotNull())
    return df


def union_bar_feeds(history: DataFrame, daily: DataFrame) -> DataFrame:
    """Union both bar feeds using the historical feed's schema."""
    return history.unionByName(daily.withColumnRenamed("swap", "vwap"))


def deduplicate_bars(bars: DataFrame, *value_cols: str) -> DataFrame:
    """Return `value_cols` from a single bar per symbol and date."""
    return max_row_values_per_key(
        filter_not_null(bars, "symbol", "date"), ["symbol", "date"], value_cols
    )


def get_market_days(df: DataFrame) -> DataFrame:
    """Return each distinct `date` with its `day_number` and adjacent market days (`day_before`, `day_after`)."""
    sorted_dates = (
        df.select("date")
        .distinct()
        .agg(F.sort_array(F.collect_list("date")).alias("dates"))
    )
    day_number = F.col("day_number")
    return (
        sorted_dates.select("dates", F.posexplode("dates").alias("day_number", "date"))
        .withColumns(
            {
                "day_before": F.get("dates", day_number - 1),
                "day_after": F.get("dates", day_number + 1),
            }
        )
        .drop("dates")
    )


def get_active_market_days(df: DataFrame) -> DataFrame:
    """Like `get_market_days`, but exclude dates with very few tickers. Rows must be unique by symbol and date.

    Each date is compared with the lower of the preceding and following peak ticker counts, so no day is dropped when
    the market grows or shrinks abruptly.
    """
    peaks = [
        F.max("count").over(calendar_window().rowsBetween(*bounds))
        for bounds in ((-NEIGHBOUR_DATE_COUNT, -1), (1, NEIGHBOUR_DATE_COUNT))
    ]
    daily_counts = (
        df.groupBy("date")
        .count()
        .withColumn("active", F.coalesce(F.least(*peaks), F.lit(0)))
    )
    return get_market_days(
        daily_counts.filter(F.col("count") >= MIN_ACTIVE_SHARE * F.col("active"))
    )


def with_market_days(df: DataFrame) -> DataFrame:
    """Add the columns from `get_market_days`. The calendar has one row per date, so it is broadcast."""
    return df.join(F.broadcast(get_market_days(df)), "date")


def get_daily_prices(bars: DataFrame) -> DataFrame:
    """Return the highest finite, positive adjusted close per ticker and date as `price`."""
    valid_bars = filter_not_null(bars, "symbol", "date").filter(is_positive("adjclose"))
    return valid_bars.groupBy("symbol", "date").agg(F.max("adjclose").alias("price"))


def with_returns(prices: DataFrame) -> DataFrame:
    """Add `daily_return` relative to the ticker's previous price, regardless of gaps; null on its first date."""
    return prices.withColumn(
        "daily_return", F.col("price") / F.lag("price").over(symbol_window()) - 1
    )


def compute_daily_returns(prices: DataFrame) -> DataFrame:
    """Compute daily returns, dropping rows where the return is null."""
    return filter_not_null(with_returns(prices), "daily_return")


def with_market_return(returns: DataFrame) -> DataFrame:
    """Add `market_return`, the equal-weighted mean daily return. It has one row per date, so it is broadcast."""
    market_returns = returns.groupBy("date").agg(
        F.avg("daily_return").alias("market_return")
    )
    return returns.join(F.broadcast(market_returns), "date")


def deduplicate_snapshots(overviews: DataFrame, *value_cols: str) -> DataFrame:
    """Return `value_cols` from one overview per symbol and load date, matching the company dimension's selection."""
    return max_row_values_per_key(
        filter_not_null(overviews, "symbol", "date"), ["symbol", "date"], value_cols
    )


def get_latest_snapshots(overviews: DataFrame, *value_cols: str) -> DataFrame:
    """Return `value_cols` from each symbol's latest snapshot, ignoring null dates."""
    return max_row_values_per_key(
        filter_not_null(overviews, "symbol", "date"), ["symbol"], value_cols
    )


def get_latest_non_null(overviews: DataFrame, attribute: str) -> DataFrame:
    """Return each symbol's latest non-null value of a company attribute, breaking date ties by the highest value."""
    return get_latest_snapshots(
        filter_not_null(overviews, attribute).select("symbol", "date", attribute),
        attribute,
    )


def get_latest_articles(news: DataFrame, *value_cols: str) -> DataFrame:
    """Return `value_cols` from the latest load of each article per ticker, matching the news dimension's selection."""
    return max_row_values_per_key(
        filter_not_null(news, "symbol", "url"), ["symbol", "url"], value_cols
    )


def score_articles(news: DataFrame) -> DataFrame:
    """Return articles that have a publication date, with their `source`, sentiment label and sentiment `score`."""
    latest = get_latest_articles(
        news, "time_published", "source", "overall_sentiment_label"
    )
    return filter_not_null(latest, "time_published").withColumn(
        "score", sentiment_score()
    )


def read_bars(spark: SparkSession, folder: str) -> DataFrame:
    return union_bar_feeds(
        read_table(spark, folder, HISTORICAL_DATA),
        read_table(spark, folder, DAILY_DATA),
    )


def read_prices(spark: SparkSession, folder: str) -> DataFrame:
    return get_daily_prices(read_bars(spark, folder))


def read_feed_days(
    spark: SparkSession, folder: str, tables: Iterable[TableSpec]
) -> DataFrame:
    """Read `symbol` and `date` from every row of the given staging tables, with the table name as `feed`."""
    feeds = [
        read_table(spark, folder, spec).select(
            F.lit(spec.name), "symbol", get_date_column(spec)
        )
        for spec in tables
    ]
    return union_all(feed.toDF("feed", "symbol", "date") for feed in feeds)
