"""API request filters (tickers, dates and limits), applied to data that is already stored."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.dates import date_literal
from tapehouse.functions.json_values import string_value
from tapehouse.functions.parsing import parse_compact_moment, parse_field
from tapehouse.operators.joins import salted_join
from tapehouse.schemas import (
    HISTORICAL_DATA,
    TIMESTAMP_NTZ,
    NEWS_PAYLOADS,
    TICKER_UNIVERSE,
)
from tapehouse.sources.feeds import ARTICLES_PER_TICKER, NEWS, parse_news_tickers
from tapehouse.sources.tables import read_table


def filter_tracked_bars(
    bars: DataFrame, universe: DataFrame, first: date, last: date
) -> DataFrame:
    """Filter bars to the tickers in `universe` and the dates from `first` to `last`, inclusive."""
    in_range = F.col("date").between(date_literal(first), date_literal(last))
    return salted_join(
        bars.filter(in_range),
        universe.select("symbol").dropna().distinct(),
        ["symbol"],
        "left_semi",
    )


def select_articles_since(
    payloads: DataFrame, cutoff: datetime, limit: int = ARTICLES_PER_TICKER
) -> DataFrame:
    """Return the first `limit` articles published at or after `cutoff` per payload and ticker, in feed order.

    Unparseable data is skipped. Filtering happens within each feed array, which avoids a shuffle.
    """

    def annotate_article(article: Column, index: Column) -> Column:
        published_at = parse_field(article["time_published"], parse_compact_moment)
        return F.struct(
            (index + 1).alias("feed_position"),
            published_at.alias("published_at"),
            article.alias("entry"),
        )

    cutoff_ts = F.lit(cutoff.isoformat()).cast(TIMESTAMP_NTZ)
    recent = F.filter(
        F.transform("ticker.feed", annotate_article),
        lambda article: article["published_at"] >= cutoff_ts,
    )
    tickers = parse_news_tickers(
        payloads, NEWS.entry_type("time_published", "url", "title")
    )
    articles = tickers.select(
        "payload_id", "symbol", F.inline(F.slice(recent, 1, limit))
    )
    return articles.withColumns(
        {key: string_value(F.col("entry")[key]) for key in ("url", "title")}
    ).drop("entry")


def select_tracked_history(
    spark: SparkSession,
    folder: str,
    first: date = date(2025, 1, 2),
    last: date = date(2025, 1, 3),
) -> DataFrame:
    """Return the stored price history of the tracked tickers within a date range."""
    history = read_table(spark, folder, HISTORICAL_DATA)
    universe = read_table(spark, folder, TICKER_UNIVERSE)
    return filter_tracked_bars(history, universe, first, last)


def news_since_cutoff(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Return the first three articles published at or after `cutoff` for each news payload and ticker."""
    return select_articles_since(read_table(spark, folder, NEWS_PAYLOADS), cutoff)
