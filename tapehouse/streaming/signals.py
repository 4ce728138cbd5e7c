"""Streaming news signals: sliding-window weekly sentiment and alerts joining large price moves to recent articles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapehouse.functions.dates import date_literal
from tapehouse.functions.numbers import is_finite
from tapehouse.functions.sentiment import sentiment_score
from tapehouse.models.series import filter_not_null
from tapehouse.operators.incremental import append_new_rows
from tapehouse.operators.joins import lookup_join, union_all
from tapehouse.operators.merge import upsert
from tapehouse.schemas import (
    BY_MONTH,
    DAILY_QUOTES,
    DATE,
    INTEGER,
    NEWS_DATA,
    TEXT,
    Partitioning,
    TableSpec,
    columns,
)
from tapehouse.sinks.commits import BatchId
from tapehouse.sinks.streams import write_stream
from tapehouse.sinks.table import Table
from tapehouse.sinks.warehouse import Warehouse
from tapehouse.sources.exports import Export

WEEK_DAYS = 7
BIG_MOVE_PERCENT = 3
NEWS_DAYS_BEFORE_MOVE = 2

ARTICLE_TONES = TableSpec(
    "article_tones",
    columns(symbol=TEXT, url=TEXT, date=DATE, tone=INTEGER),
    Partitioning("date", "month", hashed=["symbol"], buckets=8),
)
WEEKLY_SENTIMENT = TableSpec(
    "weekly_sentiment",
    columns(
        symbol=TEXT, window_end=DATE, articles=INTEGER, bullish=INTEGER, bearish=INTEGER
    ),
    Partitioning("window_end", "month", hashed=["symbol"], buckets=8),
)

# Price move events have a null `url`; article events have a null `direction`.
MARKET_EVENTS = TableSpec(
    "market_events", columns(symbol=TEXT, date=DATE, direction=TEXT, url=TEXT), BY_MONTH
)
MOVE_ALERTS = TableSpec(
    "move_alerts",
    columns(symbol=TEXT, move_date=DATE, direction=TEXT, url=TEXT, time_published=DATE),
)


def article_tones(news: DataFrame) -> DataFrame:
    """Return each article with its publication `date` and `tone` (1 if bullish, -1 if bearish, otherwise 0)."""
    tone = F.coalesce(F.signum(sentiment_score()).cast("bigint"), F.lit(0))
    valid_df = filter_not_null(news, "symbol", "url", "time_published")
    return valid_df.select(
        "symbol", "url", F.col("time_published").alias("date"), tone.alias("tone")
    )


def count_weekly_sentiment(tones_df: DataFrame) -> DataFrame:
    """Count distinct articles per symbol over the seven days ending on each `window_end`.

    A relabelled article can count as both bullish and bearish. `tones_df` must be deduplicated. Each row counts only
    in windows not covered by an earlier row for the same article and metric, so URLs are shuffled once instead of
    once per window.
    """
    conditions = {
        "articles": F.lit(True),
        "bullish": F.col("tone") > 0,
        "bearish": F.col("tone") < 0,
    }
    preceding = (
        Window.partitionBy("symbol", "url")
        .orderBy("date", "tone")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def first_uncounted_window_end(condition: Column) -> Column:
        last_seen = F.max(F.when(condition, F.col("date"))).over(preceding)
        return F.when(condition, F.greatest("date", F.date_add(last_seen, WEEK_DAYS)))

    return (
        tones_df.withColumns(
            {
                name: first_uncounted_window_end(condition)
                for name, condition in conditions.items()
            }
        )
        .withColumn("window_end", _explode_date_range(0, WEEK_DAYS - 1))
        .groupBy("symbol", "window_end")
        .agg(
            *[
                F.count_if(F.col("window_end") >= F.col(name)).alias(name)
                for name in conditions
            ]
        )
    )


def start_weekly_sentiment(
    news: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends deduplicated article tones and recomputes the affected weekly windows."""

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        tones_table = warehouse.table(ARTICLE_TONES)
        key_columns = ["symbol", "window_end"]
        commit = append_new_rows(tones_table, batch_df, batch_id)
        if not commit.added:
            return
        added_df = tones_table.read_added(commit)
        previous_snapshot = tones_table.before(commit)
        counts_df = count_weekly_sentiment(
            added_df.union(
                _read_nearby_rows(previous_snapshot, added_df, WEEK_DAYS - 1)
            )
        )
        if not previous_snapshot.is_blank:
            affected_df = added_df.select(
                "symbol", _explode_date_range(0, WEEK_DAYS - 1).alias("window_end")
            ).distinct()
            counts_df = counts_df.join(affected_df, key_columns, "left_semi")
        upsert(warehouse.table(WEEKLY_SENTIMENT), counts_df, key_columns, batch_id)

    return write_stream(
        article_tones(news), warehouse, WEEKLY_SENTIMENT.name, process_batch, every
    )


def market_events(quotes: DataFrame, news: DataFrame) -> DataFrame:
    """Union large price moves and articles into a single DataFrame of events."""
    change_percent = F.col("changespercentage")
    moves_df = (
        filter_not_null(quotes, "symbol", "timestamp")
        .filter(
            is_finite("changespercentage") & (F.abs(change_percent) >= BIG_MOVE_PERCENT)
        )
        .withColumns(
            {
                "date": F.col("timestamp"),
                "direction": F.when(change_percent > 0, "up").otherwise("down"),
            }
        )
    )
    return union_all([moves_df, article_tones(news)]).select(*MARKET_EVENTS.columns)


def join_moves_to_articles(
    move_events_df: DataFrame, news_events_df: DataFrame
) -> DataFrame:
    """Join the price moves in `move_events_df` to recent articles in `news_events_df`.

    Each article is exploded over its publication date and the next two days, allowing an equi-join on symbol and date.
    """
    moves_df = filter_not_null(move_events_df, "direction").select(
        "symbol", F.col("date").alias("move_date"), "direction"
    )
    move_date = _explode_date_range(0, NEWS_DAYS_BEFORE_MOVE).alias("move_date")
    articles_df = filter_not_null(news_events_df, "url").select(
        "symbol", move_date, "url", F.col("date").alias("time_published")
    )
    return moves_df.join(articles_df, ["symbol", "move_date"])


def start_move_alerts(
    quotes: DataFrame, news: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends each (move, article) pair once, in the first micro-batch where both have arrived."""

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        events_table = warehouse.table(MARKET_EVENTS)
        commit = append_new_rows(events_table, batch_df, batch_id)
        added_df = events_table.read_added(commit)
        existing_df = _read_nearby_rows(
            events_table.before(commit), added_df, NEWS_DAYS_BEFORE_MOVE
        )
        alerts_df = join_moves_to_articles(added_df, existing_df.union(added_df)).union(
            join_moves_to_articles(existing_df, added_df)
        )
        warehouse.table(MOVE_ALERTS).append(alerts_df, batch_id)

    return write_stream(
        market_events(quotes, news), warehouse, MOVE_ALERTS.name, process_batch, every
    )


def _explode_date_range(before: int, after: int) -> Column:
    """Explode into one row per day from `date - before` to `date + after` inclusive, clamped to years 1 to 9999."""
    start_date = F.greatest(F.date_sub("date", before), date_literal(date.min))
    return F.explode(
        F.sequence(
            start_date, F.least(F.date_add("date", after), date_literal(date.max))
        )
    )


def _read_nearby_rows(table: Table, df: DataFrame, days: int) -> DataFrame:
    """Read table rows dated within `days` days of a row in `df` with the same symbol, pruning all other partitions."""
    if table.is_blank:
        return table.read()
    keys_df = (
        df.select("symbol", "date")
        .distinct()
        .withColumn("date", _explode_date_range(days, days))
        .distinct()
    )
    return lookup_join(
        table.read(table.partitions_of(keys_df)),
        keys_df,
        ["symbol", "date"],
        "left_semi",
    )


def stream_weekly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Run the news stream to completion and return sliding seven-day counts of total, bullish and bearish articles."""
    warehouse = Warehouse.scratch(spark)
    start_weekly_sentiment(
        Export(spark, folder).stream(NEWS_DATA), warehouse
    ).awaitTermination()
    return warehouse.table(WEEKLY_SENTIMENT).read()


def stream_big_moves_with_news(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for price moves of 3% or more that have an article from the same day or the previous two days."""
    export = Export(spark, folder)
    warehouse = Warehouse.scratch(spark)
    start_move_alerts(
        export.stream(DAILY_QUOTES), export.stream(NEWS_DATA), warehouse
    ).awaitTermination()
    return warehouse.table(MOVE_ALERTS).read()
