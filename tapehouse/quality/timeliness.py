"""Timeliness checks: late-arriving bars that miss the nightly refresh, ticker freshness and news load latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.models.series import (
    calendar_window,
    filter_not_null,
    read_bars,
    read_feed_days,
)
from tapehouse.operators.joins import lookup_join, union_all
from tapehouse.schemas import INCOMING_BARS, NEWS_DATA, STAGING_TABLES, TICKER_UNIVERSE
from tapehouse.session import materialize
from tapehouse.sources.tables import read_table


def compute_nightly_watermarks(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the watermark (`mark`) that each `night`'s refresh would use. It stays null if `stored` has no dates."""
    max_dates = deliveries.groupBy(F.col("received_at").cast("date").alias("date")).agg(
        F.max("date").alias("newest")
    )
    prior_max_date = F.max("newest").over(
        calendar_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return max_dates.withColumn(
        "first_mark", stored.select(F.max("date")).scalar()
    ).select(
        F.col("date").alias("night"),
        F.when(
            F.col("first_mark").isNotNull(), F.greatest("first_mark", prior_max_date)
        ).alias("mark"),
    )


def find_late_bars(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find deliveries that nightly refreshes would reject. A bar is `lost` if no loaded row has its symbol and date.

    The watermarks and delivered dates are broadcast, as each has only one row per date.
    """
    flagged = (
        deliveries.select(
            "arrival_id",
            "symbol",
            "date",
            F.col("received_at").cast("date").alias("night"),
        )
        .join(F.broadcast(compute_nightly_watermarks(stored, deliveries)), "night")
        .withColumn("admitted", F.coalesce(F.col("date") > F.col("mark"), F.lit(False)))
    )
    delivered_dates = F.broadcast(deliveries.select("date").distinct())
    loaded_bars = union_all(
        [
            lookup_join(stored, delivered_dates, ["date"], "left_semi"),
            flagged.filter("admitted"),
        ]
    )
    loaded_keys = (
        loaded_bars.select("symbol", "date")
        .distinct()
        .withColumn("covered", F.lit(True))
    )
    return lookup_join(
        flagged.filter(~F.col("admitted")), loaded_keys, ["symbol", "date"]
    ).select(
        "arrival_id",
        "symbol",
        "date",
        "mark",
        F.datediff("mark", "date").alias("days_behind"),
        F.col("covered").isNull().alias("lost"),
    )


def compute_freshness(
    universe: DataFrame, df: DataFrame, feeds: list[str]
) -> DataFrame:
    """Return each tracked ticker's row count, latest date and lag behind the feed's latest date, for each of `feeds`.

    `df` must have `feed`, `symbol` and `date` columns.
    """
    agg_exprs = [F.count("*").alias("row_count"), F.max("date").alias("last_date")]
    per_ticker = materialize(df.groupBy("symbol", "feed").agg(*agg_exprs))
    per_feed = per_ticker.groupBy("feed").agg(F.max("last_date").alias("feed_date"))
    expected_keys = (
        universe.select("symbol").distinct().withColumn("feed", F.explode(F.lit(feeds)))
    )
    return (
        expected_keys.join(per_ticker, ["symbol", "feed"], "left")
        .join(F.broadcast(per_feed), "feed", "left")
        .select(
            "symbol",
            "feed",
            F.coalesce("row_count", F.lit(0)).alias("row_count"),
            "last_date",
            F.datediff("feed_date", "last_date").alias("days_behind"),
        )
    )


def compute_load_delays(news: DataFrame) -> DataFrame:
    """Summarize the delay in days between an article's publication and its first load, per publisher.

    Articles are pre-aggregated by delay, so exact percentiles need only a small histogram per publisher.
    """
    delays = (
        filter_not_null(news, "source", "url", "date", "time_published")
        .groupBy("source", "url")
        .agg(F.datediff(F.min("date"), F.min("time_published")).alias("delay"))
    )
    delay = F.col("delay")
    article_count = F.col("count")
    window = Window.partitionBy("source")
    percent_loaded = (
        100
        * F.sum(article_count).over(window.orderBy(delay))
        / F.sum(article_count).over(window)
    )
    return (
        delays.groupBy("source", "delay")
        .count()
        .withColumn("percent_loaded", percent_loaded)
        .groupBy("source")
        .agg(
            F.sum(article_count).alias("articles"),
            F.sum(F.when(delay < 0, article_count).otherwise(0)).alias("dated_ahead"),
            F.sum(F.when(delay == 0, article_count).otherwise(0)).alias("same_day"),
            F.min(F.when(F.col("percent_loaded") >= 50, delay)).alias("median_delay"),
            F.min(F.when(F.col("percent_loaded") >= 95, delay)).alias("p95_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def late_bars_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report incoming bars that the global watermark excludes from the fact table, flagging those never loaded."""
    return find_late_bars(
        read_bars(spark, folder), read_table(spark, folder, INCOMING_BARS)
    )


def ticker_feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report the freshness of each tracked ticker in each of the five staging tables."""
    df = read_feed_days(spark, folder, STAGING_TABLES)
    return compute_freshness(
        read_table(spark, folder, TICKER_UNIVERSE),
        df,
        [spec.name for spec in STAGING_TABLES],
    )


def news_load_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Report load latency in days per publisher, to show when a day's news can be considered complete."""
    return compute_load_delays(read_table(spark, folder, NEWS_DATA))
