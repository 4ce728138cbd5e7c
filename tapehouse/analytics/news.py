"""News analytics by ticker, sector and publisher: headlines, sentiment, reach and post-publication returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tapehouse.models.series import (
    get_latest_articles,
    filter_not_null,
    get_latest_non_null,
    read_prices,
    score_articles,
    symbol_window,
)
from tapehouse.operators.asof import forward_fill
from tapehouse.operators.dedupe import top_n_per_key
from tapehouse.schemas import (
    COMPANY_INFO_DATA,
    DATE,
    INTEGER,
    NEWS_DATA,
    TEXT,
    TableSpec,
    columns,
)
from tapehouse.sinks.commits import BatchId
from tapehouse.sinks.warehouse import Warehouse
from tapehouse.sources.tables import read_table

# HyperLogLog sketches with 2^14 registers have a standard error of about 0.8%.
SKETCH_BITS = 14

NEWS_REACH = TableSpec(
    "news_reach_sketches",
    columns(
        source=TEXT,
        month_start=DATE,
        row_count=INTEGER,
        articles=BinaryType(),
        tickers=BinaryType(),
    ),
)


def get_latest_headlines(news: DataFrame, count: int = 3) -> DataFrame:
    """Return each ticker's `count` most recently published articles. Null dates sort last, and URL breaks ties."""
    article_cols = ["title", "time_published", "source", "overall_sentiment_label"]
    latest = top_n_per_key(
        get_latest_articles(news, *article_cols),
        ["symbol"],
        [F.desc_nulls_last("time_published"), "url"],
        count,
    )
    return latest.select("symbol", "place", "url", *article_cols)


def aggregate_sentiment_by_day(news: DataFrame) -> DataFrame:
    """Compute article counts by sentiment, distinct publishers and mean score (-2 to 2) per ticker and publish date."""
    score = F.col("score")
    return (
        score_articles(news)
        .groupBy("symbol", "time_published")
        .agg(
            F.count("*").alias("articles"),
            F.count_if(score < 0).alias("bearish"),
            F.count_if(score == 0).alias("neutral"),
            F.count_if(score > 0).alias("bullish"),
            F.count_if(score.isNull()).alias("unscored"),
            F.count_distinct("source").alias("sources"),
            F.avg(score).alias("mean_score"),
        )
    )


def aggregate_sentiment_by_sector(news: DataFrame, overviews: DataFrame) -> DataFrame:
    """Aggregate the sentiment of scored articles by sector and week, with weeks starting on Monday.

    Tickers are weighted equally, regardless of their article counts.
    """
    ticker_sentiment = (
        filter_not_null(score_articles(news), "score")
        .groupBy("symbol", F.trunc("time_published", "week").alias("week_start"))
        .agg(F.count("*").alias("articles"), F.avg("score").alias("tone"))
    )
    return (
        ticker_sentiment.join(get_latest_non_null(overviews, "sector"), "symbol")
        .groupBy(F.upper("sector").alias("sector"), "week_start")
        .agg(
            F.count("*").alias("tickers"),
            F.sum("articles").alias("articles"),
            F.count_if(F.col("tone") > 0).alias("bullish_tickers"),
            F.count_if(F.col("tone") < 0).alias("bearish_tickers"),
            F.avg("tone").alias("mean_score"),
        )
    )


def compute_event_returns(
    prices: DataFrame, news: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Compute the mean forward return per sentiment label and horizon in trading days.

    Returns are measured from the last price on or before publication. Articles are pre-aggregated by ticker, date
    and label, so high news volume does not inflate a ticker's partition.
    """
    events = (
        filter_not_null(score_articles(news), "score")
        .groupBy(
            "symbol",
            F.col("time_published").alias("date"),
            F.col("overall_sentiment_label").alias("label"),
        )
        .agg(F.count("*").alias("weight"))
    )
    forward_returns = {
        str(days): F.lead("price", days).over(symbol_window()) / F.col("price") - 1
        for days in horizons
    }
    event_returns = forward_fill(
        events, prices.withColumns(forward_returns).drop("price"), "symbol", "date"
    )
    weight = F.col("weight")
    forward_return = F.col("outcome")
    return (
        filter_not_null(
            event_returns.unpivot(
                ["label", "weight"], list(forward_returns), "days", "outcome"
            ),
            "outcome",
        )
        .groupBy("label", F.col("days").cast("int").alias("horizon"))
        .agg(
            F.sum(weight).alias("articles"),
            (F.sum(weight * forward_return) / F.sum(weight)).alias("mean_return"),
            (
                F.sum(F.when(forward_return > 0, weight).otherwise(0)) / F.sum(weight)
            ).alias("share_up"),
        )
    )


def build_monthly_sketches(news: DataFrame) -> DataFrame:
    """Compute row counts and mergeable HyperLogLog sketches of URLs and symbols per publisher and month."""
    return (
        filter_not_null(news, "source", "time_published")
        .groupBy("source", F.trunc("time_published", "month").alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("url", SKETCH_BITS).alias("articles"),
            F.hll_sketch_agg("symbol", SKETCH_BITS).alias("tickers"),
        )
    )


def append_reach_sketches(
    warehouse: Warehouse, news: DataFrame, batch_id: BatchId | None = None
) -> None:
    """Append sketches for additional news rows. The same month can be appended to more than once."""
    warehouse.table(NEWS_REACH).append(build_monthly_sketches(news), batch_id)


def reach(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct articles and tickers per publisher and month, using only the stored sketches.

    Rows with a null `month_start` hold the publisher's totals across all months.
    """
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("articles", "tickers")
    ]
    grouped = warehouse.read(NEWS_REACH).groupingSets(
        [["source", "month_start"], ["source"]], "source", "month_start"
    )
    return grouped.agg(F.sum("row_count").alias("row_count"), *estimates)


def latest_three_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most recently published articles stored for each ticker."""
    return get_latest_headlines(read_table(spark, folder, NEWS_DATA))


def daily_news_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return news volume and sentiment per ticker and publish date. Articles are deduplicated across loads."""
    return aggregate_sentiment_by_day(read_table(spark, folder, NEWS_DATA))


def sector_news_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly news sentiment per sector, with counts of bullish and bearish tickers."""
    return aggregate_sentiment_by_sector(
        read_table(spark, folder, NEWS_DATA),
        read_table(spark, folder, COMPANY_INFO_DATA),
    )


def returns_after_news(spark: SparkSession, folder: str) -> DataFrame:
    """Compute forward returns over 1, 5 and 20 trading days after publication, by sentiment label."""
    return compute_event_returns(
        read_prices(spark, folder), read_table(spark, folder, NEWS_DATA)
    )


def approx_news_reach(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct articles and tickers per publisher, by month and in total.

    Overwrites the sketches in the `target` warehouse. Use `append_reach_sketches` for later incremental updates.
    """
    warehouse = Warehouse.at_or_scratch(spark, target)
    warehouse.table(NEWS_REACH).replace(
        build_monthly_sketches(read_table(spark, folder, NEWS_DATA))
    )
    return reach(warehouse)
