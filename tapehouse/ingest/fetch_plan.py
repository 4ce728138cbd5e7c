"""API request planning for upcoming history loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.dates import date_literal
from tapehouse.models.series import (
    filter_not_null,
    read_bars,
    symbol_window,
    with_market_days,
)
from tapehouse.operators.ranking import with_row_number
from tapehouse.schemas import TICKER_UNIVERSE
from tapehouse.sources.tables import read_table

TICKERS_PER_REQUEST = 5


def find_missing_date_ranges(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Find each tracked ticker's ranges of missing trading days after its first bar, or the full range if it has no bars."""
    bar_dates = filter_not_null(bars, "symbol", "date").select("symbol", "date")
    min_date, max_date = map(
        date_literal, bar_dates.agg(F.min("date"), F.max("date")).first()
    )
    tracked_dates = (
        universe.select("symbol")
        .distinct()
        .join(with_market_days(bar_dates.distinct()), "symbol", "left")
    )
    candidate_gaps = tracked_dates.select(
        "symbol",
        F.when(F.col("date").isNull(), min_date)
        .otherwise(F.col("day_after"))
        .alias("from_date"),
        F.coalesce(F.lead("day_before").over(symbol_window()), max_date).alias(
            "to_date"
        ),
    )
    return candidate_gaps.filter(F.col("from_date") <= F.col("to_date"))


def batch_into_requests(
    missing_ranges: DataFrame, tickers_per_request: int
) -> DataFrame:
    """Batch tickers with the same missing date range into numbered requests, in alphabetical order."""
    return (
        with_row_number(missing_ranges, ["from_date", "to_date"], ["symbol"])
        .groupBy(
            "from_date",
            "to_date",
            F.ceil(F.col("place") / tickers_per_request).alias("request"),
        )
        .agg(F.array_join(F.sort_array(F.collect_list("symbol")), ",").alias("symbols"))
    )


def plan_history_requests(
    spark: SparkSession, folder: str, tickers_per_request: int = TICKERS_PER_REQUEST
) -> DataFrame:
    """Plan the API requests needed to backfill all tracked tickers through the latest trading day."""
    missing_ranges = find_missing_date_ranges(
        read_bars(spark, folder), read_table(spark, folder, TICKER_UNIVERSE)
    )
    return batch_into_requests(missing_ranges, tickers_per_request)
