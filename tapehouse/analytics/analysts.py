"""Analyst price targets and consensus rating changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.numbers import is_finite, is_positive
from tapehouse.functions.ratings import (
    total_ratings,
    buy_ratings,
    is_fully_rated,
    sell_ratings,
)
from tapehouse.models.series import (
    filter_not_null,
    get_latest_snapshots,
    read_bars,
    deduplicate_snapshots,
    symbol_window,
)
from tapehouse.operators.dedupe import max_row_values_per_key
from tapehouse.operators.ranking import with_row_number, with_rank
from tapehouse.schemas import ANALYST_RATINGS, COMPANY_INFO_DATA
from tapehouse.sources.tables import read_table

RATING_COLUMNS = ANALYST_RATINGS.fieldNames()


def compute_target_upside(bars: DataFrame, overviews: DataFrame) -> DataFrame:
    """Compute upside from the last close, dividend yield, buy share and sector rank per company with a price target."""
    valid_bars = filter_not_null(bars, "symbol", "date").filter(is_positive("close"))
    last_closes = max_row_values_per_key(
        valid_bars.select("symbol", "date", "close"), ["symbol"], ["close"]
    )
    metrics = (
        get_latest_snapshots(
            overviews,
            "sector",
            "dividendpershare",
            "analysttargetprice",
            *RATING_COLUMNS,
        )
        .filter(is_positive("analysttargetprice"))
        .join(last_closes, "symbol")
        .select(
            "symbol",
            "sector",
            F.col("close").alias("last_close"),
            (F.col("analysttargetprice") / F.col("close") - 1).alias("upside"),
            F.when(
                is_finite("dividendpershare"),
                F.col("dividendpershare") / F.col("close"),
            ).alias("dividend_yield"),
            F.when(
                is_fully_rated(), F.try_divide(buy_ratings(), total_ratings())
            ).alias("buy_share"),
        )
    )
    ranked = with_rank(
        with_row_number(metrics, ["sector"], [F.desc("upside"), "symbol"]),
        ["sector"],
        "upside",
    )
    return ranked.select(
        *metrics.columns, F.col("rank").cast("int").alias("sector_place")
    )


def get_rated_snapshots(overviews: DataFrame) -> DataFrame:
    """Return `net_rating` (buys minus sells) and the `analysts` count for snapshots that have all five ratings."""
    net_rating = (buy_ratings() - sell_ratings()).alias("net_rating")
    rated_snapshots = deduplicate_snapshots(overviews, *RATING_COLUMNS).filter(
        is_fully_rated()
    )
    return rated_snapshots.select(
        "symbol", "date", net_rating, total_ratings().alias("analysts")
    )


def detect_rating_changes(overviews: DataFrame) -> DataFrame:
    """Return rated snapshots whose net rating changed since the company's previous rated snapshot."""
    rating_change = F.col("net_rating") - F.col("previous_net_rating")
    return (
        get_rated_snapshots(overviews)
        .select(
            "symbol",
            "date",
            F.lag("date").over(symbol_window()).alias("previous_date"),
            F.lag("net_rating").over(symbol_window()).alias("previous_net_rating"),
            "net_rating",
        )
        .filter(rating_change != 0)
        .withColumn(
            "direction", F.when(rating_change > 0, "upgrade").otherwise("downgrade")
        )
    )


def analyst_target_upside(spark: SparkSession, folder: str) -> DataFrame:
    """Screen companies by the upside from the last close to the analyst price target."""
    return compute_target_upside(
        read_bars(spark, folder), read_table(spark, folder, COMPANY_INFO_DATA)
    )


def analyst_rating_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return upgrades and downgrades in each company's analyst consensus."""
    return detect_rating_changes(read_table(spark, folder, COMPANY_INFO_DATA))
