"""Data profiling for the staging tables, to detect feed problems before they surface in downstream models."""

from __future__ import annotations

from calendar import SATURDAY

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tapehouse.functions.numbers import is_finite
from tapehouse.models.series import filter_not_null, read_feed_days
from tapehouse.operators.joins import union_all
from tapehouse.schemas import (
    DAILY_DATA,
    DAILY_QUOTES,
    HISTORICAL_DATA,
    NUMBER,
    STAGING_TABLES,
    TEXT,
)
from tapehouse.session import materialize
from tapehouse.sources.tables import read_table

# Sentinel strings that vendors use for missing values.
PLACEHOLDERS = ("", "None", "-")

# Tables expected to contain every ticker on every market day.
DAILY_FEEDS = (HISTORICAL_DATA, DAILY_DATA, DAILY_QUOTES)

# Maximum days to report for a gap across all feeds. One outlier date could otherwise add centuries of rows.
MAX_INACTIVE_DAYS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Count nulls, placeholders such as 'None' or NaN, and strings with leading or trailing spaces per column."""

    def build_column_stats(field: StructField) -> Column:
        column = F.col(field.name)
        placeholder_count = padded_count = F.lit(0).cast("bigint")
        if field.dataType == TEXT:
            placeholder_count = F.count_if(column.isin(*PLACEHOLDERS))
            padded_count = F.count_if(column.startswith(" ") | column.endswith(" "))
        elif field.dataType == NUMBER:
            placeholder_count = F.count_if(~is_finite(field.name))
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("nulls"),
            placeholder_count.alias("placeholders"),
            padded_count.alias("padded"),
        )

    return df.agg(F.array(*map(build_column_stats, df.schema)).alias("columns")).select(
        F.inline("columns")
    )


def compute_ticker_coverage(df: DataFrame, days: int, min_share: float) -> DataFrame:
    """Count rows and tickers per `feed` and date, with the mean nonzero ticker count over the previous `days` dates.

    Each feed gets a row for every weekday in its date range, and for any other day on which a feed has data. `is_short`
    flags a ticker count below `min_share` of the trailing mean. A weekday with no data in any feed is flagged
    `is_silent` instead: either the market was closed or every load failed.
    """
    per_ticker = (
        filter_not_null(df, "symbol", "date").groupBy("feed", "date", "symbol").count()
    )
    agg_exprs = [F.sum("count").alias("row_count"), F.count("*").alias("tickers")]
    daily_counts = materialize(per_ticker.groupBy("feed", "date").agg(*agg_exprs))
    date_ranges = daily_counts.groupBy("feed").agg(
        F.sequence(F.min("date"), F.max("date")).alias("span")
    )
    date_offsets = F.posexplode(
        F.sequence("date", F.date_add("date", MAX_INACTIVE_DAYS))
    ).alias("after", "date")
    date_spine = (
        daily_counts.select(date_offsets)
        .groupBy("date")
        .agg((F.min("after") > 0).alias("is_silent"))
    )
    trailing_window = Window.partitionBy("feed").orderBy("date").rowsBetween(-days, -1)
    is_below_threshold = ~F.col("is_silent") & (
        F.col("tickers") < min_share * F.col("usual_tickers")
    )
    return (
        date_ranges.select("feed", F.explode("span").alias("date"))
        .join(daily_counts, ["feed", "date"], "left")
        .join(date_spine, "date")
        .fillna(0, ["row_count", "tickers"])
        .filter(~F.col("is_silent") | (F.weekday("date") < SATURDAY))
        .withColumn(
            "usual_tickers", F.avg(F.nullif("tickers", F.lit(0))).over(trailing_window)
        )
        .withColumn(
            "is_short",
            F.coalesce(
                is_below_threshold, ~F.col("is_silent") & (F.col("tickers") == 0)
            ),
        )
        .select(
            "feed",
            "date",
            "row_count",
            "tickers",
            "usual_tickers",
            "is_short",
            "is_silent",
        )
    )


def staging_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null, placeholder and space-padded values in each column of the five staging tables."""
    return union_all(
        profile_columns(read_table(spark, folder, spec)).select(
            F.lit(spec.name).alias("table_name"), "*"
        )
        for spec in STAGING_TABLES
    )


def daily_feed_coverage(
    spark: SparkSession, folder: str, days: int = 10, min_share: float = 0.97
) -> DataFrame:
    """Report daily ticker counts for each price feed, flagging days with incomplete or failed loads."""
    return compute_ticker_coverage(
        read_feed_days(spark, folder, DAILY_FEEDS), days, min_share
    )
