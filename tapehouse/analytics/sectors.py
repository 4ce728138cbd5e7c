"""Sector and industry analytics: indexes, correlations, market cap and valuation.

Sectors can be heavily skewed, so tickers are aggregated or range partitioned, never collected per sector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.functions.numbers import correlation, is_finite
from tapehouse.models.series import (
    compute_daily_returns,
    filter_not_null,
    get_latest_non_null,
    get_latest_snapshots,
    read_prices,
    deduplicate_snapshots,
)
from tapehouse.operators.asof import forward_fill
from tapehouse.operators.dedupe import max_row_per_key
from tapehouse.operators.joins import lookup_join, union_all
from tapehouse.operators.ranking import (
    compute_group_medians,
    with_row_number,
    with_rank,
)
from tapehouse.schemas import COMPANY_INFO_DATA, DAILY_QUOTES
from tapehouse.sources.tables import read_table

INDEX_BASE = 100


def compute_sector_indexes(prices: DataFrame, overviews: DataFrame) -> DataFrame:
    """Compute the market-cap-weighted return and compounded index level per sector and date.

    Sector and weight come from the latest snapshot strictly before the date, which avoids look-ahead bias.
    """
    snapshots = deduplicate_snapshots(overviews, "sector", "marketcapitalization")
    weight = F.col("marketcapitalization").cast("double")
    cumulative_growth = F.product(1 + F.col("sector_return")).over(
        Window.partitionBy("sector").orderBy("date")
    )
    return (
        forward_fill(
            compute_daily_returns(prices), snapshots, "symbol", "date", strict=True
        )
        .filter(F.col("sector").isNotNull() & (weight > 0))
        .groupBy("sector", "date")
        .agg(
            F.count("*").alias("members"),
            (F.sum(weight * F.col("daily_return")) / F.sum(weight)).alias(
                "sector_return"
            ),
        )
        .withColumn("index_level", INDEX_BASE * cumulative_growth)
    )


def compute_group_returns(prices: DataFrame, groups: DataFrame, name: str) -> DataFrame:
    """Compute the unweighted `mean_return` per date and group. `groups` maps each symbol to at most one `name` value."""
    returns = compute_daily_returns(prices).join(groups, "symbol")
    return returns.groupBy("date", name).agg(F.avg("daily_return").alias("mean_return"))


def compute_industry_correlations(
    prices: DataFrame, overviews: DataFrame, min_days: int = 20
) -> DataFrame:
    """Compute the upper triangle of the industry return correlation matrix, using each pair's shared dates.

    Returns are aggregated before the self-join, so its size depends only on the number of industries and dates.
    """
    industry_returns = compute_group_returns(
        prices, get_latest_non_null(overviews, "industry"), "industry"
    )
    return (
        industry_returns.toDF("date", "industry_a", "return_a")
        .join(industry_returns.toDF("date", "industry_b", "return_b"), "date")
        .filter(F.col("industry_a") < F.col("industry_b"))
        .groupBy("industry_a", "industry_b")
        .agg(
            F.count("*").alias("shared_days"),
            correlation("return_a", "return_b").alias("correlation"),
        )
        .filter(F.col("shared_days") >= min_days)
    )


def rollup_market_caps(overviews: DataFrame) -> DataFrame:
    """Sum current market cap by industry, by sector and overall. `level` distinguishes null groups from subtotals."""
    companies = get_latest_snapshots(
        overviews, "sector", "industry", "marketcapitalization"
    )
    market_cap = F.coalesce(
        F.sum(F.greatest("marketcapitalization", F.lit(0))), F.lit(0)
    )
    aggregates = [F.count("*").alias("companies"), market_cap.alias("market_cap")]
    level = F.when(F.grouping("industry") == 0, "industry").otherwise("sector")
    grouped = companies.groupingSets(
        [["sector", "industry"], ["sector"]], "sector", "industry"
    )
    # Aggregate the grand total separately, because a rollup returns no rows for an empty table.
    grand_total = companies.agg(F.lit("all").alias("level"), *aggregates)
    return union_all(
        [grouped.agg(level.alias("level"), *aggregates), grand_total]
    ).select(
        "level",
        "sector",
        "industry",
        "companies",
        "market_cap",
        F.try_divide("market_cap", grand_total.select("market_cap").scalar()).alias(
            "market_share"
        ),
    )


def compute_valuation_ranks(quotes: DataFrame, overviews: DataFrame) -> DataFrame:
    """Return each profitable company's latest P/E, its sector median and its percentile rank within the sector."""
    valid_quotes = filter_not_null(quotes, "symbol", "timestamp").filter(
        is_finite("pe")
    )
    latest_quotes = max_row_per_key(
        valid_quotes.select("symbol", "timestamp", "volume", "pe"), ["symbol"]
    )
    companies = (
        latest_quotes.filter(F.col("pe") > 0)
        .drop("volume")
        .join(get_latest_non_null(overviews, "sector"), "symbol")
    )
    numbered = with_row_number(companies, ["sector"], ["pe", "symbol"])
    ranked = with_rank(numbered, ["sector"], "pe")
    return lookup_join(
        ranked, compute_group_medians(numbered, ["sector"], "pe"), ["sector"]
    ).select(
        "symbol",
        "sector",
        F.col("timestamp").alias("quote_date"),
        "pe",
        F.col("median").alias("sector_median_pe"),
        ((F.col("rank") - 1) / F.greatest(F.col("group_size") - 1, F.lit(1))).alias(
            "pe_percentile"
        ),
    )


def sector_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return a daily base-100 index per sector, weighted by the market caps known before each date."""
    return compute_sector_indexes(
        read_prices(spark, folder), read_table(spark, folder, COMPANY_INFO_DATA)
    )


def industry_return_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the correlation of daily returns for each industry pair with at least 20 shared dates."""
    return compute_industry_correlations(
        read_prices(spark, folder), read_table(spark, folder, COMPANY_INFO_DATA)
    )


def market_cap_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return current market cap and its share of the total by industry, by sector and overall."""
    return rollup_market_caps(read_table(spark, folder, COMPANY_INFO_DATA))


def sector_valuation_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each company's price-earnings ratio within its sector."""
    return compute_valuation_ranks(
        read_table(spark, folder, DAILY_QUOTES),
        read_table(spark, folder, COMPANY_INFO_DATA),
    )
