"""Unsupervised learning on returns: risk clusters, sector factors and ticker similarity search."""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.analytics.sectors import compute_group_returns
from tapehouse.functions.dates import date_literal
from tapehouse.functions.numbers import is_positive
from tapehouse.models.series import (
    compute_daily_returns,
    get_latest_non_null,
    read_prices,
)
from tapehouse.operators.dedupe import collect_categories
from tapehouse.operators.neighbours import DEFAULT_NPROBE, find_nearest_neighbours
from tapehouse.schemas import COMPANY_INFO_DATA
from tapehouse.session import cached, materialize
from tapehouse.sources.tables import read_table

# K-means can hit a poor local optimum. Restart if a cluster is empty or the unexplained variance ratio exceeds this.
UNEXPLAINED_LIMIT = 0.38
MAX_INITIALISATIONS = 10

_FACTORS_SCHEMA = "component int, sector string, loading double, explained_share double"


def compute_risk_profiles(prices: DataFrame, min_returns: int = 60) -> DataFrame:
    """Compute the mean and sample standard deviation of returns per ticker with at least `min_returns` observations."""
    by_ticker = compute_daily_returns(prices).groupBy("symbol")
    profiles = by_ticker.agg(
        F.count("*").alias("returns"),
        F.avg("daily_return").alias("mean_return"),
        F.stddev_samp("daily_return").alias("volatility"),
    )
    return profiles.filter(F.col("returns") >= min_returns).drop("returns")


def cluster_risk_profiles(profiles: DataFrame, count: int = 5) -> DataFrame:
    """Add `cluster` using k-means on standardised mean return and volatility, numbered by ascending volatility."""
    profiles = materialize(profiles)
    points = profiles.withColumn(
        "point", _standardise(profiles, ["mean_return", "volatility"])
    )
    squared_norm = F.col("point")[0] ** 2 + F.col("point")[1] ** 2
    distinct_count, total_sum_squares = points.agg(
        F.count_distinct("point"), F.sum(squared_norm)
    ).first()
    if distinct_count < 2:
        return profiles.withColumn("cluster", F.lit(0))

    n_clusters, fits = min(count, distinct_count), []
    features = points.withColumn("features", array_to_vector("point"))
    for seed in range(MAX_INITIALISATIONS):
        model = KMeans(k=n_clusters, seed=seed, maxIter=100, tol=2e-3).fit(features)
        n_empty = n_clusters - np.count_nonzero(model.summary.clusterSizes)
        fits.append((n_empty, model.summary.trainingCost, seed, model))
        if (
            not n_empty
            and model.summary.trainingCost <= UNEXPLAINED_LIMIT * total_sum_squares
        ):
            break
    best_model = min(fits)[-1]
    ranks = np.argsort(
        np.argsort([volatility for _, volatility in best_model.clusterCenters()])
    ).tolist()
    return best_model.transform(features).select(
        *profiles.columns, F.lit(ranks)[F.col("prediction")].alias("cluster")
    )


def _standardise(df: DataFrame, names: list[str]) -> Column:
    """Return the named columns as an array of z-scores. A constant column becomes 0."""
    moments = df.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in names]
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(names, moments)
    ]
    return F.array(*scaled)


def compute_sector_factors(
    prices: DataFrame, overviews: DataFrame, count: int = 3
) -> DataFrame:
    """Compute the leading principal components of daily sector returns, filling missing returns with 0.

    Each component is signed so that its largest-magnitude loading is positive. Fewer than two dates give no components.
    """
    sector_lookup = get_latest_non_null(overviews, "sector").withColumn(
        "sector", F.upper("sector")
    )
    with cached(
        compute_group_returns(prices, sector_lookup, "sector")
    ) as sector_returns:
        sectors = collect_categories(sector_returns, "sector")
        daily_vectors = _pivot_to_vectors(
            sector_returns, "date", "sector", sectors, "mean_return", missing=F.lit(0.0)
        )
        if daily_vectors.count() < 2:
            return prices.sparkSession.createDataFrame([], _FACTORS_SCHEMA)
        pca = PCA(k=min(count, len(sectors)), inputCol="features", outputCol="scores")
        model = pca.fit(
            daily_vectors.select(array_to_vector("vector").alias("features"))
        )
    rows = []
    for component, (loadings, ratio) in enumerate(
        zip(model.pc.toArray().T, model.explainedVariance.toArray()), start=1
    ):
        signed = loadings * np.sign(loadings[np.abs(loadings).argmax()])
        explained_ratio = None if np.isnan(ratio) else float(ratio)
        rows += [
            (component, sector, float(loading), explained_ratio)
            for sector, loading in zip(sectors, signed)
        ]
    return prices.sparkSession.createDataFrame(rows, _FACTORS_SCHEMA)


def build_normalised_return_vectors(
    prices: DataFrame, days: int = 120, min_returns: int = 60
) -> DataFrame:
    """Build each ticker's return vector over the last `days` market days: zero-filled, centred and L2-normalised.

    The dot product of two such vectors is the correlation of the tickers' returns.
    """
    dates = [
        row.date
        for row in prices.select("date")
        .distinct()
        .orderBy(F.desc("date"))
        .limit(days)
        .collect()
    ]
    daily_return = F.col("daily_return")
    window = Window.partitionBy("symbol")
    n_obs = F.count("*").over(window)
    is_eligible = (n_obs >= min_returns) & (
        F.max(daily_return).over(window) > F.min(daily_return).over(window)
    )
    observed_mean = F.avg(daily_return).over(window)
    missing_ratio = 1 - n_obs / len(dates)
    norm = F.sqrt(
        n_obs
        * (F.var_pop(daily_return).over(window) + observed_mean**2 * missing_ratio)
    )
    scaled = (
        compute_daily_returns(prices)
        .filter(F.col("date") >= date_literal(min(dates, default=None)))
        .withColumns(
            {
                "takes_part": is_eligible,
                "mean": observed_mean * (1 - missing_ratio),
                "length": norm,
            }
        )
        .filter(F.col("takes_part") & is_positive("length"))
        .withColumn("scaled", (daily_return - F.col("mean")) / F.col("length"))
    )
    return _pivot_to_vectors(
        scaled,
        "symbol",
        "date",
        dates,
        "scaled",
        missing=-F.col("mean") / F.col("length"),
    )


def _pivot_to_vectors(
    df: DataFrame, key: str, axis: str, pivot_values: list, value: str, missing: Column
) -> DataFrame:
    """Pivot `value` on `axis` into one `vector` per key, ordered by `pivot_values`, with gaps filled by `missing`."""
    # Passing one JSON literal to Spark is much faster than passing a literal per value.
    axis_values = F.from_json(
        F.lit(json.dumps(pivot_values, default=str)), "array<string>"
    )
    entries = F.collect_list(F.struct(F.col(axis).cast("string"), value))
    defaults = F.map_from_arrays(
        axis_values, F.array_repeat(F.first(missing), len(pivot_values))
    )
    merged = F.map_zip_with(
        defaults,
        F.map_from_entries(entries),
        lambda _, default, val: F.coalesce(val, default),
    )
    return df.groupBy(key).agg(F.map_values(merged).alias("vector"))


def find_similar_stocks(
    prices: DataFrame, count: int = 5, depth: int = DEFAULT_NPROBE
) -> DataFrame:
    """Find each ticker's `count` approximate nearest neighbours by correlation. A higher `depth` improves recall."""
    peers = find_nearest_neighbours(
        build_normalised_return_vectors(prices).toDF("id", "vector"), count, depth
    )
    return peers.toDF("symbol", "place", "peer", "correlation")


def stock_risk_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster tickers into five groups by mean return and volatility."""
    return cluster_risk_profiles(compute_risk_profiles(read_prices(spark, folder)))


def sector_return_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three principal components of daily sector returns, with each sector's loadings."""
    return compute_sector_factors(
        read_prices(spark, folder), read_table(spark, folder, COMPANY_INFO_DATA)
    )


def approx_similar_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each ticker's five approximate nearest neighbours by return correlation over the last 120 market days."""
    return find_similar_stocks(read_prices(spark, folder))
