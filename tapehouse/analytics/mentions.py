"""Graph analytics on tickers co-mentioned in news articles. Articles are deduplicated by URL across loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.operators.graphs import connected_components, pagerank
from tapehouse.operators.joins import lookup_join
from tapehouse.operators.overlap import (
    build_two_group_edges,
    build_memberships,
    count_neighbours,
    find_overlapping_pairs,
)
from tapehouse.schemas import NEWS_DATA
from tapehouse.sources.tables import read_table


def find_co_mentioned_pairs(news: DataFrame, min_shared: int = 2) -> DataFrame:
    """Return ticker pairs that share at least `min_shared` articles, with their Jaccard similarity as `overlap`."""
    mentions = build_memberships(news, "symbol", "url")
    article_counts = mentions.groupBy("node").count()
    pairs = find_overlapping_pairs(mentions, min_shared).toDF(
        "symbol_a", "symbol_b", "shared_articles"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            article_counts.toDF(f"symbol_{side}", f"articles_{side}"),
            [f"symbol_{side}"],
        )
    union_size = F.col("articles_a") + F.col("articles_b") - F.col("shared_articles")
    return pairs.withColumn("overlap", F.col("shared_articles") / union_size)


def cluster_tickers(news: DataFrame) -> DataFrame:
    """Assign each ticker to a connected component, identified by its minimum symbol.

    Two tickers are joined by an edge if they share at least two articles.
    """
    mentions = build_memberships(news, "symbol", "url")
    tickers = (
        mentions.select("node")
        .distinct()
        .join(connected_components(build_two_group_edges(mentions)), "node", "left")
    )
    clustered = tickers.select(
        F.col("node").alias("symbol"), F.coalesce("root", "node").alias("cluster_id")
    )
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return lookup_join(clustered, cluster_sizes, ["cluster_id"])


def compute_ticker_centrality(news: DataFrame) -> DataFrame:
    """Compute each ticker's degree (`neighbours`) and PageRank `score`, with edges weighted by shared articles."""
    mentions = build_memberships(news, "symbol", "url")
    scored = pagerank(mentions).join(count_neighbours(mentions), "node", "left")
    return scored.select(
        F.col("node").alias("symbol"),
        F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
        "score",
    )


def co_mentioned_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Return ticker pairs that are co-mentioned in at least two articles."""
    return find_co_mentioned_pairs(read_table(spark, folder, NEWS_DATA))


def co_mention_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return clusters of tickers connected by shared articles, directly or transitively."""
    return cluster_tickers(read_table(spark, folder, NEWS_DATA))


def ticker_news_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's centrality in the co-mention graph. The scores sum to 1."""
    return compute_ticker_centrality(read_table(spark, folder, NEWS_DATA))
