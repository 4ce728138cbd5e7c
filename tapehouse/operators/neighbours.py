"""Approximate nearest neighbour search over unit vectors, using an inverted file (IVF) index.

K-means clusters the vectors into about sqrt(n) cells, and each vector is compared with all members of its nearest
cells. The cost is therefore O(n^1.5), and the same algorithm is used for every input size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.operators.dedupe import top_n_per_key
from tapehouse.operators.joins import broadcast_if_small
from tapehouse.session import materialize

DEFAULT_NPROBE = 16

# Large cells are split into tiles with about this many vectors per side.
TILE_SIZE = 2_048

_VECTOR_BATCH_SIZE = 256


def find_nearest_neighbours(
    vectors: DataFrame, count: int, depth: int = DEFAULT_NPROBE
) -> DataFrame:
    """Return `count` neighbours (`peer`) per `id` and unit `vector`, with their exact `similarity` and rank (`place`).

    Each vector probes its `depth` nearest cells, and at least `count + 1`, so that it always finds enough neighbours.
    """
    vectors = materialize(
        vectors.select("id", "vector", F.xxhash64("vector").alias("fingerprint"))
    )
    # Ties are broken by id, so only the first `count + 1` duplicates of a vector can be selected.
    candidates = materialize(top_n_per_key(vectors, ["fingerprint"], ["id"], count + 1))
    centroids = _fit_centroids(candidates)
    index = _assign_probe_cells(candidates, centroids, 1)
    used_centroids = {
        cell: centroids[cell]
        for (cell,) in index.select("cell").distinct().orderBy("cell").collect()
    }
    matches = _search_cells(
        _assign_probe_cells(vectors, used_centroids, max(depth, count + 1)),
        index,
        count,
    )
    top_matches = top_n_per_key(matches, ["id"], [F.desc("similarity"), "peer"], count)
    return top_matches.select("id", "place", "peer", "similarity")


def _fit_centroids(candidates: DataFrame) -> dict[int, np.ndarray]:
    """Return each cell's normalized centroid. Clustering is skipped if there are fewer than two distinct vectors."""
    total_count, distinct_count = candidates.agg(
        F.count("*"), F.count_distinct("fingerprint")
    ).first()
    if distinct_count < 2:
        return {0: np.array(row.vector) for row in candidates.take(1)}
    kmeans = KMeans(k=math.isqrt(total_count) + 1, initMode="random", maxIter=5, seed=1)
    centroids = kmeans.fit(
        candidates.select(array_to_vector("vector").alias("features"))
    ).clusterCenters()
    return {
        cell: centroid / (np.linalg.norm(centroid) or 1)
        for cell, centroid in enumerate(centroids)
    }


def _assign_probe_cells(
    vectors: DataFrame, centroids: dict[int, np.ndarray], depth: int
) -> DataFrame:
    """Return one row per vector for each of its `depth` nearest cells."""
    cells = np.array(list(centroids), np.int32)
    centres = np.array(list(centroids.values()))

    @F.pandas_udf("array<int>")
    def find_nearest_cells(batch: pd.Series) -> pd.Series:
        chunks = np.array_split(
            np.stack(batch), math.ceil(len(batch) / _VECTOR_BATCH_SIZE)
        )
        return pd.Series(
            [
                row
                for chunk in chunks
                for row in cells[np.argsort(-chunk @ centres.T, axis=1)[:, :depth]]
            ]
        )

    assigned = materialize(
        vectors.select("id", "vector", find_nearest_cells("vector").alias("cells"))
    )
    return assigned.select("id", "vector", F.explode("cells").alias("cell"))


def _search_cells(queries: DataFrame, index: DataFrame, count: int) -> DataFrame:
    """Find each query's top `count` neighbours per tile. Each cell's similarity matrix is split into bounded tiles."""

    def search_tile(query_pdf: pd.DataFrame, peers: pd.DataFrame) -> pd.DataFrame:
        if query_pdf.empty or peers.empty:
            return pd.DataFrame()
        peers = peers.sort_values("peer")
        sims = np.stack(query_pdf["vector"]) @ np.stack(peers["peer_vector"]).T
        k = min(count + 1, len(peers))
        peer_idx = np.argpartition(-sims, k - 1, axis=1)[:, :k].ravel()
        query_idx = np.repeat(np.arange(len(query_pdf)), k)
        pairs = query_pdf[["id"]].iloc[query_idx]
        pairs = pairs.assign(
            peer=peers["peer"].to_numpy()[peer_idx],
            similarity=sims[query_idx, peer_idx].clip(-1, 1),
        )
        return pairs[pairs["id"] != pairs["peer"]]

    def hash_bucket(num_buckets_col: str) -> Column:
        return F.pmod(F.hash("id"), num_buckets_col)

    def explode_buckets(num_buckets_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(num_buckets_col) - 1))

    num_buckets = F.ceil(F.count("*") / TILE_SIZE).cast("int")
    grid_rows = queries.groupBy("cell").agg(num_buckets.alias("rows"))
    grid_cols = index.groupBy("cell").agg(num_buckets.alias("columns"))
    grids = broadcast_if_small(materialize(grid_rows.join(grid_cols, "cell")))
    tile_keys = ["cell", "row", "column"]
    left = queries.join(grids, "cell").select(
        "cell", hash_bucket("rows"), explode_buckets("columns"), "id", "vector"
    )
    right = index.join(grids, "cell").select(
        "cell", explode_buckets("rows"), hash_bucket("columns"), "id", "vector"
    )
    id_type = queries.schema["id"].dataType.simpleString()
    return (
        left.toDF(*tile_keys, "id", "vector")
        .groupBy(*tile_keys)
        .cogroup(right.toDF(*tile_keys, "peer", "peer_vector").groupBy(*tile_keys))
        .applyInPandas(search_tile, f"id {id_type}, peer {id_type}, similarity double")
    )
