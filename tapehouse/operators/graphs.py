"""Iterative graph algorithms. Each iteration is checkpointed to shared storage; no adjacency list is collected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.operators.joins import lookup_join, union_all
from tapehouse.session import materialize

# Total broadcast budget for all iterations of a PageRank run, since every broadcast goes through the driver.
BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_ROW = 48


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected edges (`a`, `b`) to its `root`, the smallest node in its component.

    Roots have no row of their own. Large-star and small-star steps alternate until the edges form a star forest. The
    iteration count grows with the logarithm of a component's size, not with its diameter (Kiveris et al., 2014).
    """
    directed_edges = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    links = directed_edges.filter(F.col("node") != F.col("root")).distinct()
    while True:
        links = materialize(links)
        if _is_star_forest(links):
            return links
        links = _small_star(_large_star(links))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_roots = links.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return lookup_join(links, min_roots, ["root"]).select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_roots = links.groupBy("node").agg(F.min("root").alias("least"))
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup_join(links, min_roots, ["node"])
        .select(source.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    endpoints = links.select("node", F.lit(1).alias("roots")).union(
        links.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("roots").alias("roots"), F.count("*").alias("ends")
    )
    return degrees.filter((F.col("roots") > 0) & (F.col("ends") > 1)).isEmpty()


def pagerank(
    memberships: DataFrame, damping: float = 0.85, tolerance: float = 4e-4
) -> DataFrame:
    """Compute each node's PageRank `score`, weighting edges by the number of groups two nodes share.

    `memberships` comes from `overlap.build_memberships`. Isolated nodes distribute their score across all nodes.

    Scores are proportional to the solution of rank = 1 + damping * incoming(rank). The graph is undirected, so the
    conjugate gradient method converges in far fewer iterations than power iteration. Once no residual exceeds
    `tolerance`, the relative error is at most `tolerance` for each rank and about twice that for each score.
    """
    nodes = memberships.groupBy("node").agg(
        F.sum(F.col("size") - 1).alias("strength"),
        F.count_if(F.col("size") > 1).alias("groups"),
    )
    ranks = _solve_conjugate_gradient(
        nodes.filter(F.col("strength") > 0),
        _PageRankOperator(memberships, damping),
        tolerance,
    ).unionByName(
        nodes.filter(F.col("strength") == 0).select("node", F.lit(1.0).alias("rank"))
    )
    return ranks.select(
        "node", (F.col("rank") / ranks.select(F.sum("rank")).scalar()).alias("score")
    )


class _PageRankOperator:
    """Linear operator that sets each node's `image` to residual - damping * incoming(residual).

    Contributions are summed per group, and each node receives its groups' totals minus its own contributions, so node
    pairs are never generated. Contributions and totals are broadcast until the `BROADCAST_BYTES` budget is exhausted,
    then sort-merge joined. Groups use numeric ids, which are much cheaper than names to shuffle on every iteration.
    """

    def __init__(self, memberships: DataFrame, damping: float) -> None:
        shared = memberships.filter(F.col("size") > 1)
        group_ids = materialize(
            shared.select("group")
            .distinct()
            .withColumn("number", F.monotonically_increasing_id())
        )
        indexed = lookup_join(shared, group_ids.hint("merge"), ["group"], "inner")
        self.shared = materialize(
            indexed.select("node", F.col("number").alias("group"))
        )
        self.damping = damping
        key_map = F.create_map(
            F.lit("node"),
            F.col("node").cast("string"),
            F.lit("group"),
            F.col("group").cast("string"),
        )
        keys = self.shared.select(F.explode(key_map)).distinct()
        self.sizes = dict(
            keys.groupBy("key")
            .agg(F.sum(F.octet_length("value") + _BYTES_PER_ROW))
            .collect()
        )
        self.allowance = BROADCAST_BYTES

    def _per_member(self, values_df: DataFrame, key: str) -> DataFrame:
        if (size_bytes := self.sizes.get(key, 0)) > self.allowance:
            # Without the hint, Spark would auto-broadcast a side of a few megabytes on every iteration.
            return lookup_join(self.shared, values_df.hint("merge"), [key], "inner")
        self.allowance -= size_bytes
        return lookup_join(self.shared, F.broadcast(values_df), [key], "inner")

    def __call__(self, state: DataFrame) -> DataFrame:
        contribution = F.col("residual") / F.col("strength")
        contributions = self._per_member(
            state.select("node", contribution.alias("payment")), "node"
        )
        group_totals = self._per_member(
            contributions.groupBy("group").agg(F.sum("payment").alias("pool")), "group"
        )
        # Pass each node's state through the aggregation to avoid joining it back.
        state_aggs = [
            F.max(name).alias(name) for name in state.columns if name != "node"
        ]
        node_totals = (
            union_all([state, group_totals])
            .groupBy("node")
            .agg(*state_aggs, F.sum("pool").alias("drawn"))
        )
        incoming = F.col("drawn") - F.col("groups") * contribution
        return node_totals.withColumn(
            "image", F.col("residual") - self.damping * incoming
        ).drop("drawn")


def _solve_conjugate_gradient(
    nodes: DataFrame, operator: _PageRankOperator, tolerance: float
) -> DataFrame:
    """Solve for the ranks using the conjugate gradient method.

    Each iteration takes one matrix-vector product and one reduction (Chronopoulos and Gear, 1989).
    """
    residual = F.col("residual")
    image = F.col("image")
    # Dividing by strength (weighted degree) gives the inner product under which the system is symmetric.
    metrics = [
        F.max(F.abs(residual)),
        *[F.sum(residual * vector / F.col("strength")) for vector in (residual, image)],
    ]
    zeros = dict.fromkeys(["rank", "direction", "direction_image"], F.lit(0.0))
    state = nodes.withColumns({"residual": F.lit(1.0), **zeros})
    prev_norm_sq, alpha = float("inf"), 1.0
    while True:
        state = materialize(operator(state))
        max_residual, norm_sq, curvature = state.agg(*metrics).first()
        if max_residual is None or max_residual <= tolerance:
            return state.select("node", "rank")
        beta = norm_sq / prev_norm_sq
        prev_norm_sq = norm_sq
        alpha = norm_sq / (curvature - beta * norm_sq / alpha)
        direction = residual + beta * F.col("direction")
        direction_image = image + beta * F.col("direction_image")
        updates = {
            "direction": direction,
            "direction_image": direction_image,
            "rank": F.col("rank") + alpha * direction,
            "residual": residual - alpha * direction_image,
        }
        state = state.withColumns(updates).drop("image")
