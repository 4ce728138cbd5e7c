"""Exact group overlap between nodes, without enumerating every pair within a group.

The input is a membership table, such as tickers (`node`) and the articles that mention them (`group`). A self-join
would turn one group of a million nodes into a trillion rows. Instead, each function handles a node's largest group
with lookups and expands only the smaller ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.operators.dedupe import top_n_per_key
from tapehouse.operators.joins import lookup_join
from tapehouse.session import materialize

# Groups that must be expanded are salted into buckets of about this many members to spread the work across tasks.
MEMBERS_PER_LANE = 1_000

# Maximum group size for counting neighbours pairwise. Affects only the query plan, not the results.
NARROW_GROUP = 100


def build_memberships(df: DataFrame, node_col: str, group_col: str) -> DataFrame:
    """Return the distinct non-null (`node`, `group`) pairs with each group's `size`, materialized for reuse."""
    pairs = (
        df.select(F.col(node_col).alias("node"), F.col(group_col).alias("group"))
        .dropna()
        .distinct()
    )
    group_sizes = pairs.groupBy("group").agg(F.count("*").alias("size"))
    return materialize(lookup_join(pairs, group_sizes, ["group"], "inner"))


def find_overlapping_pairs(members: DataFrame, min_overlap: int) -> DataFrame:
    """Return node pairs `a` < `b` with at least `min_overlap` groups in common, and their overlap count as `shared`.

    Such a pair still shares a group after each node's `min_overlap - 1` largest groups are excluded (prefix filtering;
    Chaudhuri, Ganti and Kaushik, 2006). Candidates come from this prefix, and the excluded suffix is then looked up.
    """
    shared = members.filter(F.col("size") > 1)
    suffix = _get_largest_groups(shared, min_overlap - 1)
    prefix = shared.join(suffix, ["node", "group"], "left_anti")
    candidates = (
        _join_group_members(prefix.withColumnRenamed("node", "a"), prefix, "b")
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("met"))
    )
    endpoints = candidates.withColumn("node", F.explode(F.array("a", "b")))
    other_endpoint = F.when(F.col("node") == F.col("a"), F.col("b")).otherwise(
        F.col("a")
    )
    probes = endpoints.join(suffix.select("node", "group"), "node", "left").withColumn(
        "node", other_endpoint
    )
    membership_lookup = shared.select("node", "group", F.col("group").alias("found"))
    return (
        probes.join(membership_lookup, ["node", "group"], "left")
        .groupBy("a", "b")
        .agg((F.max("met") + F.size(F.collect_set("found"))).alias("shared"))
        .filter(F.col("shared") >= min_overlap)
    )


def count_neighbours(members: DataFrame) -> DataFrame:
    """Count the other nodes that each node shares a group with. Nodes with no neighbours are omitted.

    Nodes in the same large groups form an equivalence class (`kind`), so the nodes reachable through those groups are
    counted once per class. Only small groups are expanded into pairs, excluding pairs that also share a large group.
    """
    large_groups = members.filter(F.col("size") > NARROW_GROUP)
    # The group count is the first field so that the kind with fewer groups sorts first.
    signature = F.struct(
        F.count("*").alias("groups"),
        *[F.bit_xor(F.xxhash64(F.lit(n), "group")) for n in range(2)],
    )
    kinds = materialize(large_groups.groupBy("node").agg(signature.alias("kind")))
    kind_groups = materialize(
        lookup_join(large_groups, kinds, ["node"], "inner")
        .select("kind", "group")
        .distinct()
    )
    large_reach = lookup_join(
        kinds,
        _count_reachable_nodes(kind_groups, kinds.groupBy("kind").count()),
        ["kind"],
        "inner",
    )

    small_groups = lookup_join(
        members.filter(F.col("size").between(2, NARROW_GROUP)), kinds, ["node"]
    )
    neighbours = small_groups.select(
        "group", F.col("node").alias("other"), F.col("kind").alias("other_kind")
    )
    pairs = small_groups.join(neighbours, "group").filter(
        F.col("node") != F.col("other")
    )
    has_both_kinds = F.col("kind").isNotNull() & F.col("other_kind").isNotNull()
    sorted_kinds = [
        F.when(has_both_kinds, func("kind", "other_kind"))
        for func in (F.least, F.greatest)
    ]
    pairs = (
        pairs.select("node", "other", *sorted_kinds)
        .toDF("node", "other", "kind", "other_kind")
        .distinct()
    )
    probes = lookup_join(
        pairs.select("kind", "other_kind").dropna().distinct(),
        kind_groups,
        ["kind"],
        "inner",
    )
    overlaps = lookup_join(
        probes,
        kind_groups.toDF("other_kind", "group"),
        ["other_kind", "group"],
        "left_semi",
    )
    small_only_pairs = lookup_join(
        pairs, overlaps.drop("group").distinct(), ["kind", "other_kind"], "left_anti"
    )

    partial_counts = large_reach.select("node", F.col("reach") - 1).union(
        small_only_pairs.select("node", F.lit(1))
    )
    return (
        partial_counts.toDF("node", "found")
        .groupBy("node")
        .agg(F.sum("found").alias("neighbours"))
    )


def _count_reachable_nodes(kind_groups: DataFrame, kind_sizes: DataFrame) -> DataFrame:
    """Count the distinct nodes in each kind's groups: its largest group's size plus the nodes only in the others."""
    weighted = lookup_join(kind_groups, kind_sizes, ["kind"], "inner").withColumn(
        "node", F.struct("kind", "count")
    )
    members = build_memberships(weighted, "node", "group")
    largest = _get_largest_groups(members, 1).select(
        "node", F.col("group").alias("widest")
    )
    group_sizes = members.groupBy(F.col("group").alias("widest")).agg(
        F.sum("node.count").alias("count")
    )
    smaller = lookup_join(members, largest, ["node"], "inner").filter(
        F.col("group") != F.col("widest")
    )
    in_largest = members.select(
        F.col("group").alias("widest"), F.col("node").alias("outsider")
    )
    unmatched = lookup_join(
        _join_group_members(smaller, members, "outsider"),
        in_largest,
        ["widest", "outsider"],
        "left_anti",
    )
    largest_counts = lookup_join(largest, group_sizes, ["widest"], "inner").select(
        "node.kind", "count"
    )
    extra_counts = (
        unmatched.select("node", "outsider")
        .distinct()
        .select("node.kind", "outsider.count")
    )
    return (
        largest_counts.union(extra_counts)
        .groupBy("kind")
        .agg(F.sum("count").alias("reach"))
    )


def build_two_group_edges(members: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) that connect exactly the nodes transitively linked by sharing two or more groups.

    Two nodes with two groups in common form a 4-cycle. Each cycle is found once, from its highest-degree vertex, by
    traversing only lower-degree vertices (Chiba and Nishizeki, 1985). If that vertex is a group, the nodes it shares
    with the opposite group form a clique, which is represented by a star instead of all pairwise edges.
    """
    shared = members.filter(F.col("size") > 1)
    degrees = shared.groupBy("node").agg(F.count("*").alias("degree"))
    edges = lookup_join(shared, degrees, ["node"], "inner").select(
        "node", "group", "degree", "size"
    )
    two_hop_nodes = edges.select("group", F.struct("degree", "node").alias("far"))
    two_hop_groups = edges.select("node", F.struct("size", "group").alias("far"))
    starts_at_node = F.col("degree") >= F.col("size")

    pair_edges = (
        edges.filter(starts_at_node)
        .join(two_hop_nodes, "group")
        .filter(F.col("far") < F.struct("degree", "node"))
        .groupBy(F.col("node").alias("a"), F.col("far.node").alias("b"))
        .count()
        .filter(F.col("count") >= 2)
    )
    group_paths = (
        edges.filter(~starts_at_node)
        .join(two_hop_groups, "node")
        .filter(F.col("far") < F.struct("size", "group"))
        .select("group", F.col("far.group").alias("opposite"), F.col("node").alias("a"))
    )
    star_centres = group_paths.groupBy("group", "opposite").agg(
        F.min("a").alias("b"), F.count("*").alias("nodes")
    )
    star_edges = lookup_join(
        group_paths,
        star_centres.filter(F.col("nodes") >= 2),
        ["group", "opposite"],
        "inner",
    )
    return pair_edges.select("a", "b").union(star_edges.select("a", "b"))


def _get_largest_groups(members: DataFrame, count: int) -> DataFrame:
    """Return each node's `count` largest groups, using the same global ordering for all nodes."""
    return top_n_per_key(members, ["node"], [F.desc("size"), "group"], count).drop(
        "place"
    )


def _join_group_members(df: DataFrame, members: DataFrame, name: str) -> DataFrame:
    """Join each row to every member of its `group`, aliased as `name`. Large groups are salted based on `size`."""
    num_salts = F.ceil(F.col("size") / MEMBERS_PER_LANE)
    salted = members.select(
        "group",
        F.pmod(F.xxhash64("node"), num_salts).alias("lane"),
        F.col("node").alias(name),
    )
    replicated = df.withColumn("lane", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return replicated.join(salted, ["group", "lane"]).drop("lane")
