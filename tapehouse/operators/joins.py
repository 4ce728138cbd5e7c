"""Null-safe equi-joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_LANE = 50_000
MAX_SALT_BUCKETS = 20_000

# Caps the broadcast list of hot keys. Any key past the cap accounts for less than 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000

BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_VALUE = 24


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is within the limit. `df` is read twice, so materialize it first."""
    col_sizes = [
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
        for name in df.columns
    ]
    total_bytes = df.agg(
        F.sum(sum(size.cast("long") + _BYTES_PER_VALUE for size in col_sizes))
    ).first()[0]
    return F.broadcast(df) if (total_bytes or 0) <= BROADCAST_BYTES else df


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Join on `keys` using null-safe equality, plus any conditions in `also`. The lookup's key columns are dropped.

    A lookup that was just aggregated by the join keys would normally keep its partitioning, which prevents adaptive
    query execution (AQE) from splitting hot keys. Null-safe equality hashes differently, so each side gets its own
    shuffle, which AQE can convert to a broadcast if small or split if skewed.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup.withColumnsRenamed(key_aliases), [*conditions, *also], how
    ).drop(*key_aliases.values())


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    also: Sequence[Column] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a `lookup_join` on raw rows, salting hot keys. Requires an extra count per key unless `counts` is given.

    Duplicate rows compress so well that AQE, which measures skew in bytes, can miss them. The rows of each hot key
    are instead distributed across salt buckets, and its lookup rows are replicated to every bucket.
    """
    count = F.col("count")
    num_buckets = F.coalesce("_lanes", F.lit(1))
    counts = df.groupBy(*keys).count() if counts is None else counts
    top_counts = (
        counts.filter(count > ROWS_PER_LANE)
        .orderBy(count.desc(), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    hot_keys = F.broadcast(
        top_counts.select(
            *keys,
            F.least(F.ceil(count / ROWS_PER_LANE), F.lit(MAX_SALT_BUCKETS)).alias(
                "_lanes"
            ),
        )
    )
    # The partition id spreads exact duplicates across buckets and, unlike a random salt, is stable on task retries.
    salt = F.when(
        num_buckets > 1,
        F.pmod(F.hash(F.spark_partition_id(), *df.columns), num_buckets),
    ).otherwise(0)
    salted = lookup_join(df, hot_keys, keys).withColumn("_lane", salt)
    replicated = lookup_join(lookup, hot_keys, keys).withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return lookup_join(
        salted.drop("_lanes"), replicated.drop("_lanes"), [*keys, "_lane"], how, also
    ).drop("_lane")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
