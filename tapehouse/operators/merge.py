"""Upserts and range overwrites. Parquet has no row-level updates, so the affected partitions are rewritten."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.errors import AmbiguousMerge
from tapehouse.functions.dates import date_literal
from tapehouse.operators.dedupe import max_row_per_key
from tapehouse.operators.joins import lookup_join, salted_join
from tapehouse.session import cached
from tapehouse.sinks.commits import BatchId, Commit, Partition
from tapehouse.sinks.table import Table


def upsert(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    batch_id: BatchId | None = None,
) -> Commit:
    """Update the rows that match `changes` on `keys` and insert the unmatched changes, like SQL MERGE.

    Existing rows with duplicate keys are all updated, not deduplicated. Key matching is null-safe. Partitions that
    cannot contain a changed key are not rewritten.
    """
    changes = changes.select(*table.spec.columns)
    if table.is_blank or table.head.includes(batch_id):
        return table.append(changes, batch_id)
    with cached(changes):
        partitions = _find_candidate_partitions(table, changes, keys)
        existing = table.read(partitions)
        _check_unambiguous_merge(changes, existing, keys)
        value_cols = [name for name in changes.columns if name not in keys]
        joined = salted_join(
            existing,
            changes.select(*keys, F.struct(*value_cols).alias("_change")),
            keys,
        )
        merged_values = F.coalesce("_change", F.struct(*value_cols))
        updated = joined.select(*keys, merged_values.alias("_row")).select(
            *keys, "_row.*"
        )
        inserted = lookup_join(
            changes, existing.select(*keys).distinct(), keys, "left_anti"
        )
        return table.replace_partitions(
            updated.unionByName(inserted), partitions, batch_id
        )


def merge_greatest(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    batch_id: BatchId | None = None,
) -> Commit:
    """Upsert `df`, keeping the row with the greatest `order_by` values for each key across all merges.

    The result is independent of merge order. Only partitions with a replaced row are rewritten: new keys are
    appended, and stale or duplicate rows are ignored.
    """
    candidates = max_row_per_key(df.select(*table.spec.columns), keys, order_by)
    if table.is_blank or table.head.includes(batch_id):
        return table.append(candidates, batch_id)
    with cached(candidates), cached(
        _filter_new_or_greater(table, candidates, keys, order_by)
    ) as changes:
        merge_actions = (
            changes.select("_replaces", "_old_partition").distinct().collect()
        )
        if not merge_actions:
            return table.head
        partitions = {partition for is_update, partition in merge_actions if is_update}
        retained = lookup_join(
            table.read(partitions),
            changes.filter("_replaces").select(*keys),
            keys,
            "left_anti",
        )
        return table.replace_partitions(
            retained.unionByName(changes.select(*retained.columns)),
            partitions,
            batch_id,
        )


def replace_window(
    table: Table, df: DataFrame, date_col: str, start_date: date, end_date: date
) -> Commit:
    """Overwrite an inclusive date range with the rows of `df` in that range, preserving all other existing rows."""
    in_window = F.col(date_col).between(
        date_literal(start_date), date_literal(end_date)
    )
    partitions = table.partitions_between(date_col, start_date, end_date)
    retained = table.read(partitions).filter(~in_window | F.col(date_col).isNull())
    return table.replace_partitions(
        retained.unionByName(df.filter(in_window)), partitions
    )


def _find_candidate_partitions(
    table: Table, df: DataFrame, keys: Sequence[str]
) -> set[Partition]:
    """Return the partitions that may contain the keys in `df`, scanning only if the key does not determine them."""
    if table.partitioning is None:
        return table.partitions()
    if table.partitioning.inputs <= set(keys):
        return table.partitions_of(df)
    return table.partitions_of(
        lookup_join(table.read(), df.select(*keys), keys, "left_semi")
    )


def _filter_new_or_greater(
    table: Table, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return rows with a new key or greater `order_by` values. Updates include the existing row's partition."""
    existing = table.read(_find_candidate_partitions(table, df, keys))
    prior = existing.select(
        *keys,
        F.struct(*order_by).alias("_rival"),
        table.partition_value().alias("_old_partition"),
    )
    return (
        lookup_join(df, prior, keys)
        .withColumn("_replaces", F.col("_rival").isNotNull())
        .filter(~F.col("_replaces") | (F.struct(*order_by) > F.col("_rival")))
        .drop("_rival")
    )


def _check_unambiguous_merge(
    changes: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> None:
    duplicate_keys = changes.groupBy(*keys).count().filter(F.col("count") > 1)
    if duplicate_keys.isEmpty():
        return
    conflict = lookup_join(
        duplicate_keys, existing.select(*keys).distinct(), keys, "left_semi"
    ).first()
    if conflict:
        key = {name: conflict[name] for name in keys}
        raise AmbiguousMerge(
            f"{conflict['count']} changes match the stored key {key}; reduce them to one first"
        )
