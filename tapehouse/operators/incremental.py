"""Incremental loads that append only new rows to a table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.dates import date_literal
from tapehouse.operators.joins import lookup_join, salted_join
from tapehouse.session import cached
from tapehouse.sinks.commits import BatchId, Commit
from tapehouse.sinks.table import Table

log = logging.getLogger(__name__)


def get_high_water_mark(table: Table, date_col: str) -> date | None:
    """Return the maximum stored value of a date column, or None if there is none.

    If the table is partitioned by that column, only the latest partition is scanned. Daily partitions need no scan.
    """
    partitioning = table.partitioning
    partitions = None
    if partitioning and partitioning.inputs == {date_col}:
        latest_partition = max(table.partitions() - {None}, default=None)
        if latest_partition is None or partitioning.granularity == "day":
            return latest_partition
        partitions = {latest_partition}
    return table.read(partitions).agg(F.max(date_col)).first()[0]


def append_after_watermark(
    table: Table,
    read_source: Callable[[date | None], DataFrame],
    date_col: str,
    batch: BatchId | None = None,
) -> Commit:
    """Append source rows strictly after the table's watermark, or all rows if the table does not exist.

    The watermark is global across keys. Rows on or before it and rows with a null date are skipped, and nothing is
    appended to an existing table with no dates. `read_source` receives the watermark so it can prune older partitions.
    The filter uses a literal, so it is pushed down to the scans of the remaining partitions.
    """
    if not table.exists:
        return table.append(read_source(None), batch)
    watermark = get_high_water_mark(table, date_col)
    if watermark is None:
        log.warning(
            "%s holds no %s, so it admits nothing until it is rebuilt in full",
            table.spec.name,
            date_col,
        )
    return table.append(
        read_source(watermark).filter(F.col(date_col) > date_literal(watermark)), batch
    )


def append_after_key_watermarks(
    table: Table, df: DataFrame, keys: Sequence[str], date_col: str
) -> Commit:
    """Append rows strictly after their key's watermark, or whose key has none. Rows with a null date are skipped."""
    watermarks = table.read().groupBy(*keys).agg(F.max(date_col).alias("_mark"))
    joined = salted_join(df.filter(F.col(date_col).isNotNull()), watermarks, keys)
    return table.append(
        joined.filter(F.col("_mark").isNull() | (F.col(date_col) > F.col("_mark")))
    )


def append_new_rows(table: Table, df: DataFrame, batch: BatchId) -> Commit:
    """Append distinct rows that are not already in the table, scanning only their target partitions."""
    distinct_df = df.select(*table.spec.columns).distinct()
    if table.is_blank or table.head.includes(batch):
        return table.append(distinct_df, batch)
    with cached(distinct_df):
        existing_df = table.read(table.partitions_of(distinct_df))
        return table.append(
            lookup_join(distinct_df, existing_df, table.spec.columns, "left_anti"),
            batch,
        )
