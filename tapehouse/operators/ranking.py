"""Exact ranks within groups that are too large for one task.

A window partitioned by sector or month would sort each group in a single task. Instead, rows are range partitioned,
and row numbers within each partition are offset by the group's row count in the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.operators.joins import lookup_join
from tapehouse.session import materialize


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number per group (`place`) and `group_size`. `order_by` must have no ties; null is a group."""
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    # Range boundaries are sampled, so materialize to ensure that both passes read the same partitions.
    partitioned_df = materialize(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_slice")) - F.col(
        "_rows"
    )
    offsets = (
        partitioned_df.groupBy(*group_cols, "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            *group_cols,
            "_slice",
            (preceding_rows + 1 - F.col("_first")).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    joined = lookup_join(partitioned_df, offsets, [*group_cols, "_slice"], "inner")
    return joined.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias("place"), "group_size"
    )


def with_rank(
    numbered_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add `rank` to numbered rows: the minimum `place` among the group's rows that tie on `value_col`."""
    ranks = numbered_df.groupBy(*group_cols, value_col).agg(
        F.min("place").alias("rank")
    )
    return lookup_join(numbered_df, ranks, [*group_cols, value_col], "inner")


def compute_group_medians(
    numbered_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's exact `median` of `value_col`. The rows must already be numbered by that column."""
    is_middle = F.abs(2 * F.col("place") - F.col("group_size") - 1) <= 1
    return (
        numbered_df.filter(is_middle)
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias("median"))
    )
