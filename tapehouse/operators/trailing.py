"""Aggregates over long trailing windows, with a per-row cost independent of the window length.

Spark recomputes a sliding frame for every row, so a one-year window reads each value about 250 times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def sum_of_blocks(
    sum_col: str, block_size: int, length: int, window: WindowSpec
) -> Column:
    """Sum the last `length` rows using rolling sums over `block_size` rows. `block_size` must divide `length`.

    Subtracting two cumulative sums would be cheaper, but one huge value would cause precision loss in all later sums.
    """
    return sum(
        (
            F.lag(sum_col, lag).over(window)
            for lag in range(block_size, length, block_size)
        ),
        F.col(sum_col),
    )


def with_trailing_extremes(
    df: DataFrame, key_col: str, date_col: str, value_col: str, days: int
) -> DataFrame:
    """Add `earlier_high` and `earlier_low` over the `days` calendar days before each row; null if the window is empty.

    `df` must have one row per key and day. Dates are bucketed into blocks of `days`, so every window is a suffix of
    one block plus a prefix of the next. Each row is replicated into the next block, and two running aggregates
    compute the suffix and prefix (van Herk, 1992).
    """
    epoch_day = F.unix_date(date_col)
    is_replica = F.col("_ahead") == 1
    replicated = (
        df.repartition(key_col)
        .withColumn("_ahead", F.explode(F.lit([0, 1])))
        .withColumns(
            {
                "_block": F.floor(epoch_day / days) + F.col("_ahead"),
                "_offset": F.pmod(epoch_day, F.lit(days)),
            }
        )
    )
    block_window = Window.partitionBy(key_col, "_block")
    prefix = block_window.orderBy("_offset").rangeBetween(Window.unboundedPreceding, -1)
    suffix = block_window.orderBy(F.desc("_offset")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    original_value = F.when(~is_replica, F.col(value_col))
    replica_value = F.when(is_replica, F.col(value_col))
    extremes = {
        "earlier_high": F.greatest(
            F.max(original_value).over(prefix), F.max(replica_value).over(suffix)
        ),
        "earlier_low": F.least(
            F.min(original_value).over(prefix), F.min(replica_value).over(suffix)
        ),
    }
    return (
        replicated.withColumns(extremes)
        .filter(~is_replica)
        .select(*df.columns, *extremes)
    )
