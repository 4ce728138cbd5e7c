"""As-of joins: match each row to the latest preceding row of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.operators.joins import salted_join, union_all
from tapehouse.session import materialize


def forward_fill(
    df: DataFrame, states: DataFrame, key: str, date_col: str, *, strict: bool = False
) -> DataFrame:
    """Add the value columns of the key's latest state on or before each row's date (strictly before, if `strict`).

    Both inputs are sorted into one timeline per key in a single shuffle. They must have only a few rows per key and
    date to keep window partitions bounded; use `asof_join` for arbitrary rows. Nulls within a state are preserved,
    not filled from older states.
    """
    value_cols = [name for name in states.columns if name not in (key, date_col)]
    timeline = union_all(
        [df, states.select(key, date_col, F.struct(*value_cols).alias("_state"))]
    )
    is_state = F.col("_state").isNotNull()
    window = (
        Window.partitionBy(key)
        .orderBy(date_col, "_turn")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn("_turn", is_state if strict else ~is_state)
        .withColumn("_latest", F.last("_state", ignorenulls=True).over(window))
        .filter(~is_state)
        .select(*df.columns, "_latest.*")
    )


def asof_join(df: DataFrame, states: DataFrame, key: str, date_col: str) -> DataFrame:
    """Like `forward_fill`, but `df` may contain any number of duplicates. Null keys and dates never match.

    States are split into validity periods at month boundaries and joined on key and month, so each row is compared
    with at most 31 candidates.
    """
    with_month = df.withColumn("_month", F.trunc(date_col, "month"))
    # A single aggregation identifies both the months that need a period and the keys that need salting.
    counts = materialize(with_month.groupBy(key, "_month").count())
    starts = (
        counts.select(key, F.col("_month").alias(date_col))
        .dropna()
        .union(states.select(key, date_col))
        .distinct()
    )
    periods = (
        forward_fill(starts, states, key, date_col)
        .withColumn("_month", F.trunc(date_col, "month"))
        .withColumn(
            "_until", F.lead(date_col).over(Window.partitionBy(key).orderBy(date_col))
        )
        .withColumnRenamed(date_col, "_from")
    )
    in_period = [
        F.col(date_col) >= F.col("_from"),
        F.col("_until").isNull() | (F.col(date_col) < F.col("_until")),
    ]
    joined = salted_join(
        with_month, periods, [key, "_month"], also=in_period, counts=counts
    )
    return joined.drop("_month", "_from", "_until")
