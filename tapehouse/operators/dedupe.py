"""Deterministic deduplication and top-N selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the max row per key, comparing the `by` columns first and then the rest from left to right.

    Nulls sort lowest, NaN sorts highest and strings compare by code point, so the result is independent of input
    order. Null keys form their own group. Partial aggregation means a hot key shuffles at most one row per task.
    """
    order_cols = [
        *by,
        *[name for name in df.columns if name not in keys and name not in by],
    ]
    max_rows = df.groupBy(*keys).agg(F.max(F.struct(*order_cols)).alias("_row"))
    return max_rows.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def max_row_values_per_key(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the keys and `value_cols` of the max row per key.

    Columns after the last requested one are pruned, since they could only break ties between rows whose requested
    values are identical.
    """
    last_index = max(df.columns.index(name) for name in (*keys, *value_cols))
    return max_row_per_key(df.select(*df.columns[: last_index + 1]), keys).select(
        *keys, *value_cols
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per key, with their rank in `place`. `order_by` should leave no ties.

    Spark applies limits of up to 1,000 within each task before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def collect_categories(df: DataFrame, col_name: str) -> list:
    """Collect a column's sorted distinct values, for models with one component per category.

    The column must not contain nulls.
    """
    return sorted(row[0] for row in df.select(col_name).distinct().collect())
