"""Numeric predicates and aggregates. Spark orders NaN above infinity, so a plain `> 0` would match both."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: str) -> Column:
    """Check that a value is neither infinite nor NaN, propagating nulls. Uses a range for Parquet predicate pushdown."""
    return (F.col(column) > -math.inf) & (F.col(column) < math.inf)


def is_positive(*columns: str) -> Column:
    """Check that all the given columns are finite and greater than zero, propagating nulls."""
    return reduce(
        and_, [(F.col(column) > 0) & (F.col(column) < math.inf) for column in columns]
    )


def has_multiple_values(column: str) -> Column:
    """Check whether a group has more than one distinct value. Exact, unlike comparing the variance to zero."""
    return F.max(column) > F.min(column)


def correlation(left: str, right: str) -> Column:
    """Compute a group's Pearson correlation, or null if either column is constant, where `corr` would divide by zero."""
    stddev_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(
        has_multiple_values(left) & has_multiple_values(right),
        F.try_divide(F.covar_pop(left, right), stddev_product),
    )
