"""Analyst rating counts, where the sentinel -1 means that the vendor has no rating."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapehouse.schemas import ANALYST_RATINGS

NO_RATING = -1


def rating_sum_sql(*columns: str) -> str:
    """Build SQL that sums rating counts. The sum is `NO_RATING` if any count is, and otherwise null if any is null."""
    return f"CASE WHEN {NO_RATING} IN ({', '.join(columns)}) THEN {NO_RATING} ELSE {' + '.join(columns)} END"


BUY_RATINGS = rating_sum_sql("analystratingstrongbuy", "analystratingbuy")
SELL_RATINGS = rating_sum_sql("analystratingstrongsell", "analystratingsell")


def rating_sum(*columns: str) -> Column:
    return F.expr(rating_sum_sql(*columns))


def is_fully_rated() -> Column:
    """Return true if all five rating counts of a company overview are non-null and non-negative, and false otherwise."""
    return (
        F.least(
            *[
                F.coalesce(column, F.lit(NO_RATING))
                for column in ANALYST_RATINGS.fieldNames()
            ]
        )
        >= 0
    )


def buy_ratings() -> Column:
    return F.expr(BUY_RATINGS)


def sell_ratings() -> Column:
    return F.expr(SELL_RATINGS)


def total_ratings() -> Column:
    return rating_sum(*ANALYST_RATINGS.fieldNames())
