"""Helpers for using collected dates as literals in a query."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_literal(day: date | None) -> Column:
    """Return a date literal. Plain `lit` fails on sentinel dates such as 0001-01-01 and leaves None untyped."""
    return F.lit(day and day.isoformat()).cast("date")
