"""Surrogate keys, defined as SQL expressions so that views and DataFrames share the same definition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a null key component. Stored ids depend on it, so it must never change.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key_sql(*columns: str) -> str:
    """Build SQL for the hex MD5 of the columns, cast to strings and joined by '-'. The key is never null.

    Use only string, date and integer columns, because engines format doubles differently.
    """
    key_parts = ", ".join(
        f"coalesce(CAST(`{column}` AS STRING), '{NULL_PLACEHOLDER}')"
        for column in columns
    )
    return f"md5(concat_ws('-', {key_parts}))"


# Identifies a ticker's trading day, regardless of which feed delivered the bar.
STOCK_ID = f"{surrogate_key_sql('symbol', 'date')} AS stock_id"
# Identifies a company snapshot: the same company gets a new id on every load date.
COMPANY_ID = f"{surrogate_key_sql('symbol', 'date')} AS company_id"
# Identifies one load of an article for one ticker, so it changes when the article is reloaded.
NEWS_ID = f"{surrogate_key_sql('symbol', 'url', 'date')} AS news_id"


def surrogate_key(*columns: str) -> Column:
    return F.expr(surrogate_key_sql(*columns))


def stock_id() -> Column:
    return F.expr(STOCK_ID)


def news_id(load_date_col: str) -> Column:
    """Return an article's surrogate key, using `load_date_col` as its latest load date."""
    return surrogate_key("symbol", "url", load_date_col)
