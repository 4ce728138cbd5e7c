"""JSON structures and field parsers for the four market data feeds.

Feeds are parsed in two shuffle-free steps. `entries` flattens the response bodies to one JSON object per staging
row. `records` then parses the fields and reports the first validation error. Every payload yields at least one row
so that empty and malformed bodies can be tracked; `is_entry` distinguishes real entries from these placeholder rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse import schemas
from tapehouse.functions import json_values as js
from tapehouse.functions.parsing import (
    field_text,
    parse_compact_date,
    parse_date,
    parse_epoch_date,
    parse_integer,
    parse_number,
    parse_rating,
    parse_text,
)

ARTICLES_PER_TICKER = 3

# Vendor JSON keys mapped to their parsers. Staging columns use the same names in lowercase.
HISTORY_FIELDS = {
    "date": parse_date,
    "open": parse_number,
    "high": parse_number,
    "low": parse_number,
    "close": parse_number,
    "adjClose": parse_number,
    "volume": parse_integer,
    "unadjustedVolume": parse_integer,
    "change": parse_number,
    "changePercent": parse_number,
    "vwap": parse_number,
    "label": parse_text,
    "changeOverTime": parse_number,
}
QUOTE_FIELDS = {
    "symbol": parse_text,
    "name": parse_text,
    "price": parse_number,
    "changesPercentage": parse_number,
    "change": parse_number,
    "dayLow": parse_number,
    "dayHigh": parse_number,
    "yearHigh": parse_number,
    "yearLow": parse_number,
    "marketCap": parse_number,
    "priceAvg50": parse_number,
    "priceAvg200": parse_number,
    "exchange": parse_text,
    "volume": parse_integer,
    "avgVolume": parse_integer,
    "open": parse_number,
    "previousClose": parse_number,
    "eps": parse_number,
    "pe": parse_number,
    "sharesOutstanding": parse_integer,
    "timestamp": parse_epoch_date,
}
OVERVIEW_FIELDS = {
    "Symbol": parse_text,
    "AssetType": parse_text,
    "Name": parse_text,
    "Description": parse_text,
    "Exchange": parse_text,
    "Currency": parse_text,
    "Country": parse_text,
    "Sector": parse_text,
    "Industry": parse_text,
    "MarketCapitalization": parse_integer,
    "DividendPerShare": parse_number,
    "AnalystTargetPrice": parse_number,
    "AnalystRatingStrongBuy": parse_rating,
    "AnalystRatingBuy": parse_rating,
    "AnalystRatingHold": parse_rating,
    "AnalystRatingSell": parse_rating,
    "AnalystRatingStrongSell": parse_rating,
}
NEWS_FIELDS = {
    "title": parse_text,
    "url": parse_text,
    "time_published": parse_compact_date,
    "summary": parse_text,
    "source": parse_text,
    "overall_sentiment_label": parse_text,
}


def _parse_payloads(
    payloads: DataFrame, schema: str, load_key: str = "payload_id"
) -> DataFrame:
    """Parse each body as JSON, recording any failure reason in `unparsed`. An existing `copy` column is preserved."""
    parse_error = F.when(F.col("body").isNull(), "no body").when(
        ~F.col("is_json"), "body is not valid JSON"
    )
    return js.with_parsed_json(payloads, schema).select(
        "payload_id",
        F.col(load_key).alias("load_id"),
        F.col("fetched_at").cast("date").alias("fetch_date"),
        parse_error.alias("unparsed"),
        F.lit(None).cast("string").alias("fault"),
        F.col("copy" if "copy" in payloads.columns else "payload_id").alias("copy"),
        F.xxhash64("body").alias("body_hash"),
        "body",
        "document",
    )


def _explode_children(
    df: DataFrame,
    children: Column,
    error: Column,
    position_alias: str,
    value_alias: str,
) -> DataFrame:
    """Explode `children` with 1-based positions. Empty and null arrays keep one row; null ones set `fault` to `error`."""
    validated_df = df.withColumn(
        "fault", F.coalesce(F.when(children.isNull(), error), "fault")
    )
    exploded_df = validated_df.select(
        "*", F.posexplode_outer(children).alias(position_alias, value_alias)
    )
    return exploded_df.withColumns(
        {
            position_alias: F.col(position_alias) + 1,
            "is_entry": F.col(position_alias).isNotNull(),
        }
    )


def history_ticker_type(entry_type: str) -> str:
    return f"struct<symbol: {js.ANY_VALUE}, historical: array<{entry_type}>>"


def parse_history_tickers(payloads: DataFrame, ticker_type: str) -> DataFrame:
    """Parse `{"historicalStockList": [ticker, ...]}` into one row per `ticker`. Keep `body` only if the list is missing."""
    stock_list = F.col("document.historicalStockList")
    parsed_df = _parse_payloads(
        payloads, f"struct<historicalStockList: array<{ticker_type}>>"
    )
    parsed_df = parsed_df.withColumn("body", F.when(stock_list.isNull(), F.col("body")))
    return _explode_children(
        parsed_df, stock_list, F.lit("body"), "ticker_position", "ticker"
    )


def explode_history_days(tickers: DataFrame) -> DataFrame:
    """Explode each `ticker`, `{"symbol": ..., "historical": [day, ...]}`, into one row per day."""
    is_ticker = F.col("ticker_position").isNotNull()
    error = F.when(is_ticker & F.col("symbol").isNull(), "symbol").otherwise(
        F.col("fault")
    )
    validated_df = tickers.withColumn(
        "symbol", js.string_value(F.col("ticker.symbol"))
    ).withColumn("fault", error)
    return _explode_children(
        validated_df,
        F.col("ticker.historical"),
        F.when(is_ticker, "historical"),
        "day_position",
        "entry",
    )


def history_entries(payloads: DataFrame, entry_type: str) -> DataFrame:
    return explode_history_days(
        parse_history_tickers(payloads, history_ticker_type(entry_type))
    )


def quote_entries(payloads: DataFrame, entry_type: str) -> DataFrame:
    """Parse `[quote, ...]` into one row per quote."""
    parsed_df = _parse_payloads(payloads, f"array<{entry_type}>")
    return _explode_children(
        parsed_df, F.col("document"), F.lit("body"), "quote_position", "entry"
    )


def overview_entries(payloads: DataFrame, entry_type: str) -> DataFrame:
    """Parse one object per request. A request with no JSON response has failed, but does not invalidate its run."""
    requests = _parse_payloads(payloads, entry_type, "run_id").withColumnRenamed(
        "document", "entry"
    )
    return requests.withColumns(
        {"date": F.col("fetch_date"), "is_entry": F.col("unparsed").isNull()}
    )


def parse_news_tickers(payloads: DataFrame, entry_type: str) -> DataFrame:
    """Parse `{ticker: {"feed": [article, ...]}, ...}` into one row per `symbol`, with its articles in `ticker.feed`."""
    parsed_df = _parse_payloads(
        payloads, f"map<string, struct<feed: array<{entry_type}>>>"
    )
    members = _explode_children(
        parsed_df,
        js.object_entries("document"),
        F.lit("body"),
        "ticker_position",
        "member",
    )
    return members.withColumns(
        {"symbol": F.col("member.key"), "ticker": F.col("member.value")}
    )


def news_entries(
    payloads: DataFrame, entry_type: str, limit: int | None = ARTICLES_PER_TICKER
) -> DataFrame:
    """Return each ticker's first `limit` articles in feed order. The rest are neither loaded nor validated."""
    tickers = parse_news_tickers(payloads, entry_type).withColumn(
        "date", F.col("fetch_date")
    )
    articles = (
        F.col("ticker.feed") if limit is None else F.slice("ticker.feed", 1, limit)
    )
    return _explode_children(
        tickers,
        articles,
        F.when(F.col("ticker_position").isNotNull(), "feed"),
        "feed_position",
        "entry",
    )


@dataclass(frozen=True)
class Feed:
    """Maps an API's payloads to a staging table. Payloads with the same `load_key` value are loaded together."""

    name: str
    payloads: schemas.TableSpec
    staging: schemas.TableSpec
    fields: Mapping[str, Callable[[Column], Column]]
    entries: Callable[[DataFrame, str], DataFrame]
    positions: tuple[str, ...] = ()
    load_key: str = "payload_id"

    @property
    def loads_span_payloads(self) -> bool:
        return self.load_key != "payload_id"

    def entry_type(self, *keys: str) -> str:
        """Return the DDL schema of a raw entry before type conversion, optionally restricted to `keys`."""
        return f"struct<{', '.join(f'`{key}`: {js.ANY_VALUE}' for key in keys or self.fields)}>"

    def typed(self, entries: DataFrame, *extra_columns: str) -> DataFrame:
        """Parse entries into typed staging columns, recording the first missing or invalid element in `fault`."""
        raw_values = {
            key.lower(): field_text(F.col(f"entry.{key}"), parse)
            for key, parse in self.fields.items()
        }
        parsed_values = {
            key.lower(): parse(F.col(key.lower())) for key, parse in self.fields.items()
        }
        first_invalid_field = F.coalesce(
            *[F.when(F.isnull(name), name) for name in parsed_values]
        )
        error = F.coalesce(
            "fault", F.when(F.col("is_entry"), first_invalid_field)
        ).alias("fault")
        metadata_columns = [
            "copy",
            "payload_id",
            "load_id",
            "fetch_date",
            "body_hash",
            "unparsed",
            *self.positions,
        ]
        parsed_df = entries.withColumns(raw_values).withColumns(parsed_values)
        return parsed_df.select(
            *metadata_columns, "is_entry", error, *self.staging.columns, *extra_columns
        )

    def records(self, payloads: DataFrame) -> DataFrame:
        return self.typed(self.entries(payloads, self.entry_type()))


HISTORY = Feed(
    "history",
    schemas.HISTORY_PAYLOADS,
    schemas.HISTORICAL_DATA,
    HISTORY_FIELDS,
    history_entries,
    positions=("ticker_position", "day_position"),
)
QUOTES = Feed(
    "quote",
    schemas.QUOTE_PAYLOADS,
    schemas.DAILY_QUOTES,
    QUOTE_FIELDS,
    quote_entries,
    positions=("quote_position",),
)
OVERVIEWS = Feed(
    "overview",
    schemas.OVERVIEW_PAYLOADS,
    schemas.COMPANY_INFO_DATA,
    OVERVIEW_FIELDS,
    overview_entries,
    load_key="run_id",
)
NEWS = Feed(
    "news",
    schemas.NEWS_PAYLOADS,
    schemas.NEWS_DATA,
    NEWS_FIELDS,
    news_entries,
    positions=("ticker_position", "feed_position"),
)

FEEDS = (HISTORY, QUOTES, OVERVIEWS, NEWS)
