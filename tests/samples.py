"""Factories for test rows and API responses. All tickers, companies, articles and errors are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

from tapehouse.sources.feeds import HISTORY_FIELDS, OVERVIEW_FIELDS, QUOTE_FIELDS

FETCHED_AT = datetime(2025, 3, 3, 21, 30)


def day(number: int) -> date:
    """Return the given day of January 2025. Out-of-range numbers roll into earlier or later months."""
    return date(2025, 1, 1) + timedelta(days=number - 1)


def make_bar(
    symbol: str | None,
    number: int | None,
    close: float | None = 10.0,
    **overrides: object,
) -> dict:
    prices = dict.fromkeys(["open", "high", "low", "close", "adjclose"], close)
    return {
        "symbol": symbol,
        "date": None if number is None else day(number),
        **prices,
        "volume": 100,
        **overrides,
    }


def make_incoming_bar(arrival_id: int, received_day: int, row: dict) -> dict:
    return {
        "arrival_id": arrival_id,
        "received_at": datetime(2025, 2, received_day, 22),
        **row,
    }


def make_snapshot(symbol: str | None, number: int | None, **overrides: object) -> dict:
    return {
        "symbol": symbol,
        "date": None if number is None else day(number),
        **overrides,
    }


def make_article(
    symbol: str | None,
    url: str | None,
    published_day: int,
    label: str = "Neutral",
    **overrides: object,
) -> dict:
    dates = {"date": day(published_day), "time_published": day(published_day)}
    return {
        "symbol": symbol,
        "url": url,
        **dates,
        "overall_sentiment_label": label,
        **overrides,
    }


def make_payload(payload_id: int, body: object, **envelope: object) -> dict:
    """Build a landing payload row. The body is serialized as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "payload_id": payload_id,
        "fetched_at": FETCHED_AT,
        "body": text,
        **envelope,
    }


def make_api_bar(number: int = 2, **overrides: object) -> dict:
    return {
        **dict.fromkeys(HISTORY_FIELDS, 10),
        "date": day(number).isoformat(),
        "label": "January",
        **overrides,
    }


def make_api_history(**bars_by_symbol: list | None) -> dict:
    return {
        "historicalStockList": [
            {"symbol": symbol, "historical": bars}
            for symbol, bars in bars_by_symbol.items()
        ]
    }


def make_api_quote(symbol: str = "AAA", **overrides: object) -> dict:
    defaults = {
        "symbol": symbol,
        "name": 'Aaa\'s "Best"',
        "exchange": "XX",
        "timestamp": 1_741_000_000,
    }
    return {**dict.fromkeys(QUOTE_FIELDS, 10), **defaults, **overrides}


def make_api_overview(symbol: str = "AAA", **overrides: object) -> dict:
    return {**dict.fromkeys(OVERVIEW_FIELDS, "3"), "Symbol": symbol, **overrides}


def make_api_article(url: str, **overrides: object) -> dict:
    defaults = {
        "title": "A title",
        "summary": "",
        "source": "Wire",
        "overall_sentiment_label": "Neutral",
    }
    return {**defaults, "url": url, "time_published": "20250301T120000", **overrides}


def make_api_news(**articles_by_symbol: list) -> dict:
    return {
        symbol: {"feed": articles} for symbol, articles in articles_by_symbol.items()
    }


def omit_key(record: dict, key: str) -> dict:
    return {name: value for name, value in record.items() if name != key}
