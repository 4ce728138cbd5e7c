"""Registries of queries and stored tables, keyed by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tapehouse.analytics import (
    analysts,
    backtests,
    indicators,
    market,
    marts,
    mentions,
    news,
    prices,
    risk,
    sectors,
)
from tapehouse.ingest import audits, fetch_plan, loads, quarantine, selection
from tapehouse.learning import anomalies, direction, structure, text, volatility
from tapehouse.models import dimensions, facts, repairs, staging
from tapehouse.plans import (
    feed_flows,
    model_run,
    nightly,
    sql_access,
    upkeep,
    warehouse_run,
)
from tapehouse.quality import bars, integrity, profiles, timeliness
from tapehouse.schemas import CORE_TABLES, STAGING_TABLES, TICKER_UNIVERSE, TableSpec
from tapehouse.sources.feeds import FEEDS
from tapehouse.streaming import quotes, signals, tables

_MODULES = (
    *(loads, quarantine, audits, selection, fetch_plan),
    *(staging, dimensions, facts, repairs),
    *(feed_flows, model_run, nightly, warehouse_run, sql_access, upkeep),
    *(bars, integrity, timeliness, profiles),
    *(
        prices,
        indicators,
        risk,
        market,
        sectors,
        analysts,
        news,
        mentions,
        marts,
        backtests,
    ),
    *(tables, quotes, signals),
    *(text, volatility, structure, direction, anomalies),
)

# A query is a public function defined in these modules whose first parameters are `spark` and a `folder` of tables.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
}

TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        *STAGING_TABLES,
        *CORE_TABLES,
        *map(loads.load_log, FEEDS),
        TICKER_UNIVERSE,
        quarantine.HISTORY_QUARANTINE,
        nightly.NIGHTLY_RUNS,
        warehouse_run.RUN_STARTS,
        dimensions.DIM_COMPANY_HISTORY,
        marts.TICKER_DAILY_MART,
        news.NEWS_REACH,
        tables.FACT_STOCKS_LIVE,
        quotes.TICKS,
        quotes.INTRADAY_BARS,
        quotes.QUOTE_BOARD,
        signals.ARTICLE_TONES,
        signals.WEEKLY_SENTIMENT,
        signals.MARKET_EVENTS,
        signals.MOVE_ALERTS,
    )
}
