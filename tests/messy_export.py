"""A small synthetic export with far more data quality issues than real feeds have."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from datetime import date, timedelta

from tapehouse.functions.sentiment import LABELS
from tapehouse.schemas import ANALYST_RATINGS
from tests import samples
from tests.samples import (
    make_bar,
    day,
    make_incoming_bar,
    make_payload,
    make_snapshot,
    make_article,
)

# The last two symbols sort in opposite orders by code point and by UTF-16 code unit.
SYMBOLS = ("AAA", "aaa", "AAA ", "BBB", "CCC", "", "Ａ", "\U0001d400")
BAD_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -1.0)
BAD_DATES = (None, None, date.min)
BAD_BODIES = (
    None,
    "",
    "null",
    "7",
    "[]",
    "{}",
    '{"notice": "slow down"}',
    "<html>502</html>",
    '[{"symbol": "AA',
)
BAD_VALUES = (None, "None", "NaN", "", "2025-02-30", True, [1], {"a": 1})

# Market days are sparse, especially older ones, so the data spans a year with few partitions.
MARKET_DAY_OFFSETS = [*range(-380, -90, 8), *range(-89, 30, 3)]


def generate_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    history = (
        _generate_bars(rng, MARKET_DAY_OFFSETS[:-2])
        + [make_bar("FLAT", offset) for offset in MARKET_DAY_OFFSETS]
        + [make_bar("ONCE", 2)]
    )
    incoming = _generate_bars(rng, range(10, 50, 6)) + [make_bar("NEW", 4)]
    return {
        "historical_data": history,
        "daily_data": _generate_bars(rng, MARKET_DAY_OFFSETS[-5:]),
        "incoming_bars": [
            make_incoming_bar(arrival_id, rng.randint(1, 2), row)
            for arrival_id, row in enumerate(incoming)
        ],
        "daily_quotes": _add_dirty_data(
            rng, [_generate_quote(rng) for _ in range(120)]
        ),
        "company_info_data": _add_dirty_data(
            rng, [_generate_snapshot(rng) for _ in range(120)]
        ),
        "news_data": _add_dirty_data(rng, [_generate_article(rng) for _ in range(130)]),
        "ticker_universe": [
            {"symbol": symbol} for symbol in ("AAA", "AAA", "BBB", "ONCE", "UNSEEN")
        ],
        **_generate_payload_tables(rng),
    }


def _generate_bars(rng: random.Random, day_offsets: Sequence[int]) -> list[dict]:
    rows = []
    for symbol in SYMBOLS:
        for offset in day_offsets:
            close = rng.randint(40, 60) / 4
            volume = rng.choice([-5, 0, 900, *[100] * 12])
            rows.append(
                make_bar(
                    symbol,
                    offset,
                    close,
                    adjclose=close / rng.choice([1, 1, 1, 2]),
                    volume=volume,
                )
            )
    return _add_dirty_data(rng, rows)


def _generate_quote(rng: random.Random) -> dict:
    return {
        "symbol": rng.choice(SYMBOLS),
        "timestamp": day(rng.randint(-2, 3)),
        "price": rng.choice([9.0, 10.0]),
        "changespercentage": rng.choice([-4.0, -3.0, 1.0, 3.0]),
        "volume": rng.choice([1, 2]),
        "pe": rng.choice([-3.0, 8.0, 8.0, 15.0, 21.0]),
    }


def _generate_snapshot(rng: random.Random) -> dict:
    return make_snapshot(
        rng.choice([*SYMBOLS[1:], "FLAT"]),
        rng.choice(MARKET_DAY_OFFSETS[5::9]),
        name=rng.choice(["Émile & Co", "Émile & Co", "O'Hara"]),
        description=rng.choice(["Makes\nthings", "None"]),
        exchange="XX",
        sector=rng.choice(["ENERGY", "ENERGY", "Energy", "FINANCE"]),
        industry=rng.choice(["Oil", "Gas", "Banks"]),
        marketcapitalization=rng.choice([-1, 0, 5, 10**12]),
        dividendpershare=0.5,
        analysttargetprice=rng.choice([20.0, 25.0]),
        **{
            name: rng.choice([-1, *range(4), *range(4)])
            for name in ANALYST_RATINGS.fieldNames()
        },
    )


def _generate_article(rng: random.Random) -> dict:
    return make_article(
        rng.choice(SYMBOLS),
        f"https://news.example/{rng.randrange(40)}",
        rng.choice([-400, -130, -129, -5, -1, 0, 1, 2, 4, 60]),
        rng.choice([*LABELS, "bullish", "None"]),
        date=day(rng.choice([0, 1, 35])),
        title=rng.choice(["Up", "Down"]),
        source=rng.choice(["Wire", "Post"]),
    )


def _add_dirty_data(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate some rows, corrupt random values, and shuffle the result."""

    def maybe_corrupt(value: object) -> object:
        if rng.random() > 0.04:
            return value
        return rng.choice(
            {float: BAD_NUMBERS, date: BAD_DATES}.get(type(value), [None])
        )

    with_duplicates = rows + rng.choices(rows, k=len(rows) // 4)
    return [
        {name: maybe_corrupt(value) for name, value in row.items()}
        for row in rng.sample(with_duplicates, len(with_duplicates))
    ]


def _generate_payload_tables(rng: random.Random) -> dict[str, list[dict]]:
    def maybe_corrupt(record: dict) -> dict:
        key = rng.choice(list(record))
        corrupted = [
            samples.omit_key(record, key),
            {**record, key: rng.choice(BAD_VALUES)},
        ]
        return rng.choice(
            [*corrupted, {**record, "extra": {"nested": 1}}, *[record] * 9]
        )

    def generate_api_bars() -> list[dict]:
        return [
            maybe_corrupt(samples.make_api_bar(offset, volume="1.9e1"))
            for offset in range(27, rng.randint(27, 31))
        ]

    def generate_api_quotes() -> list[dict]:
        ticks = [
            {"timestamp": 1_741_046_399 + rng.randrange(3), "price": rng.randrange(4)}
            for _ in range(3)
        ]
        return [
            maybe_corrupt(samples.make_api_quote(rng.choice(SYMBOLS), **tick))
            for tick in ticks
        ]

    def generate_api_articles() -> list[dict]:
        timestamps = rng.choices(
            ["20231231T235959", "20240101T000000", "20250301T120000"],
            k=rng.randrange(6),
        )
        urls = [f"https://news.example/{rng.randrange(50)}" for _ in timestamps]
        return [
            maybe_corrupt(samples.make_api_article(url, time_published=timestamp))
            for url, timestamp in zip(urls, timestamps)
        ]

    bodies_by_table = {
        "history_payloads": [
            samples.make_api_history(
                AAA=generate_api_bars(), BBB=generate_api_bars() if n % 7 else None
            )
            for n in range(25)
        ],
        "quote_payloads": [generate_api_quotes() for _ in range(25)],
        "overview_payloads": [
            maybe_corrupt(samples.make_api_overview(symbol, AnalystRatingBuy="-"))
            for symbol in SYMBOLS * 4
        ],
        "news_payloads": [
            samples.make_api_news(
                AAA=generate_api_articles(),
                BBB=generate_api_articles() if n % 7 else None,
            )
            for n in range(25)
        ],
    }
    return {
        table: [
            make_payload(
                payload_id,
                body,
                run_id=payload_id // 3,
                fetched_at=samples.FETCHED_AT + timedelta(hours=payload_id % 5),
            )
            for payload_id, body in enumerate(
                rng.sample([*bodies, *BAD_BODIES], len(bodies) + len(BAD_BODIES))
            )
        ]
        for table, bodies in bodies_by_table.items()
    }
