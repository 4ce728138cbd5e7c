"""Fuzz tests comparing ingestion of corrupted synthetic payloads with a pure-Python reference implementation."""

from __future__ import annotations

import json
import math
import random
import re
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tapehouse.ingest.audits import profile_payload_fields
from tapehouse.ingest.loads import load_feeds, load_log
from tapehouse.ingest.quarantine import quarantine_history_records
from tapehouse.ingest.selection import select_articles_since
from tapehouse.schemas import INTEGER, NUMBER, TEXT
from tapehouse.sources.feeds import FEEDS, HISTORY, NEWS, OVERVIEWS, QUOTES, Feed
from tests import samples
from tests.support import create_df, to_sorted_tuples, write_export

VALID_BODIES = {
    HISTORY.name: samples.make_api_history(
        AAA=[samples.make_api_bar(2), samples.make_api_bar(3)], BBB=[]
    ),
    QUOTES.name: [samples.make_api_quote(), samples.make_api_quote("BBB")],
    OVERVIEWS.name: samples.make_api_overview(),
    NEWS.name: samples.make_api_news(
        AAA=[samples.make_api_article(url) for url in "abcd"], BBB=[]
    ),
}
FUZZ_NUMBERS = (
    0,
    -1.9,
    1.5e10,
    1e-7,
    1e300,
    2**63 - 1,
    2**63,
    -(2**63),
    10**40,
    math.nan,
    math.inf,
)
FUZZ_STRINGS = (
    "",
    " ",
    "-",
    "7",
    "-7.9",
    "1e3",
    "1e999",
    "7 ",
    "NaN",
    "null",
    'é\n\\"\U0001f4c8',
    "2025-01-31",
    "[]",
)
REPLACEMENT_VALUES = (
    *FUZZ_NUMBERS,
    *FUZZ_STRINGS,
    None,
    True,
    [],
    [None],
    [[]],
    [{}],
    [1],
    {},
    {"feed": []},
    {"misfit": 1},
)
CORRUPTION_FRAGMENTS = (
    "",
    ",",
    "]",
    "}",
    "{}",
    "\n ",
    "\t",
    "'",
    "\\",
    "0",
    "//",
    '],"x":[1',
    ',"x":1',
    '"',
    ":",
)
PARSE_ERRORS = (ArithmeticError, LookupError, TypeError, ValueError)
JSON_TYPES = {
    str: "string",
    int: "number",
    Decimal: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def mutate_value(value: object, rng: random.Random) -> object:
    """Return a copy with one node replaced, wrapped in a list, unwrapped or dropped, or one key case-swapped or added."""
    if not isinstance(value, (dict, list)) or not value or rng.random() < 0.12:
        return rng.choice([*REPLACEMENT_VALUES, *[[value]] * 3])
    if isinstance(value, list):
        index = rng.randrange(len(value))
        return rng.choice(
            [
                *[
                    [
                        *value[:index],
                        mutate_value(value[index], rng),
                        *value[index + 1 :],
                    ]
                ]
                * 15,
                value[0],
            ]
        )
    key = rng.choice(list(value))
    rest = samples.omit_key(value, key)
    extra = {key.swapcase(): rng.choice(REPLACEMENT_VALUES)}
    return rng.choice(
        [
            *[{**value, key: mutate_value(value[key], rng)}] * 12,
            rest,
            rest | extra,
            value | extra,
        ]
    )


def make_corrupted_json(value: object, rng: random.Random) -> str:
    text = json.dumps(
        mutate_value(value, rng),
        indent=rng.choice([None, 1]),
        ensure_ascii=rng.random() < 0.5,
    )
    if (keys := list(re.finditer(r'"\w+":', text))) and rng.random() < 0.4:
        offset = rng.choice(keys).start()
        duplicate_key = rng.choice(keys)[0]
        text = f"{text[:offset]}{duplicate_key}{json.dumps(rng.choice(REPLACEMENT_VALUES))},{text[offset:]}"
    offset = rng.choice([0, len(text), rng.randrange(len(text))])
    return (
        text[:offset] + rng.choice(CORRUPTION_FRAGMENTS) + text[offset:]
        if rng.random() < 0.15
        else text
    )


def shaped(value: object, kind: type) -> object:
    if not isinstance(value, kind):
        raise ValueError(f"{value!r} is no {kind}")
    return value


def require_full_match(value: object, pattern: str) -> str:
    return shaped(re.fullmatch(pattern, str(value)), re.Match)[0]


def read_field(feed: Feed, name: str, value: object) -> object:
    data_type = feed.staging.schema[name].dataType
    if data_type == TEXT:
        return shaped(value, str)
    if name == "date":
        return date.fromisoformat(require_full_match(value, r"\d{4}-\d\d-\d\d"))
    if name == "time_published":
        return datetime.strptime(
            require_full_match(value, r"\d{8}T\d{6}"), "%Y%m%dT%H%M%S"
        ).date()
    if name.startswith("analystrating") and value == "-":
        return -1
    number = Decimal(require_full_match(value, r"[-+.\deE]+"))
    if not (
        math.isfinite(number)
        if data_type == NUMBER
        else -(2**63) <= int(number) < 2**63
    ):
        raise ValueError(f"{value!r} is too large")
    if data_type == NUMBER:
        return float(number)
    return (
        int(number)
        if data_type == INTEGER
        else (datetime(1970, 1, 1) + timedelta(seconds=int(number))).date()
    )


def extract_entries(feed: Feed, document: object) -> list[tuple[str | None, dict]]:
    """Return each entry in a document, paired with its parent's symbol, if any."""
    if feed is HISTORY:
        tickers = [
            (shaped(ticker["symbol"], str), ticker)
            for ticker in shaped(document["historicalStockList"], list)
        ]
        return [
            (symbol, entry)
            for symbol, ticker in tickers
            for entry in shaped(ticker["historical"], list)
        ]
    if feed is NEWS:
        tickers = shaped(document, dict).items()
        return [
            (symbol, entry)
            for symbol, ticker in tickers
            for entry in shaped(ticker["feed"], list)[:3]
        ]
    return [
        (None, entry)
        for entry in (shaped(document, list) if feed is QUOTES else [document])
    ]


def compute_expected_load(feed: Feed, body: str) -> tuple[str, list[tuple]]:
    try:
        document = json.loads(body, parse_float=Decimal, parse_constant=int)
    except ValueError:
        return "skipped" if feed is OVERVIEWS else "rejected", []
    rows = []
    try:
        for symbol, entry in extract_entries(feed, document):
            row = {
                key.lower(): read_field(feed, key.lower(), entry[key])
                for key in feed.fields
            }
            rows.append({"symbol": symbol, "date": samples.FETCHED_AT.date(), **row})
    except PARSE_ERRORS:
        return "rejected", []
    return "accepted", [
        tuple(row[name] for name in feed.staging.columns) for row in rows
    ]


def make_corrupted_payloads(feed: Feed) -> list[dict]:
    rng = random.Random(11)
    return [
        samples.make_payload(
            n, make_corrupted_json(VALID_BODIES[feed.name], rng), run_id=n
        )
        for n in range(3_000)
    ]


def try_parse(parser, *args) -> object:
    try:
        return parser(*args)
    except PARSE_ERRORS:
        return None


def document_of(payload: dict) -> object:
    return try_parse(
        lambda: json.loads(payload["body"], parse_float=Decimal, parse_constant=int)
    )


def get_typed_field(value: object, key: str, kind: type) -> object:
    return try_parse(lambda: shaped(shaped(value, dict)[key], kind))


def extract_news_feeds(document: object) -> list[tuple[str, list]]:
    tickers = try_parse(shaped, document, dict) or {}
    return [
        (symbol, get_typed_field(ticker, "feed", list) or [])
        for symbol, ticker in tickers.items()
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_load_matches_reference(spark, landing, warehouse, feed):
    payloads = make_corrupted_payloads(feed)
    landing.deliver(feed, create_df(spark, feed.payloads, payloads).repartition(4))
    load_feeds(landing, warehouse, feed)

    actual = [
        (status, [])
        for _, status in to_sorted_tuples(
            warehouse.read(load_log(feed)), "payload_id", "status"
        )
    ]
    for payload_id, *row in to_sorted_tuples(
        warehouse.table(feed.staging).read(lineage=True),
        "payload_id",
        *feed.staging.columns,
    ):
        actual[payload_id][1].append(tuple(row))
    for payload, outcome in zip(payloads, actual, strict=True):
        status, rows = compute_expected_load(feed, payload["body"])
        assert outcome == (status, sorted(rows)), payload["body"]


def test_lenient_load_matches_reference(spark, tmp_path):
    payloads = make_corrupted_payloads(HISTORY)
    expected = []
    for payload_id, document in enumerate(map(document_of, payloads)):
        tickers = get_typed_field(document, "historicalStockList", list)
        expected += [(payload_id, None, None, None, None, "body")] * (tickers is None)
        for ticker_position, ticker in enumerate(tickers or [], start=1):
            symbol = get_typed_field(ticker, "symbol", str)
            bars = get_typed_field(ticker, "historical", list)
            expected += [
                (payload_id, ticker_position, None, symbol, None, "historical")
            ] * (bars is None)
            for bar_position, entry in enumerate(bars or [], start=1):
                row = {"symbol": symbol}
                for key in HISTORY.fields:
                    row[key.lower()] = try_parse(
                        read_field,
                        HISTORY,
                        key.lower(),
                        get_typed_field(entry, key, object),
                    )
                invalid_field = next(
                    (name for name, value in row.items() if value is None), None
                )
                expected.append(
                    (
                        payload_id,
                        ticker_position,
                        bar_position,
                        symbol,
                        row["date"],
                        invalid_field,
                    )
                )
    actual_df = quarantine_history_records(
        spark, write_export(tmp_path, history_payloads=payloads)
    )
    assert Counter(to_sorted_tuples(actual_df)) == Counter(expected)


def test_news_selection_matches_reference(spark):
    payloads = make_corrupted_payloads(NEWS)
    expected = []
    for payload_id, document in enumerate(map(document_of, payloads)):
        for symbol, articles in extract_news_feeds(document):
            expected += [
                (
                    payload_id,
                    symbol,
                    feed_position,
                    get_typed_field(article, "url", str),
                )
                for feed_position, article in enumerate(articles, start=1)
                if try_parse(
                    read_field,
                    NEWS,
                    "time_published",
                    get_typed_field(article, "time_published", str),
                )
            ][:3]
    actual_df = select_articles_since(
        create_df(spark, NEWS.payloads, payloads).repartition(4), datetime(2024, 1, 1)
    )
    assert Counter(
        to_sorted_tuples(actual_df, "payload_id", "symbol", "feed_position", "url")
    ) == Counter(expected)


def test_schema_drift_report_matches_reference(spark):
    payloads = make_corrupted_payloads(NEWS)
    articles = [
        article
        for payload in payloads
        for _, feed in extract_news_feeds(document_of(payload))
        for article in feed
    ]
    fields = (
        field
        for article in articles
        if isinstance(article, dict)
        for field in article.items()
    )
    expected = Counter(
        (key, JSON_TYPES.get(type(value), "null")) for key, value in fields
    )
    actual_df = profile_payload_fields(
        NEWS, create_df(spark, NEWS.payloads, payloads).repartition(4)
    )
    assert to_sorted_tuples(actual_df, "field", "json_type", "records") == sorted(
        (*field_and_type, count) for field_and_type, count in expected.items()
    )
