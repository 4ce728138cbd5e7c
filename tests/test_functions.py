"""Tests for surrogate keys, rating sums and strict parsers. The invalid inputs are synthetic."""

from __future__ import annotations

import hashlib
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tapehouse.functions import parsing
from tapehouse.functions.json_values import (
    ANY_VALUE,
    json_text,
    json_type,
    spelling,
    string_value,
    with_parsed_json,
)
from tapehouse.functions.keys import NULL_PLACEHOLDER, surrogate_key
from tapehouse.functions.ratings import rating_sum
from tapehouse.functions.sentiment import LABELS, sentiment_score
from tests.support import create_df_from_tuples

VALID_PARSE_CASES = {
    parsing.parse_number: {"12": 12.0, "-1.5e2": -150.0, ".5": 0.5, "+3.": 3.0},
    parsing.parse_integer: {
        **{
            "1.9": 1,
            "-1.9": -1,
            "2e3": 2000,
            "+.5": 0,
            "-0.0012e4": -12,
            "1e-999": 0,
            "0e999": 0,
            "1999e-3": 1,
        },
        **dict.fromkeys(
            [
                "9223372036854775807",
                "9223372036854775807.0",
                "9.2233720368547758079E18",
            ],
            2**63 - 1,
        ),
        "1.9999999999999999999": 1,
        "9007199254740993.5": 9007199254740993,
        "-9223372036854775808.9": -(2**63),
    },
    parsing.parse_rating: {"-": -1, "4": 4},
    parsing.parse_date: {"2024-02-29": date(2024, 2, 29)},
    parsing.parse_compact_moment: {"20240310T023000": datetime(2024, 3, 10, 2, 30)},
    parsing.parse_compact_date: {"20241231T235959": date(2024, 12, 31)},
    parsing.parse_epoch_date: {
        "86399.9": date(1970, 1, 1),
        "86400": date(1970, 1, 2),
        "-1": date(1969, 12, 31),
    },
}
INVALID_PARSE_INPUTS = {
    parsing.parse_number: [
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        " 1",
        "1\n",
        "1,000",
        "-",
    ],
    parsing.parse_integer: ["9223372036854775808", "1e30", "true", "-"],
    parsing.parse_rating: ["--"],
    parsing.parse_date: [
        "2025-02-29",
        "2025-3-1",
        "2025-03",
        "2025-03-01T00:00",
        "0000-01-01",
    ],
    parsing.parse_compact_moment: [
        "20240101T240000",
        "20240101T000060",
        "20240101T0000",
    ],
    parsing.parse_compact_date: ["20240230T120000", "2024-01-01"],
    parsing.parse_epoch_date: ["1e18"],
}


def evaluate_column(spark, column, schema: str, rows: list[tuple]) -> list:
    return [
        row[0]
        for row in create_df_from_tuples(spark, schema, rows).select(column).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("read", VALID_PARSE_CASES)
def test_parser_is_strict_regardless_of_session_config(spark, configure, read, ansi):
    configure(
        {
            "spark.sql.ansi.enabled": ansi,
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    expected = VALID_PARSE_CASES[read] | dict.fromkeys(
        [*INVALID_PARSE_INPUTS[read], "", "None", None]
    )
    actual = evaluate_column(
        spark, read(F.col("text")), "text string", [(text,) for text in expected]
    )
    assert dict(zip(expected, actual)) == expected


def test_parsed_json_preserves_text_type_and_literal_value(spark):
    expected = [
        ('"aé\\"\\n"', "string", 'aé"\n', 'aé"\n'),
        ('""', "string", "", ""),
        ('"12\'"', "string", "12'", "12'"),
        ('"[]"', "string", "[]", "[]"),
        ("9007199254740993.50", "number", None, "9007199254740993.50"),
        ("true", "boolean", None, None),
        ("null", "null", None, None),
        ('["\'a",-1e999,null]', "array", None, None),
        ('{"1\'":"2\'","\'":{"\\":":3}}', "object", None, None),
    ]
    parsed_df = with_parsed_json(
        create_df_from_tuples(spark, "body string", [row[:1] for row in expected]),
        ANY_VALUE,
    )
    columns = [
        accessor(F.col("document"))
        for accessor in (json_text, json_type, string_value, spelling)
    ]
    assert parsed_df.select(*columns).collect() == expected


def test_body_must_be_exactly_one_standard_json_value(spark):
    valid = ['{"a": [1]}', '\n{"a":\n[]}\n', "null", '{"a": 3}', "[1]"]
    invalid = [
        "",
        "{} {}",
        "{}, {}",
        '{"a": [1]} x',
        "{'a': []}",
        '{"a": [NaN]}',
        '{"a": [1',
        None,
    ]
    invalid += [
        '{}],"x":[1',
        '{},"x":1',
        "{}}}",
        '{}},"frame":{"x":1',
        "{1: 2}",
        '["\\1]',
        "[01]",
        "[1.]",
        "[-]",
    ]
    bodies_df = create_df_from_tuples(
        spark, "body string", [(body,) for body in valid + invalid]
    )
    assert [
        row.body
        for row in with_parsed_json(bodies_df, "struct<a: array<string>>")
        .filter("is_json")
        .collect()
    ] == valid


def test_schema_mismatch_nulls_only_affected_elements(spark):
    bodies_df = create_df_from_tuples(
        spark,
        "body string",
        [('[{"a": {"a": [0]}}, [{"a": [0]}], {"A": [0]}, {"a": [4]}]',)],
    )
    document = (
        with_parsed_json(bodies_df, "array<struct<a: array<string>>>")
        .select("document.a")
        .first()[0]
    )
    assert document == [None, None, None, ["4'"]]


def test_surrogate_key_is_md5_of_concatenated_columns(spark):
    rows = [("É", date(2025, 1, 2)), (None, date(2025, 1, 2)), ("A", None)]
    hash_inputs = [
        "É-2025-01-02",
        f"{NULL_PLACEHOLDER}-2025-01-02",
        f"A-{NULL_PLACEHOLDER}",
    ]
    actual = evaluate_column(
        spark, surrogate_key("symbol", "date"), "symbol string, date date", rows
    )
    assert actual == [hashlib.md5(text.encode()).hexdigest() for text in hash_inputs]


def test_rating_sum_gives_unrated_sentinel_precedence_over_null(spark):
    rows = [(3, 4), (-1, 4), (4, -1), (None, -1), (None, 4), (0, 0)]
    assert evaluate_column(spark, rating_sum("a", "b"), "a bigint, b bigint", rows) == [
        7,
        -1,
        -1,
        -1,
        None,
        0,
    ]


def test_sentiment_score_requires_exact_label_match(spark):
    rows = [(label,) for label in (*LABELS, "bullish", None)]
    assert evaluate_column(spark, sentiment_score("label"), "label string", rows) == [
        -2,
        -1,
        0,
        1,
        2,
        None,
        None,
    ]
