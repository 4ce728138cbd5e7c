"""Strict parsers for JSON values. Each returns null for invalid input and never raises.

Spark's casts are too permissive: they accept '1d', 'NaN' and '2025-3'. The format is therefore validated
first. None of the parsers depend on the session's time zone or ANSI mode.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapehouse.functions.json_values import spelling, string_value
from tapehouse.functions.ratings import NO_RATING

_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_DECIMAL_PARTS = r"([+-]?)(\d*)\.?(\d*)[eE]?(.*)"
_TOO_MANY_DIGITS = 20
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_COMPACT_TIMESTAMP = (
    r"\A(?!0000)(\d{4})(\d\d)(\d\d)T([01]\d|2[0-3])([0-5]\d)([0-5]\d)\z"
)

SECONDS_PER_DAY = 86_400
_MIN_EPOCH_SECONDS = (date.min - date(1970, 1, 1)).days * SECONDS_PER_DAY
_MAX_EPOCH_SECONDS = ((date.max - date(1970, 1, 1)).days + 1) * SECONDS_PER_DAY - 1


def field_text(value: Column, parser: Callable[[Column], Column]) -> Column:
    """Extract the input for `parser` from a tagged JSON value. Text must be a string, but a number may be quoted."""
    return string_value(value) if parser is parse_text else spelling(value)


def parse_field(value: Column, parser: Callable[[Column], Column]) -> Column:
    return parser(field_text(value, parser))


def parse_text(text: Column) -> Column:
    """Return the text unchanged."""
    return text


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(value) < math.inf), value)


def parse_integer(text: Column) -> Column:
    """Truncate a decimal toward zero to a bigint, or null on overflow. Truncates as a string, since a cast would round."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _DECIMAL_PARTS, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    integer_length = (
        F.length(digits)
        - F.length(fraction)
        + F.coalesce(exponent.try_cast("double"), F.lit(0))
    )
    integer_digits = F.rpad(
        digits,
        F.greatest(F.least(integer_length, F.lit(_TOO_MANY_DIGITS)), F.lit(0)).cast(
            "int"
        ),
        "0",
    )
    truncated = F.concat(sign, F.lit("0"), integer_digits).try_cast("bigint")
    return F.when(text.rlike(r"\A-?\d{1,18}\z"), text.try_cast("bigint")).when(
        text.rlike(_DECIMAL), truncated
    )


def parse_rating(text: Column) -> Column:
    """Parse an analyst rating count, mapping the vendor's '-' placeholder to `NO_RATING`."""
    return F.when(text == "-", F.lit(NO_RATING)).otherwise(parse_integer(text))


def parse_date(text: Column) -> Column:
    """Parse a valid date in YYYY-MM-DD format."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_compact_moment(text: Column) -> Column:
    """Parse a valid YYYYMMDDTHHMMSS value as a timestamp without a time zone."""
    iso_text = F.regexp_replace(text, _COMPACT_TIMESTAMP, "$1-$2-$3 $4:$5:$6")
    return F.when(text.rlike(_COMPACT_TIMESTAMP), iso_text.try_cast("timestamp_ntz"))


def parse_compact_date(text: Column) -> Column:
    """Parse a valid YYYYMMDDTHHMMSS timestamp and return its date."""
    return parse_compact_moment(text).cast("date")


def parse_epoch_seconds(text: Column) -> Column:
    """Parse whole epoch seconds, returning null outside the years 1 to 9999.

    In practice, larger values are epoch milliseconds. Their dates cannot be formatted as YYYY-MM-DD, as ids require,
    and would permanently push the fact table's high-water mark past every valid bar.
    """
    seconds = parse_integer(text)
    return F.when(seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds)


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def parse_epoch_date(text: Column) -> Column:
    """Parse epoch seconds and return the UTC date."""
    return utc_date(parse_epoch_seconds(text))
