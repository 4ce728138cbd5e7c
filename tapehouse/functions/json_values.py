"""Strict JSON parsing against a declared schema, where an invalid value does not affect the values around it.

Spark's parser can return any value as a string, but that conflates 12 with "12" and rounds long numbers. Scalars are
therefore *type-tagged* before parsing: the string "12" is read as `'12`, and the number 12 as `12'`. Arrays, objects
and booleans are read as JSON text. The functions below decode these tagged values.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tapehouse.functions.binding import let

# Schema type for a field that accepts any JSON value. The field is read as a tagged value.
ANY_VALUE = "string"

# Without this option, Spark's JSON parser treats a string of more than 20 million characters as a syntax error.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}

_STRICT_JSON_OPTIONS = {
    **ANY_LENGTH,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Each match advances to the next string or number that is not a key. \G stops at the first invalid token, so tagging
# never turns a malformed body into valid JSON.
_CHARACTERS = r'(?:[^"\\]++|\\.)*+'
_KEY = rf'"{_CHARACTERS}"\s*+:'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_NEXT_VALUE = rf'\G((?:[^"\d-]++|{_KEY})*+)(?:"({_CHARACTERS})"|({_NUMBER})(?!\s*+:))'
_NEXT_MARKED_VALUE = (
    rf"""\G((?:[^"]++|{_KEY})*+)(?:(")'({_CHARACTERS}")|"({_NUMBER})'")"""
)

# The parser ignores trailing content after the first value. To detect it, the body is wrapped between two random
# sentinel keys, and counts as a single value only if parsing yields exactly those keys.
_FRAME_KEYS = [uuid.uuid4().hex, uuid.uuid4().hex]


def with_parsed_json(payloads: DataFrame, schema: str) -> DataFrame:
    """Parse `body` into `document` and add `is_json`, which is true if `body` is exactly one JSON value.

    Keys are case-sensitive, duplicate keys keep the last value, and any part that does not match the schema is null.
    The parser cannot recover after a schema mismatch, so those bodies are reparsed one nesting level at a time.
    """
    start_key, end_key = _FRAME_KEYS
    tagged_body = F.regexp_replace("body", _NEXT_VALUE, '$1"$3\'$2"')
    wrapped_body = F.concat(
        F.lit(f'{{"frame":{{"{start_key}":'),
        tagged_body,
        F.lit(f',"{end_key}":null}}}}'),
    )

    def parse(value_type: str) -> Column:
        return F.from_json(
            wrapped_body,
            f"struct<frame: map<string, {value_type}>, misfit: string>",
            _STRICT_JSON_OPTIONS,
        )

    def parse_by_level(parsed: Column) -> Column:
        values = F.transform_values(
            parsed["frame"], lambda _, value: parse_value(value, schema)
        )
        return F.when(parsed["misfit"].isNull(), values)

    frame = F.when(F.col("_whole.misfit").isNull(), F.col("_whole.frame")).otherwise(
        let(parse(ANY_VALUE), parse_by_level)
    )
    is_json = F.map_keys("_frame").eqNullSafe(F.lit(_FRAME_KEYS))
    return (
        payloads.withColumn("_whole", parse(schema))
        .withColumn("_frame", frame)
        .select(
            *payloads.columns,
            is_json.alias("is_json"),
            F.when(is_json, F.col("_frame")[start_key]).alias("document"),
        )
    )


def parse_value(value: Column, schema: str | DataType) -> Column:
    """Recursively parse a tagged value against `schema`. Parts that do not match the schema are null."""
    data_type = DataType.fromDDL(schema) if isinstance(schema, str) else schema

    def parse_level(prefix: str, flat_type: DataType) -> Column:
        return F.from_json(
            F.when(value.startswith(prefix), value), flat_type, _STRICT_JSON_OPTIONS
        )

    def parse_fields(raw_struct: Column) -> Column:
        typed_fields = [
            parse_value(raw_struct[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(raw_struct.isNotNull(), F.struct(*typed_fields))

    if isinstance(data_type, ArrayType):
        return F.transform(
            parse_level("[", ArrayType(StringType())),
            lambda item: parse_value(item, data_type.elementType),
        )
    if isinstance(data_type, MapType):
        raw_map = parse_level("{", MapType(StringType(), StringType()))
        return F.transform_values(
            raw_map, lambda _, item: parse_value(item, data_type.valueType)
        )
    if isinstance(data_type, StructType):
        flat_schema = StructType(
            [StructField(name, StringType()) for name in data_type.names]
        )
        return (
            parse_level("{", flat_schema)
            if flat_schema == data_type
            else let(parse_level("{", flat_schema), parse_fields)
        )
    return value


def object_entries(map_col: Column | str) -> Column:
    """Return a parsed object's (`key`, `value`) map entries in order, keeping the last occurrence of each key."""

    def keep_last_per_key(sorted_keys: Column) -> Column:
        return F.filter(
            sorted_keys,
            lambda item, i: ~item["key"].eqNullSafe(F.get(sorted_keys, i + 1)["key"]),
        )

    def deduplicate_entries(entries: Column) -> Column:
        indexed_keys = F.transform(
            entries, lambda entry, i: F.struct(entry["key"].alias("key"), i.alias("at"))
        )
        return F.transform(
            F.sort_array(let(F.sort_array(indexed_keys), keep_last_per_key)["at"]),
            lambda i: entries[i],
        )

    has_unique_keys = F.size(F.array_distinct(F.map_keys(map_col))) == F.size(map_col)
    return F.when(has_unique_keys, F.map_entries(map_col)).otherwise(
        let(F.map_entries(map_col), deduplicate_entries)
    )


def string_value(value: Column) -> Column:
    """Return the contents of a tagged JSON string, or null for any other type."""
    return F.when(value.startswith("'"), F.substr(value, F.lit(2)))


def spelling(value: Column) -> Column:
    """Return the original text of a string or number, so 12 and "12" are equal. Other types return null."""
    return string_value(value).when(
        value.endswith("'"), F.substring_index(value, "'", 1)
    )


def json_type(value: Column) -> Column:
    """Return a tagged value's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    type_expr = F.when(value.isNull(), "null").when(
        value.isin("true", "false"), "boolean"
    )
    for prefix, type_name in {"'": "string", "[": "array", "{": "object"}.items():
        type_expr = type_expr.when(value.startswith(prefix), type_name)
    return type_expr.otherwise("number")


def json_text(value: Column) -> Column:
    """Serialize a tagged value back to plain JSON."""
    quoted = F.regexp_extract(
        F.to_json(F.array(string_value(value))), r"(?s)\[(.*)\]", 1
    )
    untagged = F.coalesce(
        spelling(value),
        F.regexp_replace(value, _NEXT_MARKED_VALUE, "$1$2$3$4"),
        F.lit("null"),
    )
    return F.when(value.startswith("'"), quoted).otherwise(untagged)
