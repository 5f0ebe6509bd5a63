"""Strict parsing of schemaless JSON strings.

Spark's JSON parsers stop after the first value and ignore trailing content. To detect this, each
input is wrapped in a two-element array, followed by a sentinel containing the input's hash. An
input cannot forge its own hash, so the array parses as expected only if the input is exactly one
well-formed value.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    left,
    lit,
    lower,
    map_entries,
    map_keys,
    regexp_extract,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    trim,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from ladle.functions import ColumnLike

ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_MAP_TYPE = MapType(StringType(), StringType())
_SENTINEL_KEY = "_end_of_payload"
# Matches the contents of a valid JSON string, excluding the enclosing quotes.
_STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_FLOAT_PATTERN = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+"


def parse_json_object(text: ColumnLike, schema: StructType | MapType) -> Column:
    """Parse the top-level fields of a JSON object; null if the input is not exactly one object.

    Keys are case-sensitive, and with a struct schema a duplicate key takes its last value. A field
    declared as a string accepts any JSON value, as text. Missing fields and JSON nulls are null.
    """

    def unwrap(items: Column) -> Column:
        item = get(items, 0).dropFields(_SENTINEL_KEY) if is_struct else get(items, 0)
        return when(
            (size(items) == 2) & (get(items, 1)[_SENTINEL_KEY] == _hash(text)), item
        )

    wrapped = _wrap_with_sentinel(text)
    if is_struct := isinstance(schema, StructType):
        # Quote floats so that Spark does not reformat them, e.g. 12345678.0 as 1.2345678E7.
        key_pattern = "|".join(
            re.escape(field.name) for field in schema if field.dataType == StringType()
        )
        wrapped = regexp_replace(
            wrapped, rf'("(?:{key_pattern})"\s*+:\s*+)({_FLOAT_PATTERN})', '$1"$2"'
        )
        schema = StructType([*schema, StructField(_SENTINEL_KEY, StringType())])
    return _evaluate_once(
        from_json(wrapped, ArrayType(schema), _STRICT_JSON_OPTIONS), unwrap
    )


def parse_json_variant(text: ColumnLike) -> Column:
    """Parse any JSON value as a variant; null for blank or malformed input.

    Objects with duplicate keys are also null, unless the session sets ``ALLOW_DUPLICATE_KEYS_CONF``.
    """

    def unwrap(items: Column) -> Column:
        has_valid_sentinel = (size(items) == 2) & (
            to_json(get(items, 1)) == _build_sentinel(text)
        )
        return when(has_valid_sentinel, get(items, 0))

    return _evaluate_once(
        try_parse_json(_wrap_with_sentinel(text)).cast("array<variant>"), unwrap
    )


def normalise_json(text: ColumnLike) -> Column:
    """Parse and reserialize any JSON value; null for blank or malformed input."""

    def has_valid_sentinel(items: Column) -> Column:
        return (size(items) == 2) & (get(items, 1) == _build_sentinel(text))

    # JSON with duplicate keys is still valid, and is passed through without reserializing.
    is_valid = _evaluate_once(
        from_json(
            _wrap_with_sentinel(text), ArrayType(StringType()), _STRICT_JSON_OPTIONS
        ),
        has_valid_sentinel,
    )
    return coalesce(to_json(parse_json_variant(text)), when(is_valid, trim(text)))


def json_type(value: ColumnLike) -> Column:
    """Return the JSON type name of a variant, such as "number"."""
    spark_type = lower(regexp_extract(schema_of_variant(value), "^[A-Z]+", 0))

    def to_json_type(name: Column) -> Column:
        is_number = name.isin("bigint", "decimal", "double")
        return when(is_number, "number").when(name == "void", "null").otherwise(name)

    return _evaluate_once(spark_type, to_json_type)


def json_skeleton(text: ColumnLike) -> Column:
    """Return the JSON text with string values emptied and digit sequences truncated.

    This preserves fields, types and validity while greatly reducing cardinality.
    """
    # Keys are matched in full to preserve them. Text from a malformed string onward is unchanged.
    key = rf'("{_STRING_BODY_PATTERN}"\s*+:)'
    value = f'("){_STRING_BODY_PATTERN}"'
    malformed = '(".*+)'
    return regexp_replace(
        text, f"(?s){key}|{value}|{malformed}|([1-9])[0-9]++", "$1$2$2$3$4"
    )


def field_types(text: ColumnLike) -> Column:
    """Return an array of (field_name, json_type) for the top-level fields of a ``json_skeleton``.

    A duplicate key is listed once, with the type of its last value. Returns null if the input is
    not a JSON object.
    """

    def describe_field(entry: Column) -> Column:
        first_char = left(entry["value"], lit(1))
        type_name = (
            when(first_char.isNull(), "null")
            .when(first_char == "", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return struct(entry["key"].alias("field_name"), type_name.alias("json_type"))

    def describe_unique_fields(fields: Column) -> Column:
        reversed_keys = reverse(map_keys(fields))
        entries = F.filter(
            map_entries(fields),
            lambda entry, i: array_position(reversed_keys, entry["key"])
            == size(fields) - i,
        )
        return transform(entries, describe_field)

    return _evaluate_once(
        parse_json_object(text, _STRING_MAP_TYPE), describe_unique_fields
    )


def _wrap_with_sentinel(text: ColumnLike) -> Column:
    return concat(lit("["), text, lit(","), _build_sentinel(text), lit("]"))


def _build_sentinel(text: ColumnLike) -> Column:
    return concat(lit(f'{{"{_SENTINEL_KEY}":"'), _hash(text), lit('"}'))


def _hash(text: ColumnLike) -> Column:
    return xxhash64(text).cast("string")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]
