"""Validate and parse JSON payloads.

A *snapshot* is a single JSON object with at least one key. An *event batch* is a single JSON array
of objects. Bodies are validated against these shapes first and then decoded field by field, so an
invalid value affects only its own field.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's parser accepts non-standard JSON by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_JSON_WHITESPACE = r"[ \t\r\n]*"
_STRING_LITERAL = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'


def decode(body: Column, schema: str) -> Column:
    """Parse ``body`` with ``schema``; missing fields and type mismatches become null."""
    return F.from_json(body, schema, _STRICT_JSON_OPTIONS)


def encode(*fields: Column | str) -> Column:
    """Serialize ``fields`` as a single-line JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _parse_with_sentinel(body: Column, sentinel_format: str, schema: str) -> Column:
    """Parse ``[body, sentinel]``, where the sentinel contains a hash of the body.

    The parser stops after the first value and would otherwise ignore trailing content. The
    sentinel is the second element only if the body is exactly one value of type ``schema``.
    """
    sentinel = F.format_string(sentinel_format, F.xxhash64(body))
    return decode(
        F.concat(F.lit("["), body, F.lit(","), sentinel, F.lit("]")), f"array<{schema}>"
    )


def is_json(body: Column) -> Column:
    """Check whether ``body`` is exactly one JSON value of any type. Never returns null."""
    sentinel = F.get(_parse_with_sentinel(body, "%d", "string"), 1)
    return sentinel.eqNullSafe(F.xxhash64(body).cast("string"))


def is_snapshot(body: Column) -> Column:
    """Check whether ``body`` is a single JSON object with at least one key. Never returns null."""
    sentinel = F.get(
        _parse_with_sentinel(body, '{"seal":%d}', "struct<seal: bigint>"), 1
    )["seal"]
    return body.rlike(
        rf'^{_JSON_WHITESPACE}\{{{_JSON_WHITESPACE}"'
    ) & sentinel.eqNullSafe(F.xxhash64(body))


def batch_size(body: Column) -> Column:
    """Return the element count if ``body`` is a single JSON array of objects, otherwise null."""

    def get_size_if_valid(parsed: Column) -> Column:
        elements = F.get(parsed, 0)
        sentinel = F.get(F.get(parsed, 1), 0)["seal"]
        all_objects = F.forall(elements, lambda element: element.isNotNull())
        return F.when((sentinel == F.xxhash64(body)) & all_objects, F.size(elements))

    parsed = _parse_with_sentinel(body, '[{"seal":%d}]', "array<struct<seal: bigint>>")
    return _evaluate_once(parsed, get_size_if_valid)


def is_empty_object(body: Column) -> Column:
    """Check whether ``body`` is ``{}``, ignoring whitespace."""
    return body.rlike(
        rf"^{_JSON_WHITESPACE}\{{{_JSON_WHITESPACE}\}}{_JSON_WHITESPACE}\z"
    )


def parse_batch_elements(body: Column) -> Column:
    """Parse an event batch into an array of JSON strings, preserving all fields."""
    return decode(body, "array<string>")


def field_types(record: Column) -> Column:
    """Return a ``(field, json_type)`` struct for each top-level key of a JSON object.

    Duplicate keys appear once, with the type of their last value.
    """
    # Prefix every string literal with "s" to distinguish "1" from 1 after parsing as strings.
    tagged_json = F.regexp_replace(record, _STRING_LITERAL, '"s$1"')

    def to_typed_field(entry: Column) -> Column:
        field = F.substr(entry["key"], F.lit(2))
        return F.struct(
            field.alias("field"),
            _infer_tagged_json_type(entry["value"]).alias("json_type"),
        )

    def deduplicate_fields(entries: Column) -> Column:
        def is_first_occurrence(entry: Column, index: Column) -> Column:
            return F.array_position(entries["field"], entry["field"]) == index + 1

        return F.filter(entries, is_first_occurrence)

    entries = F.transform(
        F.map_entries(decode(tagged_json, "map<string, string>")), to_typed_field
    )
    return _evaluate_once(F.reverse(entries), deduplicate_fields)


def _infer_tagged_json_type(value: Column) -> Column:
    first_char = F.substring(value, 1, 1)
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without Spark re-evaluating ``value`` for each reference."""
    return F.get(F.transform(F.array(value), func), 0)
