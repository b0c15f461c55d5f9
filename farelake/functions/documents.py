"""Parse and query JSON documents as ``VARIANT`` values.

Unlike ``from_json``, a variant distinguishes a missing key (SQL null) from an explicit null and a string from a
number, and an array element of an unexpected type doesn't invalidate the other elements.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    btrim,
    coalesce,
    concat,
    explode,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    right,
    schema_of_variant,
    split,
    struct,
    substr,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

from farelake.functions.arrays import bind_once, prefix_scan

_END_SENTINEL = "end_of_document"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Well below the Spark parser's limits of 1,000 nesting levels and 1,000 digits.
_MAX_DEPTH = 200
_MAX_DIGITS = 200
_MAX_REGEX_DEPTH = 16


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` for use in ``withColumn`` so it is evaluated once per row, regardless of later filters.

    Predicate pushdown inlines an expression into every filter on its result, but never across a generator.
    """
    return explode(F.array(value))


def parse_json_document(text: Column) -> Column:
    """Parse JSON text into a new column, to be read with :func:`document_get`.

    Spark's parser ignores everything after the first value. To detect trailing content, a sentinel is appended
    before parsing. It ends up at the expected position only if the text was exactly one value.

    A single extreme value must not invalidate the whole document, so a long text that fails to parse is retried with
    oversized numbers and deep nesting truncated. For duplicate keys the last value wins, which Spark supports only
    through a session config.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":{{}}}}]'))
    fallback = when(
        octet_length(text) > _MAX_DIGITS,
        try_parse_json(_truncate_to_parser_limits(wrapped)),
    )
    return evaluate_once(coalesce(try_parse_json(wrapped), fallback))


def document_get(document: Column, path: str, data_type: str) -> Column:
    """Return the value at ``path``, or null if the text was invalid JSON or has no such value."""
    return when(
        is_valid_json(document), try_variant_get(document, "$[0]" + path[1:], data_type)
    )


def is_valid_json(document: Column) -> Column:
    """Return whether the parsed text was valid JSON."""
    return try_variant_get(document, f"$[1].{_END_SENTINEL}", "struct<>").isNotNull()


def is_object(document: Column) -> Column:
    """Return whether the parsed text was a JSON object."""
    return document_get(document, "$", "struct<>").isNotNull()


def array_length(document: Column, path: str) -> Column:
    """Return the length of the array at ``path`` without copying its elements, or null if there is no array."""
    return array_size(document_get(document, path, "array<struct<>>"))


def array_elements(document: Column, path: str) -> Column:
    """Return the elements of the array at ``path`` as variants, or null if there is no array."""
    return document_get(document, path, "array<variant>")


def extract_array_json(text: Column, key: str) -> Column:
    """Extract the raw text of the array under ``key`` in a valid JSON object, preserving numbers exactly.

    A regex finds the array in a single pass. It can't match arbitrary nesting, so deeply nested input falls back to
    tracking bracket depth.
    """
    escaped_key = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key)
    key_pattern = rf'"{escaped_key}"\s*+:\s*+'
    token = _balanced_json_pattern(_MAX_REGEX_DEPTH)
    matches = regexp_extract_all(
        text, lit(rf"\A\s*+\{{(?:{key_pattern}(\[(?:{token})*+\])|{token})*+\}}"), 1
    )
    return coalesce(get(matches, 0), _extract_array_by_depth(text, key_pattern))


def split_json_array(array: Column) -> Column:
    """Split a valid, non-empty JSON array into the raw text of its elements."""

    def replace_top_level_commas(stretch: Column, depth_after: Column) -> Column:
        # JSON never contains a raw \x01 control character, so it is a safe delimiter.
        delimited = regexp_replace(
            stretch, rf'\G((?:[^",]++|{_STRING_PATTERN})*+),', "$1\x01"
        )
        return when(depth_after - _depth_delta(stretch) == 1, delimited).otherwise(
            stretch
        )

    inner = substr(
        _transform_segments(array, replace_top_level_commas), lit(2), length(array) - 2
    )
    return transform(
        split(inner, "\x01"), lambda element: btrim(element, lit(" \t\r\n"))
    )


def variant_to_text(value: Column) -> Column:
    """Return a string variant's content or any other variant's JSON, or null for a missing value or JSON null.

    This is the most expensive step in parsing an offer, so call it only once per value.
    """
    return try_variant_get(value, "$", "string")


def is_string(value: Column) -> Column:
    """Return whether a variant is a JSON string."""
    return schema_of_variant(value) == "STRING"


def string_value(value: Column) -> Column:
    """Return a string variant's content, or null for any other type."""
    return when(is_string(value), variant_to_text(value))


def _balanced_json_pattern(depth: int) -> str:
    """Build a regex matching unquoted text, a string, or an array or object nested at most ``depth`` levels deep."""
    flat_pattern = rf'[^"\[\]{{}}]++|{_STRING_PATTERN}'
    return (
        rf"{flat_pattern}|[\[{{](?:{_balanced_json_pattern(depth - 1)})*+[\]}}]"
        if depth
        else flat_pattern
    )


def _extract_array_by_depth(text: Column, key_pattern: str) -> Column:
    def make_state(depth: Column, count: Column, start: Column, end: Column) -> Column:
        return struct(
            depth.alias("depth"),
            count.alias("seen"),
            start.alias("opened"),
            end.alias("closed"),
        )

    def update_state(state: Column, stretch: Column) -> Column:
        depth = state["depth"] + _depth_delta(stretch)
        count = state["seen"] + 1
        is_start = (state["depth"] == 1) & stretch.rlike(
            rf"(?:^|,)\s*+{key_pattern}\[$"
        )
        is_end = (depth == 1) & (state["closed"] < state["opened"])
        start = when(is_start, count).otherwise(state["opened"])
        end = when(is_end, count).otherwise(state["closed"])
        return make_state(depth, count, start, end)

    def extract_array(segments: Column) -> Column:
        def join_segments(state: Column) -> Column:
            return array_join(
                F.slice(
                    segments, state["opened"] + 1, state["closed"] - state["opened"]
                ),
                "",
            )

        return concat(
            lit("["),
            aggregate(segments, make_state(*[lit(0)] * 4), update_state, join_segments),
        )

    return bind_once(_split_on_brackets(text), extract_array)


def _split_on_brackets(text: Column) -> Column:
    """Split the text into segments, each ending at a bracket or brace outside a string literal."""
    return regexp_extract_all(
        text, lit(rf'\G(?:[^"\[\]{{}}]++|{_STRING_PATTERN})*+[\[\]{{}}]'), 0
    )


def _depth_delta(stretch: Column) -> Column:
    return when(stretch.endswith("{") | stretch.endswith("["), 1).otherwise(-1)


def _transform_segments(
    text: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Replace each segment of the text with ``func(segment, depth_after)``."""
    transformed = bind_once(
        _split_on_brackets(text),
        lambda parts: zip_with(
            parts, prefix_scan(transform(parts, _depth_delta)), func
        ),
    )
    return array_join(transformed, "")


def _truncate_to_parser_limits(text: Column) -> Column:
    def empty_if_too_deep(stretch: Column, depth_after: Column) -> Column:
        within_limit = depth_after - _depth_delta(stretch) <= _MAX_DEPTH
        return when(within_limit, stretch).when(
            depth_after == _MAX_DEPTH, right(stretch, lit(1))
        )

    return regexp_replace(
        _transform_segments(text, empty_if_too_deep),
        rf"({_STRING_PATTERN})|([0-9]{{{_MAX_DIGITS}}})[0-9]++",
        "$1$2",
    )
