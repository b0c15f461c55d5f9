"""Parsers for an offer's price and duration fields. They return null for invalid input and never raise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when

from farelake.schemas import PRICE

_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def parse_price(text: Column, is_quoted: Column) -> Column:
    """Parse a JSON number or quoted plain decimal, rounded to cents. Returns null for other input or on overflow."""
    return when(text.rlike(_DECIMAL_PATTERN) | ~is_quoted, text.try_cast(PRICE))


def parse_duration(text: Column, is_quoted: Column) -> Column:
    """Parse a quoted duration such as ``PT7H5M`` into minutes. Returns 0 if missing and null if unparseable.

    Only the first number directly before ``H`` and before ``M`` is used, so days and seconds are ignored.
    """

    def extract_component(unit: str) -> Column:
        digits = regexp_extract(text, f"(?<![0-9])([0-9]++){unit}", 1)
        return (
            when(text.contains(unit), digits.try_cast("int"))
            .otherwise(0)
            .cast("bigint")
        )

    minutes = (extract_component("H") * 60 + extract_component("M")).try_cast("int")
    return when(text.isNull(), 0).when(is_quoted, minutes)
