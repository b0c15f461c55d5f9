"""Helpers for dates and timezone-naive timestamps.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert a naive timestamp through the session time
zone, which shifts it around daylight saving transitions. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    expr,
    extract,
    lit,
    make_dt_interval,
    minute,
    regexp_extract,
    substring_index,
    translate,
    unix_micros,
    when,
)

from farelake.schemas import TIME

EPOCH = datetime(1970, 1, 1)
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
_OFFSET_PATTERN = r"Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return to_naive_utc(datetime.now(UTC))


def to_naive_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a naive UTC timestamp literal."""
    return lit(to_naive_utc(dt).isoformat()).cast(TIME)


def current_utc_time() -> Column:
    """Return the UTC start time of the current query or streaming micro-batch."""
    elapsed = unix_micros(current_timestamp()) * expr("INTERVAL 1 MICROSECOND")
    return timestamp_literal(EPOCH) + elapsed


def strict_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format. Returns null for other formats and invalid dates."""
    return when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def parse_local_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp as local wall-clock time, dropping its offset. Returns null if unparseable."""
    pattern = rf"\A({DATE_PATTERN}T{_TIME_PATTERN})(?:{_OFFSET_PATTERN})?\z"
    return regexp_extract(text, pattern, 1).try_cast(TIME)


def floor_to_minutes(timestamp: Column, minutes: int = 1) -> Column:
    """Round ``timestamp`` down to the start of its window. ``minutes`` must divide 60 evenly."""
    return timestamp - make_dt_interval(
        mins=minute(timestamp) % minutes, secs=extract(lit("second"), timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock difference from ``start`` to ``end`` in seconds."""
    return (end - start).cast("decimal(18,6)")


def format_compact_timestamp(timestamp: Column) -> Column:
    """Format ``timestamp`` as ``yyyyMMdd_HHmmss``."""
    return translate(substring_index(timestamp.cast("string"), ".", 1), " -:", "_")
