"""Lag and running min/max operations over the time series of a search, a flight or a route.

A series has one row per ``collected_at``. When runs have their own timestamps, as backfilled runs do, a series can
grow with the data. The history is therefore split into *time chunks* of whole hours with about 1,000 collections each.
Chunks are processed independently, and only one summary row per chunk is shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    floor,
    hour,
    lag,
    lead,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

Aggregate = Callable[[Column | str], Column]
SortOrder = Callable[[str], Column]

TIME_CHUNK_COLUMN = "_stretch"
_COLLECTIONS_PER_CHUNK = 1024
_NULL_TIME_CHUNK = 2**62


def with_time_chunks(
    rows: DataFrame,
    timestamps_df: DataFrame | None = None,
    order: SortOrder = asc_nulls_first,
) -> DataFrame:
    """Add ``TIME_CHUNK_COLUMN``, a chunk index that decreases to 0 along ``order``. Null timestamps come first.

    ``timestamps_df`` may be a table that is cheaper to scan and contains every ``collected_at`` in ``rows``. The functions
    below chunk their input unless it is already chunked. Input to :func:`with_later` must be chunked newest first.
    """
    epoch_hour = unix_date(to_date("collected_at")).cast("bigint") * 24 + hour(
        "collected_at"
    )
    collection_times = (
        (rows if timestamps_df is None else timestamps_df)
        .select("collected_at")
        .distinct()
    )
    running_window = Window.orderBy(order("_hour")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_count = F.sum("count").over(full_window) - F.sum("count").over(
        running_window
    )
    # This table has at most one row per hour, so it stays small regardless of the number of rows or collections.
    hours = collection_times.groupBy(epoch_hour.alias("_hour")).count()
    hours = hours.select(
        "_hour",
        floor(remaining_count / _COLLECTIONS_PER_CHUNK).alias(TIME_CHUNK_COLUMN),
    )
    chunked = rows.join(broadcast(hours), epoch_hour == col("_hour"), "left")
    return chunked.select(
        *rows.columns,
        coalesce(TIME_CHUNK_COLUMN, lit(_NULL_TIME_CHUNK)).alias(TIME_CHUNK_COLUMN),
    )


def with_previous(
    rows: DataFrame,
    series: Sequence[str],
    *,
    whole: bool = False,
    **source_columns: str,
) -> DataFrame:
    """Add ``previous_at`` and, for each ``name=column`` in ``source_columns``, that column's previous value as ``name``.

    Set ``whole`` to skip time chunking for series that are known to be short.
    """
    lag_sources = {"previous_at": "collected_at", **source_columns}
    if whole:
        series_window = Window.partitionBy(*series).orderBy("collected_at")
        lagged_columns = {
            name: lag(source).over(series_window)
            for name, source in lag_sources.items()
        }
        return rows.withColumns(lagged_columns).where(col("collected_at").isNotNull())
    lag_struct = struct(
        *(col(source).alias(name) for name, source in lag_sources.items())
    )
    return with_earlier(rows, series, "_previous", F.max, lag_struct).select(
        *rows.columns, "_previous.*"
    )


def with_earlier(
    rows: DataFrame, series: Sequence[str], name: str, extreme: Aggregate, value: Column
) -> DataFrame:
    """Add column ``name`` with the ``extreme`` (e.g. ``F.min``) of ``value`` over the preceding rows of the series."""
    return _with_running_extreme(rows, series, name, extreme, value, asc_nulls_first)


def with_later(
    rows: DataFrame, series: Sequence[str], name: str, extreme: Aggregate, value: Column
) -> DataFrame:
    """Add column ``name`` with the ``extreme`` (e.g. ``F.min``) of ``value`` over the following rows of the series."""
    return _with_running_extreme(rows, series, name, extreme, value, desc_nulls_first)


def _with_running_extreme(
    rows: DataFrame,
    series: Sequence[str],
    name: str,
    extreme: Aggregate,
    value: Column,
    order: SortOrder,
) -> DataFrame:
    chunked = (
        rows
        if TIME_CHUNK_COLUMN in rows.columns
        else with_time_chunks(rows, order=order)
    )

    # Every chunk except the last adds a carry-over row to the series' next chunk, holding the running aggregate.
    # That row has a null timestamp, so it sorts first.
    chunk_summaries = (
        chunked.where(col(TIME_CHUNK_COLUMN) > 0)
        .groupBy(*series, TIME_CHUNK_COLUMN)
        .agg(extreme(value).alias("_carried"))
    )
    cross_chunk_window = Window.partitionBy(*series).orderBy(desc(TIME_CHUNK_COLUMN))
    carry_over_rows = chunk_summaries.withColumns(
        {
            TIME_CHUNK_COLUMN: lead(TIME_CHUNK_COLUMN, default=0).over(
                cross_chunk_window
            ),
            "_carried": extreme("_carried").over(cross_chunk_window),
        }
    )
    has_timestamp = col("collected_at").isNotNull()
    chunk_window = Window.partitionBy(*series, TIME_CHUNK_COLUMN).orderBy(
        order("collected_at")
    )
    running_extreme = extreme(when(has_timestamp, value).otherwise(col("_carried")))
    return (
        chunked.unionByName(carry_over_rows, allowMissingColumns=True)
        .withColumn(
            name,
            running_extreme.over(
                chunk_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .where(has_timestamp)
        .select(*rows.columns, name)
    )
