"""Build and parse the raw archive: one JSON array of offers per search, named by route, date and fetch time.

The readers take a DataFrame with ``file_name`` and ``content`` columns, loaded from a table or a directory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from farelake.functions.documents import (
    array_elements,
    array_length,
    parse_json_document,
)
from farelake.functions.times import (
    DATE_PATTERN,
    format_compact_timestamp,
    timestamp_literal,
)
from farelake.operators.offers import (
    FARE_FIELDS,
    is_valid,
    parse_offers,
    rejected_offer_json,
)
from farelake.schemas import TIME

NORMALIZED_COLUMNS = ("file_name", "offer_pos", *FARE_FIELDS, "collected_at")

# ORIGIN_DESTINATION_yyyy-MM-dd_yyyyMMdd_HHmmss.json
_FILE_NAME_PATTERN = (
    rf"\A([^_]+)_([^_]+)_({DATE_PATTERN})_((?!0000)[0-9]{{8}}_[0-9]{{6}})\.json\z"
)


def build_archive_entries(responses: DataFrame) -> DataFrame:
    """Return the responses that contain offers, with a ``file_name`` added. File names may not be unique."""
    timestamp = format_compact_timestamp(col("fetched_at"))
    stem = concat_ws(
        "_", "origin", "destination", col("departure_date").cast("string"), timestamp
    )
    return responses.where(col("offer_count") > 0).withColumn(
        "file_name", concat(stem, lit(".json"))
    )


def filter_json_files(files: DataFrame) -> DataFrame:
    """Keep only ``.json`` files, excluding backups and other unrelated files."""
    return files.where(col("file_name").endswith(".json"))


def with_file_metadata(files: DataFrame) -> DataFrame:
    """Add metadata parsed independently from each file's name and content.

    ``origin``, ``destination``, ``departure_date`` and ``fetched_at`` are null unless the whole name is well
    formed. ``offer_count`` is null unless the content is a JSON array.
    """
    parsed = files.withColumn(
        "document", parse_json_document(col("content"))
    ).withColumns(
        {"name": _parse_file_name(), "offer_count": array_length(col("document"), "$")}
    )
    return parsed.select("file_name", "name.*", "offer_count", "content")


def raw_archive_scan(files: DataFrame) -> DataFrame:
    """Return the metadata of each JSON file in the archive."""
    return with_file_metadata(filter_json_files(files)).drop("content")


def explode_archived_offers(entries: DataFrame) -> DataFrame:
    """Explode each entry's ``content`` into one row per raw ``offer``, with its ``offer_pos``."""
    parsed = entries.withColumn("document", parse_json_document(col("content")))
    offers = posexplode(array_elements(col("document"), "$")).alias(
        "offer_pos", "offer"
    )
    return parsed.select("*", offers).drop("content", "document")


def reprocess_files(files: DataFrame, now: Column) -> DataFrame:
    """Parse and validate the files in one pass without a shuffle, tagging each row with an ``outcome``.

    A ``valid`` row is a normalized offer with ``collected_at`` set to ``now``. A ``rejected`` row has a
    ``reject_reason`` and the offer in ``raw``. A file with no array elements produces one row: ``empty`` for
    an empty array, or ``unreadable`` with its content in ``raw``.
    """
    document = col("document")
    raw_offers = (
        filter_json_files(files)
        .withColumn("document", parse_json_document(col("content")))
        .withColumn(
            "unreadable", when(array_length(document, "$").isNull(), col("content"))
        )
        .select(
            "file_name",
            "unreadable",
            posexplode_outer(array_elements(document, "$")).alias("offer_pos", "offer"),
        )
    )
    outcome = (
        when(col("unreadable").isNotNull(), "unreadable")
        .when(col("offer_pos").isNull(), "empty")
        .when(is_valid(), "valid")
        .otherwise("rejected")
    )
    return (
        parse_offers(raw_offers)
        .withColumn("fare", when(is_valid(), col("fare")))
        .select(
            "file_name",
            "offer_pos",
            "fare.*",
            now.alias("collected_at"),
            when(col("offer_pos").isNotNull(), col("reject_reason")).alias(
                "reject_reason"
            ),
            coalesce("unreadable", rejected_offer_json()).alias("raw"),
            outcome.alias("outcome"),
        )
    )


def valid_offers(reprocessed: DataFrame) -> DataFrame:
    """Return the valid, normalized offers from the output of :func:`reprocess_files`."""
    return reprocessed.where(col("outcome") == "valid").select(*NORMALIZED_COLUMNS)


def summarize_file_outcomes(reprocessed: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`reprocess_files` to one summary row per file."""
    outcome = col("outcome")
    return reprocessed.groupBy("file_name").agg(
        bool_and(outcome != "unreadable").alias("readable"),
        count_if(outcome == "valid").alias("valid_rows"),
        count_if(outcome == "rejected").alias("rejected_rows"),
        F.min("price_total").alias("lowest_price"),
    )


def latest_raw_offers(
    files: DataFrame, now: datetime, *, by_fetch_time: bool = False
) -> DataFrame:
    """Return the normalized offers of the file whose name sorts last.

    File names start with the route, so they sort by route before time unless ``by_fetch_time`` is set.
    Raises ``FileNotFoundError`` if the archive has no ``.json`` file.
    """
    sort_keys = (
        [_parse_file_name()["fetched_at"].desc_nulls_last()] if by_fetch_time else []
    )
    latest_row = (
        filter_json_files(files)
        .select("file_name")
        .orderBy(*sort_keys, desc("file_name"))
        .first()
    )
    if latest_row is None:
        raise FileNotFoundError("The raw archive holds no .json file.")
    latest_file = files.where(col("file_name") == latest_row.file_name)
    return valid_offers(reprocess_files(latest_file, timestamp_literal(now)))


def _parse_file_name() -> Column:
    origin, destination, day, timestamp = (
        regexp_extract("file_name", _FILE_NAME_PATTERN, i) for i in (1, 2, 3, 4)
    )
    departure_date = day.try_cast("date")
    fetched_at = regexp_replace(
        timestamp, "(....)(..)(..)_(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    ).try_cast(TIME)
    parts = struct(
        origin.alias("origin"),
        destination.alias("destination"),
        departure_date.alias("departure_date"),
        fetched_at.alias("fetched_at"),
    )
    return when(departure_date.isNotNull() & fetched_at.isNotNull(), parts)
