"""Stages that fetch responses, archive raw responses and quarantine malformed offers, without ingesting them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from farelake.functions.times import timestamp_literal
from farelake.operators.archive import build_archive_entries
from farelake.operators.responses import (
    OFFER_KEY,
    deduplicate_responses,
    parse_responses,
    rejected_offers,
)
from farelake.operators.search import match_searches_to_feed, build_search_plan
from farelake.schemas import PLAN_KEY, RESPONSE_KEY
from farelake.sources.scratch import ScratchFolder
from farelake.sources.tables import AppendOnlyTable, collected_at, collected_in_range_of


def fetch_responses(plan: DataFrame, feed: DataFrame, now: datetime) -> DataFrame:
    """Build a response from the feed for each planned search, timestamped ``now``. ``failure`` is always null."""
    fetch_time = timestamp_literal(now)
    return match_searches_to_feed(plan, feed).withColumns(
        {
            "collected_at": fetch_time,
            "fetched_at": fetch_time,
            "failure": lit(None).cast("string"),
        }
    )


def fetch_and_archive(
    watchlists: DataFrame, feed: DataFrame, archive: AppendOnlyTable, now: datetime
) -> DataFrame:
    """Run every watchlist search, archive the responses that contain offers, and return the new entries.

    Idempotent for a given ``now``.
    """
    with ScratchFolder(archive.spark) as scratch:
        entries = build_archive_entries(
            fetch_responses(scratch.table(build_search_plan(watchlists)), feed, now)
        )
        return archive.append_missing(entries, PLAN_KEY, collected_at(now))


def archive_responses(responses: DataFrame, archive: AppendOnlyTable) -> DataFrame:
    """Archive every response that contains offers, regardless of run status, and return the new entries."""
    entries = build_archive_entries(parse_responses(deduplicate_responses(responses)))
    return archive.append_missing(
        entries, RESPONSE_KEY, collected_in_range_of(responses)
    )


def quarantine_offers(responses: DataFrame, quarantine: AppendOnlyTable) -> DataFrame:
    """Quarantine each malformed offer with its raw JSON and reject reason, and return the new rows."""
    return quarantine.append_missing(
        rejected_offers(responses), OFFER_KEY, collected_in_range_of(responses)
    )
