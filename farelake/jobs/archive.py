"""Jobs that reprocess the raw archive or backfill the price history from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from farelake.functions.times import timestamp_literal
from farelake.jobs.loading import BatchLoad
from farelake.operators.archive import (
    explode_archived_offers,
    with_file_metadata,
    reprocess_files,
)
from farelake.operators.offers import is_valid, parse_offers, rejected_offer_json
from farelake.operators.search import DEFAULT_SETTINGS
from farelake.operators.trends import SERIES_KEY
from farelake.parallel import run_in_parallel
from farelake.schemas import REQUEST_KEY, ROUTE_KEY
from farelake.sources.published import VersionedOutput
from farelake.sources.scratch import ScratchFolder, materialize
from farelake.sources.store import FareStore
from farelake.sources.tables import collected_in_range_of

FILE_OFFER_KEY = ("file_name", "offer_pos")


def reprocess_archive(
    files: DataFrame, output: VersionedOutput, now: datetime
) -> DataFrame:
    """Renormalize every archive file, publish the result as ``offers``, and return it.

    The table is partitioned by ``outcome``, so valid offers, rejected offers and unreadable
    files can be read separately.
    """
    with output.new_version() as version:
        return version.write(
            "offers",
            reprocess_files(files, timestamp_literal(now)),
            partition_by=["outcome"],
        )


def backfill_archive(files: DataFrame, store: FareStore) -> DataFrame:
    """Load archive files into the store, using the fetch times in their file names.

    File names don't include search settings, so each file is assigned to a search with the defaults. Unusable
    files are quarantined with a reason, and reloading a file is idempotent. Returns a summary of what was
    added per route and departure date.

    Files already in the store's raw archive are skipped; ``ingest_fetched_entries`` loads those with their actual settings.
    """
    reject_reason = (
        when(col("fetched_at").isNull(), "name")
        .when(col("offer_count").isNull(), "content")
        .when(col("offer_count") == 0, "empty")
    )
    settings = {name: lit(value) for name, value in DEFAULT_SETTINGS.items()}
    with ScratchFolder(store.spark) as scratch:
        checked_files = with_file_metadata(
            store.raw_archive.missing(files, ["file_name"])
        ).withColumn("problem", reject_reason)
        staged_files, loader = run_in_parallel(
            store.spark, lambda: scratch.table(checked_files), lambda: BatchLoad(store)
        )
        invalid_files = staged_files.where(col("problem").isNotNull())
        valid_files = staged_files.where(col("problem").isNull())
        valid_files = valid_files.withColumns(
            {**settings, "collected_at": col("fetched_at")}
        )
        date_filter = collected_in_range_of(valid_files)

        def parse_and_quarantine() -> DataFrame:
            parsed = parse_offers(explode_archived_offers(valid_files)).withColumn(
                "offer", rejected_offer_json()
            )
            columns = [
                *FILE_OFFER_KEY,
                *REQUEST_KEY,
                "collected_at",
                "fare",
                "reject_reason",
                "offer",
            ]
            staged = scratch.table(parsed.select(*columns))
            rejected = staged.where(~is_valid())
            store.rejected_offers.append_missing(
                rejected, FILE_OFFER_KEY, date_filter, many_days=True
            )
            return staged

        offers, (routes, configs), _ = run_in_parallel(
            store.spark,
            parse_and_quarantine,
            lambda: loader.upsert_routes_and_searches(valid_files),
            lambda: store.unusable_files.append_missing(invalid_files, ["file_name"]),
        )
        snapshots = loader.append_snapshots(offers, FILE_OFFER_KEY, date_filter)
        return materialize(
            _build_backfill_report(store, valid_files, routes, configs, snapshots)
        )


def _build_backfill_report(
    store: FareStore,
    files: DataFrame,
    routes: DataFrame,
    configs: DataFrame,
    snapshots: DataFrame,
) -> DataFrame:
    """Summarize the added routes, searches and snapshots per route and departure date in ``files``."""
    history = store.history()
    file_counts = (
        files.groupBy("origin", "destination", "departure_date")
        .count()
        .toDF(*SERIES_KEY, "files")
    )
    search_stats = snapshots.groupBy("search_id").agg(
        count("*").alias("snapshots_added"),
        F.min("price_total").alias("lowest_price"),
        F.min("collected_at").alias("first_collected"),
        F.max("collected_at").alias("last_collected"),
    )
    snapshot_stats = history.with_search(search_stats).select(
        *SERIES_KEY, *search_stats.columns[1:]
    )
    new_routes = routes.select(*ROUTE_KEY, lit(True).alias("new_route"))
    new_searches = configs.join(history.routes, "route_id").select(
        *SERIES_KEY, lit(True).alias("new_search")
    )
    return (
        file_counts.join(snapshot_stats, list(SERIES_KEY), "left")
        .join(new_routes, list(ROUTE_KEY), "left")
        .join(new_searches, list(SERIES_KEY), "left")
        .fillna({"snapshots_added": 0, "new_route": False, "new_search": False})
    )
