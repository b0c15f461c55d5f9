"""Maintenance jobs for compaction, repair, cold storage and derived tables. None modifies or deletes a stored file."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from farelake.history import FareHistory
from farelake.operators.fares import CHEAPEST_SCHEMA, cheapest_by_route, merge_cheapest
from farelake.operators.repairs import (
    SNAPSHOT_VALUE_COLUMNS,
    deduplicate_snapshots,
    build_merge_report,
    remap_to_survivors,
    find_duplicate_searches,
)
from farelake.operators.sketches import build_weekly_flight_sketches
from farelake.parallel import run_in_parallel
from farelake.schemas import DATE_PARTITION_COLUMN
from farelake.sources.published import VersionedOutput
from farelake.sources.scratch import materialize
from farelake.sources.store import FareStore
from farelake.sources.tables import repartition_by_day

COMPACTION_ROWS_PER_TASK = 400_000


def upsert_cheapest_fares(
    new_history: FareHistory, output: VersionedOutput
) -> DataFrame:
    """Merge the snapshots in ``new_history`` into the published ``cheapest_by_route`` table, and return it.

    The merge is incremental and idempotent: older history isn't read, and merging the same snapshots again has no effect.
    """
    cheapest_fares = cheapest_by_route(new_history)
    if current_version := output.current():
        cheapest_fares = merge_cheapest(
            current_version.read("cheapest_by_route", CHEAPEST_SCHEMA), cheapest_fares
        )
    with output.new_version() as version:
        return version.write("cheapest_by_route", cheapest_fares)


def compact_snapshots(
    snapshots: DataFrame,
    output: VersionedOutput,
    rows_per_task: int = COMPACTION_ROWS_PER_TASK,
) -> DataFrame:
    """Publish and return ``fare_snapshots``, deduplicated to one row per offer and collection, and partitioned by day.

    A single shuffle both co-locates duplicates and sets the file layout. Each range partition holds at most about
    ``rows_per_task`` rows, so a longer history needs more tasks rather than more memory per task.
    """
    num_partitions = max(
        snapshots.sparkSession.sparkContext.defaultParallelism,
        snapshots.count() // rows_per_task + 1,
    )
    derived_columns = {
        DATE_PARTITION_COLUMN: to_date("collected_at"),
        "offer_hash": F.hash(*SNAPSHOT_VALUE_COLUMNS),
    }
    partitioned = repartition_by_day(
        snapshots.withColumns(derived_columns),
        ["search_id"],
        "offer_hash",
        num_partitions,
    )
    compacted = (
        deduplicate_snapshots(partitioned, list(derived_columns))
        .drop("offer_hash")
        .sortWithinPartitions(DATE_PARTITION_COLUMN, "search_id")
    )
    with output.new_version() as version:
        return version.write(
            "fare_snapshots", compacted, partition_by=[DATE_PARTITION_COLUMN]
        )


def merge_search_configs(store: FareStore, target_store: FareStore) -> DataFrame:
    """Copy ``store`` to ``target_store``, merging each group of duplicate searches into the one with the lowest id.

    Returns a report of what was merged into each surviving search. The job is idempotent.
    """
    configs = store.search_configs.read()
    snapshots = store.fare_snapshots.read()
    duplicates = materialize(find_duplicate_searches(configs))
    survivors = configs.join(duplicates, "search_id", "left_anti")
    remapped_live = remap_to_survivors(snapshots, duplicates)
    remapped_cold = remap_to_survivors(store.cold_snapshots.read(), duplicates)
    run_in_parallel(
        store.spark,
        lambda: target_store.cold_snapshots.append_missing(
            remapped_cold, ["snapshot_id"], many_days=True
        ),
        lambda: target_store.search_configs.append_missing(survivors, ["search_id"]),
        lambda: target_store.fare_snapshots.append_missing(
            remapped_live, ["snapshot_id"], many_days=True
        ),
        lambda: target_store.routes.append_missing(store.routes.read(), ["route_id"]),
        lambda: target_store.ingest_runs.append_missing(
            store.ingest_runs.read(), ["run_id"]
        ),
        lambda: target_store.watchlist_runs.append_missing(
            store.watchlist_runs.read(), ["run_id"]
        ),
    )
    return build_merge_report(
        target_store.search_configs.read(),
        duplicates,
        snapshots,
        target_store.fare_snapshots.read(),
    )


def move_departed_to_cold_storage(store: FareStore, cutoff: date) -> None:
    """Move the snapshots of searches that depart before ``cutoff`` from the live history to ``cold_snapshots``.

    Snapshots are copied before they are removed from the live history, so an interrupted job is safe to rerun.
    """
    departed_searches = materialize(
        store.search_configs.read()
        .where(col("departure_date") < cutoff)
        .select("search_id")
    )
    live_snapshots = store.fare_snapshots.read()
    departed_snapshots = live_snapshots.join(
        departed_searches, "search_id", "left_semi"
    )
    if not departed_snapshots.isEmpty():
        store.cold_snapshots.append_missing(
            departed_snapshots, ["snapshot_id"], many_days=True
        )
        store.fare_snapshots.keep_only(
            live_snapshots.join(departed_searches, "search_id", "left_anti")
        )


def publish_flight_sketches(history: FareHistory, output: VersionedOutput) -> DataFrame:
    """Publish and return the ``weekly_flights`` sketches, which support counting flights over any range of weeks."""
    with output.new_version() as version:
        return version.write("weekly_flights", build_weekly_flight_sketches(history))
