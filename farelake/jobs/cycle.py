"""Watchlist-driven jobs: a full search, ingest and alert cycle, and ingestion of previously fetched entries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from farelake.functions.times import timestamp_literal
from farelake.jobs.alerts import publish_alerts
from farelake.jobs.fetch import fetch_responses
from farelake.jobs.ingest import IngestBatch, IngestReport
from farelake.operators.alerts import ALERT_KEY, CHANNEL_TEMPLATES, fare_alerts
from farelake.operators.fares import cheapest_by_route, merge_cheapest
from farelake.operators.responses import explode_offers
from farelake.operators.search import build_search_plan
from farelake.operators.skew import with_new_ids
from farelake.parallel import run_in_parallel
from farelake.sources.scratch import ScratchFolder, materialize
from farelake.sources.store import FareStore
from farelake.sources.tables import collected_at, collected_in_range_of

_RUN_KEY = ["watchlist_id", "started_at"]


@dataclass(frozen=True)
class CycleReport:
    """A cycle's run audit rows and all alerts active afterwards. ``is_new`` flags the alerts it triggered."""

    runs: DataFrame
    alerts: DataFrame


def run_cycle(
    watchlists: DataFrame,
    feed: DataFrame,
    thresholds: DataFrame,
    store: FareStore,
    now: datetime,
    channels: Mapping[str, str] = CHANNEL_TEMPLATES,
) -> CycleReport:
    """Run every watchlist once at ``now``, store its offers, and write alerts to the outbox.

    Rerunning with the same ``now`` completes any unfinished work without writing duplicates. The existing history
    is scanned once, in parallel with ingesting the new offers.
    """
    is_current_cycle = collected_at(now) & (col("run_id") < 0)
    previous_lows = cheapest_by_route(
        store.history().where(~is_current_cycle.eqNullSafe(True))
    )
    lows_before, ingest_report = run_in_parallel(
        store.spark,
        lambda: materialize(previous_lows),
        lambda: collect_fares(watchlists, feed, store, now),
    )
    new_snapshots = store.fare_snapshots.read().where(collected_at(now))
    new_lows = cheapest_by_route(store.history_of(new_snapshots))
    lows_after = materialize(merge_cheapest(lows_before, new_lows))

    alerts = publish_alerts(lows_after, thresholds, store.outbox, now, channels).alerts
    existing_alerts = fare_alerts(lows_before, thresholds).select(
        *ALERT_KEY, lit(False).alias("is_new")
    )
    return CycleReport(
        ingest_report.runs,
        alerts.join(existing_alerts, list(ALERT_KEY), "left").fillna({"is_new": True}),
    )


def collect_fares(
    watchlists: DataFrame, feed: DataFrame, store: FareStore, now: datetime
) -> IngestReport:
    """Search and ingest every watchlist that has no completed run for ``now``."""
    if (
        duplicate := watchlists.groupBy("watchlist_id")
        .count()
        .where(col("count") > 1)
        .first()
    ):
        raise ValueError(f"Several watchlists have the id {duplicate.watchlist_id}.")
    requested_runs = watchlists.select(
        "watchlist_id", timestamp_literal(now).alias("started_at")
    )
    with ScratchFolder(store.spark) as scratch:
        runs, plan = run_in_parallel(
            store.spark,
            lambda: _register_pending_runs(requested_runs, store),
            lambda: scratch.table(build_search_plan(watchlists)),
        )
        responses = fetch_responses(plan.join(runs, "watchlist_id"), feed, now)
        return IngestBatch(
            store, scratch, explode_offers(responses), collected_at(now)
        ).commit(runs, now)


def ingest_fetched_entries(
    entries: DataFrame, store: FareStore, now: datetime | None = None
) -> IngestReport:
    """Ingest the entries archived by the fetch stage, using each entry's original search settings and run time.

    A run is identified by its watchlist and start time. Runs already stored by a load, cycle or ingest are skipped.
    Entries that already have a ``run_id`` are left to the job that wrote them.
    """
    entries = entries.withColumn("started_at", col("collected_at"))
    fetched = entries.where(col("run_id").isNull()).drop("run_id")
    ingested = store.raw_archive.read().join(
        store.ingest_runs.read().select("run_id"), "run_id", "left_semi"
    )
    ingested = ingested.select("watchlist_id", col("collected_at").alias("started_at"))
    with ScratchFolder(store.spark) as scratch:
        requested_runs = scratch.table(
            fetched.select(*_RUN_KEY).distinct().join(ingested, _RUN_KEY, "left_anti")
        )
        runs = scratch.table(_register_pending_runs(requested_runs, store))
        if runs.isEmpty():
            return IngestReport(store.ingest_runs.empty())
        responses = fetched.join(runs, _RUN_KEY).withColumn(
            "failure", lit(None).cast("string")
        )
        date_filter = collected_in_range_of(
            runs.withColumnRenamed("started_at", "collected_at")
        )
        return IngestBatch(
            store, scratch, explode_offers(responses), date_filter, archived=True
        ).commit(runs, now)


def _register_pending_runs(requested_runs: DataFrame, store: FareStore) -> DataFrame:
    """Idempotently register a run per ``watchlist_id`` and ``started_at``, and return those without an audit row.

    Landed responses carry their own increasing run ids. The ids assigned here decrease from -1, so they
    never collide with the id of a run that has yet to arrive.
    """
    registry = store.watchlist_runs
    unregistered = registry.missing(requested_runs, _RUN_KEY)
    if not unregistered.isEmpty():
        existing_ids = (
            registry.read()
            .select("run_id")
            .union(store.ingest_runs.read().select("run_id"))
        )
        min_run_id = (
            existing_ids.where(col("run_id") < 0).agg(F.min("run_id")).first()[0] or 0
        )
        new_runs = with_new_ids(unregistered, "run_id", _RUN_KEY, above=-min_run_id)
        registry.append(new_runs.withColumn("run_id", -col("run_id")))
    return store.ingest_runs.missing(
        registry.read().join(requested_runs, _RUN_KEY, "left_semi"),
        ["run_id"],
        col("run_id") < 0,
    )
