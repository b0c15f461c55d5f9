"""Ingest landed responses into a store seeded with the input tables, end to end or step by step."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from farelake.jobs.cycle import ingest_fetched_entries
from farelake.jobs.fetch import fetch_and_archive
from farelake.jobs.ingest import (
    ingest,
    pending_batch,
    get_pending_requests,
    preview_ingest,
    build_retry_plan,
)
from farelake.jobs.loading import BatchLoad
from farelake.operators.quality import summarize_loaded_searches, compute_route_totals
from farelake.plans.common import (
    RESPONSES_CTE,
    DEFAULT_CLOCK,
    FARES_CTE,
    FEED_MATCHES_CTE,
    OFFERS_CTE,
    create_scratch_store,
)
from farelake.schemas import OFFER_DETAIL_COLUMNS, ROUTE_KEY, SEARCH_SETTING_COLUMNS
from farelake.sources.inputs import InputTables
from farelake.sources.store import LAYOUTS, FareStore
from farelake.sources.tables import AppendOnlyTable, collected_at

NEW_RUNS_CTE = f"""{RESPONSES_CTE}, {OFFERS_CTE},
new_runs AS (
    SELECT run_id, min(collected_at) AS started_at, min(plan_pos) FILTER (failure IS NOT NULL) AS failed_pos,
           arg_min(failure, plan_pos) AS error_message
    FROM answers ANTI JOIN ingest_runs USING (run_id) GROUP BY ALL
),
stored AS (
    SELECT run_id, plan_pos, origin AS origin_iata, destination AS destination_iata, departure_date, adults,
           cabin, currency, non_stop
    FROM answers JOIN new_runs USING (run_id)
    WHERE len(elements) > 0 AND (failed_pos IS NULL OR plan_pos < failed_pos)
),
added AS (SELECT * FROM valid_offers SEMI JOIN stored USING (run_id, plan_pos)),
added_routes AS (
    SELECT origin_iata, destination_iata FROM stored EXCEPT SELECT origin_iata, destination_iata FROM routes
),
old_searches AS (
    SELECT search_id, origin_iata, destination_iata, departure_date, adults, cabin, currency, non_stop
    FROM search_configs LEFT JOIN routes USING (route_id)
),
added_searches AS (
    SELECT * EXCLUDE (run_id, plan_pos) FROM stored EXCEPT SELECT * EXCLUDE (search_id) FROM old_searches
)"""


def ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and return the audit rows of the new runs."""
    tables = InputTables(spark, data_dir)
    runs_df = ingest(
        tables.read("search_responses"), create_scratch_store(spark, tables)
    ).runs
    count_columns = ("rows_inserted", "rows_written", "searches_archived")
    return runs_df.select(
        "run_id", "started_at", "finished_at", "status", *count_columns, "error_message"
    )


# Omits finished_at, which depends on the wall clock.
INGEST_RUN_SQL = f"""
WITH {NEW_RUNS_CTE},
counted AS (
    SELECT *, (SELECT count(*) FROM added WHERE run_id = r.run_id) AS rows_written,
           (SELECT count(*) FROM stored WHERE run_id = r.run_id) AS searches_archived
    FROM new_runs r
)
SELECT run_id, started_at,
       CASE WHEN failed_pos IS NOT NULL THEN 'error' WHEN rows_written = 0 THEN 'no_data'
            ELSE 'success' END AS status,
       if(failed_pos IS NULL, rows_written, 0) AS rows_inserted, rows_written, searches_archived,
       error_message
FROM counted
"""


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the ingest of the landed responses and return the audit rows it would write."""
    tables = InputTables(spark, data_dir)
    return preview_ingest(
        tables.read("search_responses"), create_scratch_store(spark, tables)
    ).runs


RUN_AUDIT_SQL = INGEST_RUN_SQL


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted ingest, rerun it twice and return the totals per route.

    The first attempt stops after writing the snapshots, the second completes the ingest, and the third
    is a no-op.
    """
    tables = InputTables(spark, data_dir)
    responses_df = tables.read("search_responses")
    store = create_scratch_store(spark, tables)
    with pending_batch(responses_df, store) as batch:
        batch.store_offers()
    ingest(responses_df, store)
    ingest(responses_df, store)
    return compute_route_totals(store.history())


INGEST_RESTART_SQL = f"""
WITH {FARES_CTE}, {NEW_RUNS_CTE},
everything AS (
    SELECT origin_iata, destination_iata, 'route' AS kind FROM routes
    UNION ALL BY NAME
    SELECT origin_iata, destination_iata, 'search' AS kind FROM old_searches WHERE origin_iata IS NOT NULL
    UNION ALL BY NAME
    SELECT origin_iata, destination_iata, 'search' AS kind FROM added_searches
    UNION ALL BY NAME
    SELECT origin_iata, destination_iata, 'snapshot' AS kind, price_total, collected_at FROM fares
    UNION ALL BY NAME
    SELECT origin AS origin_iata, destination AS destination_iata, 'snapshot' AS kind, price_total,
           collected_at
    FROM added
)
SELECT origin_iata, destination_iata, count(*) FILTER (kind = 'search') AS search_count,
       count(*) FILTER (kind = 'snapshot') AS snapshot_count, sum(price_total)::DECIMAL(22,2) AS price_sum,
       max(collected_at) AS last_collected
FROM everything GROUP BY ALL
"""


def route_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the routes from pending responses and return all routes with an ``is_new`` flag."""
    tables = InputTables(spark, data_dir)
    store = create_scratch_store(spark, tables)
    requests_df = get_pending_requests(tables.read("search_responses"), store)
    inserted_df = (
        BatchLoad(store)
        .upsert_routes(requests_df)
        .select("route_id", lit(True).alias("is_new"))
    )
    return (
        store.routes.read()
        .join(inserted_df, "route_id", "left")
        .fillna({"is_new": False})
    )


# Omits route_id, a surrogate key whose value is arbitrary for new routes.
ROUTE_UPSERT_SQL = f"""
WITH {NEW_RUNS_CTE}
SELECT origin_iata, destination_iata, is_active, false AS is_new FROM routes
UNION ALL SELECT origin_iata, destination_iata, true, true FROM added_routes
"""


def search_config_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the search configs from pending responses and return all configs joined to their routes.

    ``existing_search_id`` is null for newly inserted rows.
    """
    tables = InputTables(spark, data_dir)
    store = create_scratch_store(spark, tables)
    requests_df = get_pending_requests(tables.read("search_responses"), store)
    _, inserted_df = BatchLoad(store).upsert_routes_and_searches(requests_df)
    inserted_df = inserted_df.select("search_id", lit(True).alias("is_new"))
    searches_df = store.search_configs.read().join(inserted_df, "search_id", "left")
    existing_id = when(isnull("is_new"), col("search_id")).alias("existing_search_id")
    joined_df = searches_df.join(store.routes.read(), "route_id", "left")
    return joined_df.select(
        "search_id", existing_id, *ROUTE_KEY, *SEARCH_SETTING_COLUMNS
    )


# Omits search_id, a surrogate key whose value is arbitrary for new searches.
SEARCH_CONFIG_UPSERT_SQL = f"""
WITH {NEW_RUNS_CTE}
SELECT search_id AS existing_search_id, * EXCLUDE (search_id) FROM old_searches
UNION ALL SELECT NULL, * FROM added_searches
"""


def snapshot_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid offers from pending responses and return the new snapshots with their search configs."""
    tables = InputTables(spark, data_dir)
    store = create_scratch_store(spark, tables)
    with pending_batch(tables.read("search_responses"), store) as batch:
        new_snapshots_df = batch.store_offers()
    fares_df = store.history_of(new_snapshots_df).fares()
    return fares_df.select(
        "snapshot_id",
        "run_id",
        *ROUTE_KEY,
        *SEARCH_SETTING_COLUMNS,
        *OFFER_DETAIL_COLUMNS,
        "offer_currency",
        "collected_at",
    )


# Omits snapshot_id, a surrogate key whose value is arbitrary for new snapshots.
SNAPSHOT_APPEND_SQL = f"""
WITH {NEW_RUNS_CTE}
SELECT run_id, origin AS origin_iata, destination AS destination_iata, departure_date, adults, cabin,
       currency, non_stop, carrier_code, validating_airline_code, departure_time, arrival_time, stops,
       duration_minutes, price_total, offer_currency, collected_at
FROM added
"""


class _ReadOnlyTable(AppendOnlyTable):
    def append(self, df: DataFrame, *, many_days: bool = False) -> DataFrame:
        raise PermissionError(f"{self.name} was made read-only for a recovery drill.")


def ingest_attempts(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Run three hourly ingest attempts, injecting a snapshot write failure into the first, and return the log."""
    tables = InputTables(spark, data_dir)
    responses_df = tables.read("search_responses")
    store = create_scratch_store(spark, tables)
    failing_store = FareStore(spark, store.location)
    failing_store.fare_snapshots = _ReadOnlyTable(
        InputTables(spark, store.location), "fare_snapshots", LAYOUTS["fare_snapshots"]
    )
    with suppress(PermissionError):
        ingest(responses_df, failing_store, now)
    for hours in (1, 2):
        ingest(responses_df, store, now + timedelta(hours=hours))
    return store.ingest_attempts.read()


# Omits the error message column.
INGEST_ATTEMPTS_SQL = f"""
WITH audit AS ({INGEST_RUN_SQL})
SELECT run_id, TIMESTAMP '{DEFAULT_CLOCK}' AS attempted_at, 'error' AS status, 0::BIGINT AS rows_written,
       true AS still_pending
FROM audit
UNION ALL SELECT run_id, TIMESTAMP '{DEFAULT_CLOCK}' + INTERVAL 1 HOUR, status, rows_written, false FROM audit
"""


def search_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests to retry: those that failed or were skipped in a run and have not succeeded since."""
    tables = InputTables(spark, data_dir)
    return build_retry_plan(
        tables.read("search_responses"), create_scratch_store(spark, tables)
    )


SEARCH_RETRY_PLAN_SQL = f"""
WITH {RESPONSES_CTE},
judged AS (
    SELECT *, count(failure) OVER (PARTITION BY run_id ORDER BY plan_pos) > 0 AS lost
    FROM answers ANTI JOIN ingest_runs USING (run_id)
),
outstanding AS (
    FROM judged QUALIFY bool_and(lost) OVER (
        PARTITION BY origin, destination, departure_date, adults, cabin, currency, non_stop, max_offers
        ORDER BY collected_at DESC)
)
SELECT origin, destination, departure_date, adults, cabin, currency, non_stop, max_offers,
       count(*) AS lost_searches, count(failure) AS failed_searches, min(collected_at) AS lost_since,
       last(failure ORDER BY fetched_at, run_id, plan_pos) FILTER (failure IS NOT NULL) AS last_error
FROM outstanding GROUP BY ALL
"""


def archive_to_store(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Fetch and archive offers, load them into the fare history and return a load summary per search.

    The load runs twice. It is idempotent, so the second run is a no-op.
    """
    tables = InputTables(spark, data_dir)
    store = create_scratch_store(spark, tables)
    entries_df = fetch_and_archive(
        tables.read("watchlists"), tables.read("offer_feed"), store.raw_archive, now
    )
    ingest_fetched_entries(entries_df, store)
    ingest_fetched_entries(entries_df, store)
    new_snapshots_df = store.fare_snapshots.read().where(
        collected_at(now) & (col("run_id") < 0)
    )
    return summarize_loaded_searches(
        entries_df, tables.history(), store.history_of(new_snapshots_df)
    )


ARCHIVE_TO_STORE_SQL = f"""
WITH {FEED_MATCHES_CTE},
answers AS (
    SELECT * EXCLUDE (feed_pos, offer, offer_pos), NULL AS document,
           list(if(json_valid(offer), offer, 'null')::JSON ORDER BY feed_pos) AS elements
    FROM found GROUP BY ALL
),
{OFFERS_CTE},
loaded AS (
    SELECT origin, destination, departure_date, adults, cabin, currency, non_stop,
           count(*) FILTER (offer_pos = 0) AS entries, count(*) - count(reject_reason) AS snapshots_added,
           min(price_total) FILTER (reject_reason IS NULL) AS lowest_price,
           (sum(price_total) FILTER (reject_reason IS NULL))::DECIMAL(22,2) AS price_sum
    FROM offers GROUP BY ALL
),
old_routes AS (SELECT DISTINCT origin_iata AS origin, destination_iata AS destination, 1 AS old_route FROM routes),
old_searches AS (
    SELECT DISTINCT origin_iata AS origin, destination_iata AS destination, departure_date, adults, cabin, currency,
           non_stop, 1 AS old_search
    FROM search_configs JOIN routes USING (route_id)
)
SELECT origin AS origin_iata, destination AS destination_iata, * EXCLUDE (origin, destination, old_route, old_search),
       if(snapshots_added > 0, TIMESTAMP '{DEFAULT_CLOCK}', NULL) AS collected_at,
       old_route IS NULL AS new_route, old_search IS NULL AS new_search
FROM loaded NATURAL LEFT JOIN old_routes NATURAL LEFT JOIN old_searches
"""
