"""Query plans for store initialization, data quality checks and maintenance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.jobs.loading import initialize_store
from farelake.jobs.maintenance import (
    compact_snapshots,
    merge_search_configs,
    move_departed_to_cold_storage,
)
from farelake.operators import quality
from farelake.plans.common import (
    DEFAULT_CLOCK,
    create_scratch_output,
    create_scratch_store,
)
from farelake.schemas import DATE_PARTITION_COLUMN, MAX_LENGTHS, STORE_TABLES
from farelake.sources.inputs import InputTables


def fare_store_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the history into a new store and return a profile of each stored table.

    Initialization runs twice to exercise idempotency, since every later deployment reruns it.
    """
    history = InputTables(spark, data_dir)
    store = create_scratch_store(spark)
    initialize_store(store, history)
    initialize_store(store, history)
    return quality.profile_tables(store.read_core_tables())


FARE_STORE_SETUP_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, min(#1) AS min_id, max(#1) AS max_id,
           {" + ".join(f"count(*) FILTER ({column} IS NULL)" for column in schema.names)} AS null_cells
    FROM {name}
    """ for name, schema in STORE_TABLES.items())


def fare_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open the history as a store without copying it, and return a profile of each table."""
    return quality.profile_tables(
        create_scratch_store(spark, InputTables(spark, data_dir)).read_core_tables()
    )


FARE_TABLES_SQL = FARE_STORE_SETUP_SQL


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each of the store's constraints."""
    tables = InputTables(spark, data_dir)
    return quality.constraint_violations(
        {name: tables.as_written(name) for name in STORE_TABLES}
    )


_OFFENDING_ROWS = [
    *(
        (table, "not_null", column, f"{column} IS NULL")
        for table, columns in quality.NOT_NULL_COLUMNS.items()
        for column in columns
    ),
    *(
        (table, "length", column, f"length({column}) > {MAX_LENGTHS[column]}")
        for table, schema in STORE_TABLES.items()
        for column in schema.names
        if column in MAX_LENGTHS
    ),
    *(
        (
            table,
            "primary_key",
            key,
            f"{key} IN (SELECT {key} FROM {table} GROUP BY ALL HAVING count(*) > 1)",
        )
        for table, schema in STORE_TABLES.items()
        for key in schema.names[:1]
    ),
    (
        "routes",
        "unique",
        "origin_iata,destination_iata",
        """1 < (SELECT count(*) FROM routes r
                WHERE r.origin_iata = routes.origin_iata AND r.destination_iata = routes.destination_iata)""",
    ),
    (
        "search_configs",
        "foreign_key",
        "route_id",
        "route_id NOT IN (SELECT route_id FROM routes)",
    ),
    (
        "fare_snapshots",
        "foreign_key",
        "search_id",
        "search_id NOT IN (SELECT search_id FROM search_configs)",
    ),
]

CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, count(*) AS violations
    FROM {table} WHERE {condition}
    """ for table, rule, column, condition in _OFFENDING_ROWS)


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingest run statuses and durations per day."""
    return quality.run_health(InputTables(spark, data_dir).read("ingest_runs"))


RUN_HEALTH_SQL = """
SELECT started_at::DATE AS run_date, count(*) AS runs, count(*) FILTER (status = 'success') AS success_runs,
       count(*) FILTER (status = 'no_data') AS no_data_runs, count(*) FILTER (status = 'error') AS error_runs,
       coalesce(sum(rows_inserted), 0)::BIGINT AS rows_inserted,
       median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM (SELECT *, CASE WHEN finished_at >= started_at
                     THEN date_diff('microsecond', started_at, finished_at) / 1e6 END AS seconds
      FROM ingest_runs)
GROUP BY ALL
"""


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile audit log row counts against the stored snapshots for each collection timestamp."""
    tables = InputTables(spark, data_dir)
    return quality.reconcile_runs(
        tables.read("ingest_runs"), tables.read("fare_snapshots")
    )


RUN_RECONCILIATION_SQL = """
SELECT collected_at, count(status) AS runs, count(*) FILTER (status = 'error') AS error_runs,
       coalesce(sum(rows_inserted), 0)::BIGINT AS logged_rows, count(snapshot_id) AS stored_rows,
       CASE WHEN runs = 0 THEN 'no_run' WHEN logged_rows = stored_rows THEN 'ok'
            WHEN stored_rows > logged_rows AND error_runs > 0 THEN 'partial_runs'
            ELSE 'mismatch' END AS verdict
FROM (SELECT started_at AS collected_at, status, rows_inserted FROM ingest_runs
      UNION ALL BY NAME SELECT collected_at, snapshot_id FROM fare_snapshots)
GROUP BY collected_at
"""


def search_config_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate search configs into a new store and return merge counts for each canonical search ID."""
    return merge_search_configs(
        create_scratch_store(spark, InputTables(spark, data_dir)),
        create_scratch_store(spark),
    )


SEARCH_CONFIG_MERGE_SQL = """
WITH sized AS (
    SELECT search_id AS old_id, (SELECT count(*) FROM fare_snapshots WHERE search_id = c.search_id) AS size,
           min(search_id) OVER (PARTITION BY route_id, departure_date, adults, cabin, currency, non_stop)
               AS survivor
    FROM search_configs c
)
SELECT survivor AS search_id, count(*) - 1 AS merged_configs,
       sum(if(old_id = survivor, 0, size))::BIGINT AS moved_snapshots, sum(size)::BIGINT AS snapshot_count
FROM sized GROUP BY survivor
"""


def snapshot_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate offers within each collection, then write and return the compacted snapshots."""
    snapshots = InputTables(spark, data_dir).read("fare_snapshots")
    return compact_snapshots(snapshots, create_scratch_output(spark)).drop(
        DATE_PARTITION_COLUMN
    )


SNAPSHOT_COMPACTION_SQL = """
SELECT min(snapshot_id) AS snapshot_id, * EXCLUDE (snapshot_id), count(*) AS copies
FROM fare_snapshots GROUP BY ALL
"""


def history_retention(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CLOCK.date()
) -> DataFrame:
    """Move snapshots of departed trips to cold storage and return totals per search and storage tier.

    The move runs twice to exercise idempotency.
    """
    store = create_scratch_store(spark, InputTables(spark, data_dir))
    move_departed_to_cold_storage(store, cutoff)
    move_departed_to_cold_storage(store, cutoff)
    return quality.compute_tier_totals(
        live=store.fare_snapshots.read(), cold=store.cold_snapshots.read()
    )


HISTORY_RETENTION_SQL = f"""
SELECT search_id, if(departure_date < DATE '{DEFAULT_CLOCK.date()}', 'cold', 'live') AS tier,
       count(*) AS snapshot_count, min(collected_at) AS first_collected, max(collected_at) AS last_collected,
       min(price_total) AS lowest_price, sum(price_total)::DECIMAL(22,2) AS price_sum
FROM fare_snapshots LEFT JOIN search_configs USING (search_id) GROUP BY ALL
"""
