"""Data quality checks for the store: constraint validation, profiling and audit log reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    length,
    lit,
    stack,
    to_date,
    when,
)

from farelake.functions.times import seconds_between
from farelake.history import FareHistory
from farelake.operators.skew import compute_exact_medians
from farelake.schemas import (
    MAX_LENGTHS,
    REQUEST_KEY,
    ROUTE_KEY,
    ROUTES,
    SEARCH_CONFIGS,
    SEARCH_SETTING_COLUMNS,
    STORE_TABLES,
)

# Store constraints. In addition, each table's first column is its primary key.
NOT_NULL_COLUMNS = {
    "routes": ROUTES.names,
    "search_configs": SEARCH_CONFIGS.names,
    "fare_snapshots": ["snapshot_id", "search_id", "collected_at"],
    "ingest_runs": ["run_id", "started_at", "status"],
}
UNIQUE_KEYS = {"routes": ROUTE_KEY}
FOREIGN_KEYS = {
    "search_configs": ("route_id", "routes"),
    "fare_snapshots": ("search_id", "search_configs"),
}

RUN_STATUSES = ("success", "no_data", "error")


def constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that violate each store constraint, since plain files don't enforce constraints.

    Every ``not_null``, ``length``, ``primary_key``, ``unique`` and ``foreign_key`` constraint gets a row, even
    with zero violations. A column that is missing or not of its declared type adds a ``type`` row.
    """
    typed_tables = {
        table_name: _cast_to_schema(table_name, tables[table_name])
        for table_name in STORE_TABLES
    }
    reports = []
    for table_name, df in typed_tables.items():
        row_rules = {
            ("not_null", column): isnull(column)
            for column in NOT_NULL_COLUMNS[table_name]
        }
        row_rules |= {
            ("length", c): length(c) > MAX_LENGTHS[c]
            for c in df.columns
            if c in MAX_LENGTHS
        }
        row_rules |= {
            ("type", column): lit(True)
            for column in find_schema_mismatches(table_name, tables[table_name])
        }
        reports.append(
            _report_violations(
                table_name,
                df,
                {rule: count_if(condition) for rule, condition in row_rules.items()},
            )
        )

        reports.append(
            _report_duplicate_keys(table_name, df, "primary_key", df.columns[:1])
        )
        if table_name in UNIQUE_KEYS:
            reports.append(
                _report_duplicate_keys(
                    table_name, df, "unique", UNIQUE_KEYS[table_name]
                )
            )
        if table_name in FOREIGN_KEYS:
            column, parent_table = FOREIGN_KEYS[table_name]
            orphan_keys = _count_by_key(df, [column]).join(
                typed_tables[parent_table], column, "left_anti"
            )
            reports.append(
                _report_violations(
                    table_name, orphan_keys, {("foreign_key", column): F.sum("count")}
                )
            )
    return reduce(DataFrame.unionByName, reports).fillna({"violations": 0})


def find_schema_mismatches(table_name: str, df: DataFrame) -> list[str]:
    """Return the declared columns of ``table_name`` that are missing from ``df`` or have a different type."""
    actual_types = {field.name: field.dataType for field in df.schema}
    return [
        field.name
        for field in STORE_TABLES[table_name]
        if actual_types.get(field.name) != field.dataType
    ]


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, id range and null cell count of each store table."""
    profiles = []
    for table_name, schema in STORE_TABLES.items():
        non_null_cells = F.expr(
            " + ".join(f"count({column})" for column in schema.names)
        )
        profiles.append(
            tables[table_name].agg(
                lit(table_name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.min(schema.names[0]).alias("min_id"),
                F.max(schema.names[0]).alias("max_id"),
                (F.count("*") * len(schema) - non_null_cells).alias("null_cells"),
            )
        )
    return reduce(DataFrame.unionByName, profiles)


def compute_route_totals(history: FareHistory) -> DataFrame:
    """Compute control totals per route, for comparing two stores independently of their surrogate keys."""
    per_search = history.snapshots.groupBy("search_id").agg(
        F.count("*").alias("snapshot_count"),
        F.sum("price_total").alias("price_sum"),
        F.max("collected_at").alias("last_collected"),
    )
    aggregates = {
        "search_count": F.count("*"),
        "snapshot_count": F.sum("snapshot_count"),
        "price_sum": F.sum("price_sum").cast("decimal(22,2)"),
        "last_collected": F.max("last_collected"),
    }
    searches = history.configs.join(per_search, "search_id", "left")
    per_route = searches.groupBy("route_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    routes = history.routes.join(per_route, "route_id", "left")
    return routes.fillna({"search_count": 0, "snapshot_count": 0}).select(
        *ROUTE_KEY, *aggregates
    )


def compute_tier_totals(**tiers: DataFrame) -> DataFrame:
    """Compute the snapshot count, time range, and lowest and total price per search and tier."""
    labelled_dfs = (df.withColumn("tier", lit(tier)) for tier, df in tiers.items())
    return (
        reduce(DataFrame.unionByName, labelled_dfs)
        .groupBy("search_id", "tier")
        .agg(
            F.count("*").alias("snapshot_count"),
            F.min("collected_at").alias("first_collected"),
            F.max("collected_at").alias("last_collected"),
            F.min("price_total").alias("lowest_price"),
            F.sum("price_total").alias("price_sum"),
        )
    )


def summarize_loaded_searches(
    entries: DataFrame, existing: FareHistory, added: FareHistory
) -> DataFrame:
    """Summarize the snapshots ``added`` for each search in the archive ``entries``, flagging new routes and searches."""
    search_key = [*ROUTE_KEY, *SEARCH_SETTING_COLUMNS]
    totals = added.snapshots.groupBy("search_id").agg(
        F.count("*").alias("snapshots_added"),
        F.min("price_total").alias("lowest_price"),
        F.sum("price_total").alias("price_sum"),
        F.max("collected_at").alias("collected_at"),
    )
    existing_routes = existing.routes.select(
        *ROUTE_KEY, lit(False).alias("new_route")
    ).distinct()
    existing_searches = existing.configs.join(existing.routes, "route_id").select(
        *search_key, lit(False).alias("new_search")
    )
    return (
        entries.groupBy(*REQUEST_KEY)
        .count()
        .toDF(*search_key, "entries")
        .join(
            added.with_search(totals).select(*search_key, *totals.columns[1:]),
            search_key,
            "left",
        )
        .join(existing_routes, list(ROUTE_KEY), "left")
        .join(existing_searches.distinct(), search_key, "left")
        .fillna({"snapshots_added": 0, "new_route": True, "new_search": True})
    )


def compute_run_totals(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the audit row of each run the store ingested itself, with totals recomputed from its stored snapshots."""
    snapshots_by_run = snapshots.where(col("run_id").isNotNull()).groupBy("run_id")
    totals = snapshots_by_run.agg(
        F.count("*").alias("rows_written"), F.sum("price_total").alias("price_sum")
    )
    return (
        runs.where(col("rows_written").isNotNull())
        .drop("rows_written")
        .join(totals, "run_id", "left")
        .fillna({"rows_written": 0})
        .select(
            "run_id",
            "started_at",
            "status",
            "rows_inserted",
            "rows_written",
            "price_sum",
            "error_message",
        )
    )


def run_health(runs: DataFrame) -> DataFrame:
    """Return daily status counts, inserted rows and durations of ingest runs. Unfinished runs have no duration."""
    runs = runs.withColumn("run_date", to_date("started_at"))
    counts = runs.groupBy("run_date").agg(
        F.count("*").alias("runs"),
        *(
            count_if(col("status") == status).alias(f"{status}_runs")
            for status in RUN_STATUSES
        ),
        coalesce(F.sum("rows_inserted"), lit(0)).alias("rows_inserted"),
    )
    started_at = col("started_at")
    finished_at = col("finished_at")
    duration_stats = compute_exact_medians(
        runs.where(finished_at >= started_at),
        ["run_date"],
        seconds_between(started_at, finished_at),
    )
    durations = duration_stats.select(
        "run_date",
        col("median").cast("double").alias("median_seconds"),
        col("highest").cast("double").alias("max_seconds"),
    )
    return counts.join(durations, "run_date", "left")


def reconcile_runs(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Reconcile audit log row counts against stored snapshot counts for each collection time.

    The ``verdict`` is ``no_run``, ``ok``, ``partial_runs`` where failed runs explain the extra stored rows, or
    ``mismatch``.
    """
    logged_counts = runs.groupBy(col("started_at").alias("collected_at")).agg(
        F.count("*").alias("runs"),
        count_if(col("status") == "error").alias("error_runs"),
        F.sum("rows_inserted").alias("logged_rows"),
    )
    stored_counts = snapshots.groupBy("collected_at").agg(
        F.count("*").alias("stored_rows")
    )
    verdict = (
        when(col("runs") == 0, "no_run")
        .when(col("stored_rows") == col("logged_rows"), "ok")
        .when(
            (col("stored_rows") > col("logged_rows")) & (col("error_runs") > 0),
            "partial_runs",
        )
        .otherwise("mismatch")
    )
    return (
        logged_counts.join(stored_counts, "collected_at", "full")
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def _cast_to_schema(table_name: str, df: DataFrame) -> DataFrame:
    schema = STORE_TABLES[table_name]
    casts = {
        column: (col(column) if column in df.columns else lit(None)).try_cast(
            schema[column].dataType
        )
        for column in find_schema_mismatches(table_name, df)
    }
    return df.withColumns(casts).select(*schema.names)


def _count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(keys)).groupBy(*keys).count()


def _report_duplicate_keys(
    table_name: str, df: DataFrame, rule: str, keys: Sequence[str]
) -> DataFrame:
    duplicate_keys = _count_by_key(df, keys).where(col("count") > 1)
    return _report_violations(
        table_name, duplicate_keys, {(rule, ",".join(keys)): F.sum("count")}
    )


def _report_violations(
    table_name: str, df: DataFrame, counts: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Aggregate ``df`` in a single pass, returning one row per (rule, column) pair in ``counts``."""
    stack_args = [
        arg
        for (rule, column), count in counts.items()
        for arg in (lit(rule), lit(column), count)
    ]
    unpivoted = stack(lit(len(counts)), *stack_args).alias(
        "rule", "column_name", "violations"
    )
    return df.agg(lit(table_name).alias("table_name"), unpivoted)
