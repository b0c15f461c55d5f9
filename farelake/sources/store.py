"""The fare store: price history, the ingest audit log, and supporting tables for ingestion and alerts."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.types import StructType

from farelake import schemas
from farelake.history import FareHistory
from farelake.schemas import BIGINT, BOOLEAN, DATE, INT, PRICE, TEXT, TIME, columns
from farelake.sources.files import Folder
from farelake.sources.inputs import BASE_METADATA_FILE, InputTables
from farelake.sources.tables import AppendOnlyTable, TableLayout

_OFFER_LINEAGE_SCHEMA = columns(
    run_id=BIGINT, plan_pos=BIGINT, file_name=TEXT, offer_pos=INT
)
_SNAPSHOTS_LAYOUT = TableLayout(
    schemas.FARE_SNAPSHOTS,
    extra=_OFFER_LINEAGE_SCHEMA,
    daily=True,
    sort_by=("search_id",),
)

LAYOUTS = {
    "routes": TableLayout(schemas.ROUTES),
    "search_configs": TableLayout(
        schemas.SEARCH_CONFIGS, sort_by=("route_id", "departure_date")
    ),
    "fare_snapshots": _SNAPSHOTS_LAYOUT,
    "cold_snapshots": _SNAPSHOTS_LAYOUT,
    "ingest_runs": TableLayout(
        schemas.INGEST_RUNS,
        extra=columns(rows_written=BIGINT, searches_archived=BIGINT),
    ),
    "ingest_attempts": TableLayout(
        columns(
            run_id=BIGINT,
            attempted_at=TIME,
            status=TEXT,
            rows_written=BIGINT,
            still_pending=BOOLEAN,
            write_error=TEXT,
        )
    ),
    "raw_archive": TableLayout(
        StructType(
            [
                *schemas.SENT_SEARCH,
                *columns(file_name=TEXT, offer_count=INT, content=TEXT),
            ]
        ),
        daily=True,
    ),
    "rejected_offers": TableLayout(
        columns(reject_reason=TEXT, offer=TEXT, collected_at=TIME),
        extra=_OFFER_LINEAGE_SCHEMA,
        daily=True,
    ),
    "unusable_files": TableLayout(columns(file_name=TEXT, problem=TEXT, content=TEXT)),
    "watchlist_runs": TableLayout(
        columns(run_id=BIGINT, watchlist_id=BIGINT, started_at=TIME)
    ),
    "outbox": TableLayout(
        columns(
            check_id=TEXT,
            checked_at=TIME,
            route_key=TEXT,
            departure_date=DATE,
            currency=TEXT,
            channel=TEXT,
            cheapest_price=PRICE,
            threshold=PRICE,
            last_checked=TIME,
            message=TEXT,
        )
    ),
}


class MaxIds(NamedTuple):
    """High-water marks for new IDs. Dangling foreign keys count too, so orphaned rows never match a new row."""

    route_id: int
    search_id: int
    snapshot_id: int


class FareStore:
    """The tables under one root path. Missing tables are read as empty DataFrames with the expected schema."""

    def __init__(self, spark: SparkSession, location: str):
        tables = InputTables(spark, location)

        def open_table(name: str) -> AppendOnlyTable:
            return AppendOnlyTable(tables, name, LAYOUTS[name])

        self.spark = spark
        self.location = str(location)
        self.routes = open_table("routes")
        self.search_configs = open_table("search_configs")
        self.fare_snapshots = open_table("fare_snapshots")
        self.cold_snapshots = open_table("cold_snapshots")
        self.ingest_runs = open_table("ingest_runs")
        self.ingest_attempts = open_table("ingest_attempts")
        self.raw_archive = open_table("raw_archive")
        self.rejected_offers = open_table("rejected_offers")
        self.unusable_files = open_table("unusable_files")
        self.watchlist_runs = open_table("watchlist_runs")
        self.outbox = open_table("outbox")

    @classmethod
    def over(cls, base_tables: InputTables, location: str) -> FareStore:
        """Create a store on top of the existing routes, searches, snapshots and runs in ``base_tables``.

        The store records their path and reads them in place, so a large history does not have to be copied
        before the first ingest.
        """
        if base_tables.suffix != "parquet":
            raise ValueError("Only Parquet tables can be continued in place.")
        folder = Folder(base_tables.spark, location)
        base_uri = Folder(base_tables.spark, base_tables.folder).uri()
        if folder.is_empty():
            folder.write_note(BASE_METADATA_FILE, base_uri)
        elif folder.read_note(BASE_METADATA_FILE) != base_uri:
            raise ValueError(
                f"{location} is in use, so it cannot continue the history in {base_uri}."
            )
        return cls(base_tables.spark, location).create()

    def create(self) -> FareStore:
        """Create any missing core tables so that reports and streams can read from this location."""
        for table in self.core_tables.values():
            table.folder.create()
        return self

    @property
    def core_tables(self) -> dict[str, AppendOnlyTable]:
        """The route, search, snapshot and run tables, keyed by name."""
        return {name: getattr(self, name) for name in schemas.STORE_TABLES}

    def read_core_tables(self) -> dict[str, DataFrame]:
        """Read the current contents of each core table."""
        return {name: table.read() for name, table in self.core_tables.items()}

    def history(self) -> FareHistory:
        """Return the current price history. Later appends are not visible in the returned DataFrames."""
        history = self.history_of(self.fare_snapshots.read())
        return replace(
            history, recent=history.snapshots.where(self.fare_snapshots.is_recent())
        )

    def history_of(self, snapshots: DataFrame) -> FareHistory:
        """Build a history from ``snapshots``, such as a new micro-batch, and the current searches and routes."""
        return FareHistory(snapshots, self.search_configs.read(), self.routes.read())

    def highest_ids(self) -> MaxIds:
        """Return the maximum route, search and snapshot IDs across primary and foreign keys, floored at 0.

        The latest snapshots give a lower bound. Parquet statistics then skip every file with no higher ID.
        """
        history = self.history()
        ids_df = (
            history.routes.select("route_id")
            .unionByName(
                history.configs.select("route_id", "search_id"),
                allowMissingColumns=True,
            )
            .unionByName(
                history.recent.select("search_id", "snapshot_id"),
                allowMissingColumns=True,
            )
        )
        bounds = _compute_max_ids(ids_df, MaxIds(0, 0, 0))
        exceeds_bounds = (col("search_id") > bounds.search_id) | (
            col("snapshot_id") > bounds.snapshot_id
        )
        snapshots_df = history.snapshots.unionByName(self.cold_snapshots.read())
        return _compute_max_ids(
            snapshots_df.where(exceeds_bounds).withColumn("route_id", lit(0)), bounds
        )

    def create_views(self) -> None:
        """Register each core table as a Spark SQL temp view of the same name."""
        for name, df in self.read_core_tables().items():
            df.createOrReplaceTempView(name)


def _compute_max_ids(df: DataFrame, lower_bounds: MaxIds) -> MaxIds:
    max_exprs = [
        greatest(F.max(name), lit(bound))
        for name, bound in lower_bounds._asdict().items()
    ]
    return MaxIds(*df.agg(*max_exprs).first())
