"""Load rows into the store. Every step is idempotent because it writes only the missing rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_date

from farelake.operators.ingest import (
    build_new_routes,
    build_new_search_configs,
    find_new_searches,
    with_search_ids,
)
from farelake.operators.offers import is_valid
from farelake.operators.skew import with_range_partitioned_ids
from farelake.parallel import run_in_parallel
from farelake.sources.inputs import InputTables
from farelake.sources.scratch import ScratchFolder
from farelake.sources.store import FareStore
from farelake.sources.tables import AppendOnlyTable


def initialize_store(store: FareStore, history: InputTables | None = None) -> None:
    """Create any missing core tables and, if ``history`` is given, copy it into them unchanged."""

    def backfill_table(table: AppendOnlyTable) -> None:
        source_df = history.read(table.name, also=table.layout.extra)
        key_columns = source_df.columns[:1]
        # Compare only the ids, so that rerunning the setup doesn't shuffle full rows.
        if (
            table.folder.is_empty()
            or not table.missing(
                source_df.select(*key_columns).hint("merge"), key_columns
            ).isEmpty()
        ):
            table.append_missing(source_df, key_columns, many_days=True)

    store.create()
    if history is not None:
        run_in_parallel(
            store.spark,
            *(partial(backfill_table, table) for table in store.core_tables.values()),
        )


class BatchLoad:
    """Loads one batch of routes, searches and snapshots, assigning ids above the store's high-water marks."""

    def __init__(self, store: FareStore):
        self.store = store
        # Each step pops its high-water mark, so a stale value can never be reused to assign duplicate ids.
        self._above = store.highest_ids()._asdict()

    def upsert_routes(self, requests: DataFrame) -> DataFrame:
        """Insert the requested routes that aren't in the store yet, and return them."""
        routes = self.store.routes
        return routes.append(
            build_new_routes(requests, routes.read(), self._above.pop("route_id"))
        )

    def upsert_routes_and_searches(
        self, requests: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Insert the requested routes and searches that aren't in the store yet, and return both.

        An existing search can't reference a new route, so new searches are identified in parallel with the route write.
        """
        spark = self.store.spark
        configs = self.store.search_configs
        routes = self.store.routes
        existing_dfs = configs.read(), routes.read()
        with ScratchFolder(spark) as scratch:
            new_routes, new_searches = run_in_parallel(
                spark,
                lambda: self.upsert_routes(requests),
                lambda: scratch.table(find_new_searches(requests, *existing_dfs)),
            )
            return new_routes, configs.append(
                build_new_search_configs(
                    new_searches, routes.read(), self._above.pop("search_id")
                )
            )

    def append_snapshots(
        self, offers: DataFrame, key_columns: Sequence[str], retry_filter: Column
    ) -> DataFrame:
        """Append each valid offer as a snapshot of its originating search, and return the new snapshots.

        ``key_columns`` identify an offer's source. They are stored with each snapshot, so offers written by an
        interrupted attempt can be detected by scanning only the rows that match ``retry_filter``.
        """
        store = self.store
        new_offers = store.fare_snapshots.missing(
            offers.where(is_valid()), key_columns, retry_filter
        )
        new_offers = store.cold_snapshots.missing(new_offers, key_columns, retry_filter)
        offers_with_search_ids = with_search_ids(
            new_offers, store.search_configs.read(), store.routes.read()
        )
        snapshots = offers_with_search_ids.select(
            *key_columns, "search_id", "fare.*", "collected_at"
        )
        range_columns = [to_date("collected_at"), col("search_id")]
        snapshots_with_ids = with_range_partitioned_ids(
            snapshots,
            "snapshot_id",
            range_columns,
            key_columns,
            self._above.pop("snapshot_id"),
        )
        return store.fare_snapshots.append(snapshots_with_ids)
