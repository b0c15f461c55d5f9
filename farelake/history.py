"""The price history: fare snapshots with their search configs and routes."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

# Up to this many search ids are pushed down to the snapshot scan as an IN filter; larger sets use a semi join.
MAX_FILTER_IDS = 1000


@dataclass(frozen=True)
class FareHistory:
    """Three tables that join to produce *fares*: snapshots with a matching search config and route.

    The tables are kept separate so that operators can aggregate snapshots per search before joining.
    ``recent`` is an optional subset of the snapshots that is known to include the latest collection.
    """

    snapshots: DataFrame
    configs: DataFrame
    routes: DataFrame
    recent: DataFrame | None = None

    def with_search(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the search config and route columns onto a DataFrame with a ``search_id``.

        Both tables grow with the data, so neither has a broadcast hint: Spark broadcasts each only while it is small.
        """
        return df.join(self.configs, "search_id", how).join(
            self.routes, "route_id", how
        )

    def fares(self) -> DataFrame:
        """Return one row per fare. ``currency`` is the requested currency and ``offer_currency`` the quoted one."""
        return self.with_search(
            self.snapshots.withColumnRenamed("currency", "offer_currency")
        )

    def where(self, condition: Column) -> FareHistory:
        """Filter the history to snapshots that match ``condition``."""
        return replace(self, snapshots=self.snapshots.where(condition), recent=None)

    def with_positive_prices(self) -> FareHistory:
        """Filter out snapshots with null, zero or negative prices."""
        return self.where(col("price_total") > 0)

    def latest_collection(self) -> DataFrame:
        """Return one row with the latest ``collected_at`` of all snapshots, including those with no search or route."""
        return self._newest_rows.agg(F.max("collected_at").alias("latest_collected_at"))

    def latest(self) -> FareHistory:
        """Filter the history to the latest collection. Routes missing from that collection have no latest fares."""
        latest = self._newest_rows.where(
            col("collected_at") == self.latest_collection().scalar()
        )
        return replace(self, snapshots=latest, recent=None)

    def of_trip(
        self, origin: str, destination: str, departure_date: date | str
    ) -> FareHistory:
        """Filter the history to one route and departure date, across all party sizes, cabins and currencies."""
        routes = self.routes.where(is_route(origin, destination))
        configs = self.configs.where(
            col("departure_date") == lit(departure_date).cast("date")
        )
        searches = configs.join(routes, "route_id", "left_semi").select("search_id")
        search_ids = [row.search_id for row in searches.take(MAX_FILTER_IDS + 1)]
        if len(search_ids) <= MAX_FILTER_IDS:
            snapshots = self.snapshots.where(col("search_id").isin(search_ids))
        else:
            snapshots = self.snapshots.join(searches, "search_id", "left_semi")
        return FareHistory(snapshots, configs, routes)

    @property
    def _newest_rows(self) -> DataFrame:
        return self.snapshots if self.recent is None else self.recent


def is_route(origin: str, destination: str) -> Column:
    """Return whether a row matches the route from ``origin`` to ``destination``, in that direction."""
    return (col("origin_iata") == origin) & (col("destination_iata") == destination)
