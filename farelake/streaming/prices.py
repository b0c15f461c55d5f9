"""Price tables and alerts that are updated from a stream of snapshots."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    pmod,
    stack,
    struct,
    to_date,
    trunc,
    unix_date,
    xxhash64,
)

from farelake.functions.times import timestamp_literal, utc_now
from farelake.jobs.alerts import publish_alerts
from farelake.operators.alerts import ALERT_COLUMNS, ALERT_KEY, CHANNEL_TEMPLATES
from farelake.operators.fares import (
    FARE_GROUP_KEY,
    LATEST_FARE_COLUMNS,
    cheapest_by_route,
    merge_cheapest,
)
from farelake.operators.movements import get_latest_price_moves
from farelake.operators.trends import (
    POINT_KEY,
    merge_totals,
    compute_minute_totals,
    to_trend_points,
)
from farelake.sources.inputs import InputTables
from farelake.sources.published import Version
from farelake.sources.store import FareStore
from farelake.streaming.live_table import LiveTable, PartitionedLiveTable

_PRICE_COLUMNS = ("search_id", "collected_at", "price_total")
_NUM_MOVE_BUCKETS = 32


class LivePriceTrend(PartitionedLiveTable):
    """Per-minute price trend by route and departure date, stored as partial aggregates partitioned by day.

    Searches and routes are reloaded from ``source`` for each micro-batch.
    """

    columns = _PRICE_COLUMNS

    def __init__(self, source: FareStore | InputTables, location: str):
        super().__init__(source.spark, location)
        self.source = source

    def part(self) -> Column:
        return unix_date(to_date("snapshot_time"))

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return compute_minute_totals(self.source.history_of(batch_df))

    def combine(self, df: DataFrame) -> DataFrame:
        return merge_totals(df, POINT_KEY)

    def read(self) -> DataFrame:
        return to_trend_points(self.state())


class LiveLatestFares(LiveTable):
    """The fares from the latest collection seen so far, which may span several micro-batches."""

    def __init__(self, source: FareStore | InputTables, location: str):
        super().__init__(source.spark, location)
        self.source = source

    def is_affected(self, batch_df: DataFrame, previous: Version) -> bool:
        latest_row = previous.read("latest").select("collected_at").first()
        return (
            latest_row is None
            or not batch_df.where(
                col("collected_at") >= timestamp_literal(latest_row[0])
            ).isEmpty()
        )

    def merge(
        self, batch_df: DataFrame, previous: Version | None, version: Version
    ) -> None:
        # Keep unmatched snapshots too, since they also determine which collection is the latest.
        batch_history = self.source.history_of(batch_df)
        fares_df = batch_history.with_search(batch_df.drop("currency"), "left").select(
            "snapshot_id", *LATEST_FARE_COLUMNS
        )
        times_df = batch_df.select("collected_at")
        if previous:
            existing_df = previous.read("latest", fares_df.schema)
            fares_df = fares_df.unionByName(existing_df)
            times_df = times_df.union(existing_df.select("collected_at"))
        version.write(
            "latest",
            fares_df.where(
                col("collected_at") == times_df.agg(F.max("collected_at")).scalar()
            ),
        )

    def read(self) -> DataFrame:
        return self.output.read("latest").where(col("origin_iata").isNotNull())


class LivePriceMoves(PartitionedLiveTable):
    """The current lowest price and latest price change for each search, bucketed by a hash of ``search_id``.

    Only the lowest prices of the two latest collections are stored, since older ones can never affect the result.
    """

    columns = _PRICE_COLUMNS

    def part(self) -> Column:
        return pmod(xxhash64("search_id"), lit(_NUM_MOVE_BUCKETS))

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return get_latest_price_moves(batch_df)

    def combine(self, df: DataFrame) -> DataFrame:
        unpivoted_prices = stack(
            lit(2), "current_at", "current_price", "previous_at", "previous_price"
        )
        return get_latest_price_moves(
            df.select("search_id", unpivoted_prices).toDF(*_PRICE_COLUMNS)
        )

    def read(self) -> DataFrame:
        return self.state()


class LiveFareAlerts(PartitionedLiveTable):
    """All-time lowest fares, with alerts published to the store's outbox for the groups in each micro-batch.

    Routes without a threshold are tracked too, so a threshold added later applies to their full history. State is
    partitioned by departure week, so partitions for past departures are never rewritten.
    """

    columns = _PRICE_COLUMNS

    def __init__(
        self,
        store: FareStore,
        thresholds: DataFrame,
        location: str,
        channels: Mapping[str, str] = CHANNEL_TEMPLATES,
        clock: Callable[[], datetime] = utc_now,
    ):
        super().__init__(store.spark, location)
        self.store = store
        self.thresholds = thresholds
        self.channels = channels
        self.clock = clock
        self._check_prefix = f"{self.output.folder.uri()}#"

    def part(self) -> Column:
        return unix_date(trunc("departure_date", "week"))

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return cheapest_by_route(self.store.history_of(batch_df))

    def combine(self, df: DataFrame) -> DataFrame:
        return merge_cheapest(df)

    def follow_up(
        self,
        updates_df: DataFrame,
        merged_df: DataFrame,
        previous: Version | None,
        version: Version,
    ) -> None:
        affected_df = merged_df.join(updates_df, list(FARE_GROUP_KEY), "left_semi")
        # Alerts are published before the version is committed. A replay reruns the check with the same ID.
        check_id = f"{self._check_prefix}{version.number:012d}"
        publish_alerts(
            affected_df,
            self.thresholds,
            self.store.outbox,
            self.clock(),
            self.channels,
            check_id,
        )

    def read(self) -> DataFrame:
        """Return the latest alert that this stream published for each group."""
        alerts_df = self.store.outbox.read().where(
            col("check_id").startswith(self._check_prefix)
        )
        latest_alert = max_by(struct(*ALERT_COLUMNS, "last_checked"), "check_id").alias(
            "last"
        )
        return alerts_df.groupBy(*ALERT_KEY).agg(latest_alert).select("last.*")
