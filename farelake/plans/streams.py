"""Query plans that replay stored rows through each streaming job, with restarts, and return its final output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.archive import summarize_file_outcomes
from farelake.operators.quality import compute_run_totals
from farelake.plans.archive import FILES_CTE
from farelake.plans.common import (
    RESPONSES_CTE,
    FARES_CTE,
    OFFERS_CTE,
    create_scratch_store,
)
from farelake.plans.fares import MINUTE_TRENDS_SQL
from farelake.plans.ingest import INGEST_RUN_SQL, NEW_RUNS_CTE
from farelake.plans.movements import LOWS_CTE
from farelake.sources.inputs import InputTables
from farelake.sources.scratch import create_scratch_location
from farelake.streaming import responses
from farelake.streaming.archive import LiveArchiveOffers
from farelake.streaming.prices import (
    LiveFareAlerts,
    LiveLatestFares,
    LivePriceMoves,
    LivePriceTrend,
)
from farelake.streaming.replay import replay_table


def stream_ingest(spark: SparkSession, data_dir: str, deliveries: int = 3) -> DataFrame:
    """Return the audit record of each run added by the ingest stream, with totals of the snapshots written."""
    tables = InputTables(spark, data_dir)
    store = create_scratch_store(spark, tables)
    start_query = partial(
        responses.stream_ingest, store=store, checkpoint=create_scratch_location(spark)
    )
    replay_table(
        tables, "search_responses", start_query, deliveries, keep_together="run_id"
    )
    return compute_run_totals(store.ingest_runs.read(), store.fare_snapshots.read())


STREAM_INGEST_SQL = f"""
WITH {NEW_RUNS_CTE}
SELECT run_id, started_at, status, rows_inserted, rows_written,
       (SELECT sum(price_total) FROM added WHERE run_id = audit.run_id)::DECIMAL(22,2) AS price_sum,
       error_message
FROM ({INGEST_RUN_SQL}) audit
"""


def stream_price_trend(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Return the streaming per-minute price trend for each route and departure date."""
    tables = InputTables(spark, data_dir)
    job = LivePriceTrend(tables, create_scratch_location(spark))
    replay_table(tables, "fare_snapshots", job.start, deliveries, columns=job.columns)
    return job.read()


STREAM_PRICE_TREND_SQL = MINUTE_TRENDS_SQL


def stream_fare_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Return the latest alert emitted by the stream for each route, departure date and currency."""
    tables = InputTables(spark, data_dir)
    job = LiveFareAlerts(
        create_scratch_store(spark, tables),
        tables.read("alert_thresholds"),
        create_scratch_location(spark),
    )
    replay_table(tables, "fare_snapshots", job.start, deliveries, columns=job.columns)
    return job.read()


STREAM_FARE_ALERTS_SQL = f"""
WITH {FARES_CTE}
SELECT route_key, departure_date, currency, cheapest_price, threshold, last_checked
FROM cheapest JOIN alert_thresholds USING (route_key) WHERE cheapest_price < threshold
"""


def stream_latest_fares(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Return the latest-fares table maintained by the stream."""
    tables = InputTables(spark, data_dir)
    job = LiveLatestFares(tables, create_scratch_location(spark))
    replay_table(tables, "fare_snapshots", job.start, deliveries)
    return job.read()


STREAM_LATEST_FARES_SQL = f"""
WITH {FARES_CTE}
SELECT snapshot_id, origin_iata, destination_iata, departure_date, carrier_code, stops, duration_minutes,
       price_total, currency, departure_time, arrival_time, collected_at
FROM latest
"""


def stream_price_moves(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Return each search's current price and latest price movement, as maintained by the stream."""
    job = LivePriceMoves(spark, create_scratch_location(spark))
    replay_table(
        InputTables(spark, data_dir),
        "fare_snapshots",
        job.start,
        deliveries,
        columns=job.columns,
    )
    return job.read()


STREAM_PRICE_MOVES_SQL = f"""
WITH {LOWS_CTE}
SELECT search_id, collected_at AS current_at, price AS current_price, previous_at, previous_price,
       CASE sign(price - previous_price) WHEN -1 THEN 'down' WHEN 1 THEN 'up' WHEN 0 THEN 'same'
            ELSE 'new' END AS move
FROM lows QUALIFY collected_at = max(collected_at) OVER (PARTITION BY search_id)
"""


def stream_search_failures(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Return streaming counts of failed, answered and unanswered searches per 10-minute tumbling window."""
    job = responses.LiveSearchFailures(spark, create_scratch_location(spark))
    replay_table(
        InputTables(spark, data_dir), "search_responses", job.start, deliveries
    )
    return job.read()


STREAM_SEARCH_FAILURES_SQL = f"""
WITH {RESPONSES_CTE}
SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start, count(*) AS searches,
       count(failure) AS failed, count(*) FILTER (len(elements) > 0) AS answered,
       searches - failed - answered AS unanswered
FROM answers GROUP BY window_start
"""


def stream_archive_reprocess(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Normalize the archive files through the stream and summarize the outcome for each file."""
    job = LiveArchiveOffers(spark, create_scratch_location(spark))
    replay_table(InputTables(spark, data_dir), "raw_archive", job.start, deliveries)
    return summarize_file_outcomes(job.read())


STREAM_ARCHIVE_REPROCESS_SQL = f"""
WITH {FILES_CTE}, {OFFERS_CTE}
SELECT file_name, elements IS NOT NULL AS readable, count(offer_pos) - count(reject_reason) AS valid_rows,
       count(reject_reason) AS rejected_rows, min(price_total) FILTER (reject_reason IS NULL) AS lowest_price
FROM answers LEFT JOIN offers USING (file_name) GROUP BY ALL
"""
