"""Plans for writing, scanning, reprocessing and backfilling from the raw archive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farelake.jobs.archive import backfill_archive, reprocess_archive
from farelake.jobs.fetch import archive_responses
from farelake.operators import archive
from farelake.plans.common import (
    RESPONSES_CTE,
    DEFAULT_CLOCK,
    FARE_COLUMNS,
    OFFERS_CTE,
    create_scratch_output,
    create_scratch_store,
)
from farelake.schemas import RESPONSE_KEY
from farelake.sources.inputs import InputTables

FILES_CTE = r"""
names AS (
    SELECT *,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_(\d{4}-\d\d-\d\d)_(\d{8}_\d{6})\.json$',
                          ['origin', 'destination', 'day', 'stamp']) AS part,
           try_cast(part['day'] AS DATE) AS named_date,
           try_strptime(part['stamp'], '%Y%m%d_%H%M%S') AS named_time,
           year(named_date) > 0 AND year(named_time) > 0 AS well_formed
    FROM raw_archive WHERE ends_with(file_name, '.json')
),
answers AS (
    SELECT file_name,
           if(well_formed, part.origin, NULL) AS origin,
           if(well_formed, part.destination, NULL) AS destination,
           if(well_formed, named_date, NULL) AS departure_date,
           if(well_formed, named_time, NULL) AS fetched_at,
           CASE WHEN json_valid(content) THEN content::JSON END AS document,
           CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS elements
    FROM names
)"""


def raw_archive_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the landed responses that contain offers and return the archive entries."""
    responses = InputTables(spark, data_dir).read("search_responses")
    entries = archive_responses(responses, create_scratch_store(spark).raw_archive)
    return entries.select(
        *RESPONSE_KEY, "collected_at", "file_name", "offer_count", "content"
    )


RAW_ARCHIVE_WRITE_SQL = f"""
WITH {RESPONSES_CTE}
SELECT run_id, plan_pos, collected_at,
       concat_ws('_', origin, destination, departure_date, strftime(fetched_at, '%Y%m%d_%H%M%S.json'))
           AS file_name,
       len(elements)::INT AS offer_count, (document -> '$.data')::VARCHAR AS content
FROM answers WHERE len(elements) > 0
"""


def raw_archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive file's offer count and the metadata parsed from its file name."""
    return archive.raw_archive_scan(InputTables(spark, data_dir).read("raw_archive"))


RAW_ARCHIVE_SCAN_SQL = f"""
WITH {FILES_CTE}
SELECT file_name, origin, destination, departure_date, fetched_at, len(elements)::INT AS offer_count
FROM answers
"""


def archive_reprocess(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Rerun normalization on the full archive and return its valid offers."""
    files = InputTables(spark, data_dir).read("raw_archive")
    return archive.valid_offers(
        reprocess_archive(files, create_scratch_output(spark), now)
    )


ARCHIVE_REPROCESS_SQL = f"""
WITH {FILES_CTE}, {OFFERS_CTE}
SELECT file_name, offer_pos, {FARE_COLUMNS}, TIMESTAMP '{DEFAULT_CLOCK}' AS collected_at FROM valid_offers
"""


def latest_raw_offers(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the valid offers from the archive file whose name sorts last."""
    return archive.latest_raw_offers(
        InputTables(spark, data_dir).read("raw_archive"), now
    )


LATEST_RAW_OFFERS_SQL = f"""
SELECT * FROM ({ARCHIVE_REPROCESS_SQL})
WHERE file_name = (SELECT max(file_name) FROM raw_archive WHERE ends_with(file_name, '.json'))
"""


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the price history from the archive and return load statistics per route and date."""
    tables = InputTables(spark, data_dir)
    return backfill_archive(
        tables.read("raw_archive"), create_scratch_store(spark, tables)
    )


ARCHIVE_BACKFILL_SQL = f"""
WITH {FILES_CTE}, {OFFERS_CTE},
loaded AS (
    SELECT origin, destination, departure_date, count(DISTINCT file_name) AS files,
           count(*) FILTER (reject_reason IS NULL) AS snapshots_added,
           min(price_total) FILTER (reject_reason IS NULL) AS lowest_price,
           min(fetched_at) FILTER (reject_reason IS NULL) AS first_collected,
           max(fetched_at) FILTER (reject_reason IS NULL) AS last_collected
    FROM offers WHERE fetched_at IS NOT NULL GROUP BY ALL
)
SELECT origin AS origin_iata, destination AS destination_iata, * EXCLUDE (origin, destination),
       NOT EXISTS (FROM routes r WHERE r.origin_iata = origin AND r.destination_iata = destination)
           AS new_route,
       NOT EXISTS (FROM routes r JOIN search_configs c USING (route_id)
                   WHERE r.origin_iata = origin AND r.destination_iata = destination
                     AND c.departure_date = loaded.departure_date
                     AND adults = 1 AND cabin = 'ECONOMY' AND currency = 'GBP' AND NOT non_stop) AS new_search
FROM loaded
"""
