"""Declared schemas and key columns of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
PRICE = DecimalType(12, 2)
TEXT = StringType()
# Flight times are local to their airport and all other times are UTC, so timestamps have no time zone.
TIME = TimestampNTZType()

ROUTE_KEY = ("origin_iata", "destination_iata")
PRICING_COLUMNS = ("adults", "cabin", "currency")
SEARCH_SETTING_COLUMNS = ("departure_date", *PRICING_COLUMNS, "non_stop")
REQUEST_KEY = ("origin", "destination", *SEARCH_SETTING_COLUMNS)
PLAN_KEY = ("watchlist_id", "plan_pos")
RESPONSE_KEY = ("run_id", "plan_pos")
OFFER_DETAIL_COLUMNS = (
    "carrier_code",
    "validating_airline_code",
    "departure_time",
    "arrival_time",
    "stops",
    "duration_minutes",
    "price_total",
)

# Partition column for the store's large tables, derived from the date of collected_at.
DATE_PARTITION_COLUMN = "collected_date"

# Maximum length of each stored string column, in characters.
MAX_LENGTHS = {
    "origin_iata": 3,
    "destination_iata": 3,
    "cabin": 20,
    "currency": 3,
    "carrier_code": 8,
    "validating_airline_code": 8,
    "status": 20,
}


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


WATCHLISTS = columns(
    watchlist_id=BIGINT,
    routes=ArrayType(columns(origin=TEXT, destination=TEXT, label=TEXT)),
    departure_dates=ArrayType(TEXT),
    adults=INT,
    cabin=TEXT,
    currency=TEXT,
    non_stop=BOOLEAN,
    max_offers=INT,
)

OFFER_FEED = columns(
    feed_pos=BIGINT,
    origin=TEXT,
    destination=TEXT,
    departure_date=DATE,
    adults=INT,
    cabin=TEXT,
    currency=TEXT,
    stops=INT,
    offer=TEXT,
)

SENT_SEARCH = columns(
    run_id=BIGINT,
    plan_pos=BIGINT,
    watchlist_id=BIGINT,
    origin=TEXT,
    destination=TEXT,
    departure_date=DATE,
    adults=INT,
    cabin=TEXT,
    currency=TEXT,
    non_stop=BOOLEAN,
    max_offers=INT,
    collected_at=TIME,
    fetched_at=TIME,
)

SEARCH_RESPONSES = StructType([*SENT_SEARCH, *columns(body=TEXT, error=TEXT)])

RAW_ARCHIVE = columns(file_name=TEXT, content=TEXT)

ROUTES = columns(
    route_id=BIGINT, origin_iata=TEXT, destination_iata=TEXT, is_active=BOOLEAN
)

SEARCH_CONFIGS = columns(
    search_id=BIGINT,
    route_id=BIGINT,
    departure_date=DATE,
    adults=INT,
    cabin=TEXT,
    currency=TEXT,
    non_stop=BOOLEAN,
)

FARE_SNAPSHOTS = columns(
    snapshot_id=BIGINT,
    search_id=BIGINT,
    carrier_code=TEXT,
    validating_airline_code=TEXT,
    departure_time=TIME,
    arrival_time=TIME,
    stops=INT,
    duration_minutes=INT,
    price_total=PRICE,
    currency=TEXT,
    collected_at=TIME,
)

INGEST_RUNS = columns(
    run_id=BIGINT,
    started_at=TIME,
    finished_at=TIME,
    status=TEXT,
    rows_inserted=BIGINT,
    error_message=TEXT,
)

ALERT_THRESHOLDS = columns(route_key=TEXT, threshold=PRICE)

STORE_TABLES = {
    "routes": ROUTES,
    "search_configs": SEARCH_CONFIGS,
    "fare_snapshots": FARE_SNAPSHOTS,
    "ingest_runs": INGEST_RUNS,
}

INPUT_TABLES = {
    "watchlists": WATCHLISTS,
    "offer_feed": OFFER_FEED,
    "search_responses": SEARCH_RESPONSES,
    "raw_archive": RAW_ARCHIVE,
    "alert_thresholds": ALERT_THRESHOLDS,
    **STORE_TABLES,
}
