"""Factories for small test inputs. All airports, airlines, prices and error messages are synthetic."""

import copy
import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from farelake.history import FareHistory
from farelake.schemas import INPUT_TABLES

MISSING = object()
JUNE_1 = date(2026, 6, 1)
MORNING = datetime(2026, 3, 1, 6, 0, 10)

FIRST_SEGMENT_PATH = ("itineraries", 0, "segments", 0)
LAST_SEGMENT_PATH = ("itineraries", 0, "segments", -1)
DURATION_PATH = ("itineraries", 0, "duration")
TOTAL_PATH = ("price", "grandTotal")

SETTINGS = {"adults": 1, "cabin": "ECONOMY", "currency": "GBP", "non_stop": False}
REQUEST = {"origin": "AAA", "destination": "CCC", "departure_date": JUNE_1, **SETTINGS}


def make_segment(carrier, origin, departure_time, destination, arrival_time):
    return {
        "carrierCode": carrier,
        "departure": {"iataCode": origin, "at": departure_time},
        "arrival": {"iataCode": destination, "at": arrival_time},
    }


BASE_OFFER = {
    "itineraries": [
        {
            "duration": "PT10H35M",
            "segments": [
                make_segment(
                    "Q1", "AAA", "2026-06-01T08:00:00", "BBB", "2026-06-01T09:20:00"
                ),
                make_segment(
                    "Q2", "BBB", "2026-06-01T11:00:00", "CCC", "2026-06-01T13:35:00"
                ),
            ],
        }
    ],
    "price": {"grandTotal": "412.30", "currency": "GBP"},
    "validatingAirlineCodes": ["Q3", "Q2"],
}


def offer(overrides=None):
    """Return a copy of the base offer with ``overrides`` applied by path. A value of MISSING deletes the field."""
    result = copy.deepcopy(BASE_OFFER)
    for (*parent_keys, key), value in (overrides or {}).items():
        node = result
        for parent_key in parent_keys:
            node = node[parent_key]
        if value is MISSING:
            del node[key]
        else:
            node[key] = value
    return result


def make_priced_offer(total):
    return offer({TOTAL_PATH: str(total)})


def make_response(run_id, plan_pos, offers=None, **overrides):
    return {
        "run_id": run_id,
        "plan_pos": plan_pos,
        "watchlist_id": 1,
        **REQUEST,
        "max_offers": 10,
        "collected_at": MORNING,
        "fetched_at": MORNING.replace(second=30, microsecond=999_999),
        "body": None if offers is None else json.dumps({"data": offers}),
        **overrides,
    }


def watchlist(watchlist_id, airport_pairs, dates, **settings):
    routes = airport_pairs and [
        pair and {"origin": pair[0], "destination": pair[1]} for pair in airport_pairs
    ]
    return {
        "watchlist_id": watchlist_id,
        "routes": routes,
        "departure_dates": dates,
        **settings,
    }


def route(route_id, origin, destination, is_active=True):
    return {
        "route_id": route_id,
        "origin_iata": origin,
        "destination_iata": destination,
        "is_active": is_active,
    }


def config(search_id, route_id, **overrides):
    return {
        "search_id": search_id,
        "route_id": route_id,
        "departure_date": JUNE_1,
        **SETTINGS,
        **overrides,
    }


def make_snapshot(snapshot_id, search_id, price, collected_at=MORNING, **overrides):
    return {
        "snapshot_id": snapshot_id,
        "search_id": search_id,
        "price_total": money(price),
        "collected_at": collected_at,
        **overrides,
    }


def threshold(route_key, amount):
    return {"route_key": route_key, "threshold": money(amount)}


def money(amount):
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[name]))


def make_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_TABLES[name])


def history(
    spark, snapshots, configs=(config(1, 1),), routes=(route(1, "AAA", "CCC"),)
):
    return FareHistory(
        make_df(spark, "fare_snapshots", snapshots),
        make_df(spark, "search_configs", configs),
        make_df(spark, "routes", routes),
    )


def write_tables(folder, **tables):
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_column(df, column):
    return [row[column] for row in df.collect()]
