"""Helpers for comparing a DataFrame with the result of a DuckDB reference query over the same files."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from pathlib import Path

import duckdb

from farelake.schemas import INPUT_TABLES

JSON_COLUMNS = {"content", "offer"}
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql(sql, folder):
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(folder, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection.sql(sql)


def assert_matches_sql(df, sql, folder):
    expected = run_sql(sql, folder)
    expected_types = [str(data_type).lower() for data_type in expected.types]
    assert df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, expected_types)
    ]

    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (df.collect(), expected.fetchall())
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, df.columns, row, expected_row)
        ), f"{tuple(row)} instead of {expected_row}"


def start_checks_in_parallel(request, check):
    """Run ``check`` concurrently for every selected test in a module, since small queries leave most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(check, **case) for case in cases
        }
        pool.shutdown(cancel_futures=True)


def _sort_key(row):
    return [(value is None, value) for value in row]


def _values_match(column, found, wanted):
    if found == wanted or found is None or wanted is None:
        return found == wanted
    if isinstance(found, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    if column in JSON_COLUMNS:
        return json.loads(found, parse_float=Decimal) == json.loads(
            wanted, parse_float=Decimal
        )
    return False
