"""Route keys and display labels for rows with ``origin_iata`` and ``destination_iata``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit


def route_key(
    origin: str = "origin_iata", destination: str = "destination_iata"
) -> Column:
    """Return the directional route key used to look up thresholds, e.g. ``AAA-BBB``."""
    return concat(origin, lit("-"), destination)


def route_label() -> Column:
    """Return the route's display label, e.g. ``AAA to BBB``."""
    return concat("origin_iata", lit(" to "), "destination_iata")
