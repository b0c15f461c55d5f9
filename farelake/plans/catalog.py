"""Lookup of the predefined plans and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from farelake.plans import (
    alerts,
    archive,
    dashboard,
    fares,
    ingest,
    market,
    models,
    movements,
    offers,
    search,
    shopping,
    store,
    streams,
)

Plan = Callable[..., DataFrame]

_LOADING_MODULES = (search, offers, archive, ingest, store, streams)
_ANALYSIS_MODULES = (fares, dashboard, alerts, movements, shopping, market, models)


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by function name."""
    return {
        name: member
        for module in (*_LOADING_MODULES, *_ANALYSIS_MODULES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(plan: Plan) -> str | None:
    """Return the SQL equivalent of a plan run with its default arguments, or None if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
