"""Jobs that publish precomputed dashboard tables, so the UI only has to read small results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from farelake.history import FareHistory
from farelake.operators import dashboard
from farelake.operators.fares import OFFER_SUMMARY_COLUMNS
from farelake.operators.search import build_search_plan
from farelake.operators.watchlists import watchlist_report
from farelake.parallel import run_in_parallel
from farelake.schemas import ROUTE_KEY
from farelake.sources.published import VersionedOutput
from farelake.sources.scratch import ScratchFolder


def refresh_dashboard(history: FareHistory, output: VersionedOutput) -> DataFrame:
    """Republish the ``overview``, ``cheapest_by_route`` and ``latest_fares`` tables, and return the overview."""
    with output.new_version() as version:
        cheapest_fares, latest_fares = run_in_parallel(
            output.spark,
            lambda: version.write(
                "cheapest_by_route", dashboard.build_cheapest_report(history)
            ),
            lambda: version.write(
                "latest_fares", dashboard.build_latest_fares_report(history)
            ),
        )
        overview = dashboard.overview(
            history, dashboard.restore_column_names(cheapest_fares), latest_fares
        )
        return version.write("overview", overview)


def refresh_route_pages(history: FareHistory, output: VersionedOutput) -> DataFrame:
    """Republish the route page tables and return the trend points.

    Writes ``route_options``, ``departure_dates``, ``route_fares`` (all departure dates, with display column
    names) and ``trends`` (each route's first departure date).
    """
    fares = (
        history.latest()
        .fares()
        .select(*ROUTE_KEY, "departure_date", *OFFER_SUMMARY_COLUMNS)
    )
    with output.new_version() as version:
        latest_fares = dashboard.restore_column_names(
            version.write("route_fares", _format_fare_tables(fares))
        )

        def write_trends() -> DataFrame:
            departure_dates = version.write(
                "departure_dates", dashboard.get_departure_date_options(latest_fares)
            )
            return version.write(
                "trends", dashboard.get_default_trends(history, departure_dates)
            )

        trends, _ = run_in_parallel(
            output.spark,
            write_trends,
            lambda: version.write(
                "route_options", dashboard.route_options(latest_fares)
            ),
        )
        return trends


def publish_watchlist_reports(
    watchlists: DataFrame,
    thresholds: DataFrame,
    history: FareHistory,
    output: VersionedOutput,
) -> DataFrame:
    """Republish the watchlist owners' ``report`` and the watched routes' ``route_fares``, and return the report."""
    with ScratchFolder(output.spark) as scratch, output.new_version() as version:
        plan = scratch.table(build_search_plan(watchlists))
        watched_routes = (
            plan.select("origin", "destination").distinct().toDF(*ROUTE_KEY)
        )
        fares = (
            history.latest()
            .fares()
            .join(watched_routes, list(ROUTE_KEY), "left_semi")
            .select(*ROUTE_KEY, *OFFER_SUMMARY_COLUMNS)
        )
        report, _ = run_in_parallel(
            output.spark,
            lambda: version.write(
                "report", watchlist_report(plan, history, thresholds)
            ),
            lambda: version.write("route_fares", _format_fare_tables(fares)),
        )
        return report


def _format_fare_tables(fares: DataFrame) -> DataFrame:
    return fares.sortWithinPartitions(
        *ROUTE_KEY, asc_nulls_last("price_total")
    ).withColumnsRenamed(dashboard.DISPLAY_NAMES)
