"""Run farelake's jobs, streams and reports."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from farelake.functions.times import utc_now
from farelake.jobs import maintenance, training
from farelake.jobs.alerts import check_alerts
from farelake.jobs.archive import backfill_archive, reprocess_archive
from farelake.jobs.cycle import run_cycle, ingest_fetched_entries
from farelake.jobs.dashboard import (
    publish_watchlist_reports,
    refresh_dashboard,
    refresh_route_pages,
)
from farelake.jobs.fetch import fetch_and_archive
from farelake.jobs.ingest import ingest
from farelake.jobs.loading import initialize_store
from farelake.operators.alerts import ALERT_KEY, CHANNEL_TEMPLATES
from farelake.operators.archive import latest_raw_offers
from farelake.operators.quality import constraint_violations, profile_tables
from farelake.operators.sketches import approx_distinct_flights
from farelake.plans.catalog import all_plans
from farelake.schemas import DATE_PARTITION_COLUMN
from farelake.session import build_session
from farelake.sources.inputs import InputTables, read_parquet, read_table, stream_table
from farelake.sources.published import VersionedOutput
from farelake.sources.store import LAYOUTS, FareStore
from farelake.sources.text_files import read_archive_folder, read_watchlist_files
from farelake.streaming.archive import LiveArchiveOffers
from farelake.streaming.prices import (
    LiveFareAlerts,
    LiveLatestFares,
    LivePriceMoves,
    LivePriceTrend,
)
from farelake.streaming.responses import LiveSearchFailures, stream_ingest

MAX_DISPLAY_ROWS = 40

MODELS = {
    "fare-prices": training.train_fare_prices,
    "price-drops": training.train_price_drops,
    "forecast": training.publish_forecast,
}

# Each command's function parameters become its CLI options. Parameters without a default are required.
OPTIONS = {
    "store": {"help": "location of the fare store"},
    "output": {"help": "location to write to"},
    "history": {
        "help": "folder with routes, search_configs, fare_snapshots and ingest_runs as NAME.SUFFIX"
    },
    "suffix": {
        "help": "format of the history (default: parquet)",
        "choices": ["parquet", "csv", "jsonl"],
    },
    "in_place": {
        "help": "read the history where it lies instead of copying it",
        "action": "store_true",
    },
    "watchlists": {"help": "table of watchlists, or a .yaml file or glob"},
    "feed": {"help": "table of offers on sale"},
    "responses": {"help": "table of landed responses"},
    "thresholds": {"help": "table of route_key and threshold"},
    "archive": {
        "help": "folder of JSON files, or a .parquet table of file_name and content"
    },
    "now": {
        "help": "the clock, in UTC (default: the present)",
        "type": datetime.fromisoformat,
    },
    "channels": {
        "help": "channels to write messages for",
        "nargs": "+",
        "choices": list(CHANNEL_TEMPLATES),
    },
    "model": {"help": "what to learn", "choices": list(MODELS)},
    "cutoff": {
        "help": "learn from before this date and predict from it on",
        "type": date.fromisoformat,
    },
    "departed_before": {
        "help": "trips that leave before this date are over",
        "type": date.fromisoformat,
    },
    "since": {"help": "first day of collection to read", "type": date.fromisoformat},
    "landing": {"help": "folder in which new files appear"},
    "every": {
        "help": "poll at this interval, such as '10 minutes' (default: catch up and stop)"
    },
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(all_plans()),
        "metavar": "NAME",
    },
    "tables": {"help": "a store, or any folder of tables as NAME.parquet"},
    "using": {
        "help": "arguments of the report, such as origin=AAA",
        "nargs": "+",
        "metavar": "KEY=VALUE",
    },
}


def _setup(
    spark: SparkSession,
    store: str,
    history: str | None = None,
    suffix: str = "parquet",
    in_place: bool = False,
) -> None:
    """Create a store, optionally initialized from an existing history."""
    tables = InputTables(spark, history, suffix) if history else None
    fare_store = (
        FareStore.over(tables, store)
        if tables and in_place
        else FareStore(spark, store)
    )
    initialize_store(fare_store, None if in_place else tables)
    _show(profile_tables(fare_store.read_core_tables()))


def _fetch(
    spark: SparkSession,
    store: str,
    watchlists: str,
    feed: str,
    now: datetime | None = None,
) -> None:
    """Run the watchlist searches and archive the responses."""
    inputs = _read_watchlists(spark, watchlists), read_table(spark, "offer_feed", feed)
    entries = fetch_and_archive(
        *inputs, FareStore(spark, store).raw_archive, now or utc_now()
    )
    _show(
        entries.agg(count("*").alias("entries"), F.sum("offer_count").alias("offers"))
    )


def _load(spark: SparkSession, store: str) -> None:
    """Ingest the entries archived by fetch, using their original search settings and run times."""
    fare_store = FareStore(spark, store)
    _show_runs(ingest_fetched_entries(fare_store.raw_archive.read(), fare_store).runs)


def _ingest(spark: SparkSession, store: str, responses: str) -> int:
    """Ingest landed responses. Exits with 1 if a run failed."""
    report = ingest(
        read_table(spark, "search_responses", responses), FareStore(spark, store)
    )
    _show_runs(report.runs)
    return _show_violations(
        report.failed_runs.select("run_id", "rows_written", "error_message")
    )


def _cycle(
    spark: SparkSession,
    store: str,
    watchlists: str,
    feed: str,
    thresholds: str,
    now: datetime | None = None,
) -> None:
    """Run a full search, ingest and alert cycle."""
    inputs = _read_watchlists(spark, watchlists), read_table(spark, "offer_feed", feed)
    thresholds_df = read_table(spark, "alert_thresholds", thresholds)
    report = run_cycle(
        *inputs, thresholds_df, FareStore(spark, store), now or utc_now()
    )
    _show_runs(report.runs)
    _show(report.alerts.orderBy(desc("is_new"), "route_key", "departure_date"))


def _alerts(
    spark: SparkSession,
    store: str,
    thresholds: str,
    channels: Sequence[str] = tuple(CHANNEL_TEMPLATES),
    now: datetime | None = None,
) -> None:
    """Write alerts to the store's outbox and print a preview of the console messages."""
    templates = {name: CHANNEL_TEMPLATES[name] for name in channels}
    thresholds_df = read_table(spark, "alert_thresholds", thresholds)
    report = check_alerts(
        FareStore(spark, store), thresholds_df, now or utc_now(), templates
    )
    for row in (
        report.messages.where(col("channel") == "console")
        .orderBy(*ALERT_KEY)
        .take(MAX_DISPLAY_ROWS)
    ):
        print(row.message, end="\n\n")
    _show(report.summary)


def _dashboard(spark: SparkSession, store: str, output: str) -> None:
    """Publish the dashboard tables under OUTPUT/main and OUTPUT/routes."""
    history = FareStore(spark, store).history()
    _show(refresh_dashboard(history, VersionedOutput(spark, f"{output}/main")))
    refresh_route_pages(history, VersionedOutput(spark, f"{output}/routes"))


def _watchlist_reports(
    spark: SparkSession, store: str, watchlists: str, thresholds: str, output: str
) -> None:
    """Publish each watchlist's best offers, price moves and fare tables."""
    inputs = _read_watchlists(spark, watchlists), read_table(
        spark, "alert_thresholds", thresholds
    )
    _show(
        publish_watchlist_reports(
            *inputs, FareStore(spark, store).history(), VersionedOutput(spark, output)
        )
    )


def _normalize(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    now: datetime | None = None,
) -> None:
    """Normalize the whole archive into OUTPUT, or show the latest file's offers if OUTPUT is omitted."""
    files = _read_archive(spark, archive)
    now = now or utc_now()
    if output:
        _show(
            reprocess_archive(files, VersionedOutput(spark, output), now)
            .groupBy("outcome")
            .count()
        )
    else:
        _show(latest_raw_offers(files, now))


def _backfill(spark: SparkSession, store: str, archive: str) -> None:
    """Backfill the price history from archived files, using their original search settings where available."""
    fare_store = FareStore(spark, store)
    if archive.endswith(".parquet"):
        entries = read_parquet(spark, LAYOUTS["raw_archive"].schema, archive)
        _show_runs(
            ingest_fetched_entries(
                entries.where(col("collected_at").isNotNull()), fare_store
            ).runs
        )
        files = entries.where(col("collected_at").isNull()).select(
            "file_name", "content"
        )
    else:
        files = read_archive_folder(spark, archive)
    _show(backfill_archive(files, fare_store))


def _check(spark: SparkSession, store: str) -> int:
    """Validate the store's constraints. Exits with 1 if any is violated."""
    violations = constraint_violations(FareStore(spark, store).read_core_tables())
    return _show_violations(violations.where(col("violations") > 0))


def _repair(spark: SparkSession, store: str, output: str) -> None:
    """Write a new store with duplicate search configs merged."""
    merged = maintenance.merge_search_configs(
        FareStore(spark, store), FareStore(spark, output)
    )
    _show(merged.where(col("merged_configs") > 0))


def _compact(spark: SparkSession, store: str, output: str) -> None:
    """Publish the history with offers deduplicated within each collection."""
    snapshots = FareStore(spark, store).fare_snapshots.read()
    compacted = maintenance.compact_snapshots(snapshots, VersionedOutput(spark, output))
    _show(compacted.agg(F.sum("copies").alias("before"), count("*").alias("after")))


def _retire(spark: SparkSession, store: str, departed_before: date) -> None:
    """Move the prices of departed trips from the live history to cold storage."""
    maintenance.move_departed_to_cold_storage(FareStore(spark, store), departed_before)


def _update_lows(
    spark: SparkSession, store: str, output: str, since: date | None = None
) -> None:
    """Upsert the snapshots collected since a date (default: all) into a published table of all-time lows."""
    history = FareStore(spark, store).history()
    updates = history.where(col(DATE_PARTITION_COLUMN) >= since) if since else history
    _show(maintenance.upsert_cheapest_fares(updates, VersionedOutput(spark, output)))


def _sketch(spark: SparkSession, store: str, output: str) -> None:
    """Publish weekly sketches for approximate distinct flight counts."""
    sketches = maintenance.publish_flight_sketches(
        FareStore(spark, store).history(), VersionedOutput(spark, output)
    )
    _show(approx_distinct_flights(sketches))


def _cluster(spark: SparkSession, store: str, output: str) -> None:
    """Cluster routes by price movement and publish the result."""
    _show(
        training.publish_route_clusters(
            FareStore(spark, store).history(), VersionedOutput(spark, output)
        ).summary
    )


def _train(
    spark: SparkSession, model: str, store: str, cutoff: date, output: str
) -> None:
    """Fit a model and publish its predictions."""
    _show(
        MODELS[model](
            FareStore(spark, store).history(), cutoff, VersionedOutput(spark, output)
        ).summary
    )


def _report(
    spark: SparkSession,
    name: str,
    tables: str,
    using: Sequence[str] = (),
    output: str | None = None,
) -> None:
    """Run a predefined query and show its first rows, or write the full result to a new directory."""
    plan = all_plans()[name]
    defaults = {
        key: parameter.default
        for key, parameter in list(inspect.signature(plan).parameters.items())[2:]
    }
    arguments = {"now": utc_now()} if "now" in defaults else {}
    for key, _, raw_value in (argument.partition("=") for argument in using):
        if key not in defaults:
            raise SystemExit(
                f"{name} takes {', '.join(defaults) or 'no arguments'}, not {key}."
            )
        arg_type = type(defaults[key])
        arguments[key] = (
            arg_type.fromisoformat(raw_value)
            if issubclass(arg_type, date)
            else arg_type(raw_value)
        )
    result = plan(spark, tables, **arguments)
    if output:
        result.write.parquet(output)
    else:
        _show(result)


def _stream_ingest(
    spark: SparkSession, landing: str, store: str, every: str | None = None
) -> None:
    """Ingest responses as they land."""
    responses = stream_table(spark, "search_responses", landing)
    stream_ingest(
        responses, FareStore(spark, store), f"{store}/ingest_checkpoint", every
    ).awaitTermination()


def _stream_failures(
    spark: SparkSession, landing: str, output: str, every: str | None = None
) -> None:
    """Count failed and empty searches as responses land."""
    responses = stream_table(spark, "search_responses", landing)
    LiveSearchFailures(spark, output).start(responses, every).awaitTermination()


def _stream_archive(
    spark: SparkSession, landing: str, output: str, every: str | None = None
) -> None:
    """Normalize JSON files as they appear."""
    LiveArchiveOffers(spark, output).start_on_folder(landing, every).awaitTermination()


def _stream_prices(
    spark: SparkSession,
    store: str,
    thresholds: str,
    output: str,
    every: str | None = None,
) -> None:
    """Update trends, latest fares, price moves and alerts as snapshots are appended to the store."""
    fare_store = FareStore(spark, store).create()
    tables = [
        LivePriceTrend(fare_store, f"{output}/trend"),
        LiveLatestFares(fare_store, f"{output}/latest"),
        LivePriceMoves(spark, f"{output}/moves"),
        LiveFareAlerts(
            fare_store,
            read_table(spark, "alert_thresholds", thresholds),
            f"{output}/alerts",
        ),
    ]
    snapshots = InputTables(spark, store).stream("fare_snapshots")
    queries = [table.start(snapshots, every) for table in tables]
    if every:
        spark.streams.awaitAnyTermination()
    for query in queries:
        query.awaitTermination()


COMMANDS = {
    "setup": _setup,
    "fetch": _fetch,
    "load": _load,
    "ingest": _ingest,
    "cycle": _cycle,
    "alerts": _alerts,
    "dashboard": _dashboard,
    "watchlist-reports": _watchlist_reports,
    "normalize": _normalize,
    "backfill": _backfill,
    "check": _check,
    "repair": _repair,
    "compact": _compact,
    "retire": _retire,
    "lows": _update_lows,
    "sketch": _sketch,
    "cluster": _cluster,
    "train": _train,
    "report": _report,
    "stream-ingest": _stream_ingest,
    "stream-failures": _stream_failures,
    "stream-archive": _stream_archive,
    "stream-prices": _stream_prices,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(prog="farelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            flag = "--" + parameter.name.replace("_", "-")
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag,
                required=required,
                default=argparse.SUPPRESS,
                **OPTIONS[parameter.name],
            )
    arguments = vars(parser.parse_args(argv))
    return (
        COMMANDS[arguments.pop("command")](spark or build_session(), **arguments) or 0
    )


def _read_watchlists(spark: SparkSession, path: str) -> DataFrame:
    is_yaml = path.endswith((".yaml", ".yml"))
    return (
        read_watchlist_files(spark, path)
        if is_yaml
        else read_table(spark, "watchlists", path)
    )


def _read_archive(spark: SparkSession, path: str) -> DataFrame:
    return (
        read_table(spark, "raw_archive", path)
        if path.endswith(".parquet")
        else read_archive_folder(spark, path)
    )


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _show_runs(runs: DataFrame) -> None:
    _show(
        runs.groupBy("status").agg(
            count("*").alias("runs"), F.sum("rows_written").alias("snapshots")
        )
    )


def _show_violations(violations: DataFrame) -> int:
    if violations.isEmpty():
        return 0
    _show(violations)
    return 1
