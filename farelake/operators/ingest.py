"""What an ingest stores: which answers count, which routes and searches are new, and how each run ended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from farelake.operators.skew import skew_join_aggregate, with_new_ids
from farelake.schemas import REQUEST_KEY, ROUTE_KEY, SEARCH_SETTING_COLUMNS

CONFIG_KEY = ("route_id", *SEARCH_SETTING_COLUMNS)

_REQUEST_TO_ROUTE_COLUMNS = {"origin": "origin_iata", "destination": "destination_iata"}
_ROUTE_TO_REQUEST_COLUMNS = {"origin_iata": "origin", "destination_iata": "destination"}


def get_run_start_times(answers: DataFrame) -> DataFrame:
    """Each run with its ``started_at``."""
    return answers.groupBy("run_id").agg(F.min("collected_at").alias("started_at"))


def get_first_failures(answers: DataFrame) -> DataFrame:
    """For each run with a failed search, the place and the message of the first one."""
    failed = answers.where(col("failure").isNotNull())
    return failed.groupBy("run_id").agg(
        F.min("plan_pos").alias("failed_pos"),
        min_by("failure", "plan_pos").alias("error_message"),
    )


def filter_storable_responses(answers: DataFrame, failures: DataFrame) -> DataFrame:
    """The answers that have offers and come before their run's first failure, where the run stops."""
    cut_offs = failures.select("run_id", "failed_pos")
    return (
        skew_join_aggregate(
            answers.where(col("offer_count") > 0), cut_offs, ["run_id"], "left"
        )
        .where(col("failed_pos").isNull() | (col("plan_pos") < col("failed_pos")))
        .drop("failed_pos")
    )


def get_outstanding_requests(answers: DataFrame) -> DataFrame:
    """Per request, the searches that were lost from a run's first failure on, and that no other run made good.

    A kept search makes up for the lost ones of the same or an earlier collection.
    """
    request = [*REQUEST_KEY, "max_offers"]
    judged = skew_join_aggregate(
        answers, get_first_failures(answers), ["run_id"], "left"
    )
    lost = coalesce(col("plan_pos") >= col("failed_pos"), lit(False))
    made_good = (
        judged.where(~lost)
        .groupBy(*request)
        .agg(F.max("collected_at").alias("good_until"))
    )
    failure = when(
        col("failure").isNotNull(),
        struct("fetched_at", "run_id", "plan_pos", "failure"),
    )
    return (
        skew_join_aggregate(judged.where(lost), made_good, request, "left")
        .where(col("good_until").isNull() | (col("collected_at") > col("good_until")))
        .groupBy(*request)
        .agg(
            count("*").alias("lost_searches"),
            count("failure").alias("failed_searches"),
            F.min("collected_at").alias("lost_since"),
            F.max(failure)["failure"].alias("last_error"),
        )
    )


def build_new_routes(requests: DataFrame, routes: DataFrame, above: int) -> DataFrame:
    """The requested airport pairs that ``routes`` lacks, active and with ids greater than ``above``."""
    pairs = (
        requests.withColumnsRenamed(_REQUEST_TO_ROUTE_COLUMNS)
        .select(*ROUTE_KEY)
        .distinct()
    )
    unseen = pairs.join(routes, list(ROUTE_KEY), "left_anti")
    return with_new_ids(unseen, "route_id", ROUTE_KEY, above).withColumn(
        "is_active", lit(True)
    )


def find_new_searches(
    requests: DataFrame, configs: DataFrame, routes: DataFrame
) -> DataFrame:
    """Each requested search that ``configs`` lacks, once. The cap on offers is no part of a search."""
    return (
        requests.select(*REQUEST_KEY)
        .distinct()
        .join(_configs_to_requests(configs, routes), list(REQUEST_KEY), "left_anti")
    )


def build_new_search_configs(
    unseen: DataFrame, routes: DataFrame, above: int
) -> DataFrame:
    """The rows of :func:`unseen_searches` with ids greater than ``above``. ``routes`` must hold their routes by now."""
    routes = routes.withColumnsRenamed(_ROUTE_TO_REQUEST_COLUMNS)
    route_ids = routes.groupBy("origin", "destination").agg(
        F.min("route_id").alias("route_id")
    )
    on_route = skew_join_aggregate(unseen, route_ids, ["origin", "destination"])
    return with_new_ids(on_route, "search_id", CONFIG_KEY, above)


def with_search_ids(
    offers: DataFrame, configs: DataFrame, routes: DataFrame
) -> DataFrame:
    """Replace each request, which must be stored, by its ``search_id``, the lowest if it has several."""
    ids = (
        _configs_to_requests(configs, routes)
        .groupBy(*REQUEST_KEY)
        .agg(F.min("search_id").alias("search_id"))
    )
    # In a left join the offers can't be the side that is broadcast.
    return skew_join_aggregate(offers, ids, REQUEST_KEY, "left").drop(*REQUEST_KEY)


def build_run_audit(
    runs: DataFrame, failures: DataFrame, offers: DataFrame
) -> DataFrame:
    """One audit row per run, given the read offers of its storable answers.

    A failed run logs ``rows_inserted`` as 0 although it keeps what came before the failure.
    ``rows_written`` is the true number in every case.
    """
    counts = offers.groupBy("run_id").agg(
        count_if(col("reject_reason").isNull()).alias("rows_written"),
        count_if(col("offer_pos") == 0).alias("searches_archived"),
    )
    failed = col("failed_pos").isNotNull()
    status = (
        when(failed, "error")
        .when(col("rows_written") == 0, "no_data")
        .otherwise("success")
    )
    return (
        runs.join(counts, "run_id", "left")
        .join(failures, "run_id", "left")
        .fillna({"rows_written": 0, "searches_archived": 0})
        .select(
            "run_id",
            "started_at",
            status.alias("status"),
            when(failed, 0).otherwise(col("rows_written")).alias("rows_inserted"),
            "rows_written",
            "searches_archived",
            "error_message",
        )
    )


def _configs_to_requests(configs: DataFrame, routes: DataFrame) -> DataFrame:
    return configs.join(
        routes.withColumnsRenamed(_ROUTE_TO_REQUEST_COLUMNS), "route_id"
    )
