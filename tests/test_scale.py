"""Tests for physical plan properties that matter at cluster scale, and for the data skew helpers."""

import re
import statistics
from contextlib import contextmanager
from datetime import timedelta
from itertools import groupby, pairwise
from operator import le
from pathlib import Path
from random import Random
from time import monotonic, sleep

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    date_add,
    floor,
    input_file_name,
    lit,
    make_dt_interval,
    pmod,
    spark_partition_id,
    when,
)

from farelake.functions.times import timestamp_literal
from farelake.jobs.ingest import ingest
from farelake.jobs.maintenance import compact_snapshots
from farelake.operators.dashboard import (
    get_departure_date_options,
    get_latest_search_lows,
    get_default_trends,
)
from farelake.operators.movements import flight_churn, price_changes, price_spells
from farelake.operators.responses import parse_responses_with_offers
from farelake.operators.search import offer_search, build_search_plan
from farelake.operators.shopping import undominated_offers
from farelake.operators.skew import (
    compute_exact_medians,
    skew_join_aggregate,
    split_hot_keys,
    with_new_ids,
    with_global_row_number,
)
from farelake.operators.timeline import with_earlier, with_later
from farelake.plans.catalog import all_plans
from farelake.schemas import DATE_PARTITION_COLUMN
from farelake.sources.inputs import InputTables
from farelake.sources.published import Version
from farelake.sources.scratch import materialize
from farelake.sources.tables import collected_at, repartition_by_day
from farelake.streaming.live_table import start_stream
from farelake.streaming.replay import replay_table
from tests.building import (
    MORNING,
    REQUEST,
    collect_column,
    make_df,
    make_priced_offer,
    make_response,
    collect_sorted_rows,
    make_snapshot,
    watchlist,
)

PLANS = all_plans()
DAYS = [MORNING + timedelta(days=offset) for offset in range(3)]
reduced_examples_settings = settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
prices = st.one_of(
    st.none(),
    st.decimals("99.9", "100.1", places=2),
    st.decimals("-9e9", "9e9", places=2),
)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_operator_columns(df, *operators):
    """Return the output column names of all plan nodes that match the given operator names."""
    columns = set()
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() in operators:
            columns |= set(node.schema().fieldNames())
    return columns


def assert_parsed_once(df):
    """Assert that the plan parses JSON once, plus a fallback call for text that fails the first parse."""
    plan = get_physical_plan(df)
    assert (
        plan.count("parseJson")
        == 2 * len(re.findall(r"coalesce\(static_invoke\(\w+\.parseJson", plan))
        == 2
    )


def get_largest_partition_share(df):
    sizes = collect_column(df.groupBy(spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def count_shuffled_rows(df):
    """Collect the DataFrame and return the total number of shuffle records written."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


def get_largest_shuffle_partition_share(df):
    """Return the size of the largest partition in any shuffle as a fraction of all shuffled bytes."""
    df.collect()
    sizes_by_shuffle = {}
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        if node.nodeName() == "ShuffleQueryStage":
            map_stats = node.mapStats().get()
            sizes_by_shuffle[map_stats.shuffleId()] = list(
                map_stats.bytesByPartitionId()
            )
    return max(map(max, sizes_by_shuffle.values())) / sum(
        map(sum, sizes_by_shuffle.values())
    )


def generate_flight_price_histories(num_collections, interval):
    """Return {carrier: {timestamp: price}} for flights with varying observation and price change probabilities."""
    rng, histories = Random(1), {}
    for observation_prob in (1, 0.6, 0.001):
        for change_prob in (0, 0.002, 0.5):
            price = 100
            history = histories.setdefault(f"Q{len(histories)}", {})
            for i in range(num_collections):
                price = (
                    rng.choice([100, 110, 120]) if rng.random() < change_prob else price
                )
                if i in (0, num_collections - 1) or rng.random() < observation_prob:
                    history[MORNING + i * interval] = price
    return histories


def make_flight_snapshots(spark, histories, searches=1):
    """Build two snapshots per observation and search: one at the observed price and one at a higher price."""
    rows = [
        make_snapshot(
            0,
            search_id,
            price + markup,
            timestamp,
            carrier_code=carrier,
            departure_time=MORNING,
            arrival_time=MORNING,
        )
        for search_id in range(1, searches + 1)
        for carrier, history in histories.items()
        for timestamp, price in history.items()
        for markup in (0, 50)
    ]
    return materialize(make_df(spark, "fare_snapshots", rows))


def make_edge_case_snapshots(spark):
    """Build searches of ten and two snapshots, with duplicate ids and rows and nulls in the key, time and price columns."""
    flight = {"carrier_code": "Q1", "departure_time": MORNING, "arrival_time": MORNING}
    rows = [
        *[
            make_snapshot(1, 1, price, DAYS[0], **flight)
            for price in (30, 10, 10, None)
        ],
        make_snapshot(2, 1, None, DAYS[1], **flight),
        make_snapshot(3, 1, 20, DAYS[2], **flight),
        make_snapshot(4, 1, 10, None, **flight),
        *[make_snapshot(5, 1, 5, DAYS[1], **{**flight, name: None}) for name in flight],
        *[make_snapshot(6, None, 5, day, **flight) for day in DAYS],
        make_snapshot(7, 2, 0, DAYS[0], **{**flight, "carrier_code": ""}),
        make_snapshot(8, 2, 0, DAYS[1], **flight),
    ]
    return make_df(spark, "fare_snapshots", rows)


def make_skewed_snapshots(spark, num_flights):
    """Build 50 collections in which search 0 is a hot key with a third of the rows, spread over `num_flights` flights."""
    is_hot = col("id") % 3 == 0
    return spark.range(0, 360_000, 1, 8).select(
        when(is_hot, 0).otherwise(floor(col("id") / 200) + 1).alias("search_id"),
        pmod(floor(col("id") / 50), when(is_hot, num_flights).otherwise(4))
        .cast("string")
        .alias("carrier_code"),
        timestamp_literal(MORNING).alias("departure_time"),
        timestamp_literal(MORNING).alias("arrival_time"),
        (timestamp_literal(MORNING) + make_dt_interval(hours=col("id") % 50)).alias(
            "collected_at"
        ),
        (col("id") % 7).cast("decimal(12,2)").alias("price_total"),
    )


@contextmanager
def configured(spark, options):
    previous = {name: spark.conf.get(name) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


@pytest.fixture
def large_tables(spark):
    """Disable automatic broadcast joins so that queries are planned as if all tables were large."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with configured(spark, options):
        yield


@pytest.fixture(params=[10**9, 5], ids=["ordinary", "hot"])
def either_kind_of_search(request, monkeypatch):
    """Run a test once with no hot keys and once treating every search with more than five snapshots as a hot key."""
    monkeypatch.setattr("farelake.operators.skew._HOT_KEY_ROWS", request.param)


@pytest.mark.parametrize(
    "name",
    [
        "offer_search",
        "watchlist_coverage",
        "normalize_offers",
        "offer_layovers",
        "constraint_violations",
        "latest_fares",
        "chartable_trends",
        "overview_counts",
        "route_options",
        "alert_messages",
        "round_trip_fares",
        "self_transfer_fares",
        "booking_curve",
        "busiest_routes",
    ],
)
def test_plan_has_no_forced_broadcast_cross_join_or_python_udf(
    spark, sample_dir, large_tables, name
):
    assert not re.search(
        "Broadcast|Cartesian|Python|Pandas",
        get_physical_plan(PLANS[name](spark, sample_dir)),
    )


def test_offer_search_does_not_auto_broadcast_expanded_searches_or_offer_text(
    spark, sample_dir
):
    plan = get_physical_plan(PLANS["offer_search"](spark, sample_dir))
    assert not re.search(r"BroadcastHashJoin .*(offer_pos|feed_pos)", plan)


def test_missing_skips_join_when_no_stored_rows_can_match(spark, store):
    df = make_df(spark, "fare_snapshots", [make_snapshot(1, 1, 10)])
    store.fare_snapshots.append(df)
    assert store.fare_snapshots.missing(
        df, ["snapshot_id"], collected_at(MORNING)
    ).isEmpty()
    assert (
        store.fare_snapshots.missing(
            df, ["snapshot_id"], collected_at(MORNING.replace(hour=18))
        )
        is df
    )


def test_fare_alerts_prunes_columns_and_aggregates_before_shuffle(
    spark, sample_dir, large_tables
):
    plan = get_physical_plan(PLANS["fare_alerts"](spark, sample_dir))
    first_stage = plan.partition("fare_snapshots.parquet")[0].rpartition("Exchange")[2]
    assert "partial_min" in first_stage
    assert "ReadSchema: struct<search_id:bigint,price_total:decimal(12,2)>" in plan


def test_price_trend_pushes_down_search_id_filter(spark, sample_dir, large_tables):
    plan = get_physical_plan(PLANS["price_trend"](spark, sample_dir))
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(search_id", plan)


@pytest.mark.parametrize(
    "name",
    ["normalize_offers", "search_row_counts", "response_offers", "raw_archive_scan"],
)
def test_each_document_is_parsed_once(spark, sample_dir, name):
    assert_parsed_once(PLANS[name](spark, sample_dir))


def test_ingest_extracts_text_and_offers_from_single_parse(spark, sample_dir):
    assert_parsed_once(
        parse_responses_with_offers(
            InputTables(spark, sample_dir).read("search_responses")
        )
    )


@pytest.mark.parametrize(
    "name",
    [
        "normalize_offers",
        "search_row_counts",
        "offer_request_mismatches",
        "offer_layovers",
    ],
)
def test_raw_json_is_neither_sorted_nor_shuffled(spark, sample_dir, large_tables, name):
    columns = get_operator_columns(PLANS[name](spark, sample_dir), "Exchange", "Sort")
    assert "offer_pos" in columns and not columns & {
        "body",
        "document",
        "content",
        "offer",
    }


def test_default_trends_semi_joins_snapshots_before_aggregating(spark, sample_dir):
    history = InputTables(spark, sample_dir).history()
    plan = get_physical_plan(
        get_default_trends(
            history, get_departure_date_options(get_latest_search_lows(history))
        )
    )
    assert (
        "LeftSemi"
        in plan.partition("fare_snapshots.parquet")[0].rpartition("partial_min")[2]
    )


def test_ingest_range_partitions_files_by_search_id(spark, store):
    # Skew the input: a third of the offers belong to one search.
    rows = [
        make_response(1, i, [make_priced_offer(10)] * 3, adults=i if i % 3 else 0)
        for i in range(300)
    ]
    ingest(make_df(spark, "search_responses", rows), store)
    files = [
        pq.read_table(path)
        for path in Path(store.fare_snapshots.folder.path).rglob("part-*")
    ]
    search_ids_per_file = sorted(file["search_id"].to_pylist() for file in files)
    assert all(left[-1] <= right[0] for left, right in pairwise(search_ids_per_file))
    assert max(map(len, search_ids_per_file)) < 200
    assert (
        len(
            {
                snapshot_id
                for file in files
                for snapshot_id in file["snapshot_id"].to_pylist()
            }
        )
        == 900
    )


def test_skew_join_aggregate_splits_hot_key(spark, large_tables):
    df = spark.range(0, 90_000, 1, 12).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    joined = skew_join_aggregate(df, df.groupBy("key").count(), ["key"])
    options = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, options):
        assert (
            get_largest_partition_share(joined.where(col("count") + col("id") > 0))
            < 0.1
        )


@pytest.mark.parametrize(
    "name",
    [
        "price_changes",
        "record_lows",
        "price_spells",
        "flight_churn",
        "below_threshold_spells",
        "chartable_trends",
    ],
)
def test_building_time_series_plan_triggers_no_spark_job(spark, sample_dir, name):
    spark.sparkContext.setJobGroup(name, "planning")
    try:
        PLANS[name](spark, sample_dir)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(name) == []


def test_price_changes_splits_high_frequency_search_across_partitions(spark):
    snapshots = spark.range(300_000).select(
        lit(1).alias("search_id"),
        (timestamp_literal(MORNING) + make_dt_interval(secs="id")).alias(
            "collected_at"
        ),
        col("id").cast("decimal(12,2)").alias("price_total"),
    )
    changes = price_changes(snapshots)
    assert collect_sorted_rows(changes.groupBy("price_change").count()) == [
        (1, 299_999)
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert get_largest_partition_share(changes) < 0.3


def test_price_spells_shuffles_each_observation_at_most_twice(spark):
    histories = generate_flight_price_histories(200, timedelta(hours=12))
    result = price_spells(make_flight_snapshots(spark, histories, searches=20))
    assert count_shuffled_rows(result) < 2.5 * 20 * sum(map(len, histories.values()))


def test_price_spells_shuffles_unskewed_search_once(spark):
    snapshots = make_flight_snapshots(
        spark, generate_flight_price_histories(200, timedelta(hours=12)), searches=20
    )
    observations = snapshots.where(col("price_total") < 150)
    assert count_shuffled_rows(price_spells(observations)) < 1.1 * observations.count()


@pytest.mark.parametrize("flights", [1, 10_000])
def test_price_spells_spreads_hot_search_or_flight_across_partitions(spark, flights):
    assert (
        get_largest_shuffle_partition_share(
            price_spells(make_skewed_snapshots(spark, flights))
        )
        < 0.2
    )


def test_price_spells_ignores_nulls_and_duplicates_and_sorts_null_timestamps_first(
    spark, either_kind_of_search
):
    snapshots = make_edge_case_snapshots(spark)
    assert collect_sorted_rows(
        price_spells(snapshots).drop("departure_time", "arrival_time")
    ) == [
        (1, "Q1", DAYS[2], None, DAYS[2], 20, 1),
        (1, "Q1", None, DAYS[2], DAYS[0], 10, 2),
        (2, "", DAYS[0], None, DAYS[0], 0, 1),
        (2, "Q1", DAYS[1], None, DAYS[1], 0, 1),
    ]
    assert price_spells(snapshots.limit(0)).isEmpty()


def test_price_spells_is_correct_across_thousands_of_collections(
    spark, either_kind_of_search
):
    histories = generate_flight_price_histories(4500, timedelta(minutes=7))
    expected = []
    for carrier, history in histories.items():
        runs = [list(timestamps) for _, timestamps in groupby(history, history.get)]
        for run, next_run in pairwise([*runs, [None]]):
            expected.append(
                (carrier, run[0], next_run[0], run[-1], history[run[0]], len(run))
            )
    spells = price_spells(make_flight_snapshots(spark, histories))
    assert (
        collect_sorted_rows(spells.drop("search_id", "departure_time", "arrival_time"))
        == expected
    )


@pytest.mark.parametrize(
    ("sweep", "extreme", "direction"),
    [(with_earlier, F.max, 1), (with_later, F.min, -1)],
)
def test_previous_and_next_timestamps_are_correct_across_thousands_of_collections(
    spark, sweep, extreme, direction
):
    histories = generate_flight_price_histories(4500, timedelta(minutes=7))
    df = (
        make_flight_snapshots(spark, histories)
        .select("carrier_code", "collected_at")
        .distinct()
    )
    assert collect_sorted_rows(
        sweep(df, ["carrier_code"], "neighbour", extreme, col("collected_at"))
    ) == sorted(
        (carrier, timestamp, adjacent_timestamp)
        for carrier, history in histories.items()
        for adjacent_timestamp, timestamp in pairwise(
            [None, *list(history)[::direction]]
        )
    )


def test_flight_churn_shuffles_each_observation_at_most_twice_before_counting(spark):
    histories = generate_flight_price_histories(200, timedelta(hours=12))
    result = flight_churn(make_flight_snapshots(spark, histories, searches=20))
    assert count_shuffled_rows(result) < 4 * 20 * sum(map(len, histories.values()))


def test_flight_churn_shuffles_unskewed_search_once(spark):
    snapshots = make_flight_snapshots(
        spark, generate_flight_price_histories(200, timedelta(hours=12)), searches=20
    )
    observations = snapshots.where(col("price_total") < 150)
    assert count_shuffled_rows(flight_churn(observations)) < 1.1 * observations.count()


@pytest.mark.parametrize("flights", [1, 10_000])
def test_flight_churn_spreads_hot_search_or_flight_across_partitions(spark, flights):
    assert (
        get_largest_shuffle_partition_share(
            flight_churn(make_skewed_snapshots(spark, flights))
        )
        < 0.2
    )


def test_flight_churn_ignores_nulls_and_duplicates(spark, either_kind_of_search):
    snapshots = make_edge_case_snapshots(spark)
    assert collect_sorted_rows(flight_churn(snapshots)) == [
        (1, DAYS[2], DAYS[0], 0, 0, 0, 1, 0),
        (2, DAYS[1], DAYS[0], 1, 1, 0, 0, 0),
    ]
    assert flight_churn(snapshots.limit(0)).isEmpty()


def test_split_hot_keys_caps_key_count_and_preserves_all_rows(spark, monkeypatch):
    monkeypatch.setattr("farelake.operators.skew._HOT_KEY_ROWS", 1)
    monkeypatch.setattr("farelake.operators.skew._HOT_KEYS", 2)
    keys = [1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 4, None, None]
    hot_df, remaining_df = split_hot_keys(
        spark.createDataFrame([(key,) for key in keys], "key int"), "key"
    )
    assert collect_sorted_rows(hot_df.groupBy("key").count()) == [(2, 3), (4, 4)]
    assert collect_sorted_rows(remaining_df.groupBy("key").count()) == [
        (1, 1),
        (3, 3),
        (None, 2),
    ]


def test_flight_churn_is_correct_across_thousands_of_collections(
    spark, either_kind_of_search
):
    histories = generate_flight_price_histories(4500, timedelta(minutes=7))
    expected = []
    for prev_ts, curr_ts in pairwise(histories["Q0"]):
        deltas = [
            history[curr_ts] - history[prev_ts]
            for history in histories.values()
            if curr_ts in history and prev_ts in history
        ]
        added, removed = (
            sum(ts in history for history in histories.values()) - len(deltas)
            for ts in (curr_ts, prev_ts)
        )
        decreased = sum(delta < 0 for delta in deltas)
        increased = sum(delta > 0 for delta in deltas)
        expected.append(
            (1, curr_ts, prev_ts, added, removed, decreased, increased, deltas.count(0))
        )
    assert (
        collect_sorted_rows(flight_churn(make_flight_snapshots(spark, histories)))
        == expected
    )


def test_repartition_by_day_spreads_hot_day_and_search_across_partitions(spark):
    day = date_add(
        lit(MORNING.date()),
        when(col("id") % 2 == 0, 0).otherwise(col("id") % 50).cast("int"),
    )
    df = spark.range(50_000).withColumns(
        {DATE_PARTITION_COLUMN: day, "search_id": lit(1)}
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repartitioned = repartition_by_day(df, ["search_id"])
        assert get_largest_partition_share(repartitioned) < 0.2
        assert (
            repartitioned.select(spark_partition_id(), DATE_PARTITION_COLUMN)
            .distinct()
            .count()
            < 26 + 8
        )


def test_compaction_aggregates_within_bounded_range_partitions(
    spark, output, monkeypatch
):
    plans, original_write = [], Version.write

    def capture_plan_and_write(version, name, rows, partition_by):
        plans.append(get_physical_plan(rows))
        return original_write(version, name, rows, partition_by)

    monkeypatch.setattr(Version, "write", capture_plan_and_write)
    snapshots = make_df(
        spark, "fare_snapshots", [make_snapshot(i, 1, i % 6000) for i in range(12_000)]
    )
    compacted = compact_snapshots(snapshots, output, rows_per_task=400)
    assert collect_sorted_rows(compacted, "snapshot_id", "price_total", "copies") == [
        (i, i, 2) for i in range(6000)
    ]
    assert (
        max(
            collect_column(
                compacted.groupBy(input_file_name()).agg(F.sum("copies").alias("read")),
                "read",
            )
        )
        < 600
    )
    assert re.findall("Aggregate|Exchange", plans[0]) == [
        "Aggregate",
        "Aggregate",
        "Exchange",
    ]


def test_replay_writes_micro_batches_without_buffering_task_input(
    spark, tmp_path, monkeypatch
):
    def yield_then_wait_for_output_partitions(batches):
        yield from batches
        deadline = monotonic() + 10
        while len(list(tmp_path.rglob("delivery=*"))) < 3:
            if monotonic() > deadline:
                raise TimeoutError("The rows are being held back.")
            sleep(0.05)

    def start_query(stream):
        return start_stream(
            stream.writeStream.option("path", str(tmp_path / "seen")),
            tmp_path / "checkpoint",
        )

    ids = spark.range(0, 100_000, 1, 1).toDF("snapshot_id")
    monkeypatch.setattr(
        "farelake.sources.scratch.shared_folder", lambda spark: str(tmp_path)
    )
    monkeypatch.setattr(
        InputTables,
        "read",
        lambda *_: ids.mapInArrow(yield_then_wait_for_output_partitions, ids.schema),
    )
    replay_table(InputTables(spark, str(tmp_path)), "fare_snapshots", start_query)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "seen")), "snapshot_id"
    ) == collect_sorted_rows(ids)


def test_large_watchlist_is_expanded_across_partitions(spark):
    large_watchlist = watchlist(
        1, [("AAA", f"B{i}") for i in range(400)], ["2026-06-01"] * 100
    )
    assert (
        get_largest_partition_share(
            build_search_plan(make_df(spark, "watchlists", [large_watchlist]))
        )
        < 0.2
    )


def test_offer_search_avoids_join_explosion_when_key_is_hot_on_both_sides(spark):
    request = {name: lit(value) for name, value in REQUEST.items()}
    max_offers = when(col("plan_pos") == 0, 50_000).otherwise(2)
    plan = (
        spark.range(200_000)
        .toDF("plan_pos")
        .withColumns({**request, "max_offers": max_offers})
    )
    feed = (
        spark.range(200_000)
        .toDF("feed_pos")
        .withColumns({**request, "stops": lit(0), "offer": lit("{}")})
    )
    offers = offer_search(plan, feed.drop("non_stop"))
    totals = offers.agg(count("*"), bool_and(col("offer_pos") == col("feed_pos")))
    assert collect_sorted_rows(totals) == [(50_000 + 2 * 199_999, True)]


def test_new_ids_are_distinct_nearly_dense_and_independent_of_partitioning(spark):
    first, second = (
        collect_sorted_rows(
            with_new_ids(spark.range(0, 20_000, 1, n), "new", ["id"], 2**40)
        )
        for n in (1, 7)
    )
    ids = {new_id for _, new_id in first}
    assert first == second and len(ids) == 20_000
    assert 2**40 < min(ids) and max(ids) < 2**40 + 30_000


@reduced_examples_settings
@given(st.lists(st.lists(prices, max_size=12), min_size=8, max_size=20))
def test_medians_are_exact(spark, groups):
    rows = [
        make_snapshot(0, search_id, price)
        for search_id, group in enumerate(groups)
        for price in group
    ]
    result = compute_exact_medians(
        make_df(spark, "fare_snapshots", rows), ["search_id"], col("price_total")
    )
    non_null_groups = [
        [price for price in group if price is not None] for group in groups
    ]
    assert collect_sorted_rows(
        result, "search_id", "size", "lowest", "median", "highest"
    ) == [
        (search_id, len(group), min(group), statistics.median(group), max(group))
        for search_id, group in enumerate(non_null_groups)
        if group
    ]


@reduced_examples_settings
@given(st.lists(prices, max_size=60))
def test_global_row_number_matches_full_sort(spark, values):
    df = make_df(
        spark,
        "fare_snapshots",
        [make_snapshot(i, 1, price) for i, price in enumerate(values)],
    )
    expected_order = sorted(
        range(len(values)), key=lambda i: (values[i] is None, values[i] or 0, i)
    )
    numbered = with_global_row_number(df, "position", "price_total", ["snapshot_id"])
    assert collect_sorted_rows(numbered, "position", "snapshot_id") == list(
        enumerate(expected_order, start=1)
    )


def test_global_row_number_spreads_ties_and_nulls_across_partitions(spark):
    df = spark.range(60_000).withColumn("price", when(col("id") < 30_000, 100))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = with_global_row_number(df, "position", "price", ["id"])
        assert numbered.where(col("position") == col("id") + 1).count() == 60_000
        assert get_largest_partition_share(numbered) < 0.3


def test_self_transfer_fares_excludes_first_legs_from_windows(spark, sample_dir):
    window_columns = get_operator_columns(
        PLANS["self_transfer_fares"](spark, sample_dir), "Window"
    )
    assert "second" in window_columns and not window_columns & {"origin_iata", "first"}


def test_pareto_frontier_of_large_search_matches_brute_force(spark):
    rng = Random(1)
    itineraries = [(rng.randrange(1, 60), rng.randrange(12)) for _ in range(800)]
    offers = [
        (200 - minutes - 5 * stops + rng.randrange(6), minutes, stops)
        for minutes, stops in itineraries
    ]
    rows = [
        make_snapshot(snapshot_id, 1, price, duration_minutes=minutes, stops=stops)
        for snapshot_id, (price, minutes, stops) in enumerate(offers)
    ]
    assert collect_sorted_rows(
        undominated_offers(make_df(spark, "fare_snapshots", rows)), "snapshot_id"
    ) == [
        (snapshot_id,)
        for snapshot_id, offer in enumerate(offers)
        if not any(other != offer and all(map(le, other, offer)) for other in offers)
    ]
