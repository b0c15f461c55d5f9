"""Skew-resistant joins, rankings and medians that stay distributed when one key holds much of the data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    row_number,
    signum,
    spark_partition_id,
    xxhash64,
)

from farelake.sources.scratch import materialize

# Each log-scale band spans values within about 0.5% of each other.
_BANDS_PER_LOG_UNIT = 200
_NULL_BAND = 2**62
_BUCKETS_PER_TASK = 16
_MAX_READERS = 8
# A task can hold dozens of keys of this size, so hash partitioning distributes them roughly evenly.
_HOT_KEY_ROWS = 10_000
_HOT_KEYS = 10_000


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a hot ``key`` (too frequent for a single task) and all other rows.

    Only the 10,000 most frequent keys can be hot, so the list is small enough to broadcast regardless of table
    size. Any other key holds at most 1/10,000 of the rows.
    """
    frequent_keys = df.groupBy(key).count().where(col("count") > _HOT_KEY_ROWS)
    hot_keys = broadcast(
        frequent_keys.orderBy(desc("count"), key).limit(_HOT_KEYS).select(key)
    )
    return df.join(hot_keys, key, "left_semi"), df.join(hot_keys, key, "left_anti")


def skew_join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate over ``keys`` such that a hot key can be split across many tasks.

    Adaptive query execution splits a skewed join only if both sides are shuffled specifically for that join. An
    aggregate would reuse its existing partitioning, so a derived join key is added to force a new shuffle.
    """
    key_hash = F.hash(*keys)
    joined = df.withColumn("_spread", key_hash).join(
        aggregate_df.withColumn("_spread", key_hash), [*keys, "_spread"], how
    )
    return joined.drop("_spread")


def repartition_for_fanout(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out such as an explode. ``keys`` should be a unique key.

    Otherwise Spark would size the partitions by the small input rather than the much larger output.
    """
    return df.repartition(_get_shuffle_partitions(df), *keys)


def increase_scan_parallelism(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Increase the task count, without a shuffle, when the input files have fewer splits than there are cores.

    Several tasks then read the same split, and each keeps one hash bucket. This helps when processing a row costs
    far more than reading it, as with highly compressed JSON.
    """
    cores_per_split = df.sparkSession.sparkContext.defaultParallelism // max(
        df.rdd.getNumPartitions(), 1
    )
    num_readers = min(max(cores_per_split, 1), _MAX_READERS)
    assigned_reader = pmod(xxhash64(*keys), lit(num_readers))
    return reduce(
        DataFrame.union,
        (df.where(assigned_reader == reader) for reader in range(num_readers)),
    )


def with_new_ids(
    df: DataFrame, id_column: str, keys: Sequence[str], above: int
) -> DataFrame:
    """Assign each row a unique id greater than ``above``. ``keys`` must be a unique key.

    Rows are hashed into buckets, and each bucket assigns ids from its own offset with the bucket count as the
    stride. This needs no global sort, leaves few gaps, and is deterministic across task retries.
    """
    num_buckets = _BUCKETS_PER_TASK * _get_shuffle_partitions(df)
    index_in_bucket = (
        row_number().over(Window.partitionBy("_lane").orderBy(*keys)).cast("bigint") - 1
    )
    return (
        df.withColumn("_lane", pmod(xxhash64(*keys), lit(num_buckets)))
        .withColumn(
            id_column, index_in_bucket * num_buckets + col("_lane") + (above + 1)
        )
        .drop("_lane")
    )


def with_range_partitioned_ids(
    df: DataFrame,
    id_column: str,
    sort_columns: Sequence[Column],
    keys: Sequence[str],
    above: int,
) -> DataFrame:
    """Range-partition and sort by ``sort_columns``, then assign each row a unique id greater than ``above``.

    One shuffle serves both id assignment and file layout. ``keys`` must be a unique key. It spreads a skewed
    sort value across several partitions and keeps the ids deterministic across task retries.
    """
    num_partitions = _get_shuffle_partitions(df)
    partitioned = df.repartitionByRange(
        num_partitions, *sort_columns, xxhash64(*keys)
    ).sortWithinPartitions(*sort_columns, *keys)
    return partitioned.withColumn(
        id_column,
        _row_index_in_partition() * num_partitions + spark_partition_id() + (above + 1),
    )


def magnitude_band(value: Column) -> Column:
    """Map ``value`` to a monotonically non-decreasing log-scale band, with nulls last. Prices fit in 10,000 bands."""
    value = value.cast("double")
    band = floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    return coalesce(band, lit(_NULL_BAND))


def exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    """Sum ``column`` over the preceding rows of an ordered window, returning 0 for the first row."""
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )


def with_global_row_number(
    df: DataFrame, output_column: str, sort_column: str, ties: Sequence[str]
) -> DataFrame:
    """Add a 1-based global row number, ordered by ``sort_column`` ascending with nulls last, then by ``ties``.

    Rows are numbered within range partitions, so a skewed value is spread across several. Only the partition sizes
    go to a single task. The partitions are materialized, since each query plan would sample different range bounds.
    """
    sort_order = [asc_nulls_last(sort_column), *ties]
    partitioned = df.repartitionByRange(*sort_order).sortWithinPartitions(*sort_order)
    indexed = materialize(
        partitioned.withColumns(
            {"_range": spark_partition_id(), "_turn": _row_index_in_partition()}
        )
    )
    offsets = indexed.groupBy("_range").count()
    offsets = offsets.select(
        "_range",
        exclusive_running_sum("count", Window.orderBy("_range")).alias("_before"),
    )
    return indexed.join(offsets, "_range").select(
        *df.columns, (col("_before") + col("_turn") + 1).alias(output_column)
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Compute the ``size``, ``lowest``, exact ``median`` and ``highest`` of each group's non-null values.

    Spark's built-in median keeps all of a group's values in one task's memory. Instead, a histogram first locates
    the band containing each group's median, and only the distinct values in that band are ranked.
    """
    value_counts = (
        df.select(*keys, value.alias("value"))
        .where(col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(count("*").alias("copies"))
        .withColumn("band", magnitude_band(col("value")))
        # The histogram and the ranking both reuse this shuffle.
        .repartition(*keys, "band")
    )
    histogram = value_counts.groupBy(*keys, "band").agg(
        F.sum("copies").alias("copies"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )

    group_size = col("size")
    preceding_count = col("before")
    contains_median = (2 * preceding_count <= group_size) & (
        group_size <= 2 * (preceding_count + col("copies"))
    )
    band_window = Window.partitionBy(*keys).orderBy("band")
    group_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_bands = histogram.withColumns(
        {
            "before": exclusive_running_sum("copies", band_window),
            "size": F.sum("copies").over(group_window),
            "lowest": F.min("lowest").over(group_window),
            "highest": F.max("highest").over(group_window),
        }
    ).where(contains_median)

    value_window = Window.partitionBy(*keys, "band").orderBy("value")
    return (
        value_counts.join(median_bands.drop("copies"), [*keys, "band"])
        .withColumn(
            "before", preceding_count + exclusive_running_sum("copies", value_window)
        )
        .where(contains_median)
        .groupBy(*keys, "size", "lowest", "highest")
        .agg(((F.min("value") + F.max("value")) / 2).alias("median"))
    )


def _row_index_in_partition() -> Column:
    # The lower 33 bits hold the row index within the partition.
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
