"""Deduplication of snapshots and searches in the stored history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from farelake.operators.ingest import CONFIG_KEY
from farelake.operators.skew import skew_join_aggregate
from farelake.schemas import FARE_SNAPSHOTS

# Snapshots that match on all of these columns are duplicates.
SNAPSHOT_VALUE_COLUMNS = tuple(
    name for name in FARE_SNAPSHOTS.names if name != "snapshot_id"
)


def deduplicate_snapshots(
    snapshots: DataFrame, derived_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate offers within each collection, keeping the lowest id and counting occurrences in ``copies``.

    ``derived_columns`` are preserved and must be equal across duplicates. Input partitioned by them isn't reshuffled.
    """
    deduplicated = snapshots.groupBy(*derived_columns, *SNAPSHOT_VALUE_COLUMNS).agg(
        F.min("snapshot_id").alias("snapshot_id"), count("*").alias("copies")
    )
    return deduplicated.select(*FARE_SNAPSHOTS.names, "copies", *derived_columns)


def find_duplicate_searches(configs: DataFrame) -> DataFrame:
    """Map each duplicate ``search_id`` to its ``survivor_id``, the lowest id with the same config key."""
    survivors = (
        configs.groupBy(*CONFIG_KEY)
        .agg(F.min("search_id").alias("survivor_id"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    duplicates = skew_join_aggregate(configs, survivors, CONFIG_KEY)
    return duplicates.where(col("search_id") != col("survivor_id")).select(
        "search_id", "survivor_id"
    )


def remap_to_survivors(snapshots: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return all snapshots, replacing each duplicate ``search_id`` with its ``survivor_id``."""
    joined = snapshots.join(duplicates, "search_id", "left")
    return joined.withColumn("search_id", coalesce("survivor_id", "search_id")).select(
        *snapshots.columns
    )


def build_merge_report(
    configs: DataFrame,
    duplicates: DataFrame,
    snapshots_before: DataFrame,
    snapshots_after: DataFrame,
) -> DataFrame:
    """Count the merged configs, moved snapshots and resulting snapshots for each surviving search."""
    merge_counts = (
        duplicates.join(
            snapshots_before.groupBy("search_id").count(), "search_id", "left"
        )
        .groupBy(col("survivor_id").alias("search_id"))
        .agg(
            count("*").alias("merged_configs"), F.sum("count").alias("moved_snapshots")
        )
    )
    snapshot_counts = snapshots_after.groupBy("search_id").agg(
        count("*").alias("snapshot_count")
    )
    survivors = configs.select("search_id")
    return (
        survivors.join(merge_counts, "search_id", "left")
        .join(snapshot_counts, "search_id", "left")
        .fillna(0)
    )
