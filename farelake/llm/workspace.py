"""Intermediate tables and join helpers for jobs that shuffle the full corpus."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, sha2, substring, unhex

from farelake.session import session_settings
from farelake.sources.scratch import ScratchFolder

# Once a step is written, recovering from executor loss only rereads the table, so its shuffle files can be deleted.
_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class Workspace(ScratchFolder):
    """Scratch space in the shared folder. Only one step's shuffle files are on disk at a time."""

    def table(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        original_settings = {name: conf.get(name) for name in _WRITE_SETTINGS}
        try:
            for name, value in _WRITE_SETTINGS.items():
                conf.set(name, value)
            return super().table(df)
        finally:
            for name, value in original_settings.items():
                conf.set(name, value)


def persist_to_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a table that persists for the lifetime of the application."""
    return Workspace(df.sparkSession).table(df)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if ``df`` has at most ``max_rows`` rows, and a sort-merge join otherwise.

    ``df`` should be a materialized table with a bounded row size.
    """
    return broadcast(df) if df.count() <= max_rows else df.hint("merge")


def adaptive_broadcasts_only(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that restricts automatic broadcast joins to those AQE picks from runtime statistics.

    Spark otherwise estimates from file size, and a highly compressible table is many times larger in memory.
    """
    static_key = "spark.sql.autoBroadcastJoinThreshold"
    aqe_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    threshold = spark.conf.get(aqe_key, None) or spark.conf.get(static_key)
    return session_settings(spark, {static_key: "-1", aqe_key: threshold})


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by an empty string."""
    return coalesce(col(column), lit(""))


def hash128(value: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash, as a compact join or grouping key for long values."""
    return unhex(substring(sha2(value, 256), 1, 32))
