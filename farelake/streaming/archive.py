"""Streaming normalization of new archive files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelake.functions.times import current_utc_time
from farelake.operators.archive import reprocess_files
from farelake.schemas import RAW_ARCHIVE
from farelake.sources.inputs import InputTables, create_empty_table
from farelake.sources.tables import AppendOnlyTable, TableLayout
from farelake.sources.text_files import read_skipped_files, stream_archive_folder
from farelake.streaming.live_table import start_stream


class LiveArchiveOffers:
    """A table holding the output of ``reprocess_files`` for a stream of archive files.

    Valid offers, rejected offers and unreadable files share one table, so Spark's file sink commits them
    together and exactly once, with no streaming state and no shuffle.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)

    def start(self, files_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query on ``files_df``, resuming from this location's checkpoint."""
        writer = (
            _reprocess(files_df)
            .writeStream.format("parquet")
            .option("path", f"{self.location}/table")
        )
        return start_stream(writer, f"{self.location}/checkpoint", every)

    def start_on_folder(self, folder: str, every: str | None = None) -> StreamingQuery:
        """Stream a directory of JSON files. Empty and hidden files, which Spark skips, are loaded on each start."""
        tables = InputTables(self.spark, f"{self.location}/overlooked")
        skipped_files_table = AppendOnlyTable(
            tables, "raw_archive", TableLayout(RAW_ARCHIVE)
        )
        skipped_files_table.append_missing(
            read_skipped_files(self.spark, folder), ["file_name"]
        )
        return self.start(
            stream_archive_folder(self.spark, folder).unionByName(
                tables.stream("raw_archive")
            ),
            every,
        )

    def read(self) -> DataFrame:
        """Read the rows committed so far."""
        schema = _reprocess(create_empty_table(self.spark, RAW_ARCHIVE)).schema
        return self.spark.read.schema(schema).parquet(f"{self.location}/table")


def _reprocess(files_df: DataFrame) -> DataFrame:
    return reprocess_files(files_df, current_utc_time())
