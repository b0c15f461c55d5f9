"""Tables that are updated incrementally by a streaming query."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farelake.sources.published import VersionedOutput, Version
from farelake.sources.scratch import ScratchFolder


def start_stream(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a query with the trigger interval ``every``. If omitted, process all available data and stop."""
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", str(checkpoint)).start()


class LiveTable(ABC):
    """A stored table into which every micro-batch of a stream is merged.

    Late data is never dropped, so no watermark could expire streaming state, and that state would grow with
    the history. State is therefore kept in the table itself. Each micro-batch is reduced and merged by a
    regular batch query, which can also split hot keys, and the result is committed with the batch ID as its
    version number. A micro-batch that is replayed after a failure is skipped if its ID is already committed.
    """

    # Required input columns. Spark can't prune columns once a micro-batch has been passed to foreachBatch.
    columns: tuple[str, ...] = ("*",)

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location)
        self.output = VersionedOutput(spark, f"{location}/table")

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query on ``stream_df``, resuming from this location's checkpoint."""
        writer = stream_df.select(*self.columns).writeStream.foreachBatch(self.apply)
        return start_stream(writer, f"{self.location}/checkpoint", every)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch, unless it has already been committed."""
        previous = self.output.current()
        if previous is None or (
            previous.number < batch_id and self.is_affected(batch_df, previous)
        ):
            with self.output.new_version(batch_id) as version:
                self.merge(batch_df, previous, version)

    def is_affected(self, batch_df: DataFrame, previous: Version) -> bool:
        """Return whether the micro-batch can change the table."""
        return True

    @abstractmethod
    def merge(
        self, batch_df: DataFrame, previous: Version | None, version: Version
    ) -> None:
        """Merge the micro-batch with the previous version and write the result to ``version``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last micro-batch. Raises ``FileNotFoundError`` before the first commit."""


class PartitionedLiveTable(LiveTable):
    """A live table that grows with the history and is therefore partitioned, for example by day.

    A micro-batch rewrites only the partitions it has rows for, and reads scan one directory per partition
    regardless of how many micro-batches have run.
    """

    def merge(
        self, batch_df: DataFrame, previous: Version | None, version: Version
    ) -> None:
        partition_expr = zeroifnull(self.part())
        with ScratchFolder(batch_df.sparkSession) as scratch:
            updates_df = scratch.table(self.reduce(batch_df))
            partition_ids = {
                partition_id
                for (partition_id,) in updates_df.select(partition_expr)
                .distinct()
                .collect()
            }
            merged_df = (
                self.combine(
                    updates_df.unionByName(previous.read_parts("state", partition_ids))
                )
                if previous
                else updates_df
            )
            version.replace_parts("state", merged_df, partition_expr, previous)
            self.follow_up(
                updates_df,
                version.read_parts("state", partition_ids),
                previous,
                version,
            )

    def state(self) -> DataFrame:
        """Read all stored state as of the last micro-batch."""
        return self.output.in_force().read_parts("state")

    def follow_up(
        self,
        updates_df: DataFrame,
        merged_df: DataFrame,
        previous: Version | None,
        version: Version,
    ) -> None:
        """Pre-commit hook that receives the reduced micro-batch and the partitions it was merged into."""

    @abstractmethod
    def part(self) -> Column:
        """Return a stored row's integer partition key. Its cardinality must be bounded by dates or a constant."""

    @abstractmethod
    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the rows that would be stored if it were the only one."""

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Merge the reduced rows of several micro-batches."""
