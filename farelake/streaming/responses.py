"""Streaming jobs that consume landed search responses."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import to_date, unix_date, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from farelake.jobs.ingest import ingest
from farelake.operators.responses import (
    count_outcomes_by_window,
    classify_search_outcomes,
)
from farelake.sources.published import Version
from farelake.sources.store import FareStore
from farelake.streaming.live_table import PartitionedLiveTable, start_stream

logger = logging.getLogger(__name__)


def stream_ingest(
    responses: DataFrame, store: FareStore, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Ingest runs as they land. All responses of a run must arrive in the same micro-batch.

    Runs are deduplicated against the audit log rather than by the checkpoint, so a redelivered run or a
    replayed micro-batch adds no rows.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        if failed_count := ingest(batch_df, store).failed_runs.count():
            logger.warning(
                "%d runs of delivery %d stopped at a failed search.",
                failed_count,
                batch_id,
            )

    return start_stream(
        responses.writeStream.foreachBatch(ingest_batch), checkpoint, every
    )


class LiveSearchFailures(PartitionedLiveTable):
    """Counts of ``failed``, ``answered`` and ``unanswered`` searches per ten-minute window of fetch time.

    The keys of counted responses are stored alongside the table for deduplication. A duplicate has the same fetch
    time as its original, so a micro-batch is checked only against the date partitions it spans.
    """

    def part(self) -> Column:
        return unix_date(to_date("fetched_at"))

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return classify_search_outcomes(batch_df)

    def combine(self, df: DataFrame) -> DataFrame:
        return df.distinct()

    def follow_up(
        self,
        updates_df: DataFrame,
        merged_df: DataFrame,
        previous: Version | None,
        version: Version,
    ) -> None:
        partition_expr = zeroifnull(unix_date(to_date("window_start")))
        version.replace_parts(
            "windows", count_outcomes_by_window(merged_df), partition_expr, previous
        )

    def read(self) -> DataFrame:
        return self.output.in_force().read_parts("windows")
