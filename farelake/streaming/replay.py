"""Replay a stored table as a stream to test a streaming job on historical data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from farelake.session import session_settings
from farelake.sources.inputs import InputTables, stream_table
from farelake.sources.scratch import ScratchFolder

# Consecutive rows are assigned to micro-batches round-robin, in blocks of 2 ** _BLOCK_BITS.
_BLOCK_BITS = 5
# Let each task keep one file open per micro-batch. With a single writer it would have to sort all its rows first.
_DELIVERY_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def replay_table(
    tables: InputTables,
    name: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
    keep_together: str | None = None,
    columns: Sequence[str] = ("*",),
) -> None:
    """Stream every row of a table, unchanged and exactly once, to the query created by ``start_query``.

    Rows are spread across the micro-batches, so each contains both old and new rows. Rows with the same value in
    the ``keep_together`` column go to the same micro-batch. The query stops after processing each micro-batch and
    resumes from its checkpoint for the next. Pass ``columns`` to avoid copying columns the query doesn't use.
    """
    df = tables.read(name).select(*columns)
    block_id = shiftright(monotonically_increasing_id(), _BLOCK_BITS)
    batch_id = pmod(
        xxhash64(keep_together) if keep_together else block_id, lit(num_batches)
    )
    with ScratchFolder(tables.spark) as staging_dir, ScratchFolder(
        tables.spark
    ) as landing_dir:
        with session_settings(tables.spark, _DELIVERY_WRITE_CONF):
            df.withColumn("delivery", batch_id).write.partitionBy("delivery").parquet(
                staging_dir.path, mode="append"
            )
        if not staging_dir.glob("delivery=*"):
            # An empty table still gets one micro-batch, so that the query creates its output.
            df.write.parquet(f"{staging_dir.path}/delivery=0")
        for path in staging_dir.glob("delivery=*"):
            landing_dir.move_in(path)
            start_query(
                stream_table(tables.spark, name, landing_dir.path)
            ).awaitTermination()
