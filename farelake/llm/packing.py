"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Bin packing uses the sum-of-squares heuristic (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from farelake.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    rebatch_by_text_bytes,
    concat_ranges,
)
from farelake.llm.tokenizing import BATCH_BYTES, distribute_encoder
from farelake.llm.workspace import (
    get_shuffle_partitions,
    persist_to_table,
    text_or_empty,
)

DEFAULT_SEQUENCE_LENGTH = 2048


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into chunks of at most ``capacity`` tokens.

    The first chunk holds the remainder and all later chunks are full. Returns ``doc_id``, ``piece`` (zero-based chunk
    index), ``start`` (token offset in the document), ``length`` and ``ids`` (token ids as little-endian uint32).

    Null or empty text yields only ``eos_id``. Each row is treated as a document, even if its id is null or duplicated.
    """
    load_encoder = distribute_encoder(docs.sparkSession, vocabulary)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rebatch_by_text_bytes(batches, BATCH_BYTES):
            encoder = encoder or load_encoder()
            token_ids, offsets = encoder.encode(batch["text"], 2 * BATCH_BYTES)
            token_ids = np.insert(token_ids, offsets[1:], eos_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_idx = concat_ranges(0, chunk_counts)
            stop = (
                doc_lengths[doc_idx]
                - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
            )
            start = np.maximum(stop - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": start,
                    "length": stop - start,
                    "ids": to_binary_array(token_ids, lengths_to_offsets(stop - start)),
                }
            )

    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        chunk_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    shard_pieces: int = 12_000,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk. ``length`` must be between 1 and ``capacity``.

    Chunks are hash-partitioned into shards of about ``shard_pieces`` rows, regardless of document, and each shard is
    packed independently. Each shard is a representative sample of the lengths, so sharding adds only about one
    sequence in several thousand.

    All other columns go through the shuffle, so drop ``ids`` if only the layout is needed. Existing ``sequence_id``
    and ``offset`` columns are overwritten. Duplicate chunks are packed separately. Empty input gives an empty result.
    """
    chunks = persist_to_table(chunks.drop("sequence_id", "offset"))
    num_shards = max(1, -(-chunks.count() // shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("tie", "ascending")])
        bin_ids, offsets = pack_sum_of_squares(shard["length"].to_numpy(), capacity)
        sequence_ids = bin_ids * num_shards + shard["shard"].to_numpy()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    # Salt with the file row index: it spreads identical chunks across shards and is stable across task retries.
    row_hash = xxhash64(struct("*"))
    sharded = chunks.select(
        struct("*").alias("row"),
        "length",
        row_hash.alias("tie"),
        pmod(xxhash64(row_hash, "_metadata.row_index"), lit(num_shards)).alias("shard"),
    )
    output_schema = (
        StructType()
        .add("row", chunks.schema)
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        sharded.repartition(min(num_shards, get_shuffle_partitions(chunks)), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, output_schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate chunks into one unpadded row per sequence: ``sequence_id``, ``length``, ``doc_ids`` and ``ids``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        aggregate(
            sorted_chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins in input order and return the bin id and offset of each item.

    Let N(g) be the number of open bins with remaining capacity g. Each item goes to the bin that minimizes the sum of
    N(g)^2, with ties going to the tightest fit. A new bin is opened only if no open bin has room: items arrive in
    descending length order, so there is no benefit in reserving space for later ones.
    """
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    gap_counts = np.zeros(capacity + 1, np.int64)
    bins_by_gap = defaultdict(list)
    num_bins = 0
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for i, length in enumerate(lengths.tolist()):
        residuals = np.flatnonzero(gap_counts[length:])
        if len(residuals):
            cost_delta = np.where(residuals > 0, 2 * gap_counts[residuals] + 1, 0) - (
                2 * gap_counts[residuals + length] - 1
            )
            gap = int(residuals[cost_delta.argmin()]) + length
            gap_counts[gap] -= 1
            bin_id = bins_by_gap[gap].pop()
        else:
            gap = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        gap_counts[gap - length] += 1
        bins_by_gap[gap - length].append(bin_id)
        bin_ids[i], offsets[i] = bin_id, capacity - gap
    return bin_ids, offsets
