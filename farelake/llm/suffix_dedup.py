"""Exact substring deduplication of a corpus, using a distributed sparse suffix array.

1. Extract suffixes at content-defined anchors (see :mod:`farelake.llm.suffix_sort`). A suffix whose prefix occurs
   at no other anchor can't be part of a duplicate, and is dropped before any text is shuffled.
2. Range-partition the remaining suffixes by prefix using sampled boundaries, and read each partition in buckets of
   bounded size. Even a passage shared by a third of the corpus only produces more buckets, not larger ones.
3. Sort each bucket with multikey quicksort, and find duplicates from the longest common prefixes of adjacent rows.
4. Suffixes at either end of a bucket may have duplicates in other buckets, so compare the first occurrence of each
   of their windows across buckets.

Duplicates are confirmed by comparing bytes. Hashes are only used to select anchors and filter out unique suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    first,
    lag,
    length,
    lit,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from farelake.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    rebatch_by_text_bytes,
    flatten_bytes,
    concat_ranges,
)
from farelake.llm.suffix_sort import (
    SortedStrings,
    find_duplicate_windows,
    find_anchors,
    extract_byte_slices,
)
from farelake.llm.workspace import Workspace, persist_to_table, text_or_empty

_BATCH_BYTES = 4 << 20
_SCAN_BYTES = 1 << 17
# Documents are ordered by id (nulls last), with the text hash as a tiebreaker for rows that share an id.
_DOCUMENT_KEY = ["id", "variant"]
_KEY_SCHEMA = "id bigint, variant bigint"


@dataclass(frozen=True)
class SuffixDeduplicator:
    """Removes every byte covered by a substring of ``window`` bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Matches may overlap,
    never cross documents, and are evaluated against the original input. ``bucket_suffixes`` (at most one million)
    limits task memory and does not affect the result.
    """

    window: int = 100
    bucket_suffixes: int = 50_000

    @property
    def lead(self) -> int:
        """The prefix length, in bytes, that the anchored suffixes of equal windows are guaranteed to share."""
        return max(self.window * 8 // 25, 1)

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_bytes``, merged ``removed`` byte ranges, and ``kept`` UTF-8 bytes.

        A removed range may split a multi-byte character, so ``kept`` is binary. Null texts are treated as empty.
        Rows with the same id and text count as one document and all receive the same result. Different texts with
        the same id are ordered by hash, and null ids sort last. Empty input produces an empty result.
        """
        texts_df = docs.select(
            col("doc_id").cast("bigint"),
            coalesce(col("doc_id"), lit(2**63 - 1)).alias("id"),
            xxhash64(text_or_empty()).alias("variant"),
            text_or_empty().cast("binary").alias("text"),
        )
        with Workspace(docs.sparkSession) as workspace:
            unique_df = workspace.table(self._unique_anchors(texts_df.drop("doc_id")))
            suffixes_df = workspace.table(
                self._suffixes(
                    texts_df.drop("doc_id").join(unique_df, _DOCUMENT_KEY, "left")
                )
            )
            ranges_df = workspace.table(self._sorted_buckets(suffixes_df))
            at_boundary = col("window").isNotNull()
            duplicates_df = (
                ranges_df.where(~at_boundary)
                .drop("window")
                .union(_find_cross_bucket_duplicates(ranges_df.where(at_boundary)))
            )
            removed_df = persist_to_table(_merge_ranges_by_document(duplicates_df))

        annotated_df = texts_df.join(removed_df, _DOCUMENT_KEY, "left").select(
            "doc_id",
            length("text").cast("bigint").alias("n_bytes"),
            coalesce("removed", array()).alias("removed"),
            "text",
        )
        return annotated_df.mapInArrow(
            _remove_duplicate_ranges,
            annotated_df.withColumnRenamed("text", "kept").schema,
        )

    def _anchors(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each anchor's row index, position, prefix hash, and first and last window start.

        The batch is scanned in cache-sized chunks. An anchor whose windows span two chunks is yielded twice, each
        time with that chunk's windows.
        """
        for chunk_start in range(0, len(data), _SCAN_BYTES):
            text_starts = np.maximum(offsets[:-1] - chunk_start, 0)
            n_windows = (
                np.minimum(offsets[1:] - self.window + 1 - chunk_start, _SCAN_BYTES)
                - text_starts
            )
            window_starts = concat_ranges(text_starts, np.maximum(n_windows, 0))
            if len(window_starts):
                chunk = data[chunk_start : chunk_start + _SCAN_BYTES + self.window]
                anchors, hashes, first_starts, last_starts = find_anchors(
                    chunk, window_starts, self.window, self.lead
                )
                row_indices = (
                    np.searchsorted(offsets, chunk_start + anchors, "right") - 1
                )
                yield row_indices, chunk_start + anchors, hashes, chunk_start + first_starts, chunk_start + last_starts

    def _unique_anchors(self, texts_df: DataFrame) -> DataFrame:
        """Collect, per document, the positions of anchors whose prefix hash occurs only once in the corpus."""

        def hash_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
                data, offsets = flatten_bytes(batch["text"])
                for row_indices, anchors, hashes, _, _ in self._anchors(data, offsets):
                    yield _take_document_rows(
                        batch,
                        row_indices,
                        anchor=anchors - offsets[row_indices],
                        lead=hashes,
                    )

        anchors_df = texts_df.mapInArrow(
            hash_anchors, f"{_KEY_SCHEMA}, anchor bigint, lead bigint"
        )
        counts_df = anchors_df.groupBy("lead").agg(
            count("*").alias("copies"),
            *(F.min(name).alias(name) for name in [*_DOCUMENT_KEY, "anchor"]),
        )
        unique_df = counts_df.where(col("copies") == 1).repartition(*_DOCUMENT_KEY)
        return unique_df.groupBy(*_DOCUMENT_KEY).agg(
            collect_list("anchor").alias("unique")
        )

    def _suffixes(self, texts_df: DataFrame) -> DataFrame:
        def extract_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
                data, offsets = flatten_bytes(batch["text"])
                is_unique = np.zeros(len(data), bool)
                is_unique[
                    _element_text_offsets(batch["unique"], offsets)
                    + batch["unique"].flatten().to_numpy()
                ] = True
                for arrays in self._anchors(data, offsets):
                    row_indices, anchors, _, first_starts, last_starts = (
                        values[~is_unique[arrays[1]]] for values in arrays
                    )
                    yield _take_document_rows(
                        batch,
                        row_indices,
                        anchor=anchors - offsets[row_indices],
                        before=extract_byte_slices(data, first_starts, anchors),
                        suffix=extract_byte_slices(
                            data, anchors, last_starts + self.window
                        ),
                    )

        return texts_df.mapInArrow(
            extract_suffixes,
            f"{_KEY_SCHEMA}, anchor bigint, before binary, suffix binary",
        )

    def _sorted_buckets(self, suffixes_df: DataFrame) -> DataFrame:
        """Return duplicate byte ranges within each bucket, plus cross-bucket candidates (non-null ``window``)."""

        def compare_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bucket in _rebatch_into_buckets(batches, self.bucket_suffixes):
                yield from self._compare_bucket(bucket)

        prefix = substring("suffix", 1, self.lead)
        partitioned_df = suffixes_df.repartitionByRange(
            prefix, *_DOCUMENT_KEY, "anchor"
        ).sortWithinPartitions(prefix)
        return partitioned_df.mapInArrow(
            compare_buckets, f"{_KEY_SCHEMA}, start bigint, end bigint, window binary"
        )

    def _compare_bucket(self, bucket: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bucket = bucket.sort_by(
            [(name, "ascending") for name in [*_DOCUMENT_KEY, "anchor"]]
        )
        sort_keys = np.stack(
            [bucket[name].to_numpy() for name in [*_DOCUMENT_KEY, "anchor"]]
        )
        anchors = sort_keys[-1]
        ranks = lengths_to_offsets((sort_keys[:, 1:] != sort_keys[:, :-1]).any(axis=0))
        suffixes = SortedStrings(bucket["suffix"])
        left_contexts = SortedStrings(bucket["before"], backwards=True)
        is_duplicate, is_first = find_duplicate_windows(
            suffixes, left_contexts, ranks, self.window
        )

        # All windows of a suffix overlap at its anchor, so its duplicate windows form one contiguous range.
        rows = np.flatnonzero(is_duplicate.any(axis=0))
        min_offset = is_duplicate[:, rows].argmax(axis=0)
        max_offset = len(is_duplicate) - 1 - is_duplicate[::-1, rows].argmax(axis=0)
        start = anchors[rows] - max_offset
        end = anchors[rows] - min_offset + self.window
        yield _take_document_rows(
            bucket, rows, start=start, end=end, window=pa.nulls(len(rows), pa.binary())
        )

        prefix_ids = suffixes.prefix_classes(self.lead, np.arange(len(bucket)))
        boundary_rows = np.flatnonzero(
            (prefix_ids == prefix_ids.min()) | (prefix_ids == prefix_ids.max())
        )
        boundary_windows = []
        for offset, is_first_at_offset in enumerate(is_first):
            rows = boundary_rows[is_first_at_offset[boundary_rows]]
            content = np.hstack(
                [
                    left_contexts.bytes[rows, :offset][:, ::-1],
                    suffixes.bytes[rows, : self.window - offset],
                ]
            )
            window = to_binary_array(
                content.ravel(), self.window * np.arange(len(rows) + 1)
            )
            start = anchors[rows] - offset
            boundary_windows.append(
                _take_document_rows(
                    bucket, rows, start=start, end=start + self.window, window=window
                )
            )
        yield pa.concat_batches(boundary_windows)


def _rebatch_into_buckets(
    batches: Iterator[pa.RecordBatch], bucket_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a partition into batches of ``bucket_size`` rows. The last batch may be smaller."""
    buffer = None
    for batch in batches:
        buffer = pa.concat_batches([buffer, batch]) if buffer else batch
        while len(buffer) >= bucket_size:
            yield buffer[:bucket_size]
            buffer = buffer[bucket_size:]
    if buffer:
        yield buffer


def _find_cross_bucket_duplicates(windows_df: DataFrame) -> DataFrame:
    """Return the ranges of all but the first occurrence of each window. A bucket emits each window at most once."""
    rank = F.rank().over(Window.partitionBy("window").orderBy(*_DOCUMENT_KEY, "start"))
    return (
        windows_df.withColumn("age", rank)
        .where(col("age") > 1)
        .select(*_DOCUMENT_KEY, "start", "end")
    )


def _merge_ranges_by_document(duplicates_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into a sorted ``removed`` array."""
    by_start = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start")
    max_end = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    next_start = F.lead("start").over(by_start)
    range_ends_df = duplicates_df.select(
        *_DOCUMENT_KEY,
        "start",
        first("start").over(by_start).alias("first"),
        max_end.alias("end"),
        next_start.alias("next"),
    ).where(col("next").isNull() | (col("next") > col("end")))
    merged_df = range_ends_df.withColumn(
        "start", coalesce(lag("next").over(by_start), "first")
    )
    return merged_df.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed")
    )


def _remove_duplicate_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        text_starts, removed_ranges = (
            _element_text_offsets(batch["removed"], offsets),
            batch["removed"].flatten(),
        )
        starts, ends = (
            text_starts + removed_ranges.field(name).to_numpy()
            for name in ("start", "end")
        )
        deduped_offsets = (
            offsets
            - lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
        )
        deduped_texts = to_binary_array(
            np.delete(data, concat_ranges(starts, ends - starts)), deduped_offsets
        )
        yield batch.drop_columns("text").append_column("kept", deduped_texts)


def _element_text_offsets(list_array: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """For each element of a list column, return the start offset of its row's text."""
    return np.repeat(
        offsets[:-1], pc.list_value_length(list_array).fill_null(0).to_numpy()
    )


def _take_document_rows(
    batch: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(rows) for name in _DOCUMENT_KEY} | columns
    )
