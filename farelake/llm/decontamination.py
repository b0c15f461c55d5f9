"""Detect benchmark contamination in training documents.

Benchmark items are short and documents can be very long, so the similarity metric is containment: the fraction of
an item's shingles that appear in the document. The fraction of an item's smallest hashes found in a document is a
MinHash estimate of containment, and is independent of document length.

Items are partitioned by size. Each partition's sketch length slightly exceeds the number of shingles that its
largest item may be missing while still matching, so a contained item always reaches its minimum number of sketch
hits. Candidates are then verified against their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from farelake.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    rebatch_by_text_bytes,
    flatten_bytes,
    concat_ranges,
)
from farelake.llm.shingles import (
    SHINGLE_WORDS,
    hash_alphanumeric_tokens,
    intersection_size,
    build_shingle_sets,
)
from farelake.llm.workspace import (
    Workspace,
    broadcast_if_small,
    hash128,
    persist_to_table,
    text_or_empty,
)

_BATCH_BYTES = 2 << 20
_EXTRA_MINHASHES = 3
_FILTER_SLOTS = 1 << 24
_MAX_BROADCAST_KEYS = 1_000_000
_MATCH_SCHEMA = pa.schema(
    {"text_key": pa.binary(), "item_id": pa.int64(), "containment": pa.float64()}
)


@dataclass(frozen=True)
class ContaminationDetector:
    """Finds benchmark items (``item_id``, ``text``) with at least ``percent`` percent of their shingles in a document.

    Matching ignores case and punctuation, and treats each character as a word in scripts without spaces. An item
    shorter than ``shingle_words`` words matches only if the document contains its exact word sequence. Null or
    wordless text never matches, on either side. Duplicate benchmark rows count once. Documents are matched on text
    alone, so null and duplicate ids pass through. Either input may be empty.

    The search doesn't shuffle the corpus. The benchmark is broadcast in blocks of about ``block_shingles`` shingles,
    and each block requires one scan of the corpus.
    """

    percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    block_shingles: int = 4_000_000

    def leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``leaks``, an array of (``item_id``, ``containment``) sorted by item id."""
        leaks = sort_array(collect_list(struct("item_id", "containment")))
        leaks_by_text = persist_to_table(
            self._matches(docs, benchmark).groupBy("text_key").agg(leaks.alias("leaks"))
        )
        keyed_docs = docs.select("doc_id", hash128(text_or_empty()).alias("text_key"))
        return keyed_docs.join(leaks_by_text, "text_key", "left").select(
            "doc_id", coalesce("leaks", array()).alias("leaks")
        )

    def decontaminate(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that contain no benchmark item."""
        contaminated_keys = persist_to_table(
            self._matches(docs, benchmark).select("text_key").distinct()
        )
        keyed_docs = docs.select(
            struct("*").alias("row"), hash128(text_or_empty()).alias("text_key")
        )
        return keyed_docs.join(
            broadcast_if_small(contaminated_keys, _MAX_BROADCAST_KEYS),
            "text_key",
            "left_anti",
        ).select("row.*")

    def _matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``text_key``, ``item_id`` and ``containment`` for each distinct text and each item it contains."""
        spark = docs.sparkSession
        texts = docs.select(
            hash128(text_or_empty()).alias("text_key"),
            make_valid_utf8(text_or_empty()).alias("text"),
        )
        with Workspace(spark) as workspace:
            items = workspace.table(self._item_sets(benchmark))
            num_blocks = (
                items.agg(F.sum("size")).first()[0] or 0
            ) // self.block_shingles + 1
            item_block_id = pmod(xxhash64("item_id", "shingles"), lit(num_blocks))
            match_dfs = []
            for block_id in range(num_blocks):
                broadcast_items = spark.sparkContext.broadcast(
                    items.where(item_block_id == block_id).toArrow()
                )
                match_dfs.append(
                    persist_to_table(self._search(texts, broadcast_items).distinct())
                )
                broadcast_items.destroy()
        return reduce(DataFrame.union, match_dfs)

    def _item_sets(self, benchmark: DataFrame) -> DataFrame:
        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
                token_hashes, offsets = hash_alphanumeric_tokens(batch["text"])
                shingle_sets = build_shingle_sets(
                    token_hashes, offsets, self.shingle_words
                )
                sizes = np.array([len(shingles) for shingles in shingle_sets])
                shingles = to_binary_array(
                    np.concatenate(shingle_sets), lengths_to_offsets(sizes)
                )
                widths = np.minimum(np.diff(offsets), self.shingle_words)
                columns = {
                    "item_id": batch["item_id"],
                    "width": widths,
                    "size": sizes,
                    "shingles": shingles,
                }
                yield pa.record_batch(columns).filter(widths > 0)

        texts = benchmark.select(
            col("item_id").cast("bigint"),
            make_valid_utf8(text_or_empty()).alias("text"),
        )
        return texts.mapInArrow(
            shingle_batches,
            "item_id bigint, width bigint, size bigint, shingles binary",
        ).distinct()

    def _search(self, texts: DataFrame, broadcast_items: Broadcast) -> DataFrame:
        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            widths = broadcast_items.value["width"].to_numpy()
            indexes_by_width = {
                width: ContainmentIndex(
                    broadcast_items.value.filter(widths == width), self.percent
                )
                for width in np.unique(widths).tolist()
            }
            for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
                text_keys, (token_hashes, offsets) = batch[
                    "text_key"
                ].to_pylist(), hash_alphanumeric_tokens(batch["text"])
                matches = [
                    {
                        "text_key": text_key,
                        "item_id": item_id,
                        "containment": containment,
                    }
                    for width, index in indexes_by_width.items()
                    for text_key, shingles in zip(
                        text_keys, build_shingle_sets(token_hashes, offsets, width)
                    )
                    for item_id, containment in index.contained_in(shingles)
                ]
                yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)

        return texts.mapInArrow(
            search_batches, "text_key binary, item_id bigint, containment double"
        )


class ContainmentIndex:
    """An index of bottom-k MinHash sketches for one block of items, with k set by each item's size partition."""

    def __init__(self, items: pa.Table, percent: int):
        shingle_bytes, byte_offsets = flatten_bytes(items["shingles"].combine_chunks())
        self._item_ids = items["item_id"]
        self._shingles = shingle_bytes.view(np.uint64)
        self._bounds = byte_offsets // 8
        sizes = np.diff(self._bounds)
        self._needed = -(-sizes * percent // 100)

        partition_upper_bounds = 2 ** np.ceil(np.log2(sizes)).astype(np.int64)
        sketch_lengths = np.minimum(
            partition_upper_bounds * (100 - percent) // 100 + _EXTRA_MINHASHES, sizes
        )
        self._quota = sketch_lengths - (sizes - self._needed)

        minhashes = self._shingles[concat_ranges(self._bounds[:-1], sketch_lengths)]
        sort_order = np.argsort(minhashes)
        self._minhashes = minhashes[sort_order]
        self._owners = np.repeat(np.arange(len(sizes)), sketch_lengths)[sort_order]
        self._occupied = np.zeros(_FILTER_SLOTS, bool)
        self._occupied[minhashes % _FILTER_SLOTS] = True

    def contained_in(
        self, doc_shingles: np.ndarray
    ) -> Iterator[tuple[int | None, float]]:
        """Yield the id and exact containment of each item that meets the containment threshold in ``doc_shingles``."""
        candidate_hashes = doc_shingles[
            self._occupied[doc_shingles.view(np.int64) & (_FILTER_SLOTS - 1)]
        ]
        if not len(candidate_hashes):
            return
        starts, ends = (
            np.searchsorted(self._minhashes, candidate_hashes, side)
            for side in ("left", "right")
        )
        item_indices, hit_counts = np.unique(
            self._owners[concat_ranges(starts, ends - starts)], return_counts=True
        )
        for item_index in item_indices[
            hit_counts >= self._quota[item_indices]
        ].tolist():
            item_shingles = self._shingles[
                self._bounds[item_index] : self._bounds[item_index + 1]
            ]
            overlap = intersection_size(item_shingles, doc_shingles)
            if overlap >= self._needed[item_index]:
                yield self._item_ids[item_index].as_py(), overlap / len(item_shingles)
