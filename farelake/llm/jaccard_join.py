"""Group near-duplicate documents using an exact Jaccard self-join over word shingles.

1. Deduplicate identical texts, so that each distinct text is one *node*.
2. Split each node's parity sketch into signatures per size band, and drop signatures that occur only once.
3. Drop each node's most frequent signatures, up to its ``spare`` budget, to filter out boilerplate. Similar nodes
   are still guaranteed to share one of the remaining signatures.
4. Group nodes that share a signature into a *star*, keyed by the smallest node id (the *hub*). Every similar pair
   is therefore contained in a star.
5. Compare each star's nodes in *tiles* of bounded size. A tile verifies pairs only until they are connected, and
   returns a spanning forest. A large star's tiles are cross-compared only where the first pass left nodes unconnected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from farelake.llm.components import connected_components
from farelake.llm.parity_sketch import (
    BAND_MASK,
    ComparisonTile,
    generate_band_signatures,
)
from farelake.llm.ragged import (
    to_binary_array,
    rebatch_by_text_bytes,
    flatten_bytes,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from farelake.llm.shingles import (
    SHINGLE_WORDS,
    build_shingle_sets,
    hash_whitespace_tokens,
)
from farelake.llm.workspace import (
    Workspace,
    broadcast_if_small,
    hash128,
    adaptive_broadcasts_only,
    get_shuffle_partitions,
    persist_to_table,
    text_or_empty,
)
from farelake.operators.skew import skew_join_aggregate, repartition_for_fanout

_BATCH_BYTES = 4 << 20
_SHINGLES_PER_BUCKET = 1 << 20
# Minimum weight of a node in a tile, in shingles. This bounds the tile's pair count as well as its size in bytes.
_MIN_WEIGHT = 1 << 12
_PAIRS_PER_BATCH = 10_000
_MAX_BROADCAST_MASKS = 250_000


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose shingle sets satisfy ``100 * intersection >= percent * union``.

    Text is tokenized on ASCII whitespace, with A-Z lower-cased. Each set holds the distinct shingles of
    ``shingle_words`` words, identified by 64-bit hashes. A shorter text forms a single shingle. A null or blank text
    has no shingles and is never linked. There are no false negatives at any ``percent``, but below 60 the sketches
    prune few candidates. ``tile_shingles`` bounds per-task memory and does not affect the result.
    """

    percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    tile_shingles: int = 1 << 19

    def groups(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

        ``count_links`` adds ``n_links``, the number of other rows that a row links to directly. Exact duplicates are
        counted without being compared, but a group's distinct texts need an all-pairs comparison, which grouping
        alone avoids.

        Every row is treated as a document, even if its id is duplicated. Null ids sort last, so ``component_id`` is
        null only if all ids in the group are null. Empty input returns an empty result.
        """
        has_words = col("n_shingles") > 0
        keyed_docs = docs.select("doc_id", hash128(text_or_empty()).alias("text_key"))
        return keyed_docs.join(
            self._grouped_texts(docs, count_links).hint("merge"), "text_key"
        ).select(
            "doc_id",
            "n_shingles",
            when(has_words, col("first.doc_id"))
            .otherwise(col("doc_id"))
            .alias("component_id"),
            *(
                [when(has_words, col("n_links")).otherwise(0).alias("n_links")]
                if count_links
                else []
            ),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each group. Rows with null or blank text are always kept."""
        canonical = self._grouped_texts(docs).where(
            col("text_key") == col("first.text_key")
        )
        canonical = canonical.select(_row_key(col("first.doc_id"), col("text_key")))
        has_words = text_or_empty().rlike(r"\S")
        row_key = _row_key(col("doc_id"), hash128(col("text")))
        keyed_rows = docs.where(has_words).select(struct("*").alias("row"), row_key)
        row_num = row_number().over(
            Window.partitionBy("row_key").orderBy(xxhash64(col("row").cast("string")))
        )
        unique_rows = keyed_rows.withColumn("turn", row_num).where(col("turn") == 1)
        return (
            unique_rows.join(canonical.hint("merge"), "row_key")
            .select("row.*")
            .union(docs.where(~has_words))
        )

    def _grouped_texts(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return one row per distinct text with ``text_key``, ``n_shingles``, ``first`` and optionally ``n_links``.

        ``first`` identifies the canonical document of the text's group.
        """
        with Workspace(docs.sparkSession) as workspace, adaptive_broadcasts_only(
            docs.sparkSession
        ):
            nodes = workspace.table(self._nodes(docs))
            shared_signatures = workspace.table(self._shared_signatures(nodes))
            stars = workspace.table(
                _build_stars(
                    workspace.table(_select_rarest_signatures(shared_signatures, nodes))
                )
            )
            candidate_masks = broadcast_if_small(
                workspace.table(_build_node_bitmasks(stars)), _MAX_BROADCAST_MASKS
            )
            texts = workspace.table(
                _filter_by_bitmask(nodes.select("node", "text"), candidate_masks)
            )

            roots = connected_components(
                self._links(_split_stars_into_tiles(stars, self.tile_shingles), texts),
                workspace,
            )
            unresolved_stars = workspace.table(
                _find_unresolved_stars(stars, roots, self.tile_shingles)
            )
            if not unresolved_stars.isEmpty():
                cross_tiles = workspace.table(
                    _build_cross_partition_tiles(unresolved_stars, self.tile_shingles)
                )
                roots = connected_components(
                    roots.union(self._links(cross_tiles, texts)), workspace
                )

            members = _with_root(
                nodes.select("node", "doc_id", "text_key", "n_shingles", "copies"),
                roots,
            )
            sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
            canonical = members.groupBy("root").agg(F.min(sort_key).alias("first"))
            grouped, columns = skew_join_aggregate(members, canonical, ["root"]), [
                "text_key",
                "n_shingles",
                "first",
            ]
            if count_links:
                grouped = grouped.join(self._partners(members, texts), "node", "left")
                columns.append(
                    (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links")
                )
            return persist_to_table(grouped.select(*columns))

    def _sets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
        for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
            yield batch, build_shingle_sets(
                *hash_whitespace_tokens(batch["text"]), self.shingle_words
            )

    def _nodes(self, docs: DataFrame) -> DataFrame:
        """Return the distinct texts with their shingle counts, spare signature counts per band, and node ids.

        Node ids are stable only after the result has been materialized.
        """

        def add_shingle_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, sets in self._sets(batches):
                spare = [
                    [
                        (band, n)
                        for band, _, n in generate_band_signatures(
                            shingles, self.percent
                        )
                    ]
                    for shingles in sets
                ]
                batch = batch.append_column(
                    "n_shingles", pa.array(map(len, sets), pa.int64())
                )
                yield batch.append_column(
                    "spare", pa.array(spare, pa.map_(pa.int64(), pa.int64()))
                )

        texts = docs.groupBy(text_or_empty().alias("text")).agg(
            F.min("doc_id").cast("bigint").alias("doc_id"), count("*").alias("copies")
        )
        with_stats = texts.mapInArrow(
            add_shingle_stats,
            "text string, doc_id bigint, copies bigint, n_shingles bigint, spare map<bigint, bigint>",
        )
        return with_stats.withColumns(
            {"node": monotonically_increasing_id(), "text_key": hash128(col("text"))}
        )

    def _shared_signatures(self, nodes: DataFrame) -> DataFrame:
        """Return ``signature`` and ``node`` for signatures that occur in more than one node.

        There is nearly one signature per word in the corpus, so they are packed into arrays for the shuffle. The
        number of buckets (``lane``) scales with the corpus, and each bucket is processed by one task.
        """
        total_shingles = nodes.agg(F.sum("n_shingles")).first()[0] or 0
        num_buckets = max(
            get_shuffle_partitions(nodes), total_shingles // _SHINGLES_PER_BUCKET
        )

        def bucket_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, sets in self._sets(batches):
                node_ids, signatures = zip(
                    *(
                        (node, band_signatures)
                        for node, shingles in zip(batch["node"].to_pylist(), sets)
                        for _, band_signatures, _ in generate_band_signatures(
                            shingles, self.percent
                        )
                    )
                )
                yield _bucket_signatures(
                    np.concatenate(signatures),
                    np.repeat(node_ids, list(map(len, signatures))),
                    num_buckets,
                )

        bucketed = nodes.where(col("n_shingles") > 0).select("node", "text")
        bucketed = bucketed.mapInArrow(
            bucket_batches, "lane int, signatures binary, nodes binary"
        )
        by_bucket = bucketed.repartitionById(num_buckets, "lane").groupBy("lane")
        return by_bucket.applyInArrow(
            _find_shared_signatures, "signature bigint, node bigint"
        )

    def _links(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the verified links between the component roots of each tile's nodes."""
        return (
            self._compared(tiles, texts, ComparisonTile.spanning_links, "root")
            .toDF("node", "root")
            .distinct()
        )

    def _partners(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return ``node`` and ``partners``, the number of rows with a different text that link to it."""
        tiles = _build_all_pairs_tiles(members, self.tile_shingles)
        counts = self._compared(
            tiles, texts, ComparisonTile.link_counts, "node", "side", "copies"
        ).toDF("node", "partners")
        return counts.groupBy("node").agg(F.sum("partners").alias("partners"))

    def _compared(
        self,
        tiles: DataFrame,
        texts: DataFrame,
        method: Callable[..., list[tuple[int, int]]],
        *columns: str,
    ) -> DataFrame:
        """Apply a :class:`ComparisonTile` ``method`` to each tile's ``columns`` and return the integer pairs."""

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            members = (
                member
                for batch, sets in self._sets(batches)
                for member in zip(
                    batch["tile"].to_pylist(),
                    sets,
                    *(batch[name].to_pylist() for name in columns),
                )
            )
            pairs = []
            for _, tile in groupby(members, itemgetter(0)):
                _, sets, *values = zip(*tile)
                pairs += method(
                    ComparisonTile(sets, self.percent), *map(np.array, values)
                )
                if len(pairs) >= _PAIRS_PER_BATCH:
                    yield _pairs_to_record_batch(pairs)
                    pairs = []
            yield _pairs_to_record_batch(pairs)

        members = repartition_for_fanout(
            tiles.join(texts, "node").select("tile", "text", *columns), ["tile"]
        )
        return members.sortWithinPartitions("tile").mapInArrow(
            compare_tiles, "label bigint, value bigint"
        )


def _bucket_signatures(
    signatures: np.ndarray, nodes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack a batch's signatures by hash bucket, salting hot signatures to limit skew.

    A signature sends at most three entries to its own bucket. If it has four or more, all but two get the same salt
    and go to another bucket together, so both subsets are still detected as duplicates. The sort is stable so that a
    retried task, on any machine, assigns every entry to the same bucket.
    """
    order = np.argsort(signatures, kind="stable")
    runs = run_offsets(signatures[order])
    hot_runs = np.flatnonzero(np.diff(runs) >= 4)
    starts = runs[hot_runs]
    excess_counts = np.diff(runs)[hot_runs] - 2
    salted = signatures.copy()
    salted[order[concat_ranges(starts + 2, excess_counts)]] ^= np.repeat(
        ~nodes[order[starts]], excess_counts
    )

    bucket_ids = (splitmix64(salted.view(np.uint64)) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_offsets = run_offsets(bucket_ids[order])
    return pa.record_batch(
        {
            "lane": bucket_ids[order[bucket_offsets[:-1]]].astype(np.int32),
            "signatures": to_binary_array(signatures[order], bucket_offsets),
            "nodes": to_binary_array(nodes[order], bucket_offsets),
        }
    )


def _find_shared_signatures(lane: pa.Table) -> pa.Table:
    signatures, nodes = (
        flatten_bytes(lane[name].combine_chunks())[0].view(np.int64)
        for name in ("signatures", "nodes")
    )
    order = np.argsort(signatures)
    counts = np.diff(run_offsets(signatures[order]))
    duplicate_indices = order[np.repeat(counts > 1, counts)]
    return pa.table(
        {"signature": signatures[duplicate_indices], "node": nodes[duplicate_indices]}
    )


def _select_rarest_signatures(
    shared_signatures: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Drop each node's ``spare`` most frequent signatures per band and return the rest."""
    with_counts = skew_join_aggregate(
        shared_signatures, shared_signatures.groupBy("signature").count(), ["signature"]
    )
    by_frequency = Window.partitionBy("node", "band").orderBy(
        desc("count"), "signature"
    )
    spare_counts = nodes.select(
        "node", _node_weight(), explode("spare").alias("band", "spare")
    )
    return (
        with_counts.withColumn("band", col("signature").bitwiseAND(BAND_MASK))
        .withColumn("place", row_number().over(by_frequency))
        .join(spare_counts, ["node", "band"])
        .where(col("place") > col("spare"))
        .select("signature", "node", "weight")
    )


def _build_stars(signatures: DataFrame) -> DataFrame:
    """Group nodes that share a signature into stars, returning ``hub``, ``node`` and ``weight``.

    The thousands of signatures that near-duplicates share collapse into just a few stars.
    """
    hubs = signatures.groupBy("signature").agg(
        F.min("node").alias("hub"), count("*").alias("sharers")
    )
    members = skew_join_aggregate(
        signatures, hubs.where(col("sharers") > 1), ["signature"]
    )
    return members.select("hub", "node", "weight").distinct()


def _build_node_bitmasks(df: DataFrame) -> DataFrame:
    """Encode the node ids in ``df`` as a bitmap, with one ``mask`` per ``block`` of 64 consecutive ids."""
    return df.groupBy(_block_index().alias("block")).agg(
        bit_or(_node_bit()).alias("mask")
    )


def _filter_by_bitmask(df: DataFrame, masks: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose node bit is set in ``masks``."""
    is_set = col("mask").bitwiseAND(_node_bit()) != 0
    return df.join(masks, (_block_index() == col("block")) & is_set, "left_semi")


def _block_index() -> Column:
    return shiftright("node", 6)


def _node_bit() -> Column:
    return expr("shiftleft(1L, int(node & 63))")


def _split_stars_into_tiles(stars: DataFrame, tile_shingles: int) -> DataFrame:
    """Split each star into tiles. The hub is replicated to every tile, connecting them if it is a near-duplicate too."""
    members = skew_join_aggregate(
        stars, _count_star_partitions(stars, tile_shingles), ["hub"]
    )
    all_parts = sequence(lit(0), col("parts") - 1)
    parts = when(col("node") == col("hub"), all_parts).otherwise(
        array(_hash_partition_id("parts"))
    )
    return members.withColumn("part", explode(parts)).select(
        array("hub", "part").alias("tile"), "node", col("node").alias("root")
    )


def _find_unresolved_stars(
    stars: DataFrame, roots: DataFrame, tile_shingles: int
) -> DataFrame:
    """Return the members of stars that span multiple tiles and are not yet a single connected component."""
    large_stars = (
        _count_star_partitions(stars, tile_shingles)
        .where(col("parts") > 1)
        .select("hub")
    )
    return _assign_core_partitions(
        _with_root(skew_join_aggregate(stars, large_stars, ["hub"]), roots),
        tile_shingles,
    )


def _assign_core_partitions(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Add each star's ``core``, each node's partition (``part``) and how many it is compared with (``partners``).

    The core is the star's largest component by weight. Non-core nodes are compared with each other and with the core.
    The core is never compared with itself, so the cost of a large group of near-duplicates is linear in its size.
    """
    components = members.groupBy("hub", "root").agg(F.sum("weight").alias("weight"))
    cores = components.groupBy("hub").agg(
        F.max(struct("weight", "root"))["root"].alias("core"),
        ceil(F.max("weight") / tile_shingles).alias("core_parts"),
        ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("stray_parts"),
    )
    members = skew_join_aggregate(members, cores.where(col("stray_parts") > 0), ["hub"])

    in_core = col("root") == col("core")
    non_core_parts = col("stray_parts")
    part = when(in_core, non_core_parts + _hash_partition_id("core_parts")).otherwise(
        _hash_partition_id("stray_parts")
    )
    fanout = when(in_core, non_core_parts).otherwise(non_core_parts + col("core_parts"))
    return members.select(
        "hub",
        "node",
        "root",
        "weight",
        "core",
        part.alias("part"),
        fanout.alias("partners"),
    )


def _build_cross_partition_tiles(
    unresolved_stars: DataFrame, tile_shingles: int
) -> DataFrame:
    """Build tiles that compare the still unconnected nodes of a large star across its first-pass tiles.

    Stars with the same core mostly contain the same nodes, so they are merged into one ``pool`` whenever that yields
    fewer tile rows. A pool covers every pair in its stars, and has a negative hub id to distinguish it from them.
    """
    unpooled = unresolved_stars.withColumn("pool", bitwise_not("core"))
    pooled = unpooled.select(
        col("pool").alias("hub"), "node", "root", "weight"
    ).distinct()
    combined = unpooled.unionByName(
        _assign_core_partitions(pooled, tile_shingles).withColumn("pool", col("hub"))
    )
    is_pooled = col("hub") < 0
    fanout = col("partners")
    savings = combined.groupBy("pool").agg(
        F.sum(when(is_pooled, -fanout).otherwise(fanout)).alias("saved")
    )
    members = skew_join_aggregate(combined, savings, ["pool"]).where(
        is_pooled == (col("saved") > 0)
    )
    return members.withColumn("partner", explode(sequence(lit(0), fanout - 1))).select(
        _partition_pair_tile_key(col("part")), "node", "root"
    )


def _build_all_pairs_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Build tiles in which every pair of nodes in a group appears on opposite sides exactly once."""
    groups = members.select(col("root").alias("hub"), "node", "copies", _node_weight())
    sized = skew_join_aggregate(
        groups, _count_star_partitions(groups, tile_shingles), ["hub"]
    )
    part = _hash_partition_id("parts")
    replicated = sized.withColumn(
        "partner", explode(sequence(lit(0), col("parts") - 1))
    )
    return replicated.select(
        _partition_pair_tile_key(part),
        "node",
        (part - col("partner")).alias("side"),
        "copies",
    )


def _partition_pair_tile_key(part: Column) -> Column:
    return array("hub", least(part, "partner"), greatest(part, "partner")).alias("tile")


def _node_weight() -> Column:
    return greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight")


def _count_star_partitions(stars: DataFrame, tile_shingles: int) -> DataFrame:
    return stars.groupBy("hub").agg(
        ceil(F.sum("weight") / tile_shingles).alias("parts")
    )


def _hash_partition_id(num_partitions_col: str) -> Column:
    return pmod(xxhash64("hub", "node"), col(num_partitions_col))


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _pairs_to_record_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    labels, values = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.record_batch({"label": labels, "value": values})


def _row_key(doc_id: Column, text_key: Column) -> Column:
    return concat_ws(":", F.hex(text_key), doc_id).alias("row_key")
