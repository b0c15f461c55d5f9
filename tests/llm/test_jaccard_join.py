"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import collect_list

from farelake.llm.components import connected_components
from farelake.llm.jaccard_join import (
    JaccardJoin,
    _build_cross_partition_tiles,
    _find_unresolved_stars,
)
from farelake.llm.parity_sketch import generate_band_signatures, build_parity_sketch
from farelake.llm.queries import near_duplicate_groups
from farelake.llm.workspace import Workspace
from farelake.sources.scratch import ScratchFolder
from tests.building import collect_sorted_rows
from tests.llm.brute_force import jaccard_groups, jaccard_link_counts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    sort_rows,
    generate_text,
    read_sample_rows,
)


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def make_near_duplicates():
    rng = Random(1)
    texts = [
        apply_random_edits(
            generate_text(size, size), rng.random(), rng.randint(0, size // 25 + 1)
        )
        for size in (6, 9, 19, 21, 66, 70, 255, 262, 1030)
        for _ in range(12)
    ]
    texts += [
        apply_random_edits(generate_text(1, 150), seed, rng.randint(0, 7))
        for seed in range(120)
    ]
    texts += [
        f"{generate_text(2, 30)} {generate_text(seed, rng.randint(1, 12))}"
        for seed in range(100, 160)
    ]
    texts += [make_numbered_words(start, start + 100) for start in range(0, 400, 10)]
    rng.shuffle(texts)
    return list(enumerate(texts, start=1000))


def get_broadcast_join_keys(df):
    """Return the right-side keys of the plan's broadcast joins. An unexecuted plan has no runtime statistics."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        re.sub(r"#\d+L?", "", key)
        for key in re.findall(r"BroadcastHashJoin \[.*?\], \[(.*?)\]", plan)
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    assert collect_sorted_rows(near_duplicate_groups(spark, sample_dir)) == sort_rows(
        jaccard_groups(read_sample_rows(sample_dir))
    )


@pytest.mark.parametrize(
    "join", [JaccardJoin(tile_shingles=8000), JaccardJoin(percent=50, shingle_words=3)]
)
def test_groups_chains_large_clusters_boilerplate_and_edge_cases(spark, join):
    rows = make_near_duplicates() + EDGE_CASE_ROWS
    expected = jaccard_groups(rows, join.percent, join.shingle_words)
    assert collect_sorted_rows(join.groups(documents(spark, rows))) == sort_rows(
        expected
    )


def test_counts_each_link_once_across_tiles_and_exact_duplicates(spark):
    rows = make_near_duplicates() + make_near_duplicates()[:40] + EDGE_CASE_ROWS
    expected = [
        (*group, n_links)
        for group, n_links in zip(jaccard_groups(rows), jaccard_link_counts(rows))
    ]
    join = JaccardJoin(tile_shingles=40_000)
    assert collect_sorted_rows(
        join.groups(documents(spark, rows), count_links=True)
    ) == sort_rows(expected)
    assert (
        collect_sorted_rows(join.groups(documents(spark, []), count_links=True)) == []
    )


def test_deduplicate_keeps_one_row_per_group(spark):
    rows = [
        # A Jaccard similarity of 3/4 is exactly at the threshold; 2/3 is below it.
        *[
            (2, make_numbered_words(0, 8)),
            (1, make_numbered_words(0, 7)),
            (3, make_numbered_words(20, 27)),
            (4, make_numbered_words(20, 26)),
        ],
        *[
            (6, "Few\twords"),
            (5, "few  WORDS"),
            (5, "few  WORDS"),
            (None, "few words"),
            (7, "Élan"),
            (8, "élan"),
        ],
        *[(9, None), (10, ""), (11, ""), (None, "nameless")],
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        1,
        3,
        4,
        5,
        7,
        8,
        9,
        10,
        11,
        None,
    ]


def test_deduplicate_broadcasts_only_node_masks_without_runtime_statistics(
    spark, monkeypatch
):
    join_keys = []
    original_table = ScratchFolder.table
    monkeypatch.setattr(
        ScratchFolder,
        "table",
        lambda self, df: join_keys.extend(get_broadcast_join_keys(df))
        or original_table(self, df),
    )
    rows = make_near_duplicates()
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    deduplicated_df = JaccardJoin(tile_shingles=40_000).deduplicate(
        documents(spark, rows)
    )
    assert join_keys + get_broadcast_join_keys(deduplicated_df) == ["block"]
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sorted(
        {(group_id,) for _, _, group_id in jaccard_groups(rows)}
    )
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold


def test_groups_are_joined_to_documents_without_broadcast(spark):
    groups_df = JaccardJoin().groups(
        documents(
            spark,
            [(1, make_numbered_words(0, 8)), (2, make_numbered_words(0, 7)), (3, None)],
        )
    )
    assert collect_sorted_rows(groups_df) == [(1, 4, 1), (2, 3, 1), (3, 0, 3)]
    assert get_broadcast_join_keys(groups_df) == []


def test_stars_sharing_a_component_are_merged_only_when_cheaper(spark):
    overlapping_stars = {hub: {*range(hub, 20), *range(100, 108)} for hub in range(6)}
    disjoint_stars = {
        hub: {*range(hub, hub + 4), hub + 1000} for hub in range(200, 240, 4)
    }
    nodes_by_hub = overlapping_stars | disjoint_stars
    root_by_node = {node: 0 for node in range(20)} | {
        node: 200 for node in range(200, 240)
    }
    rows = [(hub, node, 1) for hub, nodes in nodes_by_hub.items() for node in nodes]
    stars_df = spark.createDataFrame(rows, "hub bigint, node bigint, weight bigint")
    roots_df = spark.createDataFrame(root_by_node.items(), "node bigint, root bigint")
    with Workspace(spark) as workspace:
        tiles_df = _build_cross_partition_tiles(
            workspace.table(_find_unresolved_stars(stars_df, roots_df, 4)), 4
        )
        tiles = [
            sorted(nodes)
            for _, nodes in tiles_df.groupBy("tile").agg(collect_list("node")).collect()
        ]

    pairs = {
        pair
        for nodes in nodes_by_hub.values()
        for pair in combinations(sorted(nodes), 2)
    }
    unconnected_pairs = {
        (a, b) for a, b in pairs if root_by_node.get(a, a) != root_by_node.get(b, b)
    }
    assert unconnected_pairs <= {
        pair for nodes in tiles for pair in combinations(nodes, 2)
    }
    # Merged star: 20 nodes are in 2 tiles each and 8 are in 7. Each of the other ten: 4 nodes are in 1 and 1 is in 2.
    assert sum(map(len, tiles)) == 20 * 2 + 8 * 7 + 10 * (4 + 2)


def test_connected_components_of_long_chain_and_star(spark):
    chain = Random(2).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((999, node) for node in range(100, 200))]
    with Workspace(spark) as workspace:
        roots = dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), workspace
            ).collect()
        )
    assert roots == {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys([*range(101, 200), 999], 100),
    }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 3000), st.floats(0, 1), st.integers(40, 100), st.integers(0, 2**32)
)
def test_signature_overlap_exceeds_slack_for_sets_at_threshold(
    n_shared, split_ratio, percent, seed
):
    n_different = n_shared * 100 // percent - n_shared
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, n_shared + n_different, np.uint64
    )
    n_left_only = int(n_different * split_ratio)
    left = np.sort(hashes[: n_shared + n_left_only])
    right = np.sort(hashes[n_left_only:])
    assert (
        np.bitwise_count(
            build_parity_sketch(left, 512) ^ build_parity_sketch(right, 512)
        ).sum()
        <= n_different
    )

    left_bands, right_bands = (
        {
            band: (set(signatures), slack)
            for band, signatures, slack in generate_band_signatures(s, percent)
        }
        for s in (left, right)
    )
    band = max(min(left_bands), min(right_bands))
    assert len(left_bands[band][0] & right_bands[band][0]) > max(
        left_bands[band][1], right_bands[band][1]
    )
