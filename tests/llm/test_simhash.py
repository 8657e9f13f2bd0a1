"""Test SimHash fingerprints, vantage-point search and connected components against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import sort_rows, collect_sorted_rows, table
from tests.llm.corpora import (
    make_skewed_documents,
    documents,
    max_partition_share,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    split_words,
)
from whalewatch.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    local_connected_components,
)
from whalewatch.llm.queries import simhash_dedup
from whalewatch.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
    build_similarity_edges,
    shard_fingerprints,
)
from whalewatch.llm.vantage_tree import VantageTree


def reference_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_near_pairs(points: np.ndarray, reach: int) -> list[tuple[int, int]]:
    bits = points.view(np.uint64)
    left, right = np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= reach)
    return [
        (a, b) for a, b in zip(points[left].tolist(), points[right].tolist()) if a != b
    ]


def reference_connected_components(pairs: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to its component's root (the minimum node), omitting the roots themselves."""
    components = {node: {node} for pair in pairs for node in pair}
    for left, right in pairs:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


def make_random_walk_fingerprints(
    seed: int, num_walks: int, num_steps: int
) -> np.ndarray:
    """Return sorted, distinct fingerprints from random walks that flip one to four bits per step."""
    rng, points = random.Random(seed), set()
    for _ in range(num_walks):
        point = rng.getrandbits(64)
        for _ in range(num_steps):
            point ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            points.add(point)
    return np.array(sorted(points), np.uint64)


def test_simhash_dedup_matches_brute_force(spark, corpus):
    rows = [
        (i, reference_fingerprint(t))
        for i, t in read_table_rows(corpus, "documents", "doc_id", "text")
    ]
    roots = reference_connected_components(
        reference_near_pairs(np.array([bits for _, bits in rows], np.uint64), 3)
    )
    component_ids = {}
    for doc_id, bits in sort_rows(rows):
        component_ids.setdefault(roots.get(bits, bits), doc_id)
    expected = [
        (doc_id, f"{bits:016x}", component_ids[roots.get(bits, bits)])
        for doc_id, bits in rows
    ]
    assert collect_sorted_rows(simhash_dedup(spark, corpus)) == sort_rows(expected)


@settings(deadline=None, max_examples=30)
@given(st.integers(), st.integers(0, 8), st.integers(1, 20))
def test_vantage_tree_pairs_match_brute_force(seed, reach, leaf_size):
    points = make_random_walk_fingerprints(seed, 20, 10)
    batches = VantageTree(points, leaf_size).pairs(points, reach)
    pairs = [
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    ]
    assert sorted(pairs) == reference_near_pairs(points, reach)


def test_vantage_tree_search_prunes_most_leaves():
    points = make_random_walk_fingerprints(0, 20_000, 1)
    tree = VantageTree(points, 32)
    leaf_visits = sum(len(queries) for _, queries in tree.search(points, 3))
    assert leaf_visits < 0.15 * len(points) * len(tree.leaves)


@pytest.mark.parametrize(
    "layout",
    [
        SimHashSettings(),
        SimHashSettings(shard_size=100),
        SimHashSettings(shard_size=20, tree_span=400),
    ],
)
def test_sharding_preserves_connected_components(spark, as_if_large, layout):
    points = make_random_walk_fingerprints(1, 150, 20).view(np.int64)
    nodes = table(spark, "node bigint", *zip(points.tolist()))
    components = connected_components(build_similarity_edges(nodes, layout))
    assert collect_sorted_rows(components) == sorted(
        reference_connected_components(reference_near_pairs(points, 3)).items()
    )


def test_shard_size_is_bounded_when_fingerprints_share_bit_fields(spark):
    points = np.unique(make_random_walk_fingerprints(2, 36, 20) << np.uint64(32)).view(
        np.int64
    )
    nodes = table(spark, "node bigint", *zip(points.tolist()))
    shards = shard_fingerprints(nodes, SimHashSettings(shard_size=20, tree_span=20))
    primary_shards = defaultdict(set)
    all_shards = defaultdict(set)
    nodes_by_shard = defaultdict(set)
    for shard, is_probe, node in collect_sorted_rows(shards):
        all_shards[node].add(shard)
        if not is_probe:
            primary_shards[node].add(shard)
            nodes_by_shard[shard].add(node)
    assert max(map(len, nodes_by_shard.values())) <= 8 * 20 < len(points) / 3
    assert all(
        primary_shards[a] & all_shards[b] or primary_shards[b] & all_shards[a]
        for a, b in reference_near_pairs(points, 3)
    )


def test_connected_components_handle_long_chains_and_high_degree_nodes(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    pairs = [
        *zip(chain, chain[1:]),
        *((5000, neighbor) for neighbor in range(1000, 1100)),
    ]
    expected = sorted(reference_connected_components(pairs).items())
    edges = table(spark, EDGE_SCHEMA, *((max(pair), min(pair)) for pair in pairs))
    assert collect_sorted_rows(connected_components(edges)) == expected
    assert list(zip(*local_connected_components(*np.array(pairs).T))) == expected


def test_drops_near_duplicates_and_keeps_distinct_documents(spark):
    original = generate_text(1, 3000)
    rows = [(1, original + " postscript"), (2, original), (3, generate_text(2, 3000))]
    assert collect_sorted_rows(
        drop_near_duplicates(documents(spark, rows)), "doc_id"
    ) == [(1,), (3,)]


def test_drop_near_duplicates_keeps_one_unchanged_row_per_component(spark):
    docs = documents(spark, make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs)
    components_df = find_near_duplicates(docs)
    groups = components_df.select("component_id", "fingerprint").distinct()
    assert deduplicated_df.dtypes == docs.dtypes and set(
        collect_sorted_rows(deduplicated_df)
    ) <= set(collect_sorted_rows(docs))
    assert collect_sorted_rows(deduplicated_df, "doc_id") == collect_sorted_rows(
        groups, "component_id"
    )


def test_large_duplicate_group_does_not_skew_partitions(
    spark, without_adaptive_execution
):
    components_df = find_near_duplicates(make_skewed_documents(spark))
    assert collect_sorted_rows(components_df, "doc_id", "component_id") == [
        (n, n % 2 * n) for n in range(4000)
    ]
    assert max_partition_share(components_df) < 0.3
