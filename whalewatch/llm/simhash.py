"""Cluster near-duplicate documents by SimHash, using vantage-point trees for exact search.

A small routing tree shards the distinct fingerprints by Hamming distance. Each fingerprint has a
primary row in one shard and replicas in other shards whose boundary is within the search radius.
Oversized shards are split recursively until they fit in a task. Each shard indexes its primaries
in its own tree and queries it with both primaries and replicas. The resulting edges are merged
into connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewatch.llm.arrays import lengths_to_bounds, owners, concat_ranges, run_bounds
from whalewatch.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    local_connected_components,
)
from whalewatch.llm.rows import select_documents_by_key, row_key
from whalewatch.llm.texts import ByteBatch, WordBatch
from whalewatch.llm.vantage_tree import VantageTree
from whalewatch.llm.workers import Columns, make_arrow_udf, map_partitions
from whalewatch.operators.relational import union_by_name
from whalewatch.operators.skew import join_lookup
from whalewatch.sizing import get_shuffle_partitions
from whalewatch.storage import stored

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_LEAF_SIZE = 96
_SAMPLE_PER_SHARD = 128
_EDGE_BATCH_SIZE = 2**18
# Split a shard when its primary row count exceeds this multiple of the target shard size.
_SHARD_SKEW_FACTOR = 8


@dataclass(frozen=True)
class SimHashSettings:
    """Fingerprints hash shingles of `shingle_words` words and match within `max_distance` bits.

    The other settings only affect performance. A shard holds about `shard_size` fingerprints, and
    at most eight times that. Replication grows with the depth of the routing tree, so one tree
    covers about `tree_span` fingerprints. Larger corpora are first bucketed by each of
    `max_distance + 1` disjoint bit fields; any two matching fingerprints agree on at least one.
    """

    shingle_words: int = 3
    max_distance: int = 3
    shard_size: int = 2**15
    tree_span: int = 2**20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < _FINGERPRINT_BITS:
            raise ValueError(
                "shingles need a word, and the distance must be from 0 to 63 bits"
            )
        if min(self.shard_size, self.tree_span) < 1:
            raise ValueError("shards and trees must have room for a fingerprint")


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each document's hex `fingerprint` and the `component_id` of its cluster.

    Only ASCII letters are lower-cased. A fingerprint bit is set if it is set in the XXH64 of more
    than half the shingles, counting duplicates; a text shorter than a shingle is one shingle. Null
    and blank texts have fingerprint 0, which is matched like any other. A cluster is a connected
    component, identified by its smallest `doc_id`, or null if all its ids are null. Duplicate input
    rows are preserved in the output.
    """
    fingerprints = stored(
        _compute_fingerprints(docs, settings, F.col("doc_id")), "fingerprints"
    )
    nodes = _cluster_fingerprints(fingerprints, settings)
    components = stored(
        nodes.groupBy("root").agg(F.min("claim").alias("component_id")), "groups"
    )
    node_components = join_lookup(nodes, components, ["root"]).select(
        "node", "component_id"
    )
    return join_lookup(
        fingerprints, stored(node_components, "fingerprint-groups"), ["node"]
    ).select(
        F.col("claim").alias("doc_id"),
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one row with the smallest `doc_id` from each `find_near_duplicates` cluster."""
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), *row_key())
    nodes = _cluster_fingerprints(
        _compute_fingerprints(docs, settings, sort_key), settings
    )
    representatives = nodes.groupBy("root").agg(F.min("claim").alias("winner"))
    return select_documents_by_key(docs, representatives.select("winner.*"))


def build_similarity_edges(
    nodes: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Build edges between distinct `node` fingerprints, with the same connectivity as all matches."""
    # Set the partition count explicitly: the rows are tiny, so AQE would coalesce the partitions.
    num_partitions = get_shuffle_partitions(nodes.sparkSession)
    sharded = shard_fingerprints(nodes, settings).repartition(num_partitions, "shard")
    return map_partitions(
        sharded.sortWithinPartitions("shard", "visits", "node"),
        partial(_search_shards, reach=settings.max_distance),
        EDGE_SCHEMA,
    )


def shard_fingerprints(
    nodes: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Assign each `node` to its `shard` values; `visits` is true for replicas, false for primaries.

    Any two matching fingerprints share a shard in which at least one of them is a primary.
    """
    num_nodes = nodes.count()
    num_fields = settings.max_distance + 1
    field_bits = min(
        math.ceil(math.log2(max(num_nodes / settings.tree_span, 1))),
        _FINGERPRINT_BITS // num_fields,
    )
    masks = sorted(
        {(2**field_bits - 1) << (field * field_bits) for field in range(num_fields)}
    )
    num_shards = math.ceil(max(num_nodes >> field_bits, 1) / settings.shard_size)
    sample = (
        nodes.orderBy(F.xxhash64("node"))
        .limit(num_shards * _SAMPLE_PER_SHARD)
        .toArrow()
    )
    tree = VantageTree(
        sample["node"].to_numpy().view(np.uint64), _SAMPLE_PER_SHARD * 3 // 2
    )

    routed = map_partitions(
        nodes,
        partial(_route_to_shards, tree=tree, masks=masks, reach=settings.max_distance),
        "field int, field_value bigint, leaf int, visits boolean, node bigint",
    ).select(
        F.xxhash64("field", "field_value", "leaf").alias("shard"), "visits", "node"
    )
    max_size = _SHARD_SKEW_FACTOR * settings.shard_size
    return (
        routed
        if num_nodes <= max_size
        else _split_oversized_shards(routed, max_size, settings.max_distance)
    )


def simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the SimHash of each text, reinterpreted as a signed 64-bit integer."""
    words = WordBatch(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    row_indices = owners(lengths_to_bounds(shingle_counts))
    shingle_starts = concat_ranges(
        words.bounds[:-1], words.bounds[:-1] + shingle_counts
    )
    shingle_stops = np.minimum(
        shingle_starts + shingle_words, words.bounds[1:][row_indices]
    )

    text_bytes = ByteBatch(
        words.cut(words.bounds[:1], words.bounds[-1:])
    ).values.tobytes()
    byte_offsets = lengths_to_bounds(pc.binary_length(words.values).to_numpy() + 1)
    bit_counts = np.zeros((len(texts), _FINGERPRINT_BITS), np.int64)
    for chunk_start in range(0, len(row_indices), _SHINGLE_BATCH_SIZE):
        chunk = slice(chunk_start, chunk_start + _SHINGLE_BATCH_SIZE)
        spans = zip(
            byte_offsets[shingle_starts[chunk]].tolist(),
            (byte_offsets[shingle_stops[chunk]] - 1).tolist(),
        )
        digests = b"".join(
            [xxhash.xxh64_digest(text_bytes[a:b], _HASH_SEED) for a, b in spans]
        )
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        for start, stop in pairwise(run_bounds(row_indices[chunk])):
            bit_counts[row_indices[chunk_start + start]] += bits[start:stop].sum(
                axis=0, dtype=np.uint16
            )
    majority_bits = np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1)
    return pa.array(majority_bits.view(">i8").ravel().astype(np.int64))


def _compute_fingerprints(
    docs: DataFrame, settings: SimHashSettings, sort_key: Column
) -> DataFrame:
    """Return each fingerprint as `node`, with `sort_key` as `claim` to pick a representative."""
    hasher = partial(simhashes, shingle_words=settings.shingle_words)
    simhash_udf = make_arrow_udf(docs.sparkSession, hasher, "bigint", may_inline=False)
    return docs.select(
        sort_key.alias("claim"), simhash_udf(F.col("text").cast("string")).alias("node")
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return each distinct `node`, its minimum `claim`, and its component's minimum node as `root`.

    Duplicate fingerprints are combined map-side before the first shuffle and never reach the search.
    """
    nodes = stored(
        fingerprints.groupBy("node").agg(F.min("claim").alias("claim")), "nodes"
    )
    roots = connected_components(build_similarity_edges(nodes.select("node"), settings))
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _route_to_shards(
    batches: Iterator[pa.RecordBatch], tree: VantageTree, masks: list[int], reach: int
) -> Iterator[Columns]:
    """Route each fingerprint to its primary shard and replicate it to the required neighbours."""
    for batch in batches:
        nodes = batch["node"].to_numpy().view(np.uint64)
        primary_leaves = np.empty(len(nodes), np.int64)
        for leaf, primary_indices in tree.search(nodes, 0):
            primary_leaves[primary_indices] = leaf
        for leaf, indices in tree.search(nodes, reach):
            # Two shards only need replication in one direction; choose by parity to balance load.
            primary = primary_leaves[indices]
            indices = indices[
                (primary == leaf) | (((primary + leaf) % 2 == 1) == (primary < leaf))
            ]
            for field, mask in enumerate(masks):
                yield {
                    "field": np.full(len(indices), field),
                    "field_value": (nodes[indices] & np.uint64(mask)).view(np.int64),
                    "leaf": np.full(len(indices), leaf),
                    "visits": primary_leaves[indices] != leaf,
                    "node": nodes[indices].view(np.int64),
                }


def _split_oversized_shards(sharded: DataFrame, max_size: int, reach: int) -> DataFrame:
    """Repeatedly split shards until none has more than `max_size` primary rows.

    Near-duplicates of one text share bit fields, so the initial shards can be heavily skewed.
    """
    finalized = []
    while True:
        sharded = stored(sharded, "shards")
        sizes = (
            sharded.filter("NOT visits")
            .groupBy("shard")
            .agg(
                F.count("*").alias("residents"),
                F.min_by("node", F.xxhash64("shard", "node")).alias("vantage"),
            )
        )
        oversized = stored(
            sizes.filter(F.col("residents") > max_size), "crowded-shards"
        )
        if oversized.isEmpty():
            return union_by_name([*finalized, sharded])
        finalized.append(join_lookup(sharded, oversized, ["shard"], "left_anti"))
        sharded = _split_shards(join_lookup(sharded, oversized, ["shard"]), reach)


def _split_shards(sharded: DataFrame, reach: int) -> DataFrame:
    """Split each shard in two at the median distance of its primaries from its `vantage` point.

    Primaries just outside the radius are replicated to the inner shard. Existing replicas go to
    every side within `reach` bits.
    """
    distance = F.bit_count(F.col("node").bitwiseXOR(F.col("vantage")))
    # The vantage point is inside and the farthest primary outside, so every split makes progress.
    split_radius = F.least(F.floor(F.median(distance)), F.max(distance) - 1)
    radii = stored(
        sharded.filter("NOT visits").groupBy("shard").agg(split_radius.alias("radius")),
        "radii",
    )
    radius = F.col("radius")
    is_replica = F.col("visits")
    inside = F.when(distance <= radius + reach, False)
    outside = F.when(
        distance > F.when(is_replica, radius - reach).otherwise(radius), True
    )
    return (
        join_lookup(sharded, radii, ["shard"])
        .withColumn("is_outside", F.explode(F.array_compact(F.array(inside, outside))))
        .select(
            F.xxhash64("shard", "is_outside").alias("shard"),
            (is_replica | (F.col("is_outside") != (distance > radius))).alias("visits"),
            "node",
        )
    )


def _search_shards(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[Columns]:
    """Find each shard's matching pairs and reduce them to star edges with the same connectivity."""
    for tree, queries in _queries_by_shard(batches):
        pair_buffer, num_pairs = [], 0
        for pair_batch in tree.pairs(queries, reach):
            pair_buffer.append(pair_batch)
            num_pairs += len(pair_batch[0])
            if num_pairs >= _EDGE_BATCH_SIZE:
                yield _to_star_edges(pair_buffer)
                pair_buffer, num_pairs = [], 0
        if num_pairs:
            yield _to_star_edges(pair_buffer)


def _queries_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[VantageTree, np.ndarray]]:
    """Yield each shard's tree with its primaries, then with each streamed batch of its replicas."""
    current_shard, primaries, tree = None, [], None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        nodes = batch["node"].to_numpy().view(np.uint64)
        is_replica = batch["visits"].to_numpy(zero_copy_only=False)
        for start, stop in pairwise(
            np.union1d(run_bounds(shards), run_bounds(is_replica))
        ):
            if primaries and (is_replica[start] or shards[start] != current_shard):
                tree = VantageTree(np.concatenate(primaries), _LEAF_SIZE)
                primaries = []
                yield tree, np.concatenate(tree.leaves)
            if shards[start] != current_shard:
                current_shard, tree = shards[start], None
            if not is_replica[start]:
                primaries.append(nodes[start:stop])
            elif tree:
                yield tree, nodes[start:stop]
    if primaries:
        points = np.concatenate(primaries)
        yield VantageTree(points, _LEAF_SIZE), points


def _to_star_edges(pairs: list[tuple[np.ndarray, np.ndarray]]) -> Columns:
    left, right = (np.concatenate(side).view(np.int64) for side in zip(*pairs))
    nodes, roots = local_connected_components(left, right)
    return {"node": nodes, "root": roots}
