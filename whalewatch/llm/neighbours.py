"""Approximate nearest neighbour search by inner product, using cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query probes several. Candidates that share
a bucket with a query are scored exactly. The bucket count grows with the dataset, and the probe
count is tuned on a sample of the queries, whose exact neighbours are computed in one extra scan.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whalewatch.llm.arrays import to_list_array, flatten, owners, run_bounds
from whalewatch.llm.cross_polytope import CrossPolytopeHash
from whalewatch.llm.workers import Columns, map_partitions, rebatch_by_group
from whalewatch.operators.relational import union_by_name
from whalewatch.sizing import get_shuffle_partitions
from whalewatch.storage import (
    Workspace,
    read_json,
    stored,
    workspace,
    write_json_atomic,
)

_log = logging.getLogger(__name__)

_DUPLICATE_SALT_BUCKETS = 64
# Multiplier for the probe count when retrying a search that found too few neighbours.
_PROBE_GROWTH_FACTOR = 8
# Maximum number of rows or scores that a task produces per step.
_ROW_BATCH_SIZE = 2**14
_SCORE_BATCH_SIZE = 2**20
_MATCHES_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"


@dataclass(frozen=True)
class SearchSettings:
    """Indexing and search parameters.

    The index has `tables` hash tables with about `bucket_rows` vectors per bucket. Oversized buckets
    are split into tiles of about `tile_rows` vectors and queries. The probe count is increased until
    a sample of `tuning_queries` queries reaches the target `recall`.
    """

    tables: int = 8
    bucket_rows: int = 512
    tile_rows: int = 2048
    recall: float = 0.96
    tuning_queries: int = 256
    seed: int = 42


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find each query's approximate top `k` vectors by inner product, excluding its own id.

    Both inputs have an integer `vec_id` and an array `embedding`. Rows are ignored if the id or
    vector is null, or the vector is zero or has a null or non-finite component. Shorter vectors
    are zero-padded. Duplicate ids are returned once, with their best score. A query with fewer than
    `k` results is retried with more probes until it has `k` or has probed every bucket.

    Returns `query_id`, `rank` (1-based; ties go to the smaller id), `vec_id` and `score`, the inner
    product of the original vectors in double precision, summed in order.
    """
    with workspace(vectors.sparkSession) as work:
        index = _build_index(vectors, k, settings, work)
        return replace(index, rows=work.store(index.rows)).search(queries, k)


@dataclass(frozen=True)
class VectorIndex:
    """A reusable LSH index that supports searches for up to `max_k` neighbours.

    `rows` holds each `vec_id` and `vector` with its `buckets`: one of `2 ** bits` buckets per table.
    """

    rows: DataFrame
    dimension: int
    bits: int
    max_k: int
    settings: SearchSettings

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str,
        max_k: int = 20,
        settings: SearchSettings = SearchSettings(),
    ) -> VectorIndex:
        """Index the valid vectors in a new directory, which cannot be loaded until fully written."""
        spark = vectors.sparkSession
        with workspace(spark) as work:
            index = _build_index(vectors, max_k, settings, work)
            index.rows.write.parquet(f"{path}/vectors", compression="zstd")
        layout = {"dimension": index.dimension, "bits": index.bits, "max_k": max_k}
        write_json_atomic(
            spark,
            f"{path}/index.json",
            {"layout": layout, "settings": asdict(settings)},
        )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        metadata = read_json(spark, f"{path}/index.json")
        rows = spark.read.parquet(f"{path}/vectors")
        return cls(
            rows, **metadata["layout"], settings=SearchSettings(**metadata["settings"])
        )

    @property
    def tables(self) -> list[CrossPolytopeHash]:
        return [
            CrossPolytopeHash(self.dimension, self.bits, (self.settings.seed, table))
            for table in range(self.settings.tables)
        ]

    def search(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Search the indexed vectors. See `nearest_neighbours` for semantics and output columns."""
        if not 1 <= k <= self.max_k:
            raise ValueError(f"this index finds 1 to {self.max_k} neighbours, not {k}")
        kernel = _SearchKernel(self.tables, self.dimension, k)
        # Truncate queries to the index dimension; extra components would only be multiplied by zeros.
        pending = _filter_valid_vectors(queries).withColumn(
            "vector", F.slice("vector", 1, self.dimension)
        )
        with workspace(queries.sparkSession) as work:
            pending, results = work.store(pending), []
            probes = _tune_probes(
                kernel, self.rows.drop("buckets"), pending, self.settings
            )
            while True:
                bucketed_queries = work.store(kernel.in_buckets(pending, probes))
                tiles = _partition_into_tiles(
                    self.rows, bucketed_queries, self.settings.tile_rows, work
                )
                matches = map_partitions(tiles, kernel.rank_tiles, _MATCHES_SCHEMA)
                neighbours = stored(_merge(matches, k), "neighbours")
                completed_ids = neighbours.filter(F.col("rank") == k).select("query_id")
                pending = work.store(
                    pending.join(completed_ids.toDF("vec_id"), "vec_id", "anti")
                )
                if probes >= 2 ** self.bits or pending.isEmpty():
                    return union_by_name([*results, neighbours])
                results.append(neighbours.join(completed_ids, "query_id", "semi"))
                probes *= _PROBE_GROWTH_FACTOR


def _build_index(
    vectors: DataFrame, max_k: int, settings: SearchSettings, work: Workspace
) -> VectorIndex:
    """Build an index sized for the valid vectors. Its `rows` are not yet materialized."""
    rows = work.store(
        _drop_excess_duplicates(_filter_valid_vectors(vectors), max_k + 1)
    )
    count, dimension = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    bits = max(round(math.log2(max(count, 1) / settings.bucket_rows)), 1)
    index = VectorIndex(rows, dimension or 1, bits, max_k, settings)
    return replace(
        index,
        rows=_SearchKernel(index.tables, index.dimension, max_k).in_buckets(rows, 1),
    )


class _Matches(NamedTuple):
    """Scored (query, vector) pairs."""

    query_ids: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[_Matches]) -> _Matches:
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, selector: np.ndarray | slice) -> _Matches:
        return _Matches(*(column[selector] for column in self))

    def ranks(self) -> np.ndarray:
        bounds = run_bounds(self.query_ids)
        return np.arange(1, len(self.scores) + 1) - bounds[owners(bounds)]

    def best(self, k: int) -> _Matches:
        """Return the top `k` distinct vectors per query, in rank order."""
        pairs = self.take(np.lexsort((-self.scores, self.vec_ids, self.query_ids)))
        pairs = pairs.take(
            np.union1d(run_bounds(pairs.query_ids), run_bounds(pairs.vec_ids))[:-1]
        )
        pairs = pairs.take(np.lexsort((-pairs.scores, pairs.query_ids)))
        return pairs.take(pairs.ranks() <= k)

    def by_query(self) -> Columns:
        """Convert to `_MATCHES_SCHEMA` columns. The pairs must already be grouped by query."""
        bounds = run_bounds(self.query_ids)
        return {
            "query_id": self.query_ids[bounds[:-1]],
            "vec_ids": to_list_array(self.vec_ids, bounds),
            "scores": to_list_array(self.scores, bounds),
        }


@dataclass(frozen=True)
class _SearchKernel:
    """Executor-side hashing and scoring for batches with `vec_id` and `vector` columns."""

    tables: list[CrossPolytopeHash]
    dimension: int
    k: int

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        values, bounds = flatten(batch["vector"])
        matrix = np.zeros((len(batch), self.dimension))
        matrix[np.arange(self.dimension) < np.diff(bounds)[:, None]] = values.to_numpy()
        return matrix

    def buckets(self, batch: pa.RecordBatch, probes: int) -> np.ndarray:
        """Return bucket ids, unique across tables, indexed by `[row, table, probe]`."""
        matrix = self.matrix(batch)
        return np.stack(
            [
                t.probe(matrix, probes) + i * t.buckets
                for i, t in enumerate(self.tables)
            ],
            axis=1,
        )

    def in_buckets(self, df: DataFrame, probes: int) -> DataFrame:
        """Add a `buckets` array column with the bucket ids assigned to each row."""

        def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            chunk_size = max(_ROW_BATCH_SIZE // (probes * len(self.tables)), 1)
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    chunk = batch.slice(start, chunk_size)
                    buckets = self.buckets(chunk, probes)
                    bounds = np.arange(len(chunk) + 1) * buckets[0].size
                    yield dict(zip(chunk.schema.names, chunk.columns)) | {
                        "buckets": to_list_array(buckets.ravel(), bounds)
                    }

        return map_partitions(
            df, assign_buckets, f"{df.schema.toDDL()}, buckets array<bigint>"
        )

    def rank_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, "tile"):
            is_query = batch["is_query"].to_numpy(zero_copy_only=False)
            for start, stop in pairwise(run_bounds(batch["tile"].to_numpy())):
                tile = batch.slice(start, stop - start)
                query_mask = is_query[start:stop]
                if query_mask.any() and not query_mask.all():
                    for matches in self.rank(
                        tile.filter(query_mask), tile.filter(~query_mask)
                    ):
                        yield matches.by_query()

    def rank(
        self, queries: pa.RecordBatch, candidates: pa.RecordBatch
    ) -> Iterator[_Matches]:
        """Yield each query's top matches among `candidates`, grouped by query.

        A matrix product selects a shortlist, with a tolerance for floating-point error. Scores are
        then recomputed in a fixed summation order, so identical vectors tie in every tile.
        """
        query_ids = queries["vec_id"].to_numpy()
        vec_ids = candidates["vec_id"].to_numpy()
        query_matrix = self.matrix(queries)
        candidate_matrix = np.ascontiguousarray(self.matrix(candidates).T)
        # Extend the shortlist so that self-matches and duplicate ids cannot displace real neighbours.
        shortlist_size = min(
            self.k + 1 + len(vec_ids) - len(np.unique(vec_ids)), len(vec_ids)
        )
        tolerance = (
            4
            * self.dimension
            * np.finfo(float).eps
            * np.abs(candidate_matrix).max(axis=1)
        )
        chunk_size = max(_SCORE_BATCH_SIZE // len(vec_ids), 1)
        for start in range(0, len(query_matrix), chunk_size):
            chunk = query_matrix[start : start + chunk_size]
            approx_scores = chunk @ candidate_matrix
            threshold = (
                np.partition(approx_scores, -shortlist_size, axis=1)[:, -shortlist_size]
                - np.abs(chunk) @ tolerance
            )
            rows, columns = np.nonzero(~(approx_scores < threshold[:, None]))
            scores = np.zeros(len(rows))
            for query_values, candidate_values in zip(
                np.ascontiguousarray(chunk.T), candidate_matrix
            ):
                scores += query_values[rows] * candidate_values[columns]
            matches = _Matches(query_ids[start + rows], vec_ids[columns], scores)
            yield matches.take(matches.query_ids != matches.vec_ids).best(self.k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    vectors = df.select(F.col("vec_id").cast("bigint"), vector.alias("vector"))
    return vectors.filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda value: F.abs(value) < math.inf)
        & F.exists("vector", lambda value: value != 0)
    )


def _drop_excess_duplicates(df: DataFrame, max_ids: int) -> DataFrame:
    """Keep the `max_ids` smallest ids per distinct vector, since larger ids always lose the tie-break."""
    salt = F.pmod(F.xxhash64("vec_id"), F.lit(_DUPLICATE_SALT_BUCKETS))
    id_rank = F.dense_rank().over(Window.partitionBy("vector", salt).orderBy("vec_id"))
    pruned = (
        df.distinct().withColumn("place", id_rank).filter(F.col("place") <= max_ids)
    )
    smallest_ids = F.slice(F.sort_array(F.collect_set("vec_id")), 1, max_ids)
    return (
        pruned.groupBy("vector")
        .agg(smallest_ids.alias("vec_ids"))
        .select(F.explode("vec_ids").alias("vec_id"), "vector")
    )


def _tune_probes(
    kernel: _SearchKernel,
    index: DataFrame,
    queries: DataFrame,
    settings: SearchSettings,
) -> int:
    """Return the fewest probes per table (at least 2) that reach the target recall on a query sample."""
    unique_queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    sample = _collect_record_batch(
        unique_queries.orderBy(F.xxhash64("vec_id")).limit(settings.tuning_queries)
    )
    if sample is None:
        return 2

    def search_brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        top_k: list[_Matches] = []
        for batch in batches:
            top_k = [
                _Matches.joined([*top_k, *kernel.rank(sample, batch)]).best(kernel.k)
            ]
        yield from (matches.by_query() for matches in top_k)

    ground_truth = _merge(
        map_partitions(index, search_brute_force, _MATCHES_SCHEMA), kernel.k
    )
    grouped_pairs = index.join(F.broadcast(ground_truth), "vec_id").groupBy(
        "query_id", "vec_id"
    )
    neighbours = _collect_record_batch(
        grouped_pairs.agg(F.min("vector").alias("vector"))
    )
    if neighbours is None:
        return 2
    neighbour_buckets = kernel.buckets(neighbours, 1)[:, :, 0]
    buckets_by_query = [
        neighbour_buckets[neighbours["query_id"].to_numpy() == q]
        for q in sample["vec_id"].to_numpy()
    ]
    probes = 2
    while True:
        min_probes = np.concatenate(
            [
                _min_probes_per_neighbour(
                    kernel.buckets(sample.slice(row, 1), probes)[0], target_buckets
                )
                for row, target_buckets in enumerate(buckets_by_query)
            ]
        )
        required_probes = np.quantile(min_probes, settings.recall, method="higher")
        if required_probes <= probes:
            _log.info(
                "%d probes give a sampled recall of %.3f",
                required_probes,
                np.mean(min_probes <= required_probes),
            )
            return max(int(required_probes), 2)
        probes *= _PROBE_GROWTH_FACTOR


def _min_probes_per_neighbour(
    probed_buckets: np.ndarray, neighbour_buckets: np.ndarray
) -> np.ndarray:
    """Return the probes per table that a query needs to find each neighbour, or inf if not found."""
    is_found = (probed_buckets == neighbour_buckets[:, :, None]).any(axis=1)
    return np.where(is_found.any(axis=1), is_found.argmax(axis=1) + 1, np.inf)


def _collect_record_batch(df: DataFrame) -> pa.RecordBatch | None:
    table = df.toArrow()
    return table.combine_chunks().to_batches()[0] if len(table) else None


def _partition_into_tiles(
    index: DataFrame, queries: DataFrame, tile_rows: int, work: Workspace
) -> DataFrame:
    """Partition and sort rows by `tile`, so each query-vector pair in a bucket shares one tile."""
    sides = [
        side.withColumn("is_query", F.lit(side is queries)) for side in (index, queries)
    ]
    rows = union_by_name(sides).select(
        "vec_id", "vector", "is_query", F.explode("buckets").alias("bucket")
    )

    def count_splits(condition: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(condition) / tile_rows), F.lit(1))

    skewed_buckets = work.store(
        rows.groupBy("bucket")
        .agg(
            count_splits(~F.col("is_query")).alias("across"),
            count_splits(F.col("is_query")).alias("down"),
        )
        .filter(F.col("across") * F.col("down") > 1)
    )
    vector_splits, query_splits = (
        F.coalesce(name, F.lit(1)) for name in ("across", "down")
    )

    def choose_by_side(for_queries: Column, for_vectors: Column) -> Column:
        return F.when(F.col("is_query"), for_queries).otherwise(for_vectors)

    salt = F.pmod(
        F.xxhash64("vec_id", "vector"), choose_by_side(query_splits, vector_splits)
    )
    other_side_salts = F.explode(
        F.sequence(F.lit(0), choose_by_side(vector_splits, query_splits) - 1)
    )
    tile = choose_by_side(
        F.xxhash64("bucket", salt, "other"), F.xxhash64("bucket", "other", salt)
    )
    return (
        rows.join(skewed_buckets, "bucket", "left")
        .withColumn("other", other_side_salts)
        .select(tile.alias("tile"), "is_query", "vec_id", "vector")
        .repartition(get_shuffle_partitions(index.sparkSession), "tile")
        .sortWithinPartitions("tile")
    )


def _merge(matches: DataFrame, k: int) -> DataFrame:
    """Merge and rank each query's matches from all tiles with a streaming top-`k`."""

    def to_ranked_columns(top_k: _Matches) -> Columns:
        return dict(zip(("query_id", "vec_id", "score"), top_k)) | {
            "rank": top_k.ranks()
        }

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        carryover: list[_Matches] = []
        for batch in batches:
            query_ids, (vec_ids, bounds) = batch["query_id"].to_numpy(), flatten(
                batch["vec_ids"]
            )
            scores = batch["scores"].flatten().to_numpy()
            batch_matches = _Matches(
                query_ids[owners(bounds)], vec_ids.to_numpy(), scores
            )
            top_k = _Matches.joined([*carryover, batch_matches]).best(k)
            yield to_ranked_columns(top_k.take(top_k.query_ids != query_ids[-1]))
            carryover = [top_k.take(top_k.query_ids == query_ids[-1])]
        yield from map(to_ranked_columns, carryover)

    sorted_matches = matches.repartition("query_id").sortWithinPartitions("query_id")
    return map_partitions(
        sorted_matches,
        merge_partition,
        "query_id bigint, rank int, vec_id bigint, score double",
    )
