"""Hot key detection and skew-aware joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewatch.sizing import (
    get_broadcast_threshold,
    fan_out_partitions,
    is_small,
    is_safely_broadcastable,
    measure_size_bytes,
    get_shuffle_partitions,
)
from whalewatch.storage import materialize

HOT_KEY_SETTING = "spark.whalewatch.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Above this many hot keys, all keys use the skew-safe code path.
MAX_LISTED_KEYS = 2_000

# A key above a tenth of the hot key threshold is also hot if it exceeds this fraction of all rows.
_DOMINANT_SHARE = 0.2

# Expected number of sampled rows for the smallest key that can be hot.
_PROBE_HITS = 100


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> Column | None:
    """Build a non-null predicate matching all hot keys of `df`, or return None if there are none.

    Row counts per key are estimated by sampling the key columns, as a range partitioner does; each
    row counts as `weight` rows. Callers use the predicate only to choose between two equivalent
    code paths, so a misclassified key affects performance but never correctness. With more than
    `MAX_LISTED_KEYS` hot keys, the predicate is true for every key.
    """
    hot_key_hashes = _find_hot_key_hashes(df, keys, weight)
    if len(hot_key_hashes) > MAX_LISTED_KEYS:
        return F.lit(True)
    return _key_hash(df, keys).isin(hot_key_hashes) if hot_key_hashes else None


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    condense: Callable[[DataFrame], DataFrame | None] | None = None,
) -> DataFrame:
    """Join a skewed fact table to a lookup table of any size with at most one row per join key.

    A lookup within the session's broadcast threshold is broadcast, so skew does not matter.
    Otherwise `condense` is called with the lookup and may return the facts pre-aggregated to a
    bounded number of rows per key, which are joined with a partition count based on the fact
    table's size. Failing that, hot keys avoid the shuffle through a broadcast join with only their
    lookup rows, or the join is salted if there are too many hot keys; `fact_df` is then scanned
    more than once.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup join keeps only rows of the facts, so it cannot be {how!r}"
        )
    join_keys = list(join_keys)
    if is_safely_broadcastable(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), join_keys, how)
    lookup_df = materialize(lookup_df)
    lookup_bytes = measure_size_bytes(lookup_df)
    broadcast_threshold = get_broadcast_threshold(fact_df.sparkSession)
    if lookup_bytes <= broadcast_threshold:
        return fact_df.join(F.broadcast(lookup_df), join_keys, how)
    # If each lookup partition fits the broadcast threshold, a hash join avoids sorting the facts.
    join_hint = (
        "shuffle_hash"
        if lookup_bytes
        <= broadcast_threshold * get_shuffle_partitions(fact_df.sparkSession)
        else "merge"
    )
    preaggregated_df = condense(lookup_df) if condense else None
    if preaggregated_df is not None:
        num_partitions = fan_out_partitions(fact_df)
        partitioned_lookup_df = lookup_df.repartition(num_partitions, *join_keys)
        partitioned_lookup_df = partitioned_lookup_df.hint(
            "shuffle_hash"
            if lookup_bytes <= broadcast_threshold * num_partitions
            else "merge"
        )
        return preaggregated_df.repartition(num_partitions, *join_keys).join(
            partitioned_lookup_df, join_keys, how
        )
    hot_key_hashes = _find_hot_key_hashes(fact_df, join_keys)
    if not hot_key_hashes:
        return fact_df.join(lookup_df.hint(join_hint), join_keys, how)
    if len(hot_key_hashes) > MAX_LISTED_KEYS:
        return _salted_join(fact_df, lookup_df, join_keys, how)
    is_hot = _key_hash(fact_df, join_keys).isin(hot_key_hashes)
    hot_joined_df = fact_df.filter(is_hot).join(
        F.broadcast(lookup_df.filter(is_hot)), join_keys, how
    )
    return (
        fact_df.filter(~is_hot)
        .join(lookup_df.hint(join_hint), join_keys, how)
        .unionByName(hot_joined_df)
    )


def preaggregate_hot_keys(
    fact_df: DataFrame,
    keys: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Pre-aggregate at least the hot keys of `fact_df` with `aggregate_fn`.

    Aggregating the other keys would barely reduce their row count, while requiring an extra shuffle
    and a hash table that grows with the input. A large table is therefore sampled and scanned twice
    so that those rows pass through unchanged. A small table, or one with more than
    `MAX_LISTED_KEYS` hot keys, is fully aggregated in one pass.
    """
    if is_small(fact_df):
        return aggregate_fn(fact_df)
    hot_key_hashes = _find_hot_key_hashes(fact_df, keys)
    if not hot_key_hashes:
        return fact_df
    if len(hot_key_hashes) > MAX_LISTED_KEYS:
        return aggregate_fn(fact_df)
    is_hot = _key_hash(fact_df, keys).isin(hot_key_hashes)
    return fact_df.filter(~is_hot).unionByName(aggregate_fn(fact_df.filter(is_hot)))


def _salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Salt the facts by row hash and join them to lookup rows replicated for each salt in use."""
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    num_salts = F.lit(get_shuffle_partitions(fact_df.sparkSession))
    salted_df = fact_df.withColumn("_salt", F.pmod(row_hash, num_salts))
    replicated_lookup_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df.hint("merge"), join_keys)
    )
    return salted_df.join(
        replicated_lookup_df.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))


def _find_hot_key_hashes(
    df: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> list[int]:
    """Return up to `MAX_LISTED_KEYS + 1` hot key hashes, by descending estimated row count."""
    hot_key_threshold = get_hot_key_threshold(df.sparkSession)
    sample_fraction = min(1.0, _PROBE_HITS / (hot_key_threshold / 10))
    weight = F.lit(1) if weight is None else weight
    # The rollup adds a grand total row with a null `fingerprint`.
    estimated_counts = dict(
        df.select(_key_hash(df, keys).alias("fingerprint"), weight.alias("weight"))
        .sample(sample_fraction, seed=0)
        .rollup("fingerprint")
        .agg((F.sum("weight") / sample_fraction).alias("size"))
        .filter(F.col("size") > hot_key_threshold / 10)
        .orderBy(F.desc("size"))
        .limit(MAX_LISTED_KEYS + 2)
        .collect()
    )
    effective_threshold = min(
        hot_key_threshold, estimated_counts.pop(None, 0) * _DOMINANT_SHARE
    )
    return [
        key_hash
        for key_hash, row_count in estimated_counts.items()
        if row_count > effective_threshold
    ]
