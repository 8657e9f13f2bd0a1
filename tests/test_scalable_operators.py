"""Test quantiles, running aggregates and lookup joins against brute force, with and without hot keys."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    LARGE_SCALE_CONF,
    sort_rows,
    get_query_plan,
    collect_sorted_rows,
    table,
)
from whalewatch.operators import skew
from whalewatch.operators.ordered import (
    with_running_aggregates,
    nulls_last,
    with_global_row_number,
)
from whalewatch.operators.quantiles import exact_quantiles, group_quantile_floors
from whalewatch.operators.skew import (
    HOT_KEY_SETTING,
    build_hot_key_predicate,
    join_lookup,
)
from whalewatch.sizing import measure_size_bytes
from whalewatch.sources.tables import write_table
from whalewatch.storage import settings


def reference_quantile(values, probability):
    values = sorted(values)
    rank = Fraction(str(probability)) * (len(values) - 1)
    return values[math.floor(rank)] + (
        values[math.ceil(rank)] - values[math.floor(rank)]
    ) * (rank % 1)


@pytest.fixture(params=[{}, LARGE_SCALE_CONF], ids=["ordinary", "hot"])
def either_route(request, spark):
    with settings(spark, request.param):
        yield


@pytest.fixture(scope="module")
def skewed_rows():
    """Return rows with skewed keys, including a frequent null key and many duplicate rows."""
    rng = random.Random(2)
    keys = [1] * 200 + [None] * 90 + rng.choices(range(2, 40), k=200)
    rows = [
        (key, rng.randrange(60), rng.choice([None] * 30 + [-5, 0, 7])) for key in keys
    ]
    return rows + [(1, 30, None)] * 150


@pytest.mark.parametrize(
    "values",
    [
        [5],
        [-3, 4],
        [0] * 400 + list(range(-50, 250)),
        [10**15 + n * n for n in range(600)] + [10**15 + 10**12 * n for n in range(9)],
        [
            -(2**63),
            2**63 - 1,
            *(2**62 + 3**n for n in range(34)),
            *(-(7**n) for n in range(22)),
        ],
    ],
    ids=["single", "pair", "ties", "crowded", "extreme"],
)
def test_exact_quantiles(spark, values):
    probabilities = [0, 0.05, Fraction(1, 3), 0.5, 0.95, 1]
    df = table(spark, "value bigint", *zip(values), (None,)).repartition(5)
    assert exact_quantiles(df, "value", probabilities) == [
        reference_quantile(values, p) for p in probabilities
    ]


def test_exact_quantiles_handles_all_nulls_and_rejects_invalid_probabilities(spark):
    assert exact_quantiles(table(spark, "value bigint", (None,)), "value", [0.5]) == [
        None
    ]
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(spark.range(3), "id", [95])


def test_group_quantile_floors(spark, skewed_rows, either_route):
    rows = [(key, value) for key, value, _ in skewed_rows if key]
    expected = []
    for key, group in groupby(sorted(rows), lambda row: row[0]):
        values = [value for _, value in group]
        expected.append(
            (key, max(v for v in values if v <= reference_quantile(values, 0.95)))
        )
    df = table(spark, "key bigint, value bigint", *rows)
    assert (
        collect_sorted_rows(group_quantile_floors(df, ["key"], "value", 0.95))
        == expected
    )


def test_with_running_aggregates(spark, skewed_rows, either_route):
    expected = []
    for _, group in groupby(sort_rows(skewed_rows), lambda row: row[0]):
        group, running_sum, last_non_null = list(group), 0, None
        for row_no, (key, step, value) in enumerate(group, start=1):
            running_sum += step
            last_non_null = last_non_null if value is None else value
            expected.append(
                (
                    key,
                    step,
                    value,
                    row_no,
                    running_sum,
                    last_non_null,
                    sum(r[1] for r in group),
                )
            )

    result = with_running_aggregates(
        table(spark, "key bigint, step bigint, value bigint", *skewed_rows),
        ["key"],
        nulls_last("step", "value"),
        sums={"running": "step"},
        fills={"known": "value"},
        totals={"whole": "step"},
    )
    assert collect_sorted_rows(result) == sort_rows(expected)


@pytest.mark.parametrize("limit", [None, 0, 17, 10_000])
def test_with_global_row_number(spark, skewed_rows, either_route, limit):
    df = table(spark, "key bigint, step bigint, value bigint", *skewed_rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = collect_sorted_rows(
            with_global_row_number(df, nulls_last(*df.columns), limit)
        )
    assert (
        numbered_rows
        == [
            (row_no, *row) for row_no, row in enumerate(sort_rows(skewed_rows), start=1)
        ][:limit]
    )


def test_running_aggregates_split_hot_key_of_duplicates_across_partitions(spark):
    duplicates_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "id div 40000 AS key", "id div 40000 AS step"
    )
    no_coalesce_conf = {
        HOT_KEY_SETTING: "500",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, no_coalesce_conf):
        result = with_running_aggregates(duplicates_df, ["key"], nulls_last("step"))
        rows = collect_sorted_rows(result.select("row_no", F.spark_partition_id()))
    assert [row_no for row_no, _ in rows] == list(range(1, 40_001))
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 10_000


def test_hot_keys_are_detected_by_sampling(spark):
    df = spark.range(600_000).selectExpr("if(id < 200000, -1, id) AS key")
    assert collect_sorted_rows(
        df.filter(build_hot_key_predicate(df, ["key"])).distinct()
    ) == [(-1,)]
    assert build_hot_key_predicate(df.filter("key > 0"), ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("listed_keys", [skew.MAX_LISTED_KEYS, 0])
def test_join_lookup_matches_plain_join(
    spark, skewed_rows, as_if_large, monkeypatch, how, listed_keys
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", listed_keys)
    facts = table(spark, "key bigint, step bigint, value bigint", *skewed_rows)
    lookup = table(
        spark, "key int, name string", *((k, f"n{k}") for k in [None, *range(1, 60, 2)])
    )
    joined = join_lookup(facts, lookup, ["key"], how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize("keys, is_broadcast", [(100, True), (50_000, False)])
def test_join_lookup_broadcasts_based_on_measured_size(
    spark, tmp_path, keys, is_broadcast
):
    # The padding compresses well, so the files fit the broadcast threshold but the raw rows do not.
    padded_df = spark.range(50_000).selectExpr(
        "id AS key", "repeat('x', 200) AS padding"
    )
    lookup = write_table(padded_df, str(tmp_path)).filter(F.col("key") < keys)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        joined = join_lookup(spark.range(1000).toDF("key"), lookup, ["key"])
        assert ("BroadcastHashJoin" in get_query_plan(joined, "simple")) == is_broadcast


def test_hot_keys_exceeding_max_listed_keys_are_split_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 2)
    facts = spark.range(3000).selectExpr("id % 3 AS key", "id")
    assert facts.filter(build_hot_key_predicate(facts, ["key"])).count() == 3000
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = join_lookup(facts, spark.range(3).toDF("key"), ["key"])
        key_partition_counts = Counter(
            collect_sorted_rows(joined.select("key", F.spark_partition_id()))
        )
    assert (
        key_partition_counts.total() == 3000
        and max(key_partition_counts.values()) < 600
    )


def test_hot_key_detection_uses_row_weights(spark, as_if_large):
    df = spark.range(100).selectExpr("id AS key")
    assert collect_sorted_rows(
        df.filter(build_hot_key_predicate(df, ["key"], F.expr("if(key = 7, 30, 1)")))
    ) == [(7,)]


def test_measured_size_includes_strings_in_arrays_and_structs(spark):
    text_df = spark.range(10).selectExpr("repeat('x', 1000) AS text")
    assert (
        20_000
        < measure_size_bytes(text_df.selectExpr("array(text) a", "struct(text) b"))
        < 21_000
    )
