"""Streaming SHA-256 digests of texts too long to concatenate into one Spark string."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewatch.llm.workers import Columns, map_partitions


def compute_streaming_digests(
    chunks_df: DataFrame,
    key: str,
    order: Sequence[str],
    texts: Sequence[str],
    sums: Sequence[str],
) -> DataFrame:
    """Per `key`, hash each `texts` column concatenated in `order`, and sum each `sums` column.

    Digests are returned as hex strings. SHA-256 cannot be parallelized, so all chunks of a key are
    streamed through a single task, one batch at a time. Null keys form their own group; the `texts`
    and `sums` columns must not contain nulls.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key_value, group_rows in groupby(rows, itemgetter(key)):
            hashers, totals = {name: hashlib.sha256() for name in texts}, Counter()
            for row in group_rows:
                totals.update({name: row[name] for name in sums})
                for name in texts:
                    hashers[name].update(row[name])
            result = {
                key: key_value,
                **totals,
                **{name: hashers[name].hexdigest() for name in texts},
            }
            yield {name: [value] for name, value in result.items()}

    binary_df = chunks_df.select(
        key, *order, *sums, *(F.col(name).cast("binary") for name in texts)
    )
    output_fields = [f"{name} string" for name in texts] + [
        f"{name} bigint" for name in sums
    ]
    return map_partitions(
        binary_df.repartition(key).sortWithinPartitions(key, *order),
        digest_partition,
        ", ".join([chunks_df.select(key).schema.toDDL(), *output_fields]),
    )
