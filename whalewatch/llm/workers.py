"""Run NumPy and Arrow code inside Spark tasks, on batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import lru_cache
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from whalewatch.shipping import ship_package
from whalewatch.sizing import estimate_size_bytes, is_small

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Intermediate arrays use roughly 20 times the memory of the input text batch.
_MAX_BATCH_BYTES = 2 * 2**20
# Below this much stored text, a task does not justify the overhead of a Python worker.
_MIN_TASK_BYTES = 2**20

Built = TypeVar("Built")
Columns = dict[str, np.ndarray | pa.Array | list]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields column dicts, typed according to `schema`."""
    _configure_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if len(batch)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Run `map_partitions` with a function that processes one batch at a time."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    may_inline: bool = True,
) -> Callable[[Column | str], Column]:
    """Wrap a function from one Arrow array to another as a UDF.

    By default, Spark re-evaluates the UDF in each downstream Python UDF that uses its result and in
    the null check of a join on it, and pushes filters on it down to the scan. Set `may_inline` to
    false to prevent this by marking the UDF nondeterministic.
    """
    _configure_session(spark)
    udf = F.arrow_udf(lambda values: func(values), return_type)
    return udf if may_inline else udf.asNondeterministic()


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Repartition a small table with few files so that one reader does not leave cores idle.

    A file with a single row group is not splittable. Tables with many files or splits are returned
    unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, estimate_size_bytes(df) // _MIN_TASK_BYTES)
    needs_repartition = is_small(df) and len(df.inputFiles()) < num_partitions
    return df.repartition(num_partitions) if needs_repartition else df


@lru_cache(maxsize=2)
def kept_by_worker(build: Callable[[Hashable], Built], recipe: Hashable) -> Built:
    """Return `build(recipe)`, cached across the tasks of a Python worker.

    All operators share the two cache slots, so each stage's tables evict those of earlier stages.
    """
    return build(recipe)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, batch_size: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer `key` to about `batch_size` rows, keeping groups intact.

    Callers must ensure that group sizes are bounded.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            chunk = batch.slice(start, batch_size)
            keys = chunk[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or buffer and buffer[-1][key][-1].as_py() != keys[0]:
                yield pa.concat_batches([*buffer, chunk.slice(0, last_group_start)])
                buffer = []
            buffer.append(chunk.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)


def _configure_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and ship this package to executors."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(_MAX_BATCH_BYTES))
    ship_package(spark)
