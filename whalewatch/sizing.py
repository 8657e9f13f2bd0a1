"""Choose partition counts and join strategies based on data size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from whalewatch.functions.literals import quoted

_MIB = 2**20
# Approximate growth factor of stored rows when they are exploded into windows.
_FAN_OUT_GROWTH = 16
_SMALL_BYTES_PER_CORE = 16 * _MIB
# Size estimates are based on file sizes; in-memory rows can be larger by this factor.
_COMPRESSION = 20
_NESTED = ("array", "map", "struct")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses for broadcast decisions, without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_safely_broadcastable(df: DataFrame) -> bool:
    """Check whether `df` fits the broadcast threshold even if its files are highly compressed."""
    return estimate_size_bytes(df) * _COMPRESSION <= get_broadcast_threshold(
        df.sparkSession
    )


def prevent_unsafe_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if a per-client table may be too big to broadcast uncompressed."""
    return df if is_safely_broadcastable(df) else df.hint("merge")


def mean_file_bytes(source: DataFrame) -> float:
    """Return the average input file size of a file-based DataFrame, in bytes."""
    return estimate_size_bytes(source) / max(len(source._jdf.inputFiles()), 1)


def measure_size_bytes(df: DataFrame) -> int:
    """Compute the size of `df` as Spark rows: 8 bytes per field plus variable-length data."""
    varlen_exprs = [
        quoted(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    varlen_exprs += [
        f"string({quoted(name)})"
        for name, dtype in df.dtypes
        if dtype.startswith(_NESTED)
    ]
    size_exprs = [
        f"{8 * (len(df.columns) + 1)}L",
        *(f"coalesce(octet_length({e}), 0)" for e in varlen_exprs),
    ]
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def compute_partition_count(spark: SparkSession, work: int, per_task: int) -> int:
    """Return the smallest multiple of the shuffle partition count above `work / per_task`."""
    shuffle_partitions = get_shuffle_partitions(spark)
    return shuffle_partitions * (work // (shuffle_partitions * per_task) + 1)


def fan_out_partitions(df: DataFrame) -> int:
    """Return the partition count for a shuffle that precedes exploding the rows of `df`.

    Adaptive query execution (AQE) coalesces partitions by shuffle size, which would leave far too
    few tasks for the downstream work, but it respects an explicit count. The count scales with the
    size of the input files and has no upper bound, so tasks stay near the advisory partition size.

    The result never equals `spark.sql.shuffle.partitions`. After a join on the same key, Spark
    would remove such a shuffle as redundant, and AQE would then coalesce the join's partitions.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    scan_sizes = (
        scan.stats().sizeInBytes()
        for scan in scans
        if scan.nodeName().endswith("Relation")
    )
    spark = df.sparkSession
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
        )
    )
    per_task = max(advisory_bytes // _FAN_OUT_GROWTH, _MIB)
    return (
        compute_partition_count(
            spark, sum(int(str(size)) for size in scan_sizes), per_task
        )
        + 1
    )


def is_small(df: DataFrame) -> bool:
    """Check whether `df` is so small that size-based partitioning might leave cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return estimate_size_bytes(df) < cores * _SMALL_BYTES_PER_CORE


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame with few input splits across all cores before costly per-row work."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_small(df)
        else df
    )
