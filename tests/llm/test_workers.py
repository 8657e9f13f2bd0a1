"""Tests for partitioning input tables across Python workers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import collect_sorted_rows
from whalewatch.llm.workers import repartition_if_few_files
from whalewatch.sources.catalog import Catalog


def test_repartitions_single_large_file_but_not_many_files(spark, medium, tmp_path):
    docs = Catalog(spark, medium)["documents"]
    repartitioned_df = repartition_if_few_files(docs)
    non_empty_partitions = (
        repartitioned_df.select(F.spark_partition_id()).distinct().count()
    )
    assert non_empty_partitions >= min(spark.sparkContext.defaultParallelism, 8)

    repartitioned_df.write.parquet(str(tmp_path / "parts"))
    multi_file_df = spark.read.parquet(str(tmp_path / "parts"))
    assert (
        collect_sorted_rows(multi_file_df) == collect_sorted_rows(docs)
        and repartition_if_few_files(multi_file_df) is multi_file_df
    )


def test_small_input_is_not_repartitioned(spark, tiny):
    docs = Catalog(spark, tiny)["documents"]
    assert repartition_if_few_files(docs) is docs
