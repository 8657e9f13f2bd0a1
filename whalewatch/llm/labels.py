"""Split labelled documents into training and holdout sets for a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Flag the 20% holdout set: ids whose string CRC-32 is divisible by 5. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % _HOLDOUT_MODULUS).eqNullSafe(0)


def get_training_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one binary `label` for each `doc_id` outside the holdout set.

    Null ids, values other than 0 or 1, and ids with conflicting labels are dropped.
    """
    train_df = labels_df.filter(F.col("doc_id").isNotNull() & ~is_held_out())
    int_labels_df = train_df.select(
        "doc_id", F.col(label_col).cast("int").alias("mark")
    )
    return (
        int_labels_df.filter(F.col("mark").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("mark").alias("label"), F.max("mark").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .select("doc_id", "label")
    )
