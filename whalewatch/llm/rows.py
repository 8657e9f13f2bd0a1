"""Key, select and replicate document rows whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewatch.operators.ordered import first_n_per_key

# Non-null composite key that matches only for rows with the same id and text.
ROW_KEY = ["owner", "variant"]
ROW_KEY_SCHEMA = "owner bigint, variant bigint"

_REPEAT_BLOCK_SIZE = 4096


def row_key(*extra_cols: Column | str) -> list[Column]:
    """Build the `ROW_KEY` columns for a documents table, including `extra_cols` in the hash.

    The key depends only on the row's values, so it is deterministic across scans and retries.
    """
    doc_id = F.col("doc_id").cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(0)).alias("owner"),
        F.xxhash64(doc_id, "text", *extra_cols).alias("variant"),
    ]


def join_documents(
    docs: DataFrame, results: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Join each row of `results` to one document on `ROW_KEY`, added as the struct `document`.

    Documents are deduplicated by key before the shuffle, so a hot key cannot overload a task.
    """
    keyed = docs.select(F.struct("*").alias("document"), *row_key(*extra_cols))
    tie_break = F.xxhash64(F.col("document").cast("string"))
    return (
        first_n_per_key(keyed, ROW_KEY, [tie_break])
        .drop("row_no")
        .join(results, ROW_KEY)
    )


def select_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one document for each distinct `ROW_KEY` in `keys`."""
    return join_documents(docs, keys.select(*ROW_KEY).distinct()).select("document.*")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times in `count_col`, adding a zero-based `copy_no`.

    Rows are exploded in blocks, so a large count never materializes a large array.
    """
    last_index = F.col(count_col) - 1
    block_starts = F.explode(
        F.sequence(F.lit(0), last_index, F.lit(_REPEAT_BLOCK_SIZE))
    )
    copy_indices = F.explode(
        F.sequence(
            "copy_no", F.least(last_index, F.col("copy_no") + _REPEAT_BLOCK_SIZE - 1)
        )
    )
    return (
        df.filter(last_index >= 0)
        .withColumn("copy_no", block_starts)
        .withColumn("copy_no", copy_indices)
    )
