"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewatch.sources.catalog import Catalog

# Column names the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "owner variant offset copies body unique size score label node root document row_no digest "
    "statistics repeats copy_no rank token_ids decoded kept target fingerprint"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts with different seeds share no long word sequence."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ré", "tu", "ß", "en", "or", "wa", "zy", "日", "qu"]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_edge_case_rows() -> list[tuple]:
    """Return `(doc_id, text, source)` rows with nulls, blanks, ties, duplicates and a long text."""
    shared_passage = generate_text(1, 90)
    duplicate_text = generate_text(2, 150)
    return [
        (1, f"{generate_text(3, 40)} {shared_passage} {generate_text(4, 5)}", "web"),
        (2, f"{shared_passage}\n{generate_text(5, 70)}", "web"),
        (3, duplicate_text, "books"),
        (4, duplicate_text, "web"),
        (5, duplicate_text.replace(" ", " \t\r\n"), None),
        (6, duplicate_text.upper(), "Web"),
        (7, None, "web"),
        (8, "", None),
        (9, " \t\n\v\f\r", "blank"),
        (10, "one", "books"),
        (11, "no\u00a0break \u2003 \x1c \x00 spaces", "books"),
        (12, generate_text(6, 120), "books"),
        (12, generate_text(6, 120), "books"),
        (13, generate_text(7, 100), "web"),
        (13, generate_text(8, 100), "web"),
        (None, generate_text(9, 100), "web"),
        (None, generate_text(10, 100), None),
        (None, duplicate_text, "é"),
        (None, None, None),
        (0, generate_text(11, 80), "web"),
        (-5, "la " * 400, "books"),
        (
            2**62,
            f"{generate_text(12, 30_000)} {shared_passage} {generate_text(13, 20_000)}",
            "long",
        ),
    ]


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from `(doc_id, text[, source])` rows, adding the conflicting columns."""
    rows = list(rows)
    return pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            "source": pa.array(
                [row[2] if len(row) > 2 else "web" for row in rows], pa.string()
            ),
            **{
                name: pa.array([name] * len(rows), pa.string())
                for name in CONFLICTING_COLUMN_NAMES
            },
        }
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows))


def write_corpus(
    folder: Path, rows: Iterable[tuple], labels: Iterable[tuple] = ()
) -> str:
    """Write the `documents` and `labels` tables. Each label is `(doc_id, quality, toxic)`."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(make_document_table(rows), folder / "documents.parquet")
    pq.write_table(labels_table, folder / "labels.parquet")
    return str(folder)


def read_table_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def collect_held_out_predictions(
    spark: SparkSession, scores: DataFrame, folder: str, label_col: str
) -> list:
    """Collect the label, prediction and score of each held-out labelled document."""
    held_out_df = scores.filter("held_out").join(
        Catalog(spark, folder)["labels"], "doc_id"
    )
    return held_out_df.select(label_col, "predicted", "score").collect()


def make_skewed_documents(spark: SparkSession) -> DataFrame:
    """Create 4,000 documents in 8 partitions, half of which have the same text."""
    text_expr = "if(id % 2 = 0, 'the same three', concat('text number ', id)) AS text"
    return spark.range(0, 4000, 1, 8).selectExpr("id AS doc_id", text_expr)


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
