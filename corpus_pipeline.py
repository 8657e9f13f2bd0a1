"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and
`sf_dir` is the catalog directory. All stages except the last preserve their input columns.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from whalewatch.llm import queries
from whalewatch.llm.exact_dedup import drop_exact_duplicates
from whalewatch.llm.labels import get_training_labels
from whalewatch.llm.mixing import mix_documents
from whalewatch.llm.simhash import drop_near_duplicates
from whalewatch.llm.tokenization import TokenizerFile, round_trip_documents
from whalewatch.llm.toxicity import fit_toxicity_model
from whalewatch.llm.workers import repartition_if_few_files
from whalewatch.session import build_session
from whalewatch.sources.catalog import Catalog
from whalewatch.sources.tables import write_table
from whalewatch.storage import exists, read_json, resolve_output_dir, write_json_atomic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the catalog's labels; null text counts as empty."""
    labels = get_training_labels(Catalog(spark, sf_dir)["labels"], "toxic")
    model = fit_toxicity_model(queries.read_documents(spark, sf_dir), labels)
    return model.drop_toxic(docs, queries.TOXICITY_THRESHOLD)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace; null and blank texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID (nulls last) per SimHash group."""
    return drop_near_duplicates(docs, queries.NEAR_DUPLICATE_SETTINGS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, dropping texts with no words."""
    return mix_documents(docs, queries.SOURCE_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `token_ids` and the token and text digests for every row, including duplicates."""
    tokenized_df = round_trip_documents(
        docs, TokenizerFile.read(queries.TOKENIZER_FILENAME)
    )
    return tokenized_df.select(
        "doc_id", *queries.token_digest_columns(), "source", "token_ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Apply `STAGES` to the catalog's documents, writing each result as Parquet under `work`.

    Each completed stage writes a marker file, `<work>/<stage>.json`, with its output table name and
    input and output row counts. An interrupted run resumes after the last completed stage, so use
    a new `work` directory when the documents change. By default, a new one is created in the
    shared directory.
    """
    catalog = Catalog(spark, sf_dir)
    work = resolve_output_dir(spark, work, "corpus-pipeline")
    docs = catalog["documents"]
    for name, stage in STAGES:
        marker_path = f"{work}/{name}.json"
        if not exists(spark, marker_path):
            # Use a unique directory per attempt so partial output from a failure is never read.
            table_name = f"{name}-{uuid.uuid4().hex}"
            result_df = stage(spark, repartition_if_few_files(docs), sf_dir)
            result_df.write.parquet(f"{work}/{table_name}", compression="zstd")
            written_df = spark.read.schema(result_df.schema).parquet(
                f"{work}/{table_name}"
            )
            counts = {"rows_in": docs.count(), "rows_out": written_df.count()}
            write_json_atomic(
                spark,
                marker_path,
                {"catalog": catalog.folder, "table": table_name, **counts},
            )
        metadata = read_json(spark, marker_path)
        if metadata["catalog"] != catalog.folder:
            raise ValueError(
                f"{work} holds a run on {metadata['catalog']}, not on {catalog.folder}"
            )
        docs = spark.read.parquet(f"{work}/{metadata['table']}")
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized mix."
    )
    parser.add_argument(
        "catalog", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="folder to write to")
    parser.add_argument(
        "--work", help="folder for the stages' results; give it again to resume"
    )
    args = parser.parse_args()
    write_table(run(build_session(), args.catalog, args.work), args.target)


if __name__ == "__main__":
    main()
