"""CLI for the built-in corpus reports: `python -m whalewatch.llm --help`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from whalewatch.llm import queries
from whalewatch.session import build_session
from whalewatch.sources.tables import write_table

REPORTS = (
    queries.toxicity_scores,
    queries.quality_scores,
    queries.exact_dedup,
    queries.simhash_dedup,
    queries.substring_dedup,
    queries.suffix_array_dedup,
    queries.source_mix,
    queries.bpe_round_trip,
    queries.embedding_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected report and write the result as Parquet."""
    parser = argparse.ArgumentParser(prog="whalewatch.llm")
    parser.add_argument(
        "--master", help="Spark master; by default the one from spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__.replace("_", "-"), help=report.__doc__
        )
        subparser.add_argument("catalog", help="folder of <table>.parquet tables")
        subparser.add_argument("target", help="folder to write to")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    write_table(args.report(spark, args.catalog), args.target)


if __name__ == "__main__":
    main()
