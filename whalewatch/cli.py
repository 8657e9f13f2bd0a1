"""The command line: one subcommand per job, with the standard settings."""

from __future__ import annotations

import argparse
import inspect
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import SparkSession

from whalewatch import presets
from whalewatch.features.tables import current_profiles
from whalewatch.functions.times import date_spine, utc
from whalewatch.models.datasets import lifecycle_model_table
from whalewatch.operators.anchors import Horizon
from whalewatch.plans import feature_store, model_reports, scoring, training
from whalewatch.plans.flow import Flow
from whalewatch.queries.listing import all_queries
from whalewatch.session import build_session
from whalewatch.sources import database
from whalewatch.sources.catalog import Catalog
from whalewatch.sources.ingest import ingest_delivery, ingest_summary
from whalewatch.sources.schemas import SCHEMAS
from whalewatch.sources.tables import write_table

_MAX_DISPLAY_ROWS = 100


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Store a table for each folder of a delivery of JSON-lines files."""
    schemas = None if args.infer else SCHEMAS
    stored = ingest_delivery(
        spark, args.delivery, args.target, args.skip, args.max_files, schemas
    )
    ingest_summary(stored).show(_MAX_DISPLAY_ROWS, truncate=False)


def export_query(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on a database and store the result under a time-stamped name."""
    connection = json.loads(Path(args.connection).read_text())
    split = {"split_column": args.split_column, "connections": args.connections}
    print(database.export_query(spark, args.sql, connection, args.target, **split))


def calendar_features(spark: SparkSession, args: Namespace) -> None:
    """Backfill the weekly feature table."""
    feature_store.backfill_calendar_features(
        Catalog(spark, args.catalog),
        args.target,
        date_spine(args.first, args.last),
        dates_per_commit=args.dates_per_commit,
        resume=args.resume,
        login_habits=args.login_habits,
    )


def lifecycle_features(spark: SparkSession, args: Namespace) -> None:
    """Store the feature table at each client's own cutoffs."""
    feature_store.store_lifecycle_features(
        Catalog(spark, args.catalog),
        args.target,
        args.horizons,
        login_habits=args.login_habits,
    )


def profiles(spark: SparkSession, args: Namespace) -> None:
    """Store every client's present-day profile with its trailing aggregates."""
    catalog = Catalog(spark, args.catalog)
    table = current_profiles(
        catalog, presets.PROFILE_SOURCES, args.now, presets.TRAILING_WINDOWS
    )
    write_table(table, args.target)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train and store a model per horizon, and show how each does on its test clients."""
    table = lifecycle_model_table(Catalog(spark, args.catalog), args.horizons)
    training.train_horizon_models(table, args.horizons, args.target)
    spark.read.parquet(f"{args.target}/report").orderBy("horizon").show(
        _MAX_DISPLAY_ROWS
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Score the clients who have not yet qualified with a stored model, and export them as CSV."""
    scores = scoring.score_at_cutoffs(
        Catalog(spark, args.catalog), args.model, args.horizon
    )
    scoring.deliver_predictions(scores, args.target, args.threshold)


def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Compare trained horizon models by their stored scores, and store what they catch."""
    points = {
        each.name: presets.OPERATING_POINTS.get(each.name, ()) for each in args.horizons
    }
    finance = Catalog(spark, args.catalog)[presets.FINANCE.table]
    model_reports.report_payoffs(finance, args.trained, args.target, points)
    comparison = model_reports.compare_horizons(
        spark, args.trained, args.target, args.horizons
    )
    comparison.orderBy("horizon").show(_MAX_DISPLAY_ROWS)


def train_weekly(spark: SparkSession, args: Namespace) -> None:
    """Train and store the weekly models, and show how they do on the later snapshots."""
    catalog = Catalog(spark, args.catalog)
    dates = date_spine(args.first, args.last)
    training.train_calendar_models(
        catalog, args.target, args.test_from, args.days_ahead, dates
    )
    spark.read.parquet(f"{args.target}/report").orderBy("days_ahead").show(
        _MAX_DISPLAY_ROWS
    )


def score_week(spark: SparkSession, args: Namespace) -> None:
    """Score the recent payers at one snapshot with stored weekly models."""
    scoring.score_snapshot(
        Catalog(spark, args.catalog), args.models, args.as_of, args.target
    )


def flow(spark: SparkSession, args: Namespace) -> None:
    """Go from a delivery to exported predictions, resuming after the last finished stage."""
    Flow(spark, Catalog(spark, args.catalog), args.delivery, args.target).run()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and store its result or show its first rows."""
    job = all_queries()[args.name]
    if args.store and "target" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.name} stores nothing by itself; use --target for its result"
        )
    result = job(spark, args.catalog, **({"target": args.store} if args.store else {}))
    if args.target:
        write_table(result, args.target)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


_POSITIONAL_HELP = {
    "as_of": "the snapshot to score, as yyyy-mm-dd",
    "catalog": "folder of <table>.parquet tables",
    "connection": "local JSON file of JDBC options, such as url, user and password",
    "delivery": "folder with a subfolder of .json files per table",
    "model": "folder of a stored model",
    "sql": "the query for the database to run",
    "target": "folder to write to",
    "test_from": "first snapshot that the models are tested on and learn nothing from",
    "trained": "the target folder of an earlier train command",
}
_HORIZONS_OPTION = {"nargs": "+", "type": Horizon.named, "default": presets.HORIZONS}
_LOGIN_HABITS_OPTION = {
    "nargs": "+",
    "default": (),
    "help": "session columns to count and find modes of",
}


def build_parser() -> argparse.ArgumentParser:
    """The parser for all subcommands. Each sets `run` to its job."""
    parser = argparse.ArgumentParser(prog="whalewatch")
    parser.add_argument(
        "--master", help="Spark master; by default the one from spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positionals: str) -> Callable[..., argparse.Action]:
        name = run.__name__.replace("_", "-")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        for positional in positionals:
            subparser.add_argument(positional, help=_POSITIONAL_HELP[positional])
        return subparser.add_argument

    option = command(ingest, "delivery", "target")
    option("--skip", nargs="+", default=(), help="folders to leave out")
    option(
        "--max-files",
        type=int,
        help="read only this many files per folder, for a trial",
    )
    option(
        "--infer", action="store_true", help="infer the schemas of standard tables too"
    )

    option = command(export_query, "sql", "connection", "target")
    option(
        "--split-column", help="numeric or time column by which to fetch in parallel"
    )
    option(
        "--connections",
        type=int,
        default=database.CONNECTIONS,
        help="1 for one transaction",
    )

    option = command(calendar_features, "catalog", "target")
    _add_snapshot_range_options(option)
    option("--dates-per-commit", type=int, help="snapshots computed together")
    option(
        "--resume", action="store_true", help="skip snapshots that are already stored"
    )
    option("--login-habits", **_LOGIN_HABITS_OPTION)

    option = command(lifecycle_features, "catalog", "target")
    option("--horizons", **_HORIZONS_OPTION)
    option("--login-habits", **_LOGIN_HABITS_OPTION)

    option = command(train, "catalog", "target")
    option("--horizons", **_HORIZONS_OPTION)

    option = command(profiles, "catalog", "target")
    option(
        "--now",
        type=utc,
        default=datetime.now(timezone.utc),
        help="by default the present",
    )

    option = command(score, "catalog", "model", "target")
    option("--horizon", type=Horizon.named, help="refuse a model of any other horizon")
    option("--threshold", type=float, default=presets.DELIVERY_THRESHOLD)

    option = command(evaluate, "catalog", "trained", "target")
    option("--horizons", **_HORIZONS_OPTION)

    option = command(train_weekly, "catalog", "target", "test_from")
    _add_snapshot_range_options(option)
    option("--days-ahead", nargs="+", type=int, default=presets.DAYS_AHEAD)

    option = command(score_week, "catalog", "as_of", "target")
    option("models", nargs="+", help="folders of stored weekly models")

    command(flow, "catalog", "delivery", "target")

    option = command(query, "catalog")
    option(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    option("--target", help="folder for the query's result")
    option(
        "--store", help="folder for the tables or models that the query's job builds"
    )
    return parser


def _add_snapshot_range_options(option: Callable[..., argparse.Action]) -> None:
    option(
        "--first",
        default=presets.WEEKLY_SNAPSHOTS[0],
        help="first snapshot, as yyyy-mm-dd",
    )
    option(
        "--last", default=presets.WEEKLY_SNAPSHOTS[-1], help="latest day for a snapshot"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    args = build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(args.master), args)
