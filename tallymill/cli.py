"""Run a job or report. Any result is written as Parquet to OUTPUT/result, alongside the job's auxiliary reports."""

import argparse
import datetime
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallymill.catalogue import REPORTS
from tallymill.plans import (
    areas,
    flat_sizes,
    houses,
    listings,
    price_features,
    price_models,
    review_models,
    reviews,
    traffic,
)
from tallymill.session import build_session
from tallymill.sources import archive, media
from tallymill.sources.store import Store, Table, open_store, provision
from tallymill.sources.tables import STANDARD_TABLES, USER_TABLE, read_table
from tallymill.sources.topic import read_folder_stream, read_kafka_stream
from tallymill.streaming import jobs

OPTIONS = {
    "name": {
        "choices": REPORTS,
        "metavar": "NAME",
        "help": "a report; `tallymill list` names them",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "KEY=JSON",
        "help": "a further argument of the report",
    },
    "--tables": {"required": True, "help": "folder of <name>.parquet tables"},
    "--export": {"required": True, "help": "file or folder to read"},
    "--output": {"required": True, "help": "new folder for the results"},
    "--model": {"required": True, "help": "folder in which a job kept its model"},
    "--store": {
        "required": True,
        "help": "folder or jdbc: address of the traffic store",
    },
    "--connection": {
        "type": Path,
        "help": "JSON file of JDBC properties, such as user and password",
    },
    "--user-table": {"default": USER_TABLE},
    "--window-table": {"default": "bytes"},
    "--hourly-table": {"default": "bytes_hourly"},
    "--quota-table": {"default": "user_quota_limit"},
    "--source": {
        "required": True,
        "help": "kafka://HOST:PORT[,HOST:PORT]/TOPIC, or a folder of arriving records",
    },
    "--checkpoint": {"required": True, "help": "folder that lets the stream resume"},
    "--every": {
        "help": 'trigger interval such as "30 seconds"; without it, the backlog is worked off once'
    },
    "--sink": {
        "required": True,
        "help": "folder that the stream appends Parquet files to",
    },
    "--archive": {"required": True, "help": "folder of the message archive"},
    "--hour": {
        "required": True,
        "type": datetime.datetime.fromisoformat,
        "help": "such as 2022-02-27T01:00Z",
    },
    "--copy-to": {"required": True, "help": "folder that receives the hour's raw rows"},
}
_STORE_OPTIONS = ("--store", "--connection", "--user-table")
_STREAM_OPTIONS = ("--source", "--checkpoint", *_STORE_OPTIONS)
_EXPORT_OPTIONS = ("--export", "--output")

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]
COMMANDS: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with the given ``OPTIONS`` and its docstring as help."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = options
        return handler

    return register


@command("name", "--tables", "--output", "--set")
def report(spark, args):
    """Run a named report on a directory of tables."""
    report_fn = REPORTS[args.name]
    kwargs = {
        key: json.loads(value)
        for key, value in (setting.split("=", 1) for setting in args.set)
    }
    if "output" in inspect.signature(report_fn).parameters:
        kwargs["output"] = args.output
    return report_fn(spark, args.tables, **kwargs)


@command("--tables", "--store", "--connection")
def provision_store(spark, args):
    """Create any missing result tables and reload the user table."""
    provision(_store(spark, args), read_table(spark, args.tables, USER_TABLE))


@command(*_STREAM_OPTIONS, "--every", "--window-table", "--archive")
def stream_totals(spark, args):
    """Publish 90-second window totals and archive every message."""
    totals = _get_table(spark, args, args.window_table, "bytes")
    jobs.run_traffic_stream(
        _read_topic(spark, args),
        _users(spark, args),
        totals,
        args.archive,
        args.checkpoint,
        args.every,
    )


@command(*_STREAM_OPTIONS, "--every", "--quota-table")
def stream_alerts(spark, args):
    """Emit over-quota alerts as each hourly window closes."""
    alerts = _get_table(spark, args, args.quota_table, "user_quota_limit")
    jobs.run_quota_alerts(
        _read_topic(spark, args),
        _users(spark, args),
        [alerts],
        args.checkpoint,
        args.every,
    )


@command("--source", "--checkpoint", "--every", "--archive")
def stream_archive(spark, args):
    """Archive every message, partitioned by hour."""
    jobs.run_archiver(
        _read_topic(spark, args), args.archive, args.checkpoint, args.every
    )


@command("--source", "--checkpoint", "--every", "--sink")
def stream_antennas(spark, args):
    """Write per-antenna totals as each 90-second window closes."""
    jobs.run_antenna_activity(
        _read_topic(spark, args), args.sink, args.checkpoint, args.every
    )


@command(*_STREAM_OPTIONS, "--every", "--sink")
def stream_enriched(spark, args):
    """Write messages from known users, enriched with their name, email and quota."""
    jobs.run_enrichment(
        _read_topic(spark, args),
        _users(spark, args),
        args.sink,
        args.checkpoint,
        args.every,
    )


@command("--tables", "--store", "--connection")
def validate_messages(spark, args):
    """Add valid raw messages to the metadata table and invalid ones to the quarantine table."""
    store = _store(spark, args)
    messages_df = read_table(spark, args.tables, "antenna_messages")
    traffic.run_validation(
        messages_df,
        store.table("metadata"),
        store.table("quarantine", traffic.QUARANTINE_SCHEMA),
    )


@command(*_STREAM_OPTIONS, "--hourly-table", "--archive")
def catch_up(spark, args):
    """Archive the backlog and recompute the totals for the affected hours."""
    totals = _get_table(spark, args, args.hourly_table, "bytes_hourly")
    jobs.catch_up_hourly_reports(
        _read_topic(spark, args),
        _users(spark, args),
        totals,
        args.archive,
        args.checkpoint,
    )


@command(
    "--hour",
    "--archive",
    "--copy-to",
    *_STORE_OPTIONS,
    "--hourly-table",
    "--quota-table",
)
def report_hour(spark, args):
    """Publish the totals and quota breaches for one archived hour."""
    totals = _get_table(spark, args, args.hourly_table, "bytes_hourly")
    breaches = _get_table(spark, args, args.quota_table, "user_quota_limit")
    traffic.run_hourly_job(
        args.hour,
        args.archive,
        _users(spark, args).read(),
        totals,
        breaches,
        args.copy_to,
    )


@command("--archive", *_STORE_OPTIONS, "--hourly-table")
def backfill(spark, args):
    """Rebuild the hourly totals for the entire archive."""
    totals = _get_table(spark, args, args.hourly_table, "bytes_hourly")
    traffic.run_backfill(
        archive.read_archive(spark, args.archive), _users(spark, args).read(), totals
    )


@command("--archive")
def compact_archive(spark, args):
    """Compact small files in the archive's hourly partitions and print the superseded files."""
    archive.compact_archive(spark, args.archive)
    print(*archive.list_replaced_files(spark, args.archive), sep="\n")


@command(*_EXPORT_OPTIONS)
def ingest_listings(spark, args):
    """Ingest the listings export into OUTPUT/listings.parquet."""
    listings.run_listing_ingest(spark, args.export, f"{args.output}/listings.parquet")


@command(*_EXPORT_OPTIONS)
def ingest_photos(spark, args):
    """Ingest a directory of <listing id>.<format> photos into OUTPUT/listing_images.parquet."""
    media.read_photos(spark, args.export).write.parquet(
        f"{args.output}/listing_images.parquet"
    )


@command(*_EXPORT_OPTIONS)
def ingest_pages(spark, args):
    """Ingest a directory of saved web pages into OUTPUT/pages.parquet."""
    media.read_pages(spark, args.export).write.parquet(f"{args.output}/pages.parquet")


@command(*_EXPORT_OPTIONS)
def rank_areas(spark, args):
    """Rank the areas in a listings extract."""
    return areas.run_area_statistics(spark, args.export)


@command(*_EXPORT_OPTIONS)
def fill_sizes(spark, args):
    """Impute missing floor sizes in a listings export."""
    return flat_sizes.run_size_imputation(spark, args.export, args.output)


@command(*_EXPORT_OPTIONS)
def prepare_features(spark, args):
    """Prepare train and test sets for the price models."""
    return price_features.run_price_features(spark, args.export, args.output)


@command("--tables", "--model", "--output")
def score_listings(spark, args):
    """Predict prices for the new_listings table using a saved model."""
    return price_models.score_listings(
        read_table(spark, args.tables, "new_listings"), args.model
    )


@command(*_EXPORT_OPTIONS)
def fit_house_line(spark, args):
    """Fit a linear regression of sale price on living area from a CSV of houses."""
    return houses.run_house_regression(spark, args.export)


@command(*_EXPORT_OPTIONS)
def ingest_reviews(spark, args):
    """Ingest a reviews export into OUTPUT/product_reviews.parquet."""
    reviews.run_review_ingest(
        spark, args.export, f"{args.output}/product_reviews.parquet"
    )


@command(*_EXPORT_OPTIONS, "--tables")
def explore_reviews(spark, args):
    """Count the ratings, sentiments and words in a reviews export."""
    return reviews.run_review_exploration(
        spark, args.export, read_table(spark, args.tables, "stop_words"), args.output
    )


@command(*_EXPORT_OPTIONS, "--tables")
def prepare_reviews(spark, args):
    """Clean and label a reviews export, and draw a balanced sample."""
    stop_words, lemmas = reviews.read_dictionaries(spark, args.tables)
    return reviews.run_review_preparation(
        spark, args.export, stop_words, lemmas, args.output
    )


@command(*_EXPORT_OPTIONS)
def report_sentiment(spark, args):
    """Train, evaluate and save a naive Bayes model on a CSV of prepared reviews."""
    return review_models.run_sentiment_report(spark, args.export, args.output)


@command("--tables", "--model", "--output")
def label_reviews(spark, args):
    """Label unrated reviews using a saved sentiment model."""
    unrated_df = reviews.read_reviews(spark, args.tables).filter("overall IS NULL")
    return review_models.label_reviews(
        unrated_df, *reviews.read_dictionaries(spark, args.tables), args.model
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Name the reports.").set_defaults(run=None)
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.run is None:
        print(
            "\n".join(
                f"{name}: {inspect.getdoc(report_fn).splitlines()[0]}"
                for name, report_fn in REPORTS.items()
            )
        )
        return
    result_df = args.run(build_session(), args)
    if result_df is not None:
        result_df.write.parquet(f"{args.output}/result")


def _store(spark: SparkSession, args: argparse.Namespace) -> Store:
    return open_store(
        spark,
        args.store,
        **(json.loads(args.connection.read_text()) if args.connection else {}),
    )


def _get_table(
    spark: SparkSession, args: argparse.Namespace, name: str, standard_name: str
) -> Table:
    return _store(spark, args).table(name, STANDARD_TABLES[standard_name])


def _users(spark: SparkSession, args: argparse.Namespace) -> Table:
    return _get_table(spark, args, args.user_table, USER_TABLE)


def _read_topic(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if not args.source.startswith("kafka://"):
        return read_folder_stream(spark, args.source)
    servers, _, topic = args.source.removeprefix("kafka://").partition("/")
    return read_kafka_stream(spark, servers, topic, startingOffsets="earliest")
