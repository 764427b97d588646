"""Command-line interface: ``python -m postpulse <command> --help``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from postpulse import commands
from postpulse.functions.times import BUCKET_WIDTHS
from postpulse.session import build_session

COMMANDS = (
    commands.relay,
    commands.ingest,
    commands.import_archive,
    commands.compact_archive,
    commands.train,
    commands.refresh,
    commands.backfill,
    commands.score_stream,
    commands.count_stream,
    commands.hours,
    commands.report,
    commands.posts,
    commands.export,
    commands.report_published,
    commands.hours_published,
    commands.posts_published,
    commands.check_published,
    commands.repair_published,
    commands.sql,
    commands.query,
)

MAX_DISPLAY_ROWS = 50


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _assignment(text: str) -> tuple[str, str]:
    key, value = text.split("=", maxsplit=1)
    return key, value


OPTIONS = {
    "all_history": {"help": "look back without limit", "action": "store_true"},
    "archive": {"help": "folder of the post archive"},
    "archive_format": {
        "help": "file format of the archive",
        "choices": ("parquet", "json"),
    },
    "as_of": {
        "help": "ISO time to take as the present; UTC without an offset",
        "type": _instant,
    },
    "batches": {"help": "path or glob of the old archive's batch folders"},
    "before": {
        "help": "first UTC date to leave, like 2025-11-03",
        "type": date.fromisoformat,
    },
    "catch_up": {
        "help": "work off what has arrived, then stop",
        "action": "store_true",
    },
    "checkpoint": {"help": "folder in which the stream keeps its position"},
    "csv": {
        "help": "training file with a header, the label second and the text fourth"
    },
    "data_dir": {"help": "folder of the input tables"},
    "destination": {"help": "folder to write to"},
    "disorder": {
        "help": "hours by which a post's delivery may lag others",
        "type": _hours,
    },
    "examples": {"help": "new folder for this run's examples and bad lines"},
    "export_to": {
        "help": "folder in which to publish the replaced hours and the index as JSON"
    },
    "hour": {
        "help": "ISO time at which the hour starts; UTC without an offset",
        "type": _instant,
    },
    "keywords": {"help": "the words to watch", "nargs": "+"},
    "look_back": {
        "help": "hours for which an hour stays open to late posts",
        "type": _hours,
    },
    "model": {"help": "folder of the saved model"},
    "name": {
        "help": "name of the query, or of the import; repeating an import changes nothing"
    },
    "parameters": {
        "help": "NAME=VALUE for each :NAME",
        "nargs": "+",
        "type": _assignment,
    },
    "published": {"help": "folder of bucket and index files under their own names"},
    "rejects": {"help": "folder for the messages that are set aside"},
    "report": {"help": "name of the one published report to read; default is all"},
    "sample_size": {
        "help": "train on a uniform sample of at most this size",
        "type": int,
    },
    "sink": {"help": "kafka://SERVERS/TOPIC, or the folder of a topic"},
    "source": {"help": "kafka://SERVERS/TOPIC, the folder of a topic, or lines:FOLDER"},
    "statement": {"help": "the SQL text"},
    "stop_words": {
        "help": "file with a lower-case word per line; default is Spark's English list"
    },
    "store": {"help": "folder of the hourly buckets and their index"},
    "topic": {"help": "the word that puts a post on topic"},
    "width": {"help": "length of a bucket", "choices": tuple(BUCKET_WIDTHS)},
    "zone": {"help": "time zone that the buckets and their labels follow"},
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse a command and its options."""
    parser = argparse.ArgumentParser(
        prog="postpulse", description="Hourly keyword sentiment."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        signature = inspect.signature(command)
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, output=None)
        for param in list(signature.parameters.values())[1:]:
            subparser.add_argument(
                "--" + param.name.replace("_", "-"),
                required=param.default is param.empty,
                default=param.default,
                **OPTIONS[param.name],
            )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="new Parquet folder for the whole result"
            )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command. Write any result to ``--output`` if set, or show its first rows."""
    options = dict(vars(args))
    command = options.pop("command")
    output_path = options.pop("output")
    result = command(spark, **options)
    if output_path is not None:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def main() -> None:
    """Parse arguments, configure logging and run the command in a Spark session."""
    args = parse_arguments()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("postpulse").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args)
