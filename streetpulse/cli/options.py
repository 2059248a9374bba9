"""Subcommand definition and shared CLI options."""

import inspect
import os
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.models.city_points import DEFAULT_POINTS
from streetpulse.operators.feeds import TRIAL_RECORDS
from streetpulse.queries.catalog import QUERIES
from streetpulse.sources.stored import save_table
from streetpulse.sources.topics import (
    DEFAULT_MAX_MESSAGES,
    DEFAULT_SERVERS,
    HOME_TOPIC,
    FolderTopics,
    KafkaTopics,
    Topics,
)

KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class Command:
    """A subcommand. ``options`` lists ``get_option_specs`` keys; help comes from the ``job`` or ``run`` docstring."""

    name: str
    run: Callable[[SparkSession, Namespace], None]
    options: str
    job: type | None = None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.job or self.run).splitlines()[0]


def get_option_specs() -> dict[str, dict]:
    """Return the ``add_argument`` keyword arguments for each option. Kafka defaults come from the environment."""
    address_spec = {
        "default": KAFKA_SCHEME + os.environ.get("KAFKA_SERVERS", DEFAULT_SERVERS),
        "help": f"{KAFKA_SCHEME}host:port, or a folder of Parquet files (default: %(default)s)",
    }
    return {
        "--source": address_spec,
        "--sink": address_spec,
        "--topic": {
            "default": HOME_TOPIC,
            "help": "the location topic (default: %(default)s)",
        },
        "--topics": {
            "nargs": "+",
            "help": "the topics to read (default: all location topics, or all result topics)",
        },
        "--max-messages": {
            "type": int,
            "default": os.environ.get(
                "KAFKA_MAX_OFFSETS_PER_TRIGGER", DEFAULT_MAX_MESSAGES
            ),
            "help": "messages per batch from a broker (default: %(default)s)",
        },
        "--max-files": {
            "type": int,
            "help": "files per batch from a folder (default: as many as suit the cluster)",
        },
        "--kafka-option": {
            "action": "append",
            "default": [],
            "metavar": "KEY=VALUE",
            "help": "a connector option",
        },
        "--state": {
            "required": True,
            "help": "the folder of the job's progress and tables; reuse it to resume",
        },
        "--every": {
            "default": "0 seconds",
            "help": "the time between batches, such as '1 minute' (default: none)",
        },
        "--once": {
            "action": "store_true",
            "help": "process the input that is there, then stop",
        },
        "--finish": {
            "action": "store_true",
            "help": "with --once: no more pings follow, so answer the last requests",
        },
        "--grid": {
            "type": _parse_grid,
            "default": DEFAULT_GRID,
            "help": "SOUTH,NORTH,WEST,EAST,ROWS,COLS (default: home city)",
        },
        "--cities": {
            "help": "a Parquet table of city settings, in place of --topic and --grid"
        },
        "--key-with-driver": {
            "action": "store_true",
            "help": "give each driver's edges keys of their own",
        },
        "--csv": {"required": True, "help": "a folder of ping CSV files"},
        "--messages": {"required": True, "help": "Parquet files of location messages"},
        "--pings": {"required": True, "help": "Parquet files of typed pings"},
        "--ping-files": {
            "help": "Parquet files of typed pings, in place of --source and --topic"
        },
        "--history": {
            "required": True,
            "help": "Parquet files of the earlier pings that say what is usual",
        },
        "--requests": {"required": True, "help": "Parquet files of trip requests"},
        "--places": {
            "required": True,
            "help": "a Parquet table of places, or of the points that city-points wrote",
        },
        "--table": {"required": True, "help": "a table that a job wrote"},
        "--output": {"required": True, "help": "the table to write"},
        "--quarantine": {
            "required": True,
            "help": "the table for input that cannot be used",
        },
        "--model": {
            "required": True,
            "help": "the model's folder; training needs a new one",
        },
        "--points": {
            "type": int,
            "default": DEFAULT_POINTS,
            "help": "how many points at most (default: %(default)s)",
        },
        "--trial": {
            "action": "store_true",
            "help": "send only records {} to {} of each file".format(*TRIAL_RECORDS),
        },
        "--week": {
            "required": True,
            "type": date.fromisoformat,
            "help": "the Monday of the week to load",
        },
        "name": {
            "choices": sorted(QUERIES),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "--tables": {
            "required": True,
            "help": "the folder of the input tables, each as NAME.parquet",
        },
        "--save": {
            "help": "the table to write the result to (default: show its first rows)"
        },
    }


def open_topics(address: str, args: Namespace) -> Topics:
    """Return the Kafka or file-based topic backend for a ``--source`` or ``--sink`` address."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopics(address, getattr(args, "max_files", None))
    options = dict(option.split("=", 1) for option in args.kafka_option)
    return KafkaTopics(
        address.removeprefix(KAFKA_SCHEME),
        getattr(args, "max_messages", DEFAULT_MAX_MESSAGES),
        options,
    )


def save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        save_table(df, args.save)
    else:
        df.show()


def _parse_grid(text: str) -> Grid:
    try:
        south, north, west, east, rows, cols = text.split(",")
        return Grid(
            float(south), float(north), float(west), float(east), int(rows), int(cols)
        )
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error
