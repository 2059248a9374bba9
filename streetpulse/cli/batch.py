"""Commands that run a batch job or a query."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from streetpulse.cli.options import Command, open_topics, save_or_show
from streetpulse.jobs import csv_jobs, tables
from streetpulse.jobs.edge_loads import IncrementalEdgeLoader
from streetpulse.models.city_points import as_places
from streetpulse.operators.feeds import TRIAL_RECORDS
from streetpulse.operators.summaries import drivers_per_period
from streetpulse.queries.catalog import QUERIES
from streetpulse.sources.csv_files import read_lines
from streetpulse.sources.stored import read_parquet, save_table
from streetpulse.spatial.place_graph import build_place_graph
from streetpulse.spatial.shared_ids import with_track_driver_ids


def _run_csv_edges(spark: SparkSession, args: Namespace) -> None:
    """Build per-driver weighted edges from a directory of CSV files."""
    save_table(
        csv_jobs.build_edges_from_csv(
            read_lines(spark, args.csv), args.quarantine, args.grid
        ),
        args.output,
    )


def _run_replay(spark: SparkSession, args: Namespace) -> None:
    """Publish CSV records to a location topic."""
    record_range = TRIAL_RECORDS if args.trial else None
    csv_jobs.replay(
        read_lines(spark, args.csv),
        open_topics(args.sink, args),
        args.quarantine,
        args.topic,
        record_range,
    )


def _run_decode(spark: SparkSession, args: Namespace) -> None:
    """Decode a location topic's stored messages and write them as typed pings."""
    messages = read_parquet(spark, args.messages).filter(F.col("topic") == args.topic)
    tables.write_decoded_pings(messages, args.output, args.quarantine)


def _run_traffic_graph(spark: SparkSession, args: Namespace) -> None:
    """Write the average edge weights for a ping archive."""
    tables.write_traffic_graph(
        read_parquet(spark, args.pings), args.output, args.quarantine, args.grid
    )


def _run_place_graph(spark: SparkSession, args: Namespace) -> None:
    """Write the average edge weights between places or learned points instead of grid points."""
    places = read_parquet(spark, args.places)
    places = as_places(places) if "point_no" in places.columns else places
    save_table(build_place_graph(read_parquet(spark, args.pings), places), args.output)


def _run_clean_tracks(spark: SparkSession, args: Namespace) -> None:
    """Write a ping archive with invalid rows, duplicates and position outliers removed."""
    tables.write_clean_tracks(
        read_parquet(spark, args.pings), args.output, args.quarantine
    )


def _run_split_ids(spark: SparkSession, args: Namespace) -> None:
    """Write an archive's valid pings with a unique driver id for each vehicle track."""
    save_table(with_track_driver_ids(read_parquet(spark, args.pings)), args.output)


def _run_time_table(spark: SparkSession, args: Namespace) -> None:
    """Write a travel time for every known segment and hour of the week."""
    tables.write_time_table(read_parquet(spark, args.pings), args.output, args.grid)


def _run_driver_sketches(spark: SparkSession, args: Namespace) -> None:
    """Write a distinct-driver sketch for each cell and day."""
    tables.write_driver_sketches(
        read_parquet(spark, args.pings), args.output, args.grid
    )


def _run_cell_drivers(spark: SparkSession, args: Namespace) -> None:
    """Estimates the drivers per cell, weekly and overall, from the summaries that driver-sketches wrote."""
    save_or_show(drivers_per_period(read_parquet(spark, args.table)), args)


def _run_sample_drivers(spark: SparkSession, args: Namespace) -> None:
    """Write the complete tracks for a deterministic 10 percent sample of drivers."""
    tables.write_driver_sample(read_parquet(spark, args.pings), args.output)


def _run_apply_load(spark: SparkSession, args: Namespace) -> None:
    """Merge one week of pings into the stored edge table."""
    applied = IncrementalEdgeLoader(spark, args.state, args.grid).apply(
        read_parquet(spark, args.pings), args.week
    )
    print(f"week of {args.week}: {'applied' if applied else 'already applied'}")


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Upsert CSV records into an archive, initializing it from the pings if it is new."""
    csv_jobs.initialize_archive(read_parquet(spark, args.pings), args.output)
    csv_jobs.backfill(read_lines(spark, args.csv), args.output, args.quarantine)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of tables."""
    save_or_show(QUERIES[args.name](spark, args.tables), args)


def _run_show(spark: SparkSession, args: Namespace) -> None:
    """Show or export the current rows of a table maintained by a job."""
    save_or_show(read_parquet(spark, args.table), args)


COMMANDS = (
    Command("csv-edges", _run_csv_edges, "--csv --output --quarantine --grid"),
    Command(
        "replay",
        _run_replay,
        "--csv --sink --kafka-option --topic --quarantine --trial",
    ),
    Command("decode", _run_decode, "--messages --topic --output --quarantine"),
    Command(
        "traffic-graph", _run_traffic_graph, "--pings --output --quarantine --grid"
    ),
    Command("place-graph", _run_place_graph, "--pings --places --output"),
    Command("clean-tracks", _run_clean_tracks, "--pings --output --quarantine"),
    Command("split-ids", _run_split_ids, "--pings --output"),
    Command("time-table", _run_time_table, "--pings --output --grid"),
    Command("driver-sketches", _run_driver_sketches, "--pings --output --grid"),
    Command("cell-drivers", _run_cell_drivers, "--table --save"),
    Command("sample-drivers", _run_sample_drivers, "--pings --output"),
    Command("apply-load", _run_apply_load, "--pings --week --state --grid"),
    Command("backfill", _run_backfill, "--pings --csv --output --quarantine"),
    Command("query", _run_query, "name --tables --save"),
    Command("show", _run_show, "--table --save"),
)
