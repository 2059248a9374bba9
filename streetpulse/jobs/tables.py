"""Jobs that derive a table from stored messages or pings. Rerunning a job overwrites its output."""

from pyspark.sql import DataFrame

from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.operators import cleaning, edges, messages, summaries, time_table
from streetpulse.operators.pings import is_valid
from streetpulse.operators.tracks import Tracks
from streetpulse.plans.scratch import materialize
from streetpulse.sources.stored import save_table


def write_decoded_pings(
    topic_messages: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    """Write and return one topic's messages as typed pings. Quarantine rejected messages with their raw bytes."""
    validated = materialize(messages.validate_ping_messages(topic_messages))
    save_table(messages.filter_rejected(validated), quarantine_path)
    return save_table(
        messages.as_ping_table(messages.filter_accepted(validated)), output_path
    )


def write_traffic_graph(
    pings: DataFrame, output_path: str, quarantine_path: str, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Write and return the graph of average edge weights. Quarantine invalid pings."""
    save_table(pings.filter(~is_valid()), quarantine_path)
    return save_table(edges.edge_average(pings, grid), output_path)


def write_clean_tracks(
    pings: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    """Write the clean pings and quarantine the rest with their ``verdict``. Return all classified pings."""
    classified = materialize(cleaning.classify_pings(pings))
    save_table(classified.filter("verdict != 'kept'"), quarantine_path)
    save_table(classified.filter("verdict = 'kept'").drop("verdict"), output_path)
    return classified


def write_time_table(
    pings: DataFrame, output_path: str, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Write and return each segment's travel time for every hour of the week."""
    return save_table(
        time_table.weekly_time_table(Tracks(pings, grid).hops()), output_path
    )


def write_driver_sketches(
    pings: DataFrame, output_path: str, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Write and return the daily sketches used to estimate distinct driver counts."""
    return save_table(summaries.daily_driver_sketches(pings, grid), output_path)


def write_driver_sample(pings: DataFrame, output_path: str) -> DataFrame:
    """Write and return the complete tracks of a deterministic 10% sample of drivers."""
    return save_table(summaries.sampled_pings(pings), output_path)
