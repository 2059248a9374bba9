"""Batch jobs for exported CSV files. Each takes the raw lines and writes invalid records to ``quarantine_path``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.operators.edges import driver_edges
from streetpulse.operators.feeds import record_range
from streetpulse.operators.messages import encode_pings
from streetpulse.operators.pings import valid_pings
from streetpulse.plans.latest import last_per_key
from streetpulse.plans.scratch import materialize
from streetpulse.sources.csv_files import parse_lines
from streetpulse.sources.stored import KeyedTable, save_table
from streetpulse.sources.topics import HOME_TOPIC, Topics

RECORD_ORDER = ["event_time", "file_id", "line_no"]
ARCHIVE_KEY = ["driver_id", "event_time"]


def build_edges_from_csv(
    lines: DataFrame, quarantine_path: str, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Build each driver's weighted edges using the same transform as the streaming job."""
    return driver_edges(
        _quarantine_invalid_records(parse_lines(lines), quarantine_path),
        grid,
        RECORD_ORDER,
    )


def replay(
    lines: DataFrame,
    sink: Topics,
    quarantine_path: str,
    topic: str = HOME_TOPIC,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Publish records to a location topic and return the messages.

    If ``bounds`` is given, only that range of records from each file is published.
    """
    records = (
        parse_lines(lines)
        if bounds is None
        else record_range(parse_lines(lines), *bounds)
    )
    messages = _quarantine_invalid_records(
        encode_pings(records, topic), quarantine_path
    )
    sink.send(messages.select("topic", "msg_key", "msg_value"))
    return messages


def initialize_archive(pings: DataFrame, archive_path: str) -> None:
    """Seed an empty archive with valid pings, keeping the latest arrival per driver and event time."""
    table = KeyedTable(pings.sparkSession, archive_path, ARCHIVE_KEY)
    if table.last_batch < 0:
        table.replace(
            last_per_key(
                valid_pings(pings), ARCHIVE_KEY, ["ping_id"], ["lat", "lng"]
            ).drop("ping_id")
        )


def backfill(lines: DataFrame, archive_path: str, quarantine_path: str) -> DataFrame:
    """Upsert records into the archive and return every ping with the ``action`` taken on it.

    Only inserted and updated pings are written, in a single merge, so a failed run is safe to retry.
    """
    table = KeyedTable(lines.sparkSession, archive_path, ARCHIVE_KEY)
    records = _quarantine_invalid_records(parse_lines(lines), quarantine_path)
    updates = last_per_key(records, ARCHIVE_KEY, ["file_id", "line_no"], ["lat", "lng"])
    existing = table.read().selectExpr(*ARCHIVE_KEY, "lat AS old_lat", "lng AS old_lng")
    merged = existing.join(updates, ARCHIVE_KEY, "full").selectExpr(
        *ARCHIVE_KEY,
        "coalesce(lat, old_lat) AS lat",
        "coalesce(lng, old_lng) AS lng",
        "lat IS NOT NULL AS is_change",
        """CASE WHEN lat IS NULL THEN 'kept'
                WHEN old_lat IS NULL THEN 'inserted'
                WHEN lat = old_lat AND lng = old_lng THEN 'confirmed'
                ELSE 'updated' END AS action""",
    )
    table.merge(
        merged.filter("is_change AND action != 'confirmed'").drop("is_change", "action")
    )
    return merged.drop("is_change")


def _quarantine_invalid_records(records: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine invalid lines with their status and return the valid records.

    The records are materialized so that the input is parsed only once.
    """
    is_valid = F.col("status") == "ok"
    records = materialize(
        records.withColumn("line_text", F.when(~is_valid, F.col("line_text")))
    )
    lineage_columns = [
        name for name in ("file_path", "file_id", "line_no") if name in records.columns
    ]
    save_table(
        records.filter(~is_valid).select(*lineage_columns, "line_text", "status"),
        quarantine_path,
    )
    return records.filter(is_valid).drop("line_text")
