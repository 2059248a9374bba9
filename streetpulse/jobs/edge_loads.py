"""Incrementally maintain an edge table from weekly loads of pings."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.functions.clock import week_start, utc_date
from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.operators.edges import EDGE_COLUMNS, WEEKLY_GROUP, add_edge_labels
from streetpulse.operators.pings import PING_ORDER, snap_to_grid, valid_pings
from streetpulse.sources.stored import KeyedTable, StoredTable
from streetpulse.streaming.history import PathHistory

_EDGE_TABLE_SCHEMA = "driver_id string, day_hour string, edge_no int, p1 string, p2 string, edge int, loaded_week date"


def list_received_weeks(pings: DataFrame) -> list[date]:
    """Return the sorted start dates (Mondays) of the weeks in which pings were received."""
    return sorted(
        pings.agg(F.collect_set(week_start(utc_date("received_at")))).first()[0]
    )


class IncrementalEdgeLoader:
    """Maintains the edge table, its ping history and a log of applied loads under ``base_path``.

    A load consists of the pings received in one UTC week. It writes the three tables in sequence, using the week
    number as the batch id. Each table skips batches it has already committed, so a partial load is safe to retry.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, grid: Grid = DEFAULT_GRID
    ) -> None:
        self.spark = spark
        self.grid = grid
        self.history = PathHistory(
            spark, f"{base_path}/history", WEEKLY_GROUP, PING_ORDER
        )
        # New pings never reduce a group's edge count, so upserting on edge_no overwrites all of its existing edges.
        self.edges = KeyedTable(
            spark, f"{base_path}/edges", ["driver_id", "day_hour", "edge_no"]
        )
        self.applied = StoredTable(spark, f"{base_path}/applied")

    def read(self) -> DataFrame:
        """Return the current edges, each with the ``loaded_week`` that last updated its group."""
        return (
            self.edges.read()
            if self.edges.last_batch >= 0
            else self.spark.createDataFrame([], _EDGE_TABLE_SCHEMA)
        )

    def apply(self, pings: DataFrame, monday: date) -> bool:
        """Load the pings received in the week starting on ``monday``. Return False if it was already loaded."""
        if monday.weekday() != 0:
            raise ValueError(f"a load starts on a Monday, and {monday} is none")
        batch_id = monday.toordinal() // 7
        loaded_week = F.lit(monday).alias("loaded_week")
        if batch_id <= self.applied.last_batch:
            if self.applied.read().filter(F.col("loaded_week") == monday).isEmpty():
                raise ValueError(
                    f"loads are applied in order, and one later than {monday} is already in"
                )
            return False
        batch = valid_pings(pings.filter(_received_in_week(monday)))
        edges = add_edge_labels(
            self.history.add(snap_to_grid(batch, self.grid), batch_id, is_backlog=True)
        )
        self.edges.merge(edges.select(*EDGE_COLUMNS, loaded_week), batch_id)
        self.applied.append(
            self.spark.range(1, numPartitions=1).select(loaded_week), batch_id
        )
        return True


def _received_in_week(monday: date) -> Column:
    """Build a range predicate on ``received_at`` that can be pushed down to the scan to skip other weeks."""
    start = f"TIMESTAMP '{monday.isoformat()} 00:00:00Z'"
    return F.expr(
        f"received_at >= {start} AND received_at < timestamp_seconds(unix_seconds({start}) + 7 * 86400)"
    )
