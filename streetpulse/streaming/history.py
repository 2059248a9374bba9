"""Incremental edge updates that accept arbitrarily late pings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.operators.edges import weighted_edges
from streetpulse.plans.joins import is_in_integers
from streetpulse.plans.scratch import materialize
from streetpulse.plans.sizes import shuffle_partitions
from streetpulse.sources.stored import StoredTable

# Batches with at most this many pings look up their groups with an IN filter on the scan; larger ones use a semi join.
_MAX_LISTED_PINGS = 5000


class PathHistory:
    """Stores all snapped pings seen so far, one narrow row each.

    A late ping can change every edge of its group, so groups are recomputed from their pings. Spark's state
    store would hold a group as one unbounded value in one task. As table rows, a group of any size can be
    distributed, and the batch transform applies unchanged. The table is partitioned by hour of the week and sorted by
    a hash of the group key, so a live batch reads two or three of the 168 partitions and skips most pages in them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group: Sequence[str],
        order_by: Sequence[str],
    ) -> None:
        self.table = StoredTable(
            spark, path, partition_by=["week_hour"], sort_by=["group_hash"]
        )
        self.group = list(group)
        self.order = list(order_by)

    def add(
        self, points: DataFrame, batch_id: int, is_backlog: bool = False
    ) -> DataFrame | None:
        """Store a batch of snapped pings and return all ``weighted_edges`` of the affected groups.

        A backlog may span all hours of the week, so it is range-partitioned to let each task write only a few of them.
        Any other batch is skipped if empty, in which case None is returned.
        """
        points = points.select(
            *self.group,
            *self.order,
            "point",
            F.xxhash64(*self.group).alias("group_hash"),
        )
        if is_backlog:
            points, num_partitions = materialize(points), shuffle_partitions(
                points.sparkSession
            )
            self.table.merge(
                points.repartitionByRange(
                    num_partitions, "week_hour", "group_hash", *self.order
                ),
                batch_id,
            )
            group_points = (
                self._joined_with(points)
                if self.table.has_batch_before(batch_id)
                else points
            )
        elif key_rows := points.select("week_hour", "group_hash").take(
            _MAX_LISTED_PINGS + 1
        ):
            self.table.merge(points, batch_id)
            group_points = (
                self._joined_with(points)
                if len(key_rows) > _MAX_LISTED_PINGS
                else self._listed(*zip(*key_rows))
            )
        else:
            return None
        return weighted_edges(group_points, self.group, self.order)

    def _listed(
        self, week_hours: Sequence[int], group_hashes: Sequence[int]
    ) -> DataFrame:
        return self.table.read_partitions(set(week_hours)).filter(
            is_in_integers("group_hash", set(group_hashes))
        )

    def _joined_with(self, points: DataFrame) -> DataFrame:
        affected_keys = materialize(points.select(*self.group).distinct())
        (week_hours,) = affected_keys.agg(F.collect_set("week_hour")).first()
        return self.table.read_partitions(week_hours).join(
            affected_keys, self.group, "left_semi"
        )
