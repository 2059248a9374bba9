"""Skew-aware window functions over each key's ordered rows.

A window partitioned by driver sorts all of a driver's rows in one task, and one shared id can hold a third
of the table. A ``Timeline`` samples the rows first. Skewed keys, which are too large for one task, are split
into slices at sampled boundaries, windows run per slice, and a small amount of state is carried between slices.
Boundaries use the full sort order, so even a burst of rows with the same timestamp is split. Results are
exact for any choice of boundaries, and without skewed keys every method is a plain window. The sample also sets
the partition count for pairing adjacent rows, so that partition size does not grow with the table.
"""

import copy
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from streetpulse.plans.cuts import sample_slice_boundaries
from streetpulse.plans.scratch import materialize
from streetpulse.plans.sizes import shuffle_partitions


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be aggregated again by the same function."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def min_aggregate(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, F.least)


def max_aggregate(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, F.greatest)


class Timeline:
    """Rows ordered within each key. The constructor samples the input unless it is small.

    Key and order columns must not be null, and together they must uniquely identify a row. Methods that take
    ``rows`` accept any DataFrame derived from the timeline's own, filtered or not, that keeps those columns.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self.rows = rows
        self.keys = list(keys)
        self.order = list(order)
        self._cuts, self._tasks = sample_slice_boundaries(rows, self.keys, self.order)
        self._slice = "_slice_by_" + "_".join(self.keys + self.order)

    @property
    def is_cut(self) -> bool:
        return self._cuts is not None

    @property
    def slice_keys(self) -> list[str]:
        """The columns that identify a slice of bounded size in the DataFrames this timeline returns."""
        return [*self.keys, self._slice] if self.is_cut else self.keys

    def also_keyed_by(self, *columns: str) -> "Timeline":
        """Return a copy with extra key columns from derived DataFrames, reusing the boundaries to avoid a shuffle.

        Only a few of their values may span any one boundary, because state that crosses a boundary is broadcast.
        """
        rekeyed = copy.copy(self)
        rekeyed.keys = [*self.keys, *columns]
        return rekeyed

    def with_margins(self, margin_micros: int) -> "Timeline":
        """Return a padded copy for windows that look at most ``margin_micros`` back or ahead.

        The first order column must be a timestamp. Each slice gets copies of the rows within its margin and becomes
        a separate key, so any number of windows share one shuffle. The copies are flagged ``in_margin``, and their
        results must be dropped. If a burst fills a whole slice within one margin, nothing is copied and the
        timeline keeps its slice boundaries.
        """
        padded = copy.copy(self)
        time_col = self.order[0]
        slice_id = F.col(self._slice)
        if (
            not self.is_cut
            or self._cuts.least_gap(self.keys, time_col) <= margin_micros
        ):
            padded.rows = self.rows.withColumn("in_margin", F.lit(False))
            return padded
        min_shift = F.when(
            self._cuts.is_near(slice_id - 1, time_col, margin_micros), -1
        ).otherwise(0)
        max_shift = F.when(
            self._cuts.is_near(slice_id, time_col, margin_micros), 1
        ).otherwise(0)
        padded.rows = (
            self.sliced(self.rows)
            .withColumn("_shift", F.explode(F.sequence(min_shift, max_shift)))
            .withColumns(
                {
                    self._slice: slice_id + F.col("_shift"),
                    "in_margin": F.col("_shift") != 0,
                }
            )
            .drop("_shift")
        )
        padded.keys, padded._cuts = self.slice_keys, None
        return padded

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with all ``slice_keys``, adding the slice column if needed."""
        if not self.is_cut or self._slice in rows.columns:
            return rows
        return self._cuts.with_slice(rows, self._slice)

    def slice_window(self) -> WindowSpec:
        """Return an ordered window partitioned by slice, for use on ``sliced`` rows."""
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    def heavy(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to the skewed keys that are split into slices."""
        return rows.filter(self._cuts.is_heavy if self.is_cut else F.lit(False))

    def overlapping_slices(self) -> DataFrame:
        """Return all rows with their ``slice_keys``, duplicating each boundary row into the next slice.

        ``ends_slice`` and ``starts_slice`` flag the two copies.
        """
        if not self.is_cut:
            return self.rows.withColumns(
                {"ends_slice": F.lit(False), "starts_slice": F.lit(False)}
            )
        slice_id = F.col(self._slice)
        is_boundary = F.col("ends_slice")
        is_copy = F.col("starts_slice")
        return (
            self._cuts.with_slice(self.rows, self._slice)
            .withColumn("ends_slice", self._cuts.ends_slice(self._slice))
            .withColumn(
                "starts_slice",
                F.explode(
                    F.when(is_boundary, F.lit([False, True])).otherwise(F.lit([False]))
                ),
            )
            .withColumns(
                {
                    self._slice: slice_id + is_copy.cast("int"),
                    "ends_slice": is_boundary & ~is_copy,
                }
            )
        )

    def with_previous(self, *columns: str) -> DataFrame:
        """Add ``prev_<column>`` from the key's previous row; null in its first row."""
        window = self.slice_window()
        return self._with_neighbour(
            {f"prev_{name}": F.lag(name).over(window) for name in columns},
            "starts_slice",
        )

    def with_next(self, *columns: str) -> DataFrame:
        """Add ``next_<column>`` from the key's next row; null in its last row."""
        window = self.slice_window()
        return self._with_neighbour(
            {f"next_{name}": F.lead(name).over(window) for name in columns},
            "ends_slice",
        )

    def stays(self, column: str) -> DataFrame:
        """Run-length encode ``column``: return each run's last row with its ``length`` and ``next_<column>``.

        A run that spans slices is returned in parts. In all but the last, ``next_<column>`` is the run's own value.
        """
        window = self.slice_window()
        return (
            self.with_next(column)
            .withColumns(
                {
                    "_row": F.row_number().over(window),
                    "_ahead": F.lead(column).over(window),
                }
            )
            .filter(f"NOT {column} <=> _ahead")
            .withColumn("length", F.col("_row") - F.lag("_row", default=0).over(window))
            .drop("_row", "_ahead")
        )

    def look_around(self, rows: DataFrame, **offsets: tuple[str, int]) -> DataFrame:
        """Add lead columns over ``rows``, specified as ``name=(column, offset)``. A negative offset gives a lag.

        Rows near either end of a slice are recomputed in a second window, which holds only those rows of each key.
        This runs eagerly in a pass over the skewed keys, and the few rows that read across a boundary are broadcast.
        """

        def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
            return {
                name: F.lead(column, offset).over(window)
                for name, (column, offset) in offsets.items()
            }

        window = self.slice_window()
        if not self.is_cut:
            return rows.withColumns(build_lead_columns(window))
        radius = max(abs(offset) for _, offset in offsets.values())
        rows = self.sliced(rows)
        non_null_col = self.order[0]
        position = F.when(
            self._cuts.is_heavy,
            F.struct(*self.slice_keys, F.row_number().over(window).alias("_row")),
        )
        near_end = (
            F.lag(non_null_col, 2 * radius).over(window).isNull()
            | F.lead(non_null_col, 2 * radius).over(window).isNull()
        )
        boundary_window = Window.partitionBy(*self.keys).orderBy("_place")
        offset_frame = boundary_window.rowsBetween(-radius, radius)
        crosses_boundary = F.min(self._slice).over(offset_frame) < F.max(
            self._slice
        ).over(offset_frame)
        cross_slice_values = materialize(
            self.heavy(rows)
            .withColumns({"_place": position, "_near_end": near_end})
            .filter("_near_end")
            .withColumns(
                build_lead_columns(boundary_window) | {"_crosses": crosses_boundary}
            )
            .filter("_crosses")
            .select("_place", F.struct(*offsets).alias("_across"))
        )
        override = F.col("_across")
        return (
            rows.withColumns(build_lead_columns(window) | {"_place": position})
            .join(F.broadcast(cross_slice_values), "_place", "left")
            .withColumns(
                {
                    name: F.when(override.isNull(), F.col(name)).otherwise(
                        override[name]
                    )
                    for name in offsets
                }
            )
            .drop("_place", "_across")
        )

    def running(self, rows: DataFrame, **aggs: MergeableAggregate) -> DataFrame:
        """Add cumulative aggregates over each key's ``rows``, including the current row. Column names must be new."""
        return self.carry_over(self.running_per_slice(rows, **aggs), **aggs)

    def running_per_slice(
        self, rows: DataFrame, **aggs: MergeableAggregate
    ) -> DataFrame:
        """Add cumulative aggregates that reset in each slice (the first phase of ``running``)."""
        running_window = self.slice_window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_cols = {
            name: agg.aggregate(agg.value).over(running_window)
            for name, agg in aggs.items()
        }
        return self.sliced(rows).withColumns(running_cols)

    def carry_over(self, rows: DataFrame, **aggs: MergeableAggregate) -> DataFrame:
        """Merge in the aggregates of preceding slices (the second phase of ``running``).

        Reads skewed keys twice and broadcasts one row for each of their slices.
        """
        if not self.is_cut:
            return rows
        carried = {f"_carried_{name}": agg for name, agg in aggs.items()}
        prefix_aggs = (
            self.heavy(rows)
            .groupBy(*self.slice_keys)
            .agg(
                *(agg.aggregate(agg.value).alias(name) for name, agg in carried.items())
            )
            .withColumns(
                {
                    name: agg.aggregate(name).over(self._earlier_slices())
                    for name, agg in carried.items()
                }
            )
        )
        return (
            rows.join(F.broadcast(prefix_aggs), self.slice_keys, "left")
            .withColumns(
                {
                    name: agg.combine(F.col(name), F.col(f"_carried_{name}"))
                    for name, agg in aggs.items()
                }
            )
            .drop(*carried)
        )

    def ranked(self) -> DataFrame:
        """Add a zero-based ``rank`` within each key, and the key's row count as ``size``."""
        window = self.slice_window()
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        rows = self.sliced(self.rows)
        ranked_per_slice = rows.withColumns(
            {
                "rank": F.row_number().over(window).cast("long") - 1,
                "size": F.count("*").over(unbounded_window),
            }
        )
        if not self.is_cut:
            return ranked_per_slice
        slice_counts = self.heavy(rows).groupBy(*self.slice_keys).count()
        slice_counts = slice_counts.select(
            *self.slice_keys,
            F.sum("count").over(self._earlier_slices()).alias("_before"),
            F.sum("count").over(Window.partitionBy(*self.keys)).alias("_size"),
        )
        return (
            ranked_per_slice.join(F.broadcast(slice_counts), self.slice_keys, "left")
            .withColumns(
                {
                    "rank": F.expr("rank + coalesce(_before, 0)"),
                    "size": F.coalesce("_size", "size"),
                }
            )
            .drop("_before", "_size")
        )

    def runs(
        self, rows: DataFrame, is_run_start: Column, **aggs: MergeableAggregate
    ) -> DataFrame:
        """Return the keys and aggregates of each run of ``rows``. A new run begins where ``is_run_start`` is true.

        Runs are aggregated within each slice. Only partial runs at slice boundaries are shuffled again, which
        takes a second read of the skewed keys.
        """
        window = self.slice_window()
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        ends_slice = F.lead(self.order[0]).over(window).isNull()
        agg_exprs = (agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
        partial_runs = (
            self.sliced(rows)
            .withColumns(
                {
                    "_piece": F.count_if(is_run_start).over(running_window),
                    "_ends_slice": ends_slice,
                }
            )
            .groupBy(*self.slice_keys, "_piece")
            .agg(F.max("_ends_slice").alias("_ends_slice"), *agg_exprs)
        )
        if not self.is_cut:
            return partial_runs.select(*self.keys, *aggs)
        # Partial run 0 continues a run from an earlier slice, and only a slice's last run can extend into the next.
        at_boundary = F.expr("_piece = 0 OR _ends_slice")
        merge_window = Window.partitionBy(*self.keys).orderBy(self._slice, "_piece")
        merged_runs = (
            self.heavy(partial_runs)
            .filter(at_boundary)
            .withColumn("_run", F.count_if(F.col("_piece") > 0).over(merge_window))
            .groupBy(*self.keys, "_run")
            .agg(*(agg.aggregate(name).alias(name) for name, agg in aggs.items()))
        )
        complete_runs = partial_runs.filter(~(self._cuts.is_heavy & at_boundary))
        return complete_runs.select(*self.keys, *aggs).unionByName(
            merged_runs.drop("_run")
        )

    def _with_neighbour(
        self, neighbour_cols: dict[str, Column], overlap_flag: str
    ) -> DataFrame:
        if not self.is_cut:
            return self._in_tasks(self.rows).withColumns(neighbour_cols)
        paired = self._in_tasks(self.overlapping_slices()).withColumns(neighbour_cols)
        return paired.filter(~F.col(overlap_flag)).drop("starts_slice", "ends_slice")

    def _in_tasks(self, rows: DataFrame) -> DataFrame:
        """Repartition ``sliced`` rows by ``slice_keys``, unless Spark's default partitions are small enough."""
        spark = rows.sparkSession
        if self._tasks <= min(
            shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        ):
            return rows
        return rows.repartition(self._tasks, *self.slice_keys)

    def _earlier_slices(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys)
            .orderBy(self._slice)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
