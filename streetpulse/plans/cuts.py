"""Range boundaries that split the ordered rows of skewed keys into slices small enough for one task."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from streetpulse.functions.expressions import once
from streetpulse.plans.sizes import estimated_bytes, shuffle_partitions
from streetpulse.settings import HEAVY_KEY_SLICES, MIN_SLICE_ROWS, TASK_ROWS

# Caps the number of boundaries, and therefore everything a timeline collects or broadcasts, regardless of table size.
MAX_SLICES = 50_000
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 32

# Inputs smaller than ten slices, assuming about 20 stored bytes per row, are faster to sort than to sample.
_FEW_SLICES = 10
_STORED_ROW_BYTES = 20


@dataclass(frozen=True)
class SliceBoundaries:
    """Sorted boundary rows sampled from skewed keys. A row's *position* is the struct of its key and sort columns."""

    positions: list[dict]
    positions_type: DataType
    position: Column
    is_heavy: Column

    def with_slice(self, df: DataFrame, slice_col: str) -> DataFrame:
        """Add a slice index: the number of preceding boundaries for rows of a skewed key, and 0 for all other rows.

        Uses a binary search unrolled into one projection per step, which unlike a loop supports code generation.
        """
        df = df.withColumns(
            {"_position": F.when(self.is_heavy, self.position), slice_col: F.lit(0)}
        )
        for bit in reversed(range(len(self.positions).bit_length())):
            midpoints = self._constant(self.positions[2**bit - 1 :: 2 ** (bit + 1)])
            is_after_midpoint = F.when(
                F.get(midpoints, slice_col) < F.col("_position"), 1
            ).otherwise(0)
            df = df.withColumn(slice_col, 2 * F.col(slice_col) + is_after_midpoint)
        return df.withColumn(slice_col, once(F.col(slice_col))).drop("_position")

    def ends_slice(self, slice_col: str) -> Column:
        """Return a predicate that matches the row at the upper boundary of the slice in ``slice_col``."""
        return self.is_heavy & F.get(
            self._constant(self.positions), slice_col
        ).eqNullSafe(self.position)

    def is_near(
        self, boundary_index: Column, time_col: str, tolerance_micros: int
    ) -> Column:
        """Return a predicate for skewed-key rows within ``tolerance_micros`` of the given boundary, if it exists."""
        boundary = F.get(self._constant(self.positions), boundary_index)
        return self.is_heavy & (
            F.abs(F.unix_micros(time_col) - boundary[time_col]) <= tolerance_micros
        )

    def least_gap(self, keys: Sequence[str], time_col: str) -> float:
        """Return the smallest gap in microseconds between two boundaries of the same key."""
        gaps = (
            b[time_col] - a[time_col]
            for a, b in pairwise(self.positions)
            if all(a[key] == b[key] for key in keys)
        )
        return min(gaps, default=math.inf)

    def _constant(self, positions: list[dict]) -> Column:
        return F.from_json(F.lit(json.dumps(positions)), self.positions_type)


def sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[SliceBoundaries | None, int]:
    """Sample boundaries so that each slice holds about an eighth of a task's rows.

    Returns the boundaries (None if no key is skewed) and the estimated number of tasks needed for the input.
    Scans the key and sort columns once.
    """
    spark = df.sparkSession
    min_rows = MIN_SLICE_ROWS.get(spark)
    if estimated_bytes(df) < _FEW_SLICES * min_rows * _STORED_ROW_BYTES:
        return None, 1
    samples_per_slice = min(_SAMPLES_PER_SLICE, min_rows)
    timestamp_cols = {
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    }
    position = F.struct(
        *(
            F.unix_micros(c).alias(c) if c in timestamp_cols else c
            for c in (*keys, *order_by)
        )
    )
    key_hash = f"xxhash64({', '.join(keys)})"

    sample = (
        df.select(*keys, *order_by)
        .sample(samples_per_slice / min_rows, seed=0)
        .persist()
    )
    try:
        sample_count = sample.count()
        num_tasks = math.ceil(
            sample_count * min_rows / samples_per_slice / TASK_ROWS.get(spark)
        )
        num_slices = min(
            _SLICES_PER_PARTITION * max(shuffle_partitions(spark), num_tasks),
            MAX_SLICES,
        )
        boundaries = (
            sample.sample(
                num_slices
                * samples_per_slice
                / max(sample_count, num_slices * samples_per_slice),
                seed=1,
            )
            .withColumn(
                "_rank",
                F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
            )
            .withColumn("_sampled", F.count("*").over(Window.partitionBy(*keys)))
            .filter(
                f"_rank % {samples_per_slice} = 0 AND _sampled >= {HEAVY_KEY_SLICES.get(spark) * samples_per_slice}"
            )
            .agg(
                F.sort_array(F.collect_list(position)).alias("cuts"),
                F.expr(f"collect_set({key_hash}) AS heavy"),
            )
        )
        positions, skewed_key_hashes = boundaries.select(
            F.to_json("cuts"), "heavy"
        ).first()
    finally:
        sample.unpersist()
    if not skewed_key_hashes:
        return None, num_tasks
    is_skewed = F.expr(f"{key_hash} IN ({', '.join(map(str, skewed_key_hashes))})")
    return (
        SliceBoundaries(
            json.loads(positions),
            boundaries.schema["cuts"].dataType,
            position,
            is_skewed,
        ),
        num_tasks,
    )
