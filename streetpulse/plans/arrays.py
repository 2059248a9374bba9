"""Helpers for applying NumPy functions to Arrow batches or groups of bounded size."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Arrays = Mapping[str, np.ndarray]


def apply_to_batches(
    df: DataFrame, func: Callable[[Arrays], Mapping], schema: str, key: str = ""
) -> DataFrame:
    """Apply ``func`` to the columns of each Arrow batch. ``func`` must return the columns in ``schema``.

    If the partitions are sorted by an integer column, pass it as ``key`` to keep each group within one batch.
    """
    to_table = _make_table_converter(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, key) if key else batches:
            yield from to_table(func(_to_numpy_arrays(pa.table(batch)))).to_batches()

    return df.mapInArrow(process_partition, schema)


def apply_to_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[Arrays], Mapping], schema: str
) -> DataFrame:
    """Apply ``func`` to the columns of each group. ``func`` must return the columns in ``schema``."""
    to_table = _make_table_converter(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: to_table(func(_to_numpy_arrays(group))), schema
    )


def apply_to_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[Arrays, Arrays], Mapping],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group in ``left`` and the matching group in ``right``, which may be empty."""
    to_table = _make_table_converter(schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return to_table(
            func(_to_numpy_arrays(left_group), _to_numpy_arrays(right_group))
            if left_group.num_rows
            else None
        )

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer ``key`` so that no group spans two batches. Group sizes must be bounded."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield batch[:last_group_start]
        pending = batch[last_group_start:]
    if pending is not None:
        yield pending


def _to_numpy_arrays(table: pa.Table) -> Arrays:
    return {name: table[name].to_numpy() for name in table.column_names}


def _make_table_converter(schema: str) -> Callable[[Mapping | None], pa.Table]:
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def to_table(columns: Mapping | None) -> pa.Table:
        return (
            pa.table({name: columns[name] for name in fields.names}, fields)
            if columns
            else fields.empty_table()
        )

    return to_table
