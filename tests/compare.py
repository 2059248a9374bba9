"""Helpers for comparing results regardless of row order."""

from collections import namedtuple
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streetpulse.sources.schemas import TABLES

_UTC_MICROS = pa.timestamp("us", "UTC")


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with all timestamps in UTC and all fields nullable."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (field.name, _UTC_MICROS if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def collect_records(result: DataFrame | pa.Table) -> list:
    """Collect the rows as named tuples."""
    table = to_arrow_table(result)
    record_type = namedtuple("Record", table.column_names)
    return [
        record_type(*values)
        for values in zip(*(column.to_pylist() for column in table.columns))
    ]


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        return connection.sql(sql).to_arrow_table()


def assert_same(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles may differ from the eighth digit on."""
    actual = to_arrow_table(actual)
    if not isinstance(expected, DataFrame | pa.Table):
        rows = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(rows, actual.schema)
    expected = to_arrow_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        if name in float_cols:
            assert actual[name].is_null() == expected[name].is_null(), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=2e-8, atol=1e-7, err_msg=name
            )
        elif actual[name] != expected[name]:
            row = next(
                row
                for row in range(len(actual))
                if actual[name][row] != expected[name][row]
            )
            raise AssertionError(
                f"{actual.slice(row, 1).to_pylist()} != {expected.slice(row, 1).to_pylist()}"
            )
