"""Tests that every query handles empty input tables."""

import pytest

from streetpulse.queries.catalog import QUERIES
from tests.made_up import write_tables

# Reports that return zero-filled rows even when the input is empty.
FIXED_ROW_COUNTS = {"traffic_heatmap": 1, "grid_resolution_sweep": 5}


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, tmp_path, name):
    assert len(
        QUERIES[name](spark, write_tables(tmp_path)).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)
