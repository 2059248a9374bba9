"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``.

    Unlike a window function, this partially aggregates skewed keys before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by, *value_cols)).alias("last"))
        .select(*keys, "last.*")
    )
