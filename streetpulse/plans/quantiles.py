"""Exact per-group quantiles, computed without holding an entire group in memory.

Spark's ``percentile`` collects a group's values in one buffer. This module ranks the rows with a ``Timeline``
instead, so a quantile becomes a regular aggregate that selects one or two ranks::

    rank_by(hops, ["from_cell"], "seconds", "hop_id").groupBy("from_cell").agg(quantile("seconds", 0.9))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetpulse.plans.timeline import Timeline


def rank_by(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Rank rows within each ``keys`` group for use with this module's aggregates. Scans ``df`` more than once."""
    return Timeline(df, keys, [value_col, id_col]).ranked()


def quantile(value_col: str, q: float) -> Column:
    """Return the value at position q * (n - 1) among the n sorted values, using linear interpolation."""
    position = f"{q}D * (max(size) - 1)"
    lower = f"max(if(rank = floor({q}D * (size - 1)), {value_col}, NULL))"
    upper = f"max(if(rank = ceil({q}D * (size - 1)), {value_col}, NULL))"
    return F.expr(f"{lower} + ({position} - floor({position})) * ({upper} - {lower})")


def median(value_col: str) -> Column:
    """Return the middle value, or the mean of the two middle values."""
    return quantile(value_col, 0.5)


def lower_median(value_col: str) -> Column:
    """Return the middle value, or the smaller of the two middle values."""
    return F.expr(f"max(if(rank = (size - 1) div 2, {value_col}, NULL))")
