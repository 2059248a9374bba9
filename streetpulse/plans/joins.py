"""Joins that tolerate key skew on the large side."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetpulse.plans.scratch import materialize
from streetpulse.plans.timeline import Timeline, max_aggregate

_MAX_IN_LIST_VALUES = 500


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table that has one row per join key.

    The lookup table is materialized first, so Spark knows its size and broadcasts it only if it is small.
    Otherwise both sides are shuffled for the join, the only plan shape in which adaptive query execution (AQE)
    splits a skewed key across tasks. AQE does not do this for a join that directly follows an aggregation.
    """
    return df.join(materialize(lookup_df), list(keys), how)


def prefilter_by_join_key(
    df: DataFrame, keys_df: DataFrame, join_key: str
) -> DataFrame:
    """Filter ``df`` before a join to the rows whose ``join_key`` appears in ``keys_df``.

    Unlike the join, an IN predicate can be pushed down to skip files and pages. Returns ``df`` unfiltered if
    ``keys_df`` has too many distinct keys.
    """
    values = (
        keys_df.select(join_key)
        .distinct()
        .limit(_MAX_IN_LIST_VALUES + 1)
        .toArrow()[join_key]
        .to_pylist()
    )
    return (
        df.filter(F.col(join_key).isin(values))
        if len(values) <= _MAX_IN_LIST_VALUES
        else df
    )


def is_in_integers(column: str, values: Collection[int]) -> Column:
    """Build the equivalent of ``isin`` with a single JVM call instead of one per value."""
    return F.expr(f"{column} IN ({', '.join(map(str, sorted(values)))})")


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    fact_id_col: str,
) -> DataFrame:
    """Join each probe to the latest fact for its key at or before the probe's ``time_col``, or to nulls if none.

    Ties are broken by the highest ``fact_id_col``. The inputs are unioned and sorted, and facts are forward-filled,
    which avoids a range join. Both inputs are scanned more than once and should be cheap to read.
    """
    keys = list(keys)
    probe_columns = [name for name in probes.columns if name not in (*keys, time_col)]
    fact_columns = [
        fact_id_col,
        *(name for name in facts.columns if name not in (*keys, time_col, fact_id_col)),
    ]
    fact_events = facts.select(
        *keys,
        time_col,
        F.lit(False).alias("is_probe"),
        F.col(fact_id_col).alias("tie"),
        F.struct(time_col, *fact_columns).alias("fact"),
    )
    probe_events = probes.select(
        *keys,
        time_col,
        F.lit(True).alias("is_probe"),
        F.xxhash64(*probe_columns).alias("tie"),
        F.struct(*probe_columns).alias("probe"),
    )
    events = fact_events.unionByName(probe_events, allowMissingColumns=True)
    return (
        Timeline(events, keys, [time_col, "is_probe", "tie"])
        .running(events, latest=max_aggregate("fact"))
        .filter("is_probe")
        .select(
            *keys, time_col, "probe.*", *(f"latest.{name}" for name in fact_columns)
        )
    )
