"""Travel time lookup table for every known segment and hour of the week.

An hour with too few hops falls back to the same hour across all days of the week, then to the segment's overall mean.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetpulse.functions.clock import HOURS_PER_WEEK, SECOND, day_hour
from streetpulse.functions.expressions import named_struct_sql
from streetpulse.operators.tracks import SEGMENT
from streetpulse.plans.sizes import repartition_by_keys

MIN_HOPS = 3


def segment_profiles(hops: DataFrame) -> DataFrame:
    """Build one compact profile per segment, with ``by_bucket`` and ``by_hour`` maps and an ``overall`` entry."""

    def build_entry_sql(source: str, count: str, micros: str) -> str:
        return named_struct_sql(
            seconds=f"{micros} / {count} / {SECOND}", source=f"'{source}'", hops=count
        )

    def build_map_sql(key: str, source: str, count: str, micros: str) -> str:
        map_entry = f"struct({key}, {build_entry_sql(source, count, micros)})"
        return f"map_from_entries(collect_set(if({count} >= {MIN_HOPS}, {map_entry}, NULL)))"

    hour_window = Window.partitionBy(*SEGMENT, F.col("week_hour") % 24)
    buckets = hops.groupBy(*SEGMENT, "week_hour").agg(
        F.count("*").alias("hops"), F.sum("micros").alias("micros")
    )
    return (
        repartition_by_keys(buckets, *SEGMENT)
        .withColumns(
            {
                "hour_hops": F.sum("hops").over(hour_window),
                "hour_micros": F.sum("micros").over(hour_window),
            }
        )
        .groupBy(*SEGMENT)
        .agg(
            F.expr(build_map_sql("week_hour", "bucket", "hops", "micros")).alias(
                "by_bucket"
            ),
            F.expr(
                build_map_sql("week_hour % 24", "hour", "hour_hops", "hour_micros")
            ).alias("by_hour"),
            F.expr(
                build_entry_sql("segment", "sum(hops)", "sum(double(micros))")
            ).alias("overall"),
        )
    )


def entry_sql(week_hour: str) -> str:
    """Return SQL that looks up a profile's ``seconds``, ``source`` and ``hops`` for the given hour of the week."""
    return f"coalesce(by_bucket[{week_hour}], by_hour[({week_hour}) % 24], overall)"


def hourly_entries(profiles: DataFrame) -> DataFrame:
    """Explode each segment profile into 168 rows with ``week_hour``, ``seconds``, ``source`` and ``hops``."""
    return (
        profiles.selectExpr(
            "*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS week_hour"
        )
        .selectExpr(*SEGMENT, "week_hour", f"{entry_sql('week_hour')} AS entry")
        .select(*SEGMENT, "week_hour", "entry.*")
    )


def weekly_time_table(hops: DataFrame) -> DataFrame:
    """Build the complete lookup table, with hours labelled for publication."""
    return hourly_entries(segment_profiles(hops)).select(
        *SEGMENT, day_hour(), "seconds", "source", "hops"
    )
