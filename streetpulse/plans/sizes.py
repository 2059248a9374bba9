"""Partition sizing for workloads where size in bytes is a poor estimate of compute cost."""

from pyspark.sql import Column, DataFrame, SparkSession

from streetpulse.settings import BATCH_BYTES_PER_CORE

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def batch_bytes(spark: SparkSession) -> int:
    """Return the target micro-batch size for this cluster, in stored bytes."""
    return BATCH_BYTES_PER_CORE.get(spark) * spark.sparkContext.defaultParallelism


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to decide whether to broadcast ``df``; very large if the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores only if it is so small that most would sit idle during expensive work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimated_bytes(df) < num_cores // 2 * _MIN_SPLIT_BYTES
        else df
    )


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count, before an operation that multiplies the rows.

    Adaptive query execution sees only the current size in bytes and would otherwise coalesce the partitions.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)
