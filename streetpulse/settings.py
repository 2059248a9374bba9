"""Performance settings, read from the Spark session so they can be set with ``spark-submit --conf``.

They only affect how work is distributed, never the results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Approximate minimum rows per slice when splitting a key's ordered rows.
MIN_SLICE_ROWS = Setting("spark.streetpulse.minSliceRows", 125_000)

# A key is treated as skewed, and split, only if it has enough rows for at least this many slices.
HEAVY_KEY_SLICES = Setting("spark.streetpulse.heavyKeySlices", 4)

# Approximate maximum number of sorted rows held by a single task.
TASK_ROWS = Setting("spark.streetpulse.taskRows", 500_000)

# Maximum number of graph links replicated to each routing task. Larger graphs use a join-based search.
MAX_LINKS_IN_TASK = Setting("spark.streetpulse.maxLinksInTask", 10_000_000)

# Maximum number of places to broadcast for a nearest-place search. Larger sets are partitioned into tiles.
MAX_BROADCAST_PLACES = Setting("spark.streetpulse.maxBroadcastPlaces", 500_000)

# Input bytes per core in each micro-batch when a stored table is read as a stream.
BATCH_BYTES_PER_CORE = Setting("spark.streetpulse.batchBytesPerCore", 128 * 1024 * 1024)
