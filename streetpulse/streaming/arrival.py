"""Restore the arrival order of stored rows for jobs that depend on it."""

import math

from pyspark.sql import DataFrame, SparkSession

from streetpulse.sources.folders import Folder, NewFolder
from streetpulse.sources.tables import stream_files, write_in_order
from streetpulse.streaming.job import StreamJob

_ROWS_PER_FILE = 2_000_000


class ArrivalOrderJob(StreamJob):
    """Copies each batch into files that are read in ``time`` order, so downstream results do not depend on batch size.

    The input archive may have any layout, e.g. partitioned by driver. Use a source that reads ``ALL_FILES`` in one batch.
    """

    def __init__(self, spark: SparkSession, folder: str, time: str) -> None:
        super().__init__(spark, folder)
        self.time = time
        self.copies = Folder(spark, self.path("rows"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        target_dir = self.copies.child(f"batch={batch_id}")
        if not target_dir.exists():
            num_files = max(
                self.spark.sparkContext.defaultParallelism,
                math.ceil(batch_df.count() / _ROWS_PER_FILE),
            )
            staging_dir = NewFolder(self.copies, "_staging")
            write_in_order(
                batch_df,
                self.time,
                num_files,
                staging_dir,
                self.copies.last_second(f"batch={batch_id - 1}/part-*") + 1,
            )
            staging_dir.rename_to(target_dir)

    def ordered(self, source: DataFrame, max_files: int | None = None) -> DataFrame:
        """Return a stream of the existing and future rows that this job copies from ``source``."""
        return stream_files(
            self.spark, f"{self.copies.path}/batch=*", source.schema.toDDL(), max_files
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process the batch without caching it, since it may be an entire archive."""
        self.process(batch_df, batch_id)
