"""Batch and streaming readers for the input tables, each stored as ``<folder>/<name>.parquet``."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.plans.scratch import scratch_folder
from streetpulse.plans.sizes import batch_bytes
from streetpulse.sources.folders import Folder, NewFolder
from streetpulse.sources.schemas import TABLES

# Pass as ``max_files`` to read all available files in each micro-batch.
ALL_FILES = 2**31 - 1

_MIN_REPLAY_BATCHES = 2

# By default Spark ignores files more than a week older than the newest one, which can skip moved or copied files.
_UNLIMITED_FILE_AGE = "1000000d"


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def stream_files(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files at or below ``path``, oldest first.

    Micro-batches are limited to ``max_files`` if it is set, and by size in bytes otherwise.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    else:
        reader = reader.option("maxBytesPerTrigger", batch_bytes(spark))
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return reader.parquet(path)


def estimate_replay_batches(spark: SparkSession, path: str) -> int:
    """Estimate the number of micro-batches needed to replay the table at ``path`` on this cluster."""
    return max(
        _MIN_REPLAY_BATCHES,
        math.ceil(Folder(spark, path).size_in_bytes() / batch_bytes(spark)),
    )


def replay_in_order(df: DataFrame, time_col: str, batches: int) -> DataFrame:
    """Replay ``df`` as a stream in which ``time_col`` never decreases from one micro-batch to the next."""
    spark = df.sparkSession
    files_per_batch = spark.sparkContext.defaultParallelism
    staging_folder = NewFolder(scratch_folder(spark), "replay")
    write_in_order(df, time_col, batches * files_per_batch, staging_folder)
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(staging_folder.path)
    )


def write_in_order(
    df: DataFrame,
    time_col: str,
    num_files: int,
    folder: NewFolder,
    start_mtime: int = 1,
) -> None:
    """Write ``df`` as Parquet files that a file stream reads in ``time_col`` order.

    Modification times start at ``start_mtime`` (in seconds), so any older files are read first.
    """
    # Include a row hash to avoid skew when many rows share a timestamp.
    partitioned_df = df.repartitionByRange(num_files, time_col, F.xxhash64(*df.columns))
    partitioned_df.write.option("maxRecordsPerFile", 0).parquet(
        folder.path, mode="append"
    )
    file_names = [path.rpartition("/")[2] for path in folder.find("part-*")]
    folder.date_in_order(
        sorted(file_names, key=lambda name: int(name.split("-")[1])), start_mtime
    )
