"""Scratch space for intermediate results, on storage shared by all executors."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from streetpulse.sources.folders import Folder, NewFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_scratch_folder: ContextVar[Folder | None] = ContextVar(
    "passing_folder", default=None
)


def scratch_folder(spark: SparkSession) -> Folder:
    """Return the scoped scratch folder if one is active, otherwise the application's scratch folder.

    The application's folder is under ``spark.checkpoint.dir`` and is removed when the application exits.
    """
    if folder := _scoped_scratch_folder.get():
        return folder
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return _get_app_folder(spark, checkpoint_dir or tempfile.gettempdir())


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope scratch tables to a folder that is removed on block exit, so long-running jobs do not fill the disk."""
    folder = NewFolder(scratch_folder(spark), "passing")
    token = _scoped_scratch_folder.set(folder)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        folder.remove()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch folder."""
    return f"{scratch_folder(spark).path}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, tolerates executor loss, and gives the optimizer accurate size statistics.
    """
    return _write_and_reload(df, scratch_path(df.sparkSession, "table"))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and remove its intermediate scratch tables."""
    path = scratch_path(spark, "table")
    with passing_scratch(spark):
        return _write_and_reload(compute(), path)


class IterationCheckpointer:
    """Checkpoints each iteration of a loop to a scratch table, retaining only the latest two.

    Each iteration must read only the output of the previous one.
    """

    def __init__(self) -> None:
        self._folders: list[NewFolder] = []

    def materialize(self, df: DataFrame) -> DataFrame:
        self._folders.append(NewFolder(scratch_folder(df.sparkSession), "round"))
        checkpointed_df = _write_and_reload(df, f"{self._folders[-1].path}/table")
        if len(self._folders) > 2:
            self._folders.pop(0).remove()
        return checkpointed_df


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@functools.lru_cache(maxsize=16)
def _get_app_folder(spark: SparkSession, base_dir: str) -> Folder:
    folder = NewFolder(Folder(spark, base_dir), "streetpulse")
    folder.remove_at_exit()
    return folder
