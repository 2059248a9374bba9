"""Parquet tables with atomic, idempotent batch writes.

Each batch is written to a staging directory and then renamed to ``<table>/batch=<n>``. Readers never see a partial
batch, an already committed batch is skipped, and nothing is overwritten. A batch can supersede earlier ones; its
marker file is named after the first batch it covers and holds the metadata needed to read the table.
Superseded batches are deleted if the current writer created them, and otherwise renamed to ``_outdated-<n>``, which
Parquet readers ignore. Concurrent writers are not supported.
"""

import json
import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streetpulse.plans.latest import last_per_key
from streetpulse.plans.scratch import materialize
from streetpulse.plans.sizes import batch_bytes
from streetpulse.sources.folders import Folder, NewFolder

_MARKER = "_SINCE_"
_MARKER_PATH = re.compile(rf"/batch=(\d+)/{_MARKER}(\d+)$")

# Tiered compaction: every 16th batch compacts the previous 15, every 256th the previous 255, etc., up to batch_bytes.
_MERGE_FACTOR = 16


class StoredTable:
    """A table supporting append and replace. ``partition_by`` and ``sort_by`` enable data skipping on reads."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        markers = (
            _MARKER_PATH.search(path)
            for path in self.folder.find(f"batch=*/{_MARKER}*")
        )
        self._since = {int(marker[1]): int(marker[2]) for marker in markers}
        self._written: dict[int, NewFolder] = {}

    @property
    def last_batch(self) -> int:
        """The latest committed batch ID, or -1 if the table has never been written."""
        return max(self._since, default=-1)

    def has_batch_before(self, batch_id: int) -> bool:
        return any(committed_id < batch_id for committed_id in self._since)

    def read(self, through: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of batch ``through`` (inclusive)."""
        active_ids = self._live(self.last_batch if through is None else through)
        if not active_ids:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        rows = self._scan(active_ids)
        return (
            self._current(rows, active_ids[0]) if len(active_ids) > 1 else rows
        ).drop("batch")

    def read_partitions(self, partition_values: Collection[int]) -> DataFrame:
        """Read stored rows with the given values in the first partition column, without listing other partitions."""
        active_ids = self._live(self.last_batch)
        batch_glob, partition_glob = (
            ",".join(map(str, values)) for values in (active_ids, partition_values)
        )
        paths = self.folder.find(
            f"batch={{{batch_glob}}}/{self.partition_by[0]}={{{partition_glob}}}"
        )
        return (
            self._scan(active_ids, paths).drop("batch")
            if paths
            else self.read().limit(0)
        )

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows`` as new files. An append-only table can be read as a plain Parquet directory."""
        batch_id = self._number(batch_id)
        self._commit(rows, batch_id, since=batch_id)

    def merge(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Add ``rows``, periodically compacting earlier batches so reads stay fast as batches accumulate."""
        batch_id = self._number(batch_id)
        ids_to_compact = self._absorbed_by(batch_id)
        if ids_to_compact and batch_id not in self._since:
            combined = self._scan(ids_to_compact).unionByName(
                rows.withColumn("batch", F.lit(batch_id))
            )
            rows = self._current(combined, batch_id).select(*rows.columns)
        self._commit(
            rows,
            batch_id,
            since=min(
                (self._since[old_id] for old_id in ids_to_compact), default=batch_id
            ),
        )

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Replace the table's contents with ``rows``."""
        self._commit(rows, self._number(batch_id), since=0)

    def retire_outdated(self, keep_for_retry: bool = False) -> None:
        """Delete or hide superseded batches. ``keep_for_retry`` retains those needed to retry the latest batch."""
        retained_ids = self._live(self.last_batch) + (
            self._live(self.last_batch - 1) if keep_for_retry else []
        )
        for batch_id in sorted(self._since.keys() - retained_ids):
            if batch_id in self._written:
                self._written.pop(batch_id).remove()
            else:
                self.folder.child(f"batch={batch_id}").rename_to(
                    self.folder.child(f"_outdated-{batch_id}")
                )
            del self._since[batch_id]

    def as_written(self) -> "StoredTable":
        """Reopen this table with the class that wrote it, so reads apply the correct merge semantics."""
        marker = self._marker(self.last_batch)
        table_classes = {
            cls.__name__: cls for cls in (StoredTable, KeyedTable, RevisedTable)
        }
        return table_classes[marker["kind"]](
            self.spark, self.folder.path, **marker["arguments"]
        )

    def _arguments(self) -> dict:
        return {"partition_by": self.partition_by}

    def _marker(self, batch_id: int) -> dict:
        return json.loads(
            self.folder.read_text(f"batch={batch_id}/{_MARKER}{self._since[batch_id]}")
        )

    def _current(self, rows: DataFrame, last_batch_id: int) -> DataFrame:
        """Resolve rows from multiple batches to their current versions. The base class keeps all rows."""
        return rows

    def _number(self, batch_id: int | None) -> int:
        return self.last_batch + 1 if batch_id is None else batch_id

    def _live(self, through: int) -> list[int]:
        """Return the active batch IDs as of batch ``through``, newest first."""
        active_ids = []
        for batch_id in sorted(self._since, reverse=True):
            if batch_id <= through:
                active_ids.append(batch_id)
                through = self._since[batch_id] - 1
        return active_ids

    def _absorbed_by(self, batch_id: int) -> list[int]:
        """Return the batch IDs to compact into ``batch_id``, including any compaction due at a skipped batch ID."""
        active_ids, ids_to_compact, span = self._live(batch_id - 1), [], _MERGE_FACTOR
        while active_ids and (batch_id + 1) // span > (active_ids[0] + 1) // span:
            candidate_ids = [
                old_id
                for old_id in active_ids
                if self._since[old_id] >= active_ids[0] // span * span
            ]
            total_bytes = sum(
                self.folder.child(f"batch={old_id}").size_in_bytes()
                for old_id in candidate_ids
            )
            if total_bytes > batch_bytes(self.spark):
                break
            ids_to_compact, span = candidate_ids, span * _MERGE_FACTOR
        return ids_to_compact

    def _scan(self, batch_ids: list[int], paths: Sequence[str] = ()) -> DataFrame:
        schema = StructType.fromJson(self._marker(batch_ids[0])["schema"]).add(
            "batch", "long"
        )
        paths = paths or [
            f"{self.folder.path}/batch={batch_id}" for batch_id in batch_ids
        ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _commit(self, rows: DataFrame, batch_id: int, since: int) -> None:
        if batch_id < self.last_batch:
            raise ValueError(
                f"{self.folder.path} is already at batch {self.last_batch}, past batch {batch_id}"
            )
        if batch_id in self._since:
            return
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        marker = {
            "kind": type(self).__name__,
            "arguments": self._arguments(),
            "schema": rows.schema.jsonValue(),
        }
        staging_folder = NewFolder(self.folder, "_staging")
        try:
            rows.write.parquet(
                staging_folder.path,
                mode="append",
                partitionBy=self.partition_by or None,
            )
        except Exception:
            staging_folder.remove()
            raise
        staging_folder.write_text(f"{_MARKER}{since}", json.dumps(marker))
        staging_folder.rename_to(self.folder.child(f"batch={batch_id}"))
        self._since[batch_id], self._written[batch_id] = since, staging_folder
        self.retire_outdated(keep_for_retry=True)


class KeyedTable(StoredTable):
    """A table in which ``merge`` upserts by key. Each batch must have at most one row per key.

    Reads return the latest row per key, ordered by the ``newest_by`` columns with the batch ID as a tiebreaker.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, sort_by=sort_by)
        self.keys = list(keys)
        self.newest_by = list(newest_by)

    def _arguments(self) -> dict:
        return {"keys": self.keys, "newest_by": self.newest_by}

    def _current(self, rows: DataFrame, last_batch_id: int) -> DataFrame:
        order_columns = [*self.newest_by, "batch"]
        value_columns = [
            name for name in rows.columns if name not in self.keys + order_columns
        ]
        # Keys are unique within a batch, so partial aggregation before the shuffle would only add a sort.
        return last_per_key(
            rows.repartition(*self.keys), self.keys, order_columns, value_columns
        ).select(*rows.columns)


class RevisedTable(KeyedTable):
    """A keyed table with soft deletes. Rows with ``stands`` set to false are tombstones."""

    def revise(
        self, rows: DataFrame, previous_rows: DataFrame | None, batch_id: int
    ) -> DataFrame:
        """Replace ``previous_rows`` with ``rows``, writing and returning only the changes (upserts and tombstones)."""
        changes = rows.withColumn("stands", F.lit(True))
        if previous_rows is not None:
            combined = changes.unionByName(
                previous_rows.withColumn("stands", F.lit(False))
            )
            changes = combined.groupBy(*self.keys).agg(
                F.max(F.when(F.col("stands"), F.struct(*rows.columns))).alias("now"),
                F.max(F.when(~F.col("stands"), F.struct(*rows.columns))).alias(
                    "before"
                ),
            )
            changes = materialize(
                changes.filter("NOT now <=> before")
                .selectExpr("coalesce(now, before) AS row", "now IS NOT NULL AS stands")
                .select("row.*", "stands")
            )
        self.merge(changes, batch_id)
        return changes

    def read(self, through: int | None = None) -> DataFrame:
        return super().read(through).filter("stands").drop("stands")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain Parquet file or directory, or the latest snapshot of any ``StoredTable``."""
    table = StoredTable(spark, path)
    return (
        table.as_written().read() if table.last_batch >= 0 else spark.read.parquet(path)
    )


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``rows``, readable as plain Parquet, and return the persisted rows."""
    table = StoredTable(rows.sparkSession, path)
    table.replace(rows)
    table.retire_outdated()
    return table.read()
