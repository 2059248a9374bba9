"""Base class for jobs that process rows in event-time order with bounded state."""

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.functions.clock import HOUR
from streetpulse.operators.pings import ALLOWED_DELAY, untimely_reason
from streetpulse.plans.joins import prefilter_by_join_key
from streetpulse.plans.scratch import materialize
from streetpulse.plans.sizes import estimated_bytes
from streetpulse.sources.stored import StoredTable
from streetpulse.streaming.job import StreamJob

# The watermark, in epoch microseconds, until the first on-time ping arrives.
INITIAL_WATERMARK = -(2**62)

# State up to this size is faster to scan in full than to prefilter.
_SMALL_SIZE_THRESHOLD_BYTES = 4 * 1024 * 1024


def is_before(time_column: str, watermark: int) -> Column:
    return F.unix_micros(time_column) < watermark


@dataclass(frozen=True)
class MicroBatch:
    """A batch's ``new`` rows, prior state (``remembered``, None for the first batch) and updated watermark (``horizon``)."""

    batch: int
    new: DataFrame
    remembered: DataFrame | None
    horizon: int
    ends_an_hour: bool

    def with_new(self, previous_rows: DataFrame | None) -> DataFrame:
        return (
            self.new if previous_rows is None else previous_rows.unionByName(self.new)
        )

    def touched(self, *key_columns: str) -> DataFrame | None:
        """Return the state rows of groups that have new rows. Large state is prefiltered on the first key column."""
        if self.remembered is None:
            return None
        state = self.remembered
        affected_keys = self.new.select(*key_columns).distinct()
        if estimated_bytes(state) > _SMALL_SIZE_THRESHOLD_BYTES:
            affected_keys = materialize(affected_keys)
            state = prefilter_by_join_key(state, affected_keys, key_columns[0])
        return state.join(affected_keys, list(key_columns), "left_semi")


class RecentRowsJob(StreamJob):
    """Keeps the rows that later batches may need in the state table ``recent``. By default, the rows are pings.

    Pings arrive in ``received_at`` order, and an on-time ping is delayed by at most two hours. None can therefore fall
    before the *watermark*, two hours behind the latest event time, and older state can be evicted. A batch only
    appends its own rows; eviction runs when the watermark crosses an hour boundary, so a row is rewritten about
    three times regardless of batch size. Spark's state store would hold a high-volume driver's pings as one value.
    """

    sort_by = "driver_id"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.recent = StoredTable(spark, self.path("recent"), sort_by=[self.sort_by])
        self.set_aside = StoredTable(spark, self.path("set_aside"))
        self._clocks_after: dict[int, list[int]] = {}

    @abstractmethod
    def take_in(self, df: DataFrame) -> DataFrame:
        """Convert accepted input rows to state rows. The result must include the columns that ``clocks`` uses."""

    @abstractmethod
    def retain(self, state: DataFrame, watermark: int) -> DataFrame:
        """Return the state to keep, assuming no future row falls before the watermark."""

    @abstractmethod
    def publish(self, micro_batch: MicroBatch) -> None:
        """Write the batch's changes to the output."""

    def clocks(self) -> list[Column]:
        """Return one expression per source for the watermark that a row implies. The slowest source sets the job's watermark."""
        return [F.unix_micros("event_time") - ALLOWED_DELAY]

    def unusable_reason(self, watermark: int) -> Column:
        """Return the reason for rejecting a row to ``set_aside``, or null if it is accepted.

        On-time rows fall behind the watermark ("overtaken") only if the source violates arrival order.
        """
        return F.coalesce(
            untimely_reason(), F.when(is_before("event_time", watermark), "overtaken")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        state = self.recent.read(through=batch_id - 1) if batch_id > 0 else None
        previous_watermarks = self._clocks_after.get(batch_id - 1) or self._read_clocks(
            state
        )
        validated_rows = batch_df.withColumn(
            "reason", self.unusable_reason(min(previous_watermarks))
        )
        new_rows = materialize(
            self.take_in(validated_rows.filter("reason IS NULL").drop("reason"))
        )
        rejected_rows = validated_rows.filter("reason IS NOT NULL")
        if batch_id == 0 or not rejected_rows.isEmpty():
            self.set_aside.merge(rejected_rows, batch_id)

        updated_watermarks = list(
            map(max, previous_watermarks, self._read_clocks(new_rows))
        )
        watermark = min(updated_watermarks)
        micro_batch = MicroBatch(
            batch_id,
            new_rows,
            state,
            watermark,
            batch_id == 0 or watermark // HOUR > min(previous_watermarks) // HOUR,
        )
        self.publish(micro_batch)
        if micro_batch.ends_an_hour:
            self.recent.replace(
                self.retain(micro_batch.with_new(state), watermark), batch_id
            )
        else:
            self.recent.merge(new_rows, batch_id)
        self._clocks_after = {batch_id: updated_watermarks}

    def _read_clocks(self, df: DataFrame | None) -> list[int]:
        if df is None:
            return [INITIAL_WATERMARK] * len(self.clocks())
        return list(
            df.agg(
                *(
                    F.coalesce(F.max(expr), F.lit(INITIAL_WATERMARK))
                    for expr in self.clocks()
                )
            ).first()
        )
