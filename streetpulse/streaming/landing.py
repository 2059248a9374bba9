"""Ingest the location topics into two tables: the ping archive and each car's latest position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.functions.clock import utc_date
from streetpulse.operators.messages import (
    MESSAGE_PING_ORDER,
    filter_accepted,
    decode_pings,
    validate_ping_messages,
    filter_rejected,
)
from streetpulse.plans.joins import prefilter_by_join_key
from streetpulse.sources.stored import KeyedTable, StoredTable
from streetpulse.streaming.job import StateStoreJob, StreamJob

_ARCHIVE_COLUMNS = ["topic", "event_date", "driver_id", "event_time", "lat", "lng"]


class ArchiveJob(StreamJob):
    """Archives decoded pings, partitioned by topic and event date. Duplicates are dropped however late they arrive."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = StoredTable(
            spark, self.path("pings"), partition_by=["topic", "event_date"]
        )
        self.dead_letters = StoredTable(spark, self.path("dead_letters"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate_ping_messages(stream)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.dead_letters.merge(filter_rejected(batch_df), batch_id)
        pings = (
            filter_accepted(batch_df)
            .withColumn("event_date", utc_date("event_time"))
            .select(*_ARCHIVE_COLUMNS)
        )
        new_pings = pings.distinct()
        if self.table.has_batch_before(batch_id):
            archived_pings = prefilter_by_join_key(
                self.result(through=batch_id - 1), pings, "event_date"
            )
            new_pings = new_pings.join(archived_pings, _ARCHIVE_COLUMNS, "left_anti")
        self.table.merge(
            new_pings.hint("rebalance", *self.table.partition_by), batch_id
        )

    def result(self, through: int | None = None) -> DataFrame:
        """Return the archived pings. Spark reads empty partition values as null, so empty topics are restored here."""
        return self.table.read(through).fillna({"topic": ""})

    def summary(self) -> DataFrame:
        """Return the ping count, distinct driver count and event time range per topic and event date."""
        return (
            self.result()
            .groupBy("topic", "event_date")
            .agg(
                F.count("*").alias("pings"),
                F.count_distinct("driver_id").alias("drivers"),
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
            )
        )


class DriverPositionsJob(StateStoreJob):
    """Upserts each car's latest position. Late pings never overwrite a newer one, and future-dated pings are ignored."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, self.path("positions"), ["topic", "driver_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            decode_pings(stream)
            .filter("event_time <= received_at")
            .groupBy("topic", "driver_id")
            .agg(
                F.max(F.struct(*MESSAGE_PING_ORDER, "lat", "lng")).alias("last"),
                F.count("*").alias("pings"),
            )
            .selectExpr(
                "topic",
                "driver_id",
                "last.event_time AS last_time",
                "last.lat",
                "last.lng",
                "pings",
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df, batch_id)
