"""Join the request stream with the ping stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.operators.pings import ALLOWED_DELAY, pings_in_cells, timely_pings
from streetpulse.operators.surroundings import LOOKBACK_WINDOW, traffic_at_departure
from streetpulse.plans.joins import lookup_join
from streetpulse.sources.stored import KeyedTable
from streetpulse.streaming.recent import MicroBatch, RecentRowsJob


def merge_requests_and_pings(
    requests: DataFrame, pings: DataFrame, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Build the input for ``RequestTrafficJob``: the union of requests in departure order and pings in arrival order."""
    requests = requests.withColumn("cell", grid.cell("from_lat", "from_lng")).dropna(
        subset=["cell", "depart_at"]
    )
    request_events = requests.selectExpr(
        "true AS is_request",
        "request_id AS id",
        "cell",
        "unix_micros(depart_at) AS time",
    )
    ping_events = pings_in_cells(timely_pings(pings), grid).selectExpr(
        "false AS is_request",
        "ping_id AS id",
        "cell",
        "unix_micros(event_time) AS time",
        "driver_id",
    )
    return (
        ping_events.unionByName(request_events, allowMissingColumns=True)
        .withColumn("block", grid.block())
        .drop("cell")
    )


class RequestTrafficJob(RecentRowsJob):
    """Emits a result for each request immediately, and updates it while late pings can still change it.

    A stream-stream join would emit every request-ping pair, which grows quadratically with a block's traffic.
    Instead, both row types are buffered in one state table until the slower stream's watermark has passed them.
    Each batch recomputes only the requests in its own blocks and time range.
    """

    sort_by = "block"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, self.path("answers"), ["request_id"])

    def clocks(self) -> list[Column]:
        return [
            F.expr("if(is_request, time, NULL)"),
            F.expr(f"if(is_request, NULL, time - {ALLOWED_DELAY})"),
        ]

    def unusable_reason(self, watermark: int) -> Column:
        return F.when(F.col("time") < watermark, "overtaken")

    def take_in(self, df: DataFrame) -> DataFrame:
        return df

    def retain(self, state: DataFrame, watermark: int) -> DataFrame:
        return state.filter(
            F.expr(f"time + if(is_request, 0, {LOOKBACK_WINDOW})") >= watermark
        )

    def publish(self, micro_batch: MicroBatch) -> None:
        time_ranges = micro_batch.new.groupBy("block").agg(
            F.min("time").alias("start"), F.max("time").alias("end")
        )
        events_in_range = lookup_join(
            micro_batch.with_new(micro_batch.remembered), time_ranges, ["block"]
        ).filter(
            f"time BETWEEN start - if(is_request, 0, {LOOKBACK_WINDOW}) AND end + {LOOKBACK_WINDOW}"
        )
        request_traffic = traffic_at_departure(
            events_in_range.filter("is_request").distinct(),
            events_in_range.filter("NOT is_request"),
        )
        self.table.merge(
            request_traffic.withColumnRenamed("id", "request_id").drop("time"),
            micro_batch.batch,
        )

    def result(self) -> DataFrame:
        return self.table.read()
