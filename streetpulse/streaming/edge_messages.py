"""The main job: consumes location messages and publishes weighted edges as keyed JSON messages."""

import json
import logging
from collections import defaultdict
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from streetpulse.operators.cities import has_valid_grid
from streetpulse.operators.edges import EDGE_COLUMNS, WEEKLY_GROUP, add_edge_labels
from streetpulse.operators.messages import (
    MESSAGE_PING_ORDER,
    filter_accepted,
    encode_edges,
    validate_ping_messages,
    filter_rejected,
    segment_key,
)
from streetpulse.operators.pings import snap_to_per_row_grid
from streetpulse.plans.latest import last_per_key
from streetpulse.sources.stored import StoredTable
from streetpulse.sources.topics import RESULT_SUFFIX, Delivery, Topics
from streetpulse.streaming.history import PathHistory
from streetpulse.streaming.job import StreamJob

MAX_CITIES = 10_000

log = logging.getLogger(__name__)


class EdgeMessageJob(StreamJob):
    """Publishes all edges for a driver and hour of the week whenever that group receives new pings.

    ``cities`` holds rows from ``build_city_layouts``. Each city's pings are read from its topic and snapped to its grid,
    and its edges are published to the matching result topic. Messages that cannot be decoded go to ``dead_letters``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cities: DataFrame,
        sink: Topics,
        key: Callable[[], Column] = segment_key,
    ) -> None:
        super().__init__(spark, folder)
        self.cities = cities
        self.sink = sink
        self.key = key
        self.history = PathHistory(
            spark,
            self.path("history"),
            ["city", "topic", *WEEKLY_GROUP],
            MESSAGE_PING_ORDER,
        )
        self.dead_letters = StoredTable(spark, self.path("dead_letters"))

    def subscribe(self, source: Topics) -> DataFrame:
        """Return a stream subscribed to every city's topic."""
        return source.subscribe(self.spark, sorted(self._cities_by_topic))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate_ping_messages(stream)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store the batch and publish its edges. Empty writes are skipped after the first batch, which creates the tables."""
        is_first_batch = batch_id == 0
        if is_first_batch or not filter_rejected(batch_df).isEmpty():
            self.dead_letters.merge(filter_rejected(batch_df), batch_id)
        edges = self.history.add(
            snap_to_per_row_grid(self._with_cities(filter_accepted(batch_df))),
            batch_id,
            is_backlog=is_first_batch,
        )
        if edges is not None:
            result_topic = F.concat("topic", F.lit(RESULT_SUFFIX)).alias("topic")
            output_edges = add_edge_labels(edges).select(
                result_topic, "city", *EDGE_COLUMNS
            )
            self.sink.send(
                encode_edges(output_edges, self.key()), Delivery(self.job_id, batch_id)
            )

    def _with_cities(self, pings: DataFrame) -> DataFrame:
        """Return one row per ping and city on its topic. A literal lookup map avoids a broadcast in every batch."""
        city_schema = self.cities.drop("topic").schema
        cities_by_topic = F.from_json(
            F.lit(json.dumps(self._cities_by_topic)),
            MapType(StringType(), ArrayType(city_schema)),
        )
        return pings.select("*", F.inline(cities_by_topic[F.col("topic")]))

    @cached_property
    def _cities_by_topic(self) -> dict[str, list[dict]]:
        rows = self.cities.dropna(subset="topic").take(MAX_CITIES + 1)
        if len(rows) > MAX_CITIES:
            raise ValueError(f"one job serves at most {MAX_CITIES} cities")
        cities_by_topic = defaultdict(list)
        for city in (row.asDict(recursive=True) for row in rows):
            cities_by_topic[city.pop("topic")].append(city)
        return cities_by_topic


def report_invalid_cities(settings: DataFrame) -> list[str]:
    """Log and return the cities that ``build_city_layouts`` skips. Settings are hand-written and small enough to collect."""
    invalid_cities = sorted(
        row.city for row in settings.filter(~has_valid_grid()).select("city").collect()
    )
    for city in invalid_cities:
        log.warning(
            "city %r is skipped: its grid needs two rows and columns and must run north and east",
            city,
        )
    return invalid_cities


def get_latest_publications(sent_messages: DataFrame) -> DataFrame:
    """Return each group's latest publication from all messages the job sent to ``FolderTopics``.

    New pings never shorten a group's edge list, so taking the latest message per edge number is sufficient.
    """
    edge_key = ["topic", "city", "driver_id", "day_hour", "edge_no"]
    return last_per_key(
        sent_messages,
        edge_key,
        ["msg_partition"],
        ["p1", "p2", "edge", "msg_key", "msg_value"],
    )
