"""Streaming jobs return the same results regardless of micro-batch boundaries and recover from worst-case interruptions."""

import json
import os
import random
import statistics
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from streetpulse.functions.grid import Grid
from streetpulse.operators.edges import WEEKLY_GROUP
from streetpulse.queries import inputs, streams
from streetpulse.session import SESSION_CONFIG, STATE_STORE
from streetpulse.sources.schemas import TABLES
from streetpulse.sources.tables import replay_in_order, stream_files
from streetpulse.streaming.history import PathHistory
from streetpulse.streaming.request_traffic import (
    RequestTrafficJob,
    merge_requests_and_pings,
)
from streetpulse.streaming.windows import BlockDensityJob, DeduplicatePingsJob, TripsJob
from tests import brute, made_up
from tests.compare import assert_same, collect_records
from tests.made_up import timestamp_at, centre, make_message, make_ping, ping_json


class FileSource:
    """A streaming source directory that receives a table's rows one Parquet file at a time."""

    def __init__(self, spark, parent_dir: Path, name: str) -> None:
        self.name, self.folder = name, parent_dir / name
        self.folder.mkdir()
        self.stream = stream_files(spark, str(self.folder), TABLES[name])

    def deliver(self, rows: list) -> None:
        pq.write_table(
            made_up.table(self.name, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


def split_unevenly(rows: list) -> list[list]:
    boundaries = [0, 1, len(rows) // 3, len(rows) * 3 // 4, len(rows)]
    return [rows[start:end] for start, end in zip(boundaries, boundaries[1:])]


def arrivals(data_dir: str) -> list:
    return sorted(brute.read(data_dir, "pings"), key=lambda row: row.received_at)


def shuffled(rows: list) -> list:
    return random.Random(6).sample(rows, len(rows))


def expected_positions(messages: list) -> list[tuple]:
    pings_by_driver = defaultdict(list)
    for row, driver_id, lat, lng, event_time in brute.decode_pings(messages):
        if event_time <= row.received_at:
            pings_by_driver[row.topic, driver_id].append(
                (event_time, row.msg_partition, row.msg_offset, lat, lng)
            )
    return [
        (*key, max(pings)[0], *max(pings)[3:], len(pings))
        for key, pings in pings_by_driver.items()
    ]


def expected_archive_summary(messages: list) -> list[tuple]:
    pings_by_day = defaultdict(set)
    for row, driver_id, lat, lng, event_time in brute.decode_pings(messages):
        pings_by_day[row.topic, event_time.date()].add(
            (event_time, driver_id, lat, lng)
        )
    return [
        (
            *key,
            len(pings),
            len({ping[1] for ping in pings}),
            min(pings)[0],
            max(pings)[0],
        )
        for key, pings in pings_by_day.items()
    ]


def audit_feed_in_order(feed: list) -> list[tuple]:
    ordered = sorted(
        feed, key=lambda row: (row.received_at, row.msg_partition, row.msg_offset)
    )
    return [(row, *brute.audit_edge(row.msg_key, row.msg_value)) for row in ordered]


def expected_lookup(feed: list) -> list[tuple]:
    lookup = {}
    for row, status, *edge in audit_feed_in_order(feed):
        if status == "ok":
            lookup[row.topic, row.msg_key] = (
                row.topic,
                row.msg_key.decode(),
                *edge,
                row.received_at,
            )
        elif status == "delete":
            lookup.pop((row.topic, row.msg_key), None)
    return list(lookup.values())


def expected_feed_averages(feed: list) -> list[tuple]:
    weights_by_segment = defaultdict(dict)
    for row, _, driver_id, *segment, weight in audit_feed_in_order(feed):
        if weight:
            weights_by_segment[row.topic, *segment][driver_id] = weight
    return [
        (*key, len(weights), statistics.mean(weights.values()))
        for key, weights in weights_by_segment.items()
    ]


def test_multi_city_edges_covers_valid_cities_and_skips_invalid_grids(
    spark, tmp_path, tables, caplog
):
    messages = brute.read(tables, "ping_messages")
    cities = brute.read(tables, "city_grids")
    invalid_cities = [
        cities[0]._replace(city="flat", n_rows=1),
        cities[0]._replace(city="nowhere", nw_lat=float("nan")),
    ]
    expected = []
    for city in cities:
        grid = Grid(
            city.sw_lat, city.nw_lat, city.sw_lng, city.se_lng, city.n_rows, city.n_cols
        )
        edges = brute.message_edges(messages, city.topic, grid)
        expected += [(city.city, *edge, f"{city.topic}-result") for edge in edges]
    data_dir = made_up.write_tables(
        tmp_path, ping_messages=messages, city_grids=cities + invalid_cities
    )
    assert_same(streams.multi_city_edges(spark, data_dir), expected)
    assert "'flat' is skipped" in caplog.text
    assert "'nowhere' is skipped" in caplog.text


def make_ping_message(offset: int, driver_id: int, cell: int, seconds: int) -> tuple:
    return make_message(
        offset, ping_json(driver_id, *centre(cell), timestamp_at(seconds))
    )


@pytest.mark.parametrize("drivers", [600, 6000], ids=["listed", "joined"])
def test_batch_reads_only_matching_hour_partitions_of_history(spark, tmp_path, drivers):
    def make_points(count: int, hour_expr: str, point: int):
        exprs = (
            "string(id) AS driver_id",
            f"int({hour_expr}) AS week_hour",
            f"{point} AS time",
            f"{point} AS point",
        )
        return spark.range(count).selectExpr(*exprs)

    history = PathHistory(spark, str(tmp_path), WEEKLY_GROUP, ["time"])
    history.add(make_points(12_000, "id % 3", 5), 0, is_backlog=True)
    # Corrupt the other hour partitions so that the read fails unless they are pruned.
    for file in tmp_path.glob("batch=0/week_hour=[12]/*.parquet"):
        file.write_bytes(b"unreadable")
    assert history.add(make_points(drivers, "0", 6), 1).count() == drivers // 3


def count_rows_written(job_dir: Path, batch_id: int) -> dict[str, int]:
    """Return the number of rows a batch wrote to each of the job's tables."""
    return {
        batch_dir.parent.name: sum(
            pq.read_metadata(file).num_rows for file in batch_dir.glob("*.parquet")
        )
        for batch_dir in job_dir.glob(f"*/batch={batch_id}")
    }


# Fifty cars, each making one slow hop between adjacent cells in a separate grid block.
INITIAL_PINGS = [
    make_ping(
        2 * car + step, f"car {car}", car // 10 * 1000 + car % 10 * 10 + step, 40 * step
    )
    for car in range(50)
    for step in (0, 1)
]
INCREMENTAL_PING = make_ping(100, "car 0", 2, 80)


def test_new_ping_recomputes_only_requests_in_its_block(spark, tmp_path):
    request_source = FileSource(spark, tmp_path, "trip_requests")
    ping_source = FileSource(spark, tmp_path, "pings")
    job = RequestTrafficJob(spark, tmp_path / "job")
    stream = merge_requests_and_pings(request_source.stream, ping_source.stream)
    request_source.deliver(
        [
            (row[0], timestamp_at(100), *row[2:4], *row[2:4], None)
            for row in INITIAL_PINGS[::2]
        ]
    )
    for batch in (INITIAL_PINGS, [INCREMENTAL_PING]):
        ping_source.deliver(batch)
        job.catch_up(stream)
    assert sorted(row.pings for row in collect_records(job.result())) == [2] * 49 + [3]
    assert count_rows_written(tmp_path / "job", 1) == {"recent": 1, "answers": 1}


@pytest.mark.parametrize("job", [DeduplicatePingsJob, BlockDensityJob, TripsJob])
def test_state_store_evicts_expired_rows_and_uses_rocksdb(
    spark, configure, tmp_path, job
):
    configure(STATE_STORE, SESSION_CONFIG[STATE_STORE])
    configure("spark.sql.shuffle.partitions", 1)
    ping_source = FileSource(spark, tmp_path, "pings")
    ping_source.deliver([make_ping(hour, "a", 5, 3600 * hour) for hour in range(200)])
    query = job(spark, tmp_path / "job").start(ping_source.stream, availableNow=True)
    query.awaitTermination()
    assert (
        sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        <= 6
    )
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics


def test_replay_emits_all_rows_in_order(spark, small_tables):
    batches = []
    stream = replay_in_order(
        inputs.pings(spark, small_tables), "received_at", batches=4
    ).select("received_at")
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(
            sorted(time for (time,) in collect_records(batch_df))
        )
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert len(batches) == 4
    assert [time for batch in batches for time in batch] == [
        row.received_at for row in arrivals(small_tables)
    ]
