"""End-to-end tests for the batch jobs and CLI, from input files to stored results."""

from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest

from streetpulse import cli
from streetpulse.jobs import csv_jobs
from streetpulse.jobs.edge_loads import IncrementalEdgeLoader, list_received_weeks
from streetpulse.queries import (
    edges_sql,
    ingest_sql,
    inputs,
    streams_sql,
    tracks,
    tracks_sql,
    traffic,
    traffic_sql,
)
from streetpulse.settings import BATCH_BYTES_PER_CORE
from streetpulse.sources.csv_files import read_lines
from streetpulse.sources.stored import KeyedTable, read_parquet
from tests import brute
from tests.compare import assert_same, collect_records, run_sql
from tests.made_up import timestamp_at, centre, make_message, ping_json, write_tables

# Synthetic example data. Driver 1 waits, drives out and back, and sends another ping a week later.
# Driver 2 starts south of the grid, and driver 3 never moves. The last line is intentionally malformed.
EXAMPLE_CSV = """\
driverId,lat,long,time
1,35.70061,51.36545,2024-03-05 08:00:00
1,35.70062,51.36546,2024-03-05 08:00:05
1,35.70061,51.36545,2024-03-05 08:00:15
1,35.70134,51.36545,2024-03-05 08:00:10.5
1,35.70061,51.36778,2024-03-12 08:30:00
2,35.66900,51.42500,2024-03-09 23:59:50
2,35.68675,51.42620,2024-03-09 23:59:55
2,35.68675,51.42620,2024-03-09 23:59:55
2,35.68748,51.42620,2024-03-10 00:00:00
3,35.72000,51.39000,2024-03-05 08:00:00
3,no fix,51.39000,2024-03-05 08:00:05
"""
EXAMPLE_EDGES = [
    ("1", "3_8", 1, "POINT_2050", "POINT_2150", 3),
    ("1", "3_8", 2, "POINT_2150", "POINT_2050", 1),
    ("1", "3_8", 3, "POINT_2050", "POINT_2051", 3),
    ("2", "7_23", 1, "POINT_75", "POINT_176", 1),
]


@pytest.fixture
def example(spark, tmp_path) -> Path:
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "pings.csv").write_text(EXAMPLE_CSV)
    return tmp_path / "csv"


@pytest.fixture
def csv_folder(tmp_path, awkward_tables) -> Path:
    (tmp_path / "csv").mkdir()
    for line in sorted(brute.read(awkward_tables, "ping_lines")):
        with open(
            tmp_path / "csv" / f"{line.file_id}.csv", "a", encoding="utf-8", newline=""
        ) as file:
            file.write(line.line_text + ("\r\n" if line.file_id == 5 else "\n"))
    return tmp_path / "csv"


def run(command: str, *flags: str, **options: object) -> None:
    cli.main(
        [command, *flags, *(f"--{name}={value}" for name, value in options.items())]
    )


def test_csv_edges_writes_edges_and_quarantines_malformed_lines(
    spark, tmp_path, example
):
    run(
        "csv-edges", csv=example, output=tmp_path / "edges", quarantine=tmp_path / "bad"
    )
    assert_same(read_parquet(spark, tmp_path / "edges"), EXAMPLE_EDGES)
    assert_same(
        read_parquet(spark, tmp_path / "bad").select("line_no", "status"),
        [(12, "bad_position")],
    )


def test_archive_and_positions_read_all_location_topics(spark, tmp_path):
    topics = ["metro-locations", "harbour-locations", "harbour-locations-result"]
    messages = [
        make_message(1, ping_json(7, *centre(5), timestamp_at(0)), topic=topic)
        for topic in topics
    ]
    source = (
        write_tables(tmp_path / "tables", ping_messages=messages)
        + "/ping_messages.parquet"
    )
    for command, table in (("archive", "pings"), ("positions", "positions")):
        run(command, "--once", source=source, state=tmp_path / command)
        assert_same(
            read_parquet(spark, tmp_path / command / table).select("topic"),
            zip(topics[:2]),
        )


def test_decode_rerun_does_not_duplicate_stream_input(spark, tmp_path):
    messages = [
        make_message(offset, ping_json(7, *centre(cell), timestamp_at(0)))
        for offset, cell in enumerate([5, 5, 6])
    ]
    messages_path = (
        write_tables(tmp_path / "tables", ping_messages=messages)
        + "/ping_messages.parquet"
    )
    for _ in range(2):
        run(
            "decode",
            messages=messages_path,
            output=tmp_path / "pings",
            quarantine=tmp_path / "rejected",
        )
    run(
        "hourly-edges",
        "--once",
        f"--ping-files={tmp_path / 'pings'}",
        state=tmp_path / "job",
    )
    assert_same(read_parquet(spark, tmp_path / "job" / "edges").select("edge"), [(2,)])


def test_archive_sorted_by_driver_has_no_data_loss_in_small_batches(
    spark, configure, tmp_path, small_tables
):
    configure(BATCH_BYTES_PER_CORE, 6000)
    sorted_pings = pq.read_table(f"{small_tables}/pings.parquet").sort_by("driver_id")
    pq.write_to_dataset(
        sorted_pings, tmp_path / "archive", max_rows_per_file=1200, row_group_size=1200
    )
    run(
        "drop-resends",
        "--once",
        f"--ping-files={tmp_path / 'archive'}",
        state=tmp_path / "job",
    )
    assert len(list(tmp_path.glob("job/pings/batch=*"))) > 2
    assert_same(
        read_parquet(spark, tmp_path / "job/pings"),
        run_sql(streams_sql.DISTINCT_TIMELY_PINGS, small_tables),
    )


def test_line_numbers_are_continuous_across_file_splits(
    spark, configure, csv_folder, awkward_tables
):
    configure("spark.sql.files.maxPartitionBytes", 3000)
    lines = brute.read(awkward_tables, "ping_lines")
    expected = [
        ([1, 2, 5].index(file_id) + 1, line_no, text)
        for file_id, line_no, text in lines
    ]
    assert_same(read_lines(spark, str(csv_folder)).drop("file_path"), expected)


def test_csv_header_mismatch_is_logged(spark, example, caplog):
    (example / "swapped.csv").write_text("driverId,long,lat,time\n")
    read_lines(spark, str(example))
    assert "1 file(s)" in caplog.text
    assert "swapped.csv" in caplog.text


def test_backfill_is_idempotent(spark, tmp_path, csv_folder, awkward_tables):
    archive_path = tmp_path / "archive"
    quarantine_path = tmp_path / "bad"
    run(
        "backfill",
        pings=f"{awkward_tables}/pings.parquet",
        csv=csv_folder,
        output=archive_path,
        quarantine=quarantine_path,
    )
    rerun_df = csv_jobs.backfill(
        read_lines(spark, str(csv_folder)), archive_path, quarantine_path
    )
    assert {row.action for row in collect_records(rerun_df)} == {"kept", "confirmed"}
    expected = run_sql(ingest_sql.BACKFILLED_PINGS, awkward_tables).drop_columns(
        "action"
    )
    assert_same(KeyedTable(spark, archive_path, csv_jobs.ARCHIVE_KEY).read(), expected)


def test_retry_completes_partially_failed_load(spark, tmp_path, small_tables):
    pings_df = inputs.pings(spark, small_tables)
    first_week, second_week, third_week = list_received_weeks(pings_df)
    run(
        "apply-load",
        pings=f"{small_tables}/pings.parquet",
        week=first_week,
        state=tmp_path,
    )
    for week, table, write_method in [
        (second_week, "edges", "merge"),
        (third_week, "applied", "append"),
    ]:
        failing_loader = IncrementalEdgeLoader(spark, tmp_path)
        setattr(
            getattr(failing_loader, table),
            write_method,
            MagicMock(side_effect=OSError("disk full")),
        )
        with pytest.raises(OSError, match="disk full"):
            failing_loader.apply(pings_df, week)
        assert IncrementalEdgeLoader(spark, tmp_path).apply(pings_df, week)
    loader = IncrementalEdgeLoader(spark, tmp_path)
    assert not loader.apply(pings_df, second_week)
    assert_same(loader.read(), run_sql(edges_sql.LOADED_EDGES, small_tables))
    with pytest.raises(ValueError, match="in order"):
        loader.apply(pings_df, date(2024, 1, 1))
    with pytest.raises(ValueError, match="Monday"):
        loader.apply(pings_df, date(2024, 4, 2))


def test_traffic_graph_accepts_clean_tracks_and_overwrites_on_rerun(
    spark, tmp_path, small_tables
):
    raw_path = f"{small_tables}/pings.parquet"
    clean_path = tmp_path / "clean"
    graph_path = tmp_path / "graph"
    run(
        "clean-tracks",
        pings=raw_path,
        output=clean_path,
        quarantine=tmp_path / "dropped",
    )
    verdict_counts = Counter(
        row.verdict
        for row in collect_records(run_sql(tracks_sql.PING_VERDICTS, small_tables))
    )
    assert read_parquet(spark, clean_path).count() == verdict_counts.pop("kept")
    assert (
        Counter(
            row.verdict
            for row in collect_records(read_parquet(spark, tmp_path / "dropped"))
        )
        == verdict_counts
    )
    for pings_path in (clean_path, raw_path):
        run(
            "traffic-graph",
            pings=pings_path,
            output=graph_path,
            quarantine=tmp_path / "invalid",
        )
    assert_same(
        read_parquet(spark, graph_path), run_sql(edges_sql.EDGE_AVERAGES, small_tables)
    )
    assert (
        read_parquet(spark, tmp_path / "invalid").count() == verdict_counts["invalid"]
    )


def test_driver_sample_contains_complete_tracks(spark, tmp_path, small_tables):
    run("sample-drivers", pings=f"{small_tables}/pings.parquet", output=tmp_path)
    sampled_df = (
        tracks.sample_drivers(spark, small_tables).filter("chosen").drop("chosen")
    )
    assert_same(
        sampled_df,
        Counter(
            row.driver_id for row in collect_records(read_parquet(spark, tmp_path))
        ).items(),
    )


def test_time_table_and_sketches_are_persisted(spark, tmp_path, small_tables):
    pings_path = f"{small_tables}/pings.parquet"
    run("time-table", pings=pings_path, output=tmp_path / "times")
    assert_same(
        read_parquet(spark, tmp_path / "times"),
        run_sql(traffic_sql.WEEKLY_TIME_TABLE, small_tables),
    )
    run("driver-sketches", pings=pings_path, output=tmp_path / "sketches")
    run("cell-drivers", table=tmp_path / "sketches", save=tmp_path / "drivers")
    assert_same(
        read_parquet(spark, tmp_path / "drivers"),
        traffic.approx_cell_drivers(spark, small_tables),
    )


def test_inference_commands_load_models_saved_by_training_commands(
    spark, tmp_path, small_tables
):
    pings_path = f"{small_tables}/pings.parquet"
    requests_path = f"{small_tables}/trip_requests.parquet"
    run(
        "train-trip-duration",
        pings=pings_path,
        requests=requests_path,
        model=tmp_path / "durations",
    )
    run(
        "predict-trip-duration",
        requests=requests_path,
        model=tmp_path / "durations",
        save=tmp_path / "trips",
    )
    predictions_df = read_parquet(spark, tmp_path / "trips").join(
        spark.read.parquet(requests_path), "request_id"
    )
    assert (
        predictions_df.filter("actual_seconds BETWEEN 1 AND 3600").corr(
            "predicted_seconds", "actual_seconds"
        )
        > 0.8
    )
    run("train-segment-forecast", pings=pings_path, model=tmp_path / "forecast")
    run("forecast-week", model=tmp_path / "forecast", save=tmp_path / "week")
    key_columns = ["day_hour", "from_cell", "to_cell"]
    forecast_df = read_parquet(spark, tmp_path / "week").filter("predicted_seconds > 0")
    assert_same(
        forecast_df.select(key_columns),
        run_sql(traffic_sql.WEEKLY_TIME_TABLE, small_tables).select(key_columns),
    )


def test_place_graph_uses_learned_points_instead_of_grid(spark, tmp_path, example):
    run("replay", csv=example, sink=tmp_path / "topics", quarantine=tmp_path / "bad")
    run(
        "decode",
        messages=tmp_path / "topics",
        output=tmp_path / "pings",
        quarantine=tmp_path / "rejected",
    )
    run("city-points", pings=tmp_path / "pings", output=tmp_path / "points")
    run(
        "place-graph",
        pings=tmp_path / "pings",
        places=tmp_path / "points",
        output=tmp_path / "graph",
    )
    expected = [
        ("3_8", 3, 4, 3.0, 1, 1),
        ("3_8", 4, 3, 1.0, 1, 1),
        ("3_8", 3, 2, 3.0, 1, 1),
    ]
    assert_same(read_parquet(spark, tmp_path / "graph"), expected)


def test_hourly_edges_reads_directly_from_topic(spark, tmp_path):
    messages = [
        make_message(offset, ping_json(7, *centre(cell), timestamp_at(0)))
        for offset, cell in enumerate([5, 5, 6])
    ]
    tables_dir = write_tables(
        tmp_path / "tables", ping_messages=[*messages, make_message(3, None)]
    )
    run(
        "hourly-edges",
        "--once",
        source=f"{tables_dir}/ping_messages.parquet",
        state=tmp_path / "job",
    )
    run("show", table=tmp_path / "job" / "edges", save=tmp_path / "copy")
    assert_same(
        read_parquet(spark, tmp_path / "copy"),
        [("7", timestamp_at(0), 1, "1_20", "POINT_5", "POINT_6", 2)],
    )


def test_cli_runs_ping_stream_job(spark, tmp_path, small_tables):
    run("trips", "--once", f"--ping-files={small_tables}/pings.parquet", state=tmp_path)
    assert_same(
        read_parquet(spark, tmp_path / "trips"),
        run_sql(streams_sql.CLOSED_TRIPS, small_tables),
    )


def test_query_command_prints_or_saves_results(spark, tmp_path, small_tables, capsys):
    run("query", "grid_points", tables=small_tables)
    assert "POINT_" in capsys.readouterr().out
    run("query", "grid_points", tables=small_tables, save=tmp_path)
    assert_same(
        read_parquet(spark, tmp_path), run_sql(edges_sql.GRID_POINTS, small_tables)
    )


def test_kafka_broker_and_batch_size_default_to_env_vars(monkeypatch):
    monkeypatch.setenv("KAFKA_SERVERS", "broker.example:9092")
    monkeypatch.setenv("KAFKA_MAX_OFFSETS_PER_TRIGGER", "5000")
    args = cli.build_parser().parse_args(["edges", "--state", "anywhere"])
    assert (args.source, args.sink, args.max_messages) == (
        "kafka://broker.example:9092",
    ) * 2 + (5000,)
