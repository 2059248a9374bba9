"""Skew-aware plans spread hot keys across tasks and return the same results as plain window functions."""

import re
import statistics
from collections import defaultdict
from unittest.mock import MagicMock

import numpy as np
import pytest
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from streetpulse.functions.clock import SECOND
from streetpulse.functions.grid import DEFAULT_GRID
from streetpulse.operators.cities import build_single_city_layout
from streetpulse.plans.joins import as_of_join, prefilter_by_join_key
from streetpulse.plans.quantiles import lower_median, quantile, rank_by
from streetpulse.plans.scratch import (
    CHECKPOINT_DIR,
    materialize,
    passing_scratch,
    scratch_folder,
)
from streetpulse.plans.timeline import Timeline, max_aggregate, min_aggregate, total
from streetpulse.queries import edges, inputs, tracks, tracks_sql
from streetpulse.settings import HEAVY_KEY_SLICES, MIN_SLICE_ROWS, TASK_ROWS
from tests.compare import assert_same, collect_records, run_sql
from tests.effort import measure_query
from tests.made_up import (
    make_skewed_fleet_pings,
    make_noisy_driver_pings,
    make_ping,
    write_tables,
)


def window_by_key() -> WindowSpec:
    return Window.partitionBy("key").orderBy("time", "id")


@pytest.fixture
def events(spark) -> DataFrame:
    """Return skewed events: half of the rows share one key, and most of those share one timestamp."""
    return materialize(
        spark.range(3000).selectExpr(
            "id",
            "if(id % 2 = 0, 'heavy', string(id % 101)) AS key",
            "timestamp_micros(if(id % 2 = 0 AND id % 5 > 0, 500, pmod(hash(id), 1000))) AS time",
            "if(id % 7 = 0, NULL, pmod(hash(id, 1), 100)) AS value",
        )
    )


@pytest.fixture
def timeline(events, slicing) -> Timeline:
    timeline = Timeline(events, ["key"], ["time", "id"])
    assert timeline.is_cut == slicing
    return timeline


@pytest.fixture
def cut_fleet(spark, configure, tmp_path) -> str:
    """Return a directory of synthetic pings in which the driver with the most rows is split into slices."""
    configure(MIN_SLICE_ROWS, 400)
    data_dir = write_tables(tmp_path, pings=make_skewed_fleet_pings())
    assert inputs.tracks(spark, data_dir).timeline.is_cut
    return data_dir


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_previous_and_next_match_lag_and_lead(events, timeline):
    expected = events.select(
        "id", F.lag("value").over(window_by_key()).alias("prev_value")
    )
    assert_same(timeline.with_previous("value").select("id", "prev_value"), expected)
    expected = events.select(
        "id", F.lead("value").over(window_by_key()).alias("next_value")
    )
    assert_same(timeline.with_next("value").select("id", "next_value"), expected)


@pytest.mark.parametrize("kept", ["true", "id % 74 = 0"])
def test_lag_and_lead_cross_short_and_empty_slices(events, timeline, kept):
    df = events.filter(kept)
    expected = df.select(
        "id",
        F.lag("value", 2).over(window_by_key()).alias("a"),
        F.lead("id", 5).over(window_by_key()).alias("b"),
    )
    assert_same(
        timeline.look_around(df, a=("value", -2), b=("id", 5)).select("id", "a", "b"),
        expected,
    )


def test_lag_and_lead_respect_additional_partition_keys(events, timeline):
    df = events.withColumn("kind", F.col("id") % 3)
    window = Window.partitionBy("key", "kind").orderBy("time", "id")
    expected = df.select(
        "id",
        F.lag("value").over(window).alias("a"),
        F.lead("id", 2).over(window).alias("b"),
    )
    actual = timeline.also_keyed_by("kind").look_around(
        df, a=("value", -1), b=("id", 2)
    )
    assert_same(actual.select("id", "a", "b"), expected)


def test_running_aggregates_match_window_aggregates(events, timeline):
    sparse_id = F.when(F.col("id") % 400 == 2, F.col("id"))
    actual = timeline.running(
        events, a=total("value"), b=max_aggregate(sparse_id), c=min_aggregate(sparse_id)
    )
    expected = events.select(
        "id",
        *(
            agg.over(window_by_key())
            for agg in (F.sum("value"), F.max(sparse_id), F.min(sparse_id))
        ),
    )
    assert_same(actual.select("id", *"abc"), expected.toDF("id", *"abc"))


@pytest.mark.parametrize("one_in", [1, 3, 500])
def test_aggregates_runs_of_any_length(events, timeline, one_in):
    is_run_start = F.pmod(F.hash("id"), one_in) == 0
    numbered = events.withColumn("run", F.count_if(is_run_start).over(window_by_key()))
    expected = (
        numbered.groupBy("key", "run")
        .agg(F.count("*").alias("length"), F.min("id").alias("least"))
        .drop("run")
    )
    assert_same(
        timeline.runs(
            events, is_run_start, length=total(F.lit(1)), least=min_aggregate("id")
        ),
        expected,
    )


def test_hot_key_with_identical_timestamps_is_sliced_evenly(spark, configure):
    configure(MIN_SLICE_ROWS, 1000)
    df = spark.range(120_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 997) AS key", "timestamp_micros(0) AS time"
    )
    timeline = Timeline(df, ["key"], ["time", "id"])
    assert (
        timeline.sliced(df)
        .groupBy(*timeline.slice_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 120_000 / 12
    )


@pytest.mark.parametrize(("one_in", "is_cut"), [(3, True), (40, False)])
def test_slices_only_keys_that_would_cause_straggler_tasks(
    spark, configure, one_in, is_cut
):
    configure(MIN_SLICE_ROWS, 1000)
    configure(HEAVY_KEY_SLICES, HEAVY_KEY_SLICES.default)
    df = spark.range(120_000).selectExpr(
        "id", f"if(id % {one_in} = 0, 0, id % 997) AS key"
    )
    assert Timeline(df, ["key"], ["id"]).is_cut == is_cut


def test_stays_preserve_row_counts_and_transitions(events, timeline):
    stays = timeline.stays("time")
    assert_same(
        stays.groupBy("key", "time").agg(F.sum("length").alias("count")),
        events.groupBy("key", "time").count(),
    )
    transitions = events.select(
        "id", "time", F.lead("time").over(window_by_key()).alias("next_time")
    ).filter("time != next_time")
    assert_same(
        stays.filter("time != next_time").select(*transitions.columns), transitions
    )


def test_quantiles_are_exact(events, slicing):
    df = events.dropna()
    values_by_key = defaultdict(list)
    for row in collect_records(df):
        values_by_key[row.key].append(row.value)
    actual = (
        rank_by(df, ["key"], "value", "id")
        .groupBy("key")
        .agg(quantile("value", 0.15), lower_median("value"))
    )
    expected = [
        (key, np.quantile(values, 0.15), statistics.median_low(values))
        for key, values in values_by_key.items()
    ]
    assert_same(actual.toDF("key", "low", "middle"), expected)


def test_as_of_join_matches_latest_fact_at_or_before_each_probe(events, slicing):
    facts = events.filter("id % 3 = 0")
    probes = events.filter("id % 10 < 2").selectExpr("key", "time", "id AS probe")
    facts_desc = sorted(
        collect_records(facts), key=lambda fact: (fact.time, fact.id), reverse=True
    )
    expected = []
    for probe in collect_records(probes):
        candidates = (
            (fact.id, fact.value)
            for fact in facts_desc
            if fact.key == probe.key and fact.time <= probe.time
        )
        expected.append((*probe, *next(candidates, (None, None))))
    assert_same(as_of_join(probes, facts, ["key"], "time", "id"), expected)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with passing_scratch(spark):
        assert materialize(outer_df).count() == 3
        temp_dir = scratch_folder(spark)
    assert not temp_dir.exists()
    assert outer_df.count() == 3


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_folder(mock_spark)


@pytest.mark.parametrize(
    "query",
    [edges.driver_edges, tracks.segment_hops, tracks.cell_visits, tracks.driver_trips],
)
def test_core_transforms_use_one_shuffle_and_no_python_udfs(
    spark, small_tables, capsys, query
):
    plan = get_query_plan(query(spark, small_tables), capsys)
    assert plan.count("Exchange") == 1
    assert "Python" not in plan
    assert "received_at" not in plan


def test_stops_shuffle_once_and_bound_task_size_with_few_partitions(
    spark, configure, cut_fleet
):
    configure("spark.sql.shuffle.partitions", 2)
    configure(TASK_ROWS, 1000)
    metrics = measure_query(spark, lambda: tracks.driver_stops(spark, cut_fleet))
    assert metrics.rows_per_task < 1500
    assert metrics.shuffled_rows < 1.5 * len(make_skewed_fleet_pings())
    assert_same(
        tracks.driver_stops(spark, cut_fleet),
        run_sql(tracks_sql.DRIVER_STOPS, cut_fleet),
    )


def test_hotspots_bound_task_size_with_few_partitions(spark, configure, cut_fleet):
    configure("spark.sql.shuffle.partitions", 2)
    configure(TASK_ROWS, 1000)
    assert (
        measure_query(
            spark, lambda: tracks.stop_hotspots(spark, cut_fleet)
        ).rows_per_task
        < 1500
    )


def test_resampling_with_hot_key_avoids_second_full_shuffle(spark, cut_fleet):
    assert measure_query(
        spark, lambda: tracks.resample_tracks(spark, cut_fleet)
    ).shuffled_rows < 1.75 * len(make_skewed_fleet_pings())
    assert_same(
        tracks.resample_tracks(spark, cut_fleet),
        run_sql(tracks_sql.RESAMPLED_TRACKS, cut_fleet),
    )


@pytest.mark.parametrize("query", [tracks.resample_tracks, tracks.clean_tracks])
def test_cleaning_with_hot_key_shuffles_once(spark, cut_fleet, query):
    assert measure_query(
        spark, lambda: query(spark, cut_fleet)
    ).shuffled_rows < 1.17 * len(make_skewed_fleet_pings())


@pytest.mark.parametrize("flood", [0, 600])
def test_cleaning_and_resampling_handle_duplicates_and_spikes_at_slice_boundaries(
    spark, configure, tmp_path, flood
):
    configure(MIN_SLICE_ROWS, 40)
    data_dir = write_tables(
        tmp_path,
        pings=make_noisy_driver_pings()
        + [make_ping(-1 - n, "0", n, 9000) for n in range(flood)],
    )
    timeline = inputs.tracks(spark, data_dir).timeline
    padded = timeline.with_margins(120 * SECOND)
    assert timeline.is_cut
    assert padded.is_cut == bool(flood)
    assert (
        padded.sliced(padded.rows)
        .groupBy(*padded.slice_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 200
    )
    assert_same(
        tracks.resample_tracks(spark, data_dir),
        run_sql(tracks_sql.RESAMPLED_TRACKS, data_dir),
    )
    assert_same(
        tracks.clean_tracks(spark, data_dir),
        run_sql(tracks_sql.PING_VERDICTS, data_dir),
    )


def test_single_city_layout_uses_broadcast_hash_join_on_topic(spark, capsys):
    messages = spark.range(9).selectExpr("string(id) AS topic")
    assert "BroadcastHashJoin" in get_query_plan(
        messages.join(build_single_city_layout(spark, "7", DEFAULT_GRID), "topic"),
        capsys,
    )


def test_nearest_place_udf_is_evaluated_once_when_filtered(spark, small_tables, capsys):
    assert (
        get_query_plan(
            edges.nearest_place(spark, small_tables).filter("metres < 9"), capsys
        ).count("ArrowEvalPython")
        == 1
    )


def test_prefilter_pushes_down_small_key_sets_and_skips_large_ones(
    spark, events, capsys
):
    filtered = prefilter_by_join_key(events, spark.range(3), "id")
    assert_same(filtered, events.filter("id < 3"))
    assert "PushedFilters: [In(id" in get_query_plan(filtered, capsys)
    assert_same(prefilter_by_join_key(events, spark.range(2000), "id"), events)
