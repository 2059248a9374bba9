"""Split the pings of cars that share a driver id into one track per car.

Pings with the same id, time and position form one *report*. Each report has an outgoing and an incoming *endpoint*,
so building tracks is a bipartite matching of endpoints. Cars report every five seconds: the number of steps at that
interval is maximised first, and the remaining endpoints are then matched across single missing pings.

Each id is matched in two-minute windows, and a window's steps depend only on itself and the two adjacent windows.
Pings are therefore shuffled once, into half-hour *spans* with an overlap, so a continuously reporting id causes no
skew. Each span produces *tracklets* (partial tracks), and only those are connected across spans.
"""

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from streetpulse.functions.clock import MINUTE, SECOND
from streetpulse.functions.geodesy import to_ecef
from streetpulse.graph.adjacency import expand_ranges
from streetpulse.graph.components import connected_components
from streetpulse.graph.pairing import UNMATCHED, match_greedily, find_maximum_matching
from streetpulse.operators.pings import PING_INTERVAL_SECONDS, valid_pings
from streetpulse.operators.tracks import MAX_SPEED_MPS
from streetpulse.plans.arrays import Arrays, align_batches_to_groups
from streetpulse.plans.joins import lookup_join
from streetpulse.plans.scratch import materialize, materialize_and_clean_up
from streetpulse.plans.sizes import repartition_by_keys
from streetpulse.settings import TASK_ROWS

# Minimum and maximum duration of a step at the regular ping interval, and of a step across a missing ping.
REGULAR_STEP_RANGE_MICROS = (4_900_000, 5_100_000)
BRIDGING_STEP_RANGE_MICROS = (4 * SECOND, 11 * SECOND)

_PING_INTERVAL_MICROS = PING_INTERVAL_SECONDS * SECOND
_WINDOW = 2 * MINUTE
_SPAN = 15 * _WINDOW

# Endpoints within this margin on either side of a window boundary are rematched. Any remaining augmenting path would
# have to shift over 30 steps, each by at most 0.2 seconds, so at least 30 in 31 regular steps are found.
_BOUNDARY_MARGIN = 13 * SECOND

# A large odd multiplier that keeps the keys of a span's windows far apart.
_HASH_MULTIPLIER = 0x61C8864680B583EB

_REPORT_COLUMNS = ["driver_id", "event_time", "lat", "lng"]
_POSITION_COLUMNS = ["_x", "_y", "_z"]


def split_shared_ids(pings: DataFrame) -> DataFrame:
    """Return the valid pings with a per-car ``track_id``, the lowest ``ping_id`` in the track.

    Every step in a track has a feasible speed and lasts 4 to 11 seconds, and no such step connects two tracks of the
    same driver id. An outlier position forms its own track. The result is independent of input partitioning.
    """
    pings = valid_pings(pings).drop("track_id")
    span_counts = pings.groupBy(
        "driver_id", _span_start(F.unix_micros("event_time"), _SPAN)
    ).count()
    skewed_ids = materialize(
        span_counts.filter(F.col("count") > TASK_ROWS.get(pings.sparkSession)).select(
            "driver_id"
        )
    )
    if skewed_ids.isEmpty():
        return _with_track_ids(pings, _SPAN)
    # Ids that exceed the per-task row limit are deduplicated and matched in single-window spans.
    skewed_pings, other_pings = (
        pings.join(skewed_ids, "driver_id", how).select(*pings.columns)
        for how in ("semi", "anti")
    )
    reports = skewed_pings.groupBy(*_REPORT_COLUMNS).agg(
        F.min("ping_id").alias("ping_id")
    )
    skewed_pings = lookup_join(
        skewed_pings, _with_track_ids(reports, _WINDOW).drop("ping_id"), _REPORT_COLUMNS
    )
    return _with_track_ids(other_pings, _SPAN).unionByName(skewed_pings)


def with_track_driver_ids(pings: DataFrame) -> DataFrame:
    """Return the valid pings with ``driver_id`` set to "<id>/<track_id>", so downstream jobs see one car per id."""
    return (
        split_shared_ids(pings)
        .withColumn("driver_id", F.concat_ws("/", "driver_id", "track_id"))
        .drop("track_id")
    )


def _with_track_ids(pings: DataFrame, span_micros: int) -> DataFrame:
    tracklet_pings = materialize(_with_tracklets(pings, span_micros))
    track_ids = materialize_and_clean_up(
        pings.sparkSession,
        lambda: _map_tracklets_to_tracks(tracklet_pings, span_micros),
    )
    return (
        tracklet_pings.filter("_is_own")
        .join(track_ids, "_piece")
        .select(*pings.columns, "track_id")
    )


def _span_start(time_micros: Column, span_micros: int) -> Column:
    return time_micros - F.pmod(time_micros, span_micros)


def _with_tracklets(pings: DataFrame, span_micros: int) -> DataFrame:
    """Add each ping's tracklet id as ``_piece``.

    A ping that continues a tracklet from the previous span is emitted a second time, with ``_is_own`` set to false.
    """
    time_micros = F.unix_micros("event_time")
    span_starts = F.sequence(
        _span_start(time_micros - _PING_INTERVAL_MICROS - _WINDOW, span_micros),
        _span_start(time_micros + _WINDOW, span_micros),
        F.lit(span_micros),
    )
    replicated_pings = pings.withColumn("_start", F.explode(span_starts))
    span_pings = replicated_pings.withColumn("_span", F.xxhash64("driver_id", "_start"))
    span_pings = span_pings.withColumn(
        "_is_own", F.col("_start") == _span_start(time_micros, span_micros)
    ).drop("_start")
    sorted_pings = (
        repartition_by_keys(span_pings, "_span")
        .sortWithinPartitions("_span", "event_time", "lat", "lng")
        .withColumns({"_row": F.monotonically_increasing_id(), "_time": time_micros})
        .withColumns(dict(zip(_POSITION_COLUMNS, to_ecef().values())))
    )
    passthrough_schema = span_pings.drop("_span").schema
    output_schema = StructType([*passthrough_schema, StructField("_piece", LongType())])
    return sorted_pings.mapInArrow(
        partial(_find_tracklets, passthrough_schema.names), output_schema
    )


def _map_tracklets_to_tracks(tracklet_pings: DataFrame, span_micros: int) -> DataFrame:
    """Map each tracklet to a ``track_id``, merging tracklets that share a report near the start of a span."""
    edges = (
        tracklet_pings.filter(
            F.pmod(F.unix_micros("event_time"), span_micros)
            <= BRIDGING_STEP_RANGE_MICROS[1]
        )
        .groupBy(*_REPORT_COLUMNS)
        .agg(F.min("_piece").alias("a"), F.max("_piece").alias("b"))
        .filter("a < b")
    )
    components = connected_components(edges.select("a", "b")).toDF("_piece", "track")
    tracklets = tracklet_pings.groupBy("_piece").agg(F.min("ping_id").alias("ping_id"))
    tracklets = materialize(
        tracklets.join(components, "_piece", "left").withColumn(
            "track", F.coalesce("track", "_piece")
        )
    )
    track_ids = tracklets.groupBy("track").agg(F.min("ping_id").alias("track_id"))
    return lookup_join(tracklets, track_ids, ["track"]).select("_piece", "track_id")


def _find_tracklets(
    passthrough_cols: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Chain the steps from a span's own reports into tracklets, each identified by the ``_row`` of its first ping."""
    for batch in align_batches_to_groups(batches, "_span"):
        dedup_keys = [
            batch[name].to_numpy() for name in ("_span", "_time", "lat", "lng")
        ]
        is_new_report = np.append(
            True, np.any([values[1:] != values[:-1] for values in dedup_keys], axis=0)
        )
        reports = (
            pa.table(batch)
            .select(["_span", "_time", "_row", "_is_own", *_POSITION_COLUMNS])
            .filter(is_new_report)
        )
        reports = {name: reports[name].to_numpy() for name in reports.column_names}

        src, dst = _link_reports(reports)
        root = np.arange(is_new_report.sum())
        is_own = reports["_is_own"]
        root[dst[is_own[src]]] = src[is_own[src]]
        while not np.array_equal(root, root[root]):
            root = root[root]
        root = root[np.cumsum(is_new_report) - 1]
        yield batch.select(passthrough_cols).append_column(
            "_piece", pa.array(reports["_row"][root])
        ).filter(is_own[root])


def _link_reports(reports: Arrays) -> tuple[np.ndarray, np.ndarray]:
    """Return the source and destination indices of consecutive reports in a track.

    Matching runs in three passes: within windows, across window boundaries, then over endpoints still unmatched.
    Incoming endpoints are shifted back by one ping interval to align them with their possible predecessors.
    """
    endpoints = {
        name.removeprefix("_"): np.repeat(reports[name], 2)
        for name in ("_span", "_time", *_POSITION_COLUMNS)
    }
    endpoints["arrives"] = np.tile([False, True], len(reports["_time"]))
    endpoints["time"] -= _PING_INTERVAL_MICROS * endpoints["arrives"]
    matching = np.full(len(endpoints["time"]), UNMATCHED)
    _match_endpoints(endpoints, matching, matching == UNMATCHED)
    is_near_boundary = (
        endpoints["time"] + _BOUNDARY_MARGIN
    ) % _WINDOW < 2 * _BOUNDARY_MARGIN
    needs_rematch = is_near_boundary & (
        (matching == UNMATCHED) | is_near_boundary[matching]
    )
    _match_endpoints(endpoints, matching, needs_rematch, shift=_BOUNDARY_MARGIN)
    _match_endpoints(endpoints, matching, matching == UNMATCHED)
    incoming = np.flatnonzero(endpoints["arrives"] & (matching != UNMATCHED))
    return matching[incoming] // 2, incoming // 2


def _match_endpoints(
    endpoints: Arrays, matching: np.ndarray, is_selected: np.ndarray, shift: int = 0
) -> None:
    """Rematch the selected endpoints with each other within each window, updating ``matching`` in place.

    Selected endpoints without a match are set to ``UNMATCHED``.
    """
    selected_idx = np.flatnonzero(is_selected)
    endpoints = {name: values[selected_idx] for name, values in endpoints.items()}
    endpoints["window"] = (
        endpoints["span"] + (endpoints["time"] + shift) // _WINDOW * _HASH_MULTIPLIER
    )
    local_matching = np.full(len(selected_idx), UNMATCHED)
    find_maximum_matching(
        *_find_candidate_steps(
            endpoints, local_matching == UNMATCHED, *REGULAR_STEP_RANGE_MICROS
        ),
        local_matching,
    )
    match_greedily(
        *_find_candidate_steps(
            endpoints, local_matching == UNMATCHED, *BRIDGING_STEP_RANGE_MICROS
        ),
        local_matching,
    )
    matching[selected_idx] = np.where(
        local_matching == UNMATCHED, UNMATCHED, selected_idx[local_matching]
    )


def _find_candidate_steps(
    endpoints: Arrays, is_unmatched: np.ndarray, min_micros: int, max_micros: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return unmatched (outgoing, incoming) endpoint pairs that form a feasible step within the duration range.

    Pairs are ordered by ascending distance. Incoming endpoints are indexed by cube and time, so each outgoing
    endpoint is compared only with those close to it in both space and time.
    """
    time_micros = endpoints["time"]
    window_keys = endpoints["window"]
    positions = np.column_stack([endpoints[axis] for axis in "xyz"])
    outgoing, incoming = (
        np.flatnonzero(is_unmatched & (endpoints["arrives"] == is_incoming))
        for is_incoming in (False, True)
    )
    if not (outgoing.size and incoming.size):
        return outgoing[:0], incoming[:0]
    cube_coords = positions / (2 * MAX_SPEED_MPS * max_micros / SECOND + 1)
    buckets, bucket_idx = np.unique(
        _bucket(window_keys[incoming], cube_coords[incoming]), return_inverse=True
    )
    arrival_times, time_idx = np.unique(
        time_micros[incoming] + _PING_INTERVAL_MICROS, return_inverse=True
    )
    order = np.lexsort((time_idx, bucket_idx))
    incoming = incoming[order]
    sorted_keys = (bucket_idx * len(arrival_times) + time_idx)[order]
    time_ranges = np.stack(
        [
            arrival_times.searchsorted(time_micros[outgoing] + limit)
            for limit in (min_micros, max_micros + 1)
        ]
    )

    candidates = []
    for corner in product((-0.5, 0.5), repeat=3):
        probe_buckets = _bucket(window_keys[outgoing], cube_coords[outgoing] + corner)
        probe_idx = np.minimum(buckets.searchsorted(probe_buckets), len(buckets) - 1)
        exists = buckets[probe_idx] == probe_buckets
        row_idx, range_idx = expand_ranges(
            *sorted_keys.searchsorted(
                probe_idx[exists] * len(arrival_times) + time_ranges[:, exists]
            )
        )
        src = outgoing[exists][range_idx]
        dst = incoming[row_idx]
        # At this range the chord length is within a micrometre of the geodesic distance.
        distances = np.linalg.norm(positions[dst] - positions[src], axis=1)
        is_feasible = (window_keys[src] == window_keys[dst]) & (
            distances
            <= MAX_SPEED_MPS
            * (time_micros[dst] + _PING_INTERVAL_MICROS - time_micros[src])
            / SECOND
        )
        candidates.append((src[is_feasible], dst[is_feasible], distances[is_feasible]))
    src, dst, distances = map(np.concatenate, zip(*candidates))
    order = np.lexsort((dst, src, distances))
    return src[order], dst[order]


def _bucket(window_keys: np.ndarray, cube_coords: np.ndarray) -> np.ndarray:
    return window_keys + np.floor(cube_coords).astype(np.int64) @ [2**40, 2**20, 1]
