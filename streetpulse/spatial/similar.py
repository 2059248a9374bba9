"""Match each trip to another that covers nearly the same cells, using MinHash and locality-sensitive hashing (LSH)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetpulse.functions.clock import SECOND, micros_between
from streetpulse.operators.tracks import Tracks
from streetpulse.plans.joins import lookup_join
from streetpulse.plans.scratch import materialize
from streetpulse.plans.sizes import repartition_by_keys

MIN_CELLS = 10
MIN_SIMILARITY = 0.7

# Two trips at the similarity threshold share a bucket with probability 1 - (1 - 0.7^5)^32 = 99.7%.
_NUM_BANDS = 32
_HASHES_PER_BAND = 5

# The number of candidates compared with each unmatched trip grows by this factor per round.
_GROWTH_FACTOR = 8
_BITMAP_WORDS = 4


def find_similar_trips(tracks: Tracks) -> DataFrame:
    """Return each trip of at least ``MIN_CELLS`` cells with one match, if found, and their exact Jaccard similarity.

    Trips with identical cell sets share a bucket, and only one representative is hashed into LSH buckets. As one
    match is enough, each trip is first compared with a single member of each of its buckets, which resolves popular
    routes in linear time. Unmatched trips are then compared with the other members in progressively larger rounds,
    stopping at the first match. Set sizes and bitmaps prune most candidate pairs without false negatives.
    """
    trips = materialize(
        tracks.trip_pings()
        .groupBy("driver_id", "trip_id")
        .agg(
            F.sort_array(F.collect_set("cell")).alias("cells"),
            (micros_between("min(event_time)", "max(event_time)") / SECOND).alias(
                "seconds"
            ),
        )
        .filter(f"seconds > 0 AND size(cells) >= {MIN_CELLS}")
        .drop("driver_id")
    )
    exact_match_buckets = trips.selectExpr("trip_id", "xxhash64(cells) AS bucket")
    representatives = trips.groupBy("cells").agg(F.min("trip_id").alias("trip_id"))
    bucket_members = materialize(
        exact_match_buckets.unionByName(_assign_lsh_buckets(representatives))
    )
    bucket_stats = bucket_members.groupBy("bucket").agg(
        F.min("trip_id"), F.max("trip_id"), F.count("*")
    )
    bucket_members = materialize(
        lookup_join(
            bucket_members,
            bucket_stats.toDF("bucket", "first", "last", "n").filter("n > 1"),
            ["bucket"],
        )
    )

    initial_pairs = bucket_members.selectExpr(
        "trip_id", "if(trip_id = first, last, first) AS match_trip_id"
    )
    matches = materialize(_select_best_matches(initial_pairs, trips))
    round_col = F.expr(
        f"int(log({_GROWTH_FACTOR}, 1 + pmod(xxhash64(trip_id, bucket), n))) AS round"
    )
    members_with_sketches = bucket_members.select("trip_id", "bucket", round_col).join(
        trips.select("trip_id", _cell_sketch()), "trip_id"
    )
    candidates = materialize(members_with_sketches)
    for round_no in range(
        candidates.agg(F.expr("coalesce(max(round) + 1, 0)")).first()[0]
    ):
        unmatched_trips = candidates.join(matches, "trip_id", "left_anti")
        pairs = find_candidate_pairs(
            unmatched_trips, candidates.filter(F.col("round") == round_no)
        )
        matches = matches.union(materialize(_select_best_matches(pairs, trips)))
    return trips.select("trip_id").join(matches, "trip_id", "left")


def find_candidate_pairs(
    unmatched_trips: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return pairs of trips in the same ``bucket`` whose sketches do not rule out a match.

    The Hamming distance between two bitmaps is a lower bound on the size of the cell sets' symmetric difference.
    """
    hamming_distance = " + ".join(
        f"bit_count(outline.bits{word} ^ other.bits{word})"
        for word in range(_BITMAP_WORDS)
    )
    diff_lower_bound = f"greatest(abs(outline.size - other.size), {hamming_distance})"
    max_allowed_diff = f"(outline.size + other.size) * {(1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY)}D + 1e-9"
    return (
        unmatched_trips.join(
            candidates.selectExpr(
                "bucket", "trip_id AS match_trip_id", "outline AS other"
            ),
            "bucket",
        )
        .filter(
            f"trip_id != match_trip_id AND {diff_lower_bound} <= {max_allowed_diff}"
        )
        .select("trip_id", "match_trip_id")
    )


def _cell_sketch() -> Column:
    """Build a sketch of a trip's cell set: its size and a compact hashed bitmap."""
    bit_template = (
        "if(pmod(xxhash64(cell), {words}) = {word}, shiftleft(1L, hash(cell)), 0L)"
    )
    bitmap_words = (
        F.expr(
            f"aggregate(cells, 0L, (bits, cell) -> bits | {bit_template.format(words=_BITMAP_WORDS, word=word)}) bits{word}"
        )
        for word in range(_BITMAP_WORDS)
    )
    return F.struct(F.size("cells").alias("size"), *bitmap_words).alias("outline")


def _assign_lsh_buckets(trips: DataFrame) -> DataFrame:
    """Assign each trip to one LSH ``bucket`` per band."""
    min_hashes = (
        F.min(F.hash("band", F.lit(seed), "cell")) for seed in range(_HASHES_PER_BAND)
    )
    return (
        repartition_by_keys(trips, "trip_id")
        .selectExpr("trip_id", "cells", f"explode(sequence(1, {_NUM_BANDS})) AS band")
        .selectExpr("trip_id", "band", "explode(cells) AS cell")
        .groupBy("trip_id", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )


def _select_best_matches(candidate_pairs: DataFrame, trips: DataFrame) -> DataFrame:
    match_trips = trips.selectExpr(
        "trip_id AS match_trip_id", "cells AS match_cells", "seconds AS match_seconds"
    )
    return (
        candidate_pairs.distinct()
        .join(trips, "trip_id")
        .join(match_trips, "match_trip_id")
        .withColumn("shared", F.size(F.array_intersect("cells", "match_cells")))
        .withColumn(
            "similarity", F.expr("shared / (size(cells) + size(match_cells) - shared)")
        )
        .groupBy("trip_id")
        .agg(
            F.max(F.struct("similarity", "match_trip_id", "match_seconds")).alias(
                "best"
            )
        )
        .filter(F.col("best.similarity") >= MIN_SIMILARITY)
        .select(
            "trip_id", "best.match_trip_id", "best.similarity", "best.match_seconds"
        )
    )
