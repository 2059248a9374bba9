"""Machine learning queries. Predictive models are trained on data before the cut-off and applied to data after it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.functions.clock import day_hour
from streetpulse.graph.travel import TravelGraph
from streetpulse.models import city_points, speed_clusters
from streetpulse.models.destination import DestinationModel, extract_trip_prefixes
from streetpulse.models.next_cell import NextCellModel, with_approach
from streetpulse.models.segment_forecast import SegmentForecast
from streetpulse.models.trip_duration import TripDurationModel
from streetpulse.operators.tracks import SEGMENT
from streetpulse.plans.scratch import materialize, scratch_path
from streetpulse.queries import inputs
from streetpulse.sources.stored import save_table
from streetpulse.sources.tables import read_table


def learn_trip_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a trip duration model, then predict durations for the test requests."""
    requests = read_table(spark, folder, "trip_requests")
    is_train = inputs.before_cut_off("depart_at")
    model = TripDurationModel.fit(
        requests.filter(is_train),
        TravelGraph.from_hops(inputs.hops_before_cut_off(spark, folder)),
    )
    model.save(scratch_path(spark, "trip-duration-model"))
    return model.predict(requests.filter(~is_train))


def forecast_segment_times(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a segment travel time model, then forecast each segment and hour in the test set."""
    hops = materialize(
        inputs.hops(spark, folder).select(
            *SEGMENT, "entered_at", "week_hour", "seconds"
        )
    )
    is_train = inputs.before_cut_off("entered_at")
    model = SegmentForecast.fit(hops.filter(is_train))
    model.save(scratch_path(spark, "segment-forecast"))
    test_segments = (
        hops.filter(~is_train)
        .groupBy("week_hour", *SEGMENT)
        .agg(F.count("*").alias("test_hops"))
    )
    return model.predict(test_segments).select(
        day_hour(), *SEGMENT, "test_hops", "predicted_seconds"
    )


def predict_next_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted and actual next cell for each test hop."""
    hops = with_approach(inputs.hops(spark, folder))
    is_train = inputs.before_cut_off("entered_at")
    return NextCellModel.fit(hops.filter(is_train)).predict(hops.filter(~is_train))


def predict_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each test trip's actual destination and the one predicted from its first three minutes."""
    trips = materialize(extract_trip_prefixes(inputs.tracks(spark, folder)))
    is_train = inputs.before_cut_off("started_at")
    test_trips = trips.filter(~is_train)
    predictions = DestinationModel.fit(trips.filter(is_train)).predict(
        test_trips.drop("destination_cell")
    )
    return test_trips.select("trip_id", "destination_cell").join(predictions, "trip_id")


def learn_city_points(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return 400 reference points fitted to the traffic distribution."""
    return save_table(
        city_points.learn_city_points(inputs.pings(spark, folder)),
        scratch_path(spark, "city-points"),
    )


def cluster_speed_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Group the blocks into four clusters by daily speed profile."""
    return speed_clusters.cluster_speed_profiles(inputs.tracks(spark, folder))
