"""Commands that train a model on the full input dataset or run inference with a saved model."""

from argparse import Namespace

from pyspark.sql import SparkSession

from streetpulse.cli.options import Command, save_or_show
from streetpulse.graph.travel import TravelGraph
from streetpulse.models.city_points import learn_city_points
from streetpulse.models.segment_forecast import SegmentForecast
from streetpulse.models.trip_duration import TripDurationModel
from streetpulse.operators.tracks import Tracks
from streetpulse.sources.stored import read_parquet, save_table


def _run_train_trip_duration(spark: SparkSession, args: Namespace) -> None:
    """Train and save a trip duration model."""
    graph = TravelGraph.from_hops(
        Tracks(read_parquet(spark, args.pings), args.grid).hops(), args.grid
    )
    TripDurationModel.fit(read_parquet(spark, args.requests), graph).save(args.model)


def _run_predict_trip_duration(spark: SparkSession, args: Namespace) -> None:
    """Predict the duration of requested trips with a saved model."""
    model = TripDurationModel.load(spark, args.model, args.grid)
    save_or_show(model.predict(read_parquet(spark, args.requests)), args)


def _run_train_segment_forecast(spark: SparkSession, args: Namespace) -> None:
    """Train and save a forecasting model for segment travel times."""
    SegmentForecast.fit(
        Tracks(read_parquet(spark, args.pings), args.grid).hops(), args.grid
    ).save(args.model)


def _run_forecast_week(spark: SparkSession, args: Namespace) -> None:
    """Forecast next week's hourly travel times for every known segment with a saved model."""
    save_or_show(SegmentForecast.load(spark, args.model, args.grid).whole_week(), args)


def _run_city_points(spark: SparkSession, args: Namespace) -> None:
    """Fit reference points to the traffic distribution and write them to a table."""
    save_table(
        learn_city_points(read_parquet(spark, args.pings), args.points, args.grid),
        args.output,
    )


COMMANDS = (
    Command(
        "train-trip-duration",
        _run_train_trip_duration,
        "--pings --requests --model --grid",
    ),
    Command(
        "predict-trip-duration",
        _run_predict_trip_duration,
        "--requests --model --grid --save",
    ),
    Command(
        "train-segment-forecast", _run_train_segment_forecast, "--pings --model --grid"
    ),
    Command("forecast-week", _run_forecast_week, "--model --grid --save"),
    Command("city-points", _run_city_points, "--pings --output --points --grid"),
)
