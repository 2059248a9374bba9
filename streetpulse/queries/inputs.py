"""Inputs shared across queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.graph.travel import TravelGraph
from streetpulse.operators.tracks import Tracks
from streetpulse.sources.tables import read_table

# Train/test split: queries train on data before this timestamp and are evaluated on the rest.
CUT_OFF = "2024-03-11 00:00:00Z"


def before_cut_off(time_col: str) -> Column:
    return F.expr(f"{time_col} < TIMESTAMP '{CUT_OFF}'")


def pings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pings")


def tracks(spark: SparkSession, folder: str) -> Tracks:
    return Tracks(pings(spark, folder))


def hops(spark: SparkSession, folder: str) -> DataFrame:
    return tracks(spark, folder).hops()


def pings_before_cut_off(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pings received before the cut-off."""
    return pings(spark, folder).filter(before_cut_off("received_at"))


def hops_before_cut_off(spark: SparkSession, folder: str) -> DataFrame:
    return Tracks(pings_before_cut_off(spark, folder)).hops()


def requests_since_cut_off(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_requests").filter(
        ~before_cut_off("depart_at")
    )


def travel_graph(spark: SparkSession, folder: str) -> TravelGraph:
    return TravelGraph.from_hops(hops(spark, folder))
