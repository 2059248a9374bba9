"""City settings, each defining a topic, the four corners of an outline polygon and the grid dimensions."""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.functions.expressions import once
from streetpulse.functions.grid import Grid, grid_layout, point_label

_OUTLINE_CORNERS = ("sw", "se", "ne", "nw")


def has_valid_grid() -> Column:
    """Check that a setting's grid has at least two rows and columns, and that its bounds are ordered and in range."""
    return F.expr("""coalesce(
        n_rows >= 2 AND n_cols >= 2
        AND -90 <= sw_lat AND sw_lat < nw_lat AND nw_lat <= 90
        AND -180 <= sw_lng AND sw_lng < se_lng AND se_lng <= 180, false)""")


def build_city_layouts(settings: DataFrame) -> DataFrame:
    """Return the ``city``, ``topic`` and ``grid`` layout of each valid setting.

    The grid takes its latitude range from the outline's western edge and its longitude range from the southern edge.
    """
    layout = grid_layout("sw_lat", "nw_lat", "sw_lng", "se_lng", "n_rows", "n_cols")
    return settings.filter(has_valid_grid()).select(
        "city", "topic", layout.alias("grid")
    )


def build_single_city_layout(spark: SparkSession, topic: str, grid: Grid) -> DataFrame:
    """Return a single row with the schema of ``build_city_layouts``, using the topic as the city name."""
    # A plain literal would be constant-folded into the join condition, leaving no join key for a hash join.
    return spark.range(1, numPartitions=1).select(
        F.lit(topic).alias("city"),
        once(F.lit(topic)).alias("topic"),
        grid.layout().alias("grid"),
    )


def grid_points(layouts: DataFrame) -> DataFrame:
    """Generate all labelled points of each city's grid."""
    return (
        layouts.selectExpr(
            "city", "grid", "explode(sequence(0, grid.rows - 1)) AS grid_row"
        )
        .repartition("city", "grid_row")
        .selectExpr("*", "explode(sequence(0, grid.cols - 1)) AS grid_col")
        .select(
            "city",
            point_label("grid_row * bigint(grid.cols) + grid_col").alias("label"),
            "grid_row",
            "grid_col",
            F.expr(
                "if(grid_row = grid.rows - 1, grid.north, grid.south + grid_row * grid.lat_step) AS lat"
            ),
            F.expr(
                "if(grid_col = grid.cols - 1, grid.east, grid.west + grid_col * grid.lng_step) AS lng"
            ),
        )
    )


def compute_city_coverage(pings: DataFrame, settings: DataFrame) -> DataFrame:
    """Count the pings of each city's topic by whether they lie in its grid, its outline, both or neither."""
    in_grid = F.col("in_grid")
    in_outline = F.col("in_outline")
    counts = (
        pings.join(settings, "topic")
        .select(
            "city",
            F.expr(
                "lat BETWEEN sw_lat AND nw_lat AND lng BETWEEN sw_lng AND se_lng AS in_grid"
            ),
            _in_outline().alias("in_outline"),
        )
        .groupBy("city")
        .agg(
            F.count("*").alias("pings"),
            F.count_if(in_grid).alias("in_grid"),
            F.count_if(in_outline).alias("in_outline"),
            F.count_if(in_outline & ~in_grid).alias("uncovered"),
            F.count_if(~in_outline & ~in_grid).alias("outside"),
        )
    )
    return settings.select("city").join(counts, "city", "left").fillna(0)


def _in_outline() -> Column:
    """Build a point-in-polygon test using eastward ray casting (even-odd rule). Points on an edge count as inside."""
    on_edge, crossings = [], []
    for a, b in zip(_OUTLINE_CORNERS, _OUTLINE_CORNERS[1:] + _OUTLINE_CORNERS[:1]):
        cross_product = f"(({b}_lng - {a}_lng) * (lat - {a}_lat) - ({b}_lat - {a}_lat) * (lng - {a}_lng))"
        on_edge.append(
            F.expr(
                f"""{cross_product} = 0
                AND lat BETWEEN least({a}_lat, {b}_lat) AND greatest({a}_lat, {b}_lat)
                AND lng BETWEEN least({a}_lng, {b}_lng) AND greatest({a}_lng, {b}_lng)"""
            )
        )
        crossings.append(
            F.expr(
                f"int(({a}_lat > lat) != ({b}_lat > lat) AND ({cross_product} > 0) = ({b}_lat > {a}_lat))"
            )
        )
    return reduce(or_, on_edge) | (reduce(add, crossings) % 2 == 1)
