"""Regular latitude-longitude grids over a city, with two ways to snap a position to the grid.

* Its *point* is the nearest grid point by geodesic distance in whole metres, with no distance limit.
* Its *cell* is found by rounding each coordinate, and is defined only for positions within the grid.

Both are indexed in row-major order from the south-west corner. Neither requires a full scan of the points.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from streetpulse.functions.expressions import let_sql, named_struct_sql
from streetpulse.functions.geodesy import FLATTENING, LocalProjection, geodesic_sql

LABEL_PREFIX = "POINT_"
BLOCK_SIDE = 10

# Bounds on the length of one degree of latitude, or of longitude at the equator.
_SHORTEST_DEGREE_M = 110_500
_LONGEST_DEGREE_M = 111_700

# Within this many degrees of a point, the planar approximation error is well within the safety factor.
_MAX_PLANAR_DEGREES = 1
_SAFETY_FACTOR = 1.1

# Maximum difference between spherical and ellipsoidal bearings, in radians.
_BEARING_ERROR = 0.01

_FRACTIONAL_ROW_SQL = "(lat - grid.south) / grid.lat_step"
_FRACTIONAL_COL_SQL = "(lng - grid.west) / grid.lng_step"


@dataclass(frozen=True)
class Grid:
    """A grid of ``rows`` x ``cols`` evenly spaced points over a bounding box, bounds inclusive."""

    south: float
    north: float
    west: float
    east: float
    rows: int
    cols: int

    def __post_init__(self) -> None:
        if min(self.rows, self.cols) < 2:
            raise ValueError("a grid needs at least two rows and two columns")
        if not (
            -90 <= self.south < self.north <= 90
            and -180 <= self.west < self.east <= 180
        ):
            raise ValueError(
                "a grid must run from south to north and from west to east, within ±90 and ±180"
            )

    @property
    def size(self) -> int:
        return self.rows * self.cols

    @property
    def blocks(self) -> int:
        return math.ceil(self.rows / BLOCK_SIDE) * math.ceil(self.cols / BLOCK_SIDE)

    @property
    def lat_step(self) -> float:
        return (self.north - self.south) / (self.rows - 1)

    @property
    def lng_step(self) -> float:
        return (self.east - self.west) / (self.cols - 1)

    @property
    def plane(self) -> LocalProjection:
        """The local planar projection centred on the grid, in metres."""
        return LocalProjection(
            (self.south + self.north) / 2, (self.west + self.east) / 2
        )

    def layout(self) -> Column:
        """Return this grid as a constant ``grid_layout`` struct."""
        return grid_layout(
            f"{self.south}D",
            f"{self.north}D",
            f"{self.west}D",
            f"{self.east}D",
            str(self.rows),
            str(self.cols),
        )

    def cell(self, lat: str = "lat", lng: str = "lng") -> Column:
        """Return the cell index, rounding row and column half up, or null if over half a step outside the grid."""
        row = f"(({lat} - {self.south}D) / {self.lat_step}D + 0.5D)"
        col = f"(({lng} - {self.west}D) / {self.lng_step}D + 0.5D)"
        return F.expr(
            f"""
            CASE WHEN {row} >= 0 AND {row} <= {self.rows} AND {col} >= 0 AND {col} <= {self.cols}
            THEN least(int({row}), {self.rows - 1}) * {self.cols} + least(int({col}), {self.cols - 1}) END"""
        )

    def row(self, cell: str) -> Column:
        return F.expr(f"int({cell} div {self.cols})")

    def col(self, cell: str) -> Column:
        return F.expr(f"int({cell} % {self.cols})")

    def centre(self, cell: str) -> tuple[str, str]:
        """Return SQL expressions for the latitude and longitude of a cell's grid point."""
        return (
            f"({self.south}D + {cell} div {self.cols} * {self.lat_step}D)",
            f"({self.west}D + {cell} % {self.cols} * {self.lng_step}D)",
        )

    def square(self, cell: str, side: int, offset: int = 0) -> Column:
        """Return the row-major index of the tile of ``side`` x ``side`` cells that contains ``cell``.

        The first tile starts ``offset`` cells south and west of the grid origin.
        """
        row = f"({cell} div {self.cols} + {offset})"
        col = f"({cell} % {self.cols} + {offset})"
        return F.expr(
            f"int({row} div {side} * {math.ceil((self.cols + offset) / side)} + {col} div {side})"
        )

    def block(self, cell: str = "cell") -> Column:
        """Return the index of the 10 x 10 block that contains ``cell``."""
        return self.square(cell, BLOCK_SIDE)


# 10,000-point grid covering the default city.
DEFAULT_GRID = Grid(
    south=35.68602496156509,
    north=35.75822235875991,
    west=51.24860651228167,
    east=51.479952120431854,
    rows=100,
    cols=100,
)


def point_label(point: str) -> Column:
    """Format a point index as 'POINT_<index>'."""
    return F.expr(f"concat('{LABEL_PREFIX}', {point})")


def grid_layout(
    south: str, north: str, west: str, east: str, rows: str, cols: str
) -> Column:
    """Build the grid parameter struct for ``nearest_point`` from SQL expressions, so the grid can vary per row."""
    lat_step = f"(({north} - {south}) / ({rows} - 1))"
    lng_step = f"(({east} - {west}) / ({cols} - 1))"
    max_abs_lat = (
        f"least(greatest(abs({south}), abs({north})) + {_MAX_PLANAR_DEGREES}, 90)"
    )
    return F.expr(
        named_struct_sql(
            south=south,
            north=north,
            west=west,
            east=east,
            rows=rows,
            cols=cols,
            lat_step=lat_step,
            lng_step=lng_step,
            min_height_m=f"{lat_step} * {_SHORTEST_DEGREE_M}",
            min_width_m=f"{lng_step} * {_SHORTEST_DEGREE_M} * cos(radians({max_abs_lat}))",
        )
    )


def nearest_point() -> Column:
    """Return the index of the nearest grid point by distance in whole metres, breaking ties by lowest index.

    Requires the columns ``lat``, ``lng`` and ``grid`` (a ``grid_layout``). Rounding resolves nearly all positions.
    Distances are computed only within about a metre of a boundary between two points, or far beyond a grid edge.
    """
    row = f"least(greatest(rint({_FRACTIONAL_ROW_SQL}), 0D), grid.rows - 1D)"
    col = f"least(greatest(rint({_FRACTIONAL_COL_SQL}), 0D), grid.cols - 1D)"
    use_fast_path = f"{_rounded_is_nearest_sql(row, col)} OR {_corner_is_nearest_sql()}"
    return F.expr(
        f"if({use_fast_path}, bigint({row} * grid.cols + {col}), {_search_nearest_point_sql()})"
    )


def distance_to_point(point: str = "point") -> Column:
    """Return the geodesic distance in metres from ``lat`` and ``lng`` to the ``grid`` point with the given index."""
    return F.expr(geodesic_sql("lat", "lng", *_position_sql(point)))


def _position_sql(point: str) -> tuple[str, str]:
    return (
        f"(grid.south + {point} div grid.cols * grid.lat_step)",
        f"(grid.west + {point} % grid.cols * grid.lng_step)",
    )


def _rounded_is_nearest_sql(row: str, col: str) -> str:
    """Build a SQL predicate that is true if the point at ``row`` and ``col`` is guaranteed to be the nearest.

    A neighbour to the south or west wins ties, so it must be at least a metre farther. For a point at distance d, this
    holds when the squared distances differ by at least 2d + 1. With grid spacing s and the position t steps beyond the
    point, they differ by s^2 * (1 + 2t). The row checks also account for the curvature of the parallels.
    """
    row_offset = f"({_FRACTIONAL_ROW_SQL} - {row})"
    col_offset = f"({_FRACTIONAL_COL_SQL} - {col})"
    distance_deg = f"sqrt(pow({row_offset} * grid.lat_step, 2D) + pow({col_offset} * grid.lng_step, 2D))"
    min_margin = f"{_SAFETY_FACTOR}D * ({distance_deg} * {_LONGEST_DEGREE_M}D + 0.5D)"
    curvature = f"radians(pow({col_offset} * grid.lng_step, 2D)) / grid.lat_step"
    return f"""{distance_deg} < {_MAX_PLANAR_DEGREES}D
        AND ({row} = grid.rows - 1D OR {row_offset} + {curvature} < 0.5D)
        AND ({row} = 0D OR pow(grid.min_height_m, 2D) * (0.5D + {row_offset} - {curvature}) > {min_margin})
        AND ({col} = 0D OR pow(grid.min_width_m, 2D) * (0.5D + {col_offset}) > {min_margin})"""


def _corner_is_nearest_sql() -> str:
    """Build a SQL predicate for positions far beyond a corner, such as the (0, 0) often sent without a GPS fix.

    The bearing from the corner must point far enough away from the grid that every lower-indexed point is at least
    a metre farther.
    """

    def north_component(corner_lat: str) -> str:
        return f"""(cos(radians({corner_lat})) * sin(radians(lat)) - sin(radians({corner_lat})) * cos(radians(lat))
            * cos(radians(greatest(grid.west - lng, lng - grid.east))))"""

    east_component = "cos(radians(lat)) * sin(radians(lng - grid.east))"
    return f"""greatest(abs(lng - grid.west), abs(lng - grid.east)) < 90D
        AND (lng <= grid.west OR {east_component} * grid.min_width_m > {_SAFETY_FACTOR}D)
        AND (lat < grid.south AND {north_component("grid.south")} < -{_BEARING_ERROR}D
            OR lat > grid.north AND ({north_component("grid.north")} - {_BEARING_ERROR}D) * grid.min_height_m > {_SAFETY_FACTOR}D)"""


def _search_nearest_point_sql() -> str:
    """Build SQL to scan south along the nearest column, then west along the best row, until whole-metre distance rises.

    Within a row, distance grows with the longitude difference, so the same column is nearest in every row. Along that
    column, distance has a single minimum at latitude atan(tan(lat) / cos(longitude difference)), where the scan starts.
    Beyond 90 degrees of longitude it has a single maximum instead, so the first row is also checked; at about 90
    degrees, every row is checked. The first column is always checked because longitude wraparound can produce a tie.
    """
    col = f"""CASE
        WHEN lng >= grid.west AND lng <= grid.east THEN int(rint({_FRACTIONAL_COL_SQL}))
        WHEN pmod(grid.west - lng, 360D) <= pmod(lng - grid.east, 360D) THEN 0
        ELSE grid.cols - 1 END"""
    lng_diff = (
        f"radians(180D - abs(180D - abs(grid.west + {col} * grid.lng_step - lng)))"
    )
    closest_lat = "greatest(lat, degrees(atan(tan(radians(lat)) / _cos_gap)))"
    row_above = f"if(_cos_gap > 0D, greatest(ceil(({closest_lat} - grid.south) / grid.lat_step), 0L), NULL)"
    sentinel_point = f"(least({row_above}, grid.rows - 1L) + 1L) * grid.cols + {col}"

    south_candidates = (
        "sequence(_from.point - grid.cols, _from.point % grid.cols, -grid.cols)"
    )
    west_candidates = "sequence(_from.point, _from.point - _from.point % grid.cols, -1)"
    is_far_row = (
        f"_cos_gap <= 0D AND (_to < grid.cols OR _cos_gap > -{_BEARING_ERROR}D)"
    )
    should_check = f"if(_south, _best.point = _to + grid.cols OR {is_far_row}, _best.point = _to + 1 OR _to % grid.cols = 0)"
    lat, lng = _position_sql("_to")
    distance = let_sql(
        {"_at": named_struct_sql(lat=lat, lng=lng)},
        geodesic_sql("lat", "lng", "_at.lat", "_at.lng"),
    )
    search = f"""aggregate(
        array(true, false), {named_struct_sql(metres=f"{2**62}L", point=sentinel_point)},
        (_from, _south) -> aggregate(
            if(_south, {south_candidates}, {west_candidates}), _from,
            (_best, _to) -> if({should_check}, least(_best, {named_struct_sql(metres=f"floor({distance})", point="_to")}), _best))
    ).point"""
    return let_sql({"_cos_gap": f"cos({lng_diff} / {1 - FLATTENING}D)"}, search)
