"""Distances on the WGS-84 ellipsoid as Spark SQL expressions.

Arguments are column names or SQL expressions in degrees; results are in metres.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from streetpulse.functions.expressions import let_sql, named_struct_sql

# WGS-84 ellipsoid parameters.
EQUATOR_RADIUS = 6378137.0
FLATTENING = 1 / 298.257223563
POLAR_RADIUS = EQUATOR_RADIUS * (1 - FLATTENING)
ECCENTRICITY2 = FLATTENING * (2 - FLATTENING)
SECOND_ECCENTRICITY2 = ECCENTRICITY2 / (1 - ECCENTRICITY2)

# Up to this distance, the closed-form approximation matches the iterative solution to within 0.2 mm.
SHORT_RANGE_M = 20_000

# Vincenty's method converges in three or four iterations, except near the antipode, where we fall back to bisection.
FIXED_POINT_STEPS = 6
MAX_STEPS = 56
LONGITUDE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LocalProjection:
    """A planar projection in metres east (x) and north (y) of an origin, accurate to 0.1% across a city."""

    lat: float
    lng: float

    @property
    def metres_per_lat(self) -> float:
        return math.radians(EQUATOR_RADIUS) * (1 - ECCENTRICITY2) / self._squeeze**1.5

    @property
    def metres_per_lng(self) -> float:
        return (
            math.radians(EQUATOR_RADIUS)
            * math.cos(math.radians(self.lat))
            / self._squeeze**0.5
        )

    @property
    def _squeeze(self) -> float:
        return 1 - ECCENTRICITY2 * math.sin(math.radians(self.lat)) ** 2

    def x(self, lng: str = "lng") -> Column:
        return F.expr(f"({lng} - {self.lng}D) * {self.metres_per_lng}D")

    def y(self, lat: str = "lat") -> Column:
        return F.expr(f"({lat} - {self.lat}D) * {self.metres_per_lat}D")

    def lat_at(self, y: str) -> Column:
        return F.expr(f"{self.lat}D + {y} / {self.metres_per_lat}D")

    def lng_at(self, x: str) -> Column:
        return F.expr(f"{self.lng}D + {x} / {self.metres_per_lng}D")


def is_valid_coordinate(lat: str = "lat", lng: str = "lng") -> Column:
    """Check that latitude is in [-90, 90] and longitude is in [-180, 180]. Null and NaN yield false."""
    return F.expr(f"coalesce(abs({lat}) <= 90 AND abs({lng}) <= 180, false)")


def short_range_m(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Approximate the geodesic distance between nearby positions, within a micrometre at 3 km and 0.2 mm at 20 km.

    The error stays within a few percent at any range, so any pair can be checked against a short distance threshold.
    """
    return F.expr(_haversine_sql(lat1, lng1, lat2, lng2))


def geodesic_m(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Compute the geodesic distance between any two positions, including antipodes, with sub-millimetre accuracy."""
    return F.expr(geodesic_sql(lat1, lng1, lat2, lng2))


def geodesic_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Return ``geodesic_m`` as a SQL string for use in larger expressions."""
    haversine = _haversine_sql(lat1, lng1, lat2, lng2)
    return f"if({haversine} > {SHORT_RANGE_M}, {_vincenty_sql(lat1, lng1, lat2, lng2)}, {haversine})"


def to_ecef(lat: str = "lat", lng: str = "lng") -> dict[str, Column]:
    """Convert to ECEF ``x``, ``y`` and ``z`` in metres, which are continuous across the poles and the antimeridian."""
    radius = (
        f"{EQUATOR_RADIUS}D / sqrt(1 - {ECCENTRICITY2}D * pow(sin(radians({lat})), 2))"
    )
    return {
        "x": F.expr(f"{radius} * cos(radians({lat})) * cos(radians({lng}))"),
        "y": F.expr(f"{radius} * cos(radians({lat})) * sin(radians({lng}))"),
        "z": F.expr(f"{radius} * {1 - ECCENTRICITY2}D * sin(radians({lat}))"),
    }


def _haversine_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Build SQL for the haversine formula using the ellipsoid's two radii of curvature at the mean latitude."""
    curvature_term = (
        f"(1D - {ECCENTRICITY2}D * pow(sin(radians({lat1} + {lat2}) * 0.5D), 2D))"
    )
    lat_term = f"pow(sin(radians({lat2} - {lat1}) * {(1 - ECCENTRICITY2) / 2}D / {curvature_term}), 2D)"
    lng_term = f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) * 0.5D), 2D)"
    return f"({2 * EQUATOR_RADIUS}D / sqrt({curvature_term}) * asin(sqrt(least({lat_term} + {lng_term}, 1D))))"


def _vincenty_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Build SQL for Vincenty's inverse method (1975), solving for the longitude difference on the auxiliary sphere."""
    endpoints = named_struct_sql(
        u1=f"atan({1 - FLATTENING}D * tan(radians({lat1})))",
        u2=f"atan({1 - FLATTENING}D * tan(radians({lat2})))",
        gap=f"radians(180D - abs(180D - abs({lng2} - {lng1})))",
    )
    initial_state = named_struct_sql(
        low="_ends.gap", high="pi()", omega="_ends.gap", miss="1D", metres="0D"
    )
    distance = f"""aggregate(
        sequence(1, {MAX_STEPS}), {initial_state},
        (_try, _step) -> if(abs(_try.miss) < {LONGITUDE_TOLERANCE}D, _try, {_vincenty_step_sql()})
    ).metres"""
    return let_sql({"_ends": endpoints}, distance)


def _vincenty_step_sql() -> str:
    """Build SQL for one iteration: compute the longitude residual for ``_try.omega`` and update the estimate.

    By Clairaut's relation, a small residual changes the distance by radius * sin(azimuth) * residual, which is
    added as a correction.
    """
    arc = named_struct_sql(
        sine="""hypot(
            cos(_ends.u2) * sin(_try.omega),
            greatest(1e-12D, abs(cos(_ends.u1) * sin(_ends.u2) - sin(_ends.u1) * cos(_ends.u2) * cos(_try.omega))))""",
        cosine="sin(_ends.u1) * sin(_ends.u2) + cos(_ends.u1) * cos(_ends.u2) * cos(_try.omega)",
    )
    cos2_azimuth = "(1D - _sin_azimuth * _sin_azimuth)"
    terms = named_struct_sql(
        sigma="atan2(_arc.sine, _arc.cosine)",
        mid=f"_arc.cosine - 2D * sin(_ends.u1) * sin(_ends.u2) / greatest({cos2_azimuth}, 1e-15D)",
        c=f"{FLATTENING / 16}D * {cos2_azimuth} * ({4 + 4 * FLATTENING}D - {3 * FLATTENING}D * {cos2_azimuth})",
        k=f"1D - 2D / (sqrt(1D + {SECOND_ECCENTRICITY2}D * {cos2_azimuth}) + 1D)",
    )
    harmonic_term = "_arc.cosine * (2D * _t.mid * _t.mid - 1D)"
    geodesic = named_struct_sql(
        miss=f"""_ends.gap - _try.omega + (1D - _t.c) * {FLATTENING}D * _sin_azimuth
            * (_t.sigma + _t.c * _arc.sine * (_t.mid + _t.c * {harmonic_term}))""",
        metres=f"""{POLAR_RADIUS}D * (1D + _t.k * _t.k / 4D) / (1D - _t.k)
            * (_t.sigma - _t.k * (1D - 0.375D * _t.k * _t.k) * _arc.sine * (_t.mid + _t.k / 4D * ({harmonic_term}
                - _t.k / 6D * _t.mid * (4D * _arc.sine * _arc.sine - 3D) * (4D * _t.mid * _t.mid - 3D))))""",
    )
    next_state = named_struct_sql(
        low="if(_line.miss > 0D, _try.omega, _try.low)",
        high="if(_line.miss > 0D, _try.high, _try.omega)",
        omega=f"""if(
            _step <= {FIXED_POINT_STEPS} AND abs(_line.miss) < _try.high - _try.low,
            _try.omega + _line.miss,
            (_try.omega + if(_line.miss > 0D, _try.high, _try.low)) / 2D)""",
        miss="_line.miss",
        metres=f"_line.metres + {EQUATOR_RADIUS}D * _sin_azimuth * _line.miss",
    )
    sin_azimuth = (
        "least(1D, cos(_ends.u1) * cos(_ends.u2) * sin(_try.omega) / _arc.sine)"
    )
    return let_sql(
        {"_arc": arc, "_sin_azimuth": sin_azimuth, "_t": terms, "_line": geodesic},
        next_state,
    )
