"""Exact, vectorised nearest-neighbour search on the ellipsoid, for use within a single task."""

import numpy as np

from streetpulse.functions.geodesy import (
    EQUATOR_RADIUS,
    FIXED_POINT_STEPS,
    FLATTENING,
    LONGITUDE_TOLERANCE,
    MAX_STEPS,
    POLAR_RADIUS,
    SECOND_ECCENTRICITY2,
    SHORT_RANGE_M,
)

# Allows for numerical error in computed distances when pruning by the triangle inequality.
TOLERANCE_M = 0.005


def to_ecef(lat: np.ndarray, lng: np.ndarray) -> np.ndarray:
    """Convert to Earth-centred, Earth-fixed (ECEF) coordinates in metres, one column per position."""
    reduced_lat = np.arctan((1 - FLATTENING) * np.tan(np.radians(lat)))
    lng = np.radians(lng)
    parallel_radius = EQUATOR_RADIUS * np.cos(reduced_lat)
    return np.stack(
        [
            parallel_radius * np.cos(lng),
            parallel_radius * np.sin(lng),
            POLAR_RADIUS * np.sin(reduced_lat),
        ]
    )


def geodesic(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the geodesic distances in metres between positions from ``to_ecef``.

    Uses a curvature-corrected chord length at short range and Vincenty's method otherwise.
    """
    delta = a - b
    chord_squared = np.einsum("ij,ij->j", delta, delta)
    distances = np.sqrt(chord_squared) * (
        1 + chord_squared / (24 * EQUATOR_RADIUS * POLAR_RADIUS)
    )
    long_range_idx = np.flatnonzero(distances > SHORT_RANGE_M)
    if long_range_idx.size:
        distances[long_range_idx] = _vincenty_distance(
            a[:, long_range_idx], b[:, long_range_idx]
        )
    return distances


class BallTree:
    """A balanced binary ball tree. Each node is a bounding ball centred on one of the items it contains.

    An item may represent a group of places up to ``extent`` metres away from it.
    """

    def __init__(
        self,
        ids: np.ndarray,
        lat: np.ndarray,
        lng: np.ndarray,
        extent: np.ndarray | float = 0.0,
    ) -> None:
        count = len(ids)
        points = to_ecef(lat, lng)
        extent = np.broadcast_to(extent, count)
        self.levels = []
        for level in reversed(range((count - 1).bit_length() + 1)):
            offsets = np.arange(0, count, 1 << level)
            node = np.arange(count) >> level
            low = np.minimum.reduceat(points, offsets, axis=1)
            high = np.maximum.reduceat(points, offsets, axis=1)
            midpoint_distances = np.linalg.norm(
                points - ((low + high) / 2)[:, node], axis=0
            )
            is_central = (
                midpoint_distances
                == np.minimum.reduceat(midpoint_distances, offsets)[node]
            )
            centre = points[
                :, np.maximum.reduceat(np.arange(count) * is_central, offsets)
            ]
            radius = np.maximum.reduceat(
                geodesic(points, centre[:, node]) + extent, offsets
            )
            self.levels.append((np.ascontiguousarray(centre), radius + TOLERANCE_M))
            order = np.lexsort(
                (points[(high - low).argmax(axis=0)[node], np.arange(count)], node)
            )
            points = points[:, order]
            extent = extent[order]
            ids = ids[order]
        self.ids = ids

    def contenders(
        self, lat: np.ndarray, lng: np.ndarray, tie_m: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the candidate items whose distance may be within ``tie_m`` of the minimum for each query position.

        Returns parallel arrays of query indices, item ids and distances in metres.
        """
        points = to_ecef(lat, lng)
        upper_bound = np.full(len(lat), np.inf)
        query_idx = np.arange(len(lat))
        node = np.zeros(len(lat), np.int64)
        for depth, (centre, radius) in enumerate(self.levels):
            if depth:
                query_idx = np.repeat(query_idx, 2)
                node = (2 * node[:, None] + [0, 1]).ravel()
            if len(radius) % 2:
                query_idx = query_idx[node < len(radius)]
                node = node[node < len(radius)]
            distances = geodesic(
                points.take(query_idx, axis=1), centre.take(node, axis=1)
            )
            np.minimum.at(upper_bound, query_idx, distances + tie_m)
            candidate_idx = np.flatnonzero(
                distances - radius[node] <= upper_bound[query_idx]
            )
            query_idx = query_idx[candidate_idx]
            node = node[candidate_idx]
        return query_idx, self.ids[node], distances[candidate_idx]

    def nearest(
        self, lat: np.ndarray, lng: np.ndarray, tie_m: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the id of each position's nearest item and its distance in metres.

        Distances are compared in whole multiples of ``tie_m``, with ties broken by the lowest id.
        """
        unique_positions, inverse_idx = np.unique(lat + 1j * lng, return_inverse=True)
        query_idx, ids, distances = self.contenders(
            unique_positions.real, unique_positions.imag, tie_m
        )
        order = np.lexsort((ids, np.floor(distances / tie_m), query_idx))
        nearest_idx = order[
            np.searchsorted(query_idx, np.arange(len(unique_positions)))
        ][inverse_idx]
        return ids[nearest_idx], distances[nearest_idx]


def _vincenty_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute Vincenty distances with a NumPy version of the solver in ``functions.geodesy``."""
    sin_a = a[2] / POLAR_RADIUS
    sin_b = b[2] / POLAR_RADIUS
    cos_a = np.hypot(a[0], a[1]) / EQUATOR_RADIUS
    cos_b = np.hypot(b[0], b[1]) / EQUATOR_RADIUS
    omega = low = delta_lng = np.abs(
        np.arctan2(a[0] * b[1] - a[1] * b[0], a[0] * b[0] + a[1] * b[1])
    )
    high = np.full(len(delta_lng), np.pi)
    for step in range(MAX_STEPS):
        north = np.maximum(np.abs(cos_a * sin_b - sin_a * cos_b * np.cos(omega)), 1e-12)
        sin_sigma = np.hypot(cos_b * np.sin(omega), north)
        cos_sigma = sin_a * sin_b + cos_a * cos_b * np.cos(omega)
        sigma = np.arctan2(sin_sigma, cos_sigma)
        sin_azimuth = np.minimum(1, cos_a * cos_b * np.sin(omega) / sin_sigma)
        cos2_azimuth = 1 - sin_azimuth**2
        cos_2sigma_m = cos_sigma - 2 * sin_a * sin_b / np.maximum(cos2_azimuth, 1e-15)
        cos_term = cos_sigma * (2 * cos_2sigma_m**2 - 1)
        c = FLATTENING / 16 * cos2_azimuth * (4 + FLATTENING * (4 - 3 * cos2_azimuth))
        residual = (
            delta_lng
            - omega
            + (1 - c)
            * FLATTENING
            * sin_azimuth
            * (sigma + c * sin_sigma * (cos_2sigma_m + c * cos_term))
        )
        converged = np.abs(residual) < LONGITUDE_TOLERANCE
        if converged.all():
            break
        use_fixed_point = (step < FIXED_POINT_STEPS) & (np.abs(residual) < high - low)
        low = np.where(residual > 0, omega, low)
        high = np.where(residual > 0, high, omega)
        omega = np.where(
            converged,
            omega,
            np.where(use_fixed_point, omega + residual, (low + high) / 2),
        )
    k = 1 - 2 / (np.sqrt(1 + SECOND_ECCENTRICITY2 * cos2_azimuth) + 1)
    series = cos_2sigma_m + k / 4 * (
        cos_term
        - k / 6 * cos_2sigma_m * (4 * sin_sigma**2 - 3) * (4 * cos_2sigma_m**2 - 3)
    )
    arc_length = (
        POLAR_RADIUS
        * (1 + k**2 / 4)
        / (1 - k)
        * (sigma - k * (1 - 0.375 * k**2) * sin_sigma * series)
    )
    return arc_length + EQUATOR_RADIUS * sin_azimuth * residual
