"""Distance metrics, each with an exact distance and a lower bound for pruning tiles."""

import math

import numpy as np

EARTH_RADIUS_M = 6_371_000.0


def _distance_to_range(value, low, high) -> np.ndarray:
    return np.maximum(np.maximum(low - value, value - high), 0.0)


class EuclideanMetric:
    """Euclidean distance in degrees, treating latitude and longitude as planar coordinates."""

    def between(self, lat, lon, other_lat, other_lon) -> np.ndarray:
        dlat, dlon = other_lat - lat, other_lon - lon
        return np.sqrt(dlat * dlat + dlon * dlon)

    def to_box(self, lat, lon, south, north, west, east) -> np.ndarray:
        """Return a lower bound on the distance from ``lat``, ``lon`` to any point in the bounding box."""
        dlat = _distance_to_range(lat, south, north)
        dlon = _distance_to_range(lon, west, east)
        return np.sqrt(dlat * dlat + dlon * dlon)

    def latitude_span(self, distance: float) -> float:
        """Return the maximum latitude difference in degrees within ``distance``, allowing for rounding error."""
        return distance + 1e-12


class GreatCircleMetric(EuclideanMetric):
    """Great-circle (haversine) distance in metres on a spherical Earth."""

    def between(self, lat, lon, other_lat, other_lon) -> np.ndarray:
        sin_half_dlat = np.sin(np.radians(other_lat - lat) / 2)
        sin_half_dlon = np.sin(np.radians(other_lon - lon) / 2)
        haversine = (
            sin_half_dlat * sin_half_dlat
            + np.cos(np.radians(lat))
            * np.cos(np.radians(other_lat))
            * sin_half_dlon
            * sin_half_dlon
        )
        return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(haversine, 1.0)))

    def to_box(self, lat, lon, south, north, west, east) -> np.ndarray:
        wrapped_dlon = 360 - np.maximum(east - lon, lon - west)
        sin_half_dlat = np.sin(np.radians(_distance_to_range(lat, south, north)) / 2)
        sin_half_dlon = np.sin(
            np.radians(np.minimum(_distance_to_range(lon, west, east), wrapped_dlon))
            / 2
        )
        min_cos_lat = np.cos(np.radians(np.maximum(np.abs(south), np.abs(north))))
        haversine = (
            sin_half_dlat * sin_half_dlat
            + np.cos(np.radians(lat)) * min_cos_lat * sin_half_dlon * sin_half_dlon
        )
        return (
            2
            * EARTH_RADIUS_M
            * np.arcsin(np.sqrt(np.minimum(haversine, 1.0) * (1 - 1e-9)))
        )

    def latitude_span(self, distance: float) -> float:
        return math.degrees(distance / EARTH_RADIUS_M) + 1e-6


EUCLIDEAN_DEGREES = EuclideanMetric()
GREAT_CIRCLE_METRES = GreatCircleMetric()
