"""Geodesic distances on the WGS-84 ellipsoid.

The inverse problem is solved with Vincenty's iterative method (T. Vincenty, "Direct and inverse
solutions of geodesics on the ellipsoid", 1975). Spark could run such a loop only in interpreted
higher-order functions, so it is vectorized with NumPy in an Arrow UDF instead.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# WGS-84 ellipsoid parameters.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
POLAR_RADIUS_KM = EQUATORIAL_RADIUS_KM * (1 - FLATTENING)

# Beyond this distance two points are nearly antipodal and the iteration may not converge.
ANTIPODAL_KM = 19_900
MAX_ITERATIONS = 200
RELATIVE_TOLERANCE = 1e-13


class Point(NamedTuple):
    """A latitude and longitude in degrees, given as columns or column names."""

    latitude: Column | str
    longitude: Column | str


def nearest_distance_km(origin: Point, sites: Sequence[Point]) -> Column:
    """Return the minimum distance from ``origin`` to any of ``sites``.

    Sites with null, out-of-range or nearly antipodal coordinates are skipped. The result is null if
    no valid site remains or the origin is invalid.
    """

    def nearest(*coordinates: pa.Array) -> pa.Array:
        latitude, longitude, *site_coords = (
            c.to_numpy(zero_copy_only=False).astype(float) for c in coordinates
        )
        distances = [
            geodesic_km(latitude, longitude, *site)
            for site in zip(site_coords[::2], site_coords[1::2])
        ]
        return pa.array(np.fmin.reduce(distances), from_pandas=True)

    return arrow_udf(nearest, "double")(
        *(value for point in (origin, *sites) for value in point)
    )


def geodesic_km(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    """Return the geodesic distance for each pair of points, or NaN for invalid or nearly antipodal pairs."""
    distances = np.full(len(lat1), np.nan)
    max_abs_lat = np.maximum(abs(lat1), abs(lat2))
    active_idx = np.flatnonzero(
        (max_abs_lat <= 90) & (np.maximum(abs(lon1), abs(lon2)) <= 180)
    )
    reduced_lat = np.arctan(
        (1 - FLATTENING) * np.tan(np.radians([lat1[active_idx], lat2[active_idx]]))
    )
    sin_cos = np.concatenate([np.sin(reduced_lat), np.cos(reduced_lat)])
    delta_lon_deg = np.where(
        max_abs_lat[active_idx] == 90, 0, lon2[active_idx] - lon1[active_idx]
    )
    delta_lon = np.radians(delta_lon_deg - 360 * np.round(delta_lon_deg / 360))
    estimate = delta_lon
    for _ in range(MAX_ITERATIONS):
        if not active_idx.size:
            break
        arc = _Arc(*sin_cos, estimate)
        updated = delta_lon + arc.longitude_excess()
        converged = abs(updated - estimate) <= RELATIVE_TOLERANCE * abs(updated)
        if converged.any():
            distances[active_idx[converged]] = arc.length_km()[converged]
        active_idx, sin_cos, delta_lon, estimate = (
            a[..., ~converged] for a in (active_idx, sin_cos, delta_lon, updated)
        )
    return np.where(distances <= ANTIPODAL_KM, distances, np.nan)


class _Arc:
    """Great-circle arcs on the auxiliary sphere, given two reduced latitudes and their longitude difference."""

    def __init__(self, sin1, sin2, cos1, cos2, delta_lon) -> None:
        sin_delta_lon = np.sin(delta_lon)
        cos_delta_lon = np.cos(delta_lon)
        self.sin = np.hypot(
            cos2 * sin_delta_lon, cos1 * sin2 - sin1 * cos2 * cos_delta_lon
        )
        self.cos = sin1 * sin2 + cos1 * cos2 * cos_delta_lon
        self.angle = np.arctan2(self.sin, self.cos)
        self.sin_azimuth = _safe_divide(cos1 * cos2 * sin_delta_lon, self.sin)
        self.cos2_azimuth = 1 - self.sin_azimuth**2
        self.cos_midpoint = self.cos - _safe_divide(2 * sin1 * sin2, self.cos2_azimuth)

    def longitude_excess(self) -> np.ndarray:
        """Return the arc's longitude difference on the auxiliary sphere minus that on the ellipsoid."""
        c = (
            FLATTENING
            / 16
            * self.cos2_azimuth
            * (4 + FLATTENING * (4 - 3 * self.cos2_azimuth))
        )
        correction = self.cos_midpoint + c * self.cos * (2 * self.cos_midpoint**2 - 1)
        return (
            (1 - c)
            * FLATTENING
            * self.sin_azimuth
            * (self.angle + c * self.sin * correction)
        )

    def length_km(self) -> np.ndarray:
        """Return the length of the corresponding geodesic on the ellipsoid."""
        u2 = self.cos2_azimuth * ((EQUATORIAL_RADIUS_KM / POLAR_RADIUS_KM) ** 2 - 1)
        a = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
        b = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
        cos_mid = self.cos_midpoint
        correction = self.cos * (2 * cos_mid**2 - 1) - b / 6 * cos_mid * (
            4 * self.sin**2 - 3
        ) * (4 * cos_mid**2 - 3)
        return (
            POLAR_RADIUS_KM
            * a
            * (self.angle - b * self.sin * (cos_mid + b / 4 * correction))
        )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 for a zero denominator (coincident points and equatorial lines)."""
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator != 0
    )
