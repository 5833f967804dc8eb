"""Tests for ellipsoidal distances against published values and numerical integration of the geodesic."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from aquifer.features.withdrawal import withdrawal_columns
from aquifer.functions.geodesy import Point, geodesic_km
from aquifer.plans.features import nearest_site_distance
from aquifer.schema import (
    KEY,
    LATITUDE,
    LONGITUDE,
    SITE_LATITUDE_COLUMNS,
    SITE_LONGITUDE_COLUMNS,
)
from aquifer.sources.tables import get_table_location
from tests.support import NAN, column, make_observations_df

EQUATORIAL_RADIUS_KM = 6378.137
ECCENTRICITY_SQUARED = 0.00669437999014
KM_PER_EQUATOR_DEGREE = EQUATORIAL_RADIUS_KM * np.pi / 180


def distance(*coordinates):
    return geodesic_km(*(np.array([float(value)]) for value in coordinates))[0]


def integrate_geodesics(latitude, azimuth, length, n_steps=4000):
    """Return the endpoints of geodesics starting at longitude 0, using Runge-Kutta integration."""

    def derivative(state):
        lat, _, heading = state
        w = np.sqrt(1 - ECCENTRICITY_SQUARED * np.sin(lat) ** 2)
        d_lon = np.sin(heading) * w / (EQUATORIAL_RADIUS_KM * np.cos(lat))
        d_lat = (
            np.cos(heading) * w**3 / (EQUATORIAL_RADIUS_KM * (1 - ECCENTRICITY_SQUARED))
        )
        return np.array([d_lat, d_lon, d_lon * np.sin(lat)])

    state, step = (
        np.radians([latitude, np.zeros_like(latitude), azimuth]),
        length / n_steps,
    )
    for _ in range(n_steps):
        k1 = derivative(state)
        k2 = derivative(state + step / 2 * k1)
        k3 = derivative(state + step / 2 * k2)
        state = state + step / 6 * (
            k1 + 2 * k2 + 2 * k3 + derivative(state + step * k3)
        )
    return np.degrees(state[0]), (np.degrees(state[1]) + 180) % 360 - 180


def test_known_distances():
    assert distance(0, 0, 0, 1) == pytest.approx(KM_PER_EQUATOR_DEGREE, rel=1e-10)
    assert distance(0, 179.5, 0, -179.5) == pytest.approx(
        KM_PER_EQUATOR_DEGREE, rel=1e-9
    )
    assert distance(0, 0, 90, 0) == pytest.approx(10001.965729, abs=1e-6)
    assert (
        distance(46.5, 2.5, 46.5, 2.5)
        == distance(10, -180, 10, 180)
        == distance(90, 0, 90, 77)
        == 0
    )


def test_distance_matches_numerical_integration():
    rng = np.random.default_rng(1)
    latitude = rng.uniform(-60, 60, 200)
    azimuth = rng.uniform(25, 155, 200)
    length = np.concatenate(
        [10 ** rng.uniform(-2, 4.2, 150), rng.uniform(19_700, 19_899, 50)]
    )
    actual = geodesic_km(
        latitude, np.zeros(200), *integrate_geodesics(latitude, azimuth, length)
    )
    np.testing.assert_allclose(actual, length, rtol=1e-9, atol=1e-8)


@pytest.mark.parametrize(
    "site", [(0, 180), (0.5, 179.7), (0.5, 179.5), (90.1, 0), (0, -181), (NAN, 0)]
)
def test_distance_is_nan_for_antipodal_or_invalid_coordinates(site):
    assert np.isnan(distance(0, 0, *site))


def test_min_distance_skips_invalid_sites(spark):
    def make_record(station_latitude, *sites):
        latitudes, longitudes = zip(*sites)
        site_fields = zip(
            (*SITE_LATITUDE_COLUMNS, *SITE_LONGITUDE_COLUMNS), (*latitudes, *longitudes)
        )
        return {LATITUDE: station_latitude, LONGITUDE: 0.0, **dict(site_fields)}

    df = make_observations_df(
        spark,
        make_record(0.0, (0.0, 2.0), (0.0, -1.0), (0.0, None)),
        make_record(0.0, (95.0, 0.0), (NAN, 0.0), (0.0, 180.0)),
        make_record(None, (0.0, 0.0), (0.0, 0.0), (0.0, 0.0)),
        make_record(0.0, (None, None), (3.0, 3.0), (0.0, 0.0)),
    )
    result_df = df.withColumns(withdrawal_columns(origin=Point(LATITUDE, LONGITUDE)))
    assert column(result_df, "min_distance") == [
        pytest.approx(KM_PER_EQUATOR_DEGREE),
        None,
        None,
        0.0,
    ]


def test_nearest_site_distance_matches_haversine_within_flattening_error(spark, tables):
    source_pdf = (
        pq.read_table(get_table_location(tables))
        .to_pandas()
        .set_index(KEY)
        .sort_index()
    )
    result_pdf = (
        nearest_site_distance(spark, tables)
        .toArrow()
        .to_pandas()
        .set_index(KEY)
        .sort_index()
    )
    site_lat, site_lon = (
        np.radians(source_pdf[list(names)].to_numpy().T)
        for names in (SITE_LATITUDE_COLUMNS, SITE_LONGITUDE_COLUMNS)
    )
    site_lat[abs(site_lat) > np.pi / 2] = np.nan
    origins = {
        "min_distance": (46.5, 2.5),
        "station_min_distance": (source_pdf[LATITUDE], source_pdf[LONGITUDE]),
    }
    assert list(result_pdf.index) == list(source_pdf.index)
    for name, origin in origins.items():
        lat, lon = np.radians(origin)
        haversine = (
            np.sin((site_lat - lat) / 2) ** 2
            + np.cos(lat) * np.cos(site_lat) * np.sin((site_lon - lon) / 2) ** 2
        )
        np.testing.assert_allclose(
            result_pdf[name],
            np.fmin.reduce(2 * 6371 * np.arcsin(np.sqrt(haversine))),
            rtol=0.006,
        )
