"""Nearest-place lookup against a brute-force search, including poles and the date line."""

import datetime as dt
import math
import random

import pytest

from cirrus.operators.lookups import EARTH_RADIUS_KM, geocode_cities, weather_at_points
from cirrus.schemas import WEATHER_CURRENT

UTC = dt.timezone.utc


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def places(rng, n):
    out = []
    hot = [(89.8, 10.0), (-89.9, -170.0), (0.0, 179.9), (10.0, -179.95), (60.0, 0.0)]
    for i in range(n):
        if i < len(hot):
            lat, lon = hot[i]
        else:
            lat, lon = rng.uniform(-90, 90), rng.uniform(-180, 180)
        out.append((i + 1, lat, lon))
    return out


@pytest.mark.parametrize("max_km", [50.0, 400.0])
def test_grid_join_equals_brute_force(spark, max_km):
    rng = random.Random(7)
    locs = places(rng, 300)
    t = dt.datetime(2025, 1, 1, tzinfo=UTC)
    obs_rows = [(i, f"P{i}", "XX", lat, lon, 1.0, 1.0, 1.0, 1.0, 1, 1, None, 1.0, None, 1, "Clear", "clear",
                 t, 0, t, t, t, "s", "{}") for i, lat, lon in locs]
    obs = spark.createDataFrame(obs_rows, WEATHER_CURRENT)
    pts = []
    for k in range(400):
        i, lat, lon = locs[rng.randrange(len(locs))]
        dlat, dlon = rng.uniform(-1, 1) * max_km / 111.0, rng.uniform(-3, 3) * max_km / 111.0
        plat = max(-90.0, min(90.0, lat + dlat))
        plon = ((lon + dlon + 180.0) % 360.0) - 180.0
        pts.append((k, plat, plon))
    pts += [(1000, None, 5.0), (1001, 89.99, -179.0), (1002, -89.99, 100.0), (1003, 0.0, -180.0)]
    points = spark.createDataFrame(pts, "point_id long, lat double, lon double")
    got = {r.point_id: (r.id, r.distance_km) for r in weather_at_points(points, obs, max_km).collect()}
    for pid, lat, lon in pts:
        if lat is None:
            assert got[pid] == (None, None)
            continue
        cands = [(round(haversine(lat, lon, a, b), 6), i) for i, a, b in locs]
        cands = [c for c in cands if c[0] <= max_km]
        want = min(cands) if cands else None
        assert got[pid] == ((want[1], want[0]) if want else (None, None)), pid


def test_geocode_orders_by_country_then_id_and_keeps_unmatched(spark):
    locations = spark.createDataFrame(
        [(1, "Avon", "US", 1.0, 1.0), (2, "Avon", "GB", 2.0, 2.0), (3, "Avon", "GB", 3.0, 3.0), (4, "Bath", "GB", 4.0, 4.0)],
        "id long, city_name string, country_code string, latitude double, longitude double")
    names = spark.createDataFrame(
        [(10, "Avon", None), (11, "Avon", "US"), (12, "avon", None), (13, " Bath", None)],
        "request_id long, city string, country string")
    got = {r.request_id: (r.rank, r.id) for r in geocode_cities(names, locations, 1).collect()}
    assert got == {10: (1, 2), 11: (1, 1), 12: (None, None), 13: (None, None)}
    two = [(r.request_id, r.rank, r.id) for r in geocode_cities(names, locations, 2).where("request_id = 10").collect()]
    assert sorted(two) == [(10, 1, 2), (10, 2, 3)]
