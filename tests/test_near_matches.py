"""Misspelt names and nearest places against comparisons of all pairs."""

import random

import pytest

from cirrus.operators.lookups import nearest_places
from cirrus.operators.names import match_misspelt_places, near_names
from cirrus.plans import runs
from cirrus.sources.tables import Snapshot
from tests.test_lookups import haversine, places


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for k, y in enumerate(b, 1):
            last, row[k] = row[k], min(row[k] + 1, row[k - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2])
def test_near_names_equal_all_pairs(spark, most):
    # Made-up names over few letters, so that many are near each other; some are very short.
    pick = random.Random(most)
    words = lambda: {"".join(pick.choices("abé", k=pick.randint(0, 9))) for _ in range(150)}
    asked, known = words(), words()
    found = near_names(spark.createDataFrame([(w,) for w in asked], "asked string"),
                       spark.createDataFrame([(w,) for w in known], "known string"), most)
    expected = {(a, b, d) for a in asked for b in known if (d := edits(a, b)) <= most}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_misspelt_places(spark):
    names = spark.createDataFrame([
        (1, "\t STOWMERE ", None), (2, "Stowmare", "FR"), (3, "Stowmare", "IE"), (4, "Öst", None), (5, "nowhere at all", None),
        (6, "", None)], "request_id long, city string, country string")
    known = spark.createDataFrame([
        (9, "Stowmere", "GB"), (4, "Stowmere", "GB"), (5, "Stowmére", "FR"), (7, "Ost", "SE"), (8, "Oslo", "NO")],
        "id long, city_name string, country_code string")
    got = {r.request_id: tuple(r[3:]) for r in match_misspelt_places(names, known).collect()}
    assert got == {
        1: (4, "Stowmere", "GB", 0), 2: (5, "Stowmére", "FR", 1),
        3: (None,) * 4, 4: (7, "Ost", "SE", 1), 5: (None,) * 4, 6: (None,) * 4}


def test_misspelt_places_of_the_tables(spark, sf001):
    snap = Snapshot(spark, sf001)
    known = [(r.city_name.strip().lower(), r.country_code, r.id) for r in snap.locations.collect()]
    for row in runs.match_misspelt_places(spark, sf001).collect():
        near = [(d, c, i) for n, c, i in known
                if row.country in (None, c) and (d := edits(row.city.strip().lower(), n)) <= 2]
        assert (row.edits, row.country_code, row.id) == min(near, default=(None,) * 3)


@pytest.mark.parametrize("n, k", [(400, 3), (2, 3), (60, 1)])
def test_nearest_places_equal_all_pairs(spark, n, k):
    rng = random.Random(n)
    # Half of the places lie close together, and several share a position.
    known = places(rng, n // 2 or 1)
    known += [(1000 + i, 47 + rng.random() / 50, 8 + i % 7 / 100) for i in range(n - len(known))]
    points = [(i, lat, lon) for i, lat, lon in places(random.Random(5), 40)] + [(90, 47.0, 8.0), (91, None, 3.0), (92, 90.0, 0.0)]
    rows = nearest_places(
        spark.createDataFrame(points, "point_id long, lat double, lon double"),
        spark.createDataFrame([(i, f"P{i}", "XX", lat, lon) for i, lat, lon in known],
                              "id long, city_name string, country_code string, latitude double, longitude double"), k).collect()
    got = {(r.point_id, r["rank"]): r.id for r in rows}
    expected = {(91, None): None}
    for point, lat, lon in points:
        if lat is not None:
            order = sorted((round(haversine(lat, lon, a, b), 6), i) for i, a, b in known)[:k]
            expected |= {(point, rank): i for rank, (_, i) in enumerate(order, 1)}
    assert got == expected
