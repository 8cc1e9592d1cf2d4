"""Tracked-city request texts and the responses selected for them (rows made up for the tests)."""

import datetime as dt

from cirrus.schemas import RESPONSES
from cirrus.sources.responses import source_current, tracked_queries

T0 = dt.datetime(2025, 1, 20, tzinfo=dt.timezone.utc)


def test_tracked_queries_clean_white_space_and_merge_repeats(spark):
    tracked = spark.createDataFrame(
        [(1, " Oslo\t", "NO"), (2, "Oslo", " NO\n"), (3, " Bergen ", None), (4, "   ", "NO"),
         (5, "Tromsø", ""), (6, "oslo", "NO"), (7, "New  York", "US")],
        "entry_id long, city string, country string")
    got = {r.q: (r.city, r.country, r.entries) for r in tracked_queries(tracked).collect()}
    assert got == {
        "Oslo,NO": ("Oslo", "NO", 2), "Bergen": ("Bergen", None, 1), "Tromsø": ("Tromsø", None, 1),
        "oslo,NO": ("oslo", "NO", 1), "New  York,US": ("New  York", "US", 1),
    }


def test_source_current_keeps_each_tracked_response_once(spark):
    tracked = spark.createDataFrame([(1, "Oslo", "NO"), (2, " Oslo ", "NO")], "entry_id long, city string, country string")
    body = '{"id": 1}'
    responses = spark.createDataFrame([
        (1, "openweathermap", "weather", {"q": "Oslo,NO"}, body, None, T0),
        (2, "openweathermap", "weather", {"q": "OSLO,NO"}, body, None, T0),        # case differs
        (3, "openweathermap", "weather", {"q": "Oslo,NO"}, None, "failed (made up)", T0),
        (4, "openweathermap", "forecast", {"q": "Oslo,NO"}, body, None, T0),
        (5, "openweathermap", "weather", {"q": "Oslo,NO"}, '{"id": 1', None, T0),  # truncated, made up
    ], RESPONSES)
    assert [r.response_id for r in source_current(responses, tracked).collect()] == [1]
