"""Results kept current from changes alone: replays change nothing, and nothing is counted twice."""

import datetime as dt
import random

import pytest

from cirrus.operators.payloads import field_changes
from cirrus.operators.rollups import monthly_statistics
from cirrus.operators.versions import readings
from cirrus.plans import jobs, runs
from cirrus.plans.warehouse import Warehouse
from cirrus.schemas import RESPONSES
from cirrus.session import scratch_path
from cirrus.sources.tables import Snapshot
from tests.compare import assert_frames_close
from tests.test_hand_made import at, daily, rows


def test_loading_station_data_again_changes_nothing(spark, sf001):
    wh = runs.working_warehouse(spark, sf001, base=("climate_data",))
    responses = Snapshot(spark, sf001).responses
    jobs.load_station_changes(wh, responses)
    first = {r.change for r in wh.read("station_changes").collect()}
    assert "inserted" in first or "changed" in first
    jobs.load_station_changes(wh, responses)
    assert {r.change for r in wh.read("station_changes").collect()} == {"unchanged"}


def test_monthly_statistics_survive_replays_and_interruptions(spark, monkeypatch):
    wh = Warehouse(spark, scratch_path(spark, "test-wh"))
    day = lambda d, t, city="A": {"date": dt.date(2025, 1, d), "city_name": city, "avg_temperature": t}
    wh.load("weather_daily", daily(spark, day(1, 1.0), day(2, 5.5), day(3, None), day(1, 7.0, "B")))
    jobs.store_monthly_statistics(wh)
    statistics = lambda: {r.city_name: (r.days, r.avg_temperature, r.temperature_variance)
                          for r in monthly_statistics(wh.read("monthly_sums")).collect()}
    assert statistics() == {"A": (2, 3.25, 10.125), "B": (1, 7.0, None)}

    fresh = daily(spark, day(2, 3.0), day(3, 5.0), day(4, None, "C"))
    with monkeypatch.context() as broken:
        # The job fails after it has written the daily rows.
        broken.setattr(jobs, "changed_sums", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs._store_days(wh, fresh, ["2025-01-02", "2025-01-03", "2025-01-04"], at(5), True)
    expected = {"A": (3, 3.0, 4.0), "B": (1, 7.0, None), "C": (0, None, None)}
    for later in (6, 6, 7):
        jobs._store_days(wh, fresh, ["2025-01-02", "2025-01-03", "2025-01-04"], at(later), True)
        assert statistics() == expected


def test_trailing_summary_is_near_the_exact_one(spark, sf001):
    stored = readings(Snapshot(spark, sf001).weather_current).select("id", "dt", "temperature").collect()
    got = {r.days: r for r in runs.trailing_temperature_summary(spark, sf001).collect()}
    last = runs.AS_OF.date()
    for days in (7, 30, 90, 365):
        inside = [r for r in stored if last - dt.timedelta(days=days) <= r.dt.date() <= last]
        values = sorted(r.temperature for r in inside if r.temperature is not None)
        assert got[days].n == len(values)
        assert got[days].active_cities == pytest.approx(len({r.id for r in inside}), rel=0.05)
        for q, value in ((0.1, got[days].p10), (0.5, got[days].p50), (0.9, got[days].p90)):
            low, high = values.index(value) + 1, len(values) - values[::-1].index(value)
            assert low - 0.01 * len(values) - 1 <= q * len(values) <= high + 0.01 * len(values) + 1


def test_payload_fields_appear_vanish_and_change_type(spark):
    bodies = {1: '{"a": 1, "b": [{"c": null}], "A": true}', 3: '{"a": 1.0, "b": [], "A": false}', 4: '{"a": 2e1, "b": [1, "x"]}'}
    landed = [{"response_id": d, "provider": "p", "endpoint": "e", "body": b, "fetched_at": at(d)} for d, b in bodies.items()]
    landed += [{"response_id": 9, "provider": "p", "endpoint": "e", "body": "{", "fetched_at": at(2)},
               {"response_id": 10, "provider": "p", "endpoint": "other", "body": "[]", "fetched_at": at(2)}]
    got = {(r.date.day, r.path, r.type, r.change) for r in field_changes(rows(spark, RESPONSES, *landed)).collect()}
    assert got == {
        (3, "$.a", "integer", "vanished"), (3, "$.a", "decimal", "appeared"), (3, "$.b[]", "object", "vanished"),
        (3, "$.b[].c", "null", "vanished"), (4, "$.A", "boolean", "vanished"), (4, "$.b[]", "integer", "appeared"),
        (4, "$.b[]", "string", "appeared")}
