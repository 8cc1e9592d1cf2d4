"""Payload validation and flattening on hand-built responses (all made up for the tests)."""

import datetime as dt
import json

import pytest

from pyspark.sql import functions as F

from cirrus.operators.ingest import (
    explode_air_quality, explode_climate, explode_forecast, flatten_current, quarantine_payloads,
)
from cirrus.plans.jobs import accept_responses, weather_ingestion_run
from cirrus.plans.warehouse import Warehouse
from cirrus.schemas import RESPONSES
from cirrus.session import scratch_path

T0 = dt.datetime(2025, 1, 20, 10, 0, tzinfo=dt.timezone.utc)


def current_body(**over):
    body = {
        "coord": {"lon": -1.5, "lat": 51.25}, "weather": [{"main": "Rain", "description": "light rain"}],
        "main": {"temp": 4.5, "feels_like": 2.0, "temp_min": 3.0, "temp_max": 6.0, "pressure": 1012, "humidity": 80},
        "visibility": 9000, "wind": {"speed": 3.5, "deg": 200}, "clouds": {"all": 75}, "dt": 1737367200,
        "sys": {"country": "GB", "sunrise": 1737360000, "sunset": 1737391000}, "timezone": 0,
        "id": 101, "name": "Testford",
    }
    body.update(over)
    return json.dumps(body)


def forecast_body(steps):
    return json.dumps({"city": {"id": 7, "name": "Sampleby", "country": "NO", "coord": {"lat": 60.0, "lon": 10.0}},
                       "list": steps})


def step(ts, **over):
    s = {"dt": ts, "main": {"temp": 1.0, "feels_like": 0.0, "temp_min": 0.5, "temp_max": 1.5, "pressure": 1000,
                            "humidity": 90}, "weather": [{"main": "Snow", "description": "snow"}],
         "clouds": {"all": 100}, "wind": {"speed": 2.0}, "dt_txt": "x"}
    s.update(over)
    return s


def responses(spark, rows):
    full = [(i, p, e, {"q": "Testford,GB", "appid": "made-up-key"}, b, err, T0) for i, (p, e, b, err) in enumerate(rows)]
    return spark.createDataFrame(full, RESPONSES)


def test_current_payloads_flatten_and_bad_ones_are_quarantined(spark):
    no_main = json.loads(current_body())
    del no_main["main"]
    df = responses(spark, [
        ("openweathermap", "weather", current_body(), None),
        ("openweathermap", "weather", current_body(visibility=5700.5), None),   # non-integer int field
        ("openweathermap", "weather", current_body(weather=[]), None),           # empty weather list
        ("openweathermap", "weather", json.dumps(no_main), None),
        ("openweathermap", "weather", '{"coord": {"lon": 1', None),             # truncated body
        ("openweathermap", "weather", None, "timeout (made up)"),
        ("openweathermap", "weather", current_body(wind={"speed": 1.0}, visibility=None), None),
        ("openweathermap", "weather", current_body(name=None), None),
    ])
    rows, rejected = flatten_current(df)
    got = {r.response_id: r.reason for r in rejected.collect()}
    assert set(got) == {1, 2, 3, 4, 5, 7}
    assert all(got.values())
    out = sorted(rows.collect(), key=lambda r: r.raw_json)
    assert len(out) == 2
    full = [r for r in out if r.wind_deg is not None][0]
    assert full.id == 101 and full.city_name == "Testford" and full.country_code == "GB"
    assert full.temperature == 4.5 and full.pressure == 1012 and full.visibility == 9000
    assert full.weather_main == "Rain" and full.dt == dt.datetime(2025, 1, 20, 10, 0)
    assert full.source == "openweathermap" and json.loads(full.raw_json)["id"] == 101
    partial = [r for r in out if r.wind_deg is None][0]
    assert partial.visibility is None


def test_forecast_bad_step_rejects_whole_response_and_defaults_apply(spark):
    good = forecast_body([step(1737385200), step(1737396000, pop=0.4, rain={"3h": 1.2})])
    bad = forecast_body([step(1737385200), step(1737396000, main={"temp": 1.0})])
    df = responses(spark, [
        ("openweathermap", "forecast", good, None),
        ("openweathermap", "forecast", bad, None),
        ("openweathermap", "forecast", forecast_body([]), None),             # empty list is fine
        ("openweathermap", "forecast", json.dumps({"city": {"id": 7}}), None),  # no list
    ])
    steps, rejected = explode_forecast(df)
    assert {r.response_id for r in rejected.collect()} == {1, 3}
    got = sorted(steps.collect(), key=lambda r: r.forecast_time)
    assert [r.forecast_id for r in got] == ["7_1737385200", "7_1737396000"]
    assert got[0].pop == 0.0 and got[0].rain_3h == 0.0 and got[0].snow_3h == 0.0 and got[0].visibility is None
    assert got[1].pop == 0.4 and got[1].rain_3h == 1.2
    assert json.loads(got[1].raw_json)["dt_txt"] == "x"


def test_quarantine_lists_both_kinds(spark):
    df = responses(spark, [
        ("openweathermap", "weather", "not json", None),
        ("openweathermap", "forecast", forecast_body([step(1, weather=[])]), None),
        ("openweathermap", "weather", current_body(), None),
        ("noaa_cdo", "data", "not json", None),
    ])
    assert sorted((r.response_id, r.endpoint) for r in quarantine_payloads(df).collect()) == [(0, "weather"), (1, "forecast")]


def test_station_records_and_malformed_item_fails(spark):
    item = {"date": "2024-01-15T00:00:00", "datatype": "TMAX", "station": "ST1", "value": 8.0}
    body = json.dumps({"results": [item, {**item, "datatype": "TMIN", "value": -1.0, "attributes": ",,E"}]})
    df = spark.createDataFrame(
        [(1, "noaa_cdo", "data", {"locationid": "FIPS:XX", "limit": "2"}, body, None, T0),
         (2, "noaa_cdo", "data", {}, "{}", None, T0)], RESPONSES)
    rows = sorted(explode_climate(df).collect(), key=lambda r: r.datatype)
    assert [r.record_id for r in rows] == ["ST1_2024-01-15T00:00:00_TMAX", "ST1_2024-01-15T00:00:00_TMIN"]
    assert rows[0].attributes == "" and rows[1].attributes == ",,E" and rows[0].location_id == "FIPS:XX"
    assert rows[0].date == dt.date(2024, 1, 15)
    broken = json.dumps({"results": [{"date": "2024-01-15", "datatype": "TMAX", "station": "ST1"}]})
    bad = spark.createDataFrame([(3, "noaa_cdo", "data", {}, broken, None, T0)], RESPONSES)
    with pytest.raises(Exception):
        explode_climate(bad).collect()


def test_raw_archive_is_idempotent(spark):
    from cirrus.session import scratch_path
    from cirrus.sources.archive import read_raw_archive, sink_raw_json

    df = responses(spark, [
        ("openweathermap", "weather", current_body(), None),
        ("openweathermap", "forecast", forecast_body([step(1737385200)]), None),
        ("openweathermap", "weather", None, "failed (made up)"),
    ])
    path = scratch_path(spark, "test-archive")
    sink_raw_json(df, path)
    sink_raw_json(df, path)
    stored = read_raw_archive(spark, path).collect()
    assert sorted(r.response_id for r in stored) == [0, 1]
    by_id = {r.response_id: r for r in stored}
    assert by_id[0].body == current_body() and by_id[0].kind == "current_weather"
    assert by_id[0].file_name == "current_weather_Testford_20250120_100000.json"


def test_only_strict_payloads_are_accepted(spark):
    bad = [
        current_body() + " x", current_body() + current_body(), current_body() + "}", current_body(name=5),
        current_body(name={"a": 1}), current_body(timezone=0.0),
        current_body(main={"temp": "NaN", "feels_like": 2.0, "temp_min": 3.0, "temp_max": 6.0, "pressure": 1012,
                           "humidity": 80}),
        current_body(weather=[{"main": 1, "description": "light rain"}]),
    ]
    df = responses(spark, [("openweathermap", "weather", body, None) for body in [*bad, current_body()]])
    rows, rejected = flatten_current(df)
    assert sorted(r.response_id for r in rejected.collect()) == list(range(len(bad)))
    assert rows.count() == 1
    steps = [forecast_body([step(1737370800, weather=[{"main": "Snow", "description": 3}])]), forecast_body([])]
    df = responses(spark, [("openweathermap", "forecast", body, None) for body in steps])
    assert [r.response_id for r in explode_forecast(df)[1].collect()] == [0]


def test_failed_responses_are_quarantined_once(spark):
    wh = Warehouse(spark, scratch_path(spark, "test-wh"))
    df = responses(spark, [
        ("openweathermap", "weather", None, "timeout with appid=made-up-key"),
        ("openweathermap", "weather", '{"coord": {"lon": 1', None), ("openweathermap", "weather", "{}", None),
        ("openweathermap", "weather", current_body(), None),
    ])
    tracked = spark.createDataFrame([(1, "Testford", "GB")], "entry_id long, city string, country string")
    for day in (20, 21):
        weather_ingestion_run(wh, df, tracked, dt.datetime(2025, 1, day, 12))
        assert sorted(r.response_id for r in wh.read("quarantine").collect()) == [0, 1, 2]
    assert accept_responses(wh, df.withColumn("response_id", F.col("response_id") + 10)).count() == 2
    reasons = {r.response_id: r.reason for r in wh.read("quarantine").collect()}
    assert reasons[10] == "timeout with appid=***" and reasons[11] == "body is not JSON"


def test_air_quality_measurements(spark):
    good = {"coord": {"lat": 1.5, "lon": 2.5}, "list": [
        {"dt": 1737367200, "main": {"aqi": 2}, "components": {"co": 200.5, "o3": 60}}]}
    odd = {"coord": {"lat": 1.5, "lon": 2.5}, "list": [{"dt": 1737367200, "main": {}}]}
    df = responses(spark, [("openweathermap", "air_pollution", json.dumps(b), None) for b in (good, odd)])
    rows, rejected = explode_air_quality(df)
    assert [(r.latitude, r.longitude, r.aqi, r.co, r.no2, r.o3) for r in rows.collect()] == [(1.5, 2.5, 2, 200.5, None, 60.0)]
    assert [r.response_id for r in rejected.collect()] == [1]
