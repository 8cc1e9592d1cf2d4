"""Queries on a few made-up rows whose results can be worked out by hand."""

import datetime as dt

import pytest

from cirrus.operators import climate, forecasts, health, lookups, rollups, series, views
from cirrus.schemas import CLIMATE_DATA, RESPONSES, WEATHER_CURRENT, WEATHER_DAILY, WEATHER_FORECAST
from cirrus.session import resolve_as_of
from cirrus.sources import archive, responses

UTC = dt.timezone.utc


def rows(spark, schema, *given):
    """Rows of ``schema`` with the given fields; the others are null."""
    return spark.createDataFrame([tuple(g.get(f.name) for f in schema) for g in given], schema)


def at(day, hour=0):
    return dt.datetime(2025, 1, day, hour, tzinfo=UTC)


def daily(spark, *given):
    return rows(spark, WEATHER_DAILY, *[{"country_code": "GB", "total_precipitation": 0.0} | g for g in given])


def test_now_is_the_default_time(spark):
    assert abs(resolve_as_of(None) - dt.datetime.now(UTC)) < dt.timedelta(minutes=1)
    today = dt.datetime.now(UTC).date()
    days = daily(spark, {"date": today, "city_name": "A"}, {"date": today - dt.timedelta(days=40), "city_name": "A"})
    assert rollups.trailing_days(days, 30).count() == 1


def test_one_issue_with_two_rows_has_no_spread(spark):
    steps = rows(spark, WEATHER_FORECAST, *[
        {"forecast_id": "1_5", "city_name": "A", "extracted_at": at(1), "temperature": t} for t in (1.0, 5.0)])
    row = forecasts.forecast_revisions(steps).first()
    assert (row.issues, row.spread, row.revision, row.first_temperature) == (1, 0.0, 0.0, 1.0)


def test_patterns_are_listed_by_city_month_and_condition(spark):
    day = dt.date(2025, 1, 5)
    days = daily(
        spark, {"date": day, "city_name": "B", "weather_condition": "Rain", "avg_temperature": 2.0},
        {"date": day, "city_name": "A", "weather_condition": None, "avg_temperature": 1.0},
        {"date": day, "city_name": "A", "weather_condition": "Snow", "avg_temperature": 3.0},
        {"date": dt.date(2024, 1, 30), "city_name": "A", "weather_condition": "Snow", "avg_temperature": 5.0},
        {"date": dt.date(2023, 1, 30), "city_name": "A", "weather_condition": "Snow", "avg_temperature": 9.0})
    got = [tuple(r) for r in views.patterns_listing(days, 365, at(20)).orderBy("position").collect()]
    assert got == [(1, "A", 1, "Snow", 2, 4.0, 0.0), (2, "A", 1, None, 1, 1.0, 0.0), (3, "B", 1, "Rain", 1, 2.0, 0.0)]


def test_cold_spell(spark):
    days = daily(spark, *[{"date": dt.date(2025, 1, d), "city_name": "A", "avg_temperature": -5.0,
                           "min_temperature": -9.0, "max_temperature": -2.0} for d in (1, 2, 3, 4, 6)])
    spells = series.extreme_event_runs(days, 25.0, 0.0, 3).collect()
    assert len(spells) == 1 and spells[0].start_date == dt.date(2025, 1, 1) and spells[0].days == 4


def test_alerts_are_runs_of_three_hour_steps(spark):
    steps = rows(spark, WEATHER_FORECAST, *[
        {"forecast_id": f"1_{h}", "city_name": "A", "forecast_time": at(21, h), "extracted_at": at(20), "temp_min": t}
        for h, t in ((0, -1.0), (3, -4.0), (6, 2.0), (9, -2.0), (15, -3.0))])
    alerts = forecasts.weather_alerts(steps, at(20)).orderBy("start_time").collect()
    assert [(a.kind, a.start_time.hour, a.steps, a.peak) for a in alerts] == [
        ("frost", 0, 2, -4.0), ("frost", 9, 1, -2.0), ("frost", 15, 1, -3.0)]


def test_station_value_far_from_its_normal(spark):
    values = [10.0] * 20 + [40.0]
    records = rows(spark, CLIMATE_DATA, *[
        {"record_id": str(i), "station_id": "s", "datatype": "TMAX", "date": dt.date(2025, 1, i + 1), "value": v,
         "extracted_at": at(30)} for i, v in enumerate(values)],
        {"record_id": "x", "station_id": "t", "datatype": "TMAX", "date": dt.date(2025, 1, 1), "value": 1.0})
    got = {r.record_id: (r.anomaly, r.z is None) for r in climate.station_anomalies(records).collect()}
    assert got.pop("20") == (True, False) and got.pop("x") == (False, True)
    assert set(got.values()) == {(False, False)}


def test_map_crosses_the_date_line(spark):
    seen = rows(spark, WEATHER_CURRENT, *[
        {"id": i, "latitude": 0.0, "longitude": lon, "temperature": t, "dt": at(1), "extracted_at": at(1)}
        for i, lon, t in ((1, 179.75, 10.0), (2, 0.5, 4.0))])
    grid = {(r.lat, r.lon): r for r in lookups.temperature_map(seen, 60.0, at(2)).collect()}
    assert {(0.0, 179.5), (0.0, -180.0)} <= set(grid) and grid[0.0, -180.0].temperature == 10.0
    assert grid[0.0, 0.5].nearest_km == 0.0 and grid[0.0, 0.5].temperature == 4.0


def test_reconciliation_names_each_state(spark):
    seen = rows(spark, WEATHER_CURRENT, *[
        {"id": 1, "city_name": "A", "country_code": "GB", "dt": at(d, 1), "extracted_at": at(d, 2)} for d in (1, 2, 3)])
    days = daily(spark, *[{"date": dt.date(2025, 1, d), "city_name": "A", "record_count": n, "created_at": at(9)}
                          for d, n in ((2, 1), (3, 5), (4, 1))])
    got = {r.date.day: r.status for r in health.daily_layer_reconciliation(seen, days).collect()}
    assert got == {1: "missing", 2: "current", 3: "stale", 4: "orphaned"}


def station_response(spark):
    body = """{"results": [
        {"station": "s", "date": "2025-01-10T00:00:00", "datatype": "TMAX", "value": 7.5, "attributes": ",,W"},
        {"station": "s", "date": "2024-11-10T00:00:00", "datatype": "TMAX", "value": 9.5}]}"""
    params = {"locationid": "FIPS:UK", "limit": "2"}
    return rows(spark, RESPONSES, {"response_id": 1, "provider": "noaa_cdo", "endpoint": "data", "params": params,
                                   "body": body, "fetched_at": at(12)})


def test_station_records_of_a_date_range(spark):
    landed = station_response(spark)
    got = responses.source_climate(landed, as_of=at(20)).collect()
    assert [(r.date.day, r.value, r.attributes, r.possibly_truncated) for r in got] == [(10, 7.5, ",,W", True)]
    assert responses.source_climate(landed, "2024-01-01", "2025-12-31", datatype="PRCP").count() == 0
    got = responses.source_daily_summaries(landed, "FIPS:UK", as_of=at(20)).collect()
    assert [(r.station_id, r.datatype, r.value) for r in got] == [("s", "TMAX", 7.5)]


def test_scanning_documents_with_odd_names(spark, tmp_path):
    assert archive.scan_raw_json(spark, str(tmp_path / "missing")).count() == 0
    (tmp_path / "a+b c.json").write_text('{\n "a": 1\n}')
    (tmp_path / "bad.json").write_text('{"a": 1} x')
    got = {r.file_name: r.document for r in archive.scan_raw_json(spark, str(tmp_path)).collect()}
    assert got == {"a+b c.json": '{\n "a": 1\n}', "bad.json": None}


def test_selected_cities_only(spark):
    day = dt.date(2025, 1, 19)
    days = daily(spark, *[{"date": day, "city_name": c, "weather_condition": "Rain", "avg_temperature": 1.0} for c in "AB"])
    names = lambda df: {r.city_name for r in df.collect()}
    assert names(views.city_summary(days, 30, ["A"], at(20))) == {"A"}
    assert names(views.condition_distribution(days, 30, at(20), cities=["B"])) == {"B"}
    assert names(views.patterns_listing(days, 365, at(20), ["A"])) == {"A"}
    assert names(views.condition_distribution(days, 30, at(20))) == {"A", "B"}


def test_map_around_a_pole_has_every_point_once(spark):
    here = {"id": 1, "city_name": "P", "latitude": 89.9, "longitude": 20.0, "temperature": -30.0, "dt": at(1), "extracted_at": at(1)}
    found = lookups.temperature_map(rows(spark, WEATHER_CURRENT, here), 150.0, at(2))
    by_lat = {r.lat: r["count"] for r in found.groupBy("lat").count().collect()}
    assert by_lat[90.0] == by_lat[89.5] == by_lat[89.0] == 720
    assert found.where("cities <> 1").count() == 0


def test_an_interrupted_archive_job_loses_nothing(spark, monkeypatch):
    from cirrus.session import scratch_path

    def landed(number):
        return rows(spark, RESPONSES, {"response_id": number, "provider": "openweathermap", "endpoint": "weather",
                                       "params": {"q": "A"}, "body": "{}", "fetched_at": at(1)})

    path = scratch_path(spark, "test-archive")
    archive.sink_raw_json(landed(1), path)
    with monkeypatch.context() as broken:
        def lost(staged, path):
            staged.where("false").write.mode("overwrite").json(f"{path}/kind=current_weather/ingest_date=2025-01-01")
            raise OSError("made-up loss of the storage connection")
        broken.setattr(archive, "_replace_folders", lost)
        with pytest.raises(OSError):
            archive.sink_raw_json(landed(2), path)
    archive.sink_raw_json(landed(3), path)
    assert sorted(r.response_id for r in archive.read_raw_archive(spark, path).collect()) == [1, 2, 3]
