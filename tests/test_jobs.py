"""The scheduled jobs produce the same tables as their parts run one by one."""

from pyspark.sql import functions as F

from cirrus.operators.ingest import flatten_current
from cirrus.operators.rollups import daily_summary
from cirrus.operators.versions import readings
from cirrus.plans import jobs, runs
from cirrus.plans.sql import expected_sql
from cirrus.sources.responses import source_current
from cirrus.sources.tables import Snapshot
from tests.compare import assert_frames_close, assert_same, duckdb_rows


def test_climate_analysis_run_refreshes_both_tables(spark, sf001):
    snap = Snapshot(spark, sf001)
    wh = runs.working_warehouse(spark, sf001, base=("climate_data", "temperature_trends"))
    report = {r.step: r.rows for r in jobs.climate_analysis_run(wh, snap.responses, runs.AS_OF, daily=snap.weather_daily).collect()}
    sql = expected_sql()
    assert_same(wh.read("temperature_trends"), duckdb_rows(sf001, sql["refresh_trends"]))
    assert_same(wh.read("weather_patterns"), duckdb_rows(sf001, sql["refresh_patterns"]))
    assert report["temperature_trends_rows"] == wh.read("temperature_trends").count()
    assert report["climate_data_rows"] == wh.read("climate_data").count()


def test_weather_ingestion_run_merges_tracked_responses_and_rolls_up_their_days(spark, sf001):
    snap = Snapshot(spark, sf001)
    wh = runs.working_warehouse(spark, sf001, base=("weather_current", "weather_forecast", "weather_daily"))
    report = {r.step: r.rows for r in jobs.weather_ingestion_run(wh, snap.responses, snap.tracked_cities, runs.AS_OF).collect()}

    tracked = snap.responses.join(source_current(snap.responses, snap.tracked_cities).select("response_id"), "response_id", "left_semi")
    fresh, _ = flatten_current(tracked)
    expected = readings(snap.weather_current.unionByName(fresh))
    assert_frames_close(readings(wh.read("weather_current")), expected)

    days = [r[0] for r in fresh.select(F.to_date("dt")).distinct().collect()]
    want = daily_summary(expected).where(F.col("date").isin(days)).drop("created_at")
    # Stored rows of other keys on those days stay as they were (an upsert, not a replace).
    keys = ["date", "city_name", "country_code"]
    rolled = wh.read("weather_daily").join(want.select(*keys), keys, "left_semi").drop("created_at")
    assert_frames_close(rolled, want)
    assert report["days_rolled_up"] == len(days)
    assert report["daily_rows"] == wh.read("weather_daily").where(F.col("date").isin(days)).count()
    assert report["observations"] == fresh.count()

    again = jobs.weather_ingestion_run(wh, snap.responses, snap.tracked_cities, runs.AS_OF)
    assert {r.step: r.rows for r in again.collect()} == report
    version = ["id", "dt", "extracted_at"]
    added = fresh.join(snap.weather_current, version, "left_anti").dropDuplicates(version)
    assert wh.read("weather_current").count() == snap.weather_current.count() + added.count()
    none = jobs.weather_ingestion_run(wh, snap.responses, as_of=runs.AS_OF, since="2100-01-01")
    assert {r.rows for r in none.collect()} == {0}


def test_retention_purge_removes_whole_expired_days_only(spark, sf001):
    wh = runs.working_warehouse(spark, sf001, base=("weather_current",))
    first_kept = jobs.retention_purge(wh, 300, runs.AS_OF)
    stored = Snapshot(spark, sf001).weather_current
    want = stored.where(F.to_date("dt") >= F.lit(first_kept).cast("date"))
    assert_frames_close(wh.read("weather_current"), want)
    assert all(v >= first_kept for v in wh._stored_partitions("weather_current"))
