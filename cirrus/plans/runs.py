"""Every query in runnable form: a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding one Parquet dataset per input table
(``<tables_dir>/<table>.parquet``).  Read-only queries return their result lazily.
Jobs that must write (upserts, refreshes, ingestion) run against a working warehouse
created under the session's checkpoint folder that starts from the stored tables they
update, and return the stored table as it stands after the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cirrus.operators import (
    climate, coverage, forecasts, health, ingest, lookups, names, observations, payloads, rollups, series, sketches, views,
)
from cirrus.operators.versions import forecast_steps, readings, station_records
from cirrus.plans import jobs
from cirrus.schemas import TABLES
from cirrus.sources import archive, responses
from cirrus.plans.warehouse import Warehouse
from cirrus.session import scratch_path
from cirrus.sources.tables import Snapshot

# The instant at which the tables were taken; the queries judge them as of then.
AS_OF = dt.datetime(2025, 1, 20, 12, tzinfo=dt.timezone.utc)


def working_warehouse(spark: SparkSession, tables_dir: str, base: tuple[str, ...] = ()) -> Warehouse:
    """A new warehouse below the checkpoint root that starts from the ``base`` tables."""
    snap = Snapshot(spark, tables_dir)
    return Warehouse(spark, scratch_path(spark, "warehouse"), {name: getattr(snap, name) for name in base})


# ------------------------------------------------------------------ roll-ups and jobs
def monthly_trends_from_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw observations → daily summaries → monthly trend statistics of the last 90 days."""
    snap = Snapshot(spark, tables_dir)
    daily = rollups.daily_summary(snap.weather_current)
    return rollups.temperature_trends(daily, AS_OF)


def daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = working_warehouse(spark, tables_dir)
    jobs.rebuild_daily(wh, Snapshot(spark, tables_dir).weather_current, AS_OF)
    return wh.read("weather_daily")


def daily_rollup_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = working_warehouse(spark, tables_dir, base=("weather_daily",))
    jobs.rollup_touched_days(wh, Snapshot(spark, tables_dir).weather_current, as_of=AS_OF)
    return wh.read("weather_daily")


def refresh_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = working_warehouse(spark, tables_dir, base=("temperature_trends",))
    jobs.refresh_trends(wh, AS_OF, daily=Snapshot(spark, tables_dir).weather_daily)
    return wh.read("temperature_trends")


def refresh_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = working_warehouse(spark, tables_dir)
    jobs.refresh_patterns(wh, AS_OF, daily=Snapshot(spark, tables_dir).weather_daily)
    return wh.read("weather_patterns")


# ------------------------------------------------------------------ dashboard
def latest_weather(spark, tables_dir):
    return views.latest_weather(Snapshot(spark, tables_dir).weather_current)


def current_tiles(spark, tables_dir):
    return views.current_tiles(Snapshot(spark, tables_dir).weather_current)


def last_updated(spark, tables_dir):
    return views.last_updated(Snapshot(spark, tables_dir).weather_current)


def daily_history(spark, tables_dir):
    return views.daily_history(Snapshot(spark, tables_dir).weather_daily, 30, AS_OF)


def trends_listing(spark, tables_dir):
    return views.trends_listing(Snapshot(spark, tables_dir).temperature_trends)


def upcoming_forecast(spark, tables_dir):
    return views.upcoming_forecast(Snapshot(spark, tables_dir).weather_forecast, 200, AS_OF)


def forecast_by_day(spark, tables_dir):
    return views.forecast_by_day(Snapshot(spark, tables_dir).weather_forecast, 200, 5, AS_OF)


def default_cities(spark, tables_dir):
    return views.default_cities(Snapshot(spark, tables_dir).weather_daily, 30, 3, AS_OF)


def latest_trends(spark, tables_dir):
    return views.latest_trends(Snapshot(spark, tables_dir).temperature_trends)


def variance_ranking(spark, tables_dir):
    return views.variance_ranking(Snapshot(spark, tables_dir).temperature_trends)


def city_summary(spark, tables_dir):
    return views.city_summary(Snapshot(spark, tables_dir).weather_daily, 30, None, AS_OF)


def condition_distribution(spark, tables_dir):
    return views.condition_distribution(Snapshot(spark, tables_dir).weather_daily, 30, AS_OF)


def condition_heatmap(spark, tables_dir):
    """The heatmap of the city the daily view preselects first."""
    daily = Snapshot(spark, tables_dir).weather_daily
    first = views.default_cities(daily, 30, 1, AS_OF).collect()
    city = first[0]["city_name"] if first else ""
    return views.condition_heatmap(daily, city, 365, AS_OF)


def distinct_cities(spark, tables_dir):
    snap = Snapshot(spark, tables_dir)
    return views.distinct_cities(snap.weather_daily, snap.weather_forecast, 365, AS_OF)


def temperature_band(spark, tables_dir):
    return views.temperature_band(Snapshot(spark, tables_dir).weather_daily, 30, AS_OF)


# ------------------------------------------------------------------ health
def layer_counts(spark, tables_dir):
    snap = Snapshot(spark, tables_dir)
    return health.layer_counts(snap.weather_current, snap.weather_daily, snap.temperature_trends)


def stage_status(spark, tables_dir):
    snap = Snapshot(spark, tables_dir)
    return health.stage_status(snap.weather_current, snap.weather_daily, snap.temperature_trends)


def data_freshness(spark, tables_dir):
    snap = Snapshot(spark, tables_dir)
    return health.data_freshness(snap.weather_current, snap.weather_daily, snap.weather_forecast)


# ------------------------------------------------------------------ ingestion and maintenance
def ingest_current_observations(spark, tables_dir):
    """Merge landed current-weather responses into the raw observation table; returns
    the stored table with versions resolved (one row per reading)."""
    snap = Snapshot(spark, tables_dir)
    wh = working_warehouse(spark, tables_dir, base=("weather_current",))
    jobs.ingest_current_observations(wh, snap.responses, AS_OF)
    return readings(wh.read("weather_current"))


def ingest_forecasts(spark, tables_dir):
    snap = Snapshot(spark, tables_dir)
    wh = working_warehouse(spark, tables_dir, base=("weather_forecast",))
    jobs.ingest_forecasts(wh, snap.responses, AS_OF)
    return forecast_steps(wh.read("weather_forecast"))


def ingest_climate(spark, tables_dir):
    snap = Snapshot(spark, tables_dir)
    wh = working_warehouse(spark, tables_dir, base=("climate_data",))
    jobs.ingest_climate(wh, snap.responses)
    return station_records(wh.read("climate_data"))


def quarantine_payloads(spark, tables_dir):
    return ingest.quarantine_payloads(Snapshot(spark, tables_dir).responses)


def weather_ingestion_run(spark, tables_dir):
    snap = Snapshot(spark, tables_dir)
    wh = working_warehouse(spark, tables_dir, base=("weather_current", "weather_forecast", "weather_daily"))
    return jobs.weather_ingestion_run(wh, snap.responses, snap.tracked_cities, AS_OF)


def climate_analysis_run(spark, tables_dir):
    snap = Snapshot(spark, tables_dir)
    wh = working_warehouse(spark, tables_dir, base=("climate_data", "temperature_trends"))
    return jobs.climate_analysis_run(wh, snap.responses, AS_OF, daily=snap.weather_daily)


def compact_observations(spark, tables_dir):
    wh = working_warehouse(spark, tables_dir, base=("weather_current",))
    jobs.compact_observations(wh)
    return wh.read("weather_current")


def retention_purge(spark, tables_dir):
    wh = working_warehouse(spark, tables_dir, base=("weather_current",))
    jobs.retention_purge(wh, 730, AS_OF)
    return wh.read("weather_current")


def table_schemas(spark, tables_dir):
    """Create the layers and tables (twice: the second call must create nothing) and
    check each stored snapshot table against its declared schema."""
    from pyspark.sql import functions as F

    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    first = wh.create_tables()
    second = wh.create_tables()
    snap = Snapshot(spark, tables_dir)
    rows, sizes = [], None
    for name, spec in TABLES.items():
        declared = {f.name: f.dataType.simpleString() for f in spec.schema.fields}
        conforms = None
        if snap.has(name):
            stored = getattr(snap, name)
            found = {f.name: f.dataType.simpleString() for f in stored.schema.fields}
            conforms = all(found.get(c) == t for c, t in declared.items())
            one = stored.agg(F.count(F.lit(1)).alias("snapshot_rows")).select(F.lit(name).alias("_name"), "snapshot_rows")
            sizes = one if sizes is None else sizes.unionByName(one)
        rows.append((spec.layer, spec.name, ",".join(spec.key), spec.partition_column, len(declared),
                     spec.qualified_name in first, spec.qualified_name in second, conforms, name))
    meta = spark.createDataFrame(
        rows, "layer string, table_name string, key string, partition_column string, columns int, "
              "created boolean, recreated boolean, snapshot_conforms boolean, _name string")
    if sizes is None:
        return meta.withColumn("snapshot_rows", F.lit(None).cast("long")).drop("_name")
    return meta.join(sizes, "_name", "left").drop("_name")


SAMPLE_SQL = """
SELECT d.city_name, d.country_code, count(*) AS days, round(avg(d.avg_temperature), 6) AS mean_temperature,
       max(d.date) AS latest_day, max(t.year * 100 + t.month) AS latest_trend_period
FROM weather_daily d
LEFT JOIN (SELECT DISTINCT city_name, country_code, year, month FROM temperature_trends) t
  ON d.city_name = t.city_name AND d.country_code = t.country_code
GROUP BY d.city_name, d.country_code
"""


def sql_query(spark, tables_dir, query: str = SAMPLE_SQL):
    """Caller SQL (Spark dialect) over the snapshot's raw, clean and analytics tables."""
    snap = Snapshot(spark, tables_dir)
    for name in ("weather_current", "weather_forecast", "climate_data", "weather_daily", "temperature_trends"):
        getattr(snap, name).createOrReplaceTempView(name)
    return spark.sql(query)


# ------------------------------------------------------------------ responses
def accept_responses(spark, tables_dir):
    """Accepted responses; the failed ones go to quarantine with their error text."""
    wh = working_warehouse(spark, tables_dir)
    return jobs.accept_responses(wh, Snapshot(spark, tables_dir).responses, AS_OF)


def source_current(spark, tables_dir):
    snap = Snapshot(spark, tables_dir)
    return responses.source_current(snap.responses, snap.tracked_cities)


def source_forecast(spark, tables_dir):
    snap = Snapshot(spark, tables_dir)
    return responses.source_forecast(snap.responses, snap.tracked_cities)


def tracked_city_queries(spark, tables_dir):
    return responses.tracked_queries(Snapshot(spark, tables_dir).tracked_cities)


def source_catalogue(spark, tables_dir):
    return responses.source_catalogue(Snapshot(spark, tables_dir).responses)


def source_climate(spark, tables_dir):
    return responses.source_climate(Snapshot(spark, tables_dir).responses, as_of=AS_OF)


def source_daily_summaries(spark, tables_dir):
    return responses.source_daily_summaries(Snapshot(spark, tables_dir).responses, as_of=AS_OF)


def truncated_responses(spark, tables_dir):
    return responses.truncated_responses(Snapshot(spark, tables_dir).responses)


def response_error_summary(spark, tables_dir):
    return responses.response_error_summary(Snapshot(spark, tables_dir).responses)


def sink_raw_json(spark, tables_dir):
    """Archive the payloads into a new folder and return what was archived, read back."""
    path = scratch_path(spark, "raw-archive")
    archive.sink_raw_json(Snapshot(spark, tables_dir).responses, path)
    return archive.read_raw_archive(spark, path).select("response_id", "kind", "ingest_date", "file_name", "body")


# ------------------------------------------------------------------ lookups
def weather_at_points(spark, tables_dir):
    snap = Snapshot(spark, tables_dir)
    return lookups.weather_at_points(snap.points, snap.weather_current, 50.0)


def air_pollution_at_points(spark, tables_dir):
    snap = Snapshot(spark, tables_dir)
    return lookups.air_pollution_at_points(snap.points, snap.responses)


def geocode_cities(spark, tables_dir):
    snap = Snapshot(spark, tables_dir)
    return lookups.geocode_cities(snap.place_names, snap.locations, 1)


def city_freshness(spark, tables_dir):
    snap = Snapshot(spark, tables_dir)
    return lookups.city_freshness(snap.locations, snap.weather_current, AS_OF, 3.0)


# ------------------------------------------------------------------ analytics
def forecast_accuracy(spark, tables_dir):
    snap = Snapshot(spark, tables_dir)
    return forecasts.forecast_accuracy(snap.weather_forecast, snap.weather_current, AS_OF)


def forecast_revisions(spark, tables_dir):
    return forecasts.forecast_revisions(Snapshot(spark, tables_dir).weather_forecast)


def forecast_daily_outlook(spark, tables_dir):
    return forecasts.forecast_daily_outlook(Snapshot(spark, tables_dir).weather_forecast, AS_OF)


def temperature_anomalies(spark, tables_dir):
    return observations.temperature_anomalies(Snapshot(spark, tables_dir).weather_current, 3.0)


def weather_correlations(spark, tables_dir):
    return observations.weather_correlations(Snapshot(spark, tables_dir).weather_current)


def data_quality_checks(spark, tables_dir):
    return observations.data_quality_checks(Snapshot(spark, tables_dir).weather_current, AS_OF)


def observation_gaps(spark, tables_dir):
    return observations.observation_gaps(Snapshot(spark, tables_dir).weather_current, AS_OF)


def late_arrivals(spark, tables_dir):
    return observations.late_arrivals(Snapshot(spark, tables_dir).weather_current, 1.0)


def duplicate_readings(spark, tables_dir):
    return observations.duplicate_readings(Snapshot(spark, tables_dir).weather_current)


def approx_temperature_quantiles(spark, tables_dir):
    return observations.approx_temperature_quantiles(Snapshot(spark, tables_dir).weather_current)


def approx_active_cities(spark, tables_dir):
    return observations.approx_active_cities(Snapshot(spark, tables_dir).weather_current)


def moving_average_temperature(spark, tables_dir):
    return series.moving_average_temperature(Snapshot(spark, tables_dir).weather_daily, 7)


def extreme_event_runs(spark, tables_dir):
    return series.extreme_event_runs(Snapshot(spark, tables_dir).weather_daily, 25.0, 0.0, 3)


def temperature_trend_slope(spark, tables_dir):
    return series.temperature_trend_slope(Snapshot(spark, tables_dir).weather_daily)


def temperature_forecast_model(spark, tables_dir):
    return series.temperature_forecast_model(Snapshot(spark, tables_dir).weather_daily, "2024-12-20")


def climate_normals(spark, tables_dir):
    return climate.climate_normals(Snapshot(spark, tables_dir).climate_data)


def precipitation_patterns(spark, tables_dir):
    return climate.precipitation_patterns(Snapshot(spark, tables_dir).climate_data)


def station_coverage(spark, tables_dir):
    return climate.station_coverage(Snapshot(spark, tables_dir).climate_data)


def climate_extremes(spark, tables_dir):
    return climate.climate_extremes(Snapshot(spark, tables_dir).climate_data)


def station_daily_pivot(spark, tables_dir):
    return climate.station_daily_pivot(Snapshot(spark, tables_dir).climate_data)


# ------------------------------------------------------------------ flatteners and baseline
def flatten_current(spark, tables_dir):
    """Accepted current-weather payloads as observation rows (before any merge)."""
    return ingest.flatten_current(Snapshot(spark, tables_dir).responses)[0]


def explode_forecast(spark, tables_dir):
    """Accepted forecast payloads as one row per 3-hour step (before any merge)."""
    return ingest.explode_forecast(Snapshot(spark, tables_dir).responses)[0]


def explode_climate(spark, tables_dir):
    """Station-data payloads as one row per daily record (before any merge)."""
    return ingest.explode_climate(Snapshot(spark, tables_dir).responses)


def city_baseline(spark, tables_dir):
    """Each city name's mean daily temperature over the last 90 days: the line the
    monthly trend counts days above and below."""
    return rollups.city_baseline(Snapshot(spark, tables_dir).weather_daily, AS_OF, 90)


# ------------------------------------------------------------------ further views and jobs
def patterns_listing(spark, tables_dir):
    return views.patterns_listing(Snapshot(spark, tables_dir).weather_daily, 365, AS_OF)


def observation_texts(spark, tables_dir):
    return views.observation_texts(Snapshot(spark, tables_dir).weather_current)


def station_anomalies(spark, tables_dir):
    return climate.station_anomalies(Snapshot(spark, tables_dir).climate_data, 3.0)


def forecast_skill_trend(spark, tables_dir):
    snap = Snapshot(spark, tables_dir)
    return forecasts.forecast_skill_trend(snap.weather_forecast, snap.weather_current, AS_OF)


def forecast_bias_correction(spark, tables_dir):
    snap = Snapshot(spark, tables_dir)
    return forecasts.forecast_bias_correction(snap.weather_forecast, snap.weather_current, AS_OF, 5)


def weather_alerts(spark, tables_dir):
    return forecasts.weather_alerts(Snapshot(spark, tables_dir).weather_forecast, AS_OF)


def observation_station_match(spark, tables_dir):
    snap = Snapshot(spark, tables_dir)
    return lookups.observation_station_match(snap.weather_daily, snap.stations, snap.climate_data, 50.0)


def temperature_map(spark, tables_dir):
    return lookups.temperature_map(Snapshot(spark, tables_dir).weather_current, 150.0, AS_OF)


def daily_layer_reconciliation(spark, tables_dir):
    snap = Snapshot(spark, tables_dir)
    return health.daily_layer_reconciliation(snap.weather_current, snap.weather_daily)


def data_quality_run(spark, tables_dir):
    snap = Snapshot(spark, tables_dir)
    wh = working_warehouse(spark, tables_dir)
    return jobs.data_quality_run(wh, {name: getattr(snap, name) for name in health.quality_rules()})


def ingest_air_quality(spark, tables_dir):
    wh = working_warehouse(spark, tables_dir)
    jobs.ingest_air_quality(wh, Snapshot(spark, tables_dir).responses, AS_OF)
    return wh.read("air_quality")


# ------------------------------------------------------------------ gaps, near matches and changes
def station_backfill_plan(spark, tables_dir):
    """The station dates of the last year that a collector still has to fetch."""
    snap = Snapshot(spark, tables_dir)
    return coverage.station_backfill_plan(snap.responses, snap.stations, AS_OF.date() - dt.timedelta(days=365), AS_OF.date())


def match_misspelt_places(spark, tables_dir):
    """The known place that each requested name most likely means."""
    snap = Snapshot(spark, tables_dir)
    return names.match_misspelt_places(snap.place_names, snap.locations, 2)


def nearest_places(spark, tables_dir):
    """The three known places nearest to each point, however far away."""
    snap = Snapshot(spark, tables_dir)
    return lookups.nearest_places(snap.points, snap.locations, 3)


def reporting_sessions(spark, tables_dir):
    """When each city's polling ran unbroken, and how long the outages between lasted."""
    return series.reporting_sessions(Snapshot(spark, tables_dir).weather_current, 2.0, AS_OF)


def payload_field_changes(spark, tables_dir):
    """Fields of the landed payloads that appeared, vanished or changed type, by day."""
    return payloads.field_changes(Snapshot(spark, tables_dir).responses)


def trailing_temperature_summary(spark, tables_dir):
    """Store a sketch of each day's readings, then answer trailing ranges from the sketches alone."""
    wh = working_warehouse(spark, tables_dir)
    jobs.refresh_daily_sketches(wh, Snapshot(spark, tables_dir).weather_current)
    return sketches.trailing_summary(wh.read("daily_sketches"), (7, 30, 90, 365), AS_OF)


def station_change_feed(spark, tables_dir):
    """Load the landed station data, and return what that did to each record."""
    wh = working_warehouse(spark, tables_dir, base=("climate_data",))
    jobs.load_station_changes(wh, Snapshot(spark, tables_dir).responses)
    return wh.read("station_changes")


def incremental_trends(spark, tables_dir):
    """Monthly temperature statistics after the daily roll-up, brought up to date from its changes."""
    snap = Snapshot(spark, tables_dir)
    wh = working_warehouse(spark, tables_dir, base=("weather_daily",))
    jobs.store_monthly_statistics(wh)
    jobs.rollup_touched_days(wh, snap.weather_current, as_of=AS_OF, statistics=True)
    return rollups.monthly_statistics(wh.read("monthly_sums"))
