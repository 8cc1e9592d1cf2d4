"""The scheduled jobs, as functions of a :class:`Warehouse` and landed inputs.

* ``rebuild_daily``: the whole clean daily table from all raw observations;
* ``rollup_touched_days``: recompute and upsert only the days that new fetches touched;
* ``refresh_trends`` / ``refresh_patterns``: the two monthly analytics tables;
* ``weather_ingestion_run`` / ``climate_analysis_run``: the hourly and daily jobs.

Every job takes an ``as_of`` instant, now by default; ``run_time`` (stamped as ``created_at``)
defaults to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from cirrus.functions.time import ts_literal
from cirrus.operators.ingest import (
    FAILURES, check_current, check_forecast, explode_air_quality, explode_climate, explode_forecast, flatten_current,
)
from cirrus.operators.health import check_quality, failing_rows
from cirrus.operators.climate import record_changes
from cirrus.operators.rollups import (
    changed_sums, daily_changes, daily_summary, monthly_sums, temperature_trends, touched_dates, weather_patterns,
)
from cirrus.operators.sketches import daily_sketches
from cirrus.operators.versions import station_records
from cirrus.schemas import DAILY_CHANGES
from cirrus.sources.responses import accept_responses as split_responses, tracked_queries
from cirrus.plans.warehouse import Warehouse
from cirrus.session import resolve_as_of


def rebuild_daily(wh: Warehouse, observations: DataFrame | None = None, run_time=None) -> None:
    """Replace the clean daily table with the roll-up of all observations."""
    obs = wh.read("weather_current") if observations is None else observations
    wh.replace("weather_daily", daily_summary(obs, run_time), reads_target=False)


def rollup_touched_days(
    wh: Warehouse,
    observations: DataFrame | None = None,
    since: dt.datetime | str | None = None,
    as_of: dt.datetime | str | None = None,
    run_time=None,
    dates: list[str] | None = None,
    statistics: bool = False,
) -> list[str]:
    """Recompute the daily rows of every UTC date holding a reading fetched at or after
    ``since`` (default ``as_of`` − 24 h) and upsert them; returns the dates touched.

    Late readings count: a date is recomputed from all of its readings, however late
    they were fetched.  Only the touched dates' observations are read.  A caller that
    just merged a batch passes the ``dates`` it rewrote, which skips the search.  With
    ``statistics`` the monthly sums are brought up to date from the changed rows.
    """
    as_of = resolve_as_of(as_of)
    since = as_of - dt.timedelta(hours=24) if since is None else resolve_as_of(since)
    if dates is not None and observations is None:
        if not dates:
            return []
        touched = wh.read_partitions("weather_current", dates).drop("obs_date")
        _store_days(wh, daily_summary(touched, run_time if run_time is not None else as_of), dates, as_of, statistics)
        return sorted(dates)
    if observations is None:
        obs = wh.read("weather_current", with_partition=True)
    else:
        obs = observations
        day_of = F.to_date("dt").cast("string")
    # One value per touched day: bounded by the days a fetch window spans.
    dates = [r[0].isoformat() for r in touched_dates(obs, ts_literal(since)).collect()]
    if not dates:
        return []
    if observations is None:
        touched = wh.read_partitions("weather_current", dates).drop("obs_date")
    else:
        # The range of days reaches the scan, the exact list then picks among them.
        first, last = min(dates), dt.date.fromisoformat(max(dates)) + dt.timedelta(days=1)
        in_range = (F.col("dt") >= ts_literal(first)) & (F.col("dt") < ts_literal(last.isoformat()))
        touched = obs.where(in_range & day_of.isin(dates))
    _store_days(wh, daily_summary(touched, run_time if run_time is not None else as_of), dates, as_of, statistics)
    return sorted(dates)


def _store_days(wh: Warehouse, fresh: DataFrame, dates: list[str], as_of, statistics: bool) -> None:
    """Upsert daily rows, and with ``statistics`` the monthly sums too.

    The changes are written down first.  If the job fails between the two tables, the next run
    finds them and finishes both.
    """
    if not statistics:
        wh.upsert("weather_daily", fresh)
        return
    left = wh.read("daily_changes")
    if not left.isEmpty():
        apply_daily_changes(wh, left)
    stored = wh.read_partitions("weather_daily", dates)
    wh.replace("daily_changes", daily_changes(stored, fresh, as_of), reads_target=False)
    apply_daily_changes(wh, wh.read("daily_changes"))
    wh.replace("daily_changes", wh.spark.createDataFrame([], DAILY_CHANGES), reads_target=False)


def apply_daily_changes(wh: Warehouse, changes: DataFrame) -> None:
    """Bring changed daily rows into the daily table and the monthly sums; doing so again changes
    nothing."""
    wh.upsert("weather_daily", changes)
    months = [r[0] for r in changes.select(F.date_format("date", "yyyy-MM")).distinct().collect()]
    wh.upsert("monthly_sums", changed_sums(wh.read_partitions("monthly_sums", months), changes))


def store_monthly_statistics(wh: Warehouse) -> None:
    """Compute the monthly sums from the whole daily table, once; later changes are added to them."""
    wh.replace("monthly_sums", monthly_sums(wh.read("weather_daily")), reads_target=False)


def refresh_daily_sketches(wh: Warehouse, observations: DataFrame) -> None:
    """Store the sketches of every day that ``observations`` holds.  They replace stored ones, so
    a day's readings must all be there."""
    wh.upsert("daily_sketches", daily_sketches(observations))


def refresh_trends(
    wh: Warehouse, as_of=None, days: int = 90, run_time=None, whole_months: bool = False,
    daily: DataFrame | None = None,
) -> None:
    """Upsert the monthly trend rows of the trailing window; other months survive.
    The daily rows come from the warehouse unless ``daily`` is given."""
    daily = wh.read("weather_daily") if daily is None else daily
    trends = temperature_trends(daily, as_of, days, run_time if run_time is not None else as_of, whole_months)
    wh.upsert("temperature_trends", trends)


def refresh_patterns(
    wh: Warehouse, as_of=None, days: int = 365, run_time=None, daily: DataFrame | None = None,
) -> None:
    """Replace the whole pattern table with the trailing year's condition counts."""
    daily = wh.read("weather_daily") if daily is None else daily
    patterns = weather_patterns(daily, as_of, days, run_time if run_time is not None else as_of)
    wh.replace("weather_patterns", patterns, reads_target=False)


# ------------------------------------------------------------------ ingestion
def quarantine(wh: Warehouse, rejected: DataFrame, run_time=None) -> None:
    """Set responses aside with their reasons.  The first entry of a response stays, so a
    replay changes nothing."""
    stamped = rejected.withColumn("ingested_at", ts_literal(run_time))
    wh.upsert("quarantine", stamped, latest_by=[-F.unix_micros("ingested_at")])


def accept_responses(wh: Warehouse, responses: DataFrame, run_time=None) -> DataFrame:
    """The accepted responses; failed ones are quarantined with their error text, any API key
    in it masked."""
    accepted, failed = split_responses(responses)
    reason = F.coalesce("error", F.lit("body is not JSON"))
    quarantine(wh, failed.select("response_id", "endpoint", reason.alias("reason"), "fetched_at"), run_time)
    return accepted


def ingest_current_observations(wh: Warehouse, responses: DataFrame, run_time=None) -> list[str]:
    """Validate and flatten current-weather responses, quarantine the bad ones and merge
    the rows into ``weather_current`` (only the dates present in the batch are
    rewritten; the latest fetch of a reading wins).  Returns the dates rewritten."""
    checked = check_current(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows, rejected = flatten_current(responses, checked)
        quarantine(wh, rejected, run_time)
        dates = wh.upsert("weather_current", rows, latest_by=["extracted_at"])
    finally:
        checked.unpersist()
    return dates


def ingest_forecasts(wh: Warehouse, responses: DataFrame, run_time=None) -> list[str]:
    """Validate forecast responses (a bad step rejects its whole response), explode the
    rest into steps and merge them into ``weather_forecast`` by forecast key."""
    checked = check_forecast(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        steps, rejected = explode_forecast(responses, checked)
        quarantine(wh, rejected, run_time)
        dates = wh.upsert("weather_forecast", steps, latest_by=["extracted_at"])
    finally:
        checked.unpersist()
    return dates


def ingest_weather_batch(
    wh: Warehouse, responses: DataFrame, run_time=None, tracked_cities: DataFrame | None = None,
) -> tuple[list[str], dict[str, int]]:
    """One batch of landed current and forecast responses into the raw tables.

    Each response is checked and parsed once.  Rejects of both kinds are quarantined in one write;
    observations and forecast steps are added as new versions, so no stored day is rewritten.
    With ``tracked_cities`` only what was asked for these cities is loaded; failed responses are
    quarantined whatever their city.  Returns the observation dates, and the rows by step.
    """
    def chosen(checked: DataFrame) -> DataFrame:
        if tracked_cities is None:
            return checked
        wanted = tracked_queries(tracked_cities).select(F.col("q").alias("_wanted"))
        marked = checked.join(wanted, F.col("params")["q"] == F.col("_wanted"), "left")
        return marked.where(F.col("_wanted").isNotNull() | F.col("reason").isin(*FAILURES))

    current = chosen(check_current(responses)).persist(StorageLevel.MEMORY_AND_DISK)
    forecast = chosen(check_forecast(responses)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows, bad_current = flatten_current(responses, current)
        steps, bad_forecast = explode_forecast(responses, forecast)
        rejected = bad_current.unionByName(bad_forecast)
        quarantine(wh, rejected, run_time)
        dates = wh.append_versions("weather_current", rows)
        wh.append_versions("weather_forecast", steps)
        counts = {"quarantined": rejected.count(), "observations": rows.count(), "forecast_steps": steps.count()}
    finally:
        current.unpersist()
        forecast.unpersist()
    return dates, counts


def ingest_air_quality(wh: Warehouse, responses: DataFrame, run_time=None) -> None:
    """Merge air-quality responses by place and time, the latest fetch winning; bad responses
    are quarantined."""
    rows, rejected = explode_air_quality(responses)
    quarantine(wh, rejected, run_time)
    wh.upsert("air_quality", rows, latest_by=["extracted_at"])


def data_quality_run(wh: Warehouse, tables: dict[str, DataFrame], max_rate: float = 0.01) -> DataFrame:
    """Check every table's rules and set the failing rows aside in ``failed_rows``."""
    wh.replace("failed_rows", failing_rows(tables), reads_target=False)
    return check_quality(tables, max_rate)


def ingest_climate(wh: Warehouse, responses: DataFrame) -> None:
    """Turn station-data responses into daily records and merge them by record key.
    A malformed item fails the job before anything is written."""
    wh.upsert("climate_data", explode_climate(responses), latest_by=["extracted_at"])


def load_station_changes(wh: Warehouse, responses: DataFrame) -> None:
    """Load landed station data, and store in ``station_changes`` what that does to each record.

    Only inserted and changed records are written, and only the months that they lie in are read.
    """
    fresh = station_records(explode_climate(responses)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        months = [r[0] for r in fresh.select(F.date_format("date", "yyyy-MM")).distinct().collect()]
        stored = station_records(wh.read_partitions("climate_data", months))
        wh.replace("station_changes", record_changes(fresh, stored), reads_target=False)
        news = wh.read("station_changes").where("change <> 'unchanged'").select("record_id")
        wh.upsert("climate_data", fresh.join(news, "record_id", "left_semi"), latest_by=["extracted_at"])
    finally:
        fresh.unpersist()


def weather_ingestion_run(
    wh: Warehouse, responses: DataFrame, tracked_cities: DataFrame | None = None, as_of=None, since=None,
) -> DataFrame:
    """The hourly job: load landed observations and forecasts (for tracked cities when a list is
    given), then roll up the days they fall in.

    ``since`` leaves out responses fetched earlier; landed data split by time is then not read.
    Returns one row per step with the rows that it handled in this run.
    """
    as_of = resolve_as_of(as_of)
    if since is not None:
        responses = responses.where(F.col("fetched_at") >= ts_literal(since))
    dates, counts = ingest_weather_batch(wh, responses, as_of, tracked_cities)
    touched = rollup_touched_days(wh, as_of=as_of, dates=dates)
    counts |= {"days_rolled_up": len(touched), "daily_rows": wh.read_partitions("weather_daily", touched).count()}
    return wh.spark.createDataFrame(list(counts.items()), "step string, rows long")


def climate_analysis_run(wh: Warehouse, responses: DataFrame, as_of=None, daily: DataFrame | None = None) -> DataFrame:
    """The daily job: load landed station records, upsert the monthly trends of the
    last 90 days and replace the condition pattern table.  Returns row counts."""
    ingest_climate(wh, responses)
    refresh_trends(wh, as_of, daily=daily)
    refresh_patterns(wh, as_of, daily=daily)
    report = [
        ("climate_data_rows", wh.read("climate_data").count()),
        ("temperature_trends_rows", wh.read("temperature_trends").count()),
        ("weather_patterns_rows", wh.read("weather_patterns").count()),
    ]
    return wh.spark.createDataFrame(report, "step string, rows long")


def compact_observations(wh: Warehouse) -> None:
    """Rewrite ``weather_current`` keeping one row per reading, its latest fetch."""
    wh.rewrite_partitions("weather_current", latest_by=["extracted_at"])


def compact_forecasts(wh: Warehouse) -> None:
    """Rewrite ``weather_forecast`` keeping one row per forecast step, its latest issue."""
    wh.rewrite_partitions("weather_forecast", latest_by=["extracted_at"])


def retention_purge(wh: Warehouse, keep_days: int = 730, as_of=None) -> str:
    """Drop whole UTC days of observations before ``as_of``'s date − ``keep_days``
    (each expired day partition is cleared; kept days are not rewritten); returns the
    first kept date."""
    first_kept = (resolve_as_of(as_of).date() - dt.timedelta(days=keep_days)).isoformat()
    wh.drop_partitions_before("weather_current", first_kept)
    return first_kept
