"""Daily city summaries and the monthly analytics tables.

``daily_summary`` rolls observations up to one row per UTC day and city;
``temperature_trends`` and ``weather_patterns`` aggregate those days by month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from cirrus.functions.numeric import count_when, round_half_even_int
from cirrus.functions.time import ts_literal, window_start
from cirrus.operators.versions import readings
from cirrus.schemas import (
    DAILY_CHANGES, MONTHLY_SUMS, SQUARES, TEMPERATURE, TEMPERATURE_TRENDS, TOTAL, WEATHER_DAILY, WEATHER_PATTERNS, conform,
)

DAILY_KEY = ("date", "city_name", "country_code")
TREND_KEY = ("city_name", "country_code", "year", "month")


def _run_time(run_time: dt.datetime | str | None) -> Column:
    """The job's run instant, now by default."""
    return ts_literal(run_time)


def daily_summary(
    observations: DataFrame,
    run_time: dt.datetime | str | None = None,
    deduplicate: bool = True,
) -> DataFrame:
    """One row per (UTC date of ``dt``, city_name, country_code).

    Readings are first reduced to one per ``(id, dt)`` (latest fetch).  Rows without a
    city or country are left out.  Coordinates come from the earliest reading (by
    ``dt``, then ``id``) that has them; humidity and pressure means are rounded half to
    even into integers; the condition is the most frequent non-NULL ``weather_main``,
    ties to the smallest string.  Precipitation and quality are constants (0 and 1),
    as the observation payload carries neither.
    """
    rows = readings(observations) if deduplicate else observations
    rows = rows.where(F.col("city_name").isNotNull() & F.col("country_code").isNotNull())
    has_coords = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    first_with_coords = F.min_by(
        F.struct("latitude", "longitude"), F.when(has_coords, F.struct("dt", "id"))
    )
    daily = (
        rows.groupBy(F.to_date("dt").alias("date"), "city_name", "country_code")
        .agg(
            first_with_coords.alias("_coords"),
            F.avg("temperature").alias("avg_temperature"),
            F.min("temp_min").alias("min_temperature"),
            F.max("temp_max").alias("max_temperature"),
            round_half_even_int(F.avg("humidity")).alias("avg_humidity"),
            round_half_even_int(F.avg("pressure")).alias("avg_pressure"),
            F.avg("wind_speed").alias("avg_wind_speed"),
            F.mode("weather_main", deterministic=True).alias("weather_condition"),
            F.count(F.lit(1)).cast("int").alias("record_count"),
        )
        .withColumns({
            "latitude": F.col("_coords.latitude"),
            "longitude": F.col("_coords.longitude"),
            "total_precipitation": F.lit(0.0),
            "data_quality_score": F.lit(1.0),
            "created_at": _run_time(run_time),
        })
    )
    return conform(daily, WEATHER_DAILY)


def trailing_days(df: DataFrame, days: int, as_of=None, column: str = "date") -> DataFrame:
    """Rows dated on or after the as-of date minus ``days``; no upper bound."""
    return df.where(F.col(column) >= window_start(as_of, days))


def temperature_trends(
    daily: DataFrame,
    as_of: dt.datetime | str | None = None,
    days: int = 90,
    run_time: dt.datetime | str | None = None,
    whole_months: bool = False,
    baseline_keys: tuple[str, ...] = ("city_name",),
) -> DataFrame:
    """Monthly temperature statistics for the trailing ``days`` of daily rows.

    The baseline is each city name's mean daily temperature over the whole window
    (countries together, unless ``baseline_keys`` adds the country); days strictly
    above or below it are counted per month.
    With ``whole_months`` the window starts on the first day of its first month, so a
    month is never replaced by its remainder.
    """
    start = window_start(as_of, days)
    if whole_months:
        start = F.trunc(start, "month")
    window = daily.where(F.col("date") >= start).select(
        "city_name", "country_code", "date", "avg_temperature", "min_temperature", "max_temperature"
    )
    # The daily table holds one row per city and day, so a city's partition is bounded by
    # the window length however skewed the raw observations are.
    baseline = F.avg("avg_temperature").over(Window.partitionBy(*baseline_keys))
    scored = window.withColumn("_baseline", baseline)
    trends = (
        scored.groupBy(
            "city_name", "country_code",
            F.year("date").alias("year"), F.month("date").alias("month"),
        )
        .agg(
            F.avg("avg_temperature").alias("avg_temperature"),
            F.min("min_temperature").alias("min_temperature"),
            F.max("max_temperature").alias("max_temperature"),
            F.var_samp("avg_temperature").alias("temperature_variance"),
            count_when(F.col("avg_temperature") > F.col("_baseline")).cast("int").alias("days_above_avg"),
            count_when(F.col("avg_temperature") < F.col("_baseline")).cast("int").alias("days_below_avg"),
        )
        .withColumn("created_at", _run_time(as_of if run_time is None else run_time))
    )
    return conform(trends, TEMPERATURE_TRENDS)


def city_baseline(daily: DataFrame, as_of: dt.datetime | str | None = None, days: int = 90) -> DataFrame:
    """Per city name (countries together): mean daily temperature over the trailing
    window and the number of daily rows behind it."""
    return trailing_days(daily, days, as_of).groupBy("city_name").agg(
        F.avg("avg_temperature").alias("baseline_temperature"),
        F.count(F.lit(1)).alias("days"),
    )


# ------------------------------------------------------------------ statistics kept by difference
def _sums(rows: DataFrame, n_rows: Column, new: Column, old: Column) -> DataFrame:
    """What ``rows`` add to the sums of each city and month, where ``old`` values go as ``new`` come."""
    def change(value) -> Column:
        return F.coalesce(F.sum(value(new)), F.lit(0)) - F.coalesce(F.sum(value(old)), F.lit(0))

    return rows.groupBy("city_name", "country_code", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum(n_rows).alias("n_rows"), change(lambda t: t.isNotNull().cast("long")).alias("days"),
        change(lambda t: t).cast(TOTAL).alias("total"), change(lambda t: (t * t).cast(SQUARES)).cast(SQUARES).alias("squares"),
        F.max("changed_at").alias("changed_at"))


def monthly_sums(daily: DataFrame) -> DataFrame:
    """Days, temperatures and squared temperatures of each city and month, added up exactly."""
    rows = daily.withColumn("changed_at", F.lit(None).cast("timestamp"))
    none = F.lit(None).cast(TEMPERATURE)
    return conform(_sums(rows, F.lit(1).cast("long"), F.col("avg_temperature").cast(TEMPERATURE), none), MONTHLY_SUMS)


def daily_changes(stored: DataFrame, fresh: DataFrame, changed_at) -> DataFrame:
    """``fresh`` daily rows, each with the temperature of the ``stored`` row that it replaces."""
    old = stored.select(*[F.col(k).alias(f"_{k}") for k in DAILY_KEY], F.col("avg_temperature").alias("old_temperature"),
                        F.lit(True).alias("replaces")).dropDuplicates([f"_{k}" for k in DAILY_KEY])
    match = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in DAILY_KEY]
    rows = fresh.join(old, match, "left").withColumns(
        {"replaces": F.coalesce("replaces", F.lit(False)), "changed_at": ts_literal(changed_at)})
    return conform(rows, DAILY_CHANGES)


def changed_sums(sums: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows of ``sums`` that ``changes`` alter, as they are afterwards.

    Sums remember their last change, so changes that they have already taken in do nothing.
    """
    added = _sums(changes, (~F.col("replaces")).cast("long"), F.col("avg_temperature").cast(TEMPERATURE),
                  F.col("old_temperature").cast(TEMPERATURE))
    known = sums.select(F.struct(*sums.columns).alias("s"))
    both = added.join(known, [F.col(k).eqNullSafe(F.col(f"s.{k}")) for k in TREND_KEY], "left")
    due = F.col("s.changed_at").isNull() | (F.col("s.changed_at") < F.col("changed_at"))
    return conform(both.where(due).select(
        *TREND_KEY, "changed_at",
        *[(F.coalesce(f"s.{c}", F.lit(0)) + F.col(c)).alias(c) for c in ("n_rows", "days", "total", "squares")]), MONTHLY_SUMS)


def monthly_statistics(sums: DataFrame) -> DataFrame:
    """Mean and sample variance of each city's daily temperatures by month, from their sums."""
    days, total = F.col("days"), F.col("total").cast("double")
    apart = F.greatest(F.col("squares").cast("double") - total * total / days, F.lit(0.0))
    return sums.select(
        *TREND_KEY, "days", F.when(days > 0, total / days).alias("avg_temperature"),
        F.when(days > 1, apart / (days - 1)).alias("temperature_variance"))


def weather_patterns(
    daily: DataFrame,
    as_of: dt.datetime | str | None = None,
    days: int = 365,
    run_time: dt.datetime | str | None = None,
) -> DataFrame:
    """Days per (city, country, calendar month, condition) over the trailing year.

    The month has no year, so the same month of two years merges; a NULL condition
    is a group of its own.
    """
    window = trailing_days(daily, days, as_of)
    patterns = (
        window.groupBy("city_name", "country_code", F.month("date").alias("month"), "weather_condition")
        .agg(
            F.count(F.lit(1)).cast("int").alias("frequency"),
            F.avg("avg_temperature").alias("avg_temperature"),
            F.avg("total_precipitation").alias("avg_precipitation"),
        )
        .withColumn("created_at", _run_time(as_of if run_time is None else run_time))
    )
    return conform(patterns, WEATHER_PATTERNS)


def touched_dates(observations: DataFrame, since: Column) -> DataFrame:
    """UTC dates of readings fetched at or after ``since`` (one row per date).

    A reading's counted version is its latest fetch, so it was fetched at or after
    ``since`` exactly when some stored version was: no version resolution needed.
    """
    return observations.where(F.col("extracted_at") >= since).select(F.to_date("dt").alias("date")).distinct()


def replace_by_key(stored: DataFrame, fresh: DataFrame, keys) -> DataFrame:
    """Upsert in DataFrame form: stored rows whose key is not in ``fresh``, plus ``fresh``."""
    keys = list(keys)
    fresh_keys = fresh.select([F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    # NULL-safe: a NULL key part matches a NULL key part.
    match = [stored[k].eqNullSafe(fresh_keys[f"_k_{k}"]) for k in keys]
    kept = stored.join(fresh_keys, match, "left_anti")
    return kept.unionByName(fresh.select(*stored.columns))


__all__ = [
    "DAILY_KEY", "TREND_KEY", "daily_summary", "city_baseline", "trailing_days", "temperature_trends",
    "weather_patterns", "touched_dates", "replace_by_key",
]
