"""Forecast analytics: accuracy against later observations, revisions across issues
and the daily outlook of each city's newest issue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from cirrus.functions.rows import row_digest
from cirrus.functions.time import ts_literal
from cirrus.operators.versions import forecast_steps, latest_per_key, readings

PAIR_SECONDS = 90 * 60


def forecast_city_id(forecast_id) -> Column:
    """The city id: the integer before ``_`` in the forecast key."""
    return F.substring_index(forecast_id, "_", 1).try_cast("bigint")


def paired_steps(forecast: DataFrame, observations: DataFrame, max_seconds: int = PAIR_SECONDS) -> DataFrame:
    """``id, forecast_time, lead_day, error`` of each issued step (exact copies once) that has a
    reading of its city at most ``max_seconds`` away; the nearest counts, ties to the earlier.

    This is an as-of join written as an equi-join on ``(id, time bucket)``: buckets are
    ``max_seconds`` wide and each step probes its own and both neighbouring buckets, so a step
    meets only the few readings near it, never all readings of its city.
    """
    steps = forecast.select(
        forecast_city_id(F.col("forecast_id")).alias("id"), "forecast_time", "extracted_at",
        F.col("temperature").alias("forecast_temperature"),
        row_digest(forecast.columns).alias("_step"),
    ).dropDuplicates(["_step"])
    obs = readings(observations).where(F.col("temperature").isNotNull()).select(
        "id", "dt", F.col("temperature").alias("observed_temperature"))

    width = max_seconds
    obs = obs.withColumn("_bucket", F.floor(F.unix_seconds("dt") / width))
    probes = steps.withColumn(
        "_bucket",
        F.explode(F.array(*[F.floor(F.unix_seconds("forecast_time") / width) + k for k in (-1, 0, 1)])),
    )
    gap = F.abs(F.unix_micros("dt") - F.unix_micros("forecast_time"))
    pairs = probes.join(obs, ["id", "_bucket"]).where(gap <= max_seconds * 1_000_000)
    nearest = pairs.groupBy("_step", "id", "forecast_time", "extracted_at", "forecast_temperature").agg(
        F.min_by("observed_temperature", F.struct(gap.alias("g"), F.col("dt"))).alias("observed_temperature"))
    return nearest.select("id", "forecast_time", lead_day().alias("lead_day"),
                          (F.col("forecast_temperature") - F.col("observed_temperature")).alias("error"))


def lead_day() -> Column:
    """Whole days between a step's issue and its valid time."""
    return F.floor(
        (F.unix_micros("forecast_time") - F.unix_micros("extracted_at")) / F.lit(86_400_000_000)).cast("int")


def errors() -> list[Column]:
    return [F.count(F.lit(1)).alias("pairs"), F.avg(F.abs("error")).alias("mae"), F.avg("error").alias("bias")]


def forecast_accuracy(
    forecast: DataFrame, observations: DataFrame, as_of: dt.datetime | str | None = None,
    max_seconds: int = PAIR_SECONDS,
) -> DataFrame:
    """Error and bias per city id and lead day, over the steps valid by ``as_of``."""
    past = forecast.where(F.col("forecast_time") <= ts_literal(as_of))
    return paired_steps(past, observations, max_seconds).groupBy("id", "lead_day").agg(*errors())


def forecast_skill_trend(
    forecast: DataFrame, observations: DataFrame, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Error and bias per city id, lead day and calendar month, and the change of the error from
    the month before; no change where that month has no row."""
    past = forecast.where((F.col("forecast_time") <= ts_literal(as_of)) & F.col("temperature").isNotNull())
    monthly = paired_steps(past, observations).groupBy(
        "id", "lead_day", F.year("forecast_time").alias("year"), F.month("forecast_time").alias("month")).agg(*errors())
    number = 12 * F.col("year") + F.col("month")
    months = Window.partitionBy("id", "lead_day").orderBy(number)
    before = F.when(F.lag(number).over(months) == number - 1, F.lag("mae").over(months))
    return monthly.withColumn("mae_change", F.col("mae") - before)


def forecast_bias_correction(
    forecast: DataFrame, observations: DataFrame, as_of: dt.datetime | str | None = None, min_pairs: int = 5,
) -> DataFrame:
    """Upcoming steps with the median past error of their city and lead day taken off; with fewer
    than ``min_pairs`` past errors the temperature stays."""
    now = ts_literal(as_of)
    past = forecast.where((F.col("forecast_time") < now) & F.col("temperature").isNotNull())
    usual = paired_steps(past, observations).groupBy("id", "lead_day").agg(
        F.count(F.lit(1)).alias("pairs"), F.median("error").alias("bias"))
    coming = forecast_steps(forecast).where(F.col("forecast_time") >= now).select(
        "forecast_id", "city_name", "forecast_time", lead_day().alias("lead_day"), "temperature",
        forecast_city_id(F.col("forecast_id")).alias("id"))
    pairs = F.coalesce("pairs", F.lit(0))
    bias = F.when(pairs >= min_pairs, F.col("bias"))
    return coming.join(usual, ["id", "lead_day"], "left").select(
        "forecast_id", "city_name", "forecast_time", "lead_day", "temperature", pairs.cast("long").alias("pairs"),
        bias.alias("bias"), (F.col("temperature") - F.coalesce(bias, F.lit(0.0))).alias("corrected"))


def forecast_revisions(forecast: DataFrame) -> DataFrame:
    """Per forecast key: how many issues, first and last temperature, and spread.

    Where an issue has several rows for a key, the one with the lowest temperature counts.
    """
    issue = F.struct("temperature", "city_name", "forecast_time")
    issues = forecast.groupBy("forecast_id", "extracted_at").agg(F.min(issue).alias("step"))
    return issues.groupBy("forecast_id").agg(
        F.max_by("step", "extracted_at").alias("last"),
        F.count("extracted_at").alias("issues"),
        F.min_by("step.temperature", "extracted_at").alias("first_temperature"),
        (F.max("step.temperature") - F.min("step.temperature")).alias("spread"),
    ).select(
        "forecast_id", "last.city_name", "last.forecast_time", "issues", "first_temperature",
        F.col("last.temperature").alias("last_temperature"),
        (F.col("last.temperature") - F.col("first_temperature")).alias("revision"), "spread",
    )


def newest_issue(forecast: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The steps from ``as_of`` of each city's newest issue, one per key, with ``city``, the
    city id as text."""
    keyed = forecast.withColumn("city", F.substring_index("forecast_id", "_", 1))
    newest = keyed.groupBy("city").agg(F.max("extracted_at").alias("_newest"))
    issue = keyed.where(F.col("forecast_time") >= ts_literal(as_of)).join(newest, "city")
    return latest_per_key(issue.where(F.col("extracted_at") == F.col("_newest")).drop("_newest"), ["forecast_id"])


def weather_alerts(
    forecast: DataFrame, as_of: dt.datetime | str | None = None,
    heat: float = 30.0, frost: float = 0.0, wind: float = 10.0, rain: float = 5.0,
) -> DataFrame:
    """Periods in which a city's newest forecast reaches a threshold: runs of steps three hours
    apart, with the most extreme value (°C, m/s, mm in three hours)."""
    reached = {
        "heat": (F.col("temp_max"), F.col("temp_max") >= heat), "frost": (F.col("temp_min"), F.col("temp_min") <= frost),
        "wind": (F.col("wind_speed"), F.col("wind_speed") >= wind), "rain": (F.col("rain_3h"), F.col("rain_3h") >= rain),
    }
    kinds = F.array(*[F.when(over, F.struct(F.lit(kind).alias("kind"), value.alias("value")))
                      for kind, (value, over) in reached.items()])
    steps = newest_issue(forecast, as_of).select(
        "city", "city_name", "forecast_time", F.explode(F.array_compact(kinds)).alias("k"),
    ).select("city", "city_name", "forecast_time", "k.*")
    in_time = Window.partitionBy("city", "kind").orderBy("forecast_time")
    gap = F.unix_micros("forecast_time") - F.unix_micros(F.lag("forecast_time").over(in_time))
    begins = F.when(gap == 3 * 3_600_000_000, 0).otherwise(1)
    runs = steps.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_time))
    return runs.groupBy("city", "kind", "run").agg(
        F.max("city_name").alias("city_name"), F.min("forecast_time").alias("start_time"),
        F.max("forecast_time").alias("end_time"), F.count(F.lit(1)).alias("steps"),
        F.min("value").alias("least"), F.max("value").alias("most"),
    ).select("city", "city_name", "kind", "start_time", "end_time", "steps",
             F.when(F.col("kind") == "frost", F.col("least")).otherwise(F.col("most")).alias("peak"))


def forecast_daily_outlook(forecast: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Per city key and UTC date, the outlook of the city's newest issue from ``as_of``."""
    steps = newest_issue(forecast, as_of)
    return steps.groupBy("city", F.to_date("forecast_time").alias("date")).agg(
        F.first("city_name", ignorenulls=True).alias("city_name"),
        F.first("country_code", ignorenulls=True).alias("country_code"),
        F.count(F.lit(1)).alias("steps"),
        F.min("temp_min").alias("low"),
        F.max("temp_max").alias("high"),
        F.max("pop").alias("max_pop"),
        F.sum("rain_3h").alias("rain_mm"),
        F.sum("snow_3h").alias("snow_mm"),
        F.mode("weather_main", deterministic=True).alias("condition"),
    )
