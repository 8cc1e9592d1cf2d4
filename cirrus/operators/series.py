"""Per-city daily series: moving averages, heat and cold spells, linear trends and a
next-day temperature model.

All of these run over the clean daily table, which holds at most one row per city,
country and day, so a per-city window is bounded by the length of the history no
matter how skewed the raw observations are.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from cirrus.functions.time import date_literal, hours_between, ts_literal

CITY = ("city_name", "country_code")


def moving_average_temperature(daily: DataFrame, window_days: int = 7) -> DataFrame:
    """Mean of the non-NULL daily means over the calendar days ``[date − n + 1, date]``
    of the same city and country (missing days are not filled)."""
    frame = (
        Window.partitionBy(*CITY).orderBy(F.unix_date("date"))
        .rangeBetween(-(window_days - 1), 0)
    )
    return daily.select(
        "date", "city_name", "country_code", "avg_temperature",
        F.avg("avg_temperature").over(frame).alias("ma_temperature"),
        F.count("avg_temperature").over(frame).alias("value_count"),
    )


def extreme_event_runs(daily: DataFrame, hot: float = 25.0, cold: float = 0.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive heat days (mean ≥ ``hot``) or cold days
    (mean ≤ ``cold``) per city and country; a missing date ends a run.

    Gaps and islands: within one kind, consecutive dates share ``date − row number``.
    """
    t = F.col("avg_temperature")
    kind = F.when(t >= hot, "heat").when(t <= cold, "cold")
    days = daily.select(*CITY, "date", "avg_temperature", kind.alias("kind")).where(F.col("kind").isNotNull())
    order = Window.partitionBy(*CITY, "kind").orderBy("date")
    islands = days.withColumn("_island", F.date_sub("date", F.row_number().over(order)))
    runs = islands.groupBy(*CITY, "kind", "_island").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("avg_temperature").alias("_high"),
        F.min("avg_temperature").alias("_low"),
    )
    return runs.where(F.col("days") >= min_days).select(
        *CITY, "kind", "start_date", "end_date", "days",
        F.when(F.col("kind") == "heat", F.col("_high")).otherwise(F.col("_low")).alias("peak"),
    )


def temperature_trend_slope(daily: DataFrame) -> DataFrame:
    """Least-squares trend of the daily mean per city, in degrees per day; the
    intercept is the fitted value at 1970-01-01."""
    rows = daily.where(F.col("avg_temperature").isNotNull()).select(
        *CITY, "date", F.col("avg_temperature").alias("y"), F.unix_date("date").cast("double").alias("x"))
    fitted = rows.groupBy(*CITY).agg(
        F.count(F.lit(1)).alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.regr_slope("y", "x").alias("_slope"),
        F.regr_intercept("y", "x").alias("_intercept"),
    )
    enough = F.col("first_date") < F.col("last_date")  # two distinct dates at least
    return fitted.select(
        *CITY, "days", "first_date", "last_date",
        F.when(enough, F.col("_slope")).alias("slope"),
        F.when(enough, F.col("_intercept")).alias("intercept"),
    )


# ---------------------------------------------------------------- next-day model
FEATURES = ("day_before", "week", "month", "season")


def _features(daily: DataFrame) -> DataFrame:
    """Features for predicting a day's mean from the city's earlier days only."""
    rows = daily.where(F.col("avg_temperature").isNotNull()).select(
        *CITY, "date", F.col("avg_temperature").alias("y"), F.unix_date("date").alias("_d"))
    by_city = Window.partitionBy(*CITY).orderBy("_d")

    def trailing(days: int):
        return by_city.rangeBetween(-days, -1)

    lag1 = F.avg("y").over(by_city.rangeBetween(-1, -1))
    lag2 = F.avg("y").over(by_city.rangeBetween(-2, -2))
    mean7 = F.avg("y").over(trailing(7))
    mean30 = F.avg("y").over(trailing(30))
    # The same calendar window a year earlier, a seasonal anchor when history allows.
    seasonal = F.avg("y").over(by_city.rangeBetween(-372, -358))
    out = rows.select(*CITY, "date", "y", lag1.alias("lag1"), lag2.alias("_lag2"), mean7.alias("mean7"),
                      mean30.alias("_mean30"), seasonal.alias("_seasonal"))
    def apart(*known: str) -> Column:
        """How the first known value differs from yesterday's."""
        return F.coalesce(*known, "lag1") - F.col("lag1")

    return out.select(
        *CITY, "date", "y", "lag1", (F.col("y") - F.col("lag1")).alias("change"),
        apart("_lag2").alias("day_before"), apart("mean7").alias("week"),
        apart("_mean30", "mean7").alias("month"), apart("_seasonal", "_mean30", "mean7").alias("season"),
    )


# Days of training data at which the fitted correction has about half its weight.
SHRINKAGE = 200.0


def fit_correction(rows: DataFrame, ridge: float = SHRINKAGE) -> np.ndarray:
    """Coefficients for the change from yesterday's value, by ridge regression from distributed
    sums; only the k² sums reach the driver.  With little data they shrink towards zero."""
    cols = ["_one", *FEATURES]
    x = rows.withColumn("_one", F.lit(1.0))
    sums = x.agg(
        *[F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for i, a in enumerate(cols) for b in cols[i:]],
        *[F.sum(F.col(a) * F.col("change")).alias(f"{a}*y") for a in cols],
    ).first()
    k = len(cols)
    xtx = np.zeros((k, k))
    for i, a in enumerate(cols):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = sums[f"{a}*{cols[j]}"] or 0.0
    xty = np.array([sums[f"{a}*y"] or 0.0 for a in cols])
    return np.linalg.solve(xtx + ridge * np.eye(k), xty)


def temperature_forecast_model(daily: DataFrame, cutoff: dt.date | str = "2024-12-20") -> DataFrame:
    """Predict each city's next-day mean temperature, trained on days before ``cutoff`` and
    applied to every later day whose previous day is known.

    The prediction is yesterday's value plus a linear correction from how it differs from the
    day before, the trailing 7- and 30-day means and the same season a year earlier.
    """
    cut = date_literal(cutoff)
    days = _features(daily).where(F.col("lag1").isNotNull())
    coefficients = fit_correction(days.where(F.col("date") < cut))
    predicted = F.col("lag1") + F.lit(float(coefficients[0]))
    for coefficient, name in zip(coefficients[1:], FEATURES):
        predicted += F.lit(float(coefficient)) * F.col(name)
    return days.where(F.col("date") >= cut).select(
        *CITY, "date", F.col("y").alias("actual"), predicted.alias("predicted"))


def reporting_sessions(observations: DataFrame, gap_hours: float = 2.0, as_of=None) -> DataFrame:
    """``id, session_start, session_end, readings, outage_hours``: each unbroken series of a city's
    readings up to ``as_of``, and the hours until the next one begins.

    A series breaks where the next reading comes more than ``gap_hours`` later.  Readings are joined
    into series within each day first, so even a city with very many readings is many tasks' work.
    """
    times = observations.where(F.col("dt") <= ts_literal(as_of)).select("id", "dt").distinct()

    def numbered(rows: DataFrame, *keys: str) -> DataFrame:
        """``rows`` (start, end) with a number that grows by one at each break."""
        in_order = Window.partitionBy(*keys).orderBy("start")
        breaks = hours_between(F.col("start"), F.lag("end").over(in_order)) > gap_hours
        marked = rows.withColumn("_breaks", F.coalesce(breaks, F.lit(False)).cast("int"))
        return marked.withColumn("_series", F.sum("_breaks").over(in_order))

    def joined(rows: DataFrame, *keys: str) -> DataFrame:
        return numbered(rows, *keys).groupBy(*keys, "_series").agg(
            F.min("start").alias("start"), F.max("end").alias("end"), F.sum("readings").alias("readings")).drop("_series")

    single = times.select("id", F.to_date("dt").alias("day"), F.col("dt").alias("start"), F.col("dt").alias("end"),
                          F.lit(1).cast("long").alias("readings"))
    series = joined(joined(single, "id", "day").drop("day"), "id")
    following = F.lead("start").over(Window.partitionBy("id").orderBy("start"))
    return series.select("id", F.col("start").alias("session_start"), F.col("end").alias("session_end"), "readings",
                         hours_between(following, F.col("end")).alias("outage_hours"))
