"""Dashboard views over the raw, clean and analytics tables.

Each view is a pure function of DataFrames with an explicit as-of instant
``as_of``; the caller decides when to collect.  Where the dashboard keys a view by city
name alone, countries with the same city name are deliberately merged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from cirrus.functions.numeric import percent, round2_half_even
from cirrus.functions.text import one_decimal, thousands, title_case
from cirrus.functions.time import ts_literal
from cirrus.operators.ordering import top_with_position, with_position
from cirrus.operators.rollups import trailing_days, weather_patterns
from cirrus.operators.versions import forecast_steps

LATEST_COLUMNS = (
    "city_name", "country_code", "temperature", "feels_like", "humidity", "pressure",
    "wind_speed", "weather_main", "weather_description", "dt",
)


def newest_per_city(
    observations: DataFrame, columns: Iterable[str] = LATEST_COLUMNS, keys: Sequence[str] = ("city_name",)
) -> DataFrame:
    """Per ``keys`` (by default the city name alone, as the dashboard shows it; NULL is
    one group), the row with the latest ``dt``, then the latest ``extracted_at``, then
    the lowest ``id``.  Pass ``keys=("city_name", "country_code")`` to keep same-named
    cities of different countries apart.

    The latest ``dt`` of each city is a small hash aggregate.  Only the rows that have it, a
    few for each city, are compared further.
    """
    keys = list(keys)
    columns = [c for c in columns if c not in keys]
    latest = observations.groupBy(*keys).agg(F.max("dt").alias("_latest")).select(
        *[F.col(k).alias(f"_of_{k}") for k in keys], "_latest")
    same_city = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    newest = observations.select(*dict.fromkeys([*keys, *columns, "id", "dt", "extracted_at"])).join(
        latest, [*same_city, F.col("dt").eqNullSafe(F.col("_latest"))])
    rank = F.struct("extracted_at", (-F.col("id")).alias("_neg_id"))
    picked = newest.groupBy(*keys).agg(F.max_by(F.struct(*columns), rank).alias("_row"))
    ordered = [c for c in LATEST_COLUMNS if c in keys or c in columns] + [c for c in columns if c not in LATEST_COLUMNS]
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in ordered])


def latest_weather(observations: DataFrame, keys: Sequence[str] = ("city_name",)) -> DataFrame:
    return newest_per_city(observations, keys=keys)


def current_tiles(observations: DataFrame) -> DataFrame:
    """Display text for each city's latest-conditions tile."""
    latest = newest_per_city(observations)
    return latest.select(
        "city_name",
        F.concat(one_decimal(F.col("temperature")), F.lit("°C")).alias("temp_text"),
        F.concat(F.lit("Feels like "), one_decimal(F.col("feels_like")), F.lit("°C")).alias("feels_text"),
        F.concat(F.col("humidity").cast("string"), F.lit("%")).alias("humidity_text"),
        F.concat(one_decimal(F.col("wind_speed")), F.lit(" m/s")).alias("wind_text"),
        title_case(F.col("weather_description")).alias("conditions"),
    )


def observation_texts(observations: DataFrame) -> DataFrame:
    """The texts that stand for an observation elsewhere: the request that fetched it, its file
    in the landing area, its key, and how a page shows its conditions and visibility."""
    place = F.when(F.coalesce("country_code", F.lit("")) == "", F.col("city_name")).otherwise(
        F.concat("city_name", F.lit(","), "country_code"))
    return observations.select(
        "id", "dt", "extracted_at", place.alias("request_text"),
        F.concat(F.lit("current_weather_"), "city_name", F.lit("_"),
                 F.date_format("extracted_at", "yyyyMMdd_HHmmss"), F.lit(".json")).alias("file_name"),
        F.concat(F.col("id").cast("string"), F.lit("_"), F.unix_seconds("dt").cast("string")).alias("record_key"),
        title_case(F.col("weather_description")).alias("conditions"),
        thousands(F.col("visibility")).alias("visibility_text"),
    )


def last_updated(observations: DataFrame) -> DataFrame:
    newest = observations.agg(F.max("dt").alias("last_updated"))
    return newest.select(
        "last_updated", F.date_format("last_updated", "yyyy-MM-dd HH:mm:ss").alias("last_updated_text")
    )


DAILY_LISTING = (
    "date", "city_name", "country_code", "avg_temperature", "min_temperature",
    "max_temperature", "avg_humidity", "avg_pressure", "avg_wind_speed", "weather_condition",
)


def of_cities(rows: DataFrame, cities: Iterable[str] | None) -> DataFrame:
    """The rows of the selected city names; all rows without a selection."""
    return rows if cities is None else rows.where(F.col("city_name").isin(list(cities)))


def daily_history(
    daily: DataFrame, days: int = 30, as_of=None, cities: Iterable[str] | None = None
) -> DataFrame:
    """Daily rows of the trailing ``days``, newest date first, then city and country."""
    rows = of_cities(trailing_days(daily, days, as_of), cities).select(*DAILY_LISTING)
    return with_position(rows, [F.desc("date"), F.asc("city_name"), F.asc("country_code")],
                         group=F.col("date"), group_order=F.desc)


TREND_LISTING = (
    "city_name", "country_code", "year", "month", "avg_temperature", "min_temperature",
    "max_temperature", "temperature_variance", "days_above_avg", "days_below_avg",
)


def trends_listing(trends: DataFrame) -> DataFrame:
    rows = trends.select(*TREND_LISTING)
    return with_position(rows, [F.desc("year"), F.desc("month"), F.asc("city_name"), F.asc("country_code")],
                         group=12 * F.col("year") + F.col("month"), group_order=F.desc)


def patterns_listing(
    daily: DataFrame, days: int = 365, as_of=None, cities: Iterable[str] | None = None
) -> DataFrame:
    """The trailing year's condition patterns by city, month, condition and country."""
    order = [F.asc("city_name"), F.asc("month"), F.asc_nulls_last("weather_condition"), F.asc("country_code")]
    # Names that begin alike follow each other.
    listed = with_position(weather_patterns(of_cities(daily, cities), as_of, days), order, group=F.substring("city_name", 1, 2))
    return listed.select("position", "city_name", "month", "weather_condition", "frequency", "avg_temperature",
                         "avg_precipitation")


def upcoming_steps(forecast: DataFrame, as_of=None) -> DataFrame:
    """Current forecast steps (newest issue per key) valid at or after ``as_of``.

    Versions are resolved before the time filter: a later issue may move a step's
    stored valid time, and only the newest version decides.  The resolution prunes
    the scan to the columns the caller uses.
    """
    return forecast_steps(forecast).where(F.col("forecast_time") >= ts_literal(as_of))


def _upcoming_order() -> list[Column]:
    return [F.asc_nulls_last("city_name"), F.asc("forecast_time"), F.asc("forecast_id")]


def upcoming_forecast(
    forecast: DataFrame, limit: int = 200, as_of=None, cities: Iterable[str] | None = None
) -> DataFrame:
    """The first ``limit`` upcoming steps over all (selected) cities, by city, time and key."""
    steps = of_cities(upcoming_steps(forecast, as_of), cities).select(
        "forecast_id", "city_name", "forecast_time", "temperature", "weather_main",
        "weather_description", F.col("pop").alias("precipitation_probability"), "wind_speed",
    )
    return top_with_position(steps, _upcoming_order(), limit)


def forecast_by_day(
    forecast: DataFrame, limit: int = 200, days: int = 5, as_of=None, cities: Iterable[str] | None = None
) -> DataFrame:
    """The shown upcoming steps grouped into each city's first ``days`` forecast dates."""
    shown = upcoming_forecast(forecast, limit, as_of, cities)
    ranked = shown.withColumn("date", F.to_date("forecast_time")).withColumn(
        "day_rank", F.dense_rank().over(Window.partitionBy("city_name").orderBy("date")).cast("int")
    )
    return ranked.where(F.col("day_rank") <= days).select(
        "forecast_id", "city_name", "date", "day_rank",
        F.date_format("forecast_time", "HH:mm").alias("time"),
        "temperature", "weather_description",
        percent(F.col("precipitation_probability")).alias("rain_percent"),
    )


def default_cities(daily: DataFrame, days: int = 30, count: int = 3, as_of=None) -> DataFrame:
    """The cities preselected in the daily view: most recent rows first, then by name."""
    latest = trailing_days(daily, days, as_of).groupBy("city_name").agg(F.max("date").alias("latest_date"))
    return top_with_position(latest, [F.desc("latest_date"), F.asc("city_name")], count)


def _first_non_null_newest(col: str) -> Column:
    newest_first = F.struct((-F.col("year")).alias("y"), (-F.col("month")).alias("m"), "country_code")
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), newest_first)).alias(col)


def latest_trends(trends: DataFrame, whole_row: bool = False) -> DataFrame:
    """Per city name, each column's first non-NULL value taking the newest month first
    (then country), so a newest month with no variance shows an older month's.

    ``whole_row=True`` returns the newest row as it is instead (NULLs kept).
    """
    columns = [c for c in TREND_LISTING if c != "city_name"]
    if whole_row:
        newest_first = F.struct((-F.col("year")).alias("y"), (-F.col("month")).alias("m"), "country_code")
        picked = trends.groupBy("city_name").agg(F.min_by(F.struct(*columns), newest_first).alias("_r"))
        return picked.select("city_name", *[F.col(f"_r.{c}").alias(c) for c in columns])
    return trends.groupBy("city_name").agg(*[_first_non_null_newest(c) for c in columns])


def variance_ranking(trends: DataFrame) -> DataFrame:
    latest = latest_trends(trends).select(
        "city_name", "temperature_variance", "days_above_avg", "days_below_avg")
    return with_position(latest, [F.desc_nulls_last("temperature_variance"), F.asc("city_name")],
                         group=F.floor("temperature_variance"), group_order=F.desc_nulls_last)


def city_summary(
    daily: DataFrame, days: int = 30, cities: Iterable[str] | None = None, as_of=None,
    keys: Sequence[str] = ("city_name",),
) -> DataFrame:
    """Per selected city name (or ``keys``) over the trailing window; every value
    rounded to 2 places."""
    rows = of_cities(trailing_days(daily, days, as_of), cities)
    return rows.groupBy(*keys).agg(
        round2_half_even(F.avg("avg_temperature")).alias("avg_temp"),
        round2_half_even(F.min("avg_temperature")).alias("min_temp"),
        round2_half_even(F.max("avg_temperature")).alias("max_temp"),
        round2_half_even(F.avg("avg_humidity")).alias("avg_humidity"),
        round2_half_even(F.avg("avg_wind_speed")).alias("avg_wind"),
    )


def condition_distribution(
    daily: DataFrame, days: int = 30, as_of=None, keys: Sequence[str] = ("city_name",),
    cities: Iterable[str] | None = None,
) -> DataFrame:
    """Days per selected city name (or ``keys``) and condition in the trailing window; rows
    with a NULL key or condition are left out."""
    keep = F.col("weather_condition").isNotNull()
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    rows = of_cities(trailing_days(daily, days, as_of), cities).where(keep)
    return rows.groupBy(*keys, "weather_condition").agg(F.count(F.lit(1)).alias("days"))


MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]


def condition_heatmap(daily: DataFrame, city: str, days: int = 365, as_of=None) -> DataFrame:
    """Condition × month matrix for one city name: the mean, over the city's countries
    that have a count, of days per condition and calendar month; 0 where none."""
    counts = (
        trailing_days(daily, days, as_of)
        .where((F.col("city_name") == city) & F.col("weather_condition").isNotNull())
        .groupBy("country_code", F.month("date").alias("month"), "weather_condition")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    matrix = counts.groupBy("weather_condition").pivot("month", list(range(1, 13))).agg(F.avg("frequency"))
    return matrix.select(
        "weather_condition",
        *[F.coalesce(F.col(str(m)).cast("double"), F.lit(0.0)).alias(MONTH_COLUMNS[m - 1]) for m in range(1, 13)],
    )


def distinct_cities(daily: DataFrame, forecast: DataFrame, days: int = 365, as_of=None) -> DataFrame:
    """City names offered by the daily, forecast and pattern views."""
    def names(df: DataFrame, view: str) -> DataFrame:
        return df.where(F.col("city_name").isNotNull()).select(F.lit(view).alias("view"), "city_name").distinct()

    return names(daily, "daily").unionByName(names(forecast, "forecast")).unionByName(
        names(trailing_days(daily, days, as_of), "patterns"))


def temperature_band(
    daily: DataFrame, days: int = 30, as_of=None, cities: Iterable[str] | None = None
) -> DataFrame:
    """Outline of each city's min-to-max band: maxima newest first, then minima back.

    A city's window holds at most one row per day and country, so the per-city
    window below is bounded by the window length.
    """
    rows = of_cities(trailing_days(daily, days, as_of), cities)
    by_city = Window.partitionBy("city_name")
    ordered = by_city.orderBy(F.desc("date"), F.asc("country_code"))
    numbered = rows.select(
        "city_name", "date", "max_temperature", "min_temperature",
        (F.row_number().over(ordered) - 1).alias("k"),
        F.count(F.lit(1)).over(by_city).alias("n"),
    )
    points = F.array(
        F.struct(F.col("k").alias("point"), F.col("max_temperature").alias("value")),
        F.struct((2 * F.col("n") - 1 - F.col("k")).alias("point"), F.col("min_temperature").alias("value")),
    )
    band = numbered.select("city_name", "date", F.explode(points).alias("p"))
    return band.select("city_name", F.col("p.point").cast("int").alias("point"), "date", F.col("p.value").alias("value"))
