"""Declared schemas of the six warehouse tables, their keys and partitioning.

Three layers: ``raw`` (landed observations, forecasts, station records), ``clean``
(daily city summaries) and ``analytics`` (monthly trends and condition patterns).
Every partition column is a function of the table key, so a keyed write only touches
the partitions present in its batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, I, L, T, DT = StringType(), DoubleType(), IntegerType(), LongType(), TimestampType(), DateType()

WEATHER_CURRENT = _schema(
    ("id", L), ("city_name", S), ("country_code", S), ("latitude", D), ("longitude", D),
    ("temperature", D), ("feels_like", D), ("temp_min", D), ("temp_max", D),
    ("pressure", I), ("humidity", I), ("visibility", I), ("wind_speed", D), ("wind_deg", I),
    ("clouds_all", I), ("weather_main", S), ("weather_description", S), ("dt", T),
    ("timezone", I), ("sunrise", T), ("sunset", T), ("extracted_at", T), ("source", S),
    ("raw_json", S),
)

WEATHER_FORECAST = _schema(
    ("forecast_id", S), ("city_name", S), ("country_code", S), ("latitude", D), ("longitude", D),
    ("forecast_time", T), ("temperature", D), ("feels_like", D), ("temp_min", D), ("temp_max", D),
    ("pressure", I), ("humidity", I), ("weather_main", S), ("weather_description", S),
    ("clouds_all", I), ("wind_speed", D), ("wind_deg", I), ("visibility", I), ("pop", D),
    ("rain_3h", D), ("snow_3h", D), ("extracted_at", T), ("source", S), ("raw_json", S),
)

CLIMATE_DATA = _schema(
    ("record_id", S), ("station_id", S), ("location_id", S), ("date", DT), ("datatype", S),
    ("value", D), ("attributes", S), ("extracted_at", T), ("source", S), ("raw_json", S),
)

WEATHER_DAILY = _schema(
    ("date", DT), ("city_name", S), ("country_code", S), ("latitude", D), ("longitude", D),
    ("avg_temperature", D), ("min_temperature", D), ("max_temperature", D),
    ("avg_humidity", I), ("avg_pressure", I), ("total_precipitation", D),
    ("avg_wind_speed", D), ("weather_condition", S), ("data_quality_score", D),
    ("record_count", I), ("created_at", T),
)

TEMPERATURE_TRENDS = _schema(
    ("city_name", S), ("country_code", S), ("year", I), ("month", I),
    ("avg_temperature", D), ("min_temperature", D), ("max_temperature", D),
    ("temperature_variance", D), ("days_above_avg", I), ("days_below_avg", I),
    ("created_at", T),
)

WEATHER_PATTERNS = _schema(
    ("city_name", S), ("country_code", S), ("month", I), ("weather_condition", S),
    ("frequency", I), ("avg_temperature", D), ("avg_precipitation", D), ("created_at", T),
)

RESPONSES = StructType([
    StructField("response_id", L, True), StructField("provider", S, True),
    StructField("endpoint", S, True),
    StructField("params", MapType(S, S), True),
    StructField("body", S, True), StructField("error", S, True),
    StructField("fetched_at", T, True),
])


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: layer, schema, key and the derived partition column."""

    layer: str
    name: str
    schema: StructType
    key: tuple[str, ...]
    partition_column: str | None = None
    partition_expr: str | None = None  # SQL expression over the schema's columns, as text

    @property
    def qualified_name(self) -> str:
        return f"{self.layer}.{self.name}"

    def with_partition(self, df: DataFrame) -> DataFrame:
        if self.partition_column is None:
            return df
        return df.withColumn(self.partition_column, F.expr(self.partition_expr))


TABLES: dict[str, TableSpec] = {
    "weather_current": TableSpec(
        "raw", "weather_current", WEATHER_CURRENT, ("id", "dt"), "obs_date", "cast(to_date(dt) AS string)"),
    "weather_forecast": TableSpec(
        "raw", "weather_forecast", WEATHER_FORECAST, ("forecast_id",),
        # The valid time is part of the key text, so the bucket is a function of the key.
        "forecast_date", "cast(to_date(forecast_time) AS string)"),
    "climate_data": TableSpec(
        "raw", "climate_data", CLIMATE_DATA, ("record_id",),
        "record_month", "date_format(date, 'yyyy-MM')"),
    "weather_daily": TableSpec(
        "clean", "weather_daily", WEATHER_DAILY, ("date", "city_name", "country_code"),
        "day", "cast(date AS string)"),
    "temperature_trends": TableSpec(
        "analytics", "temperature_trends", TEMPERATURE_TRENDS,
        ("city_name", "country_code", "year", "month"),
        "period", "format_string('%04d-%02d', year, month)"),
    "weather_patterns": TableSpec(
        "analytics", "weather_patterns", WEATHER_PATTERNS,
        ("city_name", "country_code", "month", "weather_condition")),
}

LATEST_CONDITIONS = _schema(
    ("id", L), ("city_name", S), ("country_code", S), ("temperature", D), ("feels_like", D),
    ("humidity", I), ("pressure", I), ("wind_speed", D), ("weather_main", S),
    ("weather_description", S), ("dt", T), ("extracted_at", T),
)

QUARANTINE = _schema(("response_id", L), ("endpoint", S), ("reason", S), ("fetched_at", T), ("ingested_at", T))

AIR_QUALITY = _schema(
    ("latitude", D), ("longitude", D), ("dt", T), ("aqi", I), ("co", D), ("no2", D), ("o3", D), ("pm2_5", D),
    ("pm10", D), ("extracted_at", T),
)

DAILY_SKETCHES = _schema(("date", DT), ("n", L), ("temperatures", BinaryType()), ("cities", BinaryType()))

STATION_CHANGES = _schema(
    ("record_id", S), ("station_id", S), ("date", DT), ("datatype", S), ("change", S), ("old_value", D),
    ("new_value", D), ("old_attributes", S), ("new_attributes", S),
)

# Exact sums, so that taking a value off leaves no trace of it.
TEMPERATURE, TOTAL, SQUARES = DecimalType(18, 9), DecimalType(38, 9), DecimalType(38, 18)
MONTHLY_SUMS = _schema(
    ("city_name", S), ("country_code", S), ("year", I), ("month", I), ("n_rows", L), ("days", L), ("total", TOTAL),
    ("squares", SQUARES), ("changed_at", T),
)

# Daily rows on their way into the table, each with the temperature of the row it replaces.
DAILY_CHANGES = StructType([
    *WEATHER_DAILY.fields, *_schema(("replaces", BooleanType()), ("old_temperature", D), ("changed_at", T)).fields])

# ``seen`` lists the hour's readings for as long as another version of one can be in time.
HOURLY_CONDITIONS = _schema(
    ("id", L), ("hour", T), ("readings", L), ("late_rows", L), ("avg_temperature", D), ("max_wind_speed", D),
    ("seen", ArrayType(_schema(("dt", T), ("temperature", D), ("wind_speed", D)))), ("batch", L),
)

FORECAST_ERRORS = _schema(
    ("forecast_id", S), ("issued_at", T), ("id", L), ("forecast_time", T), ("dt", T), ("forecast", D), ("observed", D),
    ("error", D), ("fetched_at", T),
)

FAILED_ROWS = _schema(("table_name", S), ("rule", S), ("row", S))

# Tables kept by the streaming, ingestion and analytics jobs beside the six warehouse tables.
SERVING_TABLES: dict[str, TableSpec] = {
    "latest_conditions": TableSpec("clean", "latest_conditions", LATEST_CONDITIONS, ("id",)),
    "air_quality": TableSpec(
        "raw", "air_quality", AIR_QUALITY, ("latitude", "longitude", "dt"),
        "measured_on", "cast(to_date(dt) AS string)"),
    "daily_sketches": TableSpec(
        "analytics", "daily_sketches", DAILY_SKETCHES, ("date",), "sketch_month", "date_format(date, 'yyyy-MM')"),
    "station_changes": TableSpec("raw", "station_changes", STATION_CHANGES, ("record_id",)),
    "monthly_sums": TableSpec(
        "analytics", "monthly_sums", MONTHLY_SUMS, ("city_name", "country_code", "year", "month"),
        "period", "format_string('%04d-%02d', year, month)"),
    "daily_changes": TableSpec("clean", "daily_changes", DAILY_CHANGES, ("date", "city_name", "country_code")),
    "hourly_conditions": TableSpec(
        "analytics", "hourly_conditions", HOURLY_CONDITIONS, ("id", "hour"), "day", "cast(to_date(hour) AS string)"),
    "forecast_errors": TableSpec(
        "analytics", "forecast_errors", FORECAST_ERRORS, ("forecast_id", "issued_at"),
        "forecast_date", "cast(to_date(forecast_time) AS string)"),
    "failed_rows": TableSpec("raw", "failed_rows", FAILED_ROWS, ("table_name", "rule", "row")),
    "quarantine": TableSpec(
        "raw", "quarantine", QUARANTINE, ("response_id",),
        # The fetch time never changes, so a response replayed later meets its own row.
        "fetch_date", "cast(to_date(fetched_at) AS string)"),
}

LAYERS = ("raw", "clean", "analytics")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name, in order, cast to the declared types.

    Missing columns are an error rather than silently filled with NULL.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
