"""Health-page figures: table sizes, stage status and data freshness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cirrus.functions.json import is_json
from cirrus.operators.versions import readings


def _count(df: DataFrame, **labels: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("record_count")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "record_count")


def layer_counts(observations: DataFrame, daily: DataFrame, trends: DataFrame) -> DataFrame:
    """Stored rows of the raw observation, clean daily and analytics trend tables."""
    return (
        _count(observations, layer="raw", table_name="weather_current")
        .unionByName(_count(daily, layer="clean", table_name="weather_daily"))
        .unionByName(_count(trends, layer="analytics", table_name="temperature_trends"))
    )


def stage_status(observations: DataFrame, daily: DataFrame, trends: DataFrame) -> DataFrame:
    """A stage is Active once its table holds a row."""
    def stage(df: DataFrame, name: str, idle: str) -> DataFrame:
        return _count(df, stage=name).select(
            "stage",
            F.when(F.col("record_count") > 0, "Active").otherwise(idle).alias("status"),
            "record_count",
        )

    return (
        stage(observations, "Weather Ingestion", "No data")
        .unionByName(stage(daily, "Data Transformation", "Pending"))
        .unionByName(stage(trends, "Analytics Generation", "Pending"))
    )


def data_freshness(observations: DataFrame, daily: DataFrame, forecast: DataFrame) -> DataFrame:
    """Newest record time and row count per table (the daily date as midnight UTC)."""
    def fresh(df: DataFrame, label: str, newest) -> DataFrame:
        return df.agg(newest.alias("latest_record"), F.count(F.lit(1)).alias("record_count")).select(
            F.lit(label).alias("data_type"), "latest_record", "record_count")

    return (
        fresh(observations, "Current Weather", F.max("dt"))
        .unionByName(fresh(daily, "Daily Weather", F.max("date").cast("timestamp")))
        .unionByName(fresh(forecast, "Weather Forecast", F.max("forecast_time")))
    )


def daily_layer_reconciliation(observations: DataFrame, daily: DataFrame) -> DataFrame:
    """Every city-day of the readings or the daily table, and whether the daily row is missing,
    orphaned, stale or current."""
    key = ["date", "city_name", "country_code"]
    seen = readings(observations).where(F.col("city_name").isNotNull() & F.col("country_code").isNotNull())
    counted = seen.groupBy(F.to_date("dt").alias("date"), "city_name", "country_code").agg(
        F.count(F.lit(1)).alias("readings"), F.max("extracted_at").alias("last_fetched"))
    stored = daily.select(*key, "record_count", "created_at", F.lit(True).alias("_stored"))
    changed = F.coalesce((F.col("record_count") != F.col("readings")) | (F.col("last_fetched") > F.col("created_at")),
                         F.lit(True))
    status = (
        F.when(F.col("_stored").isNull(), "missing").when(F.col("readings").isNull(), "orphaned")
        .when(changed, "stale").otherwise("current"))
    return counted.join(stored, key, "full").select(
        *key, F.coalesce("readings", F.lit(0)).cast("long").alias("readings"), "record_count", "last_fetched",
        "created_at", status.alias("status"))


PLAUSIBLE = (-60.0, 60.0)  # °C


def quality_rules() -> dict[str, dict[str, Column]]:
    """For each table, the condition under which a row fails each rule."""
    def outside(column: str) -> Column:
        return ~F.col(column).between(*PLAUSIBLE)

    later = lambda a, b: F.col(a) > F.col(b)
    return {
        "responses": {"complete": F.col("error").isNotNull() | ~is_json(F.col("body"))},
        "weather_current": {
            "present": F.col("temperature").isNull(), "range": outside("temperature"),
            "order": later("temp_min", "temp_max"), "time": later("dt", "extracted_at")},
        "weather_forecast": {
            "present": F.col("temperature").isNull(), "range": outside("temperature"),
            "order": later("temp_min", "temp_max"), "time": later("extracted_at", "forecast_time")},
        "weather_daily": {
            "present": F.col("avg_temperature").isNull(), "range": outside("avg_temperature"),
            "order": later("min_temperature", "max_temperature")},
        "climate_data": {
            "present": F.col("value").isNull(), "time": F.col("date") > F.to_date("extracted_at")},
    }


def check_quality(tables: dict[str, DataFrame], max_rate: float = 0.01) -> DataFrame:
    """One row per table and rule: rows checked and failed, and whether the rate is within
    ``max_rate``; an empty table has no rate.  Each table is read once."""
    results = None
    for table, rules in quality_rules().items():
        counts = tables[table].agg(
            F.count(F.lit(1)).alias("checked"), *[F.count_if(failed).alias(rule) for rule, failed in rules.items()])
        rows = counts.select(F.lit(table).alias("table_name"), "checked", F.inline(F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("failed")) for rule in rules])))
        results = rows if results is None else results.unionByName(rows)
    rate = F.when(F.col("checked") > 0, F.col("failed") / F.col("checked"))
    return results.select("table_name", "rule", "checked", "failed", rate.alias("rate"),
                          (rate <= max_rate).alias("passed"))


def failing_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row that fails a rule, as JSON with its table and the rule; once for each rule."""
    results = None
    for table, rules in quality_rules().items():
        failed = F.array_compact(F.array(*[F.when(condition, F.lit(rule)) for rule, condition in rules.items()]))
        rows = tables[table].select(
            F.lit(table).alias("table_name"), F.explode(failed).alias("rule"),
            F.to_json(F.struct(*tables[table].columns)).alias("row"))
        results = rows if results is None else results.unionByName(rows)
    return results
