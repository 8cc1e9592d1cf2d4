"""Figures kept current while observations and forecasts arrive, both in order of their fetch.

``stream_hourly_conditions`` keeps hourly figures of each city.  A reading counts as first fetched,
if that was in time; later versions and copies are recognised by the hour's own list of readings,
which goes once nothing can be in time for that hour any more.

``stream_forecast_errors`` joins two streams: forecast steps and readings near their valid time.
Watermarks on both tell Spark which of them can no longer meet, and it forgets these.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from cirrus.functions.time import hours_between
from cirrus.plans.warehouse import Warehouse
from cirrus.schemas import HOURLY_CONDITIONS, WEATHER_CURRENT, WEATHER_FORECAST, conform
from cirrus.streaming.jobs import _start, _stream

LATENESS_HOURS = 2.0
PAIRED_WITHIN = "90 minutes"
MOST_HOURS_LATE = 6
# Steps lie up to five days ahead of their fetch, readings up to six hours behind.
STEP_DELAY, READING_DELAY = "6 days", "7 hours"


def hours_of(batch: DataFrame, lateness_hours: float = LATENESS_HOURS) -> DataFrame:
    """``id, hour, late, fresh`` for each city and hour of ``batch``: its late rows, and the readings
    that were in time, each as first fetched."""
    late = hours_between(F.col("extracted_at"), F.col("dt")) > lateness_hours
    first = F.min_by(F.struct("dt", "temperature", "wind_speed"), F.when(~late, F.col("extracted_at")))
    single = batch.groupBy("id", "dt").agg(first.alias("reading"), F.count_if(late).alias("late"))
    return single.groupBy("id", F.date_trunc("hour", "dt").alias("hour")).agg(
        F.sum("late").alias("late"), F.collect_list("reading").alias("fresh"))


def changed_hours(
    stored: DataFrame, batch: DataFrame, batch_id: int, lateness_hours: float = LATENESS_HOURS,
) -> DataFrame:
    """The rows of ``stored`` hours that ``batch`` changes, as they are afterwards.

    An hour remembers the last batch it took in, so a batch that comes again does nothing.
    """
    known = stored.select(F.struct(*stored.columns).alias("s"))
    both = hours_of(batch, lateness_hours).join(
        known, F.col("id").eqNullSafe(F.col("s.id")) & (F.col("hour") == F.col("s.hour")), "left",
    ).where("s.batch is null or s.batch < " + str(int(batch_id)))
    before = F.coalesce("s.seen", F.array().cast(HOURLY_CONDITIONS["seen"].dataType))
    new = F.filter("fresh", lambda r: ~F.exists(before, lambda old: old.dt == r.dt))
    merged = both.withColumn("seen", F.concat(before, new))
    measured = F.filter("seen", lambda r: r.temperature.isNotNull())
    total = F.aggregate(measured, F.lit(0.0), lambda t, r: t + r.temperature)
    # An hour that has given up its list keeps its figures; only late rows still come.
    closed = F.col("s.hour").isNotNull() & F.col("s.seen").isNull()
    figures = {
        "readings": F.size("seen").cast("long"),
        "avg_temperature": F.when(F.size(measured) > 0, total / F.size(measured)),
        "max_wind_speed": F.array_max(F.transform("seen", lambda r: r.wind_speed)),
    }
    return conform(merged.select(
        "id", "hour", (F.coalesce("s.late_rows", F.lit(0)) + F.col("late")).alias("late_rows"),
        F.when(~closed, F.col("seen")).alias("seen"), F.lit(batch_id).alias("batch"),
        *[F.when(closed, F.col(f"s.{name}")).otherwise(value).alias(name) for name, value in figures.items()],
    ), HOURLY_CONDITIONS)


def update_hours(wh: Warehouse, batch: DataFrame, batch_id: int, lateness_hours: float = LATENESS_HOURS) -> None:
    """Take a batch into ``hourly_conditions``, and forget the readings of hours that are over."""
    # One value for each day that the batch touches, and the newest fetch.
    touched = batch.agg(F.collect_set(F.to_date("dt").cast("string")), F.max("extracted_at")).first()
    if touched[1] is None:
        return
    over = touched[1] - dt.timedelta(hours=lateness_hours + 1)
    days = {*touched[0], (over - dt.timedelta(days=1)).date().isoformat()}
    stored = conform(wh.read_partitions("hourly_conditions", sorted(days)), HOURLY_CONDITIONS)
    here = batch.select("id", F.date_trunc("hour", "dt").alias("hour")).distinct()
    others = stored.where((F.col("hour") < F.lit(over)) & F.col("seen").isNotNull()).join(here, ["id", "hour"], "left_anti")
    rows = changed_hours(stored, batch, batch_id, lateness_hours).unionByName(others)
    wh.upsert("hourly_conditions", rows.withColumn("seen", F.when(F.col("hour") >= F.lit(over), F.col("seen"))))


def stream_hourly_conditions(
    spark: SparkSession, wh: Warehouse, observations_path: str, checkpoint: str, trigger: dict | None = None,
    max_files: int | None = None, lateness_hours: float = LATENESS_HOURS,
) -> StreamingQuery:
    """Keep ``hourly_conditions`` current from a folder of observation files."""
    return _start(_stream(spark, observations_path, WEATHER_CURRENT, max_files),
                  lambda batch, batch_id: update_hours(wh, batch, batch_id, lateness_hours),
                  checkpoint, "stream_hourly_conditions", trigger)


def paired(steps: DataFrame, observations: DataFrame) -> DataFrame:
    """Each forecast step with the readings of its city around its valid time, and how far off these
    are.  Works on tables and on streams."""
    ahead = steps.where(F.col("temperature").isNotNull() & (F.col("forecast_time") >= F.col("extracted_at"))).select(
        "forecast_id", F.col("extracted_at").alias("issued_at"), F.col("temperature").alias("forecast"), "forecast_time",
        F.substring_index("forecast_id", "_", 1).try_cast("long").alias("city"))
    in_time = hours_between(F.col("extracted_at"), F.col("dt")) <= MOST_HOURS_LATE
    seen = observations.where(F.col("temperature").isNotNull() & in_time).select(
        "id", "dt", F.col("temperature").alias("observed"), F.col("extracted_at").alias("fetched_at"))
    if steps.isStreaming:
        ahead, seen = ahead.withWatermark("forecast_time", STEP_DELAY), seen.withWatermark("dt", READING_DELAY)
    near = F.expr(f"city = id AND dt >= forecast_time - INTERVAL {PAIRED_WITHIN} AND dt <= forecast_time + INTERVAL {PAIRED_WITHIN}")
    return ahead.join(seen, near).select(
        "forecast_id", "issued_at", "id", "forecast_time", "dt", "forecast", "observed",
        (F.col("forecast") - F.col("observed")).alias("error"), "fetched_at")


def stream_forecast_errors(
    spark: SparkSession, wh: Warehouse, forecasts_path: str, observations_path: str, checkpoint: str,
    trigger: dict | None = None, max_files: int | None = None,
) -> StreamingQuery:
    """Keep ``forecast_errors`` current: for each forecast step the error against the reading nearest
    to its valid time.  A nearer reading that comes later takes the place of the one before."""
    away = F.abs(F.unix_micros("dt") - F.unix_micros("forecast_time"))
    nearest_first = [-away, -F.unix_micros("dt"), -F.unix_micros("fetched_at")]
    pairs = paired(_stream(spark, forecasts_path, WEATHER_FORECAST, max_files),
                   _stream(spark, observations_path, WEATHER_CURRENT, max_files))
    return _start(pairs, lambda batch, _: wh.upsert("forecast_errors", batch, latest_by=nearest_first) and None,
                  checkpoint, "stream_forecast_errors", trigger)
