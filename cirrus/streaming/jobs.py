"""Streaming forms of the ingestion and roll-up jobs.

Each job reads a folder of Parquet files as a stream, processes every micro-batch
with the same keyed writes as the batch jobs (``foreachBatch``) and records its
progress in a checkpoint folder, so it can stop and resume without loss or double
counting.  Raw rows are added as versions, so a micro-batch never rewrites the days it
falls in.  The version with the latest ``extracted_at`` counts, whatever the order of
arrival, and a batch delivered twice adds nothing.

``trigger`` defaults to ``availableNow``: process everything landed, then stop; a
scheduler (or ``processingTime``) repeats it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cirrus.operators.rollups import daily_summary
from cirrus.plans import jobs
from cirrus.plans.warehouse import Warehouse
from cirrus.schemas import RESPONSES, WEATHER_CURRENT


def _stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _start(df: DataFrame, handler, checkpoint: str, name: str, trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def ingest_batch(wh: Warehouse, responses: DataFrame, run_time: dt.datetime | str | None = None) -> None:
    """One batch of landed responses into the raw tables (used by the stream and the
    hourly job): quarantine the bad ones, add observations and forecast steps."""
    jobs.ingest_weather_batch(wh, responses, run_time)


def stream_ingest(
    spark: SparkSession, wh: Warehouse, responses_path: str, checkpoint: str,
    trigger: dict | None = None, max_files: int | None = None, run_time: dt.datetime | str | None = None,
) -> StreamingQuery:
    """Keep ``weather_current`` and ``weather_forecast`` current from a folder of
    landed responses."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(wh, batch, run_time)

    return _start(_stream(spark, responses_path, RESPONSES, max_files), handle, checkpoint, "stream_ingest", trigger)


def rollup_batch(wh: Warehouse, observations: DataFrame, run_time=None) -> None:
    """Add a batch of raw observations, then recompute every UTC date it touches
    from all readings stored so far (late rows included) and upsert those days."""
    dates = wh.append_versions("weather_current", observations)
    if not dates:
        return
    stored = wh.read_partitions("weather_current", dates).drop("obs_date")
    wh.upsert("weather_daily", daily_summary(stored, run_time))


def stream_daily_rollup(
    spark: SparkSession, wh: Warehouse, observations_path: str, checkpoint: str,
    trigger: dict | None = None, max_files: int | None = None, run_time: dt.datetime | str | None = None,
) -> StreamingQuery:
    """Keep ``weather_daily`` current from a folder of raw observation files."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rollup_batch(wh, batch, run_time)

    stream = _stream(spark, observations_path, WEATHER_CURRENT, max_files)
    return _start(stream, handle, checkpoint, "stream_daily_rollup", trigger)


LATEST_FIELDS = (
    "city_name", "country_code", "temperature", "feels_like", "humidity", "pressure", "wind_speed",
    "weather_main", "weather_description", "dt", "extracted_at",
)


def stream_latest_conditions(
    spark: SparkSession, wh: Warehouse, observations_path: str, checkpoint: str,
    trigger: dict | None = None, max_files: int | None = None,
) -> StreamingQuery:
    """Keep one row per city id, its newest reading (latest ``dt``, then
    ``extracted_at``), from a folder of raw observation files.

    The newest row per id is a streaming aggregation whose state lives in the
    checkpoint; each trigger's changed ids are merged into ``latest_conditions``.
    """
    stream = _stream(spark, observations_path, WEATHER_CURRENT, max_files)
    latest = stream.groupBy("id").agg(
        F.max_by(F.struct(*LATEST_FIELDS), F.struct("dt", "extracted_at")).alias("r")
    ).select("id", "r.*")

    def handle(batch: DataFrame, batch_id: int) -> None:
        wh.upsert("latest_conditions", batch, latest_by=[F.struct("dt", "extracted_at")])

    writer = (latest.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint).queryName("stream_latest_conditions"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
