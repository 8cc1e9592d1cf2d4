"""Archive landed payloads as JSON, and read archived JSON documents back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cirrus.functions.json import is_json
from cirrus.session import scratch_path

ARCHIVED = (
    ("openweathermap", "weather", "current_weather"),
    ("openweathermap", "forecast", "forecast"),
    ("noaa_cdo", "data", "noaa_climate"),
)


NOTES = "_publishing"  # Spark passes over such folders when it reads the archive


def archive_rows(responses: DataFrame) -> DataFrame:
    """One row per archivable payload: ``response_id, kind, ingest_date, file_name, body``.

    Weather and forecast files are named ``{kind}_{city}_{yyyyMMdd_HHmmss}.json``
    (the city is the request text before its first comma); station data files
    ``noaa_climate_{startdate}_{enddate}.json``.  Names may repeat; rows never merge.
    """
    kind = F.lit(None).cast("string")
    for provider, endpoint, label in reversed(ARCHIVED):
        kind = F.when((F.col("provider") == provider) & (F.col("endpoint") == endpoint), F.lit(label)).otherwise(kind)
    rows = responses.where(F.col("error").isNull() & is_json(F.col("body"))).withColumn("kind", kind)
    rows = rows.where(F.col("kind").isNotNull())
    city = F.substring_index(F.col("params").getItem("q"), ",", 1)
    stamp = F.date_format("fetched_at", "yyyyMMdd_HHmmss")
    weather_name = F.concat(F.col("kind"), F.lit("_"), city, F.lit("_"), stamp, F.lit(".json"))
    climate_name = F.concat(
        F.lit("noaa_climate_"), F.col("params").getItem("startdate"), F.lit("_"),
        F.col("params").getItem("enddate"), F.lit(".json"))
    return rows.select(
        "response_id", "kind", F.to_date("fetched_at").alias("ingest_date"),
        F.when(F.col("kind") == "noaa_climate", climate_name).otherwise(weather_name).alias("file_name"),
        "body",
    )


def sink_raw_json(responses: DataFrame, path: str) -> DataFrame:
    """Write every archivable payload, unchanged, as JSON records in folders
    ``kind=<kind>/ingest_date=<date>``; returns the archived rows.

    Records are JSON Lines (``response_id``, ``file_name``, ``body`` as text), so one
    file holds many payloads instead of one tiny file per call.  Archiving the same
    responses again changes nothing: the folders a batch touches are rebuilt from
    their stored records and the batch, one record per ``response_id``, and only
    those folders are replaced.

    What is being replaced stands in a staged copy, named in a note in the folder.  If the job
    fails then, the next one first puts that copy in place.
    """
    spark = responses.sparkSession
    for note in _notes(spark, path):
        _replace_folders(spark.read.parquet(spark.read.text(note).first()[0]), path)
        _delete_own(spark, note)
    rows = archive_rows(responses)
    merged = rows
    if _exists(spark, path):
        # One value per kind and day, so that only these folders are read.
        touched = rows.groupBy("kind").agg(F.collect_set("ingest_date").alias("dates")).collect()
        here = F.lit(False)
        for kind, dates in touched:
            here |= (F.col("kind") == kind) & F.col("ingest_date").isin(dates)
        stored = read_raw_archive(spark, path).where(here)
        merged = stored.unionByName(rows)
    merged = merged.dropDuplicates(["response_id"])
    staging = scratch_path(spark, "archive-staging")
    merged.write.parquet(staging)
    note = f"{path.rstrip('/')}/{NOTES}/{uuid.uuid4().hex}"
    spark.createDataFrame([(staging,)], "staging string").coalesce(1).write.text(note)
    _replace_folders(spark.read.parquet(staging), path)
    _delete_own(spark, note)
    _delete_own(spark, staging)
    return rows


def _replace_folders(staged: DataFrame, path: str) -> None:
    """Replace the folders that ``staged`` holds rows for."""
    # Range on (kind, date, id): each task writes a contiguous slice, so a busy day is
    # split over several tasks and a folder still gets few files.
    (staged.repartitionByRange("kind", "ingest_date", "response_id")
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("kind", "ingest_date").json(path))


def _notes(spark: SparkSession, path: str) -> list[str]:
    """Notes of interrupted jobs that were written whole."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{NOTES}")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [str(s.getPath()) for s in fs.listStatus(root)] if fs.exists(root) else []
    return [note for note in found if _exists(spark, f"{note}/_SUCCESS")]


def read_raw_archive(spark: SparkSession, path: str) -> DataFrame:
    schema = "response_id bigint, file_name string, body string, kind string, ingest_date date"
    return spark.read.schema(schema).json(path).select("response_id", "kind", "ingest_date", "file_name", "body")


SCANNED = StructType([StructField("file_name", StringType(), True), StructField("document", StringType(), True)])


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder created by this module in the same call."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def scan_raw_json(spark: SparkSession, path: str) -> DataFrame:
    """One row per file of a folder of (possibly indented, multi-line) JSON documents:
    ``file_name`` (base name) and ``document`` (the text, NULL if not valid JSON).
    A missing folder reads as empty."""
    if not _exists(spark, path):
        return spark.createDataFrame([], SCANNED)
    files = spark.read.text(path, wholetext=True).select(
        F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file_name"), F.col("value"))
    return files.select("file_name", F.when(is_json(F.col("value")), F.col("value")).alias("document"))
