"""Operators over the landed response table.

A collector (outside Spark: the providers allow 60 calls a minute) lands one row per
API call: ``response_id, provider, endpoint, params, body, error, fetched_at``.
These operators decide which calls count, for which tracked city, and expose the
station and catalogue payloads as rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from cirrus.functions.json import is_json
from cirrus.functions.text import blank_to_null, strip_space
from cirrus.functions.time import date_literal
from cirrus.operators.ingest import record_date, station_items
from cirrus.session import resolve_as_of

API_KEY = "appid"


def _accepted(responses: DataFrame) -> Column:
    return F.col("error").isNull() & is_json(F.col("body"))


def mask_key(error: Column, params: Column) -> Column:
    """Error text with the request's API key, and any ``appid=...`` pair, masked."""
    key = params.getItem(API_KEY)
    masked = F.when(key.isNotNull() & (key != ""), F.replace(error, key, F.lit("***"))).otherwise(error)
    return F.regexp_replace(masked, r"(appid=)[^&\s'\"]+", "$1***")


def accept_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split responses into ``(accepted, failed)``.

    Accepted: no error and a body that is valid JSON; stamped with ``extracted_at``
    (the fetch time) and ``source`` (the provider), with the API key dropped from
    ``params``.  Failed rows keep their error text with the key masked.
    """
    ok = _accepted(responses)
    without_key = F.map_filter("params", lambda k, v: k != API_KEY)
    accepted = responses.where(ok).select(
        "response_id", "provider", "endpoint", without_key.alias("params"), "body",
        F.col("fetched_at").alias("extracted_at"), F.col("provider").alias("source"),
    )
    failed = responses.where(~ok).select(
        "response_id", "provider", "endpoint", without_key.alias("params"),
        mask_key(F.col("error"), F.col("params")).alias("error"), "fetched_at",
    )
    return accepted, failed


def tracked_queries(tracked_cities: DataFrame) -> DataFrame:
    """Request texts for the configured cities: ``q, city, country, entries``.

    Names and countries are stripped of surrounding white space of any kind; a
    blank name is dropped; ``q`` is ``city`` or ``city,country``.
    """
    city = strip_space(F.col("city"))
    country = blank_to_null(strip_space(F.col("country")))
    rows = tracked_cities.select(city.alias("city"), country.alias("country")).where(F.col("city") != "")
    q = F.when(F.col("country").isNull(), F.col("city")).otherwise(F.concat_ws(",", "city", "country"))
    return rows.withColumn("q", q).groupBy("q").agg(
        F.min("city").alias("city"), F.min("country").alias("country"),
        F.count(F.lit(1)).alias("entries"),
    )


def source_for_tracked(responses: DataFrame, tracked_cities: DataFrame, endpoint: str) -> DataFrame:
    """Accepted ``openweathermap`` responses of ``endpoint`` whose ``q`` is tracked."""
    wanted = tracked_queries(tracked_cities).select("q")
    landed = responses.where(
        (F.col("provider") == "openweathermap") & (F.col("endpoint") == endpoint) & _accepted(responses)
    ).withColumn("q", F.col("params").getItem("q"))
    # A semi join: a city tracked twice never repeats a response.
    return landed.join(wanted, "q", "left_semi").select(
        "response_id", "q", "body", F.col("fetched_at").alias("extracted_at"), F.col("provider").alias("source"))


def source_current(responses: DataFrame, tracked_cities: DataFrame) -> DataFrame:
    return source_for_tracked(responses, tracked_cities, "weather")


def source_forecast(responses: DataFrame, tracked_cities: DataFrame) -> DataFrame:
    return source_for_tracked(responses, tracked_cities, "forecast")


CATALOGUE_ENDPOINTS = ("datasets", "datacategories", "stations", "locations")


def _int_param(name: str) -> Column:
    return F.col("params").getItem(name).try_cast("int")


def source_catalogue(responses: DataFrame) -> DataFrame:
    """Elements of catalogue responses in list order, up to each call's limit
    (``params['limit']``, else 100 for stations and 1000 otherwise)."""
    landed = responses.where(
        (F.col("provider") == "noaa_cdo") & F.col("endpoint").isin(*CATALOGUE_ENDPOINTS) & _accepted(responses))
    default = F.when(F.col("endpoint") == "stations", F.lit(100)).otherwise(F.lit(1000))
    results = F.from_json("body", "results array<string>").results
    items = landed.select(
        "response_id", "endpoint", F.coalesce(_int_param("limit"), default).alias("_limit"),
        F.posexplode(results).alias("position", "item"),
    )
    return items.where(F.col("position") < F.col("_limit")).select(
        "response_id", "endpoint", F.col("position").cast("int").alias("position"), "item")


def _date_range(start, end, as_of) -> tuple[Column, Column]:
    as_of = resolve_as_of(as_of)
    start = (as_of - dt.timedelta(days=30)).date() if start is None else start
    end = as_of.date() if end is None else end
    return date_literal(start), date_literal(end)


def source_climate(
    responses: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    station_id: str | None = None,
    location_id: str | None = None,
    datatype: str | None = None,
    as_of=None,
) -> DataFrame:
    """Landed station records in ``[start, end]`` matching every argument given.

    Each record carries ``possibly_truncated``: its response holds exactly the
    record limit it asked for, so more records may exist than were delivered.
    """
    lo, hi = _date_range(start, end, as_of)
    items = station_items(responses).withColumns({
        "date": record_date(F.col("date_text")),
        "location_id": F.col("params").getItem("locationid"),
    })
    keep = F.col("date").between(lo, hi)
    for column, wanted in (("station", station_id), ("location_id", location_id), ("datatype", datatype)):
        if wanted is not None:
            keep = keep & (F.col(column) == wanted)
    return items.where(keep).select(
        "response_id", F.col("station").alias("station_id"), "location_id", "date", "datatype", "value",
        F.coalesce("attributes", F.lit("")).alias("attributes"),
        F.col("fetched_at").alias("extracted_at"),
        F.coalesce(F.col("result_count") == _int_param("limit"), F.lit(False)).alias("possibly_truncated"),
    )


DAILY_DATATYPES = ("TMAX", "TMIN", "PRCP", "SNOW")


def source_daily_summaries(
    responses: DataFrame,
    location_id: str = "FIPS:UK",
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    datatypes: Sequence[str] = DAILY_DATATYPES,
    as_of=None,
) -> DataFrame:
    """The scheduled station fetch: the listed datatypes for one location, one scan."""
    lo, hi = _date_range(start, end, as_of)
    items = station_items(responses).withColumns({
        "date": record_date(F.col("date_text")),
        "location_id": F.col("params").getItem("locationid"),
    })
    keep = F.col("date").between(lo, hi) & F.col("datatype").isin(*datatypes) & (F.col("location_id") == location_id)
    return items.where(keep).select(
        "response_id", F.col("station").alias("station_id"), "location_id", "date", "datatype", "value",
        F.coalesce("attributes", F.lit("")).alias("attributes"),
        F.col("fetched_at").alias("extracted_at"),
    )


def truncated_responses(responses: DataFrame) -> DataFrame:
    """Station responses holding exactly their record limit (default 1000)."""
    landed = responses.where((F.col("provider") == "noaa_cdo") & _accepted(responses))
    counted = landed.select(
        "response_id", "endpoint", "params",
        F.coalesce(_int_param("limit"), F.lit(1000)).alias("record_limit"),
        F.size(F.from_json("body", "results array<string>").results).alias("record_count"),
    ).where(F.col("record_count").isNotNull())
    p = F.col("params")
    return counted.where(F.col("record_count") == F.col("record_limit")).select(
        "response_id", "endpoint",
        p.getItem("stationid").alias("station_id"), p.getItem("datatypeid").alias("datatype"),
        p.getItem("startdate").alias("start_date"), p.getItem("enddate").alias("end_date"),
        F.col("record_limit").cast("int").alias("record_limit"),
        F.col("record_count").cast("int").alias("record_count"),
    )


def response_error_summary(responses: DataFrame) -> DataFrame:
    """Calls, failures, unparseable bodies and duplicate bodies per provider, endpoint
    and UTC day.  Bodies are compared by SHA-256 digest so the shuffle carries 32
    bytes per call rather than the body."""
    failed = F.col("error").isNotNull()
    not_json = ~failed & ~is_json(F.col("body"))
    ok = ~failed & ~not_json
    rows = responses.select(
        "provider", "endpoint", F.to_date("fetched_at").alias("date"),
        failed.alias("_failed"), not_json.alias("_not_json"),
        F.when(ok, F.sha2(F.col("body"), 256)).alias("_digest"),
    )
    summary = rows.groupBy("provider", "endpoint", "date").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if("_failed").alias("failed"),
        F.count_if("_not_json").alias("not_json"),
        F.count("_digest").alias("_ok_rows"),
        F.count_distinct("_digest").alias("_distinct"),
    )
    return summary.select(
        "provider", "endpoint", "date", "calls", "failed", "not_json",
        (F.col("calls") - F.col("failed") - F.col("not_json")).alias("ok"),
        (F.col("_ok_rows") - F.col("_distinct")).alias("duplicate_bodies"),
    )
