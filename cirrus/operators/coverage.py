"""Which station dates the landed responses cover, and which a collector still has to fetch.

Covered ranges are joined into longer ones, and what lies between them is missing.  Calls are first
reduced to the longest for each start date, so a station that is fetched very often has no more
ranges than the wanted period has days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from cirrus.functions.json import is_json
from cirrus.functions.time import date_literal
from cirrus.sources.responses import DAILY_DATATYPES

DEFAULT_DAYS = 30      # a call without a start date asks for so many days before its fetch
DEFAULT_LIMIT = 1000   # records, unless the call asks for another number


def asked_date(name: str) -> Column:
    """A request parameter as a date; null unless it is a real date written YYYY-MM-DD."""
    text = F.col("params").getItem(name)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def covered_ranges(responses: DataFrame) -> DataFrame:
    """``station_id, datatype, start_date, end_date`` of each station call that returned all it found.

    A call doesn't count if it holds as many records as its limit, or fewer than the provider says
    there are.
    """
    calls = responses.where(
        (F.col("provider") == "noaa_cdo") & (F.col("endpoint") == "data") & F.col("error").isNull()
        & is_json(F.col("body")) & F.col("body").rlike(r"^\s*\{"))
    body = F.from_json("body", "results array<string>, metadata struct<resultset struct<count double>>")
    fetched = F.to_date("fetched_at")
    p = F.col("params")
    read = calls.select(
        p.getItem("stationid").alias("station_id"), p.getItem("datatypeid").alias("datatype"),
        F.coalesce(asked_date("startdate"), F.date_sub(fetched, DEFAULT_DAYS)).alias("start_date"),
        F.coalesce(asked_date("enddate"), fetched).alias("end_date"),
        F.coalesce(p.getItem("limit").try_cast("long"), F.lit(DEFAULT_LIMIT)).alias("most"),
        body.alias("body"))
    found = F.coalesce(F.size("body.results"), F.lit(0))
    whole = (found < F.col("most")) & (found >= F.coalesce("body.metadata.resultset.count", F.lit(0.0)))
    return read.where(whole & (F.col("start_date") <= F.col("end_date"))).select(
        "station_id", "datatype", "start_date", "end_date")


def station_backfill_plan(
    responses: DataFrame, stations: DataFrame, first: dt.date | str, last: dt.date | str,
    datatypes: Sequence[str] = DAILY_DATATYPES,
) -> DataFrame:
    """``station_id, datatype, start_date, end_date, days``: each run of dates from ``first`` to
    ``last`` that no complete response covers, for every station and element."""
    first, last = date_literal(first), date_literal(last)
    wanted = stations.select("station_id", F.explode(F.array(*map(F.lit, datatypes))).alias("datatype"))
    covered = (
        covered_ranges(responses).where((F.col("end_date") >= first) & (F.col("start_date") <= last))
        .groupBy("station_id", "datatype", F.greatest("start_date", first).alias("start_date"))
        .agg(F.max("end_date").alias("end_date")))
    # A range behind the last date closes the last gap.
    behind = F.date_add(last, 1)
    ranges = wanted.join(covered, ["station_id", "datatype"]).unionByName(
        wanted.withColumns({"start_date": behind, "end_date": behind}))
    before = Window.partitionBy("station_id", "datatype").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    gap_start = F.coalesce(F.date_add(F.max("end_date").over(before), 1), first)
    return ranges.withColumn("gap_start", gap_start).where("gap_start < start_date").select(
        "station_id", "datatype", F.col("gap_start").alias("start_date"), F.date_sub("start_date", 1).alias("end_date"),
        F.date_diff("start_date", "gap_start").cast("int").alias("days"))
