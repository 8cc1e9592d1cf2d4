"""Station-record analytics: monthly normals, precipitation, reporting coverage,
extremes and a wide daily view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cirrus.functions.time import days_in_month
from cirrus.operators.versions import station_records


def climate_normals(climate: DataFrame) -> DataFrame:
    """Per station, element and calendar month (all years): count, mean, min, max."""
    rows = station_records(climate)
    return rows.groupBy("station_id", "datatype", F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def precipitation_patterns(climate: DataFrame) -> DataFrame:
    """Monthly precipitation per station: total, wet days, reporting days, wettest day."""
    # Versions first: the latest version of a record decides whether it is precipitation.
    rows = station_records(climate).where(F.col("datatype") == "PRCP")
    return rows.groupBy("station_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("value").alias("total_mm"),
        F.count_if(F.coalesce(F.col("value") > 0, F.lit(False))).alias("wet_days"),
        F.count(F.lit(1)).alias("reporting_days"),
        F.max("value").alias("max_daily_mm"),
    )


def station_coverage(climate: DataFrame) -> DataFrame:
    """Share of the days of each month a station reported each element."""
    rows = station_records(climate)
    per_month = rows.groupBy(
        "station_id", "datatype", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.count_distinct("date").alias("reported_days"))
    return per_month.withColumn("month_days", days_in_month(F.col("year"), F.col("month")).cast("int")).withColumn(
        "coverage", F.col("reported_days") / F.col("month_days"))


def climate_extremes(climate: DataFrame) -> DataFrame:
    """Per station and month: hottest maximum and its date, coldest minimum and its
    date (ties to the earliest date), wettest day and total snowfall."""
    rows = station_records(climate)
    value, date = F.col("value"), F.col("date")

    def of(kind: str):
        return (F.col("datatype") == kind) & value.isNotNull()

    return rows.groupBy("station_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.max(F.when(of("TMAX"), value)).alias("hottest"),
        F.min_by(date, F.when(of("TMAX"), F.struct((-value).alias("v"), date.alias("d")))).alias("hottest_date"),
        F.min(F.when(of("TMIN"), value)).alias("coldest"),
        F.min_by(date, F.when(of("TMIN"), F.struct(value.alias("v"), date.alias("d")))).alias("coldest_date"),
        F.max(F.when(of("PRCP"), value)).alias("wettest"),
        F.sum(F.when(of("SNOW"), value)).alias("snow_total"),
    )


def station_daily_pivot(climate: DataFrame) -> DataFrame:
    """One wide row per station and day: TMAX, TMIN, PRCP and SNOW side by side."""
    rows = station_records(climate)

    def element(kind: str):
        return F.max(F.when(F.col("datatype") == kind, F.col("value"))).alias(kind.lower())

    return rows.groupBy("station_id", "date").agg(
        F.max("location_id").alias("location_id"),
        element("TMAX"), element("TMIN"), element("PRCP"), element("SNOW"),
    )


def station_anomalies(climate: DataFrame, z_min: float = 3.0) -> DataFrame:
    """Each record beside the normal of its station, element and calendar month; an anomaly lies
    at least ``z_min`` standard deviations away.  Without spread there is no score."""
    rows = station_records(climate).where(F.col("value").isNotNull())
    usual = Window.partitionBy("station_id", "datatype", F.month("date"))
    value = F.col("value")
    return rows.select(
        "record_id", "station_id", "datatype", "date", "value",
        F.avg(value).over(usual).alias("normal_mean"), F.stddev_samp(value).over(usual).alias("normal_std"),
        (F.min(value).over(usual) < F.max(value).over(usual)).alias("_varies"),
    ).withColumn("z", F.when(F.col("_varies"), (value - F.col("normal_mean")) / F.col("normal_std"))).withColumn(
        "anomaly", F.coalesce(F.abs("z") >= z_min, F.lit(False))).drop("_varies")


def record_changes(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """What loading ``fresh`` station records does to the ``stored`` ones: each is ``inserted``,
    ``changed`` or ``unchanged``, with its value and attributes before and after.

    Both hold one row for each record.  A record changes if the fresh one was fetched later and its
    value or attributes differ.
    """
    old = stored.select(
        F.col("record_id").alias("_id"), F.col("extracted_at").alias("_fetched"), F.col("value").alias("old_value"),
        F.col("attributes").alias("old_attributes"))
    differs = ~F.col("value").eqNullSafe(F.col("old_value")) | ~F.col("attributes").eqNullSafe(F.col("old_attributes"))
    change = (F.when(F.col("_id").isNull(), "inserted")
              .when((F.col("extracted_at") > F.col("_fetched")) & differs, "changed").otherwise("unchanged"))
    keeps = F.col("change") == "unchanged"
    return fresh.join(old, F.col("record_id") == F.col("_id"), "left").withColumn("change", change).select(
        "record_id", "station_id", "date", "datatype", "change", "old_value",
        F.when(keeps, F.col("old_value")).otherwise(F.col("value")).alias("new_value"), "old_attributes",
        F.when(keeps, F.col("old_attributes")).otherwise(F.col("attributes")).alias("new_attributes"))
