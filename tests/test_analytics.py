"""Properties of queries whose results are approximate or learned."""

import math

from pyspark.sql import functions as F
from cirrus.operators.series import temperature_forecast_model
from cirrus.sources.tables import Snapshot


import pytest


def test_forecast_model_beats_persistence(spark, data_root):
    daily = Snapshot(spark, f"{data_root}/sf0.1").weather_daily
    out = temperature_forecast_model(daily, "2024-12-20")
    prev = daily.select("city_name", "country_code", F.date_add("date", 1).alias("date"),
                        F.col("avg_temperature").alias("prev"))
    scored = out.join(prev, ["city_name", "country_code", "date"]).agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("prev") - F.col("actual"))).alias("persistence"),
        F.count(F.lit(1)).alias("n")).first()
    assert scored["n"] == out.count() > 0
    assert scored["model"] <= scored["persistence"]
