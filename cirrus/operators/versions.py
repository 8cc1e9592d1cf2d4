"""Choosing one stored version per key.

Raw tables keep every fetch of a reading.  The version that counts is the one with the
latest ``extracted_at``.  Selection is ``row_number() = 1`` over a window partitioned by
the key.  The key is a single reading (or forecast step, or station record), so a
window partition holds only that key's few versions however skewed the cities are.
Unlike an aggregate over a struct of the whole row, the window lets Catalyst prune
every column the caller does not use down to the Parquet scan (``raw_json`` is
never read unless asked for), and Spark adds a partial group limit before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str] = ("extracted_at",),
) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    Rows tied on the whole order tuple are interchangeable (any one is returned).
    Column order is preserved.
    """
    keys = list(keys)
    order_cols = [(F.col(c) if isinstance(c, str) else c).desc() for c in order]
    newest_first = Window.partitionBy(*keys).orderBy(*order_cols)
    ranked = df.withColumn("_version", F.row_number().over(newest_first))
    return ranked.where(F.col("_version") == 1).drop("_version")


def readings(weather_current: DataFrame) -> DataFrame:
    """Observations, one per reading ``(id, dt)``: the most recently fetched version."""
    return latest_per_key(weather_current, ["id", "dt"])


def forecast_steps(weather_forecast: DataFrame) -> DataFrame:
    """Forecast steps, one per ``forecast_id``: the step of the newest issue."""
    return latest_per_key(weather_forecast, ["forecast_id"])


def station_records(climate_data: DataFrame) -> DataFrame:
    """Station records, one per ``record_id``: the most recently fetched version."""
    return latest_per_key(climate_data, ["record_id"])
