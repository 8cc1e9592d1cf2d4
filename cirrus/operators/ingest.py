"""Validate landed payloads and flatten them into raw-table rows.

Three payload kinds arrive in the response table (``provider``, ``endpoint``,
``params``, ``body``, ``error``, ``fetched_at``):

* current weather (``openweathermap``/``weather``): one payload, one observation row;
* five-day forecasts (``openweathermap``/``forecast``): one row per 3-hour step;
* station data (``noaa_cdo``/``data``): one row per daily record.

Bodies are parsed once with a declared schema.  A value of the wrong JSON type (text
for a number, ``10.5`` for an integer) marks the record corrupt, so validation is a
column test rather than Python code.  A bad current or forecast payload is
quarantined whole with a reason; the rest load unaffected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from cirrus.functions.arrays import first_element
from cirrus.functions.json import CORRUPT, is_json, json_type, parse_strict
from cirrus.functions.time import epoch_to_timestamp
from cirrus.schemas import AIR_QUALITY, CLIMATE_DATA, WEATHER_CURRENT, WEATHER_FORECAST, conform


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, I, L = StringType(), DoubleType(), IntegerType(), LongType()
CONDITIONS = ArrayType(_struct(("main", S), ("description", S)))
MAIN = _struct(("temp", D), ("feels_like", D), ("temp_min", D), ("temp_max", D),
               ("pressure", I), ("humidity", I))
WIND = _struct(("speed", D), ("deg", I))
CLOUDS = _struct(("all", I))
COORD = _struct(("lat", D), ("lon", D))

CURRENT_PAYLOAD = _struct(
    ("id", L), ("name", S), ("dt", L), ("timezone", I), ("visibility", I), ("coord", COORD),
    ("sys", _struct(("country", S), ("sunrise", L), ("sunset", L))),
    ("main", MAIN), ("wind", WIND), ("clouds", CLOUDS), ("weather", CONDITIONS),
)

FORECAST_STEP = _struct(
    ("dt", L), ("main", MAIN), ("weather", CONDITIONS), ("clouds", CLOUDS), ("wind", WIND),
    ("visibility", I), ("pop", D), ("rain", _struct(("3h", D))), ("snow", _struct(("3h", D))),
)

# The step list is kept as JSON text per item, so each row can keep its own item.
FORECAST_PAYLOAD = _struct(
    ("city", _struct(("id", L), ("name", S), ("country", S), ("coord", COORD))),
    ("list", ArrayType(S)),
)

STATION_RECORD = _struct(("station", S), ("date", S), ("datatype", S), ("value", D), ("attributes", S))
RESULTS_TEXT = _struct(("results", ArrayType(S)))

CURRENT_REQUIRED = (
    "id", "name", "dt", "timezone", "coord.lat", "coord.lon", "sys.country", "sys.sunrise",
    "sys.sunset", "main.temp", "main.feels_like", "main.temp_min", "main.temp_max",
    "main.pressure", "main.humidity", "wind.speed", "clouds.all", "weather",
)
FORECAST_REQUIRED = ("city.id", "city.name", "city.country", "city.coord.lat", "city.coord.lon", "list")
STEP_REQUIRED = (
    "dt", "main.temp", "main.feels_like", "main.temp_min", "main.temp_max", "main.pressure",
    "main.humidity", "weather", "clouds.all", "wind.speed",
)


REJECTED = ("response_id", "endpoint", "reason", "fetched_at")
# Reasons of responses that hold no payload at all.
FAILURES = ("request failed", "empty body", "body is not JSON")


def _field(parent: Column, path: str) -> Column:
    for part in path.split("."):
        parent = parent.getField(part)
    return parent


def _not_text(text: Column, *paths: str) -> Column:
    """Whether a value at one of ``paths`` has a JSON type other than text; the parser would
    turn it into text."""
    wrong = [F.coalesce(json_type(text, path) != "STRING", F.lit(False)) for path in paths]
    return F.array_contains(F.array(*wrong), True)


def _odd_conditions(text: Column) -> Column:
    """Whether an entry of the weather list has a name or description that is no text."""
    kind = json_type(text, "$.weather")
    return F.coalesce(kind.rlike(r"\b(main|description): (?!STRING|VOID)"), F.lit(False))


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The text of the first failing check, NULL when all pass."""
    return F.coalesce(*[F.when(failed, F.lit(reason)) for failed, reason in checks], F.lit(None).cast("string"))


def _of(responses: DataFrame, provider: str, endpoints: tuple[str, ...]) -> DataFrame:
    return responses.where((F.col("provider") == provider) & F.col("endpoint").isin(*endpoints))


# ------------------------------------------------------------------ current weather
def _checked_current(responses: DataFrame) -> DataFrame:
    p = F.col("_p")
    checks = [
        *zip((F.col("error").isNotNull(), F.col("body").isNull(), ~is_json(F.col("body")) | p.isNull()), FAILURES),
        (p.getField(CORRUPT).isNotNull(), "a field has the wrong JSON type or the body is not an object"),
    ]
    checks += [(_field(p, f).isNull(), f"missing {f}") for f in CURRENT_REQUIRED]
    checks.append((_not_text(F.col("body"), "$.name", "$.sys.country") | _odd_conditions(F.col("body")),
                   "a text field is no text"))
    checks.append((F.size(p.weather) == 0, "empty weather list"))
    return (
        _of(responses, "openweathermap", ("weather",))
        .withColumn("_p", parse_strict(F.col("body"), CURRENT_PAYLOAD))
        .withColumn("reason", _first_reason(checks))
    )


def check_current(responses: DataFrame) -> DataFrame:
    """Current-weather responses parsed once, each with its rejection ``reason`` (NULL
    when accepted); feed it to :func:`flatten_current` to avoid parsing again."""
    return _checked_current(responses)


def flatten_current(responses: DataFrame, checked: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Current-weather responses → ``(observations, rejected)``.

    ``observations`` has the raw observation schema, one row per accepted payload;
    ``rejected`` has ``response_id, endpoint, reason, fetched_at``.  Pass ``checked`` (from
    :func:`check_current`, possibly persisted) to reuse one parse for both outputs.
    """
    checked = _checked_current(responses) if checked is None else checked
    ok = checked.where(F.col("reason").isNull())
    p = F.col("_p")
    condition = first_element(p.weather)
    rows = ok.select(
        p.id.alias("id"), p.getField("name").alias("city_name"), p.sys.country.alias("country_code"),
        p.coord.lat.alias("latitude"), p.coord.lon.alias("longitude"),
        p.main.temp.alias("temperature"), p.main.feels_like.alias("feels_like"),
        p.main.temp_min.alias("temp_min"), p.main.temp_max.alias("temp_max"),
        p.main.pressure.alias("pressure"), p.main.humidity.alias("humidity"),
        p.visibility.alias("visibility"), p.wind.speed.alias("wind_speed"),
        p.wind.deg.alias("wind_deg"), p.clouds.getField("all").alias("clouds_all"),
        condition.main.alias("weather_main"), condition.description.alias("weather_description"),
        epoch_to_timestamp(p.dt).alias("dt"), p.timezone.alias("timezone"),
        epoch_to_timestamp(p.sys.sunrise).alias("sunrise"), epoch_to_timestamp(p.sys.sunset).alias("sunset"),
        F.col("fetched_at").alias("extracted_at"), F.col("provider").alias("source"),
        F.col("body").alias("raw_json"),
    )
    rejected = checked.where(F.col("reason").isNotNull()).select(*REJECTED)
    return conform(rows, WEATHER_CURRENT), rejected


# ------------------------------------------------------------------ forecasts
def _checked_forecast(responses: DataFrame) -> DataFrame:
    p = F.col("_p")
    steps = F.col("_steps")
    step_ok = F.forall(
        steps,
        lambda s: s.getField(CORRUPT).isNull()
        & (F.size(s.weather) > 0)
        & F.forall(F.array(*[_field(s, f).isNotNull() for f in STEP_REQUIRED]), lambda b: b),
    )
    checks = [
        *zip((F.col("error").isNotNull(), F.col("body").isNull(), ~is_json(F.col("body")) | p.isNull()), FAILURES),
        (p.getField(CORRUPT).isNotNull(), "a field has the wrong JSON type or the body is not an object"),
    ]
    checks += [(_field(p, f).isNull(), f"missing {f}") for f in FORECAST_REQUIRED]
    odd_step = F.exists(p.getField("list"), _odd_conditions)
    checks.append((_not_text(F.col("body"), "$.city.name", "$.city.country") | odd_step, "a text field is no text"))
    # forall over a NULL array is NULL; treat that as a failure, never as a pass.
    checks.append((~F.coalesce(step_ok, F.lit(False)), "a forecast step is missing a field or has a wrong type"))
    return (
        _of(responses, "openweathermap", ("forecast",))
        .withColumn("_p", parse_strict(F.col("body"), FORECAST_PAYLOAD))
        .withColumn("_steps", F.transform(F.col("_p.list"), lambda t: parse_strict(t, FORECAST_STEP)))
        .withColumn("reason", _first_reason(checks))
    )


def check_forecast(responses: DataFrame) -> DataFrame:
    """Forecast responses parsed once, each with its rejection ``reason``."""
    return _checked_forecast(responses)


def explode_forecast(responses: DataFrame, checked: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Forecast responses → ``(steps, rejected)``: one row per 3-hour step of every
    accepted payload; a payload with any bad step is rejected whole."""
    checked = _checked_forecast(responses) if checked is None else checked
    ok = checked.where(F.col("reason").isNull())
    items = ok.select(
        "_p.city", "fetched_at", "provider",
        F.explode(F.arrays_zip(F.col("_steps").alias("s"), F.col("_p.list").alias("text"))).alias("_i"),
    )
    s = F.col("_i.s")
    condition = first_element(s.weather)
    rows = items.select(
        F.concat(F.col("city.id").cast("string"), F.lit("_"), s.dt.cast("string")).alias("forecast_id"),
        F.col("city.name").alias("city_name"), F.col("city.country").alias("country_code"),
        F.col("city.coord.lat").alias("latitude"), F.col("city.coord.lon").alias("longitude"),
        epoch_to_timestamp(s.dt).alias("forecast_time"),
        s.main.temp.alias("temperature"), s.main.feels_like.alias("feels_like"),
        s.main.temp_min.alias("temp_min"), s.main.temp_max.alias("temp_max"),
        s.main.pressure.alias("pressure"), s.main.humidity.alias("humidity"),
        condition.main.alias("weather_main"), condition.description.alias("weather_description"),
        s.clouds.getField("all").alias("clouds_all"), s.wind.speed.alias("wind_speed"),
        s.wind.deg.alias("wind_deg"), s.visibility.alias("visibility"),
        F.coalesce(s.pop, F.lit(0.0)).alias("pop"),
        F.coalesce(s.rain.getField("3h"), F.lit(0.0)).alias("rain_3h"),
        F.coalesce(s.snow.getField("3h"), F.lit(0.0)).alias("snow_3h"),
        F.col("fetched_at").alias("extracted_at"), F.col("provider").alias("source"),
        F.col("_i.text").alias("raw_json"),
    )
    rejected = checked.where(F.col("reason").isNotNull()).select(*REJECTED)
    return conform(rows, WEATHER_FORECAST), rejected


def quarantine_payloads(responses: DataFrame) -> DataFrame:
    """Current and forecast responses that cannot be loaded, each with a reason."""
    return (
        _checked_current(responses).where(F.col("reason").isNotNull())
        .select("response_id", "endpoint", "reason")
        .unionByName(
            _checked_forecast(responses).where(F.col("reason").isNotNull())
            .select("response_id", "endpoint", "reason"))
    )


# ------------------------------------------------------------------ air quality
POLLUTANTS = ("co", "no2", "o3", "pm2_5", "pm10")
AIR_STEP = _struct(("dt", L), ("main", _struct(("aqi", I))), ("components", _struct(*[(p, D) for p in POLLUTANTS])))
AIR_PAYLOAD = _struct(("coord", COORD), ("list", ArrayType(AIR_STEP)))


def explode_air_quality(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Air-quality responses → ``(measurements, rejected)``, one measurement per list item; a
    response with any bad item is rejected whole."""
    p = F.col("_p")
    item_ok = F.forall(p.getField("list"), lambda i: i.dt.isNotNull() & i.main.aqi.isNotNull())
    checks = [
        (F.col("error").isNotNull(), "request failed"),
        (~is_json(F.col("body")) | p.isNull(), "body is not JSON"),
        (p.getField(CORRUPT).isNotNull(), "a field has the wrong JSON type or the body is not an object"),
        (p.coord.lat.isNull() | p.coord.lon.isNull(), "missing coord"),
        (~F.coalesce(item_ok, F.lit(False)), "missing list, or an item without dt or main.aqi"),
    ]
    checked = (
        _of(responses, "openweathermap", ("air_pollution",))
        .withColumn("_p", parse_strict(F.col("body"), AIR_PAYLOAD))
        .withColumn("reason", _first_reason(checks))
    )
    items = checked.where(F.col("reason").isNull()).select("_p.coord", "fetched_at", F.explode("_p.list").alias("i"))
    rows = items.select(
        F.col("coord.lat").alias("latitude"), F.col("coord.lon").alias("longitude"),
        epoch_to_timestamp(F.col("i.dt")).alias("dt"), F.col("i.main.aqi").alias("aqi"),
        *[F.col(f"i.components.{p}").alias(p) for p in POLLUTANTS], F.col("fetched_at").alias("extracted_at"))
    return conform(rows, AIR_QUALITY), checked.where(F.col("reason").isNotNull()).select(*REJECTED)


# ------------------------------------------------------------------ station records
def station_items(responses: DataFrame) -> DataFrame:
    """Every ``results`` item of accepted station-data responses, typed and as text.

    Columns: the response's ``response_id, params, fetched_at, provider``, the item
    fields ``station, date_text, datatype, value, attributes``, the item's JSON text
    ``item`` and ``result_count`` (items in its response).
    """
    data = _of(responses, "noaa_cdo", ("data",)).where(F.col("error").isNull() & is_json(F.col("body")))
    parsed = data.withColumn("_results", F.from_json("body", RESULTS_TEXT).results)
    items = parsed.select(
        "response_id", "params", "fetched_at", "provider",
        F.size("_results").alias("result_count"),
        F.explode("_results").alias("item"),
    )
    r = F.from_json(F.col("item"), STATION_RECORD)
    return items.withColumn("_r", r).select(
        "response_id", "params", "fetched_at", "provider", "result_count", "item",
        F.col("_r.station").alias("station"), F.col("_r.date").alias("date_text"),
        F.col("_r.datatype").alias("datatype"), F.col("_r.value").alias("value"),
        F.col("_r.attributes").alias("attributes"),
    )


def record_date(date_text: Column) -> Column:
    """The record's date: the first ten characters of its date text."""
    return F.try_to_date(F.substring(date_text, 1, 10), "yyyy-MM-dd")


def explode_climate(responses: DataFrame, fail_on_malformed: bool = True) -> DataFrame:
    """Station-data responses → raw climate rows, one per daily record.

    An item without station, date, datatype or value fails the whole job
    (``raise_error`` inside the projection, so nothing downstream is written).
    """
    items = station_items(responses)
    malformed = (
        F.col("station").isNull() | F.col("date_text").isNull()
        | F.col("datatype").isNull() | F.col("value").isNull()
    )
    value = F.col("value")
    if fail_on_malformed:
        value = F.when(
            malformed,
            F.raise_error(F.concat(F.lit("malformed station record in response "),
                                   F.col("response_id").cast("string"))).cast("double"),
        ).otherwise(value)
    rows = items.select(
        F.concat(F.col("station"), F.lit("_"), F.col("date_text"), F.lit("_"), F.col("datatype")).alias("record_id"),
        F.col("station").alias("station_id"),
        F.col("params").getItem("locationid").alias("location_id"),
        record_date(F.col("date_text")).alias("date"),
        "datatype", value.alias("value"),
        F.coalesce(F.col("attributes"), F.lit("")).alias("attributes"),
        F.col("fetched_at").alias("extracted_at"), F.col("provider").alias("source"),
        F.col("item").alias("raw_json"),
    )
    return conform(rows, CLIMATE_DATA)
