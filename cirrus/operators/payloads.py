"""Which fields the landed payloads have, and how that changes from day to day."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cirrus.functions.json import is_json


class Members(list):
    """The members of a JSON object, as pairs; a key may repeat."""


def typed_paths(text: str) -> set[tuple[str, str]]:
    """The path and type of every value in a JSON text.  Numbers stay text until they are typed, so
    ``1.0`` is a decimal and a long integer loses nothing."""
    read = json.JSONDecoder(object_pairs_hook=Members, parse_int=lambda _: 0, parse_float=lambda _: 0.5, strict=False)
    found, open_values = set(), [("$", read.decode(text))]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, Members):
            found.add((path, "object"))
            open_values += [(f"{path}.{key}", member) for key, member in value]
        elif isinstance(value, list):
            found.add((path, "array"))
            open_values += [(f"{path}[]", element) for element in value]
        else:
            kinds = {str: "string", bool: "boolean", int: "integer", float: "decimal"}
            found.add((path, kinds.get(type(value), "null")))
    return found


_PATHS = pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())]))


def payload_fields(body: Column) -> Column:
    """The paths and types in a JSON text, as an array."""
    @F.arrow_udf("array<struct<path: string, type: string>>")
    def fields(bodies: pa.Array) -> pa.Array:
        return pa.array([[{"path": p, "type": t} for p, t in typed_paths(b)] for b in bodies.to_pylist()], _PATHS)

    return fields(body)


def payload_types(responses: DataFrame) -> DataFrame:
    """``provider, endpoint, date, path, type``: what the payloads of each day hold, once."""
    landed = responses.where(F.col("error").isNull() & is_json(F.col("body")))
    fields = landed.select("provider", "endpoint", F.to_date("fetched_at").alias("date"),
                           F.explode(payload_fields(F.col("body"))).alias("f"))
    return fields.select("provider", "endpoint", "date", "f.path", "f.type").distinct()


def field_changes(responses: DataFrame) -> DataFrame:
    """``provider, endpoint, date, path, type, change``: fields found on a day but not on the
    endpoint's day before it (``appeared``), or the other way round (``vanished``).

    Days without a payload are passed over, and a field that changes type gives a row of each.
    """
    found = payload_types(responses)
    endpoint = Window.partitionBy("provider", "endpoint").orderBy("date")
    # Every payload has a path, so these are all days.  One row for each day of an endpoint.
    days = found.select("provider", "endpoint", "date").distinct().select(
        "provider", "endpoint", "date", F.lag("date").over(endpoint).alias("day_before"),
        F.lead("date").over(endpoint).alias("day_after"))
    field = Window.partitionBy("provider", "endpoint", "path", "type").orderBy("date")
    seen = found.select("*", F.lag("date").over(field).alias("seen_before"), F.lead("date").over(field).alias("seen_after"))
    changes = F.array(
        F.when(F.col("day_before").isNotNull() & ~F.col("seen_before").eqNullSafe(F.col("day_before")),
               F.struct("date", F.lit("appeared").alias("change"))),
        F.when(F.col("day_after").isNotNull() & ~F.col("seen_after").eqNullSafe(F.col("day_after")),
               F.struct(F.col("day_after").alias("date"), F.lit("vanished").alias("change"))))
    return (
        seen.join(days, ["provider", "endpoint", "date"])
        .select("provider", "endpoint", "path", "type", F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c"))
        .select("provider", "endpoint", "c.date", "path", "type", "c.change"))
