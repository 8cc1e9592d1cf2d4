"""JSON helpers: validity tests and typed parsing with a corrupt-record marker."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import StructField, StringType, StructType

CORRUPT = "_corrupt_record"


def is_json(col: Column) -> Column:
    """True when ``col`` holds one valid JSON value and nothing else; NULL text is not JSON.

    The parser stops after the first value.  Text behind it can't stay unnoticed both inside
    an array and inside an object.
    """
    def parses(before: str, after: str) -> Column:
        return F.try_parse_json(F.concat(F.lit(before), col, F.lit(after))).isNotNull()

    return F.coalesce(parses("[", "]") & parses('{"k":', "}"), F.lit(False))


def json_type(col: Column, path: str) -> Column:
    """The type of the JSON value at ``path`` (``STRING``, ``BIGINT``, ``ARRAY<...>``); NULL if absent."""
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(col), path, "variant"))


def with_corrupt_column(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(CORRUPT, StringType(), True)])


def parse_strict(col: Column, schema: StructType) -> Column:
    """Parse JSON text into ``schema``; the corrupt-record field is set when any value
    has the wrong JSON type (for example ``10.5`` for an integer) or the text is not
    a JSON object."""
    return F.from_json(
        col, with_corrupt_column(schema),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowNonNumericNumbers": "false"},
    )
