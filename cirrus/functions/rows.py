"""Whole-row expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

_NULL_MARK = "\u0000"
_SEPARATOR = "\u0001"


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's values: equal rows (NULLs equal) give equal digests.

    Values are rendered as text with full precision (timestamps keep microseconds),
    so exact copies can be counted or removed by shuffling 32 bytes instead of
    whole rows with their raw JSON.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(_NULL_MARK)) for c in columns]
    return F.sha2(F.concat_ws(_SEPARATOR, *parts), 256)
