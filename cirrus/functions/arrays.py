"""Array expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def first_element(arr: Column) -> Column:
    """First element, NULL for an empty or NULL array (``arr[0]`` fails under ANSI mode)."""
    return F.get(arr, 0)
