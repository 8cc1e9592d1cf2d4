"""Numeric expressions: half-to-even rounding and conditional counts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def round_half_even_int(col: Column) -> Column:
    """Round to the nearest integer, ties to even, as an INT (a plain cast truncates)."""
    return F.rint(col).cast("int")


def round2_half_even(col: Column) -> Column:
    """Round to 2 decimals the way a scaled float rounds: ties to even on ``x * 100``."""
    return F.rint(col * 100) / 100


def percent(col: Column) -> Column:
    """A 0–1 fraction as a whole percent, ties to even."""
    return F.rint(col * 100).cast("int")


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
