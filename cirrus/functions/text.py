"""Text expressions: white-space cleaning, title case and display formatting."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Leading or trailing white space of any kind, including tabs, newlines and Unicode spaces.
_EDGE_SPACE = r"^[\s\p{Z}\x{1C}-\x{1F}]+|[\s\p{Z}\x{1C}-\x{1F}]+$"
_LETTER = r"^\p{L}$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (``trim`` only removes blanks)."""
    return F.regexp_replace(col, "(?U)" + _EDGE_SPACE, "")


def blank_to_null(col: Column) -> Column:
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def title_case(col: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    ``initcap`` only starts a word after a blank, so ``light-rain`` would keep its
    lower-case ``r``; this treats every non-letter as a word boundary.
    """
    chars = F.split(F.lower(col), "")
    titled = F.transform(
        chars,
        lambda c, i: F.when(
            c.rlike(_LETTER) & ((i == 0) | ~F.get(chars, i - 1).rlike(_LETTER)), F.upper(c)
        ).otherwise(c),
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(titled, ""))


def one_decimal(col: Column) -> Column:
    """Fixed one-decimal text, rounding the stored double half to even, no grouping."""
    return F.regexp_replace(F.format_number(col, 1), ",", "")


def thousands(col: Column) -> Column:
    """A whole number with a comma between groups of three digits."""
    return F.format_number(col, 0)
