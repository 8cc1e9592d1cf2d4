"""Numbering rows of a sorted result without funnelling them through one task.

A ``row_number()`` over an unpartitioned window moves every row into a single partition.
``with_position`` numbers the rows inside groups that follow each other in the order, such as
the dates of a listing by date, and adds the number of rows in the groups before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def with_position(
    df: DataFrame, order: Sequence[Column], name: str = "position", group: Column | None = None,
    group_order: Callable[[str], Column] = F.asc,
) -> DataFrame:
    """``df`` with a 1-based ``name`` column giving each row's place in ``order``.

    ``order`` should identify rows uniquely; otherwise tied rows get distinct positions in an
    arbitrary order.  ``group`` is a value that never goes back along ``order`` (sorted by
    ``group_order``) and has few distinct values, since one row for each is added up in one
    task.  Without it all rows form one group.
    """
    rows = df.withColumn("_group", F.lit(0) if group is None else group)
    before = Window.orderBy(group_order("_group")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_group").agg(F.count("*").alias("_rows")).select(
        F.col("_group").alias("_of"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_group").orderBy(*order))
    numbered = rows.withColumn("_inside", inside).join(offsets, F.col("_group").eqNullSafe(F.col("_of")))
    return numbered.select((F.col("_before") + F.col("_inside")).cast("int").alias(name), *df.columns)


def top_with_position(df: DataFrame, order: Sequence[Column], limit: int, name: str = "position") -> DataFrame:
    """The first ``limit`` rows in ``order``, numbered from 1 (a top-k, then a window
    over at most ``limit`` rows)."""
    top = df.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), *df.columns)
