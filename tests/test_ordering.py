"""Positions computed per sorted partition equal a global row number."""

from pyspark.sql import Window, functions as F

from cirrus.operators.ordering import top_with_position, with_position


def test_with_position_matches_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 97).alias("a"), (F.col("id") * 7919 % 10007).alias("b"), F.col("id")).repartition(13)
    order = [F.desc("a"), F.asc("b"), F.asc("id")]
    got = {r.id: r.position for r in with_position(df, order).collect()}
    want = {r.id: r.rn for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert got == want


def test_top_with_position_is_a_prefix(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 37) % 1000).alias("v"))
    rows = top_with_position(df, [F.asc("v")], 10).collect()
    assert [(r.position, r.v) for r in rows] == [(i + 1, i) for i in range(10)]


def test_with_position_on_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert with_position(df, [F.asc("a")]).count() == 0
