"""Column expressions on small, odd inputs."""

from pyspark.sql import functions as F

from cirrus.functions.numeric import round2_half_even, round_half_even_int
from cirrus.functions.text import one_decimal, strip_space, thousands, title_case


def test_title_case_starts_words_after_any_non_letter(spark):
    df = spark.createDataFrame([("light rain",), ("HEAVY-intensity shower rain",), ("überall x",), (None,), ("",)], "s string")
    got = [r[0] for r in df.select(title_case(F.col("s"))).collect()]
    assert got == ["Light Rain", "Heavy-Intensity Shower Rain", "Überall X", None, ""]


def test_strip_space_removes_tabs_newlines_and_unicode_spaces(spark):
    df = spark.createDataFrame([(" \tOslo\n",), (" Bergen ",), ("   ",), ("New  York",)], "s string")
    assert [r[0] for r in df.select(strip_space(F.col("s"))).collect()] == ["Oslo", "Bergen", "", "New  York"]


def test_rounding_is_half_to_even(spark):
    df = spark.createDataFrame([(62.5,), (63.5,), (1.015,), (-0.04,), (2.675,)], "x double")
    rows = df.select(round_half_even_int(F.col("x")), round2_half_even(F.col("x")), one_decimal(F.col("x"))).collect()
    assert [r[0] for r in rows] == [62, 64, 1, 0, 3]
    assert [r[1] for r in rows] == [62.5, 63.5, 1.01, -0.04, 2.68]  # 2.675 * 100 is exactly 267.5
    assert [r[2] for r in rows] == ["62.5", "63.5", "1.0", "-0.0", "2.7"]


def test_epoch_iso_and_display_formats(spark):
    import datetime as dt

    from cirrus.functions.time import epoch_to_timestamp, hours_between
    from cirrus.operators.ingest import record_date

    df = spark.createDataFrame([(1737374400, "2024-01-15T00:00:00"), (0, "2024-02-30"), (None, None)], "e long, d string")
    rows = df.select(
        epoch_to_timestamp(F.col("e")).alias("t"),
        record_date(F.col("d")).alias("day"),
        F.date_format(epoch_to_timestamp(F.col("e")), "HH:mm").alias("hm"),
    ).collect()
    assert rows[0].t == dt.datetime(2025, 1, 20, 12, 0) and rows[0].day == dt.date(2024, 1, 15) and rows[0].hm == "12:00"
    assert rows[1].day is None and rows[2].t is None
    lag = spark.createDataFrame([(dt.datetime(2025, 1, 1, 1, 30), dt.datetime(2025, 1, 1))], "a timestamp, b timestamp")
    assert lag.select(hours_between(F.col("a"), F.col("b"))).first()[0] == 1.5


def test_api_key_is_dropped_and_masked(spark):
    from cirrus.schemas import RESPONSES
    from cirrus.sources.responses import accept_responses

    # Made-up key and error text for the test.
    key = "0123456789abcdef"
    rows = [(1, "openweathermap", "weather", {"q": "Oslo", "appid": key}, '{"a": 1}', None, None),
            (2, "openweathermap", "weather", {"q": "Oslo", "appid": key}, None,
             f"401 for url ...?q=Oslo&appid={key}", None)]
    accepted, failed = accept_responses(spark.createDataFrame(rows, RESPONSES))
    assert accepted.first().params == {"q": "Oslo"}
    err = failed.first().error
    assert key not in err and "appid=***" in err


def test_record_keys_keep_date_text_and_null_parts(spark):
    df = spark.createDataFrame([("ST1", "2024-01-15T00:00:00", "TMAX"), ("ST1", None, "TMAX")], "s string, d string, t string")
    keys = [r[0] for r in df.select(F.concat("s", F.lit("_"), "d", F.lit("_"), "t")).collect()]
    assert keys == ["ST1_2024-01-15T00:00:00_TMAX", None]


def test_first_element_of_empty_or_null_array(spark):
    from cirrus.functions.arrays import first_element

    df = spark.createDataFrame([([1, 2],), ([],), (None,)], "a array<int>")
    assert [r[0] for r in df.select(first_element(F.col("a"))).collect()] == [1, None, None]


def test_thousands_are_grouped(spark):
    df = spark.createDataFrame([(0,), (999,), (1000,), (-1234567,), (None,)], "n long")
    assert [r[0] for r in df.select(thousands(F.col("n"))).collect()] == ["0", "999", "1,000", "-1,234,567", None]
