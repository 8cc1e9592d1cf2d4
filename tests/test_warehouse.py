"""Keyed writes: replays change nothing, untouched partitions survive, conflicts are caught."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cirrus.operators.versions import readings
from cirrus.plans.warehouse import TABLES, KeyConflictError, Warehouse
from cirrus.schemas import WEATHER_CURRENT, WEATHER_DAILY
from cirrus.session import scratch_path

UTC = dt.timezone.utc


def obs(spark, rows):
    """rows: (id, dt, extracted_at, temperature)."""
    full = []
    for i, t, e, temp in rows:
        full.append((i, "Testford", "GB", 51.0, -1.0, temp, temp, temp, temp, 1000, 80, None, 2.0, None, 50,
                     "Rain", "rain", t, 0, t, t, e, "openweathermap", "{}"))
    return spark.createDataFrame(full, WEATHER_CURRENT)


def ts(day, hour=0):
    return dt.datetime(2025, 1, day, hour, tzinfo=UTC)


def test_upsert_latest_version_wins_and_replay_is_a_no_op(spark):
    wh = Warehouse(spark, scratch_path(spark, "test-wh"))
    wh.load("weather_current", obs(spark, [(1, ts(1), ts(1, 1), 1.0), (1, ts(2), ts(2, 1), 2.0)]))
    newer = obs(spark, [(1, ts(2), ts(3), 2.5), (2, ts(2), ts(2, 2), 7.0)])
    wh.upsert("weather_current", newer, latest_by=["extracted_at"])
    first = sorted(wh.read("weather_current").collect())
    # An older fetch of the same reading arrives late: it must not win.
    wh.upsert("weather_current", obs(spark, [(1, ts(2), ts(2, 5), 9.9)]), latest_by=["extracted_at"])
    wh.upsert("weather_current", newer, latest_by=["extracted_at"])
    again = sorted(wh.read("weather_current").collect())
    assert first == again
    temps = {(r.id, r.dt.day): r.temperature for r in again}
    assert temps == {(1, 1): 1.0, (1, 2): 2.5, (2, 2): 7.0}


def test_upsert_leaves_untouched_partitions_alone(spark):
    wh = Warehouse(spark, scratch_path(spark, "test-wh"))
    # Day 1 holds two versions of one reading; a batch for day 2 must not rewrite day 1.
    wh.load("weather_current", obs(spark, [(1, ts(1), ts(1, 1), 1.0), (1, ts(1), ts(1, 2), 1.5)]))
    wh.upsert("weather_current", obs(spark, [(1, ts(2), ts(2, 1), 2.0)]), latest_by=["extracted_at"])
    stored = wh.read("weather_current")
    assert stored.where(F.to_date("dt") == "2025-01-01").count() == 2
    assert readings(stored).count() == 2


def test_append_ignores_or_rejects_conflicts(spark):
    wh = Warehouse(spark, scratch_path(spark, "test-wh"))
    wh.load("weather_current", obs(spark, [(1, ts(1), ts(1, 1), 1.0)]))
    batch = obs(spark, [(1, ts(1), ts(1, 3), 5.0), (2, ts(1), ts(1, 1), 2.0), (2, ts(1), ts(1, 2), 2.2)])
    with pytest.raises(KeyConflictError):
        wh.append("weather_current", batch, on_conflict="error")
    assert wh.read("weather_current").count() == 1
    kept = wh.append("weather_current", batch, on_conflict="ignore")
    assert kept.count() == 1
    assert sorted((r.id, r.temperature) for r in wh.read("weather_current").collect()) == [(1, 1.0), (2, 2.2)]


def test_replace_with_empty_rows_empties_the_table(spark):
    wh = Warehouse(spark, scratch_path(spark, "test-wh"))
    day = [(dt.date(2025, 1, 1), "A", "GB", 1.0, 1.0, 1.0, 0.0, 2.0, 80, 1000, 0.0, 1.0, "Rain", 1.0, 3,
            dt.datetime(2025, 1, 2, tzinfo=UTC))]
    wh.load("weather_daily", spark.createDataFrame(day, WEATHER_DAILY))
    wh.replace("weather_daily", spark.createDataFrame([], WEATHER_DAILY), reads_target=False)
    assert wh.read("weather_daily").count() == 0


def test_create_tables_is_idempotent(spark):
    wh = Warehouse(spark, scratch_path(spark, "test-wh"))
    assert len(wh.create_tables()) == 6
    assert wh.create_tables() == []
    assert wh.read("temperature_trends").count() == 0


def test_drop_partitions_before_keeps_newer_days_whole(spark):
    wh = Warehouse(spark, scratch_path(spark, "test-wh"))
    wh.load("weather_current", obs(spark, [(1, ts(1), ts(1, 1), 1.0), (1, ts(1), ts(1, 1), 1.0),
                                           (1, ts(3), ts(3, 1), 3.0)]))
    wh.drop_partitions_before("weather_current", "2025-01-02")
    assert [r.temperature for r in wh.read("weather_current").collect()] == [3.0]


def test_compaction_keeps_one_version_per_key(spark):
    wh = Warehouse(spark, scratch_path(spark, "test-wh"))
    rows = [(1, ts(d), ts(d, 1), 1.0) for d in (1, 2, 3)] + [(1, ts(d), ts(d, 2), 2.0) for d in (1, 2, 3)]
    wh.load("weather_current", obs(spark, rows))
    wh.rewrite_partitions("weather_current", ["extracted_at"])
    got = sorted((r.dt.day, r.temperature) for r in wh.read("weather_current").collect())
    assert got == [(1, 2.0), (2, 2.0), (3, 2.0)]


@pytest.mark.parametrize("table", ["latest_conditions", "weather_current"])
def test_rows_survive_a_failed_write_and_a_retry(spark, monkeypatch, table):
    wh = Warehouse(spark, scratch_path(spark, "test-wh"))

    def batch(*ids):
        rows = obs(spark, [(i, ts(1), ts(1, 1), float(i)) for i in ids])
        return rows.select(*[f.name for f in TABLES[table].schema])

    wh.upsert(table, batch(1, 2), latest_by=["extracted_at"])

    def lost(spec, df, path, mode, partitions="static"):
        spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(path)  # the old rows are gone
        raise OSError("made-up loss of the storage connection")

    with monkeypatch.context() as broken:
        broken.setattr(wh, "_write", lost)
        with pytest.raises(OSError):
            wh.upsert(table, batch(3), latest_by=["extracted_at"])
    again = Warehouse(spark, wh.root)
    again.upsert(table, batch(3), latest_by=["extracted_at"])
    assert sorted(r.id for r in again.read(table).collect()) == [1, 2, 3]


@pytest.mark.parametrize("change", ["append", "upsert", "replace"])
def test_reading_during_a_write_sees_each_row_once_and_writes_nothing(spark, monkeypatch, change):
    wh = Warehouse(spark, scratch_path(spark, "test-wh"))
    wh.load("weather_current", obs(spark, [(1, ts(1), ts(1, 1), 1.0), (5, ts(2), ts(2, 1), 5.0)]))
    seen, write = [], wh._write

    def watched(*args):
        for _ in range(2):
            reader = Warehouse(spark, wh.root)
            seen.append(sorted(r.id for r in reader.read("weather_current").collect()))
            seen.append(sorted(r.id for r in reader.read_partitions("weather_current", ["2025-01-01", "2025-01-02"]).collect()))
        write(*args)

    monkeypatch.setattr(wh, "_write", watched)
    batch = obs(spark, [(2, ts(1), ts(1, 1), 2.0)])
    if change == "replace":
        wh.replace("weather_current", wh.read("weather_current").unionByName(batch))
    else:
        getattr(wh, change)("weather_current", batch)
    assert seen == [[1, 5] if change == "append" else [1, 2, 5]] * 4
    assert sorted(r.id for r in Warehouse(spark, wh.root).read("weather_current").collect()) == [1, 2, 5]


def test_dropped_days_of_a_base_table_stay_away(spark):
    base = {"weather_current": obs(spark, [(1, ts(1), ts(1, 1), 1.0), (1, ts(3), ts(3, 1), 3.0)])}
    wh = Warehouse(spark, scratch_path(spark, "test-wh"), base)
    wh.upsert("weather_current", obs(spark, [(2, ts(2), ts(2, 1), 2.0)]), latest_by=["extracted_at"])
    assert wh.drop_partitions_before("weather_current", "2025-01-03") == ["2025-01-02"]
    for again in (wh, Warehouse(spark, wh.root, base)):
        assert [r.temperature for r in again.read("weather_current").collect()] == [3.0]


def test_base_tables_are_read_until_a_partition_changes(spark):
    base = obs(spark, [(1, ts(1), ts(1, 1), 1.0), (1, ts(2), ts(2, 1), 2.0), (1, ts(2), ts(2, 1), 2.0)])
    wh = Warehouse(spark, scratch_path(spark, "test-wh"), {"weather_current": base})
    wh.upsert("weather_current", obs(spark, [(1, ts(1), ts(1, 2), 1.5), (2, ts(3), ts(3), 3.0)]), latest_by=["extracted_at"])
    temperatures = lambda: sorted(r.temperature for r in wh.read("weather_current").collect())
    assert temperatures() == [1.5, 2.0, 2.0, 3.0]
    wh.append("weather_current", obs(spark, [(3, ts(2), ts(2), 4.0)]))
    assert temperatures() == [1.5, 2.0, 2.0, 3.0, 4.0]
    wh.rewrite_partitions("weather_current", ["extracted_at"])
    assert temperatures() == [1.5, 2.0, 3.0, 4.0]
    assert base.count() == 3


def test_sql_runs_over_registered_tables(spark):
    wh = Warehouse(spark, scratch_path(spark, "test-wh"))
    wh.load("weather_current", obs(spark, [(1, ts(1), ts(1, 1), 1.0), (2, ts(2), ts(2, 1), 3.0)]))
    got = wh.sql("SELECT count(*) AS n, max(temperature) AS t FROM raw_weather_current WHERE id >= :low", {"low": 1}).first()
    assert (got.n, got.t) == (2, 3.0)
    assert wh.sql("SELECT count(*) AS n FROM temperature_trends").first().n == 0


def test_versions_are_added_without_rewriting_their_day(spark, monkeypatch):
    stored = obs(spark, [(1, ts(1), ts(1, 1), 1.0), (1, ts(2), ts(2, 1), 2.0), (3, ts(2), ts(2, 1), 3.0)])
    wh = Warehouse(spark, scratch_path(spark, "test-wh"), base={"weather_current": stored})
    files = lambda: set(wh._fs_list(f"{wh.path('weather_current')}/obs_date=2025-01-02"))
    batch = obs(spark, [(1, ts(2), ts(3), 2.5), (1, ts(2), ts(3), 2.5), (2, ts(2), None, 7.0), (3, ts(2), ts(2, 1), 3.0)])
    assert wh.append_versions("weather_current", batch) == ["2025-01-02"]
    assert wh.append_versions("weather_current", batch.where("false")) == []
    before, rows = files(), sorted(wh.read("weather_current").select("id", "dt", "temperature").collect())
    assert [r.temperature for r in rows] == [1.0, 2.0, 2.5, 7.0, 3.0]

    assert wh.append_versions("weather_current", batch) == ["2025-01-02"]  # a replay
    assert sorted(wh.read("weather_current").select("id", "dt", "temperature").collect()) == rows

    # A write that fails after its rows were stored is finished by the next one, without doubles.
    late = obs(spark, [(1, ts(2), ts(2, 5), 9.9)])
    write = wh._write
    with monkeypatch.context() as broken:
        def stored_then_lost(*args):
            write(*args)
            raise OSError("connection lost")
        broken.setattr(wh, "_write", stored_then_lost)
        with pytest.raises(OSError):
            wh.append_versions("weather_current", late)
    wh.append_versions("weather_current", late)
    assert wh.read("weather_current").count() == 6
    assert before <= files()
    newest = {r.id: r.temperature for r in readings(wh.read("weather_current")).where(F.col("dt") == ts(2)).collect()}
    assert newest == {1: 2.5, 2: 7.0, 3: 3.0}
