"""Streaming jobs: out-of-order files, a replayed file and a restart give the batch result."""

import os

from pyspark.sql import functions as F

from cirrus.operators.rollups import daily_summary
from cirrus.operators.versions import readings
from cirrus.plans.warehouse import Warehouse
from cirrus.session import scratch_path
from cirrus.sources.tables import Snapshot
from cirrus.streaming import jobs as streams
from tests.compare import assert_frames_close


def _split(spark, df, column, parts):
    folder = scratch_path(spark, "test-split")
    df.repartitionByRange(parts, column).write.parquet(folder)
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    return sorted(os.path.join(local, f) for f in os.listdir(local) if f.endswith(".parquet"))


def _copy(src, landing, name):
    os.makedirs(landing, exist_ok=True)
    with open(src, "rb") as a, open(os.path.join(landing, name), "wb") as b:
        b.write(a.read())


def _drive(spark, files, start):
    landing = scratch_path(spark, "test-landing")
    local = landing[len("file:"):] if landing.startswith("file:") else landing
    ckpt = scratch_path(spark, "test-ckpt")
    order = files[1::2] + files[0::2]  # later batches first: late data
    half = len(order) // 2
    for i, f in enumerate(order[:half]):
        _copy(f, local, f"b{i:03d}.parquet")
    streams.run_to_end(start(landing, ckpt))
    for i, f in enumerate(order[half:], start=half):
        _copy(f, local, f"b{i:03d}.parquet")
    _copy(order[0], local, "replayed.parquet")
    streams.run_to_end(start(landing, ckpt))


def test_stream_daily_rollup_equals_batch(spark, sf001):
    obs = Snapshot(spark, sf001).weather_current
    wh = Warehouse(spark, scratch_path(spark, "test-wh"))
    files = _split(spark, obs, "extracted_at", 4)
    _drive(spark, files, lambda landing, ckpt: streams.stream_daily_rollup(spark, wh, landing, ckpt, max_files=1))
    assert_frames_close(wh.read("weather_daily").drop("created_at"), daily_summary(obs).drop("created_at"))


def test_stream_latest_conditions_keeps_newest(spark, sf001):
    obs = Snapshot(spark, sf001).weather_current
    wh = Warehouse(spark, scratch_path(spark, "test-wh"))
    files = _split(spark, obs, "extracted_at", 4)
    _drive(spark, files, lambda landing, ckpt: streams.stream_latest_conditions(spark, wh, landing, ckpt, max_files=1))
    got = {r.id: (r.dt, r.extracted_at) for r in wh.read("latest_conditions").collect()}
    want = {r.id: (r.m.dt, r.m.extracted_at)
            for r in obs.groupBy("id").agg(F.max(F.struct("dt", "extracted_at")).alias("m")).collect()}
    assert got == want


def test_stream_ingest_equals_batch_ingest(spark, sf001):
    snap = Snapshot(spark, sf001)
    wh = Warehouse(spark, scratch_path(spark, "test-wh"))
    files = _split(spark, snap.responses, "fetched_at", 4)
    _drive(spark, files, lambda landing, ckpt: streams.stream_ingest(spark, wh, landing, ckpt, max_files=1))
    batch = Warehouse(spark, scratch_path(spark, "test-wh"))
    streams.ingest_batch(batch, snap.responses)
    assert_frames_close(readings(wh.read("weather_current")), readings(batch.read("weather_current")))
    assert wh.read("weather_forecast").count() == batch.read("weather_forecast").count()
