"""Session settings and shared storage locations."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    # All timestamps are UTC; dates are UTC days.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Landed payloads may repeat a key; the last one wins, as in most JSON readers.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on (idempotent)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    The session's setting is used as given.  Only a local session without one gets a
    fresh folder of its own; on a cluster a machine-local folder would be invisible
    to the executors, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="cirrus-checkpoints-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run's working tables."""
    return f"{checkpoint_root(spark)}/cirrus/{name}-{uuid.uuid4().hex[:12]}"


def resolve_as_of(as_of: dt.datetime | str | None) -> dt.datetime:
    """A UTC datetime for the as-of instant: now by default; naive values are read as UTC."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)
