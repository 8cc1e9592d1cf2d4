"""Small helpers the text operators share: batch access to text and stored results."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cirrus.session import configure, scratch_path
from cirrus.sources.tables import table_path

# Rows of one Arrow batch: even very long texts then fit in a Python worker's memory.
ROWS_PER_BATCH = 1000
# The public tokenisers all cut a text here.
BREAK = re.compile(r"(?<=\S) (?=\S)")
PART_CHARS = 20_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_texts(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, in a session whose Arrow batches are small enough for long texts."""
    bound_batches(configure(spark))
    return spark.read.parquet(table_path(tables_dir, name))


def bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a batch as UTF-8 bytes; a null text is empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` cut before the first safe blank after every ``size`` characters."""
    start = 0
    while found := BREAK.search(text, start + size):
        yield text[start:found.start()]
        start = found.start()
    yield text[start:]


def with_clear_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ``given_id`` beside ``doc_id``, which tells rows apart.

    Usually that is the given id.  If an id is missing or repeats, all rows are numbered anew, in the
    order of their ids; rows without one come last.
    """
    docs = docs.withColumn("given_id", F.col("doc_id"))
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs
    order = [F.col("given_id").asc_nulls_last(), F.xxhash64("text")]
    return stored(docs.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("doc_id", F.monotonically_increasing_id()), "numbered-rows")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read again.

    Later stages read files that survive a lost executor, and expensive columns are
    computed once however often they are used.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Frames made and written inside leave no shuffle files behind.

    Spark otherwise keeps these until its driver collects garbage, which may be after the last
    step.  Frames that are run again must be made outside.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
