"""Removal of long passages that an earlier document already has.

Each string of ``WINDOW`` bytes that starts in a document is a suffix cut to that depth.  Suffixes
are compared by digits, the most significant first, and each pass goes on only with those that
were still equal to another:

1. One short gram of each window, the one with the smallest hash.  Neighbouring windows mostly
   share it, so there are few of them, and most occur in a single document and end here.
2. Runs of neighbouring windows with one gram, compared as a whole.  A run that an earlier
   document has is repeated; it needs no closer look unless the gram stands in other runs too.
3. The same with a longer gram, for the runs left.  Most of these lie where a common passage meets
   other text, and only few of their windows are as near to that place as to need the next pass.
4. The single windows of the runs left.

The groups left equal are exactly the repeated windows.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cirrus.llm.batches import bound_batches, shuffles_removed, stored, utf8, with_clear_ids
from cirrus.session import scratch_path

WINDOW = 50
GRAM = 20
LONG_GRAM = 40
BLOCK = 1 << 16              # windows handled at once, so that long texts need little memory
GRAM_HASH_BITS = 40          # enough to end most grams; later digits have all 64 bits
FACTOR = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)
RUN = "gram bigint, content bigint, first bigint, last bigint"
SPAN = ("first", "last")


def string_hashes(data: bytes, length: int, places: np.ndarray | slice = slice(None)) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes at each of ``places``, or wherever so many follow."""
    n = len(data) - length + 1
    out = np.full(n if isinstance(places, slice) else len(places), length, np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        out ^= np.ndarray((n,), "<u8", data, offset, (1,))[places]
        out *= FACTOR
        out ^= out >> HALF
    out *= FACTOR
    out ^= out >> HALF
    return out


def smallest_nearby(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def blocks(text: bytes) -> Iterator[tuple[int, bytes]]:
    """Parts of ``text`` that hold ``BLOCK`` windows each, with their places."""
    for start in range(0, len(text) - WINDOW + 1, BLOCK):
        yield start, text[start:start + BLOCK + WINDOW - 1]


def window_grams(data: bytes) -> np.ndarray:
    """For each window, the smallest hash of its grams."""
    return smallest_nearby(string_hashes(data, GRAM), WINDOW - GRAM + 1)


def gram_runs(
    grams: np.ndarray, most: int, apart: np.ndarray | bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The gram hash, first window and last window of each run of at most ``most`` windows with one
    gram.  ``apart`` tells where a window doesn't follow the one before."""
    new = np.flatnonzero((grams[1:] != grams[:-1]) | apart) + 1
    first = np.concatenate(([0], new))
    last = np.concatenate((new, [len(grams)])) - 1
    if (last - first).max() >= most:  # a gram that repeats itself: cut the run
        first = np.flatnonzero((np.arange(len(grams)) - np.repeat(first, last - first + 1)) % most == 0)
        last = np.concatenate((first[1:], [len(grams)])) - 1
    return (grams[first] >> np.uint64(64 - GRAM_HASH_BITS)).astype(np.int64), first, last


def run_contents(data: bytes, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of all bytes of each run: its first and last windows overlap, so these and the length
    say everything."""
    content = string_hashes(data, WINDOW, first) * FACTOR ^ string_hashes(data, WINDOW, last)
    return (content * FACTOR + (last - first).astype(np.uint64)).view(np.int64)


def text_grams(text: bytes) -> np.ndarray:
    found = [gram_runs(window_grams(data), WINDOW - GRAM + 1)[0] for _, data in blocks(text)]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def text_runs(text: bytes, wanted: np.ndarray) -> dict[str, np.ndarray]:
    """The runs of ``text`` whose gram is in ``wanted``."""
    parts = []
    for start, data in blocks(text):
        grams, first, last = gram_runs(window_grams(data), WINDOW - GRAM + 1)
        keep = np.isin(grams, wanted)
        if keep.any():
            grams, first, last = grams[keep], first[keep], last[keep]
            content = run_contents(data, first, last)
            parts.append((grams, content, first + start, last + start))
    columns = zip(*parts) if parts else [()] * 4
    return {name: np.concatenate([np.zeros(0, np.int64), *column])
            for name, column in zip(("gram", "content", "first", "last"), columns)}


def span_places(first: np.ndarray, last: np.ndarray, more: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All places in the spans and the ``more`` that follow each, in parts of bounded size; and how
    many places of its span follow each, without these."""
    sizes = last - first + 1 + more
    for part in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK)) + 1):
        size = sizes[part]
        places = np.arange(size.sum()) + np.repeat(first[part] - np.cumsum(size) + size, size)
        yield places, np.repeat(last[part], size) - places


def long_runs(data: bytes, first: np.ndarray, last: np.ndarray) -> dict[str, np.ndarray]:
    """The runs of windows with one long gram in the spans from ``first`` to ``last``, in order."""
    parts = []
    more = WINDOW - LONG_GRAM  # grams of a window after its first
    for places, left in span_places(first, last, more):
        windows = np.flatnonzero(left >= 0)
        grams = smallest_nearby(string_hashes(data, LONG_GRAM, places), more + 1)[windows]
        places = places[windows]
        gram, start, end = gram_runs(grams, more + 1, np.diff(places) != 1)
        start, end = places[start], places[end]
        parts.append((gram, run_contents(data, start, end), start, end))
    return {name: np.concatenate(column) for name, column in zip(("gram", "content", "first", "last"), zip(*parts))}


def single_windows(data: bytes, first: np.ndarray, last: np.ndarray) -> dict[str, np.ndarray]:
    """The hash and place of each window in the spans from ``first`` to ``last``."""
    parts = [(string_hashes(data, WINDOW, places).view(np.int64), places) for places, _ in span_places(first, last)]
    return {name: np.concatenate(column) for name, column in zip(("content", "first"), zip(*parts))}


def _span_rows(texts: DataFrame, ddl: str, find: Callable[..., dict[str, np.ndarray]]) -> DataFrame:
    """``doc_id`` and the columns that ``find`` gives for the spans of each row (text and spans).

    The texts of a batch lie one after another in memory, so ``find`` gets all their spans at once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            text, lists = batch.column(1).cast(pa.binary()), batch.column(2)
            _, offsets, data = text.buffers()
            starts = np.frombuffer(offsets, np.int32)[text.offset:text.offset + len(text)].astype(np.int64)
            shift = np.repeat(starts, lists.value_lengths().to_numpy(zero_copy_only=False))
            first, last = (lists.flatten().field(name).to_numpy() + shift for name in SPAN)
            order = np.argsort(first, kind="stable")
            found = find(memoryview(data), first[order], last[order])
            owners = np.searchsorted(starts, found["first"], "right") - 1
            for name in found.keys() & set(SPAN):
                found[name] = found[name] - starts[owners]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners)), *map(pa.array, found.values())], ["doc_id", *found])

    return texts.mapInArrow(run, f"doc_id bigint, {ddl}")


def _rows(texts: DataFrame, ddl: str, find: Callable[..., dict[str, np.ndarray]]) -> DataFrame:
    """``doc_id`` and the columns that ``find`` gives for each row (text and maybe a list)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2).to_pylist() if batch.num_columns > 2 else None
            found = [find(text, *([lists[i]] if lists else [])) for i, text in enumerate(utf8(batch.column(1)))]
            if not found:
                continue
            names = list(found[0])
            counts = [len(f[names[0]]) for f in found]
            owners = np.repeat(np.arange(len(found)), counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners))]
                + [pa.array(np.concatenate([f[name] for f in found])) for name in names], ["doc_id", *names])

    return texts.mapInArrow(run, f"doc_id bigint, {ddl}")


def later_copies(docs: DataFrame) -> DataFrame:
    """``copy_id`` of documents whose whole text an earlier document has."""
    marks = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    firsts = marks.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    shared = firsts.where("first_id < last_id").select("digest", "first_id")
    return marks.join(shared, "digest").where("doc_id > first_id").select(F.col("doc_id").alias("copy_id")).distinct()


def dealt_texts(docs: DataFrame) -> DataFrame:
    """``docs`` in buckets by doc_id, with ``_copy``: whether an earlier document has the whole text."""
    spark = docs.sparkSession
    copies = later_copies(docs)
    table, buckets = f"texts_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Dealt before the join, which needs the same partitions, so that the texts move once.
    dealt = docs.repartition(buckets, "doc_id")
    (
        dealt.join(copies, dealt["doc_id"] == copies["copy_id"], "left")
        .withColumn("_copy", copies["copy_id"].isNotNull()).drop(copies["copy_id"])
        .write.bucketBy(buckets, "doc_id").sortBy("doc_id").option("compression", "zstd")
        .option("path", scratch_path(spark, "texts")).saveAsTable(table)
    )
    everything = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # from the catalog only; the files stay
    return everything


def shared_grams(texts: DataFrame) -> DataFrame:
    """First digit: the ``grams`` of each text that stand in other documents too."""
    grams = _rows(texts, "gram bigint", lambda text: {"gram": text_grams(text)})
    by_gram = Window.partitionBy("gram")
    return (
        grams.withColumns({"low": F.min("doc_id").over(by_gram), "high": F.max("doc_id").over(by_gram)})
        .where("low < high").groupBy("doc_id").agg(F.collect_list("gram").alias("grams"))
    )


def judged(runs: DataFrame) -> DataFrame:
    """The ``runs`` that are ``repeated`` as a whole, and those that need a closer look."""
    by_gram, same_run = Window.partitionBy("gram"), Window.partitionBy("gram", "content")
    return runs.withColumns({
        "repeated": F.min("doc_id").over(same_run) < F.col("doc_id"),
        "unlike": (F.min("content").over(by_gram) < F.max("content").over(by_gram))
        & (F.min("doc_id").over(by_gram) < F.max("doc_id").over(by_gram)),
    }).where("repeated or unlike").select("doc_id", "first", "last", "repeated")


def runs_of_grams(texts: DataFrame, shared: DataFrame) -> DataFrame:
    """Second digit: the runs with ``shared`` grams."""
    return judged(_rows(texts.join(shared, "doc_id"), RUN,
                        lambda text, wanted: text_runs(text, np.array(wanted, np.int64))))


def with_unclear(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """``texts`` with the ``spans`` that judged ``runs`` leave open."""
    unclear = runs.where("not repeated").groupBy("doc_id").agg(F.collect_list(F.struct(*SPAN)).alias("spans"))
    return texts.join(unclear, "doc_id")


def runs_of_long_grams(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Third digit: longer grams in the ``runs`` left open."""
    return judged(_span_rows(with_unclear(texts, runs), RUN, long_runs))


def repeated_windows(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Last digits: the single windows of the ``runs`` left open that an earlier document has."""
    windows = _span_rows(with_unclear(texts, runs), "content bigint, first bigint", single_windows)
    same_window = Window.partitionBy("content")
    return (
        windows.withColumn("earliest", F.min("doc_id").over(same_window)).where("earliest < doc_id")
        .select("doc_id", "first", F.col("first").alias("last"))
    )


def with_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any others) with two columns on what earlier documents have:
    ``_copy`` if that is the whole text, else ``_spans``, the first and last place of repeated
    windows (null if there are none).

    The texts are dealt into buckets by doc_id once, and the passes' findings meet them there.
    Each pass stores its findings and removes its shuffle files before the next one begins, so the
    disk holds those of one pass at a time.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    with shuffles_removed(spark):
        everything = dealt_texts(docs)
        texts = everything.where("not _copy").select("doc_id", "text")
        shared = stored(shared_grams(texts), "shared-grams")
        runs = stored(runs_of_grams(texts, shared), "repeated-runs")
        long_runs = stored(runs_of_long_grams(texts, runs), "repeated-long-runs")
        single = stored(repeated_windows(texts, long_runs), "repeated-windows")
    spans = (
        runs.unionByName(long_runs).where("repeated").select("doc_id", "first", "last").unionByName(single)
        .groupBy(F.col("doc_id").alias("_found_id")).agg(F.collect_list(F.struct(*SPAN)).alias("_spans"))
    )
    return everything.join(spans, everything["doc_id"] == spans["_found_id"], "left").drop("_found_id")


def removed_runs(length: int, copy: bool, spans: list[dict] | None) -> list[tuple[int, int]]:
    """The runs of bytes to remove from a text, in order, as start and end."""
    if copy:
        return [(0, length)] if length >= WINDOW else []
    runs: list[tuple[int, int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in spans or []):
        if runs and first <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], last + WINDOW))
        else:
            runs.append((first, last + WINDOW))
    return runs


def remaining(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    ends = [0, *[end for _, end in runs]]
    starts = [*[start for start, _ in runs], len(text)]
    return b"".join(text[a:b] for a, b in zip(ends, starts))


_SUMMARY = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                      ("kept_sha256", pa.string())])


def _per_text(texts: pa.Array, copies: pa.Array, spans: pa.Array) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    for text, copy, found in zip(utf8(texts), copies.to_pylist(), spans.to_pylist()):
        yield text, removed_runs(len(text), copy, found)


def removal_summary(text: Column, copy: Column, spans: Column) -> Column:
    @F.arrow_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    def summary(texts: pa.Array, copies: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([{
            "n_bytes": len(t), "n_removed": sum(b - a for a, b in runs), "n_spans": len(runs),
            "kept_sha256": hashlib.sha256(remaining(t, runs)).hexdigest(),
        } for t, runs in _per_text(texts, copies, found)], _SUMMARY)

    return summary(text, copy, spans)


def remaining_text(text: Column, copy: Column, spans: Column) -> Column:
    """The text left; a character of which only a part is left goes too."""
    @F.arrow_udf("string")
    def kept(texts: pa.Array, copies: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([remaining(t, runs).decode(errors="ignore") for t, runs in _per_text(texts, copies, found)],
                        pa.string())

    return kept(text, copy, spans)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for each row of ``docs``.

    A byte is removed if a string of ``WINDOW`` bytes around it also starts in a document with a
    smaller doc_id.  A null text is empty.  Rows with equal doc_id must be copies of each other.
    """
    found = with_repeats(docs.select("doc_id", "text"))
    return found.select("doc_id", removal_summary(F.col("text"), F.col("_copy"), F.col("_spans")).alias("s")) \
        .select("doc_id", "s.*")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages, and without the documents of which nothing is left.

    The row with the smaller doc_id keeps a passage.  Rows that share an id are told apart, and rows
    without one count as later than all others.
    """
    found = with_repeats(with_clear_ids(docs))
    text = remaining_text(F.col("text"), F.col("_copy"), F.col("_spans"))
    return found.withColumns({"text": text, "doc_id": F.col("given_id")}).where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)
