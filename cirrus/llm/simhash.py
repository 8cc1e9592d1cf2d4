"""Near duplicates by SimHash fingerprint.

Two fingerprints with few differing bits have nearly the same number of set bits in each
segment: the sum of the differences of these counts is never above the number of differing bits.
So a fingerprint becomes a point whose coordinates are its counts over 32 segments of two bits.
The points lie in two grids, one for each half of the coordinates.  Points within the distance
have, in one half, counts that differ by at most one; they meet in a cell or its neighbours, and
their fingerprints are then compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from cirrus.llm.batches import bound_batches, stored, utf8
from cirrus.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

SEGMENTS = 32
HALF = SEGMENTS // 2
LOW_BITS = 0x55555555  # the lower bit of each segment of a half
CHUNK = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of the shingles of ``text``: bits set in over half of their XXH64 hashes.

    A-Z count as a-z.  Fewer words than a shingle has make one shingle; no words give zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    windows = zip(*[words[k:] for k in range(min(shingle_words, len(words)))])
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(w), SEED) for w in windows), "<u8")
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), CHUNK):
        part = hashes[start:start + CHUNK].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """A column with the fingerprint of ``text`` as a signed 64-bit number; null text has no words."""
    bound_batches(docs.sparkSession)

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t, shingle_words) for t in utf8(texts)], np.uint64)
        return pa.array(found.view(np.int64))

    return hashed(F.col(text))


def segment_counts(bits: Column, half: int) -> Column:
    """The number of set bits in each segment of one half of ``bits``, packed into two bits each."""
    own = F.shiftrightunsigned(bits, 2 * HALF * half)
    return own.bitwiseAND(F.lit(LOW_BITS)) + F.shiftrightunsigned(own, 1).bitwiseAND(F.lit(LOW_BITS))


def differing_bits(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``MAX_BITS`` of each other, directly or
    through others.  ``prints`` has distinct values ``bits``.

    Very many slightly different copies would give a link for each pair of them.  So fingerprints
    that agree outside a few neighbouring bits, and are thus within the distance, are first tied
    to the smallest of them; then only pairs that aren't joined yet are linked.
    """
    masks = [((1 << MAX_BITS) - 1) << shift for shift in range(0, 64, MAX_BITS)]
    signed = [(m & ((1 << 64) - 1)) - (1 << 64) * ((m >> 63) & 1) for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("window"), F.col("bits").bitwiseAND(F.lit(~m)).alias("rest"))
                     for i, m in enumerate(signed)])
    windows = prints.select("bits", F.inline(keys))
    lowest = windows.groupBy("window", "rest").agg(F.min("bits").alias("b"), F.count("*").alias("n")).where("n > 1")
    tied = stored(windows.join(lowest, ["window", "rest"]).where("bits <> b")
                  .select(F.col("bits").alias("a"), "b").distinct(), "tied-fingerprints")
    groups = connected_components(tied)
    grouped = prints.join(groups, F.col("bits") == F.col("node"), "left").select(
        "bits", F.coalesce("component", "bits").alias("joined"))

    halves = [segment_counts(F.col("bits"), half) for half in range(2)]
    cells = grouped.select("bits", "joined", F.posexplode(F.array(*halves)).alias("half", "cell"))
    # A neighbour has one more set bit in one segment; the pair meets from its lower side.
    steps = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(HALF - 1)), lambda i: F.when(
            _digit(F.col("cell"), i) < 2, F.col("cell") + F.call_function("shiftleft", F.lit(1).cast("long"), 2 * i))),
        lambda c: c.isNotNull())
    probes = cells.select(F.col("bits").alias("b"), F.col("joined").alias("b_joined"), "half",
                          F.explode(F.concat(F.array("cell"), steps)).alias("cell"))
    pairs = cells.join(probes, ["half", "cell"]).where(
        (F.col("joined") != F.col("b_joined")) & (differing_bits(F.col("bits"), F.col("b")) <= MAX_BITS))
    return tied.unionByName(pairs.select(F.col("bits").alias("a"), "b"))


def _digit(cell: Column, i: Column) -> Column:
    return F.call_function("shiftright", cell, 2 * i).bitwiseAND(F.lit(3))


def fingerprint_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """``doc_id, bits`` for each row of ``docs``, and ``bits, root, component_id`` for each
    fingerprint: its group, and the smallest id in the group, null if no row there has an id."""
    marked = stored(
        docs.select(F.col(key).alias("doc_id"), fingerprints(docs, text).alias("bits")), "fingerprints")
    prints = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(prints.select("bits")))
    rooted = prints.join(groups, F.col("bits") == F.col("node"), "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked, stored(rooted.join(smallest, "root").select("bits", "root", "component_id"), "components")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs``.

    Documents whose fingerprints differ in at most ``MAX_BITS`` bits are linked, and a component
    is named after its smallest document.  Equal fingerprints are handled once, so a text with
    very many copies costs no more than one.
    """
    marked, named = fingerprint_groups(docs, key, text)
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, as it came: one with the smallest id.

    Only texts make rows duplicates.  A repeated row stays once, while different texts under one
    id all stay.  A row without an id stays only if no row of its group has one, and then once.
    """
    marked, named = fingerprint_groups(docs)
    ids = marked.join(named, "bits").groupBy("doc_id").agg(
        F.count("*").alias("n_rows"), F.min("component_id").alias("first_id"))
    # Such an id doesn't tell which of its rows to keep.
    unclear = F.col("doc_id").isNull() | (F.col("n_rows") > 1)
    # Stored, so that Spark knows its size before it decides whether to move the texts.
    extra = stored(ids.where(unclear | (F.col("doc_id") != F.col("first_id")))
                   .select(F.col("doc_id").alias("extra_id"), unclear.alias("unclear")), "extra-copies")
    clear = docs.join(extra, docs["doc_id"] == extra["extra_id"], "left_anti")
    if extra.where("unclear").isEmpty():
        return clear
    unclear_ids = stored(extra.where("unclear").select("extra_id"), "unclear-ids")
    rows = docs.select(F.struct(*docs.columns).alias("doc")).join(
        unclear_ids, F.col("doc.doc_id").eqNullSafe(F.col("extra_id")), "left_semi")
    first = (
        rows.withColumn("bits", fingerprints(rows, "doc.text")).join(named, "bits")
        .where(F.col("doc.doc_id").eqNullSafe(F.col("component_id"))).dropDuplicates(["root"])
    )
    return clear.where(F.col("doc_id").isNotNull()).unionByName(first.select("doc.*"))
