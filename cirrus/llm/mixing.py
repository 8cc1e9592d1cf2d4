"""Mixing sources to target weights.

Each source gets a budget of words.  Whole copies of the source fill the budget as far as they
fit; the rest comes from the documents whose hash lies below a threshold.  The threshold is found
from sums of words by hash bucket, looking closer only into the bucket where the budget ends, so
documents are never sorted and a rerun takes the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cirrus.llm.batches import stored
from cirrus.operators.ordering import with_position

WEIGHTS = (5, 2, 1)  # by the order of source names, repeating
MOST_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"

# The document hash is cut into digits, one for each level of buckets.
DIGIT_BITS, LEVELS = 12, 4
HASH_BITS = DIGIT_BITS * LEVELS


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_hash(key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS)


def source_budgets(sized: DataFrame) -> DataFrame:
    """``source, source_size, target`` with one row per source (null is a source, in last place).

    Budgets share the words of all documents by weight.  No budget exceeds ``MOST_REPEATS``
    times its source; what is cut off goes to the others by weight until none is above.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.col("position") - 1) % len(WEIGHTS) + 1).cast("int"))
    ranked = stored(
        with_position(sources, [F.col("source").asc_nulls_last()],
                      group=F.substring("source", 1, 2), group_order=F.asc_nulls_last)
        .select("source", "source_size", weight.cast("double").alias("weight"),
                (MOST_REPEATS * F.col("source_size")).cast("double").alias("most")), "sources")

    level, full = 0.0, -1
    while True:
        above = F.col("weight") * level >= F.col("most")
        sums = ranked.agg(
            F.sum("source_size"), F.sum(F.when(above, F.col("most")).otherwise(0.0)),
            F.sum(F.when(above, 0.0).otherwise(F.col("weight"))), F.count_if(above),
        ).first()
        total, cut, weights, now_full = sums
        if now_full == full or not weights:
            break
        level, full = (total - cut) / weights, now_full
    return ranked.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def source_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """``budgets`` with ``copies``, the times every document is taken, and ``threshold``, the hash
    below which a document is taken once more."""
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    found = stored(
        budgets.withColumn("copies", copies.cast("long"))
        .withColumn("left", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("threshold", F.lit(0).cast("long")), "thresholds")
    earlier = Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    for level in range(1, LEVELS + 1):
        shift = HASH_BITS - level * DIGIT_BITS
        here = found.select(F.col("source").alias("of"), "left", "threshold")
        buckets = (
            sized.join(here, F.col("source").eqNullSafe(F.col("of"))
                       & (F.shiftright("hash", shift + DIGIT_BITS) == F.col("threshold")))
            .groupBy("of", "left", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        )
        # At most 2^12 buckets of a source lie in its open bucket: add them up in order.
        before = F.coalesce(F.sum("words").over(earlier), F.lit(0))
        ends = (
            buckets.withColumn("before", before)
            .where((F.col("before") <= F.col("left")) & (F.col("before") + F.col("words") > F.col("left")))
            .groupBy("of").agg(F.min_by(F.struct("bucket", "before", "words"), "bucket").alias("end"))
        )
        next_left = F.col("left") - F.coalesce("end.before", F.lit(0))
        bucket = F.coalesce("end.bucket", F.shiftleft("threshold", DIGIT_BITS))
        if level == LEVELS:
            # One document, or a few of equal hash, is left: take it if that comes closer.
            closer = F.coalesce(2 * next_left >= F.col("end.words"), F.lit(False))
            bucket += F.when(closer, 1).otherwise(0)
        found = stored(
            found.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "copies", next_left.alias("left"), bucket.alias("threshold")),
            "thresholds")
    return found.drop("left")


def measured(docs: DataFrame, key: str, text: str, source: str) -> DataFrame:
    """Words, source and hash of each document, stored because every level reads them."""
    return stored(
        docs.select(F.col(key).alias("doc_id"), F.col(source).cast("string").alias("source"),
                    n_words(F.col(text)).alias("size"), document_hash(F.col(key)).alias("hash")), "sizes")


def times_taken(hash_: Column) -> Column:
    """How often the mix takes a document of that hash, beside its source's threshold."""
    return F.col("copies") + F.when(hash_ < F.col("threshold"), 1).otherwise(0)


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for each row of ``docs``.

    ``size`` is the number of words and ``taken`` the words that the mix takes of the document,
    repeats counted.  A null text has no words.  Rows that share a key are taken together.
    """
    sized = measured(docs, key, text, source)
    chosen = source_thresholds(sized, source_budgets(sized)).withColumnRenamed("source", "of")
    return sized.join(chosen, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times_taken(F.col("hash"))).alias("taken"))


def mixed(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents that the mix takes, with ``times_taken`` beside (or for) their own columns."""
    sized = measured(docs, key, text, source)
    chosen = source_thresholds(sized, source_budgets(sized)).select(
        F.col("source").alias("_of"), "copies", "threshold")
    own = docs.select(F.struct(*docs.drop("times_taken").columns).alias("_doc"))
    taken = own.join(chosen, F.col(f"_doc.{source}").cast("string").eqNullSafe(F.col("_of"))).select(
        "_doc", times_taken(document_hash(F.col(f"_doc.{key}"))).alias("_times")).where("_times > 0")
    return taken.select("_doc.*", F.col("_times").alias("times_taken"))
