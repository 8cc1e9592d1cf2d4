"""Benchmark items inside documents.

A document contains an item if it holds at least 80% of the item's five-word shingles.  Then it
can miss only so many of them, and must hold one of that many, plus one, with the smallest
hashes.  These few hashes are the item's sketch: they find short items in documents of any length,
and none is overlooked.  Items are grouped by size, and each size has its sketch length.

An item of fewer than five words is one shingle of its own length.  Documents get shingles of that
length too, but only if there is such an item.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

from cirrus.llm.batches import stored, with_clear_ids

SHINGLE_WORDS = 5
MIN_CONTAINED = 0.8
MIN_LEAK_WORDS = 2


def words_of(text: str) -> Column:
    """The words of a text in lower case; only letters and digits make words."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_runs(length: int) -> Column:
    """The hashes of each ``length`` consecutive words of ``_words``, which has as many at least."""
    return F.transform(
        F.sequence(F.lit(1), F.size("_words") - length + 1),
        lambda i: F.xxhash64(*[F.element_at("_words", (i + k).cast("int")) for k in range(length)]),
    )


def with_shingles(rows: DataFrame, text: str, short: Iterable[int] = ()) -> DataFrame:
    """``rows`` with ``shingles``, the hashes of each five consecutive words, and of each run of
    as many words as ``short`` names.

    A text of fewer than five words is one shingle; a text without words, or a null text, has none.
    """
    none = F.array().cast("array<bigint>")
    shingles = (F.when(F.size("_words") >= SHINGLE_WORDS, word_runs(SHINGLE_WORDS))
                .when(F.size("_words") > 0, F.array(F.xxhash64("_words"))).otherwise(none))
    for length in short:
        shingles = F.concat(shingles, F.when(F.size("_words") >= length, word_runs(length)).otherwise(none))
    return rows.withColumn("_words", words_of(text)).withColumn("shingles", shingles).drop("_words")


def sketch_length(n_shingles: Column) -> Column:
    """Hashes in the sketch of an item: enough for the largest item of its size class, which
    reaches up to the next power of two."""
    class_top = F.pow(F.lit(2.0), F.floor(F.log2(n_shingles.cast("double"))) + 1) - 1
    return (F.floor(F.round(class_top * (1 - MIN_CONTAINED), 6)) + 1).cast("int")


def find_contained(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, n_shingles, containment`` for each item that a document contains.

    ``docs`` has doc_id and text, ``items`` has item_id and text.  The small sketches meet the
    documents' shingles; only documents that hold a sketched shingle are compared in full.
    An item of one to four words is contained wherever these words stand in a row.
    """
    sized = stored(
        with_shingles(items.select("item_id", F.col("text").alias("item_text")), "item_text")
        .select("item_id", F.array_sort(F.array_distinct("shingles")).alias("item_shingles"),
                F.size(words_of("item_text")).alias("item_words")), "items")
    short = [row["item_words"] for row in sized.where(F.col("item_words").between(1, SHINGLE_WORDS - 1))
             .select("item_words").distinct().collect()]
    wanted = sized.drop("item_words")
    sketch = F.slice("item_shingles", F.lit(1), sketch_length(F.size("item_shingles")))
    sketches = wanted.where(F.size("item_shingles") > 0).select("item_id", F.explode(sketch).alias("shingle"))
    # An outer explode, since Spark would compute the shingles twice to skip empty arrays.
    # Stored, so that Spark knows how few there are before it decides whether to move the texts.
    candidates = stored(
        with_shingles(docs.select("doc_id", "text"), "text", short)
        .select("doc_id", F.explode_outer("shingles").alias("shingle"))
        .join(sketches, "shingle").select("doc_id", "item_id").distinct(), "candidates")
    compared = with_shingles(
        docs.select("doc_id", "text").join(candidates, "doc_id").join(wanted, "item_id"), "text", short)
    shared = F.size(F.array_intersect("shingles", "item_shingles"))
    # Stored before it is filtered, since Spark would move the filter to where each use of a
    # text's words splits the text again.
    scored = stored(
        compared.select("doc_id", "item_id", F.size("item_shingles").alias("n_shingles"),
                        (shared / F.size("item_shingles")).alias("containment")), "contained-items")
    return scored.where(F.col("containment") >= MIN_CONTAINED).distinct()


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no item, with the columns they came with.

    An item of fewer than ``MIN_LEAK_WORDS`` words, such as "Yes", stands in many documents by chance.
    ``find_contained`` reports it, but no document goes for it.  Each row is judged by itself, also
    where ids repeat or are missing.
    """
    leaks = items.where(F.size(words_of("text")) >= MIN_LEAK_WORDS)
    rows = with_clear_ids(docs)
    found = find_contained(rows, leaks).select(F.col("doc_id").alias("found_id")).distinct()
    return rows.join(found, rows["doc_id"] == found["found_id"], "left_anti").withColumn(
        "doc_id", F.col("given_id")).select(*docs.columns)
