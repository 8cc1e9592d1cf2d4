"""Quality rules: simple counts per text, and how well a public vocabulary fits it.

A tokeniser trained on ordinary text spends few, varied tokens on ordinary text.  Text that
is shouted, garbled, encoded or repeated costs more tokens for each character, falls back to
single bytes, or uses few distinct tokens.  What is ordinary depends on the language, so the
limits are bands around the median of each language's own documents.  How varied the tokens are
also depends on their number, so documents of similar length have a narrower band for that.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cirrus.llm.batches import bound_batches, stored, utf8
from cirrus.llm.byte_bpe import rank_tokens
from cirrus.llm.vocabularies import partial_characters

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# How many interquartile ranges a document may lie from its language's median.
BAND_WIDTH = 4.0
# Bands never get narrower than this, so languages with few or uniform documents keep them.
LEAST_SPREAD = {"chars_per_token": 0.05, "byte_share": 0.01, "token_entropy": 0.25}
# The same for the token entropy among documents of one language and similar length.
LENGTH_BAND_WIDTH = 3.0
LENGTH_LEAST_SPREAD = 0.1

COUNTS = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("n_tokens", pa.int64()),
    ("chars_per_token", pa.float64()), ("byte_share", pa.float64()), ("token_entropy", pa.float64()),
])
COUNTS_DDL = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_tokens bigint, chars_per_token double, byte_share double, token_entropy double"
)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in ``words``."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = np.zeros(len(words), bool)
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered[start:start + 3] = True
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def base_failed(n_words, n_repeat_words):
    """Too short, or mostly repeated; works on numbers and on columns."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def _measure(texts: pa.Array, ranks_path: str) -> pa.Array:
    partial = partial_characters(ranks_path)
    rows = []
    for raw in utf8(texts):
        text, words = raw.decode(errors="replace"), raw.split()
        row = {
            "n_words": len(words),
            "word_chars": len(text) - sum(map(text.count, WHITE_SPACE)),
            "n_symbols": sum(map(text.count, SYMBOLS)),
            "n_dup_lines": repeated_lines(raw),
            "n_repeat_words": repeated_words(words),
        }
        if not base_failed(row["n_words"], row["n_repeat_words"]):
            tokens = rank_tokens(text, ranks_path)
            share = np.unique(tokens, return_counts=True)[1] / len(tokens)
            row |= {
                "n_tokens": len(tokens),
                "chars_per_token": len(text) / len(tokens),
                "byte_share": float(partial[tokens].mean()),
                "token_entropy": float(-(share * np.log2(share)).sum()),
            }
        rows.append(row)
    return pa.array(rows, COUNTS)


def measure(docs: DataFrame, ranks_path: str, text: str = "text", name: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``name`` of counts and tokeniser figures.

    A null text counts as empty.  The tokeniser figures are null for texts that already fail
    the simple rules.  ``ranks_path`` names a byte-level rank file that every executor has.
    """
    bound_batches(docs.sparkSession)

    @F.arrow_udf(COUNTS_DDL)
    def measured(texts: pa.Array) -> pa.Array:
        return _measure(texts, ranks_path)

    return docs.withColumn(name, measured(F.col(text)))


def ordinary_range(figure: Column, width: float, least_spread: float) -> Column:
    """An aggregate: the values up to ``width`` interquartile ranges from the median."""
    q = F.percentile_approx(figure, [0.25, 0.5, 0.75], 1000)
    reach = width * F.greatest(q[2] - q[0], F.lit(least_spread))
    return F.struct((q[1] - reach).alias("low"), (q[1] + reach).alias("high"))


def language_bands(measured: DataFrame, language: str = "lang", name: str = "quality") -> DataFrame:
    """For each language the lowest and highest ordinary value of each tokeniser figure,
    from all documents that pass the simple rules.  Documents without a language form a
    group of their own."""
    return measured.groupBy(F.col(language).alias("band_language")).agg(*[
        ordinary_range(F.col(f"{name}.{figure}"), BAND_WIDTH, least).alias(f"{figure}_band")
        for figure, least in LEAST_SPREAD.items()])


def length_class(n_tokens: Column) -> Column:
    """The number of binary digits: a class reaches from one power of two to the next."""
    return F.length(F.bin(n_tokens))


def length_bands(measured: DataFrame, language: str = "lang", name: str = "quality") -> DataFrame:
    """For each language and length class the lowest and highest ordinary token entropy."""
    return measured.where(F.col(f"{name}.n_tokens").isNotNull()).groupBy(
        F.col(language).alias("length_language"), length_class(F.col(f"{name}.n_tokens")).alias("length_class"),
    ).agg(ordinary_range(F.col(f"{name}.token_entropy"), LENGTH_BAND_WIDTH, LENGTH_LEAST_SPREAD).alias("length_band"))


def judge(measured: DataFrame, language: str = "lang", name: str = "quality") -> DataFrame:
    """``measured`` with booleans ``base_failed`` and ``kept``.

    ``measured`` is read three times, so it should come from storage.  A document goes if it
    fails a simple rule, if a tokeniser figure lies outside its language's band, or if its token
    entropy lies outside the band of its language and length.
    """
    # Stored, so that Spark knows how small they are and leaves the documents where they lie.
    bands = stored(language_bands(measured, language, name), "bands")
    by_length = stored(length_bands(measured, language, name), "length-bands")
    inside = F.col(f"{name}.token_entropy").between(F.col("length_band.low"), F.col("length_band.high"))
    for figure in LEAST_SPREAD:
        band = F.col(f"{figure}_band")
        inside &= F.col(f"{name}.{figure}").between(band["low"], band["high"])
    failed = base_failed(F.col(f"{name}.n_words"), F.col(f"{name}.n_repeat_words"))
    same_length = (F.col(language).eqNullSafe(F.col("length_language"))
                   & (length_class(F.col(f"{name}.n_tokens")) == F.col("length_class")))
    return (
        measured.join(bands, F.col(language).eqNullSafe(F.col("band_language")), "left")
        .join(by_length, same_length, "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
        .select(*measured.columns, "base_failed", "kept")
    )


def keep_good(docs: DataFrame, ranks_path: str) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    own = docs.select(F.struct(*docs.columns).alias("doc"))
    measured = stored(measure(own, ranks_path, "doc.text"), "quality")
    return judge(measured, "doc.lang").where("kept").select("doc.*")
