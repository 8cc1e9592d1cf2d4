"""Licence notices in texts, found through their rarest words.

Each known notice is indexed under several of its rarest words, judged by how many documents hold
each word of the notices.  Where such a word stands in a text, its place in the notice says where
the notice would begin.  Where two words imply the same beginning, the words around decide.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cirrus.llm.batches import bound_batches, utf8


class Notice(NamedTuple):
    label: str
    text: str


# Phrases that count wherever they stand.
PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)
# Names of licences, which are found word for word whatever stands around them.
NAMES = (
    Notice("apache-2.0", "apache license version 2 0"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("gpl-3.0", "general public license version 3"),
    Notice("lgpl", "lesser general public license"),
    Notice("mit", "mit license"),
    Notice("mpl-2.0", "mozilla public license v 2 0"),
)
# Opening sentences of common licences, which may differ in a few words.
SENTENCES = (
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
)
# Share of a sentence's words that must stand in their places.
MIN_MATCH = 0.8
# One word more or less may shift the rest of a sentence.  With two, the sentences of other
# licences would match, such as "to any person or organization obtaining a copy".
MAX_SHIFT = 1

# A-Z become a-z, digits and a-z stay, all other ASCII characters separate words.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)

FOUND = pa.struct([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
])
FOUND_DDL = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double"
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def document_frequencies(docs: DataFrame, vocabulary: set[bytes], text: str = "text") -> dict[bytes, int]:
    """How many documents hold each word of ``vocabulary``; one small row per word."""

    @F.arrow_udf("array<string>")
    def held(texts: pa.Array) -> pa.Array:
        return pa.array([[w.decode() for w in vocabulary.intersection(words_of(t))] for t in utf8(texts)],
                        pa.list_(pa.string()))

    counts = docs.select(F.explode(held(F.col(text))).alias("word")).groupBy("word").count()
    return {row["word"].encode(): row["count"] for row in counts.collect()}


def share_in_place(words: list[bytes], expected: list[bytes], start: int) -> float:
    """The share of ``expected`` that stands in ``words`` from ``start`` on, where the words before
    or after some point may be shifted by up to ``MAX_SHIFT``."""

    def in_place(first: int) -> list[bool]:
        return [0 <= first + i < len(words) and words[first + i] == word for i, word in enumerate(expected)]

    here = in_place(start)
    best = sum(here)
    for shift in range(-MAX_SHIFT, MAX_SHIFT + 1):
        there = in_place(start + shift)
        for turn in range(1, len(expected)):
            best = max(best, sum(here[:turn]) + sum(there[turn:]), sum(there[:turn]) + sum(here[turn:]))
    return best / len(expected)


class NoticeIndex:
    """The notices by their rarest words, with each word's place in them.

    A notice has two indexed words more than may be missing, so two are always there.
    """

    def __init__(self, frequencies: dict[bytes, int]):
        self.places = defaultdict(list)
        self.notices = [(notice, words_of(notice.text.encode())) for notice in (*PHRASES, *NAMES, *SENTENCES)]
        for number, (notice, words) in enumerate(self.notices):
            missing = len(words) - math.ceil(MIN_MATCH * len(words)) if notice in SENTENCES else 0
            for at in sorted(range(len(words)), key=lambda i: (frequencies.get(words[i], 0), i))[:missing + 2]:
                self.places[words[at]].append((number, at))

    def scan(self, text: bytes) -> dict:
        words = words_of(text)
        implied = defaultdict(Counter)  # by notice, how many indexed words imply each beginning
        for place, word in enumerate(words):
            if word in self.places:
                for number, at in self.places[word]:
                    implied[number][place - at] += 1
        starts, base, labels, score = [], set(), set(), 0.0
        for number, begins in implied.items():
            notice, expected = self.notices[number]
            for start, agreeing in begins.items():
                if notice in SENTENCES:
                    near = sum(begins.get(start + shift, 0) for shift in range(-MAX_SHIFT, MAX_SHIFT + 1))
                    match = share_in_place(words, expected, start) if near > 1 else 0.0
                    if match < MIN_MATCH:
                        continue
                elif agreeing > 1 and words[start:start + len(expected)] == expected:
                    match = 1.0
                else:
                    continue
                labels.add(notice.label)
                score = max(score, match)
                if notice in PHRASES:
                    base.add(notice.label)
                    starts.append(start)
        return {
            "n_words": len(words), "n_base": len(starts),
            "first_word": min(starts, default=None), "last_word": max(starts, default=None),
            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)), "score": score,
        }


def scan_licenses(docs: DataFrame, text: str = "text", name: str = "licenses") -> DataFrame:
    """``docs`` with a struct column ``name``: number of words; number, first and last start of
    the phrases; the phrases' labels and all labels (sorted, comma-joined, empty if none); and
    the best match from 0 to 1.  A null text is empty."""
    bound_batches(docs.sparkSession)
    vocabulary = {word for notice in (*PHRASES, *NAMES, *SENTENCES) for word in words_of(notice.text.encode())}
    index = NoticeIndex(document_frequencies(docs, vocabulary, text))

    @F.arrow_udf(FOUND_DDL)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([index.scan(t) for t in utf8(texts)], FOUND)

    return docs.withColumn(name, found(F.col(text)))
