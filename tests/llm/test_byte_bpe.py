"""Byte-level BPE against the public library, and back to the same text."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cirrus.llm import byte_bpe, quality_rules, token_counts
from cirrus.llm.vocabularies import SPLIT_PATTERN, ranks as read_ranks
from tests.llm.conftest import LONG, documents

SPACES = " " * 1_100_000


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("library", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})


def made_up_texts(n):
    pick = random.Random(5)
    alphabets = ("abcdeinorst", "aab", " \n\t\r-=_*a1's.", ["the", "ing", "Th", " ", "'s", "'re", "12", '"'],
                 [chr(c) for c in (*range(0x20, 0xD800, 7), *range(0xE000, 0x110000, 997))])
    return ["".join(pick.choices(alphabets[k % 5], k=pick.randint(1, 60))) for k in range(n)]


def test_tokens_equal_the_library(ranks, library):
    bpe = byte_bpe.ByteBpe(ranks)
    for text in [*made_up_texts(5000), "", LONG, *[c * n for c in "a0-= \n_é漢" for n in (2, 7, 63, 400)]]:
        tokens = bpe.encode(text)
        assert tokens.tolist() == library.encode_ordinary(text), text[:80]
        assert "".join(bpe.decode([tokens])) == text


def test_forgotten_states_change_nothing(ranks, library):
    small = byte_bpe.Transducer(read_ranks(ranks), max_states=3)
    for text in ("antidisestablishmentarianism", " Donaudampfschifffahrt", "aaaaaaaaaaaaaaaaaaaaaaaaa"):
        assert small.encode(text.encode()) == library.encode_ordinary(text)


def test_characters_spread_over_runs(ranks):
    bpe = byte_bpe.ByteBpe(ranks)
    tokens = bpe.encode("a漢é")
    pieces = list(bpe.decode(np.split(tokens, len(tokens))))
    assert "".join(pieces) == "a漢é" and "�" not in "".join(pieces) and "" in pieces
    assert "".join(bpe.decode([tokens[:2]])) == "a�"


def test_columns(spark, ranks, library):
    texts = [None, "", LONG, "naïve <|endoftext|> 中文", SPACES + "x"]
    rows = documents(spark, texts).select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids")) \
        .select("doc_id", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("text")).collect()
    for row in rows:
        text = texts[row.doc_id - 1] or ""
        assert hashlib.sha256(row.text.encode()).digest() == hashlib.sha256(text.encode()).digest()
        if text is not texts[-1]:
            assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)


def test_very_long_white_space(spark, ranks):
    """The library gives up on such texts; counts and quality rules must not."""
    import tokenizers

    path = ranks.replace(".tiktoken", ".json")
    texts = [f"a{SPACES}b", "\n" * 1_100_000, " ".join(map(str, range(60))) + SPACES]
    docs = documents(spark, texts)
    model = tokenizers.Tokenizer.from_file(path)
    expected = {i: len(model.encode(t, add_special_tokens=False)) for i, t in enumerate(texts, 1)}
    counted = docs.select("doc_id", token_counts.n_tokens(F.col("text"), path, ranks).alias("n")).collect()
    assert {r.doc_id: r.n for r in counted} == expected
    measured = quality_rules.measure(docs.drop("quality"), ranks).where("doc_id = 3").first().quality
    assert (measured.n_words, measured.n_tokens) == (60, expected[3])
