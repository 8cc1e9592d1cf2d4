"""Aligned tokens of two vocabularies against a plain version over whole texts."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from cirrus.llm import token_alignment
from tests.llm.conftest import LONG, documents

# Made-up texts: nulls, no text, a character that one tokeniser changes, special strings, repeats.
TEXTS = [None, "", " ", "the rain in town", "the rain in town", "odd ▁ mark", "<s> <|endoftext|> </s>", "the " * 70, LONG,
         "  double  blanks\n\nand\tlines ", "naïve 中文 — “quoted” text", "a" * 500, "unbelievable understandings", "　wide"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain(texts, paths):
    """Each text's sizes, links and groups, from whole encodings and sets of ends."""
    known = token_alignment.Aligner(*paths)
    out = {}
    for number, text in enumerate(texts, 1):
        a = known.a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = known.b.encode(text) if text else []
        joined = [b"".join(strings[i] for i in ids) for ids, strings in ((a, known.a_bytes), (b, known.b_bytes))]
        if not text or joined != [f" {text}".encode()] * 2:
            out[number] = (0, 0, 0, [], "")
            continue
        ends = [list(accumulate(len(strings[i]) for i in ids)) for ids, strings in ((a, known.a_bytes), (b, known.b_bytes))]
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups = [([i for i, e in zip(a, ends[0]) if low < e <= high], [i for i, e in zip(b, ends[1]) if low < e <= high])
                  for low, high in zip([0, *shared], shared)] if len(shared) < 1000 else None
        if groups is None:
            cuts = [np.searchsorted(e, shared, "right").tolist() for e in ends]
            groups = [(a[i:k], b[m:n]) for i, k, m, n in zip([0, *cuts[0]], cuts[0], [0, *cuts[1]], cuts[1])]
        text_of = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        links = [(x, y) for left, right in groups for x in left for y in right]
        out[number] = (len(a), len(b), len(groups), links, hashlib.sha256(text_of.encode()).hexdigest())
    return out


@pytest.mark.parametrize("with_ranks", [False, True])
def test_alignment_equals_plain_version(spark, paths, ranks, with_ranks):
    ranks = ranks if with_ranks else None
    expected = plain(TEXTS, paths)
    held = Counter(pair for _, _, _, links, _ in expected.values() for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    rows = token_alignment.align_tokens(documents(spark, TEXTS), *paths, ranks).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        n_a, n_b, n_groups, links, digest = expected[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups_sha256) == (n_a, n_b, n_groups, len(links), digest)
        assert row.n_best == sum(held[p] == most[p[0]] for p in links)
        assert row.count_sum == sum(held[p] for p in links)


def test_pair_counts(spark, paths):
    _, postings = token_alignment.aligned_texts(documents(spark, ["rain rain rain rain rain", "rain", None]), *paths)
    row = token_alignment.pair_counts(postings).first()
    assert (row.n_docs, row.n_links, row.best) == (2, 6, True)


def test_no_rows(spark, paths):
    assert token_alignment.align_tokens(documents(spark, ["x"]).where("false"), *paths).count() == 0


def test_bitmaps_hold_every_link():
    pairs, slots, links = np.array([5, 5, 5, 9]), np.array([0, 64, 4095, 1]), np.array([1, 7, 2, 1000])
    found = defaultdict(int)
    for pair, plane, words, bits in zip(*(column.to_pylist() for column in token_alignment.bitmaps(pairs, slots, links))):
        for word, value in zip(words, bits):
            for bit in range(64):
                if value >> bit & 1:
                    found[pair, 64 * word + bit] += 1 << plane - 1 if plane else 1
    assert found == {(5, 0): 1, (5, 64): 7, (5, 4095): 2, (9, 1): 1000}
