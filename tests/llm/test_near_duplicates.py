"""Fingerprints and groups against plain Python over all pairs."""

import random

import xxhash

from cirrus.llm import simhash
from cirrus.llm.components import connected_components
from tests.llm.conftest import LONG, documents


def plain_fingerprint(text):
    words = (text or "").lower().encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of_all_pairs(values, near):
    """Smallest place reachable from each place."""
    found = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if near(a, b) and found[j] < found[i]:
                    found[i], changed = found[j], True
    return found


def test_components_of_a_path_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (2, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}}


def test_links_join_the_same_fingerprints_as_all_pairs(spark):
    made_up = random.Random(5)
    # Dense clusters around a few values, and values apart from all others.
    centres = [made_up.getrandbits(64) for _ in range(4)]
    values = {c ^ sum(1 << b for b in made_up.sample(range(64), made_up.randint(0, 3))) for c in centres for _ in range(60)}
    values = sorted(values | {made_up.getrandbits(64) for _ in range(40)} | {0, (1 << 64) - 1})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "bits long")
    node = {r.node: r.component for r in connected_components(simhash.near_links(frame)).collect()}
    got = [node.get(v, v) for v in signed]
    want = groups_of_all_pairs(values, lambda a, b: (a ^ b).bit_count() <= 3)
    assert len({*zip(got, want)}) == len(set(got)) == len(set(want))


def test_documents_with_odd_texts(spark):
    base = " ".join(f"word{i % 311}" for i in range(3000))
    texts = [None, "", " \t\n", base, "One two", "one  TWO", base.replace("word5 ", "other ", 1), base, LONG, "ONE two\x0bthree"]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [int(rows[i].fingerprint, 16) for i in range(1, 11)] == prints
    want = groups_of_all_pairs(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert [rows[i].component_id for i in range(1, 11)] == [w + 1 for w in want]
    one = simhash.one_of_each(docs)
    assert one.columns == docs.columns and {r.doc_id for r in one.collect()} == {w + 1 for w in want}
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_repeated_rows_and_rows_without_an_id(spark):
    rows = [(1, "rain over the town"), (1, "rain over the town"), (2, "a stone bridge"), (2, "the evening market"),
            (3, "Rain over the town"), (None, "rain over the town"), (None, "small river"), (None, "small river"),
            (None, "winter light"), (4, "the evening market"), (5, "people in the garden")]
    docs = spark.createDataFrame([(*row, "own") for row in rows], "doc_id long, text string, bits string")
    one = simhash.one_of_each(docs)
    assert one.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in one.collect()) == [
        (0, "small river"), (0, "winter light"), (1, "rain over the town"), (2, "a stone bridge"),
        (2, "the evening market"), (5, "people in the garden")]
