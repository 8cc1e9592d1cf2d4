"""Removed bytes against a plain search for every 50-byte string."""

import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cirrus.llm import batches, repeats
from tests.llm.conftest import documents


def plain_removal(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        windows = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                gone[i:i + 50] = b"\1" * 50
        seen.update(windows)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def made_up_texts():
    r = random.Random(3)
    prose = lambda n: " ".join(r.choice(("über", "den", "stream", "of", "rain", "it", "falls")) + str(r.randint(0, 99))
                               for _ in range(n))
    a, b = prose(60), prose(30)
    shared = a[100:149 + 1]  # 50 characters, some of two bytes
    return [
        None, "", "short", "short", a, b, a, a[:200] + " new " + a[200:], b + shared[:30] + b, prose(5) + shared + prose(5),
        "x" * 300, "y" + "x" * 120, "ab" * 200, "z" + a[10:70] + "q", prose(20_000), prose(3), "é" * 60, "é" * 24,
    ]


def test_removal_equals_a_plain_search(spark):
    texts = made_up_texts()
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in repeats.repeated_passages(docs).collect()}
    kept = {r.doc_id: r.text for r in repeats.drop_repeats(docs).collect()}
    for i, (size, removed, spans, rest) in enumerate(plain_removal(texts), 1):
        row = got[i]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (size, removed, spans), i
        assert row.kept_sha256 == hashlib.sha256(rest).hexdigest()
        assert kept.get(i, "").strip() == rest.decode(errors="ignore").strip()


def test_long_texts_are_handled_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 64)
    text = made_up_texts()[14][:5000].encode()
    grams = repeats.text_grams(text)
    runs = repeats.text_runs(text, grams)
    places = [p for a, b in zip(runs["first"], runs["last"]) for p in range(a, b + 1)]
    assert places == list(range(len(text) - 49))


def test_empty_table(spark):
    docs = documents(spark, ["a"]).where("false")
    assert repeats.repeated_passages(docs).count() == 0
    assert repeats.drop_repeats(docs).columns == docs.columns


@pytest.mark.parametrize("batch", [1, 7, 1000])
def test_a_passage_in_most_documents_whatever_the_batches(spark, monkeypatch, batch):
    r = random.Random(5)
    words = lambda n: " ".join(str(r.randint(0, 10**6)) for _ in range(n))
    shared, other = words(20), words(12)
    texts = [words(8) + (shared if i % 3 else other[i % 5:]) + words(8) + (other if i % 4 == 0 else "") for i in range(150)]
    monkeypatch.setattr(batches, "ROWS_PER_BATCH", batch)
    got = {r.doc_id: r for r in repeats.repeated_passages(documents(spark, texts)).collect()}
    for i, (size, removed, spans, rest) in enumerate(plain_removal(texts), 1):
        row = got[i]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (size, removed, spans), i
        assert row.kept_sha256 == hashlib.sha256(rest).hexdigest()


def common_sentence_in_other_texts(spark):
    """Made-up texts that share one sentence, each with words of its own around it."""
    r = random.Random(9)
    words = lambda n: " ".join(str(r.randint(0, 10**6)) for _ in range(n))
    shared = words(30)
    return documents(spark, [words(40) + shared + words(40) for _ in range(200)])


def test_passes_leave_no_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    files = lambda: {path for folder in folders for path in Path(folder.getPath()).rglob("shuffle_*")}
    docs, before = common_sentence_in_other_texts(spark), files()
    found = repeats.with_repeats(docs)
    assert not files() - before
    assert found.where("_spans is not null").count() == 199


def test_few_single_windows_where_a_common_passage_ends(spark):
    texts = common_sentence_in_other_texts(spark).select("doc_id", "text")
    runs = repeats.runs_of_grams(texts, repeats.shared_grams(texts))
    left = lambda judged: judged.where("not repeated").agg(F.sum(F.expr("last - first + 1"))).first()[0]
    assert left(repeats.runs_of_long_grams(texts, runs)) < left(runs) / 2
