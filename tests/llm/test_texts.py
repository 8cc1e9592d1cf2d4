"""Quality rules, token counts, licences, leaks and mixes on made-up texts."""

import os
import random

import pytest
from pyspark.sql import functions as F

from cirrus.llm import decontaminate, license_scan, mixing, quality_rules, token_counts
from tests.llm.conftest import LONG, documents

ODD = [None, "", " \n\t", LONG, "a\n\na\nb\na \x00 é中 #*$%&|<>", "<|endoftext|> plain <|endoftext|>", "x" * 30_000]


WORDS = """the of and a rain in old town river north people house which morning water some about light field
stone there winter other garden after small road where evening market""".split()


def ordinary(k, words=80):
    return " ".join(random.Random(k).choices(WORDS, k=words))


def test_quality_counts(spark, ranks):
    texts = [*ODD, "a b c x a b c\na b\na b\n \n \n"]
    got = {r.doc_id: r.quality for r in quality_rules.measure(documents(spark, texts).drop("quality"), ranks).collect()}
    assert (got[1].n_words, got[1].word_chars, got[1].n_dup_lines) == (0, 0, 0)
    assert (got[5].n_words, got[5].n_symbols, got[5].n_dup_lines, got[5].word_chars) == (7, 8, 1, 15)
    assert got[4].n_repeat_words == got[4].n_words == 80_000
    # "a b c" twice and "c a b", "a b a" once or more: all words but x lie in a repeated window.
    assert (got[8].n_dup_lines, got[8].n_words) == (1, 11)


def test_garbled_text_goes_and_ordinary_text_stays(spark, ranks):
    texts = [ordinary(k) for k in range(1, 40)] + ["".join(chr(33 + (i * 7) % 90) + (" " if i % 6 == 0 else "") for i in range(900))]
    docs = documents(spark, texts).unionByName(documents(spark, ["two words", None]).withColumn("lang", F.lit(None).cast("string")))
    kept = quality_rules.keep_good(docs, ranks)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(1, 40))
    assert quality_rules.keep_good(docs.where("false"), ranks).count() == 0


def test_entropy_is_judged_among_texts_of_similar_length(spark):
    # Made-up figures: long texts use more varied tokens than short ones.
    rows = [(i, "en", 100, 5 + i % 5 / 50) for i in range(40)] + [(i, "en", 3000, 7 + i % 5 / 50) for i in range(40, 80)]
    rows += [(80, "en", 3000, 5.5), (81, "en", 100, 6.5), (82, None, 100, 6.5)]
    figures = spark.createDataFrame(rows, "doc_id long, lang string, n_tokens long, token_entropy double")
    measured = figures.select("doc_id", "lang", F.struct(
        F.lit(90).alias("n_words"), F.lit(0).alias("n_repeat_words"), "n_tokens", F.lit(4.0).alias("chars_per_token"),
        F.lit(0.0).alias("byte_share"), "token_entropy").alias("quality"))
    assert {r.doc_id for r in quality_rules.judge(measured).where("not kept").collect()} == {80, 81}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_whole_encodings(spark, ranks, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [*ODD, "  leading and  double ", "don't\u00a0stop — “quoted”", "naïve 中文 text"]
    given = ranks if name.startswith("byte") else None
    got = documents(spark, texts).select("doc_id", token_counts.n_tokens(F.col("text"), path, given).alias("n")).collect()
    if name.endswith(".model"):
        import sentencepiece
        whole = lambda t: len(sentencepiece.SentencePieceProcessor(model_file=path).encode(t))
    else:
        import tokenizers
        model = tokenizers.Tokenizer.from_file(path)
        whole = lambda t: len(model.encode(t, add_special_tokens=False))
    assert {r.doc_id: r.n for r in got} == {i: whole(t or "") for i, t in enumerate(texts, 1)}


def test_licenses(spark):
    texts = [*ODD, "Under CC-BY, or CC BY-NC 4.0. All rights\nreserved!", "Released under the MIT License.",
             "all rights", "rights reserved all rights reserved general PUBLIC license"]
    docs = documents(spark, texts)
    got = {r.doc_id: r.licenses for r in license_scan.scan_licenses(docs).collect()}
    assert (got[1].n_words, got[1].first_word, got[1].labels, got[1].score) == (0, None, "", 0.0)
    row = got[8]
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (12, 3, 1, 9)
    assert row.base_labels == "cc-by,reserved" and row.labels == "cc-by,cc-by-nc,reserved"
    assert (got[9].labels, got[9].n_base) == ("mit", 0)
    assert (got[10].labels, got[11].n_base, got[11].base_labels) == ("", 2, "gpl,reserved")
    assert license_scan.scan_licenses(docs.where("false")).count() == 0


@pytest.mark.parametrize("text, label", [
    ("licensed under the terms of the MIT License", "mit"),
    ("MIT License", "mit"),
    ("Apache License, Version 2.0", "apache-2.0"),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee", "isc"),
    ("Redistribution and any use in source or binary forms, with or without modification, are permitted", "bsd"),
    ("is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
    ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software", ""),
    ("source and binary forms, free of charge, for any purpose", ""),
])
def test_license_wordings(text, label):
    for frequencies in ({}, {b"mit": 9, b"permission": 9, b"software": 5, b"redistribution": 7}):
        assert license_scan.NoticeIndex(frequencies).scan(f"{text}. More".encode())["labels"] == label


def test_items_inside_documents(spark):
    item = "what is the name of the river that flows through the old town near the northern bridge"
    changed = item.replace("what", "which")
    texts = [*ODD, LONG + item.upper() + LONG, f"before, {changed}; after", item[:50], "five words", item + " " + item]
    docs = documents(spark, texts)
    items = spark.createDataFrame([(1, item), (2, None), (3, "Five WORDS!"), (4, ""), (5, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_contained(docs, items).collect()}
    assert got == {(8, 1), (8, 5), (9, 1), (9, 5), (12, 1), (12, 5), (11, 3)}
    left = decontaminate.drop_contaminated(docs, items)
    assert left.columns == docs.columns and left.count() == len(texts) - 4
    assert decontaminate.find_contained(docs, items.where("false")).count() == 0


def test_short_items_inside_longer_documents(spark):
    texts = ["They crossed the old stone BRIDGE, then went home.", "stone bridge", "a bridge of stone", "Stone, bridge here",
             "bridge stone bridge", None, "One two three four five six", "one two three five"]
    items = spark.createDataFrame([(1, "Stone bridge"), (2, "two three four five"), (3, "home"), (4, "one two three four five")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.containment) for r in decontaminate.find_contained(documents(spark, texts), items).collect()}
    assert got == {(1, 1, 1.0), (2, 1, 1.0), (4, 1, 1.0), (5, 1, 1.0), (7, 2, 1.0), (1, 3, 1.0), (7, 4, 1.0)}


def test_the_mix_meets_its_targets(spark):
    sizes = {"a": [10] * 300, "b": [40] * 200, "c": [5] * 20, None: [30] * 100}
    rows, i = [], 0
    for source, words in sizes.items():
        for n in words:
            i += 1
            rows.append((i, "w " * n, source, "own"))
    rows += [(i + 1, None, "empty", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, times_taken string")
    got = mixing.mix_sources(docs).toPandas()
    assert len(got) == len(rows) and got.taken.sum() == pytest.approx(got["size"].sum(), rel=0.02)
    assert (got.taken <= 3 * got["size"]).all()
    sources = got.assign(source=got.doc_id.map({r[0]: str(r[2]) for r in rows})).groupby("source").agg(
        taken=("taken", "sum"), target=("target", "first"), largest=("size", "max"))
    assert ((sources.taken - sources.target).abs() <= sources.largest).all()
    # By name: a 5, b 2, c 1, empty 5, none 2; c and the empty source stop at three times their size.
    level = (14_100 - 300) / (5 + 2 + 2)
    assert sorted({round(t, 3) for t in got.target}) == sorted({0.0, 300.0, round(5 * level, 3), round(2 * level, 3)})
    again = mixing.mixed(docs.repartition(3)).groupBy("doc_id").agg(F.max("times_taken").alias("n")).toPandas()
    taken = dict(zip(got.doc_id, got.taken // got["size"].clip(lower=1)))
    assert all(taken[i] == n for i, n in zip(again.doc_id, again.n) if i != len(rows))
    assert mixing.mix_sources(docs.where("false")).count() == 0
