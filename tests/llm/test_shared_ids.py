"""Documents whose ids repeat or are missing, through the stages that name documents by id."""

import random

from cirrus.llm import decontaminate, repeats

WORDS = [f"word{n}" for n in range(500)]


def text(seed, n=40):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_repeats_are_cut_from_the_right_row(spark):
    passage, item = text(1), text(2, 12)
    # Made-up rows: two different texts share id 2, and two rows have no id.
    rows = [(1, passage), (2, text(3) + " " + passage), (2, text(4)), (None, passage + " " + text(5)), (None, text(6))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = repeats.drop_repeats(docs)
    assert left.columns == ["doc_id", "text"]
    got = sorted((r.doc_id or 0, r.text.strip()) for r in left.collect())
    assert got == sorted([(1, passage), (2, text(3)), (2, text(4)), (0, text(5)), (0, text(6))])

    items = spark.createDataFrame([(1, item), (2, "word7")], "item_id long, text string")
    leaky = docs.unionByName(spark.createDataFrame([(2, text(7) + " " + item), (None, item)], docs.schema))
    kept = decontaminate.drop_contaminated(leaky, items)
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted((i or 0, t) for i, t in rows)
