import os

import pytest

LONG = "alpha beta gamma delta " * 20_000


@pytest.fixture(scope="session")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def documents(spark, texts, **more):
    """Made-up documents with ids from 1, a language, a source, and columns whose names the
    operators use themselves."""
    rows = [(i, text, "en", f"s{i % 2}", 7, "own", "own", 0.5) for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, size long, kept string, quality string, "
              "copy_id double")
