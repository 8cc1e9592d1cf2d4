"""Token counts of whole texts under a public vocabulary.

Only lengths leave the tokeniser.  Long texts are split at a single blank between two other
characters, where the tokeniser splits them in any case, and the parts are encoded in batches
of about equal size, so neither one long text nor many of them exhaust a worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, functions as F

from cirrus.llm.batches import parts, utf8
from cirrus.llm.byte_bpe import rank_tokens

BATCH_CHARS = 1_000_000
# Latin letters, digits and punctuation are in the same classes in every Unicode version.
BEYOND_LATIN = "[^\x00-ɏ‐-‧‰-⁞]"


def balanced(pieces: list[str], size: int = BATCH_CHARS) -> Iterator[list[str]]:
    """``pieces`` in runs of about ``size`` characters."""
    run, chars = [], 0
    for piece in pieces:
        run.append(piece)
        chars += len(piece)
        if chars >= size:
            yield run
            run, chars = [], 0
    if run:
        yield run


class TokenCounter:
    """Counts tokens with one of the public tokeniser libraries."""

    def __init__(self, path: str, ranks_path: str | None):
        self.ranks_path = ranks_path
        self.pieces = path.endswith(".model")
        if self.pieces:
            self.model = sentencepiece.SentencePieceProcessor(model_file=path)
            return
        self.model = tokenizers.Tokenizer.from_file(path)
        self.model.no_truncation()
        self.model.no_padding()
        added = [re.escape(token.content) for token in self.model.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join([BEYOND_LATIN, *added]))

    def lengths(self, texts: list[str]) -> list[int]:
        if self.pieces:
            # A text always begins with a word mark, so the blank before a part must go.
            return [len(ids) for ids in self.model.encode(texts, num_threads=1)]
        return [len(e) for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        counts, owners, rest = [0] * len(texts), [], []
        for i, text in enumerate(texts):
            for k, part in enumerate(parts(text)):
                if self.ranks_path and not self.special.search(part):
                    counts[i] += len(rank_tokens(part, self.ranks_path))
                else:
                    owners.append(i)
                    rest.append(part[1:] if k and self.pieces else part)
        lengths = (n for run in balanced(rest) for n in self.lengths(run))
        for i, n in zip(owners, lengths):
            counts[i] += n
        return counts


@lru_cache(maxsize=2)
def token_counter(path: str, ranks_path: str | None = None) -> TokenCounter:
    return TokenCounter(path, ranks_path)


def n_tokens(text: Column, path: str, ranks_path: str | None = None) -> Column:
    """Tokens of ``text`` without begin, end or padding tokens; null text has those of ``""``.

    ``path`` names a tokeniser file every executor has: ``.json`` for byte-level or
    word-splitting vocabularies, ``.model`` for SentencePiece.  ``ranks_path`` may name the
    same byte-level vocabulary as ranks, which encode plain Latin text several times faster;
    text with other letters or special tokens still goes to the tokeniser itself.
    """

    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        counter = token_counter(path, ranks_path)
        return pa.array(counter.count([t.decode(errors="replace") for t in utf8(texts)]), pa.int64())

    return counted(text)
