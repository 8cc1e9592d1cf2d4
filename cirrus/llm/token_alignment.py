"""How two vocabularies cut the same texts, and which of their tokens go together.

Both tokenisers cut a text at a single blank between two other characters, so the stretches between
such blanks are aligned one at a time and remembered.  Where tokens of both end at the same byte, a
group ends; each pair of tokens in a group is linked.

Which documents hold a pair is kept as an inverted index.  Documents are dealt into blocks, and each
pair has a compressed bitmap for a block: its words of 64 documents that aren't zero.  The first
plane marks the documents that hold the pair, further planes are the binary digits of how many more
links they have.  Blocks hold different documents, so the bits of a pair are counted over all its
bitmaps; the postings then carry the counts back to their documents.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from cirrus.llm.batches import bound_batches, stored, utf8
from cirrus.llm.byte_bpe import PLAIN
from cirrus.llm.vocabularies import rank_encoding

BLOCK_DOCS = 4096          # a multiple of 64
BLOCK_LINKS = 4_000_000    # a block also ends here, so that long texts need little memory
MAX_STRETCHES = 700_000
STRETCH_CHARS = 48         # longer ones are rarely seen again
PIECES = 1 << 32           # a pair's number is its first token times this, plus the second
WORD_MARK = "▁"
STRETCH_STARTS = re.compile(r"(?<=\S)(?= \S)")

_ROWS = pa.schema([
    ("block", pa.int64()), ("slot", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
    ("pair", pa.int64()), ("plane", pa.int32()), ("words", pa.list_(pa.int32())), ("bits", pa.list_(pa.int64())),
])
_ROWS_DDL = (
    "block bigint, slot int, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
    "groups_sha256 string, pair bigint, plane int, words array<int>, bits array<bigint>"
)


class Stretch(NamedTuple):
    """An aligned part of a text: sizes, the groups as text, and the number of each linked pair."""
    n_a: int
    n_b: int
    n_groups: int
    groups: str
    pairs: tuple[int, ...]




class Aligner(dict):
    """Aligned stretches of text by their characters; None where a tokeniser changes the text."""

    def __init__(self, bytes_path: str, pieces_path: str, ranks_path: str | None = None):
        super().__init__()
        self.ranks = rank_encoding(ranks_path) if ranks_path else None
        self.a = tokenizers.Tokenizer.from_file(bytes_path)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        letters = {letter: bytes([byte]) for byte, letter in enumerate(byte_letters())}
        self.a_bytes = [b"".join(letters.get(c, c.encode()) for c in self.a.id_to_token(i) or "")
                        for i in range(self.a.get_vocab_size())]
        self.b_bytes = [
            bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace(WORD_MARK, " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]

    def __missing__(self, text: str) -> Stretch | None:
        found = self.aligned(text)
        if len(text) <= STRETCH_CHARS:
            if len(self) >= MAX_STRETCHES:
                self.clear()
            self[text] = found
        return found

    def aligned(self, text: str) -> Stretch | None:
        """Align ``text``, which begins with a blank; the second tokeniser puts one there itself."""
        if self.ranks and len(text) <= STRETCH_CHARS and PLAIN.fullmatch(text):
            a = self.ranks.encode_ordinary(text)
        else:
            a = self.a.encode(text, add_special_tokens=False).ids
        b = self.b.encode(text[1:])
        a_strings, b_strings = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if not b"".join(a_strings) == b"".join(b_strings) == text.encode():
            return None
        groups, pairs, i, k, in_a, in_b = [], [], 0, 0, [], []
        ahead = 0  # bytes by which the first tokeniser's tokens so far are longer
        while i < len(a) or k < len(b):
            if ahead <= 0 and i < len(a):
                ahead += len(a_strings[i])
                in_a.append(a[i])
                i += 1
            else:
                ahead -= len(b_strings[k])
                in_b.append(b[k])
                k += 1
            if not ahead:
                if len(in_a) == len(in_b) == 1:
                    groups.append(f"{in_a[0]}|{in_b[0]}")
                else:
                    groups.append(f"{','.join(map(str, in_a))}|{','.join(map(str, in_b))}")
                pairs += [x * PIECES + y for x in in_a for y in in_b]
                in_a, in_b = [], []
        return Stretch(len(a), len(b), len(groups), ";".join(groups), tuple(pairs))


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin characters
    for themselves, the others for the characters from U+0100 on, in order."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte) if byte in own else chr(next(others)) for byte in range(256)]


@lru_cache(maxsize=1)
def aligner(*paths: str | None) -> Aligner:
    return Aligner(*paths)


def bitmaps(pairs: np.ndarray, slots: np.ndarray, links: np.ndarray) -> list[pa.Array]:
    """A block's postings (pair, plane, words, bits) from the pairs that its documents hold."""
    order = np.lexsort((slots, pairs))
    pairs, slots, links = pairs[order], slots[order], links[order]
    found = []
    for plane in range(1 + int(links.max(initial=1) - 1).bit_length()):
        held = links - 1 >> plane - 1 & 1 > 0 if plane else links > 0
        pair, slot = pairs[held], slots[held]
        word = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(slot >> 6, prepend=-1) != 0))
        if len(word):
            bits = np.bitwise_or.reduceat(np.uint64(1) << (slot & 63).astype(np.uint64), word).view(np.int64)
            pair = pair[word]
            first = np.flatnonzero(np.diff(pair, prepend=-1))
            found.append((pair[first], np.full(len(first), plane), np.diff(first, append=len(pair)), slot[word] >> 6, bits))
    pair, plane, sizes, words, bits = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 5
    ends = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
    return [pa.array(pair), pa.array(plane, pa.int32()),
            pa.ListArray.from_arrays(ends, pa.array(words, pa.int32())), pa.ListArray.from_arrays(ends, pa.array(bits))]


def _block(number: int, docs: list[dict], held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """A row for each document of a block, then a row for each of its postings."""
    slots = np.repeat(np.arange(len(held)), [len(pairs) for pairs, _ in held])
    postings = bitmaps(np.concatenate([pairs for pairs, _ in held]), slots, np.concatenate([n for _, n in held]))
    texts = pa.Table.from_pylist([doc | {"slot": slot} for slot, doc in enumerate(docs)], _ROWS)
    index = pa.table(postings, ["pair", "plane", "words", "bits"])
    both = pa.concat_tables([texts, index], promote_options="default").combine_chunks()
    numbers = pa.array(np.full(len(both), number))
    return both.set_column(0, "block", numbers).select(_ROWS.names).cast(_ROWS).to_batches()[0]


def _align(batches: Iterator[pa.RecordBatch], *paths: str | None) -> Iterator[pa.RecordBatch]:
    known = aligner(*paths)
    number, docs, held, n_links = TaskContext.get().partitionId() << 32, [], [], 0
    for batch in batches:
        for doc_id, raw in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            stretches = [known[s] for s in STRETCH_STARTS.split(" " + raw.decode(errors="replace"))] if raw else []
            if None in stretches:
                stretches = []
            pairs = np.fromiter(chain.from_iterable([s.pairs for s in stretches]), np.int64)
            docs.append({
                "doc_id": doc_id, "n_a": sum(s.n_a for s in stretches), "n_b": sum(s.n_b for s in stretches),
                "n_groups": sum(s.n_groups for s in stretches), "n_links": len(pairs),
                "groups_sha256":
                    hashlib.sha256(";".join([s.groups for s in stretches]).encode()).hexdigest() if stretches else "",
            })
            held.append(np.unique(pairs, return_counts=True))
            n_links += len(pairs)
            if len(docs) == BLOCK_DOCS or n_links >= BLOCK_LINKS:
                yield _block(number, docs, held)
                number, docs, held, n_links = number + 1, [], [], 0
    if docs:
        yield _block(number, docs, held)


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums for each document, from postings with their pairs' counts, sorted by block."""
    def summed(block: int, sums: np.ndarray) -> pa.RecordBatch:
        slots = np.flatnonzero(sums[0])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(slots), block)), pa.array(slots, pa.int32()), *map(pa.array, sums[:, slots])],
            ["block", "slot", "count_sum", "n_best"])

    current, sums = None, None
    for batch in batches:
        block, plane, n_docs, best = (np.asarray(batch.column(i)) for i in range(4))
        links = np.where(plane > 0, 1 << np.maximum(plane - 1, 0).astype(np.int64), 1)
        row = np.repeat(np.arange(len(block)), np.asarray(batch.column(4).value_lengths()))
        words, bits = np.asarray(batch.column(4).flatten()), np.asarray(batch.column(5).flatten())
        word, bit = np.nonzero(np.unpackbits(bits.view(np.uint8), bitorder="little").reshape(-1, 64))
        row, slot = row[word], words[word].astype(np.int64) * 64 + bit
        starts = np.flatnonzero(np.diff(block[row], prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(row)]):
            if block[row[start]] != current:
                if current is not None:
                    yield summed(current, sums)
                current, sums = block[row[start]], np.zeros((2, BLOCK_DOCS), np.int64)
            of = row[start:end]
            np.add.at(sums[0], slot[start:end], links[of] * n_docs[of])
            np.add.at(sums[1], slot[start:end], links[of] * best[of])
    if current is not None:
        yield summed(current, sums)


def aligned_texts(docs: DataFrame, *paths: str | None) -> tuple[DataFrame, DataFrame]:
    """One row for each row of ``docs`` (doc_id, text), and the postings of all token pairs."""
    bound_batches(docs.sparkSession)
    rows = stored(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _align(batches, *paths), _ROWS_DDL), "aligned-texts")
    index = ["pair", "plane", "words", "bits"]
    return rows.where("pair is null").drop(*index), rows.where("pair is not null").select("block", *index)


def pair_counts(postings: DataFrame) -> DataFrame:
    """``pair, token_a, token_b, n_docs, n_links, best`` for each pair of tokens: the documents that
    hold it linked, its links, and whether no other pair of its first token is in more documents."""
    marked = F.aggregate("bits", F.lit(0).cast("long"), lambda n, word: n + F.bit_count(word))
    links = F.when(F.col("plane") == 0, 1).otherwise(F.expr("shiftleft(1L, plane - 1)"))
    counted = postings.select("pair", "plane", marked.alias("marked"), links.alias("each")).groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("marked"))).alias("n_docs"),
        F.sum(F.col("marked") * F.col("each")).alias("n_links"))
    # A token has at most as many partners as the other vocabulary has tokens.
    partners = Window.partitionBy("token_a")
    return counted.select(
        "pair", F.shiftright("pair", 32).alias("token_a"), (F.col("pair") % PIECES).alias("token_b"), "n_docs", "n_links",
    ).withColumn("best", F.col("n_docs") == F.max("n_docs").over(partners))


def align_tokens(docs: DataFrame, bytes_path: str, pieces_path: str, ranks_path: str | None = None) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for each row of ``docs``.

    A blank and the text is encoded by a byte-level vocabulary (A) and a vocabulary of pieces (B);
    strings of special tokens are ordinary text.  ``n_best`` counts the links whose pair is in the
    most documents of all pairs of its first token, ties included, and ``count_sum`` adds up these
    document counts over the links.  ``groups_sha256`` digests the groups, as ``a1,a2|b1;a3|b2``.
    A text that is null or empty, or that a tokeniser changes, has no tokens and an empty digest.
    Each row counts as a document, also where rows or ids repeat.  The paths name files that every
    executor has; ``ranks_path`` may name the byte-level vocabulary as ranks, which encode short
    stretches of Latin text faster.
    """
    texts, postings = aligned_texts(docs, bytes_path, pieces_path, ranks_path)
    counts = pair_counts(postings).select("pair", "n_docs", F.col("best").cast("long").alias("best"))
    scores = (
        postings.join(counts, "pair").select("block", "plane", "n_docs", "best", "words", "bits")
        .repartition("block").sortWithinPartitions("block")
        .mapInArrow(_scores, "block bigint, slot int, count_sum bigint, n_best bigint")
    )
    none = F.lit(0).cast("long")
    return texts.join(scores, ["block", "slot"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
