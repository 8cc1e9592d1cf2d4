"""Byte-level BPE as a transducer: bytes go in, tokens come out after a short look ahead.

Merging a text gives the same tokens as merging any run of its tokens alone.  So a sequence is the
tokenisation of its text exactly if each two neighbours, merged as one string, give these two
again, and the last token of a prefix follows from the tokenisation of the prefix before it.  A
state of the transducer holds each place where a token may still be under way: how far it has come,
the token before it, and the tokens not given out yet.  What all places agree on is given out.
States and steps are made when a text first needs them, and forgotten when there are too many.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, functions as F

from cirrus.llm.batches import parts, utf8
from cirrus.llm.vocabularies import SPLIT_PATTERN, rank_encoding, ranks

MAX_STATES = 250_000
MAX_PIECES = 800_000
PIECE_BYTES = 48           # longer pieces are rarely seen again
PART_CHARS = 1_000_000     # split into pieces at once
DECODED_TOKENS = 1 << 16   # decoded at once
PLAIN = re.compile("[\x00-ɏ‐-‧‰-⁞]*")
LONG_SPACE = re.compile(r"\s{50000}")
START = 0                  # the trie's root
NEVER = 1 << 32            # above every rank


class Transducer:
    """The tokenisation of byte strings by the merges that ``token_ranks`` stand for."""

    def __init__(self, token_ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.ranks, self.max_states = token_ranks, max_states
        self.strings = {rank: token for token, rank in token_ranks.items()}
        self.steps: dict[int, int] = {}           # trie: node * 256 + byte -> node
        self.tokens: list[int | None] = [None]    # by node, the token that ends there
        self.inner = [False]                      # by node, whether others follow
        for token, rank in token_ranks.items():
            node = START
            for byte in token:
                self.inner[node] = True
                after = self.steps.get(node << 8 | byte)
                if after is None:
                    after = self.steps[node << 8 | byte] = len(self.tokens)
                    self.tokens.append(None)
                    self.inner.append(False)
                node = after
            self.tokens[node] = rank
        self.edges: dict[int, tuple[list, list]] = {}
        self.forget()

    def forget(self) -> None:
        self.neighbours: dict[tuple[int | None, int], bool] = {}
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}  # state * 256 + byte -> next state, tokens out
        self.numbers, self.places, self.ends = {}, [], []
        self.state(((START, None, ()),))

    def state(self, places: tuple) -> int:
        """The number of the state with these places; the place where no token is under way holds
        what a text that ends here still has to give out."""
        number = self.numbers.get(places)
        if number is None:
            number = self.numbers[places] = len(self.places)
            self.places.append(places)
            self.ends.append(places[-1][2] if places[-1][0] == START else ())
        return number

    def merges(self, text: bytes) -> Iterator[tuple[int, list[bytes]]]:
        """The parts of ``text`` before each merge, with the merge's rank, and in the end.  The lowest
        rank goes first, and the leftmost of equals."""
        parts_left = [text[i:i + 1] for i in range(len(text))]
        while True:
            joined = [self.ranks.get(a + b, NEVER) for a, b in zip(parts_left, parts_left[1:])]
            lowest = min(joined, default=NEVER)
            yield lowest, parts_left
            if lowest == NEVER:
                return
            at = joined.index(lowest)
            parts_left[at:at + 2] = [parts_left[at] + parts_left[at + 1]]

    def edges_of(self, token: int) -> tuple[list, list]:
        """How the first and the last part of a token grow: each part and the rank of the merge that
        comes next anywhere in the token."""
        if token not in self.edges:
            grown = [(rank, left[0], left[-1], len(left)) for rank, left in self.merges(self.strings[token])]
            whole = grown[-1][3] == 1
            self.edges[token] = ([x[:2] for x in grown], [(x[0], x[2]) for x in grown]) if whole else ([], [])
        return self.edges[token]

    def may_follow(self, before: int | None, token: int) -> bool:
        """Whether merging the strings of both tokens as one gives the two again.

        Merges go on inside both as they do in each alone, until one joins the parts that meet.
        """
        right = self.edges_of(token)[0]
        if before is None or not right:
            return bool(right)
        left, rank, i, k = self.edges_of(before)[1], self.ranks.get, 0, 0
        while True:
            next_left, last = left[i]
            next_right, first = right[k]
            here = rank(last + first, NEVER)
            if here < next_left and here <= next_right:
                return False
            if next_left <= next_right:
                if next_left == NEVER:
                    return True
                i += 1
            else:
                k += 1

    def move(self, number: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Make the step from a state by ``byte``: the next state and the tokens given out."""
        places, ended, steps, tokens, inner = [], None, self.steps.get, self.tokens, self.inner
        for node, before, held in self.places[number]:
            after = steps(node << 8 | byte)
            if after is None:
                continue
            token = tokens[after]
            if token is not None and ended is None:
                known = self.neighbours.get((before, token))
                if known is None:
                    known = self.neighbours[before, token] = self.may_follow(before, token)
                if known:
                    ended = (START, token, (*held, token))
            if inner[after]:
                places.append((after, before, held))
        places.append(ended)
        given = places[0][2]
        if given:
            for _, _, held in places:
                while held[:len(given)] != given:
                    given = given[:-1]
            places = [(node, before, held[len(given):]) for node, before, held in places]
        if len(self.places) >= self.max_states:
            self.forget()
            return self.state(tuple(places)), given
        step = self.moves[number << 8 | byte] = self.state(tuple(places)), given
        return step

    def encode(self, text: bytes) -> list[int]:
        out, state = [], 0
        for byte in text:
            state, given = self.moves.get(state << 8 | byte) or self.move(state, byte)
            if given:
                out += given
        out += self.ends[state]
        return out


class Pieces(dict):
    """Tokens of the pieces seen so far."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> tuple[int, ...]:
        text = piece.encode()
        tokens = tuple(self.transducer.encode(text))
        if len(text) <= PIECE_BYTES:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = tokens
        return tokens


def with_classes(letters: str, numbers: str, spaces: str = r"\s") -> str:
    """The split pattern with the given characters in place of its classes."""
    return (SPLIT_PATTERN.replace(r"\S", f"[^{spaces}]").replace(r"[^\s\p{L}\p{N}]", f"[^{spaces}{letters}{numbers}]")
            .replace(r"\s+", f"[{spaces}]+").replace(r"\p{L}", f"[{letters}]").replace(r"\p{N}", f"[{numbers}]"))


@lru_cache(maxsize=1)
def plain_pattern() -> re.Pattern:
    """For texts of Latin letters and common punctuation, which every version of Unicode has in the
    same classes."""
    characters = list(filter(PLAIN.fullmatch, map(chr, range(0x2070))))
    return re.compile(with_classes(*[
        "".join(re.escape(c) for c in characters if regex.fullmatch(kind, c)) for kind in (r"\p{L}", r"\p{N}", r"\s")]))


@lru_cache(maxsize=1)
def full_pattern() -> regex.Pattern:
    """For all texts.  Characters that the tokeniser library doesn't know yet as letters or numbers
    are neither."""
    everything = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    single = {bytes([b]): b for b in range(256)}
    classes = []
    for kind in (r"\p{L}", r"\p{N}"):
        library = tiktoken.Encoding("class", pat_str=kind, mergeable_ranks=single, special_tokens={})
        known = sorted(map(ord, bytes(library.encode_ordinary(everything)).decode()))
        runs = [[c for _, c in run] for _, run in groupby(enumerate(known), lambda x: x[1] - x[0])]
        classes.append("".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs))
    return regex.compile(with_classes(*classes))


class ByteBpe:
    """Encodes and decodes with a byte-level rank file; no string is special to it."""

    def __init__(self, path: str):
        token_ranks = ranks(path)
        self.pieces = Pieces(Transducer(token_ranks))
        self.strings = [b""] * (max(token_ranks.values()) + 1)
        for token, rank in token_ranks.items():
            self.strings[rank] = token

    def encode(self, text: str) -> np.ndarray:
        found = [np.zeros(0, "<u4")]
        for part in parts(text, PART_CHARS):
            pattern = plain_pattern() if PLAIN.fullmatch(part) else full_pattern()
            tokens = chain.from_iterable(map(self.pieces.__getitem__, pattern.findall(part)))
            found.append(np.fromiter(tokens, "<u4"))
        return np.concatenate(found)

    def decode(self, runs: Iterable[np.ndarray]) -> Iterator[str]:
        """The text of tokens that arrive in ``runs``.  A character whose bytes are spread over
        runs appears with the last of them; bytes that make no character become U+FFFD."""
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        for run in runs:
            yield characters.decode(b"".join(map(self.strings.__getitem__, run.tolist())))
        yield characters.decode(b"", final=True)


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    return ByteBpe(path)


def rank_tokens(text: str, path: str) -> np.ndarray:
    """The tokens of ``text``, by the library where it can: it fails on very long white space."""
    if LONG_SPACE.search(text):
        return byte_bpe(path).encode(text)
    return rank_encoding(path).encode_to_numpy(text, disallowed_special=())


def encode(text: Column, ranks_path: str) -> Column:
    """The tokens of ``text`` as binary: each id takes four bytes, the lowest first.

    A null text is empty and has no tokens.  Texts of any length and without any blank are encoded
    in time that grows with their length.  ``ranks_path`` names a file every executor has.
    """
    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        bpe = byte_bpe(ranks_path)
        return pa.array([bpe.encode(t.decode(errors="replace")).tobytes() for t in utf8(texts)], pa.binary())

    return encoded(text)


def decode(tokens: Column, ranks_path: str) -> Column:
    """The text of what ``encode`` gives; null has the text ``""``."""
    @F.arrow_udf("string")
    def decoded(column: pa.Array) -> pa.Array:
        bpe = byte_bpe(ranks_path)
        out = []
        for data in column.to_pylist():
            ids = np.frombuffer(data or b"", "<u4")
            out.append("".join(bpe.decode(np.split(ids, range(DECODED_TOKENS, len(ids), DECODED_TOKENS)))))
        return pa.array(out, pa.string())

    return decoded(tokens)
