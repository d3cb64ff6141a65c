"""Byte-level BPE as a finite-state transducer, and streaming decoding.

A sequence of tokens is what BPE gives for a text if and only if BPE leaves each pair of neighbours as it is.  So
a text can be read byte by byte, keeping every token that the bytes so far may end within, and the tokens
before it.  A token is emitted as soon as all that remain agree on it, a few bytes later.  What is kept is a
state of a transducer.  States and transitions are made when a text first needs them and then looked up.

Tokens are decoded one after another by a second transducer, whose states are the bytes of an unfinished UTF-8
character.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import functions as F

from frugal.llm.tokens import BOUNDARY, OTHER_SPACE, WORD, Memory

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_STATES = 50_000
MATCHES, WORDS = 200_000, 50_000  # remembered, in each of two generations
AT_ONCE = 500  # texts that are given back together
BYTES = [bytes((b,)) for b in range(256)]
KEPT, END = -1, -2  # keys of a decoder's state beside those of its transitions


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The tokens of a rank file: a line has a token's bytes in base64 and its rank, which is also its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Encoder:
    """Token ids of texts, each match of ``SPLIT`` being encoded on its own.

    Every token is taken to be the merger of two of lower rank; ranks from training are.  One that is not never
    comes out of merging, and only a piece that equals it becomes that token.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.pieces, self.never = ranks, regex.compile(SPLIT).findall, len(ranks)
        self.ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        prefixes = {token[:k] for token in ranks for k in range(1, len(token))}
        # each beginning of a token: the same object for all states, whether a longer token begins so, whether it is one
        self.known = {p: (p, p in prefixes, p in ranks) for p in prefixes.union(ranks)}
        self.halves = {t: tuple(self._merged(t, rank)) for t, rank in ranks.items() if len(t) > 1}
        self.only_whole = {t: self.ids[t] for t, parts in self.halves.items() if len(parts) != 2}
        self.edge = lru_cache(None)(self._edge)
        self.stay = lru_cache(1 << 16)(self._stay)
        self.matches = Memory(lambda matches: list(map(self._tokens, matches)), MATCHES)
        self.words = Memory(self._words, WORDS)
        self._forget()

    def _forget(self) -> None:
        """Keep only the state of an empty text.  Numbers link the states, which takes less memory than objects would."""
        self.states: list[tuple] = [(((b"",), b""),)]
        self.numbers: dict[tuple, int] = {}
        self.moves: dict[int, int] = {}
        self.certain: dict[int, bytes] = {}  # the ids that a transition emits, if any

    def _merged(self, data: bytes, below: int) -> list[bytes]:
        """The parts of ``data`` after all mergers of a rank under ``below``."""
        parts = [data[k:k + 1] for k in range(len(data))]
        while len(parts) > 1:
            rank, k = min((self.ranks.get(a + b, below), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts at the left (0) or right (1) edge of a token while it is merged, each with the rank that ends it."""
        parts = [(token, self.never)]
        while len(token) > 1:
            rank, token = self.ranks[token], self.halves[token][side]
            parts.append((token, rank))
        return parts[::-1]

    def _stay(self, left: bytes, right: bytes) -> bool:
        """Whether merging the bytes of two tokens gives those tokens: no merger across their border comes first."""
        if right in self.only_whole:
            return False
        if not left:
            return True
        before, after = iter(self.edge(left, 1)), iter(self.edge(right, 0))
        (a, a_ends), (b, b_ends) = next(before), next(after)
        while True:
            rank = self.ranks.get(a + b, self.never)
            if rank < a_ends and rank <= b_ends and rank < self.never:
                return False
            if a_ends == b_ends == self.never:
                return True
            if a_ends <= b_ends:
                a, a_ends = next(before)
            else:
                b, b_ends = next(after)

    def _step(self, move: int) -> int:
        """Make the transition ``move``, that is 256 times a state's number plus the next byte; gives the state after it.

        A state keeps the tokens that a text may have, of which the first is emitted already, and the bytes after them.
        For exactly one of these the last byte ends a token.
        """
        before, last = self.states[move >> 8], BYTES[move & 255]
        known, stay = self.known, self.stay
        kept, whole = [], None
        for tokens, rest in before:
            found = known.get(rest + last)
            if found:
                rest, goes_on, is_token = found
                if goes_on:
                    kept.append((tokens, rest))
                if is_token and whole is None and stay(tokens[-1], rest):
                    whole = (*tokens, rest)
        agreed = 1
        if len(kept) < len(before):  # else they still agree on no more than the first token
            agreed = len(whole)
            for tokens, _ in kept:
                agreed = min(agreed, len(tokens))
                while tokens[:agreed] != whole[:agreed]:
                    agreed -= 1
            if agreed > 1:
                kept = [(tokens[agreed - 1:], rest) for tokens, rest in kept]
                self.certain[move] = b"".join([self.ids[t] for t in whole[1:agreed]])
        kept.append((whole[agreed - 1:], b""))
        key = tuple(kept)
        after = self.numbers.get(key)
        if after is None:
            after = self.numbers[key] = len(self.states)
            self.states.append(key)
        self.moves[move] = after
        return after

    def _tokens(self, piece: str) -> bytes:
        data = piece.encode()
        if data in self.only_whole:
            return self.only_whole[data]
        if len(self.states) > MOST_STATES:
            self._forget()
        moves, certain = self.moves, self.certain
        ids, state = b"", 0
        for byte in data:
            move = state << 8 | byte
            state = moves.get(move) or self._step(move)
            if move in certain:
                ids += certain[move]
        return ids + b"".join([self.ids[t] for t in self.states[state][-1][0][1:]])

    def _words(self, words: list[str]) -> list[bytes]:
        pieces = [self.pieces(word) for word in words]
        ids = iter(self.matches.of(list(chain.from_iterable(pieces))))
        return [b"".join(islice(ids, len(p))) for p in pieces]

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text.

        It is first cut where white space follows another character, as no match of ``SPLIT`` goes on there, and
        the ids of the parts, and of the matches in them, met lately are remembered.
        """
        words = BOUNDARY.split(text) if OTHER_SPACE.search(text) else WORD.findall(text)
        return np.frombuffer(b"".join(self.words.of(words)), dtype="<i4")


class Decoder:
    """The text of token ids, character by character; bytes that are no UTF-8, and unknown ids, become U+FFFD."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.states: dict[bytes, dict] = {}
        self.start = self._state(b"")

    def _state(self, unfinished: bytes) -> dict:
        return self.states.setdefault(unfinished, {KEPT: unfinished, END: unfinished.decode(errors="replace")})

    def _step(self, state: dict, token: int) -> tuple[dict, str]:
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        text = reader.decode(state[KEPT] + self.tokens.get(token, b"\xff"))
        out = state[token] = self._state(reader.getstate()[0]), text
        return out

    def stream(self, ids: Iterable[int]) -> Iterator[str]:
        """The characters that each token completes, and at last what remains of an unfinished one."""
        state = self.start
        for token in ids:
            state, text = state.get(token) or self._step(state, token)
            yield text
        yield state[END]

    def text(self, ids: np.ndarray) -> str:
        return "".join(self.stream(ids.tolist()))


@lru_cache(1)
def _encoder(ranks_file: bytes) -> Encoder:
    """The transducer of this Python process, kept from task to task with what it has learnt."""
    return Encoder(read_ranks(ranks_file))


@lru_cache(1)
def _decoder(ranks_file: bytes) -> Decoder:
    return Decoder(read_ranks(ranks_file))


def _content(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def text_encoder(path: str):
    """A function of a text column that gives its token ids, by the rank file at ``path``.

    No special tokens are added or looked for.  A null text is empty and so has no ids.
    """
    ranks = _content(path)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_encoder(ranks).encode(t or "") for t in texts], dtype=object)

    return encode


def text_decoder(path: str):
    """A function of a column of token ids that gives their text; null or no ids are an empty one."""
    ranks = _content(path)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            yield pd.Series(["" if ids is None else _decoder(ranks).text(ids) for ids in series], dtype=object)

    return decode


def round_trip(path: str):
    """Both at once, in one Python process: ``ids`` as of :func:`text_encoder`, and ``decoded``, the text made of them."""
    ranks = _content(path)

    @F.pandas_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for k in range(0, len(texts), AT_ONCE):
                ids = [_encoder(ranks).encode(t or "") for t in texts.iloc[k:k + AT_ONCE]]
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object),
                                    "decoded": pd.Series([_decoder(ranks).text(i) for i in ids], dtype=object)})

    return both
