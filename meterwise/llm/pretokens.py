"""Byte-level BPE over distinct pre-tokens.

A byte-level BPE tokenizer first cuts a text into pre-tokens (a word with the
space before it, a number, a run of marks, white space) and then encodes each
of them on its own.  Equal pre-tokens have equal ids, so a slice of texts is
cut with array operations, its distinct pre-tokens are encoded once, and the
ids are gathered back by position.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from meterwise.llm.text import span_hashes

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 250_000

SPACE, LETTER, NUMBER, MARK = range(4)


@lru_cache(1)
def _kinds() -> np.ndarray:
    """The class of every Unicode code point, as the split pattern tells them apart."""
    points = np.delete(np.arange(0x110000, dtype="<u4"), slice(0xD800, 0xE000))
    every = points.tobytes().decode("utf-32-le")
    table = np.full(0x110000, MARK, np.uint8)
    for kind, name in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\p{White_Space}")):
        for run in regex.finditer(f"{name}+", every):
            table[points[run.start()] : points[run.end() - 1] + 1] = kind
    return table


@dataclass
class PreTokens:
    """Distinct pre-tokens of a slice by hash, and for each position the index of its pre-token.

    Distinct pre-token i is ``joined[starts[i]:ends[i]]``; text j holds the
    positions ``first[j]:first[j + 1]``.
    """

    joined: str
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    index: np.ndarray
    first: np.ndarray

    def words(self, chosen: np.ndarray) -> list[str]:
        """The text of the chosen distinct pre-tokens."""
        joined = self.joined
        return [joined[a:b] for a, b in zip(self.starts[chosen].tolist(), self.ends[chosen].tolist(), strict=True)]


def cut_points(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the split pattern's matches start, over joined texts with the given offsets."""
    size = len(codes)
    kind = _kinds()[codes]
    border = np.zeros(size + 1, bool)
    border[offsets] = True
    start = border[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    runs = np.flatnonzero(start)
    # The last white space before other characters: a plain space joins them, another one stands alone.
    led = runs[(kind[runs] != SPACE) & ~border[runs]]
    led = led[kind[led - 1] == SPACE]
    start[led - 1] = True
    start[led[codes[led - 1] == 32]] = False
    # A lone apostrophe that starts a match takes the letters of an English contraction.
    marks = runs[(codes[runs] == 39) & start[runs] & (runs + 1 < size)]
    marks = marks[(kind[marks + 1] == LETTER) & ~border[marks + 1]]
    after = codes[marks + 1]
    short = marks[np.isin(after, [ord(c) for c in "stmd"])]
    start[short + 1] = False
    start[(short + 2)[short + 2 < size]] = True
    rest = marks[marks + 2 < size]
    pair = codes[rest + 1].astype(np.int64) << 32 | codes[rest + 2]
    long = rest[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]) & ~border[rest + 2]]
    start[long + 1] = False
    start[(long + 3)[long + 3 < size]] = True
    return np.flatnonzero(start)


def cut(texts: pa.Array) -> PreTokens:
    """Cut a slice of texts (without nulls) into pre-tokens."""
    offsets = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy())])
    joined = "".join(texts.to_pylist())
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    starts = cut_points(codes, offsets) if len(codes) else np.zeros(0, np.int64)
    ends = np.append(starts[1:], len(codes))[: len(starts)]
    hashes, at, index = np.unique(span_hashes(codes, starts, ends), return_index=True, return_inverse=True)
    return PreTokens(joined, hashes, starts[at], ends[at], index, np.searchsorted(starts, offsets))


def gather_ranges(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``starts[i] : starts[i] + sizes[i]`` of ``values``, one after the other."""
    ends = np.cumsum(sizes)
    if not len(sizes) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])]


def read_ranks(rank_lines: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from the lines of a rank file (base64 token, space, rank)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines()) if token}


class WordEncoder:
    """Ids of single pre-tokens, as the tokenizer with these ranks gives them.

    Words go to the tokenizer many at a time, one on each line: a line break is
    a pre-token of its own there, so it does not change the ids beside it.
    The ids of up to ``CACHED_WORDS`` words are kept by their 64-bit hash for
    the next slices.
    """

    def __init__(self, rank_lines: bytes) -> None:
        import tiktoken

        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_lines), special_tokens={}
        )
        self.line_break = self.encoding.encode_ordinary("\n")[0]
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and how many each word has."""
        if not words:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        blank = {i: self.encoding.encode_ordinary(w) for i, w in enumerate(words) if w.isspace()}
        lines = ["" if i in blank else w for i, w in enumerate(words)] if blank else words
        # A mark before an empty line keeps neighbouring line breaks apart.
        ids = self.encoding.encode_to_numpy("\n".join(w or "." for w in lines))
        breaks = np.flatnonzero(ids == self.line_break)
        sizes = np.diff(np.concatenate([[-1], breaks, [len(ids)]])) - 1
        ids = np.delete(ids, breaks)
        if blank:
            parts = np.split(ids, np.cumsum(sizes)[:-1])
            for i, own in blank.items():
                parts[i] = np.array(own, np.uint32)
                sizes[i] = len(own)
            ids = np.concatenate(parts)
        return ids, sizes

    def learn(self, tokens: PreTokens) -> np.ndarray:
        """Encode the pre-tokens not met before; the place of each distinct pre-token in the kept words."""
        known = np.isin(tokens.hashes, self.hashes, assume_unique=True)
        if len(self.hashes) + int((~known).sum()) > CACHED_WORDS:
            self.forget()
            known[:] = False
        new = np.flatnonzero(~known)
        if len(new):
            ids, sizes = self.encode(tokens.words(new))
            hashes = np.concatenate([self.hashes, tokens.hashes[new]])
            order = np.argsort(hashes, kind="stable")
            self.hashes = hashes[order]
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])[order]
            self.sizes = np.concatenate([self.sizes, sizes])[order]
            self.ids = np.concatenate([self.ids, ids])
        return np.searchsorted(self.hashes, tokens.hashes)

    def text_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a slice's texts one after the other, and each text's offset in them."""
        tokens = cut(texts)
        place = self.learn(tokens)[tokens.index]
        sizes = self.sizes[place]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return gather_ranges(self.ids, self.starts[place], sizes), ends[tokens.first]


@lru_cache(2)
def word_encoder(rank_lines: bytes) -> WordEncoder:
    """The encoder for a rank file's content, made once per worker process."""
    return WordEncoder(rank_lines)
