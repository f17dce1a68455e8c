"""Vectorised word splitting and hashing over Arrow text columns.

Texts are handled in slices of a megabyte, so a task's memory does not
depend on how many rows Arrow puts into a batch.  Words are found and hashed
with array operations over the UTF-8 bytes: a word's hash is a polynomial in
its bytes, read off one running sum per slice, and then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

SLICE_BYTES = 1_000_000
BATCH_ROWS = 1000
LONG_SPAN = 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for i below ``size``, kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per span of ``symbols`` (bytes or code points).

    Long spans are hashed one by one: a polynomial modulo a power of two gives
    some regular long words the same value.
    """
    total = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(symbols))[: len(symbols)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _power_table(_INVERSE, len(symbols) + 1)[starts])
    for i in np.flatnonzero(ends - starts > LONG_SPAN).tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(symbols[starts[i] : ends[i]].tobytes())
    return hashes


def short_batches(documents: DataFrame) -> DataFrame:
    """The same documents, with the session's Arrow batches set to ``BATCH_ROWS`` rows at most.

    Texts are long, so batches of the usual ten thousand rows take much memory
    in every task, on both sides.
    """
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return documents


def no_nulls(texts: pa.Array) -> pa.Array:
    """The column as plain strings, with NULL read as the empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return pc.fill_null(texts.cast(pa.string()), "")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array without nulls, and each text's offset in them."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32, count=len(texts) + 1, offset=4 * texts.offset).astype(np.int64)
    size = int(at[-1] - at[0])
    body = np.frombuffer(data, np.uint8, count=size, offset=int(at[0])) if size else np.zeros(0, np.uint8)
    return body, at - at[0]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of at most ``limit`` bytes (or one longer text), with their first row."""
    texts = no_nulls(texts)
    if not len(texts):
        return
    _, at = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last


def separator_table(extra: bytes = b"") -> np.ndarray:
    """Which byte values separate words: ASCII white space, and the bytes in ``extra``."""
    table = np.zeros(256, bool)
    table[list(b" \t\n\r\x0b\x0c" + extra)] = True
    return table


WHITE_SPACE = separator_table()
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
NON_LETTERS = separator_table(PUNCTUATION)


@dataclass
class Words:
    """The words of a slice: spans in ``data``, hashes, and per text its range ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one per word) over each text."""
        return range_sums(values, self.first)


def range_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the consecutive ranges that start at ``first``; empty ranges give 0."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def split_runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values that do not cross a text's border."""
    size = len(member)
    before, after = np.zeros(size, bool), np.zeros(size, bool)
    before[1:], after[:-1] = member[:-1], member[1:]
    borders = offsets[(offsets > 0) & (offsets < size)]
    before[borders] = False
    after[borders - 1] = False
    return np.flatnonzero(member & ~before), np.flatnonzero(member & ~after) + 1


def find_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Split every text of a slice at the separator bytes and hash the words."""
    data, offsets = text_bytes(texts)
    starts, ends = split_runs(~separators[data], offsets)
    return Words(data, starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets))
