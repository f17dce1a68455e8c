"""Find secrets in texts: known forms by pattern, others by how random their characters look.

Two first-order Markov models give the probability of a string's characters:
one learnt from the values that the patterns find, one from the ordinary long
words and identifiers around them.  A long string that the first model explains
much better than the second is reported as random.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.text import no_nulls, short_batches

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")  # the same as runs of any length of which only those from 16 on stay
MIN_VALUE, MIN_ACCESS = 12, 18
KINDS = ("assign", "access", "hex", "random")

#: Strings that may be random secrets, and the shorter ones that ordinary identifiers are learnt from.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
IDENTIFIER = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}")
MIN_LOG_RATIO = 0.5
SMOOTHING = 500.0

CHARACTERS = "abcdefghijklmnopqrstuvwxyz0123456789+/_=-"
REDACTED = "[secret]"

_CLASS = np.zeros(256, np.int64)  # 0: the border of a string, or any other character
for _i, _c in enumerate(CHARACTERS):
    _CLASS[[ord(_c), ord(_c.upper())]] = _i + 1
_SIZE = len(CHARACTERS) + 1


def known_secrets(text: str) -> list[tuple[str, int, int]]:
    """The spans (kind, start, end) that the patterns find, in code points."""
    found = []
    if ":" in text or "=" in text:
        found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


class _Stretches:
    """The characters that any of the spans holds, as separate stretches in rising order."""

    def __init__(self, spans: list[tuple[str, int, int]]) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(span[1:] for span in spans):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def cover(self, start: int, end: int) -> bool:
        """Whether they hold every character from ``start`` to ``end``."""
        at = bisect_right(self.starts, start) - 1
        return at >= 0 and self.ends[at] >= end

    def touch(self, start: int, end: int) -> bool:
        """Whether they hold any character from ``start`` to ``end``."""
        at = bisect_left(self.starts, end) - 1
        return at >= 0 and self.ends[at] > start


def _transitions(strings: list[str]) -> np.ndarray:
    """How often each character follows each other one, borders included."""
    codes = _CLASS[np.frombuffer("\n".join(["", *strings, ""]).encode("latin-1", "replace"), np.uint8)]
    return np.bincount(codes[:-1] * _SIZE + codes[1:], minlength=_SIZE * _SIZE)


@dataclass
class RandomStrings:
    """Log-likelihood ratio of random strings to ordinary ones, per pair of neighbouring characters."""

    ratio: np.ndarray

    def log_ratio(self, string: str) -> float:
        """Mean over the string's characters; above 0, it looks more like a random one."""
        codes = _CLASS[np.frombuffer(string.encode("latin-1", "replace"), np.uint8)]
        return float(self.ratio[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0

    def find(self, text: str) -> list[tuple[str, int, int]]:
        """All spans by start, then kind.

        Random strings that known secrets cover are not reported again; one
        that goes on beyond them is, as a whole.
        """
        known = known_secrets(text)
        held = _Stretches(known)
        more = [
            ("random", *m.span())
            for m in CANDIDATE.finditer(text)
            if not held.cover(*m.span()) and self.log_ratio(m[0]) >= MIN_LOG_RATIO
        ]
        return sorted(known + more, key=lambda span: (span[1], KINDS.index(span[0])))

    def redact(self, text: str) -> str:
        """The text with every span, or chain of overlapping spans, replaced by a mark."""
        out, at = [], 0
        for _, start, end in self.find(text):
            if start >= at:
                out += [text[at:start], REDACTED]
            at = max(at, end)
        return "".join([*out, text[at:]]) if out else text


def fit_random_strings(documents: DataFrame, text: str = "text") -> RandomStrings:
    """Learn both models from all texts, labelled by whether a pattern matches.

    What follows a character leans on how often each character occurs at all.
    Half of the random model is an even share of every character, so it also
    knows random strings of a kind that no pattern finds.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, _SIZE * _SIZE), np.int64)
        for batch in batches:
            secret, ordinary = [], []
            for one in no_nulls(batch.column(0)):
                one = one.as_py()
                known = known_secrets(one)
                held = _Stretches(known)
                secret += [(ASSIGN.match(one, s, e)[2] if k == "assign" else one[s:e]) for k, s, e in known]
                ordinary += [m[0] for m in IDENTIFIER.finditer(one) if not held.touch(*m.span())]
            totals += np.stack([_transitions(secret), _transitions(ordinary)])
        at = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[0, at]), pa.array(totals[1, at])], ["pair", "secret", "ordinary"])

    counted = short_batches(documents).select(text).mapInArrow(count, "pair long, secret long, ordinary long")
    sums = counted.groupBy("pair").agg(F.sum("secret").alias("secret"), F.sum("ordinary").alias("ordinary")).toPandas()
    models = np.zeros((2, _SIZE * _SIZE))
    models[:, sums["pair"].to_numpy(np.int64)] = sums[["secret", "ordinary"]].to_numpy(np.float64).T
    models = models.reshape(2, _SIZE, _SIZE)
    overall = models.sum(axis=1) + 1
    overall /= overall.sum(axis=1, keepdims=True)
    models += SMOOTHING * overall[:, None, :]
    models /= models.sum(axis=2, keepdims=True)
    models[0] = (models[0] + 1 / _SIZE) / 2
    logs = np.log(models)
    return RandomStrings(logs[0] - logs[1])


def secret_spans(model: RandomStrings, text: str = "text") -> Column:
    """Array of (kind, start, end) per text, ends exclusive; empty for NULL and empty texts."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(texts: pa.Array) -> pa.Array:
        spans = [model.find(t.as_py()) for t in no_nulls(texts)]
        return pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in own] for own in spans], kind)

    return F.arrow_udf(find, "array<struct<kind:string,start:int,end:int>>")(text)


def redacted(model: RandomStrings, text: str = "text") -> Column:
    """The text without its secrets; NULL stays NULL."""

    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([None if not t.is_valid else model.redact(t.as_py()) for t in texts], pa.string())

    return F.arrow_udf(clean, "string")(text)
