"""Text quality from a factorisation machine.

Inputs are a text's hashed words and runs of marks, statistics of its
structure, and its recorded length.  Every input has a weight and a short
vector; each pair of inputs interacts by the product of their vectors.  The
sum over all pairs is half the difference between the square of the vectors'
sum and the sum of their squares, so a text is scored in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.sampling import labelled_sample
from meterwise.llm.text import (
    NON_LETTERS,
    PUNCTUATION,
    WHITE_SPACE,
    find_words,
    mix,
    range_sums,
    short_batches,
    text_bytes,
    text_slices,
)

BITS = 17
FACTORS = 8
STEPS = 16
WORD_SHARE = 4.0
RATE, PENALTY, PASSES = 0.1, 1e-4, 4

_MARKS = np.ones(256, bool)
_MARKS[[b for b in PUNCTUATION if not WHITE_SPACE[b]]] = False


@dataclass
class Inputs:
    """Hashed word inputs of a slice with their text borders, and per text its statistics' inputs."""

    words: np.ndarray
    first: np.ndarray
    statistics: np.ndarray


def _shares(data: np.ndarray, offsets: np.ndarray, bytes_: bytes) -> np.ndarray:
    """The share of each text's bytes that are among ``bytes_``."""
    table = np.zeros(256, np.int64)
    table[list(bytes_)] = 1
    return range_sums(table[data], offsets) / np.maximum(np.diff(offsets), 1)


def _distinct_share(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Distinct words over words, per text."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    _, at = np.unique(mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    return np.bincount(owner[at], minlength=len(first) - 1) / np.maximum(np.diff(first), 1)


def text_inputs(texts: pa.Array, recorded: np.ndarray) -> Inputs:
    """Inputs of a slice of texts; ``recorded`` is the length noted beside each text (NaN: none)."""
    data, offsets = text_bytes(texts)
    words, marks = find_words(pc.utf8_lower(texts), NON_LETTERS), find_words(texts, _MARKS)
    count, runs = np.diff(words.first), np.diff(marks.first)
    letters = np.maximum(_shares(data, offsets, bytes(range(65, 91)) + bytes(range(97, 123))), 1e-9)
    statistics = np.stack([
        _distinct_share(words.hashes, words.first),
        _shares(data, offsets, bytes(range(65, 91))) / letters,
        _shares(data, offsets, bytes(b for b in PUNCTUATION if not WHITE_SPACE[b])) * 3,
        _shares(data, offsets, b"0123456789") * 3,
        _shares(data, offsets, b"\n") * 10,
        np.minimum(runs / np.maximum(count, 1), 1),
        np.log2(count + 1) / 16,
        np.diff(offsets) / np.maximum(count, 1) / 16,
        np.nan_to_num(np.log2(np.maximum(recorded, 0) + 2) / 20, nan=0.0),
    ], axis=1)
    steps = np.clip(statistics * STEPS, 0, STEPS - 1).astype(np.int64)
    places = (1 << BITS) + np.arange(steps.shape[1]) * STEPS + steps
    order = np.argsort(np.concatenate([np.repeat(np.arange(len(texts)), count), np.repeat(np.arange(len(texts)), runs)]), kind="stable")
    hashed = np.concatenate([words.hashes, mix(marks.hashes)])[order] >> np.uint64(64 - BITS)
    return Inputs(hashed.astype(np.int64), words.first + marks.first, places)


SIZE = (1 << BITS) + 9 * STEPS


@dataclass
class FactorisationMachine:
    """Bias, one weight and one vector per input."""

    bias: float
    weight: np.ndarray
    vector: np.ndarray

    def scores(self, texts: pa.Array, recorded: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each text of a column."""
        squares = (self.vector**2).sum(axis=1)
        out = np.zeros(len(texts))
        for first, part in text_slices(texts):
            rows = slice(first, first + len(part))
            inputs = text_inputs(part, recorded[rows])
            share = WORD_SHARE / np.maximum(np.diff(inputs.first), 1)
            own = inputs.statistics
            linear = range_sums(self.weight[inputs.words], inputs.first) * share + self.weight[own].sum(axis=1)
            summed = range_sums(self.vector[inputs.words], inputs.first) * share[:, None] + self.vector[own].sum(axis=1)
            apart = range_sums(squares[inputs.words], inputs.first) * share**2 + squares[own].sum(axis=1)
            out[rows] = self.bias + linear + ((summed**2).sum(axis=1) - apart) / 2
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def train_machine(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> FactorisationMachine:
    """Fit by adaptive gradient steps over (inputs, values, target) examples."""
    random = np.random.default_rng(7)
    weight, vector = np.zeros(SIZE, np.float32), random.normal(0, 0.02, (SIZE, FACTORS)).astype(np.float32)
    seen_w, seen_v = np.full(SIZE, 1e-2, np.float32), np.full((SIZE, FACTORS), 1e-2, np.float32)
    bias, seen_b = 0.0, 1.0
    for _ in range(PASSES):
        for at, x, target in examples:
            w, v = weight[at], vector[at]
            column = x[:, None]
            parts = v * column
            summed = parts.sum(axis=0)
            value = bias + w @ x + ((summed**2).sum() - (parts**2).sum()) / 2
            error = 1 / (1 + np.exp(-np.clip(value, -30, 30))) - target
            gradient = error * x + PENALTY * w
            gradients = error * column * (summed - parts) + PENALTY * v
            seen_w[at] += gradient**2
            seen_v[at] += gradients**2
            weight[at] = w - RATE * gradient / np.sqrt(seen_w[at])
            vector[at] = v - RATE * gradients / np.sqrt(seen_v[at])
            seen_b += error**2
            bias -= RATE * error / np.sqrt(seen_b)
    return FactorisationMachine(bias, weight, vector)


def _recorded(lengths: pa.Array) -> np.ndarray:
    return pc.fill_null(lengths.cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality") -> FactorisationMachine:
    """Fit the model on a bounded sample of the labelled documents outside the held-out fifth.

    Without labels every text scores one half.
    """
    sample, share = labelled_sample(short_batches(documents).select("doc_id", "text", "n_chars"), labels, label)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            recorded = _recorded(batch.column("n_chars"))
            for first, part in text_slices(batch.column("text")):
                inputs = text_inputs(part, recorded[first : first + len(part)])
                count = np.diff(inputs.first)
                rows = []
                for i, statistics in enumerate(inputs.statistics):
                    at, times = np.unique(inputs.words[inputs.first[i] : inputs.first[i + 1]], return_counts=True)
                    values = np.append(times * WORD_SHARE / max(count[i], 1), np.ones(len(statistics)))
                    rows.append((np.append(at, statistics).astype(np.int32).tobytes(), values.astype(np.float32).tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(n).slice(first, len(part)) for n in ("turn", "target")]
                    + [pa.array(x, pa.binary()) for x in zip(*rows, strict=True)],
                    ["turn", "target", "inputs", "amounts"],
                )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (np.frombuffer(a.as_py(), np.int32), np.frombuffer(x.as_py(), np.float32), t.as_py())
            for b in batches for a, x, t in zip(b["inputs"], b["amounts"], b["target"], strict=True)
        ]
        if not rows:
            return
        model = train_machine(rows)
        ones = sum(t for *_, t in rows)
        bias = model.bias + np.log((share + 1e-6) / (1 - share + 1e-6)) - np.log((ones + 1e-6) / (len(rows) - ones + 1e-6))
        yield pa.RecordBatch.from_arrays(
            [pa.array([float(bias)]), pa.array([model.weight.tobytes()]), pa.array([model.vector.tobytes()])],
            ["bias", "weight", "vector"],
        )

    examples = sample.select(F.xxhash64("doc_id", F.lit(1)).alias("turn"), "target", "text", "n_chars").mapInArrow(
        featurise, "turn long, target int, inputs binary, amounts binary"
    )
    trained = examples.repartition(1).sortWithinPartitions("turn").mapInArrow(train, "bias double, weight binary, vector binary")
    found = trained.collect()
    if not found:
        return FactorisationMachine(0.0, np.zeros(SIZE, np.float32), np.zeros((SIZE, FACTORS), np.float32))
    bias, weight, vector = found[0]
    return FactorisationMachine(
        bias, np.frombuffer(bytes(weight), np.float32), np.frombuffer(bytes(vector), np.float32).reshape(SIZE, FACTORS)
    )


def quality(model: FactorisationMachine, text: str = "text", recorded: str = "n_chars") -> Column:
    """Probability from 0 to 1 that the text is good; NULL and empty texts score by their statistics."""

    def score(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts, _recorded(lengths)), pa.float64())

    return F.arrow_udf(score, "double")(F.col(text), F.col(recorded).cast("long"))
