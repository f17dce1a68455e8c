"""Toxicity scores from hashed word n-grams and skip-grams.

Words also count by their beginnings, which stands in for stemming in any
language.

A logistic regression is trained online with the FTRL-proximal rule: every
weight has its own learning rate, and an L1 penalty keeps weights at zero
until their feature has proved itself, so the model is a short list of
weights that every task can hold.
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
from meterwise.llm.text import NON_LETTERS, find_words, mix, short_batches, span_hashes, text_slices

BITS = 22
STEM_BYTES = (5, 8)
RATE, RATE_OFFSET, L1, L2 = 1.0, 1.0, 4.0, 0.01
PASSES = 5


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, stems, word pairs and pairs with one word between, each with its text's number in the slice."""
    words = find_words(pc.utf8_lower(texts), NON_LETTERS)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    hashes, owners = [words.hashes], [owner]
    for length in STEM_BYTES:
        longer = np.flatnonzero(words.ends - words.starts > length)
        starts = words.starts[longer]
        hashes.append(span_hashes(words.data, starts, starts + length) ^ np.uint64(length))
        owners.append(owner[longer])
    for gap, factor in ((1, 0x9FB21C651E98DF25), (2, 0xC2B2AE3D27D4EB4F)):
        same = owner[gap:] == owner[:-gap]
        hashes.append(mix(words.hashes[:-gap] * np.uint64(factor) + words.hashes[gap:])[same])
        owners.append(owner[gap:][same])
    return (np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.uint32), np.concatenate(owners)


@dataclass
class SparseLogistic:
    """Bias and the non-zero weights of a hashed logistic regression."""

    bias: float
    index: np.ndarray
    weight: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of class 1 for each text of a column; a feature counts once per text."""
        table = np.zeros(1 << BITS, np.float32)
        table[self.index] = self.weight
        total = np.full(len(texts), self.bias)
        for first, part in text_slices(texts):
            features, owner = ngram_features(part)
            used = table[features] != 0
            pairs = np.unique(owner[used] << BITS | features[used])
            total[first : first + len(part)] += np.bincount(
                pairs >> BITS, table[pairs & ((1 << BITS) - 1)], minlength=len(part)
            )
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train_ftrl(examples: list[tuple[np.ndarray, int]]) -> tuple[float, np.ndarray]:
    """Bias and dense weights after ``PASSES`` passes over (distinct features, target) examples."""
    size = (1 << BITS) + 1  # the last coordinate is the bias
    gradients, squares = np.zeros(size, np.float32), np.zeros(size, np.float32)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((RATE_OFFSET + np.sqrt(n)) / RATE + L2)

    for _ in range(PASSES):
        for features, target in examples:
            at = np.append(features, size - 1)
            z, n = gradients[at], squares[at]
            w = weights(z, n)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - target
            gradients[at] = z + gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / RATE * w
            squares[at] = n + gradient**2
    final = weights(gradients, squares)
    return float(final[-1]), final[:-1]


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic") -> SparseLogistic:
    """Fit the model on a bounded sample of the labelled documents outside the held-out fifth.

    Without labels every text scores one half.
    """
    sample, _ = labelled_sample(short_batches(documents).select("doc_id", "text"), labels, label)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column("text")):
                features, owner = ngram_features(part)
                pairs = np.unique(owner << BITS | features)
                own = np.split((pairs & ((1 << BITS) - 1)).astype(np.uint32), np.searchsorted(pairs >> BITS, np.arange(1, len(part))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(n).slice(first, len(part)) for n in ("turn", "target")] + [pa.array([f.tobytes() for f in own], pa.binary())],
                    ["turn", "target", "features"],
                )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.frombuffer(f.as_py(), np.uint32), t.as_py()) for b in batches for f, t in zip(b["features"], b["target"], strict=True)]
        if not rows:
            return
        bias, dense = train_ftrl(rows)
        index = np.flatnonzero(dense)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(index, -1)), pa.array(np.append(dense[index], bias).astype(np.float64))], ["index", "weight"]
        )

    examples = sample.select(F.xxhash64("doc_id", F.lit(1)).alias("turn"), "target", "text").mapInArrow(
        featurise, "turn long, target int, features binary"
    )
    model = examples.repartition(1).sortWithinPartitions("turn").mapInArrow(train, "index long, weight double").toPandas()
    own = model["index"] >= 0
    return SparseLogistic(
        float(model.weight[~own].sum()), model["index"][own].to_numpy(np.int64), model.weight[own].to_numpy(np.float32)
    )


def toxicity(model: SparseLogistic, text: str = "text") -> Column:
    """Probability from 0 to 1 that the text is toxic; NULL and empty texts get the model's bias."""
    return F.arrow_udf(lambda texts: pa.array(model.scores(texts), pa.float64()), "double")(text)
