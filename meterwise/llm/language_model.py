"""Score texts with an n-gram language model counted over the whole corpus.

Every word and n-gram of the training texts is counted, however rare.  Texts are
first coded: frequent words as numbers that all tasks share, others by their
hash.  Each chunk of coded texts sends its distinct n-grams, with their counts
in training texts, to shards chosen by the whole n-gram, so no frequent word or
context meets in one task.  A shard adds up the counts, keeps the n-grams as a
compact trie, and answers the chunks from it; a chunk then scores its texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.ngram_trie import STEP, NgramTrie
from meterwise.llm.sampling import in_fold
from meterwise.llm.text import find_words, mix, range_sums, short_batches, text_slices
from meterwise.session import fresh_dir

ORDER = 3
SHARED_WORDS = 1 << 19
FOLDS = 10
DISCOUNT = 0.5
HELD_COUNTS = 1_000_000
CHUNK_TOKENS = 600_000
TOKENS_PER_SHARD = 800_000

#: A context seen c times is taken to have ``NEW_WORDS * c ** GROWTH`` different followers.
NEW_WORDS, GROWTH = 3.0, 0.8

#: Stands for the end of a text among the word hashes.
END = np.uint64(0x5851F42D4C957F2D)
_RARE = np.uint64(1 << 63)


@dataclass
class Tokens:
    """Word hashes of a slice with an end after each text, and the text borders."""

    hashes: np.ndarray
    first: np.ndarray


def slice_tokens(texts: pa.Array) -> Tokens:
    words = find_words(pc.ascii_lower(texts))
    return Tokens(np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first)))


class _Counts:
    """Adds up counts by key; gives them out when too many keys are held."""

    def __init__(self) -> None:
        self.keys, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        new, counts = np.unique(keys, return_counts=True)
        self.keys, place = np.unique(np.concatenate([self.keys, new]), return_inverse=True)
        self.counts = np.bincount(place, np.concatenate([self.counts, counts])).astype(np.int64)
        if len(self.keys) > HELD_COUNTS:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(self.keys), pa.array(self.counts)], ["key", "n"])
        self.__init__()


def _count(texts: DataFrame, keys_of: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Occurrences of each key that ``keys_of`` finds in a slice, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Counts()
        for batch in batches:
            for _, part in text_slices(batch.column("text")):
                yield from held.add(keys_of(part))
        yield from held.flush()

    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass
class Totals:
    """Training tokens, their distinct words, and how much each word's count is lowered for unseen ones."""

    tokens: int
    words: int
    discount: float

    def log_probability(self, counts: np.ndarray) -> np.ndarray:
        """Base-10 logarithm of a word's probability by its count; unseen words share one event."""
        unseen = self.discount * self.words if self.tokens else 1.0
        return np.log10(np.where(counts > 0, counts - self.discount, unseen) / max(self.tokens, 1))


def _packed(values: np.ndarray) -> bytes:
    """Integers below 2**32 as compressed byte planes."""
    planes = np.ascontiguousarray(values, "<u4").view(np.uint8).reshape(-1, 4)
    return zstandard.compress(b"".join(planes[:, i].tobytes() for i in range(4)), 3)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


@dataclass
class SharedWords:
    """The most frequent words, numbered by falling frequency: hashes in rising order, their numbers, counts by number.

    The code of any other word is its hash with the highest bit set.  The code
    ``blank`` fills up n-grams shorter than the model's order.
    """

    hashes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray

    @property
    def blank(self) -> int:
        return len(self.hashes)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        if not self.blank:
            return hashes | _RARE
        place = np.minimum(np.searchsorted(self.hashes, hashes), self.blank - 1)
        return np.where(self.hashes[place] == hashes, self.numbers[place], hashes | _RARE)

    def packed(self, codes: np.ndarray, rising: int = 0) -> bytes:
        """Codes as compressed numbers, with the hashes of rare words behind them.

        The first ``rising`` codes are mostly in rising order, so their steps are kept.
        """
        rare = codes >= _RARE
        numbers = np.where(rare, np.uint64(self.blank + 1), codes).astype(np.uint32)
        numbers[:rising] = np.diff(numbers[:rising], prepend=np.uint32(0))
        body = _packed(numbers)
        return np.array([len(body), rising], "<u4").tobytes() + body + codes[rare].astype("<u8").tobytes()

    def unpacked(self, data: bytes) -> np.ndarray:
        size, rising = np.frombuffer(data, "<u4", 2).tolist()
        numbers = _unpacked(data[8 : 8 + size])
        numbers[:rising] = np.cumsum(numbers[:rising], dtype=np.uint32)
        codes = numbers.astype(np.uint64)
        codes[numbers > self.blank] = np.frombuffer(data[8 + size :], "<u8")
        return codes

    def numbered(self, codes: np.ndarray) -> tuple[np.ndarray, int]:
        """Small numbers for codes, rare words after the shared ones, and a bound above all of them."""
        numbers = codes.astype(np.int64)
        rare = codes >= _RARE
        distinct, place = np.unique(codes[rare], return_inverse=True)
        numbers[rare] = self.blank + 1 + place
        return numbers, self.blank + 1 + len(distinct)


def shared_words(counts: DataFrame) -> SharedWords:
    """The words counted at least 2**(k/4) times, with the lowest k that leaves at most ``SHARED_WORDS`` of them."""
    step = F.floor(4 * F.log2("n")).cast("int")
    sizes = counts.groupBy(step.alias("k")).count().collect()
    lowest = min((r.k for r in sizes if sum(o["count"] for o in sizes if o.k >= r.k) <= SHARED_WORDS), default=256)
    chosen = counts.where(step >= lowest).select("key", "n").toArrow()
    hashes, frequency = chosen["key"].to_numpy().view(np.uint64), chosen["n"].to_numpy()
    falling = np.lexsort((hashes, -frequency))
    order = np.argsort(hashes[falling])
    return SharedWords(hashes[falling][order], order.astype(np.uint32), frequency[falling])


def _code_texts(everywhere: Broadcast[SharedWords]):
    """Chunks of coded texts: keys, held-out marks, tokens per text, and the codes of all tokens."""

    def chunk(shared: SharedWords, number: int, parts: list[tuple]) -> pa.RecordBatch:
        keys, held_out, sizes, codes = zip(*parts, strict=True)
        keys, held_out = pa.concat_arrays(keys), pa.concat_arrays(held_out)
        ends = pa.array([0, len(keys)], pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.ListArray.from_arrays(ends, keys), pa.ListArray.from_arrays(ends, held_out),
             pa.array([_packed(np.concatenate(sizes))]), pa.array([shared.packed(np.concatenate(codes))])],
            ["chunk", "keys", "held_out", "sizes", "codes"],
        )

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = everywhere.value
        number, parts, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for first, part in text_slices(batch.column("text")):
                tokens = slice_tokens(part)
                own = (batch.column(n).slice(first, len(part)) for n in ("doc_id", "held_out"))
                parts.append((*own, np.diff(tokens.first), shared.codes(tokens.hashes)))
                held += len(tokens.hashes)
                if held > CHUNK_TOKENS:
                    yield chunk(shared, number, parts)
                    number, parts, held = number + 1, [], 0
        if parts:
            yield chunk(shared, number, parts)

    return code


class _Ngrams:
    """The distinct n-grams of a chunk, rare words among them, in the order in which shards are asked.

    ``place[k]`` holds, for each token, where the n-gram of k + 1 words that ends
    there stands among all distinct ones; -1 for frequent words and where the
    text has too few words before.
    """

    def __init__(self, codes: np.ndarray, sizes: np.ndarray, shared: SharedWords, order: int, shards: int) -> None:
        self.first = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        self.before = np.arange(len(codes)) - np.repeat(self.first[:-1], sizes)
        numbers, words = shared.numbered(codes)
        self.place, columns, total, shorter = [], [], 0, numbers
        for length in range(1, order + 1):
            at = np.flatnonzero(self.before >= length - 1 if length > 1 else codes >= _RARE)
            distinct, own = np.unique(shorter[at - 1] * words + numbers[at] if length > 1 else numbers[at], return_inverse=True)
            last = np.empty(len(distinct), np.int64)
            last[own] = at
            blank = np.full(len(last), shared.blank, np.uint64)
            columns.append(np.stack([codes[last - length + 1 + i] if i < length else blank for i in range(order)]))
            place = np.full(len(codes), -1)
            place[at] = own
            self.place.append(np.where(place >= 0, place + total, -1))
            total += len(distinct)
            shorter = place if length > 1 else numbers
        self.columns = np.concatenate(columns, axis=1)
        shard = self.columns[0]
        for column in self.columns[1:]:
            shard = mix(shard * np.uint64(0x9E3779B97F4A7C15) + column)
        self.shard = (shard % np.uint64(shards)).astype(np.int32)
        self.order = np.argsort(self.shard, kind="stable")

    def counts(self, held_out: np.ndarray) -> np.ndarray:
        """How often each distinct n-gram occurs in the texts that are not held out."""
        learnt = ~np.repeat(held_out, np.diff(self.first))
        return sum(np.bincount(p[learnt & (p >= 0)], minlength=len(self.shard)) for p in self.place)


def _ask(everywhere: Broadcast[SharedWords], order: int, shards: int):
    """Per chunk and shard: the distinct n-grams that belong there, and their counts."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = everywhere.value
        for batch in batches:
            for i in range(batch.num_rows):
                codes, sizes = shared.unpacked(batch["codes"][i].as_py()), _unpacked(batch["sizes"][i].as_py())
                ngrams = _Ngrams(codes, sizes, shared, order, shards)
                counts = ngrams.counts(batch["held_out"][i].values.to_numpy(zero_copy_only=False)).astype("<u4")
                asked, borders = np.unique(ngrams.shard[ngrams.order], return_index=True)
                rows = np.split(ngrams.order, borders[1:]) if len(asked) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(asked), batch["chunk"][i].as_py(), np.int64)), pa.array(asked),
                     pa.array([shared.packed(ngrams.columns[:, own].ravel(), len(own)) for own in rows], pa.binary()),
                     pa.array([_packed(counts[own]) for own in rows], pa.binary())],
                    ["chunk", "shard", "ngrams", "counts"],
                )

    return ask


def _answer(everywhere: Broadcast[SharedWords], order: int, tokens: int):
    """Add up a shard's n-grams over all chunks, and answer each chunk in the order it asked.

    A single word is answered with its count, a longer n-gram with its quantised
    probability plus 1; 0 stands for what no training text has.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = everywhere.value
        chunks, shards, columns, counts = [], [], [], []
        for batch in batches:
            chunks += batch["chunk"].to_pylist()
            shards += batch["shard"].to_pylist()
            columns += [shared.unpacked(b.as_py()).reshape(order, -1) for b in batch["ngrams"]]
            counts += [_unpacked(b.as_py()) for b in batch["counts"]]
        if not chunks:
            return
        borders = np.cumsum([len(c) for c in counts])
        codes, counts = np.concatenate(columns, axis=1), np.concatenate(counts)
        del columns
        numbers, words = shared.numbered(codes)
        del codes
        place = numbers[0]
        for column in numbers[1:]:
            distinct, place = np.unique(place * words + column, return_inverse=True)
        one = np.empty(len(distinct), np.int64)
        one[place] = np.arange(len(place))
        del column, distinct
        numbers, counts = numbers[:, one], np.bincount(place, counts).astype(np.int64)
        longer = numbers[1] != shared.blank
        known = longer & (counts > 0)
        trie = NgramTrie.of(list(numbers[:, known]), counts[known] / max(tokens, 1), words)
        found = trie.find(list(numbers[:, longer]))
        values = counts.astype("<u4")
        values[longer] = 0
        values[np.flatnonzero(longer)[found >= 0]] = trie.probability[found[found >= 0]].astype("<u4") + 1
        for chunk, shard, own in zip(chunks, shards, np.split(place, borders[:-1]), strict=True):
            yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([shard], pa.int32()), pa.array([_packed(values[own])])],
                                             ["chunk", "shard", "answers"])

    return answer


def token_probabilities(counts: list[np.ndarray], before: np.ndarray, totals: Totals) -> np.ndarray:
    """Each token's probability, from the counts of the n-grams of 1, 2, ... words that end there.

    What a context's followers say is mixed with what the shorter context gives,
    which weighs as much as followers are expected to be new.  The
    probabilities of all words after a context add up to 1.
    """
    mixed = 10 ** totals.log_probability(counts[0])
    for length, (context, count) in enumerate(zip(counts, counts[1:], strict=False), 1):
        seen = np.where(before >= length, np.concatenate([[0], context[:-1]]), 0).astype(np.float64)
        new = NEW_WORDS * seen**GROWTH
        share = np.minimum(count / np.maximum(seen, 1), 1)
        mixed = np.where(seen > 0, (seen * share + new * mixed) / np.maximum(seen + new, 1), mixed)
    return mixed


def _score(everywhere: Broadcast[SharedWords], order: int, shards: int, totals: Totals):
    """Score the texts of each chunk; its answers come before the chunk itself."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = everywhere.value
        answers = []
        for batch in batches:
            for i in range(batch.num_rows):
                if batch["codes"][i].as_py() is None:
                    answers.append(_unpacked(batch["answers"][i].as_py()))
                    continue
                codes, sizes = shared.unpacked(batch["codes"][i].as_py()), _unpacked(batch["sizes"][i].as_py())
                ngrams = _Ngrams(codes, sizes, shared, order, shards)
                values = np.zeros(len(ngrams.order) + 1, np.int64)  # the last one is for place -1
                values[ngrams.order] = np.concatenate([*answers, np.zeros(0, "<u4")])
                answers = []
                known = np.append(shared.counts, 0)[np.minimum(codes, np.uint64(shared.blank)).astype(np.int64)]
                counts = [np.where(ngrams.place[0] >= 0, values[ngrams.place[0]], known)]
                for place in ngrams.place[1:]:
                    own = values[place]
                    share = np.where(own > 0, 10.0 ** (-(own - 1) * STEP), 0) * totals.tokens
                    counts.append(np.where(share < 1000, np.rint(share), share))
                logs = np.log10(token_probabilities(counts, ngrams.before, totals))
                base = np.log10((counts[0] + 0.1) / (totals.tokens + 0.1 * (totals.words + 1)))
                yield pa.RecordBatch.from_arrays(
                    [batch["keys"][i].values, batch["held_out"][i].values, pa.array(sizes.astype(np.int64)),
                     pa.array(range_sums(counts[0] > 0, ngrams.first).astype(np.int64)),
                     pa.array(range_sums(base, ngrams.first)), pa.array(range_sums(logs, ngrams.first))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"],
                )

    return score


def score_texts(documents: DataFrame, folds: int = FOLDS, order: int = ORDER) -> DataFrame:
    """Base-10 log-probability of every text under a model learnt from the texts that are not held out.

    A-Z are lower-cased, ASCII white space separates words, and each text ends
    with an end token; a NULL text is an empty one.  Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (words on their own, add-0.1 smoothing) and ``score`` (the
    model of n-grams up to ``order`` words, 2 at least).  Repeated rows and NULL
    keys each keep a row of their own; a NULL key counts as an empty one when
    texts are held out.  The texts are read three times and must be the same
    each time, as those of a stored table are.
    """
    if order < 2:
        raise ValueError("an n-gram model needs an order of 2 or more")
    spark = documents.sparkSession
    texts = short_batches(documents).select("doc_id", "text", in_fold("doc_id", folds).alias("held_out"))
    path = fresh_dir(spark, "word-counts")
    _count(texts.where("not held_out"), lambda part: slice_tokens(part).hashes.view(np.int64)).write.parquet(path)
    counts = spark.read.parquet(path)
    tokens, words, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    totals = Totals(tokens, words, min(once / (once + 2 * twice), 0.9) if once else DISCOUNT)
    words_everywhere = spark.sparkContext.broadcast(shared_words(counts))

    key = documents.schema["doc_id"].dataType.simpleString()
    chunk_columns = f"chunk long, keys array<{key}>, held_out array<boolean>, sizes binary, codes binary"
    chunks = texts.mapInArrow(_code_texts(words_everywhere), chunk_columns)

    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), tokens // TOKENS_PER_SHARD)
    asked = chunks.mapInArrow(_ask(words_everywhere, order, shards), "chunk long, shard int, ngrams binary, counts binary")
    answers = asked.repartitionById(shards, F.col("shard")).mapInArrow(
        _answer(words_everywhere, order, tokens), "chunk long, shard int, answers binary"
    )
    # The chunks come first: a chunk's key holds the number of its partition, here as when it asked.
    rows = chunks.withColumn("shard", F.lit(shards)).unionByName(answers, allowMissingColumns=True)
    scored = rows.repartition(shards, "chunk").sortWithinPartitions("chunk", "shard").mapInArrow(
        _score(words_everywhere, order, shards, totals),
        f"doc_id {key}, held_out boolean, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
