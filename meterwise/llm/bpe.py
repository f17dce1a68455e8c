"""Byte-level BPE over a corpus: every distinct word is encoded once.

Texts are cut into pre-tokens ("words") with their positions.  Each chunk of
the corpus numbers its distinct words; the words are shuffled by their own
hash, so all chunks' copies of a word meet in one task, which encodes it once.
The ids go back to the chunks and are put in place by position.  Only distinct
words and packed positions are shuffled, never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.pretokens import PreTokens, cut, gather_ranges, read_ranks, word_encoder
from meterwise.llm.text import short_batches, span_hashes, text_slices

CHUNK_WORDS = 400_000

#: ``kind`` 0 rows bring ids for some of a chunk's words, ``kind`` 1 rows the positions of some of its texts.
_SHARED = "chunk long, kind int, numbers binary, sizes binary, body binary"


def _packed(values: np.ndarray) -> bytes:
    """Integers below 2**32 as compressed byte planes."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 3)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


class _Chunk:
    """Numbers the distinct words of consecutive texts in the order they are met."""

    def __init__(self, tokens: PreTokens, ordinal: int) -> None:
        content = int(span_hashes(tokens.index, np.array([0]), np.array([len(tokens.index)]))[0])
        content ^= int(tokens.hashes.sum(dtype=np.uint64))
        place = TaskContext.get().partitionId() << 20 | ordinal
        # Both readings of the corpus must cut it alike; a chunk whose content differs gets another key.
        self.key = place << 22 | content & 0x3FFFFF
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.words: list[str] = []

    def number(self, tokens: PreTokens, keep_words: bool) -> np.ndarray:
        new = np.flatnonzero(~np.isin(tokens.hashes, self.hashes, assume_unique=True))
        new = new[np.argsort(tokens.starts[new], kind="stable")]
        hashes = np.concatenate([self.hashes, tokens.hashes[new]])
        order = np.argsort(hashes, kind="stable")
        self.numbers = np.concatenate([self.numbers, len(self.hashes) + np.arange(len(new))])[order]
        self.hashes = hashes[order]
        if keep_words:
            self.words += tokens.words(new)
        return self.numbers[np.searchsorted(self.hashes, tokens.hashes)][tokens.index]


def _chunks(batches: Iterator[pa.RecordBatch], keep_words: bool) -> Iterator[tuple]:
    """Each slice's chunk, whether it is the chunk's last, keys, numbered words by position and text borders."""
    chunk, ordinal, held = None, 0, None
    for batch in batches:
        for first, texts in text_slices(batch.column("text")):
            tokens = cut(texts)
            if chunk is not None and len(chunk.hashes) + len(tokens.hashes) > CHUNK_WORDS:
                yield *held, True
                chunk, held = None, None
            if held is not None:
                yield *held, False
            if chunk is None:
                chunk, ordinal = _Chunk(tokens, ordinal), ordinal + 1
            held = chunk, batch.column("doc_id").slice(first, len(texts)), chunk.number(tokens, keep_words), tokens.first
    if held is not None:
        yield *held, True


def _word_rows(buckets: int):
    """Per chunk and bucket: the chunk's distinct words whose hash falls there."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, _, _, last in _chunks(batches, True):
            if not last:
                continue
            by_number = np.empty(len(chunk.hashes), np.uint64)
            by_number[chunk.numbers] = chunk.hashes
            bucket = (by_number % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            borders = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            for own in np.split(order, borders[1:]) if len(order) else []:
                words = [chunk.words[i] for i in own.tolist()]
                sizes = np.fromiter(map(len, words), np.int64, len(words))
                yield pa.RecordBatch.from_pylist([{
                    "bucket": int(bucket[own[0]]), "chunk": chunk.key, "numbers": _packed(np.diff(own, prepend=0)),
                    "sizes": _packed(sizes), "body": zstandard.compress("".join(words).encode(), 3),
                }], schema=pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("numbers", pa.binary()),
                                      ("sizes", pa.binary()), ("body", pa.binary())]))

    return split


def _encode_words(rank_lines: bytes):
    """Replace the words of each row by their ids; a word that more chunks hold is encoded once."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(rank_lines)
        for batch in batches:
            for row in batch.to_pylist():
                joined = zstandard.decompress(row["body"]).decode()
                ends = np.cumsum(_unpacked(row["sizes"]), dtype=np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                hashes = span_hashes(np.frombuffer(joined.encode("utf-32-le"), np.uint32), starts, ends)
                order = np.argsort(hashes)
                place = np.empty(len(order), np.int64)
                place[order] = encoder.learn(PreTokens(joined, hashes[order], starts[order], ends[order], order, ends))
                sizes = encoder.sizes[place]
                yield pa.RecordBatch.from_pylist([{
                    "chunk": row["chunk"], "kind": 0, "numbers": row["numbers"], "sizes": _packed(sizes),
                    "body": _packed(gather_ranges(encoder.ids, encoder.starts[place], sizes)),
                }], schema=pa.schema([("chunk", pa.int64()), ("kind", pa.int32()), ("numbers", pa.binary()),
                                      ("sizes", pa.binary()), ("body", pa.binary())]))

    return encode


def _position_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice of texts: their keys, how many words each has, and the numbers of the words in order."""
    for chunk, keys, numbers, first, _ in _chunks(batches, False):
        yield pa.RecordBatch.from_arrays(
            [pa.array([chunk.key]), pa.array([1], pa.int32()), pa.array([b""]), pa.array([_packed(np.diff(first))]),
             pa.array([_packed(numbers)]), pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys)],
            ["chunk", "kind", "numbers", "sizes", "body", "keys"],
        )


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each chunk's ids to its positions; rows come by chunk, ids before positions."""
    chunk, parts, table = None, [], None
    for batch in batches:
        keys = batch.column("keys")
        for i, row in enumerate(batch.drop_columns(["keys"]).to_pylist()):
            if row["chunk"] != chunk:
                chunk, parts, table = row["chunk"], [], None
            if row["kind"] == 0:
                numbers = np.cumsum(_unpacked(row["numbers"]).view(np.int32), dtype=np.int64)
                parts.append((numbers, _unpacked(row["sizes"]).astype(np.int64), _unpacked(row["body"])))
                continue
            positions, counts = _unpacked(row["body"]), _unpacked(row["sizes"])
            if table is None:
                numbers, sizes, ids = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64),) * 3
                starts = np.cumsum(sizes) - sizes
                order = np.argsort(numbers)
                table, parts = (starts[order], sizes[order], ids), []
            if len(positions) and int(positions.max()) >= len(table[0]):
                raise RuntimeError("the corpus changed between two readings: write it to a table first")
            sizes = table[1][positions]
            ids = gather_ranges(table[2], table[0][positions], sizes).astype("<u4")
            words = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
            ends = 4 * np.concatenate([[0], np.cumsum(sizes)])[words]
            body = pa.py_buffer(ids.tobytes())
            yield pa.RecordBatch.from_arrays(
                [keys[i].values, pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), body])],
                ["doc_id", "ids"],
            )


def encode_documents(documents: DataFrame, rank_lines: bytes, decoded: bool = False) -> DataFrame:
    """The token ids of every text: ``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers).

    With ``decoded``, the ids are decoded again in the same task, as ``decode_ids`` does.

    A NULL or empty text has no ids.  Repeated rows and NULL keys each keep a
    row of their own.  The corpus is read twice and must be the same both
    times, as a stored table is.
    """
    spark = documents.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = short_batches(documents).select("doc_id", "text")
    key = documents.schema["doc_id"].dataType.simpleString()
    words = texts.mapInArrow(_word_rows(buckets), "bucket int, chunk long, numbers binary, sizes binary, body binary")
    ids = words.repartition(buckets, "bucket").mapInArrow(_encode_words(rank_lines), _SHARED)
    positions = texts.mapInArrow(_position_rows, f"{_SHARED}, keys array<{key}>")
    rows = positions.unionByName(ids, allowMissingColumns=True).repartition(buckets, "chunk")
    rows = rows.sortWithinPartitions("chunk", "kind")
    if not decoded:
        return rows.mapInArrow(_reassemble, f"doc_id {key}, ids binary")

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _reassemble(batches):
            yield batch.append_column("decoded", _decode(batch.column("ids"), rank_lines))

    return rows.mapInArrow(round_trip, f"doc_id {key}, ids binary, decoded binary")


@lru_cache(2)
def _token_bytes(rank_lines: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The token-byte table: all tokens' bytes, and each id's start and size in them."""
    ranks = read_ranks(rank_lines)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes


def _decode(ids: pa.Array, rank_lines: bytes) -> pa.Array:
    """The bytes of every row's ids, looked up in the token-byte table."""
    body, starts, sizes = _token_bytes(rank_lines)
    out = []
    for one in ids:
        own = np.frombuffer(one.as_py() or b"", "<u4")
        out.append(gather_ranges(body, starts[own], sizes[own]).tobytes())
    return pa.array(out, pa.binary())


def decode_ids(encoded: DataFrame, rank_lines: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, by joining the token-byte table.

    NULL ids give no bytes.  Ids outside the vocabulary raise an error.
    """
    return encoded.withColumn("decoded", F.arrow_udf(lambda ids: _decode(ids, rank_lines), "binary")("ids"))
