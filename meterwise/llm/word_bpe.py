"""BPE with word ends over a corpus: each distinct word is encoded once.

The tokenizer drops white space and never merges across it, so a text's ids
are those of its words, one after the other.  Texts are split in chunks.  Every
chunk sends its distinct words to the tasks that share the corpus's words among
them; there each is encoded once, and its ids return to the chunks that hold
it and are put in place by position.  The texts are never shuffled.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from meterwise.llm.pretokens import gather_ranges
from meterwise.llm.text import span_hashes, text_bytes, text_slices

#: Text bytes of a chunk (or one longer text): what a task holds at a time.
CHUNK_BYTES = 4_000_000
#: Decoded texts are several times as long as their ids, so a task hands on this many at a time.
DECODED_ROWS = 200


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, pa.DictionaryArray, np.ndarray]]:
    """Each chunk's key, document keys, words in order (numbered by first occurrence), and the texts' borders in them."""
    ordinal = 0
    for batch in batches:
        for first, texts in text_slices(batch.column("text"), CHUNK_BYTES):
            # Both readings of the corpus must cut it alike; a chunk whose content differs gets another key.
            content = zlib.crc32(text_bytes(texts)[0]) & 0xFFFFFF
            split = pc.ascii_split_whitespace(texts)
            borders = split.offsets.to_numpy().astype(np.int64)
            yield (
                TaskContext.get().partitionId() << 40 | ordinal << 24 | content,
                batch.column("doc_id").slice(first, len(texts)),
                split.flatten().dictionary_encode(),
                borders - borders[0],
            )
            ordinal += 1


def _packed(values: np.ndarray) -> bytes:
    """Integers below 2**32 as compressed byte planes."""
    return zstandard.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _distinct_words(shares: int):
    """Per chunk and share of the corpus's words: the chunk's distinct words in it, with their numbers."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, words, _ in _chunks(batches):
            data, at = text_bytes(words.dictionary)
            share = (span_hashes(data, at[:-1], at[1:]) % np.uint64(shares)).astype(np.int32)
            order = np.argsort(share, kind="stable")
            sorted_words, cuts = words.dictionary.take(pa.array(order)), np.flatnonzero(np.diff(share[order])) + 1
            rows = []
            for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(order)], strict=True):
                # Words hold no white space, so a space keeps them apart.
                joined = " ".join(sorted_words.slice(start, stop - start).to_pylist())
                numbers = _packed(np.diff(order[start:stop], prepend=0))
                rows.append({"share": int(share[order[start]]), "chunk": chunk, "numbers": numbers,
                             "words": zstandard.compress(joined.encode(), 3)})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("share", pa.int32()), ("chunk", pa.int64()), ("numbers", pa.binary()), ("words", pa.binary())]))

    return split


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per chunk: its documents, how many words each has, and the numbers of the words in order."""
    for chunk, keys, words, borders in _chunks(batches):
        lists = [pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), x) for x in (keys, pa.array(np.diff(borders)))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([chunk]), *lists, pa.array([_packed(words.indices.to_numpy())])],
            ["chunk", "keys", "counts", "numbers"],
        )


@lru_cache(2)
def _tokenizer(definition: str):
    """The tokenizer without truncation and padding; a task encodes in its own thread."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_words(definition: str):
    """Replace words by their ids.  Rows come by share, whose distinct words are kept and encoded once."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, share, known = _tokenizer(definition), None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["share"] != share:
                    share, known = row["share"], {}
                words = zstandard.decompress(row["words"]).decode().split(" ")
                new = [word for word in words if word not in known]
                for word, found in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
                    known[word] = np.array(found.ids, "<u4").tobytes()
                ids = [known[word] for word in words]
                sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                yield pa.RecordBatch.from_pylist([{
                    "chunk": row["chunk"], "numbers": row["numbers"], "sizes": _packed(sizes),
                    "ids": _packed(np.frombuffer(b"".join(ids), "<u4")),
                }], schema=pa.schema([("chunk", pa.int64()), ("numbers", pa.binary()), ("sizes", pa.binary()), ("ids", pa.binary())]))

    return encode


def _in_place(key_type: pa.DataType):
    """Put a chunk's ids where its words stand."""

    def place(positions: pa.Table, words: pa.Table) -> pa.Table:
        if not len(positions) or not len(words):
            raise RuntimeError("the corpus changed between two readings: write it to a table first")
        parts = words.select(["numbers", "sizes", "ids"]).to_pylist()
        number = np.concatenate([np.cumsum(_unpacked(p["numbers"]), dtype=np.int64) for p in parts])
        sizes = np.concatenate([_unpacked(p["sizes"]).astype(np.int64) for p in parts])
        body = np.concatenate([_unpacked(p["ids"]) for p in parts])
        order = np.argsort(number)
        starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
        row = positions.to_pylist()[0]
        numbers = _unpacked(row["numbers"])
        if len(numbers) and int(numbers.max()) >= len(order):
            raise RuntimeError("the corpus changed between two readings: write it to a table first")
        found = gather_ranges(body, starts[numbers], sizes[numbers])
        tokens = np.insert(np.cumsum(sizes[numbers]), 0, 0)
        ends = 4 * tokens[np.insert(np.cumsum(row["counts"]), 0, 0)]
        column = pa.Array.from_buffers(
            pa.large_binary(), len(row["counts"]), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(found.tobytes())]
        )
        return pa.table({"doc_id": pa.array(row["keys"], key_type), "ids": column.cast(pa.binary())})

    return place


def encode_by_word(documents: DataFrame, definition: str) -> DataFrame:
    """The token ids of every text: ``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers).

    ``definition`` is the content of a tokenizer file whose tokens never span
    white space.  Special tokens written out in a text are taken as such.  A NULL
    or empty text has no ids.  Repeated rows and NULL keys each keep a row of
    their own.  The corpus is read twice and must be the same both times, as a
    stored table is.
    """
    shares = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select("doc_id", "text")
    words = texts.mapInArrow(_distinct_words(shares), "share int, chunk long, numbers binary, words binary")
    ids = words.repartition(shares, "share").sortWithinPartitions("share").mapInArrow(
        _encode_words(definition), "chunk long, numbers binary, sizes binary, ids binary"
    )
    key = documents.schema["doc_id"].dataType
    positions = texts.mapInArrow(
        _positions, f"chunk long, keys array<{key.simpleString()}>, counts array<long>, numbers binary"
    )
    return positions.groupBy("chunk").cogroup(ids.groupBy("chunk")).applyInArrow(
        _in_place(to_arrow_type(key)), f"doc_id {key.simpleString()}, ids binary"
    )


@lru_cache(2)
def _pieces(definition: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The id-to-piece table: all pieces with a space before each, and each id's start and size in them."""
    tokenizer = _tokenizer(definition)
    pieces = [b""] * (max(tokenizer.get_vocab().values()) + 1)
    for piece, number in tokenizer.get_vocab().items():
        pieces[number] = b" " + piece.encode()
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    return np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes) - sizes, sizes


def decode_by_piece(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded``, the pieces that ``ids`` stand for with spaces between them.

    The id-to-piece table has the vocabulary's fixed size, so every task joins
    its own copy.  No ids, or NULL, give an empty text; ids outside the
    vocabulary raise an error.  Tokenizers whose file names a decoder are refused.
    """
    if json.loads(definition).get("decoder") is not None:
        raise ValueError("this tokenizer joins its pieces by rules of its own")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        body, starts, sizes = _pieces(definition)
        for batch in batches:
            for first in range(0, len(batch), DECODED_ROWS):
                rows, out = batch.slice(first, DECODED_ROWS), []
                for one in rows.column("ids"):
                    own = np.frombuffer(one.as_py() or b"", "<u4")
                    out.append(gather_ranges(body, starts[own], sizes[own])[1:].tobytes())
                yield rows.append_column("decoded", pa.array(out, pa.binary()).cast(pa.string()))

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))
