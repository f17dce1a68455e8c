"""Pack tokenised documents into as few fixed-length training sequences as possible.

Each partition packs its pieces best-fit decreasing and proves how good the
result is: dual-feasible functions give a number of sequences that no packing
of the same pieces can go below.  A partition that meets its bound keeps its
sequences.  Otherwise the documents of sequences with gaps are exchanged
between partitions and packed again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.pretokens import word_encoder
from meterwise.llm.text import short_batches, text_slices
from meterwise.session import fresh_dir

SEQUENCE_TOKENS = 2048
END_ID = 0
PIECES_PER_TASK = 50_000
ROUNDS = 6

PIECE_COLUMNS = "piece_key long, piece int, start long, length long, ids binary"


def token_pieces(documents: DataFrame, rank_lines: bytes, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``text`` and cut each document's ids, closed by ``END_ID``, into pieces that fit a sequence.

    Returns one row per piece: ``doc_id``, ``piece_key`` (unique in the table,
    also among repeated rows), ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids`` (little-endian 32-bit integers).  Only a
    document longer than a sequence is cut; its first piece takes the remainder,
    the others are full.  A NULL or empty text is one piece with the end id
    alone.  A NULL ``doc_id`` stays.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(rank_lines)
        key = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                ids, at = encoder.text_ids(texts)
                ids = np.insert(ids, at[1:], END_ID).astype("<u4")
                at = at + np.arange(len(at))
                totals = np.diff(at)
                pieces = -(-totals // capacity)
                row = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                head = (totals - (pieces - 1) * capacity)[row]
                start = np.where(piece == 0, 0, head + (piece - 1) * capacity)
                length = np.where(piece == 0, head, capacity)
                # The pieces follow each other without gaps, as their ids do.
                borders = np.append(4 * (at[row] + start), ids.nbytes).astype(np.int32)
                body = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(borders), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(first + row)), pa.array(key + np.arange(len(row))),
                     pa.array(piece, pa.int32()), pa.array(start), pa.array(length), body],
                    ["doc_id", "piece_key", "piece", "start", "length", "ids"],
                )
                key += len(row)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return short_batches(documents).select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, {PIECE_COLUMNS}")


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of these lengths can go below.

    The largest bound over two families of dual-feasible functions: one that
    rounds long pieces up and drops short ones, one that rounds to k-ths.
    """
    if not len(lengths):
        return 0
    size, count = np.unique(lengths.astype(np.int64), return_counts=True)
    best = -(-int((size * count).sum()) // capacity)
    for cut in size[size <= capacity // 2].tolist():
        value = np.where(size > capacity - cut, capacity, np.where(size < cut, 0, size))
        best = max(best, -(-int((value * count).sum()) // capacity))
    for k in range(1, 33):
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int((value * count).sum()) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence number of each piece; ``lengths`` must fall.  Each piece goes where least room is left."""
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a sequence has r ids of room left
    chosen, opened = [], 0
    for length in lengths.tolist():
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, opened
            opened += 1
        chosen.append(number)
        left = room - length
        if not free[left]:
            rooms |= 1 << left
        free[left].append(number)
    return np.array(chosen, np.int64)


def _pack_round(pieces: DataFrame, tasks: int, turn: int, capacity: int, last: bool) -> DataFrame:
    """Pack each partition's pieces; ``handed_on`` marks those that another partition should get."""
    given = len(pieces.columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows).sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table["length"].to_numpy()
        number = best_fit(lengths, capacity)
        order = np.argsort(number, kind="stable")
        sizes = np.bincount(number)
        filled = np.bincount(number, lengths).astype(np.int64)
        before = np.cumsum(lengths[order]) - lengths[order]
        offset = np.empty(len(number), np.int64)
        offset[order] = before - np.repeat(np.cumsum(filled) - filled, sizes)
        gap = filled < capacity
        if len(sizes) == fewest_sequences(lengths, capacity):
            # Proven: only the emptiest sequence may still gain from other partitions' pieces.
            gap &= np.arange(len(sizes)) == np.argmin(filled)
        unit = (turn << 58) + (TaskContext.get().partitionId() << 32)
        for name, values in (("sequence_id", unit + number), ("offset", offset),
                             ("handed_on", gap[number] & (not last))):
            table = table.append_column(name, pa.array(values))
        yield from table.combine_chunks().to_batches()

    spread = pieces.repartition(tasks, F.xxhash64("doc_id", "piece", F.lit(turn)))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema[:given])
    return spread.mapInArrow(pack, f"{schema}, sequence_id long, offset long, handed_on boolean")


def pack_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece of ``token_pieces`` a ``sequence_id`` and its ``offset`` there, gapless from 0.

    Every round halves the number of partitions, so handed-on pieces meet
    others; a round's result is a written table.  Repeated rows are packed as
    separate pieces.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    folder = fresh_dir(spark, "packed")
    left, kept = pieces, []
    for turn in range(ROUNDS):
        tasks = -(-left.count() // PIECES_PER_TASK) >> turn or 1
        last = turn == ROUNDS - 1 or (turn > 0 and tasks == 1)
        path = f"{folder}/round={turn}"
        _pack_round(left, tasks, turn, capacity, last).write.parquet(path)
        done = spark.read.parquet(path)
        kept.append(done.where(~F.col("handed_on")).drop("handed_on"))
        left = done.where("handed_on").select(*pieces.columns)
        if last or left.isEmpty():
            break
    return reduce(DataFrame.unionByName, kept)


def pack_documents(documents: DataFrame, rank_lines: bytes, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack whole documents; one row per piece with its ``ids`` and its place in a sequence.

    Packing moves lengths only; the ids join their places once, at the end.
    """
    spark = documents.sparkSession
    path = fresh_dir(spark, "pieces")
    token_pieces(documents, rank_lines, capacity).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)
    placed = pack_sequences(pieces.drop("ids"), capacity)
    return placed.join(pieces.select("piece_key", "ids"), "piece_key").drop("piece_key")
