"""The trie of all conversation prefixes, built from sorted neighbours.

Conversations are sorted by their turns.  Two neighbours share so many first
turns (their LCP), and joining neighbours in descending LCP with a union-find
gives the trie from its leaves to its root: every join makes a branching node.
Each chunk of the sorted order builds its own forest.  Nodes that reach over a
chunk's border are contracted to one row each and merged by their prefix.

Only digests and sizes of the turns are sorted and shuffled, never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.session import staged

#: Bytes that stand for one turn in a conversation's key: half of a SHA-256.
TURN_BYTES = 16
NOTHING = hashlib.sha256(b"").hexdigest()

NODE_COLUMNS = "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
#: ``code`` and ``node`` name a node that reaches over its chunk's border, ``up_code`` and ``up`` such a parent.
_PARTIAL = f"{NODE_COLUMNS}, ends string, chunk long, code long, node binary, up_code long, up binary"
_MERGED = f"{NODE_COLUMNS}, ends string, node binary, up binary"


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two keys have in common."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return (size - (differing.bit_length() + 7) // 8) // TURN_BYTES


@dataclass
class Forest:
    """Branching nodes and ends of a chunk: rows ``first`` to ``last`` share ``depth`` turns.

    The turns from ``top`` to ``depth`` have no branch between them; ``up`` is the node above ``top``.
    """

    first: np.ndarray
    last: np.ndarray
    depth: np.ndarray
    top: np.ndarray
    up: np.ndarray
    least: np.ndarray
    branches: np.ndarray


def build_forest(shared: list[int], lengths: list[int], ids: list[int]) -> Forest:
    """Join sorted neighbours in descending ``shared[i]``, the turns that rows i - 1 and i have in common."""
    count = len(lengths)
    group, last, depth, least = list(range(count)), list(range(count)), list(lengths), list(ids)
    branches, below = [0] * count, [[] for _ in range(count)]
    nodes: list[list[int]] = []

    def find(row: int) -> int:
        while group[row] != row:
            group[row] = row = group[group[row]]
        return row

    def close(row: int, top: int) -> int:
        for child in below[row]:
            nodes[child][4] = len(nodes)
        nodes.append([row, last[row], depth[row], top, -1, least[row], branches[row]])
        return len(nodes) - 1

    for i in sorted(range(1, count), key=lambda i: -shared[i]):
        a, b, common = find(i - 1), find(i), shared[i]
        if depth[a] > common:
            below[a], branches[a], depth[a] = [close(a, common + 1)], 1, common
        if depth[b] > common:
            below[a].append(close(b, common + 1))
            branches[a] += 1
        group[b], last[a], least[a] = a, last[b], min(least[a], least[b])
    close(find(0), 0)
    return Forest(*np.array(nodes, np.int64).T)


def _chunk_nodes(chunk: int, rows: pa.RecordBatch, before: int, goes_on: bool, after: int) -> pa.RecordBatch:
    """All trie nodes of a chunk of sorted rows.

    ``before`` and ``after`` are the turns that its first and last row share
    with their neighbours outside (-1: none); ``goes_on`` tells whether the first
    row continues or repeats the row before it.
    """
    keys, ids = rows.column("key").to_pylist(), rows.column("conv_id").to_pylist()
    lengths = np.array([len(key) // TURN_BYTES for key in keys])
    shared = np.array([before, *map(shared_turns, keys, keys[1:])])
    forest = build_forest(shared.tolist(), lengths.tolist(), ids)
    # Bytes before each turn of each row, and after its last.
    sizes = rows.column("sizes").flatten().to_numpy(zero_copy_only=False)
    row_start = np.cumsum(lengths + 1) - lengths - 1
    total = np.insert(np.cumsum(sizes, dtype=np.int64), 0, 0)
    texts = total[np.arange(row_start[-1] + lengths[-1] + 1) - np.repeat(np.arange(len(keys)), lengths + 1)]
    texts = texts - np.repeat(texts[row_start], lengths + 1)

    # One entry for each depth from top to depth of each forest node.
    spans = forest.depth - forest.top + 1
    own = np.repeat(np.arange(len(spans)), spans)
    depth = np.arange(len(own)) - np.repeat(np.cumsum(spans) - spans, spans) + forest.top[own]
    first, last = forest.first[own], forest.last[own]
    members = last - first + 1
    begins = shared[first] < depth
    repeats = np.append(goes_on, shared[1:] == lengths[:-1])
    repeated = np.insert(np.cumsum(repeats), 0, 0)
    leaves = members - (repeated[last + 1] - repeated[first + 1]) - (~begins & repeats[first])
    children = (lengths[first] > depth) & (shared[first] <= depth)
    more = (depth == forest.depth[own]) * (forest.branches[own] - (lengths[first] > depth))
    kept = np.insert(np.cumsum(texts[row_start + np.maximum(shared, 0)]), 0, 0)
    above = np.maximum(depth - 1, 0)
    saved = kept[last + 1] - kept[first + 1] + texts[row_start[first] + np.maximum(np.maximum(shared[first], above), 0)]
    saved -= members * texts[row_start[first] + above]

    # Nodes that other chunks may hold too: on the way to the first or the last row.
    def codes(first: np.ndarray, last: np.ndarray, depth: np.ndarray) -> np.ndarray:
        left, right = (first == 0) & (depth <= before), (last == len(keys) - 1) & (depth <= after)
        return np.where(depth == 0, 0, np.where(left, 2 * depth, np.where(right, 2 * depth + 1, -1)))

    inner = depth > forest.top[own]
    up = np.where(inner, own, forest.up[own])
    code = codes(first, last, depth)
    up_code = np.where(depth > 0, codes(forest.first[up], forest.last[up], depth - 1), -1)
    up_code[depth == 0] = -1
    paths = [_prefixes(keys[0], max(before, 0)), _prefixes(keys[-1], max(after, 0))]

    ends = np.full(len(own), NOTHING, object)
    ends[code >= 0] = None
    for entry in np.flatnonzero((depth == forest.depth[own]) & (lengths[first] == depth)).tolist():
        stop = start = first[entry]
        while stop <= last[entry] and lengths[stop] == depth[entry]:
            stop += 1
        listed = ",".join(map(str, ids[start:stop]))
        ends[entry] = listed if code[entry] >= 0 else hashlib.sha256(listed.encode()).hexdigest()

    def named(codes: np.ndarray) -> pa.Array:
        return pa.array([None if c < 0 else paths[c % 2][c // 2] for c in np.where(code >= 0, codes, -1).tolist()], pa.binary())

    def optional(values: np.ndarray, missing: np.ndarray) -> pa.Array:
        return pa.array(values, pa.int64(), mask=missing)

    return pa.RecordBatch.from_arrays(
        [
            pa.array(depth), pa.array(forest.least[own]), optional(forest.least[up], (up_code >= 0) | (depth == 0)),
            pa.array(members), pa.array(children + more), pa.array(leaves), pa.array(saved), pa.array(ends, pa.string()),
            pa.array(np.full(len(own), chunk)), optional(code, code < 0), named(code), optional(up_code, up_code < 0),
            named(up_code),
        ],
        ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends", "chunk",
         "code", "node", "up_code", "up"],
    )


def _prefixes(key: bytes, depth: int) -> list[bytes]:
    """Digests of the key's first 0 to ``depth`` turns."""
    digest, out = hashlib.sha256(), [hashlib.sha256().digest()]
    for at in range(0, depth * TURN_BYTES, TURN_BYTES):
        digest.update(key[at : at + TURN_BYTES])
        out.append(digest.digest())
    return out


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trie nodes of every stretch of sorted rows; rows of another ``side`` than 0 are neighbours from other parts."""
    held: tuple | None = None
    part, ordinal, previous = -1, 0, None
    for batch in batches:
        places = np.stack([batch.column("part").to_numpy(), batch.column("side").to_numpy()])
        cuts = np.flatnonzero((np.diff(places) != 0).any(axis=0)) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)], strict=True):
            rows = batch.slice(start, stop - start)
            if not len(rows):
                continue
            head = rows.column("key")[0].as_py()
            new_part = places[0, start] != part
            if held is not None:
                yield _chunk_nodes(*held, -1 if new_part else shared_turns(previous, head))
                held = None
            if new_part:
                part, ordinal, previous = int(places[0, start]), 0, None
            if places[1, start] == 0:
                common = -1 if previous is None else shared_turns(previous, head)
                goes_on = previous is not None and common * TURN_BYTES == len(previous)
                held = part << 32 | ordinal, rows, common, goes_on
                ordinal += 1
            previous = rows.column("key")[len(rows) - 1].as_py()
    if held is not None:
        yield _chunk_nodes(*held, -1)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node from its chunks' rows, which come one after the other in sorted order."""
    node, digest = None, None
    summed = ("n_convs", "n_children", "n_leaves", "saved_tokens")

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends": digest.hexdigest()}], schema=schema)

    for batch in batches:
        schema = batch.schema
        for row in batch.to_pylist():
            if node is not None and row["node"] == node["node"]:
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                node |= {name: node[name] + row[name] for name in summed}
                ended = node["ends"] is not None
            else:
                if node is not None:
                    yield finished()
                node, digest, ended = row, hashlib.sha256(), False
            if row["ends"] is not None:
                digest.update(("," * ended + row["ends"]).encode())
                node["ends"] = ""
    if node is not None:
        yield finished()


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``key`` (the digests of its turns one after the other) and ``sizes`` (their texts' UTF-8 bytes)."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.left(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(2 * TURN_BYTES))
    entries = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size")).alias("entry"))
    if conversations is not None:
        entries = entries.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    listed = entries.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
    ordered = listed.agg(F.sort_array(F.collect_list("entry")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("key"), F.col("turns.size").alias("sizes"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of conversations, from the empty one down, as one row.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may name further ``conv_id``s, which then take part even without turns.
    A node is named by ``conv_id``, the smallest conversation that begins so,
    and ``depth``, its number of turns.  ``n_convs`` conversations begin so;
    ``saved_tokens`` are the text bytes that a cache of this prefix and those
    below it saves; ``ends`` is the SHA-256 of the comma-joined ids of the
    conversations that end here.

    A NULL role or text counts as empty, a NULL turn comes first, and turns with
    equal numbers are ordered by their digest.  A repeated row is a further
    turn.  Rows without ``conv_id`` are left out; without rows there is no node.
    The digests of one conversation's turns (50 bytes each) must fit into a task.
    Conversations with equal turns may be any number: they are sorted by id too,
    so their rows spread over tasks, and only their ids pass one task, as a stream.
    """
    order = ["key", "conv_id"]
    rows = conversation_keys(turns, conversations).repartitionByRange(*order)
    rows = staged(rows.withColumns({"part": F.spark_partition_id(), "side": F.lit(0)}), "conversation_keys")
    # The last row before each part and the first one after it; one row for each part.
    borders, by_part = rows.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high")), Window.orderBy("part")
    neighbours = [(-1, F.lag("high")), (1, F.lead("low"))]
    for side, neighbour in neighbours:
        other = borders.select("part", F.lit(side).alias("side"), neighbour.over(by_part).alias("key")).where("key IS NOT NULL")
        rows = rows.unionByName(other, allowMissingColumns=True)
    rows = rows.repartitionByRange("part").sortWithinPartitions("part", "side", *order)
    nodes = staged(rows.mapInArrow(_chunks, _PARTIAL), "chunk_nodes")

    shared = nodes.where("code IS NOT NULL")
    merged = shared.repartition("node").sortWithinPartitions("node", "chunk").drop("chunk", "code", "up_code")
    merged = staged(merged.mapInArrow(_merge, _MERGED), "shared_nodes")
    parents = merged.select(F.col("node").alias("up"), F.col("conv_id").alias("parent"))
    # Every chunk gets its own border nodes back, so a common parent is no hot key.
    per_chunk = shared.select("chunk", F.col("code").alias("up_code"), F.col("node").alias("up")).join(parents, "up").drop("up")
    closed = nodes.where("code IS NULL")
    below = closed.where("up_code IS NOT NULL").join(per_chunk, ["chunk", "up_code"])
    names = [*(c.split()[0] for c in NODE_COLUMNS.split(", ")), "ends"]
    found = merged.join(parents, "up", "left").unionByName(below, allowMissingColumns=True)
    found = found.withColumn("parent_conv_id", F.col("parent")).select(*names)
    return found.unionByName(closed.where("up_code IS NULL").select(*names))
