"""Exact nearest vectors by inner product, from sorted lists read without random access.

Each component of the vectors is a list sorted by value, read from the end that
the query's sign favours.  What has been read so far bounds every vector's
score from below and above; reading stops once the vectors that may still
reach a query's best few are rare, and those get their exact score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.meetings import grouped_tables
from meterwise.llm.vectors import matrix, usable

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096
QUERIES_AT_ONCE = 128
STRIDES = 8
FEW = 64


def best_of_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best other vectors of each query: positions of query and vector, and score.

    Equal scores go to the smaller id.  Components must be whole numbers.
    """
    ranked = np.sort(vectors, axis=0)
    count = len(vectors)
    positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
    own = query_ids[:, None] == ids[None, :]
    floor = np.full(len(queries), -np.inf)
    for stride in range(STRIDES // 2, STRIDES + 1):
        depth = max(1, count * stride // STRIDES)
        top, bottom = ranked[count - depth], ranked[depth - 1]
        upper = positive @ np.maximum(vectors, top).T + negative @ np.minimum(vectors, bottom).T
        upper[own] = -np.inf
        if count > k:
            read_down, read_up = vectors >= top, vectors <= bottom
            lower = positive @ np.where(read_down, vectors, ranked[0]).T + negative @ np.where(read_up, vectors, ranked[-1]).T
            lower[own] = -np.inf
            floor = np.maximum(floor, np.partition(lower, count - k, axis=1)[:, count - k])
        open_ = (upper >= floor[:, None]) & ~own
        if open_.sum() <= FEW * k * len(queries):
            break
    query, vector = np.nonzero(open_)
    score = np.concatenate(
        [np.einsum("ij,ij->i", queries[query[i : i + 100_000]], vectors[vector[i : i + 100_000]]) for i in range(0, len(query), 100_000)]
        or [np.zeros(0)]
    )
    order = np.lexsort((ids[vector], -score, query))
    query, vector, score = query[order], vector[order], score[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[best], vector[best], score[best]


def _search(k: int):
    """Best vectors of every query within each block of vectors."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, borders in grouped_tables(batches, "width"):
            for a, b in zip(borders, borders[1:], strict=False):
                rows = table.slice(a, b - a)
                asks = rows["asks"].to_numpy()
                ids, values = rows["vec_id"].to_numpy(), matrix(rows["vector"])
                asking, vectors, own = np.flatnonzero(asks), values[~asks], ids[~asks]
                if not len(vectors):
                    continue
                for i in range(0, len(asking), QUERIES_AT_ONCE):
                    at = asking[i : i + QUERIES_AT_ONCE]
                    query, vector, score = best_of_block(values[at], ids[at], vectors, own, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[at][query]), pa.array(own[vector]), pa.array(score.astype(np.int64))],
                        ["query_id", "vec_id", "score"],
                    )

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of each query with the other vectors, over floor(scale * component).

    Both tables have ``vec_id`` and ``embedding``; a vector with the query's own
    id is not compared with it.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; equal scores rank by ``vec_id``, and a query with
    fewer partners has fewer rows.  Vectors that are NULL, empty or hold NULL or
    non-finite numbers take no part; vectors of different lengths do not meet.
    A ``vec_id`` that queries repeat is searched once, by its smallest vector.
    Every block of queries meets every block of vectors in a task of its own.
    """

    def whole(table: DataFrame, asks: bool) -> DataFrame:
        steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
        return table.where(usable("embedding")).select(
            F.col("vec_id").cast("long").alias("vec_id"), steps.alias("vector"), F.size("embedding").alias("width"), F.lit(asks).alias("asks")
        )

    def spread(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        placed = table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    queries = queries.where(usable("embedding")).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = -(-vectors.count() // BLOCK_VECTORS) or 1
    query_blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    rows = spread(whole(vectors, False), "left", blocks, "right", query_blocks).unionByName(
        spread(whole(queries, True), "right", query_blocks, "left", blocks)
    )
    keys = ["width", "left", "right"]
    found = rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
