"""Near-duplicate embeddings by hashing to E8 lattice points.

A vector is projected at random to eight dimensions and put into the cell of
the nearest point of the E8 lattice, the densest packing there; it also visits
neighbouring cells.  Several tables with their own projections make it very
likely that similar vectors meet in some cell, where their cosine is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.components import connected_components, merge_labels
from meterwise.llm.meetings import grouped_tables, meetings
from meterwise.llm.text import mix
from meterwise.llm.vectors import matrix, usable
from meterwise.session import fresh_dir

MIN_COSINE = 0.9
TABLES = 6
CELL_SCALE = 0.5
ROWS_PER_MEETING = 4096
ROWS_AT_ONCE = 512


def _even_point(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number point whose coordinates have an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    error = (x - near)[odd]
    worst = np.abs(error).argmax(axis=1)
    near[odd, worst] += np.where(error[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 lattice point, and the nearest one of the other half of the lattice."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    closer = (((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None]
    return np.where(closer, whole, half), np.where(closer, half, whole)


@lru_cache(64)
def _projection(width: int, table: int) -> np.ndarray:
    return np.random.default_rng([width, table]).normal(size=(width, 8)) * CELL_SCALE


def cells(unit: np.ndarray, table: int) -> np.ndarray:
    """Codes of each vector's own cell in a table (first column) and of the two neighbours it visits."""
    x = unit @ _projection(unit.shape[1], table)
    own, other = lattice_points(x)
    beyond, _ = lattice_points(x + (x - own) / 2)
    *factors, offset = np.random.default_rng([unit.shape[1], table, 8]).integers(1, 1 << 62, 9, np.int64) | 1
    codes = [mix(((2 * p).astype(np.int64) @ np.array(factors) + offset).view(np.uint64)) for p in (own, other, beyond)]
    return np.stack(codes, axis=1).view(np.int64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _visit_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per vector, table and cell visited; ``home`` marks the vector's own cell."""
    for batch in batches:
        widths = np.array([len(v) for v in batch.column("embedding")], np.int64)
        for width in np.unique(widths):
            part = batch.take(pa.array(np.flatnonzero(widths == width)))
            unit = _unit(matrix(part.column("embedding")))
            for table in range(TABLES):
                codes = cells(unit, table)
                for visit in range(codes.shape[1]):
                    new = np.ones(len(codes), bool)
                    for before in range(visit):
                        new &= codes[:, visit] != codes[:, before]
                    rows = part.filter(pa.array(new))
                    for name, values in (("cell", codes[new, visit]), ("table", np.full(rows.num_rows, table, np.int32)),
                                         ("home", np.full(rows.num_rows, visit == 0))):
                        rows = rows.append_column(name, pa.array(values))
                    yield rows


def _first_meeting(codes_a: list[np.ndarray], codes_b: list[np.ndarray]) -> np.ndarray:
    """For pairs in the last of the given tables: whether no earlier table and no smaller cell joins them."""

    def visits(own: np.ndarray, other: np.ndarray) -> np.ndarray:
        return (own[:, :1] == other[:, 1:]).any(axis=1)

    first = np.ones(len(codes_a[0]), bool)
    for a, b in zip(codes_a[:-1], codes_b[:-1], strict=True):
        first &= ~((a[:, 0] == b[:, 0]) | visits(a, b) | visits(b, a))
    return first


def _link_cells(cosine: float):
    """Links within each meeting, each counted in one meeting only.

    Returns per vector the copies of other vectors it links to, and the first
    member of its group there.
    """

    def pairs(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        unit, home, block = _unit(matrix(rows["embedding"])), rows["home"].to_numpy(), rows["block"].to_numpy()
        whole = rows["left"][0].as_py() == rows["right"][0].as_py()
        table, cell = rows["table"][0].as_py(), rows["cell"][0].as_py()
        for start in range(0, len(unit), ROWS_AT_ONCE):
            a, b = np.nonzero(unit[start : start + ROWS_AT_ONCE] @ unit[start:].T >= cosine)
            a, b = a + start, b + start
            met = (a < b) & (home[a] | home[b])
            if not whole:
                met &= block[a] != block[b]
            a, b = a[met], b[met]
            if not len(a):
                continue
            members, place = np.unique(np.concatenate([a, b]), return_inverse=True)
            codes = [cells(unit[members], t) for t in range(table + 1)]
            codes_a, codes_b = ([c[p] for c in codes] for p in (place[: len(a)], place[len(a) :]))
            counted = _first_meeting(codes_a, codes_b)
            # A pair from two cells that visit each other meets in both; the smaller cell counts it.
            own_a, own_b = codes_a[-1], codes_b[-1]
            mutual = (own_a[:, :1] == own_b[:, 1:]).any(axis=1) & (own_b[:, :1] == own_a[:, 1:]).any(axis=1)
            counted &= ~mutual | (np.minimum(own_a[:, 0], own_b[:, 0]) == cell) | (own_a[:, 0] == own_b[:, 0])
            yield a[counted], b[counted]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, borders in grouped_tables(batches, "cell"):
            for start, end in zip(borders, borders[1:], strict=False):
                rows = table.slice(start, end - start)
                copies, ids = rows["copies"].to_numpy(), rows["first"].to_numpy()
                links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
                for a, b in pairs(rows):
                    links += np.bincount(a, copies[b], len(ids)).astype(np.int64) + np.bincount(b, copies[a], len(ids)).astype(np.int64)
                    labels = merge_labels(labels, a, b)
                linked = links > 0
                if linked.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[labels[linked]])], ["a", "links", "b"]
                    )

    return link


def near_duplicate_vectors(vectors: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``): how many others are similar, and its group.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest ``vec_id``
    that chains of links reach) and ``kept`` (whether that is the row itself).
    Equal vectors are compared once and count as copies.  Vectors that are
    NULL, zero or hold NULL or non-finite numbers link with nothing, and
    vectors of different lengths do not either.  At the threshold itself a
    pair is found with a probability of about 0.99, above it more surely.
    """
    spark = vectors.sparkSession
    nonzero = usable("embedding") & F.exists("embedding", lambda x: x != 0)
    good = vectors.where(nonzero).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    distinct = good.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    element = vectors.schema["embedding"].dataType.simpleString()
    columns = f"embedding {element}, first long, copies long, cell long, table int, home boolean"
    rows = distinct.mapInArrow(_visit_cells, columns)
    path = fresh_dir(spark, "vector-links")
    meetings(rows, "cell", "first", ROWS_PER_MEETING).mapInArrow(_link_cells(cosine), "a long, links long, b long").write.parquet(path)
    met = spark.read.parquet(path)
    links = met.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    groups = connected_components(met.select("a", "b")).withColumnRenamed("node", "first")
    linked = good.join(distinct, "embedding").join(links, "first", "left").join(groups, "first", "left")
    found = linked.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    alone = vectors.where(~F.coalesce(nonzero, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id")
    )
    return found.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
