"""Bring rows that share a key together, without one task getting a whole large group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_ROWS = 50_000


def meetings(rows: DataFrame, key: str, member: str, limit: int) -> DataFrame:
    """Rows in groups by ``key`` where every two rows with the same key meet; lone rows are dropped.

    Groups over ``limit`` rows are cut into blocks by the hash of ``member``,
    and each two blocks meet in a group of their own.  Adds ``block`` (the
    row's own), ``left`` and ``right`` (the blocks that meet); rows are
    partitioned and sorted by (key, left, right).  The group sizes are never broadcast:
    Spark cannot tell how many keys ``rows`` have and may take millions for few.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("_rows")).where("_rows > 1")
    blocks = F.ceil(F.col("_rows") * 2 / limit)
    placed = (
        rows.join(sizes.hint("merge"), key)
        .withColumn("_blocks", F.when(F.col("_rows") <= limit, 1).otherwise(blocks).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("left", F.least("block", "_other"))
        .withColumn("right", F.greatest("block", "_other"))
        .drop("_rows", "_blocks", "_other")
    )
    return placed.repartition(key, "left", "right").sortWithinPartitions(key, "left", "right")


def grouped_tables(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole groups of ``meetings``, some tens of thousands of rows at a time, with the borders between them."""

    def borders(table: pa.Table) -> np.ndarray:
        changed = np.zeros(max(table.num_rows - 1, 0), bool)
        for name in (key, "left", "right"):
            values = table[name].to_numpy()
            changed |= values[1:] != values[:-1]
        return np.concatenate([[0], np.flatnonzero(changed) + 1, [table.num_rows]])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < TABLE_ROWS:
            continue
        table = pa.Table.from_batches(held)
        at = borders(table)
        if len(at) > 2:
            yield table.slice(0, at[-2]), at[:-1]
            held = table.slice(at[-2]).to_batches()
    table = pa.Table.from_batches(held) if held else None
    if table is not None and table.num_rows:
        yield table, borders(table)
