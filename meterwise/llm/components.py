"""Connected components of links: in one task's arrays, and over a distributed table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.session import fresh_dir


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of ``a[i]`` and ``b[i]``; a group's label is its smallest member."""
    labels = labels.copy()
    while True:
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            return labels
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        least = np.minimum(left, right)
        np.minimum.at(labels, left, least)
        np.minimum.at(labels, right, least)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node`` and ``component``, for ``links`` (a, b).

    Two steps alternate until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the least of them.  That turns each
    component into a star around its smallest node in a number of turns that
    grows with the logarithm of its size.  Every turn is a written table.
    Nodes without links are not in the result.  Links are joined by shuffles only,
    so none of them pass through the driver.
    """
    spark = links.sparkSession
    folder = fresh_dir(spark, "components")
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    state, turn = None, 0
    while True:
        path = f"{folder}/turn={turn}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        larger = both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where("u <> v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least.hint("merge"), "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = smaller.where("u <> v").distinct()
        turn += 1
