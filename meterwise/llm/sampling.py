"""Bounded samples of labelled documents, and the split into training and held-out rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_CLASS = 5000


def in_fold(key: str, folds: int) -> Column:
    """True for the held-out rows: those whose key text has a CRC-32 divisible by ``folds``."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds == 0


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, folds: int = 5, rows_per_class: int = ROWS_PER_CLASS
) -> tuple[DataFrame, float]:
    """Documents with a 0/1 ``target``, at most ``rows_per_class`` of each, and the share of ones among all labels.

    Rows are chosen by the hash of ``doc_id``; held-out rows and NULL labels
    never are.  A document labelled more than once takes its highest label.
    The documents must not have a column ``target`` of their own.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & ~in_fold("doc_id", folds))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("target"))
    )
    share = known.agg(F.avg("target")).first()[0]
    chosen = reduce(
        DataFrame.unionByName,
        [known.where(F.col("target") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for c in (0, 1)],
    )
    return documents.join(F.broadcast(chosen), "doc_id"), 0.5 if share is None else share
