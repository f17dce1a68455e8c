"""Incremental maintenance: merge batches into silver, refresh only the fact months a batch touches.

Both tables are Parquet partitioned by trip month (``_trip_month`` = yyyy-MM
of the trip date, ``none`` for a NULL date).  A trip key fixes its pickup
time and so its month, so every version of a trip lives in one partition.
A merge reads only the partitions the incoming rows touch (partition
pruning) and appends new trips to them.  Months in which a stored trip is
taken over are staged in the shared folder (a table must not be overwritten
while it is read) and replaced with dynamic partition overwrite.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators.dimensions import null_safe_join, row_key
from meterwise.operators.trips import (
    SILVER_COLUMNS,
    TRIP_COLUMNS,
    TRIP_KEY,
    delivery_order,
    derive_trip_attributes,
    keep_earliest,
)
from meterwise.session import staged
from meterwise.sources.versions import MONTH as MONTH_PART
from meterwise.sources.versions import NO_MONTH


def trip_month(date_col: str = "TRIP_DATE") -> F.Column:
    return F.coalesce(F.date_format(F.col(date_col), "yyyy-MM"), F.lit(NO_MONTH))


def _read_partitions(spark: SparkSession, path: str, months: list[str]) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    return df.filter(F.col(MONTH_PART).isin(months))


def _write_months(rows: DataFrame, path: str, mode: str) -> None:
    """Add ``rows`` to their months (append), or put them in place of what those held (overwrite)."""
    (
        rows.hint("rebalance", MONTH_PART)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH_PART)
        .parquet(path)
    )


def _replace_partitions(spark: SparkSession, rows: DataFrame, path: str, staging: str) -> None:
    stage = f"{staging.rstrip('/')}/{uuid.uuid4().hex}"
    rows.write.parquet(stage)
    _write_months(spark.read.parquet(stage), path, "overwrite")


def touched_months(rows: DataFrame) -> list[str]:
    """Months present in ``rows``; at most one per calendar month, so they are collected."""
    return [r[0] for r in rows.select(trip_month().alias("_m")).distinct().collect()]


def same_trips(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """The ``rows`` whose trip key ``others`` hold (left_semi) or do not hold (left_anti)."""
    return null_safe_join(rows, others, TRIP_KEY, how=how)


def one_per_trip(incoming: DataFrame) -> DataFrame:
    """The earliest delivery of each incoming trip, staged; derived values are added to the winners only."""
    won = keep_earliest(incoming.select(TRIP_COLUMNS), TRIP_KEY, delivery_order(TRIP_COLUMNS))
    return staged(derive_trip_attributes(won).select(SILVER_COLUMNS), "incoming")


def settle(own: DataFrame, existing: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What merging ``own`` into ``existing`` does: trips that are new, stored trips that ``own`` has too, and those it takes over."""
    # Stored trips are many and wide, so only their key hashes are shuffled to find the few that ``own`` has too.
    stored, key = existing.select(row_key(TRIP_KEY).alias("_met")), row_key(TRIP_KEY).alias("_met")
    met = staged(own.select(key).join(stored, "_met", "left_semi"), "met")
    known = staged(existing.join(met, row_key(TRIP_KEY) == F.col("_met"), "left_semi"), "known")
    contest = same_trips(own, known, "left_semi").withColumn("_new", F.lit(1)).unionByName(known.withColumn("_new", F.lit(0)))
    order = [*delivery_order(TRIP_COLUMNS), F.col("_new")]
    taken = staged(keep_earliest(contest, TRIP_KEY, order).filter("_new = 1").drop("_new"), "taken_over")
    return same_trips(own, known, "left_anti"), known, taken


def merge_into_silver(spark: SparkSession, silver_path: str, incoming: DataFrame, staging: str) -> list[str]:
    """Upsert silver-shaped rows by trip key; the earliest delivery wins (ties as in dedup).

    New trips are appended to their months; only months in which an incoming row
    takes a stored trip over are rewritten.  Returns the months of the incoming
    rows.  Merging the same rows again changes nothing, also after a merge that
    stopped half-way.
    """
    own = one_per_trip(incoming)
    months = touched_months(own)
    if not months:
        return []
    new, existing = own, _read_partitions(spark, silver_path, months)
    if existing is not None:
        existing = existing.select(SILVER_COLUMNS)
        new, _, taken = settle(own, existing)
        rewritten = touched_months(taken)
        if rewritten:
            kept = same_trips(existing.filter(trip_month().isin(rewritten)), taken, "left_anti")
            _replace_partitions(spark, kept.unionByName(taken).withColumn(MONTH_PART, trip_month()), silver_path, staging)
    _write_months(new.withColumn(MONTH_PART, trip_month()), silver_path, "append")
    return months


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(MONTH_PART)


def refresh_fact_months(
    fact_path: str,
    fact_rows: DataFrame,
    months: list[str],
) -> None:
    """Replace the fact partitions of ``months`` with ``fact_rows`` restricted to them.

    ``fact_rows`` must not be read from the fact itself.  A month whose rows all left the fact is replaced by an empty partition.
    """
    if not months:
        return
    part = fact_rows.withColumn(MONTH_PART, trip_month()).filter(F.col(MONTH_PART).isin(months))
    present = {r[0] for r in part.select(MONTH_PART).distinct().collect()}
    _write_months(part, fact_path, "overwrite")
    for month in set(months) - present:
        part.limit(0).drop(MONTH_PART).write.mode("overwrite").parquet(f"{fact_path}/{MONTH_PART}={month}")
