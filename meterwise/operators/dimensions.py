"""Dimension building blocks: dense keys, type-2 versions, point-in-time lookups.

Dense keys use a global window, which runs in one task, so they are only
applied to tables whose size is bounded independently of the trip volume
(lookups, the six time blocks, the calendar days that occur).  Trip-sized
tables get hash keys instead (see ``dated_key``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.session import staged

OPEN_START = dt.date(1900, 1, 1)
OPEN_END = dt.date(9999, 12, 31)


def dense_key(dim: DataFrame, order: Sequence[str | Column], name: str) -> DataFrame:
    """Add ``name`` = 1..n in ``order``; only for tables of bounded size."""
    w = Window.orderBy(*order)
    return dim.withColumn(name, F.row_number().over(w))


def row_key(columns: Sequence[str], *more: Column) -> Column:
    """Stable 64-bit hash of a row's natural key, NULL-aware.

    ``xxhash64`` skips NULL inputs, so each part's NULL flag is hashed too;
    the same natural key gives the same value on every run.
    """
    parts: list[Column] = []
    for c in columns:
        parts.append(F.col(c))
        parts.append(F.col(c).isNull())
    return F.xxhash64(*parts, *more)


#: Bits of a dated key that are hash; the month takes the 17 bits above them.
HASH_BITS = 46


def dated_key(columns: Sequence[str], date: str, attempt: Column | None = None, bits: int = HASH_BITS) -> Column:
    """Stable 64-bit key of a row: its month, then ``bits`` of a hash of its natural key.

    Only rows of one month can share a value, so a month's keys can be kept
    unique without reading the others: ``settled_keys`` gives each colliding
    row another ``attempt``.
    """
    month = F.coalesce(F.year(date) * 12 + F.month(date), F.lit(0)).cast("long")
    hashed = row_key(columns, F.lit(0) if attempt is None else attempt.cast("int"))
    return F.shiftleft(month, HASH_BITS).bitwiseOR(hashed.bitwiseAND(F.lit((1 << bits) - 1)))


def settled_keys(rows: DataFrame, columns: Sequence[str], date: str, bits: int = HASH_BITS) -> DataFrame:
    """Natural keys whose ``dated_key`` another row has too, with the ``attempt`` that makes each key unique.

    Of rows that share a value, the one that has moved least and sorts first
    keeps it and the others try the next hash, so equal tables give equal keys
    and only colliding rows move.  ``rows`` must be unique by ``columns``.
    """
    names = list(columns)
    keys, moved = rows.select(*names, date), None
    while True:
        tried = keys.withColumn("attempt", F.lit(0))
        if moved is not None:
            tried = null_safe_join(keys, moved, names, ["attempt"]).na.fill(0, ["attempt"])
        tried = tried.withColumn("_key", dated_key(names, date, F.col("attempt"), bits))
        shared = tried.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_key")
        place = Window.partitionBy("_key").orderBy("attempt", *[F.col(c).asc_nulls_first() for c in names])
        again = tried.join(shared, "_key", "left_semi").withColumn("_place", F.row_number().over(place)).filter("_place > 1")
        again = staged(again.select(*names, (F.col("attempt") + 1).alias("attempt")), "moved_keys")
        if again.isEmpty():
            return again if moved is None else moved
        rest = [] if moved is None else [null_safe_join(moved, again, names, how="left_anti")]
        moved = again
        for other in rest:
            moved = staged(moved.unionByName(other), "moved_keys")


def null_safe_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], take: Sequence[str] = (), how: str = "left"
) -> DataFrame:
    """Join on ``keys``, NULLs equal, and take the named columns of ``others``."""
    side = others.select(*[F.col(k).alias(f"_other_{k}") for k in keys], *take)
    joined = rows.join(side, [F.col(k).eqNullSafe(F.col(f"_other_{k}")) for k in keys], how)
    return joined.select(*rows.columns, *take)


def scd2_versions(
    members: DataFrame,
    changes: DataFrame,
    key: str = "VENDOR_ID",
    name: str = "VENDOR_NAME",
) -> DataFrame:
    """Type-2 history of a member name from the member list and its rename log.

    A member without usable changes gets one open-ended version.  A member
    with changes c1 < ... < cn gets the old name of c1 up to the day before
    c1, then the new name of each ci up to the day before c(i+1), the last one
    open-ended and current.  Changes of unknown members or with no date are
    ignored.  Versions never overlap and tile 1900-01-01 .. 9999-12-31.
    """
    known = members.select(key).distinct()
    usable = changes.filter(F.col("CHANGE_DATE").isNotNull()).join(known, key, "left_semi")
    by_date = Window.partitionBy(key).orderBy("CHANGE_DATE")
    ordered = usable.withColumns(
        {"_first": F.row_number().over(by_date) == 1, "_next": F.lead("CHANGE_DATE").over(by_date)}
    )
    before_first = ordered.filter("_first").select(
        key,
        F.col("OLD_NAME").alias(name),
        F.lit(OPEN_START).alias("EFFECTIVE_DATE"),
        F.date_sub("CHANGE_DATE", 1).alias("END_DATE"),
    )
    after_each = ordered.select(
        key,
        F.col("NEW_NAME").alias(name),
        F.col("CHANGE_DATE").alias("EFFECTIVE_DATE"),
        F.coalesce(F.date_sub("_next", 1), F.lit(OPEN_END)).alias("END_DATE"),
    )
    unchanged = members.join(usable.select(key), key, "left_anti").select(
        key, name, F.lit(OPEN_START).alias("EFFECTIVE_DATE"), F.lit(OPEN_END).alias("END_DATE")
    )
    versions = before_first.unionByName(after_each).unionByName(unchanged)
    per_member = Window.partitionBy(key).orderBy("EFFECTIVE_DATE")
    return (
        versions.withColumns(
            {
                "IS_CURRENT": F.when(F.lead("EFFECTIVE_DATE").over(per_member).isNull(), 1).otherwise(0),
                "VERSION_NO": F.row_number().over(per_member),
            }
        )
        .withColumn("VENDOR_SK", F.row_number().over(Window.orderBy(key, "EFFECTIVE_DATE")))
        .select(key, name, "EFFECTIVE_DATE", "END_DATE", "IS_CURRENT", "VERSION_NO", "VENDOR_SK")
    )


def point_in_time_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    take: Sequence[str],
) -> DataFrame:
    """Left join each fact to the version of its member valid on ``at``.

    The equality on ``key`` keeps this a hash join (the date range is a
    residual filter); Spark broadcasts the versions while their size allows it.
    Facts with no matching version, or a NULL key or date, keep NULLs.
    """
    v = versions.select(
        F.col(key).alias("_v_key"),
        F.col("EFFECTIVE_DATE").alias("_v_from"),
        F.col("END_DATE").alias("_v_to"),
        *[F.col(c).alias(f"_v_{c}") for c in take],
    )
    cond = (F.col(key) == F.col("_v_key")) & (F.col(at) >= F.col("_v_from")) & (F.col(at) <= F.col("_v_to"))
    joined = facts.join(v, cond, "left")
    return joined.select(*facts.columns, *[F.col(f"_v_{c}").alias(c) for c in take])
