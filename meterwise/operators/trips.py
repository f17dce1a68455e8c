"""Trip-row operators: conform drifting headers, type delivered text, keep one row per trip.

Each operator takes and returns a DataFrame and adds no shuffle except
``keep_earliest``, which shuffles once on the trip key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions import columns as C

TRIP_KEY = [
    "VENDOR_ID",
    "PICKUP_DATETIME",
    "DROPOFF_DATETIME",
    "PICKUP_LOCATION_ID",
    "DROPOFF_LOCATION_ID",
]

LINEAGE = ["_batch_id", "_loaded_at", "_source_file"]

# Canonical trip columns after conforming, in output order.
TRIP_COLUMNS = [
    "VENDOR_ID",
    "PICKUP_DATETIME",
    "DROPOFF_DATETIME",
    "PASSENGER_COUNT",
    "TRIP_DISTANCE",
    "PICKUP_LOCATION_ID",
    "DROPOFF_LOCATION_ID",
    "RATE_CODE_ID",
    "PAYMENT_TYPE",
    "FARE_AMOUNT",
    "EXTRA",
    "TIP_AMOUNT",
    "TOLLS_AMOUNT",
    "TOTAL_AMOUNT",
    *LINEAGE,
]

# Current header name -> legacy header names carrying the same values, preferred first.
HEADER_ALIASES = {
    "PICKUP_LOCATION_ID": ["PICKUP_LOCATION_ID", "PU_LOCATION_ID"],
    "DROPOFF_LOCATION_ID": ["DROPOFF_LOCATION_ID", "DO_LOCATION_ID"],
    "EXTRA": ["SURCHARGE", "EXTRA"],
}

# Every header a delivered trip file may carry, in the delivered order.
RAW_TRIP_COLUMNS = [
    "VENDOR_ID",
    "PICKUP_DATETIME",
    "DROPOFF_DATETIME",
    "PASSENGER_COUNT",
    "TRIP_DISTANCE",
    "PICKUP_LOCATION_ID",
    "DROPOFF_LOCATION_ID",
    "PU_LOCATION_ID",
    "DO_LOCATION_ID",
    "RATE_CODE_ID",
    "PAYMENT_TYPE",
    "FARE_AMOUNT",
    "EXTRA",
    "SURCHARGE",
    "MTA_TAX",
    "TIP_AMOUNT",
    "TOLLS_AMOUNT",
    "TOTAL_AMOUNT",
    "CONGESTION_SURCHARGE",
]

INT_COLUMNS = ["VENDOR_ID", "PICKUP_LOCATION_ID", "DROPOFF_LOCATION_ID", "RATE_CODE_ID", "PAYMENT_TYPE"]
DOUBLE_COLUMNS = ["TRIP_DISTANCE", "FARE_AMOUNT", "EXTRA", "TIP_AMOUNT", "TOLLS_AMOUNT", "TOTAL_AMOUNT"]


def unique_columns(df: DataFrame) -> DataFrame:
    """Keep the first of each repeated column name (by position), case-insensitively."""
    seen: set[str] = set()
    keep: list[int] = []
    for i, name in enumerate(df.columns):
        if name.upper() not in seen:
            seen.add(name.upper())
            keep.append(i)
    if len(keep) == len(df.columns):
        return df
    positional = [f"_c{i}" for i in range(len(df.columns))]
    renamed = df.toDF(*positional)
    return renamed.select([F.col(f"_c{i}").alias(df.columns[i]) for i in keep])


def _present(df: DataFrame) -> dict[str, str]:
    return {name.upper(): name for name in df.columns}


def conform_trip_columns(raw: DataFrame) -> DataFrame:
    """Map drifting headers onto the canonical trip columns without losing values.

    Location ids take the current header's value and fall back to the legacy
    one; the surcharge takes ``SURCHARGE`` and falls back to ``EXTRA``.  Taxes
    and legacy names are dropped, absent columns become NULL, row count is kept.
    """
    df = unique_columns(raw)
    present = _present(df)

    def pick(name: str) -> Column:
        sources = [present[s.upper()] for s in HEADER_ALIASES.get(name, [name]) if s.upper() in present]
        if not sources:
            return F.lit(None)
        if len(sources) == 1:
            return F.col(sources[0])
        return F.coalesce(*[F.col(s) for s in sources])

    return df.select([pick(name).alias(name) for name in TRIP_COLUMNS])


def enforce_trip_types(conformed: DataFrame) -> DataFrame:
    """Type conformed rows; unreadable text becomes NULL and no row is dropped."""
    typed = {
        "PICKUP_DATETIME": C.parse_trip_timestamp("PICKUP_DATETIME"),
        "DROPOFF_DATETIME": C.parse_trip_timestamp("DROPOFF_DATETIME"),
        "PASSENGER_COUNT": C.parse_passenger_count("PASSENGER_COUNT"),
        "_batch_id": F.col("_batch_id").cast("string"),
        "_loaded_at": F.col("_loaded_at").cast("timestamp"),
        "_source_file": F.col("_source_file").cast("string"),
    }
    typed.update({name: C.to_int(name) for name in INT_COLUMNS})
    typed.update({name: C.to_double(name) for name in DOUBLE_COLUMNS})
    return conformed.select([typed[name].alias(name) for name in TRIP_COLUMNS])


def delivery_order(columns: Sequence[str], first: str = "_loaded_at") -> list[Column]:
    """Total order that decides which delivery of a trip wins.

    Earliest ``first`` wins; ties go to the row that sorts first on the other
    columns in order, ascending, NULLs first and NaN last (Spark's ascending
    order), so the choice never depends on partitioning.
    """
    return [F.col(first).asc()] + [F.col(c).asc_nulls_first() for c in columns if c != first]


def keep_earliest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order``.  NULL key parts group together.

    Planned as a top-1 window; Spark inserts a partial group limit before the
    shuffle, so a hot key sends at most one row per map partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def dedup_trips(typed: DataFrame) -> DataFrame:
    """Keep the earliest loaded delivery of each trip key across all batches."""
    return keep_earliest(typed, TRIP_KEY, delivery_order(typed.columns))


SILVER_COLUMNS = [
    *TRIP_COLUMNS,
    "TRIP_DATE",
    "PICKUP_HOUR",
    "TRIP_DURATION_MIN",
    "TIME_BLOCK",
    "FARE_CATEGORY",
]


def derive_trip_attributes(trips: DataFrame) -> DataFrame:
    """Add trip date, pickup hour, duration, time block and fare category."""
    return trips.withColumns(
        {
            "TRIP_DATE": C.utc_date("PICKUP_DATETIME"),
            "PICKUP_HOUR": C.utc_hour("PICKUP_DATETIME"),
            "TRIP_DURATION_MIN": C.duration_minutes("PICKUP_DATETIME", "DROPOFF_DATETIME"),
        }
    ).withColumns(
        {
            "TIME_BLOCK": C.time_block("PICKUP_HOUR"),
            "FARE_CATEGORY": C.fare_category("FARE_AMOUNT"),
        }
    )
