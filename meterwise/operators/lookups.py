"""Cleaning of the five delivered lookup tables.

Lookups are small and do not grow with the trip data.  Each cleaner trims
padding spaces (tabs and case stay), casts the key, drops NULL keys and keeps
one row per key.  When a key has rows that still differ after trimming, the
row that sorts first on its columns is kept, so the choice is deterministic
and all columns come from the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions.columns import col_of
from meterwise.operators.trips import keep_earliest

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    order = [F.col(c).asc_nulls_first() for c in df.columns if c not in keys]
    return keep_earliest(df.filter(F.col(keys[0]).isNotNull()), keys, order)


def _trimmed(name: str):
    return F.trim(col_of(name).cast("string"))


def parse_iso_date(text) -> "F.Column":
    """yyyy-MM-dd text as a date; other layouts and impossible dates give NULL."""
    t = col_of(text).cast("string")
    return F.when(t.rlike(DATE_TEXT), t.try_cast("date"))


def silver_vendors(vendors: DataFrame) -> DataFrame:
    df = vendors.select(
        F.col("VENDOR_ID").try_cast("int").alias("VENDOR_ID"),
        _trimmed("VENDOR_NAME").alias("VENDOR_NAME"),
        _trimmed("VENDOR_CODE").alias("VENDOR_CODE"),
    )
    return _one_per_key(df, ["VENDOR_ID"])


def silver_zones(zones: DataFrame) -> DataFrame:
    df = zones.select(
        F.col("LOCATION_ID").try_cast("int").alias("LOCATION_ID"),
        _trimmed("ZONE_NAME").alias("ZONE"),
        _trimmed("BOROUGH").alias("BOROUGH"),
    )
    return _one_per_key(df, ["LOCATION_ID"])


def silver_rate_codes(rates: DataFrame) -> DataFrame:
    df = rates.select(
        F.col("RATE_CODE_ID").try_cast("int").alias("RATE_CODE_ID"),
        _trimmed("RATE_CODE_NAME").alias("RATE_CODE_NAME"),
    )
    return _one_per_key(df, ["RATE_CODE_ID"])


def silver_payment_types(payments: DataFrame) -> DataFrame:
    df = payments.select(
        F.col("PAYMENT_TYPE_ID").try_cast("int").alias("PAYMENT_TYPE_ID"),
        _trimmed("PAYMENT_TYPE_NAME").alias("PAYMENT_TYPE_NAME"),
    )
    return _one_per_key(df, ["PAYMENT_TYPE_ID"])


def silver_vendor_changes(changes: DataFrame) -> DataFrame:
    df = changes.select(
        F.col("VENDOR_ID").try_cast("int").alias("VENDOR_ID"),
        _trimmed("OLD_NAME").alias("OLD_NAME"),
        _trimmed("NEW_NAME").alias("NEW_NAME"),
        parse_iso_date("CHANGE_DATE").alias("CHANGE_DATE"),
        _trimmed("CHANGE_REASON").alias("CHANGE_REASON"),
    )
    return _one_per_key(df, ["VENDOR_ID", "CHANGE_DATE"])
