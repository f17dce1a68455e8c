"""Silver layer: cleaned trips and cleaned lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterwise.operators import lookups as L
from meterwise.operators import trips as T
from meterwise.plans.lazy import LazyTables
from meterwise.sources.tables import RawTables


def typed_trips(raw: DataFrame) -> DataFrame:
    """Conformed and typed raw rows, repeats kept."""
    return T.enforce_trip_types(T.conform_trip_columns(raw))


def silver_trips(raw: DataFrame) -> DataFrame:
    """Conform, type, keep the earliest delivery per trip key, then derive attributes.

    No bad value is rejected here; rules act later in the quality layer.
    """
    return T.derive_trip_attributes(T.dedup_trips(typed_trips(raw))).select(T.SILVER_COLUMNS)


def delivered_trips(raw: DataFrame) -> DataFrame:
    """Conformed, typed and derived rows, repeats kept: what silver chooses from."""
    return T.derive_trip_attributes(typed_trips(raw)).select(T.SILVER_COLUMNS)


class SilverTables(LazyTables):
    """Cleaned trips and lookups, each built on first use."""

    names = ("trips", "vendors", "vendor_changes", "zones", "rate_codes", "payment_types")

    @classmethod
    def build(cls, raw: RawTables) -> "SilverTables":
        return cls(
            trips=lambda: silver_trips(raw.trips),
            vendors=lambda: L.silver_vendors(raw.vendors),
            vendor_changes=lambda: L.silver_vendor_changes(raw.vendor_changes),
            zones=lambda: L.silver_zones(raw.zones),
            rate_codes=lambda: L.silver_rate_codes(raw.rate_codes),
            payment_types=lambda: L.silver_payment_types(raw.payment_types),
        )

    def with_trips(self, trips: DataFrame) -> "SilverTables":
        return self.replaced(trips=trips)

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "silver_trips": self.trips,
            "silver_vendors": self.vendors,
            "silver_zones": self.zones,
            "silver_rate_codes": self.rate_codes,
            "silver_payment_types": self.payment_types,
            "silver_vendor_changes": self.vendor_changes,
        }
