"""Gold layer: six dimensions, the trip fact and the daily zone summary.

The fact keeps one row per silver trip: every dimension lookup is a left
join against a small side that Spark broadcasts, so the fact is never
shuffled and no trip is lost or repeated.  ``DATE_KEY`` is the date
dimension's key function (yyyymmdd) applied directly; the date dimension
holds exactly the trip dates of the same input, so this equals a lookup
without a join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions import columns as C
from meterwise.operators import dimensions as D
from meterwise.operators.trips import TRIP_KEY
from meterwise.plans.lazy import LazyTables
from meterwise.plans.silver import SilverTables

T = TypeVar("T")

FACT_COLUMNS = [
    "TRIP_FACT_SK",
    "DATE_KEY",
    "VENDOR_SK",
    "PICKUP_ZONE_SK",
    "DROPOFF_ZONE_SK",
    "RATE_CODE_SK",
    "PAYMENT_TYPE_SK",
    "TIME_BLOCK_SK",
    "TRIP_DATE",
    "PASSENGER_COUNT",
    "TRIP_DISTANCE",
    "FARE_AMOUNT",
    "EXTRA",
    "TIP_AMOUNT",
    "TOLLS_AMOUNT",
    "TOTAL_AMOUNT",
]

GOLD_TABLES = [
    "dim_date",
    "dim_vendor",
    "dim_taxi_zone",
    "dim_rate_code",
    "dim_payment_type",
    "dim_time_block",
    "fact_trips",
    "fact_daily_zone_summary",
]


def dim_date(trips: DataFrame) -> DataFrame:
    """One row per trip date that occurs (a NULL date gives one all-NULL row)."""
    d = F.col("DATE_ACTUAL")
    return (
        trips.select(F.col("TRIP_DATE").alias("DATE_ACTUAL"))
        .distinct()
        .select(
            d,
            C.yyyymmdd(d).alias("DATE_KEY"),
            F.year(d).alias("YEAR"),
            F.month(d).alias("MONTH"),
            F.dayofmonth(d).alias("DAY"),
        )
    )


def add_calendar_attributes(dates: DataFrame) -> DataFrame:
    """Add the English weekday name and the ISO-8601 week number."""
    d = F.col("DATE_ACTUAL")
    return dates.withColumns(
        {
            "DAY_NAME": F.date_format(d, "EEEE"),
            "WEEK_OF_YEAR": F.weekofyear(d),
        }
    )


def dim_vendor(silver: SilverTables) -> DataFrame:
    return D.scd2_versions(silver.vendors.select("VENDOR_ID", "VENDOR_NAME"), silver.vendor_changes)


def dim_taxi_zone(zones: DataFrame) -> DataFrame:
    return D.dense_key(zones, ["LOCATION_ID"], "ZONE_SK").select("ZONE_SK", "LOCATION_ID", "BOROUGH", "ZONE")


def dim_rate_code(rates: DataFrame) -> DataFrame:
    return D.dense_key(rates, ["RATE_CODE_ID"], "RATE_CODE_SK").select(
        "RATE_CODE_SK", "RATE_CODE_ID", "RATE_CODE_NAME"
    )


def dim_payment_type(payments: DataFrame) -> DataFrame:
    return D.dense_key(payments, ["PAYMENT_TYPE_ID"], "PAYMENT_TYPE_SK").select(
        "PAYMENT_TYPE_SK", "PAYMENT_TYPE_ID", "PAYMENT_TYPE_NAME"
    )


def dim_time_block(trips: DataFrame) -> DataFrame:
    """Observed time blocks keyed in binary label order (at most six rows)."""
    blocks = trips.select("TIME_BLOCK").filter(F.col("TIME_BLOCK").isNotNull()).distinct()
    return D.dense_key(blocks, ["TIME_BLOCK"], "TIME_BLOCK_SK")


def _lookup(
    facts: DataFrame,
    dim: DataFrame,
    fact_col: str,
    dim_col: str,
    sk: str,
    alias: str,
) -> DataFrame:
    """Left lookup of one surrogate key; Spark picks the join by the dimension's size."""
    side = dim.select(F.col(dim_col).alias(f"_{alias}_id"), F.col(sk).alias(alias))
    # The helper id column is dropped by the fact's final projection.
    return facts.join(side, facts[fact_col] == side[f"_{alias}_id"], "left")


def fact_trips(
    trips: DataFrame,
    vendor: DataFrame | None = None,
    zone: DataFrame | None = None,
    rate: DataFrame | None = None,
    payment: DataFrame | None = None,
    time_block: DataFrame | None = None,
    keep: Sequence[str] = (),
    moved: DataFrame | None = None,
) -> DataFrame:
    """Each silver trip with its dimension keys and seven measures (plus ``keep`` columns).

    A dimension that is not given is not joined, and its keys are left out.
    ``moved`` names the trips whose key must differ from its first hash (see ``with_unique_keys``).
    """
    base = trips.select(
        *keep,
        *TRIP_KEY,
        "TRIP_DATE",
        "RATE_CODE_ID",
        "PAYMENT_TYPE",
        "TIME_BLOCK",
        "PASSENGER_COUNT",
        "TRIP_DISTANCE",
        "FARE_AMOUNT",
        "EXTRA",
        "TIP_AMOUNT",
        "TOLLS_AMOUNT",
        "TOTAL_AMOUNT",
    )
    attempt = None
    if moved is not None:
        base = D.null_safe_join(base, moved, TRIP_KEY, ["attempt"])
        attempt = F.coalesce("attempt", F.lit(0))
    f = base.withColumns({"TRIP_FACT_SK": D.dated_key(TRIP_KEY, "TRIP_DATE", attempt), "DATE_KEY": C.yyyymmdd("TRIP_DATE")})
    if vendor is not None:
        f = D.point_in_time_join(f, vendor, "VENDOR_ID", "TRIP_DATE", ["VENDOR_SK"])
    if zone is not None:
        f = _lookup(f, zone, "PICKUP_LOCATION_ID", "LOCATION_ID", "ZONE_SK", "PICKUP_ZONE_SK")
        f = _lookup(f, zone, "DROPOFF_LOCATION_ID", "LOCATION_ID", "ZONE_SK", "DROPOFF_ZONE_SK")
    if rate is not None:
        f = _lookup(f, rate, "RATE_CODE_ID", "RATE_CODE_ID", "RATE_CODE_SK", "RATE_CODE_SK")
    if payment is not None:
        f = _lookup(f, payment, "PAYMENT_TYPE", "PAYMENT_TYPE_ID", "PAYMENT_TYPE_SK", "PAYMENT_TYPE_SK")
    if time_block is not None:
        # At most six rows: the labels time_block() can produce.
        f = _lookup(f, F.broadcast(time_block), "TIME_BLOCK", "TIME_BLOCK", "TIME_BLOCK_SK", "TIME_BLOCK_SK")
    return f.select(*[c for c in FACT_COLUMNS if c in f.columns], *keep)


def shared_keys(fact: DataFrame) -> DataFrame:
    """Fact keys that more than one row has."""
    return fact.groupBy("TRIP_FACT_SK").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")


def with_unique_keys(trips: DataFrame, store: Callable[[DataFrame | None], T], read: Callable[[T], DataFrame]) -> T:
    """Store the fact of ``trips`` so that no two rows share a key.

    ``store`` writes it, given the trips that need another key; ``read`` reads it
    back.  Only the key column is read to find collisions, which are so rare
    that the fact is almost always written once.
    """
    stored = store(None)
    if shared_keys(read(stored)).isEmpty():
        return stored
    return store(D.settled_keys(trips, TRIP_KEY, "TRIP_DATE"))


def fact_daily_zone_summary(trips: DataFrame) -> DataFrame:
    """Trips and revenue per trip date and natural pickup id (NULLs group together).

    Revenue is summed exactly in hundredths, so it is the same whatever the
    partitioning and matches the fact to the cent.
    """
    return trips.groupBy("TRIP_DATE", "PICKUP_LOCATION_ID").agg(
        F.count(F.lit(1)).alias("TOTAL_TRIPS"),
        C.money(C.sum_money("TOTAL_AMOUNT")).alias("TOTAL_REVENUE"),
    )


class GoldTables(LazyTables):
    """The eight gold tables, each built on first use (shared dimensions are built once)."""

    names = tuple(GOLD_TABLES)

    @classmethod
    def build(cls, silver: SilverTables, trips: DataFrame | None = None) -> "GoldTables":
        """Build all eight tables; ``trips`` (default: silver trips) feeds the trip-derived ones."""

        def rows() -> DataFrame:
            return silver.trips if trips is None else trips

        gold: GoldTables
        gold = cls(
            dim_date=lambda: dim_date(rows()),
            dim_vendor=lambda: dim_vendor(silver),
            dim_taxi_zone=lambda: dim_taxi_zone(silver.zones),
            dim_rate_code=lambda: dim_rate_code(silver.rate_codes),
            dim_payment_type=lambda: dim_payment_type(silver.payment_types),
            dim_time_block=lambda: dim_time_block(rows()),
            fact_trips=lambda: gold.facts_of(rows()),
            fact_daily_zone_summary=lambda: fact_daily_zone_summary(rows()),
        )
        return gold

    def facts_of(self, trips: DataFrame, moved: DataFrame | None = None) -> DataFrame:
        """The fact rows of ``trips`` with the keys of these dimensions."""
        return fact_trips(
            trips, self.dim_vendor, self.dim_taxi_zone, self.dim_rate_code, self.dim_payment_type, self.dim_time_block,
            moved=moved,
        )
