"""One-pass estimates over raw deliveries and good trips.

Distinct trips are estimated with HyperLogLog sketches, which start small and
grow with their group,
over a 64-bit hash of the trip key, so repeats and redeliveries collapse
without a deduplicating shuffle of whole rows; quantiles use Spark's
Greenwald-Khanna sketch (``percentile_approx``).  Both sketches merge
partially on the map side, so the shuffle carries one sketch per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions.columns import utc_date
from meterwise.operators.dimensions import row_key
from meterwise.operators.trips import TRIP_KEY

DISTINCT_LG_REGISTERS = 14  # a standard error below 1%
QUANTILE_ACCURACY = 10_000


def approx_distinct_trips_per_zone_day(typed: DataFrame, lg_registers: int = DISTINCT_LG_REGISTERS) -> DataFrame:
    """Estimated distinct trip keys per pickup date and zone, from raw typed rows with a complete key."""
    complete = typed.filter(F.greatest(*[F.col(k).isNull() for k in TRIP_KEY]) == F.lit(False))
    return complete.groupBy(utc_date("PICKUP_DATETIME").alias("TRIP_DATE"), "PICKUP_LOCATION_ID").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(row_key(TRIP_KEY), lg_registers)).cast("double").alias("APPROX_TRIPS")
    )


def approx_fare_quantiles_by_time_block(good: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact trip count and approximate 50th, 90th and 99th percentile fare per time block."""
    q = F.percentile_approx("FARE_AMOUNT", [0.5, 0.9, 0.99], accuracy)
    return (
        good.filter(F.col("FARE_AMOUNT").isNotNull())
        .groupBy("TIME_BLOCK")
        .agg(F.count(F.lit(1)).alias("TRIPS"), q.alias("_q"))
        .select(
            "TIME_BLOCK",
            "TRIPS",
            F.col("_q")[0].alias("P50"),
            F.col("_q")[1].alias("P90"),
            F.col("_q")[2].alias("P99"),
        )
    )


def top_pickup_zones_one_pass(conformed: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest pickup zones of the raw deliveries, with their row counts.

    Zones are a small, bounded domain, so one hash aggregate with map-side
    partial counts is a single pass whose shuffle carries one row per zone
    per task; it yields the counts exactly, which is within any error a
    frequency sketch would allow.  Ties are broken by zone id.
    """
    return (
        conformed.filter(F.col("PICKUP_LOCATION_ID").isNotNull())
        .groupBy("PICKUP_LOCATION_ID")
        .agg(F.count(F.lit(1)).cast("double").alias("APPROX_TRIPS"))
        .orderBy(F.col("APPROX_TRIPS").desc(), F.col("PICKUP_LOCATION_ID").asc())
        .limit(k)
    )
