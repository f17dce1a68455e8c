"""Fleet and demand figures over good trips: trips under way, gaps in a vendor's feed, pickups to come.

Times are swept in ranges (an hour, a day), so no task sees more than one range
of a vendor or of the whole fleet; what passes from range to range is one row each.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.columns import utc_date


def _earliest_greatest(value: str, size: str, at: str) -> Column:
    """``value`` of the row with the greatest ``size``; of equal ones, of the earliest."""
    return F.max_by(value, F.struct(F.col(size), -F.unix_micros(at)))


def peak_trips_in_progress(trips: DataFrame) -> DataFrame:
    """Per date, the most trips under way at any pickup time, and the first time it was reached.

    A trip is under way from its pickup to just before its dropoff.  Trips
    without both times, or that do not last, are left out.
    """
    lasting = trips.filter(F.col("DROPOFF_DATETIME") > F.col("PICKUP_DATETIME"))
    starts = lasting.select(F.col("PICKUP_DATETIME").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started"))
    ends = lasting.select(F.col("DROPOFF_DATETIME").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started"))
    moments = starts.unionByName(ends).groupBy("at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    moments = moments.withColumn("hour", F.date_trunc("hour", "at"))
    hours = moments.groupBy("hour").agg(F.sum("change").alias("total"))
    # One row for each hour with a trip.
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    under_way = hours.select("hour", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    within = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    levels = moments.withColumn("within", within).filter("started > 0").join(under_way, "hour")
    levels = levels.select("at", utc_date("at").alias("TRIP_DATE"), (F.col("before") + F.col("within")).alias("level"))
    return levels.groupBy("TRIP_DATE").agg(
        F.max("level").cast("long").alias("PEAK_TRIPS"), _earliest_greatest("at", "level", "at").alias("PEAK_AT")
    )


def vendor_feed_gaps(trips: DataFrame) -> DataFrame:
    """Per vendor and month, the longest time between two pickups; a gap counts for the month it starts in."""
    times = trips.select("VENDOR_ID", F.col("PICKUP_DATETIME").alias("at")).dropna().distinct()
    times = times.withColumn("day", utc_date("at"))
    next_in_day = F.lead("at").over(Window.partitionBy("VENDOR_ID", "day").orderBy("at"))
    days = times.groupBy("VENDOR_ID", "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    next_day = F.lead("first").over(Window.partitionBy("VENDOR_ID").orderBy("day"))
    gaps = times.select("VENDOR_ID", "at", next_in_day.alias("until")).unionByName(
        days.select("VENDOR_ID", F.col("last").alias("at"), next_day.alias("until"))
    )
    length = (F.unix_micros("until") - F.unix_micros("at")).alias("length")
    gaps = gaps.filter("until IS NOT NULL").select("*", length, F.struct("at", "until").alias("gap"))
    longest = gaps.groupBy("VENDOR_ID", F.date_format("at", "yyyy-MM").alias("GAP_MONTH")).agg(
        _earliest_greatest("gap", "length", "at").alias("gap"), F.max("length").alias("length")
    )
    return longest.select(
        "VENDOR_ID", "GAP_MONTH", F.col("gap.at").alias("GAP_START"), F.col("gap.until").alias("GAP_END"),
        (F.col("length") / 60_000_000).alias("GAP_MINUTES"),
    )


def zone_demand_forecast(trips: DataFrame, learn_from: dt.date, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Pickups of every zone in every hour from ``first_day`` to ``last_day``, as counted and as forecast.

    The forecast is the zone's mean count at that weekday and hour over the days
    from ``learn_from`` to the day before ``first_day``.  Zones without a pickup in
    those days have no rows; hours without trips have.
    """
    days = [learn_from + dt.timedelta(days=n) for n in range((first_day - learn_from).days)]
    weekdays = Counter(day.weekday() for day in days)
    seen = F.create_map(*[F.lit(x) for pair in weekdays.items() for x in pair])
    hour = F.date_trunc("hour", "PICKUP_DATETIME")
    counts = trips.select("PICKUP_LOCATION_ID", hour.alias("HOUR_START"), utc_date("PICKUP_DATETIME").alias("day")).dropna()
    counts = counts.filter(F.col("day").between(learn_from, last_day)).groupBy("PICKUP_LOCATION_ID", "HOUR_START", "day")
    counts = counts.agg(F.count(F.lit(1)).alias("ACTUAL_TRIPS"))
    slot = [F.weekday("HOUR_START").alias("weekday"), F.hour("HOUR_START").alias("hour")]
    past = counts.filter(F.col("day") < first_day)
    usual = past.groupBy("PICKUP_LOCATION_ID", *slot).agg((F.sum("ACTUAL_TRIPS") / F.first(seen[F.weekday("HOUR_START")])).alias("mean"))
    end = dt.datetime.combine(last_day, dt.time(23))
    hours = F.sequence(F.lit(first_day).cast("timestamp"), F.lit(end).cast("timestamp"), F.expr("INTERVAL 1 HOUR"))
    grid = past.select("PICKUP_LOCATION_ID").distinct().select("PICKUP_LOCATION_ID", F.explode(hours).alias("HOUR_START"))
    found = grid.join(counts.filter(F.col("day") >= first_day).drop("day"), ["PICKUP_LOCATION_ID", "HOUR_START"], "left")
    found = found.select("*", *slot).join(usual, ["PICKUP_LOCATION_ID", "weekday", "hour"], "left")
    return found.select(
        "PICKUP_LOCATION_ID",
        "HOUR_START",
        F.coalesce("ACTUAL_TRIPS", F.lit(0)).cast("long").alias("ACTUAL_TRIPS"),
        F.coalesce("mean", F.lit(0.0)).alias("PREDICTED_TRIPS"),
    )
