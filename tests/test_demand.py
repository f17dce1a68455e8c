"""Trips under way, feed gaps and the demand forecast against brute force."""

import datetime as dt
import math
import random
from collections import Counter

import pytest
from meterwise.plans import demand as D

TRIPS = "VENDOR_ID int, PICKUP_DATETIME timestamp, DROPOFF_DATETIME timestamp, PICKUP_LOCATION_ID int"
START = dt.datetime(2019, 3, 30, 20)


@pytest.fixture(scope="module")
def trips():
    """Made-up trips over four days: across midnight and hours, at equal times, without times, and of no length."""
    rng = random.Random(8)
    rows = []
    for _ in range(400):
        at = START + dt.timedelta(minutes=15 * rng.randrange(350), microseconds=rng.choice([0, 0, 5]))
        rows.append((rng.choice([1, 1, 1, 2, None]), at, at + dt.timedelta(minutes=rng.choice([-5, 0, 15, 30, 200, 1500])), rng.choice([7, 8, None])))
    return [*rows, (1, None, START, 7), (2, START, None, 7)]


def test_peaks_equal_brute_force(spark, trips):
    lasting = [(a, b) for _, a, b, _ in trips if a and b and b > a]
    best = {}
    for at in sorted({a for a, _ in lasting}):
        level = sum(a <= at < b for a, b in lasting)
        if level > best.get(at.date(), (0, None))[0]:
            best[at.date()] = (level, at)
    found = D.peak_trips_in_progress(spark.createDataFrame(trips, TRIPS))
    assert {r.TRIP_DATE: (r.PEAK_TRIPS, r.PEAK_AT) for r in found.collect()} == best


def test_gaps_equal_brute_force(spark, trips):
    longest = {}
    for vendor in (1, 2):
        times = sorted({a for v, a, _, _ in trips if v == vendor and a})
        for a, b in zip(times, times[1:]):
            key = vendor, f"{a:%Y-%m}"
            if key not in longest or b - a > longest[key][1] - longest[key][0]:
                longest[key] = a, b
    found = D.vendor_feed_gaps(spark.createDataFrame(trips, TRIPS)).collect()
    assert {(r.VENDOR_ID, r.GAP_MONTH): (r.GAP_START, r.GAP_END) for r in found} == longest
    assert all(math.isclose(r.GAP_MINUTES, (r.GAP_END - r.GAP_START) / dt.timedelta(minutes=1)) for r in found)


def test_forecast_covers_every_hour_and_learns_only_from_the_past(spark, trips):
    known = [t for t in trips if t[3] is not None]
    first = dt.date(2019, 4, 2)
    table = spark.createDataFrame([*known, (1, dt.datetime(2019, 4, 2, 5), None, 99)], TRIPS)
    found = D.zone_demand_forecast(table, dt.date(2019, 3, 19), first, first).collect()
    assert len(found) == 48 and {r.PICKUP_LOCATION_ID for r in found} == {7, 8}
    pickups = Counter((z, a.replace(minute=0, second=0, microsecond=0)) for _, a, _, z in known if a)
    for r in found:
        past = [pickups[r.PICKUP_LOCATION_ID, r.HOUR_START - dt.timedelta(days=7 * n)] for n in (1, 2)]
        assert r.ACTUAL_TRIPS == pickups[r.PICKUP_LOCATION_ID, r.HOUR_START] and r.PREDICTED_TRIPS == sum(past) / 2
