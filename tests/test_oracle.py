import pytest

from meterwise.jobs import warehouse as W
from meterwise.jobs.warehouse_sql import REFERENCE_SQL

from .oracle import duck_rows, norm

ORDERED = {
    "trips_by_borough",
    "daily_revenue",
    "trips_by_payment_type",
    "trips_by_time_block",
    "trips_by_fare_category",
    "top_pickup_zones",
    "vendor_history_report",
}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, small_dir, name):
    got = getattr(W, name)(spark, small_dir).collect()
    want = duck_rows(small_dir, REFERENCE_SQL[name])
    assert len(got) == len(want)
    assert norm(got, name in ORDERED) == norm(want, name in ORDERED)
