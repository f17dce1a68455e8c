"""Physical-plan properties that must hold at any scale."""

import contextlib
import datetime as dt
import io

import pytest

from meterwise.jobs import warehouse as W
from meterwise.operators.trips import TRIP_KEY


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


# How the stored trip tables are made.
TABLES = {
    "silver_trips": lambda wh: wh.silver.trips,
    "fact_trips": lambda wh: wh.gold.fact_trips,
    "fact_daily_zone_summary": lambda wh: wh.gold.fact_daily_zone_summary,
    "published_fact": lambda wh: wh.published.fact_trips,
}

TRIP_QUERIES = [
    *TABLES,
    "dashboard_kpis",
    "trips_by_borough",
    "top_pickup_zones",
    "latest_trips",
    "batch_scoped_dq_checks",
    "point_in_time_vendor_lookup",
]


@pytest.mark.parametrize("name", TRIP_QUERIES)
def test_no_nested_loops_or_python(spark, small_dir, name):
    table = TABLES[name](W.TripWarehouse.load(spark, small_dir)) if name in TABLES else getattr(W, name)(spark, small_dir)
    plan = plan_of(table)
    for forbidden in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan


def test_dedup_limits_before_the_shuffle(spark, small_dir):
    plan = plan_of(W.TripWarehouse.load(spark, small_dir).silver.trips)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_fact_dimension_joins_are_broadcast(spark, small_dir):
    plan = plan_of(W.TripWarehouse.load(spark, small_dir).gold.fact_trips)
    assert plan.count("BroadcastHashJoin") >= 6
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(W.schema_drift_report(spark, small_dir))
    read = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "FARE_AMOUNT" not in read and "_source_file" not in read


@pytest.mark.parametrize("name", ["dashboard_kpis", "daily_revenue", "trips_by_fare_category"])
def test_dashboard_totals_join_no_dimension(spark, small_dir, name):
    assert "Join" not in plan_of(getattr(W, name)(spark, small_dir))


def test_load_audit_compares_rows_without_shuffling_them(spark, small_dir):
    plan = plan_of(W.batch_load_audit(spark, small_dir))
    dealt = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(_batch_id")]
    assert dealt and not any("FARE_AMOUNT" in line for line in dealt)
