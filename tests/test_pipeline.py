"""Scenario tests of the batch pipeline on the smallest delivered tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterwise.jobs import batch_runs as BR
from meterwise.jobs import warehouse as W
from meterwise.plans import pipeline as P


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_bulk_load_then_batch_equals_full_rebuild(spark, small_dir):
    published = BR.process_batch(spark, small_dir)
    assert _same(published, W.rebuild_gold_from_clean(spark, small_dir))


def test_rerun_and_restart_change_nothing(spark, small_dir):
    store, raw, order = BR.new_warehouse(spark, small_dir, "scenario")
    batch_id, loaded_at = BR.latest_monthly_batch(order)
    BR.preload(store, raw, loaded_at, inclusive=False)
    rows = BR.batch_rows(raw, batch_id)
    P.process_batch(store, rows, batch_id, loaded_at, loaded_at)
    first = store.published_fact().cache()
    log_rows = store.dq_log().count()
    quarantined = store.quarantine().filter(F.col("batch_id") == batch_id).count()

    def stop(step):
        if step == "gold":
            raise P.RunStopped(step)

    with pytest.raises(P.RunStopped):
        P.process_batch(store, rows, batch_id, loaded_at, loaded_at + dt.timedelta(hours=1), stop)
    assert _same(store.published_fact(), first)
    P.process_batch(store, rows, batch_id, loaded_at, loaded_at + dt.timedelta(hours=2))
    assert _same(store.published_fact(), first)
    assert store.dq_log().count() == log_rows + 20
    assert store.quarantine().filter(F.col("batch_id") == batch_id).count() == quarantined
    raw_rows = spark.read.parquet(store.raw_trips_path).filter(F.col("_batch_id") == batch_id).count()
    assert raw_rows == rows.count()


def test_all_bad_batch_is_rejected_and_publishes_nothing(spark, small_dir):
    stats = BR.reject_all_bad_batch(spark, small_dir).first()
    assert stats.bad_rows == stats.total_rows > 0 and stats.good_rows == 0 and stats.bad_pct == 100.0


def test_gate_stores_the_good_trips_of_its_batch(spark, small_dir):
    clean = BR.clean_batch_gate(spark, small_dir)
    (batch_id,) = {r[0] for r in clean.select("_batch_id").distinct().collect()}
    wh = W.TripWarehouse.load(spark, small_dir)
    assert _same(clean, wh.good_trips.filter(F.col("_batch_id") == batch_id))


def test_gate_quarantines_a_bad_batch_before_it_names_it(spark, small_dir):
    store, raw, order = BR.new_warehouse(spark, small_dir, "bad-batch")
    batch_id, loaded_at = next(b for b in order if b[0].startswith(BR.ACCEPTANCE_PREFIX))
    silver = W.TripWarehouse(raw).silver.trips
    with pytest.raises(P.BatchRejected, match=batch_id):
        P.gate_batch(store, silver, batch_id, loaded_at, store.run_dir("gate"))
    assert store.quarantine().count() == silver.filter(F.col("_batch_id") == batch_id).count() > 0


def test_quarantine_and_clean_trips_make_up_silver(spark, small_dir):
    wh = W.TripWarehouse.load(spark, small_dir)
    bad = W.quarantine_batch(spark, small_dir)
    stamps = ["quarantine_reason", "failed_rules", "quarantine_timestamp", "batch_id"]
    assert bad.columns == [*wh.silver.trips.columns, *stamps]
    assert bad.filter("size(failed_rules) = 0 OR batch_id != _batch_id").isEmpty()
    assert _same(bad.drop(*stamps).unionByName(wh.good_trips), wh.silver.trips)


def test_empty_delivery_is_refused(spark, small_dir, tmp_path):
    from meterwise.sources.landing import EmptyDelivery, land_trip_batch

    raw = spark.read.parquet(f"{small_dir}/trip_records.parquet").limit(0)
    with pytest.raises(EmptyDelivery):
        land_trip_batch(raw, str(tmp_path / "raw"), "b", dt.datetime(2020, 1, 1))


def test_backfill_of_two_batches_publishes_their_good_trips(spark, small_dir):
    store, raw, order = BR.new_warehouse(spark, small_dir, "two-batches")
    trips = raw.trips.filter(F.col("_batch_id").isin([b for b, _ in order[:2]]))
    outcomes = P.backfill(store, trips, BR.lookup_tables(raw))
    assert [(o.batch_id, o.published) for o in outcomes] == [(b, True) for b, _ in order[:2]]
    both = W.TripWarehouse(raw.with_trips(trips))
    assert _same(store.published_fact().select("DATE_KEY", "FARE_AMOUNT"), both.good_trips.select(
        F.date_format("TRIP_DATE", "yyyyMMdd").cast("int").alias("DATE_KEY"), "FARE_AMOUNT"))
