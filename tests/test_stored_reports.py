"""Rows of the quarantine summary, the latest trips and the export manifest against plain counts."""

from collections import Counter

from meterwise.jobs import batch_runs as BR
from meterwise.jobs import warehouse as W


def test_quarantine_summary_counts_the_quarantine(spark, small_dir):
    rows = W.quarantine_batch(spark, small_dir).select("batch_id", "quarantine_reason", "quarantine_timestamp").collect()
    found = W.quarantine_summary(spark, small_dir).collect()
    assert {tuple(r)[:3]: r.bad_rows for r in found} == Counter(tuple(r) for r in rows)
    stamps = [r.quarantine_timestamp for r in found]
    assert stamps == sorted(stamps, reverse=True)


def test_latest_trips_are_the_newest_published_ones(spark, small_dir):
    found = W.latest_trips(spark, small_dir).collect()
    dates = sorted((r[0] for r in W.TripWarehouse.load(spark, small_dir).good_trips.select("TRIP_DATE").dropna().collect()), reverse=True)
    assert [r.TRIP_DATE for r in found] == dates[:50]


def test_manifest_lists_every_exported_file(spark, small_dir):
    found = BR.export_manifest(spark, small_dir).collect()
    assert {r.table_name for r in found} == set(BR.G.GOLD_TABLES)
    for r in found:
        path = r.file_path.removeprefix("file:")
        with open(path, "rb") as file:
            assert abs(r.size_kb - len(file.read()) / 1024) <= 0.051
