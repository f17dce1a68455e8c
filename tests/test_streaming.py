"""Streaming and incremental jobs converge to the batch results, across restarts."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from meterwise.jobs import batch_runs as BR
from meterwise.jobs import warehouse as W
from meterwise.plans import incremental as I
from meterwise.plans import pipeline as P
from meterwise.plans.silver import delivered_trips, silver_trips
from meterwise.session import shared_dir
from meterwise.sources import landing as L
from meterwise.sources.tables import RawTables, by_batch, by_load_day
from meterwise.streaming import trip_streams as TS


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _feed_and_run(spark, small_dir, run, reverse=False):
    raw = RawTables.load(spark, small_dir)
    order = P.load_order(raw.trips)
    source = f"{shared_dir(spark)}/feed-{uuid.uuid4().hex[:8]}"
    for batch_id, _ in (reversed(order) if reverse else order):
        raw.trips.filter(F.col("_batch_id") == batch_id).write.parquet(f"{source}/{batch_id}")
        run(f"{source}/*", raw.trips.schema)
    return raw


def test_stream_silver_and_windows_match_batch(spark, small_dir):
    root = f"{shared_dir(spark)}/stream-{uuid.uuid4().hex[:8]}"
    raw = _feed_and_run(spark, small_dir, lambda src, schema: TS.run_silver_upsert(
        spark, src, schema, f"{root}/silver", f"{root}/counts", f"{root}/_cp", f"{root}/_stage"), reverse=True)
    batch = silver_trips(raw.trips)
    streamed = I.read_partitioned(spark, f"{root}/silver")
    assert _same(streamed.select(batch.columns), batch)
    expected = (batch.filter(F.col("PICKUP_DATETIME").isNotNull())
                .groupBy("PICKUP_LOCATION_ID", F.window("PICKUP_DATETIME", "15 minutes").alias("w")).count()
                .select("PICKUP_LOCATION_ID", F.col("w.start").alias("WINDOW_START"),
                        F.col("w.end").alias("WINDOW_END"), F.col("count").alias("TRIPS")))
    assert _same(I.read_partitioned(spark, f"{root}/counts"), expected)


def test_dq_monitor_matches_batch_counts(spark, small_dir):
    root = f"{shared_dir(spark)}/monitor-{uuid.uuid4().hex[:8]}"
    _feed_and_run(spark, small_dir, lambda src, schema: TS.run_dq_monitor(
        spark, src, schema, f"{root}/out", f"{root}/_cp"))
    rows = {(r[0], r[1]): (r[2], r[3]) for r in TS.dq_monitor_table(spark, f"{root}/out").collect()}
    raw = RawTables.load(spark, small_dir).trips
    per_batch = dict(raw.groupBy("_batch_id").count().collect())
    assert {b for b, _ in rows} == set(per_batch)
    assert all(n == per_batch[b] for (b, _), (_, n) in rows.items())


def test_month_scoped_fact_refresh_equals_rebuild(spark, small_dir):
    assert _same(BR.incremental_fact_refresh(spark, small_dir), W.rebuild_gold_from_clean(spark, small_dir))


def test_silver_merge_is_idempotent_and_equals_rebuild(spark, small_dir):
    root = f"{shared_dir(spark)}/merge-{uuid.uuid4().hex[:8]}"
    raw = RawTables.load(spark, small_dir)
    for batch_id, _ in P.load_order(raw.trips):
        rows = delivered_trips(BR.batch_rows(raw, batch_id))
        I.merge_into_silver(spark, f"{root}/silver", rows, f"{root}/_stage")
        I.merge_into_silver(spark, f"{root}/silver", rows, f"{root}/_stage")
    assert _same(I.read_partitioned(spark, f"{root}/silver"), W.silver_trips(spark, small_dir))


def test_new_trips_leave_the_stored_files_of_their_month(spark, tmp_path):
    silver, stage = tmp_path / "silver", str(tmp_path / "stage")

    def merge(batch_id, loaded_at, pickup, fare):
        row = [("1", pickup, pickup, fare, batch_id, loaded_at, "made up")]
        names = "VENDOR_ID string, PICKUP_DATETIME string, DROPOFF_DATETIME string, FARE_AMOUNT string, _batch_id string"
        raw = spark.createDataFrame(row, f"{names}, _loaded_at timestamp, _source_file string")
        assert I.merge_into_silver(spark, str(silver), delivered_trips(raw), stage) == ["2019-05"]
        trips = I.read_partitioned(spark, str(silver)).select("_batch_id", "FARE_AMOUNT").collect()
        return set(silver.glob("*/*.parquet")), sorted(tuple(r) for r in trips)

    first, _ = merge("b2", dt.datetime(2019, 6, 2), "2019-05-01 10:00:00", "5")
    second, trips = merge("b3", dt.datetime(2019, 6, 3), "2019-05-02 10:00:00", "6")
    assert first < second and trips == [("b2", 5.0), ("b3", 6.0)]
    # An earlier delivery takes its trip over, and only then is the month rewritten.
    third, trips = merge("b1", dt.datetime(2019, 6, 1), "2019-05-01 10:00:00", "7")
    assert not first & third and trips == [("b1", 7.0), ("b3", 6.0)]


def test_a_merge_compares_key_hashes_before_whole_trips(spark, monkeypatch):
    names = ["VENDOR_ID", "PICKUP_DATETIME", "FARE_AMOUNT", "_batch_id", "_loaded_at", "_source_file"]
    types = ["string", "string", "string", "string", "timestamp", "string"]

    def trips(batch_id, day, *rows):
        rows = [(*row, batch_id, dt.datetime(2019, 6, day), "made up") for row in rows]
        return delivered_trips(spark.createDataFrame(rows, ", ".join(map(" ".join, zip(names, types, strict=True)))))

    stored = trips("b2", 2, ("1", "2019-05-01 10:00:00", "5"), (None, "2019-05-01 10:00:00", "6"), ("3", None, "7"))
    own = trips("b1", 1, (None, "2019-05-01 10:00:00", "8"), ("1", None, "9"))
    kept, staged = {}, I.staged
    monkeypatch.setattr(I, "staged", lambda table, label: kept.setdefault(label, staged(table, label)))
    new, known, taken = ([r.FARE_AMOUNT for r in rows.collect()] for rows in I.settle(own, stored))
    assert (new, known, taken) == ([9.0], [6.0], [8.0])
    assert kept["met"].columns == ["_met"] and kept["met"].count() == 1


def test_deliveries_kept_apart_by_batch_hold_all_rows(spark):
    rows = spark.createDataFrame([("007", 1), ("7", 2), ("a/b", 3), ("a/b", 3)], "_batch_id string, n int")
    rows_of = by_batch(rows)
    assert {b: [r.n for r in rows_of(b).collect()] for b in ("007", "7", "a/b", "c")} == {"007": [1], "7": [2], "a/b": [3, 3], "c": []}


def test_raw_ingest_reads_each_file_by_its_header(spark, tmp_path):
    # Made-up deliveries: columns in another order and case, columns missing, and a file without rows.
    landing, raw, progress = tmp_path / "landing", str(tmp_path / "raw"), str(tmp_path / "progress")
    landing.mkdir()
    stamps = {"b1": dt.datetime(2020, 1, 1), "007": dt.datetime(2020, 1, 2)}
    (landing / "b1.csv").write_text("fare_amount,VENDOR_ID\n7.5,1\n7.5,1\n")
    TS.run_raw_ingest(spark, str(landing), raw, progress, stamps)
    (landing / "007.csv").write_text("VENDOR_ID,EXTRA\n2, 0\n")
    (landing / "none.csv").write_text("VENDOR_ID\n")
    TS.run_raw_ingest(spark, str(landing), raw, progress, stamps)
    TS.run_raw_ingest(spark, str(landing), raw, progress, stamps)
    rows = L.read_raw_trips(spark, raw).select("VENDOR_ID", "FARE_AMOUNT", "EXTRA", "_batch_id", "_loaded_at").collect()
    assert sorted(tuple(r) for r in rows) == [
        ("1", "7.5", None, "b1", stamps["b1"]), ("1", "7.5", None, "b1", stamps["b1"]),
        ("2", None, " 0", "007", stamps["007"]),
    ]


def test_deliveries_of_one_load_day_arrive_together(spark):
    early, late, next_day = dt.datetime(2020, 1, 9, 2), dt.datetime(2020, 1, 9, 23), dt.datetime(2020, 1, 10)
    rows = spark.createDataFrame([("c", next_day), ("a", early), ("b", late), ("b", late), ("d", None)], "_batch_id string, _loaded_at timestamp")
    days = [(day, sorted(r[0] for r in found.collect())) for day, found in by_load_day(rows)]
    assert days == [("2020-01-09", ["a", "b", "b"]), ("2020-01-10", ["c"]), ("none", ["d"])]


def test_deliveries_of_one_load_month_can_arrive_together(spark):
    loaded = [dt.datetime(2020, 1, 31, 23), dt.datetime(2020, 2, 1), dt.datetime(2020, 1, 2)]
    rows = spark.createDataFrame(list(zip("abc", loaded, strict=True)), "_batch_id string, _loaded_at timestamp")
    months = [(month, sorted(r[0] for r in found.collect())) for month, found in by_load_day(rows, "yyyy-MM")]
    assert months == [("2020-01", ["a", "c"]), ("2020-02", ["b"])]
