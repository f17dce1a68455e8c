"""Published versions: appended months, withdrawal, new limits, stops after every write, restore and expiry."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meterwise.jobs import batch_runs as BR
from meterwise.jobs import warehouse as W
from meterwise.operators.trips import TRIP_KEY
from meterwise.plans import pipeline as P
from meterwise.plans import quality as QP
from meterwise.sources import export as X
from meterwise.sources import versions as V

HOUR = dt.timedelta(hours=1)


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def warehouse(spark, small_dir):
    """Every batch before the latest monthly one, and that batch's rows."""
    store, raw, order = BR.new_warehouse(spark, small_dir, "versions")
    batch_id, loaded_at = BR.latest_monthly_batch(order)
    BR.preload(store, raw, loaded_at, inclusive=False)
    return store, raw, batch_id, loaded_at


def published_files(store):
    return {p for p in store.gold.parts("fact_trips")}


def test_every_stop_leaves_readers_alone_and_restarts_to_the_same_end(spark, small_dir, warehouse):
    store, raw, batch_id, loaded_at = warehouse
    rows, before = BR.batch_rows(raw, batch_id), store.gold.newest()
    old_files = published_files(store)
    for n, step in enumerate(["land", "silver", "dq_log", "quarantine", "clean", "gold"]):
        def stop(done, step=step):
            if done == step:
                raise P.RunStopped(step)

        with pytest.raises(P.RunStopped):
            P.process_batch(store, rows, batch_id, loaded_at, loaded_at + n * HOUR, stop)
        assert store.gold.newest() == before
    P.process_batch(store, rows, batch_id, loaded_at, loaded_at)
    published = store.published_fact()
    expected = W.rebuild_gold_from_clean(spark, small_dir)
    assert same(published, expected)
    assert published.select("TRIP_FACT_SK").distinct().count() == published.count()
    # Months before the one that late trips reach keep their files.
    assert {p for p in old_files if p.month < "2019-11"} <= published_files(store)
    exported = spark.read.parquet(f"{store.export_path}/fact_trips").drop(X.EXPORT_MONTH)
    assert same(exported, published) and X.last_export(spark, store.export_path).complete
    assert X.export_changes(store.gold, store.export_path) == []


def test_a_batch_of_new_trips_changes_no_file_and_a_losing_one_none_at_all(spark, warehouse):
    store, raw, batch_id, loaded_at = warehouse
    rows, files = BR.batch_rows(raw, batch_id), published_files(store)
    new = rows.withColumn("VENDOR_ID", F.lit(4242)).limit(20)
    P.process_batch(store, new, "made_up_new", loaded_at + HOUR, loaded_at + HOUR)
    assert files < published_files(store)
    files, silver = published_files(store), set(store.silver.parts("silver_trips"))
    with pytest.raises(P.BatchRejected):
        P.process_batch(store, rows, "made_up_again", loaded_at + 2 * HOUR, loaded_at + 2 * HOUR)
    assert published_files(store) == files and set(store.silver.parts("silver_trips")) == silver
    P.withdraw_batch(store, "made_up_new", loaded_at + 3 * HOUR)
    assert store.published_fact().count() == store.silver_trips().transform(QP.good_trips).count()


def test_a_broken_check_blocks_the_publish(spark, warehouse):
    from meterwise.operators import quality as Q

    store, raw, batch_id, loaded_at = warehouse
    before, log = store.gold.newest(), store.dq_log().count()
    broken = [*Q.fact_checks()[:-1], Q.GroupCheck("current", "dim_vendor", ["VENDOR_ID"], lambda: F.sum("NOT_THERE"), lambda m: m == 0)]
    with pytest.raises(P.CheckBroken, match="current"):
        P.process_batch(store, BR.batch_rows(raw, batch_id), batch_id, loaded_at, loaded_at + 4 * HOUR, checks=broken)
    assert store.gold.newest() == before and store.dq_log().count() == log + 10


def test_withdrawing_brings_the_next_delivery_back(spark, warehouse):
    store, raw, batch_id, loaded_at = warehouse
    first = raw.trips.select("_batch_id", "_loaded_at").distinct().orderBy("_loaded_at").first()[0]
    for _ in range(2):
        P.withdraw_batch(store, first, loaded_at)
        rest = W.TripWarehouse(raw.with_trips(raw.trips.filter((F.col("_loaded_at") <= loaded_at) & (F.col("_batch_id") != first))))
        assert same(store.published_fact(), rest.published.fact_trips)
        quarantined = store.quarantine().select(*TRIP_KEY, "batch_id")
        bad = QP.quarantine_rows(rest.silver.trips, None, F.col("_loaded_at")).select(*TRIP_KEY, "batch_id")
        assert same(quarantined, bad)


def test_new_limits_release_and_quarantine_trips(spark, warehouse):
    store, _, _, loaded_at = warehouse
    limits = (dt.date(2025, 12, 31), 50)
    changed = P.apply_limits(store, *limits, loaded_at)
    assert {r[0] for r in changed.select("VERDICT").distinct().collect()} == {"released", "quarantined"}
    good = QP.good_trips(store.silver_trips(), *limits)
    assert store.published_fact().count() == good.count()
    assert store.quarantine().count() == store.silver_trips().count() - good.count()
    assert P.WarehouseStore(spark, store.root).limits == limits
    assert P.apply_limits(store, *limits, loaded_at).isEmpty()


def test_versions_share_files_and_expire_without_harm(spark, tmp_path):
    tables = V.TableVersions(spark, str(tmp_path / "t"))
    at = dt.datetime(2020, 1, 1)
    parts, every = [], []
    for n in range(5):
        month = spark.createDataFrame([(n, f"2020-0{n % 2 + 1}")], f"v int, {V.MONTH} string")
        new = tables.write("t", month)
        parts, every = [p for p in parts if p.month != new[0].month] + new, every + new
        tables.publish(parts, f"run {n}", f"b{n}", at)
    with pytest.raises(ValueError):
        tables.expire(0)
    for _ in range(2):
        assert tables.expire(2) == []
        assert [r.AVAILABLE for r in tables.history().orderBy("VERSION").collect()] == [False] * 3 + [True] * 2
    assert {r.v for r in tables.table("t").collect()} == {3, 4}
    assert {r.v for r in tables.table("t", version=tables.newest("b3")).collect()} == {2, 3}
    assert [os.path.exists(p.path) for p in every] == [False, False, True, True, True]
    with pytest.raises(V.VersionNotAvailable, match="b1"):
        tables.restore("b1", "again", at)
    tables.restore("b3", "again", at)
    assert {r.v for r in tables.table("t").collect()} == {2, 3} and tables.history().count() == 6


def test_colliding_trip_keys_are_settled_the_same_way_every_time(spark):
    from meterwise.operators import dimensions as D

    rows = [(i, None if i % 9 == 0 else i % 3, dt.date(2020, 1 + i % 2, 1)) for i in range(60)]
    trips = spark.createDataFrame(rows, "a int, b int, day date")

    def keys(table):
        # Seven bits of hash: about one row in five collides at first.
        moved = D.settled_keys(table, ["a", "b"], "day", bits=7)
        placed = D.null_safe_join(table, moved, ["a", "b"], ["attempt"]).na.fill(0, ["attempt"])
        return {r[0]: (r[1], r[2]) for r in placed.select("a", D.dated_key(["a", "b"], "day", F.col("attempt"), 7), "attempt").collect()}

    found = keys(trips)
    assert len({k for k, _ in found.values()}) == 60 and any(n for _, n in found.values())
    assert keys(trips.repartition(7)) == found


def test_versions_of_many_batches_are_one_write(spark, tmp_path):
    tables = V.TableVersions(spark, str(tmp_path))
    part, at = V.Part("t", V.WHOLE, "made-up"), dt.datetime(2020, 1, 1)
    tables.publish([part], "r0", "b0", at)
    files = set((tmp_path / "_versions").glob("*.parquet"))
    last = tables.publish_each([part], "r1", [(f"b{n}", at + n * HOUR) for n in (1, 2, 3)])
    assert len(set((tmp_path / "_versions").glob("*.parquet")) - files) == 1
    assert (last.sequence, last.batch_id, tables.parts()) == (4, "b3", [part])
    assert [(r.VERSION, r.BATCH_ID, r.PUBLISHED_AT) for r in tables.history().orderBy("VERSION").collect()] == [
        (n + 1, f"b{n}", at + n * HOUR) for n in range(4)
    ]
