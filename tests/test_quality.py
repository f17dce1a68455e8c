import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterwise.operators import quality as Q
from meterwise.plans import quality as QP

SCHEMA = "id int, FARE_AMOUNT double, TOTAL_AMOUNT double, TRIP_DISTANCE double, PASSENGER_COUNT int, " \
         "TRIP_DATE date, _batch_id string"


def _rows(spark):
    d = dt.date(2019, 6, 1)
    return spark.createDataFrame([
        (1, 0.0, 0.0, 1.0, 1, d, "b"),            # zero fare, zero total: passes
        (2, 0.0, 1.0, 1.0, 1, d, "b"),            # zero fare, positive total: fails
        (3, 5.0, 6.0, 200.0, 1, d, "b"),          # distance 200 passes
        (4, 5.0, 6.0, 200.01, 1, d, "b"),         # distance over 200 fails
        (5, 5.0, 6.0, float("nan"), 1, d, "b"),   # NaN distance fails
        (6, 5.0, 6.0, 1.0, 0, d, "b"),            # zero passengers fails
        (7, 5.0, 6.0, 1.0, -1, d, "b"),           # negative passengers are not flagged
        (8, 5.0, 6.0, 1.0, None, d, "b"),         # NULL passengers stay good
        (9, 5.0, 6.0, 1.0, 1, dt.date(2019, 12, 31), "b"),
        (10, 5.0, 6.0, 1.0, 1, dt.date(2020, 1, 1), "b"),
        (11, -1.0, 6.0, 1.0, 1, d, "b"),
        (12, None, None, None, None, None, "b"),  # all NULL operands: good
    ], SCHEMA)


def test_rules_and_null_semantics(spark):
    flagged = QP.flagged(_rows(spark)).orderBy("id").collect()
    bad = [r.id for r in flagged if r._bad]
    assert bad == [2, 4, 5, 6, 10, 11]
    assert flagged[4].failed_rules == ["no_impossible_distance"]


def test_good_plus_bad_is_total(spark):
    df = _rows(spark)
    stats = QP.quarantine_stats(df, "b").first()
    assert (stats.total_rows, stats.bad_rows, stats.good_rows, stats.bad_pct) == (12, 6, 6, 50.0)
    assert QP.good_trips(df).count() + QP.flagged(df).filter("_bad").count() == 12


def test_empty_batch_has_null_share(spark):
    stats = QP.quarantine_stats(_rows(spark), "missing").first()
    assert stats.total_rows == 0 and stats.bad_pct is None


def test_unresolvable_check_is_error_and_others_run(spark):
    df = _rows(spark)
    checks = [
        Q.RowCheck("negative", "t", lambda: F.col("FARE_AMOUNT") < 0),
        Q.RowCheck("broken", "t", lambda: F.col("NO_SUCH_COLUMN") > 0),
        Q.GroupCheck("dupes", "t", ["_batch_id"], lambda: F.count(F.lit(1)), lambda m: m > 1),
    ]
    got = [tuple(r) for r in Q.run_checks(spark, {"t": df}, checks).collect()]
    assert got == [("negative", 1, "FAIL"), ("broken", -1, "ERROR"), ("dupes", 1, "FAIL")]
    summary = Q.check_summary(Q.run_checks(spark, {"t": df}, checks)).first()
    assert summary.failed == 3 and summary.failed_tests == ["broken", "dupes", "negative"]
    assert summary.publish_allowed is False


@pytest.mark.parametrize("value,status", [(0, "PASS"), (3, "FAIL"), (-1, "ERROR")])
def test_status(spark, value, status):
    assert spark.range(1).select(Q.status_of(F.lit(value))).first()[0] == status


def test_load_order_history_equals_checks_rerun_per_batch(spark, small_dir):
    from meterwise.jobs import warehouse as W
    from meterwise.plans import pipeline as P
    from meterwise.sources.tables import RawTables

    raw = RawTables.load(spark, small_dir)
    history = {(r.batch_id, r.test_name): (r.result_value, r.status)
               for r in W.dq_history(spark, small_dir).collect()}
    order = P.load_order(raw.trips)
    for batch_id, loaded_at in [order[0], order[5], order[-1]]:
        prefix = W.TripWarehouse(raw.with_trips(raw.trips.filter(F.col("_loaded_at") <= loaded_at)))
        for name, value, status in prefix.check_results().collect():
            assert history[(batch_id, name)] == (value, status)


def test_fact_keys_do_not_collide_and_trend_is_a_difference(spark, small_dir):
    from meterwise.jobs import warehouse as W

    assert W.trip_fact_key_collisions(spark, small_dir).isEmpty()
    trend = W.dq_check_trend(spark, small_dir).filter(F.col("test_name") == "fact_trips_no_zero_passengers")
    rows = trend.orderBy("run_timestamp", "batch_id").collect()
    assert rows[0].CHANGE is None
    assert all(b.CHANGE == b.result_value - a.result_value for a, b in zip(rows, rows[1:]))


def test_two_empty_tables_have_equal_counts(spark):
    empty = spark.range(0)
    rows = Q.run_checks(spark, {"a": empty, "b": empty}, [Q.CountGapCheck("gap", "a", "b")]).collect()
    assert [tuple(r) for r in rows] == [("gap", 0, "PASS")]


def test_a_check_that_fails_while_running_leaves_the_others(spark):
    trips = spark.createDataFrame([(1,), (None,)], "VENDOR_SK int")
    checks = [
        Q.RowCheck("broken", "t", lambda: F.raise_error(F.lit("no value")).cast("boolean")),
        Q.RowCheck("no_null", "t", lambda: F.col("VENDOR_SK").isNull()),
    ]
    results = [tuple(r) for r in Q.check_results(spark, {"t": trips}, checks).collect()]
    assert results == [("broken", -1, "ERROR"), ("no_null", 1, "FAIL")]
