import datetime as dt

from pyspark.sql import functions as F

from meterwise.operators import dimensions as D
from meterwise.operators import lookups as L

D0, D9 = dt.date(1900, 1, 1), dt.date(9999, 12, 31)


def _changes(spark, rows):
    return L.silver_vendor_changes(spark.createDataFrame(
        rows, "VENDOR_ID int, OLD_NAME string, NEW_NAME string, CHANGE_DATE string, CHANGE_REASON string"))


def test_scd2_zero_one_two_changes_and_unknown_vendor(spark):
    members = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "VENDOR_ID int, VENDOR_NAME string")
    changes = _changes(spark, [
        (2, "B", "B2", "2019-03-01", "r"),
        (3, "C", "C2", "2019-02-10", "r"),
        (3, "C2", " C3 ", "2019-04-15", "r"),
        (9, "X", "Y", "2019-01-01", "unknown vendor"),
        (1, "A", "Z", "01/08/2019", "unreadable date"),
    ])
    got = [tuple(r) for r in D.scd2_versions(members, changes).orderBy("VENDOR_SK").collect()]
    assert got == [
        (1, "A", D0, D9, 1, 1, 1),
        (2, "B", D0, dt.date(2019, 2, 28), 0, 1, 2),
        (2, "B2", dt.date(2019, 3, 1), D9, 1, 2, 3),
        (3, "C", D0, dt.date(2019, 2, 9), 0, 1, 4),
        (3, "C2", dt.date(2019, 2, 10), dt.date(2019, 4, 14), 0, 2, 5),
        (3, "C3", dt.date(2019, 4, 15), D9, 1, 3, 6),
    ]


def test_point_in_time_join_edges(spark):
    members = spark.createDataFrame([(2, "B")], "VENDOR_ID int, VENDOR_NAME string")
    versions = D.scd2_versions(members, _changes(spark, [(2, "B", "B2", "2019-03-01", "r")]))
    trips = spark.createDataFrame(
        [(1, 2, dt.date(2019, 2, 28)), (2, 2, dt.date(2019, 3, 1)), (3, 2, None), (4, None, dt.date(2019, 3, 1)),
         (5, 7, dt.date(2019, 3, 1))],
        "id int, VENDOR_ID int, TRIP_DATE date",
    )
    out = D.point_in_time_join(trips, versions, "VENDOR_ID", "TRIP_DATE", ["VENDOR_NAME"]).orderBy("id").collect()
    assert [r.VENDOR_NAME for r in out] == ["B", "B2", None, None, None]


def test_lookup_cleaning_trims_spaces_only_and_keeps_one_row(spark):
    # Made-up lookup rows with padding, a tab and a repeated key.
    zones = spark.createDataFrame(
        [(1, " Alpha ", "North"), (1, "Alpha", "North"), (2, "Beta\t", None), (None, "x", "y")],
        "LOCATION_ID int, ZONE_NAME string, BOROUGH string",
    )
    got = sorted(tuple(r) for r in L.silver_zones(zones).collect())
    assert got == [(1, "Alpha", "North"), (2, "Beta\t", None)]


def test_dense_key_and_row_key(spark):
    df = spark.createDataFrame([(30,), (10,), (20,)], "k int")
    assert [tuple(r) for r in D.dense_key(df, ["k"], "sk").orderBy("k").collect()] == [(10, 1), (20, 2), (30, 3)]
    a = spark.createDataFrame([(None, 1), (1, None)], "a int, b int").select(D.row_key(["a", "b"])).collect()
    assert a[0][0] != a[1][0]
    assert F is not None


def test_vendor_versions_tile_time_with_one_current_row(spark, small_dir):
    from meterwise.jobs import warehouse as W

    versions = W.dim_vendor_scd2(spark, small_dir).orderBy("VENDOR_ID", "EFFECTIVE_DATE").collect()
    by_vendor = {}
    for v in versions:
        by_vendor.setdefault(v.VENDOR_ID, []).append(v)
    for rows in by_vendor.values():
        assert rows[0].EFFECTIVE_DATE == D0 and rows[-1].END_DATE == D9
        assert [r.IS_CURRENT for r in rows] == [0] * (len(rows) - 1) + [1]
        for a, b in zip(rows, rows[1:]):
            assert (b.EFFECTIVE_DATE - a.END_DATE).days == 1
    assert sorted(v.VENDOR_SK for v in versions) == list(range(1, len(versions) + 1))


def test_daily_summary_reconciles_with_fact(spark, small_dir):
    from meterwise.jobs import warehouse as W

    rows = W.daily_summary_reconciliation(spark, small_dir).collect()
    assert rows and all(r.MATCHES for r in rows)
    assert sum(r.SUMMARY_TRIPS for r in rows) == W.silver_trips(spark, small_dir).count()
