import datetime as dt

from pyspark.sql import functions as F

from meterwise.operators import trips as T
from meterwise.plans.silver import silver_trips, typed_trips

RAW_SCHEMA = (
    "VENDOR_ID int, PICKUP_DATETIME string, DROPOFF_DATETIME string, PASSENGER_COUNT string, "
    "TRIP_DISTANCE double, PICKUP_LOCATION_ID int, DROPOFF_LOCATION_ID int, PU_LOCATION_ID int, "
    "DO_LOCATION_ID int, RATE_CODE_ID int, PAYMENT_TYPE int, FARE_AMOUNT double, EXTRA double, "
    "SURCHARGE double, MTA_TAX double, TIP_AMOUNT double, TOLLS_AMOUNT double, TOTAL_AMOUNT double, "
    "CONGESTION_SURCHARGE double, _batch_id string, _loaded_at timestamp, _source_file string"
)

T0 = dt.datetime(2019, 2, 1, 2, 0)
T1 = dt.datetime(2019, 3, 1, 2, 0)


def row(vendor=1, pickup="2019-01-05 10:00:00", dropoff="2019-01-05 10:10:00", pax="1", dist=1.5, pu=10, do=20,
        pu_old=None, do_old=None, fare=8.5, extra=None, surcharge=0.5, total=10.0, batch="b1", loaded=T0):
    return (vendor, pickup, dropoff, pax, dist, pu, do, pu_old, do_old, 1, 1, fare, extra, surcharge, None, 1.0,
            0.0, total, None, batch, loaded, f"/landing/{batch}.csv")


def test_conform_prefers_current_names_and_keeps_values(spark):
    df = spark.createDataFrame(
        [row(pu=None, do=None, pu_old=3, do_old=4), row(pu=5, do=6, pu_old=7, do_old=8),
         row(extra=1.0, surcharge=None), row(pu=None, pu_old=None)],
        RAW_SCHEMA,
    )
    out = T.conform_trip_columns(df).collect()
    assert [(r.PICKUP_LOCATION_ID, r.DROPOFF_LOCATION_ID) for r in out] == [(3, 4), (5, 6), (10, 20), (None, 20)]
    assert [r.EXTRA for r in out] == [0.5, 0.5, 1.0, 0.5]
    assert T.conform_trip_columns(df).columns == T.TRIP_COLUMNS


def test_conform_accepts_missing_and_mixed_case_headers(spark):
    df = spark.createDataFrame([(1, "2019-01-05 10:00:00", 7, "b", T0, "f")],
                               "vendor_id int, PICKUP_DATETIME string, pu_location_id int, "
                               "_batch_id string, _loaded_at timestamp, _source_file string")
    out = T.conform_trip_columns(df).first()
    assert out.VENDOR_ID == 1 and out.PICKUP_LOCATION_ID == 7 and out.FARE_AMOUNT is None


def test_dedup_keeps_earliest_delivery_and_resolves_ties(spark):
    rows = [
        row(fare=9.0, batch="b2", loaded=T1),
        row(fare=8.5, batch="b1", loaded=T0),
        row(pickup="2019-01-06 10:00:00", fare=7.0, total=9.0),
        row(pickup="2019-01-06 10:00:00", fare=6.0, total=9.0),
        row(vendor=None, pickup="garbage", fare=1.0),
        row(vendor=None, pickup="also garbage", fare=2.0),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    out = sorted((r.PICKUP_DATETIME or dt.datetime.min, r.FARE_AMOUNT, r._batch_id)
                 for r in silver_trips(df).collect())
    assert out == [
        (dt.datetime.min, 1.0, "b1"),
        (dt.datetime(2019, 1, 5, 10, 0), 8.5, "b1"),
        (dt.datetime(2019, 1, 6, 10, 0), 6.0, "b1"),
    ]


def test_dedup_ignores_order_and_partitioning_and_is_idempotent(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/trip_records.parquet")
    once = T.dedup_trips(typed_trips(raw))
    shuffled = T.dedup_trips(typed_trips(raw.repartition(7, "FARE_AMOUNT").orderBy(F.rand(3))))
    twice = T.dedup_trips(once)
    assert once.exceptAll(shuffled).isEmpty() and shuffled.exceptAll(once).isEmpty()
    assert once.exceptAll(twice).isEmpty() and twice.count() == once.count()
    keys = once.groupBy(*[F.col(k).isNull().alias(f"n{k}") for k in T.TRIP_KEY] +
                        [F.coalesce(F.col(k).cast("string"), F.lit("")).alias(k) for k in T.TRIP_KEY]).count()
    assert keys.filter("count > 1").isEmpty()


def test_silver_derivations(spark):
    df = spark.createDataFrame([row(pickup="2019-01-05T23:59:30", dropoff="2019-01-06 00:01:10", fare=None)],
                               RAW_SCHEMA)
    r = silver_trips(df).first()
    assert (r.TRIP_DATE, r.PICKUP_HOUR, r.TRIP_DURATION_MIN, r.TIME_BLOCK, r.FARE_CATEGORY) == (
        dt.date(2019, 1, 5), 23, 1.67, "LATE_NIGHT", "PREMIUM")
