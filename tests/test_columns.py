import datetime as dt

from pyspark.sql import functions as F

from meterwise.functions import columns as C


def _one(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_timestamp_layouts(spark):
    texts = [
        "2019-01-05 10:11:12",
        "2019-01-05T10:11:12",
        "2019-01-05 10:11:12.250000",
        "2019-02-30 10:00:00",
        "31/12/2019 23:59",
        "not recorded",
        "",
        None,
        "2019-01-05",
        "2019-01-05 10:11:12+02:00",
    ]
    got = _one(spark, texts, "s string", C.parse_trip_timestamp("s").cast("string"))
    assert got[:3] == ["2019-01-05 10:11:12", "2019-01-05 10:11:12", "2019-01-05 10:11:12.25"]
    assert got[3:] == [None] * 7


def test_timestamp_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2019-03-01 00:30:00",)], "s string")
        row = df.select(
            C.utc_date(C.parse_trip_timestamp("s")).alias("d"), C.utc_hour(C.parse_trip_timestamp("s")).alias("h")
        ).first()
        assert row.d == dt.date(2019, 3, 1) and row.h == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_passenger_text(spark):
    # Made-up delivered texts, including a non-ASCII digit.
    texts = ["1", "1.0", " 7 ", "1.5", "-1", "", "NA", "abc", "١", None, "0", "2 "]
    got = _one(spark, texts, "s string", C.parse_passenger_count("s"))
    assert got == [1, 1, 7, 1, -1, None, None, None, None, None, 0, 2]


def test_time_block_edges(spark):
    hours = [4, 5, 8, 9, 11, 12, 14, 15, 17, 18, 20, 21, None]
    got = _one(spark, hours, "h int", C.time_block("h"))
    assert got == [
        "LATE_NIGHT", "EARLY_MORNING", "EARLY_MORNING", "MORNING", "MORNING", "AFTERNOON", "AFTERNOON",
        "EVENING", "EVENING", "NIGHT", "NIGHT", "LATE_NIGHT", "LATE_NIGHT",
    ]


def test_fare_category_edges(spark):
    fares = [-1.0, 0.0, 0.01, 10.0, 10.01, 30.0, 30.01, 60.0, 60.01, None, float("nan")]
    got = _one(spark, fares, "f double", C.fare_category("f"))
    assert got == [
        "ZERO_OR_NEGATIVE", "ZERO_OR_NEGATIVE", "LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "PREMIUM",
        "PREMIUM", "PREMIUM",
    ]


def test_duration_minutes(spark):
    df = spark.createDataFrame(
        [("2019-01-01 10:00:00", "2019-01-01 10:01:40"), ("2019-01-01 10:01:00", "2019-01-01 10:00:00"),
         ("2019-01-01 10:00:00.900", "2019-01-01 10:00:30.100")],
        "a string, b string",
    )
    got = [r[0] for r in df.select(
        C.duration_minutes(C.parse_trip_timestamp("a"), C.parse_trip_timestamp("b"))).collect()]
    assert got == [1.67, -1.0, 0.5]


def test_ratio_half_up_is_exact(spark):
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (1, 3), (2, 3), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(C.ratio_half_up("n", "d", 2)).collect()]
    assert got == [1.01, -1.01, 0.33, 0.67, None]


def test_money_sums_in_hundredths(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,)], "x double")
    assert df.agg(C.money(C.sum_money("x"))).first()[0] == 0.3
    assert df.filter(F.col("x").isNull()).agg(C.sum_money("x")).first()[0] is None


def test_text_with_a_line_break_at_its_end_is_unreadable(spark):
    row = spark.createDataFrame([("1\n", "2019-03-01 10:00:00\n")], "p string, t string")
    assert tuple(row.select(C.parse_passenger_count("p"), C.parse_trip_timestamp("t")).first()) == (None, None)
