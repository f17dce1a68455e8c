"""Landing, export, serving reload and audit-log storage behaviour."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterwise.plans import pipeline as P
from meterwise.sources import export as X
from meterwise.sources import landing as L

T0 = dt.datetime(2020, 1, 1)


def test_export_fails_before_writing_when_a_table_is_missing(spark, tmp_path):
    dest = tmp_path / "export"
    with pytest.raises(X.MissingTable):
        X.export_tables({"a": spark.range(3), "b": None}, str(dest))
    assert not dest.exists()


def test_serving_reload_matches_columns_by_name_ignoring_case(spark, tmp_path):
    src1 = str(tmp_path / "v1")
    spark.createDataFrame([(1, "x", 2.5)], "ID int, NAME string, AMOUNT double").write.parquet(src1)
    store = X.ServingStore(spark, str(tmp_path / "serving"))
    assert store.reload({"t": src1}).first().row_count == 1
    src2 = str(tmp_path / "v2")
    spark.createDataFrame([("y", 7, "extra"), ("z", 8, "extra")], "name string, id long, other string").write.parquet(src2)
    store.reload({"t": src2})
    rows = sorted(tuple(r) for r in store.table("t").collect())
    assert store.table("t").columns == ["ID", "NAME", "AMOUNT"]
    assert rows == [(7, "y", None), (8, "z", None)]
    assert sorted(tuple(r) for r in spark.table("t").collect()) == rows


def test_dq_log_accepts_new_columns(spark, tmp_path):
    store = P.WarehouseStore(spark, str(tmp_path / "wh"))
    first = spark.createDataFrame([("c1", 0, "PASS")], "test_name string, result_value bigint, status string")
    store.append_dq_log(first, "b1", T0)
    second = first.withColumn("severity", F.lit("high"))
    store.append_dq_log(second, "b2", T0)
    log = {r.batch_id: r for r in store.dq_log().collect()}
    assert log["b1"].severity is None and log["b2"].severity == "high"


def test_lookup_csv_with_crlf_keeps_padding(spark, tmp_path):
    # Made-up lookup file with CRLF line ends, padding spaces and a tab.
    path = tmp_path / "rate_codes.csv"
    path.write_bytes(b"RATE_CODE_ID,RATE_CODE_NAME\r\n1, Standard \r\n2,Shared\t\r\n2,Shared\t\r\n")
    out = L.ingest_lookups(spark, {"rate_codes": str(path)}, str(tmp_path / "raw"))
    assert sorted(r.row_text for r in out.collect()) == ["1| Standard ", "2|Shared\t", "2|Shared\t"]
    again = L.ingest_lookups(spark, {"rate_codes": str(path)}, str(tmp_path / "raw"))
    assert again.count() == 3


def test_relanding_a_batch_replaces_it(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/trip_records.parquet")
    batch = raw.select("_batch_id").first()[0]
    rows = raw.filter(F.col("_batch_id") == batch)
    root = str(tmp_path / "raw")
    L.land_trip_batch(rows, root, batch, T0)
    L.land_trip_batch(rows, root, batch, T0)
    L.land_trip_batch(raw.filter(F.col("_batch_id") != batch).limit(5), root, "007", T0)
    landed = L.read_raw_trips(spark, root)
    assert landed.filter(F.col("_batch_id") == batch).count() == rows.count()
    assert landed.filter(F.col("_batch_id") == "007").count() == 5
