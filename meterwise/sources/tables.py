"""Reading the delivered tables by name from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.plans.lazy import LazyTables
from meterwise.session import fresh_dir

LOOKUP_TABLES = ["taxi_vendors", "vendor_name_changes", "taxi_zones", "rate_codes", "payment_types"]
TRIP_TABLE = "trip_records"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class RawTables(LazyTables):
    """The raw trip rows and the five delivered lookups (each read on first use)."""

    names = ("trips", "vendors", "vendor_changes", "zones", "rate_codes", "payment_types")

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        def reader(name: str):
            return lambda: read_table(spark, data_dir, name)

        return cls(
            trips=reader(TRIP_TABLE),
            vendors=reader("taxi_vendors"),
            vendor_changes=reader("vendor_name_changes"),
            zones=reader("taxi_zones"),
            rate_codes=reader("rate_codes"),
            payment_types=reader("payment_types"),
        )

    def with_trips(self, trips: DataFrame) -> "RawTables":
        return self.replaced(trips=trips)


def by_batch(deliveries: DataFrame) -> Callable[[str], DataFrame]:
    """Store raw trip rows apart by batch, in one pass; the result gives one batch's rows without reading the others."""
    spark, batch = deliveries.sparkSession, F.xxhash64(F.col("_batch_id").cast("string"))
    rows, path = deliveries.withColumn("_delivery", batch), fresh_dir(deliveries.sparkSession, "deliveries")
    rows.write.partitionBy("_delivery").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)

    def rows_of(batch_id: str) -> DataFrame:
        own = (F.col("_delivery") == F.xxhash64(F.lit(batch_id))) & (F.col("_batch_id") == batch_id)
        return stored.filter(own).drop("_delivery")

    return rows_of


def by_load_day(deliveries: DataFrame, period: str = "yyyy-MM-dd") -> Iterator[tuple[str, DataFrame]]:
    """Raw trip rows of one load day, or of one longer ``period``, after the other, stored apart in one pass."""
    spark, path = deliveries.sparkSession, fresh_dir(deliveries.sparkSession, "deliveries")
    day = F.coalesce(F.date_format("_loaded_at", period), F.lit("none"))
    rows = deliveries.withColumn("_load_day", day)
    rows.write.partitionBy("_load_day").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)
    for (loaded,) in sorted(stored.select("_load_day").distinct().collect()):
        yield loaded, stored.filter(F.col("_load_day") == loaded).drop("_load_day")
