"""Structured Streaming jobs over arriving trip deliveries.

Every query keeps its progress in a checkpoint folder, so stopping and
restarting it neither loses nor repeats a delivery.  Jobs run with the
``availableNow`` trigger: each run processes whatever has arrived (one file
per micro-batch where order matters) and stops; running again later resumes
from the checkpoint.  Sinks are either the exactly-once Parquet file sink or
``foreachBatch`` writers whose writes are idempotent (partition replacement),
so a replayed micro-batch cannot double anything.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterwise.functions.columns import utc_date
from meterwise.operators import quality as Q
from meterwise.operators.trips import derive_trip_attributes
from meterwise.plans import incremental as I
from meterwise.plans.silver import typed_trips
from meterwise.session import run_concurrently
from meterwise.sources import landing as L

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
FILES_AT_ONCE = 16

WINDOW = "15 minutes"


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Landing folder -> raw layer.


def batch_of_file(path: str) -> str:
    """The batch id that a delivered file is named after: ``b1`` for ``.../b1.csv`` or ``.../b1.csv.gz``."""
    return re.sub(r"\.csv(\.\w+)?$", "", path.rsplit("/", 1)[-1])


def run_raw_ingest(
    spark: SparkSession, landing: str, raw_root: str, checkpoint: str, loaded_at_by_batch: dict[str, dt.datetime]
) -> None:
    """Land every newly arrived CSV file of ``landing`` in the raw table, as the batch it is named after.

    The stream keeps track of the files; each is read by its own header, so
    deliveries may order, lack or capitalise columns in their own way.  A file
    replaces its batch's partition, so landing it again after a failure
    doubles nothing.  Files without rows are passed over.
    """

    def land_files(batch_id: str, paths: list[str]) -> None:
        for path in paths:
            try:
                L.land_trip_batch(L.read_csv_text(spark, path), raw_root, batch_id, loaded_at_by_batch.get(batch_id))
            except L.EmptyDelivery:
                continue

    def land(arrived: DataFrame, epoch: int) -> None:
        files: dict[str, list[str]] = {}
        for (path,) in arrived.collect():
            files.setdefault(batch_of_file(path), []).append(path)
        run_concurrently({b: (lambda b=b, paths=paths: land_files(b, paths)) for b, paths in files.items()})

    files = spark.readStream.schema(FILE_SCHEMA).format("binaryFile").option("maxFilesPerTrigger", FILES_AT_ONCE)
    _run(files.load(landing).select("path").writeStream.foreachBatch(land), checkpoint)


# Raw rows -> silver upsert and 15-minute window counts.


def raw_row_stream(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Raw trip rows arriving as Parquet files in ``source``; each run takes what has arrived."""
    return spark.readStream.schema(schema).parquet(source)


def window_counts(silver: DataFrame) -> DataFrame:
    """Trips per pickup zone and 15-minute pickup window (windows aligned to the epoch, so to midnight).

    Grouped within the silver month partition too: a window lies inside one
    UTC day, so it never spans two partitions.
    """
    w = F.window("PICKUP_DATETIME", WINDOW)
    return (
        silver.filter(F.col("PICKUP_DATETIME").isNotNull())
        .groupBy(I.MONTH_PART, "PICKUP_LOCATION_ID", w.alias("_w"))
        .agg(F.count(F.lit(1)).alias("TRIPS"))
        .select(
            "PICKUP_LOCATION_ID",
            F.col("_w.start").alias("WINDOW_START"),
            F.col("_w.end").alias("WINDOW_END"),
            "TRIPS",
            I.MONTH_PART,
        )
    )


def run_silver_upsert(
    spark: SparkSession,
    source: str,
    schema: StructType,
    silver_path: str,
    counts_path: str | None,
    checkpoint: str,
    staging: str,
) -> None:
    """Merge each micro-batch into silver by trip key (earliest delivery wins) and, when
    ``counts_path`` is given, recompute the window counts of the trip months it touched.

    Both writes replace whole month partitions from the merged silver state,
    so replaying a micro-batch after a failure gives the same tables.
    """

    def merge(batch: DataFrame, epoch: int) -> None:
        rows = derive_trip_attributes(typed_trips(batch))
        months = I.merge_into_silver(spark, silver_path, rows, staging)
        if counts_path and months:
            silver = spark.read.parquet(silver_path).filter(F.col(I.MONTH_PART).isin(months))
            counts = window_counts(silver)
            (
                counts.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(I.MONTH_PART)
                .parquet(counts_path)
            )

    _run(raw_row_stream(spark, source, schema).writeStream.foreachBatch(merge), checkpoint)


# Watermarked counts.


def run_watermarked_counts(
    spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str, lateness: str = "1 day"
) -> None:
    """15-minute pickup counts per zone with a watermark on pickup time.

    Repeated deliveries of a trip within the watermark count once; trips
    whose pickup is older than the watermark when they arrive are dropped,
    and a window's state is freed (and the window emitted) once the watermark
    passes its end.  A pickup later than its own load time is a wrong date; it is
    left out, or it would move the watermark past all trips still to come.
    """
    typed = typed_trips(raw_row_stream(spark, source, schema)).filter(F.col("PICKUP_DATETIME") <= F.col("_loaded_at"))
    counted = (
        typed.withWatermark("PICKUP_DATETIME", lateness)
        .dropDuplicatesWithinWatermark(
            ["VENDOR_ID", "PICKUP_DATETIME", "DROPOFF_DATETIME", "PICKUP_LOCATION_ID", "DROPOFF_LOCATION_ID"]
        )
        .groupBy("PICKUP_LOCATION_ID", F.window("PICKUP_DATETIME", WINDOW).alias("_w"))
        .agg(F.count(F.lit(1)).alias("TRIPS"))
        .select(
            "PICKUP_LOCATION_ID",
            F.col("_w.start").alias("WINDOW_START"),
            F.col("_w.end").alias("WINDOW_END"),
            "TRIPS",
        )
    )
    _run(counted.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)


# Running rule violations per batch.


def run_dq_monitor(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str) -> None:
    """Running per-batch row counts and rule violations (repeats counted), updated per micro-batch.

    The aggregate keeps its running totals in the checkpointed state; each
    micro-batch replaces the partitions of the batches it updated, so the
    table always holds the latest totals exactly once.
    """
    rules = Q.row_rules()
    typed = typed_trips(raw_row_stream(spark, source, schema)).withColumn(
        "TRIP_DATE", utc_date("PICKUP_DATETIME")
    )
    running = typed.groupBy("_batch_id").agg(
        F.count(F.lit(1)).alias("ROWS"), *[F.count_if(p).alias(n) for n, p in rules.items()]
    )

    def write(batch: DataFrame, epoch: int) -> None:
        (
            batch.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch_id")
            .parquet(out)
        )

    _run(running.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def dq_monitor_table(spark: SparkSession, out: str) -> DataFrame:
    names = list(Q.row_rules())
    return spark.read.parquet(out).unpivot(["_batch_id", "ROWS"], names, "rule_name", "VIOLATIONS").select(
        "_batch_id", "rule_name", F.col("VIOLATIONS").cast("bigint"), F.col("ROWS").cast("bigint")
    )
