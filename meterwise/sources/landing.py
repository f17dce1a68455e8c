"""Landing delivered CSV files into the raw layer, with lineage.

The raw trip table is Parquet partitioned by ``_batch_id``.  Every trip
column is kept as delivered text, so batches with drifting headers and types
share one schema; typing happens in silver.  A batch's partition is replaced
as a whole, so reloading a batch never doubles its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators.trips import RAW_TRIP_COLUMNS, unique_columns
from meterwise.session import run_concurrently

LOOKUP_COLUMNS = {
    "taxi_vendors": ["VENDOR_ID", "VENDOR_NAME", "VENDOR_CODE"],
    "vendor_name_changes": ["VENDOR_ID", "OLD_NAME", "NEW_NAME", "CHANGE_DATE", "CHANGE_REASON"],
    "taxi_zones": ["LOCATION_ID", "ZONE_NAME", "BOROUGH"],
    "rate_codes": ["RATE_CODE_ID", "RATE_CODE_NAME"],
    "payment_types": ["PAYMENT_TYPE_ID", "PAYMENT_TYPE_NAME"],
}


class EmptyDelivery(ValueError):
    """A delivered file with no data rows."""


# Never found in delivered text; set as the reader's NULL marker so that only a
# missing (unquoted empty) field reads as NULL and a quoted empty text stays "".
NO_NULL_MARKER = "\u0000"

CSV_TEXT_OPTIONS = {
    "header": True,
    "inferSchema": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": NO_NULL_MARKER,
}


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header row, every column as text, plus its full path as ``_source_file``.

    Padding spaces and tabs are kept; an empty field reads as NULL and a
    quoted empty text as an empty string.
    """
    df = spark.read.options(**CSV_TEXT_OPTIONS).csv(path)
    return df.withColumn("_source_file", F.col("_metadata.file_path"))


def delivered_trip_text(df: DataFrame) -> DataFrame:
    """Delivered trip rows as text in the canonical raw header order, matched by name ignoring case.

    Missing headers read as NULL; unknown headers are dropped; lineage columns
    present on the input are kept.  Doubles are written in their shortest
    round-trip text, as a delivered file would carry them.
    """
    src = unique_columns(df)
    present = {c.upper(): c for c in src.columns}
    cols = [
        (F.col(present[c]).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
        for c in RAW_TRIP_COLUMNS
    ]
    keep = [c for c in ("_batch_id", "_loaded_at", "_source_file") if c in src.columns]
    return src.select(*cols, *keep)


def with_lineage(df: DataFrame, batch_id: str, loaded_at: dt.datetime, source_file: str | None = None) -> DataFrame:
    """Stamp batch id, load time and source path (from the file read unless given)."""
    src = F.lit(source_file) if source_file is not None else F.col("_source_file")
    return df.withColumns(
        {
            "_batch_id": F.lit(batch_id),
            "_loaded_at": F.lit(loaded_at).cast("timestamp"),
            "_source_file": src.cast("string"),
        }
    )


def land_trip_batch(
    delivered: DataFrame,
    raw_root: str,
    batch_id: str,
    loaded_at: dt.datetime,
    source_file: str | None = None,
) -> str:
    """Replace batch ``batch_id`` in the raw trip table with the delivered rows.

    An empty delivery raises before anything is written.  The batch's
    partition folder is overwritten directly, so a rerun replaces, never
    appends, and other batches are untouched.  Returns the partition path.
    """
    rows = with_lineage(delivered_trip_text(delivered), batch_id, loaded_at, source_file)
    if rows.isEmpty():
        raise EmptyDelivery(f"delivery for batch {batch_id} has no rows")
    path = f"{raw_root.rstrip('/')}/_batch_id={batch_id}"
    rows.drop("_batch_id").select(*RAW_TRIP_COLUMNS, "_loaded_at", "_source_file").write.mode("overwrite").parquet(
        path
    )
    return path


def empty_trip_batch(landed: DataFrame, raw_root: str, batch_id: str) -> None:
    """Leave batch ``batch_id`` of the raw trip table without rows."""
    none = landed.limit(0).drop("_batch_id")
    none.write.mode("overwrite").parquet(f"{raw_root.rstrip('/')}/_batch_id={batch_id}")


def read_raw_trips(spark: SparkSession, raw_root: str, folder: str | None = None) -> DataFrame:
    """All landed batches, or the one in ``folder``; ``_batch_id`` comes from the partition folders, as text."""
    texts = ", ".join(f"{c} string" for c in [*RAW_TRIP_COLUMNS, "_source_file", "_batch_id"])
    rows = spark.read.schema(f"{texts}, _loaded_at timestamp").option("basePath", raw_root).parquet(folder or raw_root)
    return rows.select(*RAW_TRIP_COLUMNS, "_batch_id", "_loaded_at", "_source_file")


def ingest_trip_csv(
    spark: SparkSession, csv_path: str, raw_root: str, batch_id: str, loaded_at: dt.datetime
) -> DataFrame:
    """Land one delivered trip CSV (read by header name) and return the batch's raw rows."""
    return read_raw_trips(spark, raw_root, land_trip_batch(read_csv_text(spark, csv_path), raw_root, batch_id, loaded_at))


def lookup_text(df: DataFrame, name: str) -> DataFrame:
    """A lookup's rows as text in its delivered header order (missing headers NULL)."""
    present = {c.upper(): c for c in df.columns}
    return df.select(
        *[
            (F.col(present[c]).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
            for c in LOOKUP_COLUMNS[name]
        ]
    )


def ingest_lookups(spark: SparkSession, csv_paths: dict[str, str], raw_root: str) -> DataFrame:
    """Replace each raw lookup table from its delivered CSV file.

    Returns one row per (table, lookup row) with the row's values joined by
    '|' in header order, NULL written as empty.  All five files are read and
    checked before any table is replaced.
    """
    frames = {}
    for name, path in csv_paths.items():
        if name not in LOOKUP_COLUMNS:
            raise ValueError(f"unknown lookup {name}")
        frames[name] = lookup_text(read_csv_text(spark, path), name)
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{raw_root.rstrip('/')}/{name}")
    out = None
    for name in frames:
        stored = spark.read.parquet(f"{raw_root.rstrip('/')}/{name}")
        part = stored.select(
            F.lit(name).alias("table"),
            F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in LOOKUP_COLUMNS[name]]).alias("row_text"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def land_lookup_tables(lookups: dict[str, DataFrame], raw_root: str) -> None:
    """Replace the raw lookups from already-read tables (values stored as text), as concurrent jobs."""
    run_concurrently(
        {
            name: (lambda name=name, df=df: lookup_text(df, name).write.mode("overwrite").parquet(
                f"{raw_root.rstrip('/')}/{name}"))
            for name, df in lookups.items()
        }
    )


def read_raw_lookup(spark: SparkSession, raw_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{raw_root.rstrip('/')}/{name}")
