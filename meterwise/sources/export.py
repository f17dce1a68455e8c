"""Export of gold tables as Parquet, the export manifest, and the serving reload.

Exports are written in parallel (one folder per table, as many files as the
data has partitions); nothing is funnelled through one task.  Serving tables
are versioned folders plus an append-only pointer table, so a reload becomes
visible in one step: the pointer row is written only after all eight tables
are in place, and readers always follow the newest pointer.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterwise.session import run_concurrently
from meterwise.sources.versions import NO_MONTH, TableVersions


class MissingTable(RuntimeError):
    """An export or reload source that does not exist."""


def export_tables(tables: dict[str, DataFrame | None], dest: str) -> dict[str, str]:
    """Write each table to ``dest/<name>``; fail before writing anything if one is missing.

    Each source is analysed first, so a table that does not exist (or cannot
    be resolved) stops the export while the destination is still untouched.
    """
    missing = []
    for name, df in tables.items():
        if df is None:
            missing.append(name)
            continue
        try:
            df.schema
        except AnalysisException:
            missing.append(name)
    if missing:
        raise MissingTable(f"cannot export, missing tables: {', '.join(sorted(missing))}")
    paths = {name: f"{dest.rstrip('/')}/{name}" for name in tables}
    run_concurrently(
        {name: (lambda name=name, df=df: df.write.mode("overwrite").parquet(paths[name])) for name, df in tables.items()}
    )
    return paths


def exported_summary(spark: SparkSession, dest: str, names: list[str]) -> DataFrame:
    """Read the export back: table name, row count and column names per table."""
    out = None
    for name in names:
        df = spark.read.parquet(f"{dest.rstrip('/')}/{name}")
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def export_manifest(spark: SparkSession, dest: str) -> DataFrame:
    """Every exported Parquet data file: table folder, full path and size in KB (1 decimal, half up).

    Only file metadata is read (the binary content column is pruned).
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.parquet")
        .load(dest)
        .select("path", "length")
    )
    table = F.element_at(F.split(F.col("path"), "/"), -2)
    kb = F.round(F.col("length").cast("decimal(20,0)") / F.lit(1024), 1).cast("double")
    return files.select(table.alias("table_name"), F.col("path").alias("file_path"), kb.alias("size_kb"))


FACT = "fact_trips"
EXPORT_MONTH = "TRIP_MONTH"
EXPORT_LOG = (
    "sequence long, version long, batch_id string, complete boolean, written array<string>, "
    "months array<struct<month:string,row_count:long,hash:decimal(38,0),paths:array<string>>>"
)


def fingerprints(rows: DataFrame, month: Column) -> dict[str, tuple]:
    """Row count and an order-independent hash of each month's rows; at most one entry for each calendar month."""
    names = sorted(rows.columns)
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in names])
    total = F.sum(F.xxhash64(*names, nulls).cast("decimal(38,0)"))
    return {r[0]: (r[1], r[2]) for r in rows.groupBy(month).agg(F.count(F.lit(1)), total).collect()}


def last_export(spark: SparkSession, dest: str, complete: bool | None = None) -> Row | None:
    """The newest entry of a destination's export log; only one that says ``complete`` promises whole tables."""
    try:
        log = spark.read.parquet(f"{dest}/_exports")
    except AnalysisException:
        return None
    return (log if complete is None else log.filter(F.col("complete") == complete)).orderBy(F.desc("sequence")).first()


def export_changes(tables: TableVersions, dest: str) -> list[str | None]:
    """Export the current version of the served tables; of the fact, only months whose rows changed.

    ``dest/fact_trips`` is kept by month of the trip date and the other tables are
    written whole.  The log says that an export began before the first file is
    touched, and that it is complete after the last, so a failed one never looks
    current; the next one repeats its months.  Returns the months written.
    """
    spark, current = tables.spark, tables.newest()
    last, done = last_export(spark, dest), last_export(spark, dest, complete=True)
    if current is None or (last is not None and last.complete and last.version == current.sequence):
        return []
    paths: dict[str, list[str]] = {}
    for part in tables.parts(FACT, current):
        paths.setdefault(part.month, []).append(part.path)
    known = {m.month: m for m in done.months} if done else {}
    doubtful = set() if last is None or last.complete else set(last.written)
    new_files = {m for m in paths if m not in known or sorted(known[m].paths) != sorted(paths[m])}
    text_month = F.date_format("TRIP_DATE", "yyyy-MM")
    fact = tables.table(FACT, new_files, current)
    found = {} if fact is None else fingerprints(fact, F.coalesce(text_month, F.lit(NO_MONTH)))
    prints = {m: (known[m].row_count, known[m].hash) for m in set(paths) & set(known)} | found
    changed = {m for m in found if m not in known or found[m] != (known[m].row_count, known[m].hash)}
    gone = (set(known) | doubtful) - set(paths)
    written = sorted(changed | gone | doubtful)
    sequence = last.sequence + 1 if last else 1
    months = [(m, *prints[m], paths[m]) for m in sorted(prints)]

    def log(number: int, complete: bool) -> None:
        row = (number, current.sequence, current.batch_id, complete, written, months)
        spark.createDataFrame([row], EXPORT_LOG).coalesce(1).write.mode("append").parquet(f"{dest}/_exports")

    def write_fact() -> None:
        rows = tables.table(FACT, set(written) - gone, current)
        if rows is not None:
            by_month = rows.withColumn(EXPORT_MONTH, text_month).hint("rebalance", EXPORT_MONTH)
            dynamic = by_month.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            dynamic.partitionBy(EXPORT_MONTH).parquet(f"{dest}/{FACT}")
        for month in gone:
            folder = "__HIVE_DEFAULT_PARTITION__" if month == NO_MONTH else month
            empty = spark.createDataFrame([], tables.table(FACT, version=current).schema)
            empty.write.mode("overwrite").parquet(f"{dest}/{FACT}/{EXPORT_MONTH}={folder}")

    log(sequence, False)
    others = sorted({p.table for p in tables.parts(version=current)} - {FACT})
    writes = {n: (lambda n=n: tables.table(n, version=current).write.mode("overwrite").parquet(f"{dest}/{n}")) for n in others}
    run_concurrently(writes | {FACT: write_fact})
    log(sequence + 1, True)
    return [None if m == NO_MONTH else m for m in written]


def exported_months(spark: SparkSession, dest: str) -> DataFrame:
    """Which batch exported which fact months, and how many rows each had then (a month left empty has none)."""
    log = spark.read.parquet(f"{dest}/_exports").filter("complete")
    written = log.select("batch_id", F.explode("written").alias("month"), "months")
    found = F.filter("months", lambda m: m["month"] == F.col("month"))
    return written.select(
        F.col("batch_id").alias("BATCH_ID"),
        F.nullif("month", F.lit(NO_MONTH)).alias("TRIP_MONTH"),
        F.coalesce(F.get(found, F.lit(0))["row_count"], F.lit(0)).cast("long").alias("ROW_COUNT"),
    )


def conform_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` taken from ``df`` by name ignoring case, cast to the target types;
    missing columns are NULL, extra columns are dropped."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        value = F.col(src).try_cast(field.dataType) if src is not None else F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


class ServingStore:
    """Serving tables under ``root``: ``<root>/<table>/v=<version>`` plus ``<root>/_versions``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def pointer_path(self) -> str:
        return f"{self.root}/_versions"

    def current_version(self) -> str | None:
        try:
            latest = (
                self.spark.read.parquet(self.pointer_path)
                .orderBy(F.col("published_at").desc(), F.col("version").desc())
                .select("version")
                .first()
            )
        except AnalysisException:
            return None
        return latest[0] if latest else None

    def table(self, name: str, version: str | None = None) -> DataFrame | None:
        v = version or self.current_version()
        if v is None:
            return None
        try:
            return self.spark.read.parquet(f"{self.root}/{name}/v={v}")
        except AnalysisException:
            return None

    def reload(self, sources: dict[str, str], publish_time: dt.datetime | None = None) -> DataFrame:
        """Reload every serving table from its Parquet source and publish them together.

        All sources are resolved first.  An existing serving table keeps its
        schema (columns matched by name ignoring case, cast, NULL-filled,
        extras dropped); a new one takes the schema of its files.  The new
        version becomes current only when the pointer row is appended, after
        every table is written.  Returns (table_name, row_count) and registers
        one temporary view per table.
        """
        resolved = {}
        for name, path in sources.items():
            try:
                resolved[name] = self.spark.read.parquet(path)
            except AnalysisException as exc:
                raise MissingTable(f"serving source for {name} not found at {path}") from exc
        previous = self.current_version()
        version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        targets = {}
        for name, df in resolved.items():
            old = self.table(name, previous) if previous else None
            targets[name] = conform_to(df, old.schema) if old is not None else df
        run_concurrently(
            {
                name: (lambda name=name, df=df: df.write.mode("overwrite").parquet(f"{self.root}/{name}/v={version}"))
                for name, df in targets.items()
            }
        )
        stamp = publish_time or dt.datetime.now(dt.timezone.utc)
        self.spark.createDataFrame(
            [(version, stamp)], "version string, published_at timestamp"
        ).write.mode("append").parquet(self.pointer_path)
        return self.publish_views(list(sources))

    def publish_views(self, names: list[str]) -> DataFrame:
        version = self.current_version()
        out = None
        for name in names:
            df = self.table(name, version)
            df.createOrReplaceTempView(name)
            part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            out = part if out is None else out.unionByName(part)
        return out
