"""Versions of a set of tables that share their unchanged files.

A table is stored in parts: folders that are written once and never changed.
Each holds rows of one month, or of a table that is not kept by month.  A version
is one row of an append-only log that names the parts of every table, so all
tables switch together, an unfinished run is never visible, and a version costs
only the parts that are new in it.  One run at a time may publish.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

MONTH = "_trip_month"
#: The month of rows without a date.
NO_MONTH = "none"
#: The month of tables that are stored whole.
WHOLE = ""
LOG_SCHEMA = (
    "sequence long, run_id string, batch_id string, published_at timestamp, source string, "
    "parts array<struct<table:string,month:string,path:string>>"
)


class Part(NamedTuple):
    table: str
    month: str
    path: str


class VersionNotAvailable(RuntimeError):
    """The version asked for was never published, or its data has been deleted."""


class TableVersions:
    """Versioned tables below ``root``; the folders of the parts that this object wrote are in ``made``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.made: set[str] = set()

    def _stored(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException:
            return None

    def newest(self, batch_id: str | None = None) -> Row | None:
        """The log row of the newest version, or of the newest that ``batch_id`` published."""
        log = self._stored("_versions")
        if log is None:
            return None
        return (log if batch_id is None else log.filter(F.col("batch_id") == batch_id)).orderBy(F.desc("sequence")).first()

    def version(self, sequence: int) -> Row | None:
        """The log row of one version."""
        log = self._stored("_versions")
        return None if log is None else log.filter(F.col("sequence") == sequence).first()

    def parts(self, table: str | None = None, version: Row | None = None) -> list[Part]:
        row = version or self.newest()
        return [Part(*p) for p in (row.parts if row else []) if table in (None, p.table)]

    def table(self, name: str, months: Iterable[str] | None = None, version: Row | None = None) -> DataFrame | None:
        """The rows of a table, or of some of its months; None if there are none such."""
        wanted = None if months is None else set(months)
        return self.read(p for p in self.parts(name, version) if wanted is None or p.month in wanted)

    def read(self, parts: Iterable[Part]) -> DataFrame | None:
        paths = [p.path for p in parts]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, name: str, rows: DataFrame) -> list[Part]:
        """Store ``rows`` in new parts, one for each month if they have a month column."""
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        if MONTH in rows.columns:
            rows.hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(folder)
            parts = [Part(name, month, f"{folder}/{MONTH}={month}") for month in self._months_written(folder, rows)]
        else:
            rows.write.parquet(folder)
            parts = [Part(name, WHOLE, folder)]
        self.made.update(p.path for p in parts)
        return parts

    def _months_written(self, folder: str, rows: DataFrame) -> list[str]:
        """The months of a new folder; at most one for each calendar month."""
        stored = self.spark.read.schema(rows.schema).parquet(folder)
        return sorted(r[0] for r in stored.select(MONTH).distinct().collect())

    def publish(self, parts: Iterable[Part], run_id: str, batch_id: str, at: dt.datetime, source: str = "") -> Row:
        """Make ``parts`` the current version.  ``source`` tells what they were built from."""
        return self.publish_each(parts, run_id, [(batch_id, at)], source)

    def publish_each(
        self, parts: Iterable[Part], run_id: str, batches: Sequence[tuple[str, dt.datetime]], source: str = ""
    ) -> Row:
        """Add a version of the same ``parts`` for each batch (id and time), in one write; the last one is returned."""
        last, same = self.newest(), [tuple(p) for p in parts]
        first = last.sequence + 1 if last else 1
        rows = [(number, run_id, batch_id, at, source, same) for number, (batch_id, at) in enumerate(batches, first)]
        stored = self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1)
        stored.write.mode("append").parquet(f"{self.root}/_versions")
        return stored.filter(F.col("sequence") == rows[-1][0]).first()

    def _expired(self) -> int:
        """The last version whose data was given up."""
        marks = self._stored("_expired")
        return 0 if marks is None else marks.agg(F.max("sequence")).first()[0] or 0

    def history(self) -> DataFrame | None:
        """One row for each version ever published, numbered from 1."""
        log = self._stored("_versions")
        if log is None:
            return None
        number = F.row_number().over(Window.orderBy("sequence")).alias("VERSION")
        return log.select(
            number,
            F.col("run_id").alias("RUN_ID"),
            F.col("batch_id").alias("BATCH_ID"),
            F.col("published_at").alias("PUBLISHED_AT"),
            (F.col("sequence") > self._expired()).alias("AVAILABLE"),
        )

    def restore(self, batch_id: str, run_id: str, at: dt.datetime) -> Row:
        """Publish again what ``batch_id`` published last."""
        found = self.newest(batch_id)
        if found is None or found.sequence <= self._expired():
            raise VersionNotAvailable(f"batch {batch_id} has no stored version")
        return self.publish(self.parts(version=found), run_id, batch_id, at, found.source)

    def expire(self, keep: int) -> list[str]:
        """Give up all but the ``keep`` newest versions and delete the data that only the others use.

        The versions are marked first, so nobody restores one that is half
        deleted, and a stopped run can be started again.  Only folders that this
        object wrote are deleted; the others that are free are returned.
        """
        if keep < 1:
            raise ValueError("at least one version must be kept")
        last = self.newest()
        if last is None or last.sequence <= keep:
            return []
        border = max(last.sequence - keep, self._expired())
        if border > self._expired():
            self.spark.createDataFrame([(border,)], "sequence long").write.mode("append").parquet(f"{self.root}/_expired")
        log = self._stored("_versions")
        uses = log.select("sequence", F.explode("parts.path").alias("path")).groupBy("path").agg(F.max("sequence").alias("last"))
        free = {r.path for r in uses.filter(F.col("last") <= border).select("path").collect()}
        for path in sorted(self.made & free):
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
        return sorted(free - self.made)
