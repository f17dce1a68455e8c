"""The batch pipeline: land -> silver -> checks -> quarantine -> gate -> gold -> publish -> export.

State lives in Parquet folders below one warehouse root:

    raw/trip_records/_batch_id=B/   delivered text, replaced per batch
    raw/lookups/<name>/             delivered lookups, replaced per run
    silver/                         cleaned trips and check values by month, as versions
    gold/                           the eight served tables, as versions
    audit/dq_log/                   append-only check results
    audit/quarantine/batch_id=B/    replaced per batch
    export/                         Parquet export of the served tables

A batch writes only the trip months that it changes; a version names the folders
of all tables and shares the unchanged ones with the version before.  Readers
follow the newest version, which is one row that is appended at the very end.
A run that stops part-way, a batch that the gate rejects, or a check that
cannot run therefore never changes what readers see, and starting again from the
beginning converges to the result of an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from meterwise.operators import dimensions as D
from meterwise.operators import quality as Q
from meterwise.plans import gold as G
from meterwise.plans import incremental as I
from meterwise.plans import months as M
from meterwise.plans import quality as QP
from meterwise.plans.silver import SilverTables, delivered_trips
from meterwise.session import run_concurrently, staged
from meterwise.sources import export as X
from meterwise.sources import landing as L
from meterwise.sources.tables import LOOKUP_TABLES, RawTables, by_batch
from meterwise.sources.versions import Part, TableVersions


class BatchRejected(RuntimeError):
    """The gate found no good trip in the batch; nothing was published."""

    def __init__(self, batch_id: str, reason: str = "no good trip"):
        super().__init__(f"batch {batch_id} rejected: {reason}")
        self.batch_id = batch_id


class RunStopped(RuntimeError):
    """Raised by a stop hook to interrupt a run after a given step."""


@dataclass
class RunReport:
    batch_id: str
    run_id: str
    checks: list[tuple[str, int, str]] = field(default_factory=list)
    published: bool = False


class WarehouseStore:
    """Paths and table access for one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_trips_path = f"{self.root}/raw/trip_records"
        self.raw_lookups_path = f"{self.root}/raw/lookups"
        self.dq_log_path = f"{self.root}/audit/dq_log"
        self.quarantine_path = f"{self.root}/audit/quarantine"
        self.silver = TableVersions(spark, f"{self.root}/silver")
        self.gold = TableVersions(spark, f"{self.root}/gold")
        self.export_path = f"{self.root}/export"
        self.limits_path = f"{self.root}/audit/limits"
        self.limits = self._saved_limits()

    def _saved_limits(self) -> tuple[dt.date, float]:
        """The last allowed trip date and the greatest allowed distance, as last applied."""
        try:
            row = self.spark.read.parquet(self.limits_path).orderBy(F.desc("applied_at")).first()
        except AnalysisException:
            return Q.FUTURE_CUTOFF, Q.LONGEST_TRIP
        return row.last_date, row.longest

    def run_dir(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def raw_tables(self) -> RawTables:
        lookup = {n: L.read_raw_lookup(self.spark, self.raw_lookups_path, n) for n in LOOKUP_TABLES}
        return RawTables(
            trips=L.read_raw_trips(self.spark, self.raw_trips_path),
            vendors=lookup["taxi_vendors"],
            vendor_changes=lookup["vendor_name_changes"],
            zones=lookup["taxi_zones"],
            rate_codes=lookup["rate_codes"],
            payment_types=lookup["payment_types"],
        )

    def _read(self, path: str, merge: bool = False) -> DataFrame | None:
        try:
            reader = self.spark.read.option("basePath", path)
            if merge:
                reader = reader.option("mergeSchema", True)
            # Batch ids are text: a partition named 007 must not read as the number 7.
            found = reader.parquet(path).schema
            text_ids = [StructField(f.name, StringType()) if f.name == "batch_id" else f for f in found]
            return self.spark.read.schema(StructType(text_ids)).option("basePath", path).parquet(path)
        except AnalysisException:
            return None

    def quarantine(self) -> DataFrame | None:
        return self._read(self.quarantine_path, merge=True)

    def dq_log(self) -> DataFrame | None:
        return self._read(self.dq_log_path, merge=True)

    def write_quarantine(self, rows: DataFrame, batch_id: str) -> None:
        """Replace batch ``batch_id``'s quarantine (an empty frame empties it)."""
        rows.drop("batch_id").write.mode("overwrite").parquet(f"{self.quarantine_path}/batch_id={batch_id}")

    def write_quarantines(self, rows: DataFrame) -> None:
        """Replace the quarantine of every batch that has rows here."""
        (
            rows.hint("rebalance", "batch_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.quarantine_path)
        )

    def append_dq_log(self, results: DataFrame, batch_id: str | None, run_ts) -> DataFrame:
        """Append stamped check results; earlier rows are never rewritten."""
        stamped = results.withColumns(
            {
                "batch_id": F.lit(batch_id) if batch_id is not None else F.col("batch_id"),
                "run_timestamp": run_ts if isinstance(run_ts, F.Column) else F.lit(run_ts).cast("timestamp"),
            }
        )
        named = ["test_name", "result_value", "status", "batch_id", "run_timestamp"]
        stamped = stamped.select(*named, *[c for c in stamped.columns if c not in named])
        stamped.write.mode("append").parquet(self.dq_log_path)
        return stamped

    def published_fact(self) -> DataFrame | None:
        return self.gold.table("fact_trips")

    def silver_trips(self, months: set[str] | None = None) -> DataFrame | None:
        return self.silver.table(M.TRIPS, months)

    def stage(self, df: DataFrame, path: str) -> DataFrame:
        """Write ``df`` and read it back: a lineage cut that survives executor loss."""
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def stage_all(store: WarehouseStore, tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables as concurrent jobs and read them back."""
    return run_concurrently(
        {name: (lambda name=name, df=df: store.stage(df, f"{folder}/{name}")) for name, df in tables.items()}
    )


def stage_silver(store: WarehouseStore, silver: SilverTables, run_dir: str) -> SilverTables:
    staged = stage_all(store, silver.as_dict(), f"{run_dir}/silver")
    return SilverTables(
        trips=staged["silver_trips"],
        vendors=staged["silver_vendors"],
        vendor_changes=staged["silver_vendor_changes"],
        zones=staged["silver_zones"],
        rate_codes=staged["silver_rate_codes"],
        payment_types=staged["silver_payment_types"],
    )


def stage_gold(store: WarehouseStore, gold: G.GoldTables, run_dir: str) -> G.GoldTables:
    return G.GoldTables(**stage_all(store, gold.as_dict(), f"{run_dir}/gold"))


class CheckBroken(RuntimeError):
    """A quality check could not run, so nothing was published."""

    def __init__(self, batch_id: str, checks: list[str]):
        super().__init__(f"batch {batch_id} not published: {', '.join(checks)} could not run")
        self.checks = checks


@dataclass
class Lookups:
    """The small dimensions as stored for serving, their parts, and one hash of what they were built from."""

    gold: G.GoldTables
    parts: list[Part]
    content: str


def served_lookups(store: WarehouseStore, blocks: DataFrame) -> Lookups:
    """The small dimensions of the raw lookups and observed time blocks.

    They are built only if one of those differs from what the served version was built from.
    """
    raw = store.raw_tables()
    fresh = G.GoldTables.build(SilverTables.build(raw)).replaced(
        dim_time_block=lambda: D.dense_key(blocks, ["TIME_BLOCK"], "TIME_BLOCK_SK")
    )
    sources = {name: getattr(raw, name) for name in raw.names if name != "trips"}
    content, served = str(M.content_hash(sources | {"blocks": blocks})), store.gold.newest()
    if served is not None and served.source.endswith(f":{content}"):
        parts = [p for p in store.gold.parts(version=served) if p.table in M.LOOKUPS]
    else:
        written = run_concurrently({n: (lambda n=n: store.gold.write(n, getattr(fresh, n))) for n in M.LOOKUPS})
        parts = [p for ps in written.values() for p in ps]
    return Lookups(fresh.replaced(**{p.table: store.gold.read([p]) for p in parts}), parts, content)


def examine(store: WarehouseStore, change: M.TripChange, checks: list) -> tuple[Lookups, list[Part], list[tuple[str, int, str]]]:
    """Check silver as ``change`` leaves it: its dimensions, all its parts, and the check results.

    Only changed months are counted anew, unless a dimension changed.
    """
    before = store.silver.newest()
    every = {p.month for p in change.parts}

    def trips(months: set[str]) -> DataFrame:
        return M.by_month(store.silver.read(p for p in change.parts if p.month in months))

    stored, blocks = store.silver.table("month_blocks", version=before) if before else None, None
    if every & change.months:
        good = QP.good_trips(trips(every & change.months), *store.limits)
        blocks = good.select(F.col(M.MONTH).alias("month"), "TIME_BLOCK").distinct()
    small = store.silver.write("month_blocks", M.small_table(stored, change.months, blocks))
    lookups = served_lookups(store, store.silver.read(small).select("TIME_BLOCK").dropna().distinct())

    kept = store.silver.table("month_checks", version=before) if before is not None and before.source == lookups.content else None
    months = every if kept is None else every & change.months
    on_trips = [c for c in checks if getattr(c, "table", "fact_trips") == "fact_trips"]
    values = M.month_checks(M.by_month(lookups.gold.facts_of(trips(months))), trips(months), on_trips) if months else []
    table = M.small_table(kept, change.months, store.spark.createDataFrame(values, M.CHECK_VALUES))
    small += store.silver.write("month_checks", table)
    totals = dict(M.check_totals(store.silver.read(small[-1:])))
    others = [c for c in checks if c not in on_trips]
    totals |= {r[0]: r[1] for r in Q.check_results(store.spark, {"dim_vendor": lookups.gold.dim_vendor}, others).collect()}
    results = [(c.name, totals.get(c.name, 0), Q.verdict(totals.get(c.name, 0))) for c in checks]
    return lookups, change.parts + small, results


def publish_gold(
    store: WarehouseStore, lookups: Lookups, run_id: str, batch_id: str, run_ts: dt.datetime,
    stop_after: Callable[[str], None] = lambda step: None, judged: set[str] = frozenset(),
) -> None:
    """Bring the eight served tables up to the current silver and make them current together.

    The months to write are those whose silver files differ from the ones that
    the served version was built from, so an earlier run that stopped, was
    rejected or was undone by a restore needs no special care.  Months in which
    trips were ``judged`` anew are written too.
    """
    served, silver = store.gold.newest(), store.silver.newest()
    months, appended = None, []
    if served is not None and served.source.endswith(f":{lookups.content}"):
        built_from = store.silver.version(int(served.source.split(":")[0]))
        old, new = (set(store.silver.parts(M.TRIPS, v)) for v in (built_from, silver))
        months = {p.month for p in old ^ new} | judged
        appended = [p for p in new - old if p.month not in judged | {q.month for q in old - new}]

    def good(parts: Iterable[Part]) -> DataFrame | None:
        trips = store.silver.read(parts)
        return None if trips is None else QP.good_trips(trips, *store.limits)

    def good_months(wanted: set[str] | None) -> DataFrame | None:
        return good(p for p in store.silver.parts(M.TRIPS, silver) if wanted is None or p.month in wanted)

    parts = M.write_gold_months(
        store.gold, lookups.gold, good_months, months, good(appended), {p.month for p in appended}
    )
    stop_after("gold")
    store.gold.publish(lookups.parts + parts, run_id, batch_id, run_ts, f"{silver.sequence}:{lookups.content}")
    stop_after("publish")
    X.export_changes(store.gold, store.export_path)
    stop_after("export")


def write_quarantines_of(store: WarehouseStore, change: M.TripChange, batches: set[str], run_ts: dt.datetime) -> None:
    """Replace the quarantine of some batches by their rule-breaking trips in silver as ``change`` leaves it."""
    if not batches:
        return
    trips = store.silver.read(change.parts)
    for batch_id in sorted(batches):
        store.write_quarantine(QP.quarantine_rows(trips, batch_id, run_ts, *store.limits), batch_id)


def gate_batch(
    store: WarehouseStore,
    silver_trips: DataFrame,
    batch_id: str,
    run_ts: dt.datetime,
    folder: str,
    stop_after: Callable[[str], None] = lambda step: None,
) -> DataFrame:
    """Write the batch's quarantine, then its clean table, and return the latter.

    Raises ``BatchRejected`` between the two when the batch has no good trip.
    """
    rows = silver_trips.filter(F.col("_batch_id") == batch_id)
    store.write_quarantine(QP.quarantine_rows(rows, batch_id, run_ts, *store.limits), batch_id)
    stop_after("quarantine")
    good = QP.good_trips(rows, *store.limits)
    if good.isEmpty():
        raise BatchRejected(batch_id)
    clean = store.stage(good, f"{folder}/trips_clean_{batch_id}")
    stop_after("clean")
    return clean


def process_batch(
    store: WarehouseStore,
    delivery: DataFrame,
    batch_id: str,
    loaded_at: dt.datetime,
    run_ts: dt.datetime,
    stop_after: Callable[[str], None] | None = None,
    checks: list | None = None,
) -> RunReport:
    """Take one delivered batch through the whole pipeline.

    Raises ``BatchRejected`` (after writing the batch's quarantine and DQ log
    rows) when the batch has no good trip, and ``CheckBroken`` (after logging)
    when a check cannot run; nothing is published then.  A failed check blocks
    nothing.  ``checks`` replaces the usual ten.
    ``stop_after`` is called with each step name after that step's writes, so
    callers can interrupt a run at any point.
    """
    stop = stop_after or (lambda step: None)
    run_id = new_run_id(batch_id, run_ts)
    report = RunReport(batch_id, run_id)

    known = store.silver.newest(batch_id) is not None
    L.land_trip_batch(delivery, store.raw_trips_path, batch_id, loaded_at)
    stop("land")

    raw = store.raw_tables().trips
    own = delivered_trips(raw.filter(F.col("_batch_id") == batch_id))
    change = redecide(store, batch_id, I.touched_months(own)) if known else M.merge_new_batch(store.silver, own)
    stop("silver")

    lookups, parts, report.checks = examine(store, change, checks or Q.fact_checks(*store.limits))
    store.append_dq_log(store.spark.createDataFrame(report.checks, Q.RESULT_SCHEMA), batch_id, run_ts)
    stop("dq_log")
    broken = [name for name, _, status in report.checks if status == "ERROR"]
    if broken:
        raise CheckBroken(batch_id, broken)
    write_quarantines_of(store, change, change.batches - {batch_id}, run_ts)
    store.silver.publish(parts, run_id, batch_id, run_ts, lookups.content)
    gate_batch(store, store.silver_trips(set(I.touched_months(own))), batch_id, run_ts, store.run_dir(run_id), stop)
    publish_gold(store, lookups, run_id, batch_id, run_ts, stop)
    report.published = True
    return report


def new_run_id(batch_id: str, run_ts: dt.datetime) -> str:
    return f"{run_ts:%Y%m%dT%H%M%S}-{batch_id}-{uuid.uuid4().hex[:8]}"


def redecide(store: WarehouseStore, batch_id: str, months: list[str] = ()) -> M.TripChange:
    """Choose the trips of a known batch's months, and of ``months``, again from all raw deliveries."""
    trips = store.silver_trips()
    before = [] if trips is None else I.touched_months(trips.filter(F.col("_batch_id") == batch_id))
    return M.rebuild_trip_months(store.silver, delivered_trips(store.raw_tables().trips), {*months, *before})


def republish(
    store: WarehouseStore, change: M.TripChange, batch_id: str, run_ts: dt.datetime, judged: set[str] = frozenset()
) -> None:
    """Make a change of silver current, with its quarantine, and publish gold from it."""
    run_id = new_run_id(batch_id, run_ts)
    lookups, parts, _ = examine(store, change, Q.fact_checks(*store.limits))
    write_quarantines_of(store, change, change.batches, run_ts)
    store.silver.publish(parts, run_id, batch_id, run_ts, lookups.content)
    publish_gold(store, lookups, run_id, batch_id, run_ts, judged=judged)


def withdraw_batch(store: WarehouseStore, batch_id: str, run_ts: dt.datetime) -> None:
    """Take a batch out of every layer, as if it had never arrived, and republish.

    A trip that another batch delivered too comes back as the earliest of those
    has it.  The DQ log keeps its rows.  Withdrawing again changes nothing.
    """
    rows = store.raw_tables().trips
    L.empty_trip_batch(rows, store.raw_trips_path, batch_id)
    change = redecide(store, batch_id)
    change.batches.add(batch_id)
    republish(store, change, batch_id, run_ts)


def apply_limits(store: WarehouseStore, last_date: dt.date, longest: float, run_ts: dt.datetime) -> DataFrame:
    """Judge every trip by new limits, republish, and return the trips whose verdict changed.

    The limits are remembered for later runs once everything is published, so
    a stopped run can be started again.
    """
    limits = (last_date, float(longest))
    trips = store.silver_trips()
    changed = staged(QP.changed_verdicts(trips, store.limits, limits), "changed_verdicts")
    store.limits = limits
    months = set(I.touched_months(changed))
    if months:
        change = M.TripChange(store.silver.parts(M.TRIPS), months, M.batches_of(changed))
        republish(store, change, "new limits", run_ts, judged=months)
    row = [(*limits, dt.datetime.now(dt.timezone.utc))]
    saved = store.spark.createDataFrame(row, "last_date date, longest double, applied_at timestamp")
    saved.write.mode("append").parquet(store.limits_path)
    return changed.drop("TRIP_DATE")


def land_lookups(store: WarehouseStore, lookups: dict[str, DataFrame]) -> None:
    """Replace the five raw lookups (values kept as delivered text)."""
    L.land_lookup_tables(lookups, store.raw_lookups_path)


def bulk_load(
    store: WarehouseStore,
    deliveries: DataFrame,
    lookups: dict[str, DataFrame],
) -> None:
    """Initial load of many delivered batches at once, equal to processing them one by one in load order.

    ``deliveries`` holds the rows of every batch with lineage columns.  All
    raw partitions are written in one job; the DQ log gets each batch's ten
    checks as they stood after that batch (computed in one pass, see
    ``checks_in_load_order``); each failing batch's quarantine is written in
    one partitioned job; and the good trips are published once.  A batch
    with no good trip publishes nothing of its own, exactly as the gate would
    leave it, so the end state matches the sequential run.
    """
    land_lookups(store, lookups)
    rows = L.delivered_trip_text(deliveries)
    (
        rows.hint("rebalance", "_batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_batch_id")
        .parquet(store.raw_trips_path)
    )
    raw = store.raw_tables()
    order = load_order(raw.trips)
    batch_id, loaded_at = order[-1]
    run_id = f"bulk-{uuid.uuid4().hex[:12]}"
    change = M.merge_new_batch(store.silver, delivered_trips(raw.trips))
    lookups, parts, _ = examine(store, change, Q.fact_checks(*store.limits))
    trips = store.silver.read(change.parts)
    fact = G.fact_trips(trips, lookups.gold.dim_vendor, lookups.gold.dim_taxi_zone, keep=["_loaded_at"])
    history = QP.checks_in_load_order(
        QP.load_levels(raw.trips), trips, fact, lookups.gold.dim_vendor, store.limits[0]
    )
    store.append_dq_log(history.select("test_name", "result_value", "status", "batch_id", "run_timestamp"), None,
                        F.col("run_timestamp"))
    # Every batch is known from now on, so that loading it again redecides its trips.
    store.silver.publish_each(parts, run_id, order, lookups.content)
    # Each failing batch's quarantine: a row that breaks a rule also fails the matching check.
    store.write_quarantines(QP.quarantine_rows(trips, None, F.col("_loaded_at"), *store.limits))
    publish_gold(store, lookups, run_id, batch_id, loaded_at)


def load_order(raw_trips: DataFrame) -> list[tuple[str, dt.datetime]]:
    """Delivered batches in load order (ties by batch id); one row per batch reaches the driver."""
    rows = (
        raw_trips.groupBy("_batch_id")
        .agg(F.min("_loaded_at").alias("_loaded_at"))
        .orderBy("_loaded_at", "_batch_id")
        .collect()
    )
    return [(r["_batch_id"], r["_loaded_at"]) for r in rows]


def backfill(
    store: WarehouseStore,
    deliveries: DataFrame,
    lookups: dict[str, DataFrame],
    run_time: Callable[[str, dt.datetime], dt.datetime] | None = None,
) -> list[RunReport | BatchRejected]:
    """Process every delivered batch in load order from an empty warehouse.

    A batch rejected by the gate is recorded and the run goes on.  Each
    batch's run time defaults to its load time.
    """
    land_lookups(store, lookups)
    outcomes: list[RunReport | BatchRejected] = []
    rows_of = by_batch(L.delivered_trip_text(deliveries))
    for batch_id, loaded_at in load_order(deliveries):
        rows = rows_of(batch_id)
        ts = run_time(batch_id, loaded_at) if run_time else loaded_at
        try:
            outcomes.append(process_batch(store, rows, batch_id, loaded_at, ts))
        except BatchRejected as exc:
            outcomes.append(exc)
    return outcomes
