"""Batch pipeline jobs over a folder of delivered tables.

Each job builds a fresh warehouse in the session's shared folder, brings it
to the state the job describes (batches before the target already
processed, loaded in bulk), runs the pipeline step in question and returns
the published result read back from storage.  Deliveries are the
``trip_records`` rows of each batch; lookups are the five delivered tables.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators import quality as Q
from meterwise.plans import gold as G
from meterwise.plans import months as M
from meterwise.plans import pipeline as P
from meterwise.plans import quality as QP
from meterwise.plans.audits import MONTHLY_BATCH
from meterwise.plans.silver import SilverTables, delivered_trips
from meterwise.session import fresh_dir
from meterwise.sources import export as X
from meterwise.sources.tables import RawTables, by_batch, by_load_day
from meterwise.sources.versions import TableVersions

VERSIONS_KEPT = 3
ACCEPTANCE_PREFIX = "batch_acceptance_test_"


def lookup_tables(raw: RawTables) -> dict[str, DataFrame]:
    return {
        "taxi_vendors": raw.vendors,
        "vendor_name_changes": raw.vendor_changes,
        "taxi_zones": raw.zones,
        "rate_codes": raw.rate_codes,
        "payment_types": raw.payment_types,
    }


def new_warehouse(spark: SparkSession, data_dir: str, label: str) -> tuple[P.WarehouseStore, RawTables, list]:
    store = P.WarehouseStore(spark, fresh_dir(spark, label))
    raw = RawTables.load(spark, data_dir)
    return store, raw, P.load_order(raw.trips)


def latest_monthly_batch(order: list) -> tuple[str, dt.datetime]:
    """The latest delivered monthly batch (batch_YYYY_MM_NNN)."""
    regular = [b for b in order if re.match(MONTHLY_BATCH, b[0])]
    return regular[-1]


def preload(store: P.WarehouseStore, raw: RawTables, upto: dt.datetime, inclusive: bool) -> None:
    """Bulk-load every batch loaded before (or up to) ``upto``; lookups always."""
    before = raw.trips.filter(F.col("_loaded_at") <= upto if inclusive else F.col("_loaded_at") < upto)
    if before.isEmpty():
        P.land_lookups(store, lookup_tables(raw))
    else:
        P.bulk_load(store, before, lookup_tables(raw))


def batch_rows(raw: RawTables, batch_id: str) -> DataFrame:
    return raw.trips.filter(F.col("_batch_id") == batch_id)


def process_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the latest monthly batch on a warehouse holding every earlier batch."""
    store, raw, order = new_warehouse(spark, data_dir, "process-batch")
    batch_id, loaded_at = latest_monthly_batch(order)
    preload(store, raw, loaded_at, inclusive=False)
    P.process_batch(store, batch_rows(raw, batch_id), batch_id, loaded_at, loaded_at)
    return store.published_fact()


def backfilled(spark: SparkSession, data_dir: str, label: str) -> tuple[P.WarehouseStore, RawTables]:
    """A warehouse on which every delivered batch was processed one by one."""
    store, raw, _ = new_warehouse(spark, data_dir, label)
    P.backfill(store, raw.trips, lookup_tables(raw))
    return store, raw


def loaded(spark: SparkSession, data_dir: str, label: str) -> tuple[P.WarehouseStore, RawTables, list]:
    """A warehouse that holds every delivered batch, loaded in bulk: the same tables, published once."""
    store, raw, order = new_warehouse(spark, data_dir, label)
    P.bulk_load(store, raw.trips, lookup_tables(raw))
    return store, raw, order


def serving_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that processing all batches one by one has published."""
    return backfilled(spark, data_dir, "history")[0].gold.history().drop("AVAILABLE")


def expire_serving_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the three newest versions of the served tables and delete what only older ones use."""
    store, _ = backfilled(spark, data_dir, "expire")
    store.gold.expire(VERSIONS_KEPT)
    return store.gold.history().select("VERSION", "BATCH_ID", "AVAILABLE")


def restore_serving_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve again what the middle one of the published batches had published."""
    store, _ = backfilled(spark, data_dir, "restore")
    published = [r.BATCH_ID for r in store.gold.history().orderBy("VERSION").collect()]
    batch_id = published[len(published) // 2]
    at = dt.datetime.now(dt.timezone.utc)
    store.gold.restore(batch_id, P.new_run_id(batch_id, at), at)
    return store.published_fact()


def incremental_gold_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact months that each batch exported, with their rows at that time."""
    store, _ = backfilled(spark, data_dir, "export")
    return X.exported_months(spark, store.export_path)


def withdraw_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the latest monthly batch back out of a warehouse that holds every batch."""
    store, _, order = loaded(spark, data_dir, "withdraw")
    batch_id, loaded_at = latest_monthly_batch(order)
    P.withdraw_batch(store, batch_id, loaded_at)
    return store.published_fact()


def requarantine_with_new_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every trip again after later dates were allowed and long distances were not."""
    store, _, order = loaded(spark, data_dir, "limits")
    changed = P.apply_limits(store, dt.date(2025, 12, 31), 50, order[-1][1])
    return changed


def backfill_all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every delivered batch one by one in load order from an empty warehouse."""
    return backfilled(spark, data_dir, "backfill")[0].published_fact()


def rerun_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the latest monthly batch again after it was processed; the published fact is unchanged."""
    store, raw, order = new_warehouse(spark, data_dir, "rerun")
    batch_id, loaded_at = latest_monthly_batch(order)
    preload(store, raw, loaded_at, inclusive=False)
    P.process_batch(store, batch_rows(raw, batch_id), batch_id, loaded_at, loaded_at)
    P.process_batch(store, batch_rows(raw, batch_id), batch_id, loaded_at, loaded_at + dt.timedelta(hours=1))
    return store.published_fact()


def restart_interrupted_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after its quarantine write, then start it again from the beginning."""
    store, raw, order = new_warehouse(spark, data_dir, "restart")
    batch_id, loaded_at = latest_monthly_batch(order)
    preload(store, raw, loaded_at, inclusive=False)

    def stop_after_quarantine(step: str) -> None:
        if step == "quarantine":
            raise P.RunStopped(step)

    try:
        P.process_batch(store, batch_rows(raw, batch_id), batch_id, loaded_at, loaded_at, stop_after_quarantine)
    except P.RunStopped:
        pass
    P.process_batch(store, batch_rows(raw, batch_id), batch_id, loaded_at, loaded_at)
    return store.published_fact()


def reject_all_bad_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the acceptance-test batch: it is quarantined whole, rejected, and publishes nothing."""
    store, raw, order = new_warehouse(spark, data_dir, "reject")
    tests = [b for b in order if b[0].startswith(ACCEPTANCE_PREFIX)]
    batch_id, loaded_at = tests[0]
    preload(store, raw, loaded_at, inclusive=False)
    try:
        P.process_batch(store, batch_rows(raw, batch_id), batch_id, loaded_at, loaded_at)
    except P.BatchRejected:
        pass
    else:
        raise RuntimeError(f"acceptance batch {batch_id} was not rejected")
    silver = SilverTables.build(store.raw_tables()).trips
    return QP.quarantine_stats(silver, batch_id)


def replay_batch(store: P.WarehouseStore, corrected: DataFrame, batch_id: str, loaded_at: dt.datetime) -> DataFrame:
    """Reload a corrected copy of a processed batch and return the republished fact."""
    P.process_batch(store, corrected, batch_id, loaded_at, loaded_at)
    return store.published_fact()


def clean_batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate the latest monthly batch: its quarantine is written, then its clean table, which is returned.

    A batch without a good trip stops the run with an error that names it.
    """
    store, raw, order = new_warehouse(spark, data_dir, "gate")
    batch_id, loaded_at = latest_monthly_batch(order)
    silver = store.stage(SilverTables.build(raw).trips, f"{store.run_dir('gate')}/silver_trips")
    return P.gate_batch(store, silver, batch_id, loaded_at, store.run_dir("gate"))


def dq_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks over all delivered rows and append them, stamped with the latest batch and its load time."""
    from meterwise.jobs.warehouse import TripWarehouse

    store, raw, order = new_warehouse(spark, data_dir, "dq-log")
    batch_id, loaded_at = order[-1]
    store.append_dq_log(TripWarehouse(raw).check_results(), batch_id, loaded_at)
    log = store.dq_log()
    return log.filter((F.col("batch_id") == batch_id) & (F.col("run_timestamp") == F.lit(loaded_at))).select(
        "test_name", "result_value", "status", "batch_id", "run_timestamp"
    )


def _gold(spark: SparkSession, data_dir: str) -> G.GoldTables:
    """The gold tables over silver staged once, so that writing them does not deduplicate trips again for each."""
    store = P.WarehouseStore(spark, fresh_dir(spark, "gold"))
    return G.GoldTables.build(P.stage_silver(store, SilverTables.build(RawTables.load(spark, data_dir)), store.root))


def export_gold_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the eight gold tables and read the export back."""
    dest = fresh_dir(spark, "export")
    X.export_tables(_gold(spark, data_dir).as_dict(), dest)
    return X.exported_summary(spark, dest, G.GOLD_TABLES)


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    dest = fresh_dir(spark, "export")
    X.export_tables(_gold(spark, data_dir).as_dict(), dest)
    return X.export_manifest(spark, dest)


def reload_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gold tables, then load the serving tables and views from the export."""
    dest = fresh_dir(spark, "export")
    paths = X.export_tables(_gold(spark, data_dir).as_dict(), dest)
    serving = X.ServingStore(spark, fresh_dir(spark, "serving"))
    return serving.reload(paths)


def silver_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every batch, in load order, into silver by trip key; only months where a trip is taken over are rewritten."""
    silver = TableVersions(spark, f"{fresh_dir(spark, 'silver-merge')}/silver")
    raw = RawTables.load(spark, data_dir)
    rows_of = by_batch(raw.trips)
    for batch_id, loaded_at in P.load_order(raw.trips):
        change = M.merge_new_batch(silver, delivered_trips(rows_of(batch_id)))
        silver.publish(change.parts, batch_id, batch_id, loaded_at)
    return silver.table(M.TRIPS)


def hold_publish_on_broken_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a batch while one check cannot run, then again with working checks; the logged results of both runs."""
    store, raw, order = new_warehouse(spark, data_dir, "hold")
    trips = SilverTables.build(raw).trips
    good = {r[0] for r in QP.good_trips(trips).select("_batch_id").distinct().collect()}
    batch_id, loaded_at = [b for b in order if b[0] in good][-1]
    preload(store, raw, loaded_at, inclusive=False)
    broken = "dim_vendor_scd2_has_current"
    checks = [
        replace(c, measure=lambda: F.sum("NO_SUCH_COLUMN")) if c.name == broken else c for c in Q.fact_checks()
    ]
    out = None
    for number, chosen in ((1, checks), (2, None)):
        at = loaded_at + dt.timedelta(hours=number)
        try:
            published = P.process_batch(store, batch_rows(raw, batch_id), batch_id, loaded_at, at, checks=chosen).published
        except P.CheckBroken:
            published = False
        rows = store.dq_log().filter((F.col("batch_id") == batch_id) & (F.col("run_timestamp") == F.lit(at))).select(
            F.lit(number).alias("RUN_NO"), "batch_id", "test_name", "result_value", "status", F.lit(published).alias("PUBLISHED")
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def incremental_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the published fact current load by load, rewriting only the trip months that new batches touch.

    Batches loaded on one day are merged into silver together; the fact months
    holding their rows are rebuilt from the good silver rows of those months.  If the set of
    observed time blocks changes (which renumbers their keys), every month
    is rebuilt.
    """
    from meterwise.plans import incremental as I

    root = fresh_dir(spark, "fact-refresh")
    silver_path, fact_path, staging = f"{root}/silver_trips", f"{root}/fact_trips", f"{root}/_staging"
    raw = RawTables.load(spark, data_dir)
    lookups = SilverTables.build(raw)
    vendor = G.dim_vendor(lookups)
    zone = G.dim_taxi_zone(lookups.zones)
    rate = G.dim_rate_code(lookups.rate_codes)
    payment = G.dim_payment_type(lookups.payment_types)
    month_blocks: dict[str, set[str]] = {}
    seen: set[str] | None = None
    for _, rows in by_load_day(raw.trips):
        months = I.merge_into_silver(spark, silver_path, delivered_trips(rows), staging)
        good = QP.good_trips(spark.read.parquet(silver_path))
        month_blocks |= {month: set() for month in months}
        touched = good.filter(F.col(I.MONTH_PART).isin(months)).withColumn("_month", I.trip_month())
        for month, block in touched.select("_month", "TIME_BLOCK").dropna().distinct().collect():
            month_blocks[month].add(block)
        current = set().union(*month_blocks.values())
        if current != seen:
            months, seen = list(month_blocks), current
        blocks = G.dim_time_block(spark.createDataFrame([(b,) for b in sorted(current)], "TIME_BLOCK string"))
        in_months = good.filter(F.col(I.MONTH_PART).isin(months)).drop(I.MONTH_PART)
        facts = G.fact_trips(in_months, vendor, zone, rate, payment, blocks)
        I.refresh_fact_months(fact_path, facts, months)
    return I.read_partitioned(spark, fact_path)


def gold_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write all eight gold tables in one run; report each written table's row count.

    Silver is staged first, dimensions and facts are written from it in the
    same run folder, so fact keys always point into the dimensions written
    alongside them.
    """
    store = P.WarehouseStore(spark, fresh_dir(spark, "gold-build"))
    raw = RawTables.load(spark, data_dir)
    run_dir = store.run_dir("build")
    silver = P.stage_silver(store, SilverTables.build(raw), run_dir)
    gold = P.stage_gold(store, G.GoldTables.build(silver), run_dir)
    out = None
    for name, df in gold.as_dict().items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out
