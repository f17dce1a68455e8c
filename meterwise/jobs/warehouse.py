"""Warehouse queries over a folder of delivered tables.

Each public function takes a session and the folder holding the delivered
Parquet tables and returns the result.  Queries named after a silver or gold
table write that table anew and return what was stored.  They all share
one definition of the layers (``TripWarehouse``): raw -> silver -> gold,
the rule flags, and the published star schema rebuilt from good trips only.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators import quality as Q
from meterwise.operators.trips import TRIP_KEY
from meterwise.plans import gold as G
from meterwise.plans import pipeline as P
from meterwise.plans import quality as QP
from meterwise.plans import reports as R
from meterwise.plans import silver as S
from meterwise.session import fresh_dir, run_concurrently, staged
from meterwise.sources.tables import RawTables

log = logging.getLogger(__name__)


class TripWarehouse:
    """The layers of the warehouse defined over one set of raw tables."""

    def __init__(self, raw: RawTables, cutoff: dt.date = Q.FUTURE_CUTOFF):
        self.raw = raw
        self.cutoff = cutoff

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "TripWarehouse":
        return cls(RawTables.load(spark, data_dir))

    @property
    def spark(self) -> SparkSession:
        return self.raw.trips.sparkSession

    @cached_property
    def silver(self) -> S.SilverTables:
        return S.SilverTables.build(self.raw)

    @cached_property
    def gold(self) -> G.GoldTables:
        """Star schema over all silver trips."""
        return G.GoldTables.build(self.silver)

    @cached_property
    def good_trips(self) -> DataFrame:
        return QP.good_trips(self.silver.trips, self.cutoff)

    @cached_property
    def published(self) -> G.GoldTables:
        """Star schema rebuilt from good trips only: what the dashboard reads."""
        return G.GoldTables.build(self.silver, trips=self.good_trips)

    def published_fact(self, **dimensions: str) -> DataFrame:
        """The published fact with the keys of the given dimensions only (parameter: gold table)."""
        tables = {name: getattr(self.published, table) for name, table in dimensions.items()}
        return G.fact_trips(self.good_trips, **tables)

    def check_results(self, gold: G.GoldTables | None = None, silver_trips: DataFrame | None = None) -> DataFrame:
        """The ten checks, run now, over all trips or over the tables given."""
        g = gold or self.gold
        tables = {
            "fact_trips": g.fact_trips,
            "silver_trips": self.silver.trips if silver_trips is None else silver_trips,
            "dim_vendor": g.dim_vendor,
        }
        return Q.check_results(self.spark, tables, Q.fact_checks(self.cutoff))


def _wh(spark: SparkSession, data_dir: str) -> TripWarehouse:
    return TripWarehouse.load(spark, data_dir)


# Silver layer.


def conform_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterwise.operators.trips import conform_trip_columns as conform

    return conform(_wh(spark, data_dir).raw.trips)


def enforce_trip_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.typed_trips(_wh(spark, data_dir).raw.trips)


def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterwise.operators.trips import dedup_trips as dedup

    return dedup(S.typed_trips(_wh(spark, data_dir).raw.trips))


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = staged(_wh(spark, data_dir).silver.trips, "silver_trips")
    log.info("silver_trips: %d rows", stored.count())
    return stored


def silver_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(_wh(spark, data_dir).silver.vendors, "silver_vendors")


def silver_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(_wh(spark, data_dir).silver.zones, "silver_zones")


def silver_rate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(_wh(spark, data_dir).silver.rate_codes, "silver_rate_codes")


def silver_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(_wh(spark, data_dir).silver.payment_types, "silver_payment_types")


def silver_vendor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(_wh(spark, data_dir).silver.vendor_changes, "silver_vendor_changes")


# Gold layer.


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(_wh(spark, data_dir).gold.dim_date, "dim_date")


def dim_date_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.add_calendar_attributes(_wh(spark, data_dir).gold.dim_date)


def dim_vendor_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(_wh(spark, data_dir).gold.dim_vendor, "dim_vendor_scd2")


def dim_taxi_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(_wh(spark, data_dir).gold.dim_taxi_zone, "dim_taxi_zone")


def dim_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(_wh(spark, data_dir).gold.dim_rate_code, "dim_rate_code")


def dim_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(_wh(spark, data_dir).gold.dim_payment_type, "dim_payment_type")


def dim_time_block(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(_wh(spark, data_dir).gold.dim_time_block, "dim_time_block")


def _stored_fact(gold: G.GoldTables, trips: DataFrame) -> DataFrame:
    """The fact of ``trips``, written so that no two rows share a key."""
    return G.with_unique_keys(trips, lambda moved: staged(gold.facts_of(trips, moved), "fact_trips"), lambda stored: stored)


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return _stored_fact(wh.gold, wh.silver.trips)


def fact_daily_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(_wh(spark, data_dir).gold.fact_daily_zone_summary, "fact_daily_zone_summary")


def point_in_time_vendor_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each silver trip with the vendor name and version valid on its trip date."""
    from meterwise.operators.dimensions import point_in_time_join

    wh = _wh(spark, data_dir)
    trips = wh.silver.trips.select(*TRIP_KEY, "TRIP_DATE")
    resolved = point_in_time_join(trips, wh.gold.dim_vendor, "VENDOR_ID", "TRIP_DATE", ["VENDOR_NAME", "VERSION_NO"])
    return resolved.withColumnRenamed("VENDOR_NAME", "VENDOR_NAME_AT_TRIP")


# Quality layer (whole-table views; the batch pipeline lives in jobs.pipeline).


def dq_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).check_results()


def dq_check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_summary(_wh(spark, data_dir).check_results())


def rebuild_gold_from_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables that depend on trips from good trips only, rerun the checks and return the fact."""
    wh = _wh(spark, data_dir)
    good = staged(wh.good_trips, "trips_clean")
    gold = G.GoldTables.build(wh.silver, trips=good)
    names = ["fact_daily_zone_summary", "dim_date", "dim_time_block"]
    tasks = {n: (lambda n=n: staged(getattr(gold, n), n)) for n in names}
    stored = run_concurrently(tasks | {"fact_trips": lambda: _stored_fact(gold, good)})
    gold = gold.replaced(**stored)
    for result in wh.check_results(gold, good).collect():
        log.info("%s: %s (%d)", *(result[c] for c in ("test_name", "status", "result_value")))
    return gold.fact_trips


def quarantine_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return QP.rule_breakdown(wh.silver.trips, wh.cutoff)


def batch_scoped_dq_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level fact checks per delivered batch, over the fact of all silver trips."""
    wh = _wh(spark, data_dir)
    g = wh.gold
    fact = G.fact_trips(
        wh.silver.trips, g.dim_vendor, g.dim_taxi_zone, g.dim_rate_code, g.dim_payment_type, g.dim_time_block,
        keep=["_batch_id"],
    )
    return QP.batch_scoped_checks(fact, wh.cutoff)


# Dashboard over the published (good-trip) star schema.


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.dashboard_kpis(_wh(spark, data_dir).published_fact())


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_revenue(_wh(spark, data_dir).published_fact())


def trips_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return R.trips_by_borough(wh.published_fact(zone="dim_taxi_zone"), wh.published.dim_taxi_zone)


def trips_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return R.trips_by_payment_type(wh.published_fact(payment="dim_payment_type"), wh.published.dim_payment_type)


def trips_by_time_block(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return R.trips_by_time_block(wh.published_fact(time_block="dim_time_block"), wh.published.dim_time_block)


def trips_by_fare_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.trips_by_fare_category(_wh(spark, data_dir).published_fact())


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return R.top_pickup_zones(wh.published_fact(zone="dim_taxi_zone"), wh.published.dim_taxi_zone)


def vendor_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.vendor_history_report(_wh(spark, data_dir).gold.dim_vendor)


def latest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    fact = wh.published_fact(vendor="dim_vendor", zone="dim_taxi_zone")
    return R.latest_trips(fact, wh.published.dim_vendor, wh.published.dim_taxi_zone)


def monthly_revenue_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return R.monthly_revenue_by_borough(wh.published_fact(zone="dim_taxi_zone"), wh.published.dim_taxi_zone)


def vendor_revenue_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return R.vendor_revenue_by_version(wh.published_fact(vendor="dim_vendor"), wh.published.dim_vendor)


def daily_summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _wh(spark, data_dir).gold
    return R.daily_summary_reconciliation(g.fact_daily_zone_summary, g.fact_trips)


def hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly_zone_demand(_wh(spark, data_dir).good_trips)


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.zone_pair_flows(_wh(spark, data_dir).good_trips)


def tip_rate_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.tip_rate_by_payment_type(_wh(spark, data_dir).good_trips)


# Run report.


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every silver and gold table, one aggregate per table, unioned."""
    wh = _wh(spark, data_dir)
    named = [("silver", n, df) for n, df in wh.silver.as_dict().items()]
    gold = wh.gold.as_dict()
    gold["dim_vendor_scd2"] = gold.pop("dim_vendor")
    order = ["dim_date", "dim_vendor_scd2", "dim_taxi_zone", "dim_rate_code", "dim_payment_type",
             "dim_time_block", "fact_trips", "fact_daily_zone_summary"]
    named += [("gold", n, gold[n]) for n in order]
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for layer, name, df in named
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Delivery audits.


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterwise.plans.audits import late_arrival_report as report

    return report(S.typed_trips(_wh(spark, data_dir).raw.trips))


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterwise.plans.audits import redelivery_changes as report

    return report(S.typed_trips(_wh(spark, data_dir).raw.trips))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterwise.plans.audits import schema_drift_report as report

    return report(_wh(spark, data_dir).raw.trips)


def unparsable_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterwise.plans.audits import unparsable_values_report as report

    return report(_wh(spark, data_dir).raw.trips)


def batch_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterwise.plans.audits import batch_load_audit as report

    wh = _wh(spark, data_dir)
    return report(wh.raw.trips, S.typed_trips(wh.raw.trips), wh.silver.trips)


def lookup_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterwise.plans.audits import lookup_key_conflicts as report

    raw = _wh(spark, data_dir).raw
    return report(
        {
            "taxi_vendors": raw.vendors,
            "vendor_name_changes": raw.vendor_changes,
            "taxi_zones": raw.zones,
            "rate_codes": raw.rate_codes,
            "payment_types": raw.payment_types,
        }
    )


def trip_anomaly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterwise.plans.audits import trip_anomaly_profile as report

    s = _wh(spark, data_dir).silver
    return report(s.trips, s.vendors, s.zones)


# Per-batch quality runs, evaluated for every delivered batch in load order.


def _history(wh: TripWarehouse) -> DataFrame:
    g = wh.gold
    fact = G.fact_trips(
        wh.silver.trips, g.dim_vendor, g.dim_taxi_zone, g.dim_rate_code, g.dim_payment_type, g.dim_time_block,
        keep=["_loaded_at"],
    )
    return QP.checks_in_load_order(QP.load_levels(wh.raw.trips), wh.silver.trips, fact, g.dim_vendor, wh.cutoff)


def dq_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DQ log after checks ran once per delivered batch, newest run first."""
    return _history(_wh(spark, data_dir)).select(
        "run_timestamp", "batch_id", "test_name", "result_value", "status"
    ).orderBy(F.col("run_timestamp").desc(), "batch_id", "test_name")


def _quarantine_every_batch(wh: TripWarehouse) -> DataFrame:
    """Quarantine of every batch, stamped with the batch's load time.

    A row that breaks a rule also fails the matching check, so every batch with
    such a row is one whose run writes a quarantine.
    """
    return QP.quarantine_rows(wh.silver.trips, None, F.col("_loaded_at"), wh.cutoff)


def quarantine_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine of every delivered batch, a partition each, and return the stored rows."""
    store = P.WarehouseStore(spark, fresh_dir(spark, "quarantine"))
    rows = _quarantine_every_batch(_wh(spark, data_dir))
    store.write_quarantines(rows)
    stored = store.quarantine()
    return rows if stored is None else stored


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    q = _quarantine_every_batch(_wh(spark, data_dir))
    return (
        q.groupBy("batch_id", "quarantine_reason", "quarantine_timestamp")
        .agg(F.count(F.lit(1)).alias("bad_rows"))
        .orderBy(F.col("quarantine_timestamp").desc(), "batch_id")
    )


def quarantine_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, bad and good silver rows and bad share of every delivered batch."""
    wh = _wh(spark, data_dir)
    return QP.batch_stats(wh.silver.trips, QP.load_levels(wh.raw.trips), wh.cutoff)


# Extra operational checks.


def trip_fact_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """First hashes that more than one trip key has: the trips whose fact key takes a further attempt.

    One aggregate with map-side partial counts.
    """
    from meterwise.operators.dimensions import dated_key

    keys = _wh(spark, data_dir).silver.trips.select(dated_key(TRIP_KEY, "TRIP_DATE").alias("TRIP_FACT_SK"))
    return (
        keys.groupBy("TRIP_FACT_SK")
        .agg(F.count(F.lit(1)).alias("TRIP_KEYS"))
        .filter(F.col("TRIP_KEYS") > 1)
    )


def dq_check_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each check's value after every delivered batch, and its change from the batch before.

    Built on the one-pass load-order history; the trend window runs over one
    row per (check, batch).
    """
    from pyspark.sql import Window

    history = _history(_wh(spark, data_dir))
    w = Window.partitionBy("test_name").orderBy("run_timestamp", "batch_id")
    return history.select(
        "test_name",
        "batch_id",
        "run_timestamp",
        "result_value",
        (F.col("result_value") - F.lag("result_value").over(w)).alias("CHANGE"),
        "status",
    )
