"""Trip tables kept by trip month: a batch writes only the months that it changes.

New trips are appended to their months.  A month is rewritten only where an
earlier delivery takes a trip over, or where a batch is replaced or withdrawn.
Check values and observed time blocks are kept per month too, so whole-table
figures are sums over a few small rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.operators import quality as Q
from meterwise.operators.trips import SILVER_COLUMNS, TRIP_COLUMNS, TRIP_KEY, delivery_order, keep_earliest
from meterwise.plans import gold as G
from meterwise.plans.incremental import one_per_trip, same_trips, settle, touched_months, trip_month
from meterwise.session import run_concurrently
from meterwise.sources.export import fingerprints
from meterwise.sources.versions import MONTH, WHOLE, Part, TableVersions

TRIPS = "silver_trips"
CHECK_VALUES = "month string, test_name string, result_value long"
BY_MONTH = ["fact_trips", "fact_daily_zone_summary", "dim_date"]
LOOKUPS = [name for name in G.GOLD_TABLES if name not in BY_MONTH]


@dataclass
class TripChange:
    """The parts of silver after a change, the months changed, and the deliveries whose trips may have."""

    parts: list[Part]
    months: set[str]
    batches: set[str]


def by_month(rows: DataFrame) -> DataFrame:
    date = "DATE_ACTUAL" if "DATE_ACTUAL" in rows.columns else "TRIP_DATE"
    return rows.withColumn(MONTH, trip_month(date))


def batches_of(rows: DataFrame) -> set[str]:
    """The deliveries that rows come from; they are few."""
    return {r[0] for r in rows.select("_batch_id").distinct().collect()}


def merge_new_batch(silver: TableVersions, incoming: DataFrame) -> TripChange:
    """Merge silver-shaped rows of a batch that silver does not hold yet; the earliest delivery of a trip wins."""
    own = one_per_trip(incoming)
    now = silver.newest()
    existing, old = silver.table(TRIPS, touched_months(own), now), silver.parts(TRIPS, now)
    if existing is None:
        added = silver.write(TRIPS, by_month(own))
        return TripChange(old + added, {p.month for p in added}, batches_of(own))
    new, known, taken = settle(own, existing.select(SILVER_COLUMNS))
    rewritten = set(touched_months(taken))
    added = silver.write(TRIPS, by_month(new))
    parts = [p for p in old if p.month not in rewritten] + added
    if rewritten:
        # The new trips of these months are already in parts of their own.
        kept = same_trips(silver.table(TRIPS, rewritten, now).select(SILVER_COLUMNS), taken, "left_anti")
        parts += silver.write(TRIPS, by_month(kept.unionByName(taken)))
    losers = batches_of(same_trips(known, taken, "left_semi")) if rewritten else set()
    return TripChange(parts, {p.month for p in added} | rewritten, batches_of(own) | losers)


def rebuild_trip_months(silver: TableVersions, deliveries: DataFrame, months: set[str]) -> TripChange:
    """Decide the trips of ``months`` anew from all deliveries; months that come out the same keep their files."""
    old = silver.parts(TRIPS)
    before = silver.table(TRIPS, months)
    decided = keep_earliest(by_month(deliveries).filter(F.col(MONTH).isin(months)), TRIP_KEY, delivery_order(TRIP_COLUMNS))
    written = silver.write(TRIPS, decided.select(*SILVER_COLUMNS, MONTH))
    now = silver.read(written)
    was, is_now = ({} if t is None else fingerprints(t.select(SILVER_COLUMNS), trip_month()) for t in (before, now))
    changed = {m for m in months if was.get(m) != is_now.get(m)}
    parts = [p for p in old if p.month not in changed] + [p for p in written if p.month in changed]
    touched = [t.filter(trip_month().isin(changed)) for t in (before, now) if t is not None] if changed else []
    return TripChange(parts, changed, set().union(*map(batches_of, touched)))


def month_checks(facts: DataFrame, trips: DataFrame, checks: Sequence) -> list[tuple[str, str, int]]:
    """(month, check, value) of the checks on the fact; a check's value over all trips is the sum over months.

    A check that cannot run gives one value of -1 under no month.
    """

    def values(chosen: Sequence) -> list[tuple[str, str, int]]:
        counts = {}
        rows = [c for c in chosen if isinstance(c, Q.RowCheck)]
        if rows:
            counts[tuple(c.name for c in rows)] = facts.groupBy(MONTH).agg(*[F.count_if(Q.violation(c.predicate())) for c in rows])
        for c in chosen:
            if isinstance(c, Q.GroupCheck):
                groups = facts.groupBy(MONTH, *c.keys).agg(c.measure().alias("_m"))
                counts[(c.name,)] = groups.groupBy(MONTH).agg(F.count_if(c.having(F.col("_m"))))
            elif isinstance(c, Q.CountGapCheck):
                both = facts.select(MONTH, F.lit(1).alias("n")).unionByName(trips.select(MONTH, F.lit(-1).alias("n")))
                counts[(c.name,)] = both.groupBy(MONTH).agg(F.sum("n"))
        found = run_concurrently({names: table.collect for names, table in counts.items()})
        return [(r[0], name, value) for names, table in found.items() for r in table for name, value in zip(names, r[1:], strict=True)]

    failures = (PySparkException, Py4JJavaError)
    try:
        return values(checks)
    except failures:
        out = []
        for check in checks:
            try:
                out += values([check])
            except failures:
                out.append((WHOLE, check.name, -1))
        return out


def small_table(stored: DataFrame | None, months: set[str], rows: DataFrame | None) -> DataFrame:
    """A table with few rows for each month: ``rows`` for ``months``, the stored ones for the others."""
    if stored is None:
        return rows
    kept = stored.filter(~F.col("month").isin(months))
    return kept if rows is None else kept.unionByName(rows)


def check_totals(values: DataFrame) -> list[tuple[str, int]]:
    """Each check's value over all months; -1 where it could not run, and a gap as its absolute size."""
    total = F.when(F.max(F.col("month") == WHOLE), -1).otherwise(F.abs(F.sum("result_value")))
    return [tuple(r) for r in values.groupBy("test_name").agg(total.cast("long")).collect()]


def content_hash(tables: dict[str, DataFrame]) -> int:
    """One order-independent hash of the content of a few small tables."""
    out = None
    for name, table in tables.items():
        rows = table.select(F.xxhash64(F.lit(name), F.to_json(F.struct("*"))).cast("decimal(38,0)").alias("h"))
        out = rows if out is None else out.unionByName(rows)
    return int(out.agg(F.sum("h")).first()[0] or 0)


def write_gold_months(
    versions: TableVersions,
    gold: G.GoldTables,
    trips: Callable[[set[str] | None], DataFrame | None],
    months: set[str] | None,
    added: DataFrame | None = None,
    added_to: set[str] = frozenset(),
) -> list[Part]:
    """Write the fact, daily summary and date dimension of ``months`` (None: all) and return all their parts.

    ``trips`` gives the publishable trips of some months.  The months ``added_to``
    only gained the trips in ``added``; their old fact rows keep their files.
    """
    old = [] if months is None else [p for p in versions.parts() if p.table in BY_MONTH]

    def facts(rows: DataFrame | None) -> list[Part]:
        if rows is None:
            return []
        return G.with_unique_keys(
            rows, lambda moved: versions.write("fact_trips", by_month(gold.facts_of(rows, moved))), versions.read
        )

    def all_facts() -> list[Part]:
        if months is None:
            return facts(trips(None))
        kept = [p for p in old if p.table == "fact_trips" and (p.month not in months or p.month in added_to)]
        new = facts(trips(months - added_to)) + facts(added)
        joined = [p for p in kept + new if p.month in added_to]
        if joined and not G.shared_keys(versions.read(joined)).isEmpty():
            # A new trip's key equals an old one's: settle the keys of these months together.
            return [p for p in kept + new if p.month not in added_to] + facts(trips(added_to))
        return kept + new

    def small(name: str, build: Callable[[DataFrame], DataFrame]) -> list[Part]:
        rows = trips(months)
        kept = [p for p in old if p.table == name and p.month not in (months or ())]
        return kept if rows is None else kept + versions.write(name, by_month(build(rows)))

    if months is not None and not months:
        return old
    done = run_concurrently(
        {
            "fact_trips": all_facts,
            "fact_daily_zone_summary": lambda: small("fact_daily_zone_summary", G.fact_daily_zone_summary),
            "dim_date": lambda: small("dim_date", G.dim_date),
        }
    )
    return [p for parts in done.values() for p in parts]
