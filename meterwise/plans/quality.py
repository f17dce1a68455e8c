"""Quality layer: rule flags, quarantine, batch statistics and the clean split.

Every function flags rows in one projection and counts with ``count_if`` in
one aggregate; good and bad rows come from the same flag, so good + bad is
always the total (a NULL operand is never a violation).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions import columns as C
from meterwise.operators import quality as Q
from meterwise.operators.trips import SILVER_COLUMNS, TRIP_KEY


def flagged(silver: DataFrame, cutoff: dt.date = Q.FUTURE_CUTOFF, longest: float = Q.LONGEST_TRIP) -> DataFrame:
    """Silver rows with ``_bad`` and ``failed_rules``."""
    return Q.flag_rows(silver, Q.row_rules(cutoff, longest))


def good_trips(silver: DataFrame, cutoff: dt.date = Q.FUTURE_CUTOFF, longest: float = Q.LONGEST_TRIP) -> DataFrame:
    """Silver rows that break no row rule."""
    return silver.filter(~Q.any_violation(Q.row_rules(cutoff, longest)))


def quarantine_rows(
    silver: DataFrame,
    batch_id: str | None,
    run_ts: dt.datetime | F.Column,
    cutoff: dt.date = Q.FUTURE_CUTOFF,
    longest: float = Q.LONGEST_TRIP,
) -> DataFrame:
    """Rule-breaking silver rows of one batch (or of all, when ``batch_id`` is None),
    stamped with reason, broken rules, quarantine time and batch id; all silver columns kept."""
    rows = silver if batch_id is None else silver.filter(F.col("_batch_id") == batch_id)
    ts = run_ts if isinstance(run_ts, F.Column) else F.lit(run_ts).cast("timestamp")
    return (
        flagged(rows, cutoff, longest)
        .filter("_bad")
        .select(
            *SILVER_COLUMNS,
            F.lit(Q.QUARANTINE_REASON).alias("quarantine_reason"),
            "failed_rules",
            ts.alias("quarantine_timestamp"),
            (F.lit(batch_id) if batch_id is not None else F.col("_batch_id")).alias("batch_id"),
        )
    )


def changed_verdicts(silver: DataFrame, before: tuple, now: tuple) -> DataFrame:
    """Trips that one set of limits quarantines and the other does not, judged in one pass.

    ``before`` and ``now`` are arguments of ``row_rules``.  ``FAILED_RULES`` are those
    broken before by a released trip, or now by a quarantined one.
    """
    was, is_now = (Q.row_rules(*limits) for limits in (before, now))
    bad_before, bad_now = Q.any_violation(was), Q.any_violation(is_now)
    return silver.filter(bad_before != bad_now).select(
        *TRIP_KEY,
        "_batch_id",
        F.when(bad_now, "quarantined").otherwise("released").alias("VERDICT"),
        F.when(bad_now, Q.failed_rule_names(is_now)).otherwise(Q.failed_rule_names(was)).alias("FAILED_RULES"),
        "TRIP_DATE",
    )


def quarantine_stats(silver: DataFrame, batch_id: str, cutoff: dt.date = Q.FUTURE_CUTOFF) -> DataFrame:
    """Total, bad and good silver rows of one batch and the bad share in percent."""
    rows = flagged(silver.filter(F.col("_batch_id") == batch_id), cutoff)
    stats = rows.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if("_bad").alias("bad_rows"))
    return stats.select(
        F.lit(batch_id).alias("batch_id"),
        "total_rows",
        "bad_rows",
        (F.col("total_rows") - F.col("bad_rows")).alias("good_rows"),
        C.ratio_half_up(F.col("bad_rows") * 100, F.col("total_rows"), 2).alias("bad_pct"),
    )


def rule_breakdown(silver: DataFrame, cutoff: dt.date = Q.FUTURE_CUTOFF) -> DataFrame:
    """Per batch and rule, the silver rows breaking it (only non-zero counts)."""
    rules = Q.row_rules(cutoff)
    per_batch = silver.groupBy("_batch_id").agg(*[F.count_if(p).alias(n) for n, p in rules.items()])
    return (
        per_batch.unpivot(["_batch_id"], list(rules), "rule_name", "violations")
        .filter(F.col("violations") > 0)
        .select("_batch_id", "rule_name", F.col("violations").cast("bigint"))
    )


def batch_scoped_checks(fact_with_batch: DataFrame, cutoff: dt.date = Q.FUTURE_CUTOFF) -> DataFrame:
    """The seven row-level fact checks counted per silver batch, zeros included."""
    checks = {c.name: c for c in Q.fact_checks(cutoff) if isinstance(c, Q.RowCheck)}
    names = [n for n in Q.ROW_LEVEL_FACT_CHECKS if n in checks]
    per_batch = fact_with_batch.groupBy("_batch_id").agg(
        *[F.count_if(Q.violation(checks[n].predicate())).alias(n) for n in names]
    )
    return per_batch.unpivot(["_batch_id"], names, "test_name", "result_value").select(
        "_batch_id",
        "test_name",
        F.col("result_value").cast("bigint").alias("result_value"),
        Q.status_of(F.col("result_value")).alias("status"),
    )


def load_levels(raw: DataFrame) -> DataFrame:
    """One row per delivered batch: its load time and its position in load order.

    Batches are few (one per delivery), so the global ordering window is cheap.
    """
    from pyspark.sql import Window

    batches = raw.groupBy("_batch_id").agg(F.min("_loaded_at").alias("_loaded_at"))
    return batches.withColumn("_seq", F.row_number().over(Window.orderBy("_loaded_at", "_batch_id")))


def checks_in_load_order(
    batches: DataFrame,
    silver: DataFrame,
    fact: DataFrame,
    vendor_dim: DataFrame,
    cutoff: dt.date = Q.FUTURE_CUTOFF,
) -> DataFrame:
    """The ten checks as they stood after each batch was loaded, in one pass.

    Deduplication keeps the earliest delivery, so the silver table of the rows
    loaded up to time t is exactly the silver rows whose ``_loaded_at`` <= t.
    Row checks are therefore running sums of per-load-time counts, and a
    (date, vendor, zone) group becomes a duplicate at the load time its
    running count first reaches two.  ``fact`` must carry ``_loaded_at``.
    Output: (batch_id, run_timestamp, test_name, result_value, status), where
    run_timestamp is the batch's load time.
    """
    from pyspark.sql import Window

    checks = Q.fact_checks(cutoff)
    row_checks = [c for c in checks if isinstance(c, Q.RowCheck)]
    per_level = fact.groupBy("_loaded_at").agg(
        F.count(F.lit(1)).alias("_fact_rows"),
        *[F.count_if(Q.violation(c.predicate())).alias(c.name) for c in row_checks],
    )
    silver_level = silver.groupBy("_loaded_at").agg(F.count(F.lit(1)).alias("_silver_rows"))
    group = ["DATE_KEY", "VENDOR_SK", "PICKUP_ZONE_SK"]
    by_group_level = fact.groupBy(*group, "_loaded_at").agg(F.count(F.lit(1)).alias("_n"))
    running = by_group_level.withColumn(
        "_run", F.sum("_n").over(Window.partitionBy(*group).orderBy("_loaded_at"))
    )
    dup_level = (
        running.filter(F.col("_run") >= 2)
        .groupBy(*group)
        .agg(F.min("_loaded_at").alias("_loaded_at"))
        .groupBy("_loaded_at")
        .agg(F.count(F.lit(1)).alias("fact_trips_no_duplicates"))
    )
    # The vendor dimension does not depend on trips: one verdict for every batch.
    no_current = (
        vendor_dim.groupBy("VENDOR_ID")
        .agg(F.sum("IS_CURRENT").alias("_cur"))
        .agg(F.count_if(F.col("_cur") == 0))
        .first()[0]
    )
    levels = (
        per_level.join(silver_level, "_loaded_at", "full_outer")
        .join(dup_level, "_loaded_at", "full_outer")
        .na.fill(0)
    )
    measures = [c.name for c in row_checks] + ["_fact_rows", "_silver_rows", "fact_trips_no_duplicates"]
    # Running totals over load times and batches in one series: one row for each of either,
    # load times before the batches loaded then.
    series = levels.withColumn("_seq", F.lit(0)).unionByName(
        batches.select("_batch_id", "_loaded_at", "_seq"), allowMissingColumns=True
    )
    so_far = Window.orderBy("_loaded_at", "_seq").rowsBetween(Window.unboundedPreceding, 0)
    totals = {m: F.coalesce(F.sum(m).over(so_far), F.lit(0)) for m in measures}
    at_batch = series.withColumns(totals).filter("_seq > 0").select("_batch_id", "_loaded_at", *measures)
    at_batch = at_batch.withColumns(
        {
            "dim_vendor_scd2_has_current": F.lit(no_current).cast("bigint"),
            "fact_trips_row_count_matches_silver": F.abs(F.col("_fact_rows") - F.col("_silver_rows")),
        }
    )
    names = [c.name for c in checks]
    return at_batch.unpivot(["_batch_id", "_loaded_at"], names, "test_name", "result_value").select(
        F.col("_batch_id").alias("batch_id"),
        F.col("_loaded_at").alias("run_timestamp"),
        "test_name",
        F.col("result_value").cast("bigint").alias("result_value"),
        Q.status_of(F.col("result_value")).alias("status"),
    )


def batch_stats(silver: DataFrame, batches: DataFrame, cutoff: dt.date = Q.FUTURE_CUTOFF) -> DataFrame:
    """Total, bad and good silver rows and the bad share for every batch in ``batches``.

    Batches without silver rows report zeros and a NULL share.
    """
    per_batch = flagged(silver, cutoff).groupBy("_batch_id").agg(
        F.count(F.lit(1)).alias("_total"), F.count_if("_bad").alias("_bad_rows")
    )
    rows = batches.select("_batch_id").join(per_batch, "_batch_id", "left").na.fill(0, ["_total", "_bad_rows"])
    return rows.select(
        F.col("_batch_id").alias("batch_id"),
        F.col("_total").cast("bigint").alias("total_rows"),
        F.col("_bad_rows").cast("bigint").alias("bad_rows"),
        (F.col("_total") - F.col("_bad_rows")).cast("bigint").alias("good_rows"),
        C.ratio_half_up(F.col("_bad_rows") * 100, F.col("_total"), 2).alias("bad_pct"),
    )
