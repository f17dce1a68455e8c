"""Row rules, data-quality checks and their verdict tables.

A rule is a named boolean ``Column``; a NULL operand never counts as a
violation (each predicate is wrapped in ``coalesce(p, false)``).  Checks are
evaluated together: every row-level count over one table is fused into a
single aggregate, so the table is scanned once however many rules there are.
A check that cannot be analysed against its table becomes an ``ERROR`` row
with value -1 and does not stop the others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FUTURE_CUTOFF = dt.date(2019, 12, 31)

LONGEST_TRIP = 200

QUARANTINE_REASON = "failed_dq_checks"

RESULT_SCHEMA = "test_name string, result_value bigint, status string"


def violation(predicate: Column) -> Column:
    """A predicate where NULL means 'no violation'."""
    return F.coalesce(predicate, F.lit(False))


def row_rules(cutoff: dt.date = FUTURE_CUTOFF, longest: float = LONGEST_TRIP) -> dict[str, Column]:
    """The five trip row rules, in reporting order; ``longest`` is the greatest allowed distance in miles."""
    fare = F.col("FARE_AMOUNT")
    dist = F.col("TRIP_DISTANCE")
    return {
        "no_zero_fares": violation((fare == 0) & (F.col("TOTAL_AMOUNT") > 0)),
        "no_impossible_distance": violation((dist > longest) | F.isnan(dist)),
        "no_zero_passengers": violation(F.col("PASSENGER_COUNT") == 0),
        "no_future_dates": violation(F.col("TRIP_DATE") > F.lit(cutoff)),
        "no_negative_fares": violation(fare < 0),
    }


def any_violation(rules: dict[str, Column]) -> Column:
    out = F.lit(False)
    for predicate in rules.values():
        out = out | predicate
    return out


def failed_rule_names(rules: dict[str, Column]) -> Column:
    """Array of the broken rule names, in rule order."""
    return F.filter(
        F.array(*[F.when(p, F.lit(name)) for name, p in rules.items()]),
        lambda x: x.isNotNull(),
    )


def flag_rows(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``_bad`` (breaks any rule) and ``failed_rules`` in one projection."""
    return df.withColumns({"_bad": any_violation(rules), "failed_rules": failed_rule_names(rules)})


def status_of(value: Column) -> Column:
    return F.when(value < 0, "ERROR").when(value == 0, "PASS").otherwise("FAIL")


def verdict(value: int) -> str:
    return "ERROR" if value < 0 else "PASS" if value == 0 else "FAIL"


@dataclass(frozen=True)
class RowCheck:
    """Counts the rows of ``table`` where ``predicate`` holds."""

    name: str
    table: str
    predicate: Callable[[], Column]


@dataclass(frozen=True)
class GroupCheck:
    """Counts the groups of ``table`` by ``keys`` whose aggregate passes ``having``."""

    name: str
    table: str
    keys: Sequence[str]
    measure: Callable[[], Column]
    having: Callable[[Column], Column]


@dataclass(frozen=True)
class CountGapCheck:
    """Absolute difference of two tables' row counts."""

    name: str
    left: str
    right: str


def _resolves(df: DataFrame, *columns: Column, keys: Sequence[str] = ()) -> bool:
    """Whether the expressions analyse against ``df`` (as a grouped aggregate when ``keys``)."""
    try:
        if keys:
            df.groupBy(*keys).agg(*columns).schema
        else:
            df.select(*columns).schema
        return True
    except AnalysisException:
        return False


def run_checks(spark: SparkSession, tables: dict[str, DataFrame], checks: Sequence) -> DataFrame:
    """Evaluate checks into (test_name, result_value, status), in the given order.

    Row checks over the same table share one aggregate; group checks run as a
    two-level aggregate (partial aggregation before the shuffle); count gaps
    are a union of two counts.  Unresolvable checks yield ERROR and -1.
    """
    parts: list[DataFrame] = []
    errors: list[str] = []
    by_table: dict[str, list[RowCheck]] = {}
    for check in checks:
        if isinstance(check, RowCheck):
            df = tables.get(check.table)
            if df is None or not _resolves(df, check.predicate()):
                errors.append(check.name)
            else:
                by_table.setdefault(check.table, []).append(check)
    for table, row_checks in by_table.items():
        agg = tables[table].agg(
            *[F.count_if(violation(c.predicate())).alias(c.name) for c in row_checks]
        )
        parts.append(agg.unpivot([], [c.name for c in row_checks], "test_name", "result_value"))
    for check in checks:
        if isinstance(check, GroupCheck):
            df = tables.get(check.table)
            if df is None or not _resolves(df, check.measure(), keys=check.keys):
                errors.append(check.name)
                continue
            grouped = df.groupBy(*check.keys).agg(check.measure().alias("_m"))
            parts.append(
                grouped.agg(F.count_if(check.having(F.col("_m"))).alias("result_value")).select(
                    F.lit(check.name).alias("test_name"), "result_value"
                )
            )
        elif isinstance(check, CountGapCheck):
            if check.left not in tables or check.right not in tables:
                errors.append(check.name)
                continue
            counts = (
                tables[check.left].select(F.lit(1).alias("_l"), F.lit(0).alias("_r"))
                .unionByName(tables[check.right].select(F.lit(0).alias("_l"), F.lit(1).alias("_r")))
                .agg(F.coalesce(F.abs(F.sum("_l") - F.sum("_r")), F.lit(0)).alias("result_value"))
            )
            parts.append(counts.select(F.lit(check.name).alias("test_name"), "result_value"))
    if errors:
        parts.append(
            spark.createDataFrame([(name, -1) for name in errors], "test_name string, result_value bigint")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    order = {c.name: i for i, c in enumerate(checks)}
    position = F.element_at(
        F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))]), F.col("test_name")
    )
    return (
        out.select(F.col("test_name"), F.col("result_value").cast("bigint").alias("result_value"))
        .withColumn("status", status_of(F.col("result_value")))
        .withColumn("_pos", position)
        .coalesce(1)
        .orderBy("_pos")
        .drop("_pos")
    )


def check_results(spark: SparkSession, tables: dict[str, DataFrame], checks: Sequence) -> DataFrame:
    """Run the checks now and return their results.

    All run together; only if that fails, each runs on its own, so that a
    check that cannot run gives ERROR and -1 and the others keep their values.
    """
    failures = (PySparkException, Py4JJavaError)
    try:
        rows = run_checks(spark, tables, checks).collect()
    except failures:
        rows = []
        for check in checks:
            try:
                rows += run_checks(spark, tables, [check]).collect()
            except failures:
                rows.append((check.name, -1, "ERROR"))
    return spark.createDataFrame([tuple(r) for r in rows], RESULT_SCHEMA)


def fact_checks(cutoff: dt.date = FUTURE_CUTOFF, longest: float = LONGEST_TRIP) -> list:
    """The ten named checks over the trip fact, silver trips and the vendor dimension."""
    return [
        RowCheck("fact_trips_no_null_date_key", "fact_trips", lambda: F.col("DATE_KEY").isNull()),
        RowCheck("fact_trips_no_null_vendor_sk", "fact_trips", lambda: F.col("VENDOR_SK").isNull()),
        CountGapCheck("fact_trips_row_count_matches_silver", "fact_trips", "silver_trips"),
        GroupCheck(
            "fact_trips_no_duplicates",
            "fact_trips",
            ["DATE_KEY", "VENDOR_SK", "PICKUP_ZONE_SK"],
            lambda: F.count(F.lit(1)),
            lambda m: m > 1,
        ),
        RowCheck(
            "fact_trips_no_zero_fares",
            "fact_trips",
            lambda: (F.col("FARE_AMOUNT") == 0) & (F.col("TOTAL_AMOUNT") > 0),
        ),
        RowCheck(
            "fact_trips_no_impossible_distance",
            "fact_trips",
            lambda: (F.col("TRIP_DISTANCE") > longest) | F.isnan("TRIP_DISTANCE"),
        ),
        RowCheck("fact_trips_no_zero_passengers", "fact_trips", lambda: F.col("PASSENGER_COUNT") == 0),
        RowCheck("fact_trips_no_future_dates", "fact_trips", lambda: F.col("TRIP_DATE") > F.lit(cutoff)),
        RowCheck("fact_trips_no_negative_fares", "fact_trips", lambda: F.col("FARE_AMOUNT") < 0),
        GroupCheck(
            "dim_vendor_scd2_has_current",
            "dim_vendor",
            ["VENDOR_ID"],
            lambda: F.sum("IS_CURRENT"),
            lambda m: m == 0,
        ),
    ]


ROW_LEVEL_FACT_CHECKS = [
    "fact_trips_no_null_date_key",
    "fact_trips_no_null_vendor_sk",
    "fact_trips_no_zero_fares",
    "fact_trips_no_impossible_distance",
    "fact_trips_no_zero_passengers",
    "fact_trips_no_future_dates",
    "fact_trips_no_negative_fares",
]


def check_summary(results: DataFrame) -> DataFrame:
    """One row: checks run, passed, failed (ERROR counts as failed), failed names, publish flag."""
    failed = F.col("status").isin("FAIL", "ERROR")
    return results.agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count_if(failed).alias("failed"),
        F.sort_array(F.collect_list(F.when(failed, F.col("test_name")))).alias("failed_tests"),
    ).withColumn("publish_allowed", F.col("failed") == 0)
