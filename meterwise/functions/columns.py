"""Column expressions of the trip model.

Everything here returns a built-in Spark ``Column`` so that it stays inside
whole-stage code generation; nothing runs Python per row.  Date and hour
parts are computed from epoch microseconds, so they are UTC values whatever
the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delivered datetime text: date, a space or 'T', time, optional fraction.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
# Delivered passenger text after trimming spaces: ASCII digits, optional sign and decimals.
PASSENGER_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"

# Inclusive pickup-hour bounds of the time-of-day blocks; other hours and NULL are LATE_NIGHT.
TIME_BLOCKS = [
    ("EARLY_MORNING", 5, 8),
    ("MORNING", 9, 11),
    ("AFTERNOON", 12, 14),
    ("EVENING", 15, 17),
    ("NIGHT", 18, 20),
]
OTHER_TIME_BLOCK = "LATE_NIGHT"

# Fare bands by inclusive upper bound, first match wins; anything else (NULL, NaN) is PREMIUM.
FARE_BANDS = [
    ("ZERO_OR_NEGATIVE", 0),
    ("LOW", 10),
    ("MEDIUM", 30),
    ("HIGH", 60),
]
OTHER_FARE_BAND = "PREMIUM"

# Dashboard labels of the fare bands.
FARE_BAND_LABELS = {
    "ZERO_OR_NEGATIVE": "Zero/Neg",
    "LOW": "Low",
    "MEDIUM": "Medium",
    "HIGH": "High",
    "PREMIUM": "Premium",
}

# Dashboard labels of the time blocks; NIGHT keeps its stored label.
TIME_BLOCK_LABELS = {
    "EARLY_MORNING": "Early M",
    "LATE_NIGHT": "Late Night",
    "MORNING": "Morning",
    "AFTERNOON": "Afternoon",
    "EVENING": "Evening",
    "NIGHT": "NIGHT",
}

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trip_timestamp(text: str | Column) -> Column:
    """Delivered datetime text as a UTC instant; any other layout gives NULL.

    The layout is checked first, so texts Spark would otherwise accept
    (date only, time-zone suffixes, single-digit fields) stay NULL; impossible
    calendar dates such as 2019-02-30 fail the cast and are NULL too.  The
    appended 'Z' pins the wall-clock time to UTC independent of the session.
    """
    t = col_of(text).cast("string")
    normalised = F.concat(F.regexp_replace(t, "T", " "), F.lit("Z"))
    return F.when(t.rlike(TIMESTAMP_TEXT), normalised.try_cast("timestamp"))


def parse_passenger_count(text: str | Column) -> Column:
    """Integer part of a delivered passenger text, NULL when it is not a plain number."""
    t = F.trim(col_of(text).cast("string"))
    whole = F.regexp_extract(t, r"^(-?[0-9]+)", 1)
    return F.when(t.rlike(PASSENGER_TEXT), whole.try_cast("int"))


def to_int(c: str | Column) -> Column:
    """An int column from an int, a double or numeric text; truncates decimals, NULL when unreadable."""
    return col_of(c).try_cast("double").try_cast("int")


def to_double(c: str | Column) -> Column:
    return col_of(c).try_cast("double")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: str | Column) -> Column:
    """Hour 0-23 of an instant in UTC."""
    return F.pmod(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole epoch seconds of end minus start, over 60, rounded half up to 2 decimals."""
    seconds = F.unix_seconds(col_of(end)) - F.unix_seconds(col_of(start))
    return F.round(seconds.cast("decimal(20,0)") / F.lit(60), 2).cast("double")


def time_block(hour: str | Column) -> Column:
    h = col_of(hour)
    expr = None
    for name, lo, hi in TIME_BLOCKS:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER_TIME_BLOCK))


def fare_category(fare: str | Column, labels: dict[str, str] | None = None) -> Column:
    """Fare band of an amount; NULL and NaN fall through to the top band."""
    f = col_of(fare)
    names = labels or {name: name for name in FARE_BAND_LABELS}
    expr = None
    for name, upper in FARE_BANDS:
        cond = f.isNotNull() & ~F.isnan(f) & (f <= upper)
        label = F.lit(names[name])
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(names[OTHER_FARE_BAND]))


def relabel(c: str | Column, labels: dict[str, str]) -> Column:
    """Map stored labels to display labels; unknown labels pass unchanged."""
    src = col_of(c)
    expr = None
    for old, new in labels.items():
        expr = F.when(src == old, F.lit(new)) if expr is None else expr.when(src == old, F.lit(new))
    return expr.otherwise(src)


def cents(amount: str | Column) -> Column:
    """An amount with at most two decimals as exact integer hundredths; NaN gives NULL."""
    return F.round(col_of(amount) * F.lit(100)).try_cast("bigint")


def ratio_half_up(num: str | Column, den: str | Column, scale: int) -> Column:
    """num / den rounded half away from zero to ``scale`` decimals, in exact integer arithmetic.

    Both inputs are integer columns (counts or hundredths); a zero or NULL
    denominator gives NULL.
    """
    factor = 10**scale
    n = col_of(num).cast("decimal(38,0)") * F.lit(factor)
    d = col_of(den).cast("decimal(38,0)")
    q = F.call_function("div", F.abs(n) * F.lit(2) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when(n * d < 0, -q).otherwise(q)
    return F.when(d != 0, (signed.cast("double") / F.lit(float(factor))))


def sum_money(amount: str | Column) -> Column:
    """Exact sum of an amount column as hundredths (bigint); NULL when every value is NULL."""
    return F.sum(cents(amount))


def money(hundredths: str | Column) -> Column:
    """Hundredths back to a currency amount (double)."""
    return col_of(hundredths).cast("double") / F.lit(100.0)


def yyyymmdd(d: str | Column) -> Column:
    """Integer date key: 2019-03-07 gives 20190307."""
    day = col_of(d)
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")
