"""Column expressions over order lines.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendcast.functions.months import parse_month

# Days in the project's average month: 365.25 / 12.
DAYS_PER_MONTH = 30.4375


def month_start_ts(year_month: str) -> Column:
    """00:00 on the first day of the month, as a zone-less timestamp literal."""
    return F.lit(f"{parse_month(year_month).isoformat()} 00:00:00").cast("timestamp_ntz")


def month_start_date(year_month: str) -> Column:
    return F.lit(parse_month(year_month).isoformat()).cast("date")


def before_month(ts: Column, year_month: str) -> Column:
    """True for times strictly before 00:00 on the first day of the month."""
    return ts < month_start_ts(year_month)


def month_bucket(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a DATE."""
    return F.trunc(ts.cast("date"), "month")


GRAINS = ("year", "quarter", "month", "week", "day")


def calendar_bucket(ts: Column, grain: str = "month") -> Column:
    """First day of the calendar period (year, quarter, month, ISO week or day) of a timestamp."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    return F.date_trunc(grain, ts).cast("date")


def year_month_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one zone-less time to another, as DECIMAL(20,0).

    Subtracting gives an interval that no session time zone can shift, unlike
    `timestamp_diff`, which skips or repeats an hour where clocks change.
    """
    seconds = (end - start).cast("decimal(20,6)")
    return (seconds * F.lit("1000000").cast("decimal(7,0)")).cast("decimal(20,0)")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00, reading a zone-less time as UTC."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00, reading a zone-less time as UTC."""
    return F.floor(epoch_micros(ts) / F.lit("1000000").cast("decimal(7,0)")).cast("bigint")


def purchase_epoch(ts: Column, total: Column) -> Column:
    """Epoch seconds on purchase lines (total > 0), else 0."""
    return F.when(total > 0, epoch_seconds(ts)).otherwise(F.lit(0).cast("bigint"))


def is_refund(order_id: Column) -> Column:
    """A refund order carries an upper-case 'C' anywhere in its id."""
    return order_id.contains("C")


def refunded(flag: Column, amount: Column, dtype: str) -> Column:
    """The refunded part of a signed amount: -amount on refund lines, else 0."""
    return F.when(flag, -amount).otherwise(F.lit(0)).cast(dtype)


def clamped_ratio(x: Column, threshold: float) -> Column:
    """x / threshold limited to [0, 1]; a missing x counts as 0."""
    ratio = F.coalesce(x, F.lit(0)).cast("double") / F.lit(float(threshold))
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), ratio))


def sample_skew(x: Column) -> Column:
    """Bias-adjusted sample skewness as an aggregate.

    g * sqrt(n(n-1)) / (n-2), with g = m3 / m2^1.5 from population moments.
    Null below three values and 0 when every value is equal.
    """
    n = F.count(x)
    adjusted = F.skewness(x) * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when(n < 3, F.lit(None).cast("double")).when(
        F.max(x) == F.min(x), F.lit(0.0)
    ).otherwise(adjusted)


def tenure_months(first_month: Column, month: Column) -> Column:
    """Days from one first-of-month date to another, per 30.4375-day month."""
    return F.datediff(month, first_month) / F.lit(DAYS_PER_MONTH)


def line_order_key(ts: Column, line_id: Column) -> Column:
    """One exact, sortable DECIMAL(38,0) for the line order (order time, then line_id).

    Microseconds since 1970 times 10^20 plus line_id shifted to be
    non-negative.  Unlike a struct, a decimal ordering key keeps `min_by` and
    `max_by` on Spark's hash aggregation path instead of a sort-based one.
    """
    micros = epoch_micros(ts)
    shifted = line_id.cast("decimal(20,0)") + F.lit(str(2**63)).cast("decimal(20,0)")
    return (micros * F.lit(str(10**20)).cast("decimal(21,0)") + shifted).cast("decimal(38,0)")
