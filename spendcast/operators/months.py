"""Monthly spend per customer: period totals, panels, cohorts and labels.

Everything here starts from one aggregate of the log per (customer, month),
which is small next to the log (one row per active customer-month), and
builds cohorts and labels from it.  A customer's cohort entry is their first
month: they belong to the cohort of month X when a line of theirs is dated
before X, that is when their first month is earlier than X.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.columns import (
    calendar_bucket,
    clamped_ratio,
    month_bucket,
    month_start_date,
    month_start_ts,
    tenure_months,
)
from spendcast.functions.months import month_range, shift_month
from spendcast.sources.tables import POSTAGE_CODE

MONEY_SUM = "decimal(28,2)"


def customer_dated(log: DataFrame) -> DataFrame:
    return log.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def period_totals(log: DataFrame, marker: str | None = None, grain: str = "month") -> DataFrame:
    """Sums of total, quantity and price (those present) and the line count per customer and period.

    Periods are calendar months by default; `grain` picks years, quarters,
    ISO weeks or days.  With `marker`, also flags periods holding a positive
    line of that product.
    """
    aggs = [F.sum(c).alias(c) for c in ("total", "quantity", "price") if c in log.columns]
    aggs.append(F.count(F.lit(1)).alias("n_lines"))
    if marker is not None:
        aggs.append(F.bool_or((F.col("product_id") == marker) & (F.col("total") > 0)).alias("has_marker"))
    bucket = month_bucket(F.col("order_date")) if grain == "month" else calendar_bucket(F.col("order_date"), grain)
    return customer_dated(log).groupBy("customer_id", bucket.alias("period")).agg(*aggs)


def known_customers(log: DataFrame, year_month: str) -> DataFrame:
    """Distinct customers with any line strictly before the month."""
    return (
        log.where(F.col("customer_id").isNotNull() & (F.col("order_date") < month_start_ts(year_month)))
        .select("customer_id")
        .distinct()
    )


def _spend_by_customer(log: DataFrame, year_month: str, previous: bool = False) -> DataFrame:
    """One pass over lines before the month after M: first line, spend in M (and M-1)."""
    end = month_start_ts(shift_month(year_month, 1))
    start = month_start_ts(year_month)
    lines = customer_dated(log).where(F.col("order_date") < end)
    aggs = [
        F.min("order_date").alias("first_order"),
        F.sum(F.when(F.col("order_date") >= start, F.col("total"))).alias("total"),
    ]
    if previous:
        prev_start = month_start_ts(shift_month(year_month, -1))
        in_prev = (F.col("order_date") >= prev_start) & (F.col("order_date") < start)
        aggs.append(F.sum(F.when(in_prev, F.col("total"))).alias("previous_total"))
    return lines.groupBy("customer_id").agg(*aggs)


def cohort_spend(log: DataFrame, year_month: str) -> DataFrame:
    """For the month's cohort, net spend in that month (0.00 when inactive)."""
    spend = _spend_by_customer(log, year_month)
    return spend.where(F.col("first_order") < month_start_ts(year_month)).select(
        "customer_id",
        F.lit(year_month).alias("year_month"),
        F.coalesce(F.col("total"), F.lit(0)).cast(MONEY_SUM).alias("total"),
    )


def spend_labels(log: DataFrame, year_month: str, threshold: float = 300) -> DataFrame:
    """label = 1 when the cohort customer's net spend in the month exceeds the threshold."""
    spend = cohort_spend(log, year_month)
    return spend.select(
        "customer_id", "year_month", "total", (F.col("total") > F.lit(threshold)).cast("int").alias("label")
    )


def previous_month_spend(log: DataFrame, year_month: str, include_new: bool = False) -> DataFrame:
    """Spend in M and in M-1 for the cohort of M.

    A customer first seen during M-1 is not in that month's cohort, so their
    previous_total is 0 unless `include_new` is set.
    """
    spend = _spend_by_customer(log, year_month, previous=True)
    in_prev_cohort = F.col("first_order") < month_start_ts(shift_month(year_month, -1))
    prev = F.coalesce(F.col("previous_total"), F.lit(0))
    if not include_new:
        prev = F.when(in_prev_cohort, prev).otherwise(F.lit(0))
    return spend.where(F.col("first_order") < month_start_ts(year_month)).select(
        "customer_id",
        F.coalesce(F.col("total"), F.lit(0)).cast(MONEY_SUM).alias("total"),
        prev.cast(MONEY_SUM).alias("previous_total"),
    )


def baseline_propensity(log: DataFrame, year_month: str, threshold: float = 300, include_new: bool = False) -> DataFrame:
    """The rule baseline: last month's spend over the threshold, clamped to [0, 1]."""
    spend = previous_month_spend(log, year_month, include_new)
    return spend.select(
        "customer_id",
        "previous_total",
        clamped_ratio(F.col("previous_total"), threshold).alias("probability"),
        (F.col("total") > F.lit(threshold)).cast("int").alias("label"),
    )


def _month_dates(months: Sequence[str]):
    return F.array(*[month_start_date(m) for m in months])


def cohort_grid(log: DataFrame, months: Sequence[str], extra_before: int = 0) -> DataFrame:
    """(customer, period) for every listed month whose cohort holds the customer.

    Joins each customer-month of the grid to that month's net spend.  With
    `extra_before`, months before the first listed one are added so that
    lagged values are available; callers filter them out.
    """
    first = months[0]
    grid_months = [shift_month(first, -i) for i in range(extra_before, 0, -1)] + list(months)
    last_end = month_start_ts(shift_month(months[-1], 1))
    monthly = period_totals(log.where(F.col("order_date") < last_end))
    firsts = monthly.groupBy("customer_id").agg(F.min("period").alias("first_period"))
    grid = firsts.select(
        "customer_id",
        F.explode(F.filter(_month_dates(grid_months), lambda p: p > F.col("first_period"))).alias("period"),
    )
    spend = monthly.select("customer_id", "period", "total")
    return grid.join(spend, ["customer_id", "period"], "left").select(
        "customer_id", "period", F.coalesce("total", F.lit(0)).cast(MONEY_SUM).alias("total")
    )


def label_history(log: DataFrame, first: str, last: str, threshold: float = 300) -> DataFrame:
    """Spend labels of every month from `first` to `last`, stacked."""
    grid = cohort_grid(log, month_range(first, last))
    return grid.select(
        "customer_id",
        F.date_format("period", "yyyy-MM").alias("year_month"),
        "total",
        (F.col("total") > F.lit(threshold)).cast("int").alias("label"),
    )


def monthly_cohort_summary(log: DataFrame, first: str, last: str, threshold: float = 300) -> DataFrame:
    """Per month: cohort size, customers above the threshold, newcomers and cohort spend."""
    months = month_range(first, last)
    labels = label_history(log, first, last, threshold)
    summary = labels.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("n_cohort"),
        F.sum("label").cast("bigint").alias("n_positive"),
        F.sum("total").cast(MONEY_SUM).alias("cohort_total"),
    )
    firsts = customer_dated(log).groupBy("customer_id").agg(F.min("order_date").alias("first_order"))
    new = (
        firsts.select(F.date_format("first_order", "yyyy-MM").alias("year_month"))
        .where(F.col("year_month").isin(months))
        .groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("n_new"))
    )
    all_months = log.sparkSession.createDataFrame([(m,) for m in months], "year_month string")
    return (
        all_months.join(summary, "year_month", "left")
        .join(new, "year_month", "left")
        .select(
            "year_month",
            F.coalesce("n_cohort", F.lit(0)).cast("bigint").alias("n_cohort"),
            F.coalesce("n_positive", F.lit(0)).cast("bigint").alias("n_positive"),
            F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
            F.coalesce("cohort_total", F.lit(0)).cast(MONEY_SUM).alias("cohort_total"),
        )
    )


def rule_scores_by_month(log: DataFrame, first: str, last: str, threshold: float = 300) -> DataFrame:
    """For each month and cohort customer: label and the rule baseline's score.

    The cohort grid is dense from a customer's first cohort month on, so the
    previous grid row is month X-1 exactly when the customer was in cohort(X-1).
    """
    months = month_range(first, last)
    grid = cohort_grid(log, months, extra_before=1)
    w = Window.partitionBy("customer_id").orderBy("period")
    prev_period = F.lag("period").over(w)
    prev_total = F.lag("total").over(w)
    scored = grid.select(
        "customer_id",
        "period",
        "total",
        F.when(prev_period == F.add_months(F.col("period"), -1), prev_total).alias("previous_total"),
    )
    return scored.where(F.col("period") >= month_start_date(first)).select(
        "customer_id",
        F.date_format("period", "yyyy-MM").alias("year_month"),
        (F.col("total") > F.lit(threshold)).cast("int").alias("label"),
        clamped_ratio(F.col("previous_total"), threshold).alias("probability"),
    )


def stack_snapshots(log: DataFrame, months: Sequence[str]) -> DataFrame:
    """Per cutoff month X and customer seen before X: line count, spend and last order before X.

    Each customer-month contributes to every cutoff after it; contributions
    are bucketed by the first cutoff they reach, then accumulated over the
    (at most len(months)) cutoffs of each customer.
    """
    months = list(months)
    first_cut = month_start_date(months[0])
    end = month_start_ts(months[-1])
    lines = customer_dated(log).where(F.col("order_date") < end)
    monthly = lines.groupBy("customer_id", month_bucket(F.col("order_date")).alias("period")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("total").alias("total"), F.max("order_date").alias("last_order")
    )
    reach = F.greatest(F.add_months(F.col("period"), 1), first_cut)
    contrib = monthly.groupBy("customer_id", reach.alias("cut")).agg(
        F.sum("n_lines").alias("n_lines"), F.sum("total").alias("total"), F.max("last_order").alias("last_order")
    )
    starts = contrib.groupBy("customer_id").agg(F.min("cut").alias("first_cut"))
    grid = starts.select(
        "customer_id", F.explode(F.filter(_month_dates(months), lambda p: p >= F.col("first_cut"))).alias("cut")
    )
    w = Window.partitionBy("customer_id").orderBy("cut").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = grid.join(contrib, ["customer_id", "cut"], "left")
    return joined.select(
        "customer_id",
        F.date_format("cut", "yyyy-MM").alias("year_month"),
        F.sum(F.coalesce("n_lines", F.lit(0))).over(w).cast("bigint").alias("n_lines"),
        F.sum(F.coalesce("total", F.lit(0))).over(w).cast(MONEY_SUM).alias("total_sum"),
        F.max("last_order").over(w).alias("last_order"),
    )


def monthly_panel(history: DataFrame, first_month, last_month, grain: str = "month") -> DataFrame:
    """Dense customer x period grid of sums, zero-filled, from `first_month` (the origin) to `last_month`.

    Both bounds are first days of periods of the grain.  The period list is
    generated per customer (no cross join); its length is the number of
    periods in the history.
    """
    monthly = period_totals(history, grain=grain)
    customers = monthly.select("customer_id").distinct()
    step = {"year": "INTERVAL 1 YEAR", "quarter": "INTERVAL 3 MONTHS", "month": "INTERVAL 1 MONTH",
            "week": "INTERVAL 7 DAYS", "day": "INTERVAL 1 DAY"}[grain]
    periods = F.sequence(F.lit(first_month).cast("date"), F.lit(last_month).cast("date"), F.expr(step))
    grid = customers.select("customer_id", F.explode(periods).alias("period"))
    joined = grid.join(monthly, ["customer_id", "period"], "left")
    return joined.select(
        "customer_id",
        "period",
        F.coalesce("total", F.lit(0)).cast(MONEY_SUM).alias("total"),
        F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce("price", F.lit(0)).cast(MONEY_SUM).alias("price"),
    )


def first_active_month(monthly: DataFrame) -> DataFrame:
    """Earliest month with positive net spend per customer, from period totals."""
    return monthly.groupBy("customer_id").agg(F.min(F.when(F.col("total") > 0, F.col("period"))).alias("first_active"))


def tenure(monthly: DataFrame, year_month: str) -> DataFrame:
    first = first_active_month(monthly)
    return first.select("customer_id", "first_active", tenure_months(F.col("first_active"), month_start_date(year_month)).alias("tenure"))


def behaviour_features(history: DataFrame, year_month: str, threshold: float = 300, marker: str = POSTAGE_CODE) -> DataFrame:
    """The seven spend-history features per customer, in one aggregate of monthly totals.

    over_300_ratio, compare_quater, compare_12, compare_real_12, mean_spend,
    mean_no_spend and postF.  A month with no lines changes none of them, so
    the sparse monthly totals suffice and no dense panel is built.
    """
    return behaviour_before(period_totals(history, marker=marker), month_start_date(year_month), threshold)


def behaviour_before(monthly: DataFrame, cut: Column, threshold: float = 300, keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    """The spend-history features from the monthly totals before `cut`, the first day of a month.

    `monthly` holds only periods before `cut`, which is a literal or one of the `keys`.
    """
    m = F.col("total")
    t = F.lit(threshold)
    p = F.col("period")

    def in_months(lo: int, hi: int):
        """Months M-lo .. M-hi (lo >= hi)."""
        return (p >= F.add_months(cut, -lo)) & (p <= F.add_months(cut, -hi))

    def at(k: int):
        return p == F.add_months(cut, -k)

    agg = monthly.groupBy(*keys).agg(
        F.count(F.when(m > 0, 1)).alias("n_pos"),
        F.count(F.when(m > t, 1)).alias("n_high"),
        F.count(F.when(in_months(15, 12) & (m > t), 1)).alias("last_year_high"),
        F.count(F.when(in_months(3, 1) & (m > t), 1)).alias("recent_high"),
        F.coalesce(F.sum(F.when(at(12), m)), F.lit(0)).alias("m12"),
        F.coalesce(F.sum(F.when(at(24), m)), F.lit(0)).alias("m24"),
        F.sum(m).alias("sum_all"),
        F.coalesce(F.sum(F.when(m > 0, m)), F.lit(0)).alias("sum_pos"),
        F.min(F.when(m > 0, p)).alias("first_active"),
        F.sum(
            F.when(F.col("has_marker"), F.when(m >= t, 1).when(m > 0, -1).otherwise(0)).otherwise(0)
        ).alias("post_score"),
    )
    months_active = tenure_months(F.col("first_active"), cut)
    last_year = F.col("last_year_high").cast("double")
    recent = F.col("recent_high").cast("double")
    sentinel = F.lit(-1000.0)
    return agg.select(
        *keys,
        F.coalesce(F.try_divide(F.col("n_high").cast("double"), F.col("n_pos").cast("double")), F.lit(0.0)).alias(
            "over_300_ratio"
        ),
        (last_year * (F.lit(1.0) - (recent - last_year + F.lit(1.0)) / F.lit(4.0))).alias("compare_quater"),
        ((F.col("m12") + F.col("m24")).cast("double") / F.lit(2.0)).alias("compare_12"),
        ((F.greatest(F.col("m12"), F.lit(0)) + F.greatest(F.col("m24"), F.lit(0))).cast("double") / F.lit(2.0)).alias(
            "compare_real_12"
        ),
        F.when(F.col("first_active").isNull(), sentinel)
        .otherwise(F.col("sum_all").cast("double") / months_active)
        .alias("mean_spend"),
        F.when(F.col("first_active").isNull(), sentinel)
        .otherwise(F.col("sum_pos").cast("double") / months_active)
        .alias("mean_no_spend"),
        F.col("post_score").cast("int").alias("postF"),
    )


def cohort_retention(log: DataFrame) -> DataFrame:
    """Per first-month cohort and later month: cohort size, active customers and their net spend.

    A customer belongs to the cohort of the month of their first line and is
    active in a month when they have a line in it.  Built from per-customer
    monthly totals, so the work is one aggregate of the log and two small ones.
    """
    monthly = period_totals(log)
    firsts = monthly.groupBy("customer_id").agg(F.min("period").alias("cohort_month"))
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("n_cohort"))
    active = (
        monthly.join(firsts, "customer_id")
        .groupBy("cohort_month", "period")
        .agg(F.count(F.lit(1)).alias("n_active"), F.sum("total").cast(MONEY_SUM).alias("active_total"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "period",
        (F.months_between("period", "cohort_month")).cast("int").alias("months_since"),
        "n_cohort",
        "n_active",
        (F.col("n_active") / F.col("n_cohort")).alias("active_share"),
        "active_total",
    )


def label_restatements(log: DataFrame, first: str, last: str, threshold: float = 300) -> DataFrame:
    """Labels of the month range that differ from what was known when their month ended.

    Early figures use the lines loaded before the month was over.  A customer is in
    a month's early cohort once some line was ordered before that month and loaded
    before its end, so one month per customer tells all their early cohorts.
    """
    lines = log.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & F.col("loaded_at").isNotNull())
    ordered, loaded = month_bucket(F.col("order_date")), month_bucket(F.col("loaded_at"))
    known = lines.groupBy("customer_id").agg(F.min(F.greatest(F.add_months(ordered, 1), loaded)).alias("_known"))
    in_time = lines.where(loaded <= ordered).groupBy("customer_id", F.date_format("order_date", "yyyy-MM").alias("year_month"))
    early = in_time.agg(F.sum("total").alias("_early"))
    joined = label_history(log, first, last, threshold).join(known, "customer_id", "left").join(early, ["customer_id", "year_month"], "left")
    was_known = F.col("_known") <= F.to_date(F.concat("year_month", F.lit("-01")))
    total = F.when(was_known, F.coalesce("_early", F.lit(0))).cast(MONEY_SUM)
    both = joined.withColumn("early_total", total).withColumn("early_label", (F.col("early_total") > F.lit(threshold)).cast("int"))
    changed = both.where(~F.col("early_label").eqNullSafe(F.col("label")))
    return changed.select("customer_id", "year_month", "early_total", "total", "early_label", "label")
