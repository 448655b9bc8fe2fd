"""Subscription movements and monthly recurring revenue per calendar month.

A subscription is active at a month end ``d`` when it started on or before
``d`` and has not churned by then (churn NULL or after ``d``). Counted that way,
it is active over one contiguous run of months -- from the month it starts to
the month before it churns -- so each subscription contributes two change
points (+1 where the run starts, -1 where it ends) instead of one row per
month. Change points are summed per month (and channel) and turned into levels
with a running sum over the months of the period: the work is linear in the
number of subscriptions and the window only sees the short month axis.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.dates import month_index
from cohortflow.functions.exact import money_from_units, money_units
from cohortflow.plans.funnel import CHANNEL


def period_months(period_start: str, period_end: str) -> int:
    from datetime import date

    a, b = date.fromisoformat(period_start), date.fromisoformat(period_end)
    return (b.year - a.year) * 12 + (b.month - a.month) + 1


def _month_text(index: Column, period_start: str) -> Column:
    first = F.trunc(F.lit(period_start).cast("date"), "MM")
    return F.date_format(F.add_months(first, index.cast("int")), "yyyy-MM")


def _active_run(period_start: str, months: int) -> tuple[Column, Column]:
    """First and one-past-last month index at whose end a subscription is active."""
    first = F.greatest(month_index(F.col("start_date"), period_start), F.lit(0))
    end = F.least(F.coalesce(month_index(F.col("churn_date"), period_start), F.lit(months)),
                  F.lit(months))
    return first, end


def _change(index: Column, **deltas: Column) -> Column:
    return F.struct(index.alias("month_index"), *[v.alias(k) for k, v in deltas.items()])


def subscription_movements(spark: SparkSession, subscriptions: DataFrame,
                           period_start: str, period_end: str) -> DataFrame:
    """Per month: subscriptions started, churned and active at the month end."""
    months = period_months(period_start, period_end)
    first, end = _active_run(period_start, months)
    zero, one = F.lit(0), F.lit(1)
    started_at = month_index(F.col("start_date"), period_start)
    churned_at = month_index(F.col("churn_date"), period_start)
    runs = first < end
    changes = subscriptions.select(F.inline(F.array(
        _change(started_at, started=one, churned=zero, active=zero),
        _change(churned_at, started=zero, churned=one, active=zero),
        _change(F.when(runs, first), started=zero, churned=zero, active=one),
        _change(F.when(runs, end), started=zero, churned=zero, active=-one))))
    in_period = F.col("month_index").between(0, months - 1)
    per_month = (changes.where(in_period).groupBy("month_index")
                 .agg(F.sum("started").alias("started"), F.sum("churned").alias("churned"),
                      F.sum("active").alias("active_change")))
    spine = spark.range(months).select(F.col("id").cast("int").alias("month_index"))
    upto = Window.orderBy("month_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = spine.join(per_month, "month_index", "left").na.fill(0, ["started", "churned", "active_change"])
    return filled.select(
        _month_text(F.col("month_index"), period_start).alias("month"),
        F.col("started").cast("long"), F.col("churned").cast("long"),
        F.sum("active_change").over(upto).cast("long").alias("active_at_month_end"),
    ).orderBy("month")


def mrr_by_month(subscriptions: DataFrame, period_start: str, period_end: str,
                 by: str = CHANNEL) -> DataFrame:
    """Active subscriptions and recurring revenue at each month end, per channel.

    Only (month, channel) pairs with at least one active subscription appear;
    ``mrr`` is NULL when all active fees are NULL. Fees are summed exactly.
    """
    months = period_months(period_start, period_end)
    first, end = _active_run(period_start, months)
    fee = money_units(F.col("monthly_fee"))
    has_fee = F.col("monthly_fee").isNotNull().cast("long")
    zero_fee = F.lit(0).cast("decimal(38,0)")
    changes = subscriptions.where(first < end).select(by, F.inline(F.array(
        _change(first, active=F.lit(1), fees=F.coalesce(fee, zero_fee), priced=has_fee),
        _change(F.when(end < months, end), active=F.lit(-1),
                fees=-F.coalesce(fee, zero_fee), priced=-has_fee))))
    per_month = (changes.where(F.col("month_index").isNotNull())
                 .groupBy(by, "month_index")
                 .agg(F.sum("active").alias("d_active"), F.sum("fees").alias("d_fees"),
                      F.sum("priced").alias("d_priced")))
    ordered = Window.partitionBy(by).orderBy("month_index")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = per_month.select(
        by, "month_index",
        F.coalesce(F.lead("month_index").over(ordered), F.lit(months)).alias("next_index"),
        F.sum("d_active").over(upto).alias("active"),
        F.sum("d_fees").over(upto).alias("fees"),
        F.sum("d_priced").over(upto).alias("priced"))
    monthly = levels.where(F.col("active") > 0).select(
        by, "active", "fees", "priced",
        F.explode(F.sequence(F.col("month_index"), F.col("next_index") - 1)).alias("month_index"))
    return monthly.select(
        _month_text(F.col("month_index"), period_start).alias("month"), by,
        F.col("active").cast("long").alias("active_subscriptions"),
        F.when(F.col("priced") > 0, money_from_units(F.col("fees"))).alias("mrr"))


# Reference SQL (DuckDB): every subscription checked at every month end.
_MONTHS_CTE = """months AS (
    SELECT strftime(m, '%Y-%m') AS month, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS d
    FROM (SELECT CAST(range AS DATE) AS m FROM range(DATE '2024-07-01', DATE '2026-07-01', INTERVAL 1 MONTH))
)"""

SUBSCRIPTION_MOVEMENTS_SQL = f"""WITH {_MONTHS_CTE}
SELECT month,
       (SELECT COUNT(*) FROM subscriptions s WHERE strftime(s.start_date, '%Y-%m') = month) AS started,
       (SELECT COUNT(*) FROM subscriptions s WHERE strftime(s.churn_date, '%Y-%m') = month) AS churned,
       (SELECT COUNT(*) FROM subscriptions s
         WHERE s.start_date <= d AND (s.churn_date IS NULL OR s.churn_date > d)) AS active_at_month_end
FROM months ORDER BY month"""

MRR_BY_MONTH_SQL = f"""WITH {_MONTHS_CTE}
SELECT month, s.acquisition_channel, COUNT(*) AS active_subscriptions,
       CAST(SUM(CAST(s.monthly_fee AS DECIMAL(24,6))) AS DOUBLE) AS mrr
FROM months JOIN subscriptions s
  ON s.start_date <= d AND (s.churn_date IS NULL OR s.churn_date > d)
GROUP BY month, s.acquisition_channel"""
