"""Lifetime value projected past today from the churn seen so far.

Churn is the share of subscriptions lost per 30-day month of life, counted over
the whole table. Channels with few subscriptions lean towards all channels, and
months of life that few have reached lean towards the later months as a whole.
Subscriptions are first counted per channel and month of life, so the model works
on a few rows per channel whatever the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.joins import join_on_null_safe_key
from cohortflow.plans.churn import DAYS_PER_MONTH
from cohortflow.plans.funnel import CHANNEL
from cohortflow.plans.value import tenure_days

# Subscription months that a broader group's churn counts for in a narrower one.
PRIOR_MONTHS = 100
SETTLED_MONTH = 6


def expected_revenue(subscriptions: DataFrame, as_of: str, days: int, by: str = CHANNEL) -> DataFrame:
    """Per channel, what subscriptions active on ``as_of`` will probably pay in the next ``days`` days.

    Starts and churns after ``as_of`` are taken as unknown.
    """
    today = F.lit(as_of).cast("date")
    churned = F.coalesce(F.col("churn_date") <= today, F.lit(False))
    end = F.when(churned, F.col("churn_date")).otherwise(today)
    lived = (subscriptions.where((F.col("start_date") <= today) & (F.datediff(end, "start_date") >= 0))
             .groupBy(by, F.floor(F.datediff(end, "start_date") / DAYS_PER_MONTH).alias("month"))
             .agg(F.count(F.lit(1)).alias("ended"), F.count_if(churned).alias("churned"),
                  F.coalesce(F.sum(F.when(~churned, F.col("monthly_fee"))), F.lit(0.0)).alias("fees")))
    ahead = -(-days // DAYS_PER_MONTH)
    zero = F.lit(0).cast("bigint")
    grid = lived.groupBy(by).agg(F.max("month").alias("last")).select(
        by, F.explode(F.sequence(zero, F.col("last") + ahead)).alias("month"), zero.alias("ended"), zero.alias("churned"), F.lit(0.0).alias("fees"))
    months = lived.unionByName(grid).groupBy(by, "month").agg(*[F.sum(c).alias(c) for c in ("ended", "churned", "fees")])
    later = Window.partitionBy(by).orderBy(F.col("month").desc())
    seen = F.sum("ended").over(later) - F.col("ended") / 2  # those who leave a month were there for half of it
    months = months.withColumn("seen", seen)

    settled, everyone, same = F.col("month") >= SETTLED_MONTH, Window.partitionBy(), Window.partitionBy("month")
    total = lambda c, window: F.sum(c).over(window)
    late = (total(F.when(settled, F.col("churned")).otherwise(0), everyone) + 1) / (total(F.when(settled, F.col("seen")).otherwise(0), everyone) + 20)
    typical = (total(F.col("churned"), same) + PRIOR_MONTHS * late) / (total(F.col("seen"), same) + PRIOR_MONTHS)
    churn = (F.col("churned") + PRIOR_MONTHS * F.col("typical")) / (F.col("seen") + PRIOR_MONTHS)
    months = months.withColumn("typical", typical).withColumn("stay", 1 - F.least(churn, F.lit(1.0)))

    next_months = Window.partitionBy(by).orderBy("month").rowsBetween(0, ahead - 1)
    parts = F.transform(F.sequence(F.lit(0), F.lit(ahead - 1)), lambda i: F.least(F.lit(DAYS_PER_MONTH), days - i * DAYS_PER_MONTH))
    # Share still active and days paid, month by month; a churn falls on the middle of its month.
    state = lambda left, paid: F.struct(left.cast("double").alias("left"), paid.cast("double").alias("paid"))
    paid = F.aggregate(F.arrays_zip(F.col("stays").alias("stay"), parts.alias("days")), state(F.lit(1), F.lit(0)),
                       lambda acc, m: state(acc["left"] * m["stay"], acc["paid"] + m["days"] * acc["left"] * (1 + m["stay"]) / 2), lambda acc: acc["paid"])
    return (months.withColumn("stays", F.collect_list("stay").over(next_months)).where(F.col("fees") > 0)
            .groupBy(by).agg(F.sum(F.col("fees") * paid / DAYS_PER_MONTH).alias("revenue")))


def projected_ltv(subscriptions: DataFrame, as_of: str, backtest_from: str, days: int = 360, by: str = CHANNEL) -> DataFrame:
    """Per channel, lifetime value to date and ``days`` further, and a forecast from ``backtest_from`` beside what was paid.

    Subscriptions without a fee are left out.
    """
    priced = subscriptions.where(F.col("monthly_fee").isNotNull())
    today, then = (F.lit(day).cast("date") for day in (as_of, backtest_from))
    active_then = (F.col("start_date") <= then) & (F.col("churn_date").isNull() | (F.col("churn_date") > then))
    paid = F.datediff(F.least(F.coalesce("churn_date", today), today), then)
    value = priced.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_subscriptions"), F.avg(F.col("monthly_fee") * tenure_days(as_of) / DAYS_PER_MONTH).alias("ltv_to_date"),
        F.coalesce(F.sum(F.when(active_then, F.col("monthly_fee") * paid / DAYS_PER_MONTH)), F.lit(0.0)).alias("actual_revenue"))
    backtest_days = priced.sparkSession.range(1).select(F.datediff(today, then)).first()[0]
    ahead = expected_revenue(priced, as_of, days, by).withColumnRenamed("revenue", "_ahead")
    before = expected_revenue(priced, backtest_from, backtest_days, by).withColumnRenamed("revenue", "_before")
    known = join_on_null_safe_key(join_on_null_safe_key(value, ahead, by), before, by)
    return known.select(by, "n_subscriptions", "ltv_to_date",
                        (F.col("ltv_to_date") + F.coalesce("_ahead", F.lit(0.0)) / F.col("n_subscriptions")).alias("projected_ltv"),
                        F.coalesce("_before", F.lit(0.0)).alias("forecast_revenue"), "actual_revenue")
