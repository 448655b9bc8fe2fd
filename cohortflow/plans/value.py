"""Lifetime value to date and its ratio to acquisition cost.

Tenure is measured in fractional 30-day months from the start to the churn
date, or to ``as_of`` while still active; lifetime value is revenue to date,
``monthly_fee * tenure``, without projection or discounting. Channel values
are means of per-subscription products, not products of means.

Means are rounded half up to the cent from exact sums: whole days and fees in
millionths are summed as integers, and each mean is divided and rounded once,
so the result is the same whatever order partitions are combined in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.dates import month_label
from cohortflow.functions.exact import MONEY_SCALE, money_units, ratio_half_up
from cohortflow.plans.funnel import CHANNEL


def tenure_days(as_of: str | Column) -> Column:
    end = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return F.datediff(F.coalesce(F.col("churn_date"), end), F.col("start_date"))


def subscriber_tenure(subscriptions: DataFrame, as_of: str) -> DataFrame:
    """Tenure of each subscription in 30-day months, unrounded; negative tenure kept."""
    return subscriptions.select("subscription_id", CHANNEL, "monthly_fee",
                                (tenure_days(as_of) / 30.0).alias("tenure_months"))


def ltv_by(subscriptions: DataFrame, as_of: str, by: Sequence[str]) -> DataFrame:
    """Subscriptions, mean fee, mean tenure and mean revenue to date per group, to the cent."""
    days = tenure_days(as_of)
    fee = money_units(F.col("monthly_fee"))
    sums = subscriptions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_subscribers"),
        F.count("monthly_fee").alias("_priced"),
        F.sum(fee).alias("_fees"),
        F.sum(days).alias("_days"),
        F.sum(fee * days).alias("_fee_days"))
    priced, n = F.col("_priced"), F.col("n_subscribers")
    return sums.select(
        *by, "n_subscribers",
        ratio_half_up(F.col("_fees"), priced * MONEY_SCALE, 2).alias("avg_monthly_fee"),
        ratio_half_up(F.col("_days"), n * 30, 2).alias("avg_tenure_months"),
        ratio_half_up(F.col("_fee_days"), priced * (30 * MONEY_SCALE), 2).alias("avg_ltv"))


def channel_ltv(subscriptions: DataFrame, as_of: str, by: str = CHANNEL) -> DataFrame:
    """Lifetime value to date per subscription channel (``n_subscribers`` counts subscriptions)."""
    return ltv_by(subscriptions, as_of, [by])


def ltv_by_cohort_month(subscriptions: DataFrame, as_of: str) -> DataFrame:
    """Lifetime value to date per subscription start month."""
    return ltv_by(subscriptions.withColumn("cohort_month", month_label(F.col("start_date"))),
                  as_of, ["cohort_month"])


def ltv_to_cac(ltv: DataFrame, costs: DataFrame, by: str = CHANNEL) -> DataFrame:
    """LTV per unit of acquisition cost for channels that have a cost row.

    The ratio divides the already rounded LTV by the cost and rounds again to
    2 dp; a zero cost gives NULL. Channels without a cost row, costs without
    subscriptions and the NULL channel drop out of the inner join.
    """
    cents = F.round(F.col("avg_ltv") * 100).cast("decimal(38,0)")
    cost_units = money_units(F.col("estimated_cac"))
    joined = ltv.join(costs.select(by, "estimated_cac"), by, "inner")
    return joined.select(
        by, "n_subscribers", "avg_monthly_fee", "avg_tenure_months", "avg_ltv", "estimated_cac",
        ratio_half_up(cents * (MONEY_SCALE // 100), cost_units, 2).alias("ltv_to_cac_ratio"),
    ).orderBy(F.col("ltv_to_cac_ratio").desc_nulls_last(), F.col(by).asc_nulls_last())


def ltv_cac_tiers(ratios: DataFrame, bounds: tuple[float, float] = (5.0, 15.0),
                  healthy: float = 3.0, by: str = CHANNEL) -> DataFrame:
    """Band each ratio as low / mid / high and flag ratios at or above ``healthy``."""
    low, high = bounds
    ratio = F.col("ltv_to_cac_ratio")
    tier = (F.when(ratio.isNull(), F.lit(None).cast("string"))
            .when(ratio < low, "low").when(ratio < high, "mid").otherwise("high"))
    return ratios.select(by, "avg_ltv", "estimated_cac", "ltv_to_cac_ratio",
                         tier.alias("tier"), (ratio >= healthy).alias("is_healthy"))


def budget_recommendation(ratios: DataFrame, by: str = CHANNEL) -> DataFrame:
    """Shift budget from the worst LTV:CAC channel to the best; no row without ratios."""
    ratio = F.col("ltv_to_cac_ratio")
    picked = ratios.where(ratio.isNotNull()).agg(
        F.min(F.struct(ratio.alias("r"), F.col(by).alias("c"))).alias("worst"),
        F.min(F.struct((-ratio).alias("neg"), F.col(by).alias("c"), ratio.alias("r"))).alias("best"))
    return picked.where(F.col("worst").isNotNull()).select(
        F.col("worst.c").alias("shift_from"), F.col("worst.r").alias("from_ratio"),
        F.col("best.c").alias("shift_to"), F.col("best.r").alias("to_ratio"),
        F.when(F.col("worst.r") != 0, F.col("best.r") / F.col("worst.r")).alias("efficiency_multiple"))


def channel_tenure_days(subscriptions: DataFrame, events: DataFrame, by: str = CHANNEL) -> DataFrame:
    """Mean tenure in days per channel, censored at the latest event date seen."""
    last_day = events.select(F.max("event_date")).scalar()
    days = tenure_days(last_day)
    return subscriptions.groupBy(by).agg(
        F.when(F.count(days) > 0, F.sum(days).cast("double") / F.count(days)).alias("avg_tenure_days"))


def approx_tenure_quantiles(subscriptions: DataFrame, as_of: str, by: str = CHANNEL,
                            accuracy: int = 10000) -> DataFrame:
    """Quartiles of tenure per channel from a bounded-memory quantile sketch."""
    tenure = subscriber_tenure(subscriptions, as_of)
    q = F.percentile_approx("tenure_months", [0.25, 0.5, 0.75], accuracy)
    return tenure.groupBy(by).agg(F.count(F.lit(1)).alias("n_subscribers"), q.alias("_q")).select(
        by, "n_subscribers",
        F.col("_q")[0].alias("p25_tenure_months"), F.col("_q")[1].alias("p50_tenure_months"),
        F.col("_q")[2].alias("p75_tenure_months"))


def channel_scorecard(funnel: DataFrame, ci: DataFrame, ltv: DataFrame, tiers: DataFrame,
                      by: str = CHANNEL) -> DataFrame:
    """One row per funnel channel: conversion, its interval, value to date and LTV:CAC."""
    base = funnel.where(F.col(by).isNotNull()).select(by, "signups", "subscribed", "overall_conversion_pct")
    return (base
            .join(ci.select(by, "ci_low_pct", "ci_high_pct"), by, "left")
            .join(ltv.select(by, "n_subscribers", "avg_ltv"), by, "left")
            .join(tiers.select(by, "estimated_cac", "ltv_to_cac_ratio", "tier"), by, "left")
            .select(by, "signups", "subscribed", "overall_conversion_pct", "ci_low_pct", "ci_high_pct",
                    "n_subscribers", "avg_ltv", "estimated_cac", "ltv_to_cac_ratio", "tier"))


def cac_payback(subscriptions: DataFrame, costs: DataFrame, as_of: str, months: int = 12,
                by: str = CHANNEL) -> DataFrame:
    """Mean revenue per subscription by each 30-day month of its life, against the channel's cost.

    A subscription counts at month ``m`` once ``30 * m`` days have passed since its
    start, churned or not. All months are summed in one pass over the subscriptions.
    """
    age = F.datediff(F.lit(as_of).cast("date"), "start_date")
    fee, tenure = money_units(F.col("monthly_fee")), tenure_days(as_of)
    sums = subscriptions.where(F.col("monthly_fee").isNotNull()).groupBy(by).agg(F.array(*[F.struct(
        F.lit(m).alias("month_number"),
        F.count(F.when(age >= 30 * m, 1)).alias("n_observable"),
        F.sum(F.when(age >= 30 * m, fee * F.least(tenure, F.lit(30 * m)))).alias("fee_days"))
        for m in range(1, months + 1)]).alias("_months"))
    paid = F.col("fee_days").cast("double") / (F.col("n_observable") * F.lit(30.0 * MONEY_SCALE))
    return (sums.select(by, F.inline("_months")).where(F.col("n_observable") > 0)
            .join(costs.select(by, F.col("estimated_cac").cast("double").alias("estimated_cac")), by)
            .select(by, "month_number", "n_observable", paid.alias("avg_revenue"), "estimated_cac")
            .withColumn("paid_back", F.col("avg_revenue") >= F.col("estimated_cac")))


# Reference SQL (DuckDB), with the same exact integer rounding.
def _ltv_sql(group_select: str, group_by: str) -> str:
    from cohortflow.plans.sqlbits import money_units_sql, ratio_half_up_sql

    fee = money_units_sql("monthly_fee")
    days = "date_diff('day', start_date, COALESCE(churn_date, DATE '2026-06-30'))"
    return f"""WITH sums AS (
    SELECT {group_select}, COUNT(*) AS n_subscribers, COUNT(monthly_fee) AS priced,
           SUM({fee}) AS fees, SUM({days}) AS days, SUM({fee} * {days}) AS fee_days
    FROM subscriptions GROUP BY {group_by}
)
SELECT {group_by}, n_subscribers,
       {ratio_half_up_sql("fees", "priced * 1000000", 2)} AS avg_monthly_fee,
       {ratio_half_up_sql("days", "n_subscribers * 30", 2)} AS avg_tenure_months,
       {ratio_half_up_sql("fee_days", "priced * 30000000", 2)} AS avg_ltv
FROM sums"""


def _ratio_sql() -> str:
    from cohortflow.plans.sqlbits import money_units_sql, ratio_half_up_sql

    return ratio_half_up_sql("CAST(round(l.avg_ltv * 100) AS HUGEINT) * 10000",
                             money_units_sql("c.estimated_cac"), 2)


SUBSCRIBER_TENURE_SQL = """SELECT subscription_id, acquisition_channel, monthly_fee,
       date_diff('day', start_date, COALESCE(churn_date, DATE '2026-06-30')) / 30.0 AS tenure_months
FROM subscriptions"""
CHANNEL_LTV_SQL = _ltv_sql("acquisition_channel", "acquisition_channel")
LTV_BY_COHORT_MONTH_SQL = _ltv_sql("strftime(start_date, '%Y-%m') AS cohort_month", "cohort_month")
LTV_TO_CAC_SQL = f"""SELECT l.*, c.estimated_cac, {_ratio_sql()} AS ltv_to_cac_ratio
FROM ({CHANNEL_LTV_SQL}) l JOIN channel_costs c ON c.acquisition_channel = l.acquisition_channel
ORDER BY ltv_to_cac_ratio DESC NULLS LAST, l.acquisition_channel"""
LTV_CAC_TIERS_SQL = f"""SELECT acquisition_channel, avg_ltv, estimated_cac, ltv_to_cac_ratio,
       CASE WHEN ltv_to_cac_ratio IS NULL THEN NULL WHEN ltv_to_cac_ratio < 5 THEN 'low'
            WHEN ltv_to_cac_ratio < 15 THEN 'mid' ELSE 'high' END AS tier,
       ltv_to_cac_ratio >= 3 AS is_healthy
FROM ({LTV_TO_CAC_SQL})"""
BUDGET_RECOMMENDATION_SQL = f"""WITH r AS (SELECT * FROM ({LTV_TO_CAC_SQL}) WHERE ltv_to_cac_ratio IS NOT NULL),
w AS (SELECT acquisition_channel AS c, ltv_to_cac_ratio AS v FROM r ORDER BY v, c LIMIT 1),
b AS (SELECT acquisition_channel AS c, ltv_to_cac_ratio AS v FROM r ORDER BY v DESC, c LIMIT 1)
SELECT w.c AS shift_from, w.v AS from_ratio, b.c AS shift_to, b.v AS to_ratio,
       CASE WHEN w.v <> 0 THEN b.v / w.v END AS efficiency_multiple
FROM w CROSS JOIN b"""
CHANNEL_TENURE_DAYS_SQL = """SELECT acquisition_channel,
       AVG(date_diff('day', start_date, COALESCE(churn_date, (SELECT MAX(event_date) FROM user_events))))
           AS avg_tenure_days
FROM subscriptions GROUP BY acquisition_channel"""


def bootstrap_ltv_interval(subscriptions: DataFrame, as_of: str, by: str = CHANNEL,
                           resamples: int = 200, alpha: float = 0.05, seed: int = 42) -> DataFrame:
    """Per channel: mean revenue to date with a Poisson-bootstrap percentile interval.

    Fees and tenures are far from normal (many short tenures, a long tail), so
    the interval comes from resampling rather than a normal approximation. Rows
    without a fee are left out of the mean, as in ``channel_ltv``.
    """
    from cohortflow.operators.bootstrap import bootstrap_mean_interval
    from cohortflow.operators.joins import join_on_null_safe_key

    value = F.col("monthly_fee") * tenure_days(as_of) / 30.0
    point = subscriptions.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_subscribers"), F.avg(value).alias("avg_ltv"))
    interval = bootstrap_mean_interval(subscriptions, "subscription_id", value, [by],
                                       resamples=resamples, alpha=alpha, seed=seed)
    joined = join_on_null_safe_key(point, interval, by)
    return joined.select(by, "n_subscribers", "avg_ltv",
                         F.col("ci_low").alias("ltv_ci_low"), F.col("ci_high").alias("ltv_ci_high"),
                         F.coalesce(F.col("n_resamples"), F.lit(0)).alias("n_resamples"))


def _scorecard_sql() -> str:
    from cohortflow.plans.funnel import FUNNEL_BY_CHANNEL_SQL
    from cohortflow.plans.significance import CONVERSION_CI_SQL

    return f"""SELECT f.acquisition_channel, f.signups, f.subscribed, f.overall_conversion_pct,
       ci.ci_low_pct, ci.ci_high_pct, l.n_subscribers, l.avg_ltv,
       t.estimated_cac, t.ltv_to_cac_ratio, t.tier
FROM ({FUNNEL_BY_CHANNEL_SQL}) f
LEFT JOIN ({CONVERSION_CI_SQL}) ci ON ci.acquisition_channel = f.acquisition_channel
LEFT JOIN ({CHANNEL_LTV_SQL}) l ON l.acquisition_channel = f.acquisition_channel
LEFT JOIN ({LTV_CAC_TIERS_SQL}) t ON t.acquisition_channel = f.acquisition_channel
WHERE f.acquisition_channel IS NOT NULL"""


CHANNEL_SCORECARD_SQL = _scorecard_sql()

CAC_PAYBACK_SQL = """SELECT *, avg_revenue >= estimated_cac AS paid_back FROM (
    SELECT s.acquisition_channel, CAST(m AS INTEGER) AS month_number, COUNT(*) AS n_observable,
           AVG(CAST(s.monthly_fee AS DOUBLE)
               * least(m, date_diff('day', s.start_date, coalesce(s.churn_date, DATE '2026-06-30')) / 30.0)) AS avg_revenue,
           CAST(c.estimated_cac AS DOUBLE) AS estimated_cac
    FROM subscriptions s JOIN channel_costs c ON c.acquisition_channel = s.acquisition_channel
    CROSS JOIN range(1, 13) months(m)
    WHERE s.monthly_fee IS NOT NULL AND s.start_date + CAST(30 * m AS INTEGER) <= DATE '2026-06-30'
    GROUP BY s.acquisition_channel, m, c.estimated_cac)"""
