"""Churn hazard by tenure month and subscriptions restarted after churning.

The retention triangle says how many subscriptions of a start month survive to
each checkpoint; the hazard says *when* they leave. Tenure is counted in whole
30-day months from the start date, as in lifetime value: month ``k`` covers
days ``30k`` to ``30k + 29``. A subscription is at risk in every month it
entered before ``as_of``; it churns in the month holding its churn date, or is
censored in the month holding ``as_of`` if it had not churned by then. A
churn date after ``as_of`` is not yet known and counts as active. Subscriptions
that start after ``as_of``, or whose churn date falls before their start date
(which ``check_churn_order`` reports), have no tenure month and are left out.

Scale: each subscription contributes one row to a partially aggregated count
per (channel, last month, outcome); the at-risk count is a running sum over
that small table, so no subscription is ever expanded into monthly rows.

A user can hold several subscriptions. ``reactivations`` pairs each
subscription with the same user's previous one (by start date, then id) and
keeps those that start on or after the previous one's churn date: the user
churned and came back. A previous subscription whose churn date falls before
its own start date records no real churn and starts no restart. The previous row is found with ``with_previous``, which
splits even a user holding a third of all rows over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.exact import pct_1dp
from cohortflow.functions.stats import critical_value, two_sided_p_value
from cohortflow.operators.previous import with_previous
from cohortflow.plans.funnel import CHANNEL
from cohortflow.plans.sqlbits import two_sided_p_sql

DAYS_PER_MONTH = 30


def subscription_outcomes(subscriptions: DataFrame, as_of: str) -> DataFrame:
    """Per observed subscription: channel, last tenure month and whether it churned there."""
    as_of_day = F.lit(as_of).cast("date")
    start, churn = F.col("start_date"), F.col("churn_date")
    churned = churn.isNotNull() & (churn <= as_of_day)
    end = F.when(churned, churn).otherwise(as_of_day)
    observed = subscriptions.where((start <= as_of_day) & (churn.isNull() | (churn >= start)))
    return observed.select(
        "subscription_id", CHANNEL,
        F.floor(F.datediff(end, start) / DAYS_PER_MONTH).cast("int").alias("tenure_month"),
        churned.alias("churned"))


def churn_by_tenure_month(subscriptions: DataFrame, as_of: str, by: str = CHANNEL) -> DataFrame:
    """Per channel and tenure month: at risk, churned, censored and the churn share (1 dp)."""
    outcomes = subscription_outcomes(subscriptions, as_of)
    ends = outcomes.groupBy(by, "tenure_month").agg(
        F.count(F.when(F.col("churned"), 1)).alias("churned"),
        F.count(F.when(~F.col("churned"), 1)).alias("censored"))
    # Months with no endings still have subscriptions at risk: each row also emits
    # the empty months since the channel's previous row (or since month 0).
    earlier = Window.partitionBy(by).orderBy("tenure_month")
    gap_start = F.coalesce(F.lag("tenure_month").over(earlier) + 1, F.lit(0))
    month = F.col("_month")
    here = month == F.col("tenure_month")
    dense = ends.withColumn("_gap_start", gap_start).select(
        by, "tenure_month", "churned", "censored",
        F.explode(F.sequence(F.col("_gap_start"), F.col("tenure_month"))).alias("_month")).select(
        by, month.alias("tenure_month"),
        F.when(here, F.col("churned")).otherwise(0).alias("churned"),
        F.when(here, F.col("censored")).otherwise(0).alias("censored"))
    later = Window.partitionBy(by).orderBy(F.col("tenure_month").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    at_risk = F.sum(F.col("churned") + F.col("censored")).over(later)
    return dense.select(
        by, F.col("tenure_month").cast("int"), at_risk.cast("long").alias("at_risk"),
        F.col("churned").cast("long"), F.col("censored").cast("long"),
    ).withColumn("churn_pct", pct_1dp(F.col("churned"), F.col("at_risk"))
                 ).orderBy(F.col(by).asc_nulls_last(), "tenure_month")


def reactivations(subscriptions: DataFrame) -> DataFrame:
    """One row per subscription that starts on or after the churn of the user's previous one."""
    carry = ["subscription_id", CHANNEL, "start_date", "churn_date"]
    paired = with_previous(subscriptions.select("user_id", "subscription_id", CHANNEL, "start_date",
                                                "churn_date"),
                           "user_id", ["start_date", "subscription_id"], carry)
    back = paired.where(F.col("previous_churn_date").isNotNull()
                        & (F.col("previous_churn_date") >= F.col("previous_start_date"))
                        & (F.col("start_date") >= F.col("previous_churn_date")))
    return back.select(
        "user_id",
        F.col("previous_subscription_id"),
        F.col(f"previous_{CHANNEL}").alias("previous_channel"),
        F.col("previous_churn_date").alias("churn_date"),
        "subscription_id",
        F.col(CHANNEL),
        F.col("start_date").alias("restart_date"),
        F.datediff("start_date", "previous_churn_date").alias("gap_days"))


def lifetimes(subscriptions: DataFrame, as_of: str, by: str = CHANNEL) -> DataFrame:
    """Per channel and whole day of life, how many subscriptions ended or were last seen, and how many churned."""
    end = F.coalesce(F.col("churn_date"), F.lit(as_of).cast("date"))
    return (subscriptions.select(by, F.datediff(end, "start_date").alias("day"), F.col("churn_date").isNotNull().alias("churned"))
            .where(F.col("day") >= 0)
            .groupBy(by, "day").agg(F.count(F.lit(1)).alias("ended"), F.count_if("churned").alias("churned")))


def survival_curve(subscriptions: DataFrame, as_of: str, alpha: float = 0.05, by: str = CHANNEL) -> DataFrame:
    """Share of subscriptions still running after each day of life on which one churned, with its confidence band.

    The product-limit estimate: subscriptions still active at ``as_of`` count for as
    long as they were seen. The band follows from the variance of the estimate's
    double logarithm, so it stays within 0 and 1.
    """
    ordered = Window.partitionBy(by).orderBy("day_number")  # one row per day, not per subscription
    later = Window.partitionBy(by).orderBy(F.col("day").desc())
    days = (lifetimes(subscriptions, as_of, by).withColumn("at_risk", F.sum("ended").over(later)).where(F.col("churned") > 0)
            .select(by, F.col("day").alias("day_number"), "at_risk", "churned"))
    left = F.nullif(F.col("at_risk") - F.col("churned"), F.lit(0))
    curve = days.withColumns({"survival": F.product(1 - F.col("churned") / F.col("at_risk")).over(ordered),
                              "_variance": F.sum(F.col("churned") / (F.col("at_risk") * left)).over(ordered)})
    survives = F.col("survival") > 0
    spread = F.exp(critical_value(alpha) * F.sqrt("_variance") / F.abs(F.ln("survival")))
    return curve.select(by, "day_number", "at_risk", "churned", "survival",
                        F.when(survives, F.pow("survival", spread)).alias("ci_low"),
                        F.when(survives, F.pow("survival", 1 / spread)).alias("ci_high"))


def log_rank_sums(days: Column) -> Column:
    """``b, expected, variance`` of a log-rank test, from an array of ``day, ended_a, ended_b, churned`` in any order.

    ``b`` is the size of the second group. The days are passed from the last to the
    first, so what has ended so far is what was at risk. A day can have several entries.
    """
    def closed(state: Column) -> tuple[Column, Column]:
        a, b, d = state["a"], state["b"], state["churned"]
        n = a + b
        return (state["expected"] + F.when(n > 0, d * a / n).otherwise(0.0),
                state["variance"] + F.when(n > 1, d * a * b * (n - d) / (n * n * (n - 1))).otherwise(0.0))

    def add(state: Column, entry: Column) -> Column:
        same = state["day"] == entry["day"]
        expected, variance = closed(state)
        return F.struct(entry["day"].alias("day"), (state["a"] + entry["ended_a"]).alias("a"), (state["b"] + entry["ended_b"]).alias("b"),
                        (F.when(same, state["churned"]).otherwise(0.0) + entry["churned"]).alias("churned"),
                        F.when(same, state["expected"]).otherwise(expected).alias("expected"),
                        F.when(same, state["variance"]).otherwise(variance).alias("variance"))

    def finish(state: Column) -> Column:
        expected, variance = closed(state)
        return F.struct(state["b"].alias("b"), expected.alias("expected"), variance.alias("variance"))

    zero = F.lit(0.0)
    start = F.struct(F.lit(-1).alias("day"), *[zero.alias(name) for name in ("a", "b", "churned", "expected", "variance")])
    return F.aggregate(F.sort_array(days, asc=False), start, add, finish)


def retention_significance(subscriptions: DataFrame, as_of: str, baseline: str, alpha: float = 0.05,
                           by: str = CHANNEL) -> DataFrame:
    """Log-rank test of every other channel's subscription lifetimes against the baseline's.

    Subscriptions still active count as unfinished at ``as_of``; a positive ``z`` means
    that the channel churns faster. Lifetimes are whole days, so each channel shrinks to
    one row with an array of days, and is compared with the baseline's array in place.
    """
    days = lifetimes(subscriptions.where(F.col(by).isNotNull()), as_of, by)
    none = F.lit(0).cast("long")
    own = F.struct("day", F.col("ended").alias("ended_a"), none.alias("ended_b"), "churned")
    theirs = F.struct("day", none.alias("ended_a"), F.col("ended").alias("ended_b"), "churned")
    base = days.where(F.col(by) == baseline).agg(F.collect_list(theirs).alias("_base"))  # one row
    channels = days.where(F.col(by) != baseline).groupBy(by).agg(
        F.sum("ended").alias("subscriptions_a"), F.sum("churned").alias("churned_a"), F.collect_list(own).alias("_own"))
    sums = (channels.crossJoin(F.broadcast(base)).withColumn("_sums", log_rank_sums(F.concat("_own", "_base")))
            .select(by, "subscriptions_a", "churned_a", F.col("_sums.b").alias("_baseline"),
                    F.col("_sums.expected").alias("expected_a"), F.col("_sums.variance").alias("_variance")))
    tested = sums.where(F.col("_baseline") > 0).withColumn("z", F.when(
        F.col("_variance") > 0, (F.col("churned_a") - F.col("expected_a")) / F.sqrt("_variance")).otherwise(0.0))
    return (tested.withColumn("p_value", two_sided_p_value(F.col("z")))
            .select(F.col(by).alias("channel_a"), "subscriptions_a", "churned_a", "expected_a", "z", "p_value",
                    (F.col("p_value") < alpha).alias("significant")))


# Reference SQL (DuckDB) over the raw subscriptions table.
CHURN_BY_TENURE_MONTH_SQL = """WITH outcomes AS (
    SELECT acquisition_channel,
           CAST(floor(datediff('day', start_date,
               CASE WHEN churn_date <= DATE '2026-06-30' THEN churn_date ELSE DATE '2026-06-30' END) / 30)
               AS INTEGER) AS tenure_month,
           churn_date IS NOT NULL AND churn_date <= DATE '2026-06-30' AS churned
    FROM subscriptions
    WHERE start_date <= DATE '2026-06-30' AND (churn_date IS NULL OR churn_date >= start_date)
), months AS (
    SELECT acquisition_channel, CAST(m AS INTEGER) AS tenure_month
    FROM (SELECT acquisition_channel, max(tenure_month) AS last FROM outcomes GROUP BY 1) t,
         generate_series(0, t.last) g(m)
), cells AS (
    SELECT m.acquisition_channel, m.tenure_month,
           (SELECT count(*) FROM outcomes o WHERE o.acquisition_channel IS NOT DISTINCT FROM m.acquisition_channel
                AND o.tenure_month >= m.tenure_month) AS at_risk,
           (SELECT count(*) FROM outcomes o WHERE o.acquisition_channel IS NOT DISTINCT FROM m.acquisition_channel
                AND o.tenure_month = m.tenure_month AND o.churned) AS churned,
           (SELECT count(*) FROM outcomes o WHERE o.acquisition_channel IS NOT DISTINCT FROM m.acquisition_channel
                AND o.tenure_month = m.tenure_month AND NOT o.churned) AS censored
    FROM months m
)
SELECT acquisition_channel, tenure_month, at_risk, churned, censored,
       CASE WHEN at_risk > 0 THEN CAST((2000 * CAST(churned AS HUGEINT) + at_risk)
            // (2 * CAST(at_risk AS HUGEINT)) AS DOUBLE) / 10 END AS churn_pct
FROM cells
ORDER BY acquisition_channel NULLS LAST, tenure_month"""

REACTIVATION_REPORT_SQL = """WITH ordered AS (
    SELECT user_id, subscription_id, acquisition_channel, start_date, churn_date,
           lag(subscription_id) OVER w AS previous_subscription_id,
           lag(acquisition_channel) OVER w AS previous_channel,
           lag(start_date) OVER w AS previous_start_date,
           lag(churn_date) OVER w AS previous_churn_date
    FROM subscriptions
    WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY start_date NULLS FIRST, subscription_id NULLS FIRST)
)
SELECT user_id, previous_subscription_id, previous_channel, previous_churn_date AS churn_date,
       subscription_id, acquisition_channel, start_date AS restart_date,
       datediff('day', previous_churn_date, start_date) AS gap_days
FROM ordered
WHERE previous_churn_date IS NOT NULL AND previous_churn_date >= previous_start_date
  AND start_date >= previous_churn_date"""

RETENTION_SIGNIFICANCE_SQL = f"""WITH life AS (
    SELECT acquisition_channel AS c, date_diff('day', start_date, coalesce(churn_date, DATE '2026-06-30')) AS t,
           churn_date IS NOT NULL AS churned
    FROM subscriptions WHERE acquisition_channel IS NOT NULL AND t >= 0),
pairs AS (
    SELECT c AS channel_a, t, churned, true AS own FROM life WHERE c <> 'Referral'
    UNION ALL
    SELECT o.c, b.t, b.churned, false FROM (SELECT DISTINCT c FROM life WHERE c <> 'Referral') o
    JOIN life b ON b.c = 'Referral'),
days AS (
    SELECT channel_a, t, COUNT(*) FILTER (WHERE own) AS ended_a, COUNT(*) FILTER (WHERE own AND churned) AS churned_a,
           COUNT(*) FILTER (WHERE NOT own) AS ended_b, CAST(COUNT(*) FILTER (WHERE churned) AS DOUBLE) AS d
    FROM pairs GROUP BY channel_a, t),
risk AS (
    SELECT *, CAST(SUM(ended_a) OVER w AS DOUBLE) AS a, CAST(SUM(ended_a + ended_b) OVER w AS DOUBLE) AS n
    FROM days WINDOW w AS (PARTITION BY channel_a ORDER BY t DESC)),
sums AS (
    SELECT channel_a, CAST(SUM(ended_a) AS BIGINT) AS subscriptions_a, CAST(SUM(churned_a) AS BIGINT) AS churned_a,
           SUM(d * a / n) AS expected_a,
           SUM(CASE WHEN n > 1 THEN d * a * (n - a) * (n - d) / (n * n * (n - 1)) ELSE 0 END) AS v
    FROM risk GROUP BY channel_a HAVING SUM(ended_b) > 0),
tested AS (SELECT *, CASE WHEN v > 0 THEN (churned_a - expected_a) / sqrt(v) ELSE 0 END AS z FROM sums),
p AS (SELECT *, {two_sided_p_sql("abs(z)")} AS p_value FROM tested)
SELECT channel_a, subscriptions_a, churned_a, expected_a, z, p_value, p_value < 0.05 AS significant FROM p"""
SURVIVAL_CURVE_SQL = """WITH l AS (
    SELECT acquisition_channel AS c, COALESCE(churn_date, DATE '2026-06-30') - start_date AS day, churn_date IS NOT NULL AS churned FROM subscriptions),
d AS (SELECT c, day, COUNT(*) AS n, COUNT(*) FILTER (WHERE churned) AS churned FROM l WHERE day >= 0 GROUP BY c, day),
r AS (SELECT *, SUM(n) OVER (PARTITION BY c ORDER BY day DESC) AS at_risk FROM d),
s AS (SELECT c, day, at_risk, churned, product(1 - churned / at_risk) OVER w AS survival,
             SUM(churned / (at_risk * nullif(at_risk - churned, 0))) OVER w AS g
      FROM r WHERE churned > 0 WINDOW w AS (PARTITION BY c ORDER BY day)),
b AS (SELECT *, exp(1.959963984540054 * sqrt(g) / abs(ln(nullif(survival, 0)))) AS h FROM s)
SELECT c AS acquisition_channel, CAST(day AS INTEGER) AS day_number, at_risk, churned, survival, pow(survival, h) AS ci_low, pow(survival, 1 / h) AS ci_high
FROM b"""
