"""What users do after signup: steps taken in order, and early actions that go with subscribing.

Events are reduced to the distinct days on which a user did something before they
meet the users, so an account's share of the raw rows does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.stats import two_sided_p_value
from cohortflow.plans.funnel import CHANNEL, step_events
from cohortflow.plans.sqlbits import two_sided_p_sql
from cohortflow.sources.tables import event_is

SMALLEST_P = 1e-300


def _step_days(events: DataFrame, *steps: str) -> DataFrame:
    """Per user, the distinct days of each step."""
    return step_events(events, steps).groupBy("user_id").agg(
        *[F.collect_set(F.when(event_is(step), F.col("event_date"))).alias(step) for step in steps])


def _between(days: str, first: int, last: int) -> Column:
    """Those of a user's ``days`` that lie ``first`` to ``last`` days after signup."""
    return F.filter(days, lambda day: F.datediff(day, F.col("signup_date")).between(first, last))


def funnel_in_order(users: DataFrame, events: DataFrame, as_of: str, limit_days: int = 30, by: str = CHANNEL) -> DataFrame:
    """Per channel, users who activated and then subscribed within ``limit_days`` of signup, and those who did not keep the order.

    The same day is in order. Only users whose whole time limit lies on or before
    ``as_of`` count. One fitting pair of events is enough, so the earliest
    activation and the latest subscription decide.
    """
    observed = users.where(F.date_add("signup_date", limit_days) <= F.lit(as_of).cast("date"))
    steps = observed.join(_step_days(events, "activated", "subscribed"), "user_id", "left").select(
        by, F.array_min(_between("activated", 0, limit_days)).alias("activated"), F.array_max(_between("subscribed", 0, limit_days)).alias("subscribed"))
    in_order = F.coalesce(F.col("subscribed") >= F.col("activated"), F.lit(False))
    return (steps.groupBy(by).agg(
        F.count(F.lit(1)).alias("signups"), F.count("activated").alias("activated"), F.count_if(in_order).alias("subscribed_in_order"),
        F.count_if(F.col("subscribed").isNotNull() & ~in_order).alias("subscribed_out_of_order"))
        .withColumn("in_order_pct", 100.0 * F.col("subscribed_in_order") / F.col("signups")))


def early_action_lift(users: DataFrame, events: DataFrame, as_of: str, watched_days: int = 7, outcome_days: int = 60) -> DataFrame:
    """Per action of the first days: how much likelier are users who took it to subscribe afterwards?

    Users who subscribed within ``watched_days``, or whose ``outcome_days`` are not over, are left out.
    """
    subscribed = _step_days(events, "subscribed")
    cohort = (users.where(F.date_add("signup_date", outcome_days) <= F.lit(as_of).cast("date")).join(subscribed, "user_id", "left")
              .where(~F.coalesce(F.exists("subscribed", lambda day: F.datediff(day, F.col("signup_date")) <= watched_days), F.lit(False)))
              .select("user_id", "signup_date", (F.coalesce(F.size(_between("subscribed", watched_days + 1, outcome_days)), F.lit(0)) > 0).alias("later")))
    total = cohort.select(F.struct(F.count(F.lit(1)).alias("n"), F.count_if("later").alias("k"))).scalar()
    early = (events.where(F.col("event_name").isNotNull()).select("user_id", F.col("event_name").alias("action"), "event_date").distinct()
             .join(cohort, "user_id").where(F.datediff("event_date", "signup_date").between(0, watched_days))
             .select("user_id", "action", "later").distinct())
    counts = (early.groupBy("action").agg(F.count(F.lit(1)).alias("users_with"), F.count_if("later").alias("subscribed_with"))
              .withColumn("_total", total)
              .select("action", "users_with", "subscribed_with", (F.col("_total.n") - F.col("users_with")).alias("users_without"),
                      (F.col("_total.k") - F.col("subscribed_with")).alias("subscribed_without")))
    n, k = F.col("users_with") + F.col("users_without"), F.col("subscribed_with") + F.col("subscribed_without")
    without = F.nullif(F.col("users_without"), F.lit(0))
    gap = F.col("subscribed_with") / F.col("users_with") - F.col("subscribed_without") / without
    error = F.sqrt(k / n * (1 - k / n) * (1 / F.col("users_with") + 1 / without))
    p_value = F.greatest(two_sided_p_value(F.when(error > 0, gap / error).otherwise(0.0)), F.lit(SMALLEST_P))
    compared = F.col("users_without") > 0
    return counts.select("*", F.when(compared, 100 * gap).alias("lift_pp"), F.when(compared, p_value).alias("p_value"))


# Reference SQL (DuckDB).
FUNNEL_IN_ORDER_SQL = """WITH e AS (
    SELECT u.user_id, MIN(event_date) FILTER (WHERE event_name = 'activated') AS a, MAX(event_date) FILTER (WHERE event_name = 'subscribed') AS s
    FROM users u JOIN user_events e ON e.user_id = u.user_id AND event_date BETWEEN signup_date AND signup_date + 30 GROUP BY u.user_id)
SELECT acquisition_channel, COUNT(*) AS signups, COUNT(a) AS activated, COUNT(*) FILTER (WHERE s >= a) AS subscribed_in_order,
       COUNT(*) FILTER (WHERE s IS NOT NULL AND (s >= a) IS NOT TRUE) AS subscribed_out_of_order,
       100.0 * COUNT(*) FILTER (WHERE s >= a) / COUNT(*) AS in_order_pct
FROM users LEFT JOIN e USING (user_id) WHERE signup_date + 30 <= DATE '2026-06-30' GROUP BY acquisition_channel"""
EARLY_ACTION_LIFT_SQL = f"""WITH c AS (
    SELECT user_id, signup_date, EXISTS (SELECT 1 FROM user_events s WHERE s.user_id = u.user_id AND event_name = 'subscribed'
                                         AND event_date - signup_date BETWEEN 8 AND 60) AS later
    FROM users u WHERE signup_date + 60 <= DATE '2026-06-30'
      AND NOT EXISTS (SELECT 1 FROM user_events s WHERE s.user_id = u.user_id AND event_name = 'subscribed' AND event_date - signup_date <= 7)),
t AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE later) AS k FROM c),
a AS (SELECT event_name AS action, COUNT(DISTINCT user_id) AS n1, COUNT(DISTINCT user_id) FILTER (WHERE later) AS k1
      FROM c JOIN user_events USING (user_id) WHERE event_name IS NOT NULL AND event_date - signup_date BETWEEN 0 AND 7 GROUP BY event_name),
z AS (SELECT action, n1, k1, n - n1 AS n0, k - k1 AS k0, k1 / n1 - k0 / nullif(n0, 0) AS gap,
             CASE WHEN n0 > 0 THEN COALESCE(abs(gap) / nullif(sqrt(k / n * (1 - k / n) * (1 / n1 + 1 / nullif(n0, 0))), 0), 0) END AS z FROM a, t)
SELECT action, n1 AS users_with, k1 AS subscribed_with, n0 AS users_without, k0 AS subscribed_without, 100 * gap AS lift_pp,
       CASE WHEN n0 > 0 THEN greatest({two_sided_p_sql("z")}, 1e-300) END AS p_value FROM z"""
