"""Billing against product events, and what moved recurring revenue.

Both jobs first shrink a user's rows to what the calendar bounds: the distinct
days of an event, or one row per month in which the user's fees changed. An
account with a large share of all rows is then no larger than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.exact import MONEY_SCALE, money_units
from cohortflow.operators.joins import join_to_keyed
from cohortflow.sources.tables import event_is

TOLERATED_DAYS = 3


def billing_reconciliation(subscriptions: DataFrame, events: DataFrame, start: str, end: str,
                           tolerated: int = TOLERATED_DAYS) -> DataFrame:
    """Each subscription with its user's nearest ``subscribed`` day, and subscribed days that were never billed.

    ``status`` is exact, misdated (up to ``tolerated`` days off) or missing. Days
    with no subscription starting within ``tolerated`` days are unbilled.
    """
    days = (events.where(event_is("subscribed") & F.col("user_id").isNotNull()
                         & F.col("event_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            .select("user_id", "event_date").distinct())
    per_user = days.groupBy("user_id").agg(F.collect_list("event_date").alias("days"))  # at most one per day of the period
    off = lambda day: F.datediff(day, F.col("start_date"))
    nearest = F.array_min(F.transform("days", lambda day: F.struct(F.abs(off(day)).alias("distance"), day.alias("day"))))["day"]
    billed = (join_to_keyed(subscriptions.select("subscription_id", "user_id", "start_date"), per_user, "user_id", "left")
              .withColumn("event_date", nearest).withColumn("days_off", off(F.col("event_date")))
              .select("subscription_id", "user_id", "start_date", "event_date", "days_off",
                      F.when(F.col("days_off") == 0, "exact").when(F.abs("days_off") <= tolerated, "misdated")
                      .otherwise("missing").alias("status")))
    around = F.sequence(F.date_sub("start_date", tolerated), F.date_add("start_date", tolerated))
    covered = subscriptions.select("user_id", "start_date").distinct().select("user_id", F.explode(around).alias("event_date"))
    # Seven rows per start are many more than their files suggest, so they must not be broadcast.
    unbilled = days.join(covered.hint("merge"), ["user_id", "event_date"], "left_anti").select(
        F.lit(None).cast("bigint").alias("subscription_id"), "user_id", F.lit(None).cast("date").alias("start_date"),
        "event_date", F.lit(None).cast("int").alias("days_off"), F.lit("unbilled").alias("status"))
    return billed.unionByName(unbilled)


def mrr_bridge(subscriptions: DataFrame, start: str, end: str) -> DataFrame:
    """Recurring revenue at the start and end of each month, and what users added or took away between.

    A user pays the fees of all subscriptions active at a month's end. Every
    subscription adds its fee at the first month end it sees and takes it off at the
    first after its churn. Only months in which a user's total changes are rows here.
    """
    month = lambda day: F.year(day) * 12 + F.month(day)
    # Active at a month's end: started by then, and not churned by then.
    first = month(F.col("start_date"))
    gone = month(F.col("churn_date"))
    fee = F.coalesce(money_units(F.col("monthly_fee")), F.lit(0))
    active = subscriptions.where(F.col("start_date").isNotNull() & (F.col("churn_date").isNull() | (gone > first)))
    step = lambda at, sign: F.struct(at.alias("month"), (fee * sign).alias("fee"), F.lit(sign).alias("active"))
    changes = (active.select("user_id", F.inline(F.array(step(first, 1), step(gone, -1)))).where("month IS NOT NULL")
               .groupBy("user_id", "month").agg(F.sum("fee").alias("fee"), F.sum("active").alias("active")))
    of_user = Window.partitionBy("user_id").orderBy("month")  # at most one row per month
    totals = changes.select(
        "month", "fee", F.sum("fee").over(of_user).alias("now"), F.sum("active").over(of_user).alias("active_now"),
        (F.sum("active").over(of_user) - F.col("active")).alias("active_before"), F.lag("month").over(of_user).isNotNull().alias("known"))
    came, stayed, left = ((F.col("active_before") == 0) & (F.col("active_now") > 0), (F.col("active_before") > 0) & (F.col("active_now") > 0),
                          (F.col("active_before") > 0) & (F.col("active_now") == 0))
    kinds = {"new_mrr": F.when(came & ~F.col("known"), F.col("now")), "returning_mrr": F.when(came & F.col("known"), F.col("now")),
             "raised_mrr": F.when(stayed & (F.col("fee") > 0), F.col("fee")), "lowered_mrr": F.when(stayed & (F.col("fee") < 0), -F.col("fee")),
             "lost_mrr": F.when(left, -F.col("fee"))}
    zero = F.lit(0).cast("bigint")
    grid = (subscriptions.sparkSession.sql(f"SELECT explode(sequence(DATE'{start}', DATE'{end}', INTERVAL 1 MONTH)) AS day")
            .select(month(F.col("day")).alias("month"), zero.alias("change"), *[zero.alias(kind) for kind in kinds]))
    months = (totals.groupBy("month").agg(F.sum("fee").alias("change"), *[F.coalesce(F.sum(c), zero).alias(kind) for kind, c in kinds.items()])
              .unionByName(grid).groupBy("month").agg(*[F.sum(c).alias(c) for c in ("change", *kinds)]))
    upto = Window.orderBy("month")  # over months, not users
    money = lambda units: F.round((units / F.lit(MONEY_SCALE)).cast("double"), 2)
    closing = F.sum("change").over(upto)
    label = F.format_string("%04d-%02d", F.floor((F.col("month") - 1) / 12), (F.col("month") - 1) % 12 + 1)
    bridge = months.select(label.alias("month"), money(closing - F.col("change")).alias("opening_mrr"),
                           *[money(F.col(kind)).alias(kind) for kind in kinds], money(closing).alias("closing_mrr"))
    return bridge.where(F.col("month").between(start[:7], end[:7]))


# Reference SQL (DuckDB).
BILLING_RECONCILIATION_SQL = """WITH d AS (
    SELECT DISTINCT user_id, event_date FROM user_events
    WHERE event_name = 'subscribed' AND user_id IS NOT NULL AND event_date BETWEEN DATE '2024-07-01' AND DATE '2026-06-30'),
s AS (SELECT subscription_id, user_id, start_date,
             (SELECT min(struct_pack(off := abs(event_date - start_date), day := event_date)) FROM d WHERE d.user_id = b.user_id).day AS event_date
      FROM subscriptions b)
SELECT *, CAST(event_date - start_date AS INTEGER) AS days_off,
       CASE WHEN event_date = start_date THEN 'exact' WHEN abs(event_date - start_date) <= 3 THEN 'misdated' ELSE 'missing' END AS status
FROM s
UNION ALL
SELECT NULL, user_id, NULL, event_date, NULL, 'unbilled' FROM d
WHERE NOT EXISTS (SELECT 1 FROM subscriptions b WHERE b.user_id = d.user_id AND abs(event_date - start_date) <= 3)"""
MRR_BRIDGE_SQL = """WITH ends AS (
    SELECT i, CAST(DATE '2010-01-01' + to_months(CAST(i + 1 AS INTEGER)) - INTERVAL 1 DAY AS DATE) AS day FROM range(0, 198) t(i)),
a AS (SELECT i, user_id, SUM(COALESCE(CAST(monthly_fee AS DECIMAL(18, 6)), 0)) AS amount
      FROM ends JOIN subscriptions ON start_date <= day AND (churn_date IS NULL OR churn_date > day) GROUP BY ALL),
f AS (SELECT user_id, MIN(i) AS first FROM a GROUP BY user_id),
m AS (SELECT COALESCE(n.i, b.i + 1) AS i, COALESCE(n.user_id, b.user_id) AS user_id, n.amount AS now, b.amount AS before
      FROM a n FULL JOIN a b ON n.user_id IS NOT DISTINCT FROM b.user_id AND n.i = b.i + 1)
SELECT strftime(day, '%Y-%m') AS month, ROUND(CAST(COALESCE(SUM(before), 0) AS DOUBLE), 2) AS opening_mrr,
       ROUND(CAST(COALESCE(SUM(now) FILTER (WHERE before IS NULL AND m.i = first), 0) AS DOUBLE), 2) AS new_mrr,
       ROUND(CAST(COALESCE(SUM(now) FILTER (WHERE before IS NULL AND m.i > first), 0) AS DOUBLE), 2) AS returning_mrr,
       ROUND(CAST(COALESCE(SUM(now - before) FILTER (WHERE now > before), 0) AS DOUBLE), 2) AS raised_mrr,
       ROUND(CAST(COALESCE(SUM(before - now) FILTER (WHERE now < before), 0) AS DOUBLE), 2) AS lowered_mrr,
       ROUND(CAST(COALESCE(SUM(before) FILTER (WHERE now IS NULL), 0) AS DOUBLE), 2) AS lost_mrr,
       ROUND(CAST(COALESCE(SUM(now), 0) AS DOUBLE), 2) AS closing_mrr
FROM ends LEFT JOIN m USING (i) LEFT JOIN f ON f.user_id IS NOT DISTINCT FROM m.user_id
WHERE day BETWEEN DATE '2024-07-01' AND DATE '2026-06-30' GROUP BY day"""
