"""Signup -> activated -> subscribed funnel, overall and per segment.

The funnel is set membership: a user counts at a step if at least one event
names that step exactly, whatever the order or delay. Signups come from the
users table, not from ``signup`` events, so users without events count and
events of unknown users do not. Every funnel result is built on
``user_step_dates``: one row per user with the latest date of each step.

Scale: events are reduced to one row per user with a partially aggregated
``groupBy(user_id)`` before the join to users, so a dominant account collapses
map-side and the join sees one row per user on each side. Segment counts are
plain counts over that per-user table -- no ``COUNT(DISTINCT)`` and no
``Expand``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.dates import month_label
from cohortflow.functions.exact import pct_1dp
from cohortflow.operators.joins import join_on_null_safe_key
from cohortflow.operators.quantiles import exact_median_by_histogram
from cohortflow.operators.ranking import rank_descending
from cohortflow.plans.sqlbits import STEP_DATES_CTE, funnel_by_sql
from cohortflow.sources.tables import event_is

CHANNEL = "acquisition_channel"
# Funnel steps in order.
STEPS = ("signup", "activated", "subscribed")


def step_events(events: DataFrame, steps: Sequence[str] = ("activated", "subscribed")) -> DataFrame:
    """Event rows that name one of ``steps`` exactly and have a user and a date."""
    return events.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull()
                        & F.col("event_name").isin(*steps))


def user_step_dates(users: DataFrame, events: DataFrame) -> DataFrame:
    """One row per user with the latest activated and subscribed dates (NULL if never)."""
    latest = (step_events(events)
              .groupBy("user_id")
              .agg(F.max(F.when(event_is("activated"), F.col("event_date"))).alias("activated_date"),
                   F.max(F.when(event_is("subscribed"), F.col("event_date"))).alias("subscribed_date")))
    return (users.select("user_id", CHANNEL, "signup_date")
            .join(latest, "user_id", "left")
            .select("user_id", CHANNEL, "signup_date", "activated_date", "subscribed_date"))


def with_signup_month(steps: DataFrame) -> DataFrame:
    return steps.withColumn("signup_month", month_label(F.col("signup_date")))


def _counts(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    grouped = steps.groupBy(*by) if by else steps.groupBy()
    return grouped.agg(F.count(F.lit(1)).alias("signups"),
                       F.count("activated_date").alias("activated"),
                       F.count("subscribed_date").alias("subscribed"))


def funnel_overall(steps: DataFrame) -> DataFrame:
    """One row: users who signed up, activated and subscribed."""
    return _counts(steps, [])


def _stage(index: int, name: str, users: str, previous: str | None):
    previous_col = (F.col(previous) if previous else F.lit(None).cast("long")).alias("previous")
    return F.struct(F.lit(index).alias("stage_index"), F.lit(name).alias("stage"),
                    F.col(users).alias("users"), previous_col)


def funnel_stage_rates(steps: DataFrame) -> DataFrame:
    """One row per stage with its conversion from the previous stage and from signup."""
    stages = funnel_overall(steps).select(
        F.col("signups").alias("_signups"),
        F.inline(F.array(_stage(1, "signup", "signups", None),
                         _stage(2, "activated", "activated", "signups"),
                         _stage(3, "subscribed", "subscribed", "activated"))))
    return stages.select(
        F.col("stage_index").cast("int"), "stage", F.col("users").cast("long"),
        F.when(F.col("previous") > 0, F.col("users") / F.col("previous")).alias("rate_from_previous"),
        F.when(F.col("_signups") > 0, F.col("users") / F.col("_signups")).alias("rate_from_signup"))


def funnel_by(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Funnel counts per group with the three percentages, rounded to 1 dp."""
    return with_rates(_counts(steps, by), by)


def with_rates(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return counts.select(
        *by, "signups", "activated", "subscribed",
        pct_1dp(F.col("activated"), F.col("signups")).alias("activation_rate_pct"),
        pct_1dp(F.col("subscribed"), F.col("activated")).alias("subscribe_given_activated_pct"),
        pct_1dp(F.col("subscribed"), F.col("signups")).alias("overall_conversion_pct"))


def funnel_by_channel(steps: DataFrame, by: str = CHANNEL) -> DataFrame:
    """The funnel per channel, best overall conversion first."""
    return funnel_by(steps, [by]).orderBy(F.col("overall_conversion_pct").desc(),
                                          F.col(by).asc_nulls_last())


def funnel_by_signup_month(steps: DataFrame) -> DataFrame:
    return funnel_by(with_signup_month(steps), ["signup_month"])


def funnel_by_channel_month(steps: DataFrame) -> DataFrame:
    return funnel_by(with_signup_month(steps), [CHANNEL, "signup_month"])


def _lags(steps: DataFrame) -> DataFrame:
    return steps.select(
        "*",
        F.datediff("activated_date", "signup_date").alias("_activation_lag"),
        F.datediff("subscribed_date", "activated_date").alias("_subscribe_lag"))


def _mean(col: str):
    return F.when(F.count(col) > 0, F.sum(col).cast("double") / F.count(col))


def time_to_convert(steps: DataFrame) -> DataFrame:
    """Mean days signup -> activated and activated -> subscribed, from latest step dates."""
    return _lags(steps).agg(
        _mean("_activation_lag").alias("avg_days_signup_to_activation"),
        _mean("_subscribe_lag").alias("avg_days_activation_to_subscribe"))


def time_to_convert_by_channel(steps: DataFrame, by: str = CHANNEL) -> DataFrame:
    return _lags(steps).groupBy(by).agg(
        F.count("_activation_lag").alias("n_activation_lags"),
        _mean("_activation_lag").alias("avg_days_signup_to_activation"),
        F.count("_subscribe_lag").alias("n_subscribe_lags"),
        _mean("_subscribe_lag").alias("avg_days_activation_to_subscribe"))


def median_time_to_convert(steps: DataFrame) -> DataFrame:
    """Exact median days signup -> activated and activated -> subscribed."""
    lags = _lags(steps).select(F.inline(F.array(
        F.struct(F.lit("activation").alias("lag_kind"), F.col("_activation_lag").alias("lag")),
        F.struct(F.lit("subscribe").alias("lag_kind"), F.col("_subscribe_lag").alias("lag")))))
    medians = exact_median_by_histogram(lags, "lag", ["lag_kind"], out="median")
    return medians.agg(
        F.max(F.when(F.col("lag_kind") == "activation", F.col("median"))).alias("median_days_signup_to_activation"),
        F.max(F.when(F.col("lag_kind") == "subscribe", F.col("median"))).alias("median_days_activation_to_subscribe"))


def volume_vs_quality(funnel: DataFrame, by: str = CHANNEL) -> DataFrame:
    """Ranks by signups and by conversion, each relative to the best converter.

    The best converter has the highest overall conversion, ties going to the
    smallest channel text with NULL last. Its signups and conversion enter every
    row as scalar subqueries.
    """
    best = funnel.select(F.min(F.struct(
        (-F.col("overall_conversion_pct")).alias("neg_pct"),
        F.col(by).isNull().alias("null_last"),
        F.col(by).alias("channel"),
        F.col("signups").alias("signups"),
        F.col("overall_conversion_pct").alias("pct")))).scalar()
    ranked = rank_descending(funnel.select(by, "signups", "overall_conversion_pct"), "signups", "volume_rank")
    ranked = rank_descending(ranked, "overall_conversion_pct", "quality_rank")
    ranked = ranked.withColumn("_best", best)
    return ranked.select(
        by, "signups", "overall_conversion_pct", "volume_rank", "quality_rank",
        (F.col("signups") / F.col("_best.signups")).alias("volume_vs_best"),
        F.when(F.col("_best.pct") != 0, F.col("overall_conversion_pct") / F.col("_best.pct"))
        .alias("conversion_vs_best"))


def approx_funnel_by_channel(users: DataFrame, events: DataFrame, by: str = CHANNEL,
                             rsd: float = 0.01) -> DataFrame:
    """Per-channel funnel with HyperLogLog++ estimates of activated and subscribed users.

    Step rows are first reduced to the steps each user reached -- a partial
    aggregation that collapses even a dominant account map-side, and whose
    shuffle by user also serves the join to the user's channel -- then folded
    into one mergeable sketch per channel and step, so only sketches are
    shuffled after the join. Signups are exact.
    """
    reached = step_events(events).groupBy("user_id").agg(
        *[F.bool_or(event_is(step)).alias(f"_{step}") for step in ("activated", "subscribed")])
    tagged = reached.join(users.select("user_id", by), "user_id")
    sketches = tagged.groupBy(by).agg(
        *[F.approx_count_distinct(F.when(F.col(f"_{step}"), F.col("user_id")), rsd).alias(step)
          for step in ("activated", "subscribed")])
    signups = users.groupBy(by).agg(F.count(F.lit(1)).alias("signups"))
    joined = join_on_null_safe_key(signups, sketches, by)
    return joined.select(
        by, "signups",
        F.coalesce(F.col("activated"), F.lit(0)).cast("long").alias("activated"),
        F.coalesce(F.col("subscribed"), F.lit(0)).cast("long").alias("subscribed"),
    ).withColumn("overall_conversion_pct", F.col("subscribed") * 100.0 / F.col("signups"))


def approx_median_time_to_convert(steps: DataFrame, by: str = CHANNEL,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate median lags per channel from a bounded-memory quantile sketch."""
    return _lags(steps).groupBy(by).agg(
        F.count("_activation_lag").alias("n_activation_lags"),
        F.percentile_approx("_activation_lag", 0.5, accuracy).cast("double")
        .alias("median_days_signup_to_activation"),
        F.count("_subscribe_lag").alias("n_subscribe_lags"),
        F.percentile_approx("_subscribe_lag", 0.5, accuracy).cast("double")
        .alias("median_days_activation_to_subscribe"))


def conversion_curve(users: DataFrame, events: DataFrame, as_of: str, max_day: int = 60,
                     by: str = CHANNEL) -> DataFrame:
    """Share of signups subscribed by each day after signup, per channel.

    A user counts at a day only if that day lies on or before ``as_of``. Users are
    first counted per channel, last observable day and day of subscription; only
    these few counts are spread over the days.
    """
    first = (step_events(events, ["subscribed"]).groupBy("user_id")
             .agg(F.min("event_date").alias("_subscribed")))
    lag = F.greatest(F.datediff("_subscribed", "signup_date"), F.lit(0))
    days = (users.where(F.col("signup_date").isNotNull()).select("user_id", by, "signup_date").join(first, "user_id", "left")
            .select(by, F.least(F.datediff(F.lit(as_of).cast("date"), "signup_date"), F.lit(max_day)).alias("_last"),
                    F.when(F.col("_subscribed").isNotNull() & (lag <= max_day), lag).alias("_lag"))
            .where(F.col("_last") >= 0)
            .groupBy(by, "_last", "_lag").agg(F.count(F.lit(1)).alias("_users")))
    return (days.withColumn("day_number", F.explode(F.sequence(F.lit(0), F.col("_last"))))
            .groupBy(by, "day_number")
            .agg(F.sum("_users").alias("signups_observable"),
                 F.coalesce(F.sum(F.when(F.col("_lag") <= F.col("day_number"), F.col("_users"))), F.lit(0)).alias("subscribed"))
            .withColumn("conversion_pct", F.col("subscribed") * 100.0 / F.col("signups_observable")))


# Reference SQL (DuckDB) for the exact funnel results.
CONVERSION_CURVE_SQL = """WITH first AS (
    SELECT user_id, MIN(event_date) AS day FROM user_events
    WHERE event_name = 'subscribed' AND event_date IS NOT NULL GROUP BY user_id)
SELECT u.acquisition_channel, CAST(n AS INTEGER) AS day_number, COUNT(*) AS signups_observable,
       COUNT(*) FILTER (WHERE f.day <= u.signup_date + CAST(n AS INTEGER)) AS subscribed,
       100.0 * COUNT(*) FILTER (WHERE f.day <= u.signup_date + CAST(n AS INTEGER)) / COUNT(*) AS conversion_pct
FROM users u LEFT JOIN first f ON f.user_id = u.user_id CROSS JOIN range(0, 61) days(n)
WHERE u.signup_date + CAST(n AS INTEGER) <= DATE '2026-06-30'
GROUP BY u.acquisition_channel, n"""

USER_STEP_DATES_SQL = f"""WITH {STEP_DATES_CTE}
SELECT user_id, acquisition_channel, signup_date, activated_date, subscribed_date
FROM step_dates"""

FUNNEL_OVERALL_SQL = f"""WITH {STEP_DATES_CTE}
SELECT COUNT(*) AS signups, COUNT(activated_date) AS activated,
       COUNT(subscribed_date) AS subscribed
FROM step_dates"""

FUNNEL_STAGE_RATES_SQL = f"""WITH {STEP_DATES_CTE},
o AS (SELECT COUNT(*) AS s, COUNT(activated_date) AS a, COUNT(subscribed_date) AS b FROM step_dates)
SELECT 1 AS stage_index, 'signup' AS stage, s AS users, CAST(NULL AS DOUBLE) AS rate_from_previous,
       CASE WHEN s > 0 THEN s / s END AS rate_from_signup FROM o
UNION ALL
SELECT 2, 'activated', a, CASE WHEN s > 0 THEN a / s END, CASE WHEN s > 0 THEN a / s END FROM o
UNION ALL
SELECT 3, 'subscribed', b, CASE WHEN a > 0 THEN b / a END, CASE WHEN s > 0 THEN b / s END FROM o"""

FUNNEL_BY_CHANNEL_SQL = (funnel_by_sql("acquisition_channel", "acquisition_channel")
                         + "\nORDER BY overall_conversion_pct DESC, acquisition_channel")

FUNNEL_BY_SIGNUP_MONTH_SQL = funnel_by_sql("strftime(signup_date, '%Y-%m') AS signup_month",
                                           "signup_month")

FUNNEL_BY_CHANNEL_MONTH_SQL = funnel_by_sql(
    "acquisition_channel, strftime(signup_date, '%Y-%m') AS signup_month",
    "acquisition_channel, signup_month")

TIME_TO_CONVERT_SQL = f"""WITH {STEP_DATES_CTE}
SELECT AVG(date_diff('day', signup_date, activated_date)) AS avg_days_signup_to_activation,
       AVG(date_diff('day', activated_date, subscribed_date)) AS avg_days_activation_to_subscribe
FROM step_dates"""

TIME_TO_CONVERT_BY_CHANNEL_SQL = f"""WITH {STEP_DATES_CTE},
lags AS (SELECT acquisition_channel,
                date_diff('day', signup_date, activated_date) AS a,
                date_diff('day', activated_date, subscribed_date) AS s
         FROM step_dates)
SELECT acquisition_channel, COUNT(a) AS n_activation_lags, AVG(a) AS avg_days_signup_to_activation,
       COUNT(s) AS n_subscribe_lags, AVG(s) AS avg_days_activation_to_subscribe
FROM lags GROUP BY acquisition_channel"""

MEDIAN_TIME_TO_CONVERT_SQL = f"""WITH {STEP_DATES_CTE}
SELECT CAST(median(date_diff('day', signup_date, activated_date)) AS DOUBLE)
           AS median_days_signup_to_activation,
       CAST(median(date_diff('day', activated_date, subscribed_date)) AS DOUBLE)
           AS median_days_activation_to_subscribe
FROM step_dates"""

VOLUME_VS_QUALITY_SQL = f"""WITH f AS ({FUNNEL_BY_CHANNEL_SQL}),
best AS (SELECT signups AS best_signups, overall_conversion_pct AS best_pct FROM f
         ORDER BY overall_conversion_pct DESC, acquisition_channel NULLS LAST LIMIT 1)
SELECT acquisition_channel, signups, overall_conversion_pct,
       CAST(RANK() OVER (ORDER BY signups DESC) AS INTEGER) AS volume_rank,
       CAST(RANK() OVER (ORDER BY overall_conversion_pct DESC) AS INTEGER) AS quality_rank,
       signups / best_signups AS volume_vs_best,
       CASE WHEN best_pct <> 0 THEN overall_conversion_pct / best_pct END AS conversion_vs_best
FROM f CROSS JOIN best"""

