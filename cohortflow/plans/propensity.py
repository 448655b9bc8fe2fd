"""Who will subscribe, and who will leave?

A score for every user who has not subscribed soon after signup, and one for every active subscription.

The first two weeks of a user's events and the acquisition channel are the inputs
of a logistic regression. It learns from earlier signups whose outcome is known;
later signups with a known outcome are held out to measure how well it ranks.

Scale: events shrink to the days on which each user did something before they meet
the users, and users with the same inputs and outcome are one weighted training row.
Churn is learned in the same way from subscriptions as they stood on earlier days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.joins import join_to_keyed
from cohortflow.plans.channels import channel_key
from cohortflow.plans.funnel import CHANNEL
from cohortflow.sources.tables import event_is

SIGNALS = ("activated", "login", "page_view", "trial_started")
WATCHED_DAYS = 14
OUTCOME_DAYS = 60
CHURN_DAYS = 91


def early_activity(users: DataFrame, events: DataFrame, as_of: str) -> DataFrame:
    """Users not subscribed by day 14 with their days of activity until then, and whether they subscribed by day 60.

    The outcome is NULL while day 60 lies after ``as_of``. Users without a signup date are left out.
    """
    days = (events.where(F.col("event_name").isin("subscribed", *SIGNALS)).groupBy("user_id")
            .agg(*[F.collect_set(F.when(event_is(name), F.col("event_date"))).alias(f"_{name}") for name in ("subscribed", *SIGNALS)]))
    watched, outcome = F.date_add("signup_date", WATCHED_DAYS), F.date_add("signup_date", OUTCOME_DAYS)
    today = F.lit(as_of).cast("date")

    def early(name: str) -> Column:
        return F.size(F.filter(F.coalesce(f"_{name}", F.array().cast("array<date>")), lambda day: day <= watched))

    later = F.coalesce(F.exists("_subscribed", lambda day: (day > watched) & (day <= outcome)), F.lit(False))
    return (users.where(watched <= today).join(days, "user_id", "left")
            .where(early("subscribed") == 0)
            .select("user_id", "signup_date",
                    F.coalesce(F.concat(F.lit("channel "), channel_key(F.col(CHANNEL))), F.lit("none")).alias("channel"),
                    *[early(name).alias(name) for name in SIGNALS],
                    F.when(outcome <= today, later).alias("subscribed_later")))


def subscribe_propensity(activity: DataFrame, learn_before: str) -> DataFrame:
    """``activity`` with ``score``, learned from known outcomes of signups before ``learn_before``.

    With nothing to learn from, every score is 0.
    """
    past = activity.where((F.col("signup_date") < F.lit(learn_before).cast("date")) & F.col("subscribed_later").isNotNull())
    return learned_score(activity, past, "subscribed_later", SIGNALS)


def learned_score(rows: DataFrame, past: DataFrame, outcome: str, signals: Sequence[str]) -> DataFrame:
    """``rows`` with ``score``, the probability of ``outcome`` from their ``channel`` and ``signals``, learned from ``past`` rows."""
    known = (past.groupBy("channel", *signals, F.col(outcome).cast("double").alias("label"))
             .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    if known.isEmpty():
        return rows.withColumn("score", F.lit(0.0))
    model = Pipeline(stages=[
        StringIndexer(inputCol="channel", outputCol="_channel", handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCol="_channel", outputCol="_channels", handleInvalid="keep"),
        VectorAssembler(inputCols=["_channels", *signals], outputCol="_inputs"),
        LogisticRegression(featuresCol="_inputs", weightCol="weight", regParam=1e-4, probabilityCol="_probability"),
    ]).fit(known)
    return model.transform(rows).select(*rows.columns, vector_to_array("_probability")[1].alias("score"))


def churn_signals(subscriptions: DataFrame, events: DataFrame, days: Sequence[str], known_until: str) -> DataFrame:
    """Subscriptions active on each of ``days``, with what was known of them then and whether they churned in the next 13 weeks.

    ``months`` counts their 30-day months so far and ``busy_days`` the days of the
    last 30 on which their user did anything. The outcome is NULL where the 13
    weeks end after ``known_until``.
    """
    used = (events.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull()).select("user_id", "event_date").distinct()
            .groupBy("user_id").agg(F.collect_list("event_date").alias("used")))
    day, churn = F.col("scored_on"), F.col("churn_date")
    active = (subscriptions.withColumn("scored_on", F.explode(F.array(*[F.lit(d).cast("date") for d in days])))
              .where((F.col("start_date") <= day) & (churn.isNull() | (churn > day))))
    busy = F.size(F.filter(F.coalesce("used", F.array().cast("array<date>")), lambda d: (d <= day) & (d > F.date_sub(day, 30))))
    end = F.date_add(day, CHURN_DAYS)
    return (join_to_keyed(active, used, "user_id", "left")
            .select("scored_on", "subscription_id", F.coalesce(F.concat(F.lit("channel "), channel_key(F.col(CHANNEL))), F.lit("none")).alias("channel"),
                    F.least(F.floor(F.datediff(day, "start_date") / 30), F.lit(24)).cast("int").alias("months"), busy.alias("busy_days"),
                    F.when(end <= F.lit(known_until).cast("date"), F.coalesce(churn <= end, F.lit(False))).alias("churned_later")))


def churn_risk(signals: DataFrame, learn_until: str) -> DataFrame:
    """``signals`` with the probability of churn, learned from days whose outcome was known by ``learn_until``."""
    past = signals.where(F.date_add("scored_on", CHURN_DAYS) <= F.lit(learn_until).cast("date"))
    return learned_score(signals, past, "churned_later", ["months", "busy_days"])


def ranking_quality(scored: DataFrame, outcome: str) -> float:
    """Share of pairs of a row with the outcome and one without that the score puts in the right order."""
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        scored.where(F.col(outcome).isNotNull()).select("score", F.col(outcome).cast("double").alias("label")))
