"""Hand-worked cases of step order, billing, survival, corrections, sketches and forecasts. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortflow import jobs
from cohortflow.plans import behaviour, billing, channels, churn, forecast, propensity, reach
from conftest import data_dir
from helpers import assert_same_rows

DAY0 = dt.date(2025, 1, 1)
EVENTS = "user_id bigint, event_name string, event_date date"
SUBSCRIPTIONS = "subscription_id bigint, user_id bigint, acquisition_channel string, start_date date, monthly_fee double, churn_date date"


def day(n):
    return None if n is None else DAY0 + dt.timedelta(days=n)


def events(spark, *rows):
    return spark.createDataFrame([(user, name, day(n)) for user, name, n in rows], EVENTS)


def subscriptions(spark, *rows):
    rows = [(i, user, channel, day(start), fee, day(end)) for i, (user, channel, start, fee, end) in enumerate(rows, 1)]
    return spark.createDataFrame(rows, SUBSCRIPTIONS)


def test_steps_count_in_order_within_the_limit(spark):
    users = spark.createDataFrame([(i, "A", DAY0) for i in range(1, 8)] + [(8, None, None)], "user_id bigint, acquisition_channel string, signup_date date")
    happened = events(
        spark, (1, "activated", 3), (1, "subscribed", 3),  # the same day is in order
        (2, "subscribed", 1), (2, "activated", 5), (2, "subscribed", 9), (2, "subscribed", 9),  # one fitting pair is enough
        (3, "subscribed", 2), (3, "activated", 4),  # wrong order
        (4, "subscribed", 30), (5, "activated", 30), (5, "subscribed", 31),  # at the limit, and past it
        (6, "activated", -1), (6, "subscribed", 2), (8, "activated", 1))
    got = behaviour.funnel_in_order(users, happened, "2025-06-30").collect()
    assert_same_rows(got, [("A", 7, 4, 2, 3, 100 * 2 / 7)])
    assert behaviour.funnel_in_order(users, happened, "2025-01-30").count() == 0


def test_misdated_and_missing_events_are_told_apart(spark):
    subs = subscriptions(spark, (1, "A", 10, 5.0, None), (2, "A", 10, 5.0, None), (3, "A", 10, 5.0, None), (4, "A", 10, 5.0, None))
    happened = events(spark, (1, "subscribed", 10), (2, "subscribed", 8), (2, "subscribed", 12), (3, "subscribed", 14), (3, "subscribed", 14), (5, "subscribed", 0))
    got = billing.billing_reconciliation(subs, happened, "2025-01-01", "2025-12-31").collect()
    assert_same_rows(got, [
        (1, 1, day(10), day(10), 0, "exact"), (2, 2, day(10), day(8), -2, "misdated"), (3, 3, day(10), day(14), 4, "missing"),
        (4, 4, day(10), None, None, "missing"), (None, 3, None, day(14), None, "unbilled"), (None, 5, None, day(0), None, "unbilled")])


def test_revenue_moves_between_month_ends(spark):
    subs = subscriptions(
        spark, (1, "A", 5, 10.0, 40), (1, "A", 40, 15.0, None),  # upgraded in February
        (2, "A", 0, 20.0, 35), (2, "A", 65, 20.0, None),  # lost in February, back in March
        (3, "A", 2, 99.0, 20), (4, "A", 50, None, None))
    got = billing.mrr_bridge(subs, "2025-01-01", "2025-03-31").collect()
    assert_same_rows(got, [("2025-01", 0.0, 30.0, 0.0, 0.0, 0.0, 0.0, 30.0), ("2025-02", 30.0, 0.0, 0.0, 5.0, 0.0, 20.0, 15.0),
                           ("2025-03", 15.0, 0.0, 20.0, 0.0, 0.0, 0.0, 35.0)])


def test_survival_with_unfinished_subscriptions(spark):
    # Lifetimes 6, 6, 6, 6+, 7, 9+, 10 days, where + is unfinished.
    lives = [(6, True), (6, True), (6, True), (6, False), (7, True), (9, False), (10, True)]
    subs = subscriptions(spark, *[(i, "A", 100 - n, 5.0, 100 if ended else None) for i, (n, ended) in enumerate(lives)])
    got = churn.survival_curve(subs, day(100).isoformat()).collect()
    assert [(r.day_number, r.at_risk, r.churned) for r in got] == [(6, 7, 3), (7, 3, 1), (10, 1, 1)]
    assert [r.survival for r in got] == pytest.approx([4 / 7, 4 / 7 * 2 / 3, 0.0])
    assert got[0].ci_low < got[0].survival < got[0].ci_high and got[2].ci_low is None and got[2].ci_high is None


def test_drivers_add_up_to_the_change(spark):
    spread = [("A?utm=1", 0, 40, 10), ("b ", 0, 60, 6), ("a", 95, 90, 30), ("C", 95, 10, 1), (None, 95, 5, 0)]
    rows, subscribed, user = [], [], 0
    for channel, signup, signups, converted in spread:
        for i in range(signups):
            user += 1
            rows.append((user, channel, day(signup)))
            if i < converted:
                subscribed.append((user, "subscribed", signup + 60))
    users = spark.createDataFrame(rows, "user_id bigint, acquisition_channel string, signup_date date")
    got = channels.conversion_change_drivers(users, events(spark, *subscribed), "2025-12-31", "2025-01-01").collect()
    assert {(r.quarter, r.channel, r.signups, r.converted) for r in got} == {
        ("2025-Q2", "a", 90, 30), ("2025-Q2", "b", 0, 0), ("2025-Q2", "c", 10, 1), ("2025-Q2", None, 5, 0)}
    assert sum(r.rate_effect_pp + r.mix_effect_pp for r in got) == pytest.approx(100 * (31 / 105 - 16 / 100))


def test_sketches_answer_any_date_range(spark):
    users = spark.range(60_000).select(F.col("id").alias("user_id"), F.lit("A").alias("acquisition_channel"))
    step = lambda name, span: users.select("user_id", F.lit(name).alias("event_name"), F.expr(f"DATE'2025-01-01' + CAST(user_id % {span} AS INT)").alias("event_date"))
    acted = step("activated", 50).unionByName(step("subscribed", 70).where("user_id % 3 = 0"))
    daily = reach.daily_reach(users, acted.unionByName(acted))
    got = reach.reach_by(daily.where("event_date BETWEEN DATE'2025-01-11' AND DATE'2025-02-09'"), ["acquisition_channel"]).first()
    within = [[10 <= user % span < 40 for user in range(60_000)] for span in (50, 70)]
    activated = {user for user, hit in enumerate(within[0]) if hit}
    subscribed = {user for user, hit in enumerate(within[1]) if hit and user % 3 == 0}
    assert got.activated == pytest.approx(len(activated), rel=0.03)
    assert got.subscribed == pytest.approx(len(subscribed), rel=0.03)
    assert got.did_both == pytest.approx(len(activated & subscribed), abs=0.03 * len(activated | subscribed))


def test_forecast_of_steady_churn(spark):
    # One subscription starts every day in each of ten groups; a tenth leaves every 30 days.
    rows = [(user, "A", start, 30.0, end if end < 720 else None)
            for user in range(10) for start in range(0, 720, 3) for end in [start + 30 * user + 15]]
    subs = subscriptions(spark, *rows, (99, None, 0, None, None))
    got = forecast.projected_ltv(subs, day(720).isoformat(), day(540).isoformat()).collect()
    assert len(got) == 1 and got[0].n_subscriptions == 2400
    assert got[0].forecast_revenue == pytest.approx(got[0].actual_revenue, rel=0.15)
    assert got[0].ltv_to_date < got[0].projected_ltv <= got[0].ltv_to_date + 12 * 30.0
    assert forecast.projected_ltv(subs.limit(0), "2025-06-30", "2025-01-01").count() == 0


def test_churn_scores_rank_and_match_the_share_that_left(spark):
    scored = jobs.churn_risk(spark, data_dir("sf0.1")).checkpoint()
    known = scored.where(F.col("scored_on") == F.lit(jobs.CHURN_SCORED_ON[0]).cast("date"))
    assert propensity.ranking_quality(known, "churned_later") > 0.58
    mean, share = known.select(F.avg("score"), F.avg(F.col("churned_later").cast("int"))).first()
    assert mean == pytest.approx(share, rel=0.25)
    latest = scored.where(F.col("scored_on") == F.lit(jobs.CHURN_SCORED_ON[1]).cast("date"))
    assert latest.where("churned_later IS NOT NULL OR score IS NULL").count() == 0 and latest.count() > 0


def test_later_events_and_churns_change_no_score(spark):
    subs = subscriptions(spark, *[(user, "AB"[user % 2], user, 5.0, 200 + user if user % 3 == 0 else None) for user in range(120)])
    happened = events(spark, *[(user, "login", user + 50) for user in range(120)])
    later = happened.unionByName(events(spark, *[(user, "login", 290) for user in range(60)]))
    days = [day(n).isoformat() for n in (180, 280)]
    scores = []
    for seen, table in ((happened, subs), (later, subs.withColumn("churn_date", F.when(F.col("churn_date") <= day(280), F.col("churn_date"))))):
        signals = propensity.churn_signals(table, seen, days, day(400).isoformat())
        scores.append(sorted((r.scored_on, r.subscription_id, round(r.score, 9)) for r in propensity.churn_risk(signals, days[1]).collect()
                             if r.scored_on == day(280)))
    assert scores[0] == scores[1] and len(scores[0]) > 0
