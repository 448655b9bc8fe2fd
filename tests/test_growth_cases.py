"""Small cases worked out by hand for conversion, payback, retention, recovery and propensity."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortflow import jobs
from cohortflow.plans import churn, funnel, propensity, value
from cohortflow.sources import snapshot
from conftest import data_dir

USERS = "user_id long, acquisition_channel string, signup_date date"
EVENTS = "event_id long, user_id long, event_name string, event_date date, received_at timestamp_ntz"
SUBSCRIPTIONS = "subscription_id long, acquisition_channel string, start_date date, monthly_fee double, churn_date date"


def day(n: int) -> dt.date:
    return dt.date(2026, 6, 1) + dt.timedelta(days=n)


def test_conversion_curve_counts_only_observed_days(spark):
    users = spark.createDataFrame([(1, "A", day(0)), (2, "A", day(28)), (3, "A", None)], USERS)
    events = spark.createDataFrame([(1, 1, "subscribed", day(2), None), (2, 2, "Subscribed", day(28), None)], EVENTS)
    got = {r.day_number: (r.signups_observable, r.subscribed, r.conversion_pct)
           for r in funnel.conversion_curve(users, events, "2026-06-30", 3).collect()}
    assert got == {0: (2, 0, 0.0), 1: (2, 0, 0.0), 2: (1, 1, 100.0), 3: (1, 1, 100.0)}


def test_payback_month(spark):
    subs = spark.createDataFrame([(1, "A", day(-61), 10.0, None), (2, "A", day(-31), 20.0, day(-16)), (3, "A", day(-61), None, None)],
                                 SUBSCRIPTIONS)
    costs = spark.createDataFrame([("A", 15.0)], "acquisition_channel string, estimated_cac double")
    got = [tuple(r) for r in value.cac_payback(subs, costs, "2026-06-30").orderBy("month_number").collect()]
    # Month 1: 10 and 20 * 15 / 30; months 2 and 3: the first subscription only.
    assert got == [("A", 1, 2, 10.0, 15.0, False), ("A", 2, 2, 15.0, 15.0, True), ("A", 3, 1, 30.0, 15.0, True)]


def test_log_rank_of_two_small_groups(spark):
    subs = spark.createDataFrame([(1, "A", day(0), 1.0, day(1)), (2, "Base", day(0), 1.0, day(2)), (3, "A", day(5), 1.0, day(4))],
                                 SUBSCRIPTIONS)
    [row] = churn.retention_significance(subs, "2026-06-30", "Base").collect()
    # One churn among two at risk, half of it expected in A, with variance 1/4.
    assert (row.channel_a, row.subscriptions_a, row.churned_a, row.expected_a, row.z) == ("A", 1, 1, 0.5, 1.0)
    assert row.p_value == pytest.approx(0.3173105) and not row.significant


def test_recovered_events_are_stored_once(spark, tmp_path):
    users = spark.createDataFrame([(1, "A", day(0))], USERS)
    events = spark.createDataFrame([
        (1, 1, "activated", day(1), None), (2, 1, " Activated\n", day(2), None), (3, 1, "SUBSCRIBED", day(3), None),
        (3, 1, "SUBSCRIBED", day(3), None), (4, 1, "login", day(3), None), (5, 9, "SIGNUP", day(3), None)], EVENTS)
    for _ in range(2):
        if snapshot.committed(spark, str(tmp_path)) is None:
            snapshot.store_classified_events(spark, events, users, str(tmp_path), "2024-07-01", "2026-06-30")
        got = snapshot.recover_quarantined_events(spark, users, str(tmp_path), "2024-07-01", "2026-06-30")
        assert sorted((r.event_id, r.event_name, r.original_name, r.new_step) for r in got.collect()) == [
            (2, "activated", " Activated\n", False), (3, "subscribed", "SUBSCRIBED", True)]
        stored = [sorted(r.event_id for r in read(spark, str(tmp_path)).collect())
                  for read in (snapshot.read_clean_events, snapshot.read_quarantined_events)]
        assert stored == [[1, 2, 3], [4, 5]]


def test_propensity_ranks_held_out_users(spark):
    scored = jobs.subscribe_propensity(spark, data_dir("sf0.01"))
    assert scored.where("score IS NULL OR score NOT BETWEEN 0 AND 1").isEmpty()
    activity = propensity.early_activity(*(read(spark, data_dir("sf0.01")) for read in (jobs.tables.read_users, jobs.tables.read_events)),
                                         jobs.AS_OF)
    scored = propensity.subscribe_propensity(activity, jobs.LEARN_BEFORE)
    assert propensity.ranking_quality(scored.where(F.col("signup_date") >= F.lit(jobs.LEARN_BEFORE).cast("date")), "subscribed_later") > 0.8
    held_out = scored.where("signup_date >= '2026-01-01' AND subscribed_later IS NOT NULL")
    mean, share = held_out.selectExpr("avg(score)", "avg(int(subscribed_later))").first()
    assert abs(mean / share - 1) < 0.25


def test_propensity_of_an_empty_table(spark):
    activity = propensity.early_activity(spark.createDataFrame([], USERS), spark.createDataFrame([], EVENTS), "2026-06-30")
    assert propensity.subscribe_propensity(activity, "2026-01-01").collect() == []
