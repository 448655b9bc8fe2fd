"""Exact results on a nine-user table built by hand.

All rows are made up for the test. as_of is 2025-04-30; costs are A = 5 and
B = 20, and C has none. Each case is commented with what it exercises.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cohortflow.plans import checks, funnel, retention, value
from cohortflow.sources.tables import COSTS_COLUMNS, EVENTS_COLUMNS, SUBSCRIPTIONS_COLUMNS, USERS_COLUMNS, ddl

AS_OF = "2025-04-30"


def d(text):
    return dt.date.fromisoformat(f"2025-{text}") if text else None


USERS = [
    (1, d("01-01"), "A"),   # censored subscriber
    (2, d("01-05"), "A"),   # repeated activation; start on the 31st (month overflow)
    (3, d("01-10"), "A"),   # stops after activating
    (4, d("01-20"), "A"),   # signup only
    (5, d("01-02"), "B"),   # churns on its start day
    (6, d("02-01"), "B"),   # churns exactly on a checkpoint
    (7, d("02-10"), "B"),   # signup only
    (8, d("03-01"), "C"),   # no events at all
    (9, d("03-05"), "C"),   # subscribes without activating
]
STEPS = {  # user: (activated dates, subscribed date)
    1: (["01-03"], "01-15"), 2: (["01-06", "01-11"], "01-31"), 3: (["01-14"], None),
    5: (["01-10"], "01-20"), 6: (["02-04"], "02-10"), 9: ([], "03-10"),
}
SUBSCRIPTIONS = [  # user, channel, start, fee, churn
    (1, "A", "01-15", 30.0, None), (2, "A", "01-31", 60.0, "03-02"), (5, "B", "01-20", 20.0, "01-20"),
    (6, "B", "02-10", 45.0, "04-10"), (9, "C", "03-10", 10.0, None),
]


def build_events():
    rows, next_id = [], 1
    for user, signup, _ in USERS:
        if user != 8:
            rows.append((next_id, user, "signup", signup))
            next_id += 1
    for user, (activated, subscribed) in STEPS.items():
        for day in activated:
            rows.append((next_id, user, "activated", d(day)))
            next_id += 1
        if subscribed:
            rows.append((next_id, user, "subscribed", d(subscribed)))
            next_id += 1
    rows.append((next_id, 99, "activated", d("01-09")))  # orphan event of an unknown user
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    users = spark.createDataFrame(USERS, ddl(USERS_COLUMNS))
    events = spark.createDataFrame(build_events(), ddl(EVENTS_COLUMNS))
    subs = spark.createDataFrame(
        [(i + 1, u, c, d(s), f, d(x)) for i, (u, c, s, f, x) in enumerate(SUBSCRIPTIONS)],
        ddl(SUBSCRIPTIONS_COLUMNS))
    costs = spark.createDataFrame([("A", 5.0), ("B", 20.0)], ddl(COSTS_COLUMNS))
    return users, events, subs, costs


def test_overall_funnel(tables):
    users, events, _, _ = tables
    row = funnel.funnel_overall(funnel.user_step_dates(users, events)).first()
    assert tuple(row) == (9, 5, 5)


def test_funnel_by_channel_and_order(tables):
    users, events, _, _ = tables
    rows = [tuple(r) for r in funnel.funnel_by_channel(funnel.user_step_dates(users, events)).collect()]
    assert rows == [("B", 3, 2, 2, 66.7, 100.0, 66.7),
                    ("A", 4, 3, 2, 75.0, 66.7, 50.0),
                    ("C", 2, 0, 1, 0.0, None, 50.0)]


def test_time_to_convert_uses_latest_dates_and_means(tables):
    users, events, _, _ = tables
    steps = funnel.user_step_dates(users, events)
    row = funnel.time_to_convert(steps).first()
    assert row[0] == pytest.approx(4.6) and row[1] == pytest.approx(12.0)
    medians = funnel.median_time_to_convert(steps).first()
    assert tuple(medians) == (4.0, 11.0)


def test_retention_overflows_months_and_censors(tables):
    _, _, subs, _ = tables
    cells = {(r.cohort_month, r.month_offset): (r.retained, r.cohort_size_observable)
             for r in retention.cohort_retention(retention.retention_checkpoints(subs, AS_OF)).collect()}
    assert [cells[("2025-01", k)] for k in range(4)] == [(2, 3), (1, 3), (1, 3), (1, 2)]
    assert [cells[("2025-02", k)] for k in range(3)] == [(1, 1), (1, 1), (0, 1)]
    assert [cells[("2025-03", k)] for k in range(2)] == [(1, 1), (1, 1)]
    assert ("2025-01", 4) not in cells  # unobservable cells have no row


def test_retention_rise_is_reported_as_warning(tables):
    _, _, subs, _ = tables
    rises = checks.check_retention_monotonic(
        retention.cohort_retention(retention.retention_checkpoints(subs, AS_OF))).collect()
    assert [(r.cohort_month, r.month_offset, r.previous_pct, r.retention_pct) for r in rises] == [
        ("2025-01", 3, 33.3, 50.0)]


def test_ltv_and_ratio(tables):
    _, _, subs, costs = tables
    ltv = value.channel_ltv(subs, AS_OF)
    assert sorted(tuple(r) for r in ltv.collect()) == [
        ("A", 2, 45.0, 2.25, 82.5), ("B", 2, 32.5, 0.98, 44.25), ("C", 1, 10.0, 1.7, 17.0)]
    tiers = value.ltv_cac_tiers(value.ltv_to_cac(ltv, costs))
    assert [(r.acquisition_channel, r.ltv_to_cac_ratio, r.tier, r.is_healthy) for r in tiers.collect()] == [
        ("A", 16.5, "high", True), ("B", 2.21, "low", False)]


def test_tenure_censored_at_last_event(tables):
    _, events, subs, _ = tables
    got = {r.acquisition_channel: r.avg_tenure_days
           for r in value.channel_tenure_days(subs, events).collect()}
    assert got == {"A": 42.0, "B": 29.5, "C": 0.0}


def test_orphans_and_skipped_steps(tables):
    users, events, subs, _ = tables
    assert [r.user_id for r in checks.check_orphans(users, events, subs).collect()] == [99]
    skipped = {r.user_id: r.missing_step for r in checks.check_skipped_steps(events).collect()}
    assert skipped == {9: "activated", 99: "signup"}


def test_result_bounds_flag_skipped_activation(tables):
    users, events, _, _ = tables
    found = checks.check_result_bounds(funnel.funnel_by(funnel.user_step_dates(users, events),
                                                        ["acquisition_channel"])).collect()
    assert [(r.acquisition_channel, r.problem) for r in found] == [("C", "subscribed_above_activated")]
