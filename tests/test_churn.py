"""Churn hazard and reactivations against brute-force versions on built rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from cohortflow.plans.churn import churn_by_tenure_month, reactivations
from helpers import assert_same_rows

AS_OF = dt.date(2026, 6, 30)
D = dt.date
SCHEMA = ("subscription_id long, user_id long, acquisition_channel string, start_date date, "
          "monthly_fee double, churn_date date")

ROWS = [
    (1, 10, "A", D(2026, 1, 1), 9.99, D(2026, 1, 1)),     # churns on its start date: month 0
    (2, 10, "A", D(2026, 1, 15), 9.99, None),              # restarts 14 days after churning
    (3, 11, "A", D(2025, 1, 1), 9.99, D(2025, 6, 1)),
    (4, 11, "B", D(2025, 6, 1), 19.99, D(2025, 9, 1)),     # restarts on the churn day, other channel
    (5, 11, "B", D(2025, 8, 1), 19.99, None),              # overlaps the previous one: not a restart
    (6, 12, "B", D(2024, 7, 1), 9.99, D(2027, 1, 1)),      # churn after as_of counts as active
    (7, 12, None, D(2026, 7, 5), 9.99, None),              # starts after as_of: no tenure month
    (8, 13, None, D(2025, 3, 3), None, D(2025, 2, 1)),     # churn before start: left out
    (9, 13, None, D(2025, 3, 3), 4.99, D(2026, 3, 3)),     # follows 8, whose bad churn starts no restart
    (10, 14, "C", D(2024, 8, 1), 4.99, D(2026, 2, 1)),     # long tenure leaves empty months
    (11, 14, "C", D(2026, 2, 1), 4.99, D(2026, 6, 30)),    # churns on as_of itself
]


def brute_hazard(rows):
    ends = defaultdict(lambda: [0, 0])
    for _, _, channel, start, _, churn in rows:
        if start > AS_OF or (churn is not None and churn < start):
            continue
        churned = churn is not None and churn <= AS_OF
        month = ((churn if churned else AS_OF) - start).days // 30
        ends[(channel, month)][0 if churned else 1] += 1
    out = []
    for channel in {c for c, _ in ends}:
        last = max(m for c, m in ends if c == channel)
        for month in range(last + 1):
            at_risk = sum(sum(v) for (c, m), v in ends.items() if c == channel and m >= month)
            churned, censored = ends.get((channel, month), (0, 0))
            pct = float(int(1000 * churned / at_risk + 0.5)) / 10 if at_risk else None
            out.append((channel, month, at_risk, churned, censored, pct))
    return out


def brute_reactivations(rows):
    by_user = defaultdict(list)
    for row in rows:
        by_user[row[1]].append(row)
    out = []
    for user, subs in by_user.items():
        subs.sort(key=lambda r: (r[3], r[0]))
        for prev, cur in zip(subs, subs[1:]):
            if prev[5] is not None and prev[5] >= prev[3] and cur[3] >= prev[5]:
                out.append((user, prev[0], prev[2], prev[5], cur[0], cur[2], cur[3], (cur[3] - prev[5]).days))
    return out


@pytest.fixture(scope="module")
def subs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def test_hazard_matches_brute_force(subs):
    got = churn_by_tenure_month(subs, AS_OF.isoformat()).collect()
    assert_same_rows(got, brute_hazard(ROWS))
    channel_c = [r for r in got if r.acquisition_channel == "C"]
    # Channel C's long subscription leaves months with no endings; they still appear.
    assert [r.tenure_month for r in channel_c] == list(range(len(channel_c)))


def test_reactivations_match_brute_force(subs):
    got = reactivations(subs).collect()
    expected = brute_reactivations(ROWS)
    assert_same_rows(got, expected)
    assert {r.subscription_id for r in got} == {2, 4, 11}
