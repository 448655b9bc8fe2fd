"""Months closed one after another while events keep arriving. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from cohortflow.sources import closing, snapshot
from helpers import assert_same_rows

EVENTS = "event_id bigint, user_id bigint, event_name string, event_date date, received_at timestamp_ntz"


def event(event_id, user, name, day, received):
    return event_id, user, name, dt.date.fromisoformat(day), received and dt.datetime.fromisoformat(received)


JULY = [
    event(1, 1, "activated", "2024-07-03", "2024-07-03T10:00:00"),
    event(1, 1, "activated", "2024-07-03", "2024-07-03T10:00:00"),  # delivered twice
    event(2, 1, "activated", "2024-07-09", "2024-07-31T23:59:59.999999"),
    event(3, 2, "activated", "2024-08-02", "2024-07-20T00:00:00"),  # dated after its arrival
    event(4, 9, "activated", "2024-07-04", "2024-07-04T00:00:00"),  # unknown user
    event(5, 2, "Activated", "2024-07-04", "2024-07-04T00:00:00"),
    event(6, None, "activated", "2024-07-04", "2024-07-04T00:00:00"),
]
AUGUST = [
    event(7, 2, "activated", "2024-07-05", "2024-08-01T00:00:00"),  # received exactly at the close
    event(8, 3, "subscribed", "2024-08-05", "2024-08-06T00:00:00"),
]
LATER = [
    event(9, 3, "activated", "2024-07-30", "2024-09-10T00:00:00"),
    event(10, 1, "subscribed", "2024-08-30", None),
]


@pytest.fixture
def users(spark):
    return spark.createDataFrame([(1,), (2,), (3,), (None,)], "user_id bigint")


def test_published_counts_stay_as_more_arrives(spark, users):
    root = tempfile.mkdtemp(prefix="cohortflow-close-")
    july = spark.createDataFrame(JULY, EVENTS)
    closing.close_months(spark, july, users, root, "2024-07", "2024-07")
    assert_same_rows(closing.close_report(spark, july, users, root).collect(), [("2024-07", "activated", 1, 1)])
    everything = spark.createDataFrame(JULY + AUGUST + LATER, EVENTS)
    for _ in range(2):
        got = closing.monthly_close(spark, everything, users, root, "2024-07-01", "2024-08-31").collect()
        assert_same_rows(got, [("2024-07", "activated", 1, 3), ("2024-07", "subscribed", 0, 0),
                               ("2024-08", "activated", 1, 1), ("2024-08", "subscribed", 1, 2)])
    assert len(snapshot.commits(spark, root)) == 2
    # Closing both months at once publishes the same.
    at_once = closing.monthly_close(spark, everything, users, tempfile.mkdtemp(), "2024-07-01", "2024-08-31")
    assert_same_rows(at_once.collect(), got)


def test_stopped_close_is_repeated_without_doubling(spark, users, monkeypatch):
    root = tempfile.mkdtemp(prefix="cohortflow-close-")
    july = spark.createDataFrame(JULY, EVENTS)
    with monkeypatch.context() as stop:
        stop.setattr(closing, "commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            closing.close_months(spark, july, users, root, "2024-07", "2024-07")
    assert snapshot.commits(spark, root) == []
    closing.close_months(spark, july, users, root, "2024-07", "2024-07")
    stored = snapshot.read_versioned(spark, root, "events")
    assert sorted(r.event_id for r in stored.collect()) == [1, 2, 3]


def test_months_without_events(spark, users):
    none = spark.createDataFrame([], EVENTS)
    got = closing.monthly_close(spark, none, users, tempfile.mkdtemp(), "2024-07-01", "2024-07-31")
    assert_same_rows(got.collect(), [("2024-07", "activated", 0, 0), ("2024-07", "subscribed", 0, 0)])
