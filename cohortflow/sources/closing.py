"""Closing months: published user counts that stay as they were, and what arrived later.

A month closes at the midnight that ends its last day. Each close takes in only
the events received since the one before, adds those of known users to the stored
events, and publishes the month's counts. The store keeps one version per close::

    v=<version>/events/event_name=<step>/   events received since the previous close
    v=<version>/counts/                     counts of the months closed then

Events and counts become visible together by one commit, which also says up to
which month all events were received. A close that stopped is therefore simply
repeated. Several months that are due are closed in one pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.dates import month_label
from cohortflow.operators.joins import join_to_keyed
from cohortflow.plans.funnel import STEPS, step_events
from cohortflow.sources.snapshot import commit, commits, new_version, version_path, write_table
from cohortflow.sources.tables import RAW_EVENTS_COLUMNS, ddl

COUNTED = ("activated", "subscribed")
COUNTS = "month string, event_name string, users_at_close bigint"
EVENTS = ddl(RAW_EVENTS_COLUMNS)


def _known_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct step events of known users. Repeated deliveries are equal in every column, arrival included."""
    known = users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return join_to_keyed(step_events(events, STEPS).dropDuplicates(), known, "user_id", "left_semi")


def _users(events: DataFrame, name: str) -> DataFrame:
    """Distinct users per month of the event and step."""
    return (events.where(F.col("event_name").isin(*COUNTED))
            .groupBy(month_label(F.col("event_date")).alias("month"), "event_name")
            .agg(F.countDistinct("user_id").alias(name)))


def _stored(spark: SparkSession, root: str, versions: list[str], table: str, schema: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(version_path(root, v, table)) for v in versions])


def _midnight_after(month: str) -> Column:
    return F.expr(f"CAST(add_months(DATE'{month}-01', 1) AS TIMESTAMP_NTZ)")


def close_months(spark: SparkSession, raw_events: DataFrame, users: DataFrame, root: str, first: str, last: str) -> None:
    """Close the months after the last closed one (from ``first``, at the start) up to ``last``, as ``yyyy-MM``.

    Events received before ``first`` belong to the first close. Events without an arrival time wait for none.
    """
    done = commits(spark, root)
    closed = done[-1]["upto"] if done else None
    if closed and closed >= last:
        return
    arrived = raw_events.where(F.col("received_at") < _midnight_after(last))
    if closed:
        arrived = arrived.where(F.col("received_at") >= _midnight_after(closed))
    version = new_version()
    write_table(_known_events(arrived, users).sortWithinPartitions("event_date"), root, version, "events", ["event_name"])
    events = _stored(spark, root, [row["version"] for row in done] + [version], "events", EVENTS)
    month = month_label(F.col("event_date"))
    due = (month > closed if closed else month >= first) & (month <= last)
    write_table(_users(events.where(due & (month_label(F.col("received_at")) <= month)), "users_at_close"), root, version, "counts")
    commit(spark, root, version, {"events": version, "counts": version}, last)


def close_report(spark: SparkSession, raw_events: DataFrame, users: DataFrame, root: str) -> DataFrame:
    """``month, event_name, users_at_close, users_final``: published counts, and those with all events received by now.

    Only events received after the last close are read from ``raw_events``. Months and steps without users are absent.
    """
    done = commits(spark, root)
    versions, upto = [row["version"] for row in done], done[-1]["upto"]
    late = raw_events.where(F.col("received_at").isNull() | (F.col("received_at") >= _midnight_after(upto)))
    events = _stored(spark, root, versions, "events", EVENTS).unionByName(_known_events(late, users))
    return (_users(events.where(month_label(F.col("event_date")) <= upto), "users_final")
            .join(_stored(spark, root, versions, "counts", COUNTS), ["month", "event_name"], "left")
            .select("month", "event_name", F.coalesce("users_at_close", F.lit(0)).alias("users_at_close"), "users_final"))


def monthly_close(spark: SparkSession, raw_events: DataFrame, users: DataFrame, root: str, start: str, end: str) -> DataFrame:
    """Close all months from ``start`` to ``end`` that are due, and report each month and step, users or not."""
    close_months(spark, raw_events, users, root, start[:7], end[:7])
    months = spark.sql(f"SELECT explode(sequence(DATE'{start[:7]}-01', DATE'{end}', INTERVAL 1 MONTH)) AS day")
    grid = months.select(month_label(F.col("day")).alias("month"), F.explode(F.array(*map(F.lit, COUNTED))).alias("event_name"))
    return (grid.join(close_report(spark, raw_events, users, root), ["month", "event_name"], "left")
            .select("month", "event_name", F.coalesce("users_at_close", F.lit(0)).alias("users_at_close"),
                    F.coalesce("users_final", F.lit(0)).alias("users_final")))


# Reference SQL (DuckDB).
MONTHLY_CLOSE_SQL = """WITH closes AS (
    SELECT strftime(day, '%Y-%m') AS month, day + INTERVAL 1 MONTH AS closed_at
    FROM range(DATE '2024-07-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(day)),
e AS (SELECT strftime(event_date, '%Y-%m') AS month, event_name, user_id, received_at FROM user_events
      WHERE user_id IN (SELECT user_id FROM users WHERE user_id IS NOT NULL))
SELECT month, s.event_name, COUNT(DISTINCT user_id) FILTER (WHERE received_at < closed_at) AS users_at_close,
       COUNT(DISTINCT user_id) AS users_final
FROM closes CROSS JOIN (VALUES ('activated'), ('subscribed')) s(event_name) LEFT JOIN e USING (month, event_name)
GROUP BY month, s.event_name"""
