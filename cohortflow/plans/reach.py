"""Distinct users of any date range, from small daily summaries.

Distinct counts can't be added up over days, but sketches of the users can be
merged and even intersected. One theta sketch per day, channel and step is
stored; a month, a quarter or any other range merges its days and never reads
the events again. Estimates are exact for few users and off by about 1% (one
standard deviation) for many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.plans.funnel import CHANNEL, step_events
from cohortflow.sources.tables import event_is

SKETCH_BITS = 14  # 2**14 user hashes at most, 128 KB


def daily_reach(users: DataFrame, events: DataFrame, by: str = CHANNEL) -> DataFrame:
    """Per event day and channel, sketches of the users who activated and who subscribed.

    Each user enters a day once per step, so a busy account has no weight before the join.
    """
    days = step_events(events).select("user_id", "event_name", "event_date").distinct().join(users.select("user_id", by), "user_id")
    sketch = lambda step: F.theta_sketch_agg(F.when(event_is(step), F.col("user_id")), SKETCH_BITS).alias(step)
    return days.groupBy("event_date", by).agg(sketch("activated"), sketch("subscribed"))


def calendar_periods(day: Column, start: str, end: str) -> Column:
    """The month, the quarter and the whole span that ``day`` lies in, as first and last day."""
    first, last = (F.lit(d).cast("date") for d in (start, end))
    period = lambda a, b: F.struct(F.greatest(a, first).alias("period_start"), F.least(b, last).alias("period_end"))
    quarter = F.trunc(day, "QUARTER")
    return F.array(period(F.trunc(day, "MM"), F.last_day(day)), period(quarter, F.date_sub(F.add_months(quarter, 3), 1)), period(first, last))


def reach_by(daily: DataFrame, by: list[str]) -> DataFrame:
    """Estimated users per group of daily summaries who activated, subscribed, and did both."""
    merged = daily.groupBy(*by).agg(*[F.theta_union_agg(step, SKETCH_BITS).alias(step) for step in ("activated", "subscribed")])
    return merged.select(*by, *[F.theta_sketch_estimate(step).alias(step) for step in ("activated", "subscribed")],
                         F.theta_sketch_estimate(F.theta_intersection("activated", "subscribed")).alias("did_both"))


def reach_by_period(daily: DataFrame, start: str, end: str, by: str = CHANNEL) -> DataFrame:
    """``reach_by`` for every calendar month and quarter from ``start`` to ``end``, and for the whole span."""
    within = daily.where(F.col("event_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    periods = within.select("*", F.explode(calendar_periods(F.col("event_date"), start, end)).alias("period")).select("*", "period.*")
    return reach_by(periods, ["period_start", "period_end", by])


# Exact counts (DuckDB), to measure the estimates against.
EXACT_REACH_BY_PERIOD_SQL = """WITH p AS (
    SELECT CAST(d AS DATE) AS a, CAST(d + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS b
    FROM range(DATE '2024-07-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(d)
    UNION ALL SELECT CAST(d AS DATE), CAST(d + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE)
    FROM range(DATE '2024-07-01', DATE '2026-07-01', INTERVAL 3 MONTH) t(d)
    UNION ALL SELECT DATE '2024-07-01', DATE '2026-06-30'),
u AS (SELECT a, b, acquisition_channel, user_id, bool_or(event_name = 'activated') AS x, bool_or(event_name = 'subscribed') AS y
      FROM user_events JOIN users USING (user_id) JOIN p ON event_date BETWEEN a AND b
      WHERE event_name IN ('activated', 'subscribed') GROUP BY ALL)
SELECT a AS period_start, b AS period_end, acquisition_channel, COUNT(*) FILTER (WHERE x) AS activated,
       COUNT(*) FILTER (WHERE y) AS subscribed, COUNT(*) FILTER (WHERE x AND y) AS did_both
FROM u GROUP BY ALL"""
