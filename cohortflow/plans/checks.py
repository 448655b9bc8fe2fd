"""Data-quality checks on the raw tables and on analysis results.

Each check returns the offending rows, so an empty result is a pass and a
failure says exactly where to look. Parquet enforces none of the schema's
constraints (keys, NOT NULL, allowed step names, references to users), so they
are checked here; the result checks guard the funnel and retention outputs.

Scale: checks aggregate first (per key, per user, per user and day), so no
shuffle of raw rows meets a hot key; events are joined only to the ids of
unknown users.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.joins import join_to_keyed
from cohortflow.plans.funnel import CHANNEL, STEPS
from cohortflow.sources.snapshot import dedupe_events
from cohortflow.sources.tables import event_is

# Required (NOT NULL) columns of each table, in schema order.
REQUIRED_COLUMNS = {
    "users": ("user_id", "signup_date", "acquisition_channel"),
    "user_events": ("event_id", "user_id", "event_name", "event_date"),
    "subscriptions": ("subscription_id", "user_id", "acquisition_channel", "start_date", "monthly_fee"),
}
# Primary key of each table.
PRIMARY_KEYS = {"users": "user_id", "user_events": "event_id", "subscriptions": "subscription_id"}


def duplicate_keys(df: DataFrame, key: str, table: str) -> DataFrame:
    """Key values held by two or more rows (exact repeats included); NULL keys skipped."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1)
            .select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("key_value"), "n_rows"))


def check_unique_keys(users: DataFrame, events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    return (duplicate_keys(users, "user_id", "users")
            .unionByName(duplicate_keys(events, "event_id", "user_events"))
            .unionByName(duplicate_keys(subscriptions, "subscription_id", "subscriptions")))


def null_required(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any of ``columns``; ``null_columns`` lists them in order."""
    any_null = F.lit(False)
    for name in columns:
        any_null = any_null | F.col(name).isNull()
    listed = F.concat_ws(",", *[F.when(F.col(name).isNull(), F.lit(name)) for name in columns])
    return df.where(any_null).select(F.lit(table).alias("table_name"),
                                     F.col(columns[0]).cast("long").alias("row_id"),
                                     listed.alias("null_columns"))


def check_required(users: DataFrame, events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    return (null_required(users, "users", REQUIRED_COLUMNS["users"])
            .unionByName(null_required(events, "user_events", REQUIRED_COLUMNS["user_events"]))
            .unionByName(null_required(subscriptions, "subscriptions", REQUIRED_COLUMNS["subscriptions"])))


def unknown_step(steps: Sequence[str] = STEPS) -> Column:
    """A non-NULL event name that is not exactly one of the steps."""
    return F.col("event_name").isNotNull() & ~F.col("event_name").isin(*steps)


def check_event_names(events: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    return events.where(unknown_step(steps)).select("event_id", "user_id", "event_name")


def outside_window(start: str, end: str) -> Column:
    day = F.col("event_date")
    return day.isNotNull() & ~day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def check_event_window(events: DataFrame, start: str, end: str) -> DataFrame:
    return events.where(outside_window(start, end)).select("event_id", "user_id", "event_name", "event_date")


def orphans(child: DataFrame, users: DataFrame, table: str, row_id: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL user_id is not a user.

    Unknown ids are found among the distinct ids first; only their rows are then fetched,
    without sending all rows of a dominant account to one task.
    """
    rows = child.where(F.col("user_id").isNotNull()).select(row_id, "user_id")
    unknown = rows.select("user_id").distinct().join(users.select("user_id"), "user_id", "left_anti")
    return join_to_keyed(rows, unknown, "user_id", "inner").select(
        F.lit(table).alias("table_name"), F.col(row_id).cast("long").alias("row_id"), "user_id")


def check_orphans(users: DataFrame, events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    return (orphans(events, users, "user_events", "event_id")
            .unionByName(orphans(subscriptions, users, "subscriptions", "subscription_id")))


def steps_reached(steps: Sequence[str] = STEPS) -> list[Column]:
    """Aggregates telling whether any event of a group names each step."""
    return [F.coalesce(F.max(event_is(step)), F.lit(False)).alias(f"_has_{i}") for i, step in enumerate(steps)]


def missing_step(steps: Sequence[str] = STEPS) -> Column:
    """The earliest step lacking that comes before some step reached, from ``steps_reached``."""
    has = [F.col(f"_has_{i}") for i in range(len(steps))]
    missing = F.lit(None).cast("string")
    for i in reversed(range(len(steps) - 1)):
        later = F.lit(False)
        for j in range(i + 1, len(steps)):
            later = later | has[j]
        missing = F.when(~has[i] & later, F.lit(steps[i])).otherwise(missing)
    return missing


def check_skipped_steps(events: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """Users with a step but without an earlier one; ``missing_step`` is the earliest missing."""
    reached = (events.where(F.col("user_id").isNotNull() & F.col("event_name").isin(*steps))
               .groupBy("user_id").agg(*steps_reached(steps)))
    return reached.select("user_id", missing_step(steps).alias("missing_step")).where(F.col("missing_step").isNotNull())


def check_subscription_starts(subscriptions: DataFrame, events: DataFrame) -> DataFrame:
    """Subscriptions with no ``subscribed`` event of the same user on their start date."""
    starts = (events.where(event_is("subscribed") & F.col("user_id").isNotNull()
                           & F.col("event_date").isNotNull())
              .select("user_id", F.col("event_date").alias("start_date")).distinct())
    return (subscriptions.select("subscription_id", "user_id", "start_date")
            .join(starts, ["user_id", "start_date"], "left_anti")
            .select("subscription_id", "user_id", "start_date"))


PCT_COLUMNS = ("activation_rate_pct", "subscribe_given_activated_pct", "overall_conversion_pct")


def check_result_bounds(funnel: DataFrame, by: str = CHANNEL) -> DataFrame:
    """Funnel rows whose counts rise down the funnel or whose percentages leave 0..100."""
    out_of_range = F.lit(False)
    for name in PCT_COLUMNS:
        out_of_range = out_of_range | (F.col(name).isNotNull() & ((F.col(name) < 0) | (F.col(name) > 100)))
    rules = F.array(
        F.when(F.col("activated") > F.col("signups"), F.lit("activated_above_signups")),
        F.when(F.col("subscribed") > F.col("activated"), F.lit("subscribed_above_activated")),
        F.when(out_of_range, F.lit("pct_out_of_range")))
    return (funnel.select(by, F.explode(rules).alias("problem"))
            .where(F.col("problem").isNotNull()))


def check_retention_monotonic(retention: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Cells whose retention rises above the previous observed offset of the cohort (a warning)."""
    previous = F.lag("retention_pct").over(Window.partitionBy("cohort_month").orderBy("month_offset"))
    return (retention.select("cohort_month", "month_offset", previous.alias("previous_pct"), "retention_pct")
            .where(F.col("retention_pct") > F.col("previous_pct") + tolerance))


def check_churn_order(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions that end before they start."""
    return subscriptions.where(F.col("churn_date") < F.col("start_date")).select(
        "subscription_id", "start_date", "churn_date",
        F.datediff("start_date", "churn_date").alias("days_negative"))


def check_channel_consistency(subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Subscriptions whose channel text differs from their user's signup channel."""
    user_channels = users.select("user_id", F.col(CHANNEL).alias("user_channel"))
    subs = subscriptions.select("subscription_id", "user_id", F.col(CHANNEL).alias("subscription_channel"))
    joined = subs.join(user_channels, "user_id")
    return joined.where(~F.col("subscription_channel").eqNullSafe(F.col("user_channel"))).select(
        "subscription_id", "user_id", "subscription_channel", "user_channel")


def validation_summary(users: DataFrame, events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """How many offending rows (keys for duplicates, users for skipped steps) each check finds.

    Checks of single event rows share one pass over the events, and so do those per user.
    """
    def counted(found: DataFrame, **checks: Column) -> DataFrame:
        return found.agg(*[F.coalesce(check, F.lit(0)).cast("long").alias(name) for name, check in checks.items()]).select(
            F.inline(F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("offending")) for name in checks])))

    def incomplete(table: str) -> Column:
        return F.count_if(reduce(or_, [F.col(name).isNull() for name in REQUIRED_COLUMNS[table]]))

    rows = F.count(F.lit(1))
    known = users.where(F.col("user_id").isNotNull()).select("user_id", F.lit(True).alias("_known")).distinct()
    per_user = (events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(rows.alias("_rows"), *steps_reached())
                .join(known, "user_id", "left"))
    parts = [
        counted(duplicate_keys(events, "event_id", "user_events"), duplicate_event_ids=rows),
        counted(duplicate_keys(users, "user_id", "users"), duplicate_user_ids=rows),
        counted(duplicate_keys(subscriptions, "subscription_id", "subscriptions"), duplicate_subscription_ids=rows),
        counted(events, null_required=incomplete("user_events"), unknown_event_names=F.count_if(unknown_step())),
        counted(users, null_required=incomplete("users")),
        counted(subscriptions, null_required=incomplete("subscriptions")),
        counted(per_user, orphan_events=F.sum(F.when(F.col("_known").isNull(), F.col("_rows"))),
                skipped_steps=F.count(missing_step())),
        counted(orphans(subscriptions, users, "subscriptions", "subscription_id"), orphan_subscriptions=rows),
        counted(check_subscription_starts(subscriptions, events), unmatched_subscription_starts=rows),
    ]
    return (reduce(DataFrame.unionByName, parts).groupBy("check_name").agg(F.sum("offending").alias("offending"))
            .withColumn("passed", F.col("offending") == 0))


def late_event_report(raw_events: DataFrame, late_days: int = 7) -> DataFrame:
    """Per event day: distinct rows, rows that arrived more than ``late_days`` days late,
    and the longest delay in whole days."""
    rows = dedupe_events(raw_events.where(F.col("event_date").isNotNull()))
    late_from = F.date_add(F.col("event_date"), late_days + 1).cast("timestamp_ntz")
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("received_at") >= late_from).alias("late_rows"),
        F.max(F.datediff(F.to_date("received_at"), F.col("event_date"))).cast("int").alias("max_delay_days"))


# Reference SQL (DuckDB).
CHECK_UNIQUE_KEYS_SQL = """SELECT 'users' AS table_name, user_id AS key_value, COUNT(*) AS n_rows
FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'user_events', event_id, COUNT(*) FROM user_events WHERE event_id IS NOT NULL
GROUP BY event_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'subscriptions', subscription_id, COUNT(*) FROM subscriptions WHERE subscription_id IS NOT NULL
GROUP BY subscription_id HAVING COUNT(*) > 1"""


def _null_sql(table: str) -> str:
    cols = REQUIRED_COLUMNS[table]
    listed = " || ".join(f"CASE WHEN {c} IS NULL THEN '{c},' ELSE '' END" for c in cols)
    cond = " OR ".join(f"{c} IS NULL" for c in cols)
    return (f"SELECT '{table}' AS table_name, {cols[0]} AS row_id, rtrim({listed}, ',') AS null_columns "
            f"FROM {table} WHERE {cond}")


CHECK_REQUIRED_SQL = "\nUNION ALL\n".join(_null_sql(t) for t in REQUIRED_COLUMNS)
CHECK_EVENT_NAMES_SQL = """SELECT event_id, user_id, event_name FROM user_events
WHERE event_name IS NOT NULL AND event_name NOT IN ('signup', 'activated', 'subscribed')"""
CHECK_EVENT_WINDOW_SQL = """SELECT event_id, user_id, event_name, event_date FROM user_events
WHERE event_date IS NOT NULL AND event_date NOT BETWEEN DATE '2024-07-01' AND DATE '2026-06-30'"""
CHECK_ORPHANS_SQL = """SELECT 'user_events' AS table_name, event_id AS row_id, user_id FROM user_events e
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = e.user_id)
UNION ALL
SELECT 'subscriptions', subscription_id, user_id FROM subscriptions s
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = s.user_id)"""
CHECK_SKIPPED_STEPS_SQL = """WITH f AS (
    SELECT user_id, bool_or(event_name = 'signup') AS s, bool_or(event_name = 'activated') AS a,
           bool_or(event_name = 'subscribed') AS b
    FROM user_events WHERE user_id IS NOT NULL AND event_name IN ('signup', 'activated', 'subscribed')
    GROUP BY user_id)
SELECT user_id, CASE WHEN NOT s AND (a OR b) THEN 'signup' ELSE 'activated' END AS missing_step
FROM f WHERE (NOT s AND (a OR b)) OR (NOT a AND b)"""
CHECK_SUBSCRIPTION_STARTS_SQL = """SELECT subscription_id, user_id, start_date FROM subscriptions s
WHERE NOT EXISTS (SELECT 1 FROM user_events e WHERE e.user_id = s.user_id
                  AND e.event_name = 'subscribed' AND e.event_date = s.start_date)"""
CHECK_CHURN_ORDER_SQL = """SELECT subscription_id, start_date, churn_date,
       CAST(date_diff('day', churn_date, start_date) AS INTEGER) AS days_negative
FROM subscriptions WHERE churn_date < start_date"""
CHECK_CHANNEL_CONSISTENCY_SQL = """SELECT s.subscription_id, s.user_id, s.acquisition_channel AS subscription_channel,
       u.acquisition_channel AS user_channel
FROM subscriptions s JOIN users u ON u.user_id = s.user_id
WHERE s.acquisition_channel IS DISTINCT FROM u.acquisition_channel"""
LATE_EVENT_REPORT_SQL = """SELECT event_date, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE received_at >= CAST(event_date + 8 AS TIMESTAMP)) AS late_rows,
       CAST(MAX(date_diff('day', event_date, CAST(received_at AS DATE))) AS INTEGER) AS max_delay_days
FROM (SELECT DISTINCT * FROM user_events) WHERE event_date IS NOT NULL GROUP BY event_date"""


def _result_bounds_sql() -> str:
    from cohortflow.plans.funnel import FUNNEL_BY_CHANNEL_SQL

    pct = " OR ".join(f"({c} < 0 OR {c} > 100)" for c in PCT_COLUMNS)
    return f"""WITH f AS ({FUNNEL_BY_CHANNEL_SQL})
SELECT acquisition_channel, 'activated_above_signups' AS problem FROM f WHERE activated > signups
UNION ALL SELECT acquisition_channel, 'subscribed_above_activated' FROM f WHERE subscribed > activated
UNION ALL SELECT acquisition_channel, 'pct_out_of_range' FROM f WHERE {pct}"""


def _monotonic_sql() -> str:
    from cohortflow.plans.retention import COHORT_RETENTION_SQL

    return f"""SELECT * FROM (
    SELECT cohort_month, month_offset,
           LAG(retention_pct) OVER (PARTITION BY cohort_month ORDER BY month_offset) AS previous_pct,
           retention_pct
    FROM ({COHORT_RETENTION_SQL})) WHERE retention_pct > previous_pct + 1e-9"""


CHECK_RESULT_BOUNDS_SQL = _result_bounds_sql()
CHECK_RETENTION_MONOTONIC_SQL = _monotonic_sql()
VALIDATION_SUMMARY_SQL = f"""SELECT check_name, offending, offending = 0 AS passed FROM (
    SELECT 'duplicate_event_ids' AS check_name,
           (SELECT COUNT(*) FROM (SELECT event_id FROM user_events WHERE event_id IS NOT NULL
                                  GROUP BY event_id HAVING COUNT(*) > 1)) AS offending
    UNION ALL SELECT 'duplicate_user_ids', (SELECT COUNT(*) FROM (SELECT user_id FROM users
        WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1))
    UNION ALL SELECT 'duplicate_subscription_ids', (SELECT COUNT(*) FROM (SELECT subscription_id
        FROM subscriptions WHERE subscription_id IS NOT NULL GROUP BY subscription_id HAVING COUNT(*) > 1))
    UNION ALL SELECT 'null_required', (SELECT COUNT(*) FROM ({CHECK_REQUIRED_SQL}))
    UNION ALL SELECT 'unknown_event_names', (SELECT COUNT(*) FROM ({CHECK_EVENT_NAMES_SQL}))
    UNION ALL SELECT 'orphan_events', (SELECT COUNT(*) FROM ({CHECK_ORPHANS_SQL}) WHERE table_name = 'user_events')
    UNION ALL SELECT 'orphan_subscriptions', (SELECT COUNT(*) FROM ({CHECK_ORPHANS_SQL})
        WHERE table_name = 'subscriptions')
    UNION ALL SELECT 'skipped_steps', (SELECT COUNT(*) FROM ({CHECK_SKIPPED_STEPS_SQL}))
    UNION ALL SELECT 'unmatched_subscription_starts', (SELECT COUNT(*) FROM ({CHECK_SUBSCRIPTION_STARTS_SQL})))"""
