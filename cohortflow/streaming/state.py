"""Stateful streaming results: per-user step dates, the channel funnel, daily step counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortflow.functions.exact import pct_1dp
from cohortflow.operators.joins import join_on_null_safe_key
from cohortflow.plans.funnel import CHANNEL, STEPS, step_events
from cohortflow.sources.snapshot import write_versioned
from cohortflow.sources.tables import event_is
from cohortflow.streaming.source import keep_largest, read_largest, start

STEP_DATES_SCHEMA = "user_id bigint, activated_date date, subscribed_date date"


def start_step_dates_upsert(events: DataFrame, store: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Merge each batch's latest step dates per user into the store at ``store``.

    The streaming state keeps each user's latest dates; every batch passes on the
    users it changed.
    """
    latest = (step_events(events).groupBy("user_id")
              .agg(F.max(F.when(event_is("activated"), F.col("event_date"))).alias("activated_date"),
                   F.max(F.when(event_is("subscribed"), F.col("event_date"))).alias("subscribed_date")))
    writer = latest.writeStream.outputMode("update").foreachBatch(keep_largest(store, STEP_DATES_SCHEMA, ["user_id"]))
    return start(writer, checkpoint, available_now)


def read_step_dates(spark: SparkSession, store: str, users: DataFrame) -> DataFrame:
    """The stored table keyed by user: one row per user, latest date of each step."""
    merged = read_largest(spark, store, STEP_DATES_SCHEMA, ["user_id"])
    return (users.select("user_id", CHANNEL, "signup_date").join(merged, "user_id", "left")
            .select("user_id", CHANNEL, "signup_date", "activated_date", "subscribed_date"))


FUNNEL_CHANGES_SCHEMA = f"{CHANNEL} string, activated bigint, subscribed bigint"


def _funnel_result(signups: DataFrame, latest: DataFrame) -> DataFrame:
    joined = join_on_null_safe_key(signups, latest, CHANNEL)
    counts = joined.select(CHANNEL, "signups",
                           F.coalesce(F.col("activated"), F.lit(0)).cast("long").alias("activated"),
                           F.coalesce(F.col("subscribed"), F.lit(0)).cast("long").alias("subscribed"))
    return counts.select(
        "*",
        pct_1dp(F.col("activated"), F.col("signups")).alias("activation_rate_pct"),
        pct_1dp(F.col("subscribed"), F.col("activated")).alias("subscribe_given_activated_pct"),
        pct_1dp(F.col("subscribed"), F.col("signups")).alias("overall_conversion_pct"))


def start_funnel_by_channel(events: DataFrame, users: DataFrame, output: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep the per-channel funnel current as events arrive.

    The first row of each (user, step) passes deduplication -- later and
    repeated rows of the same step are dropped there, which is exactly set
    membership -- and is counted in its user's channel. ``output/counts`` keeps the
    counts, and after each batch a new version in ``output/results`` replaces the
    result table.
    """
    users = users.select("user_id", CHANNEL)
    signups = users.groupBy(CHANNEL).agg(F.count(F.lit(1)).alias("signups"))
    firsts = step_events(events).select("user_id", "event_name").dropDuplicates(["user_id", "event_name"])
    counts = (firsts.join(users, "user_id")
              .groupBy(CHANNEL)
              .agg(F.count_if(event_is("activated")).alias("activated"),
                   F.count_if(event_is("subscribed")).alias("subscribed")))
    keep = keep_largest(f"{output}/counts", FUNNEL_CHANGES_SCHEMA, [CHANNEL])

    def publish(batch: DataFrame, batch_id: int) -> None:
        keep(batch, batch_id)
        latest = read_largest(batch.sparkSession, f"{output}/counts", FUNNEL_CHANGES_SCHEMA, [CHANNEL])
        write_versioned(batch.sparkSession, {"funnel": _funnel_result(signups, latest)}, f"{output}/results", upto=str(batch_id))

    writer = counts.writeStream.outputMode("update").foreachBatch(publish)
    return start(writer, checkpoint, available_now)


def read_funnel_by_channel(spark: SparkSession, output: str, users: DataFrame) -> DataFrame:
    """The funnel as of the latest completed batch (from signups alone before any batch)."""
    signups = users.groupBy(CHANNEL).agg(F.count(F.lit(1)).alias("signups"))
    latest = read_largest(spark, f"{output}/counts", FUNNEL_CHANGES_SCHEMA, [CHANNEL])
    return _funnel_result(signups, latest).orderBy(F.col("overall_conversion_pct").desc(),
                                                    F.col(CHANNEL).asc_nulls_last())


DAY_KEY = ("event_date", "event_name")
DAY_ROWS = "event_date date, event_name string, {} bigint"


def start_daily_step_counts(events: DataFrame, output: str, checkpoint: str,
                            available_now: bool = True) -> list[StreamingQuery]:
    """Distinct rows and distinct users per event day and step, updated by late rows.

    Two queries over the same stream: one counts distinct rows, one distinct
    users; each updates the stored day rows that a batch touched.
    """
    rows = step_events(events, STEPS)
    distinct_rows = (rows.dropDuplicates().groupBy(*DAY_KEY)
                     .agg(F.count(F.lit(1)).alias("n_rows")))
    distinct_users = (rows.dropDuplicates([*DAY_KEY, "user_id"]).groupBy(*DAY_KEY)
                      .agg(F.count(F.lit(1)).alias("n_users")))
    return [
        start(distinct_rows.writeStream.outputMode("update").foreachBatch(keep_largest(f"{output}/rows", DAY_ROWS.format("n_rows"), DAY_KEY)),
              f"{checkpoint}/rows", available_now),
        start(distinct_users.writeStream.outputMode("update").foreachBatch(keep_largest(f"{output}/users", DAY_ROWS.format("n_users"), DAY_KEY)),
              f"{checkpoint}/users", available_now),
    ]


def read_daily_step_counts(spark: SparkSession, output: str) -> DataFrame:
    """The stored row of each day and step."""
    n_rows = read_largest(spark, f"{output}/rows", DAY_ROWS.format("n_rows"), DAY_KEY)
    n_users = read_largest(spark, f"{output}/users", DAY_ROWS.format("n_users"), DAY_KEY)
    return n_users.join(n_rows, list(DAY_KEY), "full").select(
        *DAY_KEY, F.coalesce("n_users", F.lit(0)).alias("n_users"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


# Reference SQL (DuckDB) for the final daily step counts over the whole table.
DAILY_STEP_COUNTS_SQL = """SELECT event_date, event_name, COUNT(DISTINCT user_id) AS n_users, COUNT(*) AS n_rows
FROM (SELECT DISTINCT * FROM user_events)
WHERE user_id IS NOT NULL AND event_date IS NOT NULL AND event_name IN ('signup', 'activated', 'subscribed')
GROUP BY event_date, event_name"""
