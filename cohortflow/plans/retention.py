"""Censored cohort retention of subscriptions.

A subscription is checked at its start date plus 0..``max_offset`` calendar
months (the day of month overflows, see ``add_months_overflowing``). A
checkpoint counts only once it has been observed, on or before ``as_of``, and
the subscription is retained there if it has not churned by then (churn strictly
after the checkpoint). Observability is decided per subscription, so the
denominator of a cohort can shrink with the offset; unobservable cells have no
row. This is a pooled censored share, not a product-limit estimate.

Scale: checkpoints are generated by ``explode`` inside the scan stage -- no join
with an offset table -- and go straight into a partially aggregated count, so
the shuffle carries one row per cohort cell and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.dates import add_months_overflowing, month_label
from cohortflow.functions.exact import pct_1dp
from cohortflow.plans.funnel import CHANNEL

RETENTION_MEASURES = ("cohort_size_observable", "retained", "retention_pct")


def retention_checkpoints(subscriptions: DataFrame, as_of: str, max_offset: int = 12) -> DataFrame:
    """One row per subscription and observed monthly checkpoint, with ``is_retained``."""
    as_of_day = F.lit(as_of).cast("date")
    start = F.col("start_date")
    # Offsets past the month of as_of can never be observed; skip generating them.
    reachable = F.months_between(F.trunc(as_of_day, "MM"), F.trunc(start, "MM")).cast("int")
    last = F.greatest(F.least(F.lit(max_offset), reachable), F.lit(0))
    expanded = subscriptions.select(
        "subscription_id", CHANNEL, "start_date", "churn_date",
        F.explode(F.sequence(F.lit(0), last)).alias("month_offset"))
    checkpoint = add_months_overflowing(start, F.col("month_offset"))
    churn = F.col("churn_date")
    return expanded.where(checkpoint <= as_of_day).select(
        "subscription_id",
        F.col("month_offset").cast("int").alias("month_offset"),
        month_label(start).alias("cohort_month"),
        CHANNEL,
        F.when(churn.isNull() | (churn > checkpoint), 1).otherwise(0).cast("int").alias("is_retained"))


def retention_by(checkpoints: DataFrame, by: Sequence[str]) -> DataFrame:
    """Observable, retained and retention percentage (1 dp) per group."""
    return (checkpoints.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("cohort_size_observable"),
                 F.sum("is_retained").cast("long").alias("retained"))
            .withColumn("retention_pct", pct_1dp(F.col("retained"), F.col("cohort_size_observable"))))


def cohort_retention(checkpoints: DataFrame) -> DataFrame:
    """The survival triangle per start month and month offset."""
    return retention_by(checkpoints, ["cohort_month", "month_offset"]).orderBy("cohort_month", "month_offset")


def stable_cohorts(retention: DataFrame, min_size: int = 15) -> DataFrame:
    """Cells with at least ``min_size`` observable subscriptions; cells are dropped one by one."""
    return retention.where(F.col("cohort_size_observable") >= min_size)


def retention_matrix(stable: DataFrame, max_offset: int = 12) -> DataFrame:
    """Cohort by offset table of retention percentages; ``m0``..``m{max_offset}`` always present."""
    offsets = list(range(max_offset + 1))
    wide = (stable.groupBy("cohort_month")
            .pivot("month_offset", offsets)
            .agg(F.first("retention_pct")))
    return wide.select("cohort_month",
                       *[F.col(str(k)).cast("double").alias(f"m{k}") for k in offsets])


def retention_by_channel(checkpoints: DataFrame, by: str = CHANNEL) -> DataFrame:
    """Retention per channel and offset, pooling start months."""
    return retention_by(checkpoints, [by, "month_offset"])


def retention_by_channel_cohort(checkpoints: DataFrame, by: str = CHANNEL) -> DataFrame:
    """The survival triangle split by channel."""
    return retention_by(checkpoints, [by, "cohort_month", "month_offset"])


def retention_by_offset(checkpoints: DataFrame) -> DataFrame:
    """One retention curve for the whole product, all cohorts pooled per offset."""
    return retention_by(checkpoints, ["month_offset"]).orderBy("month_offset")


# Reference SQL (DuckDB); the checkpoint is written with the same overflow rule.
def _checkpoints_sql(as_of: str = "2026-06-30", max_offset: int = 12) -> str:
    checkpoint = ("(CAST(date_trunc('month', s.start_date) + to_months(o.n) AS DATE)"
                  " + CAST(day(s.start_date) - 1 AS INTEGER))")
    return f"""checkpoints AS (
    SELECT s.subscription_id, CAST(o.n AS INTEGER) AS month_offset,
           strftime(s.start_date, '%Y-%m') AS cohort_month, s.acquisition_channel,
           CASE WHEN s.churn_date IS NULL OR s.churn_date > {checkpoint} THEN 1 ELSE 0 END AS is_retained
    FROM subscriptions s, range(0, {max_offset + 1}) o(n)
    WHERE {checkpoint} <= DATE '{as_of}'
)"""


def _retention_sql(group: str) -> str:
    from cohortflow.plans.sqlbits import pct_sql

    return f"""WITH {_checkpoints_sql()}
SELECT {group}, COUNT(*) AS cohort_size_observable, SUM(is_retained) AS retained,
       {pct_sql("SUM(is_retained)", "COUNT(*)")} AS retention_pct
FROM checkpoints GROUP BY {group}"""


RETENTION_CHECKPOINTS_SQL = f"""WITH {_checkpoints_sql()}
SELECT subscription_id, month_offset, cohort_month, acquisition_channel, is_retained FROM checkpoints"""
COHORT_RETENTION_SQL = _retention_sql("cohort_month, month_offset") + "\nORDER BY cohort_month, month_offset"
STABLE_COHORTS_SQL = f"SELECT * FROM ({_retention_sql('cohort_month, month_offset')}) WHERE cohort_size_observable >= 15"
RETENTION_MATRIX_SQL = ("SELECT cohort_month, "
                        + ", ".join(f"MAX(CASE WHEN month_offset = {k} THEN retention_pct END) AS m{k}"
                                    for k in range(13))
                        + f" FROM ({STABLE_COHORTS_SQL}) GROUP BY cohort_month")
RETENTION_BY_CHANNEL_SQL = _retention_sql("acquisition_channel, month_offset")
RETENTION_BY_CHANNEL_COHORT_SQL = _retention_sql("acquisition_channel, cohort_month, month_offset")
RETENTION_BY_OFFSET_SQL = _retention_sql("month_offset")
