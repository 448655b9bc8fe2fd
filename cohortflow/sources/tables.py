"""Load the raw tables into the fixed analysis schema.

The analyses work on four tables: ``users`` (one row per signed-up account),
``events`` (product events, the largest table), ``subscriptions`` (paid
subscriptions with an optional churn date) and ``costs`` (acquisition cost per
channel). Raw files may carry more columns or looser types; loading selects and
casts, and never drops, trims or case-folds a row, so the data-quality checks see
the data as delivered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names and Spark types of the analysis schema, in schema order.
USERS_COLUMNS = (
    ("user_id", "bigint"),
    ("signup_date", "date"),
    ("acquisition_channel", "string"),
)
EVENTS_COLUMNS = (
    ("event_id", "bigint"),
    ("user_id", "bigint"),
    ("event_name", "string"),
    ("event_date", "date"),
)
RAW_EVENTS_COLUMNS = EVENTS_COLUMNS + (("received_at", "timestamp_ntz"),)
SUBSCRIPTIONS_COLUMNS = (
    ("subscription_id", "bigint"),
    ("user_id", "bigint"),
    ("acquisition_channel", "string"),
    ("start_date", "date"),
    ("monthly_fee", "double"),
    ("churn_date", "date"),
)
COSTS_COLUMNS = (
    ("acquisition_channel", "string"),
    ("estimated_cac", "double"),
)

# File stem of each raw table inside a data folder.
RAW_TABLE_FILES = {
    "users": "users",
    "events": "user_events",
    "subscriptions": "subscriptions",
    "costs": "channel_costs",
}


def ddl(columns) -> str:
    """A DDL schema string such as ``"user_id bigint, signup_date date"``."""
    return ", ".join(f"{name} {kind}" for name, kind in columns)


def conform(df: DataFrame, columns) -> DataFrame:
    """Select ``columns`` from ``df`` cast to their analysis types."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns])


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{RAW_TABLE_FILES.get(table, table)}.parquet"


def read_raw(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one raw table as stored (``table`` is users, events, subscriptions or costs)."""
    return spark.read.parquet(table_path(base_dir, table))


def read_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform(read_raw(spark, base_dir, "users"), USERS_COLUMNS)


def read_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events in the analysis schema; one row per raw row, repeats and nulls kept."""
    return conform(read_raw(spark, base_dir, "events"), EVENTS_COLUMNS)


def read_raw_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events with their arrival time, as delivered."""
    return conform(read_raw(spark, base_dir, "events"), RAW_EVENTS_COLUMNS)


def read_subscriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform(read_raw(spark, base_dir, "subscriptions"), SUBSCRIPTIONS_COLUMNS)


def read_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform(read_raw(spark, base_dir, "costs"), COSTS_COLUMNS)


@dataclass(frozen=True)
class Tables:
    """The analysis tables of one snapshot."""

    users: DataFrame
    events: DataFrame
    subscriptions: DataFrame
    costs: DataFrame | None = None


def load_tables(spark: SparkSession, base_dir: str, with_costs: bool = True) -> Tables:
    """Load users, events, subscriptions (and costs) in their fixed schemas."""
    costs = read_costs(spark, base_dir) if with_costs else None
    return Tables(
        users=read_users(spark, base_dir),
        events=read_events(spark, base_dir),
        subscriptions=read_subscriptions(spark, base_dir),
        costs=costs,
    )


def event_is(name: str) -> Column:
    """True where ``event_name`` is exactly ``name`` (case-sensitive, untrimmed)."""
    return F.col("event_name") == F.lit(name)
