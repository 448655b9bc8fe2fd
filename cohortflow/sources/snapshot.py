"""Cleaning raw events and storing analysis snapshots.

Each store keeps one kind of data. It is a folder of immutable versions plus an
append-only commit log::

    <root>/v=<version>/<table>/...   one Parquet folder per table
    <root>/_commits/                  one JSON row per committed version

A write goes to a brand-new version folder and is committed by appending one
row to the log once every table is written, so a write that stops part way
leaves an uncommitted folder that readers never see, and repeating a write
commits another complete copy that replaces the previous one for readers. A
version can also take unchanged tables over from the one before. No existing
file is overwritten or deleted. Old versions stay until an operator removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.operators.joins import join_to_keyed
from cohortflow.operators.numbering import number_rows
from cohortflow.plans.funnel import STEPS
from cohortflow.sources.tables import EVENTS_COLUMNS

# Reasons an event row is unfit for the funnel, in the order they are tested.
QUARANTINE_REASONS = ("null_user_id", "null_event_name", "null_event_date", "unknown_step",
                      "orphan_user", "outside_window")
COMMIT = "version string, committed_at string, tables map<string,string>, upto string"
EVENT_FIELDS = [name for name, _ in EVENTS_COLUMNS]


def dedupe_events(raw_events: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per distinct delivered row that is not in ``stored`` (all columns compared, NULLs equal).

    Copies are found by sorting, which spills in order. Nearly all events differ, so
    a hash table of them, as ``dropDuplicates`` builds, would outgrow a task's memory.
    """
    columns = raw_events.columns
    rows = raw_events.withColumn("_new", F.lit(True))
    if stored is not None:
        rows = rows.unionByName(stored.select(*columns, F.lit(False).alias("_new")))
    copies = Window.partitionBy(*columns).orderBy("_new")
    return (rows.withColumn("_copy", F.row_number().over(copies))
            .where((F.col("_copy") == 1) & F.col("_new")).select(*columns))


def _first_failure(tests: Sequence[tuple[str, Column]]) -> Column:
    reason = F.lit(None).cast("string")
    for name, failed in reversed(tests):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def known_user_flag(rows: DataFrame, users: DataFrame, flag: str = "_known_user") -> DataFrame:
    """``rows`` plus a boolean column that is true where ``user_id`` is a user."""
    keyed = users.where(F.col("user_id").isNotNull()).select("user_id", F.lit(True).alias(flag))
    return (join_to_keyed(rows, keyed, "user_id", "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def value_failure(steps: Sequence[str] = STEPS) -> Column:
    """The first quarantine reason that an event row's own values show, but for the date window."""
    return _first_failure([
        ("null_user_id", F.col("user_id").isNull()),
        ("null_event_name", F.col("event_name").isNull()),
        ("null_event_date", F.col("event_date").isNull()),
        ("unknown_step", ~F.col("event_name").isin(*steps)),
    ])


def event_failure(start: str, end: str, steps: Sequence[str] = STEPS,
                  known: str = "_known_user") -> Column:
    """The first quarantine reason an event row fails, NULL when it passes."""
    day = F.col("event_date")
    return F.coalesce(value_failure(steps), _first_failure([
        ("orphan_user", ~F.col(known)),
        ("outside_window", ~day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))),
    ]))


def classify_events(raw_events: DataFrame, users: DataFrame, start: str, end: str,
                    more: Sequence[str] = ()) -> DataFrame:
    """Distinct event rows, with the columns ``more``, and ``reason``: the first test they fail, or NULL."""
    fields = [*EVENT_FIELDS, "received_at", *more]
    # Most rows already fail on a NULL or the step name; only the others need their user.
    rows = raw_events.select(*fields, value_failure().alias("reason"))
    unfit = rows.where(F.col("reason").isNotNull())
    checked = known_user_flag(rows.where(F.col("reason").isNull()).drop("reason"), users)
    return dedupe_events(unfit.unionByName(
        checked.select(*fields, event_failure(start, end).alias("reason"))))


def quarantine_events(raw_events: DataFrame, users: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct event rows unfit for the funnel, each with the first reason it fails."""
    return (classify_events(raw_events, users, start, end)
            .where(F.col("reason").isNotNull())
            .select(*EVENT_FIELDS, "reason"))


def step_name(name: Column) -> Column:
    """``name`` without surrounding white space and with A-Z in lower case."""
    return F.translate(F.regexp_replace(name, r"^[ \t\r\n]+|[ \t\r\n]+\z", ""), ascii_uppercase, ascii_lowercase)


def repair_step_names(raw_events: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """Events whose step name is wrong only in case or surrounding white space, corrected.

    ``original_name`` keeps the name as delivered; all other names stay as they are.
    """
    name = step_name(F.col("event_name"))
    return (raw_events.withColumn("original_name", F.col("event_name"))
            .withColumn("event_name", F.when(name.isin(*steps), name).otherwise(F.col("event_name"))))


def store_classified_events(spark: SparkSession, raw_events: DataFrame, users: DataFrame, root: str,
                            start: str, end: str) -> None:
    """Store clean and quarantined events under ``root``, replacing what was there.

    Quarantined events whose step name may only be misspelt have a table of their own.
    """
    from cohortflow.session import checkpoint_dir

    checkpoint_dir(spark)
    rows = classify_events(raw_events, users, start, end).checkpoint()
    unfit = rows.where(F.col("reason").isNotNull())
    misspelt = (F.col("reason") == "unknown_step") & step_name(F.col("event_name")).isin(*STEPS)
    write_versioned(spark, {"events": rows.where(F.col("reason").isNull()).drop("reason"),
                            "misspelt": unfit.where(misspelt), "quarantine": unfit.where(~misspelt)}, root)


def read_clean_events(spark: SparkSession, root: str) -> DataFrame:
    """Stored events fit for the funnel, with those recovered from quarantine."""
    events = read_versioned(spark, root, "events").select(EVENT_FIELDS)
    if "recovered" not in committed(spark, root)["tables"]:
        return events
    return events.unionByName(read_versioned(spark, root, "recovered").select(EVENT_FIELDS))


def read_quarantined_events(spark: SparkSession, root: str) -> DataFrame:
    """Stored events that are still unfit for the funnel, each with the first reason it fails."""
    return (read_versioned(spark, root, "quarantine").unionByName(read_versioned(spark, root, "misspelt"))
            .select(*EVENT_FIELDS, "reason"))


def recover_quarantined_events(spark: SparkSession, users: DataFrame, root: str, start: str, end: str) -> DataFrame:
    """Move stored events with a misspelt step name from quarantine to the clean events; gives all recovered so far.

    Only the misspelt rows are read and stored again. Those that fail another test
    stay in quarantine, and a repeated run finds nothing left to move. ``new_step``
    tells whether the user had no clean event of that step before.
    """
    repaired = (known_user_flag(repair_step_names(read_versioned(spark, root, "misspelt")), users)
                .withColumn("reason", event_failure(start, end)).drop("_known_user"))
    fit = repaired.where(F.col("reason").isNull()).select(*EVENT_FIELDS, "original_name").distinct()
    first = "recovered" not in committed(spark, root)["tables"]
    if first or not fit.isEmpty():
        steps = ["user_id", "event_name"]
        had = (read_versioned(spark, root, "events").select(steps).join(fit.select(steps).distinct(), steps, "left_semi")
               .distinct().withColumn("_new", F.lit(False)))
        fit = (fit.join(had, steps, "left")
               .select(*EVENT_FIELDS, "original_name", F.coalesce("_new", F.lit(True)).alias("new_step")))
        if not first:
            fit = fit.unionByName(read_versioned(spark, root, "recovered"))
        left = (repaired.where(F.col("reason").isNotNull())
                .withColumn("event_name", F.col("original_name")).withColumn("reason", F.lit("unknown_step")).drop("original_name"))
        write_versioned(spark, {"recovered": fit, "misspelt": left}, root, keep=["events", "quarantine"])
    return read_versioned(spark, root, "recovered")


def step_order(steps: Sequence[str] = STEPS) -> Column:
    """Rank of the event name: funnel steps in order, then every other name."""
    rank = F.lit(len(steps))
    for i, step in reversed(list(enumerate(steps))):
        rank = F.when(F.col("event_name") == step, F.lit(i)).otherwise(rank)
    return rank


def assign_event_ids(raw_events: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """Renumber distinct, complete event rows 1..N by user, date, step, name and raw id."""
    rows = (dedupe_events(raw_events)
            .where(F.col("user_id").isNotNull() & F.col("event_name").isNotNull()
                   & F.col("event_date").isNotNull())
            .select(F.col("event_id").alias("source_event_id"), "user_id", "event_name", "event_date")
            .withColumn("_step", step_order(steps)))
    numbered = number_rows(rows, [F.col("user_id"), F.col("event_date"), F.col("_step"),
                                  F.col("event_name"), F.col("source_event_id")], "event_id")
    return numbered.select("event_id", "source_event_id", "user_id", "event_name", "event_date")


# Snapshot store ---------------------------------------------------------------------

def _commit_log(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def new_version() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:12]}"


def version_path(root: str, version: str, table: str) -> str:
    return f"{root.rstrip('/')}/v={version}/{table}"


def write_table(frame: DataFrame, root: str, version: str, table: str, partition_by: Sequence[str] = ()) -> None:
    """Write one table of a version; readers see it once the version is committed."""
    frame.write.partitionBy(*partition_by).parquet(version_path(root, version, table))


def commit(spark: SparkSession, root: str, version: str, tables: Mapping[str, str], upto: str | None = None) -> None:
    """Make a version visible: ``tables`` names the version folder that holds each table.

    ``upto`` can say how far the input was read.
    """
    row = [(version, dt.datetime.now(dt.timezone.utc).isoformat(), dict(tables), upto)]
    spark.createDataFrame(row, COMMIT).coalesce(1).write.mode("append").json(_commit_log(root))


def commits(spark: SparkSession, root: str) -> list[Row]:
    """All committed versions of a store, oldest first; none if nothing was stored yet."""
    try:
        log = spark.read.schema(COMMIT).json(_commit_log(root))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return log.orderBy("version").collect()  # one small row per write


def committed(spark: SparkSession, root: str) -> Row | None:
    """The newest committed version of a store, or None."""
    return (commits(spark, root) or [None])[-1]


def write_versioned(spark: SparkSession, frames: Mapping[str, DataFrame], root: str,
                    partition_by: Mapping[str, Sequence[str]] | None = None, keep: Sequence[str] = (),
                    upto: str | None = None) -> str:
    """Write every frame into a new version folder, then commit it; returns the version.

    The tables named by ``keep`` are taken over from the version before.
    """
    version = new_version()
    for name, frame in frames.items():
        write_table(frame, root, version, name, (partition_by or {}).get(name, ()))
    before = committed(spark, root)["tables"] if keep else {}
    commit(spark, root, version, {name: before[name] for name in keep} | dict.fromkeys(frames, version), upto)
    return version


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The name of the newest committed version of a store, or None."""
    newest = committed(spark, root)
    return newest and newest["version"]


def read_versioned(spark: SparkSession, root: str, table: str, version: str | None = None) -> DataFrame:
    """One table of a committed version (the newest by default)."""
    if version is None:
        newest = committed(spark, root)
        if newest is None:
            raise FileNotFoundError(f"nothing was stored under {root}")
        version = newest["tables"][table]
    return spark.read.parquet(version_path(root, version, table))


def write_snapshot(spark: SparkSession, frames: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Store the analysis tables as a new snapshot; returns rows written per table."""
    version = write_versioned(spark, frames, root)
    counts = [read_versioned(spark, root, name, version)
              .select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_written"))
              for name in frames]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def flag_key_conflicts(rows: DataFrame, key: str, among: DataFrame | None = None, flag: str = "_conflict") -> DataFrame:
    """``rows`` plus ``flag``: true where another row of ``among`` has the same non-NULL ``key``.

    ``among`` holds ``rows`` and is the same table by default.

    Keys are counted with a partially aggregated ``groupBy`` (a dominant key
    collapses map-side), and only keys held more than once are joined back
    through the skew-safe join. Rows with a NULL key never enter a shuffle
    keyed on it, so they cannot pile up in one task.
    """
    present = rows.where(F.col(key).isNotNull())
    shared = ((present if among is None else among.where(F.col(key).isNotNull()))
              .groupBy(key).agg(F.count(F.lit(1)).alias("_holders"))
              .where(F.col("_holders") > 1).select(key, F.lit(True).alias(flag)))
    flagged = join_to_keyed(present, shared, key, "left")
    missing = rows.where(F.col(key).isNull()).withColumn(flag, F.lit(None).cast("boolean"))
    return (flagged.unionByName(missing)
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def ingest_snapshot(spark: SparkSession, raw_users: DataFrame, raw_events: DataFrame,
                    raw_subscriptions: DataFrame, snapshot_root: str, quarantine_root: str,
                    start: str, end: str, steps: Sequence[str] = STEPS) -> DataFrame:
    """Type, de-duplicate and validate the raw tables, then store the clean snapshot.

    Kept rows go to ``snapshot_root`` and rejected rows, each with the first
    reason it fails, to ``quarantine_root``; both are committed as new versions.
    Rows sharing a key with a different row are all rejected. Returns, per
    table, rows read, repeats dropped, rows kept and rows rejected.
    """
    from cohortflow.session import checkpoint_dir

    checkpoint_dir(spark)
    users = flag_key_conflicts(raw_users.dropDuplicates(), "user_id")
    users = users.withColumn("reason", _first_failure([
        ("null_user_id", F.col("user_id").isNull()),
        ("null_signup_date", F.col("signup_date").isNull()),
        ("null_acquisition_channel", F.col("acquisition_channel").isNull()),
        ("duplicate_key", F.col("_conflict")),
    ])).drop("_conflict").checkpoint()
    kept_users = users.where(F.col("reason").isNull()).select("user_id")

    # Most events already fail on a NULL or the step name; only the others need their user.
    events = dedupe_events(raw_events).withColumn("reason", F.coalesce(
        _first_failure([("null_event_id", F.col("event_id").isNull())]), value_failure(steps))).checkpoint()
    fit = known_user_flag(events.where(F.col("reason").isNull()).drop("reason"), kept_users)
    fit = flag_key_conflicts(fit, "event_id", events).withColumn("reason", _first_failure([
        ("duplicate_key", F.col("_conflict")),
        ("unknown_user", ~F.col("_known_user")),
    ])).drop("_known_user", "_conflict").checkpoint()
    events = events.where(F.col("reason").isNotNull()).unionByName(fit)

    subs = flag_key_conflicts(known_user_flag(raw_subscriptions, kept_users).dropDuplicates(),
                              "subscription_id")
    subs = subs.withColumn("reason", _first_failure([
        ("null_subscription_id", F.col("subscription_id").isNull()),
        ("null_user_id", F.col("user_id").isNull()),
        ("null_acquisition_channel", F.col("acquisition_channel").isNull()),
        ("null_start_date", F.col("start_date").isNull()),
        ("null_monthly_fee", F.col("monthly_fee").isNull()),
        ("duplicate_key", F.col("_conflict")),
        ("unknown_user", ~F.col("_known_user")),
    ])).drop("_known_user", "_conflict").checkpoint()

    classified = {"users": (raw_users, users), "events": (raw_events, events),
                  "subscriptions": (raw_subscriptions, subs)}
    write_versioned(spark, {name: df.where(F.col("reason").isNull()).drop("reason")
                            for name, (_, df) in classified.items()}, snapshot_root, {"events": ["event_name"]})
    write_versioned(spark, {name: df.where(F.col("reason").isNotNull())
                            for name, (_, df) in classified.items()}, quarantine_root)

    summaries = []
    for name, (raw, df) in classified.items():
        read = raw.select(F.count(F.lit(1)).alias("rows_read")).scalar()
        summaries.append(df.agg(
            F.count(F.lit(1)).alias("_distinct"),
            F.count_if(F.col("reason").isNull()).alias("rows_kept"),
        ).select(F.lit(name).alias("table_name"), read.alias("rows_read"),
                 (read - F.col("_distinct")).alias("duplicates_dropped"),
                 "rows_kept", (F.col("_distinct") - F.col("rows_kept")).alias("rows_rejected")))
    result = summaries[0]
    for part in summaries[1:]:
        result = result.unionByName(part)
    return result


# Reference SQL (DuckDB).
RECOVER_QUARANTINED_EVENTS_SQL = """WITH fit AS (
    SELECT DISTINCT event_id, user_id, event_name, event_date,
           translate(trim(event_name, chr(32) || chr(9) || chr(10) || chr(13)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS step
    FROM user_events WHERE user_id IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
      AND event_date BETWEEN DATE '2024-07-01' AND DATE '2026-06-30')
SELECT event_id, user_id, step AS event_name, event_date, event_name AS original_name,
       NOT EXISTS (SELECT 1 FROM fit c WHERE c.user_id = f.user_id AND c.event_name = f.step) AS new_step
FROM fit f WHERE step IN ('signup', 'activated', 'subscribed') AND step <> event_name"""
LOAD_TABLES_SQL = "SELECT event_id, user_id, event_name, event_date FROM user_events"
DEDUPE_EVENTS_SQL = "SELECT DISTINCT * FROM user_events"
QUARANTINE_EVENTS_SQL = """SELECT event_id, user_id, event_name, event_date,
       CASE WHEN user_id IS NULL THEN 'null_user_id'
            WHEN event_name IS NULL THEN 'null_event_name'
            WHEN event_date IS NULL THEN 'null_event_date'
            WHEN event_name NOT IN ('signup', 'activated', 'subscribed') THEN 'unknown_step'
            WHEN user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) THEN 'orphan_user'
            WHEN event_date NOT BETWEEN DATE '2024-07-01' AND DATE '2026-06-30' THEN 'outside_window'
       END AS reason
FROM (SELECT DISTINCT * FROM user_events)
WHERE reason IS NOT NULL"""
ASSIGN_EVENT_IDS_SQL = """SELECT ROW_NUMBER() OVER (ORDER BY user_id, event_date,
           CASE event_name WHEN 'signup' THEN 0 WHEN 'activated' THEN 1 WHEN 'subscribed' THEN 2 ELSE 3 END,
           event_name COLLATE "binary", event_id) AS event_id,
       event_id AS source_event_id, user_id, event_name, event_date
FROM (SELECT DISTINCT * FROM user_events)
WHERE user_id IS NOT NULL AND event_name IS NOT NULL AND event_date IS NOT NULL"""
WRITE_SNAPSHOT_SQL = """SELECT 'users' AS table_name, COUNT(*) AS rows_written FROM users
UNION ALL SELECT 'events', COUNT(*) FROM user_events
UNION ALL SELECT 'subscriptions', COUNT(*) FROM subscriptions"""
INGEST_SNAPSHOT_SQL = """WITH u AS (SELECT DISTINCT * FROM users),
uk AS (SELECT *, signup_date IS NOT NULL AND acquisition_channel IS NOT NULL AND user_id IS NOT NULL
                 AND COUNT(*) OVER (PARTITION BY user_id) = 1 AS kept FROM u),
ku AS (SELECT user_id FROM uk WHERE kept),
e AS (SELECT DISTINCT * FROM user_events),
ek AS (SELECT *, event_id IS NOT NULL AND user_id IS NOT NULL AND event_name IS NOT NULL
                 AND event_date IS NOT NULL AND event_name IN ('signup', 'activated', 'subscribed')
                 AND COUNT(*) OVER (PARTITION BY event_id) = 1
                 AND user_id IN (SELECT user_id FROM ku) AS kept FROM e),
s AS (SELECT DISTINCT * FROM subscriptions),
sk AS (SELECT *, subscription_id IS NOT NULL AND user_id IS NOT NULL AND acquisition_channel IS NOT NULL
                 AND start_date IS NOT NULL AND monthly_fee IS NOT NULL
                 AND COUNT(*) OVER (PARTITION BY subscription_id) = 1
                 AND user_id IN (SELECT user_id FROM ku) AS kept FROM s)
SELECT 'users' AS table_name, (SELECT COUNT(*) FROM users) AS rows_read,
       (SELECT COUNT(*) FROM users) - COUNT(*) AS duplicates_dropped,
       COUNT(*) FILTER (WHERE kept) AS rows_kept, COUNT(*) FILTER (WHERE NOT kept) AS rows_rejected FROM uk
UNION ALL
SELECT 'events', (SELECT COUNT(*) FROM user_events), (SELECT COUNT(*) FROM user_events) - COUNT(*),
       COUNT(*) FILTER (WHERE kept), COUNT(*) FILTER (WHERE NOT kept) FROM ek
UNION ALL
SELECT 'subscriptions', (SELECT COUNT(*) FROM subscriptions), (SELECT COUNT(*) FROM subscriptions) - COUNT(*),
       COUNT(*) FILTER (WHERE kept), COUNT(*) FILTER (WHERE NOT kept) FROM sk"""
