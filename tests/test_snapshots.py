"""Snapshot store round trips, repeated writes and stopped writes."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from cohortflow import jobs
from cohortflow.session import store_path
from cohortflow.sources import snapshot, tables
from conftest import data_dir
from helpers import assert_same_rows


def fresh_root() -> str:
    return tempfile.mkdtemp(prefix="cohortflow-store-")


def test_write_then_read_gives_same_rows(spark):
    folder = data_dir("odd")
    data = tables.load_tables(spark, folder, with_costs=False)
    frames = {"users": data.users, "events": data.events, "subscriptions": data.subscriptions}
    root = fresh_root()
    counts = {r.table_name: r.rows_written for r in snapshot.write_snapshot(spark, frames, root).collect()}
    for name, frame in frames.items():
        assert counts[name] == frame.count()
        assert_same_rows(snapshot.read_versioned(spark, root, name).collect(), frame.collect())


def test_repeated_write_leaves_one_copy(spark):
    folder = data_dir("sf0.001")
    events = tables.read_events(spark, folder)
    root = fresh_root()
    snapshot.write_snapshot(spark, {"events": events}, root)
    snapshot.write_snapshot(spark, {"events": events}, root)
    assert_same_rows(snapshot.read_versioned(spark, root, "events").collect(), events.collect())


def test_stopped_write_is_invisible(spark):
    folder = data_dir("sf0.001")
    events = tables.read_events(spark, folder)
    root = fresh_root()
    first = snapshot.write_versioned(spark, {"events": events}, root)
    # A write that stopped before its commit: the table folder exists, the log row does not.
    events.limit(10).write.parquet(snapshot.version_path(root, snapshot.new_version(), "events"))
    assert snapshot.latest_version(spark, root) == first
    assert snapshot.read_versioned(spark, root, "events").count() == events.count()


def test_ingest_stores_kept_and_quarantined_rows(spark):
    folder = data_dir("odd")
    snap, quarantine = fresh_root(), fresh_root()
    summary = {r.table_name: r for r in jobs.ingest_snapshot(spark, folder, snap, quarantine).collect()}
    for name in ("users", "events", "subscriptions"):
        kept = snapshot.read_versioned(spark, snap, name)
        rejected = snapshot.read_versioned(spark, quarantine, name)
        assert kept.count() == summary[name].rows_kept
        assert rejected.count() == summary[name].rows_rejected
        assert rejected.where(F.col("reason").isNull()).count() == 0
    events = snapshot.read_versioned(spark, snap, "events")
    assert events.where(~F.col("event_name").isin("signup", "activated", "subscribed")).count() == 0
    assert events.groupBy("event_id").count().where("count > 1").count() == 0


def test_quarantine_store_matches_query(spark):
    folder = data_dir("sf0.001")
    root = fresh_root()
    stored = jobs.store_quarantine(spark, folder, root).collect()
    assert_same_rows(stored, jobs.quarantine_events(spark, folder).collect())


def test_stored_quarantine_is_replaced_as_a_whole(spark):
    first, second = (jobs.store_quarantine(spark, data_dir("sf0.001")) for _ in range(2))
    expected = jobs.quarantine_events(spark, data_dir("sf0.001")).collect()
    assert_same_rows(second.collect(), expected)
    assert first.inputFiles() != second.inputFiles()


def test_jobs_leave_each_others_stored_rows_alone(spark):
    folder = tempfile.mkdtemp(prefix="cohortflow-raw-")
    shutil.copytree(data_dir("sf0.001"), folder, dirs_exist_ok=True, copy_function=shutil.copyfile)
    store = lambda name: store_path(spark, name, folder)
    recovered = jobs.recover_quarantined_events(spark, folder).collect()
    expected = {
        "clean": lambda: snapshot.read_clean_events(spark, store("funnel_events")),
        "quarantine": lambda: snapshot.read_quarantined_events(spark, store("funnel_events")),
        "snapshot": lambda: snapshot.read_versioned(spark, store("clean_snapshot"), "events"),
        "rejected": lambda: snapshot.read_versioned(spark, store("rejected_rows"), "users"),
        "raw": lambda: snapshot.read_versioned(spark, store("raw_snapshot"), "events"),
    }
    jobs.write_snapshot(spark, folder)
    jobs.ingest_snapshot(spark, folder)
    before = {name: read().collect() for name, read in expected.items()}
    for job in (jobs.recover_quarantined_events, jobs.ingest_snapshot, jobs.write_snapshot, jobs.recover_quarantined_events):
        job(spark, folder)
        for name, read in expected.items():
            assert_same_rows(read().collect(), before[name])
    assert len(recovered) > 0 and len(before["raw"]) == tables.read_events(spark, folder).count()


def test_recovered_events_move_once(spark):
    folder, root = data_dir("sf0.001"), fresh_root()
    quarantined = jobs.store_quarantine(spark, folder, root).collect()
    clean = snapshot.read_clean_events(spark, root).collect()
    first = jobs.recover_quarantined_events(spark, folder, root).collect()
    second = jobs.recover_quarantined_events(spark, folder, root).collect()
    assert_same_rows(first, second)
    assert len(snapshot.commits(spark, root)) == 2
    moved = [tuple(r)[:4] for r in first]
    assert_same_rows(snapshot.read_clean_events(spark, root).collect(), [tuple(r) for r in clean] + moved)
    left = [tuple(r) for r in snapshot.read_quarantined_events(spark, root).collect()]
    gone = [(r.event_id, r.user_id, r.original_name, r.event_date, "unknown_step") for r in first]
    assert_same_rows(left + gone, quarantined)


def test_replaced_input_gets_new_stores(spark):
    folder = tempfile.mkdtemp(prefix="cohortflow-raw-")
    first = f"{folder}/user_events-1.parquet"
    shutil.copyfile(f"{data_dir('sf0.001')}/user_events.parquet", first)
    os.utime(first, (1_000_000, 1_000_000))
    place = store_path(spark, "closed", folder)
    shutil.copyfile(first, f"{folder}/user_events-2.parquet")
    assert store_path(spark, "closed", f"{folder}/") == place
    os.utime(first, (2_000_000, 2_000_000))
    assert store_path(spark, "closed", folder) != place
