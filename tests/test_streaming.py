"""Streaming jobs over several arriving files, with a stop and restart in between.

The event table is split into files that arrive in two rounds; each round runs
the query to completion from the same checkpoint. The final stored results must
equal the batch results over the whole table.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cohortflow import jobs
from cohortflow.plans import funnel
from cohortflow.sources import snapshot, tables
from cohortflow.streaming import landing, source, state
from conftest import data_dir
from helpers import assert_same_rows

START, END = "2024-07-01", "2026-06-30"


@pytest.fixture(scope="module")
def arrival(spark):
    """Event files in arrival order: repeats and late rows land in later files."""
    raw = tables.read_raw_events(spark, data_dir("sf0.001"))
    staging = tempfile.mkdtemp(prefix="cohortflow-arrivals-")
    parts = raw.withColumn("_part", F.pmod(F.hash("event_id", "received_at"), F.lit(4)))
    files = []
    for part in range(4):
        path = f"{staging}/part{part}"
        parts.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(path)
        files.append(next(p for p in __import__("os").listdir(path) if p.endswith(".parquet")))
    return raw, staging, files


def deliver(staging: str, files: list[str], parts: range, inbox: str) -> None:
    for part in parts:
        shutil.copy(f"{staging}/part{part}/{files[part]}", f"{inbox}/user_events-{part}.parquet")


def run_twice(spark, arrival, starter):
    """Deliver two files, run to completion, deliver the rest, run again from the checkpoint."""
    _, staging, files = arrival
    inbox, work = tempfile.mkdtemp(prefix="cohortflow-inbox-"), tempfile.mkdtemp(prefix="cohortflow-run-")
    for parts in (range(0, 2), range(2, 4)):
        deliver(staging, files, parts, inbox)
        queries = starter(source.event_stream(spark, inbox, files_per_batch=1), work)
        for query in queries if isinstance(queries, list) else [queries]:
            query.awaitTermination()
    return work


def test_dedup_lands_each_row_once(spark, arrival):
    raw = arrival[0]
    work = run_twice(spark, arrival, lambda s, w: landing.start_event_dedup(s, f"{w}/landed", f"{w}/ck"))
    assert_same_rows(landing.read_landed(spark, f"{work}/landed").collect(), raw.dropDuplicates().collect())


@pytest.mark.parametrize("starter", [
    landing.start_event_dedup,
    lambda s, out, ck: landing.start_quarantine(s, tables.read_users(s.sparkSession, data_dir("sf0.001")), out, ck, START, END)])
def test_landing_keeps_no_rows_in_state(spark, arrival, starter):
    work = run_twice(spark, arrival, lambda s, w: starter(s, f"{w}/landed", f"{w}/ck"))
    assert not os.path.exists(f"{work}/ck/state")


def test_replayed_batch_adds_nothing(spark, arrival):
    raw, path = arrival[0].limit(50), tempfile.mkdtemp(prefix="cohortflow-replay-") + "/landed"
    # Made up for the test: a row without a time of receipt.
    raw = raw.unionByName(raw.limit(1).withColumn("received_at", F.lit(None).cast("timestamp_ntz")))
    rows = spark.createDataFrame(raw.collect(), raw.schema)
    write = landing.land_new(path, tables.ddl(tables.RAW_EVENTS_COLUMNS), snapshot.dedupe_events)
    for part in (rows.limit(20), rows, rows):
        write(part, 0)
    assert_same_rows(landing.read_landed(spark, path).collect(), rows.distinct().collect())


@pytest.mark.parametrize("again", [False, True])
def test_copies_are_found_without_a_hash_table_of_all_events(spark, capsys, again):
    # Made up for the test: copies, and rows that differ in a NULL only.
    rows = spark.createDataFrame([(1, 7, "signup"), (1, 7, "signup"), (1, None, "signup"), (1, None, "signup"), (None, 7, None)],
                                 "event_id long, user_id long, event_name string")
    stored = rows.where("user_id IS NULL") if again else None
    distinct = snapshot.dedupe_events(rows, stored)
    assert_same_rows(distinct.collect(), [(1, 7, "signup"), (None, 7, None)] + [(1, None, "signup")] * (not again))
    distinct.explain()
    assert "HashAggregate" not in capsys.readouterr().out


def test_quarantine_splits_rows(spark, arrival):
    raw = arrival[0]
    users = tables.read_users(spark, data_dir("sf0.001"))
    work = run_twice(spark, arrival, lambda s, w: landing.start_quarantine(
        s, users, f"{w}/out", f"{w}/ck", START, END))
    assert_same_rows(landing.read_quarantined(spark, f"{work}/out").collect(),
                     snapshot.quarantine_events(raw, users, START, END).collect())
    passed = snapshot.classify_events(raw, users, START, END).where(F.col("reason").isNull()).drop("reason")
    assert_same_rows(landing.read_passed(spark, f"{work}/out").collect(), passed.collect())


def test_step_dates_merge(spark, arrival):
    raw = arrival[0]
    users = tables.read_users(spark, data_dir("sf0.001"))
    work = run_twice(spark, arrival, lambda s, w: state.start_step_dates_upsert(s, f"{w}/store", f"{w}/ck"))
    expected = funnel.user_step_dates(users, raw.drop("received_at"))
    assert_same_rows(state.read_step_dates(spark, f"{work}/store", users).collect(), expected.collect())


def test_replayed_batch_leaves_step_dates_unchanged(spark, arrival):
    raw = arrival[0]
    users = tables.read_users(spark, data_dir("sf0.001"))
    store = tempfile.mkdtemp(prefix="cohortflow-store-")
    batch = (funnel.step_events(raw).groupBy("user_id")
             .agg(F.max(F.when(F.col("event_name") == "activated", F.col("event_date"))).alias("activated_date"),
                  F.max(F.when(F.col("event_name") == "subscribed", F.col("event_date"))).alias("subscribed_date")))
    write = source.keep_largest(store, state.STEP_DATES_SCHEMA, ["user_id"], fold_every=2)
    expected = funnel.user_step_dates(users, raw.drop("received_at")).collect()
    for batch_id in (0, 0, 1, 1, 2):  # batches 0 and 1 are replayed, the second after it was folded
        write(batch, batch_id)
        assert_same_rows(state.read_step_dates(spark, store, users).collect(), expected)


def test_batches_are_folded_into_one_row_per_key(spark):
    store = tempfile.mkdtemp(prefix="cohortflow-store-")
    write = source.keep_largest(store, "k string, n bigint", ["k"], fold_every=3)
    for batch_id in range(7):
        write(spark.createDataFrame([("a", batch_id), (None, 9 - batch_id)], "k string, n bigint"), batch_id)
    folded = snapshot.committed(spark, store)
    assert folded["upto"] == "1" and snapshot.read_versioned(spark, store, "rows").count() == 2
    assert_same_rows(source.read_largest(spark, store, "k string, n bigint", ["k"]).collect(), [("a", 6), (None, 9)])


def test_funnel_by_channel_stream(spark, arrival):
    raw = arrival[0]
    users = tables.read_users(spark, data_dir("sf0.001"))
    work = run_twice(spark, arrival, lambda s, w: state.start_funnel_by_channel(s, users, f"{w}/out", f"{w}/ck"))
    expected = funnel.funnel_by_channel(funnel.user_step_dates(users, raw.drop("received_at")))
    assert [tuple(r) for r in state.read_funnel_by_channel(spark, f"{work}/out", users).collect()] == \
        [tuple(r) for r in expected.collect()]
    assert len(snapshot.commits(spark, f"{work}/out/results")) >= 2
    assert_same_rows(snapshot.read_versioned(spark, f"{work}/out/results", "funnel").collect(), expected.collect())


def test_registered_stream_goes_on_where_it_ended(spark, arrival):
    raw, staging, files = arrival
    folder = tempfile.mkdtemp(prefix="cohortflow-folder-")
    shutil.copy(f"{data_dir('sf0.001')}/users.parquet", folder)
    for parts in (range(0, 3), range(3, 4), range(0)):
        deliver(staging, files, parts, folder)
        got = jobs.streaming_daily_step_counts(spark, folder).collect()
    expected = funnel.step_events(raw, funnel.STEPS).dropDuplicates().groupBy("event_date", "event_name").agg(
        F.countDistinct("user_id"), F.count(F.lit(1)))
    assert_same_rows(got, expected.collect())


def test_daily_step_counts_stream(spark, arrival):
    raw = arrival[0]
    work = run_twice(spark, arrival, lambda s, w: state.start_daily_step_counts(s, f"{w}/out", f"{w}/ck"))
    rows = funnel.step_events(raw, funnel.STEPS).dropDuplicates()
    expected = rows.groupBy("event_date", "event_name").agg(
        F.countDistinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_rows"))
    assert_same_rows(state.read_daily_step_counts(spark, f"{work}/out").collect(), expected.collect())


@pytest.mark.parametrize("job", ["streaming_event_dedup", "streaming_quarantine", "streaming_step_dates_upsert",
                                 "streaming_funnel_by_channel", "streaming_daily_step_counts"])
def test_streams_read_folder_tables(spark, job):
    single, folder = data_dir("sf0.001"), tempfile.mkdtemp(prefix="cohortflow-folder-")
    tables.read_raw_events(spark, single).repartition(3).write.parquet(f"{folder}/user_events.parquet")
    shutil.copy(f"{single}/users.parquet", folder)
    assert_same_rows(getattr(jobs, job)(spark, folder).collect(), getattr(jobs, job)(spark, single).collect())


def test_missing_events_raise_an_error(spark):
    with pytest.raises(AnalysisException):
        source.event_stream(spark, tempfile.mkdtemp(prefix="cohortflow-empty-"))
