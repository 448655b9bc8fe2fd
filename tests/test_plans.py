"""The physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from cohortflow import jobs
from cohortflow.plans import checks, funnel
from cohortflow.sources import tables
from conftest import data_dir
from helpers import assert_same_rows

ANALYSES = [
    "user_step_dates", "funnel_overall", "funnel_stage_rates", "funnel_by_channel", "funnel_by_signup_month",
    "funnel_by_channel_month", "time_to_convert", "time_to_convert_by_channel", "median_time_to_convert",
    "volume_vs_quality", "approx_funnel_by_channel", "approx_median_time_to_convert", "conversion_ci",
    "activation_ci", "conversion_ci_by_signup_month", "conversion_significance", "pairwise_significance",
    "significance_vs_best", "ci_separation", "retention_checkpoints", "cohort_retention", "stable_cohorts",
    "retention_matrix", "retention_by_channel", "retention_by_channel_cohort", "retention_by_offset",
    "subscription_movements", "mrr_by_month", "subscriber_tenure", "channel_ltv", "ltv_by_cohort_month",
    "ltv_to_cac", "ltv_cac_tiers", "budget_recommendation", "channel_tenure_days", "approx_tenure_quantiles",
    "bootstrap_ltv_interval", "channel_scorecard", "check_unique_keys", "check_required", "check_event_names",
    "check_event_window", "check_orphans", "check_skipped_steps", "check_subscription_starts",
    "check_result_bounds", "check_retention_monotonic", "check_churn_order", "check_channel_consistency",
    "validation_summary", "late_event_report", "load_tables", "dedupe_events", "quarantine_events",
    "run_report", "growth_review", "channel_canonical_funnel", "churn_by_tenure_month", "reactivation_report",
    "canonical_conversion_ci", "canonical_conversion_significance",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_in_plans(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["funnel_overall", "funnel_by_channel", "funnel_by_channel_month"])
def test_funnel_has_no_expand(spark, name):
    assert "Expand" not in plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))


def test_event_scan_is_pruned_and_filtered(spark):
    text = plan_text(jobs.funnel_by_channel(spark, data_dir("sf0.001")))
    scans = [line for line in text.splitlines() if "ReadSchema" in line and "event_name" in line]
    assert scans and all("received_at" not in line and "event_id" not in line for line in scans)
    pushed = [line for line in text.splitlines() if "PushedFilters" in line and "event_name" in line]
    assert pushed and "IsNotNull(user_id)" in pushed[0]


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.001")
    users, events = tables.read_users(spark, folder), tables.read_events(spark, folder)
    once = funnel.funnel_by_channel(funnel.user_step_dates(users, events)).collect()
    again = funnel.funnel_by_channel(funnel.user_step_dates(users.repartition(7),
                                                            events.repartition(13, "event_date"))).collect()
    assert_same_rows(again, once)


def test_reactivation_window_is_not_per_user(spark):
    # A window partitioned by user alone would put a dominant user in one task.
    text = plan_text(jobs.reactivation_report(spark, data_dir("sf0.001")))
    windows = [line for line in text.splitlines() if line.startswith("Arguments") and "specifiedwindowframe" in line]
    assert windows and all("_part" in line for line in windows)


def test_billed_days_are_not_broadcast(spark):
    text = plan_text(jobs.billing_reconciliation(spark, data_dir("sf0.001")))
    anti = [line for line in text.splitlines() if "LeftAnti" in line and "BroadcastHashJoin" in line]
    assert "SortMergeJoin LeftAnti" in text and len(anti) <= 1  # the other one leaves out the most frequent users


def test_events_of_one_unknown_account_are_spread_over_tasks(spark):
    rows = spark.range(0, 8000, 1, 8).select(F.col("id").alias("event_id"), (F.col("id") % 1 + 7).alias("user_id"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = checks.orphans(rows, spark.range(5).select(F.col("id").alias("user_id")), "user_events", "event_id")
        assert found.count() == 8000
        assert found.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_baseline_days_are_not_repeated_as_rows_per_channel(spark):
    assert "Generate" not in plan_text(jobs.retention_significance(spark, data_dir("sf0.001")))
