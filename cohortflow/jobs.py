"""Ready-to-run jobs: each takes a session and a folder of raw Parquet tables.

The folder holds ``users.parquet``, ``user_events.parquet``,
``subscriptions.parquet`` and ``channel_costs.parquet``. Every job reads the
whole tables and returns a lazy DataFrame; jobs that also store data say where.
Parameters default to the standard analysis settings: the observed period
2024-07-01 to 2026-06-30, ``as_of`` 2026-06-30, twelve monthly offsets,
``alpha`` 0.05 and the Referral channel as the baseline.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.plans import (behaviour, billing, channels, checks, churn, forecast, funnel, propensity, reach, report, retention,
                              revenue, significance, value)
from cohortflow.session import checkpoint_dir, store_path
from cohortflow.sources import closing, snapshot
from cohortflow.streaming import landing
from cohortflow.streaming import source as stream_source
from cohortflow.streaming import state as stream_state
from cohortflow.sources import tables

AS_OF = "2026-06-30"
PERIOD_START = "2024-07-01"
PERIOD_END = "2026-06-30"
MAX_OFFSET = 12
ALPHA = 0.05
BASELINE = "Referral"
LEARN_BEFORE = "2026-01-01"
BACKTEST_FROM = "2025-12-31"
CHURN_LEARNED_ON = ("2025-06-30", "2025-09-30", "2025-12-30")
CHURN_SCORED_ON = ("2026-03-31", "2026-06-30")
log = logging.getLogger(__name__)


def _steps(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnel.user_step_dates(tables.read_users(spark, base_dir),
                                  tables.read_events(spark, base_dir))


# Funnel -----------------------------------------------------------------------

def user_step_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per user with the latest activated and subscribed dates."""
    return _steps(spark, base_dir)


def funnel_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who signed up, activated and subscribed."""
    return funnel.funnel_overall(_steps(spark, base_dir))


def funnel_stage_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The overall funnel as one row per stage with its conversion rates."""
    return funnel.funnel_stage_rates(_steps(spark, base_dir))


def funnel_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The funnel per acquisition channel, best converter first."""
    return funnel.funnel_by_channel(_steps(spark, base_dir))


def funnel_by_signup_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The funnel per signup month."""
    return funnel.funnel_by_signup_month(_steps(spark, base_dir))


def funnel_by_channel_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The funnel per channel and signup month."""
    return funnel.funnel_by_channel_month(_steps(spark, base_dir))


def time_to_convert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean days to activate and to subscribe."""
    return funnel.time_to_convert(_steps(spark, base_dir))


def time_to_convert_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean days to activate and to subscribe per channel."""
    return funnel.time_to_convert_by_channel(_steps(spark, base_dir))


def median_time_to_convert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median days to activate and to subscribe."""
    return funnel.median_time_to_convert(_steps(spark, base_dir))


def volume_vs_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channels ranked by signup volume and by conversion quality."""
    return funnel.volume_vs_quality(funnel.funnel_by(_steps(spark, base_dir), [funnel.CHANNEL]))


def approx_funnel_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-channel funnel with approximate distinct user counts."""
    return funnel.approx_funnel_by_channel(tables.read_users(spark, base_dir),
                                           tables.read_events(spark, base_dir))


def approx_median_time_to_convert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median days to activate and to subscribe per channel."""
    return funnel.approx_median_time_to_convert(_steps(spark, base_dir))


def conversion_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of signups subscribed by each day after signup, per channel."""
    return funnel.conversion_curve(tables.read_users(spark, base_dir), tables.read_events(spark, base_dir), AS_OF)


def funnel_in_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """The funnel per channel for users who took its steps in order within 30 days."""
    return behaviour.funnel_in_order(tables.read_users(spark, base_dir), tables.read_events(spark, base_dir), AS_OF)


def early_action_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-week actions whose users subscribe more often afterwards."""
    return behaviour.early_action_lift(tables.read_users(spark, base_dir), tables.read_events(spark, base_dir), AS_OF)


def reach_by_period(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Distinct users per month, quarter and whole period, from daily summaries stored under ``root``."""
    root = root or store_path(spark, "daily_reach", base_dir)
    daily = reach.daily_reach(tables.read_users(spark, base_dir), tables.read_events(spark, base_dir))
    snapshot.write_versioned(spark, {"days": daily}, root)
    return reach.reach_by_period(snapshot.read_versioned(spark, root, "days"), PERIOD_START, PERIOD_END)


def conversion_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each quarter's change in conversion, split into channels converting differently and signups shifting."""
    return channels.conversion_change_drivers(tables.read_users(spark, base_dir), tables.read_events(spark, base_dir), AS_OF, PERIOD_START)


# Conversion statistics ----------------------------------------------------------

def _channel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnel.funnel_by(_steps(spark, base_dir), [funnel.CHANNEL])


def conversion_ci(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wilson interval of each channel's overall conversion."""
    return significance.conversion_ci(_channel_counts(spark, base_dir), alpha=ALPHA)


def activation_ci(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wilson interval of each channel's activation rate."""
    return significance.activation_ci(_channel_counts(spark, base_dir), alpha=ALPHA)


def conversion_ci_by_signup_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wilson interval of overall conversion per signup month."""
    counts = funnel.funnel_by(funnel.with_signup_month(_steps(spark, base_dir)), ["signup_month"])
    return significance.rate_interval(counts, "signup_month", "subscribed", ALPHA)


def conversion_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    """z-test of the baseline channel's conversion against every other channel."""
    return significance.conversion_significance(_channel_counts(spark, base_dir), BASELINE, alpha=ALPHA)


def pairwise_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    """z-test of conversion for every pair of channels."""
    return significance.pairwise_significance(_channel_counts(spark, base_dir), alpha=ALPHA)


def corrected_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    """z-test of every pair of channels, corrected for testing them all at once."""
    return channels.corrected_significance(_steps(spark, base_dir), ALPHA)


def significance_vs_best(spark: SparkSession, base_dir: str) -> DataFrame:
    """z-test of the best-converting channel against every other channel."""
    return significance.significance_vs_best(_channel_counts(spark, base_dir), alpha=ALPHA)


def ci_separation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the baseline's interval lies wholly above each other channel's."""
    ci = significance.conversion_ci(_channel_counts(spark, base_dir), alpha=ALPHA)
    return significance.ci_separation(ci, BASELINE)


def subscribe_propensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of every user not subscribed two weeks after signup; logs how well held-out users are ranked."""
    checkpoint_dir(spark)
    activity = propensity.early_activity(tables.read_users(spark, base_dir), tables.read_events(spark, base_dir), AS_OF).checkpoint()
    scored = propensity.subscribe_propensity(activity, LEARN_BEFORE)
    held_out = scored.where(F.col("signup_date") >= F.lit(LEARN_BEFORE).cast("date"))
    log.warning("later subscribers ranked above others in %.3f of held-out pairs", propensity.ranking_quality(held_out, "subscribed_later"))
    return scored.select("user_id", "score", "subscribed_later")


# Retention ------------------------------------------------------------------------

def _checkpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention.retention_checkpoints(tables.read_subscriptions(spark, base_dir), AS_OF, MAX_OFFSET)


def retention_checkpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per subscription and observed monthly checkpoint."""
    return _checkpoints(spark, base_dir)


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Censored survival triangle per start month and offset."""
    return retention.cohort_retention(_checkpoints(spark, base_dir))


def stable_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention cells with at least 15 observable subscriptions."""
    return retention.stable_cohorts(retention.cohort_retention(_checkpoints(spark, base_dir)))


def retention_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stable retention cells as a cohort-by-offset table."""
    stable = retention.stable_cohorts(retention.cohort_retention(_checkpoints(spark, base_dir)))
    return retention.retention_matrix(stable, MAX_OFFSET)


def retention_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention per channel and offset."""
    return retention.retention_by_channel(_checkpoints(spark, base_dir))


def retention_by_channel_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survival triangle per channel."""
    return retention.retention_by_channel_cohort(_checkpoints(spark, base_dir))


def retention_by_offset(spark: SparkSession, base_dir: str) -> DataFrame:
    """One pooled retention curve."""
    return retention.retention_by_offset(_checkpoints(spark, base_dir))


def churn_by_tenure_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn share per channel and 30-day tenure month, with subscriptions at risk."""
    return churn.churn_by_tenure_month(tables.read_subscriptions(spark, base_dir), AS_OF)


def reactivation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscriptions that restart after the same user's previous one churned, with the gap."""
    return churn.reactivations(tables.read_subscriptions(spark, base_dir))


def retention_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-rank test of every channel's subscription lifetimes against the baseline's."""
    return churn.retention_significance(tables.read_subscriptions(spark, base_dir), AS_OF, BASELINE, ALPHA)


def survival_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of subscriptions still running after each day of life, with a confidence band."""
    return churn.survival_curve(tables.read_subscriptions(spark, base_dir), AS_OF, ALPHA)


def churn_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that an active subscription ends in the next 13 weeks; logs how well known outcomes are ranked."""
    checkpoint_dir(spark)
    signals = propensity.churn_signals(tables.read_subscriptions(spark, base_dir), tables.read_events(spark, base_dir),
                                       [*CHURN_LEARNED_ON, *CHURN_SCORED_ON], AS_OF).checkpoint()
    scored = propensity.churn_risk(signals, CHURN_SCORED_ON[0]).where(F.col("scored_on").isin(*[F.lit(d).cast("date") for d in CHURN_SCORED_ON]))
    log.warning("churned subscriptions ranked above others in %.3f of held-out pairs", propensity.ranking_quality(scored, "churned_later"))
    return scored.select("scored_on", "subscription_id", "score", "churned_later")


# Revenue movements ------------------------------------------------------------------

def subscription_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscriptions started, churned and active per calendar month."""
    return revenue.subscription_movements(spark, tables.read_subscriptions(spark, base_dir),
                                          PERIOD_START, PERIOD_END)


def mrr_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly recurring revenue per month end and channel."""
    return revenue.mrr_by_month(tables.read_subscriptions(spark, base_dir), PERIOD_START, PERIOD_END)


def mrr_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """What new, returning, upgraded, downgraded and lost subscribers changed in each month's revenue."""
    return billing.mrr_bridge(tables.read_subscriptions(spark, base_dir), PERIOD_START, PERIOD_END)


def billing_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscriptions with their nearest subscribed event, and subscribed users who were never billed."""
    return billing.billing_reconciliation(tables.read_subscriptions(spark, base_dir), tables.read_events(spark, base_dir),
                                          PERIOD_START, PERIOD_END)


# Lifetime value -------------------------------------------------------------------------

def subscriber_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tenure of each subscription in 30-day months."""
    return value.subscriber_tenure(tables.read_subscriptions(spark, base_dir), AS_OF)


def channel_ltv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime value to date per channel."""
    return value.channel_ltv(tables.read_subscriptions(spark, base_dir), AS_OF)


def ltv_by_cohort_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime value to date per start month."""
    return value.ltv_by_cohort_month(tables.read_subscriptions(spark, base_dir), AS_OF)


def _ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    return value.ltv_to_cac(value.channel_ltv(tables.read_subscriptions(spark, base_dir), AS_OF),
                            tables.read_costs(spark, base_dir))


def ltv_to_cac(spark: SparkSession, base_dir: str) -> DataFrame:
    """LTV per unit of acquisition cost for channels with a cost."""
    return _ratios(spark, base_dir)


def cac_payback(spark: SparkSession, base_dir: str) -> DataFrame:
    """From which month of its life a subscription has paid its channel's acquisition cost."""
    return value.cac_payback(tables.read_subscriptions(spark, base_dir), tables.read_costs(spark, base_dir), AS_OF)


def ltv_cac_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """LTV:CAC ratio bands and the healthy flag."""
    return value.ltv_cac_tiers(_ratios(spark, base_dir))


def budget_recommendation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel to shift budget from and to."""
    return value.budget_recommendation(_ratios(spark, base_dir))


def channel_tenure_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean tenure in days, censored at the latest event date."""
    return value.channel_tenure_days(tables.read_subscriptions(spark, base_dir),
                                     tables.read_events(spark, base_dir))


def projected_ltv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime value a year past today, and how the same forecast did half a year ago."""
    return forecast.projected_ltv(tables.read_subscriptions(spark, base_dir), AS_OF, BACKTEST_FROM)


def approx_tenure_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate tenure quartiles per channel."""
    return value.approx_tenure_quantiles(tables.read_subscriptions(spark, base_dir), AS_OF)


def bootstrap_ltv_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bootstrap interval of each channel's mean lifetime value."""
    return value.bootstrap_ltv_interval(tables.read_subscriptions(spark, base_dir), AS_OF)


def channel_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion, interval, value to date and LTV:CAC per channel."""
    counts = _channel_counts(spark, base_dir)
    subs = tables.read_subscriptions(spark, base_dir)
    ltv = value.channel_ltv(subs, AS_OF)
    tiers = value.ltv_cac_tiers(value.ltv_to_cac(ltv, tables.read_costs(spark, base_dir)))
    return value.channel_scorecard(counts, significance.conversion_ci(counts, alpha=ALPHA), ltv, tiers)


# Data-quality checks ------------------------------------------------------------------

def _raw(spark: SparkSession, base_dir: str):
    return (tables.read_users(spark, base_dir), tables.read_events(spark, base_dir),
            tables.read_subscriptions(spark, base_dir))


def check_unique_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary-key values held by more than one row."""
    return checks.check_unique_keys(*_raw(spark, base_dir))


def check_required(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with a NULL in a required column."""
    return checks.check_required(*_raw(spark, base_dir))


def check_event_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event rows whose name is not a funnel step."""
    return checks.check_event_names(tables.read_events(spark, base_dir))


def check_event_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events dated outside the observed period."""
    return checks.check_event_window(tables.read_events(spark, base_dir), PERIOD_START, PERIOD_END)


def check_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and subscriptions of unknown users."""
    return checks.check_orphans(*_raw(spark, base_dir))


def check_skipped_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who reached a step without the one before it."""
    return checks.check_skipped_steps(tables.read_events(spark, base_dir))


def check_subscription_starts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscriptions without a subscribed event on their start date."""
    return checks.check_subscription_starts(tables.read_subscriptions(spark, base_dir),
                                            tables.read_events(spark, base_dir))


def check_result_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel-by-channel rows that break the funnel's bounds."""
    return checks.check_result_bounds(_channel_counts(spark, base_dir))


def check_retention_monotonic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort cells where retention rises with the offset."""
    return checks.check_retention_monotonic(retention.cohort_retention(_checkpoints(spark, base_dir)))


def check_churn_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscriptions that end before they start."""
    return checks.check_churn_order(tables.read_subscriptions(spark, base_dir))


def check_channel_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscriptions whose channel differs from their user's."""
    return checks.check_channel_consistency(tables.read_subscriptions(spark, base_dir),
                                            tables.read_users(spark, base_dir))


def validation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offending-row counts of the nine schema and funnel checks."""
    return checks.validation_summary(*_raw(spark, base_dir))


def late_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event day, rows that arrived more than a week late."""
    return checks.late_event_report(tables.read_raw_events(spark, base_dir))


# Loading, cleaning and snapshots ----------------------------------------------------------

def load_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events in the fixed analysis schema (users and subscriptions load alongside)."""
    return tables.load_tables(spark, base_dir).events


def dedupe_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each delivered event once."""
    return snapshot.dedupe_events(tables.read_raw_events(spark, base_dir))


def quarantine_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event rows unfit for the funnel with the first reason each fails."""
    return snapshot.quarantine_events(tables.read_raw_events(spark, base_dir),
                                      tables.read_users(spark, base_dir), PERIOD_START, PERIOD_END)


def store_quarantine(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store clean events and the quarantined ones under ``root``; returns the quarantined ones."""
    root = root or store_path(spark, "funnel_events", base_dir)
    snapshot.store_classified_events(spark, tables.read_raw_events(spark, base_dir),
                                     tables.read_users(spark, base_dir), root, PERIOD_START, PERIOD_END)
    return snapshot.read_quarantined_events(spark, root)


def recover_quarantined_events(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Events whose misspelt step name was repaired, moved from the stored quarantine to the clean events.

    Stores both first if ``root`` is still empty.
    """
    root = root or store_path(spark, "funnel_events", base_dir)
    if snapshot.committed(spark, root) is None:
        store_quarantine(spark, base_dir, root)
    return snapshot.recover_quarantined_events(spark, tables.read_users(spark, base_dir), root, PERIOD_START, PERIOD_END)


def monthly_close(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Close every month not closed yet; users per month and step when it closed and by now."""
    return closing.monthly_close(spark, tables.read_raw_events(spark, base_dir), tables.read_users(spark, base_dir),
                                 root or store_path(spark, "monthly_close", base_dir), PERIOD_START, PERIOD_END)


def assign_event_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events renumbered 1..N in insert order."""
    return snapshot.assign_event_ids(tables.read_raw_events(spark, base_dir))


def write_snapshot(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store users, events and subscriptions as a new snapshot under ``root``."""
    data = tables.load_tables(spark, base_dir, with_costs=False)
    root = root or store_path(spark, "raw_snapshot", base_dir)
    return snapshot.write_snapshot(spark, {"users": data.users, "events": data.events,
                                           "subscriptions": data.subscriptions}, root)


def ingest_snapshot(spark: SparkSession, base_dir: str, snapshot_root: str | None = None,
                    quarantine_root: str | None = None) -> DataFrame:
    """The whole build: type, de-duplicate, validate, quarantine and store."""
    return snapshot.ingest_snapshot(
        spark, tables.read_users(spark, base_dir), tables.read_raw_events(spark, base_dir),
        tables.read_subscriptions(spark, base_dir),
        snapshot_root or store_path(spark, "clean_snapshot", base_dir),
        quarantine_root or store_path(spark, "rejected_rows", base_dir), PERIOD_START, PERIOD_END)


# Reports ------------------------------------------------------------------------------------

def run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the five core analyses run on one snapshot."""
    summary, _ = report.run_report(tables.load_tables(spark, base_dir), AS_OF, MAX_OFFSET)
    return summary


def growth_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole growth review ending in a budget recommendation."""
    return report.growth_review(tables.load_tables(spark, base_dir), AS_OF, BASELINE, ALPHA, MAX_OFFSET)


# Streaming ------------------------------------------------------------------------------------
# Each job streams what has arrived since its last run on the folder, from where
# that run ended or stopped, and returns the stored result.

def streaming_event_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the event stream with each delivered event stored once."""
    root = store_path(spark, "streaming_event_dedup", base_dir)
    query = landing.start_event_dedup(stream_source.event_stream(spark, base_dir),
                                      f"{root}/landed", f"{root}/batches")
    query.awaitTermination()
    return landing.read_landed(spark, f"{root}/landed")


def streaming_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate arriving events; returns the quarantined rows with their reason."""
    root = store_path(spark, "streaming_quarantine", base_dir)
    query = landing.start_quarantine(stream_source.event_stream(spark, base_dir),
                                     tables.read_users(spark, base_dir), f"{root}/landed",
                                     f"{root}/batches", PERIOD_START, PERIOD_END)
    query.awaitTermination()
    return landing.read_quarantined(spark, f"{root}/landed")


def streaming_step_dates_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user latest step dates maintained by merging each batch."""
    root = store_path(spark, "streaming_step_dates", base_dir)
    query = stream_state.start_step_dates_upsert(stream_source.event_stream(spark, base_dir),
                                                 f"{root}/store", f"{root}/checkpoint")
    query.awaitTermination()
    return stream_state.read_step_dates(spark, f"{root}/store", tables.read_users(spark, base_dir))


def streaming_funnel_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-channel funnel kept current over the event stream."""
    root = store_path(spark, "streaming_funnel", base_dir)
    users = tables.read_users(spark, base_dir)
    query = stream_state.start_funnel_by_channel(stream_source.event_stream(spark, base_dir), users,
                                                 f"{root}/output", f"{root}/checkpoint")
    query.awaitTermination()
    return stream_state.read_funnel_by_channel(spark, f"{root}/output", users)


def streaming_daily_step_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users and rows per event day and step over the event stream."""
    root = store_path(spark, "streaming_daily_counts", base_dir)
    for query in stream_state.start_daily_step_counts(stream_source.event_stream(spark, base_dir),
                                                      f"{root}/output", f"{root}/checkpoint"):
        query.awaitTermination()
    return stream_state.read_daily_step_counts(spark, f"{root}/output")


def channel_canonical_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The funnel per canonical channel (spellings, case and tracking suffixes folded)."""
    return channels.channel_canonical_funnel(tables.read_users(spark, base_dir),
                                             tables.read_events(spark, base_dir))


def canonical_conversion_ci(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wilson interval of conversion per canonical channel."""
    return channels.canonical_conversion_ci(tables.read_users(spark, base_dir),
                                            tables.read_events(spark, base_dir), ALPHA)


def canonical_conversion_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    """z-test of the baseline canonical channel against every other canonical channel."""
    return channels.canonical_conversion_significance(tables.read_users(spark, base_dir),
                                                      tables.read_events(spark, base_dir), BASELINE, ALPHA)
