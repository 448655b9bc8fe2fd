"""The core report and the full growth review, each over one snapshot.

``run_report`` runs the five core analyses -- overall funnel, funnel by
channel, time to convert, cohort retention and LTV:CAC -- on the same loaded
tables and hands them back by name. ``growth_review`` walks the whole analysis,
from funnel to significance, retention and value, and ends in a written budget
recommendation; every sentence is formatted by Spark from the computed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.plans import funnel, retention, significance, value
from cohortflow.plans.channels import canonical_channel_counts, with_canonical_channel
from cohortflow.sources.tables import Tables

CORE_REPORTS = ("funnel_overall", "funnel_by_channel", "time_to_convert", "cohort_retention", "ltv_to_cac")


def core_reports(data: Tables, as_of: str, max_offset: int = 12) -> dict[str, DataFrame]:
    """The five core analyses by name, all built from the same tables."""
    steps = funnel.user_step_dates(data.users, data.events)
    checkpoints = retention.retention_checkpoints(data.subscriptions, as_of, max_offset)
    ltv = value.channel_ltv(data.subscriptions, as_of)
    return {
        "funnel_overall": funnel.funnel_overall(steps),
        "funnel_by_channel": funnel.funnel_by_channel(steps),
        "time_to_convert": funnel.time_to_convert(steps),
        "cohort_retention": retention.cohort_retention(checkpoints),
        "ltv_to_cac": value.ltv_to_cac(ltv, data.costs),
    }


def run_report(data: Tables, as_of: str, max_offset: int = 12) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The row count of each core analysis, and the analyses themselves by name."""
    reports = core_reports(data, as_of, max_offset)
    counts = [df.select(F.lit(name).alias("report"), F.count(F.lit(1)).alias("n_rows"))
              for name, df in reports.items()]
    summary = counts[0]
    for part in counts[1:]:
        summary = summary.unionByName(part)
    return summary, reports


def _finding(df: DataFrame, section: str, order: int, item, measure, text, rank=None) -> DataFrame:
    """Rows of one section, in the order of ``rank`` or else from the largest value down."""
    rank = -F.coalesce(measure.cast("double"), F.lit(float("-inf"))) if rank is None else rank.cast("double")
    return df.select(F.lit(order).alias("section_order"), rank.alias("rank"), F.lit(section).alias("section"),
                     item.cast("string").alias("item"), measure.cast("double").alias("value"),
                     text.alias("text"))


def growth_review(data: Tables, as_of: str, baseline: str = "Referral", alpha: float = 0.05,
                  max_offset: int = 12, min_size: int = 15) -> DataFrame:
    """The whole growth review as one table of findings ending in a recommendation.

    Columns: ``section_order, section, item, value, text``.
    """
    channel = F.col(funnel.CHANNEL)
    subscriptions = with_canonical_channel(data.subscriptions)
    steps = funnel.user_step_dates(data.users, data.events)
    counts = canonical_channel_counts(data.users, data.events)
    volume = funnel.volume_vs_quality(counts)
    stages = funnel.funnel_stage_rates(steps)
    ci = significance.conversion_ci(counts, alpha=alpha)
    tests = significance.conversion_significance(counts, baseline, alpha=alpha)
    checkpoints = retention.retention_checkpoints(subscriptions, as_of, max_offset)
    cohorts = retention.stable_cohorts(retention.retention_by(checkpoints, ["cohort_month", "month_offset"]), min_size)
    curve = retention.retention_by_offset(checkpoints).where(F.col("cohort_size_observable") >= min_size)
    tiers = value.ltv_cac_tiers(value.ltv_to_cac(value.channel_ltv(subscriptions, as_of), data.costs))
    advice = value.budget_recommendation(tiers)
    parts = [
        _finding(stages, "funnel", 1, F.col("stage"), F.col("users"),
                 F.format_string("%s: %,d users, %.1f%% of signups", F.col("stage"), F.col("users"),
                                 F.coalesce(F.col("rate_from_signup"), F.lit(0.0)) * 100)),
        _finding(volume, "volume_vs_quality", 2, channel, F.col("signups"),
                 F.format_string("%s: number %d by signups (%,d), number %d by conversion (%.1f%%)",
                                 F.coalesce(channel, F.lit("(no channel)")), F.col("volume_rank"), F.col("signups"),
                                 F.col("quality_rank"), F.col("overall_conversion_pct"))),
        _finding(ci, "conversion", 3, channel, F.col("rate_pct"),
                 F.format_string("%s converts %.1f%% of %,d signups (%.0f%% interval %.1f%% to %.1f%%)",
                                 F.coalesce(channel, F.lit("(no channel)")), F.col("rate_pct"),
                                 F.col("signups"), F.lit(100 * (1 - alpha)),
                                 F.col("ci_low_pct"), F.col("ci_high_pct"))),
        _finding(tests, "significance", 4, F.col("comparison"), F.col("diff_pp"),
                 F.format_string("%s: %+.1f pp [%.1f, %.1f], p = %.2g, %s",
                                 F.col("comparison"), F.col("diff_pp"), F.col("ci_low_pp"),
                                 F.col("ci_high_pp"), F.col("p_value"),
                                 F.when(F.col("significant"), F.lit("significant"))
                                 .otherwise(F.lit("within noise")))),
        _finding(curve, "retention", 5, F.concat(F.lit("month "), F.col("month_offset").cast("string")),
                 F.col("retention_pct"),
                 F.format_string("%.1f%% of %,d observable subscriptions still active after %d months",
                                 F.col("retention_pct"), F.col("cohort_size_observable"),
                                 F.col("month_offset")), F.col("month_offset")),
        _finding(cohorts, "cohorts", 6, F.format_string("%s month %02d", F.col("cohort_month"), F.col("month_offset")),
                 F.col("retention_pct"),
                 F.format_string("started %s: %.1f%% of %,d still active after %d months", F.col("cohort_month"),
                                 F.col("retention_pct"), F.col("cohort_size_observable"), F.col("month_offset")),
                 F.lit(0)),
        _finding(tiers, "ltv_cac", 7, channel, F.col("ltv_to_cac_ratio"),
                 F.format_string("%s: LTV %.2f against CAC %.2f, ratio %s (%s)", channel,
                                 F.col("avg_ltv"), F.col("estimated_cac"),
                                 F.coalesce(F.format_string("%.2fx", F.col("ltv_to_cac_ratio")), F.lit("n/a")),
                                 F.coalesce(F.col("tier"), F.lit("no tier")))),
        _finding(advice, "recommendation", 8, F.col("shift_to"), F.col("efficiency_multiple"),
                 F.format_string(
                     "Shift incremental acquisition budget from %s (%.2fx LTV:CAC) to %s (%.2fx), "
                     "which returns %s times as much lifetime value per unit of acquisition cost.",
                     F.col("shift_from"), F.col("from_ratio"), F.col("shift_to"), F.col("to_ratio"),
                     F.coalesce(F.format_string("%.1f", F.col("efficiency_multiple")), F.lit("unboundedly")))),
    ]
    review = parts[0]
    for part in parts[1:]:
        review = review.unionByName(part)
    return review.orderBy("section_order", "rank", "item").drop("rank")


def _run_report_sql() -> str:
    from cohortflow.plans.funnel import FUNNEL_BY_CHANNEL_SQL, FUNNEL_OVERALL_SQL, TIME_TO_CONVERT_SQL
    from cohortflow.plans.retention import COHORT_RETENTION_SQL
    from cohortflow.plans.value import LTV_TO_CAC_SQL

    parts = zip(CORE_REPORTS, (FUNNEL_OVERALL_SQL, FUNNEL_BY_CHANNEL_SQL, TIME_TO_CONVERT_SQL,
                               COHORT_RETENTION_SQL, LTV_TO_CAC_SQL))
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS report, COUNT(*) AS n_rows FROM ({sql})"
                                for name, sql in parts)


# Reference SQL (DuckDB): row counts of the five core analyses.
RUN_REPORT_SQL = _run_report_sql()
