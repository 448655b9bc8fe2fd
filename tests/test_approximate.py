"""Approximate jobs stay within their stated error of the exact results."""

from __future__ import annotations

from cohortflow import jobs
from conftest import data_dir


def _rank_ok(values, target_rank, got, tolerance):
    ordered = sorted(values)
    positions = [i for i, v in enumerate(ordered) if v == got]
    return positions and any(abs(p - target_rank) <= tolerance + 1 for p in positions)


def test_approx_funnel_within_two_percent(spark):
    folder = data_dir("sf0.01")
    exact = {r.acquisition_channel: r for r in jobs.funnel_by_channel(spark, folder).collect()}
    approx = {r.acquisition_channel: r for r in jobs.approx_funnel_by_channel(spark, folder).collect()}
    assert set(exact) == set(approx)
    bad = 0
    for channel, e in exact.items():
        a = approx[channel]
        assert a.signups == e.signups
        for field in ("activated", "subscribed"):
            if abs(getattr(a, field) - getattr(e, field)) > 0.02 * getattr(e, field):
                bad += 1
    assert bad <= 0.05 * 2 * len(exact)


def test_approx_medians_and_quartiles_are_real_values_near_target_rank(spark):
    folder = data_dir("sf0.01")
    steps = jobs.user_step_dates(spark, folder).collect()
    approx = {r.acquisition_channel: r for r in jobs.approx_median_time_to_convert(spark, folder).collect()}
    for channel, row in approx.items():
        lags = [(s.activated_date - s.signup_date).days for s in steps
                if s.acquisition_channel == channel and s.activated_date and s.signup_date]
        assert row.n_activation_lags == len(lags)
        if lags:
            assert _rank_ok(lags, len(lags) / 2, row.median_days_signup_to_activation, 0.01 * len(lags))
    tenure = jobs.subscriber_tenure(spark, folder).collect()
    for row in jobs.approx_tenure_quantiles(spark, folder).collect():
        values = [t.tenure_months for t in tenure if t.acquisition_channel == row.acquisition_channel]
        assert row.n_subscribers == len(values)
        for q, got in ((0.25, row.p25_tenure_months), (0.5, row.p50_tenure_months), (0.75, row.p75_tenure_months)):
            assert _rank_ok(values, q * len(values), got, 0.01 * len(values))


def test_bootstrap_ltv_interval_brackets_channel_mean(spark):
    folder = data_dir("sf0.01")
    rows = jobs.bootstrap_ltv_interval(spark, folder).collect()
    big = [r for r in rows if r.n_subscribers >= 50]
    assert big
    for r in big:
        assert r.ltv_ci_low <= r.avg_ltv <= r.ltv_ci_high


def test_growth_review_reads_in_order(spark):
    rows = jobs.growth_review(spark, data_dir("sf0.01")).collect()
    assert rows[-1]["section"] == "recommendation" and "Shift incremental" in rows[-1]["text"]
    items = lambda section: [r["item"] for r in rows if r["section"] == section]
    assert items("funnel") == ["signup", "activated", "subscribed"]
    assert items("retention") == [f"month {n}" for n in range(len(items("retention")))]
    assert items("cohorts") == sorted(items("cohorts")) != []
    channels = {"Paid Search", "Paid Social", "Organic Search", "Content", "Referral", "Affiliate", "Email", None}
    assert set(items("volume_vs_quality")) == set(items("conversion")) == channels
    assert items("volume_vs_quality")[0] == "Paid Search"
