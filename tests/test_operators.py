"""Distributed operators against brute-force versions on small built inputs."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from cohortflow.functions.dates import add_months_overflowing
from cohortflow.functions.exact import pct_1dp, ratio_half_up
from cohortflow.operators.bootstrap import bootstrap_mean_interval
from cohortflow.operators.joins import hot_keys, join_to_keyed
from cohortflow.operators.numbering import number_rows
from cohortflow.operators.previous import with_previous
from cohortflow.operators.quantiles import exact_median_by_histogram
from cohortflow.operators.ranking import rank_descending
from cohortflow.sources.snapshot import flag_key_conflicts
from helpers import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    # One key holds about a third of the rows; a few rows have NULL or unknown keys.
    keys = [1] * 600 + [rng.randint(2, 300) for _ in range(1200)] + [None] * 5 + [999] * 3
    rows = [(i, k) for i, k in enumerate(keys)]
    left = spark.createDataFrame(rows, "row_id long, user_id long").repartition(6)
    keyed = spark.createDataFrame([(k, f"c{k % 7}") for k in range(1, 301)], "user_id long, channel string")
    return left, keyed


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_to_keyed_equals_plain_join(skewed, how):
    left, keyed = skewed
    assert_same_rows(join_to_keyed(left, keyed, "user_id", how).collect(),
                     left.join(keyed, "user_id", how).select(*join_to_keyed(left, keyed, "user_id", how).columns)
                     .collect())


def test_hot_keys_are_bounded_and_found(skewed):
    left, _ = skewed
    hot = [r.user_id for r in hot_keys(left, "user_id", max_hot=10).collect()]
    assert 1 in hot and len(hot) <= 10


def test_number_rows_is_consecutive_in_order(spark, skewed):
    left, _ = skewed
    numbered = number_rows(left.where(F.col("user_id").isNotNull()),
                           [F.col("user_id"), F.col("row_id")], "n").collect()
    expected = sorted((r.user_id, r.row_id) for r in left.where(F.col("user_id").isNotNull()).collect())
    got = sorted(numbered, key=lambda r: r.n)
    assert [r.n for r in got] == list(range(1, len(expected) + 1))
    assert [(r.user_id, r.row_id) for r in got] == expected


def test_rank_descending_matches_competition_rank(spark):
    values = [5, 3, 5, 1, 3, 3, 9, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v long")
    got = {r.id: r.rank for r in rank_descending(df, "v", "rank").collect()}
    for i, v in enumerate(values):
        if v is not None:
            assert got[i] == 1 + sum(1 for w in values if w is not None and w > v)
    assert got[7] == 8


def test_exact_median_matches_statistics(spark):
    rng = random.Random(3)
    rows = [(g, rng.randint(-20, 60)) for g in ("a", "b", "c") for _ in range(rng.randint(1, 40))]
    rows += [("a", None)]
    df = spark.createDataFrame(rows, "g string, lag int")
    got = {r.g: r.median for r in exact_median_by_histogram(df, "lag", ["g"]).collect()}
    for g in ("a", "b", "c"):
        assert got[g] == statistics.median([v for k, v in rows if k == g and v is not None])


def test_month_addition_overflows(spark):
    df = spark.createDataFrame([("2025-01-31", 1), ("2024-01-31", 1), ("2025-03-31", 1), ("2025-01-15", 13)],
                               "d string, n int")
    got = [r.x.isoformat() for r in df.select(add_months_overflowing(F.col("d").cast("date"), F.col("n"))
                                               .alias("x")).collect()]
    assert got == ["2025-03-03", "2024-03-02", "2025-05-01", "2026-02-15"]


def test_exact_rounding_of_ties(spark):
    df = spark.createDataFrame([(49, 400), (1, 8), (2, 3), (0, 5), (3, 0)], "k long, n long")
    got = [r.p for r in df.select(pct_1dp(F.col("k"), F.col("n")).alias("p")).collect()]
    assert got == [12.3, 12.5, 66.7, 0.0, None]
    halves = spark.createDataFrame([(-5, 2), (5, 2), (1005, 1000)], "a long, b long")
    got = [r.x for r in halves.select(ratio_half_up(F.col("a"), F.col("b"), 0).alias("x")).collect()]
    assert got == [-2.0, 3.0, 1.0]


def test_bootstrap_interval_is_deterministic_and_covers_mean(spark):
    rng = random.Random(11)
    rows = [(i, "a" if i % 3 else "b", rng.expovariate(1 / 50)) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    first = bootstrap_mean_interval(df, "id", F.col("v"), ["g"], resamples=100).orderBy("g").collect()
    again = bootstrap_mean_interval(df.repartition(5), "id", F.col("v"), ["g"], resamples=100).orderBy("g").collect()
    # The weights are a function of the row id, so only float summation order may differ.
    for a, b in zip(first, again):
        assert a.g == b.g and a.n_resamples == b.n_resamples
        assert a.ci_low == pytest.approx(b.ci_low, rel=1e-12)
        assert a.ci_high == pytest.approx(b.ci_high, rel=1e-12)
    for r in first:
        mean = statistics.fmean(v for _, g, v in rows if g == r.g)
        assert r.ci_low < mean < r.ci_high and r.n_resamples == 100


def test_with_previous_matches_per_key_scan(spark):
    rng = random.Random(5)
    # One key holds a third of the rows; NULL keys and repeated order values are included.
    keys = [1] * 500 + [rng.randint(2, 60) for _ in range(990)] + [None] * 10
    rows = [(i, k, rng.randint(0, 40), f"v{i}") for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "row_id long, k long, day int, tag string").repartition(7)
    settings = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with spark_conf(spark, settings):
        spread = (df.orderBy("k", "day", "row_id").where(F.col("k") == 1)
                  .select(F.spark_partition_id().alias("p")).distinct().count())
        got = with_previous(df, "k", ["day", "row_id"], ["row_id", "tag"]).collect()
    assert spread > 2
    previous = {}
    last_of_key = {}
    for row_id, k, day, tag in sorted((r for r in rows if r[1] is not None), key=lambda r: (r[1], r[2], r[0])):
        previous[row_id] = last_of_key.get(k, (None, None))
        last_of_key[k] = (row_id, tag)
    assert len(got) == len(rows)
    for r in got:
        assert (r.previous_row_id, r.previous_tag) == previous.get(r.row_id, (None, None))


class spark_conf:
    """Set session settings for the duration of a block."""

    def __init__(self, spark, settings):
        self.spark, self.settings, self.saved = spark, settings, {}

    def __enter__(self):
        for key, value in self.settings.items():
            self.saved[key] = self.spark.conf.get(key, None)
            self.spark.conf.set(key, value)

    def __exit__(self, *exc):
        for key, value in self.saved.items():
            if value is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, value)


def test_key_conflicts_match_brute_force(spark):
    rng = random.Random(3)
    # A third of the rows share one key, a few keys repeat, and some keys are NULL.
    keys = [7] * 300 + [rng.randint(100, 700) for _ in range(600)] + [None] * 20 + [5]
    rows = [(i, k) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "row_id long, k long").repartition(5)
    got = {r.row_id: r._conflict for r in flag_key_conflicts(df, "k").collect()}
    held = {}
    for _, k in rows:
        held[k] = held.get(k, 0) + 1
    assert got == {i: k is not None and held[k] > 1 for i, k in rows}
