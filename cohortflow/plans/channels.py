"""Canonical acquisition channels derived from the data.

Channel text arrives dirty: the same channel in different case, with a
trailing space, or with tracking parameters appended after a ``?``. Grouping by
the raw text splits one channel across many spellings. Here the text is
reduced to a key -- tracking parameters dropped, spaces trimmed, case folded --
and each key is spelled the way most rows spell it (ties to the smallest
text), so the result keeps the familiar names without a hand-kept list.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.plans.funnel import CHANNEL, funnel_by, step_events, user_step_dates, with_rates
from cohortflow.plans.significance import (conversion_ci, conversion_ci_sql, conversion_significance,
                                           conversion_significance_sql, holm_correction, pairwise_significance)
from cohortflow.plans.sqlbits import two_sided_p_sql

# Everything from the first "?" on is a tracking suffix.
TRACKING_SUFFIX = r"\?.*$"


def channel_text(channel: Column) -> Column:
    """The channel text without tracking parameters or surrounding spaces."""
    return F.trim(F.regexp_replace(channel, TRACKING_SUFFIX, ""))


def channel_key(channel: Column) -> Column:
    return F.lower(channel_text(channel))


def channel_name(channel: Column) -> Column:
    """The key with only A-Z folded; NULL for empty text."""
    name = F.trim(F.substring_index(channel, "?", 1))
    return F.nullif(F.translate(name, ascii_uppercase, ascii_lowercase), F.lit(""))


def canonical_spellings(users: DataFrame, by: str = CHANNEL) -> DataFrame:
    """One row per channel key with its most common cleaned spelling."""
    spelled = (users.where(F.col(by).isNotNull())
               .select(channel_key(F.col(by)).alias("_key"), channel_text(F.col(by)).alias("_text"))
               .groupBy("_key", "_text").agg(F.count(F.lit(1)).alias("_rows")))
    return spelled.groupBy("_key").agg(
        F.min(F.struct((-F.col("_rows")).alias("neg"), F.col("_text").alias("text")))
        .getField("text").alias("_canonical"))


def with_canonical_channel(users: DataFrame, by: str = CHANNEL) -> DataFrame:
    """``users`` with ``by`` replaced by its canonical spelling (NULL stays NULL)."""
    spellings = canonical_spellings(users, by)
    keyed = users.withColumn("_key", channel_key(F.col(by)))
    return (keyed.join(spellings, "_key", "left")
            .withColumn(by, F.col("_canonical")).drop("_key", "_canonical"))


def canonical_channel_counts(users: DataFrame, events: DataFrame, by: str = CHANNEL) -> DataFrame:
    """Funnel counts and percentages per canonical channel, unordered.

    Users are counted per spelling as stored; only these counts are folded.
    """
    measures = ("signups", "activated", "subscribed")
    spelled = funnel_by(user_step_dates(users, events), [by]).groupBy(
        channel_key(F.col(by)).alias("_key"), channel_text(F.col(by)).alias("_text")).agg(*[F.sum(m).alias(m) for m in measures])
    folded = spelled.groupBy("_key").agg(
        F.min(F.struct((-F.col("signups")).alias("neg"), F.col("_text").alias("text")))["text"].alias(by),
        *[F.sum(m).alias(m) for m in measures])
    return with_rates(folded, [by])


def channel_canonical_funnel(users: DataFrame, events: DataFrame, by: str = CHANNEL) -> DataFrame:
    """The funnel per canonical channel, best overall conversion first."""
    return canonical_channel_counts(users, events, by).orderBy(
        F.col("overall_conversion_pct").desc(), F.col(by).asc_nulls_last())


def canonical_conversion_ci(users: DataFrame, events: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Wilson interval of conversion per canonical channel, highest rate first.

    Split spellings make many tiny groups with wide intervals; folding them
    gives each real channel its whole sample.
    """
    return conversion_ci(canonical_channel_counts(users, events), alpha=alpha)


def canonical_conversion_significance(users: DataFrame, events: DataFrame, baseline: str,
                                      alpha: float = 0.05) -> DataFrame:
    """z-test of the baseline canonical channel against every other canonical channel."""
    return conversion_significance(canonical_channel_counts(users, events), baseline, alpha=alpha)


def _canonical_counts_sql() -> str:
    from cohortflow.plans.sqlbits import STEP_DATES_CTE, funnel_measures_sql

    text = "trim(regexp_replace(acquisition_channel, '\\?.*$', ''))"
    return f"""WITH spelled AS (
    SELECT lower({text}) AS k, {text} AS t, COUNT(*) AS n FROM users
    WHERE acquisition_channel IS NOT NULL GROUP BY k, t
),
canon AS (SELECT k, t FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY k ORDER BY n DESC, t) AS r
                            FROM spelled) WHERE r = 1),
users_canonical AS (
    SELECT u.user_id, c.t AS acquisition_channel, u.signup_date
    FROM users u LEFT JOIN canon c ON c.k = lower({text.replace('acquisition_channel', 'u.acquisition_channel')})
),
{STEP_DATES_CTE.replace('FROM users u', 'FROM users_canonical u')},
counts AS (SELECT acquisition_channel, COUNT(*) AS signups, COUNT(activated_date) AS activated,
                  COUNT(subscribed_date) AS subscribed FROM step_dates GROUP BY acquisition_channel)
SELECT *, {funnel_measures_sql()} FROM counts"""


def corrected_significance(steps: DataFrame, alpha: float = 0.05) -> DataFrame:
    """z-test of conversion for every pair of channels, corrected for the number of pairs.

    Spellings of a channel are folded, as each would add tests; users without a channel are left out.
    """
    named = steps.select(channel_name(F.col(CHANNEL)).alias(CHANNEL), "subscribed_date")
    counts = named.groupBy(CHANNEL).agg(F.count(F.lit(1)).alias("signups"), F.count("subscribed_date").alias("subscribed"))
    return holm_correction(pairwise_significance(counts, alpha=alpha), alpha).select(
        "channel_a", "channel_b", "rate_a", "rate_b", "z", "p_value", "adjusted_p_value", "significant")


def conversion_change_drivers(users: DataFrame, events: DataFrame, as_of: str, start: str, outcome_days: int = 60) -> DataFrame:
    """Each quarter's change in conversion, split over channels: they convert differently, or bring another share of signups.

    Only users with ``outcome_days`` behind them count. Users are counted per quarter
    and channel first; everything after works on these few rows. The first quarter
    has none to compare with.
    """
    first = step_events(events, ["subscribed"]).groupBy("user_id").agg(F.min("event_date").alias("subscribed_date"))
    quarter = lambda day: F.year(day) * 4 + F.quarter(day)
    due = F.date_add("signup_date", outcome_days)
    counts = (users.where(due <= F.lit(as_of).cast("date")).join(first, "user_id", "left")
              .groupBy(quarter(F.col("signup_date")).alias("q"), channel_name(F.col(CHANNEL)).alias("channel"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("subscribed_date") <= due).alias("k")))
    zero = F.lit(0).cast("bigint")
    both = (counts.select("q", "channel", "n", "k", zero.alias("n0"), zero.alias("k0"))
            .unionByName(counts.select((F.col("q") + 1).alias("q"), "channel", zero.alias("n"), zero.alias("k"), F.col("n").alias("n0"), F.col("k").alias("k0")))
            .groupBy("q", "channel").agg(*[F.sum(c).alias(c) for c in ("n", "k", "n0", "k0")]))
    whole = Window.partitionBy("q")
    both = both.select("*", *[F.sum(c).over(whole).alias(f"all_{c}") for c in ("n", "k", "n0", "k0")])
    ratio = lambda part, of: F.col(part) / F.nullif(F.col(of), F.lit(0))
    rate, rate0 = F.coalesce(ratio("k", "n"), ratio("k0", "n0")), F.coalesce(ratio("k0", "n0"), ratio("k", "n"))
    share, share0 = ratio("n", "all_n"), ratio("n0", "all_n0")
    overall = (ratio("all_k", "all_n") + ratio("all_k0", "all_n0")) / 2
    label = F.format_string("%d-Q%d", F.floor((F.col("q") - 1) / 4), (F.col("q") - 1) % 4 + 1)
    return (both.where((F.col("all_n") > 0) & (F.col("all_n0") > 0) & (F.col("q") > quarter(F.lit(start).cast("date"))))
            .select(label.alias("quarter"), "channel", F.col("n").alias("signups"), F.col("k").alias("converted"),
                    (100 * (share + share0) / 2 * (rate - rate0)).alias("rate_effect_pp"),
                    (100 * (share - share0) * ((rate + rate0) / 2 - overall)).alias("mix_effect_pp")))


# Reference SQL (DuckDB).
CANONICAL_COUNTS_SQL = _canonical_counts_sql()
CHANNEL_CANONICAL_FUNNEL_SQL = CANONICAL_COUNTS_SQL + "\nORDER BY overall_conversion_pct DESC, acquisition_channel"
CANONICAL_CONVERSION_CI_SQL = conversion_ci_sql(CANONICAL_COUNTS_SQL)
CANONICAL_CONVERSION_SIGNIFICANCE_SQL = conversion_significance_sql(CANONICAL_COUNTS_SQL)

_NAMED = """nullif(translate(trim(split_part(acquisition_channel, '?', 1)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')"""

CORRECTED_SIGNIFICANCE_SQL = f"""WITH g AS (
    SELECT {_NAMED} AS c, COUNT(*) AS n,
           COUNT(*) FILTER (WHERE user_id IN (SELECT user_id FROM user_events WHERE event_name = 'subscribed' AND event_date IS NOT NULL AND user_id IS NOT NULL)) AS k
    FROM users GROUP BY c HAVING c IS NOT NULL),
p AS (SELECT a.c AS channel_a, b.c AS channel_b, a.k / a.n AS rate_a, b.k / b.n AS rate_b, (a.k + b.k) / (a.n + b.n) AS pooled,
             COALESCE((rate_b - rate_a) / nullif(sqrt(pooled * (1 - pooled) * (1 / a.n + 1 / b.n)), 0), 0) AS z, abs(z) AS az
      FROM g a JOIN g b ON a.c < b.c),
t AS (SELECT *, greatest({two_sided_p_sql("az")}, 1e-300) AS p_value FROM p),
r AS (SELECT *, p_value * (COUNT(*) OVER () - row_number() OVER (ORDER BY p_value) + 1) AS product FROM t)
SELECT channel_a, channel_b, rate_a, rate_b, z, p_value, least(MAX(product) OVER (ORDER BY p_value), 1.0) AS adjusted_p_value,
       adjusted_p_value < 0.05 AS significant FROM r"""

CONVERSION_CHANGE_DRIVERS_SQL = f"""WITH c AS (
    SELECT CAST(year(signup_date) * 4 + quarter(signup_date) AS INTEGER) AS q, {_NAMED} AS channel, COUNT(*) AS n,
           COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM user_events e WHERE e.user_id = u.user_id AND event_name = 'subscribed'
                                          AND event_date <= signup_date + 60)) AS k
    FROM users u WHERE signup_date + 60 <= DATE '2026-06-30' GROUP BY ALL),
t AS (SELECT q, SUM(n) AS n, SUM(k) / SUM(n) AS rate FROM c GROUP BY q),
b AS (SELECT COALESCE(c.q, p.q + 1) AS q, COALESCE(c.channel, p.channel) AS channel, COALESCE(c.n, 0) AS n, COALESCE(c.k, 0) AS k,
             COALESCE(c.k / c.n, p.k / p.n) AS rate, COALESCE(p.k / p.n, c.k / c.n) AS rate0, COALESCE(p.n, 0) AS n0
      FROM c FULL JOIN c p ON p.q + 1 = c.q AND p.channel IS NOT DISTINCT FROM c.channel)
SELECT CAST((b.q - 1) // 4 AS VARCHAR) || '-Q' || CAST((b.q - 1) % 4 + 1 AS VARCHAR) AS quarter, channel, b.n AS signups, k AS converted,
       100 * (b.n / t.n + n0 / t0.n) / 2 * (b.rate - rate0) AS rate_effect_pp,
       100 * (b.n / t.n - n0 / t0.n) * ((b.rate + rate0) / 2 - (t.rate + t0.rate) / 2) AS mix_effect_pp
FROM b JOIN t ON t.q = b.q JOIN t t0 ON t0.q = b.q - 1 WHERE b.q > 2024 * 4 + 3"""
