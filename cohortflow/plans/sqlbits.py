"""SQL fragments for the reference queries written against DuckDB.

The reference queries read the raw tables registered as views named ``users``,
``user_events``, ``subscriptions`` and ``channel_costs``. Rounding is written as
integer arithmetic so it agrees exactly with the Spark plans.
"""

from __future__ import annotations


def pct_sql(part: str, whole: str) -> str:
    """100 * part / whole rounded half away from zero to 1 dp (non-negative integers)."""
    return (f"CASE WHEN ({whole}) > 0 THEN CAST((2000 * CAST({part} AS HUGEINT) + ({whole})) "
            f"// (2 * CAST({whole} AS HUGEINT)) AS DOUBLE) / 10 END")


def floor_div_sql(a: str, b: str) -> str:
    """Floor division of integer expressions with a positive divisor."""
    return f"((({a}) - ((({a}) % ({b})) + ({b})) % ({b})) // ({b}))"


def ratio_half_up_sql(num: str, den: str, digits: int) -> str:
    """num / den rounded half up to ``digits`` decimals, for integer expressions, den > 0."""
    scale = 10 ** digits
    n = f"(CAST({num} AS HUGEINT) * {2 * scale} + CAST({den} AS HUGEINT))"
    d = f"(CAST({den} AS HUGEINT) * 2)"
    return f"CASE WHEN ({den}) > 0 THEN CAST({floor_div_sql(n, d)} AS DOUBLE) / {scale} END"


def money_units_sql(amount: str) -> str:
    """An amount as an integer number of millionths."""
    return f"CAST(CAST({amount} AS DECIMAL(24,6)) * 1000000 AS HUGEINT)"


STEP_DATES_CTE = """step_dates AS (
    SELECT u.user_id, u.acquisition_channel, u.signup_date,
           s.activated_date, s.subscribed_date
    FROM users u
    LEFT JOIN (
        SELECT user_id,
               MAX(CASE WHEN event_name = 'activated' THEN event_date END) AS activated_date,
               MAX(CASE WHEN event_name = 'subscribed' THEN event_date END) AS subscribed_date
        FROM user_events
        WHERE user_id IS NOT NULL AND event_date IS NOT NULL
          AND event_name IN ('activated', 'subscribed')
        GROUP BY user_id
    ) s ON s.user_id = u.user_id
)"""


def funnel_measures_sql() -> str:
    return (f"{pct_sql('activated', 'signups')} AS activation_rate_pct,\n"
            f"       {pct_sql('subscribed', 'activated')} AS subscribe_given_activated_pct,\n"
            f"       {pct_sql('subscribed', 'signups')} AS overall_conversion_pct")


def funnel_by_sql(group_select: str, group_by: str) -> str:
    """Funnel counts and percentages per group, over ``step_dates``."""
    return f"""WITH {STEP_DATES_CTE},
counts AS (
    SELECT {group_select},
           COUNT(*) AS signups,
           COUNT(activated_date) AS activated,
           COUNT(subscribed_date) AS subscribed
    FROM step_dates
    GROUP BY {group_by}
)
SELECT *, {funnel_measures_sql()}
FROM counts"""


def two_sided_p_sql(abs_z: str, terms: int = 120, depth: int = 80) -> str:
    """``2 * (1 - Phi(abs_z))`` in plain SQL, for a non-negative column name.

    Below 6 it uses Marsaglia's series ``Phi(z) = 1/2 + phi(z) * sum z^(2k+1)/(2k+1)!!``
    in nested form; from 6 up, the continued fraction of ``erfc``.
    """
    series = "1"
    for k in range(terms, 0, -1):
        series = f"(1 + {abs_z} * {abs_z} / {2 * k + 1} * {series})"
    x = f"({abs_z} / sqrt(2))"
    fraction = x
    for n in range(depth, 0, -1):
        fraction = f"({x} + {n / 2!r} / {fraction})"
    small = f"(1 - 2 * exp(-{abs_z} * {abs_z} / 2) / sqrt(2 * pi()) * {abs_z} * {series})"
    large = f"(exp(-{x} * {x}) / sqrt(pi()) / {fraction})"
    return f"CASE WHEN {abs_z} = 0 THEN 1.0 WHEN {abs_z} < 6 THEN {small} ELSE {large} END"


def z_test_sql(ka: str, na: str, kb: str, nb: str, c: float, alpha: float) -> str:
    """Select list of the two-proportion test columns, from a subquery with columns
    ``rate_a, rate_b, se, z`` computed by :func:`z_test_inputs_sql`."""
    half = f"({c!r} * sqrt(rate_a * (1 - rate_a) / {na} + rate_b * (1 - rate_b) / {nb}))"
    p = two_sided_p_sql("abs(z)")
    return (f"rate_a, rate_b, 100 * (rate_b - rate_a) AS diff_pp,\n"
            f"       100 * (rate_b - rate_a - {half}) AS ci_low_pp,\n"
            f"       100 * (rate_b - rate_a + {half}) AS ci_high_pp, z,\n"
            f"       {p} AS p_value,\n"
            f"       ({p}) < {alpha!r} AS significant")


def z_test_inputs_sql(ka: str, na: str, kb: str, nb: str) -> str:
    q = f"(CAST({ka} + {kb} AS DOUBLE) / ({na} + {nb}))"
    se = f"sqrt({q} * (1 - {q}) * (1.0 / {na} + 1.0 / {nb}))"
    return (f"CAST({ka} AS DOUBLE) / {na} AS rate_a, CAST({kb} AS DOUBLE) / {nb} AS rate_b,\n"
            f"       CASE WHEN {se} > 0 THEN (CAST({kb} AS DOUBLE) / {nb} - CAST({ka} AS DOUBLE) / {na}) / {se}"
            f" ELSE 0.0 END AS z")
