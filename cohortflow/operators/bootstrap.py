"""Poisson bootstrap of group means, fully distributed.

Each row enters every resample ``b`` with a weight drawn from Poisson(1) -- the
standard large-data approximation of resampling with replacement. The weight is
a pure function of the row id, ``b`` and the seed (through ``xxhash64``), so a
retried task draws the same weights, and no resample is ever gathered in one
place: weighted sums are partially aggregated per (group, resample) before the
shuffle, and each group's percentile interval is taken over its ``resamples``
means only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = float(2 ** 53)


def poisson_one_weight(row_id: Column, resample: Column, seed: int, max_weight: int = 18) -> Column:
    """A Poisson(1) draw by inverting its distribution function at a hashed uniform.

    Larger weights than 18 are less likely than the uniform's 53 bits can tell.
    """
    uniform = F.pmod(F.xxhash64(row_id, resample, F.lit(seed)), F.lit(2 ** 53)).cast("double") / _HASH_RANGE
    weight = F.lit(max_weight)
    cumulative, term = 0.0, math.exp(-1.0)
    bounds = []
    for k in range(max_weight):
        cumulative += term
        term /= k + 1
        bounds.append((k, cumulative))
    for k, bound in reversed(bounds):
        weight = F.when(uniform < F.lit(bound), F.lit(k)).otherwise(weight)
    return weight


def bootstrap_mean_interval(df: DataFrame, row_id: str, value: Column, by: list[str],
                            resamples: int = 200, alpha: float = 0.05, seed: int = 42) -> DataFrame:
    """Percentile interval of the mean of ``value`` per group over Poisson resamples."""
    valued = df.where(value.isNotNull()).select(*by, F.col(row_id), value.cast("double").alias("_v"))
    weighted = valued.select(
        *by, "_v", F.explode(F.sequence(F.lit(1), F.lit(resamples))).alias("_b"), F.col(row_id))
    weighted = weighted.withColumn("_w", poisson_one_weight(F.col(row_id), F.col("_b"), seed))
    means = (weighted.where(F.col("_w") > 0)
             .groupBy(*by, "_b")
             .agg((F.sum(F.col("_w") * F.col("_v")) / F.sum("_w")).alias("_mean")))
    bounds = F.percentile(F.col("_mean"), F.array(F.lit(alpha / 2), F.lit(1 - alpha / 2)))
    return means.groupBy(*by).agg(F.count(F.lit(1)).alias("n_resamples"), bounds.alias("_ci")).select(
        *by, "n_resamples", F.col("_ci")[0].alias("ci_low"), F.col("_ci")[1].alias("ci_high"))
