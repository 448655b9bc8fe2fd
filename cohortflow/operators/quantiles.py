"""Exact medians of whole-day lags, computed from value histograms.

An exact percentile aggregate buffers every value of a group in one task. Day
lags take few distinct values (bounded by the span of the calendar), so the
median is read off the cumulative histogram instead: the shuffle carries one
row per group and distinct value, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median_by_histogram(df: DataFrame, value: str, group_cols: Sequence[str] = (),
                              out: str = "median", count_out: str | None = None) -> DataFrame:
    """Median of ``value`` per group: the middle value, or the mean of the two middle values.

    NULL values are ignored; groups with no values are absent.
    """
    group_cols = list(group_cols)
    histogram = (df.where(F.col(value).isNotNull())
                 .groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_rows")))
    upto = Window.partitionBy(*group_cols).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group_cols)
    cumulative = histogram.select(
        *group_cols, value,
        F.sum("_rows").over(upto).alias("_upto"),
        F.sum("_rows").over(whole).alias("_total"))
    lower_rank = F.floor((F.col("_total") + 1) / 2)
    upper_rank = F.floor(F.col("_total") / 2) + 1
    aggs = [
        ((F.min(F.when(F.col("_upto") >= lower_rank, F.col(value)))
          + F.min(F.when(F.col("_upto") >= upper_rank, F.col(value)))) / 2.0)
        .cast("double").alias(out)
    ]
    if count_out:
        aggs.append(F.max("_total").cast("long").alias(count_out))
    grouped = cumulative.groupBy(*group_cols) if group_cols else cumulative.groupBy()
    return grouped.agg(*aggs)
