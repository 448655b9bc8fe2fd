"""Competition ranks (1, 1, 3) without a global sort of the ranked rows.

A window ordered over the whole table runs in a single task. Ranks only depend
on how many rows have a larger value, so they are computed over the histogram of
distinct values -- far fewer rows than the table when values repeat, as rounded
percentages and counts do -- and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.joins import join_on_null_safe_key


def rank_descending(df: DataFrame, value: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 + number of rows whose ``value`` is strictly larger.

    NULL values rank after every non-NULL value.
    """
    histogram = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    above = Window.orderBy(F.col(value).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = histogram.select(
        value,
        (F.coalesce(F.sum("_rows").over(above), F.lit(0)) + 1).cast("int").alias(rank_col))
    return join_on_null_safe_key(df, ranks, value)
