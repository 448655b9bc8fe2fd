"""Joins of a large, possibly skewed table to a table keyed by the join column.

Product events are heavily skewed by account: one internal account can hold a
large share of all rows. A shuffle join on ``user_id`` would send every row of
that account to one task. ``join_to_keyed`` splits the left side instead:

* hot keys -- keys holding at least ``1 / max_hot`` of the left rows -- are found
  with a partially aggregated count. There can be at most ``max_hot`` of them,
  so their rows of the keyed table form a broadcast of proven size;
* rows of hot keys join that broadcast map-side, spread over all tasks;
* all other rows take an ordinary shuffle join, now free of the hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_HOT = 1000


def hot_keys(df: DataFrame, key: str, max_hot: int = DEFAULT_MAX_HOT) -> DataFrame:
    """Keys holding at least ``1 / max_hot`` of the non-NULL-key rows of ``df``.

    At most ``max_hot`` keys qualify, since their rows cannot exceed the total.
    """
    counts = (df.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias("_rows")))
    total = counts.select(F.sum("_rows")).scalar()
    return counts.where(F.col("_rows") * F.lit(max_hot) >= total).select(key)


def join_to_keyed(left: DataFrame, keyed: DataFrame, key: str, how: str,
                  max_hot: int = DEFAULT_MAX_HOT) -> DataFrame:
    """``left.join(keyed, key, how)`` with hot keys of ``left`` joined map-side.

    ``keyed`` should hold one row per key (a dimension such as users); ``how``
    is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Rows with a NULL key
    go through the shuffle join and behave exactly as in a plain join.
    """
    hot = F.broadcast(hot_keys(left, key, max_hot))
    keyed_hot = F.broadcast(keyed.join(hot, key, "left_semi"))
    left_hot = left.join(hot, key, "left_semi")
    left_cold = left.join(hot, key, "left_anti")
    return (left_hot.join(keyed_hot, key, how)
            .unionByName(left_cold.join(keyed, key, how)))


def join_on_null_safe_key(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join on ``key`` treating NULL as a value of its own (NULL matches NULL).

    The right side's key is renamed first, so the join stays unambiguous even
    when both sides are derived from the same table.
    """
    renamed = right.withColumnRenamed(key, "_right_key")
    return left.join(renamed, left[key].eqNullSafe(renamed["_right_key"]), how).drop("_right_key")
