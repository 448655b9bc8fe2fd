"""The previous row of the same key in a total order, without a per-key task.

``lag()`` over ``Window.partitionBy(key)`` puts every row of one key in one
task, so an account holding a third of all rows becomes one straggler. Here the
rows are range-partitioned on the whole sort key instead (the bounds are
sampled on key *and* order columns, so one dominant key is split across many
tasks) and checkpointed to the shared folder so every pass sees the same
partitions. ``lag`` then runs per (partition, key); the first row of a key in a
partition takes its predecessor from the last row of the nearest earlier
non-empty partition -- a table of one row per partition, a broadcast whose size
is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.numbering import checkpoint_ready


def with_previous(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                  prefix: str = "previous_") -> DataFrame:
    """``df`` plus ``prefix + c`` for each ``c`` in ``carry``, taken from the previous row.

    The previous row is the one before it among rows of the same ``key`` in the
    order ``order`` (which, with ``key``, must be a total order); the first row
    of each key gets NULLs. Rows with a NULL ``key`` form no sequence and get
    NULLs too.
    """
    checkpoint_ready(df)
    sort_cols = [key, *order]
    tagged = (df.orderBy(*[F.col(c).asc_nulls_first() for c in sort_cols])
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    within = Window.partitionBy("_part", key).orderBy(*sort_cols)
    lagged = tagged.select(
        "*",
        F.row_number().over(within).alias("_pos"),
        *[F.lag(c).over(within).alias(f"_lag_{c}") for c in carry])

    # Last row of every non-empty partition, then the last row before each partition.
    last = tagged.groupBy("_part").agg(
        F.max_by(F.struct(*[F.col(c) for c in dict.fromkeys([key, *carry])]),
                 F.struct(*[F.col(c) for c in sort_cols])).alias("_last"))
    earlier = Window.orderBy("_part")
    carry_in = last.select("_part", F.lag("_last").over(earlier).alias("_carry"))

    boundary = F.broadcast(carry_in)
    joined = lagged.join(boundary, "_part", "left")
    from_before = ((F.col("_pos") == 1) & F.col(key).isNotNull()
                   & (F.col("_carry")[key] == F.col(key)))
    out = joined.select(
        *df.columns,
        *[F.when(F.col(key).isNull(), F.lit(None))
          .when(F.col("_pos") == 1, F.when(from_before, F.col("_carry")[c]))
          .otherwise(F.col(f"_lag_{c}")).alias(prefix + c) for c in carry])
    return out
