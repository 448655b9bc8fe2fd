"""Consecutive row numbers 1..N over a global order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted (the range bounds are sampled on
the whole sort key, so even one dominant leading key is split across tasks),
each row records its partition and position, and a table of partition sizes --
one row per partition, so a broadcast of bounded size -- turns positions into
global numbers. The sorted rows are checkpointed to the shared checkpoint
folder first, so both passes see exactly the same partitions even if executors
are lost in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() keeps the partition index above this bit.
_PARTITION_SHIFT = 33


def number_rows(df: DataFrame, order: list[Column], id_col: str) -> DataFrame:
    """``df`` with ``id_col`` = position 1..N in ``order`` (which must be a total order)."""
    checkpoint_ready(df)
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (F.col("_offset") + local + 1).cast("long"))
            .drop("_part", "_pos", "_offset"))


def checkpoint_ready(df: DataFrame) -> None:
    """Point the context at the configured shared checkpoint folder."""
    from cohortflow.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
