"""Work tables shared by the operators of this subpackage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortflow.session import scratch_path


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    This cuts the lineage in storage that outlives executors, and the stored
    size lets Spark choose between a broadcast and a shuffle for later joins.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
