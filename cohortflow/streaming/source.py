"""Reading the event stream, and the tables that streaming jobs keep up to date."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortflow.sources.snapshot import committed, read_versioned, write_versioned
from cohortflow.sources.tables import RAW_EVENTS_COLUMNS, ddl

# Name pattern of event files, or folders of part files, inside the watched folder.
EVENT_FILES = "user_events*.parquet"
FOLD_EVERY = 20


def event_stream(spark: SparkSession, folder: str, file_pattern: str = EVENT_FILES,
                 files_per_batch: int | None = None) -> DataFrame:
    """Raw events as a stream over what matches ``file_pattern`` in ``folder``: Parquet files or folders of them.

    Raises an error if nothing matches, since such a stream would stay empty.
    """
    path, schema = f"{folder}/{file_pattern}", ddl(RAW_EVENTS_COLUMNS)
    spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a query; ``available_now`` processes what has arrived, in batches, then stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _changes(path: str, period: int) -> str:
    return f"{path}/changes/period={period}"


def keep_largest(path: str, schema: str, keys: Sequence[str], fold_every: int = FOLD_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps a stored table at ``path``: one row per key, the largest value of each column.

    A batch only adds its own rows. Every ``fold_every`` batches these are folded
    into the table, so neither a batch nor a reader goes through all earlier
    batches. A replayed batch changes nothing, as values only grow.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(_changes(path, batch_id // fold_every))
        if (batch_id + 1) % fold_every == 0:
            rows = read_largest(batch.sparkSession, path, schema, keys)
            write_versioned(batch.sparkSession, {"rows": rows}, path, upto=str(batch_id // fold_every))
    return write


def read_largest(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The table kept by ``keep_largest``; empty before the first batch."""
    base = committed(spark, path)
    parts = [spark.createDataFrame([], schema)]
    if base:
        parts.append(read_versioned(spark, path, "rows"))
    try:
        parts.append(spark.read.schema(schema).parquet(_changes(path, int(base["upto"]) + 1 if base else 0)))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy(*keys).agg(*[F.max(c).alias(c) for c in rows.columns if c not in keys])
