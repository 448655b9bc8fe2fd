"""Landing the event stream: each delivered event stored once, bad rows set aside."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortflow.sources.snapshot import EVENT_FIELDS, classify_events, dedupe_events
from cohortflow.sources.tables import RAW_EVENTS_COLUMNS, ddl
from cohortflow.streaming.source import start

CHECKED_SCHEMA = f"{ddl(RAW_EVENTS_COLUMNS)}, reason string, outcome string"


def land_new(path: str, schema: str, finish: Callable[[DataFrame], DataFrame],
             partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends ``finish`` of a batch's new rows to the Parquet table at ``path``.

    The table itself tells which rows are new, so nothing is kept in memory between
    batches, and a batch that is replayed after a stop adds only what was missing.
    Repeats are equal in every column: only rows received in the batch's span of time
    are compared. ``finish`` must leave each distinct row once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        received = F.col("received_at")
        try:
            stored = batch.sparkSession.read.schema(schema).parquet(path).select(batch.columns)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            span = batch.agg(F.min(received).cast("string"), F.max(received).cast("string")).first()
            first, last = (F.lit(moment).cast("timestamp_ntz") for moment in span)
            batch = dedupe_events(batch, stored.where(received.isNull() | received.between(first, last)))
        finish(batch).write.mode("append").partitionBy(*partition_by).parquet(path)
    return write


def start_event_dedup(events: DataFrame, landed: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append each distinct delivered row to the Parquet table at ``landed`` once.

    A repeat delivered at any later time is recognised; no row is dropped for being late.
    """
    writer = events.writeStream.foreachBatch(land_new(landed, ddl(RAW_EVENTS_COLUMNS), dedupe_events))
    return start(writer, checkpoint, available_now)


def read_landed(spark: SparkSession, landed: str) -> DataFrame:
    """The landed events."""
    return spark.read.schema(ddl(RAW_EVENTS_COLUMNS)).parquet(landed)


def start_quarantine(events: DataFrame, users: DataFrame, output: str, checkpoint: str,
                     start_day: str, end_day: str, available_now: bool = True) -> StreamingQuery:
    """Validate distinct event rows as they arrive.

    Rows that pass land under ``outcome=passed``; failing rows land under
    ``outcome=quarantined`` with the first reason they fail. ``users`` is a
    fixed table in which unknown accounts are missing.
    """
    def check(rows: DataFrame) -> DataFrame:
        outcome = F.when(F.col("reason").isNull(), "passed").otherwise("quarantined")
        return classify_events(rows, users, start_day, end_day).withColumn("outcome", outcome)

    writer = events.writeStream.foreachBatch(land_new(output, CHECKED_SCHEMA, check, ["outcome"]))
    return start(writer, checkpoint, available_now)


def read_quarantined(spark: SparkSession, output: str) -> DataFrame:
    return (spark.read.schema(CHECKED_SCHEMA).parquet(output).where(F.col("outcome") == "quarantined")
            .select(*EVENT_FIELDS, "reason"))


def read_passed(spark: SparkSession, output: str) -> DataFrame:
    return (spark.read.schema(CHECKED_SCHEMA).parquet(output).where(F.col("outcome") == "passed")
            .select(*EVENT_FIELDS, "received_at"))
