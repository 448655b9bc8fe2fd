"""Structured Streaming versions of the event landing, validation and funnel jobs.

Events arrive as Parquet files in a folder and are read as a stream in file
order. Late rows of any delay and repeated deliveries are expected, so no row is
ever dropped for being late.

Two output styles keep restarts exact:

* landed events are compared with the stored table, batch by batch: only rows that
  it lacks are appended, so a replayed batch adds nothing twice and no state is kept;
* stateful results keep state per key (per user, per channel or per day) without a
  watermark, run in update mode and pass each batch's changed rows to a stored table
  with one row per key. Values in it only grow and the largest stays, so a replayed
  batch leaves the table unchanged. Use the RocksDB state store provider for large state.
"""
