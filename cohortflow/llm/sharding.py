"""Shards of nearly equal size by sampled splitters.

Documents are ordered by a hash of their text, so equal texts lie together. A
sample drawn by size gives the quantiles that cut this order into ranges; ranges
that turn out overfull, say by one very common text, or that hold more rows than
one task should sort, are subdivided by document.
Running sizes within the ranges, on top of the exact sizes of all ranges before,
place every document on a scale of bytes that is cut into equal shards. Shard
sizes then differ by about one document. Only DataFrame expressions are used, and
texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.storage import saved

SHARDS = 24
RANGES_PER_SHARD = 16
SAMPLES_PER_RANGE = 64
PIECE_ROWS = 500_000
ROW_BYTES = 8


def _range_number(key: Column, splitters: list[int]) -> Column:
    """How many of the ascending splitters are at most ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    bounds = F.expr(f"array({','.join(f'{s}L' if s > -2**63 else 'long(-9223372036854775808)' for s in splitters)})")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(splitters).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= key, at + step).otherwise(at))


def assign_shards(documents: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text",
                  piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row.

    ``size`` is the text's UTF-8 bytes (none for NULL) plus 8; ``slot`` numbers the
    rows of a shard from 0 without gaps. Repeated rows and NULL ids are placed like
    any other; an empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = saved(documents.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("key")), "shard_rows")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    ranges = shards * RANGES_PER_SHARD
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    draws = F.floor(F.col("size") * (ranges * SAMPLES_PER_RANGE / max(total, 1)) + chance).cast("int")
    quantiles = [i / ranges for i in range(1, ranges)]
    splitters = (rows.select("key", draws.alias("draws")).where("draws > 0")
                 .select("key", F.explode(F.array_repeat(F.lit(1), F.col("draws"))))
                 .agg(F.percentile_approx("key", quantiles, 100 * ranges)).first()[0])
    ranged = rows.withColumn("range", _range_number(F.col("key"), sorted(set(splitters or []))))
    share = F.greatest(F.sum("size") / max(total, 1), F.count(F.lit(1)) / max(count, 1)) * ranges
    pieces = ranged.groupBy("range").agg(F.greatest(F.when(share > 2, F.ceil(share)).otherwise(1), F.ceil(F.count(F.lit(1)) / piece_rows)).alias("pieces"))
    cut = saved(ranged.join(F.broadcast(pieces), "range")  # one row per range
                .withColumn("piece", F.pmod(F.xxhash64("doc_id", "key"), F.col("pieces"))).drop("pieces"), "shard_ranges")
    earlier = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cut.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
               .select("range", "piece", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                       F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before")))
    inside = Window.partitionBy("range", "piece").orderBy("key", "doc_id", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    placed = saved(cut.join(F.broadcast(offsets), ["range", "piece"])  # one row per piece
                   .select("doc_id", "size", "text_crc32", F.floor(middle * shards / max(total, 1)).cast("int").alias("shard"),
                           (F.col("rows_before") + F.count(F.lit(1)).over(inside)).alias("place")), "shard_places")
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return (placed.join(F.broadcast(firsts), "shard")  # one row per shard
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")))
