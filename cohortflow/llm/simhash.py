"""Near-duplicate documents by SimHash, compared exactly in tiles.

Cut into one block more than the radius has bits, two fingerprints within the
radius agree in at least one block. Distinct fingerprints are therefore grouped
by each of their blocks, and a group is a tile whose members are compared with
numpy's exclusive-or and bit counts. A crowded group is tiled further by the
population counts of the four quarters of its fingerprints; large tiles are cut
into pieces, and tile pairs whose counts differ by more than the radius are
skipped. No pair within the radius is missed. Each comparison reports a spanning
star per linked group instead of all its pairs, so a group of many near copies
adds rows in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.storage import saved

SHINGLE = 3
MAX_BITS = 2
SEED = 42
QUARTERS = 4
TILE_ROWS = 1024
_hash64 = partial(xxhash.xxh64_intdigest, seed=SEED)


def fingerprint(text: str | None, size: int = SHINGLE) -> int:
    """Unsigned 64-bit SimHash over word shingles; zero for NULL or blank texts.

    A-Z is lower-cased, words are split at ASCII white space, and a text of fewer
    words than ``size`` is one shingle. Equal counts of ones and zeros give zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < size:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(_hash64, shingles), dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 255):  # so that a count fits in one byte
        bits = np.unpackbits(hashes[start:start + 255].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprint_column(text: Column, size: int = SHINGLE) -> Column:
    """The fingerprint as a signed long with the same bits."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((fingerprint(t, size) for t in texts), np.uint64, len(texts)).view(np.int64))
    return prints(text)


def _stars(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of two tiles with the smallest one of their linked group."""
    differing = (a[:, None] ^ b[None, :]).view(np.uint64)  # numpy counts the bits of a signed number's absolute value
    left, right = np.nonzero(np.bitwise_count(differing) <= radius)
    nodes, index = np.unique(np.concatenate([a[left], b[right]]), return_inverse=True)
    x, y = index[:len(left)], index[len(left):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def _block_masks(blocks: int) -> list[int]:
    """Masks, as signed longs, that cut 64 bits into ``blocks`` runs of nearly equal width."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_fingerprints(prints: DataFrame, radius: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``(node, other)`` that join all distinct ``print`` values within ``radius`` bits."""
    width = 64 // QUARTERS
    step = width + 2 * radius + 1  # counts shifted by up to the radius stay apart
    counts = [F.bit_count(F.shiftrightunsigned("print", i * width).bitwiseAND(F.lit((1 << width) - 1)))
              for i in range(QUARTERS)]
    key = sum((c.cast("long") + radius) * step**i for i, c in enumerate(counts))
    blocks = F.array(*[F.col("print").bitwiseAND(F.lit(mask).cast("long")) for mask in _block_masks(radius + 1)])
    keyed = prints.select("print", key.alias("key"), F.posexplode(blocks).alias("block", "value"))
    group = ["block", "value"]
    sizes = (keyed.groupBy(*group, "key").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("group_rows", F.sum("rows").over(Window.partitionBy(*group)))  # one row per key of a group
             .where("group_rows > 1"))
    crowded = F.col("group_rows") > tile_rows
    tiles = saved(keyed.join(sizes, [*group, "key"])
                  .withColumn("pieces", F.when(crowded, F.ceil(F.col("rows") / tile_rows)).otherwise(1))
                  .groupBy(*group, F.when(crowded, F.col("key")).alias("key"), F.pmod(F.xxhash64("print"), F.col("pieces")).alias("piece"))
                  .agg(F.collect_list("print").alias("prints")), "simhash_tiles")
    moves = [sum(d * step**i for i, d in enumerate(move))
             for move in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, move)) <= radius]
    near = F.explode(F.array(*[F.lit(m).cast("long") for m in moves if m >= 0]))  # each pair from one side
    left = (tiles.where("key IS NOT NULL")
            .select(*group, "key", F.col("piece").alias("left_piece"), F.col("prints").alias("left_prints"), near.alias("move"))
            .withColumn("key", F.col("key") + F.col("move")))
    pairs = (left.join(tiles, [*group, "key"]).where("move > 0 OR left_piece <= piece").select("left_prints", "prints")
             .unionByName(tiles.where("key IS NULL").select(F.col("prints").alias("left_prints"), "prints")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column(0), batch.column(1)):
                node, other = _stars(a.values.to_numpy(), b.values.to_numpy(), radius)
                if len(node):
                    yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(other)], ["node", "other"])

    return pairs.mapInArrow(compare, "node long, other long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the roots; root is the smallest node reachable.

    Alternates two steps until nothing changes: every node passes its larger
    neighbours, then its smaller ones, on to the smallest node it knows.
    """
    state = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    before = None
    while True:
        both = state.unionByName(state.select(F.col("other").alias("node"), F.col("node").alias("other")))
        low = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        larger = (both.where("other > node").join(low, "node")
                  .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        low = larger.groupBy("node").agg(F.min("other").alias("low"))
        smaller = larger.join(low, "node")
        state = saved(smaller.select(F.col("other").alias("node"), F.col("low").alias("other"))
                      .unionByName(low.select("node", F.col("low").alias("other")))
                      .where("node > other").distinct(), "simhash_components")
        now = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == before:
            return state.select("node", F.col("other").alias("root"))
        before = now


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, print, component_id`` per row: documents linked, directly or in steps, by close fingerprints.

    ``component_id`` is the smallest document id of the group, the document's own
    if it has no near copy. Repeated ids give repeated rows; NULL ids keep their
    fingerprint and join a group without naming it.
    """
    rows = saved(documents.select(F.col(doc_id).alias("doc_id"), fingerprint_column(F.col(text), size).alias("print")),
                 "simhash_prints")
    firsts = saved(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash_distinct")
    roots = connected(saved(linked_fingerprints(firsts.select("print"), max_bits), "simhash_links"))
    grouped = firsts.join(roots, firsts["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    ids = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = saved(grouped.join(ids, "root").select("print", "component_id"), "simhash_members")
    return rows.join(members, "print").select("doc_id", "print", "component_id")


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: the one with the smallest id.

    Among different texts of one id the smallest hash decides. NULL ids come last,
    so such a row stays only if its group has no other id. Of rows that repeat both
    id and text, any one stays. Further columns may have any name.
    """
    text_hash = F.xxhash64("text")
    keys = saved(documents.select(F.col("doc_id").alias("key_id"), text_hash.alias("key_hash"), fingerprint_column(F.col("text")).alias("print"))
                 .groupBy("key_id", "key_hash", "print").agg(F.count(F.lit(1)).alias("times")), "simhash_keys")
    first = lambda key: F.min(key).alias("first")
    firsts = saved(keys.groupBy("print").agg(first(F.struct(F.col("key_id").isNull().alias("unnamed"), "key_id", "key_hash"))), "simhash_distinct")
    roots = connected(saved(linked_fingerprints(firsts.select("print")), "simhash_links"))
    chosen = (firsts.join(roots, firsts["print"] == roots["node"], "left").groupBy(F.coalesce("root", "print").alias("root"))
              .agg(first("first")).select(F.col("first.key_id").alias("chosen_id"), F.col("first.key_hash").alias("chosen_hash")))
    stays = F.col("chosen_hash").isNotNull()
    special = saved(keys.join(chosen, F.col("key_id").eqNullSafe(F.col("chosen_id")) & (F.col("key_hash") == F.col("chosen_hash")), "left")
                    .where(~stays | (F.col("times") > 1)).select("key_id", "key_hash", stays.alias("stays")), "simhash_extra")
    same = F.col("documents.doc_id").eqNullSafe(F.col("special.key_id")) & (F.xxhash64("documents.text") == F.col("special.key_hash"))
    kept = documents.alias("documents").join(special.alias("special"), same, "left_anti")
    repeated = special.where("stays")
    if not repeated.isEmpty():
        once = documents.alias("documents").join(repeated.alias("special"), same, "left_semi").dropDuplicates(["doc_id", "text"])
        kept = kept.unionByName(once)
    return kept.select(documents.columns)
