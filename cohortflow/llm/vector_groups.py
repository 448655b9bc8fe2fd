"""Near-duplicate vectors, found by short codes and confirmed by their exact cosine.

Every vector is turned by one random rotation and kept as the signs of its
coordinates, with the factor that corrects the lengths of such codes. Signs and
factor estimate the cosine with any other vector without bias, and the known
spread of the estimate gives its confidence bound. Only vectors with a partner
that may reach the threshold are fetched and compared exactly.

Vectors meet in buckets named by their strongest turned coordinates, the ones
least likely to change sign between near vectors. Large buckets are cut into
tiles that are compared pair by pair, so no task holds more than two tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.simhash import connected
from cohortflow.llm.storage import saved

THRESHOLD = 0.95
# Standard deviations that an estimate may be off before a pair is missed.
CONFIDENCE = 5.0
TILE_ROWS = 1024
LEVELS = 15
# Coordinates that name a bucket, and strongest coordinates they are chosen from. The same for
# tables of any size, so that a pair of vectors is found or missed whatever else is stored.
BUCKETS = (1, 5)
CODE = "dim int, keys array<bigint>, axes array<int>, signs binary, levels binary, factor double, low double, step double"


@lru_cache(maxsize=4)
def rotation(dim: int, seed: int = 42) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim)))[0]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square over- or underflows
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def encode(vectors: np.ndarray, named_by: int, strongest: int) -> pd.DataFrame:
    """The columns of ``CODE`` for vectors of one length."""
    n, dim = vectors.shape
    strongest = min(strongest, dim)
    named_by = named_by if dim > 2 * strongest else 1  # few coordinates make few buckets anyway
    turned = unit(vectors) @ rotation(dim)
    axes = np.argpartition(-np.abs(turned), strongest - 1, axis=1)[:, :strongest]
    axes = np.sort(2 * axes + (np.take_along_axis(turned, axes, axis=1) > 0), axis=1)
    keys = np.stack([sum(axes[:, i] * (2 * dim) ** place for place, i in enumerate(chosen))
                     for chosen in combinations(range(strongest), named_by)], axis=1)
    low, high = turned.min(axis=1), turned.max(axis=1)
    step = np.maximum(high - low, 1e-12) / LEVELS
    levels = np.zeros((n, dim + dim % 2), dtype=np.uint8)
    levels[:, :dim] = np.rint((turned - low[:, None]) / step[:, None])
    rows = lambda matrix: [row.tobytes() for row in matrix]
    return pd.DataFrame({"dim": dim, "keys": list(keys), "axes": list(axes), "signs": rows(np.packbits(turned > 0, axis=1)),
                         "levels": rows(levels[:, ::2] << 4 | levels[:, 1::2]),
                         "factor": np.abs(turned).sum(axis=1) / np.sqrt(dim), "low": low, "step": step})


def codes(vector: Column, named_by: int, strongest: int) -> Column:
    """The code of each vector; vectors may differ in length."""
    @F.pandas_udf(CODE)
    def code(vectors: pd.Series) -> pd.DataFrame:
        lengths = vectors.map(len)
        parts = [encode(np.stack(group.to_numpy()), named_by, strongest).set_index(group.index)
                 for _, group in vectors.groupby(lengths)]
        return pd.concat(parts).reindex(vectors.index)
    return code(vector.cast("array<double>"))


def _matrix(rows: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), dtype=np.uint8).reshape(len(rows), -1)


def may_link(a: pa.StructArray, b: pa.StructArray, dim: int, threshold: float) -> np.ndarray:
    """Which rows of one tile may reach the threshold with which of another, as far as their codes tell."""
    signs = np.unpackbits(_matrix(a.field("signs")), axis=1, count=dim).astype(np.float32) * 2 - 1
    packed = _matrix(b.field("levels"))
    levels = np.stack([packed >> 4, packed & 15], axis=2).reshape(len(b), -1)[:, :dim]
    factor, low, step = a.field("factor").to_numpy(), b.field("low").to_numpy(), b.field("step").to_numpy()
    values = (levels * step[:, None] + low[:, None]).astype(np.float32)
    estimate = signs @ values.T / (np.sqrt(dim) * factor[:, None])
    spread = np.sqrt(((1 - threshold ** 2) * np.maximum(1 - factor ** 2, 0) / max(dim - 1, 1e-9) + step.max() ** 2 / 12)) / factor
    return estimate >= threshold - CONFIDENCE * spread[:, None]


def _undecided(coded: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """``pair, same, last_axis, side, node``: the vectors that each pair of tiles has to compare exactly."""
    keyed = coded.select("dim", F.explode("keys").alias("key"), "node", F.struct("node", "signs", "levels", "factor", "low", "step").alias("code"))
    pieces = keyed.groupBy("dim", "key").agg(F.ceil(F.count(F.lit(1)) / tile_rows).alias("pieces"))
    tiles = saved(keyed.join(pieces, ["dim", "key"])
                  .groupBy("dim", "key", F.pmod(F.xxhash64("node"), F.col("pieces")).alias("piece"))
                  .agg(F.collect_list("code").alias("tile")), "vector_tiles")
    pairs = (tiles.select("dim", "key", F.col("piece").alias("left_piece"), F.col("tile").alias("left_tile"))
             .join(tiles, ["dim", "key"]).where("left_piece <= piece"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, key, left_piece, left, piece, right in zip(*batch.columns):
                a, b = left.values, right.values
                linked = may_link(a, b, dim.as_py(), threshold)
                if left_piece == piece:
                    np.fill_diagonal(linked, False)
                rows, columns = linked.any(axis=1), linked.any(axis=0)
                if rows.any():
                    pair = [dim.as_py(), key.as_py(), left_piece.as_py(), piece.as_py()]
                    nodes = [a.field("node").to_numpy()[rows], b.field("node").to_numpy()[columns]]
                    yield pa.RecordBatch.from_arrays([pa.array([value]) for value in [*pair, *nodes]], ["dim", "key", "left_piece", "piece", "lefts", "rights"])

    found = pairs.mapInArrow(compare, "dim long, key long, left_piece long, piece long, lefts array<long>, rights array<long>")
    sides = F.explode(F.array(F.struct(F.lit(True).alias("left"), F.col("lefts").alias("nodes")),
                              F.struct(F.lit(False).alias("left"), F.col("rights").alias("nodes"))))
    return (found.select("dim", "key", "left_piece", "piece", sides.alias("side"))
            .select("dim", "key", "left_piece", "piece", "side.left", F.explode("side.nodes").alias("node")))


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links ``left[i], right[i]`` as one link from each node to the smallest node of its linked group."""
    nodes, index = np.unique(np.concatenate([left, right]), return_inverse=True)
    x, y = index[:len(left)], index[len(left):]
    label, before = np.arange(len(nodes)), None
    while before is None or (label != before).any():
        before, low = label, np.minimum(label[x], label[y])
        label = label.copy()
        np.minimum.at(label, x, low)
        np.minimum.at(label, y, low)
        label = label[label]
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def link_exactly(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the two sides of one pair of tiles: their number per node, and a spanning part of them.

    Two vectors can meet in several buckets. They count in the one named by the
    first coordinates they share.
    """
    left, right = rows[rows["left"]], rows[~rows["left"]]
    dim, key, first = rows["dim"].iloc[0], rows["key"].iloc[0], rows["left_piece"].iloc[0] == rows["piece"].iloc[0]
    a, b = (np.stack(side["embedding"].to_numpy()).astype(np.float64) for side in (left, right))
    i, j = np.nonzero(unit(a) @ unit(b).T >= threshold)
    x, y = left["node"].to_numpy()[i], right["node"].to_numpy()[j]
    fresh = x < y if first else np.ones(len(x), dtype=bool)
    i, j, x, y = i[fresh], j[fresh], x[fresh], y[fresh]
    named = []
    while key or not named:
        named.append(key % (2 * dim))
        key //= 2 * dim
    left_axes, right_axes = (np.stack(side["axes"].to_numpy()) for side in (left, right))
    before = np.zeros(len(i), dtype=np.int64)  # shared coordinates up to the last one that names the bucket
    for axis in range(left_axes.shape[1]):
        shared = (left_axes[i, axis, None] == right_axes[j]).any(axis=1)
        before += shared & (left_axes[i, axis] <= max(named))
    here = before == rows["named_by"].iloc[0]
    i, j, x, y = i[here], j[here], x[here], y[here]
    counts = pd.concat([pd.Series(right["copies"].to_numpy()[j], index=x), pd.Series(left["copies"].to_numpy()[i], index=y)]).groupby(level=0).sum()
    nodes, others = spanning_links(x, y)
    return pd.concat([pd.DataFrame({"node": counts.index, "links": counts.to_numpy()}),
                      pd.DataFrame({"node": nodes, "other": others})])


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, vec_id: str = "vec_id", embedding: str = "embedding",
                           buckets: tuple[int, int] | None = None, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id`` per row: how many others have a cosine of ``threshold`` or more, and the group.

    ``component_id`` is the smallest id reachable by links, the row's own
    included. Vectors that are NULL, empty or zero, or hold NULL or non-finite
    numbers, link with nothing, and so do vectors of different lengths. Equal
    vectors are compared once, however many rows hold them. Repeated ids give
    repeated rows; a NULL id never names a group of others. An empty table gives no rows.
    """
    value = F.col(embedding)
    fit = (F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0))
    hashes = [F.when(fit, F.xxhash64(value)).alias("hash_a"), F.when(fit, F.xxhash64(F.lit(1), value)).alias("hash_b")]
    rows = vectors.select(F.col(vec_id).alias("vec_id"), value.alias("embedding"), *hashes)
    distinct = saved(rows.where("hash_a IS NOT NULL").groupBy("hash_a", "hash_b")
                     .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
                     .withColumn("node", F.monotonically_increasing_id()), "vector_distinct")
    named_by, strongest = buckets or BUCKETS
    coded = saved(distinct.select("node", "copies", "embedding", codes(F.col("embedding"), named_by, strongest).alias("code"))
                  .select("node", "copies", "embedding", "code.*"), "vector_codes")
    exact = coded.select("node", "copies", "embedding", "axes", F.when(F.col("dim") > 2 * F.size("axes"), named_by).otherwise(1).alias("named_by"))
    compared = saved(_undecided(coded, threshold, tile_rows).join(exact, "node")
                     .groupBy("dim", "key", "left_piece", "piece")
                     .applyInPandas(lambda rows: link_exactly(rows, threshold), "node long, links long, other long"), "vector_links")
    links = compared.where("links IS NOT NULL").groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected(compared.where("other IS NOT NULL").select("node", "other")).withColumnRenamed("node", "linked")
    grouped = distinct.join(roots, distinct["node"] == roots["linked"], "left").select(
        "node", "hash_a", "hash_b", "first_id", "copies", F.coalesce("root", "node").alias("root"))
    ids = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = saved(grouped.join(ids, "root").join(links, "node", "left")
                    .select("hash_a", "hash_b", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector_members")
    return (rows.drop("embedding").join(members, ["hash_a", "hash_b"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))
