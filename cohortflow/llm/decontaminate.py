"""Find documents that contain benchmark passages.

A window of a document is compared with a benchmark item of the same number of
words. Every five-word shingle that a document shares with an item proposes the
window that lines the two up, or the document's first one if the item would
begin before the text, as when its first word is missing. Each distinct window
gets a 64-bit SimHash over its shingles, and a multi-index over eight 8-bit
blocks finds every item whose fingerprint differs in at most ``radius`` bits:
spread over eight blocks, so many differences leave at least one block with
``radius // 8`` or fewer, and each window looks up every such neighbour of its
blocks. The index holds eight short rows per item and no text. Candidates are
then verified by the exact similarity of the two bags of shingles, weighted by
how often each shingle occurs.

Words are lower-cased runs of characters other than white space. Items of fewer
than five words count as a single shingle of their own length. NULL, empty and
blank texts hold no passage; an item without words matches nothing. Everything
runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.storage import saved

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 23
BLOCKS, BLOCK_BITS = 8, 8


def shingle_hashes(text: Column, size: int) -> Column:
    """Hashes of all word shingles of ``size`` words, in text order, repeats included."""
    blank = " \t\n\x0b\x0c\r"
    words = F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(blank)), r"[ \t-\r]+")
    singles = F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))
    hashes, width = singles, 1
    while width < size:
        # Pair each run of words with the run (or the single word) that follows it.
        following, step = (hashes, width) if 2 * width <= size else (singles, 1)
        hashes = F.zip_with(hashes, F.slice(following, width + 1, 2**30), lambda a, b: F.xxhash64(a, b))
        width += step
    # zip_with pads the shorter side, so the last entries are no full shingles.
    return F.slice(hashes, F.lit(1), F.greatest(F.size(singles) - F.lit(size - 1), F.lit(0)))


def simhash(hashes: Column) -> Column:
    """64-bit SimHash of an array of hashes: a bit is set if it is in over half of them."""
    def with_bit(total: Column, bit: Column) -> Column:
        ones = F.size(F.filter(hashes, lambda h: F.getbit(h, bit) == 1))
        return total.bitwiseOR(F.when(ones * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), bit))
                               .otherwise(F.lit(0).cast("long")))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), with_bit)


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared over total shingle weight of two bags, each shingle weighted by its occurrences."""
    def times(bag: Column, x: Column) -> Column:
        return F.size(F.filter(bag, lambda y: y == x))
    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def _blocks(fingerprint: Column) -> Column:
    """(block number, value) of each block."""
    top = F.lit((1 << BLOCK_BITS) - 1)
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftright(fingerprint, i * BLOCK_BITS).bitwiseAND(top).alias("value"))
                     for i in range(BLOCKS)])


def _flips(most: int) -> Column:
    """Every change of at most ``most`` bits to a block."""
    return F.array(*[F.lit(m).cast("long") for m in range(1 << BLOCK_BITS) if m.bit_count() <= most])


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                            radius: int = RADIUS, doc_id: str = "doc_id", text: str = "text",
                            item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and item it contains: ``doc_id, item_id, start_word, n_words, similarity``.

    The best-matching window is reported, the earliest one on a tie. Repeated
    document or item ids are treated as one document or item each, with all their
    texts. Documents with a NULL id are not reported.
    """
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    words = F.size(shingle_hashes(F.col(item_text), 1))
    items = saved(benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"), words.alias("n_words"))
                  .where("n_words > 0").distinct(), "benchmark_items")
    sizes = [r[0] for r in items.select(F.least("n_words", F.lit(SHINGLE))).distinct().collect()]
    found = [_passages(docs, items.where(F.least("n_words", F.lit(SHINGLE)) == size), size, similarity, radius)
             for size in sorted(sizes)]
    if not found:
        return items.select(F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "item_id",
                            F.lit(0).alias("start_word"), "n_words", F.lit(0.0).alias("similarity"))
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    best = F.max_by(F.struct("start_word", "n_words", "similarity"), F.struct("similarity", -F.col("start_word")))
    return result.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def _passages(docs: DataFrame, items: DataFrame, size: int, similarity: float, radius: int) -> DataFrame:
    items = saved(items.select("item_id", "n_words", shingle_hashes(F.col("text"), size).alias("item_shingles"))
                  .withColumn("item_key", F.xxhash64("n_words", "item_shingles")), "benchmark_shingles")
    lined_up = (items.select("n_words", F.posexplode("item_shingles").alias("offset", "hash")).distinct())
    # posexplode_outer: the inner form adds a filter that would hash every text twice.
    shared = (docs.select("doc_id", F.posexplode_outer(shingle_hashes(F.col("text"), size)).alias("position", "hash"))
              .join(lined_up, "hash")
              .select("doc_id", "n_words", F.greatest(F.col("position") - F.col("offset"), F.lit(0)).alias("start_word")))
    places = saved(shared.groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "n_words")).alias("places")),
                   "benchmark_places")
    cut = F.slice("shingles", F.col("place.start_word") + 1, F.col("place.n_words") - (size - 1))
    windows = saved(docs.join(places, "doc_id")
                    .select("doc_id", "places", shingle_hashes(F.col("text"), size).alias("shingles"))
                    .select("doc_id", F.explode_outer("places").alias("place"), "shingles")
                    .select("doc_id", "place.*", cut.alias("window"))
                    .withColumn("window_key", F.xxhash64("n_words", "window")), "benchmark_windows")
    item_texts = items.select("item_key", "n_words", "item_shingles").dropDuplicates(["item_key"])
    index = saved(item_texts.select("item_key", "n_words", simhash(F.col("item_shingles")).alias("item_print"))
                  .select("*", F.explode(_blocks(F.col("item_print"))).alias("part"))
                  .select("item_key", "n_words", "item_print", "part.*"), "benchmark_index")
    window_texts = saved(windows.dropDuplicates(["window_key"])
                         .select("window_key", "n_words", "window", simhash(F.col("window")).alias("print")), "benchmark_prints")
    probes = (window_texts.select("window_key", "n_words", "print", F.explode(_blocks(F.col("print"))).alias("part"))
              .select("window_key", "n_words", "print", "part.*", F.explode(_flips(radius // BLOCKS)).alias("flip"))
              .withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))))
    candidates = saved(probes.join(index, ["n_words", "block", "value"])
                       .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
                       .select("window_key", "item_key").distinct(), "benchmark_candidates")
    matches = (candidates.join(item_texts.drop("n_words"), "item_key").join(window_texts.select("window_key", "window"), "window_key")
               .select("window_key", "item_key", weighted_similarity(F.col("window"), F.col("item_shingles")).alias("similarity"))
               .where(F.col("similarity") >= similarity)
               .join(items.select("item_key", "item_id"), "item_key"))
    return (windows.join(matches, "window_key")
            .select("doc_id", "item_id", "start_word", "n_words", "similarity"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that contain a benchmark passage; NULL ids stay."""
    hits = saved(find_benchmark_passages(documents, benchmark).select("doc_id").distinct(), "contaminated")
    return documents.join(hits, "doc_id", "left_anti").select(documents.columns)
