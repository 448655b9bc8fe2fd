"""Token ids in compact binary files with access to single documents.

Documents are stored in ascending id order. Each one's ids, ended by an end
token, are compressed on their own with a zstandard dictionary that all share,
so short documents stay small and can be read alone. A store is a folder:

    dictionary/   one row: the dictionary and its sha256
    segments/     rows of up to some MB: the compressed documents back to back,
                  the dictionary's sha256, the number of ids before it in its part,
                  and per document its id, the offset of its first byte and its
                  number of ids

Both are Parquet, so every storage that Spark writes to will do.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

END_ID = 2
SEGMENT_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCUMENTS = 2000
SAMPLE_CHARS = 8000
CACHED_PIECES = 600_000
CACHED_LENGTH = 64
BLOCK_WORDS = 20_000
BATCH_BYTES = 16 << 20
SEGMENT_SCHEMA = ("part int, first long, dictionary_sha256 string, doc_ids array<long>, offsets array<long>, "
                  "n_tokens array<long>, data binary")

# How tokenizers with word ends commonly split words: contractions, letters, single digits, other symbols.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same for characters that Unicode normalisation leaves alone. Any other character may change
# the one before it or belong to its run, so it stays together with that piece and the rest of the word.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
SYMBOLS = r"!-/:-@\[-`{-~¡-§©«¬®°±¶·»¿×÷‐-‧€"
PLAIN = f"[{LETTERS}0-9{SYMBOLS}]"
OTHER = rf"[^{LETTERS}0-9{SYMBOLS} \t\r\n][^ \t\r\n]*"
PIECES = re.compile(f"(?:[{LETTERS}]+|'(?:[sStTmMdD]|[rRvV][eE]|[lL][lL])|[0-9]|[{SYMBOLS}]+)(?:{OTHER})?|{OTHER}")
PLAIN_PIECE = re.compile(f"{PLAIN}+")


class WordEncoder:
    """Encodes many texts at once: each distinct word once, from a bounded cache of its pieces.

    Valid for tokenizers that drop white space before merging, such as those with
    word-end markers: no token crosses a space or a line break. If the tokenizer also
    splits words by ``SPLIT_PATTERN``, words are cut at its borders first, so that a
    word with another comma or quote behind it is not merged again.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.ids: dict[str, bytes] = {}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        plain = "".join(re.findall(PLAIN, "".join(map(chr, range(0x2060)))))
        self.splits = bool(suffix and json.dumps(SPLIT_PATTERN) in tokenizer_json and self.tokenizer.normalizer
                           and self.tokenizer.normalizer.normalize_str(plain) in (plain, plain.lower()))
        self.pieces = PIECES if self.splits else re.compile("(?s:.+)")
        if self.splits:
            self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
            self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as little-endian integers of ``dtype``; NULL counts as empty."""
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        numbered = words.flatten().dictionary_encode()
        distinct = numbered.dictionary.to_pylist()
        blocks = (self._encode_words(distinct[i:i + BLOCK_WORDS]) for i in range(0, len(distinct), BLOCK_WORDS))
        ids = pa.array(chain.from_iterable(blocks), pa.large_binary(), size=len(distinct))
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids.take(numbered.indices)), pa.scalar(b"", pa.large_binary()))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        if len(self.ids) > CACHED_PIECES:  # the pieces met first are the most frequent ones; keep those
            for piece in list(islice(self.ids, CACHED_PIECES // 2, None)):
                del self.ids[piece]
        cut = list(map(self.pieces.findall, words))
        new = list(set(chain.from_iterable(cut)).difference(self.ids))
        self._merge(new)
        coded = [b"".join(map(self.ids.__getitem__, pieces)) for pieces in cut]
        for piece in new:
            if len(piece) > CACHED_LENGTH:
                del self.ids[piece]
        return coded

    def _merge(self, pieces: list[str]) -> None:
        """Encode new pieces: those of plain characters in one go, cut after each word end, others one by one."""
        plain = [p for p in pieces if PLAIN_PIECE.fullmatch(p)] if self.splits else []
        if plain:
            [coded] = self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)
            ids = np.array(coded.ids, dtype=self.dtype)
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * self.dtype.itemsize).tolist()
            data = ids.tobytes()
            self.ids.update((p, data[a:b]) for p, a, b in zip(plain, [0, *ends[:-1]], ends, strict=True))
            pieces = [p for p in pieces if p not in self.ids]
        coded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        self.ids.update((p, np.array(e.ids, dtype=self.dtype).tobytes()) for p, e in zip(pieces, coded))


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def train_dictionary(documents: DataFrame, tokenizer_json: str, end_id: int = END_ID) -> bytes:
    """A zstandard dictionary from the ids of at most ``SAMPLE_DOCUMENTS`` short documents.

    The sample is bounded in rows and in characters a row. Too few documents to
    train on give a dictionary of their plain ids.
    """
    short = documents.where(F.length("text").between(1, SAMPLE_CHARS)).select("text", F.xxhash64("text").alias("key"))
    keys = short.select("key").distinct().orderBy("key").limit(SAMPLE_DOCUMENTS)
    texts = short.join(F.broadcast(keys), "key").dropDuplicates(["key"]).orderBy("key").collect()
    encoder = _encoder(tokenizer_json)
    end = np.array([end_id], dtype=encoder.dtype).tobytes()
    samples = [ids + end for ids in encoder.encode(pa.array([r["text"] for r in texts], pa.string())).to_pylist()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return (b"".join(samples) + end)[:DICTIONARY_BYTES]


def write_token_store(documents: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Encode every ``text`` and store the ids in ascending ``doc_id`` order under the new folder ``path``.

    NULL texts are stored as empty, NULL ids first, repeated ids next to each other.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dictionary = train_dictionary(documents, tokenizer_json, end_id)
    sha256 = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(sha256, bytearray(dictionary))], "sha256 string, dictionary binary").write.parquet(f"{path}/dictionary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        compress = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        part, first, ids, offsets, counts, data = 0, 0, [], [], [], bytearray()

        def row() -> pa.RecordBatch:
            longs = pa.list_(pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([sha256]), pa.array([ids], longs),
                 pa.array([offsets], longs), pa.array([counts], longs), pa.array([bytes(data)], pa.binary())],
                ["part", "first", "dictionary_sha256", "doc_ids", "offsets", "n_tokens", "data"])

        for batch in batches:
            rows = max(1, batch.num_rows * BATCH_BYTES // max(1, batch.nbytes))
            for at in range(0, batch.num_rows, rows):
                doc_ids, texts, parts = batch.slice(at, rows).columns
                for doc_id, text_ids, in_part in zip(doc_ids, encoder.encode(texts), parts):
                    part, coded = in_part.as_py(), text_ids.as_py() + end
                    ids.append(doc_id.as_py())
                    offsets.append(len(data))
                    counts.append(len(coded) // len(end))
                    data += compress(coded)
                    if len(data) >= SEGMENT_BYTES:
                        yield row()
                        first, ids, offsets, counts, data = first + sum(counts), [], [], [], bytearray()
        if ids:
            yield row()

    (documents.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .select("doc_id", "text", F.spark_partition_id().alias("part"))
     .mapInArrow(pack, SEGMENT_SCHEMA).write.option("compression", "none").parquet(f"{path}/segments"))


def read_token_store(spark: SparkSession, path: str, token_bytes: int = 2) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, ids`` of every stored document, decompressed from the files.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian
    unsigned 32-bit integers and ``ids_crc32`` their checksum.
    """
    [(sha256, dictionary)] = spark.read.parquet(f"{path}/dictionary").select("sha256", "dictionary").collect()
    dictionary = bytes(dictionary)
    if hashlib.sha256(dictionary).hexdigest() != sha256:
        raise ValueError(f"the dictionary under {path} is damaged")
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(f"{path}/segments")
    # One row per written partition.
    sizes = segments.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
        for batch in batches:
            for used, first, doc_ids, offsets, counts, data in zip(*batch.columns):
                if used.as_py() != sha256:
                    raise ValueError(f"a segment under {path} needs another dictionary")
                view, offsets = memoryview(data.as_buffer()), offsets.as_py()
                ids = [np.frombuffer(decompress(view[a:b]), dtype=f"<u{token_bytes}").astype("<u4").tobytes()
                       for a, b in zip(offsets, [*offsets[1:], len(view)])]
                counts = np.array(counts.as_py(), dtype=np.int64)
                yield pa.RecordBatch.from_pandas(pd.DataFrame({
                    "doc_id": pd.array(doc_ids.as_py(), dtype="Int64"), "start": first.as_py() + counts.cumsum() - counts,
                    "n_tokens": [len(i) // 4 for i in ids], "ids_crc32": [zlib.crc32(i) for i in ids], "ids": ids}),
                    preserve_index=False)

    return (segments.join(F.broadcast(starts), "part")
            .select("dictionary_sha256", (F.col("before") + F.col("first")).alias("first"), "doc_ids", "offsets", "n_tokens", "data")
            .mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"))
