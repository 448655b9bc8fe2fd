"""Byte-level BPE through sentencepiece, from a plain rank file.

The rank file lists base64 tokens with their merge ranks. Each token's bytes are
mapped to printable characters and become a piece of a sentencepiece BPE model
whose score is the negative rank, so the library merges in rank order. The model
is written directly in the protobuf wire format, with identity normalisation and
piece numbers equal to the ranks. Texts are cut by a split pattern first and each
match is encoded on its own; decoding maps the pieces back to bytes.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Contractions, letters, digits, other symbols and white space, as the rank files expect.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 150_000
CACHED_LENGTH = 64
# Printable stand-ins for bytes: printable Latin-1 characters stand for themselves, the rest follow from 256 on.
_PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARS = {b: chr(b) for b in _PLAIN} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PLAIN)}


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file, read through Spark or from this machine."""
    if "://" in path:
        lines = [r[0] for r in spark.read.text(path).collect()]
    else:
        with open(path) as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, lines))}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _message(field: int, data: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(data)) + data


def model_bytes(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose piece numbers are the ranks; the unknown piece comes last."""
    def piece(text: str, score: float, kind: int) -> bytes:
        return _message(1, _message(1, text.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", score) + _number(3, kind))

    tokens = sorted(ranks, key=ranks.get)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    normal, unknown, bpe, none = 1, 2, 2, 2**64 - 1
    pieces = b"".join(piece("".join(map(BYTE_CHARS.get, t)), -ranks[t], normal) for t in tokens)
    trainer = _number(3, bpe) + _number(40, len(tokens)) + b"".join(_number(f, none) for f in (41, 42, 43))
    normalizer = _message(1, b"identity") + b"".join(_number(f, 0) for f in (3, 4, 5))
    return pieces + piece("<unk>", 0, unknown) + _message(2, trainer) + _message(3, normalizer)


class ByteBPE(dict):
    """Encodes and decodes with a model of ``model_bytes``; itself a bounded cache of encoded matches."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.matches = regex.compile(pattern).findall
        to_byte = {c: b for b, c in BYTE_CHARS.items()}
        size = self.processor.get_piece_size() - 1
        self.tokens = [bytes(map(to_byte.get, self.processor.id_to_piece(i))) for i in range(size)]

    def __missing__(self, match: str) -> bytes:
        ids = self.processor.encode("".join(map(BYTE_CHARS.get, match.encode("utf-8", "surrogatepass"))))
        data = np.array(ids, dtype="<u4").tobytes()
        if len(match) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[match] = data
        return data

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.matches(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def _tokenizer(model: bytes) -> ByteBPE:
    return ByteBPE(model)


def token_ids(text: Column, model: bytes) -> Column:
    """Array of token ids of each text; NULL counts as empty."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        bpe = _tokenizer(model)
        data, ends = bytearray(), [0]
        for text in texts:  # one at a time, so that a batch's texts are held once
            data += bpe.encode(text.as_py() or "")
            ends.append(len(data) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(data, dtype="<i4")))
    return ids(text)


def round_trip(text: Column, model: bytes) -> Column:
    """Encode each text and decode its ids: ``n_tokens, ids_sha256, decoded_sha256``; NULL counts as empty."""
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        bpe = _tokenizer(model)
        rows = []
        for text in texts:
            ids = bpe.encode(text or "")
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
    return digests(text)
