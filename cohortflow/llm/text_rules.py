"""Rules that reject repetitive or incompressible text.

Natural text compresses to a narrow band of its size. The whole text and each of
its fixed chunks are compressed with zstandard; the band of allowed ratios
depends on the length, since short texts hardly compress. Plain counts of words
and repeats reject very short and self-repeating texts first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

LEVEL = 3
CHUNK_BYTES = 4096
# Least bytes of a text, and the lowest and highest compressed size over size. Shorter texts are not judged.
BANDS = ((128, 0.35, 1.1), (256, 0.33, 0.95), (512, 0.30, 0.85), (1024, 0.27, 0.8), (4096, 0.23, 0.75), (16384, 0.18, 0.72))
CHUNK_BAND = (0.25, 0.75)
ODD_CHUNKS = 0.2  # share of chunks outside the band that a text may have
LEAST_WORDS = 10
REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\x0b\x0c\r"

RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "ratio double, n_chunks int, n_odd_chunks int, base_failed boolean, kept boolean")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside any run of ``window`` words that occurs twice or more, its first occurrence included."""
    if len(words) < window + 1:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    runs = ids
    for _ in range(window - 1):  # number the distinct runs, one word longer each time
        _, runs = np.unique(runs[:-1] * len(numbers) + ids[len(ids) - len(runs) + 1:], return_inverse=True)
    again = np.bincount(runs)[runs] > 1
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(again)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + window, -1)
    return int(np.count_nonzero(covered.cumsum()))


def within_bands(size: int, ratio: float, chunks: list[float]) -> tuple[bool, int]:
    """Whether a text's ratios are allowed for its length, and how many chunks are outside their band."""
    odd = sum(not CHUNK_BAND[0] <= r <= CHUNK_BAND[1] for r in chunks)
    low, high = next(((a, b) for least, a, b in reversed(BANDS) if size >= least), (0.0, float("inf")))
    return low <= ratio <= high and odd <= ODD_CHUNKS * len(chunks), odd


def judge(text: str | None, compress) -> tuple:
    data = (text or "").encode("utf-8", "surrogatepass")
    words, size = data.split(), len(data)
    lines = [x for x in data.split(b"\n") if x.strip(BLANKS)]
    repeats = repeated_words(words)
    ratio = len(compress(data)) / size if size else 0.0
    starts = [*range(0, size - CHUNK_BYTES + 1, CHUNK_BYTES)]
    if starts and size % CHUNK_BYTES:
        starts.append(size - CHUNK_BYTES)  # the last chunk reaches back, so that the text's end is judged too
    chunks = [len(compress(data[i:i + CHUNK_BYTES])) / CHUNK_BYTES for i in starts]
    fits, odd = within_bands(size, ratio, chunks)
    failed = len(words) < LEAST_WORDS or 100 * repeats > REPEATED_PERCENT * len(words)
    return (len(words), len(text or "") - (size - len(data.translate(None, BLANKS))), size - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeats, ratio, len(chunks), odd, failed, fits and not failed)


def text_rules(text: Column) -> Column:
    """Counts, compression ratios and the verdict ``kept`` of each whole text, as a struct.

    Words are separated by ASCII white space. NULL counts as empty; a text of fewer
    than ten words fails. ``n_dup_lines`` counts lines with a word that equal an
    earlier line of the text.
    """
    names = [field.split()[0] for field in RESULT.split(", ")]

    @F.pandas_udf(RESULT)
    def rules(texts: pd.Series) -> pd.DataFrame:
        compress = zstandard.ZstdCompressor(level=LEVEL).compress
        return pd.DataFrame([judge(t, compress) for t in texts], columns=names)
    return rules(text)
