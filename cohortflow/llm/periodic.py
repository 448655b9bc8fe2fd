"""Stretches of text that repeat themselves: the same words over and over.

A run is a stretch of words with a smallest period ``p`` (words ``p`` apart are
equal) that neither neighbour extends. All runs of a text come from the order of
its suffixes: their longest common prefixes (LCPs) are taken in descending order,
and the two classes of positions that each one joins are united, keeping every
class sorted. Two positions that thereby become neighbours at a distance of at
most their LCP are the first two periods of a run.

Texts are independent rows, so Spark spreads them; a task holds one batch of
texts, and at least one whole text, at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LENGTH = 6
MIN_REPEATS = 4
BATCH_WORDS = 500_000
RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def suffix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all positions by their next 1, 2, 4, ... words, until all differ.

    Positions share a rank at a level exactly if that many next words are equal.
    Each level only sorts the positions that the one before left tied.
    """
    n = len(words)
    ranks = np.full(n + 1, -1, dtype=np.int64)  # nothing follows the last word
    tied, keys, group = np.arange(n), words.astype(np.int64), np.zeros(n, dtype=np.int64)
    levels, width = [], 0
    while True:
        order = np.lexsort((keys, group)) if width else np.argsort(keys, kind="stable")
        tied, keys, group = tied[order], keys[order], group[order]
        new_group = np.r_[True, group[1:] != group[:-1]]
        new_key = new_group | np.r_[True, keys[1:] != keys[:-1]]
        index = np.arange(len(tied))
        first = np.maximum.accumulate(np.where(new_key, index, 0))
        start = np.maximum.accumulate(np.where(new_group, index, 0))
        ranks = ranks.copy()
        ranks[tied] = group + first - start
        levels.append(ranks)
        alone = new_key & np.r_[new_key[1:], True]
        tied = tied[~alone]
        if not len(tied):
            return levels
        width = width * 2 or 1
        group, keys = ranks[tied], ranks[np.minimum(tied + width, n)]


def common_prefixes(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal words from the positions ``a`` and ``b`` on."""
    n = len(levels[0]) - 1
    a, b, length = a.copy(), b.copy(), np.zeros(len(a), dtype=np.int64)
    for level in reversed(range(len(levels))):
        ranks = levels[level]
        step = np.where((ranks[a] == ranks[b]) & (a < n) & (b < n), 1 << level, 0)
        a, b, length = a + step, b + step, length + step
    return length


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows ``(start, length, period)``, in that order, of all runs of ``min_repeats`` (2 or more) periods.

    ``words`` are numbers, equal for equal words. Several texts may follow one
    another if none shares a number with another.
    """
    none = np.empty((0, 3), dtype=np.int64)
    if len(words) < min_length:
        return none
    least = min(max(min_length - p, (min_repeats - 1) * p) for p in range(1, min_length + 1))
    levels = suffix_ranks(words)
    _, sizes_at, sizes = np.unique(levels[min(least.bit_length(), len(levels)) - 1][:-1], return_inverse=True, return_counts=True)
    shared = np.flatnonzero(sizes[sizes_at] > 1)
    shared = shared[np.argsort(levels[-1][shared])]
    prefixes = common_prefixes(levels, shared[:-1], shared[1:])
    joins = np.flatnonzero(prefixes >= least)
    joins = joins[np.argsort(-prefixes[joins], kind="stable")]

    owner: dict[int, list[int]] = {}  # position: the sorted class that holds it
    seeds = []
    for a, b, prefix in zip(shared[joins].tolist(), shared[joins + 1].tolist(), prefixes[joins].tolist()):
        large, small = owner.get(a) or [a], owner.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        reach = prefix // (min_repeats - 1)
        for i, position in enumerate(small):
            at = bisect_left(large, position)
            # Both neighbours count only if no other position of the smaller class lies between.
            if at and position - large[at - 1] <= reach and (not i or small[i - 1] < large[at - 1]):
                seeds.append((large[at - 1], position, prefix))
            if at < len(large) and large[at] - position <= reach and (i + 1 == len(small) or small[i + 1] > large[at]):
                seeds.append((position, large[at], prefix))
        unite(large, small)
        for position in small:
            owner[position] = large
        owner[a] = owner[b] = large
    if not seeds:
        return none
    first, second, prefix = np.array(seeds, dtype=np.int64).T
    runs = np.stack([first, second - first + prefix, second - first], axis=1)
    extends = (first > 0) & (words[first - 1] == words[second - 1])
    runs = runs[~extends & (runs[:, 1] >= min_length)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def unite(large: list[int], small: list[int]) -> None:
    """Add the sorted positions of ``small`` to the sorted list ``large``."""
    if len(small) > 8:
        large += small
        large.sort()
    else:
        for position in small:
            large.insert(bisect_left(large, position), position)


def _batches(texts: pa.Array, size: int):
    """Words of as many texts at a time as hold ``size`` words, with the numbers of words per text."""
    words, lengths = [], []
    for text in texts:
        found = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
        words += found
        lengths.append(len(found))
        if len(words) >= size:
            yield words, lengths
            words, lengths = [], []
    if lengths:
        yield words, lengths


def _numbered(words: list[bytes], lengths: list[int]) -> np.ndarray:
    """A number per word, equal for equal words of the same text only."""
    numbers, start, new = [], 0, count()
    for length in lengths:
        seen = defaultdict(new.__next__)
        numbers += map(seen.__getitem__, words[start:start + length])
        start += length
    return np.array(numbers, dtype=np.int64)


def periodic_runs(text: Column, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> Column:
    """``struct<n_words, runs, collapsed>`` of a text.

    ``runs`` lists start (a word's number from 0), length and period of every run
    of at least ``min_length`` words and ``min_repeats`` periods, by start, then
    period. ``collapsed`` is the text's words, joined by single spaces, with only
    the first period of each run. Words are split at ASCII white space. NULL and
    blank texts have no words, no runs and an empty ``collapsed``.
    """
    @F.arrow_udf(f"struct<n_words:bigint,runs:{RUNS_TYPE},collapsed:string>")
    def analyse(texts: pa.Array) -> pa.Array:
        n_words, n_runs, found, collapsed = [], [0], [np.empty((0, 3), dtype=np.int64)], []
        for words, lengths in _batches(texts, BATCH_WORDS):
            ends = np.cumsum(lengths)
            runs = find_runs(_numbered(words, lengths), min_length, min_repeats)
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(change)[:-1] == 0
            for start, end in zip(ends - lengths, ends):
                part = words[start:end]
                if not kept[start:end].all():
                    part = compress(part, kept[start:end].tolist())
                collapsed.append(b" ".join(part).decode("utf-8", "surrogatepass"))
            text_of = np.searchsorted(ends, runs[:, 0], side="right")
            runs[:, 0] -= (ends - lengths)[text_of]
            found.append(runs)
            n_runs += np.bincount(text_of, minlength=len(lengths)).tolist()
            n_words += lengths
        start, length, period = np.concatenate(found).T
        fields = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(n_runs), pa.int32()), fields)
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), lists, pa.array(collapsed, pa.string())],
                                          ["n_words", "runs", "collapsed"])
    return analyse(text)
