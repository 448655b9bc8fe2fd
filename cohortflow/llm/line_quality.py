"""Document quality from a linear-chain model over its lines.

A conditional random field labels every line good or bad. A line is described by
shares of symbols, capitals and the like, sorted into bins, and by the same bins
of the lines before and after it; neighbouring lines tend to share a label. The
forward-backward marginals, weighted by line length, give a document's share of
good text, from which a logistic curve makes its score.

Labels exist for documents only. Lines start with their document's label; then
lines of bad documents that look good on their own are relabelled, and the chain
is fitted to the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.labelled import labelled_texts

SAMPLE_DOCUMENTS = 3000
SAMPLE_CHARS = 50_000
THRESHOLD = 0.3
SYMBOLS = b"#*$%&|<>{}[]\\^~=+_@/`"
MARKS = b".,;:!?"
CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
LEVELS = np.array([0.01, 0.03, 0.06, 0.1, 0.15, 0.25, 0.4, 0.6, 0.8, 0.95])
BINS = len(LEVELS) + 1


def line_shares(line: str, seen: bool) -> tuple[float, ...]:
    """Shares from 0 to 1: symbols, marks, capitals, digits, repeated words, mean word length over 20, repeated line."""
    data = line.encode("utf-8", "surrogatepass")
    words, size = data.split(), len(data)
    kinds = (1 - len(data.translate(None, kind)) / size for kind in (SYMBOLS, MARKS, CAPITALS, DIGITS))
    return (*kinds, 1 - len(set(words)) / len(words), min(1.0, size / len(words) / 20), float(seen))


FEATURES = 7


@dataclass
class Lines:
    """Lines of many documents one after another; documents come longest first."""

    bins: np.ndarray  # line x feature: column of the weights
    before: np.ndarray  # line number of the neighbour, or the number of lines if there is none
    after: np.ndarray
    size: np.ndarray
    document: np.ndarray
    first: np.ndarray  # by document, in falling number of lines
    count: np.ndarray


def read_lines(texts: list[str]) -> Lines:
    """Lines with a word of each text; a text without words has none."""
    shares, sizes, counts = [], [], []
    for text in texts:
        seen: set[str] = set()
        lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
        for line in lines:
            shares.append(line_shares(line, line in seen))
            sizes.append(len(line))
            seen.add(line)
        counts.append(len(lines))
    count = np.array(counts, dtype=np.int64)
    first, total = count.cumsum() - count, len(sizes)
    document = np.repeat(np.arange(len(count)), count)
    order = np.argsort(-count, kind="stable")
    at = np.arange(total)
    last = first + count - 1
    bins = np.searchsorted(LEVELS, np.array(shares).reshape(-1, FEATURES), side="right") + np.arange(FEATURES) * BINS
    return Lines(bins, np.where(at == first[document], total, at - 1), np.where(at == last[document], total, at + 1),
                 np.array(sizes, dtype=float), document, first[order], count[order])


@dataclass(frozen=True)
class QualityModel:
    own: np.ndarray  # weight of each bin for "good", and of the bins of the neighbours
    before: np.ndarray
    after: np.ndarray
    bias: float
    same: float  # for two neighbours with the same label
    slope: float
    level: float


def _emissions(lines: Lines, model: QualityModel) -> np.ndarray:
    def near(weights: np.ndarray, neighbour: np.ndarray) -> np.ndarray:
        return np.append(weights[lines.bins].sum(axis=1), 0.0)[neighbour]
    return model.own[lines.bins].sum(axis=1) + near(model.before, lines.before) + near(model.after, lines.after) + model.bias


def _messages(odds: np.ndarray, lines: Lines, same: float, forward: bool) -> np.ndarray:
    """Log odds that each line receives from all lines on one side of it."""
    received = np.zeros(len(odds))
    for step in range(1, int(lines.count.max(initial=0))):
        many = int(np.searchsorted(-lines.count, -step))  # documents with more than ``step`` lines
        first, count = lines.first[:many], lines.count[:many]
        to = first + step if forward else first + count - 1 - step
        given = to - 1 if forward else to + 1
        x = odds[given] + received[given]
        received[to] = np.logaddexp(x + same, 0) - np.logaddexp(x, same)
    return received


def good_line_marginals(lines: Lines, model: QualityModel) -> np.ndarray:
    odds = _emissions(lines, model)
    total = odds + _messages(odds, lines, model.same, True) + _messages(odds, lines, model.same, False)
    return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def good_share(lines: Lines, model: QualityModel, documents: int) -> np.ndarray:
    """Length-weighted mean marginal per document; 0 for documents without words."""
    weight = np.bincount(lines.document, lines.size, documents)
    return np.bincount(lines.document, lines.size * good_line_marginals(lines, model), documents) / np.maximum(weight, 1)


def _fit_chain(lines: Lines, truth: np.ndarray, chained: bool, steps: int = 100) -> QualityModel:
    width = FEATURES * BINS
    state = np.zeros(3 * width + 2)
    mean, square = np.zeros_like(state), np.zeros_like(state)
    linked = lines.before < len(truth)
    pair = lines.before[linked]
    equal = truth[linked] == truth[pair]

    def model() -> QualityModel:
        return QualityModel(state[:width], state[width:2 * width], state[2 * width:3 * width], state[-2], state[-1], 1.0, 0.0)

    def gather(error: np.ndarray, neighbour: np.ndarray | None = None) -> np.ndarray:
        keep = slice(None) if neighbour is None else neighbour < len(truth)
        bins = lines.bins if neighbour is None else lines.bins[neighbour[keep]]
        return np.bincount(bins.ravel(), np.repeat(error[keep], FEATURES), width)

    for step in range(1, steps + 1):
        now = model()
        odds = _emissions(lines, now)
        left, right = (_messages(odds, lines, now.same, f) if chained else np.zeros(len(odds)) for f in (True, False))
        error = 1 / (1 + np.exp(-np.clip(odds + left + right, -50, 50))) - truth
        slope = np.concatenate([gather(error), gather(error, lines.before), gather(error, lines.after), [error.sum(), 0.0]])
        if chained and len(pair):
            a, b = (odds + left)[pair], (odds + right)[linked]
            alike, unlike = np.logaddexp(0, a + b) + now.same, np.logaddexp(a, b)
            slope[-1] = (1 / (1 + np.exp(np.clip(unlike - alike, -50, 50))) - equal).sum()
        slope = slope / len(truth) + 1e-3 * state
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        state = state - 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model()


def fit_quality(texts: list[str], labels: list[int]) -> QualityModel:
    """Fit on texts labelled 1 (good) or 0; without both labels every text gets the share of good ones."""
    truth, lines = np.array(labels, dtype=float), read_lines(texts)
    width = FEATURES * BINS
    if not len(lines.size) or truth.min() == truth.max():
        odds = np.log((truth.sum() + 0.5) / (len(truth) - truth.sum() + 0.5))
        return QualityModel(*np.zeros((3, width)), 0.0, 0.0, 0.0, float(odds))
    labelled = truth[lines.document]
    alone = good_line_marginals(lines, _fit_chain(lines, labelled, chained=False))
    relabelled = np.where((labelled == 0) & (alone > 0.5), 1.0, labelled)
    chain = _fit_chain(lines, relabelled, chained=True)
    share = good_share(lines, chain, len(texts))
    slope, level = 1.0, 0.0
    for _ in range(50):  # Newton steps, held back by a weak prior on the slope
        p = 1 / (1 + np.exp(-(slope * share + level)))
        w = p * (1 - p)
        hessian = np.array([[(w * share**2).sum() + 0.1, (w * share).sum()], [(w * share).sum(), w.sum() + 1e-3]])
        move = np.linalg.solve(hessian, [((truth - p) * share).sum() - 0.1 * slope, (truth - p).sum()])
        slope, level = slope + np.clip(move[0], -2, 2), level + np.clip(move[1], -2, 2)
    return QualityModel(chain.own, chain.before, chain.after, chain.bias, chain.same, float(slope), float(level))


def train_quality(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Fit on at most ``rows`` documents whose ``quality`` label is in ``labels``."""
    return fit_quality(*labelled_texts(documents, labels, "quality", rows, SAMPLE_CHARS))


def quality_scores(texts: list[str], model: QualityModel) -> np.ndarray:
    share = good_share(read_lines(texts), model, len(texts))
    return 1 / (1 + np.exp(-(model.slope * share + model.level)))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of each whole text; NULL and blank texts have no good line."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(quality_scores([t or "" for t in texts], model))
    return score(text)


def drop_poor(documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` whose text scores at least ``threshold``."""
    return documents.where(quality_score(F.col("text"), model) >= threshold)
