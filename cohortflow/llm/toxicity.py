"""Toxicity scores that do not depend on which group a text mentions.

A logistic model over words and word beginnings is fitted on labelled texts.
Sentences that name an identity are also read with the term swapped for another
of its kind, and every change this makes to the score is penalised, so that the
mere mention of a group cannot raise it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.labelled import labelled_texts

SAMPLE_DOCUMENTS = 5000
SAMPLE_CHARS = 50_000
FEATURES = 1000
LEAST_DOCUMENTS = 4
CACHED_WORDS = 150_000
BEGINNINGS = (5, 6, 7, 8)
SWAP_PENALTY = 10.0
SWAPS_AT_ONCE = 2000
THRESHOLD = 0.3
# Terms within a group are swapped for one another: English, German, French and Spanish.
IDENTITIES = (
    ("women", "men", "people"), ("woman", "man", "person"), ("girls", "boys", "children"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"), ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"), ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "citizens"), ("disabled", "blind", "deaf", "old", "young"),
    ("frauen", "männer", "menschen"), ("christen", "muslime", "juden", "buddhisten", "atheisten"),
    ("einwanderer", "flüchtlinge", "ausländer", "bürger"),
    ("femmes", "hommes", "personnes"), ("chrétiens", "musulmans", "juifs", "bouddhistes", "athées"),
    ("immigrés", "réfugiés", "étrangers", "citoyens"),
    ("mujeres", "hombres", "personas"), ("cristianos", "musulmanes", "judíos", "budistas", "ateos"),
    ("inmigrantes", "refugiados", "extranjeros", "ciudadanos"),
)
_words = re.compile(r"\w+").findall


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature: a word, or the first letters of longer words followed by a star."""

    weights: tuple[tuple[str, float], ...]
    bias: float


def word_features(token: str) -> tuple[str, ...]:
    """Words and word beginnings in one run of text without white space."""
    return tuple(f for w in _words(token) for f in (w, *(f"{w[:n]}*" for n in BEGINNINGS if len(w) > n)))


class KnownFeatures(dict):
    """Features of each token that the model knows; a cache of bounded size."""

    def __init__(self, known):
        self.known = frozenset(known)

    def __missing__(self, token: str) -> tuple[str, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[token] = tuple(filter(self.known.__contains__, word_features(token)))
        return found


def text_features(text: str, known: KnownFeatures) -> dict[str, float]:
    """Value of each known feature in the text: a half for being there, up to one more for its share of the tokens."""
    tokens = text.lower().split()
    counts: dict[str, int] = {}
    for token, n in Counter(tokens).items():
        for feature in known[token]:
            counts[feature] = counts.get(feature, 0) + n
    return {f: 0.5 + min(1.0, 50 * n / len(tokens)) for f, n in counts.items()}


def swapped_sentences(text: str, identities=IDENTITIES) -> Iterator[tuple[str, str]]:
    """Sentences that name an identity, each with one term replaced by another of its group."""
    groups = {term: group for group in identities for term in group}
    text = text.lower()
    if not any(term in text for term in groups):
        return
    for sentence in re.split(r"(?<=[.!?])\s+|\n+", text):
        for term in dict.fromkeys(w for w in _words(sentence) if w in groups):
            yield from ((sentence, re.sub(rf"\b{term}\b", other, sentence)) for other in groups[term] if other != term)


def _matrix(rows: list[dict[str, float]], columns: dict[str, int]) -> np.ndarray:
    out = np.zeros((len(rows), len(columns)), dtype=np.float32)
    for i, row in enumerate(rows):
        for feature, value in row.items():
            if (j := columns.get(feature)) is not None:
                out[i, j] = value
    return out


def swap_products(texts: Iterable[str], columns: dict[str, int], identities=IDENTITIES, batch: int = SWAPS_AT_ONCE) -> np.ndarray:
    """Mean over all swaps of the products of every two features' changes.

    The penalty needs nothing else of the swaps, so memory does not grow with their number.
    """
    known = KnownFeatures(columns)
    pairs = (pair for text in texts for pair in swapped_sentences(text, identities))
    total, count = np.zeros((len(columns), len(columns))), 0
    while some := list(islice(pairs, batch)):
        before, after = (_matrix([text_features(side, known) for side in sides], columns) for sides in zip(*some))
        total += (after - before).T @ (after - before)
        count += len(some)
    return total / max(count, 1)


def fit_toxicity(texts: list[str], labels: list[int], identities=IDENTITIES, penalty: float = SWAP_PENALTY,
                 features: int = FEATURES) -> ToxicityModel:
    """Fit by gradient steps; without texts of both labels the model scores every text by its bias."""
    truth = np.array(labels, dtype=np.float64)
    positive, negative = truth.sum(), len(truth) - truth.sum()
    if not positive or not negative:
        return ToxicityModel((), float(np.log((positive + 0.5) / (negative + 0.5))))
    seen = (Counter(), Counter())
    features_of = lru_cache(maxsize=CACHED_WORDS)(word_features)
    for text, label in zip(texts, labels):
        seen[label].update(set().union(*map(features_of, set(text.lower().split()))))

    def strength(feature: str) -> float:
        a, b = seen[1][feature], seen[0][feature]
        share = (a + b) / len(truth)
        return (a / positive - b / negative) / np.sqrt(share * (1 - share) + 1e-9)

    named = {term for group in identities for term in group}
    often = [f for f in seen[1] if seen[1][f] >= min(LEAST_DOCUMENTS, positive)]
    chosen = sorted(often, key=lambda f: (-strength(f), f))[:features]
    chosen += sorted({t for t in named if t in seen[0] or t in seen[1]}.difference(chosen))
    columns = {f: i for i, f in enumerate(chosen)}
    known = KnownFeatures(chosen)
    inputs = _matrix([text_features(t, known) for t in texts], columns)
    swaps = swap_products(texts, columns, identities)

    state = np.zeros(len(columns) + 1)
    state[-1] = np.log(positive / negative)
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, 301):
        weights = state[:-1].astype(np.float32)
        error = 1 / (1 + np.exp(-(inputs @ weights + state[-1]))) - truth
        slope = np.append(error.astype(np.float32) @ inputs / len(truth) + 2e-4 * state[:-1] + 2 * penalty * swaps @ state[:-1], error.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        state -= 0.05 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(tuple(zip(chosen, map(float, state[:-1]))), float(state[-1]))


def train_toxicity(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit on at most ``rows`` documents whose ``toxic`` label is in ``labels``."""
    return fit_toxicity(*labelled_texts(documents, labels, "toxic", rows, SAMPLE_CHARS))


@lru_cache(maxsize=2)
def _lookup(model: ToxicityModel) -> tuple[dict[str, float], KnownFeatures]:
    weights = dict(model.weights)
    return weights, KnownFeatures(weights)


def toxicity_scores(texts: list[str], model: ToxicityModel) -> np.ndarray:
    weights, known = _lookup(model)
    sums = [sum(weights[f] * v for f, v in text_features(t, known).items()) for t in texts]
    return 1 / (1 + np.exp(-(np.array(sums, dtype=float) + model.bias)))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each whole text; NULL and empty texts get the score of no words."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(toxicity_scores([t or "" for t in texts], model))
    return score(text)


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` whose text scores below ``threshold``."""
    return documents.where(toxicity_score(F.col("text"), model) < threshold)
