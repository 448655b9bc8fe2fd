"""Periodic runs, spelling variants and near-duplicate vectors against brute force.

All texts and vectors are made up for these tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.llm import periodic, vector_groups


def runs_by_force(words, min_length, min_repeats):
    found, n = [], len(words)
    for period in range(1, n // min_repeats + 1):
        i = 0
        while i + period < n:
            end = i
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - i + period
            smaller = any(words[i:i + length - p] == words[i + p:i + length] for p in range(1, period))
            if end > i and length >= max(min_length, min_repeats * period) and not smaller:
                found.append((i, length, period))
            i = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("min_length, min_repeats", [(6, 4), (4, 2)])
def test_runs_equal_brute_force(min_length, min_repeats):
    rng = random.Random(7)
    for _ in range(1500):
        words = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(0, 50))]
        if len(words) > 5 and rng.random() < 0.5:
            start = rng.randrange(len(words))
            period = 1 + rng.randrange(max(1, (len(words) - start) // 3))
            words[start:] = [words[start + i % period] for i in range(len(words) - start)]
        got = periodic.find_runs(np.array(words, dtype=np.int64), min_length, min_repeats)
        assert [tuple(run) for run in got.tolist()] == runs_by_force(words, min_length, min_repeats)


def test_periodic_runs_of_texts(spark):
    texts = ["a b " + "x y " * 4 + "x end", "a\tb  c", "", " \n", None, "no " * 5, "no " * 30_000]
    rows = [(i % 3, text, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string").repartition(1)
    got = {r["text"]: r["found"] for r in docs.select("text", periodic.periodic_runs(F.col("text")).alias("found")).collect()}
    runs = {text: [tuple(run) for run in found.runs] for text, found in got.items()}
    assert runs == {texts[0]: [(2, 9, 2)], "a\tb  c": [], "": [], " \n": [], None: [], "no " * 5: [], "no " * 30_000: [(0, 30_000, 1)]}
    assert got[texts[0]].collapsed == "a b x y end" and got["a\tb  c"].collapsed == "a b c"
    assert got[None].n_words == 0 and got[None].collapsed == "" and got["no " * 30_000].collapsed == "no"
    assert docs.limit(0).select(periodic.periodic_runs(F.col("text"))).count() == 0


def test_two_texts_of_a_batch_do_not_continue_each_other(spark):
    docs = spark.createDataFrame([("on and " * 2,), ("on and " * 2,)], "text string").coalesce(1)
    assert docs.select(F.size(periodic.periodic_runs(F.col("text")).runs).alias("n")).agg(F.max("n")).first()[0] == 0


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants_by_force(texts):
    words = (word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = Counter(re.sub("[A-Z]", lambda letter: letter[0].lower(), word) for word in words)
    n = {word: times for word, times in n.items() if len(word) >= 6 and times >= 5}
    near = {word: [other for other in n if one_edit(word, other)] for word in n}
    best = {word: min(near[word], key=lambda other: (-n[other], other)) for word in n if near[word]}
    form = {word: other for word, other in best.items() if n[other] >= 5 * n[word]}
    rows = set()
    for word in n:
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n[word], len(near[word]), n.get(form.get(word))))
    return rows


def groups_by_force(ids, vectors, threshold):
    fit = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)]
    near = {i: set() for i in range(len(ids))}
    for size in {len(vectors[i]) for i in fit}:
        same = [i for i in fit if len(vectors[i]) == size]
        scaled = np.array([np.array(vectors[i]) / max(map(abs, vectors[i])) for i in same])
        unit = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(unit @ unit.T >= threshold)):
            near[same[a]] |= {same[b]} - {same[a]}
    group = {}
    for i in sorted(near, key=ids.__getitem__):
        waiting = [i]
        while waiting:
            j = waiting.pop()
            if j not in group:
                group[j] = ids[i]
                waiting += near[j]
    return {ids[i]: (len(near[i]), group[i]) for i in near}


@pytest.mark.parametrize("buckets", [None, (2, 7)])
def test_vector_groups_equal_brute_force(spark, buckets):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 32))
    vectors = [(centres[k] + rng.normal(size=32) * rng.choice([0.05, 0.15])).tolist() for k in rng.integers(0, 40, 300)]
    vectors += vectors[:1] * 100 + [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [1.0, 2.0], [1.0, 2.1], [-1e200], [-3.0]]
    ids = rng.permutation(len(vectors)).tolist()
    table = spark.createDataFrame([(i, v, "clash") for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>, node string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_groups.near_duplicate_vectors(table, buckets=buckets, tile_rows=50).collect()}
    expected = groups_by_force(ids, vectors, vector_groups.THRESHOLD)
    assert got.keys() == expected.keys()
    links = sum(n for n, _ in expected.values())
    assert 0.999 * links <= sum(n for n, _ in got.values()) <= links
    assert all(n <= expected[i][0] for i, (n, _) in got.items())
    assert sum(got[i] == expected[i] for i in got) >= 0.99 * len(got)


def test_repeated_and_missing_vector_ids(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.01]), (None, None)], "vec_id long, embedding array<float>")
    got = sorted(map(tuple, vector_groups.near_duplicate_vectors(table).collect()), key=str)
    assert got == [(1, 2, 1), (1, 2, 1), (None, 0, None), (None, 2, 1)]
    assert vector_groups.near_duplicate_vectors(table.limit(0)).count() == 0


def test_same_vectors_link_in_tables_of_any_size(spark, monkeypatch):
    # Two near vectors that share their strongest turned coordinate, but none of the next six.
    turned = np.ones((2, 64))
    turned[:, 0], turned[0, 1:7], turned[1, 7:13] = 1.2, 1.1, 1.1
    vectors = turned @ vector_groups.rotation(64).T
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(type(table), "count", lambda self: 2_000_000)
    assert sorted(map(tuple, vector_groups.near_duplicate_vectors(table).collect())) == [(0, 1, 0), (1, 1, 0)]
