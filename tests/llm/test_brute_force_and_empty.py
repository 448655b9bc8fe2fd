"""Shards, benchmark windows and swap penalties against plain recomputation; empty tables and held-out labels."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.llm import byte_bpe, chat, decontaminate, jobs, line_quality, sharding, text_rules, toxicity
from cohortflow.llm.jobs import RANK_FILE, tokenizer_file

DOCUMENTS = "doc_id long, text string"


def bag(words: list[str]) -> Counter:
    return Counter(zip(*(words[i:] for i in range(5))))


def similarity(a: Counter, b: Counter) -> float:
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


def test_benchmark_windows_equal_a_search_of_every_window(spark):
    pick = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [[pick.choice(vocabulary) for _ in range(pick.choice([12, 30, 60]))] for _ in range(12)]
    texts = []
    for i in range(80):  # each text holds an item with up to four words replaced
        body = list(items[i % 12])
        for _ in range(i % 5):
            body[pick.randrange(len(body))] = "other"
        texts.append([pick.choice(vocabulary) for _ in range(pick.randrange(30))] + body + [pick.choice(vocabulary) for _ in range(20)])
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            best = max(similarity(bag(text[at:at + len(item)]), bag(item)) for at in range(max(1, len(text) - len(item) + 1)))
            if best >= 0.8:
                expected[d, i] = best
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], DOCUMENTS)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in decontaminate.find_benchmark_passages(docs, benchmark).collect()}
    assert len(expected) > 20 and found == pytest.approx(expected)


def test_items_sharing_an_id_are_all_searched(spark):
    one, two = (" ".join(f"{name}{i}" for i in range(30)) for name in "ab")
    docs = spark.createDataFrame([(1, one), (2, two)], DOCUMENTS)
    benchmark = spark.createDataFrame([(7, one), (7, two), (8, two), (None, "unrelated words that occur nowhere")], "item_id long, text string")
    found = decontaminate.find_benchmark_passages(docs, benchmark).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, found)) == [(1, 7), (2, 7), (2, 8)]


@pytest.mark.parametrize("piece_rows", [20, 500_000])
def test_shards_equal_cutting_the_order_by_running_bytes(spark, piece_rows):
    texts = ["x" * (i * 37 % 900) for i in range(500)] + ["a common text"] * 250
    docs = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS)
    rows = sorted(sharding.assign_shards(docs, 5, piece_rows=piece_rows).collect(), key=lambda r: (r["shard"], r["slot"]))
    total, before = sum(r["size"] for r in rows), 0
    for row in rows:
        assert row["shard"] == int((before + row["size"] / 2) * 5 / total)
        before += row["size"]
    assert [r["slot"] for r in rows] == [i for _, n in sorted(Counter(r["shard"] for r in rows).items()) for i in range(n)]


def test_swap_products_do_not_depend_on_batches():
    texts = ["Women sing. The old men rest!\nHombres y mujeres cantan.", "no identity here", "Black birds; white birds."]
    columns = {f: i for i, f in enumerate(["women", "men", "people", "mujeres", "hombres", "black", "white", "birds"])}
    known = toxicity.KnownFeatures(columns)
    swaps = [p for t in texts for p in toxicity.swapped_sentences(t)]
    changes = np.array([[toxicity.text_features(b, known).get(f, 0) - toxicity.text_features(a, known).get(f, 0) for f in columns]
                        for a, b in swaps])
    for batch in (1, 3, 1000):
        assert np.allclose(toxicity.swap_products(texts, columns, batch=batch), changes.T @ changes / len(changes), atol=1e-6)
    assert not toxicity.swap_products(["nobody"], columns).any()


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], DOCUMENTS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    talks = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.rotate_perspectives(talks).count() == 0
    model = byte_bpe.model_bytes(byte_bpe.read_ranks(spark, tokenizer_file(RANK_FILE)))
    assert docs.select(byte_bpe.round_trip(F.col("text"), model)).count() == 0
    assert docs.select(text_rules.text_rules(F.col("text"))).count() == 0
    assert toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, labels)).count() == 0
    assert line_quality.drop_poor(docs, line_quality.train_quality(docs, labels)).count() == 0


@pytest.mark.parametrize("job, label", [(jobs.toxic_documents, "toxic"), (jobs.document_quality, "quality")])
def test_held_out_labels_change_no_score(spark, tmp_path, job, label):
    # Made-up texts; the word "grumbleface" marks half of them.
    rows = [(i, f"some words number{i % 7} here" + (" grumbleface ### $$" if i % 2 else " and more.")) for i in range(120)]
    scores = []
    for name, held_out in (("true", None), ("flipped", 1)):
        folder = tmp_path / name
        spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(folder / "documents.parquet"))
        fold = jobs.in_fold(F.col("doc_id"), *((4, 2) if label == "toxic" else (5, 0)))
        truth = (F.col("doc_id") % 2).cast("int")
        (spark.range(120).withColumnRenamed("id", "doc_id")
         .withColumn(label, F.when(fold & F.lit(held_out is not None), 1 - truth).otherwise(truth))
         .write.parquet(str(folder / "labels.parquet")))
        scores.append({r["doc_id"]: r["score"] for r in job(spark, str(folder)).collect()})
    assert len(set(scores[0].values())) > 1 and scores[0] == scores[1]
